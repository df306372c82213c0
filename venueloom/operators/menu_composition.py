"""Dish selection for the menu options and the chef's preset."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venueloom import policy
from venueloom.functions.dates import ascending_sequence
from venueloom.functions.labels import first_matching_label
from venueloom.operators.hot_keys import disable_broadcast
from venueloom.operators.menu_pools import (
    MENU_KEY,
    REQUIREMENT_KEY,
    POOL_KEY,
    top_n_per_pool,
    build_pools,
)

OPTION_KEY = [*MENU_KEY, "menu_option"]
COURSE_KEY = [*REQUIREMENT_KEY, "menu_option"]

# Within a pool, diet rules depend only on these columns: dishes with equal values pass or fail together.
DIET_COLUMNS = ["veg_flag", "contains_egg"]

HOTEL_COUNT_COL = "hotels_offering"


def with_candidate_dishes(requirements: DataFrame, pools: DataFrame) -> DataFrame:
    """Add a `dishes` array to each requirement with the first N dishes of its pool, ordered by id.

    N is enough for every option to get distinct dishes; a smaller pool is used in full. Pools are
    truncated before the shuffle, so the array size does not grow with the pool size.
    Each dish keeps its detail columns from `pools`.
    """
    dish = F.struct("dish_id", *pools.drop(*POOL_KEY, "dish_id").columns)
    depth = F.col("needed").cast("long") * len(policy.MENU_OPTIONS)
    top_dishes = (
        top_n_per_pool(pools, requirements.withColumn("depth", depth), ["dish_id"])
        .groupBy(POOL_KEY)
        .agg(F.sort_array(F.collect_list(dish)).alias("dishes"))
    )
    candidate_count = F.least(F.array_size("dishes"), depth).cast("int")
    candidates = F.when(
        F.col("dishes").isNotNull(), F.slice("dishes", 1, candidate_count)
    ).otherwise(F.array())
    return requirements.join(top_dishes, POOL_KEY, "left").withColumn(
        "dishes", candidates
    )


def find_understocked_requirements(requirements_with_dishes: DataFrame) -> DataFrame:
    """Return the requirements whose pool is too small to fill a single option."""
    pool_size = F.array_size("dishes").cast("long")
    shortfall = F.col("needed") - pool_size
    return requirements_with_dishes.filter(shortfall > 0).select(
        *REQUIREMENT_KEY,
        "needed",
        pool_size.alias("pool_size"),
        shortfall.alias("shortfall")
    )


def compose_options(requirements_with_dishes: DataFrame) -> DataFrame:
    """Fill each requirement from its candidate dishes, once per menu option.

    Options start at evenly spaced offsets in the candidate array and wrap around, so they share
    dishes only when the pool is too small to avoid it.
    """
    options = F.lit(list(policy.MENU_OPTIONS))
    candidate_count = F.array_size("dishes")
    offset = F.floor(F.col("option_no") * candidate_count / F.array_size(options)).cast(
        "int"
    )
    dish = F.get("dishes", (offset + F.col("slot") - 1) % candidate_count)
    return (
        requirements_with_dishes.select(
            "*", F.posexplode(options).alias("option_no", "menu_option")
        )
        .withColumn(
            "slot",
            F.explode(ascending_sequence(F.lit(1), F.least("needed", candidate_count))),
        )
        .withColumn("dish", dish)
        .select(*COURSE_KEY, "slot", "display_order", "dish.*")
    )


def build_detailed_pools(
    items: DataFrame, dishes: DataFrame, details: Sequence[str]
) -> DataFrame:
    """Build pools with each dish's `dish_category`, `DIET_COLUMNS` and extra `details` columns."""
    renamed_dishes = dishes.withColumnRenamed("category", "dish_category")
    return build_pools(
        items, renamed_dishes, sorted({"dish_category", *DIET_COLUMNS, *details})
    )


def build_pools_with_hotel_count(
    items: DataFrame, dishes: DataFrame, details: Sequence[str]
) -> DataFrame:
    """Build detailed pools with the number of hotels offering each dish in `HOTEL_COUNT_COL`."""
    available_by_dish = items.filter("is_available").groupBy("dish_id")
    hotel_counts = available_by_dish.agg(
        F.count_distinct("hotel_code").alias(HOTEL_COUNT_COL)
    )
    # Rebalance as in `join_aggregated`, so that skewed partitions of very common dishes can be split.
    dishes_with_counts = hotel_counts.join(disable_broadcast(dishes), "dish_id").hint(
        "rebalance"
    )
    return build_detailed_pools(items, dishes_with_counts, [*details, HOTEL_COUNT_COL])


def drop_mislabeled_dishes(pools: DataFrame) -> DataFrame:
    """Drop dishes listed under the wrong category or diet from detailed pools.

    Each remaining dish matches at most one requirement per menu, so it cannot be selected twice.
    """
    dish_diet = first_matching_label({policy.VEG: F.col("veg_flag")}, policy.NON_VEG)
    category_matches = pools.filter(F.col("category") == F.col("dish_category"))
    return category_matches.filter(F.col("diet").isin(dish_diet, policy.ANY_DIET))


def diet_violation_reason(veg_only_cities: Sequence[str]) -> Column:
    """Return the diet rule that a dish violates for a requirement, or null if there is none."""
    is_veg_only = F.col("city").isin(list(veg_only_cities))
    has_egg = F.col("contains_egg") | (F.col("category") == policy.EGGS)
    return first_matching_label(
        {
            "not_vegetarian": ~F.col("veg_flag")
            & (is_veg_only | (F.col("diet") == policy.VEG)),
            "breakfast_eggs": is_veg_only
            & has_egg
            & (F.col("meal_period") == policy.BREAKFAST),
        }
    )


def chef_presets(
    requirements: DataFrame,
    items: DataFrame,
    dishes: DataFrame,
    veg_only_cities: Sequence[str] = policy.VEG_ONLY_CITIES,
    details: Sequence[str] = ("dish_name",),
    pools: DataFrame | None = None,
) -> DataFrame:
    """Build one menu per hall and package from the dishes offered by the most hotels.

    A slot is left unfilled rather than repeat a dish or violate a diet rule (see
    `find_unfilled_requirements`). Each slot includes the `details` columns of its dish. Pass `pools`
    to reuse the output of `build_pools_with_hotel_count` for the same items.
    """
    pools = drop_mislabeled_dishes(
        build_pools_with_hotel_count(items, dishes, details) if pools is None else pools
    )
    popularity_order = [F.desc(HOTEL_COUNT_COL), "dish_id"]
    requested_depths = requirements.withColumnRenamed("needed", "depth")
    return (
        requirements.join(
            top_n_per_pool(pools, requested_depths, popularity_order, DIET_COLUMNS),
            POOL_KEY,
        )
        .filter(diet_violation_reason(veg_only_cities).isNull())
        .withColumn(
            "slot",
            F.row_number().over(
                Window.partitionBy(REQUIREMENT_KEY).orderBy(popularity_order)
            ),
        )
        .filter(F.col("slot") <= F.col("needed"))
        .select(
            *REQUIREMENT_KEY,
            "slot",
            "display_order",
            "dish_id",
            *details,
            HOTEL_COUNT_COL
        )
    )


def find_unfilled_requirements(
    requirements: DataFrame, presets: DataFrame
) -> DataFrame:
    """Return the requirements that a preset could not fill, with the number of missing dishes."""
    filled = F.coalesce("count", F.lit(0))
    missing = F.col("needed") - filled
    return (
        requirements.join(
            presets.groupBy(REQUIREMENT_KEY).count(), REQUIREMENT_KEY, "left"
        )
        .filter(missing > 0)
        .select(
            *REQUIREMENT_KEY, "needed", filled.alias("filled"), missing.alias("missing")
        )
    )
