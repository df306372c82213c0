"""Dish requirements per package and hall, and the pools of dishes that can satisfy them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venueloom import policy
from venueloom.operators.hot_keys import (
    top_n_per_group,
    disable_broadcast,
    with_row_number,
)
from venueloom.operators.menu_checks import has_no_diet_counts
from venueloom.operators.menu_limits import parse_allergens
from venueloom.session import materialize_with_stats

LINE_KEY = ["hotel_code", "outlet", "meal_period", "category"]
POOL_KEY = [*LINE_KEY, "diet"]
MENU_KEY = ["hotel_code", "city", "outlet", "meal_period", "package"]
REQUIREMENT_KEY = [*MENU_KEY, "category", "diet"]

# Upper bound on the number of dishes a typical package takes from one pool.
DEPTH_THRESHOLD = 64

# Upper bound on the number of items a typical hall lists for one meal period and category.
ITEM_COUNT_THRESHOLD = 500
OVERSIZED_COL = "is_crowded"


def _explode_by_diet(
    value_name: str, veg: Column, non_veg: Column, any_diet: Column
) -> Column:
    """Explode into three rows, one per `diet`, with that diet's value in the `value_name` column."""
    values_by_diet = {
        policy.VEG: veg,
        policy.NON_VEG: non_veg,
        policy.ANY_DIET: any_diet,
    }
    rows = [
        F.struct(F.lit(diet).alias("diet"), value.alias(value_name))
        for diet, value in values_by_diet.items()
    ]
    return F.inline(F.array(*rows))


def build_requirements(catalog: DataFrame, constructs: DataFrame) -> DataFrame:
    """Return the number of dishes each package needs per diet and category that a hall serves."""
    catalog_lines = (
        catalog.dropna(subset=[*LINE_KEY, "city"])
        .groupBy(*LINE_KEY, "city")
        .agg(F.min("display_order").alias("display_order"))
    )
    any_diet_count = F.when(has_no_diet_counts(), F.col("total_required"))
    needed_by_diet = _explode_by_diet(
        "needed", F.col("veg_count"), F.col("nonveg_count"), any_diet_count
    )
    return (
        catalog_lines.join(
            disable_broadcast(constructs), ["city", "outlet", "meal_period", "category"]
        )
        .select(*MENU_KEY, "category", needed_by_diet, "display_order")
        .filter(F.col("needed") > 0)
    )


def top_n_per_pool(
    pools: DataFrame,
    requested_depths: DataFrame,
    order_by: Sequence[Column | str],
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Return the top N dishes of each pool, where N is its maximum `depth` in `requested_depths`.

    With `extra_keys`, N dishes are taken per distinct value of those columns. Pools are truncated
    before the shuffle; only those with a depth above `DEPTH_THRESHOLD` are ranked in slices by
    `with_row_number`. For pools from `shared`, only the oversized ones need truncating first, so the
    rest are shuffled only once.
    """
    depth = F.col("depth")
    max_depths = materialize_with_stats(
        requested_depths.groupBy(POOL_KEY).agg(F.max(depth).alias("depth"))
    )
    is_deep = depth > DEPTH_THRESHOLD
    max_shallow_depth, has_deep_pools = max_depths.agg(
        F.max(F.when(~is_deep, depth)), F.bool_or(is_deep)
    ).first()
    keys = [*POOL_KEY, *extra_keys]
    shallow_depths = disable_broadcast(max_depths.filter(~is_deep))
    if OVERSIZED_COL in pools.columns:
        truncated = top_n_per_group(
            pools.filter(OVERSIZED_COL), keys, order_by, max_shallow_depth or 1, "place"
        ).drop("place")
        ranked = (
            pools.filter(~F.col(OVERSIZED_COL))
            .unionByName(truncated)
            .join(shallow_depths, POOL_KEY)
        )
        rank_window = Window.partitionBy(keys).orderBy(*order_by)
        ranked = ranked.withColumn("place", F.row_number().over(rank_window))
    else:
        ranked = top_n_per_group(
            pools, keys, order_by, max_shallow_depth or 1, "place"
        ).join(shallow_depths, POOL_KEY)
    if has_deep_pools:
        deep_pools = pools.join(disable_broadcast(max_depths.filter(is_deep)), POOL_KEY)
        ranked = ranked.unionByName(
            with_row_number(deep_pools, keys, order_by, "place")
        )
    return ranked.filter(F.col("place") <= depth).select(pools.columns)


def build_pools(
    items: DataFrame, dishes: DataFrame, details: Sequence[str] = ()
) -> DataFrame:
    """Return one row per pool and active, available dish, with the dish's `details` columns."""
    listed_diet = F.col("veg_or_nonveg")
    in_pool = _explode_by_diet(
        "in_pool", F.col("as_veg"), F.col("as_non_veg"), F.lit(True)
    )
    return (
        items.filter("is_available")
        .dropna(subset=LINE_KEY)
        .groupBy(*LINE_KEY, "dish_id")
        .agg(
            F.bool_or(listed_diet == policy.VEG).alias("as_veg"),
            F.bool_or(listed_diet == policy.NON_VEG).alias("as_non_veg"),
        )
        .join(
            disable_broadcast(dishes.filter("active").select("dish_id", *details)),
            "dish_id",
        )
        .select(*LINE_KEY, "dish_id", *details, in_pool)
        .filter("in_pool")
        .drop("in_pool")
    )


def shared(pools: DataFrame, items: DataFrame) -> DataFrame:
    """Materialize the pools built from `items` for reuse, flagging oversized ones in `OVERSIZED_COL`."""
    oversized_lines = materialize_with_stats(
        items.groupBy(LINE_KEY).count().filter(F.col("count") > ITEM_COUNT_THRESHOLD)
    )
    flagged = pools.join(oversized_lines, LINE_KEY, "left").withColumn(
        OVERSIZED_COL, F.col("count").isNotNull()
    )
    return materialize_with_stats(flagged.drop("count"))


def compute_shortfalls(requirements: DataFrame, pools: DataFrame) -> DataFrame:
    """Return each requirement with its pool size and dish shortfall."""
    pool_size = F.coalesce("count", F.lit(0))
    return requirements.join(pools.groupBy(POOL_KEY).count(), POOL_KEY, "left").select(
        *REQUIREMENT_KEY,
        "needed",
        pool_size.alias("pool_size"),
        F.greatest(F.col("needed") - pool_size, F.lit(0)).alias("shortfall"),
    )


def _collect_union(array_column: str) -> Column:
    return F.array_distinct(F.flatten(F.collect_set(array_column)))


def _fill_from_calorie_levels(levels: Column) -> Column:
    """Fill a requirement greedily from `levels`, in order, and return its total `dishes` and `kcal`."""

    def add_level(acc: Column, level: Column) -> Column:
        dish_count = F.least(level["dishes"], F.col("needed") - acc["dishes"])
        return F.struct(
            (acc["dishes"] + dish_count).alias("dishes"),
            (acc["kcal"] + dish_count * level["kcal"]).alias("kcal"),
        )

    zero_totals = F.struct(F.lit(0), F.lit(0)).cast("struct<dishes:bigint,kcal:bigint>")
    return F.coalesce(F.aggregate(levels, zero_totals, add_level), zero_totals)


def compute_nutrition_ranges(
    requirements: DataFrame, items: DataFrame, dishes: DataFrame
) -> DataFrame:
    """Return the calorie range and possible allergens across all menus of each package.

    Each pool is aggregated to a histogram of dishes per calorie level, which stays small regardless
    of pool size. Requirements are filled from its low end for the minimum and its high end for the
    maximum.
    """
    parsed_dishes = dishes.withColumn("allergens", parse_allergens("allergens"))
    calorie_levels = (
        build_pools(items, parsed_dishes, ["calories_kcal", "allergens"])
        .groupBy(*POOL_KEY, F.coalesce("calories_kcal", F.lit(0)).alias("kcal"))
        .agg(
            F.count("*").alias("dishes"),
            F.bool_and(F.col("calories_kcal").isNotNull()).alias("complete"),
            _collect_union("allergens").alias("allergens"),
        )
    )
    pool_profiles = calorie_levels.groupBy(POOL_KEY).agg(
        F.sort_array(F.collect_list(F.struct("kcal", "dishes"))).alias("levels"),
        F.bool_and("complete").alias("complete"),
        _collect_union("allergens").alias("allergens"),
    )
    return (
        requirements.join(pool_profiles, POOL_KEY, "left")
        .withColumn("lightest", _fill_from_calorie_levels(F.col("levels")))
        .withColumn("richest", _fill_from_calorie_levels(F.reverse("levels")))
        .groupBy(MENU_KEY)
        .agg(
            F.sum("lightest.dishes").alias("dishes"),
            F.sum("lightest.kcal").alias("min_kcal"),
            F.sum("richest.kcal").alias("max_kcal"),
            F.coalesce(F.bool_and("complete"), F.lit(True)).alias("kcal_complete"),
            F.sort_array(_collect_union("allergens")).alias("allergens"),
        )
    )
