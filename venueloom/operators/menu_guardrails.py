"""Enforcement of the menu policy on composed menus."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venueloom import policy
from venueloom.functions.labels import first_matching_label, is_true
from venueloom.operators import menu_checks, menu_limits
from venueloom.operators.hot_keys import join_aggregated
from venueloom.operators.menu_composition import (
    COURSE_KEY,
    DIET_COLUMNS,
    OPTION_KEY,
    build_detailed_pools,
    diet_violation_reason,
    drop_mislabeled_dishes,
)
from venueloom.operators.menu_limits import SERVICE_KEY
from venueloom.operators.menu_pools import POOL_KEY, top_n_per_pool
from venueloom.session import checkpoint_to_scratch, get_shuffle_partitions

_LIMIT_COLUMNS = ["allergens", "calories_kcal"]

# Dish columns that the guardrails check.
GUARDRAIL_COLUMNS = [*DIET_COLUMNS, *_LIMIT_COLUMNS]

# Menus of the same hall and meal period share most dishes, so they compress far better when co-located.
_HALL_MEAL_KEY = ["hotel_code", "outlet", "meal_period"]


def _repartition_by_hall(slots: DataFrame) -> DataFrame:
    """Repartition by hall and meal period.

    The partition count is explicit because these highly compressible rows would otherwise be
    coalesced into too few tasks.
    """
    return slots.repartition(
        get_shuffle_partitions(slots.sparkSession), *_HALL_MEAL_KEY
    )


def _is_live_station() -> Column:
    return F.col("category") == policy.LIVE_STATIONS


def _limit_violation_reason() -> Column:
    """Return the hotel limit that a dish violates, or null if there is none."""
    is_banned = F.size(menu_limits.banned_allergens()) > 0
    return first_matching_label(
        {"banned_allergen": is_banned, "over_kcal": menu_limits.exceeds_calorie_limit()}
    )


def _flag_violations(
    slots: DataFrame, rules: DataFrame, veg_only_cities: Sequence[str]
) -> DataFrame:
    """Add each slot's `priority` and violation reason: `surplus` (excess slot) or `barred` (disallowed dish)."""
    package_key = ["meal_period", "package"]
    slots = join_aggregated(
        slots, menu_checks.get_category_rules(rules), [*package_key, "category"]
    )
    slots = join_aggregated(slots, menu_checks.get_station_limits(rules), package_key)

    # Interleave diets so that trimming a category does not remove every dish of one diet.
    category_window = Window.partitionBy(*OPTION_KEY, "category").orderBy(
        "slot", F.desc("diet")
    )
    surplus_conditions = {
        "too_many_stations": _is_live_station()
        & (F.col("turn") > F.col("most_stations")),
        "over_required": F.col("turn") > F.col("required"),
    }
    is_retained = F.col("surplus").isNull() & F.col("barred").isNull()
    dish_window = Window.partitionBy(*OPTION_KEY, "dish_id", is_retained).orderBy(
        F.asc_nulls_last("priority"), "category", "diet"
    )
    duplicate_reason = F.when(
        is_retained & (F.row_number().over(dish_window) > 1), "repeated_dish"
    )
    course_window = (
        Window.partitionBy(COURSE_KEY)
        .orderBy("slot")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    menu_window = Window.partitionBy(OPTION_KEY)
    return (
        slots.withColumn(
            "breach",
            F.coalesce(
                diet_violation_reason(veg_only_cities), _limit_violation_reason()
            ),
        )
        .transform(_repartition_by_hall)
        .withColumn("turn", F.row_number().over(category_window))
        .withColumn("surplus", first_matching_label(surplus_conditions))
        .withColumn("barred", F.when(F.col("surplus").isNull(), F.col("breach")))
        .withColumn("barred", F.coalesce("barred", duplicate_reason))
        .withColumn(
            "vacancy",
            F.when(F.col("barred").isNotNull(), F.count("barred").over(course_window)),
        )
        .withColumns(
            {
                "slots": F.count("*").over(menu_window),
                "vacancies": F.count("barred").over(menu_window),
            }
        )
    )


def _find_replacement_candidates(
    affected_slots: DataFrame,
    allowed_pools: DataFrame,
    veg_only_cities: Sequence[str],
    details: Sequence[str],
) -> DataFrame:
    """Return candidate replacements for each requirement and option that has a barred dish."""
    # A menu can use or exclude at most one candidate per slot, so its slot count bounds the depth.
    requested_depths = affected_slots.filter(F.col("vacancy") == 1).select(
        *COURSE_KEY, F.col("slots").alias("depth")
    )
    return (
        requested_depths.join(
            top_n_per_pool(allowed_pools, requested_depths, ["dish_id"], DIET_COLUMNS),
            POOL_KEY,
        )
        .filter(diet_violation_reason(veg_only_cities).isNull())
        .select(*COURSE_KEY, "dish_id", F.struct("dish_id", *details).alias("spare"))
    )


def _assign_replacements(affected_slots: DataFrame, candidates: DataFrame) -> DataFrame:
    """Set `spare` for each `vacancy` of a requirement to the next candidate not already on the menu.

    Slots and candidates are matched in a single shuffle, whose partitioning `_finalize_menus` reuses.
    """
    is_candidate = F.col("spare").isNotNull()
    is_retained = ~is_candidate & F.col("surplus").isNull() & F.col("barred").isNull()
    candidate_rank = F.count("spare").over(
        Window.partitionBy(COURSE_KEY).orderBy("dish_id")
    )
    replacement = F.first("spare", ignorenulls=True).over(
        Window.partitionBy(*COURSE_KEY, "vacancy")
    )
    return (
        affected_slots.unionByName(candidates, allowMissingColumns=True)
        .transform(_repartition_by_hall)
        .withColumn(
            "is_served",
            F.bool_or(is_retained).over(Window.partitionBy(*OPTION_KEY, "dish_id")),
        )
        .filter(~(is_candidate & F.col("is_served")))
        .withColumn(
            "vacancy", F.when(is_candidate, candidate_rank).otherwise(F.col("vacancy"))
        )
        .withColumns({"is_slot": ~is_candidate, "spare": replacement})
        .filter("is_slot")
    )


def _finalize_menus(
    slots: DataFrame, replacement: Column, details: Sequence[str]
) -> DataFrame:
    """Apply replacements, trim each menu to `max_dishes`, and flag menus with too few live stations."""
    reason = F.coalesce("surplus", "barred")
    dish = F.when(reason.isNull(), F.struct("dish_id", *details)).otherwise(replacement)
    menu_window = Window.partitionBy(OPTION_KEY)
    priority_window = menu_window.orderBy(
        F.asc_nulls_last("priority"), "turn", "category"
    )
    exceeds_max_dishes = is_true(
        dish.isNotNull() & (F.count(dish).over(priority_window) > F.col("max_dishes"))
    )
    station_count = F.count_if(_is_live_station() & F.col("served").isNotNull()).over(
        menu_window
    )
    return slots.withColumns(
        {
            "served": F.when(~exceeds_max_dishes, dish),
            "guardrail": first_matching_label(
                {"too_many_dishes": exceeds_max_dishes}, reason
            ),
        }
    ).withColumn("too_few_stations", is_true(station_count < F.col("fewest_stations")))


def _select_outcomes(finalized_slots: DataFrame) -> DataFrame:
    action_conditions = {
        "kept": F.col("guardrail").isNull(),
        "replaced": F.col("served").isNotNull(),
    }
    return finalized_slots.select(
        *COURSE_KEY,
        "slot",
        "display_order",
        "priority",
        "served.*",
        F.col("dish_id").alias("composed_dish_id"),
        first_matching_label(action_conditions, "dropped").alias("action"),
        "guardrail",
        "too_few_stations",
    )


def apply_guardrails(
    menus: DataFrame,
    items: DataFrame,
    dishes: DataFrame,
    rules: DataFrame,
    guardrails: DataFrame,
    veg_only_cities: Sequence[str] = policy.VEG_ONLY_CITIES,
    details: Sequence[str] = (),
    pools: DataFrame | None = None,
) -> DataFrame:
    """Apply the menu policy and label every composed slot as `kept`, `replaced` or `dropped`.

    Slots that exceed the policy's category count or live station limit are dropped. A dish that
    violates a diet rule, an allergen ban or the calorie limit, or that already appears in a
    higher-priority category, is replaced from the same pool; if no replacement exists, its slot is
    dropped too. A menu that is still too long loses its lowest-priority dishes. If it ends up with
    fewer live stations than the policy's minimum, all its slots are flagged `too_few_stations`.

    Each slot includes the `details` columns of its final dish. If `menus` already has those and
    `GUARDRAIL_COLUMNS`, the shuffle by dish is skipped. Only menus with a barred dish are shuffled
    again for replacement. Pass `pools` to reuse the output of `build_detailed_pools` for the same
    items and detail columns.
    """
    limits = menu_limits.resolve_limits(items, guardrails)
    if missing_columns := sorted({*GUARDRAIL_COLUMNS, *details} - {*menus.columns}):
        menus = menus.join(dishes.select("dish_id", *missing_columns), "dish_id")
    flagged = _flag_violations(menus.join(limits, SERVICE_KEY), rules, veg_only_cities)
    columns_to_drop = {
        "banned",
        "breach",
        "required",
        "most_stations",
        *GUARDRAIL_COLUMNS,
    } - {*details}
    without_replacements = checkpoint_to_scratch(
        _finalize_menus(flagged.drop(*columns_to_drop), F.lit(None), details)
    )
    if pools is None:
        pools = build_detailed_pools(items, dishes, [*_LIMIT_COLUMNS, *details])
    allowed_pools = (
        drop_mislabeled_dishes(pools)
        .join(limits, SERVICE_KEY)
        .filter(_limit_violation_reason().isNull())
    )
    affected_slots = without_replacements.filter(F.col("vacancies") > 0)
    with_replacements = _assign_replacements(
        affected_slots,
        _find_replacement_candidates(
            affected_slots, allowed_pools, veg_only_cities, details
        ),
    )
    return _select_outcomes(without_replacements.filter(F.col("vacancies") == 0)).union(
        _select_outcomes(_finalize_menus(with_replacements, F.col("spare"), details))
    )
