"""Allergen bans and limits from the menu policy, resolved per hotel and meal period."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venueloom.functions.labels import is_true
from venueloom.operators.hot_keys import join_aggregated
from venueloom.schemas import ITEMS
from venueloom.session import materialize_with_stats

SERVICE_KEY = ["hotel_code", "meal_period"]


def _plain(entries: Column | str) -> Column:
    normalized = F.transform(entries, lambda entry: F.lower(F.trim(entry)))
    return F.filter(normalized, lambda entry: entry != "")


def parse_allergens(column_name: str) -> Column:
    """Split a comma-separated column into an array of trimmed, lowercase, non-empty entries."""
    return _plain(F.split(column_name, ","))


def _aggregate_strictest_limits(limits: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate the union of bans and the minimum limits per key.

    Bans are exploded first so that only distinct values are collected.
    """
    return (
        limits.withColumn("ban", F.explode_outer("banned"))
        .groupBy(*keys)
        .agg(
            F.collect_set("ban").alias("banned"),
            F.min("max_dish_kcal").alias("max_dish_kcal"),
            F.min("max_dishes").alias("max_dishes"),
        )
    )


def resolve_limits(items: DataFrame, guardrails: DataFrame) -> DataFrame:
    """Return the `banned` allergens and strictest limits for each hotel and meal period with items.

    A null hotel or meal period in a guardrail is a wildcard. Each hotel and meal period joins on its
    four possible scopes, so guardrails are aggregated once instead of compared with every item.
    """
    normalized = guardrails.withColumn("banned", _plain("banned_allergens"))
    limits_by_scope = _aggregate_strictest_limits(
        normalized, F.array(*SERVICE_KEY).alias("scope")
    )
    hotel, period, wildcard = *map(F.col, SERVICE_KEY), F.lit(None).cast("string")
    scopes = F.array(
        *(F.array(h, p) for h in (hotel, wildcard) for p in (period, wildcard))
    )
    services = (
        items.select(SERVICE_KEY)
        .dropna()
        .distinct()
        .withColumn("scope", F.explode(scopes))
    )
    return materialize_with_stats(
        _aggregate_strictest_limits(
            join_aggregated(services, limits_by_scope, ["scope"]), *SERVICE_KEY
        )
    )


def banned_allergens() -> Column:
    """Return a dish's banned allergens as a sorted array. Expects dishes joined to their limits."""
    matches = F.array_intersect(parse_allergens("allergens"), "banned")
    return F.sort_array(F.coalesce(matches, F.array()))


def exceeds_calorie_limit() -> Column:
    """Return whether a dish exceeds the calorie limit. Expects dishes joined to their limits."""
    return is_true(F.col("calories_kcal") > F.col("max_dish_kcal"))


def find_banned_dishes(
    items: DataFrame, dishes: DataFrame, guardrails: DataFrame
) -> DataFrame:
    """Return the available items whose dish has a banned allergen or exceeds the calorie limit."""
    available_items = items.filter("is_available").select(*ITEMS.key).dropna()
    return (
        available_items.distinct()
        .join(dishes.select("dish_id", "allergens", "calories_kcal"), "dish_id")
        .join(resolve_limits(available_items, guardrails), SERVICE_KEY)
        .filter((F.size(banned_allergens()) > 0) | exceeds_calorie_limit())
        .select(
            *ITEMS.key,
            banned_allergens().alias("banned_allergens"),
            F.when(exceeds_calorie_limit(), F.col("max_dish_kcal")).alias("kcal_limit"),
        )
    )
