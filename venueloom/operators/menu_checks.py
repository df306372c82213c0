"""Validate the menu tables against the hotel chain's dietary rules, its policy and each other."""

from collections.abc import Callable, Sequence
from operator import gt, lt, ne

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venueloom import policy
from venueloom.functions.dates import ascending_sequence
from venueloom.functions.labels import all_matching_labels, any_of, first_matching_label
from venueloom.operators.constraints import find_orphans
from venueloom.operators.hot_keys import composite_group_key, join_aggregated
from venueloom.operators.reports import union_all
from venueloom.schemas import CONSTRUCTS, ITEMS

CODE_CONTAINS_CITY = "code_contains_city"
SAME_CITY = "same_city"
MATCH_RULES = (CODE_CONTAINS_CITY, SAME_CITY)

_COURSE_KEY = ["outlet", "meal_period", "category"]
_PACKAGE_KEY = ["meal_period", "package"]


def is_breakfast_eggs() -> Column:
    return (F.col("meal_period") == policy.BREAKFAST) & (
        F.col("category") == policy.EGGS
    )


def requires_meat_in(cities: Sequence[str]) -> Column:
    return F.col("city").isin(list(cities)) & (F.col("nonveg_count") > 0)


def has_eggs_outside(cities: Sequence[str]) -> Column:
    return is_breakfast_eggs() & ~F.col("city").isin(list(cities))


def veg_only_violation_conditions() -> dict[str, Column]:
    """Return the conditions under which an item violates the vegetarian-only rule, by reason."""
    is_meat = F.col("veg_or_nonveg") == policy.NON_VEG
    return {"non_veg": is_meat, "breakfast_eggs": is_breakfast_eggs()}


def veg_only_violations(
    constructs: DataFrame, cities: Sequence[str] = policy.VEG_ONLY_CITIES
) -> DataFrame:
    """Return packages that require meat in a vegetarian-only city."""
    return constructs.filter(requires_meat_in(cities)).select(
        *CONSTRUCTS.key, "nonveg_count"
    )


def breakfast_egg_violations(
    constructs: DataFrame, allowed_cities: Sequence[str] = policy.BREAKFAST_EGG_CITIES
) -> DataFrame:
    """Return breakfast egg categories outside `allowed_cities`, even if they require no dishes."""
    violations = constructs.filter(has_eggs_outside(allowed_cities))
    return violations.select("city", "outlet", "package", "category")


def _match_cities_in_codes(catalog: DataFrame, constructs: DataFrame) -> DataFrame:
    """Pair each hotel code with every city whose name is a substring of it.

    Substrings with the same length as any city name are equi-joined to the names, which avoids a
    cross join of codes and cities.
    """
    cities = constructs.select("city").distinct()
    name_lengths = constructs.select(F.collect_set(F.length("city"))).scalar()
    start_positions = ascending_sequence(
        F.lit(1), F.length("hotel_code") - F.col("length") + 1
    )
    substrings = (
        catalog.select("hotel_code")
        .distinct()
        .withColumn("lengths", name_lengths)
        .select("hotel_code", F.explode("lengths").alias("length"))
        .withColumn("start", F.explode(start_positions))
        .select("hotel_code", F.substr("hotel_code", "start", "length").alias("city"))
    )
    return join_aggregated(substrings, cities, ["city"], "left_semi").distinct()


def constructs_missing_from_catalog(
    constructs: DataFrame, catalog: DataFrame, match_rule: str = CODE_CONTAINS_CITY
) -> DataFrame:
    """Return package categories with no catalog entry for their city, outlet and meal period.

    `match_rule` sets how a catalog row is matched to a city: by hotel code or by its `city` column.
    """
    if match_rule not in MATCH_RULES:
        raise ValueError(f"match_rule is one of {MATCH_RULES}, not {match_rule!r}.")
    if match_rule == CODE_CONTAINS_CITY:
        catalog = catalog.drop("city").join(
            _match_cities_in_codes(catalog, constructs), "hotel_code"
        )
    catalog_keys = catalog.select("city", *_COURSE_KEY).distinct()
    missing = join_aggregated(
        constructs, catalog_keys, ["city", *_COURSE_KEY], "left_anti"
    )
    return missing.select(*CONSTRUCTS.key, F.lit(match_rule).alias("match_rule"))


def find_orphan_items(items: DataFrame, dishes: DataFrame) -> DataFrame:
    """Return menu items with a null or unknown dish reference."""
    (foreign_key,) = ITEMS.foreign_keys
    return find_orphans(items, dishes, foreign_key)


def summarize_category_coverage(constructs: DataFrame) -> DataFrame:
    """Count category rows per meal period and package, across all cities and outlets."""
    return constructs.groupBy(_PACKAGE_KEY).agg(F.count("*").alias("categories"))


def dish_pool(
    items: DataFrame, outlet: str, meal_period: str, category: str
) -> DataFrame:
    """Return the items listed by any hotel for the given outlet, meal period and category."""
    for name, value in zip(_COURSE_KEY, (outlet, meal_period, category)):
        items = items.filter(F.col(name) == value)
    return items.drop("is_available")


def find_veg_only_violations(
    items: DataFrame, hotels: DataFrame, cities: Sequence[str] = policy.VEG_ONLY_CITIES
) -> DataFrame:
    """Return meat and breakfast egg items listed by hotels in vegetarian-only cities."""
    conditions = veg_only_violation_conditions()
    veg_only_hotels = hotels.filter(F.col("city").isin(list(cities))).withColumnRenamed(
        "code", "hotel_code"
    )
    return (
        items.filter(any_of(conditions.values()))
        .join(veg_only_hotels, "hotel_code")
        .select("city", *ITEMS.key, first_matching_label(conditions).alias("reason"))
    )


def has_no_diet_counts() -> Column:
    """Check whether a construct's veg and non-veg counts are both zero (diet unspecified)."""
    return (F.col("veg_count") == 0) & (F.col("nonveg_count") == 0)


def find_count_mismatches(constructs: DataFrame) -> DataFrame:
    """Return constructs whose diet counts do not sum to the total, excluding assorted breads."""
    total = F.col("total_required")
    is_assorted_breads = (
        (F.col("category") == policy.BREADS) & has_no_diet_counts() & (total > 0)
    )
    difference = total.cast("long") - F.col("veg_count") - F.col("nonveg_count")
    return constructs.filter((difference != 0) & ~is_assorted_breads).select(
        *CONSTRUCTS.key,
        "veg_count",
        "nonveg_count",
        total,
        difference.alias("difference"),
    )


def find_diet_conflicts(items: DataFrame, dishes: DataFrame) -> DataFrame:
    """Count available items that conflict with their dish, and their hotels, by dish and conflict."""
    conflict_conditions = {
        "listed_veg": (F.col("veg_or_nonveg") == policy.VEG) & ~F.col("veg_flag"),
        "listed_non_veg": (F.col("veg_or_nonveg") == policy.NON_VEG)
        & F.col("veg_flag"),
        "other_category": F.col("category") != F.col("dish_category"),
        "inactive": ~F.col("active"),
    }
    available_items = items.filter("is_available").join(
        dishes.withColumnRenamed("category", "dish_category"), "dish_id"
    )
    group_key = composite_group_key("dish_id", "conflict", "dish_name").alias("finding")
    return (
        available_items.filter(any_of(conflict_conditions.values()))
        .withColumn("conflict", F.explode(all_matching_labels(conflict_conditions)))
        .groupBy(group_key)
        .agg(
            F.count("*").alias("item_rows"),
            F.count_distinct("hotel_code").alias("hotel_count"),
        )
        .select("finding.*", "item_rows", "hotel_count")
    )


def get_category_rules(rules: DataFrame) -> DataFrame:
    """Return the first rule's `required` and `priority` per meal period, package and category."""
    first_rule = F.min_by(F.struct("required", "priority"), "rule_no").alias("rule")
    return (
        rules.groupBy(*_PACKAGE_KEY, "category")
        .agg(first_rule)
        .select(*_PACKAGE_KEY, "category", "rule.*")
    )


def get_station_limits(rules: DataFrame) -> DataFrame:
    """Return the strictest live station limits per meal period and package."""
    return rules.groupBy(_PACKAGE_KEY).agg(
        F.max("min_live_stations").alias("fewest_stations"),
        F.min("max_live_stations").alias("most_stations"),
    )


def find_rule_violations(constructs: DataFrame, rules: DataFrame) -> DataFrame:
    """Return package violations of the policy's required category counts or live station limits."""
    actual = F.col("actual")
    category_counts = join_aggregated(
        constructs.withColumnRenamed("total_required", "actual"),
        get_category_rules(rules),
        [*_PACKAGE_KEY, "category"],
        "inner",
    )
    is_station = F.col("category") == policy.LIVE_STATIONS
    packages = constructs.groupBy("city", "outlet", *_PACKAGE_KEY).agg(
        F.lit(policy.LIVE_STATIONS).alias("category"),
        F.coalesce(F.max(F.when(is_station, F.col("total_required"))), F.lit(0)).alias(
            "actual"
        ),
    )
    station_counts = join_aggregated(
        packages, get_station_limits(rules), _PACKAGE_KEY, "inner"
    )

    def select_violations(
        df: DataFrame, label: str, rule_column: str, violates: Callable
    ) -> DataFrame:
        return df.filter(violates(actual, F.col(rule_column))).select(
            *CONSTRUCTS.key,
            F.lit(label).alias("violation"),
            actual,
            F.col(rule_column).alias("rule_value"),
        )

    return union_all(
        [
            select_violations(category_counts, "required", "required", ne),
            select_violations(
                station_counts, "too_few_stations", "fewest_stations", lt
            ),
            select_violations(station_counts, "too_many_stations", "most_stations", gt),
        ]
    )
