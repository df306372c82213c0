"""Validation of stored and uploaded rows for the next release of the menu tables.

Each `validate_*` function returns a table's distinct candidate rows with their `origin`, their
`outcome` (the first validation error, or `published`) and the `row_count` that each represents.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venueloom import policy
from venueloom.functions.labels import any_of, first_matching_label
from venueloom.operators import menu_checks
from venueloom.operators.hot_keys import join_aggregated
from venueloom.schemas import CATALOG, CONSTRUCTS, DISHES, ITEMS, Table
from venueloom.session import checkpoint_to_scratch

PUBLISHED = "published"


def _with_match_flag(
    df: DataFrame, lookup: DataFrame, join_keys: list[str], flag_name: str
) -> DataFrame:
    """Add a boolean column indicating whether each row has a match in `lookup` on `join_keys`."""
    lookup_keys = lookup.select(*join_keys, F.lit(True).alias(flag_name)).distinct()
    return join_aggregated(df, lookup_keys, join_keys).fillna(False, [flag_name])


def _union_candidates(
    table: Table, stored: DataFrame, uploaded: DataFrame
) -> DataFrame:
    deduplicated = stored.groupBy(*table.columns).agg(F.count("*").alias("row_count"))
    stored_candidates = _with_match_flag(
        deduplicated, uploaded, list(table.key), "is_superseded"
    )
    uploaded_candidates = uploaded.withColumns(
        {"row_count": F.lit(1), "is_superseded": F.lit(False)}
    )
    return stored_candidates.withColumn("origin", F.lit("stored")).unionByName(
        uploaded_candidates.withColumn("origin", F.lit("uploaded"))
    )


def _validate_candidates(
    table: Table, candidates: DataFrame, extra_conditions: Mapping[str, Column]
) -> DataFrame:
    error_conditions = {
        "missing_value": any_of(F.col(name).isNull() for name in table.required),
        "superseded": F.col("is_superseded"),
        "bad_domain": any_of(
            ~F.col(name).isin(*table.domains[name]) for name in table.domains
        ),
        **extra_conditions,
    }
    flagged = checkpoint_to_scratch(
        candidates.withColumn("fault", first_matching_label(error_conditions))
    )
    version_counts = flagged.filter(F.col("fault").isNull()).groupBy(*table.key).count()
    outcome = F.coalesce(
        "fault", first_matching_label({"conflict": F.col("count") > 1}, PUBLISHED)
    )
    duplicate_count = F.when(outcome == PUBLISHED, F.col("row_count") - 1).otherwise(0)
    counts_by_outcome = F.create_map(
        outcome, F.col("row_count") - duplicate_count, F.lit("copy"), duplicate_count
    )
    return (
        join_aggregated(flagged, version_counts.filter(F.col("count") > 1), table.key)
        .select(
            *table.columns,
            "origin",
            F.explode(counts_by_outcome).alias("outcome", "row_count")
        )
        .filter(F.col("row_count") > 0)
    )


def validate_dishes(stored: DataFrame, uploaded: DataFrame) -> DataFrame:
    return _validate_candidates(DISHES, _union_candidates(DISHES, stored, uploaded), {})


def validate_catalog(stored: DataFrame, uploaded: DataFrame) -> DataFrame:
    return _validate_candidates(
        CATALOG, _union_candidates(CATALOG, stored, uploaded), {}
    )


def validate_constructs(
    stored: DataFrame, uploaded: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Validate constructs against their city's diet rules and the published `catalog`."""
    line_key = ["city", "outlet", "meal_period", "category"]
    candidates = _with_match_flag(
        _union_candidates(CONSTRUCTS, stored, uploaded), catalog, line_key, "is_served"
    )
    violates_meat_rule = menu_checks.requires_meat_in(policy.VEG_ONLY_CITIES)
    violates_egg_rule = menu_checks.has_eggs_outside(policy.BREAKFAST_EGG_CITIES)
    error_conditions = {
        "diet_rule": violates_meat_rule | violates_egg_rule,
        "not_in_catalog": ~F.col("is_served"),
    }
    return _validate_candidates(CONSTRUCTS, candidates, error_conditions)


def validate_items(
    stored: DataFrame, uploaded: DataFrame, dishes: DataFrame, hotels: DataFrame
) -> DataFrame:
    """Validate items against the published `dishes` and their hotel's diet rules."""
    veg_only_hotels = hotels.filter(F.col("city").isin(*policy.VEG_ONLY_CITIES))
    veg_only_hotels = veg_only_hotels.withColumnRenamed("code", "hotel_code")
    candidates = _with_match_flag(
        _union_candidates(ITEMS, stored, uploaded), dishes, ["dish_id"], "is_known"
    )
    candidates = _with_match_flag(
        candidates, veg_only_hotels, ["hotel_code"], "is_veg_only"
    )
    violates_diet_rule = F.col("is_veg_only") & any_of(
        menu_checks.veg_only_violation_conditions().values()
    )
    return _validate_candidates(
        ITEMS,
        candidates,
        {"unknown_dish": ~F.col("is_known"), "diet_rule": violates_diet_rule},
    )


def published(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("outcome") == PUBLISHED).drop(
        "origin", "outcome", "row_count"
    )


def filter_unpublished(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("outcome") != PUBLISHED)
