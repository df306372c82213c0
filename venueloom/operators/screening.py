"""Cleaning, hotel resolution and validation of staged rows bound for the events table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venueloom.functions import demand
from venueloom.functions.labels import any_of, first_matching_label, is_true
from venueloom.functions.text import trim_to_null, slugify
from venueloom.schemas import EVENTS, STAGING
from venueloom.session import materialize_with_stats

ACCEPTED = "accepted"
NO_HOTEL = "no_hotel"

# Default staged columns to search for keywords that force the top tier.
PRIORITY_ONLY = ("priority",)


def _event_code() -> Column:
    return F.coalesce(trim_to_null("event_code"), slugify(trim_to_null("event_name")))


def clean_events(
    staged: DataFrame, keyword_columns: Sequence[str] = PRIORITY_ONLY
) -> DataFrame:
    """Normalize raw values to canonical form, and derive the event code and demand tier.

    A row without a code is keyed by its slugified name. A priority too large to store is flagged as
    `priority_overflow` and maps to the top tier.
    """
    raw_priority = F.col("priority")
    priority = demand.parse_priority(raw_priority)
    overflow = demand.priority_overflows(raw_priority)
    blackout = is_true("is_blackout")
    has_keyword = any_of(map(demand.has_top_tier_keyword, keyword_columns))
    return staged.withColumns(
        {
            "event_code": _event_code(),
            "event_name": trim_to_null("event_name"),
            "timing": F.upper(trim_to_null("timing")),
            "priority": priority,
            "priority_raw": trim_to_null(raw_priority),
            "priority_overflow": overflow,
            "fnb_adjust_type": demand.adjust_type("fnb_adjust_type"),
            "hall_adjust_type": demand.adjust_type("hall_adjust_type"),
            "allow_bot_discount": is_true("allow_bot_discount"),
            "is_blackout": blackout,
            "demand_tier": demand.demand_tier(
                priority, blackout | overflow | has_keyword
            ),
            "notes": trim_to_null("notes"),
        }
    )


def resolve_hotels(staged: DataFrame, hotels: DataFrame) -> DataFrame:
    """Look up `hotel_id` and record the match type or failure reason as `resolution`.

    The hotel name is used only when the code is missing, and yields one row per hotel with that
    name. Unpivoting hotels by code and name allows a single equi-join for both cases.
    """
    hotel_lookup = hotels.select(F.col("id").alias("hotel_id"), "code", "name").unpivot(
        "hotel_id", ["code", "name"], "named_by", "label"
    )
    code = trim_to_null("hotel_code")
    name = trim_to_null("hotel_name")
    keyed_rows = staged.withColumns(
        {
            "named_by": first_matching_label(
                {"code": code.isNotNull(), "name": name.isNotNull()}
            ),
            "label": F.coalesce(code, name),
        }
    )
    match_type = F.col("named_by")
    failure_reason = first_matching_label(
        {"unknown_code": match_type == "code", "unknown_name": match_type == "name"},
        "not_given",
    )
    return keyed_rows.join(hotel_lookup, ["named_by", "label"], "left").select(
        *staged.columns,
        "hotel_id",
        F.when(F.col("hotel_id").isNotNull(), match_type)
        .otherwise(failure_reason)
        .alias("resolution"),
    )


def validate_staged_rows(staged: DataFrame, hotels: DataFrame) -> DataFrame:
    """Add the events table key and a row-level validation `verdict` to staged rows.

    Raw values are preserved, with the original event code moved to `typed_code`.
    """
    rejection_rules = {
        NO_HOTEL: F.col("hotel_id").isNull(),
        "missing_name": trim_to_null("event_name").isNull(),
        "missing_date": F.col("start_date").isNull() | F.col("end_date").isNull(),
        "priority_overflow": demand.priority_overflows(F.col("priority")),
    }
    return resolve_hotels(staged, hotels).withColumns(
        {
            "event_code": _event_code(),
            "typed_code": F.col("event_code"),
            "verdict": first_matching_label(rejection_rules, ACCEPTED),
        }
    )


def validate_staged_loads(staged: DataFrame, hotels: DataFrame) -> DataFrame:
    """Apply `validate_staged_rows`, then reject all valid rows that share a key within a load.

    Duplicate keys are found first, using only the key columns, to avoid shuffling full rows.
    """
    validated = validate_staged_rows(staged, hotels)
    is_valid = F.col("verdict") == ACCEPTED
    load_key = ["load_id", *EVENTS.key]
    key_counts = (
        validated.filter(is_valid).groupBy(*load_key).agg(F.count("*").alias("copies"))
    )
    duplicate_keys = materialize_with_stats(key_counts.filter(F.col("copies") > 1))
    verdict = first_matching_label(
        {"repeated_key": is_valid & F.col("copies").isNotNull()}, F.col("verdict")
    )
    return (
        validated.join(duplicate_keys, load_key, "left")
        .withColumn("verdict", verdict)
        .drop("copies")
    )


def accepted(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return validated.filter(F.col("verdict") == ACCEPTED)


def select_quarantined_rows(validated: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with their raw values."""
    rejected = validated.filter(F.col("verdict") != ACCEPTED)
    raw_rows = rejected.withColumn("event_code", F.col("typed_code"))
    return raw_rows.select(*STAGING.columns, "hotel_id", "verdict")
