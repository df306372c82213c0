"""Upsert loads into the events table and reclassify the demand tiers of stored events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venueloom.functions import demand
from venueloom.functions.labels import first_matching_label, is_true, alias_columns
from venueloom.operators.screening import (
    ACCEPTED,
    NO_HOTEL,
    PRIORITY_ONLY,
    clean_events,
)
from venueloom.schemas import EVENT_SHEET, EVENT_ATTRIBUTE_COLUMNS, EVENTS

EVENT_KEY = list(EVENTS.key)
ARRIVAL_ORDER = ("loaded_at", "row_id")
LOAD_ORDER = ("load_started_at", "load_id")

_NUM_ID_BUCKETS = 65_536


def get_latest_versions(
    accepted: DataFrame,
    order: Sequence[str] = ARRIVAL_ORDER,
    keyword_columns: Sequence[str] = PRIORITY_ONLY,
) -> DataFrame:
    """Return the latest accepted row per event, cleaned, with its row count and first load.

    Uses an aggregate rather than a window so hot keys are partially aggregated before the shuffle.
    """
    sheet_attributes = [
        name for name in EVENT_ATTRIBUTE_COLUMNS if name in EVENT_SHEET.columns
    ]
    version = F.struct("row_id", "loaded_at", *sheet_attributes)
    sort_key = F.struct(*order)
    event_stats = {
        "first_loaded_at": F.min("loaded_at"),
        "first_load_id": F.min_by("load_id", sort_key),
        "accepted_rows": F.count("*"),
    }
    return (
        accepted.groupBy(EVENT_KEY)
        .agg(F.max_by(version, sort_key).alias("version"), *alias_columns(event_stats))
        .select(*EVENT_KEY, "version.*", *event_stats)
        .transform(clean_events, keyword_columns)
        .drop("priority_overflow")
    )


def _generate_id(stored: DataFrame) -> Column:
    """Generate unique, deterministic surrogate ids for new keys, above the maximum stored id.

    Keys are hashed into buckets, and bucket n assigns every 65,536th id starting at offset n. This
    avoids a global sort and a second pass, but ids are not consecutive.
    """
    max_id = stored.select(F.coalesce(F.max("id"), F.lit(0))).scalar()
    bucket = F.pmod(F.xxhash64(*EVENT_KEY), _NUM_ID_BUCKETS)
    row_number = (
        F.row_number().over(Window.partitionBy(bucket).orderBy(EVENT_KEY)).cast("long")
    )
    return max_id + (row_number - 1) * _NUM_ID_BUCKETS + bucket + 1


def merge_events(stored: DataFrame, versions: DataFrame) -> DataFrame:
    """Upsert the output of `get_latest_versions` into the stored events by hotel and event code.

    An update overwrites every attribute, even with nulls, but preserves `id` and `created_at`.
    The merge is idempotent and never deletes rows. `merge_action` and `stored_id` record the
    outcome for each event.

    Stored rows go through a single join, with no shuffle if the versions are small enough to
    broadcast. Detecting new keys reads only the stored keys, and only new keys are assigned ids.
    """
    attributes = F.struct(*EVENT_ATTRIBUTE_COLUMNS, "updated_at")
    incoming = versions.withColumnRenamed("loaded_at", "updated_at")
    merge_action = first_matching_label({"updated": F.col("offer").isNotNull()}, "kept")
    existing = (
        stored.join(
            incoming.select(*EVENT_KEY, attributes.alias("offer")), EVENT_KEY, "left"
        )
        .withColumns(
            {"terms": F.coalesce("offer", attributes), "merge_action": merge_action}
        )
        .select(
            "id",
            *EVENT_KEY,
            "terms.*",
            "created_at",
            F.col("id").alias("stored_id"),
            "merge_action",
        )
    )
    inserted = incoming.join(stored, EVENT_KEY, "left_anti").withColumns(
        {
            "id": _generate_id(stored),
            "created_at": F.col("first_loaded_at"),
            "stored_id": F.lit(None),
            "merge_action": F.lit("inserted"),
        }
    )
    columns = [*EVENTS.columns, "stored_id", "merge_action"]
    return existing.select(columns).unionByName(inserted.select(columns))


def find_key_collisions(
    stored: DataFrame, valid_rows: DataFrame, min_days_apart: int
) -> DataFrame:
    """Return event keys whose stored and staged start dates are too far apart to be one event.

    An event without a code is keyed by name, so next year's festival overwrites this year's, or
    both are rejected if they arrive in the same load.
    """
    occurrences = valid_rows.select(*EVENT_KEY, "start_date", "row_id").unionByName(
        stored.dropna(subset=EVENT_KEY).select(*EVENT_KEY, "start_date", "id"),
        allowMissingColumns=True,
    )
    return (
        occurrences.groupBy(EVENT_KEY)
        .agg(
            F.min("start_date").alias("first_start"),
            F.max("start_date").alias("last_start"),
            F.count("row_id").alias("staged_rows"),
            F.max("id").alias("stored_id"),
        )
        .filter(F.datediff("last_start", "first_start") >= min_days_apart)
    )


def is_fatal_row() -> Column:
    """Check whether a screened row fails its entire load. Rows without a hotel are only dropped."""
    return ~F.col("verdict").isin(ACCEPTED, NO_HOTEL)


def validate_loads(
    staged: DataFrame, resolved: DataFrame, quarantined: DataFrame
) -> DataFrame:
    """Return one row per load with its row counts, start time and status (applied or refused).

    `resolved` has one row per staged row and hotel; `quarantined` is the rejected subset.
    """
    load_stats = staged.groupBy("load_id").agg(
        F.count("*").alias("staged_rows"), F.min("loaded_at").alias("load_started_at")
    )
    rejection_counts = quarantined.groupBy("load_id").agg(
        F.count("*").alias("refused"),
        F.count_if(F.col("verdict") == NO_HOTEL).alias("dropped_rows"),
        F.count_distinct(F.when(is_fatal_row(), F.col("row_id"))).alias(
            "offending_rows"
        ),
    )
    return (
        load_stats.join(resolved.groupBy("load_id").count(), "load_id")
        .join(rejection_counts, "load_id", "left")
        .fillna(0, ["refused", "dropped_rows", "offending_rows"])
        .select(
            "load_id",
            first_matching_label(
                {"refused": F.col("offending_rows") > 0}, "applied"
            ).alias("status"),
            "staged_rows",
            "dropped_rows",
            "offending_rows",
            (F.col("count") - F.col("refused")).alias("accepted_rows"),
            "load_started_at",
        )
    )


def filter_applied_loads(accepted: DataFrame, loads: DataFrame) -> DataFrame:
    """Return the accepted rows of applied loads, with the `LOAD_ORDER` columns for merging."""
    return accepted.join(
        loads.filter(F.col("status") == "applied").select(*LOAD_ORDER), "load_id"
    )


def with_upsert_counts(
    loads: DataFrame, versions: DataFrame, stored: DataFrame
) -> DataFrame:
    """Add `inserted` and `updated` event counts to each load.

    A new event counts as an insert for the first applied load that contains it; every other
    accepted row of an applied load counts as an update.
    """
    new_events = versions.join(stored, EVENT_KEY, "left_anti")
    insert_counts = new_events.groupBy(F.col("first_load_id").alias("load_id")).count()
    inserted_count = F.coalesce("count", F.lit(0))
    merged_count = F.when(
        F.col("status") == "applied", F.col("accepted_rows")
    ).otherwise(0)
    return (
        loads.join(insert_counts, "load_id", "left")
        .withColumns(
            {"inserted": inserted_count, "updated": merged_count - inserted_count}
        )
        .drop("load_started_at", "accepted_rows", "count")
    )


def _with_keyword_tier(events: DataFrame) -> DataFrame:
    override_reason = first_matching_label(
        {
            "blackout": is_true("is_blackout"),
            "priority_keyword": demand.has_top_tier_keyword("priority_raw"),
            "timing_keyword": demand.has_top_tier_keyword("timing"),
            "name_keyword": demand.has_top_tier_keyword("event_name"),
        }
    )
    return events.withColumns(
        {
            "new_tier": demand.demand_tier(
                F.col("priority"), override_reason.isNotNull()
            ),
            "reason": F.coalesce(override_reason, F.lit("priority_band")),
        }
    )


def retier_events(events: DataFrame) -> DataFrame:
    """Recompute demand tiers so that a keyword in the timing or name also forces the top tier."""
    reclassified = _with_keyword_tier(events)
    return reclassified.withColumn("demand_tier", F.col("new_tier")).select(
        events.columns
    )


def find_tier_changes(events: DataFrame) -> DataFrame:
    """Return the events whose tier `retier_events` would change, with the reason."""
    return (
        _with_keyword_tier(events)
        .filter(F.col("new_tier") != F.col("demand_tier"))
        .select(
            "id",
            *EVENT_KEY,
            F.col("demand_tier").alias("old_tier"),
            "new_tier",
            "reason",
        )
    )
