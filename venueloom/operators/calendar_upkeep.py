"""Incrementally update the stored calendar and reconcile it with its source events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venueloom.functions.dates import Horizon, date_bucket, overlapping_date_buckets
from venueloom.functions.labels import (
    all_matching_labels,
    first_matching_label,
    is_true,
)
from venueloom.operators.calendar import (
    DAY_KEY,
    DAY_INPUT_COLUMNS,
    explode_event_days,
    merge_days,
    outer_join_calendars,
)
from venueloom.operators.events import EVENT_KEY
from venueloom.operators.hot_keys import join_aggregated
from venueloom.schemas import CALENDAR, DAY_ATTRIBUTE_COLUMNS
from venueloom.session import materialize_with_stats

_CALENDAR_INPUT_COLUMNS = ["start_date", "end_date", *DAY_INPUT_COLUMNS]
_BUCKET_DAYS = 32


def explain_days(calendar: DataFrame, events: DataFrame) -> DataFrame:
    """Return one row per calendar day and source code, showing if that event still covers it."""
    sources = calendar.select(
        *DAY_KEY,
        F.col("demand_tier").alias("day_tier"),
        F.explode(F.array_distinct("source_codes")).alias("event_code"),
    ).filter(F.col("event_code").isNotNull())
    covers_day = F.col("event_date").between(F.col("start_date"), F.col("end_date"))
    status = first_matching_label(
        {"unknown": F.col("id").isNull(), "current": covers_day}, "stale"
    )
    return sources.join(events, EVENT_KEY, "left").select(
        *DAY_KEY,
        "event_code",
        status.alias("source_status"),
        F.col("id").alias("event_id"),
        "event_name",
        F.col("demand_tier").alias("event_tier"),
        "day_tier",
        is_true(covers_day & (F.col("demand_tier") == F.col("day_tier"))).alias(
            "explains_tier"
        ),
    )


def _diff_calendars(stored: DataFrame, derived: DataFrame) -> DataFrame:
    return outer_join_calendars(stored, derived).filter(
        ~F.col("stored").eqNullSafe(F.col("derived"))
    )


def drift(stored: DataFrame, derived: DataFrame) -> DataFrame:
    """Return days where the calendars differ, labelled `missing`, `stale` or `changed`."""
    old, new = F.col("stored"), F.col("derived")
    drift_type = first_matching_label(
        {"missing": old.isNull(), "stale": new.isNull()}, "changed"
    )
    changed_columns = all_matching_labels(
        {
            name: ~old[name].eqNullSafe(new[name])
            for name in sorted(DAY_ATTRIBUTE_COLUMNS)
        }
    )
    return _diff_calendars(stored, derived).select(
        *DAY_KEY,
        drift_type.alias("drift"),
        F.when(drift_type == "changed", changed_columns)
        .otherwise(F.array())
        .alias("changed_columns"),
        F.col("stored.demand_tier").alias("stored_tier"),
        F.col("derived.demand_tier").alias("derived_tier"),
    )


def find_affected_days(events: DataFrame, new_versions: DataFrame) -> DataFrame:
    """Return days covered by the old or new version of any event whose calendar inputs changed."""
    calendar_inputs = F.struct(*_CALENDAR_INPUT_COLUMNS)
    changed_events = (
        new_versions.select(*EVENT_KEY, calendar_inputs.alias("new"))
        .join(
            events.select(*EVENT_KEY, calendar_inputs.alias("old")), EVENT_KEY, "left"
        )
        .filter(~F.col("new").eqNullSafe(F.col("old")))
        .select("hotel_id", F.inline(F.array("old", "new")))
    )
    return materialize_with_stats(
        explode_event_days(changed_events).select(DAY_KEY).distinct()
    )


def explode_events_for_days(events: DataFrame, days: DataFrame) -> DataFrame:
    """Generate only the rows of `explode_event_days` that fall on `days`, which must be distinct.

    Events are clipped to their hotel's first and last date in `days` and then joined by date
    bucket, so the cost scales with the number of `days` rather than the total length of all events.
    """
    bound_aggs = F.min("event_date").alias("first_day"), F.max("event_date").alias(
        "last_day"
    )
    hotel_bounds = materialize_with_stats(days.groupBy("hotel_id").agg(*bound_aggs))
    bucketed_days = days.groupBy(
        "hotel_id", date_bucket("event_date", _BUCKET_DAYS).alias("span")
    ).agg(F.collect_list("event_date").alias("dates"))
    start = F.greatest("start_date", "first_day")
    end = F.least("end_date", "last_day")
    candidate_events = events.join(hotel_bounds, "hotel_id").filter(start <= end)
    candidate_events = candidate_events.withColumn(
        "span", F.explode(overlapping_date_buckets(start, end, _BUCKET_DAYS))
    )
    covered_dates = F.filter(
        "dates", lambda day: day.between(F.col("start_date"), F.col("end_date"))
    )
    return join_aggregated(
        candidate_events, bucketed_days, ["hotel_id", "span"], "inner"
    ).select(*events.columns, F.explode(covered_dates).alias("event_date"))


def calendar_changes(
    affected_days: DataFrame,
    old_days: DataFrame,
    events: DataFrame,
    new_versions: DataFrame,
) -> DataFrame:
    """Compute the calendar inserts, updates and deletes from applying `new_versions` to `events`.

    Only `affected_days` (see `find_affected_days`) are recomputed and compared with `old_days`,
    the stored calendar rows for those days.
    """
    unchanged = events.join(new_versions, EVENT_KEY, "left_anti")
    new_events = unchanged.select(*EVENT_KEY, *_CALENDAR_INPUT_COLUMNS).unionByName(
        new_versions.select(*EVENT_KEY, *_CALENDAR_INPUT_COLUMNS)
    )
    new_days = merge_days(explode_events_for_days(new_events, affected_days))
    change_type = first_matching_label(
        {"insert": F.col("stored").isNull(), "delete": F.col("derived").isNull()},
        "update",
    )
    return _diff_calendars(old_days, new_days).select(
        *DAY_KEY, "derived.*", change_type.alias("change_type")
    )


def apply_changes(calendar: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply a change set to the calendar. The operation is idempotent."""
    upserts = changes.filter(F.col("change_type") != "delete").select(*CALENDAR.columns)
    return calendar.join(changes, DAY_KEY, "left_anti").unionByName(upserts)


def find_blackout_discounts(events: DataFrame, horizon: Horizon) -> DataFrame:
    """Return events that allow a discount on a blackout day within the horizon.

    Any one event enables discounts for the whole day, so it may not be the blackout event itself.
    """
    blackout_days = (
        explode_event_days(events.filter("is_blackout"), horizon)
        .select(DAY_KEY)
        .distinct()
    )
    discount_days = explode_event_days(events.filter("allow_bot_discount"), horizon)
    return (
        join_aggregated(discount_days, blackout_days, DAY_KEY, "left_semi")
        .groupBy("id", *EVENT_KEY, is_true("is_blackout").alias("own_blackout"))
        .agg(
            F.count("*").alias("blackout_days"),
            F.min("event_date").alias("first_blackout_date"),
        )
    )


def disable_discounts(events: DataFrame, repairs: DataFrame) -> DataFrame:
    """Return all events, with `allow_bot_discount` set to false where the id is in `repairs`."""
    overrides = repairs.select("id", F.lit(False).alias("repaired_flag"))
    return (
        events.join(overrides, "id", "left")
        .withColumn(
            "allow_bot_discount", F.coalesce("repaired_flag", "allow_bot_discount")
        )
        .select(events.columns)
    )
