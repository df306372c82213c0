"""Jobs that build, refresh and inspect the daily demand calendar."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venueloom.functions.dates import Horizon
from venueloom.operators import calendar, calendar_upkeep, events, screening
from venueloom.plans.demand.events import stage_versions, upsert_demand_events
from venueloom.policy import HORIZON_DAYS, TODAY
from venueloom.schemas import CALENDAR, EVENTS
from venueloom.session import run_concurrently
from venueloom.sources.tables import Source
from venueloom.sources.warehouse import Warehouse


def build_demand_calendar(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    clamp: bool = False,
    keyword_columns: Sequence[str] = screening.PRIORITY_ONLY,
    strict: bool = False,
    paired_adjustments: bool = False,
    max_days: int | None = None,
) -> DataFrame:
    """Run the main job: upsert staged rows into the events, then their days into the calendar.

    Both upserts are idempotent, so an interrupted job can be rerun. `from_events` is false for
    stored days that are no longer covered by any event. See `upsert_demand_events` and
    `rebuild_demand_calendar` for the options.
    """
    source = Source(spark, source_dir)
    output = Warehouse(spark, output_dir)
    merged_events = upsert_demand_events(
        spark,
        source_dir,
        output.root,
        clamp=clamp,
        keyword_columns=keyword_columns,
        strict=strict,
    )
    derived = calendar.derive_calendar(merged_events, paired_adjustments, max_days)
    days = calendar.upsert_days(source.latest(CALENDAR, output), derived)
    from_events = (F.col("merge_action") != "kept").alias("from_events")
    return output.replace(CALENDAR.name, days.select(*CALENDAR.columns, from_events))


def rebuild_demand_calendar(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    paired_adjustments: bool = False,
    max_days: int | None = None,
) -> DataFrame:
    """Overwrite the calendar with days derived from the stored events, removing stale days.

    `paired_adjustments` takes a day's adjustment type and value from the same event instead of
    taking the maximum of each. The job fails if an event is longer than `max_days`.
    """
    source = Source(spark, source_dir)
    output = Warehouse(spark, output_dir)
    derived = calendar.derive_calendar(
        source.latest(EVENTS, output), paired_adjustments, max_days
    )
    return output.replace(CALENDAR.name, derived)


def refresh_demand_calendar(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    paired_adjustments: bool = False,
    max_days: int | None = None,
) -> DataFrame:
    """Upsert the days derived from the stored events into the calendar, keeping all other days."""
    source = Source(spark, source_dir)
    output = Warehouse(spark, output_dir)
    derived = calendar.derive_calendar(
        source.latest(EVENTS, output), paired_adjustments, max_days
    )
    return output.replace(
        CALENDAR.name, calendar.upsert_days(source.latest(CALENDAR, output), derived)
    )


def refresh_calendar_incrementally(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert staged rows into the events, recompute only the affected days and return the changes.

    The first run for an `output_dir` initializes its calendar from the stored events, since the
    stored calendar may have drifted from them. The events are written last, so retrying an
    interrupted run finds the same affected days.
    """
    source = Source(spark, source_dir)
    output = Warehouse(spark, output_dir)
    stored_events = source.latest(EVENTS, output)

    def get_or_create_calendar() -> DataFrame:
        if not output.has(CALENDAR.name):
            output.replace(CALENDAR.name, calendar.derive_calendar(stored_events))
        return output.read(CALENDAR.name, CALENDAR.ddl)

    versions, old_calendar = run_concurrently(
        spark,
        lambda: stage_versions(source.staged, source.hotels, output),
        get_or_create_calendar,
    )
    affected_days = calendar_upkeep.find_affected_days(stored_events, versions)
    old_days = old_calendar.join(affected_days, calendar.DAY_KEY, "left_semi")
    changes = output.replace(
        "calendar_changes",
        calendar_upkeep.calendar_changes(
            affected_days, old_days, stored_events, versions
        ),
    )
    output.replace(CALENDAR.name, calendar_upkeep.apply_changes(old_calendar, changes))
    output.replace(EVENTS.name, events.merge_events(stored_events, versions))
    return changes


def repair_blackout_discounts(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    today: date = TODAY,
    horizon_days: int = HORIZON_DAYS,
    paired_adjustments: bool = False,
) -> DataFrame:
    """Disable discounts on events that cover an upcoming blackout day, and rebuild the calendar.

    Returns the events that were repaired.
    """
    source = Source(spark, source_dir)
    output = Warehouse(spark, output_dir)
    stored_events = source.latest(EVENTS, output)
    violations = calendar_upkeep.find_blackout_discounts(
        stored_events, Horizon(today, horizon_days)
    )
    repairs = output.replace("discount_repairs", violations)
    repaired_events = output.replace(
        EVENTS.name, calendar_upkeep.disable_discounts(stored_events, repairs)
    )
    output.replace(
        CALENDAR.name, calendar.derive_calendar(repaired_events, paired_adjustments)
    )
    return repairs


def dense_calendar(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    today: date = TODAY,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Write a gap-filled calendar for downstream consumers that cannot handle missing days."""
    source = Source(spark, source_dir)
    output = Warehouse(spark, output_dir)
    stored_calendar = source.latest(CALENDAR, output)
    filled = calendar.fill_gaps(
        stored_calendar, source.hotels, Horizon(today, horizon_days)
    )
    return output.replace("dense_calendar", filled)


def calendar_periods(
    spark: SparkSession,
    source_dir: str,
    *,
    today: date = TODAY,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Collapse each hotel's upcoming days into contiguous periods, the form sales staff use."""
    source = Source(spark, source_dir)
    horizon = Horizon(today, horizon_days)
    return calendar.build_periods(
        source.calendar_within(horizon), source.hotels, horizon
    )


def expand_event_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Explode the stored events into one row per event and day, before overlaps are merged."""
    days = calendar.explode_event_days(Source(spark, source_dir).events)
    return days.select(*calendar.DAY_KEY, "event_code", *calendar.DAY_INPUT_COLUMNS)


def explain_calendar_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trace every calendar day to its source events to explain its demand tier."""
    source = Source(spark, source_dir)
    return calendar_upkeep.explain_days(source.calendar, source.events)


def calendar_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the days on which the stored calendar differs from a full rebuild."""
    source = Source(spark, source_dir)
    return calendar_upkeep.drift(
        source.calendar, calendar.derive_calendar(source.events)
    )


def calendar_mixed_adjustments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return days that may be mispriced because events mix amount and percentage adjustments."""
    return calendar.find_mixed_adjustments(Source(spark, source_dir).events)
