"""The eleven event and calendar health checks, as individual jobs and as a combined report."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venueloom.functions.dates import Horizon
from venueloom.operators import audits
from venueloom.operators.reports import count_rows_per_table
from venueloom.policy import HORIZON_DAYS, PRIORITY_BOUNDS, TIMINGS, TODAY
from venueloom.sources.tables import Source
from venueloom.sources.warehouse import Warehouse

AUDIT_SUMMARY = "audit_summary"

# Sections whose findings must be resolved before the calendar is used for quoting.
CRITICAL_SECTIONS = (
    "A1_events_bad_ranges",
    "A2_events_missing_hotel",
    "A6_events_overlaps",
    "B2_calendar_flagged_without_source",
    "B4_calendar_blackout_allows_discount",
    "B5_calendar_completeness",
)


def build_audit_sections(
    events: DataFrame,
    calendar: DataFrame,
    hotels: DataFrame,
    horizon: Horizon,
    timings: Sequence[str] = TIMINGS,
    for_summary_only: bool = False,
) -> dict[str, DataFrame]:
    """Return each check's result keyed by section label: A for events, B for the calendar.

    With `for_summary_only`, overlapping pairs are counted instead of listed.
    """
    check_overlaps = audits.overlap_counts if for_summary_only else audits.overlaps
    calendar_inputs = (calendar, hotels, horizon)
    return {
        "A1_events_bad_ranges": audits.bad_ranges(events, hotels),
        "A2_events_missing_hotel": audits.missing_hotel(events),
        "A3_events_priority_out_of_bounds": audits.find_out_of_bounds_priorities(
            events, hotels
        ),
        "A4_events_timing_invalid": audits.find_invalid_timings(
            events, hotels, timings
        ),
        "A5_events_exact_duplicates": audits.find_exact_duplicates(events),
        "A6_events_overlaps": check_overlaps(events, hotels),
        "B1_calendar_monthly": audits.summarize_by_month(*calendar_inputs),
        "B2_calendar_flagged_without_source": audits.find_flagged_days_without_source(
            *calendar_inputs
        ),
        "B3_calendar_adjust_summary": audits.summarize_adjustments(*calendar_inputs),
        "B4_calendar_blackout_allows_discount": audits.find_discountable_blackouts(
            *calendar_inputs
        ),
        "B5_calendar_completeness": audits.summarize_completeness(*calendar_inputs),
    }


def summarize_sections(sections: Mapping[str, DataFrame]) -> DataFrame:
    """Return each section's row count, number of actionable findings and `critical` flag."""
    finding_conditions = {
        "B1_calendar_monthly": F.lit(False),
        "B3_calendar_adjust_summary": F.lit(False),
        "B5_calendar_completeness": F.col("missing_days") > 0,
    }
    counts = count_rows_per_table(sections, "section", finding_conditions)
    return counts.withColumn("critical", F.col("section").isin(*CRITICAL_SECTIONS))


def audit_report(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    today: date = TODAY,
    horizon_days: int = HORIZON_DAYS,
    timings: Sequence[str] = TIMINGS,
) -> DataFrame:
    """Run all health checks, write each result as a table, and write and return the summary."""
    source = Source(spark, source_dir)
    output = Warehouse(spark, output_dir)
    horizon = Horizon(today, horizon_days)
    days = source.calendar_within(horizon)
    sections = build_audit_sections(
        source.events, days, source.hotels, horizon, timings
    )
    labelled_sections = {
        name: df.select(F.lit(name).alias("section"), "*")
        for name, df in sections.items()
    }
    return output.replace(
        AUDIT_SUMMARY, summarize_sections(output.replace_all(labelled_sections))
    )


def events_bad_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return events that start after they end and therefore produce no calendar days."""
    source = Source(spark, source_dir)
    return audits.bad_ranges(source.events, source.hotels)


def events_missing_hotel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return events that have no hotel."""
    return audits.missing_hotel(Source(spark, source_dir).events)


def events_priority_out_of_bounds(
    spark: SparkSession, source_dir: str, *, bounds: tuple[int, int] = PRIORITY_BOUNDS
) -> DataFrame:
    """Return events with an out-of-range priority, often caused by a sheet value such as `7.5`."""
    source = Source(spark, source_dir)
    return audits.find_out_of_bounds_priorities(source.events, source.hotels, bounds)


def events_timing_invalid(
    spark: SparkSession, source_dir: str, *, timings: Sequence[str] = TIMINGS
) -> DataFrame:
    """Return events whose timing is free text rather than one of the allowed tags."""
    source = Source(spark, source_dir)
    return audits.find_invalid_timings(source.events, source.hotels, timings)


def events_exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return events duplicated within a hotel under different codes."""
    return audits.find_exact_duplicates(Source(spark, source_dir).events)


def events_overlaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return same-hotel event pairs that overlap, causing their terms to be merged on those days."""
    source = Source(spark, source_dir)
    return audits.overlaps(source.events, source.hotels)


def _load_calendar_inputs(
    spark: SparkSession, source_dir: str, today: date, horizon_days: int
) -> tuple[DataFrame, DataFrame, Horizon]:
    """Load the inputs of a calendar check: the days in the horizon, the hotels and the horizon."""
    source = Source(spark, source_dir)
    horizon = Horizon(today, horizon_days)
    return source.calendar_within(horizon), source.hotels, horizon


def calendar_monthly(
    spark: SparkSession,
    source_dir: str,
    *,
    today: date = TODAY,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Summarize upcoming days by tier and blackout status for each hotel and month."""
    return audits.summarize_by_month(
        *_load_calendar_inputs(spark, source_dir, today, horizon_days)
    )


def calendar_flagged_without_source(
    spark: SparkSession,
    source_dir: str,
    *,
    today: date = TODAY,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Return upcoming blackout or elevated-demand days that have no source event."""
    return audits.find_flagged_days_without_source(
        *_load_calendar_inputs(spark, source_dir, today, horizon_days)
    )


def calendar_price_adjustments(
    spark: SparkSession,
    source_dir: str,
    *,
    today: date = TODAY,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Return every upcoming day with its hotel details and whether it has a price adjustment."""
    source = Source(spark, source_dir)
    days = source.calendar_within(Horizon(today, horizon_days))
    return audits.flag_adjusted_days(audits.with_hotel_details(days, source.hotels))


def calendar_adjust_summary(
    spark: SparkSession,
    source_dir: str,
    *,
    today: date = TODAY,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Count each hotel's upcoming days that have a price adjustment."""
    return audits.summarize_adjustments(
        *_load_calendar_inputs(spark, source_dir, today, horizon_days)
    )


def calendar_blackout_allows_discount(
    spark: SparkSession,
    source_dir: str,
    *,
    today: date = TODAY,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Return upcoming blackout days that allow a discount; fix with `repair_blackout_discounts`."""
    return audits.find_discountable_blackouts(
        *_load_calendar_inputs(spark, source_dir, today, horizon_days)
    )


def calendar_completeness(
    spark: SparkSession,
    source_dir: str,
    *,
    today: date = TODAY,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Count each hotel's present and missing upcoming dates; `dense_calendar` fills the gaps."""
    return audits.summarize_completeness(
        *_load_calendar_inputs(spark, source_dir, today, horizon_days)
    )
