"""Sort order for displaying reports.

Jobs return their rows unsorted, since a global sort costs a shuffle and Parquet does not keep it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DISPLAY_ORDER = {
    "staging_profile": ("hotel_code",),
    "staging_bad_ranges": ("hotel_code", "start_date"),
    "run_demand_runbook": ("item",),
    "audit_report": ("section",),
    "events_bad_ranges": ("hotel_code", "start_date"),
    "events_missing_hotel": ("id",),
    "events_priority_out_of_bounds": ("hotel_code", "start_date"),
    "events_timing_invalid": ("hotel_code", "start_date"),
    "events_exact_duplicates": ("hotel_id", "event_name", "start_date"),
    "events_overlaps": ("hotel_code", "a_start", "b_start"),
    "calendar_monthly": ("hotel_code", "month"),
    "calendar_flagged_without_source": ("hotel_code", "event_date"),
    "calendar_adjust_summary": ("hotel_code",),
    "calendar_blackout_allows_discount": ("hotel_code", "event_date"),
    "calendar_completeness": ("hotel_code",),
    "validate_menus": ("check_no",),
    "package_category_coverage": ("meal_period", "package"),
}


def sort_for_display(job_name: str, result: DataFrame) -> DataFrame:
    """Sort a job's result by its display order, nulls last; return it unchanged if it has none."""
    sort_columns = DISPLAY_ORDER.get(job_name)
    return (
        result.orderBy([F.asc_nulls_last(name) for name in sort_columns])
        if sort_columns
        else result
    )
