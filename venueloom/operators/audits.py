"""Data quality checks for the stored events and calendar.

Checks filter or aggregate before joining to hotels, so that only their results reach the join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venueloom import policy
from venueloom.functions.dates import Horizon, is_date_range_reversed
from venueloom.functions.labels import any_of, is_true
from venueloom.operators.overlaps import count_overlapping_pairs, find_overlapping_pairs
from venueloom.operators.reports import ROW_WEIGHT_COL

HOTEL_DETAIL_COLUMNS = ("hotel_code", "hotel_name", "city")


def select_hotel_details(hotels: DataFrame) -> DataFrame:
    """Select the hotel id, code, name and city, renamed to match the other tables."""
    return hotels.select("id", "code", "name", "city").toDF(
        "hotel_id", *HOTEL_DETAIL_COLUMNS
    )


def with_hotel_details(df: DataFrame, hotels: DataFrame) -> DataFrame:
    """Append the hotel's code, name and city, dropping rows with no matching hotel."""
    return df.join(select_hotel_details(hotels), "hotel_id").select(
        *df.columns, *HOTEL_DETAIL_COLUMNS
    )


def filter_known_hotels(df: DataFrame, hotels: DataFrame) -> DataFrame:
    return df.join(select_hotel_details(hotels), "hotel_id", "left_semi").select(
        df.columns
    )


def filter_to_horizon(calendar: DataFrame, horizon: Horizon) -> DataFrame:
    return calendar.filter(horizon.contains("event_date"))


def bad_ranges(events: DataFrame, hotels: DataFrame) -> DataFrame:
    """Return events that start after they end and therefore produce no calendar rows."""
    return with_hotel_details(events.filter(is_date_range_reversed()), hotels)


def missing_hotel(events: DataFrame) -> DataFrame:
    """Return events with a null hotel id."""
    return events.filter(F.col("hotel_id").isNull())


def find_out_of_bounds_priorities(
    events: DataFrame,
    hotels: DataFrame,
    bounds: tuple[int, int] = policy.PRIORITY_BOUNDS,
) -> DataFrame:
    """Return events with a non-null priority outside `bounds`."""
    return with_hotel_details(
        events.filter(~F.col("priority").between(*bounds)), hotels
    )


def find_invalid_timings(
    events: DataFrame, hotels: DataFrame, timings: Sequence[str] = policy.TIMINGS
) -> DataFrame:
    """Return events with a non-null timing that is not in `timings` (case-insensitive)."""
    is_allowed = F.upper("timing").isin([timing.upper() for timing in timings])
    return with_hotel_details(
        events.filter(F.col("timing").isNotNull() & ~is_allowed), hotels
    )


def find_exact_duplicates(events: DataFrame) -> DataFrame:
    """Return one row per group of events with the same hotel, name, dates and timing."""
    timing_key = F.coalesce(F.upper("timing"), F.lit("")).alias("timing_key")
    return (
        events.groupBy("hotel_id", "event_name", "start_date", "end_date", timing_key)
        .agg(F.count("*").alias("dup_count"), F.min("id").alias("sample_id"))
        .filter(F.col("dup_count") > 1)
    )


def overlaps(events: DataFrame, hotels: DataFrame) -> DataFrame:
    """Return pairs of events at the same hotel with overlapping date ranges."""
    # Pairs can far outnumber events, so this check joins to hotels first.
    return find_overlapping_pairs(
        with_hotel_details(events, hotels), carry=["hotel_code"]
    )


def overlap_counts(events: DataFrame, hotels: DataFrame) -> DataFrame:
    """Count overlapping event pairs. Use instead of `overlaps` when only the count is needed."""
    counts = count_overlapping_pairs(events).filter(F.col("pairs") > 0)
    return filter_known_hotels(counts, hotels).withColumnRenamed(
        "pairs", ROW_WEIGHT_COL
    )


def summarize_by_month(
    calendar: DataFrame, hotels: DataFrame, horizon: Horizon
) -> DataFrame:
    """Count days per tier, blackout days and total days by hotel and month within the horizon."""
    days_per_tier = [
        F.count_if(F.col("demand_tier") == tier).alias(f"days_{tier.lower()}")
        for tier in reversed(policy.TIERS)
    ]
    monthly_counts = (
        filter_to_horizon(calendar, horizon)
        .groupBy("hotel_id", F.trunc("event_date", "month").alias("month"))
        .agg(
            *days_per_tier,
            F.count_if("is_blackout").alias("days_blackout"),
            F.count("*").alias("days_total"),
        )
    )
    return select_hotel_details(hotels).join(monthly_counts, "hotel_id")


def find_flagged_days_without_source(
    calendar: DataFrame, hotels: DataFrame, horizon: Horizon
) -> DataFrame:
    """Return blackout or elevated-demand days in the horizon that have no source event codes."""
    is_flagged = F.col("is_blackout") | (F.col("demand_tier") != policy.TIERS[0])
    has_source = is_true(F.array_size("source_codes") > 0)
    return with_hotel_details(
        filter_to_horizon(calendar, horizon).filter(is_flagged & ~has_source), hotels
    )


def flag_adjusted_days(calendar: DataFrame) -> DataFrame:
    """Add `has_adjust`: whether the day has a non-zero price adjustment of a recognized type."""
    is_adjusted = any_of(
        F.col(f"{component}_adjust_type").isin(*policy.ADJUST_TYPE_ALIASES)
        & (F.col(f"{component}_adjust_value") != 0)
        for component in policy.PRICE_COMPONENTS
    )
    return calendar.withColumn("has_adjust", is_true(is_adjusted))


def summarize_adjustments(
    calendar: DataFrame, hotels: DataFrame, horizon: Horizon
) -> DataFrame:
    """Count price-adjusted days and total days per hotel within the horizon."""
    totals = (
        flag_adjusted_days(filter_to_horizon(calendar, horizon))
        .groupBy("hotel_id")
        .agg(
            F.count_if("has_adjust").alias("adjusted_days"),
            F.count("*").alias("total_days"),
        )
    )
    return select_hotel_details(hotels).join(totals, "hotel_id")


def find_discountable_blackouts(
    calendar: DataFrame, hotels: DataFrame, horizon: Horizon
) -> DataFrame:
    """Return blackout days in the horizon on which discounts are not explicitly disabled."""
    is_discountable_blackout = F.col("is_blackout") & ~F.col(
        "allow_bot_discount"
    ).eqNullSafe(False)
    return with_hotel_details(
        filter_to_horizon(calendar, horizon).filter(is_discountable_blackout), hotels
    )


def summarize_completeness(
    calendar: DataFrame, hotels: DataFrame, horizon: Horizon
) -> DataFrame:
    """Count present, expected and missing calendar days per hotel within the horizon."""
    day_counts = filter_to_horizon(calendar, horizon).groupBy("hotel_id").count()
    days_present = F.coalesce("count", F.lit(0))
    return (
        select_hotel_details(hotels)
        .join(day_counts, "hotel_id", "left")
        .select(
            *HOTEL_DETAIL_COLUMNS,
            days_present.alias("days_present"),
            F.lit(horizon.date_count).alias("expected_days"),
            (horizon.date_count - days_present).alias("missing_days"),
        )
    )
