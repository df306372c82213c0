"""Individual steps of the quoting pipeline, each run over all enquiries."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venueloom.operators import alternates, enquiries, halls, holds, quotes
from venueloom.policy import NOW, SLA_WINDOWS
from venueloom.sources.tables import Source


def _load_enriched_enquiries(source: Source) -> DataFrame:
    return enquiries.enrich_enquiries(
        enquiries.deduplicate_enquiries(source.enquiries),
        source.hotels,
        source.calendar,
    )


def _load_priced_enquiries(source: Source) -> DataFrame:
    return enquiries.with_prices(
        _load_enriched_enquiries(source).filter(enquiries.has_hotel_and_date())
    )


def lookup_demand_tier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Look up the demand tier and calendar flags for each enquiry's hotel and event date."""
    return _load_enriched_enquiries(Source(spark, source_dir)).select(
        "enquiry_id",
        "hotel_id",
        "event_date",
        "demand_tier",
        "is_blackout",
        "allow_bot_discount",
        "in_calendar",
    )


def match_halls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank the halls that meet each enquiry's capacity and seating style, closest fit first."""
    source = Source(spark, source_dir)
    enquiries_df = enquiries.with_hotel(
        enquiries.deduplicate_enquiries(source.enquiries), source.hotels
    )
    return halls.rank_fitting_halls(enquiries_df, source.halls)


def allocate_halls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allocate halls in enquiry order, without double-booking a date and meal period."""
    source = Source(spark, source_dir)
    return halls.allocate(
        _load_enriched_enquiries(source).filter(~F.col("is_blackout")), source.halls
    )


def suggest_alternates(
    spark: SparkSession, source_dir: str, *, days: int = 3, count: int = 3
) -> DataFrame:
    """Suggest the nearest dates and sister hotels when no hall fits or the date is blacked out."""
    source = Source(spark, source_dir)
    best_fit_df = halls.with_tightest_hall(
        _load_enriched_enquiries(source), source.halls
    )
    return alternates.suggest_alternates(
        best_fit_df, source.hotels, source.halls, source.calendar, days, count
    )


def attach_sla_policy(
    spark: SparkSession,
    source_dir: str,
    *,
    sla_windows: Mapping[str, int] = SLA_WINDOWS
) -> DataFrame:
    """Return each enquiry's days-to-event window, SLA timers and hold expiry time."""
    source = Source(spark, source_dir)
    return enquiries.with_timers(
        _load_enriched_enquiries(source), source.sla_policies, sla_windows
    ).select(
        "enquiry_id",
        "days_to_event",
        "window_code",
        "demand_tier",
        "hold_hours",
        "extension_hours",
        "approval_hours",
        "hold_expires_at",
    )


def sla_policy_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each hotel's missing hold timers and the number of quotes lost to each gap."""
    source = Source(spark, source_dir)
    reference_tables = (
        source.hotels,
        source.halls,
        source.calendar,
        source.sla_policies,
    )
    responses_df = quotes.answer(
        enquiries.deduplicate_enquiries(source.enquiries), *reference_tables
    )
    return quotes.find_policy_gaps(source.hotels, source.sla_policies, responses_df)


def price_quotes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each enquiry's F&B, hall and total price. Blackout dates are not priced."""
    return _load_priced_enquiries(Source(spark, source_dir)).select(
        "enquiry_id",
        F.col("is_blackout").alias("blocked"),
        "fnb_price",
        "hall_price",
        "discount_applied",
        "total_price",
        "price_overflow",
    )


def hold_outcomes(
    spark: SparkSession, source_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Classify each hold as confirmed, cancelled, expired or still open."""
    source = Source(spark, source_dir)
    holds_df = holds.select_holds(
        enquiries.with_timers(_load_enriched_enquiries(source), source.sla_policies)
    )
    return holds.with_outcome(holds_df, now).select(
        "enquiry_id", "extended", "deadline", "outcome", "closed_at"
    )


def quote_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up monthly quotes, pricing uplift and declined business by hotel, city and chain."""
    return quotes.compute_monthly_totals(
        _load_priced_enquiries(Source(spark, source_dir))
    )
