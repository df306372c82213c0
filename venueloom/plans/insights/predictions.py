"""Train the models and score unseen rows."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from venueloom.models.confirmation import predict_confirmation_probability
from venueloom.models.enquiry_volume import forecast_volume
from venueloom.models.event_tier import suggest_tiers
from venueloom.models.seasons import segment_by_seasonality
from venueloom.operators.enquiries import deduplicate_enquiries, with_hotel
from venueloom.sources.tables import Source


def suggest_event_tier(
    spark: SparkSession,
    source_dir: str,
    *,
    train_before: datetime = datetime(2025, 3, 1, tzinfo=UTC),
) -> DataFrame:
    """Train on older events and predict the tier of newer ones, to catch mistyped priorities."""
    return suggest_tiers(Source(spark, source_dir).events, train_before)


def predict_hold_confirmation(
    spark: SparkSession,
    source_dir: str,
    *,
    train_before: datetime = datetime(2025, 6, 1, tzinfo=UTC),
) -> DataFrame:
    """Predict each recent enquiry's confirmation probability, so staff can prioritize calls."""
    return predict_confirmation_probability(
        Source(spark, source_dir).enquiries, train_before
    )


def forecast_enquiry_volume(
    spark: SparkSession,
    source_dir: str,
    *,
    first_week: date = date(2025, 7, 7),
    history_weeks: int = 79,
    weeks_ahead: int = 12,
) -> DataFrame:
    """Forecast weekly enquiry volume per hotel from `first_week` onward, alongside the actuals."""
    source = Source(spark, source_dir)
    enquiries = with_hotel(deduplicate_enquiries(source.enquiries), source.hotels)
    return forecast_volume(
        enquiries, source.hotels, first_week, history_weeks, weeks_ahead
    )


def cluster_hotels_by_season(
    spark: SparkSession, source_dir: str, *, segments: int = 4, seed: int = 7
) -> DataFrame:
    """Cluster hotels by monthly demand seasonality to find segments that could share policies."""
    source = Source(spark, source_dir)
    return segment_by_seasonality(source.calendar, source.hotels, segments, seed)
