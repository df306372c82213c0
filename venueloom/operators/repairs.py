"""Repairs that make the events and the calendar pass all critical health checks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venueloom.functions.dates import Horizon, is_date_range_reversed
from venueloom.functions.labels import first_matching_label
from venueloom.operators.calendar import derive_calendar, fill_gaps
from venueloom.operators.overlaps import resolve_overlaps
from venueloom.schemas import EVENTS
from venueloom.session import checkpoint_to_scratch


def with_removal_reason(events: DataFrame, hotels: DataFrame) -> DataFrame:
    """Add each event's removal `reason`, if any, and the ID of the event it is `displaced_by`."""
    known_hotels = hotels.select(
        F.col("id").alias("hotel_id"), F.lit(True).alias("known")
    )
    removal_rules = {
        "missing_hotel": F.col("hotel_id").isNull(),
        "unknown_hotel": F.col("known").isNull(),
        "reversed_range": is_date_range_reversed(),
        "overlap": F.col("displaced_by").isNotNull(),
    }
    return (
        events.join(known_hotels, "hotel_id", "left")
        .join(
            resolve_overlaps(events).select("id", "displaced_by").dropna(), "id", "left"
        )
        .select(
            *EVENTS.columns,
            first_matching_label(removal_rules).alias("reason"),
            "displaced_by"
        )
    )


def removed_events(flagged_events: DataFrame) -> DataFrame:
    return flagged_events.filter(F.col("reason").isNotNull())


def select_repaired_events(flagged_events: DataFrame) -> DataFrame:
    """Return the events without a removal reason, with discounts disabled on blackouts.

    These events do not overlap, so only the blackout event's own discount needs disabling.
    """
    allow_discount = F.when(F.col("is_blackout"), False).otherwise(
        F.col("allow_bot_discount")
    )
    valid_events = flagged_events.filter(F.col("reason").isNull())
    return valid_events.withColumn("allow_bot_discount", allow_discount).select(
        *EVENTS.columns
    )


def build_complete_calendar(
    events: DataFrame, hotels: DataFrame, horizon: Horizon
) -> DataFrame:
    """Derive the calendar from all events and fill each hotel's horizon gaps with default days."""
    derived = checkpoint_to_scratch(derive_calendar(events))
    horizon_rows = fill_gaps(derived, hotels, horizon).drop("is_filler")
    return horizon_rows.unionByName(derived.filter(~horizon.contains("event_date")))
