"""Enrich enquiries with hotel, calendar, SLA timer and price columns.

After `deduplicate_enquiries`, each step only adds columns and preserves the rows.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venueloom import policy
from venueloom.functions.dates import add_hours, utc_date
from venueloom.functions.labels import any_of, first_matching_label, is_true
from venueloom.functions.money import adjust_price, adjust_by_percent
from venueloom.schemas import CALENDAR, SLA_POLICIES


def deduplicate_enquiries(enquiries: DataFrame) -> DataFrame:
    """Drop duplicate deliveries, keeping one row per `enquiry_id`."""
    return enquiries.dropDuplicates(["enquiry_id"])


def with_hotel(enquiries: DataFrame, hotels: DataFrame) -> DataFrame:
    """Add `hotel_id` and `city` by exact match on hotel code, or nulls if there is no match."""
    hotel_lookup = hotels.select(
        F.col("code").alias("hotel_code"), F.col("id").alias("hotel_id"), "city"
    )
    return enquiries.join(hotel_lookup, "hotel_code", "left")


def has_hotel_and_date() -> Column:
    """Check that an enquiry has the known hotel and event date needed for a calendar lookup."""
    return F.col("hotel_id").isNotNull() & F.col("event_date").isNotNull()


def with_calendar_day(enquiries: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add the event date's calendar attributes. Missing days default to LOW, both flags false."""
    calendar_days = calendar.drop("source_codes").withColumn("in_calendar", F.lit(True))
    defaults = {"demand_tier": policy.TIERS[0], **CALENDAR.defaults}
    attributes = {
        name: F.when(has_hotel_and_date(), F.coalesce(name, F.lit(defaults[name])))
        for name in defaults
    }
    joined = enquiries.join(calendar_days, list(CALENDAR.key), "left")
    return joined.withColumns(attributes | {"in_calendar": is_true("in_calendar")})


def enrich_enquiries(
    enquiries: DataFrame, hotels: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Add hotel and calendar attributes to enquiries."""
    return with_calendar_day(with_hotel(enquiries, hotels), calendar)


def days_to_event() -> Column:
    return F.datediff("event_date", utc_date("enquired_at"))


def with_sla_window(
    enquiries: DataFrame, windows: Mapping[str, int] = policy.SLA_WINDOWS
) -> DataFrame:
    """Add `days_to_event` and `window_code`; `windows` maps each code to its minimum days."""
    codes_by_days_desc = sorted(windows, key=windows.get, reverse=True)
    window_code = first_matching_label(
        {code: F.col("days_to_event") >= windows[code] for code in codes_by_days_desc}
    )
    return enquiries.withColumn("days_to_event", days_to_event()).withColumn(
        "window_code", window_code
    )


def with_timers(
    enquiries: DataFrame,
    policies: DataFrame,
    windows: Mapping[str, int] = policy.SLA_WINDOWS,
) -> DataFrame:
    """Add SLA timers to enriched enquiries by hotel, tier and window. Blackout days get no hold."""
    expires_at = F.when(~F.col("is_blackout"), add_hours("enquired_at", "hold_hours"))
    joined = with_sla_window(enquiries, windows).join(
        policies, list(SLA_POLICIES.key), "left"
    )
    return joined.withColumn("hold_expires_at", expires_at)


def with_prices(enquiries: DataFrame) -> DataFrame:
    """Add prices to enriched enquiries, applying the day's adjustment, then any allowed discount.

    All prices are null on blackout days. A price that overflows its column is also null, as is the
    total; `price_overflow` distinguishes this from a missing list price.
    """
    is_bookable = ~F.col("is_blackout")
    prices = {}
    for component in policy.PRICE_COMPONENTS:
        price_inputs = (
            F.col(f"{component}_{name}")
            for name in ("base", "adjust_type", "adjust_value")
        )
        prices[f"{component}_price"] = F.when(is_bookable, adjust_price(*price_inputs))
    allowed_discount = F.when(F.col("allow_bot_discount"), F.col("discount_pct"))
    total = adjust_by_percent(
        F.col("fnb_price") + F.col("hall_price"), -F.col("discount_applied")
    )
    operands = {
        f"{component}_price": F.col(f"{component}_base")
        for component in policy.PRICE_COMPONENTS
    }
    operands["total_price"] = F.col("fnb_price") + F.col("hall_price")
    has_overflow = any_of(
        operand.isNotNull() & F.col(name).isNull() for name, operand in operands.items()
    )
    return (
        enquiries.withColumns(prices)
        .withColumn(
            "discount_applied",
            F.when(is_bookable, F.coalesce(allowed_discount, F.lit(0))),
        )
        .withColumn("total_price", total)
        .withColumn("price_overflow", is_true(is_bookable & has_overflow))
    )
