"""Exact decimal price arithmetic, rounded once to cents with ties away from zero.

A price that overflows its column becomes null, so that one outlier cannot fail a whole job.
`operators.enquiries.with_prices` flags the overflow.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_TYPE = "decimal(18,2)"


def adjust_by_percent(amount: Column, percent: Column) -> Column:
    """Increase an amount by a percentage, or decrease it if the percentage is negative."""
    # Work in cents to avoid a decimal division, which would make Spark lose precision.
    cents = F.round(amount * (percent + 100))
    return (cents * F.lit(Decimal("0.01"))).try_cast(PRICE_TYPE)


def adjust_price(
    base_price: Column, adjust_type: Column, adjust_value: Column
) -> Column:
    """Apply a day's adjustment to a base price. An unknown type or null value is a no-op."""
    value = F.coalesce(adjust_value, F.lit(0))
    return (
        F.when(adjust_type == "PCT", adjust_by_percent(base_price, value))
        .when(adjust_type == "ABS", (base_price + value).try_cast(PRICE_TYPE))
        .otherwise(base_price.try_cast(PRICE_TYPE))
    )
