"""Monthly partitioning of hotel-day tables, so that date filters can use partition pruning."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venueloom.functions.dates import Horizon

MONTH_COLUMN = "event_month"

# Months are clamped to this range, so a mistyped year cannot create thousands of partitions.
_FIRST = date(2000, 1, 1)
_LAST = date(2099, 12, 1)


def to_partition_month(date_col: Column) -> Column:
    return F.least(F.greatest(F.trunc(date_col, "month"), F.lit(_FIRST)), F.lit(_LAST))


def rebalance_by_month(df: DataFrame) -> DataFrame:
    """Add `MONTH_COLUMN`, rebalance on it and sort within partitions for writing.

    Rebalancing splits a skewed month across tasks, as range partitioning would, but without
    recomputing the input to sample it.
    """
    return (
        df.withColumn(MONTH_COLUMN, to_partition_month(F.col("event_date")))
        .hint("rebalance", MONTH_COLUMN)
        .sortWithinPartitions(MONTH_COLUMN, "hotel_id", "event_date")
    )


def partition_filter_for_horizon(horizon: Horizon) -> Column:
    """Build a filter for the month partitions that overlap `horizon`."""
    return F.col(MONTH_COLUMN).between(
        to_partition_month(F.lit(horizon.today)),
        to_partition_month(F.lit(horizon.last_day)),
    )


def partition_filter_for_days(df: DataFrame) -> Column:
    """Build a filter for the month partitions (at most 1,200) covering each `event_date` in `df`."""
    months = df.select(to_partition_month(F.col("event_date"))).distinct().collect()
    return F.col(MONTH_COLUMN).isin([month for (month,) in months])
