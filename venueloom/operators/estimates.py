"""Approximate distinct callers and lead times. A hot hotel key costs only one sketch per task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venueloom.functions.dates import utc_date
from venueloom.operators.enquiries import days_to_event, has_hotel_and_date

# 2^14 hashes per sketch: exact up to 16,384 callers, with a standard error of 0.8% above that.
_SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
_QUANTILES = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}


def estimate_distinct_callers(enquiries: DataFrame, hotels: DataFrame) -> DataFrame:
    """Count enquiries and estimate distinct callers by hotel and month; nulls mark rollup rows.

    Sketches are built once per hotel and month, then unioned for the rollups. A theta sketch
    retains the smallest hashes, so estimates do not depend on row order.
    """
    sketch = F.theta_sketch_agg("caller_id", _SKETCH_BITS)
    monthly_sketches = (
        enquiries.filter(F.col("caller_id").isNotNull())
        .groupBy("hotel_code", F.trunc(utc_date("enquired_at"), "month").alias("month"))
        .agg(F.count("*").alias("enquiries"), sketch.alias("sketch"))
        .join(hotels, F.col("hotel_code") == F.col("code"), "left_semi")
    )
    return monthly_sketches.cube("hotel_code", "month").agg(
        F.sum("enquiries").alias("enquiry_count"),
        F.theta_sketch_estimate(F.theta_union_agg("sketch", _SKETCH_BITS)).alias(
            "callers"
        ),
    )


def estimate_lead_time_quantiles(enquiries: DataFrame) -> DataFrame:
    """Estimate quantiles of the days from enquiry to event, by city and demand tier."""
    quantiles = F.percentile_approx(
        days_to_event(), list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        enquiries.filter(has_hotel_and_date() & (days_to_event() >= 0))
        .groupBy("city", "demand_tier")
        .agg(
            F.count("*").alias("enquiry_count"),
            *[quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)],
        )
    )
