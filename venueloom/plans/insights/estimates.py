"""Approximate enquiry statistics."""

from pyspark.sql import DataFrame, SparkSession

from venueloom.operators import estimates
from venueloom.operators.enquiries import deduplicate_enquiries, enrich_enquiries
from venueloom.sources.tables import Source


def approx_distinct_callers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate distinct caller counts per hotel and chain-wide, by month and overall."""
    source = Source(spark, source_dir)
    return estimates.estimate_distinct_callers(
        deduplicate_enquiries(source.enquiries), source.hotels
    )


def approx_lead_time_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate lead time quantiles per city and tier, to help tune the days-to-event windows."""
    source = Source(spark, source_dir)
    enquiries = enrich_enquiries(
        deduplicate_enquiries(source.enquiries), source.hotels, source.calendar
    )
    return estimates.estimate_lead_time_quantiles(enquiries)
