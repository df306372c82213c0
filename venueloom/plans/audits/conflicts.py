"""Jobs that help resolve the overlaps and duplicates reported by the health checks."""

from pyspark.sql import DataFrame, SparkSession

from venueloom.operators import overlaps, similarity
from venueloom.operators.audits import filter_known_hotels
from venueloom.sources.tables import Source


def overlap_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster each hotel's transitively overlapping events so they can be resolved together."""
    source = Source(spark, source_dir)
    return filter_known_hotels(overlaps.assign_clusters(source.events), source.hotels)


def resolve_event_overlaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Propose events to keep so that none overlap: blackouts first, then by tier and priority."""
    source = Source(spark, source_dir)
    return filter_known_hotels(overlaps.resolve_overlaps(source.events), source.hotels)


def near_duplicate_events(
    spark: SparkSession, source_dir: str, *, max_days: int = 3, max_edits: int = 2
) -> DataFrame:
    """Return pairs of events that are likely duplicates with a typo in the name or dates."""
    return similarity.near_duplicate_events(
        Source(spark, source_dir).events, max_days, max_edits
    )
