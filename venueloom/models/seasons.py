"""Cluster hotels by the monthly distribution of their high-demand days."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venueloom import policy
from venueloom.operators.audits import filter_known_hotels
from venueloom.session import checkpoint_to_scratch

_MONTHS = range(12)


def _build_seasonal_profiles(calendar: DataFrame) -> DataFrame:
    """Return each hotel's high-demand day count, peak month and twelve monthly `shares`."""
    monthly_counts = F.array(
        *[F.count_if(F.month("event_date") == month + 1) for month in _MONTHS]
    )
    return (
        calendar.filter(F.col("demand_tier") == policy.TIERS[-1])
        .groupBy("hotel_id")
        .agg(F.count("*").alias("high_days"), monthly_counts.alias("days"))
        .select(
            "hotel_id",
            "high_days",
            F.array_position("days", F.array_max("days"))
            .cast("int")
            .alias("peak_month"),
            F.transform("days", lambda day_count: day_count / F.col("high_days")).alias(
                "shares"
            ),
        )
    )


def segment_by_seasonality(
    calendar: DataFrame, hotels: DataFrame, num_segments: int, seed: int
) -> DataFrame:
    """Cluster hotels into at most `num_segments` segments using k-means on their monthly shares.

    `distance` is the squared Euclidean distance from a hotel's shares to its segment's centroid.
    """
    profiles = checkpoint_to_scratch(
        filter_known_hotels(_build_seasonal_profiles(calendar), hotels)
    )
    vectorized = profiles.withColumn("features", array_to_vector("shares"))
    if num_segments < 2 or profiles.isEmpty():
        clustered = vectorized.withColumn("segment", F.lit(0))
    else:
        model = KMeans(k=num_segments, seed=seed, predictionCol="segment").fit(
            vectorized
        )
        clustered = model.transform(vectorized)
    shares = F.col("shares")
    centroids = clustered.groupBy("segment").agg(
        F.array(*[F.avg(shares[m]) for m in _MONTHS]).alias("mean")
    )
    distance = sum((shares[month] - F.col("mean")[month]) ** 2 for month in _MONTHS)
    # The centroids are safe to broadcast: one row per segment.
    return clustered.join(F.broadcast(centroids), "segment").select(
        "hotel_id", "high_days", "peak_month", "segment", distance.alias("distance")
    )
