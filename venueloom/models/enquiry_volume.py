"""Forecast weekly enquiry volume per hotel."""

import math
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venueloom.functions.dates import utc_week_start
from venueloom.session import checkpoint_to_scratch

_WEEKS_PER_YEAR = 365.25 / 7

# Half-life of the exponential decay used for hotel shares and for older weeks' sample weights.
_HALF_LIFE_WEEKS = 26


def _forecast_chain_volume(
    history: DataFrame, history_weeks: int, weeks_ahead: int
) -> DataFrame:
    """Return the chain-wide `chain_forecast` for each future `week`.

    Fits a linear trend to all past weeks, adding annual seasonality if they span more than a year.
    Weeks before the last `history_weeks` get exponentially decaying sample weights.
    """
    week = F.col("week")
    earliest_week = min(history.agg(F.min(week)).first()[0] or 0, -history_weeks)
    weight = F.pow(2, F.least(week + history_weeks, F.lit(0)) / _HALF_LIFE_WEEKS)
    angle = week * (2 * math.pi / _WEEKS_PER_YEAR)
    seasonal_terms = (
        [F.sin(angle), F.cos(angle)] if -earliest_week > _WEEKS_PER_YEAR else []
    )
    weeks = history.sparkSession.range(
        earliest_week, weeks_ahead, numPartitions=1
    ).toDF("week")
    features = array_to_vector(F.array(week.cast("double"), *seasonal_terms))
    weeks = weeks.withColumns({"features": features, "weight": weight})
    totals = history.groupBy("week").agg(F.sum("count").alias("label"))
    past_weeks = (
        weeks.filter(week < 0).join(totals, "week", "left").fillna(0, ["label"])
    )
    # Only one row per past week, so sort in a single partition to make the fit deterministic.
    training = checkpoint_to_scratch(
        past_weeks.repartition(1).sortWithinPartitions("week")
    )
    model = LinearRegression(solver="normal", regParam=1e-6, weightCol="weight").fit(
        training
    )
    return model.transform(weeks.filter(week >= 0)).select(
        "week", F.greatest("prediction", F.lit(0.0)).alias("chain_forecast")
    )


def forecast_volume(
    enquiries: DataFrame,
    hotels: DataFrame,
    first_week: date,
    history_weeks: int,
    weeks_ahead: int,
) -> DataFrame:
    """Return the forecast, baseline and actual enquiries per hotel and week from `first_week` on.

    `enquiries` must be deduplicated and joined to their hotel. Most hotels have too few for their
    own trend, so the chain total is forecast and allocated by each hotel's recency-weighted share.
    The baseline is the weekly average over the last `history_weeks`.
    """
    if first_week.weekday() != 0:
        raise ValueError(f"Weeks start on a Monday, and {first_week} is none.")
    week = F.col("week")
    counts = checkpoint_to_scratch(
        enquiries.filter(F.col("hotel_id").isNotNull())
        .withColumn(
            "week",
            (F.datediff(utc_week_start("enquired_at"), F.lit(first_week)) / 7).cast(
                "long"
            ),
        )
        .filter(week < weeks_ahead)
        .groupBy("hotel_id", "week")
        .count()
    )
    history = counts.filter(week < 0)
    decay = F.pow(2, week / _HALF_LIFE_WEEKS).cast("decimal(7,6)")
    weight = F.sum(F.col("count") * decay).cast("double")
    recent_count = F.sum(F.when(week >= -history_weeks, F.col("count")))
    hotel_stats = history.groupBy("hotel_id").agg(
        recent_count.alias("past"), weight.alias("weight")
    )
    share = F.try_divide("weight", history.select(weight).scalar())
    chain_forecast = _forecast_chain_volume(history, history_weeks, weeks_ahead)
    # The collected array is small: one element per forecast week.
    forecast_array = chain_forecast.select(
        F.collect_list(F.struct("week", "chain_forecast"))
    ).scalar()
    return (
        hotels.select(F.col("id").alias("hotel_id"))
        .join(hotel_stats, "hotel_id", "left")
        .withColumns({"share": share, "outlook": forecast_array})
        .select("hotel_id", "past", "share", F.inline("outlook"))
        .join(counts.filter(week >= 0), ["hotel_id", "week"], "left")
        .fillna(0, ["past", "share", "count"])
        .select(
            "hotel_id",
            F.date_add(F.lit(first_week), (week * 7).cast("int")).alias("week_start"),
            F.col("count").alias("actual"),
            (F.col("past") / history_weeks).alias("baseline"),
            (F.col("share") * F.col("chain_forecast")).alias("forecast"),
        )
    )
