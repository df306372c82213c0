"""Predict the probability that an enquiry is confirmed."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venueloom import policy
from venueloom.functions.labels import is_true
from venueloom.operators.enquiries import days_to_event, deduplicate_enquiries


def _clip(value: Column | str, lower: int, upper: int) -> Column:
    """Clip a value to a plausible range so that data entry errors cannot skew the model."""
    return F.least(F.greatest(value, F.lit(lower)), F.lit(upper))


def _build_features() -> list[Column]:
    """Build features from the data available at the end of the enquiry call.

    Missing numeric values are imputed as 0 and tracked with separate indicator features.
    """
    numeric_features = [
        _clip(days_to_event(), 0, policy.HORIZON_DAYS),
        _clip("discount_pct", 0, 100),
        *[
            F.log1p(F.greatest(name, F.lit(0)))
            for name in ("pax", "fnb_base", "hall_base")
        ],
    ]
    indicator_features = [
        *[is_true(F.col(name) > 0) for name in ("pax", "fnb_base", "hall_base")],
        is_true(days_to_event() >= 0),
        *[is_true(F.col("package") == package) for package in policy.PACKAGES],
        *[is_true(F.col("meal_period") == period) for period in policy.MEAL_PERIODS],
    ]
    return [feature.cast("double") for feature in numeric_features + indicator_features]


def _fit_coefficients(history: DataFrame) -> list[float]:
    """Fit a logistic regression and return the intercept followed by one weight per feature."""
    features = _build_features()
    examples = history.select(F.col("confirmed").cast("long"), F.array(features))
    # Add one all-zero example per class so the model can be fitted even with no history.
    priors = history.sparkSession.range(2, numPartitions=1).select(
        "id", F.lit([0.0] * len(features))
    )
    training = examples.union(priors).toDF("label", "features")
    model = LogisticRegression(regParam=0.001, tol=1e-4).fit(
        training.withColumn("features", array_to_vector("features"))
    )
    # Round for reproducible scores: the trailing digits depend on task completion order.
    return [
        round(float(weight), 6) for weight in (model.intercept, *model.coefficients)
    ]


def predict_confirmation_probability(
    enquiries: DataFrame, train_before: datetime
) -> DataFrame:
    """Train a logistic regression on enquiries before `train_before` and score the later ones."""
    confirmed = is_true(F.array_contains("follow_ups.action", "confirm"))
    labelled = enquiries.withColumn("confirmed", confirmed)
    is_training = F.col("enquired_at") < train_before
    intercept, *weights = _fit_coefficients(
        deduplicate_enquiries(labelled.filter(is_training))
    )
    log_odds = intercept + sum(
        feature * weight for feature, weight in zip(_build_features(), weights)
    )
    return deduplicate_enquiries(labelled.filter(~is_training)).select(
        "enquiry_id", "confirmed", (1 / (1 + F.exp(-log_odds))).alias("probability")
    )
