"""Predict an event's demand tier from its attributes, excluding priority, as a cross-check."""

from datetime import datetime
from functools import partial

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venueloom import policy
from venueloom.functions.demand import rank_to_tier, tier_to_rank
from venueloom.functions.labels import is_true
from venueloom.session import run_concurrently

_NUM_HASH_FEATURES = 2**15
_REG_PARAMS = (0.1, 0.01, 0.001, 0.0001)


def _magnitude_bucket(value: Column) -> Column:
    """Bucket a number on a signed log2 scale so that similar values map to the same token."""
    return F.signum(value) * F.ceil(F.log2(F.abs(value) + 1))


def _feature_tokens() -> Column:
    """Return the words of the event name plus a `name=value` token for each other attribute."""
    attributes = {
        "blackout": F.col("is_blackout"),
        "discount": F.col("allow_bot_discount"),
        "timing": F.upper(F.trim("timing")),
        "month": F.month("start_date"),
        "days": _magnitude_bucket(F.datediff("end_date", "start_date")),
    }
    for component in policy.PRICE_COMPONENTS:
        bucket = _magnitude_bucket(F.col(f"{component}_adjust_value"))
        attributes[component] = F.concat_ws(
            " ", f"{component}_adjust_type", bucket.cast("string")
        )
    name_tokens = F.regexp_extract_all(
        F.lower("event_name"), F.lit(r"[\p{L}\p{M}]+"), 0
    )
    attribute_tokens = [
        F.concat_ws("", F.lit(f"{name}="), value.cast("string"))
        for name, value in attributes.items()
    ]
    return F.array_union(name_tokens, F.array(*attribute_tokens))


def _tune_and_fit(examples: DataFrame, hasher: HashingTF) -> LogisticRegressionModel:
    """Select `regParam` by log loss on a 20% holdout set, then refit on all examples."""
    spark = examples.sparkSession
    is_holdout = F.pmod(F.xxhash64("id"), 5) == 0
    # Add one empty example per tier so the model includes tiers absent from the training data.
    priors = spark.range(len(policy.TIERS), numPartitions=1).select(
        "id", "id", F.array()
    )

    def fit(df: DataFrame, reg_param: float) -> LogisticRegressionModel:
        estimator = LogisticRegression(
            regParam=reg_param, standardization=False, maxIter=20
        )
        return estimator.fit(hasher.transform(df.union(priors)))

    def log_loss(reg_param: float) -> float:
        model = fit(examples.filter(~is_holdout), reg_param)
        predictions = model.transform(hasher.transform(examples.filter(is_holdout)))
        label_probability = F.get(
            vector_to_array("probability"), F.col("label").cast("int")
        )
        return predictions.agg(F.avg(-F.log(label_probability))).first()[0] or 0.0

    losses = run_concurrently(
        spark, *(partial(log_loss, reg_param) for reg_param in _REG_PARAMS)
    )
    return fit(examples, _REG_PARAMS[losses.index(min(losses))])


def suggest_tiers(events: DataFrame, train_before: datetime) -> DataFrame:
    """Train on events created before `train_before` and suggest a tier for all other events.

    Feature hashing avoids the need for a vocabulary. The tokens are highly correlated, which
    logistic regression accounts for, so `confidence` can be read as a calibrated probability.
    """
    is_training = is_true(F.col("created_at") < train_before)
    tokenized = events.withColumn("clues", _feature_tokens())
    hasher = HashingTF(
        inputCol="clues", outputCol="features", numFeatures=_NUM_HASH_FEATURES
    )
    label = tier_to_rank("demand_tier").alias("label")
    model = _tune_and_fit(
        tokenized.filter(is_training).select("id", label, "clues"), hasher
    )
    return model.transform(hasher.transform(tokenized.filter(~is_training))).select(
        "id",
        F.col("demand_tier").alias("stored_tier"),
        rank_to_tier(F.col("prediction").cast("int")).alias("suggested_tier"),
        F.array_max(vector_to_array("probability")).alias("confidence"),
    )
