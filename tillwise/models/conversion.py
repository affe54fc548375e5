"""Predict whether a session will convert from its first page views.

The model uses only features available after three pages, so it can score sessions that are still active. It is
a logistic regression on hashed features: the model has a fixed size, and unseen values need no vocabulary.
"""

import logging
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.clickstream.sessions import (
    SESSION_KEY,
    is_converted,
    referrer,
    deduplicate_sessions,
)
from tillwise.functions.times import day_literal, instant, time_bucket, utc_day
from tillwise.sources.scratch import materialize, materialize_with_metrics
from tillwise.sources.tables import read_table
from tillwise.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

CONVERSION_MODEL = "conversion_model"

_EARLY_PAGE_COUNT = 3
_NUM_HASHED_FEATURES = 1 << 14


def extract_session_features(sessions: DataFrame) -> DataFrame:
    """Return the day, outcome and early features (``traits``) of each distinct session with a valid start time."""
    start_time = instant("start_time")
    page_types = [
        F.get("page_views.page_type", index) for index in range(_EARLY_PAGE_COUNT)
    ]
    features = {
        "referrer": [referrer()],
        "device": [F.col("device_profile.type")],
        "os": [F.col("device_profile.os")],
        "browser": [F.col("device_profile.browser")],
        "country": [F.col("geo_data.country")],
        "time_of_day": [F.pmod(time_bucket(start_time, timedelta(hours=6)), F.lit(4))],
        **{f"page_{index}": [page_type] for index, page_type in enumerate(page_types)},
        **{
            f"move_{index}": page_types[index : index + 2]
            for index in range(_EARLY_PAGE_COUNT - 1)
        },
    }
    return deduplicate_sessions(
        sessions,
        utc_day(start_time).alias("start_day"),
        is_converted().alias("converted"),
        F.array(
            *[_categorical_feature(name, values) for name, values in features.items()]
        ).alias("traits"),
    ).dropna(subset=["start_day"])


def _categorical_feature(name: str, values: list[Column]) -> Column:
    return F.array_join(
        F.array(F.lit(name), *[value.cast("string") for value in values]), "=", "?"
    )


def _to_labelled_examples(features_df: DataFrame) -> DataFrame:
    hashed = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=_NUM_HASHED_FEATURES
    ).transform(features_df)
    return hashed.withColumn("label", F.col("converted").cast("double"))


def fit_conversion(features_df: DataFrame) -> LogisticRegressionModel:
    """Fit the model. One featureless example per class keeps it well defined on single-class training data."""
    smoothing = features_df.sparkSession.range(2, numPartitions=1).select(
        (F.col("id") == 1).alias("converted"),
        F.array().cast("array<string>").alias("traits"),
    )
    examples = _to_labelled_examples(
        features_df.select(*smoothing.columns).unionByName(smoothing)
    )
    model = LogisticRegression(
        regParam=0.002, standardization=False, maxIter=200, tol=1e-4
    ).fit(examples)
    if model.summary.totalIterations >= model.getMaxIter():
        log.warning(
            "The conversion model had not converged after %d iterations",
            model.getMaxIter(),
        )
    return model


def score_sessions(model: LogisticRegressionModel, features_df: DataFrame) -> DataFrame:
    """Return each session with its predicted conversion ``probability``."""
    scored = model.transform(_to_labelled_examples(features_df))
    return scored.select(
        *SESSION_KEY,
        "converted",
        vector_to_array("probability")[1].alias("probability"),
    )


def conversion_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = date(2026, 3, 15),
) -> DataFrame:
    """Train and save the conversion model, then evaluate it on sessions starting on or after the cutoff.

    Returns the held-out sessions with their outcome and predicted probability, and logs the evaluation metrics.
    """
    features_df = materialize(
        extract_session_features(read_table(spark, data_dir, "shop_sessions"))
    )
    is_train = F.col("start_day") < day_literal(cutoff)
    model_path = Warehouse(spark, output_dir).write_model(
        CONVERSION_MODEL, fit_conversion(features_df.filter(is_train))
    )

    label = F.col("converted").cast("double")
    scored, metrics = materialize_with_metrics(
        score_sessions(
            LogisticRegressionModel.load(model_path), features_df.filter(~is_train)
        ),
        sessions=F.count("*"),
        predicted=F.avg("probability"),
        actual=F.avg(label),
    )
    if metrics["sessions"]:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
        log.info(
            "On %(sessions)d held-out sessions: area under ROC %(area).3f, "
            "mean probability %(predicted).3f, share converted %(actual).3f",
            {**metrics, "area": evaluator.evaluate(scored.withColumn("label", label))},
        )
    return scored
