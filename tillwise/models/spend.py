"""Predict each customer's spend over the coming weeks.

Spend is the expected order count times the user's smoothed mean order value. Modelling the two separately keeps one
huge order from skewing every prediction. The order count model is trained on the last period before the cutoff,
with features from activity before that period. It is then applied to all activity before the cutoff, which avoids
data leakage.
"""

import logging
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.clickstream.sessions import deduplicate_sessions
from tillwise.functions.columns import sum_or_zero
from tillwise.functions.money import exact
from tillwise.functions.times import day_literal, instant, utc_day
from tillwise.operators.joins import union_tables
from tillwise.operators.quantiles import order_statistics
from tillwise.sales.orders import read_completed_orders
from tillwise.sources.scratch import materialize_with_metrics
from tillwise.sources.tables import read_table
from tillwise.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

ORDER_COUNT_MODEL = "future_order_count_model"
ORDER_VALUE_PRIOR = "future_order_value_prior"

_ACTIVITY_METRICS = ["sessions", "orders", "spend"]

# Shrink a user's mean order value towards the global mean, as if they had also placed this many typical orders.
_PRIOR_ORDERS = 10
# When computing the global mean, cap each buyer's mean order value at this multiple of the median.
_OUTLIER_FACTOR = 5


def activity_by_period(
    users: DataFrame,
    completed_orders: DataFrame,
    sessions: DataFrame,
    cutoff: date,
    days: int,
) -> DataFrame:
    """Aggregate sessions, orders and spend per registered user over three periods.

    ``next`` covers ``days`` days from the cutoff, ``last`` the same number before it, and ``early`` everything older.
    """
    visits = deduplicate_sessions(sessions, instant("start_time").alias("at")).select(
        "user_id", "at", F.lit(1)
    )
    purchases = completed_orders.select(
        "user_id", "order_time", F.lit(1), exact("total")
    )
    events = union_tables(
        [
            visits.toDF("user_id", "at", "sessions"),
            purchases.toDF("user_id", "at", "orders", "spend"),
            users.select("user_id", F.lit(True).alias("is_registered")),
        ]
    )
    period_index = F.floor(F.datediff(utc_day("at"), day_literal(cutoff)) / days)
    periods = {
        "early": period_index < -1,
        "last": period_index == -1,
        "next": period_index == 0,
    }
    totals = [
        sum_or_zero(F.when(in_period, F.col(metric)))
        .cast("double")
        .alias(f"{name}_{metric}")
        for name, in_period in periods.items()
        for metric in _ACTIVITY_METRICS
    ]
    per_user = events.groupBy("user_id").agg(
        F.max("is_registered").alias("is_registered"), *totals
    )
    return per_user.filter("is_registered").drop("is_registered")


def _baseline_activity(
    metric: str, periods: list[str], totals: dict[str, float]
) -> Column:
    """Sum a user's activity over ``periods``, scaled to the shop's total volume in the last period.

    This makes histories of different lengths comparable without relying on the earliest timestamp.
    """
    volume = sum(totals[f"{period}_{metric}"] for period in periods)
    scale = totals[f"last_{metric}"] / volume if volume > 0 else 0.0
    return sum(F.col(f"{period}_{metric}") for period in periods) * scale


def _with_features(
    activity: DataFrame, periods: list[str], totals: dict[str, float]
) -> DataFrame:
    baselines = [
        _baseline_activity(metric, periods, totals) for metric in ("sessions", "orders")
    ]
    # Order count variance grows with activity; without weights, one shared account would dominate the fit.
    return activity.withColumns(
        {
            "features": array_to_vector(F.array(*baselines)),
            "weight": 1 / (1 + sum(baselines)),
        }
    )


def _historical_total(metric: str) -> Column:
    return F.col(f"early_{metric}") + F.col(f"last_{metric}")


def _typical_order_value(activity: DataFrame) -> float:
    """Compute the global mean order value with outliers capped."""
    value = exact(F.try_divide(_historical_total("spend"), _historical_total("orders")))
    buyers = activity.select(
        _historical_total("orders").alias("orders"), value.alias("value")
    ).filter(F.col("value") > 0)
    median = order_statistics(buyers, ["value"], [0.5]).first()
    if median is None:
        return 0.0
    capped_value = F.least("value", F.lit(median.value * _OUTLIER_FACTOR))
    return buyers.agg(F.sum(capped_value * F.col("orders")) / F.sum("orders")).first()[
        0
    ]


def _smoothed_order_value(prior_mean: float) -> Column:
    return F.greatest(
        (_historical_total("spend") + _PRIOR_ORDERS * prior_mean)
        / (_historical_total("orders") + _PRIOR_ORDERS),
        F.lit(0.0),
    )


def predict_spend(warehouse: Warehouse, activity: DataFrame) -> DataFrame:
    """Fit and save the model, and return each user's predicted and actual spend for the next period."""
    history_cols = [
        f"{period}_{metric}"
        for period in ("early", "last")
        for metric in _ACTIVITY_METRICS
    ]
    activity, totals = materialize_with_metrics(
        activity, users=F.count("*"), **{name: F.sum(name) for name in history_cols}
    )
    actual = F.col("next_spend").alias("actual_spend")
    if not totals["users"]:
        return activity.select("user_id", actual, F.lit(0.0).alias("predicted_spend"))

    regression = LinearRegression(
        labelCol="last_orders", weightCol="weight", solver="normal", regParam=0.02
    )
    model_path = warehouse.write_model(
        ORDER_COUNT_MODEL, regression.fit(_with_features(activity, ["early"], totals))
    )
    prior_mean = _typical_order_value(activity)
    prior_cols = [
        F.lit(prior_mean).alias("order_value"),
        F.lit(_PRIOR_ORDERS).alias("orders"),
    ]
    warehouse.write(ORDER_VALUE_PRIOR, warehouse.spark.range(1).select(*prior_cols))

    scored = LinearRegressionModel.load(model_path).transform(
        _with_features(activity, ["early", "last"], totals)
    )
    predicted = F.greatest("prediction", F.lit(0.0)) * _smoothed_order_value(prior_mean)
    eval_metrics = scored.agg(
        F.sum(predicted),
        F.sum("next_spend"),
        F.avg(F.abs(predicted - F.col("next_spend"))),
        F.avg(F.abs(F.col("last_spend") - F.col("next_spend"))),
    )
    log.info(
        "Predicted %.2f against %.2f spent; mean absolute error %.2f, against %.2f for repeating the last period",
        *eval_metrics.first(),
    )
    return scored.select("user_id", actual, predicted.alias("predicted_spend"))


def future_spend_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = date(2026, 3, 1),
    days: int = 30,
) -> DataFrame:
    """Predict each customer's spend after the cutoff, to help prioritise high-value customers.

    Saves the model. Returns every registered user with their predicted and actual spend.
    """
    users = read_table(spark, data_dir, "shop_users")
    sessions = read_table(spark, data_dir, "shop_sessions")
    activity = activity_by_period(
        users, read_completed_orders(spark, data_dir), sessions, cutoff, days
    )
    return predict_spend(Warehouse(spark, output_dir), activity)
