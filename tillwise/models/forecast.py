"""Forecast a week of revenue per category using a linear trend plus one intercept per weekday.

All categories share one calendar, so least squares reduces to a few weighted sums per category. A day without
sales adds nothing to those sums and needs no row.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.columns import sum_or_zero
from tillwise.functions.money import exact
from tillwise.functions.times import utc_day
from tillwise.sales.orders import order_lines, read_completed_orders
from tillwise.sources.scratch import materialize_with_metrics
from tillwise.sources.tables import empty_dataframe, read_table
from tillwise.sources.warehouse import Warehouse

FORECAST_MODEL = "category_forecast_model"

DAYS_PER_WEEK = 7
MIN_HISTORY_DAYS = 2 * DAYS_PER_WEEK

# weekday_levels runs from Monday to Sunday; each level is the fitted revenue as of history_start.
_MODEL_SCHEMA = "category_id STRING, history_start DATE, history_days INT, daily_trend DOUBLE, weekday_levels ARRAY<DOUBLE>"
_EPOCH_WEEKDAY = 3


def daily_category_revenue(
    completed_orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate order line revenue by known category and ``day`` (days since the Unix epoch)."""
    lines = order_lines(completed_orders).join(
        products.select("product_id", "category_id"), "product_id"
    )
    by_day = lines.groupBy(
        "category_id", F.unix_date(utc_day("order_time")).alias("day")
    )
    return by_day.agg(sum_or_zero(exact("subtotal")).alias("revenue")).dropna()


def fit_trends(daily_revenue: DataFrame) -> DataFrame:
    """Fit each category's trend and weekday levels. The last day is excluded because it may be incomplete."""
    daily_revenue, day_range = materialize_with_metrics(
        daily_revenue, first=F.min("day"), last=F.max("day")
    )
    if (
        day_range["first"] is None
        or day_range["last"] - day_range["first"] < MIN_HISTORY_DAYS
    ):
        return empty_dataframe(daily_revenue.sparkSession, _MODEL_SCHEMA)

    num_days = day_range["last"] - day_range["first"]
    offset = F.col("day") - day_range["first"]
    weekday_offsets = [
        range(
            (weekday - _EPOCH_WEEKDAY - day_range["first"]) % DAYS_PER_WEEK,
            num_days,
            DAYS_PER_WEEK,
        )
        for weekday in range(DAYS_PER_WEEK)
    ]
    mean_offsets = [(days[0] + days[-1]) / 2 for days in weekday_offsets]
    sum_of_squares = sum(
        DAYS_PER_WEEK**2 * (len(days) ** 3 - len(days)) / 12 for days in weekday_offsets
    )
    revenues = [
        F.when(
            (offset % DAYS_PER_WEEK == days.start) & (offset < num_days),
            F.col("revenue"),
        )
        for days in weekday_offsets
    ]

    # Twice the deviation from a weekday's mean offset is an integer, so these sums stay exact.
    weighted_sums = [
        sum_or_zero(revenue * (2 * offset - int(2 * mean)))
        for revenue, mean in zip(revenues, mean_offsets)
    ]
    trend = sum(weighted_sums).cast("double") / (2 * sum_of_squares)
    levels = [
        sum_or_zero(revenue).cast("double") / len(days) - trend * mean
        for revenue, days, mean in zip(revenues, weekday_offsets, mean_offsets)
    ]
    return daily_revenue.groupBy("category_id").agg(
        F.date_from_unix_date(F.lit(day_range["first"])).alias("history_start"),
        F.lit(num_days).alias("history_days"),
        trend.alias("daily_trend"),
        F.array(*levels).alias("weekday_levels"),
    )


def forecast_revenue(trends: DataFrame, days: int) -> DataFrame:
    """Predict daily revenue, floored at 0, for the ``days`` days after the training period."""
    horizon = trends.withColumn(
        "offset",
        F.explode(F.sequence("history_days", F.col("history_days") + days - 1)),
    )
    forecast_date = F.date_add("history_start", "offset")
    fitted = F.get("weekday_levels", F.weekday(forecast_date)) + F.col(
        "daily_trend"
    ) * F.col("offset")
    return horizon.select(
        "category_id",
        forecast_date.alias("forecast_date"),
        F.greatest(fitted, F.lit(0.0)).alias("forecast_revenue"),
    )


def category_sales_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: int = DAYS_PER_WEEK,
) -> DataFrame:
    """Forecast each category's daily revenue for inventory and staff planning.

    Saves the fitted coefficients. Returns no rows if there is less than two weeks of history.
    """
    daily_revenue = daily_category_revenue(
        read_completed_orders(spark, data_dir),
        read_table(spark, data_dir, "shop_products"),
    )
    return forecast_revenue(
        Warehouse(spark, output_dir).write(FORECAST_MODEL, fit_trends(daily_revenue)),
        days,
    )
