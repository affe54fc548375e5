"""Completed order revenue by the buyer's state, with metrics that separate spend per buyer from buyer count."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.customers.profiles import parse_users
from tillwise.functions.money import cast_decimals_to_double, exact, percent
from tillwise.operators.ranking import top_n_rows
from tillwise.sales.orders import read_completed_orders, read_orders
from tillwise.sources.charts import Chart
from tillwise.sources.tables import read_optional_table, read_table
from tillwise.sources.warehouse import Warehouse

STATE_REVENUE = "state_revenue"

STATE_CHART = Chart(
    "chart_state_revenue",
    """revenue_rank INT, state STRING, region STRING, revenue_millions DOUBLE, revenue_per_user DOUBLE,
    revenue_spread DOUBLE, user_spread DOUBLE, per_user_spread DOUBLE""",
    ["revenue_rank"],
)


def state_revenue(users: DataFrame, completed_orders: DataFrame) -> DataFrame:
    """Aggregate buyer count, revenue after discounts and average order value by state, excluding unregistered buyers.

    Orders are pre-aggregated per buyer so that high-volume accounts do not skew the join.
    """
    buyer_totals = completed_orders.groupBy("user_id").agg(
        F.sum(exact("total")).alias("spent"),
        F.count(exact("total")).alias("priced_orders"),
    )
    return (
        buyer_totals.join(users.select("user_id", "geo_data.state"), "user_id")
        .groupBy("state")
        .agg(
            F.count("*").alias("total_users"),
            F.sum("spent").alias("total_revenue"),
            _mean_in_cents(F.sum("spent"), F.sum("priced_orders")).alias(
                "avg_order_value"
            ),
        )
    )


def _mean_in_cents(total: Column, count: Column) -> Column:
    # Reduce the dividend's precision so the quotient keeps enough scale to round half-cents correctly.
    return F.round(F.try_divide(total.cast("decimal(22,2)"), count), 2)


def top_states(
    users: DataFrame,
    completed_orders: DataFrame,
    count: int = 10,
    min_revenue: float = 10_000,
) -> DataFrame:
    """Return the top ``count`` states by revenue among those strictly above ``min_revenue``."""
    eligible_states = state_revenue(users, completed_orders).filter(
        F.col("total_revenue") > min_revenue
    )
    return top_n_rows(
        eligible_states,
        count,
        "total_revenue",
        [F.isnull("state"), "state"],
        "revenue_rank",
    )


def store_top_states(
    warehouse: Warehouse, users: DataFrame, completed_orders: DataFrame
) -> DataFrame:
    """Overwrite the regional revenue CSV."""
    return warehouse.write_csv(STATE_REVENUE, top_states(users, completed_orders))


def with_spread_percentages(top_states_df: DataFrame) -> DataFrame:
    """Add the percentage by which the maximum exceeds the minimum for revenue, buyer count and revenue per buyer.

    If the revenue and buyer count spreads are similar while revenue per buyer is flat, the ranking only
    reflects the number of buyers.
    """
    metrics = {
        "revenue_spread": "total_revenue",
        "user_spread": "total_users",
        "per_user_spread": "revenue_per_user",
    }
    spreads = [
        percent(F.max(metric) - F.min(metric), F.min(metric)).alias(name)
        for name, metric in metrics.items()
    ]
    return (
        cast_decimals_to_double(top_states_df)
        .withColumn("revenue_per_user", F.col("total_revenue") / F.col("total_users"))
        .agg(F.collect_list(F.struct("*")).alias("leaders"), *spreads)
        .select(F.inline("leaders"), *metrics)
    )


def report_states(warehouse: Warehouse, region_names: DataFrame) -> DataFrame:
    """Write the regional chart dataset from the stored CSV. A missing region name falls back to the state code."""
    if not warehouse.has(STATE_REVENUE) or warehouse.read(STATE_REVENUE).isEmpty():
        return STATE_CHART.skip(
            warehouse, "the regional revenue result is missing or empty"
        )
    states_with_names = with_spread_percentages(warehouse.read(STATE_REVENUE)).join(
        region_names, "state", "left"
    )
    display_cols = {
        "region": F.coalesce("region_name", "state"),
        "revenue_millions": F.col("total_revenue") / 1e6,
    }
    return STATE_CHART.write(warehouse, states_with_names.withColumns(display_cols))


def register_views(spark: SparkSession, data_dir: str) -> None:
    """Register the cleaned ``users`` and ``transactions`` as temporary views, including nested fields."""
    parse_users(read_table(spark, data_dir, "shop_users")).createOrReplaceTempView(
        "users"
    )
    read_orders(spark, data_dir).createOrReplaceTempView("transactions")


def top_state_revenue(
    spark: SparkSession, data_dir: str, count: int = 10, min_revenue: float = 10_000
) -> DataFrame:
    """Rank states by completed order revenue.

    Returns buyer count, revenue and average order value for each top state. ``users`` and ``transactions`` stay
    registered as temporary views for ad hoc queries.
    """
    register_views(spark, data_dir)
    top_states_df = top_states(
        spark.table("users"), read_completed_orders(spark, data_dir), count, min_revenue
    )
    return cast_decimals_to_double(top_states_df)


def state_revenue_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the top states by name, with metrics that separate spend per buyer from buyer count.

    The regional revenue CSV is computed first if it is missing. Returns the chart dataset.
    """
    warehouse = Warehouse(spark, output_dir)
    if not warehouse.has(STATE_REVENUE):
        store_top_states(
            warehouse,
            read_table(spark, data_dir, "shop_users"),
            read_completed_orders(spark, data_dir),
        )
    return report_states(
        warehouse, read_optional_table(spark, data_dir, "region_names")
    )
