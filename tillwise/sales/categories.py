"""Sales by category: the daily aggregate and the reports derived from it.

Revenue is the sum of completed orders' line subtotals, before order discounts. The daily aggregate has one row
per day and category regardless of order volume, so downstream queries are cheap.
"""

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.catalog.products import read_catalog, with_product_details
from tillwise.functions.columns import or_else, sum_or_zero
from tillwise.functions.money import TOTAL_TYPE, cast_decimals_to_double, exact
from tillwise.functions.times import utc_day
from tillwise.sales.orders import order_lines, read_completed_orders
from tillwise.sources.charts import Chart
from tillwise.sources.scratch import materialize
from tillwise.sources.warehouse import Warehouse

DAILY_SALES = "daily_sales_by_category"
DAILY_KEY = ["sale_date", "category_id", "category_name"]

TREND_CHART = Chart(
    "chart_category_revenue",
    "sale_date DATE, category_name STRING, revenue DOUBLE, smoothed_revenue DOUBLE",
    ["sale_date", "category_name"],
)


def read_sold_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the line items of completed orders, enriched with product details."""
    return with_product_details(
        order_lines(read_completed_orders(spark, data_dir)),
        read_catalog(spark, data_dir),
    )


def daily_sales(lines: DataFrame) -> DataFrame:
    """Aggregate revenue, units and distinct orders by UTC day and category, including null dates and categories.

    Lines are pre-aggregated per order. They are usually still partitioned by order, so the distinct order
    count needs no extra shuffle.
    """
    dated_lines = lines.withColumn("sale_date", utc_day("order_time"))
    order_totals = dated_lines.groupBy("transaction_id", *DAILY_KEY).agg(
        F.sum(exact("subtotal")).alias("revenue"), F.sum("quantity").alias("units")
    )
    return order_totals.groupBy(*DAILY_KEY).agg(
        sum_or_zero("revenue").cast(TOTAL_TYPE).alias("revenue"),
        sum_or_zero("units").alias("units_sold"),
        F.count("*").alias("transaction_count"),
    )


def store_daily_sales(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Overwrite the daily sales table."""
    return warehouse.write(DAILY_SALES, daily_sales(lines), sort_by=DAILY_KEY)


def revenue_by_name(daily_df: DataFrame) -> DataFrame:
    """Sum revenue by date and category name, dropping null keys. Categories that share a name are merged."""
    valid_df = daily_df.dropna(subset=["sale_date", "category_name"])
    return valid_df.groupBy("sale_date", "category_name").agg(
        F.sum("revenue").alias("revenue")
    )


def totals_by_name(daily_df: DataFrame) -> DataFrame:
    """Return total revenue and the number of days with sales for each category name."""
    by_name = revenue_by_name(daily_df).groupBy("category_name")
    return by_name.agg(
        F.sum("revenue").alias("revenue"), F.count("*").alias("selling_days")
    )


def _top_categories(daily_df: DataFrame, top_n: int) -> list[Row]:
    return (
        totals_by_name(daily_df).orderBy(F.desc("revenue"), "category_name").take(top_n)
    )


def revenue_matrix(daily_df: DataFrame, top_n: int = 5) -> DataFrame:
    """Pivot daily revenue into one column per top category, in descending order of total revenue.

    Returns one row per day on which any top category had sales. A category with no sales that day is null, not 0.
    """
    top_categories = _top_categories(daily_df, top_n)
    names = F.lit([category.category_name for category in top_categories]).cast(
        "array<string>"
    )
    totals = F.lit([float(category.revenue) for category in top_categories]).cast(
        "array<double>"
    )
    category_rank = F.array_position(names, F.col("category_name"))
    revenue_cols = [
        F.sum(F.when(category_rank == rank, F.col("revenue"))).alias(f"revenue_{rank}")
        for rank in range(1, top_n + 1)
    ]
    pivoted_df = (
        daily_df.filter(F.col("sale_date").isNotNull() & (category_rank > 0))
        .groupBy("sale_date")
        .agg(*revenue_cols)
    )
    return pivoted_df.select(
        "sale_date",
        names.alias("category_names"),
        totals.alias("category_totals"),
        *pivoted_df.columns[1:],
    )


def smoothed_trend(daily_df: DataFrame, top_n: int = 5, points: int = 7) -> DataFrame:
    """Return each top category's daily revenue and its moving average over the last ``points`` pivot rows.

    The window counts days on which any top category had sales, not calendar days. A category's days without
    sales count toward the window size but are excluded from the average.
    """
    revenues = F.array(*[f"revenue_{rank}" for rank in range(1, top_n + 1)])
    category_revenues = F.transform(
        "category_names",
        lambda name, index: F.struct(
            name.alias("category_name"), F.get(revenues, index).alias("revenue")
        ),
    )
    trailing_window = (
        Window.partitionBy("category_name")
        .orderBy("sale_date")
        .rowsBetween(1 - points, 0)
    )
    moving_avg = F.try_divide(
        F.sum("revenue").over(trailing_window).cast("double"),
        F.count("revenue").over(trailing_window),
    )
    return (
        revenue_matrix(daily_df, top_n)
        .select("sale_date", F.inline(category_revenues))
        .withColumn("smoothed_revenue", moving_avg)
    )


def report_trend(warehouse: Warehouse, top_n: int = 5, points: int = 7) -> DataFrame:
    """Write the trend chart dataset from the stored daily sales table."""
    if (
        not warehouse.has(DAILY_SALES)
        or (daily_df := warehouse.read(DAILY_SALES)).isEmpty()
    ):
        return TREND_CHART.skip(warehouse, "the daily sales view is missing or empty")
    return TREND_CHART.write(warehouse, smoothed_trend(daily_df, top_n, points))


def margin_rollup(lines: DataFrame) -> DataFrame:
    """Roll up revenue, profit, units and distinct orders by subcategory, by category and overall.

    Distinct order counts are not additive across levels. Flagging each order's first line at each level makes
    them additive, so the rollup runs on subcategory totals instead of tripling the line rows.
    """
    levels = {
        "subcategory": ["category_id", "subcategory_id"],
        "category": ["category_id"],
        "total": [],
    }
    order_window = Window.partitionBy("transaction_id").orderBy(*levels["subcategory"])
    group_keys = {
        level: F.struct("transaction_id", *keys) for level, keys in levels.items()
    }
    flagged_lines = lines.withColumns(
        {
            f"opens_{level}": ~group_key.eqNullSafe(F.lag(group_key).over(order_window))
            for level, group_key in group_keys.items()
        }
    )
    subcategory_totals = flagged_lines.groupBy(
        "category_id", "subcategory_id", "profit_margin"
    ).agg(
        sum_or_zero(exact("subtotal")).alias("revenue"),
        sum_or_zero("quantity").alias("units"),
        *[F.count_if(f"opens_{level}").alias(f"{level}_orders") for level in levels],
    )
    level_index = (F.grouping("category_id") + F.grouping("subcategory_id")).cast("int")
    rollup_df = subcategory_totals.rollup("category_id", "subcategory_id").agg(
        F.get(F.lit(list(levels)), level_index).alias("level"),
        F.sum("revenue").alias("revenue"),
        F.sum(F.col("revenue") * or_else("profit_margin", 0.0)).alias("profit"),
        F.sum("units").alias("units"),
        F.get(
            F.array(*[F.sum(f"{level}_orders") for level in levels]), level_index
        ).alias("orders"),
    )
    return rollup_df.select(
        "level", "category_id", "subcategory_id", "revenue", "profit", "units", "orders"
    )


def daily_sales_by_category(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the daily sales aggregate that the category charts read.

    Returns the stored table. Undated orders and unknown products are grouped under null, so the rows sum to total sales.
    """
    return cast_decimals_to_double(
        store_daily_sales(
            Warehouse(spark, output_dir), read_sold_lines(spark, data_dir)
        )
    )


def category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by category name over the whole period.

    These totals determine the top categories in the pivot and the trend chart.
    """
    return cast_decimals_to_double(
        totals_by_name(daily_sales(read_sold_lines(spark, data_dir)))
    )


def category_pivot(spark: SparkSession, data_dir: str, top_n: int = 5) -> DataFrame:
    """Pivot revenue into one column per top category and one row per day with sales.

    ``category_names`` lists the category for each ``revenue_<n>`` column.
    """
    return cast_decimals_to_double(
        revenue_matrix(
            materialize(daily_sales(read_sold_lines(spark, data_dir))), top_n
        )
    )


def category_revenue_trend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    top_n: int = 5,
    points: int = 7,
) -> DataFrame:
    """Write the revenue trend of the top categories, smoothed with a moving average.

    The daily sales table is computed first if it is missing. Returns the chart dataset: raw and smoothed revenue
    per day and category.
    """
    warehouse = Warehouse(spark, output_dir)
    if not warehouse.has(DAILY_SALES):
        store_daily_sales(warehouse, read_sold_lines(spark, data_dir))
    return report_trend(warehouse, top_n, points)


def category_margin_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profit by subcategory, with category subtotals and a grand total.

    Profit is line revenue times the subcategory's margin. ``level`` identifies each row's aggregation level.
    """
    return cast_decimals_to_double(margin_rollup(read_sold_lines(spark, data_dir)))
