"""Control totals and data quality checks for a delivery."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.clickstream.sessions import SESSION_KEY
from tillwise.functions.columns import size_or_zero, or_else, sum_or_zero
from tillwise.functions.money import cast_decimals_to_double, exact, sum_amount_array
from tillwise.functions.times import utc_day
from tillwise.operators.joins import cross_join_summaries, union_tables
from tillwise.sales.orders import is_completed, order_lines, read_orders
from tillwise.sources.tables import read_table


def audit_integrity(
    orders: DataFrame,
    users: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    sessions: DataFrame,
) -> DataFrame:
    """Return ``(check_name, checked, failed)`` for eight foreign key, timestamp and amount checks."""
    return union_tables(
        [
            _order_checks(orders, products),
            _foreign_key_check("unknown_user", orders, users, ["user_id"]),
            _foreign_key_check(
                "unknown_session",
                orders.dropna(subset=["session_id"]),
                sessions,
                SESSION_KEY,
            ),
            _foreign_key_check(
                "unknown_category", products, categories, ["category_id"]
            ),
        ]
    )


def _order_checks(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Validate each order's timestamp, line items and amounts. A comparison with a null amount counts as a failure."""
    failure_conditions = {
        "unreadable_time": F.col("order_time").isNull(),
        "no_lines": size_or_zero("items") == 0,
        "subtotal_mismatch": or_else(
            exact("subtotal") != sum_amount_array("items.subtotal"), True
        ),
        "total_mismatch": or_else(
            exact("total") != exact("subtotal") - exact("discount"), True
        ),
    }
    counts = orders.agg(
        F.count("*").alias("checked"),
        *[
            F.count_if(condition).alias(name)
            for name, condition in failure_conditions.items()
        ],
    )
    unmatched_lines = order_lines(orders).join(products, "product_id", "left_anti")
    unmatched_order_count = unmatched_lines.agg(
        F.count_distinct("transaction_id").alias("unknown_product")
    )
    results = cross_join_summaries(counts, unmatched_order_count).unpivot(
        "checked", [*failure_conditions, "unknown_product"], "check_name", "failed"
    )
    return results.select("check_name", "checked", "failed")


def _foreign_key_check(
    check_name: str, child_df: DataFrame, parent_df: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Count child rows with no matching parent key. Both sides are reduced to one row per key before the join."""
    parent_keys = (
        parent_df.select(*join_keys).distinct().withColumn("is_known", F.lit(True))
    )
    return (
        child_df.groupBy(*join_keys)
        .count()
        .join(parent_keys, join_keys, "left")
        .agg(
            F.lit(check_name).alias("check_name"),
            sum_or_zero("count").alias("checked"),
            sum_or_zero(F.when(F.col("is_known").isNull(), F.col("count"))).alias(
                "failed"
            ),
        )
    )


def reconcile_revenue(orders: DataFrame) -> DataFrame:
    """Reconcile total order revenue with completed line revenue per UTC day, reporting any unexplained difference."""

    def sum_completed(amount: Column) -> Column:
        return sum_or_zero(F.when(is_completed(), amount))

    total_revenue = sum_or_zero(exact("total"))
    completed_revenue = sum_completed(exact("total"))
    line_revenue = sum_completed(sum_amount_array("items.subtotal"))
    discounts = sum_completed(exact("discount"))
    return orders.groupBy(utc_day("order_time").alias("order_date")).agg(
        total_revenue.alias("all_status_revenue"),
        completed_revenue.alias("completed_revenue"),
        (total_revenue - completed_revenue).alias("other_status_revenue"),
        line_revenue.alias("line_revenue"),
        discounts.alias("discounts"),
        (completed_revenue - line_revenue + discounts).alias("unexplained"),
    )


def dataset_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of control totals for checking that a delivery is complete.

    Raw row counts include duplicates, while ``sessions`` and ``orders`` do not. Revenue covers every status.
    """
    tables = {
        "category_rows": "shop_categories",
        "product_rows": "shop_products",
        "user_rows": "shop_users",
        "session_rows": "shop_sessions",
        "transaction_rows": "shop_transactions",
    }
    raw_dfs = {
        name: read_table(spark, data_dir, table) for name, table in tables.items()
    }
    totals = cross_join_summaries(
        *[df.agg(F.count("*").alias(name)) for name, df in raw_dfs.items()],
        raw_dfs["session_rows"]
        .select(*SESSION_KEY)
        .distinct()
        .agg(F.count("*").alias("sessions")),
        raw_dfs["product_rows"].agg(sum_or_zero("current_stock").alias("total_stock")),
        read_orders(spark, data_dir).agg(
            F.count("*").alias("orders"),
            sum_or_zero(exact("total")).cast("double").alias("total_revenue"),
        ),
    )
    return totals.select(*tables, "sessions", "orders", "total_stock", "total_revenue")


def integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality issues in orders and products that the load jobs would silently tolerate.

    Returns the number of records checked and failed for each of eight foreign key, timestamp and amount checks.
    """
    tables = ["shop_users", "shop_products", "shop_categories", "shop_sessions"]
    return audit_integrity(
        read_orders(spark, data_dir),
        *[read_table(spark, data_dir, name) for name in tables],
    )


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile revenue across reports so that finance can see why the figures differ.

    Returns one row per order date. ``unexplained`` is 0 when the order amounts are internally consistent.
    """
    return cast_decimals_to_double(reconcile_revenue(read_orders(spark, data_dir)))
