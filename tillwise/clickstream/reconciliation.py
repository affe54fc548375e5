"""Reconciliation of units in converted carts against ordered units."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.clickstream.sessions import (
    SESSION_KEY,
    is_converted,
    deduplicate_sessions,
)
from tillwise.functions.columns import or_else, sum_or_zero
from tillwise.operators.joins import union_tables
from tillwise.sales.orders import read_completed_orders
from tillwise.sources.scratch import materialize
from tillwise.sources.tables import read_table


def reconcile_units(
    converted_sessions: DataFrame, completed_orders: DataFrame
) -> DataFrame:
    """Reconcile cart units with ordered units per product. A null cart quantity defaults to 1.

    Both sides are pre-aggregated by session and product to avoid join fan-out for sessions with many orders.
    """
    carts = deduplicate_sessions(converted_sessions, "cart_contents").select(
        *SESSION_KEY, F.explode("cart_contents")
    )
    cart_units = carts.select(
        *SESSION_KEY,
        F.col("key").alias("product_id"),
        or_else("value.quantity", 1).alias("cart")
    )
    order_lines = completed_orders.select(
        *SESSION_KEY, F.explode("items").alias("line")
    )
    order_units = order_lines.select(
        *SESSION_KEY, "line.product_id", F.col("line.quantity").alias("ordered")
    )
    grouped_units = union_tables([cart_units, order_units]).groupBy(
        *SESSION_KEY, "product_id"
    )
    units = grouped_units.agg(
        sum_or_zero("cart").alias("cart"), sum_or_zero("ordered").alias("ordered")
    )

    matched_keys = materialize(
        deduplicate_sessions(converted_sessions).join(
            completed_orders.select(*SESSION_KEY).distinct(), SESSION_KEY
        )
    )
    is_matched = F.col("is_matched").isNotNull()
    difference = F.when(is_matched, F.col("ordered") - F.col("cart"))
    return (
        units.join(
            matched_keys.withColumn("is_matched", F.lit(True)), SESSION_KEY, "left"
        )
        .groupBy("product_id")
        .agg(
            F.sum("cart").alias("cart_units"),
            F.sum("ordered").alias("order_units"),
            sum_or_zero(F.when(~is_matched, F.col("cart"))).alias(
                "units_without_order"
            ),
            sum_or_zero(F.when(~is_matched, F.col("ordered"))).alias(
                "units_without_session"
            ),
            sum_or_zero(difference).alias("quantity_gap"),
            F.count_if(difference != 0).alias("differing_sessions"),
        )
    )


def purchase_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down per-product discrepancies in units sold between the clickstream and completed orders.

    ``order_units = cart_units - units_without_order + units_without_session + quantity_gap``, where
    ``units_without_session`` covers orders with no converted session and ``quantity_gap`` is ordered units minus
    cart units for matched sessions.
    """
    converted_sessions = read_table(spark, data_dir, "shop_sessions").filter(
        is_converted()
    )
    return reconcile_units(converted_sessions, read_completed_orders(spark, data_dir))
