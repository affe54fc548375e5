"""Load categories, products, users and orders from a delivery into enriched tables."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.catalog.products import PRODUCTS_TABLE, build_catalog, store_catalog
from tillwise.customers.profiles import USERS_TABLE, load_profiles
from tillwise.functions.columns import sum_or_zero
from tillwise.functions.money import exact
from tillwise.operators.joins import union_tables
from tillwise.parallel import run_in_parallel
from tillwise.sales.categories import DAILY_SALES, store_daily_sales
from tillwise.sales.orders import (
    TRANSACTIONS,
    clean_orders,
    enrich_orders,
    flatten_orders,
    is_completed,
    order_lines,
    quarantine_orders,
    store_orders,
)
from tillwise.sources.delivery import Delivery
from tillwise.sources.scratch import materialize
from tillwise.sources.warehouse import Warehouse

CATEGORIES = "categories"


def load_documents(delivery: Delivery, warehouse: Warehouse) -> None:
    """Overwrite the category, product, order, user and daily sales tables. Write nothing if a file is corrupt."""

    def load_catalog() -> DataFrame:
        delivery.require_whole(
            "shop_categories", "shop_products", "shop_users", "shop_transactions"
        )
        categories_df = warehouse.write(CATEGORIES, delivery.read("shop_categories"))
        return store_catalog(
            warehouse, build_catalog(delivery.read("shop_products"), categories_df)
        )

    # Both the order table and the quarantine read the orders, so materialize them to parse only once.
    parse_orders = partial(materialize, delivery.read_spread("shop_transactions"))
    catalog_df, raw_orders_df = run_in_parallel(
        warehouse.spark, load_catalog, parse_orders
    )
    orders_df = store_orders(
        warehouse, TRANSACTIONS, enrich_orders(clean_orders(raw_orders_df), catalog_df)
    )
    completed_orders_df = flatten_orders(orders_df).filter(is_completed())
    run_in_parallel(
        warehouse.spark,
        lambda: quarantine_orders(warehouse, raw_orders_df),
        lambda: load_profiles(
            warehouse, delivery.read("shop_users"), completed_orders_df
        ),
        lambda: store_daily_sales(warehouse, order_lines(completed_orders_df)),
    )


def audit_documents(warehouse: Warehouse) -> DataFrame:
    """Return each stored table's row count and, where applicable, its monetary total."""
    control_totals: dict[str, Column] = {
        CATEGORIES: F.lit(None),
        PRODUCTS_TABLE: F.lit(None),
        USERS_TABLE: sum_or_zero("lifetime_summary.total_spent"),
        TRANSACTIONS: sum_or_zero(exact("financials.total")),
        DAILY_SALES: sum_or_zero("revenue"),
    }
    return union_tables(
        warehouse.read(name).agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            total.cast("double").alias("amount"),
        )
        for name, total in control_totals.items()
    )


def load_document_store(
    spark: SparkSession, delivery_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the product, order and user tables and the daily sales view from a delivery.

    Returns each stored table's row count and monetary total for reconciliation against the source system.
    """
    warehouse = Warehouse(spark, output_dir)
    load_documents(Delivery(spark, delivery_dir), warehouse)
    warehouse.reclaim()
    return audit_documents(warehouse)
