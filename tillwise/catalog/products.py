"""The product catalog, denormalized with each product's category, subcategory and margin."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.columns import is_non_empty, or_else, or_empty
from tillwise.functions.times import instant
from tillwise.sources.tables import read_table
from tillwise.sources.warehouse import Warehouse

PRODUCTS_TABLE = "products"
UNKNOWN = "Unknown"


def build_catalog(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Build product documents with parsed timestamps, a nested category and zeroed performance metrics.

    The subcategory is the first match on ``subcategory_id`` within the product's category. Unresolved
    names default to ``Unknown`` and unresolved margins to 0.
    """
    category_lookup = categories.select(
        "category_id", F.col("name").alias("category_name"), "subcategories"
    )
    subcategory_id = F.when(is_non_empty("subcategory_id"), F.col("subcategory_id"))
    match = F.get(
        F.filter(
            "subcategories", lambda entry: entry["subcategory_id"] == subcategory_id
        ),
        0,
    )
    subcategory = F.struct(
        F.col("subcategory_id").alias("id"),
        or_else(match["name"], UNKNOWN).alias("name"),
        or_else(match["profit_margin"], 0.0).alias("profit_margin"),
    )
    price_history = F.transform(
        "price_history",
        lambda entry: F.struct(
            entry["price"].alias("price"), instant(entry["date"]).alias("date")
        ),
    )
    zero_count = F.lit(0).cast("long")
    return products.join(category_lookup, "category_id", "left").select(
        "product_id",
        "name",
        "base_price",
        "current_stock",
        "is_active",
        instant("creation_date").alias("creation_date"),
        or_empty(price_history).alias("price_history"),
        F.struct(
            F.col("category_id").alias("id"),
            or_else("category_name", UNKNOWN).alias("name"),
            subcategory.alias("subcategory"),
        ).alias("category"),
        F.struct(
            zero_count.alias("total_views"),
            zero_count.alias("total_cart_adds"),
            zero_count.alias("total_purchases"),
            F.lit(0.0).alias("conversion_rate"),
        ).alias("performance_metrics"),
    )


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read products and categories from ``data_dir`` and build the catalog."""
    products = read_table(spark, data_dir, "shop_products")
    return build_catalog(products, read_table(spark, data_dir, "shop_categories"))


def store_catalog(warehouse: Warehouse, catalog: DataFrame) -> DataFrame:
    """Overwrite the stored product table."""
    return warehouse.write(PRODUCTS_TABLE, catalog, sort_by=["product_id"])


def with_product_details(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Enrich each line with its product's name, category and margin; all are null for an unknown product.

    There is no broadcast hint because the catalog can grow large. Spark broadcasts it while it is small and
    otherwise splits the partitions skewed by best sellers.
    """
    details = catalog.select(
        "product_id",
        F.col("name").alias("product_name"),
        F.col("category.id").alias("category_id"),
        F.col("category.name").alias("category_name"),
        F.col("category.subcategory.id").alias("subcategory_id"),
        "category.subcategory.profit_margin",
    )
    return lines.join(details, "product_id", "left")


def is_sellable() -> Column:
    """Return whether a product is active and in stock."""
    return F.col("is_active") & (F.col("current_stock") > 0)


def load_product_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the denormalized product table, so that category and margin can be read without a join.

    Returns the stored products with the nested category flattened.
    """
    stored = store_catalog(Warehouse(spark, output_dir), read_catalog(spark, data_dir))
    return stored.select(
        "*",
        F.col("category.id").alias("category_id"),
        F.col("category.name").alias("category_name"),
        F.col("category.subcategory.id").alias("subcategory_id"),
        F.col("category.subcategory.name").alias("subcategory_name"),
        "category.subcategory.profit_margin",
    ).drop("category", "performance_metrics")


def available_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that are active and in stock.

    Products with a null ``is_active`` or ``current_stock`` are excluded.
    """
    sellable = read_table(spark, data_dir, "shop_products").filter(is_sellable())
    return sellable.select(
        "product_id", "name", "category_id", "base_price", "current_stock"
    )
