"""JSON ingestion from a full delivery or a landing directory of session files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.clickstream.ingest import ingest_files
from tillwise.operators.joins import union_tables
from tillwise.sources.delivery import PATTERNS, Delivery, filter_valid_sessions
from tillwise.sources.landing import read_landing_folder, stream_landing_folder
from tillwise.sources.scratch import materialize
from tillwise.sources.tables import read_table, table_path
from tillwise.sources.warehouse import Warehouse
from tillwise.streaming.pace import AVAILABLE_NOW, TriggerConfig
from tillwise.streaming.stores import ingest_file_stream

# Columns that every job assumes are non-null. Orders are cleaned and counted by the downstream jobs.
_REQUIRED_COLUMNS = {
    "shop_categories": ["category_id"],
    "shop_products": ["product_id"],
    "shop_users": ["user_id"],
    "shop_transactions": [],
    "region_names": ["state", "region_name"],
}


def import_delivery(
    spark: SparkSession, delivery_dir: str, output_dir: str
) -> DataFrame:
    """Convert a JSON delivery into a new data directory of Parquet tables for downstream jobs.

    A corrupt session file is logged and skipped. Any other corrupt file fails the import before anything is written.
    """
    delivery = Delivery(spark, delivery_dir)
    tables = [table for table in PATTERNS if delivery.has(table)]
    if not tables:
        raise FileNotFoundError(
            f"{delivery_dir} holds none of {', '.join(PATTERNS.values())}"
        )
    if strict_tables := [table for table in tables if table in _REQUIRED_COLUMNS]:
        delivery.require_whole(*strict_tables)
    for table in strict_tables:
        delivery.read(table).dropna(subset=_REQUIRED_COLUMNS[table]).write.parquet(
            table_path(output_dir, table)
        )
    if "shop_sessions" in tables:
        sessions_df = filter_valid_sessions(
            materialize(delivery.read("shop_sessions", with_file=True))
        )
        sessions_df.write.parquet(table_path(output_dir, "shop_sessions"))
    return union_tables(
        read_table(spark, output_dir, table).agg(
            F.lit(table).alias("table_name"), F.count("*").alias("row_count")
        )
        for table in tables
    )


def ingest_landing_folder(
    spark: SparkSession, landing_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load session files from a landing directory, skipping corrupt ones, and report each file's status."""
    return ingest_files(
        Warehouse(spark, output_dir), read_landing_folder(spark, landing_dir)
    )


def follow_landing_folder(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Stream session files from a landing directory into a deduplicated session table."""
    files_df = stream_landing_folder(spark, landing_dir, pace.files_per_batch)
    return ingest_file_stream(Warehouse(spark, output_dir), files_df, pace)
