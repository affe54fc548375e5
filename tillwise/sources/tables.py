"""Readers for the raw tables in a data directory, each a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwise.sources import files, schemas


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a raw table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table without deduplicating or cleaning it."""
    return spark.read.schema(schemas.BY_TABLE[name]).parquet(table_path(data_dir, name))


def read_optional_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an optional lookup table, or return an empty DataFrame if it is missing."""
    if files.exists(spark, table_path(data_dir, name)):
        return read_table(spark, data_dir, name)
    return empty_dataframe(spark, schemas.BY_TABLE[name])


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read a raw table as a file stream, oldest files first."""
    # The file source requires a plain path to be a directory, whereas a glob can also match a single file.
    pattern = f"{data_dir}/{{{name}}}.parquet"
    reader = spark.readStream.schema(schemas.BY_TABLE[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(pattern)


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    columns = [
        F.lit(None).cast(field.dataType).alias(field.name)
        for field in StructType.fromDDL(schema)
    ]
    return spark.range(1).select(*columns).limit(0)
