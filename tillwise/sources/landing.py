"""Read session files from a landing directory as ``(file_name, content)`` rows for ingestion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.sources import files, schemas
from tillwise.sources.delivery import PATTERNS

_PATTERN = PATTERNS["shop_sessions"]


def _to_file_rows(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("content")
    )


def read_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per session file. Spark's readers skip empty files, so those are added from the directory listing."""
    entries = files.glob_entries(spark, f"{folder}/{_PATTERN}")
    empty_file_rows = [
        (entry.name, "") for entry in entries if entry.is_file and entry.size == 0
    ]
    files_df = _to_file_rows(
        spark.read.text(folder, wholetext=True, pathGlobFilter=_PATTERN)
    )
    return (
        files_df.unionByName(
            spark.createDataFrame(empty_file_rows, schemas.SESSION_FILES)
        )
        if empty_file_rows
        else files_df
    )


def stream_landing_folder(
    spark: SparkSession, folder: str, files_per_batch: int
) -> DataFrame:
    """Stream one row per non-empty session file as files arrive."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return _to_file_rows(reader.text(folder, wholetext=True, pathGlobFilter=_PATTERN))
