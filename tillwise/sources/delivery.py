"""Read and write deliveries, the shop's exports as directories of JSON files.

A ``.json`` file holds one array of records and is parsed by a single task. The ``.jsonl`` equivalent holds one
record per line and is splittable, so it is preferable for large exports.
"""

import logging
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators.joins import union_tables
from tillwise.sources import files, schemas

log = logging.getLogger(__name__)

# Glob patterns by table. A pattern may also match a directory of such files.
PATTERNS = {
    "shop_categories": "categories.json",
    "shop_products": "products.json",
    "shop_users": "users.json",
    "shop_transactions": "transactions.json",
    "shop_sessions": "sessions_*.json",
    "region_names": "region_names.json",
}

RECORDS_PER_FILE = 100_000

_MAX_LOGGED_FILES = 20

# monotonically_increasing_id() stores the row number within each partition in the lower 33 bits.
_IDS_PER_PARTITION = 1 << 33


class MalformedDeliveryError(ValueError):
    """Raised when a file that must be loaded in full is not valid JSON."""


class Delivery:
    """Reads and writes the tables in a delivery directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def has(self, table: str) -> bool:
        """Return whether the delivery contains any files for ``table``."""
        return bool(self._matched_patterns(table))

    def read(self, table: str, with_file: bool = False) -> DataFrame:
        """Read a table with its declared schema, optionally adding each row's source path as ``file``.

        Undeclared fields are ignored and values of the wrong type are read as null. A malformed array file or
        line is read as a single all-null row; call :meth:`require_whole` first to reject such input.
        """
        return self._scan(table, schemas.BY_TABLE[table], with_file)

    def read_spread(self, table: str, with_file: bool = False) -> DataFrame:
        """Read a large table ahead of a write, rebalancing it if it has fewer files than the default parallelism.

        Otherwise a single task would write the whole copy, and the next stage would also read it in a single task.
        """
        df = self.read(table, with_file)
        has_enough_files = (
            len(df.inputFiles()) >= self.spark.sparkContext.defaultParallelism
        )
        return df if has_enough_files else df.hint("rebalance", df.columns[0])

    def require_whole(self, *tables: str) -> None:
        """Raise if any of the tables is missing or has an empty, truncated or otherwise malformed JSON file."""
        # With no real fields in the schema, only syntax errors mark a record corrupt. Spark requires reading one other column.
        parsed_df = union_tables(
            self._scan(table, "unread STRING, _corrupt_record STRING", with_file=True)
            for table in tables
        )
        corrupt_df = parsed_df.filter(
            F.col("_corrupt_record").isNotNull() & F.col("unread").isNull()
        )
        malformed_paths = [
            row.file
            for row in corrupt_df.select("file").distinct().take(_MAX_LOGGED_FILES)
        ]
        for table in tables:
            entries = files.glob_entries(self.spark, self._pattern(table))
            malformed_paths += [
                entry.path for entry in entries if entry.is_file and not entry.size
            ]
        if malformed_paths:
            raise MalformedDeliveryError(
                f"Nothing was loaded, because these files are broken: {', '.join(sorted(malformed_paths))}"
            )

    def write(
        self,
        table: str,
        df: DataFrame,
        records_per_file: int = RECORDS_PER_FILE,
        compression: str = "none",
    ) -> None:
        """Write a table to the delivery as JSON array files. Fails if the output already exists.

        JSON arrays are not splittable anyway, so a ``compression`` codec such as ``gzip`` costs no parallelism.
        """
        lines = _to_json_array_lines(df, records_per_file)
        writer = lines.write.option("maxRecordsPerFile", records_per_file + 1)
        writer.text(self._pattern(table).replace("*", "0"), compression)

    def fingerprint(self) -> str:
        """Return a hash of file paths, sizes and modification times for change detection."""
        patterns = [
            pattern for table in PATTERNS for pattern in self._matched_patterns(table)
        ]
        files_df = self.spark.read.format("binaryFile").load(patterns)
        return str(
            files_df.agg(
                F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
            ).first()[0]
        )

    def _scan(self, table: str, schema: str, with_file: bool) -> DataFrame:
        patterns = self._matched_patterns(table)
        if not patterns:
            raise FileNotFoundError(f"{self.folder} holds no {PATTERNS[table]}")
        dfs = (
            self.spark.read.json(pattern, schema, multiLine=pattern.endswith(".json"))
            for pattern in patterns
        )
        return union_tables(
            df.withColumn("file", F.col("_metadata.file_path")) if with_file else df
            for df in dfs
        )

    def _matched_patterns(self, table: str) -> list[str]:
        json_pattern = self._pattern(table)
        jsonl_pattern = json_pattern.removesuffix(".json") + ".jsonl"
        return [
            pattern
            for pattern in (json_pattern, jsonl_pattern)
            if files.glob_exists(self.spark, pattern)
        ]

    def _pattern(self, table: str) -> str:
        return f"{self.folder}/{PATTERNS[table]}"


def filter_valid_sessions(raw_sessions: DataFrame) -> DataFrame:
    """Filter out sessions with a null key, log a warning naming their source files and drop the ``file`` column."""
    has_key = F.col("session_id").isNotNull() & F.col("user_id").isNotNull()
    invalid_files = raw_sessions.filter(~has_key).select("file").distinct()
    if sample_paths := [
        row.file for row in invalid_files.orderBy("file").take(_MAX_LOGGED_FILES)
    ]:
        message = "Skipping broken JSON or records without a session or user in %d files, among them %s"
        log.warning(message, invalid_files.count(), ", ".join(sample_paths))
    return raw_sessions.filter(has_key).drop("file")


def _to_json_array_lines(df: DataFrame, records_per_file: int) -> DataFrame:
    """Serialize rows to text so that each block of ``records_per_file + 1`` lines forms one JSON array.

    No column expression can detect a partition's last row, so ``mapInArrow`` counts the lines as they stream
    through and closes the final array. Nothing is shuffled, sorted or collected into a list.
    """

    def close_final_array(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        line_count = 0
        for batch in batches:
            line_count += batch.num_rows
            yield batch
        if line_count % (records_per_file + 1):
            yield pa.record_batch([["]"]], schema=batch.schema)

    indexed_df = df.select(
        F.to_json(F.struct("*")).alias("record"),
        F.monotonically_increasing_id().alias("row_id"),
    )
    index_in_file = F.col("row_id") % _IDS_PER_PARTITION % records_per_file
    text = F.concat(F.when(index_in_file == 0, "[").otherwise(","), F.col("record"))
    lines = F.when(
        index_in_file == records_per_file - 1, F.array(text, F.lit("]"))
    ).otherwise(F.array(text))
    return indexed_df.select(F.explode(lines).alias("text")).mapInArrow(
        close_final_array, "text STRING"
    )
