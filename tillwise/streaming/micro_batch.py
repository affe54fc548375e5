"""Exactly-once micro-batch writes to warehouse tables.

Results must not depend on arrival order, and a duplicate may arrive days after the original, so state cannot be
expired by a watermark. To avoid an unbounded state store, the streams persist their state in Parquet tables
alongside their output and read back only the days, hours or hash buckets that a batch affects.
Each batch then runs as a regular batch query, with map-side aggregation and adaptive skew handling.

Batch n publishes version n + 1 of each table and reads only version n. A batch that is replayed after a restart
therefore sees the same inputs and skips any writes it has already committed.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.operators.ranking import latest_per_key
from tillwise.sources.scratch import materialize, temporary_space
from tillwise.sources.warehouse import BATCH, DELETED, Version, Warehouse
from tillwise.streaming.pace import TriggerConfig

# Tiered compaction: every 8 batches are merged into one directory, every 8 of those into one, and so on.
MERGE_FACTOR = 8
# Directories replaced by compaction are retained for this many versions, for batch replays and in-flight readers.
KEPT_VERSIONS = 64

# State with no time bound is sorted by a hash bucket of its key, which replaces the time period for data skipping.
BUCKET = "bucket"
_NUM_BUCKETS = 4096


class MicroBatch:
    """Table access for a single micro-batch. A batch must write each of its stream's tables exactly once."""

    def __init__(self, warehouse: Warehouse, number: int):
        self.warehouse = warehouse
        self.number = number

    def has_stored(self, name: str) -> bool:
        """Return whether the table existed before this batch."""
        return self._previous(name) is not None

    def stored(
        self, name: str, predicate: Column | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read an existing table as of the previous batch.

        ``among`` filters the table with a semi join on all of its columns, which must be key columns.
        Both filters run before superseded rows are dropped, so if ``predicate`` matches a row, it must also match
        every later version of that row.
        """
        version = self._previous(name)
        rows = self.warehouse.scan(name, version)
        if predicate is not None:
            rows = rows.filter(predicate)
        if among is not None:
            # Struct comparison treats null fields as equal, which makes the join null-safe.
            lookup_keys = among.select(F.struct("*").alias("wanted")).distinct()
            rows = rows.join(
                lookup_keys, F.struct(*among.columns) == F.col("wanted"), "left_semi"
            )
        return version.visible(rows)

    def append(
        self, name: str, rows: DataFrame, sort_by: Sequence[str] = ()
    ) -> DataFrame:
        """Append rows to a table and read them back."""
        return self._write(name, rows, (), (), sort_by)

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        keys: Sequence[str],
        precedence: Sequence[str] = (),
    ) -> DataFrame:
        """Upsert one row per key. An existing row is kept only if it sorts later by ``precedence``."""
        return self._write(
            name, rows.withColumn(DELETED, F.lit(False)), keys, precedence, keys
        )

    def revise(
        self, name: str, old_rows: DataFrame, new_rows: DataFrame, keys: Sequence[str]
    ) -> None:
        """Replace the stored ``old_rows`` with ``new_rows``, writing only the diff as upserts and tombstones."""
        upserts = new_rows.exceptAll(old_rows.select(*new_rows.columns)).withColumn(
            DELETED, F.lit(False)
        )
        tombstones = old_rows.join(new_rows, list(keys), "left_anti").withColumn(
            DELETED, F.lit(True)
        )
        self._write(name, upserts.unionByName(tombstones), keys, (), keys)

    def first_seen(
        self, name: str, rows: DataFrame, keys: Sequence[str], period_col: str
    ) -> DataFrame:
        """Deduplicate by key within the batch and against the table, then append and return the new rows.

        Duplicates are identical in every column, so only stored rows with the same ``period_col`` need checking.
        """
        new_rows = rows.dropDuplicates(list(keys))
        if self.has_stored(name):
            new_rows = materialize(new_rows)
            new_rows = new_rows.join(
                self.stored(name, period_filter(new_rows, period_col)),
                list(keys),
                "left_anti",
            )
        return self.append(name, new_rows.select(*rows.columns), [period_col])

    def running_totals(
        self, name: str, increments: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Return the increments (one row per key) plus their stored totals. The first key must be a day or an hour."""
        if not self.has_stored(name):
            return increments
        increments = materialize(increments)
        stored_totals = self.stored(
            name, period_filter(increments, keys[0]), increments.select(*keys)
        )
        metrics = [field for field in increments.schema if field.name not in keys]
        combined = increments.unionByName(stored_totals.select(*increments.columns))
        return combined.groupBy(*keys).agg(
            *[
                F.sum(field.name).cast(field.dataType).alias(field.name)
                for field in metrics
            ]
        )

    def _previous(self, name: str) -> Version | None:
        return self.warehouse.version(name, self.number - 1)

    def _write(
        self,
        name: str,
        rows: DataFrame,
        keys: Sequence[str],
        precedence: Sequence[str],
        sort_by: Sequence[str],
    ) -> DataFrame:
        version = self.warehouse.version(name, self.number)
        if version is None:
            batch_rows = rows.withColumn(BATCH, F.lit(self.number).cast("long"))
            version = self._publish(
                name, batch_rows, keys, [*precedence, BATCH], sort_by
            )
        elif self.warehouse.version(name, self.number + 1):
            raise RuntimeError(
                f"{name} is ahead of its stream's checkpoint; start again in a new output folder"
            )
        latest_rows = self.warehouse.scan(
            name, Version(version.folders[-1:], schema=version.schema)
        )
        return latest_rows.filter(F.col(BATCH) == self.number).drop(BATCH, DELETED)

    def _publish(
        self,
        name: str,
        rows: DataFrame,
        keys: Sequence[str],
        precedence: Sequence[str],
        sort_by: Sequence[str],
    ) -> Version:
        """Commit the rows to a new directory, periodically compacting recent ones to limit the directory count."""
        previous = self._previous(name)
        folders = list(previous.folders) if previous else []
        merge_start = max(0, len(folders) - _folders_to_merge(self.number))
        if folders[merge_start:]:
            rows = rows.unionByName(
                self.warehouse.scan(
                    name, Version(folders[merge_start:], schema=previous.schema)
                )
            )
            if keys:
                rows = latest_per_key(rows, keys, precedence)

        folder = self.warehouse.new_folder(name)
        (rows.sortWithinPartitions(*sort_by) if sort_by else rows).write.parquet(
            self.warehouse.path(name, folder)
        )
        version = Version(
            [*folders[:merge_start], folder],
            "parquet",
            rows.schema.jsonValue(),
            keys,
            precedence,
        )
        self.warehouse.publish(name, self.number, version)
        return version


def _folders_to_merge(number: int) -> int:
    """Count the directories to compact. Each trailing zero of ``number`` in base ``MERGE_FACTOR`` completes a tier."""
    num_folders = 0
    while number and number % MERGE_FACTOR == 0:
        num_folders += MERGE_FACTOR - 1
        number //= MERGE_FACTOR
    return num_folders


def with_bucket(rows: DataFrame, *keys: str) -> DataFrame:
    """Add a hash bucket column computed from the key columns."""
    return rows.withColumn(BUCKET, F.pmod(F.xxhash64(*keys), F.lit(_NUM_BUCKETS)))


def period_filter(rows: DataFrame, period_col: str) -> Column:
    """Build a filter for the dates, hours or buckets in ``rows``, using literals for Parquet predicate pushdown."""
    periods = [row[0] for row in rows.select(period_col).distinct().collect()]
    predicate = F.col(period_col).isin(
        [value for value in periods if value is not None]
    )
    return predicate | F.col(period_col).isNull() if None in periods else predicate


def run_stream(
    source: DataFrame,
    warehouse: Warehouse,
    name: str,
    batch_fn: Callable[[MicroBatch, DataFrame], None],
    config: TriggerConfig,
) -> DataFrame:
    """Run ``batch_fn`` on each micro-batch, resuming from the checkpoint, and then return the table ``name``."""

    def process_batch(rows: DataFrame, batch_id: int) -> None:
        with temporary_space(warehouse.spark):
            batch_fn(MicroBatch(warehouse, batch_id + 1), rows)
        warehouse.reclaim(KEPT_VERSIONS)

    writer = source.writeStream.foreachBatch(process_batch).trigger(**config.trigger)
    writer.option(
        "checkpointLocation", warehouse.path(name, "_checkpoint")
    ).start().awaitTermination()
    if warehouse.has(name):
        return warehouse.read(name)

    # No input has arrived yet. Run an empty batch in a scratch warehouse to get an empty table with the right schema.
    scratch_warehouse = Warehouse(warehouse.spark)
    batch_fn(
        MicroBatch(scratch_warehouse, 1),
        warehouse.spark.createDataFrame([], source.schema).limit(0),
    )
    return scratch_warehouse.read(name)
