"""Versioned storage for named outputs, with atomic overwrites.

Overwriting a Parquet directory deletes it first, so a mid-write failure loses the table and a job cannot read the
table it is about to replace. Instead, each write goes to a new directory and is committed through a small manifest::

    <root>/<name>/data-<id>/part-*
    <root>/<name>/_versions/0000000001.json

A run can :meth:`~Warehouse.reclaim` the directories it both wrote and replaced. Directories from other runs are
never deleted; :meth:`Warehouse.superseded` lists them for use by a retention policy.
"""

import json
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from uuid import uuid4

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwise.operators.ranking import latest_per_key
from tillwise.sources import files, scratch

# Metadata columns in tables written by streaming jobs.
BATCH = "_batch"
DELETED = "_deleted"

# These options preserve whitespace, quotes, line breaks, empty strings and nulls in a CSV round trip.
# Null is written as an empty unquoted field; the reader's nullValue is a noncharacter that never matches real data.
_CSV = {"header": "true", "escape": '"', "lineSep": "\n"}
_CSV_WRITE = {
    **_CSV,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_CSV_READ = {**_CSV, "multiLine": "true", "nullValue": "\uffff"}
# The tables are mostly text, which compresses much better with zstd than with the default codec.
_PARQUET = {"compression": "zstd"}


def state_table(output_name: str, state_name: str) -> str:
    """Return the name of a state table that is nested in its output's directory and shares its lifecycle."""
    return f"{output_name}/state/{state_name}"


@dataclass(frozen=True)
class Version:
    """Manifest of one output version. If ``keys`` is set, reads keep the latest row per key by ``precedence``."""

    folders: Sequence[str]
    format: str = "parquet"
    schema: dict | None = None
    keys: Sequence[str] = ()
    precedence: Sequence[str] = ()

    def visible(self, df: DataFrame) -> DataFrame:
        """Drop superseded rows, tombstones and metadata columns from a raw scan."""
        if self.keys:
            if len(self.folders) > 1:
                df = latest_per_key(df, self.keys, self.precedence)
            df = df.filter(~F.col(DELETED))
        return df.drop(BATCH, DELETED)


class Warehouse:
    """Store of named tables, CSV outputs and models under one root, by default a new scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            str(root).rstrip("/") if root else scratch.new_folder(spark, "warehouse")
        )
        # Output name -> directory created by this instance -> last version it published with that directory, or None.
        self._own: dict[str, dict[str, int | None]] = {}
        self._published: dict[str, int] = {}

    def write(
        self,
        name: str,
        df: DataFrame,
        sort_by: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite a Parquet table and read it back. Filters on ``sort_by`` can skip row groups."""
        if sort_by:
            df = df.sortWithinPartitions(*partition_by, *sort_by)
        return self._replace(name, df, "parquet", _PARQUET, partition_by)

    def write_ranged(
        self,
        name: str,
        df: DataFrame,
        keys: Sequence[str],
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Like :meth:`write`, but range-partition each partition's files by ``keys`` so lookups can skip files.

        A skewed leading key is split by the remaining keys, which get Bloom filters as their values span many files.
        """
        sort_cols = [*partition_by, *keys]
        bloom_options = {
            f"parquet.bloom.filter.enabled#{key}": "true" for key in keys[1:]
        }
        options = {
            **_PARQUET,
            **bloom_options,
            "parquet.bloom.filter.adaptive.enabled": "true",
        }
        partitioned_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(
            *sort_cols
        )
        return self._replace(name, partitioned_df, "parquet", options, partition_by)

    def write_csv(
        self, name: str, df: DataFrame, order_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a CSV output, including a header row, and read it back."""
        return self._replace(
            name, df.orderBy(*order_by) if order_by else df, "csv", _CSV_WRITE
        )

    def write_json(self, name: str, df: DataFrame, records_per_file: int) -> DataFrame:
        """Overwrite a JSON Lines export and read it back."""
        options = {
            "maxRecordsPerFile": str(records_per_file),
            "ignoreNullFields": "false",
        }
        return self._replace(name, df, "json", options)

    def write_model(self, name: str, model: MLWritable) -> str:
        """Overwrite a saved model and return the path to load it from."""
        folder = self.new_folder(name)
        model.save(self.path(name, folder))
        self._publish_next(name, Version([folder], "model"))
        return self.path(name, folder)

    def withdraw(self, name: str) -> None:
        """Unpublish a stale output that has no replacement by committing an empty version."""
        if self.has(name):
            self._publish_next(name, Version([]))

    def has(self, name: str) -> bool:
        """Return whether the output is currently published."""
        return bool(self.locations(name))

    def read(self, name: str) -> DataFrame:
        """Read the current version of a Parquet, CSV or JSON output."""
        version = self.current(name)
        if not version or not version.folders:
            raise FileNotFoundError(f"{self.root} holds no output named {name}")
        return version.visible(self.scan(name, version))

    def names(self) -> list[str]:
        """List every output ever published to this warehouse."""
        return [
            entry.path.split("/")[-2]
            for entry in files.glob_entries(self.spark, f"{self.root}/*/_versions")
        ]

    def register_views(self) -> None:
        """Register each tabular output as a temporary view of the same name."""
        for name in self.names():
            version = self.current(name)
            if version and version.schema:
                version.visible(self.scan(name, version)).createOrReplaceTempView(name)

    def locations(self, name: str) -> list[str]:
        """List an output's current data directories, for tools that read the files directly."""
        version = self.current(name)
        return (
            [self.path(name, folder) for folder in version.folders] if version else []
        )

    def superseded(self, name: str) -> list[str]:
        """List superseded or uncommitted directories, which are safe to delete once no job is using the warehouse."""
        version = self.current(name)
        active_folders = version.folders if version else ()
        folders = files.glob_entries(self.spark, self.path(name, "data-*"))
        unused_paths = [
            folder.path for folder in folders if folder.name not in active_folders
        ]
        for state_dir in files.glob_entries(
            self.spark, f"{self.root}/{state_table(name, '*')}"
        ):
            unused_paths += self.superseded(state_table(name, state_dir.name))
        return unused_paths

    def reclaim(self, keep_versions: int = 1) -> None:
        """Delete directories this instance wrote that its last ``keep_versions`` versions of each output do not use.

        This invalidates DataFrames that were read from an older version.
        """
        if keep_versions < 1:
            raise ValueError("The current version must be kept.")
        for name, owned_folders in self._own.items():
            for folder, last_version in list(owned_folders.items()):
                if (
                    last_version is not None
                    and last_version <= self._published[name] - keep_versions
                ):
                    file_system, hadoop_path = files.resolve_path(
                        self.spark, self.path(name, folder)
                    )
                    file_system.delete(hadoop_path, True)
                    del owned_folders[folder]

    def path(self, name: str, folder: str) -> str:
        """Return the full path of one of an output's directories."""
        return f"{self.root}/{name}/{folder}"

    def new_folder(self, name: str) -> str:
        """Allocate a unique data directory name for a write attempt."""
        folder = f"data-{uuid4().hex[:16]}"
        self._own.setdefault(name, {})[folder] = None
        return folder

    def current(self, name: str) -> Version | None:
        """Return an output's latest version, or None if it has no versions."""
        return self.version(name, self.last_number(name))

    def version(self, name: str, version_number: int) -> Version | None:
        """Return the given version of an output, or None if it has not been published."""
        manifest_path = self._note_path(name, version_number)
        if not files.exists(self.spark, manifest_path):
            return None
        return Version(**json.loads(files.read_text_file(self.spark, manifest_path)))

    def publish(self, name: str, version_number: int, version: Version) -> None:
        """Atomically commit a manifest, making its fully written directories visible to readers."""
        files.write_text_atomic(
            self.spark,
            self._note_path(name, version_number),
            json.dumps(asdict(version)),
        )
        owned_folders = self._own.get(name, {})
        owned_folders.update(
            {
                folder: version_number
                for folder in version.folders
                if folder in owned_folders
            }
        )
        self._published[name] = version_number

    def scan(self, name: str, version: Version) -> DataFrame:
        """Read all raw rows in a version's directories using the schema they were written with."""
        reader = self.spark.read.format(version.format).schema(
            StructType.fromJson(version.schema)
        )
        if version.format == "csv":
            reader = reader.options(**_CSV_READ)
        return reader.load([self.path(name, folder) for folder in version.folders])

    def _replace(
        self,
        name: str,
        df: DataFrame,
        file_format: str,
        options: dict,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        folder = self.new_folder(name)
        writer = (
            df.write.format(file_format).options(**options).partitionBy(*partition_by)
        )
        writer.save(self.path(name, folder))
        version = Version([folder], file_format, df.schema.jsonValue())
        self._publish_next(name, version)
        return self.scan(name, version)

    def _publish_next(self, name: str, version: Version) -> None:
        self.publish(name, self.last_number(name) + 1, version)

    def last_number(self, name: str) -> int:
        """Return the latest version number, or 0. Numbers are contiguous, so long histories can be binary searched."""

        def is_missing(version_number: int) -> bool:
            return not files.exists(self.spark, self._note_path(name, version_number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def _note_path(self, name: str, version_number: int) -> str:
        return self.path(name, f"_versions/{version_number:010d}.json")
