"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tillwise.sources import files

# Directories allocated within the innermost temporary_space block.
_scope_folders: ContextVar[list[str]] = ContextVar("made_here")
# Backing directory of each DataFrame returned by materialize.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_scratch_dir(spark: SparkSession) -> str:
    """Return the scratch directory shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if context.getCheckpointDir() is None:
        if not configured_dir and not context.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        context.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tillwise-"))
    return configured_dir or context.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared scratch directory."""
    path = f"{shared_scratch_dir(spark).rstrip('/')}/tillwise/{prefix}-{uuid4().hex}"
    _scope_folders.get([]).append(path)
    return path


@contextmanager
def temporary_space(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch directories created within this context."""
    created_paths: list[str] = []
    token = _scope_folders.set(created_paths)
    try:
        yield
    finally:
        _scope_folders.reset(token)
        for path in created_paths:
            file_system, hadoop_path = files.resolve_path(spark, path)
            file_system.delete(hadoop_path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage as Parquet and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the planner accurate
    size statistics for deciding whether to broadcast the result.
    """
    path = new_folder(rows.sparkSession, "step")
    rows.write.parquet(path)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _folders[materialized_df] = path
    return materialized_df


def release(materialized_df: DataFrame) -> None:
    """Delete the files of a :func:`materialize` result that is no longer needed, such as a previous iteration's."""
    file_system, hadoop_path = files.resolve_path(
        materialized_df.sparkSession, _folders.pop(materialized_df)
    )
    file_system.delete(hadoop_path, True)


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, but also return aggregate metrics observed in the same pass."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_exprs)), observation.get
