"""Streaming upserts into the session table and the wide-column store.

Both resolve write conflicts using ordering columns in the data, so a batch is applied without reading existing rows.
"""

from pyspark.sql import DataFrame, SparkSession

from tillwise.clickstream.cell_layout import CELL_KEY
from tillwise.clickstream.ingest import (
    get_accepted_sessions,
    parse_session_files,
    get_quarantined_records,
)
from tillwise.clickstream.sessions import SESSION_KEY
from tillwise.functions.columns import size_or_zero
from tillwise.operators.ranking import latest_per_key
from tillwise.sources.scratch import materialize
from tillwise.sources.tables import stream_table
from tillwise.sources.warehouse import Warehouse
from tillwise.streaming.micro_batch import MicroBatch, run_stream
from tillwise.streaming.pace import AVAILABLE_NOW, TriggerConfig

LIVE_SESSIONS = "live_sessions"
LIVE_QUARANTINE = "live_session_quarantine"
LIVE_CELLS = "live_session_cells"

_RECORD_ORDER = ["file_name", "position"]


def apply_session_files(batch: MicroBatch, files: DataFrame) -> None:
    """Upsert the latest record per session, ordered by file name and position, and quarantine invalid records."""
    parsed = materialize(parse_session_files(files))
    sessions = latest_per_key(get_accepted_sessions(parsed), SESSION_KEY, _RECORD_ORDER)
    batch.append(LIVE_QUARANTINE, get_quarantined_records(parsed))
    batch.upsert(LIVE_SESSIONS, sessions, SESSION_KEY, _RECORD_ORDER)


def apply_cell_writes(batch: MicroBatch, writes: DataFrame) -> None:
    """Upsert cells, keeping the highest ``write_id`` per cell regardless of arrival order."""
    batch.upsert(
        LIVE_CELLS,
        latest_per_key(writes, CELL_KEY, ["write_id"]),
        CELL_KEY,
        ["write_id"],
    )


def ingest_file_stream(
    warehouse: Warehouse, files: DataFrame, pace: TriggerConfig
) -> DataFrame:
    """Ingest a stream of ``(file_name, content)`` rows and return a summary of each stored session."""
    sessions = run_stream(files, warehouse, LIVE_SESSIONS, apply_session_files, pace)
    page_view_count = size_or_zero("page_views").alias("page_view_count")
    return sessions.select(
        *SESSION_KEY, "file_name", "start_time", "referrer", page_view_count
    )


def stream_session_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest session files incrementally, so that sessions can be queried without waiting for a full rebuild.

    Returns one row per stored session, with its source file name.
    """
    files = stream_table(spark, data_dir, "session_files", pace.files_per_batch)
    return ingest_file_stream(Warehouse(spark, output_dir), files, pace)


def stream_cell_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Replicate the wide-column store from its write log.

    Returns the latest value of each cell.
    """
    writes = stream_table(spark, data_dir, "session_cells", pace.files_per_batch)
    cells = run_stream(
        writes, Warehouse(spark, output_dir), LIVE_CELLS, apply_cell_writes, pace
    )
    return cells.select(*CELL_KEY, "write_id", "cell_value")
