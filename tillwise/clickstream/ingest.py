"""Fault-tolerant ingestion of session files.

A malformed file is rejected in full. Records are parsed independently, so one bad value cannot affect other
records. Input is ``(file_name, content)`` rows, read from a table or a landing directory.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.clickstream.sessions import store_sessions, parse_sessions
from tillwise.functions.columns import size_or_zero, sum_or_zero
from tillwise.functions.strict_json import split_objects
from tillwise.functions.times import instant
from tillwise.sources import schemas
from tillwise.sources.scratch import materialize_with_metrics
from tillwise.sources.tables import read_table
from tillwise.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

INGESTED_SESSIONS_TABLE = "ingested_sessions"
QUARANTINE_TABLE = "session_quarantine"

MALFORMED_FILE_REASON = "not a JSON array of objects"


def parse_session_files(files: DataFrame) -> DataFrame:
    """Parse ``sessions_*.json`` files into one row per record, or a single row for a file with no records.

    Accepted records populate ``session``. Rejected records and malformed files populate ``reason`` and the raw
    ``text``. ``position`` is the record's index within its file.
    """
    file_name = F.col("file_name")
    records = (
        files.filter(file_name.startswith("sessions_") & file_name.endswith(".json"))
        .withColumn("records", split_objects(F.col("content")))
        .select(
            "file_name",
            F.col("records").isNull().alias("is_broken"),
            F.when(F.col("records").isNull(), F.col("content")).alias("broken_text"),
            F.posexplode_outer("records").alias("position", "record"),
        )
        .withColumn("session", F.from_json("record", schemas.SESSIONS))
    )
    rejection_reason = (
        F.when(F.col("is_broken"), MALFORMED_FILE_REASON)
        .when(F.col("position").isNull(), None)
        .when(F.col("session.session_id").isNull(), "no session_id")
        .when(F.col("session.user_id").isNull(), "no user_id")
        .when(instant("session.start_time").isNull(), "unreadable start_time")
    )
    return records.withColumn("reason", rejection_reason).select(
        "file_name",
        "position",
        F.when(F.col("reason").isNull(), F.col("session")).alias("session"),
        "reason",
        F.when(F.col("reason").isNotNull(), F.coalesce("record", "broken_text")).alias(
            "text"
        ),
    )


def get_accepted_sessions(parsed_records: DataFrame) -> DataFrame:
    """Return accepted records as typed sessions, with their source file and position."""
    return parse_sessions(
        parsed_records.dropna(subset=["session"]).select(
            "session.*", "file_name", "position"
        )
    )


def get_quarantined_records(parsed_records: DataFrame) -> DataFrame:
    """Return malformed files and rejected records with their rejection reasons."""
    return parsed_records.dropna(subset=["reason"]).drop("session")


def build_file_report(parsed_records: DataFrame) -> DataFrame:
    """Summarize the load status, record counts and page view count of each file."""
    return parsed_records.groupBy("file_name").agg(
        F.when(F.bool_or(F.col("reason") == MALFORMED_FILE_REASON), "failed")
        .otherwise("loaded")
        .alias("status"),
        F.count("position").alias("records"),
        F.count("session.session_id").alias("accepted"),
        (F.count("position") - F.count("session.session_id")).alias("rejected"),
        sum_or_zero(size_or_zero("session.page_views.view_duration")).alias(
            "page_views"
        ),
    )


def ingest_files(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Overwrite the ingested sessions and quarantine tables, and return a per-file report."""
    parsed_records, metrics = materialize_with_metrics(
        parse_session_files(files),
        loaded=F.count("session"),
        set_aside=F.count("reason"),
    )
    store_sessions(
        warehouse, INGESTED_SESSIONS_TABLE, get_accepted_sessions(parsed_records)
    )
    warehouse.write(QUARANTINE_TABLE, get_quarantined_records(parsed_records))
    log.info(
        "Loaded %(loaded)d sessions; quarantined %(set_aside)d files and records",
        metrics,
    )
    return build_file_report(parsed_records)


def ingest_session_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load raw session files into a typed table without failing on malformed files.

    Invalid input is quarantined. Returns one row per file with its status and record counts.
    """
    return ingest_files(
        Warehouse(spark, output_dir), read_table(spark, data_dir, "session_files")
    )
