"""Tracker event stream and late-event detection.

An event is late if the collector received it more than an hour after its event time. Unlike a watermark, this
depends only on the event itself, so replaying the stream in a different order rejects the same events.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.columns import or_else
from tillwise.functions.times import micros, micros_between, time_bucket
from tillwise.sources.tables import stream_table
from tillwise.streaming.pace import TriggerConfig

HOUR = timedelta(hours=1)
ALLOWED_DELAY = HOUR


def read_event_stream(
    spark: SparkSession, data_dir: str, config: TriggerConfig
) -> DataFrame:
    """Stream tracker events, adding the index of each event time's UTC hour as ``hour``."""
    events = stream_table(spark, data_dir, "page_events", config.files_per_batch)
    return events.withColumn("hour", time_bucket("event_time", HOUR))


def is_on_time() -> Column:
    """Return whether an event has an event time and was received within ``ALLOWED_DELAY``."""
    return or_else(
        micros_between("event_time", "received_at") <= micros(ALLOWED_DELAY), False
    )


def hour_start() -> Column:
    """Return the start timestamp of the ``hour`` bucket."""
    return F.timestamp_seconds(F.col("hour") * int(HOUR.total_seconds()))
