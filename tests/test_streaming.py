"""Streaming output is independent of arrival order, batch boundaries, failures and restarts."""

import json
import random
import threading
import time
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.builders import append_parquet_file, event, session
from tests.compare import collect_rows
from tillwise import cli
from tillwise.jobs import TABLE_JOBS
from tillwise.plans.imports import follow_landing_folder
from tillwise.sources.warehouse import Warehouse
from tillwise.streaming import micro_batch
from tillwise.streaming.inactivity import (
    LIVE_CART_ALERTS,
    LIVE_VISITS,
    stream_abandoned_carts,
    stream_gap_sessions,
)
from tillwise.streaming.micro_batch import (
    BUCKET,
    MicroBatch,
    period_filter,
    with_bucket,
)
from tillwise.streaming.monitors import (
    LIVE_FUNNEL,
    REJECTED_EVENTS,
    stream_hourly_funnel,
)
from tillwise.streaming.pace import TriggerConfig
from tillwise.streaming.stores import LIVE_QUARANTINE, LIVE_SESSIONS

STREAMING_JOBS = [name for name in TABLE_JOBS if name.startswith("stream_")]
STREAMED_TABLES = [
    "shop_transactions",
    "shop_sessions",
    "session_files",
    "session_cells",
    "page_events",
]


def fail_after_each_write(monkeypatch, batch_number: int) -> None:
    """Inject a failure right after every write that the given batch publishes."""
    original_publish = Warehouse.publish

    def publish_and_fail(warehouse, name, published_number, version):
        original_publish(warehouse, name, published_number, version)
        if published_number == batch_number:
            raise InterruptedError("stopped for the test")

    monkeypatch.setattr(Warehouse, "publish", publish_and_fail)


def test_compaction_limits_directory_count_and_preserves_rows(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(micro_batch, "MERGE_FACTOR", 3)
    dir_counts = []
    for batch_number in range(1, 11):
        batch_df = spark.range(1).select(
            F.lit(batch_number % 4).alias("key"), F.lit(batch_number).alias("value")
        )
        MicroBatch(warehouse, batch_number).upsert("table", batch_df, ["key"])
        dir_counts.append(len(warehouse.locations("table")))
    assert dir_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]
    assert collect_rows(warehouse.read("table")) == [(0, 8), (1, 9), (2, 10), (3, 7)]
    assert len(warehouse.superseded("table")) == 8
    with pytest.raises(RuntimeError, match="ahead of its stream's checkpoint"):
        MicroBatch(warehouse, 1).upsert("table", batch_df, ["key"])


def test_stream_state_is_stored_inside_output_table(
    spark, data_dir, warehouse, monkeypatch
):
    monkeypatch.setattr(micro_batch, "MERGE_FACTOR", 2)
    input_dir = data_dir(page_events=[event(1, "page_view", 0)])
    append_parquet_file(input_dir, "page_events", [event(2, "page_view", 1)])
    stream_gap_sessions(
        spark, input_dir, warehouse.root, TriggerConfig(files_per_batch=1)
    )
    assert warehouse.names() == [LIVE_VISITS]
    assert ["/state/" in path for path in warehouse.superseded(LIVE_VISITS)] == [
        False,
        True,
    ]


def test_running_stream_cleans_up_compacted_directories(
    spark, data_dir, warehouse, monkeypatch
):
    monkeypatch.setattr(micro_batch, "MERGE_FACTOR", 2)
    monkeypatch.setattr(micro_batch, "KEPT_VERSIONS", 2)
    input_dir = data_dir(page_events=[event(0, "page_view", 0)])
    for i in range(1, 5):
        append_parquet_file(input_dir, "page_events", [event(i, "page_view", i)])
    visits = stream_gap_sessions(
        spark, input_dir, warehouse.root, TriggerConfig(files_per_batch=1)
    )
    assert collect_rows(visits) == [
        ("u1", datetime(2026, 1, 5, 12), datetime(2026, 1, 5, 12, 4), 5, 5)
    ]
    assert warehouse.superseded(LIVE_VISITS) == []


def test_out_of_order_event_merges_two_visits(spark, data_dir, warehouse):
    input_dir = data_dir(
        page_events=[event(1, "page_view", 0), event(2, "payment", 60)]
    )
    assert stream_gap_sessions(spark, input_dir, warehouse.root).count() == 2
    for new_events in ([], [event(3, "page_view", 30, delay=45)]):
        append_parquet_file(input_dir, "page_events", new_events)
        visits = stream_gap_sessions(spark, input_dir, warehouse.root)
    assert collect_rows(visits) == [
        ("u1", datetime(2026, 1, 5, 12), datetime(2026, 1, 5, 13), 3, 2)
    ]


def test_open_cart_survives_restart_without_duplicate_alerts(
    spark, data_dir, warehouse
):
    def run_and_collect_alerts(arrival: str, *events: dict) -> list[tuple]:
        append_parquet_file(input_dir, "page_events", list(events))
        return collect_rows(
            stream_abandoned_carts(spark, input_dir, warehouse.root, arrival=arrival),
            "event_id",
            "cart_units",
        )

    input_dir = data_dir()
    first_update = event(1, "cart_update", 0, quantity=2)
    assert (
        run_and_collect_alerts("ordered", first_update, event(9, "page_view", 90)) == []
    )
    assert run_and_collect_alerts(
        "ordered", first_update, event(2, "cart_update", 100, quantity=1)
    ) == [(1, 2)]
    assert run_and_collect_alerts("ended") == [(1, 2), (2, 3)]
    assert (
        warehouse.scan(LIVE_CART_ALERTS, warehouse.current(LIVE_CART_ALERTS)).count()
        == 2
    )


def test_active_cart_raises_no_alert_between_batches(spark, data_dir, warehouse):
    input_dir = data_dir()
    updates = [
        event(2, "cart_update", 5, quantity=1),
        event(1, "cart_update", 0, quantity=2),
    ]
    for new_event in [*updates, event(3, "payment", 10)]:
        append_parquet_file(input_dir, "page_events", [new_event])
        stream_abandoned_carts(spark, input_dir, warehouse.root)
        assert not warehouse.has(LIVE_CART_ALERTS)
    assert stream_abandoned_carts(
        spark, input_dir, warehouse.root, arrival="ended"
    ).isEmpty()


def test_batch_scans_only_affected_buckets(spark, warehouse):
    MicroBatch(warehouse, 1).upsert(
        "table",
        with_bucket(spark.range(1_000_000, numPartitions=2), "id"),
        [BUCKET, "id"],
    )
    batch_df = with_bucket(spark.range(7, 8), "id")
    stored_df = MicroBatch(warehouse, 2).stored(
        "table", period_filter(batch_df, BUCKET)
    )
    assert 7 in [row.id for row in stored_df.collect()]
    scan = stored_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 100_000


def test_all_readers_reject_malformed_json(spark, data_dir):
    # The malformed payloads are synthetic.
    valid_json = json.dumps([session("s")])
    payloads = [
        f"{valid_json},{valid_json}]",
        json.dumps([session("s", duration_seconds=float("nan"))]),
    ]
    values = [
        '{"quantity":2},1] x',
        '{"quantity":2,"price":NaN}',
        json.dumps('{"quantity":2}'),
    ]
    base_cell = {"row_key": "u|1", "family": "activity"}
    input_dir = data_dir(
        session_files=[
            {"file_name": f"sessions_{i}.json", "content": payload}
            for i, payload in enumerate(payloads)
        ],
        session_cells=[
            base_cell
            | {"write_id": i, "qualifier": f"cart_{i}", "cell_value": values[i]}
            for i in range(3)
        ],
    )
    assert (
        collect_rows(TABLE_JOBS["ingest_session_shards"](spark, input_dir), "status")
        == [("failed",)] * 2
    )
    assert TABLE_JOBS["stream_session_ingest"](spark, input_dir).isEmpty()
    assert (
        collect_rows(
            TABLE_JOBS["cells_to_activity"](spark, input_dir), "quantity", "price"
        )
        == [(None, None)] * 3
    )


def test_late_and_null_timestamp_events_are_rejected_once(spark, data_dir, warehouse):
    null_time_event = event(3, "payment", 0, event_time=None)
    events = [
        event(1, "payment", 0, delay=60),
        event(2, "payment", 0, delay=61),
        null_time_event,
    ]
    funnel = stream_hourly_funnel(
        spark, data_dir(page_events=events * 2), warehouse.root
    )
    assert collect_rows(funnel) == [(datetime(2026, 1, 5, 12), 1, 0, 0, 1)]
    assert collect_rows(warehouse.read(REJECTED_EVENTS), "event_id", "reason") == [
        (2, "late"),
        (3, "no event_time"),
    ]


def test_cli_sets_files_per_batch(spark, data_dir, warehouse):
    input_dir = data_dir(page_events=[event(1, "page_view", 0)])
    for event_id in (2, 3):
        append_parquet_file(
            input_dir, "page_events", [event(event_id, "payment", event_id)]
        )
    argv = [
        "stream_hourly_funnel",
        input_dir,
        "--output-dir",
        warehouse.root,
        "--files-per-batch",
        "1",
    ]
    cli.run(spark, cli.build_parser().parse_args(argv))
    assert len(warehouse.locations(LIVE_FUNNEL)) == 3
    assert collect_rows(
        warehouse.read(LIVE_FUNNEL), "active_sessions", "paying_sessions"
    ) == [(1, 1)]


def test_landing_files_are_ingested_as_they_arrive(spark, tmp_path, warehouse):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    assert follow_landing_folder(spark, str(landing_dir), warehouse.root).isEmpty()

    trigger = TriggerConfig(every="1 second")
    thread = threading.Thread(
        target=follow_landing_folder,
        args=(spark, str(landing_dir), warehouse.root, trigger),
    )
    thread.start()
    while thread.is_alive() and not spark.streams.active:
        time.sleep(0.1)
    (query,) = spark.streams.active
    try:
        # The truncated file is synthetic.
        payloads = {
            9: json.dumps([session("s", referrer="wins")]),
            10: json.dumps([session("s")]),
            11: "[{",
        }
        for shard_number, payload in payloads.items():
            (landing_dir / "upload").write_text(payload)
            (landing_dir / "upload").rename(
                landing_dir / f"sessions_{shard_number}.json"
            )
            query.processAllAvailable()
    finally:
        query.stop()
        thread.join()
    assert collect_rows(warehouse.read(LIVE_SESSIONS), "file_name", "referrer") == [
        ("sessions_9.json", "wins")
    ]
    assert collect_rows(warehouse.read(LIVE_QUARANTINE), "file_name", "text") == [
        ("sessions_11.json", "[{")
    ]
