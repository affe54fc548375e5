"""Tests for warehouse storage, JSON delivery I/O and scratch directories."""

import gzip
import json
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, collect_rows
from tillwise.clickstream.sessions import export_session_chunks
from tillwise.sources import files, scratch
from tillwise.sources.delivery import PATTERNS, Delivery
from tillwise.sources.tables import read_table
from tillwise.sources.warehouse import Warehouse


def local(path: str) -> Path:
    return Path(urlparse(path).path)


def test_table_can_be_overwritten_by_query_that_reads_it(spark, warehouse):
    warehouse.write("numbers", spark.range(3))
    (original_location,) = warehouse.locations("numbers")
    warehouse.write("numbers", warehouse.read("numbers").filter("id > 0"))
    assert collect_rows(warehouse.read("numbers")) == [(1,), (2,)]
    assert list(map(local, warehouse.superseded("numbers"))) == [
        local(original_location)
    ]


def test_reclaim_deletes_only_superseded_versions_from_current_run(spark, warehouse):
    Warehouse(spark, warehouse.root).write("numbers", spark.range(9))
    (other_run_location,) = warehouse.locations("numbers")
    for num_rows in (3, 2, 1):
        warehouse.write("numbers", spark.range(num_rows))
    warehouse.reclaim(keep_versions=2)
    assert len(warehouse.superseded("numbers")) == 2
    warehouse.reclaim()
    assert list(map(local, warehouse.superseded("numbers"))) == [
        local(other_run_location)
    ]
    assert collect_rows(warehouse.read("numbers")) == [(0,)]
    with pytest.raises(ValueError):
        warehouse.reclaim(keep_versions=0)


def test_failed_write_preserves_previous_version(spark, warehouse):
    warehouse.write("numbers", spark.range(2))
    with pytest.raises(PySparkException):
        warehouse.write(
            "numbers", spark.range(9).filter(F.assert_true(F.col("id") < 8).isNull())
        )
    assert collect_rows(warehouse.read("numbers")) == [(0,), (1,)]


def test_withdrawn_table_is_unreadable_until_rewritten(spark, warehouse):
    warehouse.write("numbers", spark.range(2))
    warehouse.withdraw("numbers")
    with pytest.raises(FileNotFoundError):
        warehouse.read("numbers")
    warehouse.write("numbers", spark.range(1))
    assert collect_rows(warehouse.read("numbers")) == [(0,)]


def test_csv_round_trip_preserves_nulls_and_special_characters(spark, warehouse):
    texts = [
        None,
        "",
        " padded ",
        "a\nb",
        "a\r\nb",
        'say "a,b"',
        '""',
        "back\\",
        "\\N",
        "#hash",
        "😀",
    ]
    df = spark.createDataFrame(
        [(text, 0.1 + 0.2) for text in texts], "text STRING, number DOUBLE"
    )
    assert collect_rows(warehouse.write_csv("texts", df)) == collect_rows(df)


def test_write_text_atomic_does_not_overwrite_existing_file(spark, tmp_path):
    files.write_text_atomic(spark, f"{tmp_path}/note", "first é")
    with pytest.raises(FileExistsError):
        files.write_text_atomic(spark, f"{tmp_path}/note", "second")
    assert files.read_text_file(spark, f"{tmp_path}/note") == "first é"


def test_temporary_space_uses_checkpoint_dir_and_deletes_only_its_own_files(
    spark, tmp_path
):
    original_scratch_dir = scratch.shared_scratch_dir(spark)
    spark.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    spark.conf.set("spark.checkpoint.dir", str(tmp_path))
    try:
        materialized_df = scratch.materialize(spark.range(3))
        with scratch.temporary_space(spark):
            temp_file = local(scratch.materialize(spark.range(3)).inputFiles()[0])
            assert temp_file.is_relative_to(tmp_path) and temp_file.exists()
    finally:
        spark.conf.set("spark.checkpoint.dir", original_scratch_dir)
    assert not temp_file.exists()
    assert materialized_df.count() == 3


@pytest.mark.parametrize("table", PATTERNS)
def test_delivery_round_trip_preserves_rows(spark, odd_dir, tmp_path, table):
    df = read_table(spark, odd_dir, table)
    delivery = Delivery(spark, tmp_path)
    delivery.write(table, df.repartition(2), records_per_file=40)
    record_counts = [
        len(json.loads(text))
        for path in tmp_path.glob("*/part-*")
        if (text := path.read_text())
    ]
    assert sum(record_counts) == df.count() and max(record_counts) <= 40
    assert_same_rows(collect_rows(delivery.read(table)), collect_rows(df))


@pytest.mark.parametrize("count, sizes", [(1, [1]), (8, [4, 4]), (9, [1, 4, 4])])
def test_compressed_delivery_files_contain_complete_json_arrays(
    spark, tmp_path, count, sizes
):
    df = spark.range(count, numPartitions=1).selectExpr(
        "string(id) AS state", "'North' AS region_name"
    )
    delivery = Delivery(spark, tmp_path)
    delivery.write("region_names", df, records_per_file=4, compression="gzip")
    assert (
        sorted(
            len(json.loads(gzip.decompress(path.read_bytes())))
            for path in tmp_path.glob("*/part-*")
        )
        == sizes
    )
    delivery.require_whole("region_names")
    assert_same_rows(collect_rows(delivery.read("region_names")), collect_rows(df))


def test_delivery_reads_json_arrays_and_json_lines_and_nulls_type_mismatches(
    spark, tmp_path
):
    # The values with mismatched types are synthetic test data.
    records = [
        {"session_id": "a", "duration_seconds": "long", "more": [1]},
        {"session_id": "b", "duration_seconds": 5},
    ]
    (tmp_path / "sessions_0.json").write_text(json.dumps(records))
    (tmp_path / "sessions_1.jsonl").write_text("\n".join(map(json.dumps, records)))
    delivery = Delivery(spark, tmp_path)
    sessions = collect_rows(
        delivery.read("shop_sessions"), "session_id", "duration_seconds"
    )
    assert sessions == [("a", None), ("a", None), ("b", 5), ("b", 5)]
    with pytest.raises(FileNotFoundError, match="users.json"):
        delivery.read("shop_users")


def test_session_export_preserves_rows_and_limits_records_per_file(
    spark, odd_dir, warehouse
):
    for records_per_file in (100, 50):
        export_session_chunks(spark, odd_dir, warehouse.root, records_per_file)
    (export_dir,) = warehouse.locations("session_export")
    assert (
        max(path.read_bytes().count(b"\n") for path in local(export_dir).glob("*.json"))
        == 50
    )
    assert_same_rows(
        collect_rows(warehouse.read("session_export")),
        collect_rows(read_table(spark, odd_dir, "shop_sessions")),
    )
