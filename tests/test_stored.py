"""Tests for reports, backfills and lookups on a populated warehouse, and the file layout that lookups rely on."""

from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import order, write_tables
from tests.compare import assert_same_rows, collect_rows
from tests.test_worked_examples import MONDAY, NEXT_MONDAY, SHOP, TUESDAY
from tillwise.affinity.report import TOP_PAIRS_TABLE
from tillwise.jobs import JOBS
from tillwise.sales.orders import CLEAN_TRANSACTIONS
from tillwise.sources.warehouse import Warehouse

LOAD_JOBS = [
    "load_product_catalog",
    "load_enriched_orders",
    "load_customer_profiles",
    "load_session_store",
]
REPORT_JOBS = [
    "state_revenue_report",
    "affinity_report",
    "category_revenue_trend",
    "segment_summary",
]


@pytest.fixture(scope="module")
def shop_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("shop"), **SHOP)


@pytest.fixture(scope="module")
def filled(spark, shop_dir, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("filled"))
    for job in LOAD_JOBS + REPORT_JOBS:
        JOBS[job](spark, shop_dir, warehouse.root)
    return warehouse


def get_source_locations(warehouse: Warehouse) -> dict:
    return {
        name: warehouse.locations(name)
        for name in warehouse.names()
        if not name.startswith("chart_")
    }


def test_reports_run_without_raw_tables_and_do_not_modify_sources(
    spark, filled, tmp_path
):
    original_locations = get_source_locations(filled)
    assert [
        JOBS[report](spark, str(tmp_path), filled.root).count()
        for report in REPORT_JOBS
    ] == [2, 3, 6, 4]
    assert get_source_locations(filled) == original_locations


def test_stored_reports_regenerate_all_charts_except_those_with_missing_sources(
    spark, filled, shop_dir, caplog
):
    trend_points = [(1, MONDAY, 8000), (2, TUESDAY, 9000), (3, NEXT_MONDAY, 7500)]
    segments = ["Frequent Buyer", "High Value", "Medium Value", "Regular Buyer"]
    pair_rows = [
        ("affinity_report", rank, "Unknown\n+\nUnknown", None, count)
        for rank, count in enumerate([3, 1, 1], 1)
    ]
    other_rows = [
        ("state_revenue_report", 1, "Alpha", None, 0.015),
        ("state_revenue_report", 2, "QB", None, 0.012),
        *[
            ("category_revenue_trend", position, "Tools", day, mean)
            for position, day, mean in trend_points
        ],
        *[
            ("category_revenue_trend", position, "Toys", day, 2000)
            for position, day, _ in trend_points
        ],
        *[
            ("segment_summary", rank, label, None, 1)
            for rank, label in enumerate(segments, 1)
        ],
    ]
    assert_same_rows(
        collect_rows(JOBS["stored_reports_run"](spark, filled.root, shop_dir)),
        pair_rows + other_rows,
    )

    version = filled.current(TOP_PAIRS_TABLE)
    filled.withdraw(TOP_PAIRS_TABLE)
    assert_same_rows(
        collect_rows(JOBS["stored_reports_run"](spark, filled.root, shop_dir)),
        other_rows,
    )
    assert "Skipping chart_affinity" in caplog.text
    filled.publish(TOP_PAIRS_TABLE, filled.last_number(TOP_PAIRS_TABLE) + 1, version)


def test_backfill_populates_all_placeholders_and_is_idempotent(spark, filled, shop_dir):
    expected = [
        ("products", "total_cart_adds", 3, 1, 2, 6000),
        ("products", "total_purchases", 3, 1, 6, 6000),
        ("products", "total_views", 3, 1, 1, 6000),
        ("transactions", "session_context", 4, 2, 300, 27007),
        ("users", "preferred_category", 2, 2, 1, 27000),
        ("users", "recent_sessions", 2, 2, 3, 27000),
        ("users", "total_sessions", 2, 2, 3, 27000),
    ]
    for _ in range(2):
        assert (
            collect_rows(JOBS["backfill_document_store"](spark, shop_dir, filled.root))
            == expected
        )


def test_lookups_read_stored_tables_without_modifying_them(spark, filled):
    original_locations = get_source_locations(filled)
    result_df = JOBS["stored_lookups"](spark, filled.root, product_id="b", user_id="u1")
    assert collect_rows(result_df, "lookup", "position", "detail", "amount") == [
        ("newest_sessions", 1, "s3", None),
        ("order", 1, "u1", 9000),
        ("product", 1, "Toys", 2000),
        ("tag", 1, "high_value,frequent_buyer", 15000),
    ]
    assert (
        collect_rows(JOBS["stored_lookups"](spark, filled.root, "t9", "high", "B", "u"))
        == []
    )
    assert get_source_locations(filled) == original_locations


def test_order_files_have_disjoint_key_ranges_and_split_skewed_user(
    spark, data_dir, warehouse, like_a_cluster
):
    orders = [order(f"t{i}", f"u{i % 97}" if i % 3 else "busy") for i in range(900)]
    JOBS["clean_transactions"](
        spark, data_dir(shop_transactions=orders), warehouse.root
    )
    paths = Path(warehouse.locations(CLEAN_TRANSACTIONS)[0]).rglob("*.parquet")
    rows_by_file = [pq.read_table(path).to_pylist() for path in paths]
    keys_by_file = sorted(
        [(row["user_id"], row["transaction_id"]) for row in rows]
        for rows in rows_by_file
    )
    assert len(keys_by_file) == 8 and max(map(len, keys_by_file)) < 200
    assert all(
        max(lower_keys) < min(upper_keys)
        for lower_keys, upper_keys in pairwise(keys_by_file)
    )
