"""Example-based and brute-force tests for product co-views and the product graph."""

import random

from tests.builders import make_view_sessions
from tests.compare import collect_rows
from tillwise.affinity.coviews import affinity_baseline, product_affinity
from tillwise.affinity.report import BASELINE_TABLE, affinity_report, report_affinity
from tillwise.sources import schemas
from tillwise.sources.tables import empty_dataframe


def test_baseline_includes_only_sessions_with_multiple_distinct_products(
    spark, data_dir
):
    input_dir = data_dir(
        shop_sessions=make_view_sessions(
            ["a", "b", "c"], ["b", "a", "b"], ["d", "d", None], [], None
        )
    )
    assert collect_rows(product_affinity(spark, input_dir)) == [
        ("a", "b", 2),
        ("a", "c", 1),
        ("b", "c", 1),
    ]
    assert collect_rows(affinity_baseline(spark, input_dir)) == [(3, 4, 3.0, 4 / 3, 2)]


def test_report_truncates_names_and_handles_missing_sources(spark, data_dir, warehouse):
    names = {"a": "x" * 25, "b": "y" * 26, "c": None}
    input_dir = data_dir(
        shop_sessions=make_view_sessions(["a", "b"], ["c", "d"]),
        shop_products=[
            {"product_id": product, "name": name} for product, name in names.items()
        ],
    )
    assert collect_rows(
        affinity_report(spark, input_dir, warehouse.root),
        "pair_rank",
        "pair_label",
        "possible_pairs",
    ) == [
        (1, "x" * 25 + "\n+\n" + "y" * 22 + "...", 6.0),
        (2, "Unknown\n+\nd", 6.0),
    ]
    warehouse.withdraw(BASELINE_TABLE)
    fallback_report = report_affinity(
        warehouse, empty_dataframe(spark, schemas.PRODUCTS)
    )
    assert collect_rows(fallback_report, "pair_label", "possible_pairs") == [
        ("a\n+\nb", None),
        ("c\n+\nd", None),
    ]
