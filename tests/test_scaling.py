"""Tests for predicate pushdown, column pruning, shuffle cost and data skew handling."""

import re
from random import Random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.builders import (
    event,
    make_line_item,
    order,
    session,
    view,
    make_view_sessions,
)
from tests.traffic import measure_shuffle
from tillwise.clickstream.cell_writer import sessions_to_cells
from tillwise.jobs import TABLE_JOBS
from tillwise.sources.tables import read_table

ROWS = 3000


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(job: str) -> str:
        TABLE_JOBS[job](spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def max_partition_fraction(df: DataFrame) -> float:
    sizes = (
        df.withColumn("task", F.spark_partition_id())
        .toArrow()["task"]
        .value_counts()
        .field("counts")
        .to_pylist()
    )
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize(
    "job, pushed",
    [
        ("top_state_revenue", "EqualTo(status,completed)"),
        ("user_order_lookup", "EqualTo(user_id,user_000042)"),
        ("available_products", "GreaterThan(current_stock,0)"),
        ("cells_to_activity", "EqualTo(family,activity)"),
        ("abandoned_cart_recovery", "EqualTo(conversion_status,abandoned)"),
    ],
)
def test_filters_are_pushed_down_to_scan(plan_of, job, pushed):
    assert pushed in "".join(re.findall(r"PushedFilters: .*", plan_of(job)))


@pytest.mark.parametrize(
    "job, unread",
    [
        ("top_state_revenue", ["items", "city"]),
        (
            "product_metric_series",
            ["page_type", "view_duration", "geo_data", "viewed_products"],
        ),
        ("page_transitions", ["product_id", "cart_contents"]),
        ("attributed_funnel", ["page_views", "browser", "items"]),
        ("approx_dwell_quantiles", ["timestamp", "product_id"]),
    ],
)
def test_unused_columns_and_nested_fields_are_pruned(plan_of, job, unread):
    read_schemas = "".join(re.findall(r"ReadSchema: .*", plan_of(job)))
    assert read_schemas and not [name for name in unread if name in read_schemas]


def test_recent_sessions_applies_window_group_limit_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 5, Partial", plan_of("recent_sessions"))


@pytest.mark.parametrize("job", ["top_state_revenue", "top_purchase_paths"])
def test_top_n_jobs_avoid_global_sort(plan_of, job):
    plan = plan_of(job)
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_classify_sessions_avoids_collect_aggregations(plan_of):
    assert "collect_" not in plan_of("classify_sessions")


@pytest.mark.parametrize(
    "job",
    ["order_session_context", "journey_steps", "order_price_check", "dwell_times"],
)
def test_skewed_key_is_spread_across_partitions(spark, data_dir, like_a_cluster, job):
    input_dir = data_dir(
        shop_sessions=[session("s1", page_views=[view()])],
        shop_products=[{"product_id": "p"}],
        shop_transactions=[
            order(f"t{i}", session_id="s1", items=[make_line_item("p")])
            for i in range(ROWS)
        ],
        page_events=[event(i, "page_view", 0) for i in range(ROWS)],
    )
    assert max_partition_fraction(TABLE_JOBS[job](spark, input_dir)) < 0.3


def test_thresholded_pair_jobs_avoid_quadratic_cost_on_crawler_session(spark, data_dir):
    num_products = 100_000
    input_dir = data_dir(
        shop_sessions=make_view_sessions(
            [f"p{i}" for i in range(num_products)], *[["p1", "p2"]] * 2
        )
    )
    (pair,) = TABLE_JOBS["affinity_lift"](spark, input_dir).collect()
    assert pair[:3] == ("p1", "p2", 3)
    baseline = TABLE_JOBS["affinity_baseline"](spark, input_dir).first()
    assert (baseline.total_pair_instances, baseline.observed_max_count) == (
        num_products * (num_products - 1) // 2 + 2,
        3,
    )
    top_pairs = (
        TABLE_JOBS["affinity_report"](spark, input_dir).orderBy("pair_rank").collect()
    )
    tied_pairs = [
        ("p0", product_id, 1) for product_id in ("p1", "p10", "p100", "p1000")
    ]
    assert [
        (row.product_a, row.product_b, row.co_occurrence_count) for row in top_pairs
    ] == [("p1", "p2", 3), *tied_pairs]


def test_co_purchase_rules_count_coviews_only_for_rule_pairs(spark, data_dir):
    products = [f"p{i}" for i in range(60_000)]
    orders = [
        order(a, items=[make_line_item(a), make_line_item(b)])
        for a, b in zip(products[::2], products[1::2])
    ]
    input_dir = data_dir(
        shop_sessions=make_view_sessions(products), shop_transactions=orders
    )
    rules_df = TABLE_JOBS["co_purchase_rules"](spark, input_dir, min_orders=1)
    assert rules_df.groupBy("co_view_sessions").count().collect() == [
        (1, len(products))
    ]


def test_sessions_to_cells_shuffles_full_sessions_once_and_prefilters_hot_row_keys(
    spark, data_dir, like_a_cluster
):
    skewed = [session(f"s{i:04d}", "crowded", page_views=[view()]) for i in range(ROWS)]
    regular = [
        session(session_id, f"u{i}", page_views=[view()])
        for i in range(20)
        for session_id in "aab"[: i % 4]
    ]
    cells_df = sessions_to_cells(
        read_table(spark, data_dir(shop_sessions=skewed + regular), "shop_sessions")
    )
    session_ids = [
        row.cell_value for row in cells_df.collect() if row.qualifier == "session_id"
    ]
    assert sorted(session_ids) == ["a"] * 10 + ["b"] * 5 + [f"s{ROWS - 1}"]
    final_plan = (
        cells_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Initial Plan")[0]
    )
    assert sorted(re.findall(r"- Exchange (\w+)", final_plan)) == [
        "hashpartitioning",
        "rangepartitioning",
    ]


def test_page_views_of_sessions_without_orders_are_not_shuffled(
    spark, data_dir, like_a_cluster
):
    # The synthetic product IDs are long and random so that compression cannot hide their shuffle size.
    rng, id_bytes = Random(1), 500
    sessions = [
        session(f"s{i}", page_views=[view(product_id=rng.randbytes(id_bytes).hex())])
        for i in range(ROWS)
    ]
    orders = [order(f"t{i}", session_id=f"s{i}") for i in range(0, ROWS, 100)]
    input_dir = data_dir(shop_sessions=sessions, shop_transactions=orders)
    rows = []
    shuffle = measure_shuffle(
        spark,
        lambda: rows.extend(
            TABLE_JOBS["purchase_journeys"](spark, input_dir).collect()
        ),
    )
    assert sorted(row.transaction_id for row in rows) == sorted(
        record["transaction_id"] for record in orders
    )
    assert 0 < shuffle.size < ROWS * id_bytes / 4
