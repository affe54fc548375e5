"""Check that approximate aggregations stay within their error bounds of the exact results."""

import bisect
import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.compare import collect_rows, sql_rows
from tillwise import plain_sql
from tillwise.affinity.coviews import approx_frequent_pairs
from tillwise.clickstream.estimates import (
    approx_dwell_quantiles,
    approx_product_reach,
    approx_rolling_visitors,
    build_daily_visitor_sketches,
    estimate_product_reach,
    estimate_rolling_visitors,
)
from tillwise.customers.segments import approx_segment_thresholds


@pytest.fixture(params=["odd_dir", "sample_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def exact_rows(folder, query: str) -> list[tuple]:
    return sql_rows(folder, plain_sql.expand_query(query))


def assert_approx_quantile(estimate, values: list, quantile: float):
    values = sorted(values)
    min_rank = bisect.bisect_left(values, estimate)
    max_rank = bisect.bisect_right(values, estimate) - 1
    tolerance = 0.005 * len(values) + 2
    assert (
        min_rank <= max_rank
        and min_rank - tolerance
        <= math.floor(quantile * len(values))
        <= max_rank + tolerance
    )


def test_approx_segment_thresholds_are_within_rank_tolerance(spark, folder):
    spends, counts = zip(
        *exact_rows(
            folder, "SELECT CAST(spent AS DOUBLE) AS spend, purchases FROM buyers"
        )
    )
    thresholds = approx_segment_thresholds(spark, folder).first()
    assert thresholds.buyers == len(spends)
    for metric, values in {"spend": spends, "count": counts}.items():
        assert_approx_quantile(thresholds[f"{metric}_high"], values, 0.8)
        assert_approx_quantile(thresholds[f"{metric}_mid"], values, 0.4)


def test_approx_dwell_quantiles_are_within_rank_tolerance(spark, folder):
    groups = exact_rows(
        folder,
        """SELECT coalesce(page_type, 'unknown') AS page, coalesce(device_profile.type, 'unknown') AS device,
            list(view_duration) AS durations
        FROM views WHERE view_duration >= 0 GROUP BY ALL""",
    )
    actual = collect_rows(approx_dwell_quantiles(spark, folder))
    assert [row[:3] for row in actual] == [
        (page, device, len(durations)) for page, device, durations in groups
    ]
    for row, (_, _, durations) in zip(actual, groups):
        for estimate, quantile in zip(row[3:], (0.5, 0.9, 0.99)):
            assert_approx_quantile(estimate, durations, quantile)


def test_approx_frequent_pairs_returns_exact_counts(spark, folder):
    frequent_pairs_sql = """SELECT coviews.*, total_pair_instances FROM coviews, coview_baseline
        WHERE 10000 * co_occurrence_count >= total_pair_instances"""
    assert collect_rows(approx_frequent_pairs(spark, folder)) == exact_rows(
        folder, frequent_pairs_sql
    )


def test_distinct_counts_are_exact_at_low_cardinality(spark, folder):
    reach_sql = "SELECT product_id, count(DISTINCT user_id) AS users FROM viewed GROUP BY product_id"
    assert collect_rows(approx_product_reach(spark, folder)) == exact_rows(
        folder, reach_sql
    )
    rolling_visitors_sql = """
        WITH visits AS (
            SELECT DISTINCT category_id, CAST(started AS DATE) AS day, user_id FROM views WHERE category_id <> ''
        )
        SELECT category_id, today.day, count(DISTINCT user_id) FILTER (visits.day = today.day) AS daily,
            count(DISTINCT user_id) AS weekly
        FROM (SELECT DISTINCT category_id, day FROM visits) today JOIN visits USING (category_id)
        WHERE visits.day BETWEEN today.day - 6 AND today.day GROUP BY ALL"""
    assert collect_rows(approx_rolling_visitors(spark, folder)) == exact_rows(
        folder, rolling_visitors_sql
    )


def test_high_cardinality_sketches_have_bounded_error_and_size_and_ignore_duplicates(
    spark,
):
    # Each of the two days has 60,000 users, half of whom visit on both days.
    sessions_df = spark.range(120_000).select(
        (F.col("id") % 90_000).cast("string").alias("user_id"),
        F.when(F.col("id") < 60_000, "2026-01-01T10:00:00")
        .otherwise("2026-01-07T10:00:00")
        .alias("start_time"),
        F.array(F.lit("p")).alias("viewed_products"),
        F.array(F.struct(F.lit("c").alias("category_id"))).alias("page_views"),
    )
    reach = collect_rows(estimate_product_reach(sessions_df.coalesce(1)))
    assert reach == [("p", pytest.approx(90_000, rel=0.05))]
    assert (
        collect_rows(
            estimate_product_reach(sessions_df.union(sessions_df).repartition(7))
        )
        == reach
    )

    sketches_df = build_daily_visitor_sketches(sessions_df)
    assert sketches_df.agg(F.max(F.length("sketch"))).first()[0] <= 66_000
    assert collect_rows(estimate_rolling_visitors(sketches_df)) == [
        (
            "c",
            date(2026, 1, 1),
            pytest.approx(60_000, rel=0.05),
            pytest.approx(60_000, rel=0.05),
        ),
        (
            "c",
            date(2026, 1, 7),
            pytest.approx(60_000, rel=0.05),
            pytest.approx(90_000, rel=0.05),
        ),
    ]
