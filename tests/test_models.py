"""Check that models are accurate on holdout data, avoid temporal leakage and handle edge-case rows."""

import random
from collections import Counter
from datetime import date

import numpy as np
import pytest

from tests.builders import timestamp_at, order, session, user, view, write_tables
from tests.compare import assert_same_rows, collect_rows, sql_rows
from tillwise import plain_sql
from tillwise.models.clusters import (
    CLUSTER_CENTRES,
    CLUSTER_MODEL,
    RFM_COLUMNS,
    customer_clusters,
)
from tillwise.models.conversion import conversion_model
from tillwise.models.forecast import category_sales_forecast
from tillwise.models.spend import future_spend_model

CATALOG_VIEWS_SQL = """
    SELECT DISTINCT user_id, product_id, started < '2026-03-15' AS is_history
    FROM viewed JOIN sessions USING (session_id, user_id) JOIN shop_products USING (product_id)
    WHERE started IS NOT NULL"""


def exact_rows(folder, query: str) -> list[tuple]:
    return sql_rows(folder, plain_sql.expand_query(query))


def test_conversion_model_meets_auc_and_calibration_thresholds(spark, sample_dir):
    scored = conversion_model(spark, sample_dir).toPandas()
    positives = scored.converted.sum()
    negatives = (~scored.converted).sum()
    auc = (
        (
            scored.probability.rank()[scored.converted].sum()
            - positives * (positives + 1) / 2
        )
        / positives
        / negatives
    )
    assert auc > 0.8
    assert scored.probability.mean() == pytest.approx(scored.converted.mean(), abs=0.03)


def test_conversion_model_uses_only_early_session_features_and_handles_edge_cases(
    spark, data_dir
):
    first_views = [view("home"), None, view(None)]
    cutoff = "2026-03-15T00:00:00"
    outcome = {
        "cart_contents": {"p": {}},
        "conversion_status": "converted",
        "duration_seconds": 9,
        "end_time": cutoff,
    }
    sessions = [
        session("only history", page_views=first_views),
        session("short", start_time=cutoff, page_views=first_views),
        *[
            session(
                "long",
                start_time=cutoff,
                page_views=[*first_views, view("confirmation")],
                **outcome,
            )
        ]
        * 2,
        session("unseen", start_time=cutoff, referrer="new"),
        session("undated", start_time=None),
    ]
    scored = collect_rows(
        conversion_model(spark, data_dir(shop_sessions=sessions)).drop("user_id")
    )
    assert [row[:2] for row in scored] == [
        ("long", True),
        ("short", False),
        ("unseen", False),
    ]
    assert scored[0][2] == scored[1][2] and all(0 < row[2] < 1 for row in scored)


def test_clustering_converges_with_low_inertia(spark, sample_dir, warehouse):
    buyers = customer_clusters(spark, sample_dir, warehouse.root).toPandas()
    log_rfm = np.log1p(buyers[RFM_COLUMNS].clip(lower=0).to_numpy(float))
    features = (log_rfm - log_rfm.mean(axis=0)) / log_rfm.std(axis=0)
    centroids = np.array(
        [features[buyers.cluster == cluster].mean(axis=0) for cluster in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == buyers.cluster).mean() >= 0.98
    assert (
        squared_distances[np.arange(len(features)), buyers.cluster].sum()
        <= 0.35 * (features**2).sum()
    )
    assert dict(
        collect_rows(warehouse.read(CLUSTER_CENTRES), "cluster", "size")
    ) == Counter(buyers.cluster)
    assert warehouse.has(CLUSTER_MODEL)


def test_buyers_with_identical_features_share_a_cluster(spark, data_dir):
    orders = [
        order("t1", "a"),
        order("t2", "b"),
        order("t3", "c", -5.0, timestamp=timestamp_at(hours=-13)),
    ]
    orders += [
        order("t4", "c", None, timestamp=timestamp_at(days=-3)),
        order("t5", "undated", timestamp=""),
    ]
    buyer_a, buyer_b, buyer_c = collect_rows(
        customer_clusters(spark, data_dir(shop_transactions=orders))
    )
    assert buyer_a[1:] == buyer_b[1:] and buyer_a[:4] == ("a", 0, 1, 10.0)
    assert buyer_c[:4] == ("c", 1, 2, -5.0) and buyer_c[4] != buyer_a[4]


def test_future_spend_model_meets_rank_correlation_and_calibration_thresholds(
    spark, sample_dir
):
    result_df = future_spend_model(spark, sample_dir)
    actual_spend_sql = """SELECT user_id,
            CAST(coalesce(sum(amount) FILTER (order_time >= '2026-03-01' AND order_time < '2026-03-31'), 0) AS DOUBLE)
        FROM shop_users LEFT JOIN completed USING (user_id) GROUP BY user_id"""
    assert_same_rows(
        collect_rows(result_df, "user_id", "actual_spend"),
        exact_rows(sample_dir, actual_spend_sql),
    )
    users = result_df.toPandas()
    assert users.predicted_spend.rank().corr(users.actual_spend.rank()) > 0.35
    assert users.predicted_spend.sum() == pytest.approx(
        users.actual_spend.sum(), rel=0.25
    )


def test_future_spend_predictions_ignore_orders_from_cutoff_onward(spark, tmp_path):
    users = [user(user_id) for user_id in ("u1", "u2", "idle")]
    totals = [30.0, None, -2.0, 30.0]
    past = [
        order(
            f"t{day}", f"u{day % 3}", totals[day % 4], timestamp=timestamp_at(days=day)
        )
        for day in range(50)
    ]
    future = [order("later", "idle", 500.0, timestamp="2026-03-01T00:00:00")]
    predictions = [
        collect_rows(future_spend_model(spark, input_dir), "user_id", "predicted_spend")
        for input_dir in (
            write_tables(tmp_path / "past", shop_users=users, shop_transactions=past),
            write_tables(
                tmp_path / "both", shop_users=users, shop_transactions=past + future
            ),
            write_tables(
                tmp_path / "future", shop_users=users, shop_transactions=future
            ),
        )
    ]
    assert_same_rows(predictions[0], predictions[1])
    assert all(0 <= spend < 1000 for _, spend in predictions[0])
    assert predictions[2] == [("idle", 0), ("u1", 0), ("u2", 0)]


def test_outlier_order_does_not_change_ranking_of_other_users(spark, data_dir):
    intervals = {"daily": 1, "weekly": 7, "monthly": 28}
    order_days = [
        (user_id, day)
        for user_id, interval in intervals.items()
        for day in range(0, 54, interval)
    ]
    orders = [
        order(f"{user_id}{day}", user_id, timestamp=timestamp_at(days=day))
        for user_id, day in order_days
    ]
    orders.append(order("huge", "newcomer", 1e9, timestamp=timestamp_at(days=50)))
    input_dir = data_dir(
        shop_users=[user(user_id) for user_id in [*intervals, "newcomer"]],
        shop_transactions=orders,
    )
    predicted_spend = dict(
        collect_rows(future_spend_model(spark, input_dir), "user_id", "predicted_spend")
    )
    assert (
        predicted_spend["daily"]
        > predicted_spend["weekly"]
        > predicted_spend["monthly"]
    )
    assert predicted_spend["daily"] == pytest.approx(300, rel=0.25)


def test_forecast_matches_numpy_least_squares(spark, odd_dir):
    sales = exact_rows(
        odd_dir,
        "SELECT category_id, sale_date, revenue FROM daily_sales WHERE COLUMNS(*) IS NOT NULL",
    )
    revenue = {(category, day.toordinal()): amount for category, day, amount in sales}
    days = np.arange(min(day for _, day in revenue), max(day for _, day in revenue) + 7)
    design_matrix = np.column_stack([days - days[0], np.eye(7)[days % 7]])
    expected = []
    for category in {category for category, _ in revenue}:
        coefficients = np.linalg.lstsq(
            design_matrix[:-7], [revenue.get((category, day), 0) for day in days[:-7]]
        )[0]
        forecast = zip(days[-7:], design_matrix[-7:] @ coefficients)
        expected += [
            (category, date.fromordinal(day), max(amount, 0))
            for day, amount in forecast
        ]
    assert_same_rows(collect_rows(category_sales_forecast(spark, odd_dir)), expected)
