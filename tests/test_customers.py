"""Example-based tests for customer segments and profiles."""

import pytest

from tests.builders import timestamp_at, make_line_item, order, session, user
from tests.compare import collect_rows
from tillwise.customers.profiles import (
    USERS_TABLE,
    load_customer_profiles,
    preferred_category,
    segment_summary,
    user_activity,
)
from tillwise.customers.segments import high_value_customers, segment_thresholds


@pytest.fixture
def ten_buyers(data_dir):
    return data_dir(
        shop_users=[user(f"u{spend}") for spend in range(1, 11)],
        shop_transactions=[
            order(f"t{spend}", f"u{spend}", float(spend)) for spend in range(1, 11)
        ],
    )


def test_thresholds_use_discrete_percentiles(spark, ten_buyers):
    assert collect_rows(segment_thresholds(spark, ten_buyers)) == [(10, 9.0, 5.0, 1, 1)]


def test_boundary_values_are_assigned_to_higher_segment(spark, ten_buyers):
    assert collect_rows(
        segment_summary(spark, ten_buyers),
        "size_rank",
        "label",
        "user_count",
        "avg_spend",
    ) == [
        (1, "Frequent Buyer", 10, 5.5),
        (2, "Low Value", 4, 2.5),
        (3, "Medium Value", 4, 6.5),
        (4, "High Value", 2, 9.5),
    ]


def test_filters_customers_by_tag_and_rejects_unknown_tags(spark, ten_buyers):
    assert collect_rows(
        high_value_customers(spark, ten_buyers, "low_value"), "total_spent"
    ) == [(1,), (2,), (3,), (4,)]
    with pytest.raises(ValueError, match="Unknown tag"):
        high_value_customers(spark, ten_buyers, "gold")


def test_merges_update_own_fields_without_inserting_users(spark, data_dir, warehouse):
    input_dir = data_dir(
        shop_users=[user("idle"), user("u1")],
        shop_transactions=[
            order("t1", "u1", items=[make_line_item("p")]),
            order("t2", "stranger", items=[make_line_item("p")]),
        ],
        shop_products=[{"product_id": "p"}],
        shop_sessions=[
            session("old"),
            session("new", start_time=timestamp_at(hours=1)),
            session("other", "stranger"),
        ],
    )
    load_customer_profiles(spark, input_dir, warehouse.root)
    preferred_category(spark, input_dir, warehouse.root)
    user_activity(spark, input_dir, warehouse.root)
    assert collect_rows(
        warehouse.read(USERS_TABLE), "lifetime_summary.preferred_category"
    ) == [(None,), ("Unknown",)]
    fields = [
        "lifetime_summary.total_spent",
        "segmentation_tags",
        "lifetime_summary.total_sessions",
        "recent_sessions",
    ]
    assert collect_rows(warehouse.read(USERS_TABLE), "user_id", *fields) == [
        ("idle", 0, [], 0, []),
        ("u1", 10, ["high_value", "frequent_buyer"], 2, ["new", "old"]),
    ]
