"""Example-based tests for order and revenue jobs."""

import pytest

from tests.builders import timestamp_at, make_line_item, order, user
from tests.compare import collect_rows
from tillwise.sales.categories import category_revenue_trend, daily_sales_by_category
from tillwise.sales.orders import (
    REJECTED_TRANSACTIONS,
    clean_transactions,
    user_order_lookup,
)
from tillwise.sales.regions import top_state_revenue

CATALOG = {
    "shop_categories": [{"category_id": name, "name": name} for name in "AB"],
    "shop_products": [
        {"product_id": name.lower(), "category_id": name} for name in "AB"
    ],
}


def test_rows_with_null_transaction_id_or_user_id_are_quarantined(
    spark, data_dir, warehouse
):
    raw_orders = [
        order("t1"),
        order("t1"),
        order("", timestamp="soon"),
        order("t2", user_id=None),
        {},
    ]
    cleaned_df = clean_transactions(
        spark, data_dir(shop_transactions=raw_orders), warehouse.root
    )
    assert collect_rows(cleaned_df, "transaction_id") == [("",), ("t1",)]
    assert collect_rows(
        warehouse.read(REJECTED_TRANSACTIONS), "transaction_id", "reason"
    ) == [
        (None, "no transaction_id, no user_id"),
        ("t2", "no user_id"),
    ]


def test_order_lookup_filters_by_user_id_or_transaction_id(spark, data_dir):
    input_dir = data_dir(
        shop_transactions=[order("t1", "u1"), order("t2", "u1"), order("t3", "u2")]
    )
    assert collect_rows(
        user_order_lookup(spark, input_dir, user_id="u1"), "transaction_id"
    ) == [("t1",), ("t2",)]
    assert collect_rows(
        user_order_lookup(spark, input_dir, transaction_id="t3"), "transaction_id"
    ) == [("t3",)]
    assert user_order_lookup(spark, input_dir, user_id="U1").isEmpty()


def test_top_states_require_completed_revenue_strictly_above_threshold(spark, data_dir):
    input_dir = data_dir(
        shop_users=[user("u1", "NY"), user("u2", "NY"), user("u3", "CA")],
        shop_transactions=[
            order("t1", "u1", 6000.0),
            order("t2", "u1", 4000.01),
            order("t3", "u2", 900.0, status="delivered"),
            order("t4", "u3", 10000.0),
        ],
    )
    assert collect_rows(top_state_revenue(spark, input_dir)) == [
        (1, "NY", 1, 10000.01, 5000.01)
    ]
    ad_hoc_sql = "SELECT geo_data.state, count(*) AS n FROM users JOIN transactions USING (user_id) GROUP BY 1"
    assert collect_rows(spark.sql(ad_hoc_sql)) == [("CA", 1), ("NY", 3)]


def test_daily_sales_counts_order_once_per_category_and_keeps_unknown_products(
    spark, data_dir
):
    sale = order(
        "t",
        items=[
            make_line_item("a", 1, 10.0),
            make_line_item("a", 2, 40.0),
            make_line_item("unknown", 1, 5.0),
        ],
    )
    daily_sales_df = daily_sales_by_category(
        spark, data_dir(shop_transactions=[sale], **CATALOG)
    )
    assert collect_rows(daily_sales_df.drop("sale_date")) == [
        (None, None, 5.0, 1, 1),
        ("A", "A", 50.0, 3, 1),
    ]


def test_revenue_moving_average_skips_days_without_sales(spark, data_dir):
    sales = [("a", day, 10.0 * day) for day in [*range(1, 9), 20]] + [
        ("b", 1, 100.0),
        ("b", 20, 300.0),
    ]
    orders = [
        order(
            f"{product}{day}",
            timestamp=timestamp_at(days=day - 5),
            items=[make_line_item(product, subtotal=amount)],
        )
        for product, day, amount in sales
    ]
    trend_df = category_revenue_trend(
        spark, data_dir(shop_transactions=orders, **CATALOG)
    )
    moving_averages = {
        (category, sale_date.day): mean
        for sale_date, category, _, mean in collect_rows(trend_df)
    }
    assert len(moving_averages) == 18
    assert [moving_averages["A", 8], moving_averages["A", 20]] == pytest.approx(
        [50, 530 / 7]
    )
    assert [moving_averages["B", day] for day in (1, 7, 8, 20)] == [100, 100, None, 300]
