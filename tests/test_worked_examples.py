"""Hand-computed results for a dataset of three products, four orders, three sessions and two tracked visits."""

from datetime import date, timedelta
from math import exp

import pytest

from tests.builders import (
    BASE_TIME,
    timestamp_at,
    event,
    make_line_item,
    order,
    session,
    user,
    view,
    write_tables,
)
from tests.compare import collect_rows
from tillwise.jobs import TABLE_JOBS

MONDAY = date(2026, 1, 5)
TUESDAY = date(2026, 1, 6)
NEXT_MONDAY = date(2026, 1, 12)


def moment(**offset):
    return BASE_TIME + timedelta(**offset)


def make_order(
    transaction_id, user_id, quantity, price, discount, total, **fields
) -> dict:
    """Build an order with ``quantity`` units of product a and one unit of product b."""
    items = [
        make_line_item("a", quantity, quantity * price, unit_price=price),
        make_line_item("b", 1, 2000, unit_price=2000),
    ]
    amounts = {"subtotal": quantity * price + 2000, "discount": discount}
    return order(transaction_id, user_id, total, items=items, **amounts, **fields)


def product(product_id, category_id, stock, *price_history) -> dict:
    prices = [
        {"price": price, "date": timestamp_at(days=day)} for day, price in price_history
    ]
    fields = {
        "is_active": True,
        "current_stock": stock,
        "base_price": 2000,
        "price_history": prices,
    }
    return {
        "product_id": product_id,
        "category_id": category_id,
        "subcategory_id": f"sub {product_id}",
        **fields,
    }


CLICKS = [
    view("cart", timestamp=timestamp_at(minutes=2)),
    view("home"),
    view("product_detail", "a", timestamp=timestamp_at(minutes=1)),
]
CONVERTED = {"conversion_status": "converted", "cart_contents": {"a": {"quantity": 3}}}
SHOP = {
    "shop_categories": [
        {
            "category_id": "c1",
            "name": "Tools",
            "subcategories": [{"subcategory_id": "sub a", "profit_margin": 0.5}],
        },
        {"category_id": "c2", "name": "Toys"},
    ],
    "shop_products": [
        product("a", "c1", 5, (1, 5000), (-1, 4000)),
        product("b", "c2", 0, (-1, 2000)),
        product("c", "gone", 1),
    ],
    "shop_users": [user("u1", "QA"), user("u2", "QB")],
    "region_names": [{"state": "QA", "region_name": "Alpha"}],
    "shop_sessions": [
        *[
            session(
                "s1",
                viewed_products=["a", "b"],
                page_views=CLICKS,
                duration_seconds=300,
                **CONVERTED,
            )
        ]
        * 2,
        session(
            "s2", "u2", viewed_products=["b", "a", "a"], page_views=[view("home")] * 2
        ),
        session("s3", viewed_products=["a", "b", "c"], **CONVERTED),
    ],
    "shop_transactions": [
        *[
            make_order(
                "t1",
                "u1",
                2,
                4000,
                1000,
                9000,
                session_id="s1",
                timestamp=timestamp_at(minutes=5),
            )
        ]
        * 2,
        make_order("t2", "u1", 1, 4500, 0, 6000, timestamp=timestamp_at(days=7)),
        make_order(
            "t3",
            "u2",
            2,
            5000,
            0,
            12000,
            session_id="s2",
            timestamp=timestamp_at(hours=25),
        ),
        order("t4", "stranger", 7, session_id="s1", status="shipped", timestamp=None),
    ],
    "page_events": [
        event(1, "page_view", 0, page_type="product_detail", product_id="a"),
        *[event(2, "cart_update", 1, product_id="a", quantity=3, price=2.5)] * 2,
        event(3, "cart_update", 2, product_id="a", quantity=-1),
        event(4, "page_view", 3, page_type="checkout"),
        event(5, "payment", 5, discount_rate=0.1),
        event(6, "cart_update", 0, session_id="s2", product_id="b", quantity=1),
    ],
}

_TOP_CATEGORIES = (["Tools", "Toys"], [22500, 6000])
_JOURNEY = [
    (1, "home", None, None, None),
    (2, "product_detail", None, "a", None),
    (0, "cart", None, None, None),
]
_TRACKED_VIEWS = [
    (BASE_TIME, "product_detail", "a", None),
    (moment(minutes=3), "checkout", None, None),
]
_EXPECTED_ZERO_COUNT_PAIRS = 3 * exp(-5 / 3)


@pytest.fixture(scope="module")
def shop_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("worked"), **SHOP)


def test_enriched_orders_include_product_details(spark, shop_dir):
    first, *_, last = collect_rows(TABLE_JOBS["load_enriched_orders"](spark, shop_dir))
    items = [
        ("a", None, 2, 4000, 8000, "c1", "Tools", 0.5),
        ("b", None, 1, 2000, 2000, "c2", "Toys", 0),
    ]
    assert first == (
        "t1",
        "s1",
        "u1",
        moment(minutes=5),
        items,
        10000,
        1000,
        10,
        0,
        9000,
        None,
        "completed",
    )
    assert last == (
        "t4",
        "s1",
        "stranger",
        None,
        [],
        None,
        None,
        0,
        0,
        7,
        None,
        "shipped",
    )


def test_order_journey_requires_matching_session_and_avoids_join(
    spark, shop_dir, capsys
):
    order_journey = TABLE_JOBS["order_journey"]
    assert [
        order_journey(spark, shop_dir, txn_id).count()
        for txn_id in ("t2", "t3", "t4", "t9")
    ] == [0, 2, 0, 0]
    order_journey(spark, shop_dir, "t3").explain()
    assert "Join" not in capsys.readouterr().out
