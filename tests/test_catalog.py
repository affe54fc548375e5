"""Example-based tests for the product catalog, stock allocation and product metrics."""

import random
from datetime import date

from tests.builders import timestamp_at, make_line_item, order, session, view
from tests.compare import collect_rows
from tillwise.catalog.metrics import (
    PRODUCT_METRICS_TABLE,
    load_product_metrics,
    product_performance,
)
from tillwise.catalog.products import PRODUCTS_TABLE, load_product_catalog
from tillwise.catalog.stock import allocate, allocate_stock
from tillwise.sales.orders import order_lines, read_orders
from tillwise.sources.tables import read_table


def test_subcategory_lookup_is_scoped_to_product_category(spark, data_dir):
    duplicate_subcategories = [
        {"subcategory_id": "s", "name": name, "profit_margin": 0.2}
        for name in ("First", "Second")
    ]
    input_dir = data_dir(
        shop_categories=[
            {
                "category_id": "c",
                "name": "Tools",
                "subcategories": duplicate_subcategories,
            }
        ],
        shop_products=[
            {"product_id": "p1", "category_id": "c", "subcategory_id": "s"},
            {"product_id": "p2", "category_id": "other", "subcategory_id": "s"},
        ],
    )
    catalog = load_product_catalog(spark, input_dir)
    assert collect_rows(
        catalog, "category_id", "category_name", "subcategory_name", "profit_margin"
    ) == [
        ("c", "Tools", "First", 0.2),
        ("other", "Unknown", "Unknown", 0.0),
    ]


def test_rejected_order_line_does_not_consume_stock(spark, data_dir):
    input_dir = data_dir(
        shop_products=[{"product_id": "p", "current_stock": 5}],
        shop_transactions=[
            order(
                "t",
                items=[
                    make_line_item("p", 3),
                    make_line_item("p", 4),
                    make_line_item("p", 2),
                    make_line_item("unknown"),
                ],
            )
        ],
    )
    allocations = collect_rows(
        allocate_stock(spark, input_dir), "line_position", "accepted", "stock_after"
    )
    assert allocations == [(0, True, 2), (1, False, 2), (2, True, 0), (3, False, None)]


def test_chunked_allocation_matches_sequential_allocation(
    spark, data_dir, like_a_cluster
):
    rng = random.Random(4)
    stock_by_product = {
        "runs short thrice": 50,
        "sells out": 40,
        "plenty": 2**31 - 1,
        "owed": -2,
    }
    demand_by_product = {
        product: [rng.choice([1, 2, 3, 9, 0, None, 2**30]) for _ in range(60)]
        for product in stock_by_product
    }
    demand_by_product["runs short thrice"] = [
        1,
        50,
        50,
        50,
        1,
        49,
        49,
        49,
        40,
        48,
        9,
        9,
        9,
        9,
        9,
        7,
        2,
    ]
    for product in map(str, range(40)):
        stock_by_product[product] = rng.randint(0, 120)
        demand_by_product[product] = [
            rng.randint(-1, 25) for _ in range(rng.randint(1, 30))
        ]
    input_dir = data_dir(
        shop_products=[
            {"product_id": product, "current_stock": stock}
            for product, stock in stock_by_product.items()
        ],
        shop_transactions=[
            order(
                product,
                items=[make_line_item(product, quantity) for quantity in quantities],
            )
            for product, quantities in demand_by_product.items()
        ],
    )
    expected = []
    for product, remaining_stock in stock_by_product.items():
        for position, quantity in enumerate(demand_by_product[product]):
            accepted = 0 < (quantity or 0) <= remaining_stock
            remaining_stock -= quantity if accepted else 0
            expected.append((product, position, accepted, remaining_stock))

    products = read_table(spark, input_dir, "shop_products")
    allocations = allocate(
        order_lines(read_orders(spark, input_dir)), products, lines_per_chunk=3
    )
    assert collect_rows(
        allocations, "product_id", "line_position", "accepted", "stock_after"
    ) == sorted(expected)


def test_metrics_are_attributed_to_session_start_date(spark, data_dir, warehouse):
    overnight_session = session(
        "s",
        start_time=timestamp_at(hours=11, minutes=59),
        page_views=[
            view(product_id="p1"),
            view(product_id="p1", timestamp=timestamp_at(hours=13)),
        ],
        cart_contents={"p1": {"quantity": 3}, "p2": {}},
        conversion_status="converted",
    )
    metrics = load_product_metrics(
        spark, data_dir(shop_sessions=[overnight_session] * 2), warehouse.root
    )
    assert collect_rows(metrics) == [
        ("p1", date(2026, 1, 5), "p1|20260105", 2, 1, 3, 150.0),
        ("p2", date(2026, 1, 5), "p2|20260105", 0, 1, 1, 0.0),
    ]
    cells = {"carts": "1", "conversion_rate": "150.0", "purchases": "3", "views": "2"}
    assert collect_rows(warehouse.read(PRODUCT_METRICS_TABLE))[:4] == [
        ("p1|20260105", "daily", *cell) for cell in cells.items()
    ]


def test_performance_merge_preserves_other_columns(spark, odd_dir, warehouse):
    load_product_catalog(spark, odd_dir, warehouse.root)
    before_df = warehouse.read(PRODUCTS_TABLE)
    product_performance(spark, odd_dir, warehouse.root)
    after_df = warehouse.read(PRODUCTS_TABLE)
    assert (
        after_df.drop("performance_metrics")
        .exceptAll(before_df.drop("performance_metrics"))
        .isEmpty()
    )
    assert after_df.count() == before_df.count()
    assert before_df.filter("performance_metrics.total_views > 0").isEmpty()
    assert not after_df.filter("performance_metrics.total_views > 0").isEmpty()
