"""Clickstream tests: example-based cases, wide-column store round trips and brute-force checks."""

import json
from collections import Counter, defaultdict

from tests.builders import timestamp_at, event, make_line_item, order, session, view
from tests.compare import assert_same_rows, collect_rows, sql_rows
from tillwise import plain_sql
from tillwise.clickstream.attribution import (
    abandoned_cart_recovery,
    referrer_attribution,
)
from tillwise.clickstream.cell_reader import (
    decode_activity,
    decode_sessions,
    scan_user,
    build_journeys_from_cells,
)
from tillwise.clickstream.cell_writer import load_session_store
from tillwise.clickstream.funnels import (
    FUNNEL_CHART,
    attributed_funnel,
    conversion_funnel,
)
from tillwise.clickstream.ingest import (
    MALFORMED_FILE_REASON,
    INGESTED_SESSIONS_TABLE,
    QUARANTINE_TABLE,
)
from tillwise.clickstream.journeys import order_journey
from tillwise.clickstream.navigation import page_conversion_odds
from tillwise.clickstream.tracker import price_cart_orders
from tillwise.plans.imports import ingest_landing_folder
from tillwise.sales.orders import read_orders

CART = {"p": {"quantity": 2, "price": 1.5}}


def test_sessions_starting_in_same_millisecond_share_row_key(spark, data_dir):
    sessions = [
        session(
            "a",
            start_time="2025-01-01T10:00:00.123999",
            referrer="email",
            conversion_status="browsed",
        ),
        session("b", start_time="2025-01-01T10:00:00.123Z", referrer="social"),
        session("c", start_time="1969-12-31T23:59:59.999"),
        session("d", start_time="n/a"),
    ]
    cells = load_session_store(spark, data_dir(shop_sessions=sessions)).filter(
        "qualifier != 'start_time'"
    )
    assert collect_rows(cells.drop("family")) == [
        ("u1|9223370301129175684", "conversion_status", "browsed"),
        ("u1|9223370301129175684", "referrer", "social"),
        ("u1|9223370301129175684", "session_id", "b"),
        ("u1|9223372036854775808", "session_id", "c"),
    ]


def test_long_session_round_trips_through_store(spark, data_dir):
    views = [
        view(
            f"type_{n % 3}",
            f"p{n}",
            timestamp=timestamp_at(seconds=n // 2),
            view_duration=n,
        )
        for n in range(1002)
    ]
    long_session = session(
        "s",
        page_views=views,
        cart_contents=CART,
        device_profile={"type": "mobile"},
        duration_seconds=9,
    )
    input_dir = data_dir(
        shop_sessions=[long_session], shop_transactions=[order("t", session_id="s")]
    )
    cells = load_session_store(spark, input_dir)

    decoded = collect_rows(
        decode_activity(cells),
        "sequence",
        "page_type",
        "product_id",
        "duration",
        "quantity",
        "price",
    )
    assert decoded[0] == (None, None, "p", None, 2, 1.5)
    assert decoded[1:] == [
        (n, f"type_{n % 3}", f"p{n}", n, None, None) for n in range(1002)
    ]
    assert collect_rows(
        decode_sessions(cells), "duration_seconds", "page_views", "has_cart"
    ) == [(9, 1002, True)]
    journeys = build_journeys_from_cells(read_orders(spark, input_dir), cells)
    assert collect_rows(journeys, "page_path", "cart_products") == [
        ([page["page_type"] for page in views], ["p"])
    ]
    ((device, browser, activity),) = collect_rows(
        scan_user(cells, "u1", ["device", "activity"]),
        "device_type",
        "browser",
        "activity",
    )
    assert (device, browser, dict(activity)["cart_p"]) == (
        "mobile",
        "",
        '{"quantity":2,"price":1.50}',
    )


def test_ingest_quarantines_malformed_files_and_continues(spark, tmp_path, warehouse):
    # The malformed files are synthetic test data.
    valid_json = json.dumps(
        [
            session("ok", duration_seconds="long", cart_contents=CART),
            session("undated", start_time=""),
        ]
    )
    contents = {
        "sessions_0.json": valid_json,
        "sessions_2.json": valid_json[:-9],
        "sessions_5.json": "",
        "sessions_6.tmp": valid_json,
    }
    (tmp_path / "landing").mkdir()
    for name, content in contents.items():
        (tmp_path / "landing" / name).write_text(content)

    assert collect_rows(
        ingest_landing_folder(spark, f"{tmp_path}/landing", warehouse.root)
    ) == [
        ("sessions_0.json", "loaded", 2, 1, 1, 0),
        ("sessions_2.json", "failed", 0, 0, 0, 0),
        ("sessions_5.json", "failed", 0, 0, 0, 0),
    ]
    ingested_rows = collect_rows(
        warehouse.read(INGESTED_SESSIONS_TABLE),
        "file_name",
        "duration_seconds",
        "cart_contents",
    )
    assert ingested_rows == [("sessions_0.json", None, [("p", (2, 1.5))])]
    assert collect_rows(
        warehouse.read(QUARANTINE_TABLE), "file_name", "position", "reason"
    ) == [
        ("sessions_0.json", 1, "unreadable start_time"),
        ("sessions_2.json", None, MALFORMED_FILE_REASON),
        ("sessions_5.json", None, MALFORMED_FILE_REASON),
    ]


def test_only_attributed_funnel_joins_orders_to_sessions(spark, data_dir, warehouse):
    input_dir = data_dir(
        shop_sessions=[
            session("a", cart_contents=CART),
            session("b", cart_contents=CART),
            session("c"),
            session("d"),
        ],
        shop_transactions=[order("t1", session_id="a"), order("t2"), order("t3")],
    )
    assert collect_rows(conversion_funnel(spark, input_dir, warehouse.root)) == [
        (4, 2, 3, 50.0, 150.0, 75.0)
    ]
    assert [stage.volume for stage in warehouse.read(FUNNEL_CHART.name).collect()] == [
        4,
        2,
        3,
    ]
    total_df = attributed_funnel(spark, input_dir).filter("level = 'total'")
    assert collect_rows(total_df) == [("total", None, None, 4, 2, 1, 50.0, 50.0, 25.0)]


def test_order_journey_matches_journey_steps_filtered_by_order(spark, sample_dir):
    all_steps = sql_rows(sample_dir, plain_sql.load_job_sql("journey_steps"))
    first_order_query = "SELECT min(transaction_id) AS id FROM completed JOIN sessions USING (session_id, user_id)"
    ((first_order_id,),), selected_order_id = (
        sql_rows(sample_dir, plain_sql.expand_query(first_order_query)),
        all_steps[-1][0],
    )
    assert collect_rows(order_journey(spark, sample_dir)) == [
        step for step in all_steps if step[0] == first_order_id
    ]
    assert collect_rows(order_journey(spark, sample_dir, selected_order_id)) == [
        step for step in all_steps if step[0] == selected_order_id
    ]
    assert order_journey(spark, sample_dir, "no such order").isEmpty()


def test_cart_uses_first_price_and_latest_discount(spark, data_dir):
    events = [
        event(5, "payment", 9, discount_rate=0.15),
        event(4, "payment", 8, discount_rate=0.5),
        event(3, "page_view", 7, page_type="checkout"),
        *[event(2, "cart_update", 2, product_id="p", quantity=-1, price=9.0)] * 2,
        event(1, "cart_update", 1, product_id="p", quantity=4, price=0.1),
    ]
    orders = price_cart_orders(spark, data_dir(page_events=events))
    assert collect_rows(orders, "items", "subtotal", "discount", "total") == [
        ([("p", 3, 0.1, 0.3)], 0.3, 0.05, 0.25)
    ]


def test_attribution_window_includes_both_boundaries(spark, data_dir):
    start_times = {
        "too early": timestamp_at(weeks=-1, microseconds=-1),
        "first": timestamp_at(weeks=-1),
        "middle": timestamp_at(days=-1),
        "last": timestamp_at(),
        "too late": timestamp_at(microseconds=1),
    }
    input_dir = data_dir(
        shop_sessions=[
            session(name, referrer=name, start_time=start)
            for name, start in start_times.items()
        ],
        shop_transactions=[
            order("t1", total=9.0),
            order("t2", total=1.0, timestamp=None),
        ],
    )
    expected = [
        (None, 1, 1, 1),
        ("first", 9, 0, 3),
        ("last", 0, 9, 3),
        ("middle", 0, 0, 3),
    ]
    assert collect_rows(referrer_attribution(spark, input_dir)) == expected


def test_cart_recovery_counts_purchases_within_week_after_session_end(spark, data_dir):
    purchase_times = {
        "a": timestamp_at(),
        "b": timestamp_at(microseconds=1),
        "c": timestamp_at(weeks=1),
        "d": timestamp_at(weeks=1, microseconds=1),
    }
    cart = {product: {"price": 2.0} for product in purchase_times}
    input_dir = data_dir(
        shop_sessions=[
            session(
                "s",
                end_time=timestamp_at(),
                conversion_status="abandoned",
                cart_contents=cart,
            )
        ],
        shop_transactions=[
            order(product, timestamp=time, items=[make_line_item(product)])
            for product, time in purchase_times.items()
        ],
    )
    recovery = collect_rows(
        abandoned_cart_recovery(spark, input_dir), "product_id", "recovered_value"
    )
    assert recovery == [("a", 0), ("b", 2), ("c", 2), ("d", 0)]


def test_conversion_odds_match_fixed_point_iteration(spark, odd_dir):
    paths_query = "SELECT origin, [coalesce(page.page_type, 'unknown') FOR page IN page_views] AS pages FROM sessions"
    transitions = defaultdict(Counter)
    for referrer, pages in sql_rows(
        odd_dir, plain_sql.expand_query(paths_query + " WHERE page_views IS NOT NULL")
    ):
        path = (
            pages[: pages.index("confirmation") + 1]
            if "confirmation" in pages
            else pages
        )
        for page, next_page in zip(path, [*path[1:], None]):
            transitions[referrer, page][referrer, next_page] += 1

    probabilities = defaultdict(float)
    for _ in range(500):
        for state, target_counts in transitions.items():
            probability = (
                sum(
                    count * probabilities[target]
                    for target, count in target_counts.items()
                )
                / target_counts.total()
            )
            probabilities[state] = 1.0 if state[1] == "confirmation" else probability
    expected = [
        (*state, target_counts.total(), probabilities[state])
        for state, target_counts in transitions.items()
    ]
    assert_same_rows(collect_rows(page_conversion_odds(spark, odd_dir)), expected)
