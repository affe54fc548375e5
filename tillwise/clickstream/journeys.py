"""Purchase journeys: orders joined to their session's click path, cart and context."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.clickstream.sessions import (
    SESSION_KEY,
    UNKNOWN,
    cart_items,
    sort_by_view_time,
    referrer,
    deduplicate_sessions,
)
from tillwise.functions.columns import (
    is_non_empty,
    size_or_zero,
    posexplode_once,
    or_else,
    sum_or_zero,
)
from tillwise.functions.money import cast_decimals_to_double, exact
from tillwise.operators.joins import bloom_prefilter, salted_join
from tillwise.operators.ranking import top_n_rows
from tillwise.sales.orders import (
    find_orders,
    is_completed,
    read_completed_orders,
    read_linked_orders,
    read_orders,
)
from tillwise.sources.scratch import materialize, materialize_with_metrics
from tillwise.sources.tables import read_table
from tillwise.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

JOURNEYS_TABLE = "purchase_journeys"

_CART_PAGES = ["CART", "CHECKOUT", "CONFIRMATION"]


def _get_order_sessions(
    orders: DataFrame, sessions: DataFrame, *columns: str
) -> DataFrame:
    """Return the session key and ``columns`` for sessions that have an order.

    The columns are wide and few sessions match, so deduplication runs after filtering.
    """
    session_keys = orders.select(*SESSION_KEY).distinct()
    candidate_sessions = bloom_prefilter(
        sessions.select(*SESSION_KEY, *columns), session_keys, SESSION_KEY
    )
    return candidate_sessions.join(session_keys, SESSION_KEY, "semi").dropDuplicates(
        SESSION_KEY
    )


def _select_order_headers(orders: DataFrame) -> DataFrame:
    return orders.select(
        "transaction_id",
        "user_id",
        "session_id",
        F.col("total").alias("transaction_total"),
        size_or_zero("items").alias("items_purchased"),
    )


def _journey_columns() -> list[Column]:
    """Return the column expressions for a session's ``journey`` and final ``cart_items``.

    Views are sorted by timestamp truncated to milliseconds, then by array position, to match the wide-column store.
    """
    steps = F.transform(
        "page_views",
        lambda view, position: F.struct(
            position.alias("sequence"),
            view["page_type"].alias("page_type"),
            view["view_duration"].alias("duration"),
            view["product_id"].alias("product_id"),
            view["category_id"].alias("category_id"),
        ),
    )
    journey = sort_by_view_time(steps, "page_views.timestamp", whole_millis=True)
    return [journey.alias("journey"), cart_items().alias("cart_items")]


def _join_journeys(headers: DataFrame, sessions: DataFrame) -> DataFrame:
    journeys = _get_order_sessions(
        headers, sessions, "page_views", "cart_contents"
    ).select(*SESSION_KEY, *_journey_columns())
    return salted_join(headers, journeys, SESSION_KEY, ["transaction_id"]).select(
        *headers.columns, "journey", "cart_items"
    )


def attach_journeys(orders: DataFrame, sessions: DataFrame) -> DataFrame:
    """Join each order to its session's sorted page views and final cart, dropping unmatched orders."""
    return _join_journeys(materialize(_select_order_headers(orders)), sessions)


def store_journeys(
    warehouse: Warehouse, orders: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Overwrite the journeys table, range-partitioned for order lookups, and log the unmatched order count."""
    headers, metrics = materialize_with_metrics(
        _select_order_headers(orders), orders=F.count("*")
    )
    journeys = warehouse.write_ranged(
        JOURNEYS_TABLE, _join_journeys(headers, sessions), ["transaction_id"]
    )
    match_count = journeys.count()
    log.info(
        "Found the session of %d orders; %d have no matching session",
        match_count,
        metrics["orders"] - match_count,
    )
    return journeys


def number_steps(journeys: DataFrame) -> DataFrame:
    """Explode journeys into one row per page view, numbered from 1, with its product, category or cart context."""

    def format_item(item: Column) -> Column:
        return F.concat(
            item["product_id"],
            F.lit(" x"),
            or_else(item["quantity"].cast("string"), "?"),
        )

    cart = F.when(
        F.size("cart_items") > 0,
        F.array_join(F.transform("cart_items", format_item), ", "),
    ).otherwise("empty")
    page_type = F.when(
        is_non_empty("view.page_type"), F.upper("view.page_type")
    ).otherwise(UNKNOWN.upper())
    context = (
        F.when(
            is_non_empty("view.product_id"),
            F.concat(F.lit("product="), "view.product_id"),
        )
        .when(
            is_non_empty("view.category_id"),
            F.concat(F.lit("category="), "view.category_id"),
        )
        .when(
            page_type.isin(_CART_PAGES), F.concat(F.lit("cart=["), "cart", F.lit("]"))
        )
        .otherwise("-")
    )
    views = journeys.withColumn("cart", cart).select(
        "*", posexplode_once("journey").alias("index", "view")
    )
    return views.select(
        "transaction_id",
        (F.col("index") + 1).alias("step"),
        page_type.alias("page_type"),
        "view.duration",
        context.alias("context"),
    )


def session_context(orders: DataFrame, sessions: DataFrame) -> DataFrame:
    """Left join orders to their session's referrer, device and duration, which are null for unmatched orders."""
    context = deduplicate_sessions(
        sessions,
        referrer(),
        F.col("device_profile.type").alias("device_type"),
        "device_profile.os",
        "device_profile.browser",
        "duration_seconds",
    )
    order_keys = orders.select("transaction_id", *SESSION_KEY)
    joined = salted_join(order_keys, context, SESSION_KEY, ["transaction_id"], "left")
    return joined.select(
        "transaction_id",
        F.col("referrer").isNotNull().alias("has_session"),
        *context.columns[2:]
    )


def aggregate_purchase_paths(orders: DataFrame, sessions: DataFrame) -> DataFrame:
    """Aggregate order count and revenue by page type sequence, collapsing consecutive duplicate page types."""
    session_sales = orders.groupBy(*SESSION_KEY).agg(
        F.count("*").alias("orders"), sum_or_zero(exact("total")).alias("revenue")
    )
    order_sessions = _get_order_sessions(
        orders, sessions, "page_views.page_type", "page_views.timestamp"
    )
    page_types = F.transform("page_type", lambda page_type: or_else(page_type, UNKNOWN))
    collapsed_pages = F.filter(
        "pages", lambda page, index: ~page.eqNullSafe(F.get("pages", index - 1))
    )
    return (
        session_sales.join(order_sessions, SESSION_KEY)
        .withColumn(
            "pages", sort_by_view_time(page_types, "timestamp", whole_millis=True)
        )
        .groupBy(
            F.when(F.size("pages") > 0, F.array_join(collapsed_pages, ">")).alias(
                "path"
            )
        )
        .agg(F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))
        .dropna()
    )


def purchase_journeys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each order's journey: its session's page views and final cart.

    Returns orders of any status that have a matching session.
    """
    sessions = read_table(spark, data_dir, "shop_sessions")
    return store_journeys(
        Warehouse(spark, output_dir), read_orders(spark, data_dir), sessions
    )


def journey_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all journeys as human-readable steps, one row per page view, for buyer behaviour analysis."""
    sessions = read_table(spark, data_dir, "shop_sessions")
    return number_steps(attach_journeys(read_linked_orders(spark, data_dir), sessions))


def order_journey(
    spark: SparkSession, data_dir: str, transaction_id: str | None = None
) -> DataFrame:
    """Return the journey steps for a single order.

    If ``transaction_id`` is omitted, uses the first completed order (by ID) with a matching session as an example.
    """
    raw_orders = read_table(spark, data_dir, "shop_transactions")
    sessions = read_table(spark, data_dir, "shop_sessions")
    candidates = (
        raw_orders.filter(is_completed())
        if transaction_id is None
        else find_orders(raw_orders, transaction_id=transaction_id)
    )
    orders = candidates.select("transaction_id", *SESSION_KEY).dropna()
    if transaction_id is None:
        orders = orders.join(sessions, SESSION_KEY, "left_semi").select(*orders.columns)
    order_id, session_id, user_id = orders.orderBy("transaction_id").first() or (
        None,
        None,
        None,
    )
    # Filter on literal keys for predicate pushdown. Duplicate sessions are interchangeable, so take any one.
    session = sessions.filter(
        (F.col("session_id") == session_id) & (F.col("user_id") == user_id)
    ).limit(1)
    return number_steps(
        session.select(
            F.lit(order_id).cast("string").alias("transaction_id"), *_journey_columns()
        )
    )


def order_session_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's referrer and device, for slicing sales by either dimension.

    Every order is returned; ``has_session`` is false if there is no matching session.
    """
    return session_context(
        read_orders(spark, data_dir), read_table(spark, data_dir, "shop_sessions")
    )


def top_purchase_paths(
    spark: SparkSession, data_dir: str, count: int = 20
) -> DataFrame:
    """Return the top ``count`` purchase paths by number of orders, with the revenue of each.

    Paths are formatted like ``home>product_detail>cart``.
    """
    paths = aggregate_purchase_paths(
        read_completed_orders(spark, data_dir),
        read_table(spark, data_dir, "shop_sessions"),
    )
    return cast_decimals_to_double(
        top_n_rows(paths, count, "orders", ["path"], "path_rank")
    )
