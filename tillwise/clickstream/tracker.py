"""Sessions, carts, orders and dwell times derived from flat tracker events.

Events are ordered by ``event_time`` and then ``event_id``, regardless of arrival time. Events with a null
``event_time`` are ignored, and rows with the same ``event_id`` are duplicates.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.clickstream.sessions import SESSION_KEY
from tillwise.functions.columns import size_or_zero, or_else, or_empty
from tillwise.functions.money import TOTAL_TYPE, cast_decimals_to_double, exact
from tillwise.functions.times import seconds_between
from tillwise.operators.joins import union_tables
from tillwise.operators.ordered import ordered_scan
from tillwise.sales.orders import clean_orders, store_orders
from tillwise.sources.tables import read_table
from tillwise.sources.warehouse import Warehouse

ALL_ORDERS_TABLE = "all_orders"
EVENT_ORDER = ["event_time", "event_id"]


def is_page_view() -> Column:
    """Return whether an event is a page view."""
    return F.col("event_type").eqNullSafe("page_view")


def is_cart_update() -> Column:
    """Return whether an event adds units to the cart or removes them."""
    return F.col("event_type").eqNullSafe("cart_update")


def is_payment() -> Column:
    """Return whether an event is a payment."""
    return F.col("event_type").eqNullSafe("payment")


def is_checkout_view() -> Column:
    """Return whether an event is a view of the checkout or confirmation page."""
    return is_page_view() & or_else(
        F.col("page_type").isin("checkout", "confirmation"), False
    )


def _drop_null_event_times(events: DataFrame) -> DataFrame:
    return events.filter(F.col("event_time").isNotNull())


def _build_final_carts(events: DataFrame) -> DataFrame:
    """Build each session's cart from products with a positive net quantity, each at its earliest non-null price."""
    updates = events.filter(
        is_cart_update() & F.col("product_id").isNotNull()
    ).dropDuplicates(["event_id"])
    price_sort_key = F.when(exact("price").isNotNull(), F.struct(*EVENT_ORDER))
    cart_lines = (
        updates.groupBy(*SESSION_KEY, "product_id")
        .agg(
            F.sum("quantity").alias("quantity"),
            F.min_by(exact("price"), price_sort_key).alias("price"),
        )
        .filter(F.col("quantity") > 0)
    )
    cart = F.sort_array(F.collect_list(F.struct("product_id", "quantity", "price")))
    return cart_lines.groupBy(*SESSION_KEY).agg(
        cart.alias("cart"), F.count("*").alias("cart_lines")
    )


def _aggregate_sessions(events: DataFrame, **aggregations: Column) -> DataFrame:
    """Compute ``aggregations`` per session and join the final ``cart`` and its ``cart_lines`` count.

    The aggregations must be duplicate-insensitive, so that only cart updates, a small fraction of the events,
    need a deduplication shuffle.
    """
    valid_events = _drop_null_event_times(events)
    sessions = valid_events.groupBy(*SESSION_KEY).agg(
        *[expr.alias(name) for name, expr in aggregations.items()]
    )
    return sessions.join(_build_final_carts(valid_events), SESSION_KEY, "left")


def build_session_records(events: DataFrame) -> DataFrame:
    """Build one nested record per session. All of a session's page views must fit in a single row."""
    view = F.when(
        is_page_view(), F.struct(*EVENT_ORDER, "page_type", "product_id", "category_id")
    )
    sessions = _aggregate_sessions(
        events,
        start_time=F.min("event_time"),
        end_time=F.max("event_time"),
        views=F.sort_array(F.collect_set(view)),
    )
    cart = F.transform(
        "cart", lambda line: line.withField("price", line["price"].cast("double"))
    )
    return sessions.select(
        *SESSION_KEY,
        "start_time",
        "end_time",
        F.floor(seconds_between("start_time", "end_time")).alias("duration_seconds"),
        F.transform("views", lambda entry: entry.dropFields("event_id")).alias(
            "page_views"
        ),
        F.sort_array(F.array_distinct(F.array_compact("views.product_id"))).alias(
            "viewed_products"
        ),
        or_empty(cart).alias("cart"),
    )


def label_conversion_status(events: DataFrame) -> DataFrame:
    """Label each session as converted, abandoned or browsed.

    Conversion requires a non-empty cart, a checkout view and a payment. Other sessions with a cart are abandoned.
    """
    sessions = _aggregate_sessions(
        events, saw_checkout=F.bool_or(is_checkout_view()), paid=F.bool_or(is_payment())
    )
    has_cart = F.col("cart_lines").isNotNull()
    reached_checkout = has_cart & F.col("saw_checkout")
    status = (
        F.when(reached_checkout & F.col("paid"), "converted")
        .when(has_cart, "abandoned")
        .otherwise("browsed")
    )
    return sessions.select(
        *SESSION_KEY,
        has_cart.alias("has_cart"),
        reached_checkout.alias("reached_checkout"),
        status.alias("conversion_status"),
    )


def build_orders_from_carts(events: DataFrame) -> DataFrame:
    """Build one completed order per converted session, using its last event time and last payment's discount rate."""
    sessions = _aggregate_sessions(
        events,
        order_time=F.max("event_time"),
        saw_checkout=F.bool_or(is_checkout_view()),
        payment=F.max(F.when(is_payment(), F.struct(*EVENT_ORDER, "discount_rate"))),
    )
    converted_sessions = sessions.filter(
        F.col("cart").isNotNull() & F.col("saw_checkout") & F.col("payment").isNotNull()
    )

    def compute_line_total(line: Column) -> Column:
        return (line["quantity"] * line["price"]).cast(TOTAL_TYPE)

    def build_order_item(line: Column) -> Column:
        return F.struct(
            line["product_id"].alias("product_id"),
            line["quantity"].alias("quantity"),
            line["price"].cast("double").alias("unit_price"),
            compute_line_total(line).cast("double").alias("subtotal"),
        )

    subtotal = F.aggregate(
        "cart",
        F.lit(0).cast(TOTAL_TYPE),
        lambda total, line: (total + or_else(compute_line_total(line), 0)).cast(
            TOTAL_TYPE
        ),
    )
    # These precisions keep the product within the 38-digit decimal limit, so it is exact before rounding to cents.
    discount_rate = or_else(exact("payment.discount_rate", "decimal(17,14)"), 0)
    discount = F.round(F.col("subtotal").cast("decimal(20,2)") * discount_rate, 2)
    orders = converted_sessions.withColumn("subtotal", subtotal).select(
        *SESSION_KEY,
        "order_time",
        F.transform("cart", build_order_item).alias("items"),
        "subtotal",
        discount.alias("discount"),
        (F.col("subtotal") - discount).alias("total"),
        F.lit("completed").alias("status"),
    )
    return cast_decimals_to_double(orders)


def combine_orders(events: DataFrame, raw_transactions: DataFrame) -> DataFrame:
    """Union orders from tracked carts with orders that have no session, distinguished by the ``source`` column."""
    standalone_orders = clean_orders(
        raw_transactions.filter(F.col("session_id").isNull())
    )
    return union_tables(
        [
            standalone_orders.withColumn("source", F.lit("standalone")),
            build_orders_from_carts(events).withColumn("source", F.lit("session")),
        ]
    )


def compute_dwell_times(events: DataFrame) -> DataFrame:
    """Compute the seconds from each page view to the next, or to the session's last event for the final view.

    A sentinel row marks the end of each session, so a single next-row lookup handles both cases.
    """
    valid_events = _drop_null_event_times(events)
    views = (
        valid_events.filter(is_page_view())
        .select(*SESSION_KEY, *EVENT_ORDER, "page_type")
        .distinct()
    )
    session_ends = valid_events.groupBy(*SESSION_KEY).agg(
        F.max("event_time").alias("event_time")
    )
    timeline = union_tables(
        [
            views.withColumn("is_end", F.lit(False)),
            session_ends.withColumn("is_end", F.lit(True)),
        ]
    )
    sequenced = ordered_scan(
        timeline,
        SESSION_KEY,
        ["is_end", *EVENT_ORDER],
        {"place": F.lit(1)},
        next_row="next",
    )
    return sequenced.filter(~F.col("is_end")).select(
        "event_id",
        *SESSION_KEY,
        (F.col("place") - 1).cast("int").alias("sequence"),
        "page_type",
        seconds_between("event_time", "next.event_time").alias("dwell_seconds"),
    )


def assemble_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate tracker events into session records for session-level analysis.

    Returns each session's time range, sorted page views, viewed products and final cart.
    """
    return build_session_records(read_table(spark, data_dir, "page_events"))


def classify_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each session's conversion funnel stage from its events.

    ``reached_checkout`` distinguishes carts abandoned at checkout from those abandoned earlier.
    """
    return label_conversion_status(read_table(spark, data_dir, "page_events"))


def price_cart_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive paid orders from tracker events, with their line items, discount and total."""
    return build_orders_from_carts(read_table(spark, data_dir, "page_events"))


def combined_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a single orders table covering both channels: paid carts and orders with no session.

    The table includes the line items; the returned DataFrame has only their count.
    """
    events = read_table(spark, data_dir, "page_events")
    raw_transactions = read_table(spark, data_dir, "shop_transactions")
    stored_orders = store_orders(
        Warehouse(spark, output_dir),
        ALL_ORDERS_TABLE,
        combine_orders(events, raw_transactions),
    )
    line_count = size_or_zero("items").alias("line_count")
    return stored_orders.select(
        "source",
        "transaction_id",
        *SESSION_KEY,
        "order_time",
        line_count,
        "total",
        "status",
    )


def dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time on page from the gaps between events, since the tracker does not report it.

    Returns every page view with its sequence number within the session and its uncapped dwell time in seconds.
    """
    return compute_dwell_times(read_table(spark, data_dir, "page_events"))
