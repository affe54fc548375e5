"""Cleaning, flattening and export of completed sessions.

Sessions are keyed by ``(session_id, user_id)`` because session IDs can collide across users. Rows with the same
key are duplicates.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.columns import (
    ColumnOrName,
    size_or_zero,
    or_else,
    or_empty,
    sum_or_zero,
)
from tillwise.functions.money import exact
from tillwise.functions.times import instant, utc_day
from tillwise.operators.ranking import top_per_key
from tillwise.sources.delivery import RECORDS_PER_FILE
from tillwise.sources.tables import read_table
from tillwise.sources.warehouse import Warehouse

SESSION_KEY = ["session_id", "user_id"]
CLEAN_SESSIONS_TABLE = "clean_sessions"
UNKNOWN = "unknown"


def deduplicate_sessions(sessions: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Deduplicate on the session key, first selecting only the key and ``columns`` to reduce shuffle size."""
    return sessions.select(*SESSION_KEY, *columns).dropDuplicates(SESSION_KEY)


def referrer() -> Column:
    """Return the session's referrer, defaulting to ``direct``."""
    return or_else("referrer", "direct").alias("referrer")


def device_type() -> Column:
    """Return the session's device type, defaulting to ``unknown``."""
    return or_else("device_profile.type", UNKNOWN).alias("device_type")


def has_cart() -> Column:
    """Return whether the final cart has any entries, regardless of quantity or session status."""
    return (size_or_zero("cart_contents") > 0).alias("has_cart")


def is_converted() -> Column:
    """Return whether the shop marked the session as converted."""
    return F.col("conversion_status").eqNullSafe("converted")


def cart_items() -> Column:
    """Return the final cart as an array of ``(product_id, quantity, price)`` structs, sorted by product ID."""
    items = F.transform(
        F.map_entries("cart_contents"),
        lambda entry: F.struct(
            entry["key"].alias("product_id"),
            entry["value"]["quantity"].alias("quantity"),
            entry["value"]["price"].alias("price"),
        ),
    )
    return or_empty(F.sort_array(items))


def sort_by_view_time(
    values: ColumnOrName, timestamps: ColumnOrName, whole_millis: bool = False
) -> Column:
    """Sort a session's per-view ``values`` by the parsed ``timestamps`` strings, then by array position.

    Views with an unparseable timestamp are dropped. The array is sorted within its row, so no window is needed.
    """
    to_epoch = F.unix_millis if whole_millis else F.unix_micros
    sort_keys = F.transform(
        timestamps,
        lambda ts, position: F.struct(
            to_epoch(instant(ts)).alias("at"), position.alias("position")
        ),
    )
    keyed_values = F.zip_with(
        sort_keys, values, lambda sort_key, value: sort_key.withField("value", value)
    )
    return or_empty(
        F.sort_array(F.filter(keyed_values, lambda view: view["at"].isNotNull()))[
            "value"
        ]
    )


def parse_sessions(raw_sessions: DataFrame) -> DataFrame:
    """Parse the start and end timestamps and default null referrers. Does not deduplicate."""
    return raw_sessions.withColumns(
        {
            "start_time": instant("start_time"),
            "end_time": instant("end_time"),
            "referrer": referrer(),
        }
    )


def store_sessions(
    warehouse: Warehouse, table_name: str, parsed_sessions: DataFrame
) -> DataFrame:
    """Overwrite a session table, partitioned by month and clustered by user for the two common filters."""
    sessions = parsed_sessions.withColumn(
        "start_month", F.trunc(utc_day("start_time"), "month")
    )
    return warehouse.write_ranged(
        table_name, sessions, ["user_id", "session_id"], ["start_month"]
    ).drop("start_month")


def flatten_page_views(raw_sessions: DataFrame) -> DataFrame:
    """Explode sessions into one row per page view, with its 0-based array index as ``sequence``."""
    views = deduplicate_sessions(raw_sessions, "page_views").select(
        "*", F.posexplode("page_views").alias("sequence", "view")
    )
    return views.select(
        *SESSION_KEY,
        "sequence",
        instant("view.timestamp").alias("view_time"),
        "view.page_type",
        "view.product_id",
        "view.category_id",
        "view.view_duration",
    )


def flatten_carts(raw_sessions: DataFrame) -> DataFrame:
    """Explode sessions into one row per cart entry. ``line_value`` is null if quantity or price is missing."""
    carts = deduplicate_sessions(
        raw_sessions.filter(has_cart()), cart_items().alias("cart"), "conversion_status"
    )
    line_value = (F.col("quantity") * exact("price")).cast("double").alias("line_value")
    return carts.select("*", F.inline("cart")).select(
        *SESSION_KEY, "product_id", "quantity", "price", line_value, "conversion_status"
    )


def newest_sessions(sessions: DataFrame, count: int) -> DataFrame:
    """Return each user's latest ``count`` distinct sessions by parsed ``start_time``, with a ``recency_rank``."""
    valid_sessions = sessions.dropna(subset=["start_time"])
    return top_per_key(
        valid_sessions,
        ["user_id"],
        count,
        [F.desc("start_time"), "session_id"],
        "recency_rank",
    )


def compute_daily_control_totals(raw_sessions: DataFrame) -> DataFrame:
    """Count rows, page views, cart entries and cart units per start date, for reconciling two copies of a table."""
    quantities = F.map_values("cart_contents")["quantity"]
    units = F.aggregate(
        quantities,
        F.lit(0).cast("long"),
        lambda total, quantity: total + or_else(quantity, 0),
    )
    return raw_sessions.groupBy(utc_day(instant("start_time")).alias("start_date")).agg(
        F.count("*").alias("records"),
        F.sum(size_or_zero("page_views")).alias("page_views"),
        F.sum(size_or_zero("cart_contents")).alias("cart_entries"),
        sum_or_zero(units).alias("cart_units"),
    )


def clean_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write deduplicated sessions with parsed timestamps and null referrers defaulted.

    The table keeps all nested columns; the main fields are returned. Only duplicates are dropped.
    """
    parsed_sessions = parse_sessions(
        read_table(spark, data_dir, "shop_sessions")
    ).dropDuplicates(SESSION_KEY)
    return store_sessions(
        Warehouse(spark, output_dir), CLEAN_SESSIONS_TABLE, parsed_sessions
    ).select(
        *SESSION_KEY,
        "start_time",
        "end_time",
        "duration_seconds",
        "viewed_products",
        "conversion_status",
        "referrer",
    )


def page_view_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten page views into a fact table for tools that do not support arrays."""
    return flatten_page_views(read_table(spark, data_dir, "shop_sessions"))


def cart_line_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten final carts into a fact table with the value of each cart line."""
    return flatten_carts(read_table(spark, data_dir, "shop_sessions"))


def recent_sessions(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return each user's most recent sessions, e.g. for display on an account page.

    ``recency_rank`` 1 is the latest session. Sessions with an unparseable ``start_time`` are excluded.
    """
    detail_columns = ["duration_seconds", "conversion_status"]
    raw_sessions = read_table(spark, data_dir, "shop_sessions")
    latest_sessions = newest_sessions(
        deduplicate_sessions(
            raw_sessions, instant("start_time").alias("start_time"), *detail_columns
        ),
        count,
    )
    return latest_sessions.select(
        "user_id", "recency_rank", "session_id", "start_time", *detail_columns
    )


def export_session_chunks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    records_per_file: int = RECORDS_PER_FILE,
) -> DataFrame:
    """Export raw sessions for downstream systems as JSON Lines files of at most ``records_per_file`` records.

    Returns daily control totals computed from the written files, to verify that the export is complete.
    """
    raw_sessions = read_table(spark, data_dir, "shop_sessions")
    return compute_daily_control_totals(
        Warehouse(spark, output_dir).write_json(
            "session_export", raw_sessions, records_per_file
        )
    )
