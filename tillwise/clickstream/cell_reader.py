"""Decoding of the wide-column session store into typed rows, tolerating malformed keys, qualifiers and values.

Every function accepts either a snapshot of current cells or a write log with a ``write_id`` column.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.clickstream.cell_layout import (
    ACTIVITY_FAMILY,
    CELL_KEY,
    FIXED_QUALIFIERS,
    KEY_SEPARATOR,
    product_id_from_qualifier,
    parse_view_qualifier,
    is_cart_cell,
    is_cell,
    is_view_cell,
    user_id_from_row_key,
)
from tillwise.clickstream.sessions import SESSION_KEY
from tillwise.functions.columns import size_or_zero, or_else, try_parse_integer
from tillwise.functions.strict_json import parse_object
from tillwise.functions.times import instant
from tillwise.operators.joins import salted_join
from tillwise.operators.ordered import ordered_scan
from tillwise.sales.orders import read_linked_orders
from tillwise.sources.tables import read_table

_ACTIVITY_VALUE_SCHEMA = (
    "duration INT, product_id STRING, category_id STRING, quantity INT, price DOUBLE"
)


def get_latest_cells(cells: DataFrame) -> DataFrame:
    """Return the most recently written value of each cell."""
    if "write_id" not in cells.columns:
        return cells
    return cells.groupBy(*CELL_KEY).agg(
        F.max_by("cell_value", "write_id").alias("cell_value")
    )


def _fixed_cell_value(family: str, qualifier: str) -> Column:
    """Return an aggregate that extracts one fixed qualifier's value from the latest cells of a row key."""
    return F.max(F.when(is_cell(family, qualifier), F.col("cell_value")))


def decode_activity(cells: DataFrame) -> DataFrame:
    """Decode each page view or cart entry into a typed row. Rows with malformed values are kept with null fields."""
    decoded = get_latest_cells(
        cells.filter(is_view_cell() | is_cart_cell())
    ).withColumns(
        {
            "view": F.when(is_view_cell(), parse_view_qualifier()),
            "value": parse_object(F.col("cell_value"), _ACTIVITY_VALUE_SCHEMA),
        }
    )
    view_value = F.when(is_view_cell(), F.col("value"))
    cart_value = F.when(is_cart_cell(), F.col("value"))
    return decoded.select(
        "row_key",
        "qualifier",
        user_id_from_row_key(),
        F.when(is_view_cell(), "page_view").otherwise("cart").alias("kind"),
        "view.*",
        view_value["duration"].alias("duration"),
        F.when(is_cart_cell(), product_id_from_qualifier())
        .otherwise(view_value["product_id"])
        .alias("product_id"),
        view_value["category_id"].alias("category_id"),
        cart_value["quantity"].alias("quantity"),
        cart_value["price"].alias("price"),
    )


def decode_sessions(cells: DataFrame) -> DataFrame:
    """Decode cells into one typed row per row key. Missing cells become nulls."""
    # Activity is only counted, so its values, the bulk of the store, are dropped before the shuffle.
    pruned_cells = cells.withColumn(
        "cell_value", F.when(F.col("family") != ACTIVITY_FAMILY, F.col("cell_value"))
    )
    sessions = (
        get_latest_cells(pruned_cells)
        .groupBy("row_key")
        .agg(
            _fixed_cell_value("session", "session_id").alias("session_id"),
            instant(_fixed_cell_value("session", "start_time")).alias("start_time"),
            try_parse_integer(
                _fixed_cell_value("session", "duration_seconds"), "int"
            ).alias("duration_seconds"),
            _fixed_cell_value("session", "conversion_status").alias(
                "conversion_status"
            ),
            _fixed_cell_value("session", "referrer").alias("referrer"),
            _fixed_cell_value("geo", "state").alias("state"),
            _fixed_cell_value("device", "type").alias("device_type"),
            F.count_if(is_view_cell()).alias("page_views"),
            F.bool_or(is_cart_cell()).alias("has_cart"),
        )
    )
    return sessions.select("row_key", user_id_from_row_key(), *sessions.columns[1:])


def _get_first_row_cells(cells: DataFrame, count: int) -> DataFrame:
    """Return the latest cells of the first ``count`` rows in key order."""
    keys = cells.select("row_key").distinct().orderBy("row_key").take(count)
    # A literal upper bound is pushed down to the file scan, so values are read only for this key range.
    return get_latest_cells(
        cells.filter(F.col("row_key") <= (keys[-1].row_key if keys else None))
    )


def get_first_rows(cells: DataFrame, count: int) -> DataFrame:
    """Return the session id and cell count of the first ``count`` rows in key order."""
    grouped = _get_first_row_cells(cells, count).groupBy("row_key")
    return grouped.agg(
        or_else(_fixed_cell_value("session", "session_id"), "N/A").alias("session_id"),
        F.count("*").alias("cells"),
    )


def get_latest_user_rows(cells: DataFrame, user_id: str, count: int) -> DataFrame:
    """Return the session id and all cells of a user's latest ``count`` rows."""
    grouped = _get_first_row_cells(
        cells.filter(F.col("row_key").startswith(user_id + KEY_SEPARATOR)), count
    ).groupBy("row_key")
    sorted_cells = F.sort_array(
        F.collect_list(F.struct("family", "qualifier", "cell_value"))
    )
    return grouped.agg(
        _fixed_cell_value("session", "session_id").alias("session_id"),
        sorted_cells.alias("cells"),
    )


def scan_user(cells: DataFrame, user_id: str, families: Sequence[str]) -> DataFrame:
    """Scan one user's rows in key order (newest first), with one column per qualifier in ``families``.

    The sparse ``activity`` family becomes a map column. Key prefix and family filters are pushed down to the file scan.
    """
    valid_families = [*FIXED_QUALIFIERS, ACTIVITY_FAMILY]
    if not families or not set(families) <= set(valid_families):
        raise ValueError(f"Choose families from {', '.join(valid_families)}")
    columns = [
        _fixed_cell_value(family, qualifier).alias(
            "device_type" if qualifier == "type" else qualifier
        )
        for family in families
        for qualifier in FIXED_QUALIFIERS.get(family, [])
    ]
    if ACTIVITY_FAMILY in families:
        entry = F.when(
            F.col("family") == ACTIVITY_FAMILY, F.struct("qualifier", "cell_value")
        )
        columns.append(
            F.map_from_entries(F.sort_array(F.collect_list(entry))).alias(
                ACTIVITY_FAMILY
            )
        )

    scan_filter = F.col("row_key").startswith(user_id + KEY_SEPARATOR) & F.col(
        "family"
    ).isin(*families)
    rows = get_latest_cells(cells.filter(scan_filter)).groupBy("row_key").agg(*columns)
    numbered = ordered_scan(rows, [], ["row_key"], {"scan_position": F.lit(1)})
    return numbered.select("row_key", "scan_position", *rows.columns[1:])


def build_journeys_from_cells(orders: DataFrame, cells: DataFrame) -> DataFrame:
    """Build the page path and cart product list of each order whose session is in the store."""
    row_keys = _get_session_row_keys(cells).join(
        orders.select(*SESSION_KEY).distinct(), SESSION_KEY, "left_semi"
    )
    # Only qualifiers are needed, so repeated writes are plain duplicates and no values are read.
    # Include the session id cell so that the inner join retains rows without activity.
    cell_keys = cells.filter(
        is_view_cell() | is_cart_cell() | is_cell("session", "session_id")
    ).select(*CELL_KEY)
    oldest_first = F.struct(
        F.bitwise_not("view.reversed_ts"),
        "view.sequence",
        "qualifier",
        "view.page_type",
    )
    journeys = (
        cell_keys.distinct()
        .join(row_keys, "row_key")
        .withColumn("view", parse_view_qualifier())
        .groupBy(*SESSION_KEY)
        .agg(
            F.min("row_key").alias("row_key"),
            F.sort_array(F.collect_set(F.when(is_view_cell(), oldest_first)))[
                "page_type"
            ].alias("page_path"),
            F.sort_array(
                F.collect_set(F.when(is_cart_cell(), product_id_from_qualifier()))
            ).alias("cart_products"),
        )
    )
    return salted_join(orders, journeys, SESSION_KEY, ["transaction_id"]).select(
        "transaction_id",
        "row_key",
        F.col("total").alias("transaction_total"),
        size_or_zero("items").alias("items_purchased"),
        "page_path",
        "cart_products",
    )


def _get_session_row_keys(cells: DataFrame) -> DataFrame:
    """The smallest row key of each stored ``(session_id, user_id)``.

    A user id may contain the separator, so every prefix of a key that ends before one counts as its user.
    """
    parts = F.split("row_key", f"[{KEY_SEPARATOR}]")
    prefixes = F.transform(
        F.slice(parts, 1, F.size(parts) - 1),
        lambda _, index: F.array_join(F.slice(parts, 1, index + 1), KEY_SEPARATOR),
    )
    candidates = get_latest_cells(
        cells.filter(is_cell("session", "session_id"))
    ).select(
        F.col("cell_value").alias("session_id"),
        F.explode(prefixes).alias("user_id"),
        "row_key",
    )
    return candidates.groupBy(*SESSION_KEY).agg(F.min("row_key").alias("row_key"))


def cells_to_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the page views and cart entries in the session store into typed rows.

    ``kind`` identifies the activity type; columns that do not apply to it are null.
    """
    return decode_activity(read_table(spark, data_dir, "session_cells"))


def cells_to_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each row of the session store into a session summary that can be queried with SQL.

    Rows with malformed keys are kept, so the result covers the whole store.
    """
    return decode_sessions(read_table(spark, data_dir, "session_cells"))


def store_preview(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Preview the first rows of the session store to sanity-check a load.

    Returns the first row keys, each with its session id and cell count.
    """
    return get_first_rows(read_table(spark, data_dir, "session_cells"), count)


def user_device_history(
    spark: SparkSession,
    data_dir: str,
    user_id: str = "user_000042",
    families: Sequence[str] = ("device",),
) -> DataFrame:
    """List the device details, or other column families, of one user's sessions, newest first.

    ``scan_position`` numbers the user's rows in key order.
    """
    return scan_user(read_table(spark, data_dir, "session_cells"), user_id, families)


def stored_purchase_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each order's page path and cart from the session store alone.

    Returns the orders whose session is in the store.
    """
    return build_journeys_from_cells(
        read_linked_orders(spark, data_dir),
        read_table(spark, data_dir, "session_cells"),
    )
