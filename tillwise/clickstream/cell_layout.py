"""Row key and column layout of the wide-column session store.

The store is a long-format table of ``(row_key, family, qualifier, cell_value)``. A row key is
``<user_id>|<reversed start>``, so a user's rows are contiguous and sorted newest first. The ``activity`` family is
sparse: ``pv_<reversed time>_<page type>_<position>`` for a page view and ``cart_<product_id>`` for a cart entry.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwise.clickstream.sessions import UNKNOWN
from tillwise.functions.columns import or_else, try_parse_integer

CELL_KEY = ["row_key", "family", "qualifier"]
KEY_SEPARATOR = "|"

# Column families with fixed qualifiers, which are named after the session's fields.
FIXED_QUALIFIERS = {
    "session": [
        "session_id",
        "duration_seconds",
        "conversion_status",
        "referrer",
        "start_time",
        "end_time",
    ],
    "geo": ["city", "state", "country", "ip_address"],
    "device": ["type", "os", "browser"],
}
ACTIVITY_FAMILY = "activity"
VIEW_PREFIX = "pv_"
CART_PREFIX = "cart_"

_LONG_MAX = 2**63 - 1


def reverse_timestamp(timestamp: Column) -> Column:
    """Encode a timestamp as a string that sorts newest first. Uses a decimal, as pre-1970 values overflow a long."""
    return (F.lit(_LONG_MAX).cast("decimal(20,0)") - F.unix_millis(timestamp)).cast(
        "string"
    )


def view_qualifier(timestamp: Column, page_type: Column, position: Column) -> Column:
    """Return the qualifier of a page view, or null if its timestamp is null."""
    padded_position = F.lpad(
        position.cast("string"),
        F.greatest(F.length(position.cast("string")), F.lit(3)),
        "0",
    )
    return F.concat(
        F.lit(VIEW_PREFIX),
        reverse_timestamp(timestamp),
        F.lit("_"),
        or_else(page_type, ""),
        F.lit("_"),
        padded_position,
    )


def parse_view_qualifier() -> Column:
    """Parse a page view qualifier into ``(page_type, reversed_ts, sequence)``, with defaults for malformed parts.

    A page type may itself contain underscores, so the other parts are indexed from both ends.
    """
    parts = F.when(F.size(F.split("qualifier", "_")) >= 4, F.split("qualifier", "_"))
    page_type = F.array_join(
        F.slice(parts, 3, F.greatest(F.size(parts) - 3, F.lit(0))), "_"
    )
    return F.struct(
        or_else(F.nullif(page_type, F.lit("")), UNKNOWN).alias("page_type"),
        or_else(try_parse_integer(F.get(parts, 1), "long"), 0).alias("reversed_ts"),
        or_else(try_parse_integer(F.try_element_at(parts, F.lit(-1)), "long"), 0).alias(
            "sequence"
        ),
    )


def user_id_from_row_key() -> Column:
    """Extract the user id from a row key."""
    return F.substring_index("row_key", KEY_SEPARATOR, 1).alias("user_id")


def product_id_from_qualifier() -> Column:
    """Extract the product id from a cart entry's qualifier."""
    return F.substr("qualifier", F.lit(len(CART_PREFIX) + 1))


def is_cell(family: str, qualifier: str) -> Column:
    """Return whether a cell has the given family and qualifier."""
    return (F.col("family") == family) & (F.col("qualifier") == qualifier)


def is_view_cell() -> Column:
    """Return whether a cell holds a page view."""
    return (F.col("family") == ACTIVITY_FAMILY) & F.col("qualifier").startswith(
        VIEW_PREFIX
    )


def is_cart_cell() -> Column:
    """Return whether a cell holds a cart entry."""
    return (F.col("family") == ACTIVITY_FAMILY) & F.col("qualifier").startswith(
        CART_PREFIX
    )
