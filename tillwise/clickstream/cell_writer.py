"""Bulk-loading sessions into the wide-column store."""

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.clickstream.cell_layout import (
    ACTIVITY_FAMILY,
    CART_PREFIX,
    CELL_KEY,
    FIXED_QUALIFIERS,
    KEY_SEPARATOR,
    reverse_timestamp,
    view_qualifier,
)
from tillwise.clickstream.sessions import SESSION_KEY, cart_items
from tillwise.functions.columns import or_else, or_empty, sum_or_zero
from tillwise.functions.money import exact
from tillwise.functions.times import instant
from tillwise.sources.scratch import materialize_with_metrics
from tillwise.sources.tables import read_table
from tillwise.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

SESSION_STORE_TABLE = "user_sessions"

# Of the row keys with at least this many input rows, the most frequent are excluded from range partitioning.
_HOT_KEY_THRESHOLD = 1000


def _row_key() -> Column:
    """Return a session's row key, or null if its start time cannot be parsed."""
    return F.concat(
        "user_id", F.lit(KEY_SEPARATOR), reverse_timestamp(instant("start_time"))
    ).alias("row_key")


def sessions_to_cells(raw_sessions: DataFrame) -> DataFrame:
    """Convert sessions with a valid start time to cells, range-partitioned by row key for prefix scans.

    Whole sessions are shuffled once and deduplicated within their partitions, and only then exploded into about
    two dozen cells each. Sessions that one user starts in the same millisecond share a row key, and cell conflicts
    are resolved by the greatest session id. Only these rare collisions are merged cell by cell.
    """
    keyed = (
        raw_sessions.select(_row_key(), "*")
        .dropna(subset=["row_key"])
        .drop("user_id", "viewed_products")
    )
    is_hot_key = F.col("row_key").isin(_find_hot_row_keys(raw_sessions))
    ordered_window = Window.partitionBy("row_key").orderBy("session_id")
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    flags = {
        "is_copy": F.lag("session_id")
        .over(ordered_window)
        .eqNullSafe(F.col("session_id")),
        "is_shared": F.first("session_id").over(unbounded_window)
        != F.last("session_id").over(unbounded_window),
    }
    # Nested strings are a third smaller in a shuffle as JSON than in Spark's row format, which pads and indexes every field.
    details_schema = keyed.drop("row_key", "session_id", "cart_contents").schema
    serialized = (
        keyed.filter(~is_hot_key)
        .withColumn("details", F.to_json(F.struct(*details_schema.names)))
        .drop(*details_schema.names)
    )
    partitioned = (
        serialized.repartitionByRange("row_key")
        .withColumns(flags)
        .filter(~F.col("is_copy"))
    )
    partitioned = (
        partitioned.withColumn("details", F.from_json("details", details_schema))
        .select("*", "details.*")
        .drop("details")
    )

    colliding = (
        partitioned.filter("is_shared")
        .drop(*flags)
        .unionByName(keyed.filter(is_hot_key))
    )
    merged = (
        _explode_session_cells(colliding)
        .groupBy(*CELL_KEY)
        .agg(F.max_by("cell_value", "session_id").alias("cell_value"))
    )
    return (
        _explode_session_cells(partitioned.filter(~F.col("is_shared")))
        .drop("session_id")
        .unionByName(merged)
    )


def _find_hot_row_keys(raw_sessions: DataFrame) -> list[str]:
    """Find row keys whose sessions or duplicates would skew a range partition and are better merged map-side.

    Any other key has fewer than 1,000 rows or less than 0.1% of all rows. The same pass over the key columns
    counts and logs the loaded and rejected sessions.
    """
    is_loaded = F.col("row_key").isNotNull()
    session_counts = raw_sessions.groupBy(_row_key(), *SESSION_KEY).count()
    key_counts = session_counts.groupBy("row_key").agg(
        F.count("*").alias("sessions"), F.sum("count").alias("rows")
    )
    # Aggregate all non-hot keys into one row and all rejected sessions into another, so little is materialized.
    hot_key = F.when(F.col("rows") >= _HOT_KEY_THRESHOLD, F.col("row_key")).alias(
        "row_key"
    )
    groups = key_counts.groupBy(hot_key, is_loaded.alias("is_loaded"))
    groups, metrics = materialize_with_metrics(
        groups.agg(F.sum("sessions").alias("sessions"), F.sum("rows").alias("rows")),
        loaded=sum_or_zero(F.when(F.col("is_loaded"), F.col("sessions"))),
        rejected=sum_or_zero(F.when(~F.col("is_loaded"), F.col("sessions"))),
        crowded=F.count("row_key"),
    )
    log.info(
        "Loading %(loaded)d sessions; rejected %(rejected)d without a readable start",
        metrics,
    )
    return [
        row.row_key
        for row in groups.dropna()
        .orderBy(F.desc("rows"))
        .take(min(metrics["crowded"], _HOT_KEY_THRESHOLD))
    ]


def _explode_session_cells(sessions: DataFrame) -> DataFrame:
    """Explode each session into its cells, dropping those with a null qualifier or value."""
    cells = sessions.withColumn(
        "cells", F.concat(_view_cells(), _cart_cells(), _fixed_cells())
    )
    return cells.select("row_key", "session_id", F.inline_outer("cells")).dropna()


def _make_cell(family: str, qualifier: Column, value: Column) -> Column:
    return F.struct(
        F.lit(family).alias("family"),
        qualifier.alias("qualifier"),
        value.alias("cell_value"),
    )


def _to_json(**fields: Column) -> Column:
    record = F.struct(*[value.alias(name) for name, value in fields.items()])
    return F.to_json(record, {"ignoreNullFields": "false"})


def _fixed_cells() -> Column:
    """Build the fixed cells. Null session fields and structs give nulls; null nested fields give empty strings."""
    cells = [
        _make_cell("session", F.lit(name), F.col(name).cast("string"))
        for name in FIXED_QUALIFIERS["session"]
    ]
    for family, source in {
        "geo": F.col("geo_data"),
        "device": F.col("device_profile"),
    }.items():
        for name in FIXED_QUALIFIERS[family]:
            cells.append(
                _make_cell(
                    family,
                    F.lit(name),
                    F.when(source.isNotNull(), or_else(source[name], "")),
                )
            )
    return F.array(*cells)


def _view_cells() -> Column:
    def make_view_cell(view: Column, position: Column) -> Column:
        value = _to_json(
            duration=view["view_duration"],
            product_id=view["product_id"],
            category_id=view["category_id"],
        )
        return _make_cell(
            ACTIVITY_FAMILY,
            view_qualifier(view["timestamp"], view["page_type"], position),
            value,
        )

    parsed_views = F.transform(
        "page_views",
        lambda view: view.withField("timestamp", instant(view["timestamp"])),
    )
    return or_empty(F.transform(parsed_views, make_view_cell))


def _cart_cells() -> Column:
    def make_cart_cell(item: Column) -> Column:
        value = _to_json(quantity=item["quantity"], price=exact(item["price"]))
        return _make_cell(
            ACTIVITY_FAMILY, F.concat(F.lit(CART_PREFIX), item["product_id"]), value
        )

    return F.transform(cart_items(), make_cart_cell)


def store_session_cells(warehouse: Warehouse, raw_sessions: DataFrame) -> DataFrame:
    """Overwrite the session store, verify its cell count on read-back, and return the stored cells."""
    observation = Observation()
    stored = warehouse.write(
        SESSION_STORE_TABLE,
        sessions_to_cells(raw_sessions).observe(
            observation, F.count("*").alias("cells")
        ),
    )
    expected = observation.get["cells"]
    actual = stored.count()
    if actual != expected:
        raise RuntimeError(
            f"The session store holds {actual} of the {expected} cells written to it"
        )
    log.info("Read back all %d cells of the session store", actual)
    return stored


def load_session_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the wide-column session store, keyed for fast prefix scans of a user's latest sessions.

    Returns the stored cells. Sessions with an unparseable start time have no row key and are counted but not loaded.
    """
    return store_session_cells(
        Warehouse(spark, output_dir), read_table(spark, data_dir, "shop_sessions")
    )
