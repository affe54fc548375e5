"""Sessionization and abandoned cart detection based on a 30-minute inactivity timeout.

An out-of-order event can fill an apparent inactivity gap. The visits table reflects the events received so far and
is revised by later batches. An alert cannot be retracted, so it remains a candidate until no event can invalidate
it, and is then written exactly once.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.clickstream.sessions import SESSION_KEY
from tillwise.clickstream.tracker import (
    EVENT_ORDER,
    is_cart_update,
    is_page_view,
    is_payment,
)
from tillwise.functions.columns import or_else
from tillwise.functions.times import shift_timestamp, time_bucket
from tillwise.operators.ordered import ordered_scan
from tillwise.sources.scratch import materialize, materialize_with_metrics
from tillwise.sources.warehouse import Warehouse, state_table
from tillwise.streaming.events import ALLOWED_DELAY, HOUR, read_event_stream, is_on_time
from tillwise.streaming.micro_batch import (
    BUCKET,
    MicroBatch,
    period_filter,
    run_stream,
    with_bucket,
)
from tillwise.streaming.pace import AVAILABLE_NOW, TriggerConfig

LIVE_VISITS = "live_visits"
LIVE_CART_ALERTS = "live_cart_alerts"

INACTIVITY_TIMEOUT = timedelta(minutes=30)

_VISIT_KEY = ["user_id", "visit_start"]
_CART_EVENTS = state_table(LIVE_CART_ALERTS, "events")
_CANDIDATES = state_table(LIVE_CART_ALERTS, "candidates")
_CLOCK = state_table(LIVE_CART_ALERTS, "clock")


def activity_spans(events: DataFrame) -> DataFrame:
    """Pre-aggregate each user's events into 30-minute buckets. No gap within a bucket can exceed the timeout."""
    return (
        events.groupBy(
            "user_id", time_bucket("event_time", INACTIVITY_TIMEOUT).alias("slot")
        )
        .agg(
            F.min("event_time").alias("visit_start"),
            F.max("event_time").alias("visit_end"),
            F.count("*").alias("events"),
            F.count_if("is_page_view").alias("page_views"),
        )
        .drop("slot")
    )


def merge_into_visits(spans: DataFrame) -> DataFrame:
    """Merge a user's spans and visits that are within the inactivity timeout of each other.

    Elapsed time bounds the number of spans, so window partitions stay small even for continuously active users.
    """
    user_window = Window.partitionBy("user_id").orderBy("visit_start")
    previous_end = F.max("visit_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "follows_silence",
            F.col("visit_start") > shift_timestamp(previous_end, INACTIVITY_TIMEOUT),
        )
        .withColumn("visit", F.count_if("follows_silence").over(user_window))
        .groupBy("user_id", "visit")
        .agg(
            F.min("visit_start").alias("visit_start"),
            F.max("visit_end").alias("visit_end"),
            F.sum("events").alias("events"),
            F.sum("page_views").alias("page_views"),
        )
        .drop("visit")
    )


def apply_visit_events(batch: MicroBatch, events: DataFrame) -> None:
    """Extend, merge or create visits from the batch's new events."""
    spans = activity_spans(
        batch.first_seen(
            state_table(LIVE_VISITS, "events"), events, ["event_id"], "hour"
        )
    )
    if not batch.has_stored(LIVE_VISITS):
        batch.upsert(LIVE_VISITS, merge_into_visits(spans), _VISIT_KEY)
        return
    spans, min_start = materialize_with_metrics(
        spans, micros=or_else(F.min(F.unix_micros("visit_start")), 0)
    )
    is_merge_candidate = F.col("visit_end") >= shift_timestamp(
        F.timestamp_micros(F.lit(min_start["micros"])), -INACTIVITY_TIMEOUT
    )
    stored_visits = materialize(
        batch.stored(LIVE_VISITS, is_merge_candidate, spans.select("user_id"))
    )
    batch.revise(
        LIVE_VISITS,
        stored_visits,
        merge_into_visits(spans.unionByName(stored_visits)),
        _VISIT_KEY,
    )


def find_idle_carts(events: DataFrame) -> DataFrame:
    """Find updates that leave a non-empty cart idle past the inactivity timeout. A payment empties the cart."""
    paid_carts = {"paid_carts": F.col("is_payment").cast("int")}
    updates = ordered_scan(
        events, SESSION_KEY, EVENT_ORDER, paid_carts, next_row="next"
    ).filter(~F.col("is_payment"))
    carts = ordered_scan(
        updates,
        [*SESSION_KEY, "paid_carts"],
        EVENT_ORDER,
        {"cart_units": or_else("quantity", 0)},
    )
    deadline = shift_timestamp("event_time", INACTIVITY_TIMEOUT)
    is_idle = (F.col("cart_units") > 0) & or_else(
        F.col("next.event_time") > deadline, True
    )
    return carts.filter(is_idle).select(
        "event_id", *SESSION_KEY, "cart_units", deadline.alias("alert_time")
    )


def apply_cart_events(batch: MicroBatch, events: DataFrame, in_order: bool) -> None:
    """Store new cart updates and payments, and recompute candidate alerts for the affected sessions."""
    keys = [BUCKET, *SESSION_KEY, "event_id"]
    cart_events = events.filter(is_on_time() & (is_cart_update() | is_payment()))
    changes = cart_events.select(
        *EVENT_ORDER, *SESSION_KEY, is_payment().alias("is_payment"), "quantity"
    )
    new_events = batch.first_seen(
        _CART_EVENTS, with_bucket(changes, *SESSION_KEY), ["event_id"], BUCKET
    )
    if batch.has_stored(_CANDIDATES):
        filters = period_filter(new_events, BUCKET), new_events.select(*SESSION_KEY)
        idle_carts = with_bucket(
            find_idle_carts(
                new_events.unionByName(batch.stored(_CART_EVENTS, *filters))
            ),
            *SESSION_KEY
        )
        batch.revise(
            _CANDIDATES,
            batch.stored(_CANDIDATES, *filters),
            materialize(idle_carts),
            keys,
        )
    else:
        batch.upsert(
            _CANDIDATES, with_bucket(find_idle_carts(new_events), *SESSION_KEY), keys
        )
    if in_order:
        _emit_finalised_alerts(batch, events)


def _emit_finalised_alerts(batch: MicroBatch, events: DataFrame) -> None:
    """Advance the ``received_at`` high-water mark and emit the candidates that only a late event could invalidate."""
    previous_micros = (
        batch.stored(_CLOCK).first().micros if batch.has_stored(_CLOCK) else -(2**63)
    )
    clock = events.agg(
        F.lit(0).alias("clock"),
        F.greatest(F.unix_micros(F.max("received_at")), F.lit(previous_micros)),
    )
    clock = materialize(clock.toDF("clock", "micros"))
    due_micros = F.unix_micros(shift_timestamp("alert_time", ALLOWED_DELAY))
    is_due = (due_micros >= previous_micros) & (due_micros < clock.first().micros)
    _append_new_alerts(
        batch.warehouse,
        MicroBatch(batch.warehouse, batch.number + 1).stored(_CANDIDATES, is_due),
    )
    batch.upsert(_CLOCK, clock, ["clock"])


def _append_new_alerts(warehouse: Warehouse, candidates: DataFrame) -> None:
    """Append final candidates to the alerts table, skipping those already emitted."""
    alerts = candidates.drop(BUCKET).withColumn("hour", time_bucket("alert_time", HOUR))
    alert_batch = MicroBatch(warehouse, warehouse.last_number(LIVE_CART_ALERTS) + 1)
    alert_batch.first_seen(LIVE_CART_ALERTS, alerts, ["event_id"], "hour")


def stream_gap_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Sessionize each user's events into visits by inactivity gap, ignoring the tracker's session IDs.

    Returns every visit, including open ones, with its start and end times and its event and page view counts.
    """
    on_time = read_event_stream(spark, data_dir, pace).filter(is_on_time())
    events = on_time.select(
        "event_id",
        "hour",
        "user_id",
        "event_time",
        is_page_view().alias("is_page_view"),
    )
    return run_stream(
        events, Warehouse(spark, output_dir), LIVE_VISITS, apply_visit_events, pace
    )


def stream_abandoned_carts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    arrival: str | None = None,
) -> DataFrame:
    """Emit alerts for carts left idle for 30 minutes, so that the shopper can be reminded.

    Each alert is appended once, when it is final, as determined by the ``arrival`` mode. "ordered": events arrive in
    ``received_at`` order, so an alert is emitted as soon as any invalidating event would be late. "ended": the input
    is complete, so all remaining alerts are emitted. "open": any event may still arrive, so none are emitted yet.
    The default is "open" with an ``output_dir`` or a polling trigger; otherwise no more input follows, so "ended".
    """
    arrival = arrival or ("open" if output_dir or pace.every else "ended")
    if arrival not in ("open", "ordered", "ended") or (
        arrival == "ended" and pace.every
    ):
        raise ValueError(
            "arrival must be open, ordered or, for a stream that does not poll, ended"
        )
    warehouse = Warehouse(spark, output_dir)
    batch_fn = partial(apply_cart_events, in_order=arrival == "ordered")
    candidates = run_stream(
        read_event_stream(spark, data_dir, pace), warehouse, _CANDIDATES, batch_fn, pace
    )
    if arrival == "ended":
        _append_new_alerts(warehouse, candidates)
    alerts = (
        warehouse.read(LIVE_CART_ALERTS)
        if warehouse.has(LIVE_CART_ALERTS)
        else candidates.limit(0)
    )
    return alerts.select("event_id", *SESSION_KEY, "cart_units", "alert_time")
