"""End-to-end pipeline from a delivery to chart data, in five resumable stages.

Each stage reads the outputs of earlier stages, and each output is replaced atomically. A checkpoint is written
after each stage. If the latest checkpoint shows an incomplete run on the same delivery, the next run resumes there.
"""

import json
import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.affinity.report import AFFINITY_CHART
from tillwise.catalog.metrics import PRODUCT_METRICS_TABLE, store_product_metrics
from tillwise.catalog.products import PRODUCTS_TABLE
from tillwise.clickstream.cell_writer import SESSION_STORE_TABLE, store_session_cells
from tillwise.clickstream.funnels import report_funnel
from tillwise.clickstream.journeys import JOURNEYS_TABLE, store_journeys
from tillwise.clickstream.sessions import SESSION_KEY
from tillwise.customers.profiles import SEGMENT_CHART, USERS_TABLE
from tillwise.operators.joins import union_tables
from tillwise.parallel import run_in_parallel
from tillwise.plans.batch_analysis import analyse, stored_figures
from tillwise.plans.document_store import load_documents
from tillwise.plans.reports import write_reports
from tillwise.sales.categories import DAILY_SALES, TREND_CHART
from tillwise.sales.orders import TRANSACTIONS, flatten_orders, is_completed
from tillwise.sales.regions import STATE_CHART
from tillwise.sources import files, schemas
from tillwise.sources.delivery import Delivery, filter_valid_sessions
from tillwise.sources.scratch import temporary_space
from tillwise.sources.tables import empty_dataframe
from tillwise.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

RAW_SESSIONS = "delivered_sessions"
FUNNEL = "conversion_funnel"


def _read_sessions(warehouse: Warehouse) -> DataFrame:
    return warehouse.read(RAW_SESSIONS).dropna(subset=SESSION_KEY)


def _orders(warehouse: Warehouse) -> DataFrame:
    return flatten_orders(warehouse.read(TRANSACTIONS))


def _load_clickstream(delivery: Delivery, warehouse: Warehouse) -> None:
    """Parse the session files once, then populate both wide-column tables from the Parquet copy."""
    raw_sessions_df = warehouse.write(
        RAW_SESSIONS, delivery.read_spread("shop_sessions", with_file=True)
    )
    sessions_df = filter_valid_sessions(raw_sessions_df)
    run_in_parallel(
        warehouse.spark,
        lambda: store_session_cells(warehouse, sessions_df),
        lambda: store_product_metrics(warehouse, sessions_df),
    )


def _analyse(_: Delivery, warehouse: Warehouse) -> None:
    analyse(
        warehouse,
        warehouse.read(USERS_TABLE),
        _orders(warehouse).filter(is_completed()),
        _read_sessions(warehouse),
    )


def _link_orders_to_sessions(_: Delivery, warehouse: Warehouse) -> None:
    orders_df = _orders(warehouse)
    sessions_df = _read_sessions(warehouse)
    run_in_parallel(
        warehouse.spark,
        lambda: warehouse.write(
            FUNNEL,
            report_funnel(warehouse, sessions_df, orders_df.filter(is_completed())),
        ),
        lambda: store_journeys(warehouse, orders_df, sessions_df),
    )


def _write_reports(delivery: Delivery, warehouse: Warehouse) -> None:
    spark = warehouse.spark
    regions_df = (
        delivery.read("region_names")
        if delivery.has("region_names")
        else empty_dataframe(spark, schemas.REGION_NAMES)
    )
    write_reports(warehouse, regions_df)


def _output_reader(name: str) -> Callable[[Warehouse], DataFrame]:
    """Return a reader for the named output. A skipped output is read as an empty DataFrame."""
    return lambda warehouse: (
        warehouse.read(name) if warehouse.has(name) else warehouse.spark.range(0)
    )


def _read_daily_product_views(warehouse: Warehouse) -> DataFrame:
    return warehouse.read(PRODUCT_METRICS_TABLE).filter(F.col("qualifier") == "views")


class Stage(NamedTuple):
    """A rebuild stage and the readers for its outputs, keyed by output name."""

    run: Callable[[Delivery, Warehouse], None]
    outputs: dict[str, Callable[[Warehouse], DataFrame]]


STAGES = {
    1: Stage(
        load_documents,
        {
            "load_product_catalog": _output_reader(PRODUCTS_TABLE),
            "load_enriched_orders": _output_reader(TRANSACTIONS),
            "load_customer_profiles": _output_reader(USERS_TABLE),
            "daily_sales_by_category": _output_reader(DAILY_SALES),
        },
    ),
    2: Stage(
        _load_clickstream,
        {
            "load_session_store": _output_reader(SESSION_STORE_TABLE),
            "load_product_metrics": _read_daily_product_views,
        },
    ),
    3: Stage(_analyse, {"batch_analytics_run": stored_figures}),
    4: Stage(
        _link_orders_to_sessions,
        {
            "conversion_funnel": _output_reader(FUNNEL),
            "purchase_journeys": _output_reader(JOURNEYS_TABLE),
        },
    ),
    5: Stage(
        _write_reports,
        {
            "state_revenue_report": _output_reader(STATE_CHART.name),
            "affinity_report": _output_reader(AFFINITY_CHART.name),
            "category_revenue_trend": _output_reader(TREND_CHART.name),
            "segment_summary": _output_reader(SEGMENT_CHART.name),
        },
    ),
}


class _StageJournal:
    """Checkpoints of completed stages, stored in the warehouse."""

    def __init__(self, warehouse: Warehouse, delivery: Delivery):
        self._spark = warehouse.spark
        self._folder = f"{warehouse.root}/_journal"
        self._delivery = delivery.fingerprint()

    def next_stage(self) -> int:
        """Return the stage to resume from, or the first stage if this delivery has no run to resume."""
        for entry in self._notes()[-1:]:
            checkpoint = json.loads(files.read_text_file(self._spark, entry.path))
            if (
                checkpoint["delivery"] == self._delivery
                and checkpoint["finished"] + 1 in STAGES
            ):
                return checkpoint["finished"] + 1
        return min(STAGES)

    def record(self, finished: int) -> None:
        """Write a checkpoint marking all stages up to and including ``finished`` as complete."""
        checkpoint = json.dumps({"delivery": self._delivery, "finished": finished})
        files.write_text_atomic(
            self._spark, f"{self._folder}/{len(self._notes()):010d}.json", checkpoint
        )

    def _notes(self) -> list[files.FileEntry]:
        return files.glob_entries(self._spark, f"{self._folder}/*.json")


def _run_stage(number: int, delivery: Delivery, warehouse: Warehouse) -> None:
    with temporary_space(warehouse.spark):
        STAGES[number].run(delivery, warehouse)
    warehouse.reclaim()


def _record_row_counts(number: int, warehouse: Warehouse) -> DataFrame:
    """Compute, store and log the row count of each of a stage's outputs."""
    counts_df = union_tables(
        reader(warehouse).agg(
            F.lit(name).alias("output_name"),
            F.lit(number).alias("stage"),
            F.count("*").alias("row_count"),
        )
        for name, reader in STAGES[number].outputs.items()
    )
    stored_counts_df = warehouse.write(f"stage_{number}_row_counts", counts_df)
    for row in stored_counts_df.take(len(STAGES[number].outputs)):
        log.info("Stage %d: %s has %d rows", number, row.output_name, row.row_count)
    return stored_counts_df


def full_rebuild(
    spark: SparkSession,
    delivery_dir: str,
    output_dir: str | None = None,
    stage: int | None = None,
) -> DataFrame:
    """Rebuild every table, result and chart from a delivery, or run a single stage.

    This is the nightly job. It returns the stage and stored row count of each of the thirteen outputs.
    """
    delivery = Delivery(spark, delivery_dir)
    warehouse = Warehouse(spark, output_dir)
    if stage is not None:
        if stage not in STAGES:
            raise ValueError(
                f"The stages are {min(STAGES)} to {max(STAGES)}, not {stage}"
            )
        _run_stage(stage, delivery, warehouse)
        return _record_row_counts(stage, warehouse)

    journal = _StageJournal(warehouse, delivery)
    start_stage = journal.next_stage()
    journal.record(start_stage - 1)
    row_count_dfs = []
    for number in STAGES:
        if number < start_stage:
            log.info("Stage %d was finished by an earlier run", number)
        else:
            _run_stage(number, delivery, warehouse)
            journal.record(number)
        row_count_dfs.append(_record_row_counts(number, warehouse))
    return union_tables(row_count_dfs)
