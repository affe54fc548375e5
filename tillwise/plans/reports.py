"""Build the four chart datasets from stored warehouse tables."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.affinity.report import report_affinity
from tillwise.catalog.products import PRODUCTS_TABLE
from tillwise.customers.profiles import report_segments
from tillwise.operators.joins import union_tables
from tillwise.parallel import run_in_parallel
from tillwise.sales.categories import report_trend
from tillwise.sales.regions import report_states
from tillwise.sources import schemas
from tillwise.sources.tables import empty_dataframe, read_optional_table
from tillwise.sources.warehouse import Warehouse


def write_reports(warehouse: Warehouse, region_names: DataFrame) -> list[DataFrame]:
    """Overwrite and return the region, affinity, category and segment chart datasets."""
    products = (
        warehouse.read(PRODUCTS_TABLE)
        if warehouse.has(PRODUCTS_TABLE)
        else empty_dataframe(warehouse.spark, schemas.PRODUCTS)
    )
    return run_in_parallel(
        warehouse.spark,
        lambda: report_states(warehouse, region_names),
        lambda: report_affinity(warehouse, products),
        lambda: report_trend(warehouse),
        lambda: report_segments(warehouse),
    )


def stored_reports_run(
    spark: SparkSession, output_dir: str, data_dir: str | None = None
) -> DataFrame:
    """Rebuild all four chart datasets from the warehouse without recomputing or modifying their source tables.

    A chart whose source is missing or empty is skipped with a warning. Only the region names are read from
    ``data_dir``. Returns one row per data point of each chart, with its label and value.
    """
    region_names = (
        read_optional_table(spark, data_dir, "region_names")
        if data_dir
        else empty_dataframe(spark, schemas.REGION_NAMES)
    )
    states, pairs, trend, segments = write_reports(
        Warehouse(spark, output_dir), region_names
    )

    def select_points(
        chart_df: DataFrame,
        report_name: str,
        point_index: Column,
        label_col: str,
        value_col: str,
    ) -> DataFrame:
        return chart_df.select(
            F.lit(report_name).alias("report"),
            point_index.alias("point"),
            F.col(label_col).alias("label"),
            (
                F.col("sale_date") if chart_df is trend else F.lit(None).cast("date")
            ).alias("sale_date"),
            F.col(value_col).cast("double").alias("chart_value"),
        )

    # Every category has one row per charted day, so row numbers align across categories.
    day_number = F.row_number().over(
        Window.partitionBy("category_name").orderBy("sale_date")
    )
    return union_tables(
        [
            select_points(
                states,
                "state_revenue_report",
                F.col("revenue_rank"),
                "region",
                "revenue_millions",
            ),
            select_points(
                pairs,
                "affinity_report",
                F.col("pair_rank"),
                "pair_label",
                "co_occurrence_count",
            ),
            select_points(
                trend,
                "category_revenue_trend",
                day_number,
                "category_name",
                "smoothed_revenue",
            ),
            select_points(
                segments, "segment_summary", F.col("size_rank"), "label", "user_count"
            ),
        ]
    )
