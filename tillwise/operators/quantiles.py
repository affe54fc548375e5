"""Exact order statistics without a global sort."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET_WIDTH = 1000


def order_statistics(
    df: DataFrame, measure_cols: Sequence[str], fractions: Sequence[float]
) -> DataFrame:
    """Return each measure's value at 0-based position ``floor(fraction * n)`` of its n rows in ascending order.

    Measures are non-null counts or amounts in cents. The output columns are ``(measure, fraction, value, population)``.

    Values are aggregated into frequencies and then grouped into fixed-width buckets, so each bucket has a
    bounded number of rows regardless of skew. Cumulative bucket counts locate the bucket containing each
    target position, and only that bucket is sorted.
    """
    frequencies_df = (
        df.unpivot([], list(measure_cols), "measure", "value")
        .groupBy("measure", "value")
        .agg(F.count("*").alias("rows"))
        .withColumn("bucket", F.floor(F.col("value") / _BUCKET_WIDTH))
        .dropna()
    )
    measure_window = Window.partitionBy("measure")
    buckets_df = (
        frequencies_df.groupBy("measure", "bucket")
        .agg(F.sum("rows").alias("bucket_rows"))
        .withColumn(
            "before",
            F.sum("bucket_rows").over(measure_window.orderBy("bucket"))
            - F.col("bucket_rows"),
        )
        .withColumn("population", F.sum("bucket_rows").over(measure_window))
    )
    target_buckets_df = buckets_df.select(
        "*", F.inline(F.array(*map(_target_position, fractions)))
    ).filter((F.col("offset") >= 0) & (F.col("offset") < F.col("bucket_rows")))
    # Safe to broadcast: there is one target bucket per measure and fraction.
    return (
        frequencies_df.join(F.broadcast(target_buckets_df), ["measure", "bucket"])
        .withColumn(
            "reached",
            F.sum("rows").over(
                Window.partitionBy("measure", "fraction").orderBy("value")
            ),
        )
        .filter(F.col("reached") > F.col("offset"))
        .groupBy("measure", "fraction")
        .agg(F.min("value").alias("value"), F.max("population").alias("population"))
    )


def _target_position(fraction: float) -> Column:
    """Return a struct of the fraction and its offset from the bucket start, computed with integer arithmetic."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"A fraction lies between 0 and 1, not at {fraction}")
    ratio = Fraction(str(fraction))
    scaled = F.col("population").cast("decimal(20,0)") * ratio.numerator
    position = F.least(
        F.call_function("div", scaled, F.lit(ratio.denominator)),
        F.col("population") - 1,
    )
    return F.struct(
        F.lit(float(fraction)).alias("fraction"),
        (position - F.col("before")).alias("offset"),
    )
