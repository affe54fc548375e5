"""Top-N selection, globally or per key. Rows are pruned on the map side before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.columns import ColumnOrName


def top_n_rows(
    df: DataFrame,
    n: int,
    measure_col: str,
    tiebreakers: Sequence[ColumnOrName],
    rank_col: str,
) -> DataFrame:
    """Return the ``n`` rows with the highest non-null ``measure_col``, with a 1-based rank as the first column."""
    order_by = [-F.col(measure_col), *tiebreakers]
    top_df = (
        df.orderBy(*order_by)
        .limit(n)
        .select(F.struct(*order_by, F.struct("*").alias("row")).alias("leader"))
    )
    ranked_df = top_df.agg(
        F.posexplode(F.sort_array(F.collect_list("leader"))).alias("index", "leader")
    )
    return ranked_df.select((F.col("index") + 1).alias(rank_col), "leader.row.*")


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    n: int,
    order_by: Sequence[ColumnOrName],
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based rank.

    Spark rewrites the filter as a map-side group limit, so a hot key shuffles at most ``n`` rows per task.
    """
    ranked_df = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(F.col(rank_col) <= n)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row that sorts last by the ``order_by`` columns."""
    value_cols = [name for name in df.columns if name not in keys]
    latest_df = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("winner")
    )
    return latest_df.select(*keys, "winner.*").select(*df.columns)
