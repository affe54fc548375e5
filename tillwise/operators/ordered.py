"""Running totals and lead values over groups that may be too large for a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.columns import or_else
from tillwise.sources.scratch import materialize_with_metrics

_BLOCK = "_block"
_CARRY = "_carry"


def ordered_scan(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    totals: Mapping[str, Column],
    next_row: str | None = None,
) -> DataFrame:
    """Emulate a window partitioned by ``keys`` and ascending by ``order_by``, letting a key span multiple tasks.

    Each entry in ``totals`` adds a column with the inclusive running sum of a non-null expression.
    ``next_row`` names an optional struct column holding the ``order_by`` values of the key's next row.
    ``order_by`` must be unique within each key, and ``keys`` may be empty.

    Rows are range-partitioned into evenly sized blocks, so a hot key spans many blocks. Blocks are scanned in
    parallel and then adjusted with the carry from the key's other blocks. They are materialized first, because
    range boundaries are sampled and every pass must see the same blocks.
    """
    partitioned_df = df.repartitionByRange(*keys, *order_by).withColumn(
        _BLOCK, F.spark_partition_id()
    )
    blocks_df, metrics = materialize_with_metrics(
        partitioned_df, blocks=or_else(F.max(_BLOCK), 0) + 1
    )

    block_window = Window.partitionBy(_BLOCK, *keys).orderBy(*order_by)
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local_cols = {
        name: F.sum(expr).over(running_window) for name, expr in totals.items()
    }
    adjusted_cols = {
        name: F.col(name) + or_else(f"{_CARRY}.before.{name}", 0) for name in totals
    }
    if next_row:
        local_cols[next_row] = F.lead(F.struct(*order_by)).over(block_window)
        adjusted_cols[next_row] = F.coalesce(next_row, f"{_CARRY}.following")

    scanned_df = blocks_df.repartitionById(metrics["blocks"], _BLOCK).withColumns(
        local_cols
    )
    if metrics["blocks"] == 1:
        return scanned_df.drop(_BLOCK)
    carry_df = F.broadcast(_compute_block_carry(blocks_df, keys, order_by, totals))
    joined_df = scanned_df.join(
        carry_df, F.struct(_BLOCK, *keys) == F.col(f"{_CARRY}.part"), "left"
    )
    return joined_df.withColumns(adjusted_cols).drop(_BLOCK, _CARRY)


def _compute_block_carry(
    blocks_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    totals: Mapping[str, Column],
) -> DataFrame:
    """For each block's first and last key, return the totals before the block and the next row after it.

    Only these boundary keys can span blocks, so the result has at most two rows per block.
    """
    block_key = F.struct(_BLOCK, *keys)
    bounds_df = blocks_df.groupBy(_BLOCK).agg(
        F.array(F.min(block_key), F.max(block_key)).alias("parts")
    )
    boundary_keys_df = F.broadcast(bounds_df.select(F.explode("parts").alias("part")))
    subtotals_df = (
        blocks_df.withColumn("part", block_key)
        .join(boundary_keys_df, "part", "left_semi")
        .groupBy("part")
        .agg(
            F.struct(*[F.sum(expr).alias(name) for name, expr in totals.items()]).alias(
                "sums"
            ),
            F.min(F.struct(*order_by)).alias("first_row"),
        )
    )
    key_window = Window.partitionBy(*[f"part.{key}" for key in keys]).orderBy(
        f"part.{_BLOCK}"
    )
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    carry_df = subtotals_df.select(
        "part",
        F.struct(
            *[
                F.sum(f"sums.{name}").over(preceding_window).alias(name)
                for name in totals
            ]
        ).alias("before"),
        F.lead("first_row").over(key_window).alias("following"),
    )
    return carry_df.select(F.struct("*").alias(_CARRY))
