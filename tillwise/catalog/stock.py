"""First-come, first-served allocation of stock to order lines.

A line is accepted only if the remaining stock covers it. A rejected line consumes no stock, so a later, smaller
line may still be accepted, and a running sum alone is not enough. Processing all lines of a best-selling product
in a single task does not scale either.

Each product's queue is therefore split into small chunks. As long as the stock covers all demand before a chunk,
its opening stock follows from a running sum and it can be allocated independently. That includes the chunk in
which demand first exceeds the stock. Later chunks are requeued against the remaining stock, ignoring the lines
that exceed it. Each iteration permanently eliminates at least one distinct line quantity.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.columns import or_else
from tillwise.operators.joins import union_tables
from tillwise.operators.ordered import ordered_scan
from tillwise.sales.orders import order_lines, read_orders
from tillwise.sources.scratch import materialize, materialize_with_metrics
from tillwise.sources.tables import read_table

LINES_PER_CHUNK = 128

_ALLOCATION_ORDER = ["is_undated", "order_time", "transaction_id", "line_position"]


def allocate(
    lines: DataFrame, products: DataFrame, lines_per_chunk: int = LINES_PER_CHUNK
) -> DataFrame:
    """Accept or reject each line, ordered by order time (nulls last), transaction id and line position.

    A product's opening stock is its ``current_stock``. Lines of unknown products are rejected with a null stock level.
    """
    chunks = materialize(_build_initial_chunks(lines, products, lines_per_chunk))
    is_ready = F.col("ahead") <= F.greatest("stock", F.lit(0))
    exceeds_stock = F.col("ahead") + _chunk_demand() > F.greatest("stock", F.lit(0))
    resolved_chunks = []
    while True:
        ready = chunks.filter(is_ready)
        pending = (
            chunks.filter(~is_ready)
            .drop("stock")
            .join(_compute_remaining_stock(ready.filter(exceeds_stock)), "product_id")
        )
        pending, metrics = materialize_with_metrics(
            pending, stocked=F.count_if(F.col("stock") > 0)
        )
        resolved_chunks += [
            ready.withColumn("stock", _opening_stock()),
            pending.filter(F.col("stock") == 0),
        ]
        if not metrics["stocked"]:
            return _allocate_chunks(union_tables(resolved_chunks))
        chunks = materialize(_requeue_chunks(pending.filter(F.col("stock") > 0)))


def _allocated_units(quantity: Column, stock: Column) -> Column:
    """Return the quantity if it is positive and the stock covers it, otherwise 0."""
    return F.when((quantity > 0) & (quantity <= stock), quantity).otherwise(0)


def _build_initial_chunks(
    lines: DataFrame, products: DataFrame, lines_per_chunk: int
) -> DataFrame:
    """Chunk ``lines`` in allocation order, with the product's ``stock`` and the cumulative prior demand (``ahead``)."""
    stock_levels = products.select(
        "product_id", or_else("current_stock", 0).alias("stock")
    )
    requests = lines.withColumn("is_undated", F.col("order_time").isNull())
    requests = requests.select("product_id", *_ALLOCATION_ORDER, "quantity").join(
        stock_levels, "product_id", "left"
    )
    demand = _allocated_units(F.col("quantity"), F.col("stock"))
    queue = ordered_scan(
        requests,
        ["product_id"],
        _ALLOCATION_ORDER,
        {"place": F.lit(1), "demand": demand},
    )
    chunk_index = F.floor((F.col("place") - 1) / lines_per_chunk).alias("chunk")
    return queue.groupBy("product_id", "stock", chunk_index).agg(
        F.min(F.col("demand") - demand).alias("ahead"),
        F.sort_array(
            F.collect_list(
                F.struct("place", "transaction_id", "line_position", "quantity")
            )
        ).alias("lines"),
    )


def _opening_stock() -> Column:
    """Return a chunk's opening stock. Only valid if the stock covers all prior demand."""
    return (F.col("stock") - F.col("ahead")).cast("int")


def _compute_remaining_stock(chunks: DataFrame) -> DataFrame:
    """Compute the ``stock`` remaining after each chunk. Only valid if the stock covers all prior demand."""
    closing_stock = F.aggregate(
        "lines",
        _opening_stock(),
        lambda stock, line: stock - _allocated_units(line["quantity"], stock),
    )
    return chunks.select("product_id", closing_stock.alias("stock"))


def _chunk_demand() -> Column:
    """Sum the quantities of a chunk's lines, excluding lines that exceed the stock."""
    zero = F.lit(0).cast("long")
    return F.aggregate(
        "lines",
        zero,
        lambda acc, line: acc + _allocated_units(line["quantity"], F.col("stock")),
    )


def _requeue_chunks(pending: DataFrame) -> DataFrame:
    queue = ordered_scan(
        pending, ["product_id"], ["chunk"], {"demand": _chunk_demand()}
    )
    return queue.withColumn("ahead", F.col("demand") - _chunk_demand()).drop("demand")


def _allocate_chunks(chunks: DataFrame) -> DataFrame:
    """Allocate each chunk's opening stock to its lines sequentially."""

    def append_stock_level(levels: Column, line: Column) -> Column:
        remaining = F.element_at(levels, -1)
        return F.concat(
            levels, F.array(remaining - _allocated_units(line["quantity"], remaining))
        )

    lines_with_stock = F.transform(
        "lines",
        lambda line, index: line.withField("before", F.get("levels", index)).withField(
            "stock_after", F.get("levels", index + 1)
        ),
    )
    return (
        chunks.withColumn(
            "levels", F.aggregate("lines", F.array("stock"), append_stock_level)
        )
        .select("product_id", F.inline(lines_with_stock))
        .withColumn("accepted", or_else(F.col("stock_after") < F.col("before"), False))
        .select(
            "transaction_id",
            "line_position",
            "product_id",
            "quantity",
            "accepted",
            "stock_after",
        )
    )


def allocate_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate the stock on hand to order lines, earliest order first.

    Returns every order line with its acceptance flag and the stock remaining after it.
    """
    return allocate(
        order_lines(read_orders(spark, data_dir)),
        read_table(spark, data_dir, "shop_products"),
    )
