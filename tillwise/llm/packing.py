"""Build training batches within a token budget, using optimal length bucketing to minimise padding."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.tables import document_key, read_corpus_table
from tillwise.llm.tokens import Tokenizer
from tillwise.operators.joins import union_tables
from tillwise.operators.ordered import ordered_scan
from tillwise.sources.scratch import materialize


def pack_documents(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Assign all document tokens to training batches with minimal padding."""
    return plan_batches(
        read_corpus_table(spark, data_dir, "documents"), Tokenizer(spark, vocabulary)
    )


def plan_batches(
    docs: DataFrame,
    tokenizer: Tokenizer,
    max_length: int = 2048,
    buckets: int = 16,
    token_budget: int = 65_536,
) -> DataFrame:
    """Split ``docs (doc_id, text)`` into sequences and return one row per sequence with its batch assignment.

    Sequences are numbered by ``piece`` from 0 and cover ``n_tokens <= max_length`` tokens from ``token_start``;
    nothing is truncated. Each is padded to ``padded_length``, the upper bound of its ``bucket``, and becomes row
    ``slot`` of batch ``batch_id``. A batch holds as many padded sequences as fit in ``token_budget``; only a bucket's
    last batch may be partial. The assignment order is pseudo-random, deterministic and independent of partitioning.

    A null or empty text produces one row with no tokens and no batch. Duplicate rows are packed separately, and
    ``text_hash`` distinguishes texts with the same or a null id. Other columns are ignored.
    """
    if not (0 < max_length <= token_budget and buckets > 0):
        raise ValueError(
            "There must be a bucket, and max_length must lie between 1 and token_budget."
        )
    counts = materialize(
        docs.select(
            document_key(docs).alias("identity"),
            tokenizer.count(docs["text"]).alias("tokens"),
        )
    )
    starts = F.sequence(
        F.lit(0), F.greatest(F.col("tokens") - 1, F.lit(0)), F.lit(max_length)
    )
    sequences = (
        counts.select(
            "identity.*", "tokens", F.posexplode(starts).alias("piece", "token_start")
        )
        .withColumn(
            "n_tokens",
            F.least(F.col("tokens") - F.col("token_start"), F.lit(max_length)),
        )
        .drop("tokens")
    )
    non_empty = sequences.filter("n_tokens > 0")
    histogram = dict(non_empty.groupBy("n_tokens").count().collect())
    layout = _bucket_layout(
        histogram, optimal_bounds(histogram, buckets) or [max_length], token_budget
    )

    bounds, batch_sizes, first_batch_ids = (
        F.lit(list(values)) for values in zip(*layout)
    )
    bucket = F.col("bucket")
    row_index = F.col("rank") - 1
    bucketed = non_empty.withColumns(
        {
            "bucket": F.size(F.filter(bounds, lambda bound: bound < F.col("n_tokens"))),
            "draw": F.xxhash64("doc_id", "text_hash", "piece"),
        }
    )
    assignments = ordered_scan(
        bucketed, ["bucket"], ["draw", "doc_id", "piece"], {"rank": F.lit(1)}
    ).select(
        *sequences.columns,
        "bucket",
        bounds[bucket].alias("padded_length"),
        (first_batch_ids[bucket] + F.floor(row_index / batch_sizes[bucket])).alias(
            "batch_id"
        ),
        (row_index % batch_sizes[bucket]).cast("int").alias("slot"),
    )
    return union_tables([assignments, sequences.filter("n_tokens = 0")])


def fill_batches(docs: DataFrame, plan: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Build padded token matrices ``(batch_id, doc_ids, lengths, input_ids)`` from a plan made for ``docs``."""
    unique_docs = docs.select(
        document_key(docs).alias("identity"), "text"
    ).dropDuplicates(["identity"])
    assignments = plan.filter("n_tokens > 0").withColumn(
        "identity", F.struct("doc_id", "text_hash")
    )
    sequences = assignments.join(
        unique_docs.select("identity", tokenizer.encode(F.col("text")).alias("ids")),
        "identity",
    )
    length = F.col("n_tokens").cast("int")
    padding = F.array_repeat(F.lit(tokenizer.pad_id), F.col("padded_length") - length)
    padded = F.concat(
        F.slice("ids", F.col("token_start").cast("int") + 1, length), padding
    )
    rows = sequences.select(
        "batch_id",
        F.struct("slot", "doc_id", "n_tokens", padded.alias("ids")).alias("row"),
    )
    batches = rows.groupBy("batch_id").agg(
        F.sort_array(F.collect_list("row")).alias("rows")
    )
    return batches.selectExpr(
        "batch_id",
        "rows.doc_id AS doc_ids",
        "rows.n_tokens AS lengths",
        "rows.ids AS input_ids",
    )


def optimal_bounds(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return at most ``buckets`` ascending bucket upper bounds that minimise total padding.

    Uses dynamic programming: ``cost[j]`` is the minimum padded size of the ``j`` shortest lengths, and each iteration
    allows one more bucket. The last bucket's optimal start is non-decreasing in ``j``, enabling divide and conquer.
    """
    lengths = sorted(histogram)
    cum_counts = np.cumsum([0, *(histogram[length] for length in lengths)])
    cost = cum_counts * np.array([0, *lengths])
    backpointers = [np.zeros(len(cost), int)]
    for _ in range(1, min(buckets, len(lengths))):
        next_cost = cost.copy()
        best_start = np.zeros(len(cost), int)
        stack = [(1, len(lengths), 0, len(lengths))]
        while stack:
            low, high, min_start, max_start = stack.pop()
            if low <= high:
                end = (low + high) // 2
                starts = slice(min_start, min(max_start + 1, end))
                totals = cost[starts] + lengths[end - 1] * (
                    cum_counts[end] - cum_counts[starts]
                )
                next_cost[end], best_start[end] = (
                    totals.min(),
                    min_start + totals.argmin(),
                )
                stack += [
                    (low, end - 1, min_start, best_start[end]),
                    (end + 1, high, best_start[end], max_start),
                ]
        cost = next_cost
        backpointers.append(best_start)

    bounds, end = [], len(lengths)
    while end:
        bounds.append(lengths[end - 1])
        end = backpointers.pop()[end]
    return bounds[::-1]


def _bucket_layout(
    histogram: Mapping[int, int], bounds: list[int], token_budget: int
) -> list[tuple[int, int, int]]:
    """Return the upper bound, batch size and first batch id of each bucket."""
    bucket_sizes = Counter()
    for length, count in histogram.items():
        bucket_sizes[bisect_left(bounds, length)] += count
    layout, next_batch_id = [], 0
    for bucket, bound in enumerate(bounds):
        batch_size = token_budget // bound
        layout.append((bound, batch_size, next_batch_id))
        next_batch_id += -(-bucket_sizes[bucket] // batch_size)
    return layout
