"""Near-duplicate document detection with SimHash, using a range join on the bit counts of fingerprint segments.

Flipping a bit changes one segment's count by one, so the Manhattan distance between two count vectors is a lower
bound on the Hamming distance. Candidate pairs within that distance are joined on a grid and then verified exactly.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillwise.llm.classes import find_component_representatives
from tillwise.llm.tables import document_key, read_corpus_table
from tillwise.operators.joins import salted_join
from tillwise.sources.scratch import materialize

_SEED = 42
_VOTE_BATCH_SIZE = 1 << 15


def simhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's fingerprint and assign it to a near-duplicate cluster."""
    return find_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, num_segments: int = 32
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id, kept)`` for every row of ``docs (doc_id, text)``.

    Fingerprints within Hamming distance ``max_bits`` are linked, and each cluster is identified by its smallest id.
    Null or blank text has fingerprint zero and is matched normally. Duplicate rows are preserved, and a null id
    identifies a cluster only if it has no non-null id. Other columns are ignored; empty input gives empty output.
    """
    fingerprinted, representatives = _cluster_fingerprints(
        docs, shingle_words, max_bits, num_segments
    )
    return salted_join(
        fingerprinted, materialize(representatives), ["fingerprint"], ["identity"]
    ).select(
        "identity.doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("leader.doc_id").alias("component_id"),
        (F.col("identity") == F.col("leader")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, num_segments: int = 32
) -> DataFrame:
    """Keep only the row with the smallest id in each :func:`find_near_duplicates` cluster, with all its columns.

    Ties between rows with the same id and text are broken by ordering on the other columns cast to a string.
    """
    _, representatives = _cluster_fingerprints(
        docs, shingle_words, max_bits, num_segments
    )
    keyed = docs.select(document_key(docs).alias("leader"), F.struct("*").alias("row"))
    dedup_window = Window.partitionBy("leader").orderBy(
        F.col("row").dropFields("text").cast("string")
    )
    deduplicated = keyed.withColumn("copy", F.row_number().over(dedup_window)).filter(
        "copy = 1"
    )
    return deduplicated.join(
        representatives.select("leader").distinct(), "leader", "left_semi"
    ).select("row.*")


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash: the bits set in over half of the text's XXH64 shingle hashes, duplicates included.

    Lowercasing and whitespace splitting are ASCII-only. Text with fewer than ``shingle_words`` words is one shingle.
    """

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(raw.as_py() or b"", shingle_words) for raw in texts],
            pa.int64(),
        )

    return fingerprints(text.cast("binary"))


def find_hamming_pairs(
    fingerprints: DataFrame, max_bits: int = 2, num_segments: int = 32
) -> DataFrame:
    """Return all pairs ``(a, b)`` of distinct ``fingerprint`` values within ``max_bits`` bits. Pairs may repeat.

    Two count vectors are within Manhattan distance d if and only if some grid cell is within ceil(d/2) steps of one
    and floor(d/2) of the other, so each side is expanded by half the distance and equi-joined on the cell. A larger
    ``num_segments`` gives more but sparser cells: at two bits, 16 segments expand to about 31 cells with one random
    pair in a million colliding, and 32 expand to about 49 with fewer than one in ten billion colliding.
    """
    if num_segments not in (1, 2, 4, 8, 16, 32):
        raise ValueError("segments must be a power of two up to 32")
    segment_bits = 64 // num_segments
    strides = [(segment_bits + 1) ** axis for axis in range(num_segments)]
    bit_counts = (
        f"bit_count(fingerprint << {offset} >>> {64 - segment_bits})"
        for offset in range(0, 64, segment_bits)
    )
    cell = F.expr(
        " + ".join(f"{count} * {stride}L" for count, stride in zip(bit_counts, strides))
    )
    points = fingerprints.select("fingerprint", cell.alias("cell"))

    left_cells = _expand_to_neighbour_cells(
        points, strides, segment_bits, max_bits // 2
    ).toDF("a", "cell")
    right_cells = _expand_to_neighbour_cells(
        points, strides, segment_bits, max_bits - max_bits // 2
    ).toDF("b", "cell")
    is_match = (F.col("a") < F.col("b")) & (
        F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    )
    return left_cells.join(right_cells, "cell").filter(is_match).select("a", "b")


def _expand_to_neighbour_cells(
    points: DataFrame, strides: list[int], segment_bits: int, radius: int
) -> DataFrame:
    """Expand each point to all cells within Manhattan distance ``radius``. A cell id has one digit per segment."""
    offsets = [(1, 0), *((stride, sign) for stride in strides for sign in (-1, 1))]
    offset_array = F.expr(
        f"array({', '.join(f'struct({stride}L AS unit, {sign} AS sign)' for stride, sign in offsets)})"
    )
    for step in range(radius):
        expanded = points.select("*", F.inline(offset_array)).filter(
            f"cell div unit % {segment_bits + 1} + sign BETWEEN 0 AND {segment_bits}"
        )
        points = expanded.selectExpr("fingerprint", "cell + sign * unit AS cell")
        if step:
            points = points.distinct()
    # Force a sort-merge join: the planner's size estimate ignores the row explosion, so it would broadcast the cells.
    return points.hint("merge")


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_bits: int, num_segments: int
) -> tuple[DataFrame, DataFrame]:
    """Return ``(identity, fingerprint)`` per input row and ``(fingerprint, leader)`` per distinct fingerprint."""
    simhash = fingerprint(docs["text"], shingle_words)
    fingerprinted = materialize(
        docs.select(document_key(docs).alias("identity"), simhash.alias("fingerprint"))
    )
    sort_key = F.struct(F.isnull("identity.doc_id").alias("nameless"), "identity")
    nodes = materialize(
        fingerprinted.groupBy("fingerprint").agg(F.min(sort_key).alias("name"))
    )
    components = find_component_representatives(
        nodes.toDF("node", "name"), find_hamming_pairs(nodes, max_bits, num_segments)
    )
    clustered = nodes.join(
        components.toDF("fingerprint", "leader"), "fingerprint", "left"
    )
    return fingerprinted, clustered.select(
        "fingerprint", F.coalesce("leader", "name")["identity"].alias("leader")
    )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * votes > len(hashes)).view(np.int64)[0])
