"""Detect benchmark contamination in training documents, including paraphrased items.

Documents and benchmark items are split into passages and embedded in a shared latent semantic space. Document
passages with high cosine similarity to an item passage are candidates. A candidate is a leak if the longest common
subsequence (LCS) of words covers most of the item passage, or meets a lower threshold with the item's answer nearby.

Exact matches are found by n-gram hash lookup, regardless of cosine similarity. A long n-gram from an item counts as
a leak, as does a complete short item followed by its answer.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwise.functions.columns import or_else
from tillwise.llm.latent import (
    BLOCK_BYTES,
    Passages,
    PassageEmbeddings,
    fit_latent_space,
)
from tillwise.llm.rows import map_rows
from tillwise.llm.tables import document_key, read_corpus_table
from tillwise.llm.text import Words, chunk_texts, ngram_hashes, split_words
from tillwise.operators.joins import union_tables
from tillwise.sources.scratch import materialize, materialize_with_metrics

_LEAK_SCHEMA = """doc_id long, text_hash long, item_id long, overlap double, cosine double, answer_found boolean,
    start int, end int"""
_QUERY_SCHEMA = """item_id long, words binary, vector binary, weight float, answer_hash long, answer_words int,
    is_short boolean, runs binary, run_words int"""
_MAX_SCORES_PER_BATCH = 1 << 22
# An item without an explicit answer is treated as a completion task, with this many trailing words as its answer.
_CLOSING_WORDS = 4


@dataclass(frozen=True)
class RetrievalConfig:
    """Settings for retrieving and verifying leak candidates.

    Passages have ``2 * stride`` words and the latent space has ``rank`` dimensions. Overlap is the fraction of an
    item passage covered by the LCS, which must also have at least ``min_words`` words. Benchmark passages are loaded
    in blocks of about ``block_size`` to bound memory use, and the corpus is scanned once per block.

    A short item, or one that has leaked so widely that its terms have low weights, cannot reach ``min_cosine``
    against a passage with higher-weighted terms. In that case, ``min_copy_share`` of an exact copy's cosine is enough.

    ``min_run`` consecutive words from an item count as a leak regardless of overlap. An item with fewer than
    ``min_words`` words must match exactly, with at most ``min_words`` words between it and its explicit answer.
    """

    stride: int = 32
    rank: int = 112
    min_cosine: float = 0.3
    min_copy_share: float = 0.6
    min_overlap: float = 0.6
    min_overlap_with_answer: float = 0.4
    min_words: int = 8
    block_size: int = 20_000
    min_run: int = 20


def flag_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, number of leaked benchmark items and best-matching item."""
    return report_leaks(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def report_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    retrieval: RetrievalConfig = RetrievalConfig(),
) -> DataFrame:
    """Summarize :func:`find_leaks` as ``(doc_id, contaminated, n_items, item_id, overlap, answer_found)`` per row.

    The last three columns describe the best match, with ties broken by the smallest item id. Each row is evaluated
    on its own text, even if its id is null or shared with other texts.
    """
    leaks = find_leaks(docs, benchmark, retrieval).withColumn(
        "identity", F.struct("doc_id", "text_hash")
    )
    best_match = F.max(
        F.struct("overlap", F.bitwise_not("item_id"), "item_id", "answer_found")
    )
    summary = leaks.groupBy("identity").agg(
        F.count_distinct("item_id").alias("n_items"), best_match.alias("clearest")
    )
    return (
        docs.select(document_key(docs).alias("identity"))
        .join(summary, "identity", "left")
        .select(
            "identity.doc_id",
            F.isnotnull("clearest").alias("contaminated"),
            or_else("n_items", 0).alias("n_items"),
            "clearest.item_id",
            or_else("clearest.overlap", 0.0).alias("overlap"),
            or_else("clearest.answer_found", False).alias("answer_found"),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    retrieval: RetrievalConfig = RetrievalConfig(),
) -> DataFrame:
    """Drop the rows flagged by :func:`find_leaks`, preserving all columns."""
    leaked_keys = find_leaks(docs, benchmark, retrieval).select(
        F.struct("doc_id", "text_hash").alias("identity")
    )
    leaked_keys = materialize(leaked_keys.distinct())
    return docs.join(
        leaked_keys, document_key(docs) == leaked_keys["identity"], "left_anti"
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    retrieval: RetrievalConfig = RetrievalConfig(),
) -> DataFrame:
    """Find the best match for each ``benchmark (item_id, text[, answer])`` item in each ``docs (doc_id, text)`` row.

    Returns ``doc_id, text_hash, item_id, overlap, cosine, answer_found`` and the match's ``start`` and ``end``
    offsets in code points. Null and empty texts never match. Neither do items with fewer than ``min_words`` words and
    no answer, since they can occur in any text by chance. Duplicate documents are each reported; items with the same
    or a null id count as one. Ties go to the earliest match. Other columns are ignored. Documents are never shuffled.
    """
    spark = docs.sparkSession
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None)
    items = benchmark.select(
        F.col("item_id").cast("long"), "text", answer.cast("string").alias("answer")
    ).distinct()
    items = materialize(items)
    space = spark.sparkContext.broadcast(
        fit_latent_space(docs, items, retrieval.stride, retrieval.rank)
    )
    embedded = map_rows(
        items, partial(_build_queries, space=space, retrieval=retrieval), _QUERY_SCHEMA
    )
    queries, metrics = materialize_with_metrics(embedded, n=F.count("*"))

    texts = docs.select(document_key(docs).alias("identity"), "text").select(
        "identity.*", "text"
    )
    schema = to_arrow_schema(StructType.fromDDL(_LEAK_SCHEMA))
    num_blocks = 1 + metrics["n"] // retrieval.block_size
    leaks = []
    for block_idx in range(num_blocks):
        block_queries = queries.where(
            F.pmod(F.xxhash64("item_id", "words"), F.lit(num_blocks)) == block_idx
        )
        block = spark.sparkContext.broadcast(block_queries.toArrow().to_pylist())
        search = partial(
            _search_partition,
            space=space,
            block=block,
            retrieval=retrieval,
            schema=schema,
        )
        leaks.append(materialize(texts.mapInArrow(search, _LEAK_SCHEMA)))
        block.destroy()
    space.destroy()

    best_match = F.max(
        F.struct("overlap", -F.col("start"), "end", "answer_found", "cosine", "start")
    ).alias("best")
    matches = (
        union_tables(leaks).groupBy("doc_id", "text_hash", "item_id").agg(best_match)
    )
    return matches.select(
        "doc_id", "text_hash", "item_id", *[f"best.{name}" for name in schema.names[3:]]
    )


def compute_lcs(item: list[int], words: list[int]) -> tuple[int, int]:
    """Return the longest common subsequence length and the length of the shortest ``words`` prefix that reaches it.

    Uses a bit-parallel algorithm that stores a dynamic programming row as one bit per item word (Hyyroe, 2004).
    """
    match_masks = {}
    for pos, word in enumerate(item):
        match_masks[word] = match_masks.get(word, 0) | 1 << pos
    row = full_mask = (1 << len(item)) - 1
    lcs_len = prefix_len = 0
    for consumed, word in enumerate(words, 1):
        if matched := row & match_masks.get(word, 0):
            row_with_carry = row + matched
            row = (row_with_carry | row - matched) & full_mask
            if row_with_carry > full_mask:
                lcs_len, prefix_len = lcs_len + 1, consumed
    return lcs_len, prefix_len


def _build_queries(
    item: dict, space: Broadcast, retrieval: RetrievalConfig
) -> Iterator[dict]:
    words = split_words([item["text"] or ""])
    explicit_answer = split_words([item["answer"] or ""]).hashes
    is_short = len(words.hashes) < retrieval.min_words
    if not len(words.hashes) or (is_short and not len(explicit_answer)):
        return
    ngram_size = len(words.hashes) if is_short else retrieval.min_run
    ngrams = ngram_hashes(words.hashes, ngram_size)
    answer = explicit_answer if len(explicit_answer) else words.hashes[-_CLOSING_WORDS:]
    passages = space.value.vocabulary.passages(words)
    for start, end, vector, weight in zip(
        passages.starts, passages.ends, *space.value.project(passages)
    ):
        yield {
            "item_id": item["item_id"],
            "words": words.hashes[start:end].tobytes(),
            # Projection preserves only part of a passage's norm. Rescale so that an exact copy scores 1.
            "vector": (vector / max(vector @ vector, np.float32(1e-12))).tobytes(),
            "weight": weight,
            "answer_hash": int(ngram_hashes(answer, len(answer)).view(np.int64)[0]),
            "answer_words": len(answer),
            "is_short": is_short,
            # An n-gram that fits in no passage is assigned to the last passage containing its first word.
            "runs": np.unique(
                ngrams[start : max(end - ngram_size + 1, start + retrieval.stride)]
            ).tobytes(),
            "run_words": ngram_size,
        }


def _search_partition(
    batches: Iterator[pa.RecordBatch],
    space: Broadcast,
    block: Broadcast,
    retrieval: RetrievalConfig,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    queries = sorted(block.value, key=lambda query: query["is_short"])
    rank = space.value.basis.shape[1]
    vectors = np.frombuffer(
        b"".join(query["vector"] for query in queries), np.float32
    ).reshape(len(queries), rank)
    weights = np.array(
        [query["weight"] for query in queries if not query["is_short"]], np.float32
    )
    query_embeddings = PassageEmbeddings(vectors[: len(weights)], weights)
    ngram_index = list(_build_ngram_index(queries))
    for batch in batches:
        for offset, texts in chunk_texts(batch["text"], BLOCK_BYTES):
            words, matches = split_words(texts), []
            passages = space.value.vocabulary.passages(words)
            doc_embeddings = space.value.project(passages)
            for query_idx, doc_idx, start, end, cosine in _merge_candidate_regions(
                sorted(_find_candidates(doc_embeddings, query_embeddings, retrieval)),
                passages,
            ):
                if leak := _verify_region(
                    queries[query_idx], words, doc_idx, start, end, retrieval
                ):
                    matches.append((doc_idx, leak | {"cosine": cosine}))
            for query_idx, doc_idx, start, end in _find_exact_matches(
                ngram_index, words
            ):
                if leak := _verify_exact_match(
                    queries[query_idx], words, doc_idx, start, end, retrieval
                ):
                    overlapping = slice(
                        passages.ends.searchsorted(start, "right"),
                        passages.starts.searchsorted(end),
                    )
                    cosine = float(
                        (
                            doc_embeddings.coordinates[overlapping] @ vectors[query_idx]
                        ).max()
                    )
                    matches.append((doc_idx, leak | {"cosine": min(cosine, 1)}))
            leaks = [
                {
                    name: batch[name][offset + doc_idx].as_py()
                    for name in ("doc_id", "text_hash")
                }
                | leak
                for doc_idx, leak in matches
            ]
            if leaks:
                yield pa.RecordBatch.from_pylist(leaks, schema)


def _find_candidates(
    doc_embeddings: PassageEmbeddings,
    query_embeddings: PassageEmbeddings,
    retrieval: RetrievalConfig,
) -> Iterator[tuple[int, int, float]]:
    """Yield ``(query_idx, passage_idx, cosine)`` for each pair that meets its similarity threshold.

    The cosine of an exact copy is the ratio of the query weight to the passage weight.
    """
    batch_size = 1 + _MAX_SCORES_PER_BATCH // (1 + len(query_embeddings.weights))
    for offset in range(0, len(doc_embeddings.weights), batch_size):
        cosines = (
            doc_embeddings.coordinates[offset : offset + batch_size]
            @ query_embeddings.coordinates.T
        )
        is_near_copy = (
            cosines * doc_embeddings.weights[offset : offset + batch_size, None]
            >= retrieval.min_copy_share * query_embeddings.weights
        )
        passage_indices, query_indices = np.divmod(
            np.flatnonzero(is_near_copy | (cosines >= retrieval.min_cosine)),
            cosines.shape[1],
        )
        yield from zip(
            query_indices.tolist(),
            (offset + passage_indices).tolist(),
            cosines[passage_indices, query_indices].tolist(),
        )


def _merge_candidate_regions(
    candidates: list[tuple[int, int, float]], passages: Passages
) -> Iterator[tuple]:
    """Merge adjacent candidate passages, yielding the query index, document index, word range and maximum cosine."""

    def region_key(
        indexed_candidate: tuple[int, tuple[int, int, float]],
    ) -> tuple[int, int, int]:
        idx, (query_idx, passage_idx, _) = indexed_candidate
        return query_idx, passages.owners[passage_idx], passage_idx - idx

    for (query_idx, doc_idx, _), group in groupby(enumerate(candidates), region_key):
        _, passage_indices, cosines = zip(*(candidate for _, candidate in group))
        yield query_idx, int(doc_idx), int(passages.starts[passage_indices[0]]), int(
            passages.ends[passage_indices[-1]]
        ), min(max(cosines), 1)


def _verify_region(
    query: dict,
    words: Words,
    doc_idx: int,
    start: int,
    end: int,
    retrieval: RetrievalConfig,
) -> dict | None:
    """Return the leak around a word range, or None. The LCS must fit in a window of twice the item's length."""
    item = np.frombuffer(query["words"], np.uint64).tolist()
    doc_start, doc_end = words.bounds[doc_idx : doc_idx + 2].tolist()
    start = max(doc_start, start - len(item))
    end = min(doc_end, end + len(item))
    region = words.hashes[start:end].tolist()
    vocabulary = set(item)
    in_item = [word in vocabulary for word in region]
    min_len = max(
        retrieval.min_words,
        min(retrieval.min_overlap, retrieval.min_overlap_with_answer) * len(item),
    )

    best_len = match_end = 0
    for offset in range(0, len(region), max(1, len(item) // 4)):
        window = slice(offset, offset + 2 * len(item))
        if best_len < len(item) and sum(in_item[window]) >= max(min_len, best_len + 1):
            lcs_len, prefix_len = compute_lcs(item, region[window])
            if lcs_len > best_len:
                best_len, match_end = lcs_len, offset + prefix_len
    if best_len < min_len:
        return None

    match_start = (
        start
        + match_end
        - compute_lcs(
            item[::-1], region[max(0, match_end - 2 * len(item)) : match_end][::-1]
        )[1]
    )
    match_end += start
    answer_found = _contains_answer(
        query, words.hashes[:doc_end], match_start, match_end + 2 * retrieval.stride
    )
    if best_len / len(item) < retrieval.min_overlap and not answer_found:
        return None
    span = {
        "start": int(words.starts[match_start]),
        "end": int(words.ends[match_end - 1]),
    }
    return span | {
        "item_id": query["item_id"],
        "overlap": best_len / len(item),
        "answer_found": answer_found,
    }


def _build_ngram_index(
    queries: list[dict],
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each n-gram size with its sorted n-gram hashes and their corresponding query indices."""
    for size in {query["run_words"] for query in queries if query["runs"]}:
        query_ngrams = [
            np.frombuffer(
                query["runs"] if query["run_words"] == size else b"", np.uint64
            )
            for query in queries
        ]
        hashes = np.concatenate(query_ngrams)
        query_indices = np.repeat(
            np.arange(len(query_ngrams)), [len(ngrams) for ngrams in query_ngrams]
        )
        order = hashes.argsort()
        yield size, hashes[order], query_indices[order]


def _find_exact_matches(
    ngram_index: list[tuple[int, np.ndarray, np.ndarray]], words: Words
) -> Iterator[tuple[int, int, int, int]]:
    """Yield the query index, document index and word range for each sequence of consecutive n-gram matches."""
    doc_indices = words.owners()
    for size, hashes, query_indices in ngram_index:
        ngrams = ngram_hashes(words.hashes, size)
        lower_bounds = hashes.searchsorted(ngrams)
        positions = np.flatnonzero(hashes.take(lower_bounds, mode="clip") == ngrams)
        positions = positions[
            doc_indices[positions] == doc_indices[positions + size - 1]
        ]
        hits = np.column_stack(
            [
                doc_indices[positions],
                positions,
                lower_bounds[positions],
                hashes.searchsorted(ngrams[positions], "right"),
            ]
        )
        starts = {}
        for doc_idx, pos, low, high in hits.tolist():
            for query_idx in query_indices[low:high].tolist():
                starts[query_idx, doc_idx, pos] = starts.pop(
                    (query_idx, doc_idx, pos - 1), pos
                )
        yield from (
            (query_idx, doc_idx, start, last_pos + size)
            for (query_idx, doc_idx, last_pos), start in starts.items()
        )


def _verify_exact_match(
    query: dict,
    words: Words,
    doc_idx: int,
    start: int,
    end: int,
    retrieval: RetrievalConfig,
) -> dict | None:
    """Return the leak for an exact match, or None for a short item that is not followed by its answer."""
    item = np.frombuffer(query["words"], np.uint64).tolist()
    word_hashes = words.hashes[: words.bounds[doc_idx + 1]]
    answer_range = (
        (start + len(item), end + retrieval.min_words)
        if query["is_short"]
        else (start, end + 2 * retrieval.stride)
    )
    answer_found = _contains_answer(query, word_hashes, *answer_range)
    if query["is_short"] and not answer_found:
        return None
    lcs_len, prefix_len = compute_lcs(item, word_hashes[start:end].tolist())
    span = {
        "start": int(words.starts[start]),
        "end": int(words.ends[start + prefix_len - 1]),
    }
    return span | {
        "item_id": query["item_id"],
        "overlap": lcs_len / len(item),
        "answer_found": answer_found,
    }


def _contains_answer(
    query: dict, hashes: np.ndarray, first_pos: int, last_pos: int
) -> bool:
    """Return whether the item's answer starts between word positions ``first_pos`` and ``last_pos``, inclusive."""
    window = hashes[first_pos : last_pos + query["answer_words"]]
    return query["answer_hash"] in ngram_hashes(window, query["answer_words"]).view(
        np.int64
    )
