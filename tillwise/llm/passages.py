"""Remove passages that are exact or near duplicates of text in an earlier document.

Documents are joined on shared k-mer seeds. Every occurrence of a seed is anchored to its first occurrence, so the
number of anchors grows linearly with the number of copies, not quadratically. Collinear anchors between two
documents are chained, and each chain, even one with a single anchor, is aligned at the word level.

This can miss a passage whose seeds first occur in fragments below the minimum length. Spans of duplicate seeds that
no alignment covers therefore go through a second, exact-match join on seeds of the full passage length.
After deduplication, no run of ``min_words`` words remains intact in two documents.
"""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.functions.columns import or_else
from tillwise.llm.chaining import align_chain, chain_anchors, compute_minimizers
from tillwise.llm.rows import map_rows
from tillwise.llm.tables import document_key, read_corpus_table, releasing_shuffles
from tillwise.llm.text import chunk_texts, ngram_hashes, split_words
from tillwise.operators.joins import union_tables
from tillwise.sources.scratch import materialize, release

_PASSAGE_SCHEMA = (
    "source_id long, start int, end int, source_start int, source_end int, edits int"
)
_CHAINS_SCHEMA = "source_id long, here array<array<int>>, there array<array<int>>"


@dataclass(frozen=True)
class MatchConfig:
    """Duplicate detection settings. Words are alphanumeric runs, compared case-insensitively.

    Any ``seed_words + window - 1`` consecutive words contain a seed. One shared seed is enough to start an alignment,
    and two isolated anchors are chained across a gap of up to ``max_gap`` words.
    """

    min_words: int = 50
    seed_words: int = 6
    window: int = 10
    max_gap: int = 64

    def __post_init__(self):
        if (
            not 0
            < self.seed_words
            <= self.seed_words + self.window - 1
            <= self.min_words
        ):
            raise ValueError("A passage must be long enough to hold a window of seeds.")


def deduplicate_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long passages that already appear in a document with a smaller id."""
    return remove_duplicate_passages(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def remove_duplicate_passages(
    docs: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Remove each passage found by :func:`find_duplicate_passages` from ``text``, up to the start of the next word.

    Adds or replaces ``n_passages``, ``removed_words`` and ``removed_chars``; adjacent passages count as one.
    All rows, other columns and null texts are preserved. A fully duplicated text becomes an empty string.
    """
    with releasing_shuffles(docs.sparkSession):
        candidates, passages = _search_passages(docs, matching)
    spans = passages.groupBy("doc_id").agg(
        F.sort_array(F.collect_set(F.array("start", "end"))).alias("spans")
    )
    schema = "doc_id long, text_hash long, text string, n_passages long, removed_words long, removed_chars long"
    updates = materialize(
        map_rows(spans.join(candidates, "doc_id"), _remove_spans, schema)
    )
    joined = docs.select(
        document_key(docs).alias("identity"), F.struct("*").alias("row")
    ).join(
        updates.select(
            F.struct("doc_id", "text_hash").alias("identity"),
            F.struct("*").alias("cut"),
        ),
        "identity",
        "left",
    )
    row = F.col("row").withField("text", F.coalesce("cut.text", "row.text"))
    for metric in ("n_passages", "removed_words", "removed_chars"):
        row = row.withField(metric, or_else(f"cut.{metric}", 0))
    return joined.select(row.alias("row")).select("row.*")


def find_duplicate_passages(
    docs: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``(doc_id, source_id, start, end, source_start, source_end, edits)`` for ``docs (doc_id, text)``.

    Each row is a passage of at least ``min_words`` words that aligns to a document with a smaller id. Word ranges
    are zero-based, end-exclusive and may overlap. Duplicates within a document and rows with a null id or text are
    ignored. Rows sharing an id count as one document; only the lexicographically smallest text is aligned.
    """
    with releasing_shuffles(docs.sparkSession):
        return _search_passages(docs, matching)[1]


def _search_passages(
    docs: DataFrame, matching: MatchConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate documents and the duplicate passages found in them.

    Both sides of the seed and source joins are materialized first, so that adaptive query execution (AQE) can
    split the skewed partitions caused by a seed or source that is duplicated across much of the corpus.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text").dropna()
    seeds = materialize(
        texts.mapInArrow(
            partial(_extract_seeds, matching=matching),
            "seed long, doc_id long, position int",
        )
    )
    anchors = _find_anchors(seeds).groupBy("doc_id")
    doc_anchors = anchors.agg(
        F.collect_list(F.struct("position", "source_id", "source_position")).alias(
            "all"
        )
    )
    anchor_arrays = doc_anchors.select(
        "doc_id", "all.position", "all.source_id", "all.source_position"
    )
    schema = f"doc_id long, stretches array<array<int>>, {_CHAINS_SCHEMA}"
    chains = materialize(
        map_rows(anchor_arrays, partial(_chain_anchors, matching=matching), schema)
    )
    release(seeds)

    candidate_ids = chains.select(
        F.explode(F.array("doc_id", "source_id")).alias("doc_id")
    ).distinct()
    candidates = (
        texts.join(candidate_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.min("text").alias("text"))
    )
    candidates = materialize(candidates.withColumn("text_hash", F.xxhash64("text")))

    sources = candidates.selectExpr("doc_id AS source_id", "text")
    source_chains = chains.drop("stretches").join(sources, "source_id")
    schema = (
        f"doc_id long, {_CHAINS_SCHEMA}, offsets array<int>, excerpts array<string>"
    )
    excerpts = map_rows(source_chains, _ExcerptExtractor(matching), schema).select(
        "doc_id", F.struct("*").alias("source")
    )
    by_doc = union_tables(
        [excerpts, chains.select("doc_id", F.explode("stretches").alias("stretch"))]
    ).groupBy("doc_id")
    doc_matches = by_doc.agg(
        F.collect_list("source").alias("sources"),
        F.collect_set("stretch").alias("stretches"),
    )
    alignment_inputs = doc_matches.join(candidates, "doc_id")
    schema = f"doc_id long, passages array<struct<{_PASSAGE_SCHEMA}>>, seed array<long>, position array<int>"
    aligned = materialize(
        map_rows(alignment_inputs, partial(_align_chains, matching=matching), schema)
    )

    unmatched_seeds = aligned.select(
        "doc_id", F.inline(F.arrays_zip("seed", "position"))
    )
    exact_matches = _merge_exact_anchors(
        _find_anchors(unmatched_seeds), matching.min_words
    )
    return candidates, aligned.select("doc_id", F.inline("passages")).unionByName(
        exact_matches
    )


def _find_anchors(seeds: DataFrame) -> DataFrame:
    """Pair each later occurrence of a seed with its first, as ``(doc_id, position, source_id, source_position)``."""
    location = F.struct("doc_id", "position")
    seed_counts = seeds.groupBy("seed").agg(
        F.min(location).alias("source"), F.count("*").alias("occurrences")
    )
    duplicate_seeds = materialize(
        seed_counts.filter("occurrences > 1").drop("occurrences")
    )
    anchors = seeds.join(duplicate_seeds, "seed").filter(location != F.col("source"))
    return anchors.selectExpr(
        "doc_id",
        "position",
        "source.doc_id AS source_id",
        "source.position AS source_position",
    )


def _merge_exact_anchors(anchors: DataFrame, seed_length: int) -> DataFrame:
    """Merge consecutive anchors of the full passage length into exact-match passages."""
    shifted = anchors.filter("source_id != doc_id").withColumn(
        "shift", F.col("source_position") - F.col("position")
    )
    diagonal_keys = ["doc_id", "source_id", "shift"]
    run_id = F.col("position") - F.row_number().over(
        Window.partitionBy(*diagonal_keys).orderBy("position")
    )
    runs = shifted.withColumn("run", run_id).groupBy(*diagonal_keys, "run")
    return runs.agg(
        F.min("position").alias("start"),
        (F.max("position") + seed_length).alias("end"),
        F.min("source_position").alias("source_start"),
        (F.max("source_position") + seed_length).alias("source_end"),
        F.lit(0).alias("edits"),
    ).drop("shift", "run")


def _extract_seeds(
    batches: Iterator[pa.RecordBatch], matching: MatchConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch["doc_id"].to_numpy()
        for offset, texts in chunk_texts(batch["text"]):
            words = split_words(texts)
            seed_starts, seeds = compute_minimizers(
                words, matching.seed_words, matching.window
            )
            text_ids = words.owners()[seed_starts]
            positions = (seed_starts - words.bounds[text_ids]).astype(np.int32)
            yield pa.record_batch(
                {
                    "seed": seeds.view(np.int64),
                    "doc_id": ids[offset + text_ids],
                    "position": positions,
                }
            )


def _chain_anchors(doc: dict, matching: MatchConfig) -> Iterator[dict]:
    """Yield a row with the document's spans of duplicate seeds, if any, and one row of anchor chains per source."""
    anchors = sorted(
        set(zip(doc["position"], doc["source_id"], doc["source_position"]))
    )
    min_words = matching.min_words
    runs = _merge_spans(
        [position, position + matching.window] for position, _, _ in anchors
    )
    spans = [
        [max(start - matching.window + 1, 0), end - 1 + matching.seed_words]
        for start, end in runs
    ]
    if spans := [[start, end] for start, end in spans if end - start >= min_words]:
        yield {"doc_id": doc["doc_id"], "stretches": spans}

    by_source = defaultdict(list)
    for position, source_id, source_position in anchors:
        if source_id != doc["doc_id"]:
            by_source[source_id].append((position, source_position))
    for source_id, pairs in by_source.items():
        chains = chain_anchors(*zip(*pairs), gap_cost=1 / (2 * matching.max_gap + 1))
        doc_pos, src_pos = (
            [[pairs[i][side] for i in chain] for chain in chains] for side in (0, 1)
        )
        yield {
            "doc_id": doc["doc_id"],
            "source_id": source_id,
            "here": doc_pos,
            "there": src_pos,
        }


class _ExcerptExtractor:
    """Extracts the source text around each chain. Consecutive rows with the same source reuse its word offsets.

    Nearby chains in the source share an excerpt, so a line that a document repeats is shuffled only once.
    """

    def __init__(self, matching: MatchConfig):
        self.margin = matching.min_words + matching.max_gap
        self.source_id = self.edges = None

    def __call__(self, row: dict) -> Iterator[dict]:
        if row["source_id"] != self.source_id:
            self.source_id = row["source_id"]
            self.edges = np.append(split_words([row["text"]]).starts, len(row["text"]))
        spans = _merge_spans(
            sorted(
                (max(0, chain[0] - self.margin), chain[-1] + self.margin)
                for chain in row["there"]
            )
        )
        excerpts = [
            row["text"][slice(*self.edges.take(span, mode="clip"))] for span in spans
        ]
        yield row | {"offsets": [start for start, _ in spans], "excerpts": excerpts}


def _align_chains(doc: dict, matching: MatchConfig) -> Iterator[dict]:
    """Yield a document's aligned passages, plus full-length seeds for the unmatched parts of its candidate spans.

    Chains are aligned longest first. A chain that lies well within already aligned passages is skipped as redundant.
    """
    tokenized = split_words(
        [
            doc["text"],
            *(excerpt for source in doc["sources"] for excerpt in source["excerpts"]),
        ]
    )
    hashes_by_text = (
        tokenized.hashes[start:end] for start, end in pairwise(tokenized.bounds)
    )
    hashes = next(hashes_by_text)
    min_words = matching.min_words
    words = hashes.tolist()
    passages = set()
    is_covered = np.zeros(len(hashes), bool)
    chains = []
    for source in doc["sources"]:
        excerpts = [next(hashes_by_text).data for _ in source["excerpts"]]
        for doc_pos, src_pos in zip(source["here"], source["there"]):
            i = bisect_right(source["offsets"], src_pos[0]) - 1
            chains.append(
                (
                    -len(doc_pos),
                    source["source_id"],
                    doc_pos,
                    src_pos,
                    source["offsets"][i],
                    excerpts[i],
                )
            )
    for _, source_id, doc_pos, src_pos, offset, excerpt in sorted(chains):
        if is_covered[max(0, doc_pos[0] - min_words) : doc_pos[-1] + min_words].all():
            continue
        for alignment in align_chain(
            words,
            excerpt,
            doc_pos,
            [position - offset for position in src_pos],
            min_words,
        ):
            if alignment.end - alignment.start >= min_words:
                source_span = (
                    alignment.source_start + offset,
                    alignment.source_end + offset,
                )
                passages.add(
                    (
                        source_id,
                        alignment.start,
                        alignment.end,
                        *source_span,
                        alignment.edits,
                    )
                )
                is_covered[alignment.start : alignment.end] = True

    is_unmatched = np.zeros(max(0, len(words) - min_words + 1), bool)
    for start, end in doc["stretches"]:
        is_unmatched[start : end - min_words + 1] = True
    for start, end in _merge_spans(sorted(passage[1:3] for passage in passages)):
        is_unmatched[start : end - min_words + 1] = False
    seeds = ngram_hashes(hashes, min_words)[is_unmatched].view(np.int64)
    positions = np.flatnonzero(is_unmatched).astype(np.int32)
    yield {
        "doc_id": doc["doc_id"],
        "passages": sorted(passages),
        "seed": seeds,
        "position": positions,
    }


def _remove_spans(doc: dict) -> Iterator[dict]:
    text = doc["text"]
    spans = _merge_spans(doc["spans"])
    offsets = np.concatenate([[0], split_words([text]).starts[1:], [len(text)]])
    deduped = "".join(
        text[offsets[end] : offsets[start]]
        for (_, end), (start, _) in pairwise([(0, 0), *spans, (-1, -1)])
    )
    metrics = {
        "removed_words": sum(end - start for start, end in spans),
        "removed_chars": len(text) - len(deduped),
    }
    yield doc | metrics | {"text": deduped, "n_passages": len(spans)}


def _merge_spans(spans: Iterable[Sequence[int]]) -> list[list[int]]:
    """Merge overlapping or adjacent spans. The input must be sorted by start position."""
    merged = []
    for start, end in spans:
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged
