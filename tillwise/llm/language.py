"""Language identification by kernel ridge regression on a blended-spectrum presence kernel.

The kernel counts the character n-grams that two texts share, over all lengths up to a maximum, normalized so that
a text's self-similarity is 1 (Ionescu, Popescu and Cahill, 2014). The one-vs-rest regression is solved in the span
of a small set of landmark texts (the Nystroem method).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.llm.matrices import SparseRows, sum_matrices
from tillwise.llm.tables import read_corpus_table
from tillwise.llm.text import chunk_texts, casefold_code_points
from tillwise.sources.scratch import materialize

UNDETERMINED = "und"

_NGRAM_HASH_BITS = 18
_NUM_NGRAM_BUCKETS = 1 << _NGRAM_HASH_BITS
_DRAWS = 1 << 40
# Each training text is augmented with an excerpt of up to this many words, so the model also handles short texts.
_EXCERPT_WORDS = 12


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier with one weight per language and hashed n-gram.

    The kernel is an inner product, so ``weights`` is precomputed from the landmarks and their coefficients. Scoring
    a batch of texts then takes a single multiplication of its presence matrix by ``weights``.
    """

    languages: Sequence[str]
    weights: np.ndarray
    longest_gram: int

    def predict(self, text: Column) -> Column:
        """Return a ``(lang_pred, score)`` struct, scoring 0 for ``und`` and 1 / languages for an unknown script."""
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)

        @F.arrow_udf("lang_pred string, score double")
        def predict_batch(texts: pa.Array) -> pa.Array:
            model = broadcast_model.value
            lang_indices = np.full(len(texts), -1)
            scores = np.zeros(len(texts))
            for offset, chunk in chunk_texts(texts) if model.languages else ():
                raw_scores = (
                    ngram_presence_matrix(chunk, model.longest_gram)
                    .times(model.weights)
                    .astype(np.float64)
                )
                lang_indices[offset : offset + len(chunk)] = raw_scores.argmax(axis=1)
                scores[offset : offset + len(chunk)] = _top_probability(raw_scores)
            null_mask = texts.is_null().to_numpy(zero_copy_only=False)
            lang_indices[null_mask], scores[null_mask] = -1, 0.0
            labels = np.array([*model.languages, UNDETERMINED], object)[lang_indices]
            return pa.StructArray.from_arrays(
                [pa.array(labels, pa.string()), scores], ["lang_pred", "score"]
            )

        return predict_batch(F.when(has_letter(text), text))


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on an 80% split of the documents and predict the language of every document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    predictions = identify_languages(docs, fit_languages(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``lang_pred`` and its probability ``score``, using only each row's full ``text``.

    Texts that are null or contain no letters are labelled ``und`` with score 0, as are all texts if the model has
    no languages. Ties are broken alphabetically by language. Duplicate rows are preserved.
    """
    prediction = model.predict(F.col("text"))
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def filter_by_language_confidence(
    docs: DataFrame, model: LanguageModel, min_margin: float = 0.1
) -> DataFrame:
    """Return, unchanged, the rows whose score exceeds the uniform baseline by at least ``min_margin * (1 - baseline)``.

    Texts that are null or contain no letters are always dropped. A model with no languages drops nothing else.
    """
    if len(model.languages) < 2:
        return docs.filter(has_letter(F.col("text")))
    baseline = 1 / len(model.languages)
    return docs.filter(
        model.predict(F.col("text"))["score"] >= baseline + min_margin * (1 - baseline)
    )


def fit_languages(
    labelled_docs: DataFrame,
    per_language: int = 1500,
    landmarks: int = 384,
    max_ngram: int = 4,
    ridge: float = 1e-5,
) -> LanguageModel:
    """Fit a language classifier on at most ``per_language`` distinct texts per ``lang``, sampled by hash.

    Rows with a null language or no letters are ignored. The ``landmarks`` are split evenly across languages, and
    there must be at least one per language.
    """
    train_docs = labelled_docs.filter(F.col("lang").isNotNull()).select("lang", "text")
    lang_counts = dict(
        train_docs.groupBy("lang").count().limit(landmarks + 1).collect()
    )
    if len(lang_counts) > landmarks:
        raise ValueError(f"{landmarks} landmarks are too few for this many languages")
    sample = _sample_per_language(train_docs, lang_counts, per_language)
    landmark_rows = _collect_landmark_ngrams(
        sample.filter(F.col("rank") * len(lang_counts) <= landmarks), max_ngram
    )
    languages = sorted({lang for lang, _ in landmark_rows})
    weights = np.zeros((_NUM_NGRAM_BUCKETS, len(languages)), np.float32)
    if landmark_rows:
        ngram_sets = [columns for _, columns in landmark_rows]
        for columns, coefficients in zip(
            ngram_sets,
            _fit_kernel_ridge(sample, ngram_sets, languages, max_ngram, ridge),
        ):
            weights[columns] += coefficients / np.sqrt(len(columns))
    return LanguageModel(languages, weights, max_ngram)


def has_letter(text: Column) -> Column:
    """Return whether the text contains a letter in any script."""
    return text.rlike(r"\p{L}")


def ngram_presence_matrix(texts: Sequence[str], max_ngram: int) -> SparseRows:
    """Build a unit-norm row of hashed n-gram indicators for each text. Word separators collapse to a single space."""
    code_points = casefold_code_points("".join(f" {text} " for text in texts), "LM")
    text_offsets = np.cumsum([0, *(len(text) + 2 for text in texts[:-1])])
    keep_mask = code_points != 0
    keep_mask[1:] |= code_points[:-1] != 0
    keep_mask[text_offsets] = True
    key_type = np.min_scalar_type((len(texts) + 1) * _NUM_NGRAM_BUCKETS)
    row_keys = (np.arange(len(texts) + 1) * _NUM_NGRAM_BUCKETS).astype(key_type)
    rows = np.repeat(
        row_keys[:-1], np.add.reduceat(keep_mask, text_offsets, dtype=np.int64)
    )
    code_points = code_points[keep_mask] + np.uint32(1)

    keys = []
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    for offset in range(max_ngram):
        hashes = (
            hashes[:-1] ^ (hashes[:-1] >> np.uint32(15)) ^ code_points[offset:]
        ) * np.uint32(0x9E3779B1)
        in_same_text = rows[offset:] == rows[: len(hashes)]
        keys.append(
            (rows[offset:] + (hashes >> np.uint32(32 - _NGRAM_HASH_BITS)))[in_same_text]
        )
    sorted_keys = np.sort(np.concatenate(keys))
    unique_keys = sorted_keys[
        np.concatenate([[True], sorted_keys[1:] != sorted_keys[:-1]])
    ]
    ones = np.ones(len(unique_keys), np.float32)
    return SparseRows(
        np.searchsorted(unique_keys, row_keys),
        unique_keys & (_NUM_NGRAM_BUCKETS - 1),
        ones,
    ).normalised()


def _sample_per_language(
    docs: DataFrame, lang_counts: dict[str, int], per_language: int
) -> DataFrame:
    """Return a stratified sample ranked within each language. Downsampling first keeps the window partitions small."""
    fractions = F.lit(
        [min(1.0, 1.5 * per_language / count) for count in lang_counts.values()]
    ).cast("array<double>")
    fraction = F.map_from_arrays(
        F.lit(list(lang_counts)).cast("array<string>"), fractions
    )[F.col("lang")]
    hash_bucket = F.pmod(F.xxhash64("text"), F.lit(_DRAWS))
    sampled = docs.filter(
        (hash_bucket < fraction * _DRAWS) & has_letter(F.col("text"))
    ).distinct()
    ranked = sampled.withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("lang").orderBy(hash_bucket, "text")),
    )
    num_partitions = min(64, docs.sparkSession.sparkContext.defaultParallelism)
    return materialize(
        ranked.filter(F.col("rank") <= per_language).repartition(num_partitions)
    )


def _collect_landmark_ngrams(
    landmark_docs: DataFrame, max_ngram: int
) -> list[tuple[str, np.ndarray]]:
    @F.arrow_udf("binary")
    def encode_ngrams(texts: pa.Array) -> pa.Array:
        ngram_sets = (
            ngram_presence_matrix([text], max_ngram).columns
            for _, chunk in chunk_texts(texts)
            for text in chunk
        )
        return pa.array(
            [columns.astype(np.int32).tobytes() for columns in ngram_sets], pa.binary()
        )

    rows = sorted(landmark_docs.select("lang", "rank", encode_ngrams("text")).collect())
    return [(lang, np.frombuffer(columns, np.int32)) for lang, _, columns in rows]


def _fit_kernel_ridge(
    sample: DataFrame,
    landmarks: list[np.ndarray],
    languages: list[str],
    max_ngram: int,
    ridge: float,
) -> np.ndarray:
    """Solve for each landmark's coefficient per language. The normal equations are accumulated in Spark tasks."""
    num_landmarks = len(landmarks)
    landmark_bitmap = np.zeros((_NUM_NGRAM_BUCKETS, -(-num_landmarks // 8)), np.uint8)
    for idx, columns in enumerate(landmarks):
        landmark_bitmap[columns, idx // 8] |= 0x80 >> idx % 8
    landmark_sizes = np.array([len(columns) for columns in landmarks])
    broadcast_bitmap = sample.sparkSession.sparkContext.broadcast(landmark_bitmap)

    def build_normal_equations(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        targets = np.eye(len(languages))[
            [languages.index(lang) for lang in batch["lang"].to_pylist()]
        ]
        for offset, chunk in chunk_texts(batch["text"]):
            ngrams = ngram_presence_matrix([*chunk, *map(_excerpt, chunk)], max_ngram)
            kernel = _kernel_matrix(
                [ngrams.columns[start:end] for start, end in pairwise(ngrams.bounds)],
                broadcast_bitmap.value,
                landmark_sizes,
            )
            yield kernel.T @ np.hstack(
                [kernel, np.tile(targets[offset : offset + len(chunk)], (2, 1))]
            )

    equations = sum_matrices(
        sample, build_normal_equations, (num_landmarks, num_landmarks + len(languages))
    )
    broadcast_bitmap.destroy()
    penalty = (
        ridge
        * sample.count()
        * _kernel_matrix(landmarks, landmark_bitmap, landmark_sizes)
    )
    return np.linalg.lstsq(
        equations[:, :num_landmarks] + penalty,
        equations[:, num_landmarks:],
        rcond=1e-12,
    )[0]


def _kernel_matrix(
    ngram_sets: list[np.ndarray],
    landmark_bitmap: np.ndarray,
    landmark_sizes: np.ndarray,
) -> np.ndarray:
    """Compute the kernel between each n-gram set and each landmark. The bitmap has one bit per n-gram and landmark."""
    shared_counts = [
        np.unpackbits(landmark_bitmap[ngrams], axis=1, count=len(landmark_sizes)).sum(
            axis=0, dtype="u4"
        )
        for ngrams in ngram_sets
    ]
    return np.array(shared_counts) / np.sqrt(
        np.outer([len(ngrams) for ngrams in ngram_sets], landmark_sizes)
    )


def _excerpt(text: str) -> str:
    words = text.split()
    return " ".join(words[len(words) // 2 :][: 1 + len(text) % _EXCERPT_WORDS])


def _top_probability(raw_scores: np.ndarray) -> np.ndarray:
    """Return the largest probability in each row after projecting its scores onto the probability simplex."""
    sorted_scores = -np.sort(-raw_scores, axis=1)
    shift = (
        (sorted_scores.cumsum(axis=1) - 1) / np.arange(1, raw_scores.shape[1] + 1)
    ).max(axis=1)
    return np.clip(sorted_scores[:, 0] - shift, 0.0, 1.0)
