"""Test language identification on synthetic languages."""

from random import Random
from zlib import crc32

import numpy as np
import pytest

from tests.llm.corpus import SYLLABLES, make_documents, prose
from tillwise.llm.language import (
    fit_languages,
    identify_languages,
    filter_by_language_confidence,
    predict_languages,
    ngram_presence_matrix,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"


def make_labelled_rows(count: int) -> list[tuple]:
    rng = Random(9)
    langs = rng.choices(list(SYLLABLES), [6, 3, 1], k=count)
    return [
        (doc_id, prose(rng, rng.randint(2, 80), lang), lang)
        for doc_id, lang in enumerate(langs)
    ]


def test_kernel_counts_shared_ngrams_of_all_lengths():
    matrix = ngram_presence_matrix(["Abab, ab!", "", "ba 12 ab"], 3)
    first, _, last = np.split(matrix.columns, matrix.bounds[1:-1])
    ngrams = [
        {text[i : i + n] for n in (1, 2, 3) for i in range(len(text))}
        for text in (" abab ab ", " ba ab ")
    ]
    assert (len(first), len(last), len(np.intersect1d(first, last))) == (
        *map(len, ngrams),
        len(ngrams[0] & ngrams[1]),
    )
    assert (matrix.values[: len(first)] ** 2).sum() == pytest.approx(1)


def test_predicts_held_out_documents_without_label_leakage(spark, tmp_path):
    rows = make_labelled_rows(500)
    held_out_ids = {
        doc_id for doc_id, _, _ in rows if crc32(str(doc_id).encode()) % 5 == 0
    }
    relabelled_rows = [
        (doc_id, text, "leak" if doc_id in held_out_ids else lang)
        for doc_id, text, lang in rows
    ]
    spark.createDataFrame(relabelled_rows, LABELLED_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result = predict_languages(spark, str(tmp_path)).collect()
    assert {row.doc_id for row in result if row.held_out} == held_out_ids
    assert sum(
        row.lang_pred == rows[row.doc_id][2] for row in result if row.held_out
    ) >= 0.98 * len(held_out_ids)
    assert all(0 <= row.score <= 1 for row in result)


def test_handles_edge_case_texts_and_unknown_scripts(spark):
    train_rows = (
        make_labelled_rows(200)
        + [(None, None, "en"), (1, "123", "xx"), (2, "abc", None)]
        + make_labelled_rows(1) * 100
    )
    model = fit_languages(
        spark.createDataFrame(train_rows, LABELLED_SCHEMA),
        per_language=40,
        landmarks=30,
    )
    texts = [
        None,
        "",
        "12 ?! 😀",
        "1 " * 100_000 + prose(Random(0), 30, "de"),
        "αβγ δεζ ηθι κλμ νξο πρσ τυφ χψω",
    ]
    docs = make_documents(spark, texts).selectExpr("*", "'mine' AS score")
    rows = identify_languages(docs, model).orderBy("doc_id").collect()
    assert [(row.lang_pred, row.score) for row in rows[:3]] == [("und", 0)] * 3
    assert rows[3].lang_pred == "de"
    assert filter_by_language_confidence(docs, model).select(
        "doc_id", "score"
    ).collect() == [(3, "mine")]
    assert identify_languages(docs.limit(0), model).collect() == []


def test_model_without_labels_predicts_und_and_drops_only_texts_without_letters(spark):
    docs = spark.createDataFrame([(1, "words", None), (2, "42", None)], LABELLED_SCHEMA)
    model = fit_languages(docs)
    assert {row.lang_pred for row in identify_languages(docs, model).collect()} == {
        "und"
    }
    assert [
        row.doc_id for row in filter_by_language_confidence(docs, model).collect()
    ] == [1]
