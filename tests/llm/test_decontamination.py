"""Test benchmark decontamination using synthetic items injected into synthetic documents."""

from random import Random

import numpy as np
import pytest

from tests.llm.corpus import make_documents, prose, words
from tillwise.llm.decontamination import (
    RetrievalConfig,
    compute_lcs,
    drop_contaminated,
    find_leaks,
    report_leaks,
)
from tillwise.llm.latent import fit_latent_space
from tillwise.llm.text import split_words


def reference_lcs_length(left: list, right: list) -> int:
    row = [0] * (len(right) + 1)
    for left_word in left:
        prev_row, row = row, [0]
        for i, right_word in enumerate(right):
            row.append(
                prev_row[i] + 1
                if left_word == right_word
                else max(row[-1], prev_row[i + 1])
            )
    return row[-1]


@pytest.mark.parametrize("seed", range(10))
def test_lcs_matches_reference_implementation(seed):
    rng = Random(seed)
    item, text = (rng.choices(range(6), k=rng.randint(5, 90)) for _ in range(2))
    length, prefix_length = compute_lcs(item, text)
    assert (
        length
        == reference_lcs_length(item, text)
        == reference_lcs_length(item, text[: prefix_length - 1]) + 1
    )


def test_randomized_basis_approximates_exact_svd(spark):
    rng = Random(13)
    topics = [words(rng, 12) for _ in range(6)]
    texts = [
        " ".join(rng.choices(topic, k=14) + words(rng, 2)) for topic in topics * 40
    ]
    space = fit_latent_space(
        make_documents(spark, texts), make_documents(spark, texts), stride=8, rank=6
    )
    counts = space.vocabulary.passages(split_words(texts)).counts
    matrix = np.zeros((len(texts), len(space.idf)))
    matrix[counts.rows(), counts.columns] = (
        np.sqrt(counts.values) * space.idf[counts.columns]
    )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    assert counts.values.sum() == len(texts) * (16 + 15)
    assert np.allclose(space.basis.T @ space.basis, np.eye(6), atol=1e-4)
    assert ((matrix @ space.basis) ** 2).sum() >= 0.97 * (
        np.linalg.svd(matrix, compute_uv=False)[:6] ** 2
    ).sum()


def test_detects_copies_and_paraphrases_with_more_items_than_dimensions(spark):
    rng = Random(14)
    items = [words(rng, rng.randint(14, 100)) for _ in range(400)]
    paraphrases = [
        [word if i % 5 else "other" for i, word in enumerate(item, 1)]
        for item in items[100:200]
    ]
    injected = [" ".join(item) for item in items[:100] + paraphrases]
    texts = [
        f"{prose(rng, rng.randrange(200))} {leak.upper()}. {prose(rng, 70)}"
        for leak in injected
    ]
    texts[0] = f"{prose(rng, 50_000)} {texts[0]}"
    texts += [prose(rng, 300) for _ in range(200)] + [
        " ".join(sorted(item)) for item in items if len(item) > 40
    ]
    benchmark_df = make_documents(spark, [" ".join(item) for item in items]).toDF(
        "item_id", "text"
    )
    leaks = find_leaks(
        make_documents(spark, texts), benchmark_df, RetrievalConfig(block_size=400)
    ).collect()

    assert all(leak.doc_id == leak.item_id for leak in leaks)
    exact_leaks = [leak for leak in leaks if leak.doc_id < 100]
    assert len(exact_leaks) == 100
    assert all(
        texts[leak.doc_id][leak.start : leak.end].lower() in injected[leak.doc_id]
        for leak in exact_leaks
    )
    assert len(leaks) - len(exact_leaks) >= 95


def test_detects_every_occurrence_of_frequent_short_item(spark):
    rng = Random(17)
    items = [prose(rng, 10), *(prose(rng, 60) for _ in range(150))]
    texts = [
        f"{prose(rng, 25)} {'' if i % 3 else items[0]} {prose(rng, 25)}"
        for i in range(900)
    ]
    leaks = find_leaks(
        make_documents(spark, texts),
        make_documents(spark, items).toDF("item_id", "text"),
    ).collect()
    assert sorted((leak.doc_id, leak.item_id) for leak in leaks) == [
        (i, 0) for i in range(0, 900, 3)
    ]


def test_drops_partial_match_only_with_answer_and_keeps_edge_case_rows(spark):
    question = words(Random(15), 30)
    partial_match = " ".join(question[:8] + ["so", "to", "speak"] + question[22:])
    items = [(1, " ".join(question), "Forty two")] * 2 + [
        (None, None, None),
        (2, "a", ""),
    ]
    benchmark_df = spark.createDataFrame(
        items, "item_id long, text string, answer string"
    )
    clean_rows = [
        (2, f"{partial_match} unknown"),
        (3, None),
        (4, ""),
        (5, "a"),
        (5, "a"),
        (None, "clean"),
    ]
    rows = [
        (1, f"{partial_match}? It is forty-two."),
        (None, " ".join(question)),
        *clean_rows,
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr(
        "*", "1 AS identity"
    )
    actual = drop_contaminated(docs, benchmark_df).collect()
    assert sorted(map(tuple, actual), key=str) == sorted(
        [(*row, 1) for row in clean_rows], key=str
    )
    assert drop_contaminated(docs, benchmark_df.limit(0)).count() == len(rows)


def test_report_evaluates_rows_with_null_or_duplicate_ids_independently(spark):
    rng = Random(16)
    item, clean_text = prose(rng, 30), prose(rng, 30)
    benchmark_df = spark.createDataFrame(
        [(8, item), (-(2**63), item)], "item_id long, text string"
    )
    rows = [
        (None, item),
        (None, clean_text),
        (1, item),
        (1, item),
        (1, clean_text),
        (2, None),
    ]
    report = report_leaks(
        spark.createDataFrame(rows, "doc_id long, text string"), benchmark_df
    ).collect()
    contaminated_fields = (True, 2, -(2**63), 1.0, True)
    clean_fields = (False, 0, None, 0.0, False)
    expected = [
        (doc_id, *(contaminated_fields if text == item else clean_fields))
        for doc_id, text in rows
    ]
    assert sorted(map(tuple, report), key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("stride", [32, 16])
def test_detects_long_quotation_regardless_of_item_coverage(spark, stride):
    rng = Random(18)
    items = [words(rng, 59), *(words(rng, 150) for _ in range(200))]
    quotes = [
        " ".join(items[0][:35]),
        *(" ".join(items[i + 1][i : i + 20]) for i in range(131)),
    ]
    texts = [
        f"{prose(rng, 40 + i)} xx {quote} yy {prose(rng, 70)}"
        for i, quote in enumerate(quotes)
    ]
    # Surround the quotation with another language so chance word matches cannot inflate its overlap.
    texts[0] = f"{prose(rng, 40, 'ru')} {quotes[0]} {prose(rng, 70, 'ru')}"
    # Each document is below the 20-word threshold, although together they exceed it.
    texts += [" ".join(items[150][:19]), " ".join(items[150][19:38])]
    benchmark_df = make_documents(spark, [" ".join(item) for item in items]).toDF(
        "item_id", "text"
    )
    leaks = sorted(
        find_leaks(
            make_documents(spark, texts), benchmark_df, RetrievalConfig(stride=stride)
        ).collect()
    )

    assert [(leak.doc_id, leak.item_id) for leak in leaks] == [
        (i, i) for i in range(len(quotes))
    ]
    match_length = min(35, 2 * stride)
    assert texts[0][leaks[0].start : leaks[0].end] == " ".join(items[0][:match_length])
    assert (leaks[0].overlap, leaks[0].answer_found) == (
        match_length / min(59, 2 * stride),
        False,
    )


def test_short_item_requires_exact_match_and_answer(spark):
    # The questions, answers and documents are synthetic.
    items = [
        (1, "Who founded Zorland?", "Mira Quell"),
        (2, "Salt or sand?", "sand"),
        (3, "Name the moon", None),
    ]
    benchmark_df = spark.createDataFrame(
        items, "item_id long, text string, answer string"
    )
    filler = prose(Random(19), 100)
    contaminated = [
        "WHO founded Zorland? Mira Quell",
        f"Who founded Zorland? {filler} Who founded Zorland? The answer is Mira Quell. {filler}",
        "Salt or sand? Sand.",
    ]
    clean = [
        "Who founded Zorland?",
        "Mira Quell",
        "Who left Zorland? Mira Quell",
        "Salt or sand?",
        "Name the moon",
    ]
    clean.append(f"Who founded Zorland? {filler} Mira Quell")
    docs = make_documents(spark, contaminated + clean).coalesce(1)
    flagged = sorted(report_leaks(docs, benchmark_df).filter("contaminated").collect())
    assert flagged == [
        (doc_id, True, 1, item_id, 1.0, True)
        for doc_id, item_id in enumerate([1, 1, 2])
    ]
    assert [
        row.text for row in sorted(drop_contaminated(docs, benchmark_df).collect())
    ] == clean
