"""Test passage deduplication: seeding, chaining and alignment in isolation, and full runs against brute force."""

from itertools import combinations, pairwise
from random import Random

import pytest

from tests.llm.corpus import make_documents, prose, words
from tillwise.llm.chaining import align_chain, chain_anchors, compute_minimizers
from tillwise.llm.passages import find_duplicate_passages, remove_duplicate_passages
from tillwise.llm.text import ngram_hashes, split_words


def test_minimizers_select_min_hash_per_window_within_each_text():
    tokenized = split_words([prose(Random(size), size) for size in (40, 7, 0, 8, 90)])
    hashes = ngram_hashes(tokenized.hashes, 4)
    starts = [
        i for start, end in pairwise(tokenized.bounds) for i in range(start, end - 7)
    ]
    assert compute_minimizers(tokenized, 4, 5)[0].tolist() == sorted(
        {i + hashes[i : i + 5].argmin() for i in starts}
    )


@pytest.mark.parametrize("seed", range(10))
def test_first_chain_has_optimal_score(seed):
    rng = Random(seed)
    doc_pos = sorted(rng.sample(range(100), 9))
    source_pos = rng.choices(range(0, 100, 5), k=9)

    def score(chain):
        return len(chain) - 0.02 * (
            doc_pos[chain[-1]]
            - doc_pos[chain[0]]
            + source_pos[chain[-1]]
            - source_pos[chain[0]]
        )

    subsets = (chain for size in range(1, 10) for chain in combinations(range(9), size))
    best_score = max(
        score(chain)
        for chain in subsets
        if all(source_pos[a] < source_pos[b] for a, b in pairwise(chain))
    )
    chains = chain_anchors(doc_pos, source_pos, 0.02)
    assert score(chains[0]) == pytest.approx(best_score)
    assert sorted(anchor for chain in chains for anchor in chain) == list(range(9))


def test_alignment_spans_small_edits_and_splits_at_long_insertion():
    source = list(range(100))
    edited = [
        -1,
        -2,
        *source[:20],
        -3,
        *source[21:40],
        *source[41:70],
        -4,
        *source[70:],
        -5,
    ]
    assert list(align_chain(edited, source, [32], [30])) == [(2, 102, 0, 100, 3)]
    with_insertion = [*source[:50], *range(-30, 0), *source[50:]]
    assert list(align_chain(with_insertion, source, [10, 90], [10, 60])) == [
        (0, 50, 0, 50, 0),
        (80, 130, 50, 100, 0),
    ]


def test_short_alignment_does_not_suppress_anchor_on_another_diagonal():
    text = list(range(70))
    source = [*text[:12], *range(-30, 0), *text[5:]]
    assert list(align_chain(text, source, [0, 5], [0, 42], 50)) == [
        (0, 12, 0, 12, 0),
        (5, 70, 42, 107, 0),
    ]


def test_matches_exact_and_fuzzy_passages_to_source(spark):
    rng = Random(5)
    passage = words(rng, 120)
    short_passage = prose(rng, 49)
    last_passage = words(rng, 52)
    fuzzy_copy = [
        "edit" if i % 20 == 10 else word.upper() for i, word in enumerate(passage)
    ]
    texts = [
        f"x y {' '.join(passage)} z {short_passage}",
        f"p {', '.join(fuzzy_copy)} q",
        f"r {short_passage} s",
        prose(rng, 60) * 3,
    ]
    # Every seed of the last passage first occurs in a fragment below the minimum passage length.
    texts += [
        " ".join(last_passage[:35]),
        " ".join(last_passage[20:]),
        f"u {' '.join(last_passage)}",
        f"v w {' '.join(last_passage)}",
    ]
    duplicates = find_duplicate_passages(make_documents(spark, texts)).collect()
    assert sorted(duplicates) == [(1, 0, 1, 121, 2, 122, 6), (7, 6, 2, 54, 1, 53, 0)]


def test_fully_removes_near_duplicate_of_repeated_line(spark):
    # Synthetic data: repeated lines of 1 to 12 words, and copies with one word in 40 replaced.
    originals = [
        [f"line{size}word{i % size}" for i in range(1015)] for size in range(1, 13)
    ]
    copies = [
        [f"edit{i}" if i % 40 == 20 else word for i, word in enumerate(text)]
        for text in originals
    ]
    texts = [" ".join(text) for text in originals + copies]
    deduped_rows = (
        remove_duplicate_passages(make_documents(spark, texts))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.removed_words for row in deduped_rows] == [0] * 12 + [1015] * 12
    assert [row.text for row in deduped_rows] == texts[:12] + [""] * 12


def test_finds_fuzzy_passage_from_single_short_exact_match(spark):
    rng = Random(8)
    # Synthetic data: the edits leave one 15-word exact match; all other matches are shorter than a seed.
    edit_positions = {5, 11, 17, 33, 39, 45, 51}
    originals = [words(rng, 57) for _ in range(20)]
    copies = [
        [f"edit{n}" if i in edit_positions else word for i, word in enumerate(text)]
        for n, text in enumerate(originals)
    ]
    duplicates = find_duplicate_passages(
        make_documents(spark, [" ".join(text) for text in originals + copies])
    ).collect()
    assert sorted(duplicates) == [
        (20 + n, n, 0, 57, 0, 57, len(edit_positions)) for n in range(20)
    ]


def test_removes_long_cross_document_duplicates_and_preserves_clean_documents(
    spark, like_a_cluster
):
    rng = Random(6)
    word_pool = words(rng, 1500)
    frequent_passage = prose(rng, 55)
    clean = [prose(rng, rng.randint(1, 200)) for _ in range(30)] + [prose(rng, 60_000)]
    texts = (
        clean
        + [f"{prose(rng, 20)} {frequent_passage}" for _ in range(60)]
        + ["la " * 3000] * 2
        + [clean[-1]]
    )
    for _ in range(80):
        starts = rng.sample(range(1400), 3)
        texts.append(
            " ".join(
                word for i in starts for word in word_pool[i : i + rng.randint(15, 70)]
            )
        )
    deduped_texts = [
        row.text
        for row in remove_duplicate_passages(make_documents(spark, texts))
        .orderBy("doc_id")
        .collect()
    ]

    assert deduped_texts[: len(clean) + 1] == texts[: len(clean) + 1]
    assert deduped_texts[len(clean) + 62] == ""
    doc_id_by_ngram_hash = {}
    for doc_id, text in enumerate(deduped_texts):
        tokens = text.split()
        for i in range(len(tokens) - 49):
            assert (
                doc_id_by_ngram_hash.setdefault(hash(tuple(tokens[i : i + 50])), doc_id)
                == doc_id
            )


def test_preserves_edge_case_rows(spark):
    passage = prose(Random(7), 50)
    rows = [
        (1, passage),
        *[(2, f"😀 A: {passage}. End")] * 2,
        (None, passage),
        (3, None),
        (4, ""),
    ]
    docs = spark.createDataFrame(
        [(*row, "mine") for row in rows], "doc_id long, text string, cut string"
    )
    result_df = remove_duplicate_passages(docs)
    assert result_df.columns == [
        "doc_id",
        "text",
        "cut",
        "n_passages",
        "removed_words",
        "removed_chars",
    ]
    deduped_row = (2, "😀 A: End", "mine", 1, 50, len(passage) + 2)
    expected = [
        deduped_row if doc_id == 2 else (doc_id, text, "mine", 0, 0, 0)
        for doc_id, text in rows
    ]
    assert sorted(map(tuple, result_df.collect()), key=str) == sorted(expected, key=str)
    assert remove_duplicate_passages(docs.limit(0)).collect() == []
