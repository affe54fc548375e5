"""Tests for SimHash clustering against a brute-force reference implementation."""

import re
from itertools import combinations
from random import Random

import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import make_documents, prose, words
from tillwise.llm.simhash import (
    find_hamming_pairs,
    drop_near_duplicates,
    find_near_duplicates,
)


def reference_fingerprint(text: str | None) -> int:
    tokens = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def test_clusters_match_brute_force(spark):
    rng = Random(3)
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one",
        "É b",
        "é b",
        "a\x0bb\x1cc d",
        "a b c d",
        prose(rng, 40_000),
    ]
    for _ in range(4):
        tokens = words(rng, 400)
        for _ in range(15):
            tokens[rng.randrange(400)] = "changed"
            texts.append(" ".join(tokens))
    texts += [texts[-1]] * 40
    fingerprints = [reference_fingerprint(text) for text in texts]
    cluster_ids = list(range(len(texts)))
    for a, b in combinations(cluster_ids.copy(), 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2:
            low, high = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = [
                low if cluster_id == high else cluster_id for cluster_id in cluster_ids
            ]

    assert len(set(cluster_ids)) < len(set(fingerprints))
    assert sorted(find_near_duplicates(make_documents(spark, texts)).collect()) == [
        (doc_id, f"{fingerprints[doc_id]:016x}", cluster_id, cluster_id == doc_id)
        for doc_id, cluster_id in enumerate(cluster_ids)
    ]


@pytest.mark.parametrize(
    "max_bits, segments", [(0, 32), (1, 4), (2, 32), (2, 16), (3, 8)]
)
def test_grid_join_finds_all_hamming_pairs(spark, max_bits, segments):
    rng = Random(4)
    centres = [0, 2**64 - 1, rng.getrandbits(64)] * 60
    flip_positions = [0, 1, 2, 3, 31, 32, 61, 62, 63]
    unsigned = {
        centre ^ sum(1 << bit for bit in rng.sample(flip_positions, rng.randrange(5)))
        for centre in centres
    }
    fingerprints = sorted(value - (value >> 63 << 64) for value in unsigned)
    expected = {
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_bits
    }
    pairs_df = find_hamming_pairs(
        spark.createDataFrame(zip(fingerprints), "fingerprint long"), max_bits, segments
    )
    assert set(pairs_df.collect()) == expected


def test_deduplication_handles_duplicate_rows_and_null_ids(spark):
    rows = [
        (5, "a b c", "y"),
        (5, "a b c", "x"),
        (7, "A B C", "z"),
        (None, "a b c", "n"),
        (None, "other", None),
    ]
    rows += [(5, "same id", "s"), (8, None, "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, leader string")
    deduplicated = drop_near_duplicates(docs).collect()
    assert len(deduplicated) == 4
    assert set(deduplicated) == {
        (5, "a b c", "x"),
        (None, "other", None),
        (5, "same id", "s"),
        (8, None, "e"),
    }


def test_empty_input_produces_no_clusters(spark):
    assert find_near_duplicates(make_documents(spark, [])).collect() == []
