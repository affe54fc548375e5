"""Test length bucketing against brute force, and batch packing with a token round trip."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import make_documents, prose
from tillwise.llm.packing import fill_batches, optimal_bounds, plan_batches
from tillwise.llm.tokens import Tokenizer


@pytest.fixture(scope="module")
def tokenizer(spark) -> Tokenizer:
    return Tokenizer(spark)


@pytest.mark.parametrize("seed", range(20))
def test_optimal_bounds_minimize_padding(seed):
    rng = Random(seed)
    histogram = {
        length: rng.choice([1, 1, 5, 80])
        for length in rng.sample(range(1, 40), rng.randint(1, 11))
    }
    n_buckets = rng.randint(1, 5)

    def compute_padded_size(bounds):
        return sum(
            count * min(bound for bound in bounds if bound >= length)
            for length, count in histogram.items()
        )

    candidates = combinations(histogram, min(n_buckets, len(histogram)) - 1)
    bounds = optimal_bounds(histogram, n_buckets)
    assert len(bounds) <= n_buckets
    assert compute_padded_size(bounds) == min(
        compute_padded_size([*candidate, max(histogram)]) for candidate in candidates
    )


def test_token_count_matches_encoded_length(spark, tokenizer):
    rng = Random(10)
    fragments = [
        " ",
        " ",
        "\n",
        "\t",
        "\xa0",
        "\x1c",
        "\x85",
        "'s",
        "word",
        "12",
        "?!",
        "é",
        "漢",
        "😀",
        "<|endoftext|>",
    ]
    docs = make_documents(
        spark,
        [
            None,
            *("".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(3000)),
        ],
    )
    assert (
        docs.filter(
            tokenizer.count(F.col("text")) != F.size(tokenizer.encode(F.col("text")))
        ).collect()
        == []
    )


def test_batches_contain_every_token_once_within_token_budget(
    spark, tokenizer, like_a_cluster
):
    rng = Random(11)
    texts = [prose(rng, rng.randint(1, 60)) for _ in range(150)] + [
        prose(rng, 5000),
        None,
        "",
    ]
    rows = [*enumerate(texts), (0, texts[0]), (0, "same id"), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn(
        "bucket", F.lit("mine")
    )
    plan_df = plan_batches(docs, tokenizer, max_length=64, buckets=4, token_budget=512)
    chunks = plan_df.collect()
    batches = {
        row.batch_id: row for row in fill_batches(docs, plan_df, tokenizer).collect()
    }

    encoded = docs.select("doc_id", tokenizer.encode(F.col("text"))).collect()
    expected = Counter(
        (doc_id, i, tuple(ids[i : i + 64]))
        for doc_id, ids in encoded
        for i in range(0, len(ids), 64)
    )
    actual = Counter(
        (
            chunk.doc_id,
            chunk.token_start,
            tuple(batches[chunk.batch_id].input_ids[chunk.slot][: chunk.n_tokens]),
        )
        for chunk in chunks
        if chunk.n_tokens
    )
    assert actual == expected
    assert {chunk.doc_id for chunk in chunks if chunk.batch_id is None} == {151, 152}
    assert sorted(batches) == list(range(len(batches)))
    shapes = [
        (len(batch.input_ids), *{len(ids) for ids in batch.input_ids})
        for batch in batches.values()
    ]
    assert all(batch_size * seq_len <= 512 for batch_size, seq_len in shapes)
    assert (
        max(
            Counter(
                seq_len for batch_size, seq_len in shapes if batch_size < 512 // seq_len
            ).values()
        )
        == 1
    )
    assert plan_batches(docs.limit(0), tokenizer).collect() == []
