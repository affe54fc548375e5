"""Join and union helpers that avoid data skew and Cartesian products."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.session import shuffle_partitions

_SALT = "_salt"
_SALTS_PER_PARTITION = 4
_BLOOM_FILTER_WORDS = 1 << 19


def salted_join(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Inner or left join a possibly skewed fact table to a lookup table with one row per key.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, which is not
    the case when the lookup is an aggregate on the join keys. Instead, facts are salted by ``salt_cols`` and each
    lookup row is replicated only for the salts its facts use, so non-skewed keys are not inflated.
    """
    num_salts = _SALTS_PER_PARTITION * shuffle_partitions(facts_df.sparkSession)
    salted_df = facts_df.withColumn(
        _SALT, F.pmod(F.xxhash64(*salt_cols), F.lit(num_salts))
    )
    replicated_df = lookup_df.join(
        salted_df.select(*join_keys, _SALT).distinct(), list(join_keys)
    )
    return salted_df.join(replicated_df, [*join_keys, _SALT], how).drop(_SALT)


def bloom_prefilter(
    df: DataFrame, keys_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Prefilter ``df`` by the keys in ``keys_df`` so that a join does not shuffle wide rows only to drop them.

    The keys must have the same types on both sides and are broadcast as a Bloom filter of bounded size. The false
    positive rate grows beyond a few million keys, but there are no false negatives.
    """
    key_hash = F.xxhash64(*join_keys)
    word_index = F.pmod(key_hash, F.lit(_BLOOM_FILTER_WORDS))
    bit_positions = [
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (32, 40, 48)
    ]
    bits = [
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    ]
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_df = F.broadcast(
        keys_df.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    return df.join(
        bloom_df,
        (F.col("_word") == word_index) & (F.col("_bits").bitwiseAND(mask) == mask),
        "left_semi",
    )


def union_tables(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def cross_join_summaries(*summary_dfs: DataFrame) -> DataFrame:
    """Combine the columns of several single-row aggregates into one row."""
    union_df = union_tables(summary_dfs)
    return union_df.agg(*[F.max(name).alias(name) for name in union_df.columns])
