"""Tokenization and token counting with a byte-level BPE vocabulary."""

import base64
import os
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.text import chunk_texts

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# The regex these vocabularies use to split text before applying BPE merges.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_MAX_CACHED_WORDS = 500_000
_MAX_CACHED_WORD_LENGTH = 40


class Tokenizer:
    """BPE tokenizer backed by a ``.tiktoken`` rank file. Defaults to the multilingual vocabulary in ``TOKENIZER_DIR``.

    The file is read on the driver and broadcast to the executors. Null text has no tokens.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        if not path and "TOKENIZER_DIR" not in os.environ:
            raise ValueError("Give the path of a vocabulary, or set TOKENIZER_DIR.")
        vocab_path = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        self._ranks = spark.sparkContext.broadcast(vocab_path.read_bytes())
        self.pad_id = len(self._ranks.value.splitlines())

    def count(self, text: Column) -> Column:
        """Count the tokens in ``text``."""
        ranks = self._ranks

        @F.arrow_udf("long")
        def token_counts(texts: pa.Array) -> pa.Array:
            counter = _load_token_counter(ranks.value)
            return pa.array(
                [
                    counter.total(text)
                    for _, chunk in chunk_texts(texts)
                    for text in chunk
                ],
                pa.int64(),
            )

        return token_counts(text)

    def encode(self, text: Column) -> Column:
        """Encode ``text`` as an array of token ids. The result never contains ``pad_id``."""
        ranks = self._ranks

        @F.arrow_udf("array<int>")
        def token_ids(texts: pa.Array) -> pa.Array:
            encode = _load_token_counter(ranks.value).encode
            return pa.array(
                (encode(text) for _, chunk in chunk_texts(texts) for text in chunk),
                pa.list_(pa.int32()),
            )

        return token_ids(text)


class _TokenCounter(dict):
    """Cache of token counts for space-prefixed words. The space always starts a new token, so counts are additive."""

    def __init__(self, encoding: tiktoken.Encoding):
        super().__init__()
        self.encode = encoding.encode_ordinary

    def __missing__(self, word: str) -> int:
        if not word or word[0].isspace():
            raise KeyError(word)
        count = len(self.encode(f" {word}"))
        if len(self) < _MAX_CACHED_WORDS and len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = count
        return count

    def total(self, text: str) -> int:
        words = iter(text.split(" "))
        try:
            return len(self.encode(next(words))) + sum(map(self.__getitem__, words))
        except (
            KeyError
        ):  # Consecutive whitespace may merge into one token, so encode the whole text.
            return len(self.encode(text))


@lru_cache(maxsize=1)
def _load_token_counter(rank_file: bytes) -> _TokenCounter:
    entries = (line.rpartition(b" ") for line in rank_file.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, _, rank in entries}
    return _TokenCounter(
        tiktoken.Encoding(
            "vocabulary",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
    )
