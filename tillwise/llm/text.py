"""Executor-side helpers that convert text to arrays of code points and word hashes."""

import unicodedata
from collections.abc import Iterator, Sequence
from functools import cache, lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_ROW_BYTES = 64
_SPAN_BATCH_SIZE = 1 << 13
_HASH_BASE = 0x9E3779B97F4A7C15
# There are no letters or digits above this code point.
_MAX_CODE_POINT = 0x33480
# Kana and Han are written without spaces, so each of their characters counts as a word.
_CJK_RANGE = (0x3040, 0xA000)


class Words(NamedTuple):
    """Word hashes and offsets for a batch of texts. Text ``i`` occupies the slice ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the source text for each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def chunk_texts(
    texts: pa.Array, chunk_bytes: int = 1 << 16
) -> Iterator[tuple[int, list[str]]]:
    """Yield ``(start_index, texts)`` chunks of about ``chunk_bytes`` without splitting a text. Nulls become empty strings."""
    raw = texts.cast(pa.large_binary()).fill_null(b"")
    chunk_ids = np.cumsum(pc.binary_length(raw).to_numpy() + _ROW_BYTES) // chunk_bytes
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(raw)]
    ):
        yield start, [
            text.decode(errors="replace") for text in raw[start:end].to_pylist()
        ]


def casefold_code_points(text: str, categories: str) -> np.ndarray:
    """Return lowercase code points, with 0 for characters outside the given major Unicode categories."""
    return _casefold_table(categories).take(
        np.frombuffer(text.encode("utf-32-le"), np.int32), mode="clip"
    )


def split_words(texts: Sequence[str]) -> Words:
    """Split texts into alphanumeric words, returning case-insensitive hashes and code point offsets within each text."""
    code_points = casefold_code_points(f" {' '.join(texts)} ", "LMN")
    is_word_char = code_points != 0
    is_non_cjk_word_char = is_word_char & (
        (code_points < _CJK_RANGE[0]) | (code_points >= _CJK_RANGE[1])
    )
    is_boundary = ~(is_non_cjk_word_char[1:] & is_non_cjk_word_char[:-1])
    starts = np.flatnonzero(is_word_char[1:] & is_boundary)
    ends = np.flatnonzero(is_word_char[:-1] & is_boundary)
    text_offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
    bounds = np.searchsorted(starts, text_offsets)
    base_offsets = np.repeat(text_offsets[:-1], np.diff(bounds))
    return Words(
        _span_hashes(code_points[1:], starts, ends),
        starts - base_offsets,
        ends - base_offsets,
        bounds,
    )


def ngram_hashes(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash every sequence of ``n`` consecutive words."""
    starts = np.arange(max(0, len(word_hashes) - n + 1))
    return _span_hashes(word_hashes, starts, starts + n)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit integers."""
    mixed = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def _span_hashes(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a polynomial hash of each span from prefix sums. Spans must be in ascending order."""
    hashes = np.empty(len(starts), np.uint64)
    for batch_start in range(0, len(starts), _SPAN_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _SPAN_BATCH_SIZE)
        offset = starts[batch_start]
        left = starts[batch] - offset
        right = ends[batch] - offset
        size = int(right[-1])
        powers, inverses = _hash_base_powers(1 << max(size.bit_length(), 18))
        prefix_sums = np.zeros(size + 1, np.uint64)
        np.cumsum(values[offset : offset + size] * powers[:size], out=prefix_sums[1:])
        hashes[batch] = mix64((prefix_sums[right] - prefix_sums[left]) * inverses[left])
    return hashes


@lru_cache(maxsize=2)
def _hash_base_powers(count: int) -> tuple[np.ndarray, ...]:
    return tuple(
        np.cumprod(np.full(count, base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    )


@cache
def _casefold_table(categories: str) -> np.ndarray:
    characters = map(chr, range(_MAX_CODE_POINT + 1))
    return np.array(
        [
            ord(c.lower()[0]) if unicodedata.category(c)[0] in categories else 0
            for c in characters
        ],
        "u4",
    )
