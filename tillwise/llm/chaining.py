"""Task-local seed-chain-align steps that operate on the word hashes of a few documents."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from tillwise.llm.text import Words, ngram_hashes

# Penalty per edit. Each matching word scores 1, so an alignment ends on a run of matches.
_EDIT_COST = 3
# Stop extending an alignment once it falls more than this far below its best score.
_X_DROP = 21
# To offset its first edit, an alignment needs more than _EDIT_COST matches within this many words.
_LOOKAHEAD = _X_DROP // _EDIT_COST + _EDIT_COST + 3
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


class Alignment(NamedTuple):
    """End-exclusive word ranges in a document and its source that differ by ``edits`` word edits."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int


def compute_minimizers(
    words: Words, k: int, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word positions and hashes of the minimizers over each ``window`` consecutive ``k``-word k-mers.

    Texts that share ``k + window - 1`` consecutive words share a minimizer (Schleimer et al., 2003).
    """
    kmer_hashes = ngram_hashes(words.hashes, k)
    minima = (kmer_hashes & ~_LOW_32_BITS_MASK) | np.arange(
        len(kmer_hashes), dtype=np.uint64
    )
    width = 1
    while width < window:
        step = min(width, window - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    doc_ids = words.owners()
    positions = (
        minima[doc_ids[: len(minima)] == doc_ids[k + window - 2 :]] & _LOW_32_BITS_MASK
    ).astype(np.int64)
    positions = positions[np.diff(positions, prepend=-1) != 0]
    return positions, kmer_hashes[positions]


def chain_anchors(
    doc_pos: Sequence[int], source_pos: Sequence[int], gap_cost: float
) -> list[list[int]]:
    """Group anchors sorted by ``doc_pos`` into chains of anchor indices that also ascend by ``source_pos``, best first.

    A chain scores 1 per anchor, minus ``gap_cost`` for each word it advances in either text. That cost is a
    difference of anchor coordinates, so the best predecessor is a prefix maximum in a Fenwick tree.
    """
    ranks = {position: rank for rank, position in enumerate(sorted(set(source_pos)), 1)}
    no_predecessor = (-np.inf, -1)
    tree = [no_predecessor] * (len(ranks) + 1)
    scores, predecessors = [], []
    for anchor, (x, y) in enumerate(zip(doc_pos, source_pos)):
        best, node = no_predecessor, ranks[y] - 1
        while node:
            best = max(best, tree[node])
            node &= node - 1
        gain = best[0] - gap_cost * (x + y)
        scores.append(1 + max(gain, 0))
        predecessors.append(best[1] if gain > 0 else -1)
        entry = (scores[-1] + gap_cost * (x + y), anchor)
        node = ranks[y]
        while node < len(tree) and tree[node] < entry:
            tree[node] = entry
            node += node & -node

    chains, unassigned = [], set(range(len(scores)))
    for anchor in sorted(unassigned, key=lambda index: -scores[index]):
        chain = []
        while anchor in unassigned:
            unassigned.remove(anchor)
            chain.append(anchor)
            anchor = predecessors[anchor]
        if chain:
            chains.append(chain[::-1])
    return chains


def align_chain(
    words: Sequence[int],
    source: Sequence[int],
    doc_pos: Sequence[int],
    source_pos: Sequence[int],
    min_words: int = 0,
) -> Iterator[Alignment]:
    """Yield local alignments along a chain, extending both ways from each anchor the previous one did not cover.

    An alignment shorter than ``min_words`` only covers anchors on its own diagonal, as others may extend further.
    """
    covered_end, diagonal, is_short = 0, 0, False
    for x, y in zip(doc_pos, source_pos):
        is_covered = x < covered_end and (not is_short or y - x == diagonal)
        if (
            not is_covered
            and x < len(words)
            and y < len(source)
            and words[x] == source[y]
        ):
            left_len, source_left_len, left_edits = _extend_alignment(
                words, source, x - 1, y - 1, -1
            )
            right_len, source_right_len, right_edits = _extend_alignment(
                words, source, x, y, 1
            )
            covered_end = x + right_len
            diagonal = y - x
            is_short = left_len + right_len < min_words
            yield Alignment(
                x - left_len,
                covered_end,
                y - source_left_len,
                y + source_right_len,
                left_edits + right_edits,
            )


def _get_lookahead_words(words: Sequence[int], start: int, step: int) -> Sequence[int]:
    return (
        words[start : start + _LOOKAHEAD]
        if step > 0
        else words[max(0, start + 1 - _LOOKAHEAD) : start + 1]
    )


def _extend_alignment(
    words: Sequence[int], source: Sequence[int], x: int, y: int, step: int
) -> tuple[int, int, int]:
    """Return the document length, source length and edit count of the best one-way extension from ``(x, y)``.

    For each edit count, this tracks the furthest-reaching point on every diagonal (Zhang et al., 2000).
    """
    remaining, source_remaining = (
        (len(words) - x, len(source) - y) if step > 0 else (x + 1, y + 1)
    )
    offset = 0
    limit = min(remaining, source_remaining)
    while offset < limit and words[x + step * offset] == source[y + step * offset]:
        offset += 1
    source_lookahead = set(_get_lookahead_words(source, y + step * offset, step))
    if (
        sum(
            map(
                source_lookahead.__contains__,
                _get_lookahead_words(words, x + step * offset, step),
            )
        )
        <= _EDIT_COST
    ):
        return offset, offset, 0

    best = (0, 0, 0)
    best_score = 0
    edits = 0
    min_diagonal = 0
    wavefront = [offset]
    while True:
        active = []
        for diagonal, offset in enumerate(wavefront, min_diagonal):
            limit = (
                remaining
                if remaining < source_remaining - diagonal
                else source_remaining - diagonal
            )
            if not 0 <= offset <= limit:
                continue
            while (
                offset < limit
                and words[x + step * offset] == source[y + step * (offset + diagonal)]
            ):
                offset += 1
            score = offset + diagonal / 2 - (_EDIT_COST + 1) * edits
            if score > best_score:
                best = (offset, offset + diagonal, edits)
                best_score = score
            if score >= best_score - _X_DROP:
                active.append((diagonal, offset))
        if not active:
            return best
        edits, min_diagonal = edits + 1, active[0][0] - 1
        offsets = [-2] * (active[-1][0] - min_diagonal + 4)
        for diagonal, offset in active:
            offsets[diagonal - min_diagonal + 1] = offset + 1
        # A diagonal is reached by skipping a source word, substituting a word, or skipping a document word.
        wavefront = [
            max(lower - 1, same, upper)
            for lower, same, upper in zip(offsets, offsets[1:], offsets[2:])
        ]
