"""Build a shard's enhanced suffix array and find the maximal repeats in its LCP interval tree.

Suffixes that share a prefix form an interval of the array, and the intervals nest like the internal
nodes of a suffix tree. An interval's longest common prefix (LCP) cannot be extended to the right.
If its suffixes are not all preceded by the same byte, it cannot be extended to the left either, and
is a maximal repeat. See Abouelhoda et al., "Replacing Suffix Trees with Enhanced Suffix Arrays"
(2004).

Only suffixes that can start a maximal repeat are sorted. This skips the interior of every
duplicated passage, which accounts for most of a shard.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tillroll.llm.anchors import hash_ngrams
from tillroll.llm.batches import CHUNK_BYTES, mix64

# Sentinel for left-diverse suffixes: their preceding bytes differ, or one has no preceding byte.
DIVERSE = 256

_LEFT_BITS = 9


class SuffixArray(NamedTuple):
    """Parallel arrays in sorted suffix order: the `text` index, the `offset` in that text, the
    preceding byte (`left`), and the LCP length with the previous suffix (`common`)."""

    text: np.ndarray
    offset: np.ndarray
    left: np.ndarray
    common: np.ndarray


@dataclass(slots=True)
class LcpInterval:
    """The suffixes with ranks in `[first, stop)`, which share a prefix of `length` bytes.

    `doc` is their smallest document id, and `earliest` holds the ranks of its suffixes. `later`
    holds those that match an earlier document in this interval but in none with a longer prefix.
    """

    length: int
    first: int
    stop: int
    left: int
    doc: int
    earliest: list[int]
    later: list[int]


def build_enhanced_suffix_array(
    texts: Sequence[bytes], preceding_bytes: Sequence[int], min_length: int
) -> SuffixArray:
    """Sort the suffixes of `texts` that may start a maximal repeat of at least `min_length` bytes.

    `preceding_bytes` holds the byte before each text, or `DIVERSE`. Common prefixes never cross
    text boundaries.
    """
    data = b"".join(texts)
    bounds = np.cumsum([0, *map(len, texts)])
    left = np.append(np.uint16(0), np.frombuffer(data, np.uint8))
    left[bounds[:-1]] = preceding_bytes
    starts = _find_candidate_starts(data, bounds, left, min_length)
    text_ids = np.searchsorted(bounds, starts, side="right") - 1
    ends = bounds[text_ids + 1]
    rank = _rank_suffixes(data, starts, ends, text_ids, min_length)
    order = np.argsort(rank)
    lcp = _compute_lcp(data, starts, ends, np.append(-1, order)[rank], min_length)
    columns = text_ids, starts - bounds[text_ids], left[starts], lcp
    return SuffixArray(*(column[order] for column in columns))


def iter_maximal_intervals(
    suffix_array: SuffixArray, doc_ids: np.ndarray, min_length: int
) -> Iterator[LcpInterval]:
    """Yield the LCP intervals of maximal repeats, children before their parents.

    `doc_ids` holds each text's document id. The tree is traversed bottom-up in one pass, using a
    stack of open intervals. A parent may reuse and mutate its child's `earliest` list, so read it
    before advancing the iterator.
    """
    stack: list[LcpInterval] = []
    columns = (
        np.append(suffix_array.common, 0)[1:],
        suffix_array.left,
        doc_ids[suffix_array.text],
    )
    for rank, (next_lcp, left, doc) in enumerate(zip(*map(memoryview, columns))):
        first, earliest = rank, [rank]
        while stack and stack[-1].length >= next_lcp:
            parent = stack[-1]
            _merge_child_interval(parent, left, doc, earliest)
            if parent.length == next_lcp:
                break
            stack.pop().stop = rank + 1
            first = parent.first
            left = parent.left
            doc = parent.doc
            earliest = parent.earliest
            if left == DIVERSE:
                yield parent
        else:
            if next_lcp >= min_length:
                stack.append(
                    LcpInterval(next_lcp, first, rank + 1, left, doc, earliest, [])
                )


def _merge_child_interval(
    parent: LcpInterval, left: int, doc: int, earliest: list[int]
) -> None:
    """Merge a completed child interval into its parent."""
    if left != parent.left:
        parent.left = DIVERSE
    if doc < parent.doc or (doc == parent.doc and len(earliest) > len(parent.earliest)):
        parent.doc, doc, parent.earliest, earliest = (
            doc,
            parent.doc,
            earliest,
            parent.earliest,
        )
    (parent.earliest if doc == parent.doc else parent.later).extend(earliest)


def _find_candidate_starts(
    data: bytes, bounds: np.ndarray, left: np.ndarray, min_length: int
) -> np.ndarray:
    """Return the positions whose next `min_length` bytes occur with different preceding bytes.

    Hash collisions may add a few false positives. Selection depends only on those `min_length`
    bytes, so either all or none of a repeat's occurrences are selected.
    """
    byte_values = np.frombuffer(data, np.uint8)
    byte_hashes = mix64(np.arange(1, 257, dtype=np.uint64))
    keys = np.zeros(len(data), np.uint64)
    for offset in range(0, len(data), CHUNK_BYTES):
        hashes = hash_ngrams(
            byte_hashes.take(
                byte_values[offset : offset + CHUNK_BYTES + min_length - 1]
            ),
            min_length,
        )
        stop = offset + len(hashes)
        keys[offset:stop] = hashes >> _LEFT_BITS << _LEFT_BITS | left[offset:stop]
    in_bounds = np.zeros(len(data), bool)
    for start, stop in zip(bounds.tolist(), bounds[1:].tolist()):
        in_bounds[start : max(stop - min_length + 1, start)] = True

    sorted_keys = keys[in_bounds]
    sorted_keys.sort()
    table_bits = len(data).bit_length() + 1
    is_diverse = np.zeros(1 << table_bits, bool)
    for offset in range(0, len(sorted_keys), CHUNK_BYTES):
        chunk = sorted_keys[offset : offset + CHUNK_BYTES + 1]
        diff_bits = chunk[1:] ^ chunk[:-1]
        left_differs = (diff_bits < 1 << _LEFT_BITS) & (
            (diff_bits > 0) | (chunk[1:] & DIVERSE > 0)
        )
        is_diverse[chunk[1:][left_differs] >> (64 - table_bits)] = True
    keys >>= 64 - table_bits
    return np.flatnonzero(in_bounds & is_diverse[keys.view(np.int64)])


def _rank_suffixes(
    data: bytes,
    starts: np.ndarray,
    ends: np.ndarray,
    text_ids: np.ndarray,
    min_length: int,
) -> np.ndarray:
    """Return the lexicographic rank of each candidate suffix, breaking ties by text index.

    A suffix is parsed into phrases, each extending `min_length` bytes into the next candidate
    suffix. Only the last phrase of a text can be a prefix of another, so suffixes sort in the same
    order as their sequences of phrase ranks, which are sorted by prefix doubling.
    """
    num_suffixes = len(starts)
    text_stops = np.searchsorted(text_ids, text_ids, side="right")
    indices = np.arange(num_suffixes)
    phrase_stops = np.where(
        indices + 1 < text_stops, np.roll(starts, -1) + min_length, ends
    )
    phrase_to_id: dict[bytes, int] = {}
    phrases = (
        data[start:stop]
        for start, stop in zip(memoryview(starts), memoryview(phrase_stops))
    )
    phrase_ids = np.fromiter(
        (phrase_to_id.setdefault(p, len(phrase_to_id)) for p in phrases),
        np.int64,
        num_suffixes,
    )
    rank = np.argsort([phrase_to_id[phrase] for phrase in sorted(phrase_to_id)])[
        phrase_ids
    ]

    step, num_texts = 1, text_ids.max(initial=0) + 1
    while rank.max(initial=-1) < num_suffixes - 1:
        next_rank = np.where(
            indices + step < text_stops, np.roll(rank, -step) + num_texts, text_ids
        )
        rank = np.unique(
            rank * (num_suffixes + num_texts) + next_rank, return_inverse=True
        )[1]
        step *= 2
    return rank


def _compute_lcp(
    data: bytes,
    starts: np.ndarray,
    ends: np.ndarray,
    predecessors: np.ndarray,
    min_length: int,
) -> np.ndarray:
    """Compute each suffix's LCP with its predecessor in sorted order, using Kasai's algorithm.

    In text order, a suffix's LCP is at least the previous suffix's LCP minus the distance between
    them. This bound applies only while at least `min_length` matched bytes remain, which guarantees
    that the shifted predecessor is also a candidate.
    """
    lcp = np.zeros(len(starts), np.int64)
    starts_view = memoryview(starts)
    ends_view = memoryview(ends)
    match_end = 0
    for suffix, (start, end, predecessor) in enumerate(
        zip(starts_view, ends_view, memoryview(predecessors))
    ):
        if predecessor < 0:
            continue
        pred_start = starts_view[predecessor]
        limit = min(end - start, ends_view[predecessor] - pred_start)
        match_length = match_end - start if match_end - start >= min_length else 0
        chunk_size = 32
        while (
            match_length < limit
            and data[start + match_length] == data[pred_start + match_length]
        ):
            stop = min(match_length + chunk_size, limit)
            chunk = data[start + match_length : start + stop]
            pred_chunk = data[pred_start + match_length : pred_start + stop]
            diff_bits = (
                int.from_bytes(chunk) ^ int.from_bytes(pred_chunk)
                if chunk != pred_chunk
                else 0
            )
            match_length = stop - (diff_bits.bit_length() + 7) // 8
            chunk_size = 2 * chunk_size
        lcp[suffix], match_end = match_length, start + match_length
    return lcp
