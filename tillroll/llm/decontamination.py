"""Benchmark decontamination by spaced-seed hashing.

A document overlaps a benchmark item if they share a window of tokens with at most a few
substitutions. A mask hashes the tokens at its `#` positions and ignores those at its `-` positions.
The masks are chosen so that at least one placement avoids all substitutions, wherever they occur,
which guarantees a matching seed hash for every overlap. Candidates are found by joining on the
seed, then verified by comparing the tokens around each hit as text.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    bit_count,
    bit_or,
    coalesce,
    col,
    count_distinct,
    expr,
    least,
    lit,
    make_valid_utf8,
    min_by,
    shiftleft,
    shiftrightunsigned,
    struct,
    transform,
    when,
    zip_with,
)

from tillroll.llm.batches import (
    GOLDEN_RATIO_64,
    Columns,
    Words,
    expand_counts,
    flat_map_texts,
    mix64,
    split_words,
    word_hashes,
)
from tillroll.llm.documents import (
    ROW_KEY,
    drop_documents,
    restore_null_id,
    row_key,
    text_or_empty,
)
from tillroll.operators.skew import lookup_join
from tillroll.workspace import materialize

# The broadcast Bloom filter of benchmark seeds is capped at 2**27 bits (16 MB).
MAX_FILTER_BITS = 27

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
# Non-ASCII spaces, quotes, dashes and other punctuation.
_UNICODE_SEPARATOR_PATTERN = (
    r"[\x{A0}\x{A1}\x{AB}\x{BB}\x{BF}\x{2000}-\x{206F}\x{3000}-\x{3003}]"
)


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, char in enumerate(mask) if char == "#"]


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as a window of `length` tokens with at most `substitutions` mismatches.

    Positions past the end of either text count as mismatches. Items too short to meet the rule must
    match in full. Items shorter than `min_item_tokens` are ignored as too generic.
    """

    length: int = 13
    substitutions: int = 2
    masks: Sequence[str] = ("######", "##--#-#--##")
    min_item_tokens: int = 6

    def __post_init__(self) -> None:
        if any(mask.strip("#-") or mask[:1] + mask[-1:] != "##" for mask in self.masks):
            raise ValueError("A mask consists of # and -, and starts and ends with #")
        if not 0 <= self.substitutions < self.length <= 32:
            raise ValueError(
                "An overlap has at most 32 positions, and more than its substitutions"
            )
        placements = [
            {shift + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for shift in range(self.length - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.length), self.substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(
                    f"The masks miss an overlap with substitutions at {mismatches}"
                )
        if min(map(len, self.masks)) > self.min_item_tokens:
            raise ValueError("No mask fits into the shortest items")


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return one row per overlapping pair of document and `benchmark` item (`item_id`, `text`).

    Text is lowercased and tokenized on whitespace and punctuation. Each row has the `ROW_KEY`, the
    `item_id`, the `verified_seeds` count, and the first and last seed start positions in the
    document (`first_token`, `last_token`). A passage shared by several items is attributed to the
    smallest id.
    """
    item_seeds = _extract_seeds(
        benchmark.select(col("item_id").alias("doc_id"), "text"), rule
    )
    min_matches = least("tokens", lit(rule.length - rule.substitutions)).alias("needed")
    item_seeds = materialize(
        item_seeds.filter(col("tokens") >= rule.min_item_tokens)
        .groupBy("seed", col("context").alias("item_context"), min_matches)
        .agg(restore_null_id(F.min("doc")).alias("item_id"))
    )
    hits = lookup_join(
        materialize(_extract_seeds(docs, rule, _build_seed_filter(item_seeds))),
        item_seeds,
        "seed",
    )
    return (
        hits.filter(_max_matching_tokens(rule.length) >= col("needed"))
        .groupBy(*ROW_KEY, "item_id")
        .agg(
            count_distinct("position", "seed").alias("verified_seeds"),
            F.min("position").alias("first_token"),
            F.max("position").alias("last_token"),
        )
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return each row's `doc_id`, `contaminated` flag, overlapping item count and `top_item`.

    The top item has the most verified seeds, with ties broken by the smallest id. An empty
    benchmark or an item without text never flags a document.
    """
    top_item = min_by("item_id", struct(-col("verified_seeds"), "item_id"))
    overlaps = find_benchmark_overlaps(docs, benchmark, rule).groupBy(ROW_KEY)
    stats_df = materialize(
        overlaps.agg(F.count("*").alias("n_items"), top_item.alias("top_item"))
    )
    return lookup_join(docs.select(row_key()), stats_df, ROW_KEY, "left").select(
        restore_null_id("doc").alias("doc_id"),
        col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        "top_item",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the rows that overlap any benchmark item, preserving all columns."""
    return drop_documents(docs, find_benchmark_overlaps(docs, benchmark, rule))


def _extract_seeds(
    docs: DataFrame, rule: OverlapRule, seed_filter: Broadcast | None = None
) -> DataFrame:
    """Extract each `seed` and its token `position`, optionally prefiltered by `seed_filter`.

    `context` holds the tokens of every window containing the position, null-padded outside the text.
    """
    masks = [_mask_offsets(mask) for mask in rule.masks]
    radius = rule.length - 1

    def hash_seeds(chunk: pa.RecordBatch) -> Columns:
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(chunk["text"]), _UNICODE_SEPARATOR_PATTERN, " "
        )
        words = split_words(normalized, _SEPARATORS)
        hashes = word_hashes(words)
        bitmap = seed_filter.value if seed_filter else None
        seeds_by_mask = [
            _masked_hashes(hashes, words.bounds, offsets, bitmap) for offsets in masks
        ]
        text_idx, starts, seeds = map(np.concatenate, zip(*seeds_by_mask))
        return {
            **{name: chunk[name].take(text_idx) for name in ROW_KEY},
            "seed": seeds.view(np.int64),
            "position": starts - words.bounds[text_idx],
            "tokens": np.diff(words.bounds)[text_idx],
            "context": _extract_contexts(words, text_idx, starts, radius),
        }

    texts = docs.select(*row_key(), make_valid_utf8(text_or_empty()).alias("text"))
    schema = "doc long, text_key long, seed long, position long, tokens long, context array<binary>"
    return flat_map_texts(texts, hash_seeds, schema)


def _masked_hashes(
    hashes: np.ndarray,
    bounds: np.ndarray,
    offsets: list[int],
    bitmap: np.ndarray | None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start token and hash for each placement of a mask within a text."""
    count = max(len(hashes) - offsets[-1], 0)
    seeds = np.full(count, sum(1 << offset for offset in offsets), np.uint64)
    for offset in offsets:
        seeds = seeds * np.uint64(GOLDEN_RATIO_64) + hashes[offset : offset + count]
    seeds, starts = mix64(seeds), np.arange(count)
    if bitmap is not None:
        starts = np.flatnonzero(
            bitmap[(seeds >> 6) & (len(bitmap) - 1)] >> (seeds & 63) & 1
        )
    text_idx = np.searchsorted(bounds, starts, side="right") - 1
    in_bounds = starts + offsets[-1] < bounds[text_idx + 1]
    return text_idx[in_bounds], starts[in_bounds], seeds[starts[in_bounds]]


def _extract_contexts(
    words: Words, text_idx: np.ndarray, starts: np.ndarray, radius: int
) -> pa.Array:
    positions = starts[:, None] + np.arange(-radius, radius + 1)
    in_bounds = (positions >= words.bounds[text_idx, None]) & (
        positions < words.bounds[text_idx + 1, None]
    )
    unique_idx, inverse = np.unique(
        np.where(in_bounds, positions, starts[:, None]), return_inverse=True
    )
    lengths = words.stops[unique_idx] - words.starts[unique_idx]
    word_idx, offset = expand_counts(lengths)
    buffers = (
        np.append(0, np.cumsum(lengths)),
        words.data[words.starts[unique_idx][word_idx] + offset],
    )
    buffers = [None, *map(pa.py_buffer, buffers)]
    tokens = pa.Array.from_buffers(pa.large_binary(), len(unique_idx), buffers)
    context_tokens = tokens.cast(pa.binary()).take(
        pa.array(inverse.ravel(), mask=~in_bounds.ravel())
    )
    return pa.ListArray.from_arrays(
        np.arange(len(starts) + 1) * (2 * radius + 1), context_tokens
    )


def _build_seed_filter(item_seeds: DataFrame) -> Broadcast:
    """Broadcast a Bloom filter of benchmark seeds to prune most corpus seeds before the join.

    Its size is capped, so a very large benchmark only raises the false positive rate.
    """
    log2_bits = min(item_seeds.count().bit_length() + 11, MAX_FILTER_BITS)
    bitmap = np.zeros(1 << (log2_bits - 6), np.uint64)
    slot = shiftrightunsigned("seed", 6).bitwiseAND(len(bitmap) - 1).alias("slot")
    word = bit_or(expr("shiftleft(1L, int(seed & 63))")).alias("word")
    words = item_seeds.groupBy(slot).agg(word).toArrow()
    bitmap[words["slot"].to_numpy()] = words["word"].to_numpy().view(np.uint64)
    return item_seeds.sparkSession.sparkContext.broadcast(bitmap)


def _max_matching_tokens(length: int) -> Column:
    """Return the maximum number of matching tokens in any `length`-token window of the contexts."""
    matches = zip_with(
        "context", "item_context", lambda a, b: when(a == b, 1).otherwise(0)
    )
    windows = lit([((1 << length) - 1) << shift for shift in range(length)]).cast(
        "array<long>"
    )
    return aggregate(
        matches,
        lit(0).cast("long"),
        lambda acc, bit: shiftleft(acc, 1) + bit,
        lambda acc: array_max(
            transform(windows, lambda w: bit_count(acc.bitwiseAND(w)))
        ),
    )
