"""Find and remove duplicate byte substrings using enhanced suffix arrays.

Corpus suffixes are sharded so that suffixes with a common prefix are colocated: each is routed to
the shard of its anchor's source, and suffixes with a unique anchor are dropped. Each shard builds
an enhanced suffix array and scans the interval tree for maximal repeats and all their occurrences.
Texts are processed as UTF-8 bytes, and repeats never cross text boundaries.
"""

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lower

from tillroll.llm.anchors import BYTE_TOKENIZER, entries, find_shared_anchors
from tillroll.llm.batches import merge_ranges
from tillroll.llm.documents import restore_null_id
from tillroll.llm.passages import (
    Passage,
    Ranges,
    map_shards,
    remove_repeats,
    iter_unresolved_windows,
)
from tillroll.llm.suffix_array import (
    DIVERSE,
    build_enhanced_suffix_array,
    iter_maximal_intervals,
)
from tillroll.operators.skew import lookup_join
from tillroll.workspace import materialize

MIN_BYTES = 50


def remove_repeated_bytes(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove substrings of length `min_bytes` that also occur in a document with a lower `doc_id`.

    This removes every occurrence of a maximal repeat outside the first document containing it.
    Duplicates are detected against the original input. Repeats within a single document, or between
    rows with the same ID, are kept.

    Returns one row per input row with `doc_id`, `n_bytes`, the `removed` spans as byte offsets, and
    the remaining `text`. `text` is binary because a span may end inside a multibyte character. Null
    text is treated as empty.
    """

    def scan_shard(passages: list[Passage]) -> list[Ranges]:
        return _find_duplicate_ranges(passages, min_bytes)

    texts = entries(docs)
    spans = find_shared_anchors(texts, BYTE_TOKENIZER, min_bytes, by_source=True)
    deduplicated = remove_repeats(texts, spans, BYTE_TOKENIZER, min_bytes, scan_shard)
    return deduplicated.withColumnRenamed("size", "n_bytes")


def find_maximal_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Find cross-document maximal repeats of at least `min_bytes`, one row per occurrence.

    Returns the repeat's `sha256` and `length`, and the occurrence's `doc_id` and byte offset
    `start`. When text is frequent enough to be split across shards, each shard that contains a
    repeat at least twice reports it, and extra groups of length `min_bytes` preserve the links
    between shards. Large sets of near-duplicates produce a very large number of maximal repeats;
    `remove_repeated_bytes` avoids enumerating them.
    """

    def iter_shard_occurrences(passages: list[Passage]) -> Iterator[tuple]:
        for _, source_passages in groupby(passages, lambda passage: passage.label):
            yield from _iter_occurrences(list(source_passages), min_bytes)

    texts = entries(docs)
    spans = _extend_adjacent_spans(
        find_shared_anchors(texts, BYTE_TOKENIZER, min_bytes, by_source=True)
    )
    schema = "digest binary, length int, doc long, start int"
    occurrences = map_shards(
        texts, spans, BYTE_TOKENIZER, min_bytes, iter_shard_occurrences, schema
    )
    occurrences = materialize(occurrences.distinct())
    shared_flags = occurrences.groupBy("digest").agg(
        (F.min("doc") < F.max("doc")).alias("is_shared")
    )
    return lookup_join(
        occurrences, materialize(shared_flags.filter("is_shared")), "digest", "semi"
    ).select(
        lower(F.hex("digest")).alias("sha256"),
        "length",
        restore_null_id("doc").alias("doc_id"),
        "start",
    )


def _find_duplicate_ranges(passages: list[Passage], min_bytes: int) -> list[Ranges]:
    """Return, per passage, the ranges of windows inside repeats shared with an earlier document.

    A repeat that starts in another shard's text is clipped to the start of the passage.
    """
    texts = [p.text for p in passages]
    docs = np.array([p.doc for p in passages])
    suffix_array = build_enhanced_suffix_array(texts, [DIVERSE] * len(texts), min_bytes)
    lengths = np.zeros(len(suffix_array.text), np.int64)
    for repeat in iter_maximal_intervals(suffix_array, docs, min_bytes):
        for rank in repeat.later:
            lengths[rank] = repeat.length

    # In text order, an occurrence adds new windows only if it ends after all previous occurrences.
    text_indices = suffix_array.text[lengths > 0]
    start = suffix_array.offset[lengths > 0]
    stop = start + lengths[lengths > 0] - min_bytes + 1
    order = np.argsort(text_indices << 32 | start)
    order = order[
        np.diff(np.maximum.accumulate((text_indices << 32 | stop)[order]), prepend=-1)
        > 0
    ]
    ranges: list[Ranges] = [[] for _ in passages]
    for text_idx, *window_range in zip(
        *(column[order].tolist() for column in (text_indices, start, stop))
    ):
        ranges[text_idx].append(window_range)
    return list(map(merge_ranges, ranges))


def _iter_occurrences(passages: list[Passage], min_bytes: int) -> Iterator[tuple]:
    """Yield `(digest, length, doc, start)` for each repeat occurrence in one source's passages."""
    texts = [p.text for p in passages]
    docs = np.array([p.doc for p in passages])
    left_contexts = [p.before[0] if p.before else DIVERSE for p in passages]
    suffix_array = build_enhanced_suffix_array(texts, left_contexts, min_bytes)
    for repeat in iter_maximal_intervals(suffix_array, docs, min_bytes):
        if len(repeat.earliest) < repeat.stop - repeat.first:
            ranks = slice(repeat.first, repeat.stop)
            positions = list(
                zip(
                    suffix_array.text[ranks].tolist(),
                    suffix_array.offset[ranks].tolist(),
                )
            )
            text_idx, offset = positions[0]
            digest = hashlib.sha256(
                texts[text_idx][offset : offset + repeat.length]
            ).digest()
            for text_idx, offset in positions:
                yield digest, repeat.length, passages[text_idx].doc, passages[
                    text_idx
                ].start + offset
    if passages[0].divided:
        for passage, duplicate_ranges in zip(
            passages, _find_duplicate_ranges(passages, min_bytes)
        ):
            for start, digest in iter_unresolved_windows(
                passage, duplicate_ranges, BYTE_TOKENIZER, min_bytes
            ):
                yield digest, min_bytes, passage.doc, start


def _extend_adjacent_spans(spans: DataFrame) -> DataFrame:
    """Extend each span to the end of its contiguous run, the furthest a repeat in it can reach."""
    entry_window = Window.partitionBy("entry").orderBy("start")
    is_chain_start = ~lag("stop").over(entry_window).eqNullSafe(col("start"))
    chained = spans.withColumn(
        "chain", F.sum(is_chain_start.cast("int")).over(entry_window)
    )
    chain_stop = F.max("stop").over(Window.partitionBy("entry", "chain"))
    extended = chained.withColumn("stop", chain_stop).groupBy("entry", "stop", "label")
    return extended.agg(F.min("start").alias("start"))
