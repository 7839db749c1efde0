"""Find candidate duplicate spans in a corpus without shuffling one row per position.

A window's anchor is its minimizer: the smallest hash among its k-mers. Identical windows have the
same anchor, and about a dozen consecutive windows share one. A window whose anchor occurs in no
other document is unique and can be pruned. Hash collisions only add false positives. Common k-mers
are ranked last, so a window that only partly overlaps boilerplate still counts as unique.

Anchors far outnumber documents, so they are shuffled as packed arrays, with a bucket count that
scales with the corpus. Each document is identified by its `entry`, a hash of its id and text.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, xxhash64

from tillroll.llm.batches import (
    GOLDEN_RATIO_64,
    Columns,
    expand_counts,
    flatten_bytes,
    flat_map_texts,
    mix64,
    pieces,
    split_words,
    word_hashes,
)
from tillroll.llm.documents import fill_null_id, text_bytes
from tillroll.llm.packed_shuffle import (
    PACKED_SCHEMA,
    Arrays,
    Batches,
    RecordPacker,
    argsort_groups,
)

BUCKET_ANCHORS = 1_300_000

# Row limit (12 MB) for the broadcast table of anchors that are too frequent for a single bucket.
MAX_FREQUENT_ANCHORS = 1 << 20
_SAMPLES_PER_BUCKET = 256
_FREQUENT_ANCHOR_THRESHOLD = 8

# K-mers that occur in several sampled texts are flagged as common in a 4 MB lookup table. This is
# only an optimisation: any k-mer ordering finds all identical windows.
SAMPLE_FRACTION = 1 / 64
_KMER_SAMPLE_SIZE = 1 << 22
_COMMON_KMER_THRESHOLD = 3
_TABLE_BITS = 22
_COMMON_KMER_PENALTY = np.uint64(0xFFFF << 48)

# Target total token count across all spans that share a source label.
_UNITS_PER_LABEL = 1 << 18

_LOCATION_DTYPES = {"bucket": "i4", "entry": "i8", "start": "i4", "windows": "i4"}


class Tokenizer(NamedTuple):
    """Defines the tokens in which window length is measured.

    `hashes` returns one hash per token for a batch of texts, plus each text's start offset.
    `split` tokenizes a single text, and `join` converts a slice of tokens back to text.
    """

    hashes: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    split: Callable[[bytes], Sequence]
    join: Callable[[Sequence], bytes]
    separator: bytes
    typical_bytes: int


def _byte_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(texts)
    return mix64(np.arange(1, 257, dtype=np.uint64)).take(data), offsets


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts)
    return word_hashes(words), words.bounds


BYTE_TOKENIZER = Tokenizer(_byte_hashes, bytes, bytes, b"", 1)
WORD_TOKENIZER = Tokenizer(_word_hashes, bytes.split, b" ".join, b" ", 6)


def entries(docs: DataFrame) -> DataFrame:
    """Select each row's `entry` hash, `doc` id and UTF-8 `text`, all non-null."""
    texts = docs.select(fill_null_id("doc_id").alias("doc"), text_bytes())
    return texts.select(xxhash64("doc", "text").alias("entry"), "doc", "text")


def hash_ngrams(values: np.ndarray, length: int) -> np.ndarray:
    """Hash every n-gram of `length` consecutive values."""
    for covered, step in _doubling_steps(length):
        values = (
            values[:-step] * np.uint64(pow(GOLDEN_RATIO_64, covered, 2**64))
            + values[step:]
        )
    return values


def find_shared_anchors(
    texts: DataFrame, units: Tokenizer, window: int, by_source: bool
) -> DataFrame:
    """Find the windows in `texts` (from `entries`) whose anchor also occurs in another entry.

    Each row has an `entry`, a range of windows [`start`, `stop`), and a `label` shared by identical
    windows. The label identifies the anchor or, if `by_source` is set, its location in the smallest
    entry that contains it, which collapses a copied passage into a few rows.
    """
    spark = texts.sparkSession
    num_tokens = (
        texts.agg(F.sum(F.length("text"))).first()[0] or 1
    ) / units.typical_bytes
    est_anchors = num_tokens * 2 / (window - _kmer_length(window) + 2)
    capacity = BUCKET_ANCHORS
    min_buckets = min(
        spark.sparkContext.defaultParallelism, math.ceil(16 * est_anchors / capacity)
    )
    num_buckets = max(math.ceil(est_anchors / capacity), min_buckets, 1)
    sample = texts.sample(
        fraction=min(_KMER_SAMPLE_SIZE / num_tokens, SAMPLE_FRACTION), seed=0
    )
    common_kmers = _broadcast_common_kmers(sample, units, window)

    def extract_anchors(chunk: pa.RecordBatch) -> Arrays:
        return _extract_anchors(chunk, units, window, common_kmers.value)

    frequent = _broadcast_frequent_anchors(
        texts if est_anchors > capacity else texts.limit(0), extract_anchors
    )

    anchor_packer = RecordPacker(
        {**_LOCATION_DTYPES, "anchor": "i4"}, num_buckets, capacity // 2
    )
    entry_packer = RecordPacker(
        {**_LOCATION_DTYPES, "label": "i8"}, num_buckets, capacity // 2
    )

    def assign_buckets(anchors: Arrays) -> Arrays:
        is_frequent, _ = _lookup_sorted(frequent.value, anchors["anchor"])
        anchors["bucket"] = (
            np.where(is_frequent, anchors["entry"], anchors.pop("place")) % num_buckets
        )
        return anchors

    def find_anchors(batches: Batches) -> Batches:
        return anchor_packer.pack(
            map(
                assign_buckets,
                map(extract_anchors, deduplicate_entries(pieces(batches))),
            )
        )

    def filter_shared(anchors: Arrays) -> Batches:
        is_shared, source = _resolve_anchor_sources(anchors)
        is_frequent, sampled_source = _lookup_sorted(frequent.value, anchors["anchor"])
        if by_source:
            anchors["label"] = np.where(is_frequent, sampled_source, source)
        else:
            bucket = np.where(is_frequent, -1, anchors["bucket"]).astype(np.int64)
            anchors["label"] = (bucket << 32) + anchors["anchor"]
        indices = np.flatnonzero(is_frequent | is_shared)
        shared = {name: column[indices] for name, column in anchors.items()}
        return entry_packer.pack([{**shared, "bucket": shared["entry"] % num_buckets}])

    anchors_df = texts.select("entry", "text").mapInArrow(find_anchors, PACKED_SCHEMA)
    shared_df = anchor_packer.map_buckets(anchors_df, filter_shared, PACKED_SCHEMA)
    return entry_packer.map_buckets(
        shared_df, _joined_runs, "entry long, start int, stop int, label long"
    )


def deduplicate_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate rows by `entry` across the batches of one task."""
    seen: set[int] = set()
    for batch in batches:
        index_by_entry = {
            entry: i for i, entry in enumerate(batch["entry"].to_pylist())
        }
        new_indices = [i for entry, i in index_by_entry.items() if entry not in seen]
        seen.update(index_by_entry)
        if new_indices:
            yield (
                batch if len(new_indices) == batch.num_rows else batch.take(new_indices)
            )


def _kmer_length(window: int) -> int:
    return max(window // 2 - 1, 1)


def _doubling_steps(length: int) -> Iterator[tuple[int, int]]:
    """Yield `(covered, step)` pairs that grow a span from 1 to `length`, at most 2x per step."""
    covered = 1
    while covered < length:
        step = min(covered, length - covered)
        yield covered, step
        covered += step


def _extract_anchors(
    chunk: pa.RecordBatch, units: Tokenizer, window: int, is_common: np.ndarray
) -> Arrays:
    """Return each run of windows sharing an anchor, with its hash split into `anchor` and `place`."""
    token_hashes, bounds = units.hashes(chunk["text"])
    minimizers = hash_ngrams(token_hashes, _kmer_length(window))
    minimizers[
        is_common.take((minimizers >> (64 - _TABLE_BITS)).view(np.int64))
    ] |= _COMMON_KMER_PENALTY
    for _, step in _doubling_steps(window - _kmer_length(window) + 1):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
    is_run_start = np.diff(minimizers, prepend=minimizers[:1]) != 0
    is_run_start[bounds[bounds < len(minimizers)]] = True
    starts = np.flatnonzero(is_run_start)
    text_idx = np.searchsorted(bounds, starts, side="right") - 1
    stops = np.minimum(
        np.append(starts, len(minimizers))[1:], bounds[text_idx + 1] - window + 1
    )
    in_bounds = starts < stops
    starts = starts[in_bounds]
    stops = stops[in_bounds]
    text_idx = text_idx[in_bounds]
    hashes = mix64(minimizers[starts])
    return {
        "entry": chunk["entry"].to_numpy()[text_idx],
        "start": (starts - bounds[text_idx]).astype(np.int32),
        "windows": (stops - starts).astype(np.int32),
        "anchor": hashes.astype(np.int32),
        "place": (hashes >> 32).astype(np.int64),
    }


def _broadcast_common_kmers(
    sample: DataFrame, units: Tokenizer, window: int
) -> Broadcast:
    """Broadcast a lookup table that flags common k-mers, indexed by the top bits of their hash."""

    def extract_distinct_kmers(chunk: pa.RecordBatch) -> Columns:
        token_hashes, bounds = units.hashes(chunk["text"])
        kmers = (hash_ngrams(token_hashes, _kmer_length(window)) >> 32).view(np.int64)
        keys = np.sort(expand_counts(np.diff(bounds))[0][: len(kmers)] << 32 | kmers)
        return {"kmer": keys[np.diff(keys, prepend=-1) > 0].astype(np.int32)}

    table = np.zeros(1 << _TABLE_BITS, bool)
    kmers_df = flat_map_texts(sample.select("text"), extract_distinct_kmers, "kmer int")
    counts_df = kmers_df.groupBy("kmer").count()
    common_df = counts_df.filter(col("count") >= _COMMON_KMER_THRESHOLD).orderBy(
        desc("count")
    )
    kmers = common_df.limit(len(table) // 8).toArrow()["kmer"].to_numpy()
    table[kmers.view(np.uint32) >> (32 - _TABLE_BITS)] = True
    return sample.sparkSession.sparkContext.broadcast(table)


def _broadcast_frequent_anchors(
    texts: DataFrame, extract_anchors: Callable[[pa.RecordBatch], Arrays]
) -> Broadcast:
    """Broadcast the anchors frequent enough to skew a bucket, each with an entry that contains it.

    They can be recognised as shared without being co-located, so they are spread over all buckets.
    """
    sample = texts.sample(
        fraction=min(_SAMPLES_PER_BUCKET / BUCKET_ANCHORS, 1.0), seed=0
    )
    table = (
        flat_map_texts(sample, extract_anchors, "anchor int, entry long")
        .groupBy("anchor")
        .agg(count("*").alias("times"), F.min("entry").alias("entry"))
        .filter(col("times") >= _FREQUENT_ANCHOR_THRESHOLD)
        .orderBy(desc("times"))
        .limit(MAX_FREQUENT_ANCHORS)
        .toArrow()
        .sort_by("anchor")
    )
    columns = table["anchor"].to_numpy(), table["entry"].to_numpy()
    return texts.sparkSession.sparkContext.broadcast(columns)


def _lookup_sorted(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray) -> tuple:
    """Binary-search a sorted table. Return a match mask and values, valid only for matched keys."""
    sorted_keys, values = table
    if not len(sorted_keys):
        return np.zeros(len(keys), bool), 0
    indices = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return sorted_keys[indices] == keys, values[indices]


def _resolve_anchor_sources(anchors: Arrays) -> tuple[np.ndarray, np.ndarray]:
    """Return, per row, whether its anchor occurs in another entry, and the anchor's source label.

    The source is a segment of the smallest entry containing the anchor. Anchors with more
    occurrences get shorter segments.
    """
    order, offsets = argsort_groups(anchors["anchor"])
    counts = np.diff(offsets, append=len(order))
    group_ids = np.empty(len(order), np.int32)
    group_ids[order] = np.repeat(np.arange(len(offsets), dtype=np.int32), counts)
    sources = np.minimum.reduceat(anchors["entry"][order], offsets)
    is_copy = anchors["entry"] != sources[group_ids]
    start = np.minimum.reduceat(
        np.where(is_copy, 2**31 - 1, anchors["start"])[order], offsets
    )
    # Round to powers of 8 so that a passage's anchors share a scale despite small count differences.
    scale = np.maximum(np.log2(_UNITS_PER_LABEL / counts) // 3 * 3, 0).astype(np.int32)
    sources += (start >> scale).astype(np.int64) << 6 | scale
    return (
        np.logical_or.reduceat(is_copy[order], offsets)[group_ids],
        sources[group_ids],
    )


def _joined_runs(anchors: Arrays) -> Batches:
    """Merge adjacent runs of windows that have the same entry and label."""
    order = np.lexsort([anchors["start"], anchors["entry"]])
    entry, start, label = (anchors[name][order] for name in ("entry", "start", "label"))
    stop = start + anchors["windows"][order]
    can_merge = (
        (entry[1:] == entry[:-1]) & (start[1:] <= stop[:-1]) & (label[1:] == label[:-1])
    )
    is_first = np.append(True, ~can_merge)
    is_last = np.append(~can_merge, True)
    columns = [entry[is_first], start[is_first], stop[is_last], label[is_first]]
    yield pa.record_batch(columns, names=["entry", "start", "stop", "label"])
