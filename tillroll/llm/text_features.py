"""Language-agnostic, document-level surface features for separating prose from low-quality text."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillroll.llm.batches import (
    GOLDEN_RATIO_64,
    WHITESPACE,
    Columns,
    expand_counts,
    flatten_bytes,
    map_texts,
    mix64,
    split_words,
    segment_sum,
    word_hashes,
)
from tillroll.llm.documents import select_keyed_texts

# Unlisted bytes are classified as symbols. Non-ASCII bytes are almost always part of a letter.
_BYTE_CLASSES = {
    "symbol": b"",
    "lower": string.ascii_lowercase.encode() + bytes(range(128, 256)),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": WHITESPACE,
    "stop": b".?",
    "comma": b",;:",
    "exclamation": b"!",
}

FEATURES = (
    *(f"{name}_bytes" for name in _BYTE_CLASSES),
    *(f"words_ending_in_{name}" for name in _BYTE_CLASSES if name != "space"),
    "words",
    "bytes_per_word",
    "words_per_line",
    "short_words",
    "long_words",
    "words_said_twice",
    "distinct_words",
    "top_word",
    "distinct_trigrams",
    "top_trigram",
    "distinct_lines",
)


def extract_text_features(docs: DataFrame) -> DataFrame:
    """Return each row's `ROW_KEY` and one column per feature in `FEATURES`.

    Except for the word count and the two averages, features are ratios between 0 and 1. All
    features are zero for empty text.
    """
    return map_texts(
        select_keyed_texts(docs),
        _measure,
        ", ".join(f"{name} float" for name in FEATURES),
    )


def _measure(texts: pa.Array) -> Columns:
    data, offsets = flatten_bytes(texts)
    words = split_words(texts)
    lines = split_words(texts, b"\r\n")
    n_words = np.diff(words.bounds)
    word_lengths = words.stops - words.starts
    word_rows = expand_counts(n_words)[0]
    line_rows = expand_counts(np.diff(lines.bounds))[0]
    hashes = word_hashes(words)

    byte_to_class = np.zeros(256, np.int32)
    for class_id, class_bytes in enumerate(_BYTE_CLASSES.values()):
        byte_to_class[list(class_bytes)] = class_id

    def compute_class_ratios(
        values: np.ndarray, counts_per_text: np.ndarray
    ) -> dict[str, np.ndarray]:
        n_classes = len(_BYTE_CLASSES)
        bins = np.repeat(
            np.arange(len(texts)) * n_classes, counts_per_text
        ) + byte_to_class.take(values)
        counts = np.bincount(bins, minlength=len(texts) * n_classes).reshape(
            -1, n_classes
        )
        return dict(zip(_BYTE_CLASSES, counts.T / np.maximum(counts_per_text, 1)))

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return segment_sum(values, words.bounds) / np.maximum(n_words, 1)

    is_consecutive_repeat = np.zeros(len(hashes), bool)
    is_consecutive_repeat[1:] = (hashes[1:] == hashes[:-1]) & (
        word_rows[1:] == word_rows[:-1]
    )
    trigrams = (hashes[:-2] * np.uint64(GOLDEN_RATIO_64) + hashes[1:-1]) * np.uint64(
        GOLDEN_RATIO_64
    ) + hashes[2:]
    is_within_text = word_rows[:-2] == word_rows[2:]

    features = {
        f"{name}_bytes": ratio
        for name, ratio in compute_class_ratios(data, np.diff(offsets)).items()
    }
    for name, ratio in compute_class_ratios(data[words.stops - 1], n_words).items():
        features[f"words_ending_in_{name}"] = ratio
    features |= {
        "words": n_words,
        "bytes_per_word": average_over_words(word_lengths),
        "words_per_line": n_words / np.maximum(np.diff(lines.bounds), 1),
        "short_words": average_over_words(word_lengths <= 3),
        "long_words": average_over_words(word_lengths >= 20),
        "words_said_twice": average_over_words(is_consecutive_repeat),
    }
    features["distinct_words"], features["top_word"] = _compute_diversity(
        hashes, word_rows, len(texts)
    )
    features["distinct_trigrams"], features["top_trigram"] = _compute_diversity(
        trigrams[is_within_text], word_rows[2:][is_within_text], len(texts)
    )
    features["distinct_lines"], _ = _compute_diversity(
        word_hashes(lines), line_rows, len(texts)
    )
    return {name: features[name].astype(np.float32) for name in FEATURES}


def _compute_diversity(
    hashes: np.ndarray, item_rows: np.ndarray, texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct-item ratio and the relative frequency of its most common item."""
    row_bits = texts.bit_length()
    keys = np.sort(
        item_rows.astype(np.uint64) << (64 - row_bits) | mix64(hashes) >> row_bits
    )
    run_starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    max_counts = np.zeros(texts, np.int64)
    np.maximum.at(
        max_counts, item_rows[run_starts], np.diff(run_starts, append=len(keys))
    )
    n_items = np.maximum(np.bincount(item_rows, minlength=texts), 1)
    return (
        np.bincount(item_rows[run_starts], minlength=texts) / n_items,
        max_counts / n_items,
    )
