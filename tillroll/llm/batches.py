"""Whole-array helpers for tasks that work on Arrow batches of texts."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Texts are worked on in pieces of about this size, so that work arrays stay small.
CHUNK_BYTES = 1 << 18

WHITESPACE = b" \t\n\x0b\x0c\r"

# Odd multipliers: the golden ratio and the two of the SplitMix64 finalizer.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIX_MULTIPLIER_1 = 0xBF58476D1CE4E5B9
_MIX_MULTIPLIER_2 = 0x94D049BB133111EB

Columns = Mapping[str, object]


class Words(NamedTuple):
    """The words of several texts. Text `i` has words `bounds[i]` up to `bounds[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    """The Arrow form of a schema in Spark's notation."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def pieces(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about `size` bytes of `text`. No text is cut."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).to_numpy()
        firsts = np.flatnonzero(
            np.diff((np.cumsum(lengths) - lengths) // size, prepend=-1)
        )
        for first, stop in zip(firsts, [*firsts[1:], batch.num_rows]):
            yield batch.slice(first, stop - first)


def flat_map_texts(
    rows: DataFrame, compute: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Replace each piece of `rows` with the columns that `compute` makes of it."""
    wanted = ddl_to_arrow_schema(schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            yield pa.RecordBatch.from_pydict(compute(piece), wanted)

    run.__name__ = compute.__name__
    return rows.mapInArrow(run, schema)


def map_texts(
    rows: DataFrame, compute: Callable[[pa.Array], Columns], schema: str
) -> DataFrame:
    """Replace the `text` column, which holds no nulls, with the columns that `compute` makes."""
    others = rows.drop("text").schema
    names = others.names

    def with_others(piece: pa.RecordBatch) -> Columns:
        return {**{name: piece[name] for name in names}, **compute(piece["text"])}

    with_others.__name__ = compute.__name__
    return flat_map_texts(rows, with_others, f"{others.toDDL()}, {schema}")


def map_text_column(
    text: Column, compute: Callable[[pa.Array], Columns], schema: str
) -> Column:
    """Like `map_texts`, but as a struct column, so that the rest of a wide row stays in Spark."""
    wanted = ddl_to_arrow_schema(schema)

    def run(texts: pa.Array) -> pa.Array:
        cut = pieces([pa.record_batch({"text": texts})])
        found = [
            pa.RecordBatch.from_pydict(compute(piece["text"]), wanted) for piece in cut
        ]
        return pa.concat_batches(found).to_struct_array()

    run.__name__ = compute.__name__
    return arrow_udf(run, schema)(text)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of `texts` in a row, and the offsets where each text starts and the last ends."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_byte_mask(members: bytes) -> np.ndarray:
    """A table that says for each byte value whether it is in `members`."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


def split_words(texts: pa.Array, separators: bytes = WHITESPACE) -> Words:
    """The longest runs of bytes that are no `separators`, within each text."""
    data, offsets = flatten_bytes(texts)
    outside = build_byte_mask(separators).take(data)
    after_gap = np.append(True, outside)
    before_gap = np.append(outside, True)
    after_gap[offsets] = before_gap[offsets] = True
    starts = np.flatnonzero(after_gap[:-1] & ~outside)
    stops = np.flatnonzero(before_gap[1:] & ~outside) + 1
    return Words(data, starts, stops, np.searchsorted(starts, offsets))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every bit depends on all others."""
    values = (values ^ (values >> 30)) * np.uint64(_MIX_MULTIPLIER_1)
    values = (values ^ (values >> 27)) * np.uint64(_MIX_MULTIPLIER_2)
    return values ^ (values >> 31)


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each whole word, read eight bytes at a time."""
    padded = np.append(words.data, np.zeros(8, np.uint8))
    eight_bytes = np.ndarray(len(words.data), "<u8", padded, strides=1)

    def limbs(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        beyond = np.maximum(8 - (stops - starts), 0).astype(np.uint64) * 8
        return eight_bytes[starts] << beyond

    lengths = words.stops - words.starts
    hashes = mix64(limbs(words.starts, words.stops)) + lengths.astype(np.uint64)
    long = np.flatnonzero(lengths > 8)
    which, limb = expand_counts((lengths[long] - 1) // 8)
    word, offset = long[which], 8 * (limb + 1)
    rest = limbs(words.starts[word] + offset, words.stops[word])
    np.add.at(
        hashes,
        word,
        mix64(rest + offset.astype(np.uint64) * np.uint64(GOLDEN_RATIO_64)),
    )
    return hashes


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs `(i, j)` for each `i` and every `j` below `counts[i]`, as two arrays."""
    owners = np.repeat(np.arange(len(counts)), counts)
    return owners, np.arange(len(owners)) - (np.cumsum(counts) - counts)[owners]


def segment_sum(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of `values` from each bound up to the next."""
    return np.diff(np.append(0, np.cumsum(values))[bounds])


def merge_ranges(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The union of half-open ranges as ordered ranges that neither overlap nor touch."""
    merged: list[tuple[int, int]] = []
    for start, stop in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(stop, merged[-1][1]))
        else:
            merged.append((start, stop))
    return merged


def complement_ranges(
    ranges: list[tuple[int, int]], length: int
) -> list[tuple[int, int]]:
    """What merged `ranges` leave of the positions below `length`."""
    edges = [0, *(edge for pair in ranges for edge in pair), length]
    return [
        (start, stop) for start, stop in zip(edges[::2], edges[1::2]) if start < stop
    ]
