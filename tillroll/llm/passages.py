"""Shuffle candidate duplicate passages into shards and remove repeated spans from texts.

A candidate span is a range of windows `(entry, start, stop)` with a `label`. Identical windows
always fall in spans with the same label. Each span's text (its passage) is extracted using these
offsets and shuffled to its label's shard, where the actual words or bytes are compared.

A label that exceeds the shard size limit is split across several shards. Each shard finds its local
duplicates, and the first occurrences are then compared across shards by their SHA-256 digest.
"""

import hashlib
import math
from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from tillroll.llm.anchors import Tokenizer, deduplicate_entries
from tillroll.llm.batches import (
    Columns,
    ddl_to_arrow_schema,
    flat_map_texts,
    complement_ranges,
    merge_ranges,
    pieces,
)
from tillroll.llm.documents import restore_null_id
from tillroll.llm.packed_shuffle import Batches, map_groups
from tillroll.operators.skew import lookup_join
from tillroll.workspace import materialize

SHARD_BYTES = 2 << 20

_ROWS_PER_BATCH = 5000
_PASSAGE_SCHEMA = (
    "label long, doc long, entry long, start int, stop int, divided boolean, "
    "before binary, text binary, shard int"
)

Ranges = list[tuple[int, int]]


class Passage(NamedTuple):
    """A span's `text` and the token `before` it. `divided` marks a label split across shards."""

    label: int
    doc: int
    entry: int
    start: int
    stop: int
    divided: bool
    before: bytes
    text: bytes


def map_shards(
    texts: DataFrame,
    candidate_spans: DataFrame,
    units: Tokenizer,
    window: int,
    compare: Callable[[list[Passage]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Apply `compare` to each shard's passages, sorted by label and document."""
    sharded_spans, num_shards = _assign_shards(
        materialize(candidate_spans), units, window
    )
    spans_agg = collect_list(
        struct("label", "start", "stop", "divided", "shard")
    ).alias("wanted")
    passage_schema = ddl_to_arrow_schema(_PASSAGE_SCHEMA)
    result_schema = ddl_to_arrow_schema(schema)

    def iter_passages(
        entry: int, doc: int, text: bytes, spans: list[dict]
    ) -> Iterator[tuple]:
        tokens = units.split(text)
        for label, start, stop, divided, shard in map(dict.values, spans):
            prev_token = units.join(tokens[max(start - 1, 0) : start])
            passage = units.join(tokens[start : stop + window - 1])
            yield label, doc, entry, start, stop, divided, prev_token, passage, shard

    def extract_passages(batches: Batches) -> Batches:
        for batch in deduplicate_entries(pieces(batches)):
            passage_rows = (
                passage
                for row in _batch_to_rows(batch)
                for passage in iter_passages(*row)
            )
            yield from _rows_to_batches(passage_rows, passage_schema)

    def compare_shard(batches: Batches) -> Batches:
        rows = (
            row
            for batch in batches
            for row in _batch_to_rows(batch.select(Passage._fields))
        )
        return _rows_to_batches(
            compare(sorted(map(Passage._make, rows))), result_schema
        )

    texts_with_spans = texts.join(
        sharded_spans.groupBy("entry").agg(spans_agg).hint("shuffle_hash"), "entry"
    )
    passages = texts_with_spans.mapInArrow(extract_passages, _PASSAGE_SCHEMA)
    return map_groups(passages, "shard", num_shards, compare_shard, schema)


def remove_repeats(
    texts: DataFrame,
    candidate_spans: DataFrame,
    units: Tokenizer,
    window: int,
    find_repeats: Callable[[list[Passage]], Iterable[Ranges]],
) -> DataFrame:
    """Remove the tokens of every window that also occurs in a document with a smaller id.

    For each passage in a shard, `find_repeats` returns the merged, zero-based ranges of windows
    that also occur in an earlier document in that shard. Returns per row of `texts`: `doc_id`, its
    `size` in tokens, the `removed` spans, and the remaining `text` as bytes.
    """

    def resolve_local_repeats(passages: list[Passage]) -> Iterator[tuple]:
        for passage, repeats in zip(passages, find_repeats(passages)):
            key = (passage.doc, passage.entry)
            offset = passage.start
            for start, stop in repeats:
                yield *key, offset + start, offset + stop, None
            for start, digest in iter_unresolved_windows(
                passage, repeats, units, window
            ):
                yield *key, start, start + 1, digest

    schema = "doc long, entry long, start int, stop int, digest binary"
    windows = map_shards(
        texts, candidate_spans, units, window, resolve_local_repeats, schema
    )
    is_local_repeat = col("digest").isNull()
    min_doc = F.min("doc").over(
        Window.partitionBy("digest", when(is_local_repeat, col("entry")))
    )
    repeats = (
        windows.withColumn("is_repeat", is_local_repeat | (col("doc") > min_doc))
        .filter("is_repeat")
        .groupBy("entry")
        .agg(collect_list(array("start", col("stop") + window - 1)).alias("covered"))
    )

    def remove_spans(batch: pa.RecordBatch) -> Columns:
        sizes, removed_spans, cleaned_texts = [], [], []
        for text, covered in _batch_to_rows(batch.select(["text", "covered"])):
            tokens, spans = units.split(text), merge_ranges(covered or [])
            remaining = (
                units.join(tokens[start:stop])
                for start, stop in complement_ranges(spans, len(tokens))
            )
            sizes.append(len(tokens))
            removed_spans.append(spans)
            cleaned_texts.append(units.separator.join(remaining))
        return {
            "doc": batch["doc"],
            "size": sizes,
            "removed": removed_spans,
            "text": cleaned_texts,
        }

    # This join has the same left side as the one in `map_shards`, so Spark reuses that exchange
    # and the corpus is shuffled only once.
    texts_with_repeats = texts.join(repeats.hint("shuffle_hash"), "entry", "left")
    schema = (
        "doc long, size long, removed array<struct<start int, stop int>>, text binary"
    )
    cleaned = flat_map_texts(texts_with_repeats, remove_spans, schema)
    return cleaned.select(
        restore_null_id("doc").alias("doc_id"), "size", "removed", "text"
    )


def iter_unresolved_windows(
    passage: Passage, repeats: Ranges, units: Tokenizer, window: int
) -> Iterator[tuple[int, bytes]]:
    """Yield the start and digest of each window that may have an earlier copy in another shard."""
    if passage.divided:
        tokens = units.split(passage.text)
        for start, stop in complement_ranges(repeats, passage.stop - passage.start):
            for offset in range(start, stop):
                text = units.join(tokens[offset : offset + window])
                yield passage.start + offset, hashlib.sha256(text).digest()


def _assign_shards(
    spans: DataFrame, units: Tokenizer, window: int
) -> tuple[DataFrame, int]:
    """Return the spans with `shard` and `divided` columns added, and the number of shards."""
    estimated_bytes = F.sum(col("stop") - col("start") + window) * units.typical_bytes
    num_shards = max(
        math.ceil((spans.agg(estimated_bytes).first()[0] or 0) / SHARD_BYTES), 1
    )
    parts_per_label = spans.groupBy("label").agg(
        ceil(estimated_bytes / SHARD_BYTES).alias("parts")
    )
    oversized_labels = materialize(parts_per_label.filter(col("parts") > 1))
    shard = pmod(xxhash64("label", pmod("entry", "parts")), lit(num_shards)).cast("int")
    columns = {"divided": col("parts").isNotNull(), "shard": shard}
    return (
        lookup_join(spans, oversized_labels, "label", "left").withColumns(columns),
        num_shards,
    )


def _batch_to_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*(column.to_pylist() for column in batch.columns))


def _rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    while chunk := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch(list(map(list, zip(*chunk))), schema=schema)
