"""Mix sources to target weights using Efraimidis-Spirakis sampling.

Each source is assigned a target word count, which is first filled with as many full epochs as fit.
The remainder is a weighted sample without replacement: each document gets an exponentially
distributed key divided by its quality weight, and documents are selected in key order until their
cumulative size reaches the remainder.

Only keys and sizes are sorted. Each key is derived deterministically from its row, so a task only
needs each source's cutoff key to write its partition of the mix, and no text is shuffled.
"""

import string
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    floor,
    get,
    isnan,
    least,
    lit,
    log,
    map_from_arrays,
    posexplode,
    shiftrightunsigned,
    struct,
    substr,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from tillroll.llm.batches import (
    Columns,
    build_byte_mask,
    map_texts,
    map_text_column,
    split_words,
    segment_sum,
)
from tillroll.llm.documents import (
    ROW_KEY,
    restore_null_id,
    number_duplicates,
    select_first_per_key,
    row_key,
    text_bytes,
)
from tillroll.llm.sieve import bloom_filter_join
from tillroll.operators.ordering import with_position
from tillroll.operators.skew import lookup_join
from tillroll.workspace import materialize

Weights = Sequence[float] | Mapping[str | None, float]

_LETTERS = string.ascii_letters.encode() + bytes(range(128, 256))
_WORD_ENDINGS = _LETTERS + b".,;:?"
_UNIFORM_BITS = 52
_WORD_COUNTS_SCHEMA = "size long, plain_share double"


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: int = 1,
    quality: str | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times each document appears in the mix, sampling per `source`.

    `weights` is either a mapping from source to weight (unlisted sources get zero) or a sequence
    assigned round-robin to the sources in code point order, nulls last. A total of `budget` times
    the corpus word count is allocated by weight. Each source is capped at `max_epochs` times its
    size, and the excess is redistributed to the others. `quality` names a column of document
    weights; null, NaN and non-positive values are sampled last. By default, a document's weight is
    its smoothed fraction of plain words (starting with a letter, ending in a letter or `.,;:?`).

    Returns one row per input row: `doc_id`, `size` in words, `source_size`, the source's `target`,
    `taken` (words sampled), `copies`, `source` and `ROW_KEY`. Documents are never split, so a
    source deviates from its target by at most half a document. Empty documents are never sampled.
    The result depends only on the rows and `seed`, not on row order or partitioning.
    """
    return _build_sampling_plan(
        docs, weights, budget, max_epochs, quality, seed
    ).select(
        restore_null_id("doc").alias("doc_id"),
        "size",
        "source_size",
        "target",
        (col("copies") * col("size")).alias("taken"),
        "copies",
        _decode_source_key(col("source_key")).alias("source"),
        *ROW_KEY,
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: int = 1,
    quality: str | None = None,
    seed: int = 0,
) -> DataFrame:
    """Build the mix described by `plan_mix`, emitting each row of `docs` once per planned copy.

    Copies are numbered from 1 in `epoch`, which overwrites any existing column of that name.
    """
    keys = [*ROW_KEY, "source_key"]
    plan = _build_sampling_plan(docs, weights, budget, max_epochs, quality, seed)
    rows = docs.select(*_metadata_columns(quality), struct("*").alias("row"))
    duplicate_keys = materialize(plan.groupBy(keys).count().filter(col("count") > 1))
    if duplicate_keys.isEmpty():
        sampled = _recompute_copies(rows, plan, quality, seed)
    else:
        # Duplicate rows are indistinguishable, so emit all their copies from one row per key.
        copies = materialize(
            lookup_join(plan, duplicate_keys, keys, "semi").select(*keys, "copies")
        )
        representatives = lookup_join(
            select_first_per_key(rows, duplicate_keys, keys), copies, keys
        )
        sampled = _recompute_copies(
            bloom_filter_join(rows, duplicate_keys, keys, "anti"), plan, quality, seed
        )
        sampled = sampled.unionByName(representatives.select("row", "copies"))

    placeholders = array_repeat(lit(None), col("copies").cast("int"))
    mixed = sampled.select("row", posexplode(placeholders))
    row_with_epoch = col("row").withField("epoch", col("pos") + 1)
    return mixed.withColumn("row", row_with_epoch).select("row.*")


def _build_sampling_plan(
    docs: DataFrame,
    weights: Weights,
    budget: float,
    max_epochs: int,
    quality: str | None,
    seed: int,
) -> DataFrame:
    """Compute each row's sampling key (`turn`), its source's full `epochs`, and its `copies`."""
    doc_stats = materialize(_compute_document_stats(docs, quality))
    targets = materialize(
        _compute_source_targets(doc_stats, weights, budget, max_epochs)
    )
    keyed = doc_stats.withColumn("turn", _sampling_key(seed))
    ranked = with_position(
        keyed, ["turn.key", "turn.drawn"], ["source_key"], cumulate=["size"]
    )
    ranked = materialize(
        ranked.select(*ROW_KEY, "source_key", "turn", "size", "running_size")
    )

    epochs = floor(try_divide("target", "source_size"))
    remainder = col("target") - col("epochs") * col("source_size")
    in_partial_epoch = col("running_size") - col("size") / 2 <= remainder
    plan = lookup_join(ranked, targets, "source_key").withColumn("epochs", epochs)
    return plan.withColumn("copies", _copy_count(in_partial_epoch))


def _recompute_copies(
    rows: DataFrame, plan: DataFrame, quality: str | None, seed: int
) -> DataFrame:
    """Recompute `copies` for each `row` from the source cutoffs in `plan`. Rows must be unique."""
    cutoff_key = F.max(when(col("copies") > col("epochs"), col("turn"))).alias(
        "last_turn"
    )
    cutoffs = materialize(plan.groupBy("source_key", "epochs").agg(cutoff_key))
    counts = map_text_column(text_bytes("row.text"), _count_words, _WORD_COUNTS_SCHEMA)
    rows = _with_default_quality(
        rows.withColumn("counts", counts).select("*", "counts.*"), quality
    )
    rows = lookup_join(
        rows.withColumn("repeat", lit(1).cast("long")), cutoffs, "source_key"
    )
    in_partial_epoch = coalesce(_sampling_key(seed) <= col("last_turn"), lit(False))
    return rows.select("row", _copy_count(in_partial_epoch).alias("copies"))


def _sampling_key(seed: int) -> Column:
    """Return a struct of a row's exponential `key` and, to break ties, its hash (`drawn`)."""
    row_hash = xxhash64(lit(seed), *ROW_KEY, "repeat")
    uniform = (
        shiftrightunsigned(row_hash, 64 - _UNIFORM_BITS) + 0.5
    ) / 2.0**_UNIFORM_BITS
    has_valid_weight = (col("quality") > 0) & ~isnan("quality")
    key = when(has_valid_weight, -log(uniform) / col("quality")).otherwise(float("inf"))
    return struct(key.alias("key"), row_hash.alias("drawn"))


def _copy_count(in_partial_epoch: Column) -> Column:
    return when(
        col("size") > 0, col("epochs") + in_partial_epoch.cast("long")
    ).otherwise(0)


def _encode_source_key(source: Column) -> Column:
    """Encode the source as a non-null string key that preserves sort order, with nulls last."""
    return coalesce(concat(lit("0"), source.cast("string")), lit("1"))


def _decode_source_key(source_key: Column) -> Column:
    return when(source_key != "1", substr(source_key, lit(2)))


def _metadata_columns(quality: str | None) -> list[Column]:
    """Return the `ROW_KEY`, `source_key` and caller-supplied `quality` columns."""
    quality_col = (
        (col(quality) if quality else lit(None)).cast("double").alias("quality")
    )
    return [
        *row_key(),
        _encode_source_key(col("source")).alias("source_key"),
        quality_col,
    ]


def _compute_document_stats(docs: DataFrame, quality: str | None) -> DataFrame:
    """Compute each row's `ROW_KEY`, `repeat`, `source_key`, `size` and `quality`."""
    rows = map_texts(
        docs.select(*_metadata_columns(quality), text_bytes()),
        _count_words,
        _WORD_COUNTS_SCHEMA,
    )
    rows = _with_default_quality(rows, quality)
    return number_duplicates(rows, [*ROW_KEY, "source_key", "size", "quality"])


def _with_default_quality(rows: DataFrame, quality: str | None) -> DataFrame:
    return rows if quality else rows.withColumn("quality", col("plain_share"))


def _count_words(texts: pa.Array) -> Columns:
    words = split_words(texts)
    is_plain = build_byte_mask(_LETTERS)[words.data[words.starts]]
    is_plain &= build_byte_mask(_WORD_ENDINGS)[words.data[words.stops - 1]]
    counts = np.diff(words.bounds)
    return {
        "size": counts,
        "plain_share": (segment_sum(is_plain, words.bounds) + 1) / (counts + 1),
    }


def _compute_source_targets(
    doc_stats: DataFrame, weights: Weights, budget: float, max_epochs: int
) -> DataFrame:
    """Compute each source's `source_size` and `target`, scaling to any number of sources.

    Uses water-filling: redistributing the excess from capped sources converges to a single level
    of words per unit of weight. Sources are sorted by the level at which they saturate. Each gives
    a candidate level assuming that exactly the preceding sources are saturated, and the maximum
    candidate is the solution.
    """
    sources = materialize(
        doc_stats.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    )
    word_budget = budget * (sources.agg(F.sum("source_size")).first()[0] or 0)
    sources = _with_source_weights(sources, weights).withColumn(
        "room", col("source_size") * max_epochs
    )
    sources = materialize(sources)

    ranked_sources = with_position(
        sources.filter(col("weight") > 0).withColumn(
            "full_at", try_divide("room", "weight")
        ),
        ["full_at", "source_key"],
        cumulate=["room", "weight"],
    )
    remaining_words = word_budget - (col("running_room") - col("room"))
    remaining_weight = col("overall_weight") - col("running_weight") + col("weight")
    level = (
        ranked_sources.agg(F.max(remaining_words / remaining_weight)).first()[0] or 0.0
    )
    target = least(col("room").cast("double"), col("weight") * level)
    return sources.select("source_key", "source_size", target.alias("target"))


def _with_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("Give at least one weight, and none below zero")
    weight_array = lit([float(value) for value in values])
    if isinstance(weights, Mapping):
        source_keys = array(*[_encode_source_key(lit(name)) for name in weights])
        source_weight = try_element_at(
            map_from_arrays(source_keys, weight_array), "source_key"
        )
        return sources.withColumn("weight", coalesce(source_weight, lit(0.0)))
    weight_index = ((col("position") - 1) % len(values)).cast("int")
    ordered = with_position(sources, ["source_key"])
    return ordered.select(
        *sources.columns, get(weight_array, weight_index).alias("weight")
    )
