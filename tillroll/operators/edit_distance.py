"""Exact similarity self-join for strings within edit distance 2, without comparing every pair.

Split the shorter string of a pair into segments. Two edits affect at most two segments, so once
those are masked, the remainder also occurs in the other string: the same prefix, the same suffix,
and the middle shifted by at most one position. Each string is therefore indexed with every such
remainder as a blocking key, and only strings that share a bucket are compared. This extends the
partition filter of Li et al., "Pass-Join" (2011), from one matching segment to all but two.

Strings in an oversized bucket differ only in their masked segments, so blocking is repeated on
those segments until the bucket is small enough or its members are true near-duplicates.
"""

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    col,
    concat,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    length,
    levenshtein,
    lit,
    monotonically_increasing_id,
    reverse,
    split,
    struct,
    when,
    xxhash64,
    zip_with,
)

from tillroll.functions.columns import with_pushdown_barrier
from tillroll.operators.skew import lookup_join, repartition_for_fanout
from tillroll.workspace import materialize

MAX_EDITS = 2
SEGMENTS = 6

# A bucket is oversized if it exceeds both limits: string count and characters left to compare.
CROWDED_TEXTS = 8
CROWDED_CHARACTERS = 1000

# Maps a pair's length difference to the shifts of the middle part that two edits can cause.
_SHIFTS = {0: (-1, 0, 1), 1: (0, 1), 2: (1,)}


def find_similar_pairs(df: DataFrame, text: str) -> DataFrame:
    """Find pairs of rows whose distinct `text` values are 1 or 2 code point edits apart.

    Returns the edit `distance` and the columns of both rows, suffixed `_a` for the text that sorts
    first and `_b` for the other.
    """
    texts = materialize(df.withColumn("_id", monotonically_increasing_id()))
    candidates = _generate_candidate_pairs(texts.select("_id", col(text).alias("rest")))
    pairs = repartition_for_fanout(candidates, *candidates.columns).distinct()
    for side in ("left", "right"):
        rows_by_id = texts.select("_id", struct(*df.columns)).toDF(f"{side}_id", side)
        pairs = lookup_join(pairs, rows_by_id, f"{side}_id")

    left, right = col("left"), col("right")
    is_ordered = left[text] < right[text]
    sides = {
        "a": when(is_ordered, left).otherwise(right),
        "b": when(is_ordered, right).otherwise(left),
    }
    columns = [
        row[name].alias(f"{name}_{suffix}")
        for name in df.columns
        for suffix, row in sides.items()
    ]
    distance = with_pushdown_barrier(levenshtein(left[text], right[text], MAX_EDITS))
    return pairs.select(*columns, distance.alias("distance")).filter(
        col("distance") > 0
    )


def _generate_candidate_pairs(texts: DataFrame) -> DataFrame:
    """Return ID pairs that share a bucket and whose `rest` values are within `MAX_EDITS`.

    Each string has one index entry (`filed`) and one probe entry per possible length difference
    (`longer`). `rest` is the substring not yet covered by the blocking key, and `width` is its
    length in the bucket's index entries. The result may contain duplicates.
    """
    roles = [(True, 0), *[(False, length_diff) for length_diff in _SHIFTS]]
    role_structs = [
        struct(lit(is_index).alias("filed"), lit(diff).alias("longer"))
        for is_index, diff in roles
    ]
    entries = texts.select("*", inline(array(*role_structs)))
    entries = entries.withColumn("width", length("rest") - col("longer"))
    entries = entries.withColumn("bucket", xxhash64("width")).filter(col("width") >= 0)
    index_masks = _build_masks((0,))
    probe_masks = array(*[_build_masks(shifts) for shifts in _SHIFTS.values()])[
        col("longer")
    ]

    bucket_matches = []
    while True:
        entries = repartition_for_fanout(entries, "_id", "bucket")
        index_entries = _apply_masks(entries.filter("filed"), index_masks)
        probe_entries = _apply_masks(entries.filter(~col("filed")), probe_masks)
        oversized_buckets = materialize(_find_oversized_buckets(index_entries))
        joinable_entries = lookup_join(
            index_entries, oversized_buckets, "bucket", "anti"
        ).select("bucket", "_id", "rest")
        bucket_index = materialize(
            joinable_entries.toDF("bucket", "partner", "partner_rest")
        )
        bucket_matches.append(lookup_join(probe_entries, bucket_index, "bucket"))
        if oversized_buckets.isEmpty():
            break
        entries_to_split = lookup_join(
            index_entries.union(probe_entries), oversized_buckets, "bucket", "semi"
        )
        entries = _strip_common_affixes(materialize(entries_to_split))

    # Equal-length strings match in both directions, so keep only one ordering.
    is_canonical_pair = (col("longer") > 0) | (col("_id") < col("partner"))
    is_similar = levenshtein("rest", "partner_rest", MAX_EDITS) >= 0
    candidates = reduce(DataFrame.unionByName, bucket_matches).filter(
        is_canonical_pair & is_similar
    )
    return candidates.select(
        least("_id", "partner").alias("left_id"),
        greatest("_id", "partner").alias("right_id"),
    )


def _build_masks(shifts: tuple[int, ...]) -> Column:
    """Build a mask per segment pair and shift. Adjacent segments have no middle part to shift."""
    masks = [
        f"array({first}, {second}, {shift})"
        for first, second in combinations(range(SEGMENTS), 2)
        for shift in (shifts if second > first + 1 else (0,))
    ]
    return expr(f"array({', '.join(masks)})")


def _apply_masks(entries: DataFrame, masks: Column) -> DataFrame:
    """Explode each entry into one sub-bucket per mask, with the masked segments as its `rest`."""
    first, second, shift = (col("mask")[i] for i in range(3))
    remaining_text = col("rest")
    width = col("width")
    length_diff = col("longer")
    # In the shorter string, the masked segments span [a, b) and [c, d).
    boundaries = (first, first + 1, second, second + 1)
    a, b, c, d = ((boundary * width / SEGMENTS).cast("int") for boundary in boundaries)

    def slice_text(start: Column, end: Column) -> Column:
        return remaining_text.substr(start + 1, end - start)

    unmasked_parts = [
        slice_text(lit(0), a),
        slice_text(b + shift, c + shift),
        slice_text(d + length_diff, width + length_diff),
    ]
    return (
        entries.withColumn("mask", explode(masks))
        .filter((a <= b + shift) & (c + shift <= d + length_diff))
        .select(
            "_id",
            "filed",
            "longer",
            xxhash64("bucket", first, second, *unmasked_parts).alias("bucket"),
            concat(
                slice_text(a, b + shift), slice_text(c + shift, d + length_diff)
            ).alias("rest"),
            (b - a + d - c).alias("width"),
        )
    )


def _find_oversized_buckets(index_entries: DataFrame) -> DataFrame:
    is_oversized = (count("*") > CROWDED_TEXTS) & (F.sum("width") > CROWDED_CHARACTERS)
    buckets = index_entries.filter(col("width") > MAX_EDITS).groupBy("bucket")
    return buckets.agg(is_oversized.alias("crowded")).filter("crowded").select("bucket")


def _strip_common_affixes(entries: DataFrame) -> DataFrame:
    """Strip each bucket's common prefix and suffix, which leaves edit distances unchanged.

    Masking shared text does not separate any strings and would only create more oversized buckets.
    """

    def common_prefix_length(text: Column) -> Column:
        min_chars = split(F.min(text), "")
        max_chars = split(F.max(text), "")
        char_matches = zip_with(min_chars, max_chars, lambda x, y: x.eqNullSafe(y))
        return (array_position(array_append(char_matches, False), False) - 1).cast(
            "int"
        )

    remaining_text = col("rest")
    prefix_length = col("start")
    affix_lengths = entries.groupBy("bucket").agg(
        common_prefix_length(remaining_text).alias("start"),
        common_prefix_length(reverse(remaining_text)).alias("end"),
    )
    width = greatest(col("width") - prefix_length - col("end"), lit(0))
    stripped_cols = {
        "rest": remaining_text.substr(prefix_length + 1, width + col("longer")),
        "width": width,
    }
    return (
        lookup_join(entries, materialize(affix_lengths), "bucket")
        .withColumns(stripped_cols)
        .drop("start", "end")
    )
