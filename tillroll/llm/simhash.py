"""Near-duplicate detection with SimHash fingerprints and a segment-popcount embedding.

A fingerprint is split into segments and mapped to a point whose coordinates are the segments'
popcounts. Flipping a bit moves the point by one unit, so the Manhattan distance between two points
is a lower bound on the Hamming distance between their fingerprints.

Close points are found by a grid range join. The axes are divided into groups, and points within
distance `d` differ in at most `d` groups. There is one grid for each choice of `d` groups, with
cells that are unbounded along those groups and one unit wide along the rest, so close points always
share a cell. Within a cell, pairs that pass the Manhattan bound are verified by Hamming distance.

A large cluster of near-duplicates can skew one cell. Its points are reassigned to finer grids with
single-bit segments, which bound the number of fingerprints per cell and keep the cost linear.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import combinations, count, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    lower,
    lpad,
    shiftleft,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tillroll.llm.batches import Columns, map_texts
from tillroll.llm.documents import (
    ROW_KEY,
    restore_null_id,
    keep_documents,
    select_keyed_texts,
    number_duplicates,
)
from tillroll.operators.graphs import connected_components
from tillroll.operators.skew import lookup_join, repartition_for_fanout
from tillroll.workspace import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

# The finer grids leave four bits free per unit of distance, so at distance 3 no cell exceeds this.
CROWDED_POINTS = 4096
_FINE_GROUPS = 16

# Segments have two bits. Longer ones would put far more unrelated fingerprints into one cell.
_SEGMENTS = 32
_LOW_BITS_MASK = int("01" * _SEGMENTS, 2)
_EQUAL_POPCOUNT_PROBABILITY = 6 / 16

_SHINGLE_BATCH_SIZE = 1 << 15
# Shuffling a point to a grid costs about as much as this many comparisons within a cell.
_COMPARISONS_PER_ROW = 50


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Cluster documents by transitively linking fingerprints at most `max_distance` bits apart.

    Returns per row: `doc_id`, the `fingerprint` as 16 hex digits, `component_id` (the smallest id
    in its cluster), a `kept` flag, and its `ROW_KEY`. Exactly one row per cluster is kept. A text
    shorter than a shingle is treated as a single shingle. A text with no words has fingerprint
    zero, which is matched like any other.
    """
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    clustered = lookup_join(
        fingerprints,
        _find_cluster_representatives(fingerprints, max_distance),
        "bits",
        "left",
    )
    clustered = clustered.withColumn("first", coalesce("first", struct(*ROW_KEY)))
    return number_duplicates(clustered, clustered.columns).select(
        restore_null_id("doc").alias("doc_id"),
        lower(lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        restore_null_id("first.doc").alias("component_id"),
        ((col("first") == struct(*ROW_KEY)) & (col("repeat") == 1)).alias("kept"),
        *ROW_KEY,
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the rows that `find_near_duplicates` marks as kept, preserving all columns."""
    return keep_documents(docs, find_near_duplicates(docs, shingle_words, max_distance))


def _find_cluster_representatives(
    fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Map `bits` to the smallest row key (`first`) in its cluster, omitting singleton clusters."""
    min_key = F.min("first").alias("first")
    by_fingerprint = fingerprints.withColumn("first", struct(*ROW_KEY)).groupBy("bits")
    distinct_fingerprints = materialize(
        by_fingerprint.agg(min_key, F.count("*").alias("rows"))
    )
    roots = connected_components(
        find_close_pairs(distinct_fingerprints.select("bits"), max_distance)
    )
    components = roots.toDF("bits", "root").union(
        roots.select("root", "root").distinct()
    )
    members = materialize(
        distinct_fingerprints.join(components, "bits", "left")
        .filter(isnotnull("root") | (col("rows") > 1))
        .select("bits", "first", coalesce("root", "bits").alias("root"))
    )
    representatives = materialize(members.groupBy("root").agg(min_key))
    return materialize(
        lookup_join(members.drop("first"), representatives, "root").drop("root")
    )


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's `ROW_KEY` and SimHash fingerprint (`bits`).

    A bit is set if it is set in the XXH64 of more than half of the shingles, including duplicates.
    Shingles are word n-grams with ASCII letters lowercased, joined by single spaces.
    """

    def fingerprint_texts(texts: pa.Array) -> Columns:
        fingerprints = (
            _compute_simhash(text, shingle_words) for text in texts.to_pylist()
        )
        return {"bits": np.fromiter(fingerprints, np.int64, len(texts))}

    return map_texts(select_keyed_texts(docs), fingerprint_texts, "bits long")


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = len(words) - shingle_size + 1
    for _ in range(0, num_shingles, _SHINGLE_BATCH_SIZE):
        chunk = np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return np.packbits(2 * bit_counts > num_shingles).view(np.int64)[0]


def find_close_pairs(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return edges `(a, b)` that connect all fingerprints within `max_distance` of each other.

    `fingerprints` must be materialized and have distinct `bits`. Transitively implied edges are
    omitted, so a cluster's edge count is roughly linear in its size rather than quadratic.
    """
    if not 0 <= max_distance < _FINE_GROUPS:
        raise ValueError(f"The distance must be from 0 to {_FINE_GROUPS - 1} bits")
    points = fingerprints.select("bits", embed_fingerprint(col("bits")).alias("point"))
    groups = choose_axis_group_count(fingerprints.count(), max_distance)
    cell_points = _assign_grid_cells(points, "point", grid_masks(groups, max_distance))
    hot_cells = materialize(
        cell_points.groupBy("cell").count().filter(col("count") > CROWDED_POINTS)
    )
    if not hot_cells.isEmpty():
        hot_points = materialize(
            lookup_join(cell_points, hot_cells, "cell", "semi").drop("cell").distinct()
        )
        reassigned = _assign_grid_cells(
            repartition_for_fanout(hot_points, "bits"),
            "bits",
            grid_masks(_FINE_GROUPS, max_distance),
        )
        cell_points = lookup_join(cell_points, hot_cells, "cell", "anti").unionByName(
            reassigned
        )

    def find_partition_edges(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_cell(batches):
            yield pa.record_batch(
                _find_spanning_edges(table, max_distance), names=["a", "b"]
            )

    sorted_points = cell_points.repartition("cell").sortWithinPartitions("cell", "bits")
    return sorted_points.mapInArrow(find_partition_edges, "a long, b long")


def embed_fingerprint(bits: Column) -> Column:
    """Encode each segment's popcount in unary, so Manhattan distance is the popcount of an XOR."""
    low = bits.bitwiseAND(_LOW_BITS_MASK)
    high = shiftrightunsigned(bits, 1).bitwiseAND(_LOW_BITS_MASK)
    return low.bitwiseOR(high).bitwiseOR(shiftleft(low.bitwiseAND(high), 1))


def choose_axis_group_count(num_points: int, max_distance: int) -> int:
    """Return the number of axis groups that minimizes the estimated cost for `num_points` points.

    Any group count finds all close pairs. More groups mean more grids with fewer points per cell.
    """

    def estimate_cost(groups: int) -> float:
        points_per_cell = num_points * _EQUAL_POPCOUNT_PROBABILITY ** (
            _SEGMENTS * (1 - max_distance / groups)
        )
        return math.comb(groups, max_distance) * (
            _COMPARISONS_PER_ROW + points_per_cell
        )

    return min(range(max_distance + 1, _SEGMENTS + 1), key=estimate_cost)


def grid_masks(groups: int, max_distance: int) -> list[int]:
    """Return one signed 64-bit mask per grid, selecting the bits that determine a point's cell."""
    group_masks = [
        sum(3 << 2 * axis for axis in range(g, _SEGMENTS, groups))
        for g in range(groups)
    ]
    masks = [
        sum(selected) for selected in combinations(group_masks, groups - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _assign_grid_cells(
    points: DataFrame, coordinates_col: str, masks: list[int]
) -> DataFrame:
    """Explode each point into one row per grid, with its `cell` in that grid."""
    coordinates = col(coordinates_col)
    cells = transform(
        lit(masks), lambda mask: xxhash64(mask, mask.bitwiseAND(coordinates))
    )
    return points.withColumn("cell", explode(cells))


def _rebatch_by_cell(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by cell so that no cell is split across tables."""
    pending = None
    for batch in batches:
        table = pa.Table.from_batches(
            [*(pending.to_batches() if pending else []), batch]
        )
        cells = table["cell"].to_numpy()
        last_cell_start = np.searchsorted(cells, cells[-1])
        yield table.slice(0, last_cell_start)
        pending = table.slice(last_cell_start)
    if pending:
        yield pending


def _find_spanning_edges(table: pa.Table, max_distance: int) -> list[np.ndarray]:
    """Compare the points within each cell and link each to the root of its connected component."""
    cells = table["cell"].to_numpy()
    bits, points = (
        table[name].to_numpy().view(np.uint64) for name in ("bits", "point")
    )
    indices = left = np.arange(len(cells))
    verified_pairs = [np.empty((2, 0), np.int64)]
    for offset in count(1):
        left = left[left + offset < len(cells)]
        left = left[cells[left] == cells[left + offset]]
        if not len(left):
            break
        matches = left[
            np.bitwise_count(points[left] ^ points[left + offset]) <= max_distance
        ]
        matches = matches[
            np.bitwise_count(bits[matches] ^ bits[matches + offset]) <= max_distance
        ]
        verified_pairs.append(np.stack([matches, matches + offset]))

    pairs = np.hstack(verified_pairs)
    root = indices.copy()
    while (pairs := root[pairs[:, root[pairs[0]] != root[pairs[1]]]]).size:
        np.minimum.at(root, pairs.max(axis=0), pairs.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    is_non_root = root != indices
    return [bits[is_non_root].view(np.int64), bits[root[is_non_root]].view(np.int64)]
