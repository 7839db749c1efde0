"""Tests for exact and near deduplication."""

import random
from itertools import combinations, product

import pytest
from pyspark.sql.functions import bit_count, col

from tests.helpers import assert_same_rows, concurrent, create_df, collect_rows
from tests.llm import brute_force
from tests.llm.corpus import documents, make_edge_case_documents, generate_text
from tillroll.llm import exact_dedup, simhash
from tillroll.llm.documents import ROW_KEY
from tillroll.operators.graphs import connected_components
from tillroll.workspace import materialize


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


@concurrent
def test_distinct_texts_with_shared_blocks_are_not_duplicates(spark):
    texts = [
        "".join(letters)
        for length in range(7)
        for letters in product("ab", repeat=length)
    ]
    rows = list(enumerate(texts + texts[::3]))
    result_df = exact_dedup.find_exact_duplicates(documents(spark, rows), block_bytes=2)
    assert_same_rows(result_df.drop(*ROW_KEY), brute_force.exact_duplicate_groups(rows))


def test_exact_dedup_handles_skewed_duplicate_group(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(exact_dedup, "SAMPLE_FRACTION", 0.5)
    rows = [
        (i, generate_text(i if i % 3 else 0, 250)) for i in range(90)
    ] + make_edge_case_documents()[:16]
    result_df = exact_dedup.find_exact_duplicates(documents(spark, rows))
    assert_same_rows(result_df.drop(*ROW_KEY), brute_force.exact_duplicate_groups(rows))


@concurrent
@pytest.mark.parametrize(
    "drop", [exact_dedup.drop_exact_duplicates, simhash.drop_near_duplicates]
)
def test_keeps_one_row_when_smallest_id_is_tied(spark, drop):
    docs = documents(
        spark, [(1, "a b", "y"), (1, "a b", "x"), (2, "a  b", "w"), (None, "c", "w")]
    )
    deduplicated_df = drop(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id", "text", "source"),
        [(1, "a b", "x"), (None, "c", "w")],
    )


@pytest.mark.parametrize("points", [0, 10**6, 10**10])
def test_any_three_changed_segments_leave_one_grid_unaffected(points):
    masks = simhash.grid_masks(simhash.choose_axis_group_count(points, 3), 3)
    for segments in combinations(range(32), 3):
        changed_bits = sum(3 << 2 * segment for segment in segments)
        assert any(not mask & changed_bits for mask in masks)


@concurrent
def test_embedding_distance_equals_manhattan_distance_of_bit_counts(spark):
    rng = random.Random(1)
    pairs = [(rng.getrandbits(64), rng.getrandbits(64)) for _ in range(50)]

    def count_segment_bits(bits: int) -> list[int]:
        return [(bits >> shift & 3).bit_count() for shift in range(0, 64, 2)]

    pairs_df = create_df(
        spark, [tuple(map(signed, pair)) for pair in pairs], "a long, b long"
    )
    distance = bit_count(
        simhash.embed_fingerprint(col("a")).bitwiseXOR(
            simhash.embed_fingerprint(col("b"))
        )
    )
    expected = [
        (sum(abs(x - y) for x, y in zip(count_segment_bits(a), count_segment_bits(b))),)
        for a, b in pairs
    ]
    assert collect_rows(pairs_df.select(distance)) == expected


@concurrent
def test_dense_cluster_edge_count_is_linear_in_size(spark):
    fingerprints_df = materialize(spark.range(1024).toDF("bits"))
    edges_df = materialize(simhash.find_close_pairs(fingerprints_df))
    assert edges_df.count() <= 1024 * len(
        simhash.grid_masks(simhash.choose_axis_group_count(1024, 3), 3)
    )
    assert_same_rows(
        connected_components(edges_df), [(bits, 0) for bits in range(1, 1024)]
    )


@pytest.mark.parametrize("distance", [1, 3])
def test_refining_dense_cells_preserves_connected_components(
    spark, as_if_large, monkeypatch, distance
):
    monkeypatch.setattr(simhash, "CROWDED_POINTS", 12)
    rng = random.Random(2)
    values = set()
    for centre in (rng.getrandbits(64) for _ in range(8)):
        flippable_bits = rng.sample(range(64), rng.choice([8, 30]))
        for _ in range(50):
            values.add(
                centre
                ^ sum(1 << bit for bit in rng.sample(flippable_bits, rng.randint(0, 5)))
            )
    roots = brute_force.components(list(values), distance)
    min_by_root = {
        root: min(signed(v) for v in values if roots[v] == root)
        for root in roots.values()
    }
    expected = [(signed(value), min_by_root[roots[value]]) for value in values]

    fingerprints_df = materialize(
        create_df(spark, [(signed(value),) for value in values], "bits long")
    )
    components_df = connected_components(
        simhash.find_close_pairs(fingerprints_df, distance)
    )
    assert_same_rows(
        components_df, [(node, root) for node, root in expected if node != root]
    )
