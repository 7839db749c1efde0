"""Tests of word- and byte-level deduplication and maximal repeats against brute force."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import (
    assert_same_rows,
    concurrent,
    create_df,
    get_physical_plan,
    collect_rows,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    replace_words,
    make_edge_case_documents,
    generate_text,
)
from tillroll.llm import anchors, packed_shuffle, passages
from tillroll.llm.substring_dedup import compact_paths, remove_repeated_words
from tillroll.llm.suffix_array import (
    DIVERSE,
    build_enhanced_suffix_array,
    iter_maximal_intervals,
)
from tillroll.llm.suffix_dedup import find_maximal_repeats, remove_repeated_bytes

DEDUP_IMPLEMENTATIONS = [
    (remove_repeated_words, brute_force.repeated_word_runs),
    (remove_repeated_bytes, brute_force.repeated_byte_runs),
]


def assert_matches_brute_force(spark, dedup_fn, reference_fn, rows, window):
    actual = [
        (
            doc_id,
            size,
            sum(s["stop"] - s["start"] for s in spans),
            brute_force.sha256(text),
        )
        for doc_id, size, spans, text in collect_rows(
            dedup_fn(documents(spark, rows), window)
        )
    ]
    assert_same_rows(
        actual, [(*row[:3], row[-1]) for row in reference_fn(rows, window)]
    )


def generate_repetitive_texts(num_texts: int, word_limit: int) -> list[tuple]:
    """Generate texts from a two-word vocabulary so that short repeats often branch and overlap."""
    rng = random.Random(0)
    lengths = [rng.randrange(word_limit) for _ in range(num_texts)]
    return [
        (rng.randrange(num_texts), " ".join(rng.choices("ab", k=n))) for n in lengths
    ]


@concurrent
@pytest.mark.parametrize("window", [1, 9, 20])
@pytest.mark.parametrize(("remove", "expect"), DEDUP_IMPLEMENTATIONS)
def test_branching_repeats_are_removed_exactly(spark, remove, expect, window):
    assert_matches_brute_force(
        spark, remove, expect, generate_repetitive_texts(60, 90), window
    )


@pytest.mark.parametrize(("remove", "expect"), DEDUP_IMPLEMENTATIONS)
def test_sharding_frequent_text_does_not_change_result(
    spark, as_if_large, monkeypatch, remove, expect
):
    monkeypatch.setattr(anchors, "BUCKET_ANCHORS", 500)
    monkeypatch.setattr(packed_shuffle, "FAN_OUT", 2)
    monkeypatch.setattr(anchors, "SAMPLE_FRACTION", 0.3)
    monkeypatch.setattr(passages, "SHARD_BYTES", 8000)
    shared = generate_text(7, 120)
    rows = [
        (i, f"{generate_text(i % 30, 4)} {shared} {generate_text(i % 20, 4)}")
        for i in range(50)
    ]
    rows += [(100 + i, replace_words(shared, 7 * i % 120)) for i in range(20)]
    assert_matches_brute_force(
        spark, remove, expect, rows + make_edge_case_documents()[:21], 50
    )


@concurrent
def test_repeats_shorter_than_window_are_kept(spark):
    rows = [
        (1, "a b c d e f"),
        (2, "x a b c y"),
        (3, "z\tb  c d e\nz"),
        (4, "p q r s p q r s"),
    ]
    assert sorted(
        collect_rows(remove_repeated_words(documents(spark, rows), window=4))
    ) == [
        (1, 6, [], "a b c d e f"),
        (2, 5, [], "x a b c y"),
        (3, 6, [{"start": 1, "stop": 5}], "z z"),
        (4, 8, [], "p q r s p q r s"),
    ]


@concurrent
def test_byte_repeat_does_not_span_documents_but_may_split_a_character(spark):
    rows = [(1, "abc"), (2, "def"), (3, "bcde"), (4, "xyzé"), (5, "xyzè!")]
    deduped = remove_repeated_bytes(documents(spark, rows), min_bytes=4)
    text_by_id = dict(collect_rows(deduped.select("doc_id", "text")))
    assert (text_by_id[3], text_by_id[5]) == (b"bcde", b"\xa8!")


@concurrent
def test_paths_are_compacted_between_branch_points(spark):
    walks = {1: [10, 11, 12, 13, 14], 2: [10, 11, 12, 20], 3: [13, 14]}
    rows = [
        (e, 2 * i, 2 * i + 2, edge)
        for e, walk in walks.items()
        for i, edge in enumerate(walk)
    ]
    unitigs = compact_paths(
        create_df(spark, rows, "entry long, start int, stop int, label long")
    )
    expected = [
        (1, 0, 6, 10),
        (1, 6, 10, 13),
        (2, 0, 6, 10),
        (2, 6, 8, 20),
        (3, 0, 4, 13),
    ]
    assert_same_rows(unitigs, expected)


def test_corpus_is_shuffled_once(spark, small_tables):
    deduped = remove_repeated_bytes(
        spark.read.parquet(f"{small_tables}/documents.parquet")
    )
    deduped.collect()
    assert "ReusedExchange" in get_physical_plan(deduped)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.text("ab", max_size=25).map(str.encode), min_size=1, max_size=4),
    st.integers(1, 5),
)
def test_stack_scan_finds_every_maximal_repeat_with_all_occurrences(texts, min_length):
    suffix_array = build_enhanced_suffix_array(
        texts, [DIVERSE] * len(texts), min_length
    )
    positions = list(zip(suffix_array.text.tolist(), suffix_array.offset.tolist()))
    suffixes = [texts[text_id][offset:] for text_id, offset in positions]
    assert suffixes == sorted(suffixes)
    actual = {
        suffixes[repeat.first][: repeat.length]: set(
            positions[repeat.first : repeat.stop]
        )
        for repeat in iter_maximal_intervals(
            suffix_array, np.arange(len(texts)), min_length
        )
    }
    assert actual == brute_force.maximal_repeats(texts, min_length)


@concurrent
def test_repeat_groups_are_maximal_across_shards(spark):
    texts = [text for _, text in generate_repetitive_texts(25, 30)]
    expected = [
        (brute_force.sha256(repeat), len(repeat), *position)
        for repeat, positions in brute_force.maximal_repeats(
            [t.encode() for t in texts], 16
        ).items()
        if len({text_id for text_id, _ in positions}) > 1
        for position in positions
    ]
    assert len(expected) > 100
    assert_same_rows(
        find_maximal_repeats(documents(spark, list(enumerate(texts))), 16), expected
    )


def test_repeat_too_frequent_for_one_shard_keeps_all_occurrences(spark, monkeypatch):
    monkeypatch.setattr(passages, "SHARD_BYTES", 3000)
    text = generate_text(1, 20)
    groups = find_maximal_repeats(documents(spark, [(i, text) for i in range(80)]))
    occurrences = groups.filter(groups["sha256"] == brute_force.sha256(text)).select(
        "doc_id", "start"
    )
    assert_same_rows(occurrences, [(i, 0) for i in range(80)])
