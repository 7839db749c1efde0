"""Tests for Bloom filter joins with lookup tables that are too large to broadcast."""

import pytest
from pyspark.sql.functions import col, lit, when

import corpus_pipeline
from tests.helpers import (
    assert_same_rows,
    create_df,
    large_data_paths,
    get_physical_plan,
    collect_rows,
)
from tillroll.llm import sieve
from tillroll.llm.sieve import bloom_filter_join, split_by_bloom_filter
from tillroll.workspace import materialize


@pytest.fixture
def rows(spark):
    """Return skewed rows: a third are identical, and another third have a null join key."""
    bucket = col("id") % 3
    key = when(bucket == 0, 1).when(bucket == 1, col("id"))
    return spark.range(600, numPartitions=4).select(
        key.alias("key"), lit("kept").alias("text")
    )


@pytest.fixture(scope="module")
def lookup(spark):
    entries = [
        (1, "hot"),
        (1, "hot too"),
        (None, "unmatched"),
        *[(i, "cold") for i in range(200)],
    ]
    return materialize(create_df(spark, entries, "key bigint, name string"))


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_false_positives_do_not_change_join_result(
    rows, lookup, how, as_if_large, monkeypatch
):
    monkeypatch.setattr(sieve, "MAX_BLOCKS", 2)
    joined = bloom_filter_join(rows, lookup, "key", how)
    expected = rows.join(lookup, "key", how)
    assert joined.dtypes == expected.dtypes
    assert_same_rows(joined, collect_rows(expected))


def test_oversized_lookup_falls_back_to_regular_join(
    rows, lookup, as_if_large, monkeypatch
):
    monkeypatch.setattr(sieve, "MAX_BLOCKS", 1)
    expected = collect_rows(rows.join(lookup, "key", "left"))
    assert_same_rows(bloom_filter_join(rows, lookup, "key", "left"), expected)


def test_nearly_all_unmatched_rows_skip_the_shuffle(spark):
    lookup = materialize(spark.range(32_000))
    candidates, unmatched = split_by_bloom_filter(
        spark.range(232_000), lookup, ["id"], blocks=1000
    )
    assert candidates.filter("id < 32000").count() == 32_000
    assert unmatched.count() > 0.998 * 200_000
    assert "hashpartitioning" not in get_physical_plan(unmatched)


def test_rejects_mismatched_join_key_types(rows, lookup):
    with pytest.raises(ValueError, match="same types"):
        bloom_filter_join(rows.withColumn("key", col("key").cast("int")), lookup, "key")


def test_pipeline_returns_same_mix_without_broadcasting_lookups(spark, corpora):
    expected = collect_rows(corpus_pipeline.run_pipeline(spark, corpora["odd"]))
    with large_data_paths(spark):
        assert_same_rows(corpus_pipeline.run_pipeline(spark, corpora["odd"]), expected)
