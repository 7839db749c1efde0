"""Tests for lookup joins with a skewed join key."""

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from tests.helpers import assert_same_rows, create_df, get_physical_plan, collect_rows
from tillroll.operators import skew
from tillroll.operators.skew import lookup_join
from tillroll.workspace import materialize


@pytest.fixture
def rows(spark):
    """Return a DataFrame where a third of the rows share a hot key and a third have a null key."""
    bucket = col("id") % 3
    key = when(bucket == 0, 1).when(bucket == 1, col("id"))
    return spark.range(600, numPartitions=8).select(key.alias("key"))


@pytest.fixture
def lookup(spark):
    entries = [(1, "hot"), (1, "hot too"), (4, "cold"), (None, "unmatched")]
    return materialize(create_df(spark, entries, "key bigint, name string"))


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_plain_join(rows, lookup, how, as_if_large):
    assert_same_rows(
        lookup_join(rows, lookup, "key", how),
        collect_rows(rows.join(lookup, "key", how)),
    )


def test_salting_distributes_identical_rows_across_partitions(
    rows, lookup, as_if_large
):
    joined_df = lookup_join(rows, lookup, "key").select("name", spark_partition_id())
    assert (
        len({partition for name, partition in collect_rows(joined_df) if name == "hot"})
        >= 4
    )


def test_small_lookup_is_broadcast_without_shuffle(rows, lookup):
    plan = get_physical_plan(lookup_join(rows, lookup, "key"))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_lookup_with_large_uncompressed_size_is_not_broadcast(spark, rows, monkeypatch):
    monkeypatch.setattr(skew, "UNPACKED_BYTES", 500_000)
    wide_df = materialize(
        spark.range(2, 1000).toDF("key").withColumn("name", lit("x" * 1000))
    )
    assert "BroadcastHashJoin" not in get_physical_plan(
        lookup_join(rows, wide_df, "key")
    )
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup_join(rows, wide_df.drop("name"), "key")
    )
