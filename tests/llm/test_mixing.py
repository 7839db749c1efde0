"""Tests for source mixing: targets, epochs and weighted sampling."""

import pytest
from pyspark.sql.functions import col, get, lit, pmod

from tests.helpers import assert_same_rows, concurrent, get_physical_plan, collect_rows
from tests.llm.corpus import documents, make_edge_case_documents
from tillroll.llm.mixing import mix_sources, plan_mix
from tillroll.workspace import materialize


@concurrent
def test_redistributes_excess_until_no_source_exceeds_max_epochs(spark):
    sizes = {"a": 10, "b": 30, "c": 100, "unlisted": 20}
    rows = [
        (i, "word " * size, source) for i, (source, size) in enumerate(sizes.items())
    ]
    plan = plan_mix(
        documents(spark, rows), {"a": 2, "b": 1, "c": 1}, budget=1.0, max_epochs=2
    )
    # The 160-word budget splits 80/40/40. Redistributing a's excess gives b 70, so b is capped too.
    expected = [("a", 20.0, 2), ("b", 60.0, 2), ("c", 80.0, 1), ("unlisted", 0.0, 0)]
    assert_same_rows(plan.select("source", "target", "copies"), expected)


@concurrent
def test_higher_weight_documents_are_sampled_more_often(spark):
    weights = lit([9.0, 1.0, 0.0, float("nan"), None]).cast("array<double>")
    docs = documents(spark, [(i, "one word") for i in range(5000)])
    docs = docs.withColumn("weight", get(weights, (col("doc_id") % 5).cast("int")))
    plan = plan_mix(docs, [1], budget=0.04, quality="weight")
    counts = dict(collect_rows(plan.groupBy(col("doc_id") % 5).sum("copies")))
    assert (
        counts[0] + counts[1] == sum(counts.values()) == 200 and 10 <= counts[1] <= 35
    )


def test_mix_depends_on_seed_but_not_partitioning(spark, as_if_large):
    docs = documents(
        spark,
        make_edge_case_documents() + [(100 + i, "a b c", "hot") for i in range(300)],
    )
    plan = collect_rows(plan_mix(docs, [1], budget=0.05))
    assert_same_rows(plan_mix(docs.orderBy("text").coalesce(1), [1], budget=0.05), plan)
    assert set(collect_rows(plan_mix(docs, [1], budget=0.05, seed=1))) != set(plan)


@concurrent
def test_mix_repeats_each_row_once_per_sampled_epoch(spark):
    docs = documents(spark, [(1, "a b"), (1, "a b"), (2, "c"), (3, None)])
    mixed = mix_sources(
        docs.withColumn("epoch", lit("old")), [1], budget=2, max_epochs=2
    )
    assert mixed.columns == [*docs.columns, "epoch"]
    assert_same_rows(
        mixed.select("doc_id", "epoch"), [(i, e) for i in (1, 1, 2) for e in (1, 2)]
    )


@concurrent
@pytest.mark.parametrize("quality", [None, "weight"])
@pytest.mark.parametrize(
    "odd_rows", [[], make_edge_case_documents()], ids=["plain", "odd"]
)
def test_mix_matches_plan(spark, quality, odd_rows):
    rows = [
        (100 + i, "a 1 " * (i % 700), ["hot", "hot", "web", None][i % 4])
        for i in range(900)
    ]
    weights = lit([9.0, 1.0, 0.0, float("nan"), None]).cast("array<double>")
    docs = documents(spark, rows + odd_rows)
    docs = docs.withColumn("weight", get(weights, pmod("doc_id", lit(5)).cast("int")))
    settings = {
        "weights": (3, 1, 2),
        "budget": 1.1,
        "max_epochs": 2,
        "quality": quality,
        "seed": 7,
    }
    plan = collect_rows(plan_mix(docs, **settings).select("doc_id", "source", "copies"))
    assert {copies for *_, copies in plan} == {0, 1, 2}
    expected = [
        (i, source, epoch + 1) for i, source, copies in plan for epoch in range(copies)
    ]
    assert_same_rows(
        mix_sources(docs, **settings).select("doc_id", "source", "epoch"), expected
    )


@concurrent
def test_mixing_does_not_shuffle_text(spark):
    docs = materialize(documents(spark, [(i, "a b c") for i in range(100)]))
    plan = get_physical_plan(mix_sources(docs, [1], budget=0.5))
    assert "hashpartitioning" not in plan and plan.count(") ArrowEvalPython") == 1


@concurrent
@pytest.mark.parametrize("weights", [[], [1, -1]])
def test_rejects_empty_or_negative_weights(spark, weights):
    with pytest.raises(ValueError, match="weight"):
        plan_mix(documents(spark, []), weights)
