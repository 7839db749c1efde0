"""Tests that task count, not task size, scales with input and that jobs avoid extra shuffles."""

import re
from datetime import UTC, datetime
from urllib.parse import unquote

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_distinct,
    spark_partition_id,
    when,
)

from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    line,
    collect_rows,
    write_source_table,
)
from tillroll.models import anomalies, categories, demand, recommendations
from tillroll.operators import graphs, skew
from tillroll.plans.maintenance import compaction
from tillroll.plans.quality import profile
from tillroll.plans.revenue import summaries
from tillroll.sources.store import Store
from tillroll.sources.tables import read_table
from tillroll.streaming import ingest
from tillroll.workspace import materialize


@pytest.fixture
def sales(tmp_path) -> str:
    """Write a table of 1,000 invoice lines, 300 of which duplicate the first line."""
    rows = [
        line(
            invoice_no=str(i // 4),
            stock_code=f"P{i % 30}",
            description=f"{('RED', 'BLUE')[i % 2]} {('MUG', 'BOWL', 'TRAY')[i % 3]}",
            units=1 + i % 7,
            invoice_date=f"{7 + i // 4 % 4}/5/2023 9:00",
            customer_id=(None, "", "7")[i // 8 % 3],
        )
        for i in range(700)
    ]
    return write_source_table(tmp_path, "invoice_lines", rows + rows[:1] * 300)


@pytest.fixture
def plans(monkeypatch) -> list[str]:
    """Capture the physical plan of each subsequent Parquet write."""
    captured_plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        captured_plans.append(
            writer._df._jdf.queryExecution().executedPlan().toString()
        )
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return captured_plans


def get_shuffle_partition_counts(plans: list[str], *keys: str) -> list[int]:
    """Return the partition count of each hash shuffle whose keys include all of `keys`."""
    exchanges = re.findall(
        r"Exchange hashpartitioning\((.*), (\d+)\)", "\n".join(plans)
    )
    return [
        int(count)
        for exprs, count in exchanges
        if all(f"{key}#" in exprs for key in keys)
    ]


def test_aggregation_scales_partitions_and_preaggregates_hot_key(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 100)
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 1.0)
    key = when(col("id") % 2 == 0, col("id")).alias("key")
    skewed_df = spark.range(2000, numPartitions=20).select(key)

    def summarize_keys(df):
        tagged_df = df.withColumn("task", spark_partition_id())
        return tagged_df.groupBy("key").agg(F.count("*"), collect_set("task"))

    key_stats = {
        row[0]: row[1:]
        for row in collect_rows(
            skew.aggregate_by_partition(skewed_df, ["key"], summarize_keys)
        )
    }
    count, partition_ids = key_stats.pop(None)
    assert count == 1000 and len(partition_ids) == 20
    assert [count for count, _ in key_stats.values()] == [1] * 1000
    assert len({partition_id for _, (partition_id,) in key_stats.values()}) == 20


def test_large_join_exceeds_default_shuffle_partitions(
    spark, monkeypatch, plans, as_if_large
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 25)
    joined_df = skew.lookup_join(
        spark.range(1000), materialize(spark.range(0, 2000, 2)), "id"
    )
    assert_same_rows(materialize(joined_df), [(i,) for i in range(0, 1000, 2)])
    assert get_shuffle_partition_counts(plans[-1:], "id") == [20, 20]


def test_categorization_shuffles_purchases_not_tokens(spark, sales, monkeypatch, plans):
    expected = collect_rows(categories.product_categories(spark, sales))
    assert not get_shuffle_partition_counts(plans, "basket", "word")
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 50)
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 1.0)
    assert_same_rows(categories.product_categories(spark, sales), expected)
    assert max(get_shuffle_partition_counts(plans, "basket")) == 700 * 2 / 50


def test_streaming_dedup_shuffles_once_and_splits_large_daily_files(
    spark, sales, monkeypatch, plans
):
    monkeypatch.setattr(ingest, "_LINES_PER_FILE", 50)
    result = ingest.stream_drop_repeated_lines(spark, sales)
    assert_matches_sql(result, ingest.stream_drop_repeated_lines, sales)
    assert (
        len(
            get_shuffle_partition_counts(
                [plan for plan in plans if "line_hash#" in plan]
            )
        )
        == 1
    )
    assert len(result.inputFiles()) >= 8


def test_streaming_dedup_handles_duplicates_exceeding_rows_per_task(
    spark, sales, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 200)
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 1.0)
    result = ingest.stream_drop_repeated_lines(spark, sales)
    assert_matches_sql(result, ingest.stream_drop_repeated_lines, sales)


def test_top_k_prunes_candidates_per_tile_with_stable_tie_breaking(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "_TILE_PRODUCTS", 300)
    rng = np.random.default_rng(1)
    user_factors, item_factors = (
        rng.integers(-1, 2, (n, 16)).astype(float) for n in (12, 1000)
    )
    scores = user_factors @ item_factors.T
    purchased = [
        (customer, int(row.argmax()) + 1) for customer, row in enumerate(scores)
    ]
    expected = [
        (customer, int(index) + 1, rank)
        for customer, row in enumerate(scores)
        for rank, index in enumerate(np.argsort(-row, kind="stable")[1:4], start=1)
    ]
    candidate_counts = []
    original_score_fn = recommendations._scores

    def score_and_count(*args):
        candidates_df = materialize(original_score_fn(*args))
        candidate_counts.append(candidates_df.count())
        return candidates_df

    monkeypatch.setattr(recommendations, "_scores", score_and_count)
    products = [
        (index + 1, vector, 0.0) for index, vector in enumerate(item_factors.tolist())
    ]
    result = recommendations.recommend_top_k(
        create_df(
            spark,
            enumerate(user_factors.tolist()),
            "customer long, tastes array<double>",
        ),
        create_df(spark, products, "position long, traits array<double>, bonus double"),
        create_df(spark, purchased, "customer long, position long"),
        offers=3,
    )
    assert_same_rows(result.drop("score"), expected)
    assert sum(candidate_counts) <= 3 * len(expected)


def test_invoice_scoring_scales_partitions_with_row_count(
    spark, sales, monkeypatch, plans
):
    expected = collect_rows(anomalies.unusual_invoices(spark, sales))
    plans.clear()
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 50)
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    assert_same_rows(anomalies.unusual_invoices(spark, sales), expected)
    assert max(get_shuffle_partition_counts(plans, "invoice_no")) == 20
    assert max(get_shuffle_partition_counts(plans, "product")) == 10


def test_page_rank_does_not_reshuffle_cached_edges(spark, plans):
    ring_df = create_df(
        spark, [(i, (i + 1) % 40, 1) for i in range(40)], "a long, b long, weight long"
    )
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set(
        "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism + 3
    )
    try:
        scores_df = graphs.page_rank(materialize(ring_df), steps=2)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
    assert_same_rows(scores_df, [(i, 2, 1 / 40) for i in range(40)])
    assert "InMemoryTableScan" in plans[-1]
    assert not re.search(
        r"Exchange hash.*\n(.*Filter.*\n)?.*InMemoryTableScan", plans[-1]
    )


@pytest.fixture
def daily_files(spark, tmp_path) -> Store:
    """Store one month as twelve equal-sized files, under a path that requires URI encoding."""
    rows = [
        line(received_at=datetime(2023, 1, 1 + i % 12, tzinfo=UTC)) for i in range(120)
    ]
    store = Store(spark, f"{tmp_path}/50% off")
    lines = read_table(
        spark, write_source_table(tmp_path, "invoice_lines", rows), "invoice_lines"
    )
    compaction.store_by_arrival_day(store, lines)
    return store


def test_compaction_writes_evenly_sized_files_without_shuffle_or_sort(
    daily_files, tmp_path, plans
):
    target_bytes = (
        sum(file.stat().st_size for file in tmp_path.rglob("part-*")) // 3 + 1
    )
    assert compaction.compact(daily_files, compaction.INVOICE_TABLE, target_bytes) == 1
    rewrite_plans = [plan for plan in plans if "stock_code#" in plan]
    assert rewrite_plans and not re.search("Exchange|Sort", "".join(rewrite_plans))
    per_file = (
        daily_files.read(compaction.INVOICE_TABLE)
        .groupBy("_metadata.file_path")
        .count()
    )
    assert [count for _, count in collect_rows(per_file)] == [40, 40, 40]


def test_partial_compaction_failure_leaves_table_unchanged(daily_files):
    table = compaction.INVOICE_TABLE
    files_before = sorted(daily_files.read(table).inputFiles())
    paths = [unquote(uri) for uri in files_before]
    with pytest.raises(AnalysisException):
        daily_files.merge_files(table, [paths[:6], [f"{paths[6]}.missing"]])
    assert sorted(daily_files.read(table).inputFiles()) == files_before
    assert compaction.compact(daily_files, table) == 1
    assert daily_files.read(table).count() == 120


def test_writes_one_file_per_day_across_multiple_shuffles(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(compaction, "_PARTITIONS_PER_SHUFFLE", 4)
    rows = [
        line(received_at=datetime(2023, 1, 1 + i % 12, tzinfo=UTC)) for i in range(24)
    ]
    store = Store(spark, str(tmp_path))
    compaction.store_by_arrival_day(store, create_df(spark, rows, "invoice_lines"))
    per_file = store.read(compaction.INVOICE_TABLE).groupBy("_metadata.file_path")
    counts = collect_rows(per_file.agg(F.count("*"), count_distinct("received_at")))
    assert [row[1:] for row in counts] == [(2, 1)] * 12


def test_forecast_shuffles_once_and_scales_partitions_with_row_count(
    spark, sales, monkeypatch, plans
):
    expected = collect_rows(demand.product_demand_forecast(spark, sales))
    assert len(get_shuffle_partition_counts(plans, "stock_code")) == 1
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 50)
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 1.0)
    actual = collect_rows(demand.product_demand_forecast(spark, sales))
    assert sorted(actual) == [
        (*r[:2], pytest.approx(r[2]), r[3]) for r in sorted(expected)
    ]
    assert max(get_shuffle_partition_counts(plans, "stock_code")) == 20


def test_invoice_summary_scales_partitions_with_row_count(
    spark, sales, monkeypatch, plans
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 50)
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 1.0)
    assert_matches_sql(
        summaries.invoice_summary(spark, sales), summaries.invoice_summary, sales
    )
    assert max(get_shuffle_partition_counts(plans, "invoice_no")) == 20


def test_duplicate_counting_scales_partitions_with_row_count(
    spark, sales, monkeypatch, plans
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 50)
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 1.0)
    result = materialize(profile.repeated_line_impact(spark, sales))
    assert_matches_sql(result, profile.repeated_line_impact, sales)
    assert max(get_shuffle_partition_counts(plans, "invoice_no")) == 20
