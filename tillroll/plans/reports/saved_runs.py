"""Build rankings from totals saved by earlier runs. A run is identified by report and period."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    lag,
    lead,
    posexplode,
    spark_partition_id,
    when,
)

from tillroll import folders
from tillroll.operators.ordering import with_row_number, with_rank
from tillroll.operators.skew import lookup_join
from tillroll.sources import tsv
from tillroll.sources.tables import read_table
from tillroll.workspace import materialize, generate_unique_path

RUN_KEYS = ("report", "period_start")


def publish_run_rankings(saved_totals: DataFrame, output: str) -> DataFrame:
    """Publish each run's totals to its own folder in descending order, without re-aggregating."""
    folders.require_absent(saved_totals.sparkSession, output)
    # Break ties by source partition ID so heavily duplicated rows can be split across partitions.
    salted = saved_totals.withColumn("source", spark_partition_id())
    ranked = with_row_number(salted, [desc("total"), "key", "source"], groups=RUN_KEYS)
    ranked = ranked.select(*RUN_KEYS, "key", "total", "position")
    tsv.write_report(ranked, output, ["position"], folders_by=RUN_KEYS)
    return ranked.select(*RUN_KEYS, "position", "key", "total")


def compare_runs(saved_totals: DataFrame) -> DataFrame:
    """Compare each key's total and rank with those in the report's previous run.

    Ties share a rank. Total and rank are null for a run in which the key is absent.
    """
    exact_sum = F.sum(col("total").cast("decimal(38, 0)"))
    totals = materialize(
        saved_totals.groupBy(*RUN_KEYS, "key").agg(exact_sum.alias("total"))
    )
    period_window = Window.partitionBy("report").orderBy("period_start")
    runs = totals.select(*RUN_KEYS).distinct()
    adjacent_runs = runs.select(
        *RUN_KEYS,
        lag("period_start").over(period_window).isNotNull().alias("has_previous"),
        lead("period_start").over(period_window).alias("next_start"),
    )
    ranked = lookup_join(
        with_rank(totals, "total", "key", RUN_KEYS),
        materialize(adjacent_runs),
        RUN_KEYS,
    )

    # Emit each total twice: as the current value for its run and the previous value for the next.
    periods = array(when(col("has_previous"), col("period_start")), "next_start")
    exploded = ranked.select(
        "report",
        "key",
        "rank",
        col("total").try_cast("bigint").alias("total"),
        posexplode(periods).alias("age", "period_start"),
    )
    agg_exprs = [
        F.max(when(col("age") == run_offset, col(metric))).alias(prefix + metric)
        for run_offset, prefix in enumerate(["", "previous_"])
        for metric in ("total", "rank")
    ]
    return (
        exploded.filter(col("period_start").isNotNull())
        .groupBy(*RUN_KEYS, "key")
        .agg(*agg_exprs)
    )


def scan_totals_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the saved totals files, skipping malformed lines."""
    return tsv.read_saved_runs(spark, tsv.unpack_saved_runs(spark, data_dir))


def rank_saved_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the ranking of every saved run without rereading the invoice lines."""
    output = output or generate_unique_path(spark, "saved-rankings")
    return publish_run_rankings(scan_totals_tsv(spark, data_dir), output)


def ranking_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rank changes between consecutive saved runs, including added and removed keys."""
    return compare_runs(tsv.parse_totals(read_table(spark, data_dir, "totals_tsv")))
