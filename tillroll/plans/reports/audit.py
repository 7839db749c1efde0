"""Audit lines excluded from the reports: rejected lines, rejection reasons and guest lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    try_divide,
    when,
)

from tillroll.functions.columns import sum_if
from tillroll.functions.text import has_text
from tillroll.operators.counters import fill_missing_counts
from tillroll.operators.outcomes import REPORT_KEYS, compute_line_outcomes
from tillroll.schemas import LOCATION_COLUMNS
from tillroll.sources.tables import read_table, write_table
from tillroll.workspace import generate_unique_path


def summarize_run(raw_lines: DataFrame) -> DataFrame:
    """Count input lines, rejected lines and distinct keys per report in a single pass."""
    accepted_key = when(isnull("reason"), col("key")).alias("key")
    key_counts = (
        compute_line_outcomes(raw_lines).groupBy("report", accepted_key).count()
    )
    summary = key_counts.groupBy("report").agg(
        F.sum("count").alias("input_records"),
        sum_if(isnull("key"), "count").alias("filtered_rows"),
        count("key").alias("output_records"),
    )
    return fill_missing_counts(summary, "report", list(REPORT_KEYS))


def compute_guest_share(lines: DataFrame) -> DataFrame:
    """Return one row with the line count and the count and percentage lacking a customer ID."""
    counts = lines.agg(
        count("*").alias("total_lines"),
        count_if(~has_text("customer_id")).alias("anonymous_lines"),
    )
    percent = try_divide(100 * col("anonymous_lines"), "total_lines")
    return counts.withColumn("anonymous_pct", F.round(percent, 2))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records each report reads, rejects and writes in a run over the raw lines."""
    return summarize_run(read_table(spark, data_dir, "invoice_csv"))


def quarantine_rejected_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each report's rejected lines for correction, with their source location and reason."""
    raw_lines = read_table(spark, data_dir, "invoice_csv")
    outcomes = compute_line_outcomes(raw_lines, keep=[*LOCATION_COLUMNS, "line_text"])
    rejected = outcomes.filter(isnotnull("reason")).drop("key")
    output = output or generate_unique_path(spark, "rejected-lines")
    return write_table(rejected, output, partition_by=["report"]).drop("line_text")


def anonymous_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of guest invoice lines, which the customer ranking excludes."""
    return compute_guest_share(read_table(spark, data_dir, "invoice_lines"))
