"""Audit the invoice number sequence. Gaps indicate sales missing from every report."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    regexp_extract,
    shiftright,
    when,
)

from tillroll.sources.tables import read_table
from tillroll.workspace import materialize

# Invoice numbers have at most 18 digits (60 bits). Runs are merged within blocks that widen by
# _BITS_PER_PASS bits per pass, so a task processes at most two runs from each of 2**15 sub-blocks.
_NUMBER_BITS = 60
_BITS_PER_PASS = 15


def find_consecutive_runs(lines: DataFrame) -> DataFrame:
    """Return each run of consecutive invoice numbers with its line count and following gap size.

    Invoices and credit notes share one sequence. Values that do not match an optional `C`
    followed by 1 to 18 digits are ignored.
    """
    digits = regexp_extract("invoice_no", r"\AC?([0-9]{1,18})\z", 1)
    received_cols = {
        "first_received_at": col("received_at"),
        "last_received_at": col("received_at"),
    }
    invoices = lines.withColumns({"line_count": lit(1), **received_cols}).groupBy(
        "invoice_no"
    )
    number_stats = (
        invoices.agg(*_run_aggregates())
        .groupBy(digits.try_cast("bigint").alias("first_number"))
        .agg(*_run_aggregates())
        .filter(isnotnull("first_number"))
    )
    partial_runs = number_stats.withColumns(
        {"last_number": col("first_number"), "next": lit(None)}
    )
    completed_runs = []
    for block_bits in range(_BITS_PER_PASS, _NUMBER_BITS + 1, _BITS_PER_PASS):
        runs = materialize(_merge_adjacent_runs(partial_runs, block_bits))
        completed_runs.append(runs.filter(~col("at_edge")))
        partial_runs = runs.filter("at_edge")
    return reduce(DataFrame.unionByName, completed_runs, partial_runs).select(
        "first_number",
        "last_number",
        (col("next") - col("last_number") - 1).alias("missing_after"),
        "line_count",
        *received_cols,
    )


def _merge_adjacent_runs(partial_runs: DataFrame, block_bits: int) -> DataFrame:
    """Merge adjacent runs within each block and record the `next` invoice number where known.

    Only a block's first and last runs are flagged `at_edge`, as only they can depend on other
    blocks.
    """
    block_window = Window.partitionBy("block").orderBy("first_number")
    is_adjacent = (
        lag("last_number").over(block_window).eqNullSafe(col("first_number") - 1)
    )
    next_number = coalesce("next", lead("first_number").over(block_window))
    neighbours = lag("first_number").over(block_window), lead("first_number").over(
        block_window
    )
    return (
        partial_runs.withColumn("block", shiftright("first_number", block_bits))
        .withColumns(
            {"start": when(~is_adjacent, col("first_number")), "next": next_number}
        )
        .withColumn("first_number", F.max("start").over(block_window))
        .groupBy("block", "first_number")
        .agg(
            F.max("last_number").alias("last_number"),
            max_by("next", "last_number").alias("next"),
            *_run_aggregates(),
        )
        .withColumn("at_edge", neighbours[0].isNull() | neighbours[1].isNull())
    )


def _run_aggregates() -> list[Column]:
    return [
        F.sum("line_count").alias("line_count"),
        F.min("first_received_at").alias("first_received_at"),
        F.max("last_received_at").alias("last_received_at"),
    ]


def missing_invoice_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ranges of consecutive invoice numbers and the gaps between them."""
    return find_consecutive_runs(read_table(spark, data_dir, "invoice_lines"))
