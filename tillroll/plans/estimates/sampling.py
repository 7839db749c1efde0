"""Weighted stratified sampling of invoice lines by country, for quick exploration."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    lit,
    row_number,
    sequence,
    xxhash64,
)

from tillroll.functions.columns import content_hash
from tillroll.functions.numbers import round_money
from tillroll.operators.admission import filter_valid_revenue_lines
from tillroll.operators.skew import lookup_join
from tillroll.schemas import LINE_COLUMNS
from tillroll.sources.tables import read_table, write_table
from tillroll.workspace import materialize, generate_unique_path


def sample_countries(lines: DataFrame, size: int, seed: int) -> DataFrame:
    """Uniformly sample `size` lines per country (all if there are fewer) and add a `weight` column.

    Lines are ranked by a hash of `seed`, their content and their index among exact duplicates, and
    the lowest hashes are selected. The sample is deterministic regardless of row order or layout.
    """
    revenue_lines = filter_valid_revenue_lines(lines).select(*LINE_COLUMNS, "amount")
    revenue_lines = revenue_lines.withColumn("content", content_hash(*LINE_COLUMNS))
    line_keys = ["country", "content"]
    duplicate_counts = materialize(
        revenue_lines.groupBy(*line_keys).agg(count("*").alias("copies"))
    )
    country_counts = materialize(
        duplicate_counts.groupBy("country").agg(F.sum("copies").alias("line_count"))
    )
    # Prefilter to keep the sort small. The probability of leaving too few candidates is below e^-50.
    candidates = (
        lookup_join(duplicate_counts, country_counts, "country")
        .withColumn("copy", explode(sequence(lit(1), "copies")))
        .withColumn("ticket", xxhash64(lit(seed), "content", "copy"))
        .filter((col("ticket") / 2.0**64 + 0.5) * col("line_count") <= 2 * size + 100)
    )
    sample_rank = row_number().over(Window.partitionBy("country").orderBy("ticket"))
    selected = materialize(
        candidates.withColumn("draw", sample_rank).filter(col("draw") <= size)
    )
    weight = col("line_count") / least("line_count", lit(size))
    sample = lookup_join(
        revenue_lines, selected.select(*line_keys), line_keys, "semi"
    ).dropDuplicates(line_keys)
    sample = sample.join(selected, line_keys)
    return sample.select(*LINE_COLUMNS, "amount", "line_count", weight.alias("weight"))


def estimate_revenue(sample: DataFrame) -> DataFrame:
    """Estimate each country's total revenue as the weighted sum of its sampled amounts."""
    return sample.groupBy("country", "line_count").agg(
        count("*").alias("sample_size"),
        round_money(F.sum(col("amount") * col("weight"))).alias("estimated_revenue"),
    )


def sampled_sales_estimate(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    size: int = 2000,
    seed: int = 0,
) -> DataFrame:
    """Write a weighted sample of lines per country and estimate the revenue report from it."""
    sample = sample_countries(read_table(spark, data_dir, "invoice_lines"), size, seed)
    return estimate_revenue(
        write_table(sample, output or generate_unique_path(spark, "sales-sample"))
    )
