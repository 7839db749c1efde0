"""Profile missing, invalid and duplicate values in the typed invoice lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    get,
    inline,
    isnull,
    lit,
    struct,
)

from tillroll.functions.columns import sum_if
from tillroll.functions.dates import parse_invoice_timestamp
from tillroll.functions.numbers import is_finite, sum_money
from tillroll.functions.text import trim_padding
from tillroll.operators.admission import filter_valid_revenue_lines
from tillroll.operators.counters import fill_missing_counts
from tillroll.operators.skew import aggregate_by_partition
from tillroll.schemas import LINE_COLUMNS
from tillroll.sources.tables import read_table


def profile_columns(lines: DataFrame) -> DataFrame:
    """Return null, blank, invalid and exact distinct counts for each invoice line column.

    Value counts for all columns are computed in one pass, so each distinct value is validated once.
    """
    string_cols = {name for name, dtype in lines.dtypes if dtype == "string"}
    value_structs = [
        struct(
            lit(i).alias("column_no"),
            (col(name) if name in string_cols else lit(None))
            .cast("string")
            .alias("text"),
            (lit(None) if name in string_cols else col(name))
            .cast("double")
            .alias("number"),
        )
        for i, name in enumerate(LINE_COLUMNS)
    ]
    value_counts = (
        lines.select(inline(array(*value_structs)))
        .groupBy("column_no", "text", "number")
        .count()
        .withColumn("column_name", get(lit(list(LINE_COLUMNS)), "column_no"))
    )
    is_null = isnull("text") & isnull("number")
    is_blank = trim_padding("text") == ""
    is_invalid_date = (
        (col("column_name") == "invoice_date")
        & ~is_blank
        & parse_invoice_timestamp("text").isNull()
    )
    profile = value_counts.groupBy("column_name").agg(
        F.sum("count").alias("row_count"),
        sum_if(is_null, "count").alias("null_count"),
        sum_if(is_blank, "count").alias("blank_count"),
        sum_if(is_invalid_date | ~is_finite("number"), "count").alias("invalid_count"),
        count_if(~is_null).alias("distinct_count"),
    )
    return fill_missing_counts(profile, "column_name", LINE_COLUMNS)


def measure_duplicates_by_country(lines: DataFrame) -> DataFrame:
    """Compute revenue per country before and after deduplicating lines on all nine columns."""

    def count_occurrences(df: DataFrame) -> DataFrame:
        return df.groupBy(*LINE_COLUMNS).agg(count("*").alias("copies"))

    line_counts = filter_valid_revenue_lines(
        aggregate_by_partition(lines, ["invoice_no", "invoice_date"], count_occurrences)
    )
    duplicate_count = col("copies") - 1
    return line_counts.groupBy("country").agg(
        F.sum("copies").alias("line_count"),
        F.sum(duplicate_count).alias("surplus_lines"),
        sum_money(col("amount") * col("copies")).alias("revenue"),
        sum_money(col("amount") * duplicate_count).alias("surplus_revenue"),
        sum_money("amount").alias("distinct_revenue"),
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, invalid and distinct values in each column of the invoice lines."""
    return profile_columns(read_table(spark, data_dir, "invoice_lines"))


def repeated_line_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate lines, which the reports keep, inflate each country's revenue."""
    return measure_duplicates_by_country(read_table(spark, data_dir, "invoice_lines"))
