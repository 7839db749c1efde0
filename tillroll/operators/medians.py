"""Exact medians for groups of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tillroll.operators.ordering import with_position


def compute_median_bounds(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Return the `row_count` and the `lower_middle` and `upper_middle` values for each key.

    The two values are equal for an odd count. Spark's built-in exact median collects a group's
    values in one task; this builds a histogram and computes its cumulative counts in parallel.
    """
    histogram = df.groupBy(key, value_col).agg(count("*").alias("rows"))
    cumulative_counts = with_position(
        histogram, [value_col], groups=[key], cumulate=["rows"]
    )
    midpoint_offset = 2 * col("running_rows") - col("overall_rows")
    return cumulative_counts.groupBy(key).agg(
        F.sum("rows").alias("row_count"),
        F.min(when(midpoint_offset >= 0, col(value_col))).alias("lower_middle"),
        F.min(when(midpoint_offset > 0, col(value_col))).alias("upper_middle"),
    )
