"""Distinct counts, heavy hitters and quantiles computed with bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    pmod,
    xxhash64,
)

from tillroll.functions.dates import month_label
from tillroll.functions.numbers import sum_money
from tillroll.functions.text import null_if_empty
from tillroll.operators.admission import (
    filter_valid_revenue_lines,
    filter_valid_dates,
    drop_blank_keys,
    sold,
)
from tillroll.operators.counters import compute_min_support
from tillroll.plans.revenue.summaries import ALL_COUNTRIES, ALL_TIME
from tillroll.sources.tables import read_table, write_table
from tillroll.workspace import generate_unique_path

# 2^14 registers take at most 16 KB and have a standard error of 0.8%.
_LOG_REGISTERS = 14
_SKETCH_COLUMNS = {
    "customer": "customer_id",
    "product": "description",
    "invoice": "invoice_no",
}

_COUNT_MIN_DEPTH = 2
_COUNTERS_PER_ROW = 4096

# Limits the relative rank error of a quantile to 1/10,000.
_QUANTILE_ACCURACY = 10_000


def build_monthly_sketches(lines: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of customers, products and invoices per country and month."""
    sketches = [
        hll_sketch_agg(null_if_empty(column), _LOG_REGISTERS).alias(f"{name}_sketch")
        for name, column in _SKETCH_COLUMNS.items()
    ]
    return (
        filter_valid_dates(drop_blank_keys(lines, "country"))
        .groupBy("country", "month_start")
        .agg(*sketches)
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per country and month, merging sketches for subtotals and totals."""
    estimates = [
        hll_sketch_estimate(hll_union_agg(f"{name}_sketch")).alias(f"{name}_count")
        for name in _SKETCH_COLUMNS
    ]
    cube = sketches.withColumn("period", month_label("month_start")).cube(
        "country", "period"
    )
    return cube.agg(*estimates).fillna({"country": ALL_COUNTRIES, "period": ALL_TIME})


def find_heavy_hitters(lines: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the product descriptions that account for at least `min_share` of all units sold.

    The first pass builds a fixed-size count-min sketch of units. The sketch never underestimates,
    so products with any counter below the threshold are pruned. The second pass aggregates only the
    remaining candidates. There are no false negatives, and the reported totals are exact.
    """
    sales = sold(lines, "description")
    counter_ids = [
        pmod(xxhash64(lit(row), "description"), _COUNTERS_PER_ROW)
        + row * _COUNTERS_PER_ROW
        for row in range(_COUNT_MIN_DEPTH)
    ]
    increments = sales.select(explode(array(*counter_ids)).alias("counter"), "units")
    sketch = dict(increments.groupBy("counter").agg(F.sum("units")).collect())
    total_units = sum(sketch.values()) // _COUNT_MIN_DEPTH
    min_units = compute_min_support(total_units, 1, min_share)
    heavy_counter_ids = [
        counter_id for counter_id, units in sketch.items() if units >= min_units
    ]

    for counter_id in counter_ids:
        sales = sales.filter(counter_id.isin(heavy_counter_ids))
    return (
        sales.groupBy("description")
        .agg(F.sum("units").alias("estimated_units"))
        .filter(col("estimated_units") >= min_units)
        .withColumn("total_units", lit(total_units).cast("bigint"))
    )


def estimate_order_value_quantiles(
    lines: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate order value percentiles per country using mergeable quantile sketches."""
    orders = (
        filter_valid_revenue_lines(
            drop_blank_keys(lines, "invoice_no").filter(col("quantity") > 0)
        )
        .groupBy("country", "invoice_no")
        .agg(sum_money("amount").alias("value"))
    )
    quantiles = percentile_approx(
        "value", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    value_by_percentile = map_from_arrays(lit(list(percentiles)), "values")
    return (
        orders.groupBy("country")
        .agg(count("*").alias("invoice_count"), quantiles.alias("values"))
        .select("*", explode(value_by_percentile).alias("percentile", "order_value"))
        .select("country", "percentile", "invoice_count", "order_value")
    )


def approx_distinct_keys(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write monthly sketches and estimate distinct customers, products and invoices from them."""
    sketches = build_monthly_sketches(read_table(spark, data_dir, "invoice_lines"))
    return estimate_distinct_counts(
        write_table(sketches, output or generate_unique_path(spark, "key-sketches"))
    )


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products with a significant share of units sold without aggregating every product."""
    return find_heavy_hitters(read_table(spark, data_dir, "invoice_lines"))


def approx_invoice_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and tail percentiles of order value per country."""
    return estimate_order_value_quantiles(read_table(spark, data_dir, "invoice_lines"))
