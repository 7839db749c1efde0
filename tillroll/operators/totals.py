"""Country, product and customer totals and their rankings.

Each total is one aggregation with a map-side combine, so a skewed country, product or customer
sends one row per task to the shuffle. Duplicate lines are counted, and keys are matched exactly.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    count,
    desc,
    posexplode,
    sort_array,
    struct,
)

from tillroll.operators.admission import (
    drop_blank_keys,
    drop_malformed_numbers,
    with_line_revenue,
    sold,
)
from tillroll.operators.ordering import with_row_number
from tillroll.operators.parsing import parse_lines, trim_fields

Total = Callable[[DataFrame], DataFrame]


def country_revenue(lines: DataFrame) -> DataFrame:
    """Return `(country, revenue, line_count)`, net of returns. NaN and infinity propagate."""
    valid_lines = drop_malformed_numbers(
        drop_blank_keys(lines, "country"), ["quantity", "unit_price"]
    )
    return (
        with_line_revenue(valid_lines)
        .groupBy("country")
        .agg(F.sum("revenue").alias("revenue"), count("*").alias("line_count"))
    )


def product_units(lines: DataFrame) -> DataFrame:
    """Sum gross `units_sold` per product `description`; returns are not subtracted."""
    return (
        sold(lines, "description")
        .groupBy("description")
        .agg(F.sum("units").alias("units_sold"))
    )


def customer_lines(lines: DataFrame) -> DataFrame:
    """Count lines (not invoices) per known `customer_id` as `purchase_count`, including returns."""
    valid_lines = drop_blank_keys(lines, "customer_id")
    return valid_lines.groupBy("customer_id").agg(count("*").alias("purchase_count"))


# Input columns for each total, so that a CSV scan parses only what it needs.
_INPUT_COLUMNS = {
    country_revenue: ("country", "quantity", "unit_price"),
    product_units: ("description", "units"),
    customer_lines: ("customer_id",),
}

# Totals published as rankings, keyed by the report name used in saved runs.
RANKED_TOTALS = {"products": product_units, "customers": customer_lines}


def compute_total_from_raw(total_fn: Total, raw_df: DataFrame) -> DataFrame:
    """Compute one of the three totals directly from raw CSV lines."""
    return total_fn(parse_lines(raw_df, _INPUT_COLUMNS[total_fn]))


def trim_display_keys(totals: DataFrame) -> DataFrame:
    """Trim the keys of `(key, total)` rows for display and drop rows whose key is then empty.

    Totals are not regrouped, so keys that differed only in padding give two rows with one label.
    """
    key = totals.columns[0]
    return drop_blank_keys(trim_fields(totals, [key]), key)


def ranking_order(totals: DataFrame) -> list[Column]:
    """Return the sort order for `(key, total)` rows: total descending, with ties broken by key."""
    key, total = totals.columns
    return [desc(total), asc(key)]


def ranking(totals: DataFrame) -> DataFrame:
    """Prepend a 1-based `position` column to `(key, total)` rows, largest total first."""
    return with_row_number(totals, ranking_order(totals)).select(
        "position", *totals.columns
    )


def get_top_n(totals: DataFrame, n: int) -> DataFrame:
    """Return the top `n` rows with their `rank`, without a full sort."""
    key, total = totals.columns
    top_df = totals.orderBy(*ranking_order(totals)).limit(n)
    entries = sort_array(collect_list(struct(-col(total), key, total)))
    indexed_df = top_df.agg(entries.alias("entries")).select(
        posexplode("entries").alias("i", "row")
    )
    rank = (col("i") + 1).cast("bigint").alias("rank")
    return indexed_df.select(rank, f"row.{key}", f"row.{total}")
