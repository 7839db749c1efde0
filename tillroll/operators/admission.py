"""Filters that select the typed invoice lines valid for each analysis.

Validity depends on the use case: a line with an invalid price still counts towards units sold,
and one with an invalid quantity still counts as customer activity.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, trunc

from tillroll.functions.columns import ColumnOrName, with_pushdown_barrier
from tillroll.functions.dates import parse_invoice_timestamp, utc_day
from tillroll.functions.numbers import finite_amount
from tillroll.functions.text import has_text


def drop_malformed_numbers(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop lines where any of `columns` failed to parse (is null). NaN values are kept."""
    for name in columns:
        lines = lines.filter(col(name).isNotNull())
    return lines


def drop_blank_keys(lines: DataFrame, *keys: str) -> DataFrame:
    """Drop lines where any of `keys` is null or empty."""
    for key in keys:
        lines = lines.filter(has_text(key))
    return lines


def exclude_returns(lines: DataFrame) -> DataFrame:
    """Keep lines with positive units. Returns are identified by sign, not by invoice number."""
    return lines.filter(col("units") > 0)


def with_line_revenue(lines: DataFrame) -> DataFrame:
    """Add `revenue`: quantity times unit price, signed and unrounded."""
    return lines.withColumn("revenue", col("quantity") * col("unit_price"))


def with_sale_time(lines: DataFrame) -> DataFrame:
    """Add `sold_at`, `sale_date` and `month_start`, all null if the invoice date is invalid."""
    return (
        lines.withColumn(
            "sold_at", with_pushdown_barrier(parse_invoice_timestamp("invoice_date"))
        )
        .withColumn("sale_date", utc_day("sold_at"))
        .withColumn("month_start", trunc("sale_date", "month"))
    )


def filter_valid_dates(lines: DataFrame) -> DataFrame:
    """Keep lines with a valid invoice date and add the `with_sale_time` columns."""
    return with_sale_time(lines).filter(col("sold_at").isNotNull())


def aggregate_by_invoice_date(
    lines: DataFrame, *keys: str, **measures: ColumnOrName
) -> DataFrame:
    """Count lines and sum `measures` by `keys` and raw date, then apply `filter_valid_dates`.

    All lines of an invoice share a date. With invoice-level keys such as the customer, the date is
    parsed once per invoice instead of once per line. Date parsing dominates the cost of a scan.
    """
    sums = [F.sum(column).alias(name) for name, column in measures.items()]
    return filter_valid_dates(
        lines.groupBy(*keys, "invoice_date").agg(count("*").alias("lines"), *sums)
    )


def sold(lines: DataFrame, *keys: str) -> DataFrame:
    """Keep lines with positive units and non-blank `keys`."""
    return drop_blank_keys(exclude_returns(lines), *keys)


def purchases(lines: DataFrame, *keys: str) -> DataFrame:
    """Keep sales with a valid date, a known customer and non-blank `keys`."""
    return filter_valid_dates(sold(lines, "customer_id", *keys))


def aggregate_purchases(
    lines: DataFrame, *keys: str, **measures: ColumnOrName
) -> DataFrame:
    """Apply `aggregate_by_invoice_date` to sales to known customers, by customer and `keys`."""
    return aggregate_by_invoice_date(
        sold(lines, "customer_id"), "customer_id", *keys, **measures
    )


def movements(lines: DataFrame) -> DataFrame:
    """Keep purchases and returns with a valid date and a known customer and product."""
    return filter_valid_dates(
        drop_blank_keys(lines, "customer_id", "stock_code").filter(col("units") != 0)
    )


def filter_valid_revenue_lines(lines: DataFrame) -> DataFrame:
    """Add `amount` and keep lines with a country and a finite amount, for revenue analyses."""
    amounts = drop_blank_keys(lines, "country").withColumn("amount", finite_amount())
    return amounts.filter(col("amount").isNotNull())
