"""Compute the core totals and rankings from typed invoice lines."""

from pyspark.sql import DataFrame, SparkSession

from tillroll import folders
from tillroll.operators import totals
from tillroll.operators.skew import task_count
from tillroll.sources.tables import read_table
from tillroll.sources.tsv import read_numbered_lines, write_report
from tillroll.workspace import materialize, generate_unique_path


def save_in_key_order(per_key: DataFrame, output: str) -> DataFrame:
    """Save `(key, total)` rows sorted by key for later ranking; return them with keys unchanged."""
    folders.require_absent(per_key.sparkSession, output)
    per_key = materialize(per_key)
    write_report(per_key, output, per_key.columns[:1])
    return per_key


def units_per_product(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the gross units sold per description, without normalizing descriptions."""
    units = totals.product_units(read_table(spark, data_dir, "invoice_lines"))
    return save_in_key_order(
        units, output or generate_unique_path(spark, "units-per-product")
    )


def lines_per_customer(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the number of invoice lines per known customer."""
    counts = totals.customer_lines(read_table(spark, data_dir, "invoice_lines"))
    return save_in_key_order(
        counts, output or generate_unique_path(spark, "lines-per-customer")
    )


def top_products(spark: SparkSession, data_dir: str, top_n: int = 5) -> DataFrame:
    """Return the `top_n` products by gross units, numbered from 1."""
    units = totals.product_units(read_table(spark, data_dir, "invoice_lines"))
    return totals.get_top_n(totals.trim_display_keys(units), top_n)


def write_report_tsv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the product ranking as globally sorted part files and read them back."""
    units = totals.product_units(read_table(spark, data_dir, "invoice_lines"))
    output = output or generate_unique_path(spark, "product-ranking")
    write_report(
        units, output, totals.ranking_order(units), files=max(task_count(units), 2)
    )
    return read_numbered_lines(spark, output)
