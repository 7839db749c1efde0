"""Reconcile the core reports against cleaned input data."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnotnull, lit, struct, when

from tillroll.functions.numbers import round_money, sum_money
from tillroll.functions.text import normalize_text
from tillroll.operators import parsing
from tillroll.operators.admission import filter_valid_revenue_lines, drop_blank_keys
from tillroll.operators.ordering import with_position
from tillroll.operators.skew import lookup_join
from tillroll.operators.totals import product_units
from tillroll.plans.ingestion.deliveries import find_redeliveries
from tillroll.plans.ingestion.repair import recover_lines
from tillroll.sources.tables import read_table
from tillroll.workspace import materialize

_SALE_COLUMNS = ("file_id", "country", "quantity", "unit_price")


def reconcile_sales(raw_lines: DataFrame) -> DataFrame:
    """Return the original revenue, two adjustments and the corrected revenue per country.

    Revenue from redelivered files is subtracted. In the remaining files, recoverable malformed
    lines use their recovered values instead of the original ones. Only finite amounts are included.
    """
    recovered = materialize(recover_lines(raw_lines, keep=["file_id", "line_text"]))
    parsed_versions = {
        "read": parsing.parse_lines(raw_lines, _SALE_COLUMNS),
        "misread": parsing.parse_lines(
            recovered.select("file_id", "line_text"), _SALE_COLUMNS
        ),
        "recovered": parsing.parse_amounts(recovered).select(*_SALE_COLUMNS),
    }
    tagged = [
        lines.withColumn("reading", lit(name))
        for name, lines in parsed_versions.items()
    ]
    redeliveries = materialize(
        find_redeliveries(raw_lines).select("file_id", "original_file_id")
    )
    sales = lookup_join(
        filter_valid_revenue_lines(reduce(DataFrame.union, tagged)),
        redeliveries,
        "file_id",
        "left",
    )

    amount = col("amount")
    is_original_parse = col("reading") == "read"
    is_redelivered = isnotnull("original_file_id")
    repair_delta = when(col("reading") == "misread", -amount).otherwise(amount)
    corrected_revenue = (
        col("read_revenue") - col("resent_revenue") + col("repaired_revenue")
    )
    return (
        sales.groupBy("country")
        .agg(
            sum_money(when(is_original_parse, amount)).alias("read_revenue"),
            sum_money(when(is_original_parse & is_redelivered, amount)).alias(
                "resent_revenue"
            ),
            sum_money(when(~is_original_parse & ~is_redelivered, repair_delta)).alias(
                "repaired_revenue"
            ),
        )
        .withColumn("corrected_revenue", round_money(corrected_revenue))
    )


def rank_by_normalized_name(lines: DataFrame) -> DataFrame:
    """Rank products by units per normalized name, labelled with the best-selling spelling.

    `scattered_units` counts the units that the standard ranking lists under other spellings.
    """
    spelling_totals = product_units(lines).withColumn(
        "form", normalize_text("description")
    )
    top_spelling = F.min(struct(-col("units_sold"), "description"))["description"]
    products = (
        drop_blank_keys(materialize(spelling_totals), "form")
        .groupBy("form")
        .agg(
            top_spelling.alias("description"),
            F.sum("units_sold").alias("units_sold"),
            count("*").alias("spelling_count"),
            (F.sum("units_sold") - F.max("units_sold")).alias("scattered_units"),
        )
        .drop("form")
    )
    ranked = with_position(products, [desc("units_sold"), "description"])
    return ranked.select("position", *products.columns)


def reconciled_sales_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the impact of redelivered files and malformed lines on each country's revenue."""
    return reconcile_sales(read_table(spark, data_dir, "invoice_csv"))


def consolidated_product_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by units after merging the spelling variants of each name."""
    return rank_by_normalized_name(read_table(spark, data_dir, "invoice_lines"))
