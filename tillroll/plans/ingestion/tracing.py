"""Intermediate output of each parsing step, for debugging misparsed or dropped lines.

Every row keeps its `file_id` and `line_no`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode, size

from tillroll.operators import admission, parsing
from tillroll.schemas import CSV_FIELDS, LOCATION_COLUMNS
from tillroll.sources.tables import read_table


def lines_without_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw lines with headers removed."""
    raw_lines = read_table(spark, data_dir, "invoice_csv")
    return parsing.drop_header_lines(raw_lines).select(*LOCATION_COLUMNS, "line_text")


def split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each line into one row per field, numbered from 1, preserving quotes and padding."""
    split_lines = parsing.split_quoted_fields(lines_without_headers(spark, data_dir))
    fields = split_lines.select(
        *LOCATION_COLUMNS, posexplode("fields").alias("field_no", "field")
    )
    return fields.withColumn("field_no", col("field_no") + 1)


def full_length_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the field count of each line that has enough fields to form a record."""
    return _read_records(spark, data_dir).select(
        *LOCATION_COLUMNS, size("fields").alias("field_count")
    )


def trimmed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight fields of each record as trimmed strings."""
    records = parsing.extract_named_fields(_read_records(spark, data_dir))
    return parsing.trim_fields(records).select(*LOCATION_COLUMNS, *CSV_FIELDS)


def unquoted_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's description before and after removing its enclosing quotes."""
    raw_descriptions = trimmed_fields(spark, data_dir).select(
        *LOCATION_COLUMNS, col("description").alias("description_text"), "description"
    )
    return parsing.unquote_description(raw_descriptions)


def parsed_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's raw quantity and price with the parsed values used for revenue."""
    raw_amounts = trimmed_fields(spark, data_dir).select(
        *LOCATION_COLUMNS, "quantity_text", "price_text"
    )
    return parsing.parse_amounts(raw_amounts)


def parsed_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's raw quantity with the parsed integer used for the product ranking."""
    raw_quantities = trimmed_fields(spark, data_dir).select(
        *LOCATION_COLUMNS, "quantity_text"
    )
    return parsing.parse_units(raw_quantities)


def readable_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records whose quantity and price are both numeric."""
    amounts = parsed_amounts(spark, data_dir).drop("quantity_text", "price_text")
    return admission.drop_malformed_numbers(amounts, ["quantity", "unit_price"])


def revenue_of_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the signed revenue of each record with a numeric quantity and price."""
    return admission.with_line_revenue(readable_amounts(spark, data_dir))


def lines_with_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records with a non-blank customer ID."""
    customers = trimmed_fields(spark, data_dir).select(*LOCATION_COLUMNS, "customer_id")
    return admission.drop_blank_keys(customers, "customer_id")


def lines_with_units_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records whose quantity is a positive integer."""
    return admission.exclude_returns(
        parsed_units(spark, data_dir).drop("quantity_text")
    )


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsing.extract_records(read_table(spark, data_dir, "invoice_csv"))
