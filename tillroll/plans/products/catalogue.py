"""Derive a product catalogue from invoice lines, since the source data does not include one."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct

from tillroll.functions.numbers import is_positive_finite
from tillroll.functions.text import has_text, trim_padding
from tillroll.operators.admission import sold, with_sale_time
from tillroll.operators.graphs import connected_components
from tillroll.operators.medians import compute_median_bounds
from tillroll.operators.skew import lookup_join
from tillroll.sources.tables import read_table, write_table
from tillroll.workspace import materialize, generate_unique_path


def get_most_common_descriptions(sales: DataFrame) -> DataFrame:
    """Return the most frequent trimmed `description` and distinct `name_count` per stock code."""
    name_counts = sales.groupBy(
        "stock_code", trim_padding("description").alias("name")
    ).count()
    most_common = F.min(struct(-col("count"), "name"))["name"]
    return (
        name_counts.filter(has_text("name"))
        .groupBy("stock_code")
        .agg(most_common.alias("description"), count("*").alias("name_count"))
    )


def build_product_catalogue(lines: DataFrame) -> DataFrame:
    """Return the most common name, median price, sale date range and units per stock code sold."""
    sales = sold(lines, "stock_code")
    sales_stats = (
        with_sale_time(sales)
        .groupBy("stock_code")
        .agg(
            F.min("sale_date").alias("first_sold"),
            F.max("sale_date").alias("last_sold"),
            F.sum("units").alias("units_sold"),
        )
    )
    priced_sales = sales.filter(is_positive_finite("unit_price"))
    return (
        sales_stats.join(get_most_common_descriptions(sales), "stock_code", "left")
        .join(
            compute_median_bounds(priced_sales, "stock_code", "unit_price"),
            "stock_code",
            "left",
        )
        .select(
            "stock_code",
            "description",
            coalesce("name_count", lit(0)).alias("name_count"),
            (col("lower_middle") / 2 + col("upper_middle") / 2).alias("median_price"),
            "first_sold",
            "last_sold",
            "units_sold",
        )
    )


def group_codes_by_name(lines: DataFrame) -> DataFrame:
    """Group stock codes transitively linked by shared descriptions and sum their units."""
    code_names = materialize(
        sold(lines, "stock_code")
        .filter(is_positive_finite("unit_price"))
        .groupBy("stock_code", trim_padding("description").alias("name"))
        .agg(F.sum("units").alias("units"))
    )
    # Connect each code to the smallest code with the same name to avoid generating all pairs.
    shared_names = (
        code_names.filter(has_text("name"))
        .groupBy("name")
        .agg(F.min("stock_code").alias("a"), count("*").alias("codes"))
        .filter(col("codes") > 1)
    )
    edges = lookup_join(code_names, materialize(shared_names), "name")
    components = connected_components(edges.select("a", col("stock_code").alias("b")))

    code_totals = materialize(
        code_names.groupBy("stock_code")
        .agg(F.sum("units").alias("units_sold"))
        .join(components.withColumnRenamed("node", "stock_code"), "stock_code", "left")
        .select(
            "stock_code",
            coalesce("root", "stock_code").alias("group_code"),
            "units_sold",
        )
    )
    group_totals = code_totals.groupBy("group_code").agg(
        count("*").alias("group_size"), F.sum("units_sold").alias("group_units")
    )
    joined = lookup_join(code_totals, materialize(group_totals), "group_code")
    return joined.select(
        "stock_code", "group_code", "group_size", "units_sold", "group_units"
    )


def product_master(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a product table with one description and a median price per stock code."""
    products = build_product_catalogue(read_table(spark, data_dir, "invoice_lines"))
    return write_table(products, output or generate_unique_path(spark, "products"))


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve product identities across name and code changes so each product has one total."""
    return group_codes_by_name(read_table(spark, data_dir, "invoice_lines"))
