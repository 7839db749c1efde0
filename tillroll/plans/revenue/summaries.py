"""Revenue rolled up by invoice, by country, and by country and period."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    date_format,
    desc,
    explode,
    greatest,
    isnull,
    lit,
    try_divide,
    when,
)

from tillroll.functions.columns import sum_if
from tillroll.functions.dates import parse_invoice_timestamp, month_label
from tillroll.functions.numbers import finite_amount, round_money, sum_money
from tillroll.functions.text import has_text, null_if_empty
from tillroll.operators.admission import (
    filter_valid_revenue_lines,
    aggregate_by_invoice_date,
    drop_blank_keys,
)
from tillroll.operators.ordering import with_position
from tillroll.operators.skew import aggregate_by_partition
from tillroll.sources.tables import read_table, write_table
from tillroll.workspace import generate_unique_path

ALL_COUNTRIES = ""
ALL_TIME = "all"


def summarize_invoices(lines: DataFrame) -> DataFrame:
    """Return one row per invoice. If its lines conflict, use the minimum value and flag it."""
    return aggregate_by_partition(
        drop_blank_keys(lines, "invoice_no"), ["invoice_no"], _aggregate_by_invoice
    )


def _aggregate_by_invoice(lines: DataFrame) -> DataFrame:
    """Aggregate `lines` into one summary row per invoice.

    Lines are pre-aggregated by invoice, date, customer and country, so date parsing and string
    min/max (which needs a sort-based aggregate in Spark) run on about one row per invoice.
    """

    def has_conflict(column: str) -> Column:
        return ~F.min(null_if_empty(column)).eqNullSafe(F.max(null_if_empty(column)))

    partial_totals = lines.groupBy(
        "invoice_no", "invoice_date", "customer_id", "country"
    ).agg(
        count("*").alias("lines"),
        F.sum(finite_amount()).alias("amount"),
        count_if(col("quantity") < 0).alias("returns"),
    )
    invoices = partial_totals.groupBy("invoice_no").agg(
        F.sum("lines").alias("line_count"),
        F.min(parse_invoice_timestamp("invoice_date")).alias("invoiced_at"),
        F.min(null_if_empty("customer_id")).alias("customer_id"),
        F.min(null_if_empty("country")).alias("country"),
        sum_money("amount").alias("revenue"),
        (F.sum("returns") > 0).alias("has_return"),
        (has_conflict("customer_id") | has_conflict("country")).alias("conflicting"),
    )
    n_products = count_distinct(null_if_empty("stock_code")).alias("product_count")
    # Both sides are already partitioned by invoice, so a sort-merge join needs no shuffle.
    summary = invoices.join(
        lines.groupBy("invoice_no").agg(n_products).hint("merge"), "invoice_no"
    )
    return summary.select(
        "invoice_no", "line_count", "product_count", *invoices.columns[2:]
    )


def break_down_by_country(lines: DataFrame) -> DataFrame:
    """Rank countries by net revenue, with gross, returned and guest revenue and share of total."""

    def sum_revenue_if(condition: Column) -> Column:
        return sum_money(when(condition, col("amount")))

    countries = (
        filter_valid_revenue_lines(lines)
        .groupBy("country")
        .agg(
            sum_money("amount").alias("net_revenue"),
            sum_revenue_if(col("quantity") > 0).alias("gross_revenue"),
            sum_revenue_if(col("quantity") < 0).alias("returned_revenue"),
            sum_revenue_if(~has_text("customer_id")).alias("guest_revenue"),
        )
    )
    ranked = with_position(
        countries, [desc("net_revenue"), "country"], cumulate=["net_revenue"]
    )
    total_revenue = round_money("overall_net_revenue")
    return ranked.select(
        "country",
        "position",
        *countries.columns[1:],
        try_divide("net_revenue", total_revenue).alias("share"),
        try_divide(round_money("running_net_revenue"), total_revenue).alias(
            "cumulative_share"
        ),
    )


def roll_up_revenue(lines: DataFrame) -> DataFrame:
    """Compute monthly, yearly and all-time totals per country and across all countries.

    Lines are pre-aggregated by country, month and customer. Only those rows are exploded into the
    six grouping sets, and distinct customer counts stay exact at every level.
    """
    metrics = {"amount": finite_amount(), "units": greatest("units", lit(0))}
    customer_months = (
        aggregate_by_invoice_date(
            drop_blank_keys(lines, "country"), "country", "customer_id", **metrics
        )
        .groupBy(
            "country", "month_start", null_if_empty("customer_id").alias("customer")
        )
        .agg(*[F.sum(name).alias(name) for name in (*metrics, "lines")])
    )
    year = date_format("month_start", "yyyy")
    return (
        customer_months.withColumn(
            "country", explode(array("country", lit(ALL_COUNTRIES)))
        )
        .withColumn(
            "period", explode(array(month_label("month_start"), year, lit(ALL_TIME)))
        )
        .groupBy("country", "period")
        .agg(
            sum_money("amount").alias("revenue"),
            F.sum("units").alias("units_sold"),
            F.sum("lines").alias("line_count"),
            sum_if(isnull("customer"), "lines").alias("anonymous_lines"),
            count_distinct("customer").alias("customer_count"),
        )
    )


def invoice_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write an invoice table with counts, revenue and customer, flagging inconsistent invoices."""
    invoices = summarize_invoices(read_table(spark, data_dir, "invoice_lines"))
    return write_table(invoices, output or generate_unique_path(spark, "invoices"))


def country_revenue_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue concentration by country, including returned and guest revenue."""
    return break_down_by_country(read_table(spark, data_dir, "invoice_lines"))


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dashboard cube of revenue, units and customers with country and period subtotals."""
    return roll_up_revenue(read_table(spark, data_dir, "invoice_lines"))
