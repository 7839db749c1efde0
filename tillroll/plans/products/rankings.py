"""Product rankings: best sellers per market, ABC revenue classes and return rates."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, try_divide, when

from tillroll.functions.columns import sum_if
from tillroll.functions.numbers import finite_amount, round_money, sum_money
from tillroll.operators.admission import filter_valid_dates, drop_blank_keys, sold
from tillroll.operators.ordering import with_position, with_ranks
from tillroll.sources.tables import read_table


def best_sellers_by_market(lines: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` descriptions by units per country and month, with their unit share.

    Totals are joined in rather than computed over the window, so Spark can limit each task's
    rows to `top_n` per group before the shuffle.
    """
    group_keys = ["country", "month_start"]
    units = (
        filter_valid_dates(sold(lines, "country", "description"))
        .groupBy(*group_keys, "description")
        .agg(F.sum("units").alias("units_sold"))
    )
    rank_window = Window.partitionBy(*group_keys).orderBy(
        desc("units_sold"), "description"
    )
    top_sellers = units.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= top_n
    )
    totals = units.groupBy(*group_keys).agg(F.sum("units_sold").alias("all_units"))
    return top_sellers.join(totals, group_keys).select(
        *group_keys,
        col("rank").cast("long").alias("rank"),
        "description",
        "units_sold",
        (col("units_sold") / col("all_units")).alias("unit_share"),
    )


def classify_by_revenue(
    lines: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Assign each stock code an ABC class by the cumulative revenue share ranked above it."""
    has_revenue = (
        (col("quantity") > 0) & (col("unit_price") > 0) & finite_amount().isNotNull()
    )
    revenue = (
        drop_blank_keys(lines, "stock_code")
        .filter(has_revenue)
        .groupBy("stock_code")
        .agg(sum_money(finite_amount()).alias("revenue"))
    )
    ranked = with_position(
        revenue, [desc("revenue"), "stock_code"], cumulate=["revenue"]
    )
    running_total = round_money("running_revenue")
    grand_total = round_money("overall_revenue")

    def is_prior_share_below(percent: int) -> Column:
        return (
            round_money(100 * (running_total - col("revenue")) - percent * grand_total)
            < 0
        )

    abc_class = when(is_prior_share_below(a_percent), "A").when(
        is_prior_share_below(b_percent), "B"
    )
    return ranked.select(
        "stock_code",
        "position",
        "revenue",
        try_divide(running_total, grand_total).alias("cumulative_share"),
        abc_class.otherwise("C").alias("abc_class"),
    )


def rank_net_of_returns(lines: DataFrame) -> DataFrame:
    """Compute units sold and returned per description, with ranks by gross and net units."""
    units = col("units")
    products = (
        drop_blank_keys(lines, "description")
        .filter(units != 0)
        .groupBy("description")
        .agg(
            sum_if(units > 0, units).alias("units_sold"),
            (-sum_if(units < 0, units)).alias("units_returned"),
            F.sum(units).alias("net_units"),
        )
        .withColumn("return_rate", try_divide("units_returned", "units_sold"))
    )
    rank_metrics = {"gross_rank": col("units_sold"), "net_rank": col("net_units")}
    return with_ranks(products, "description", **rank_metrics).drop("group_size")


def top_products_per_country_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best sellers for each country and month."""
    return best_sellers_by_market(read_table(spark, data_dir, "invoice_lines"))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products by revenue as A (top earners), B (mid-range) or C (long tail)."""
    return classify_by_revenue(read_table(spark, data_dir, "invoice_lines"))


def product_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return rates per product to identify heavily returned best sellers."""
    return rank_net_of_returns(read_table(spark, data_dir, "invoice_lines"))
