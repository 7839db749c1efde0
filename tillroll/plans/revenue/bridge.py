"""Year-over-year revenue bridge for each month."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    isnotnull,
    lit,
    posexplode,
    try_divide,
    when,
)

from tillroll.functions.columns import sum_if
from tillroll.functions.numbers import finite_amount, sum_money
from tillroll.operators.admission import filter_valid_dates
from tillroll.sources.tables import read_table


def decompose_yoy_change(lines: DataFrame) -> DataFrame:
    """Decompose the change from `previous_revenue` to `revenue` into five additive effects.

    For a product sold in both months, the quantity change at the prior-year average price goes to
    `volume_effect` and the remainder to `price_effect`. A product sold in only one month goes to
    `new_products` or `dropped_products`. Lines without a stock code are treated as one product. A
    month is included only if both it and the same month of the prior year have lines.
    """
    is_sale = col("quantity") > 0
    product_months = (
        filter_valid_dates(
            lines.withColumn("amount", finite_amount()).filter(isnotnull("amount"))
        )
        .groupBy(coalesce("stock_code", lit("")).alias("product"), "month_start")
        .agg(
            sum_if(is_sale, "quantity").alias("sold"),
            sum_if(is_sale, "amount").alias("gross"),
            sum_if(~is_sale, "amount").alias("returned"),
        )
    )
    # Emit each month twice: as the current period and as the baseline for the following year.
    months = array("month_start", add_months("month_start", 12))
    metrics = ("sold", "gross", "returned")
    yoy_metrics = (
        product_months.select(
            "product", *metrics, posexplode(months).alias("age", "month_start")
        )
        .groupBy("product", "month_start")
        .agg(
            F.min("age").alias("youngest"),
            F.max("age").alias("oldest"),
            *[sum_if(col("age") == 0, name).alias(name) for name in metrics],
            *[sum_if(col("age") == 1, name).alias(f"base_{name}") for name in metrics],
        )
    )

    def sum_effect(name: str, condition: Column, change: Column) -> Column:
        return sum_money(when(condition, change)).alias(name)

    gross = col("gross")
    base_gross = col("base_gross")
    has_sales = col("sold") > 0
    has_base_sales = col("base_sold") > 0
    at_base_price = try_divide(base_gross * col("sold"), "base_sold")
    return (
        yoy_metrics.groupBy("month_start")
        .agg(
            (F.min("youngest") < F.max("oldest")).alias("comparable"),
            sum_money(base_gross + col("base_returned")).alias("previous_revenue"),
            sum_effect(
                "volume_effect", has_sales & has_base_sales, at_base_price - base_gross
            ),
            sum_effect(
                "price_effect", has_sales & has_base_sales, gross - at_base_price
            ),
            sum_effect("new_products", ~has_base_sales, gross),
            sum_effect("dropped_products", ~has_sales, -base_gross),
            sum_money(col("returned") - col("base_returned")).alias("returns_effect"),
            sum_money(gross + col("returned")).alias("revenue"),
        )
        .filter("comparable")
        .drop("comparable")
    )


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each month's year-over-year change to volume, price, assortment and returns."""
    return decompose_yoy_change(read_table(spark, data_dir, "invoice_lines"))
