"""Revenue trends by country.

Lines are aggregated by day or month before applying window functions, so even the dominant home
country's window partition has only one row per calendar period.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, unix_date, when, year

from tillroll.functions.dates import month_index
from tillroll.functions.numbers import round_money, sum_money
from tillroll.operators.admission import (
    filter_valid_revenue_lines,
    aggregate_by_invoice_date,
)
from tillroll.sources.tables import read_table


def _aggregate_revenue_by_period(lines: DataFrame, period_col: str) -> DataFrame:
    per_minute = aggregate_by_invoice_date(
        filter_valid_revenue_lines(lines), "country", amount="amount"
    )
    return per_minute.groupBy("country", period_col).agg(
        sum_money("amount").alias("revenue")
    )


def compute_monthly_growth(lines: DataFrame) -> DataFrame:
    """Compute monthly and YTD revenue, plus MoM and YoY growth where the baseline is positive."""
    month_window = Window.partitionBy("country").orderBy(month_index("month_start"))
    ytd_window = Window.partitionBy("country", year("month_start")).orderBy(
        "month_start"
    )

    def growth_rate(lag_months: int) -> Column:
        baseline = F.max("revenue").over(
            month_window.rangeBetween(-lag_months, -lag_months)
        )
        return when(baseline > 0, (col("revenue") - baseline) / baseline)

    return _aggregate_revenue_by_period(lines, "month_start").withColumns(
        {
            "year_to_date": round_money(F.sum("revenue").over(ytd_window)),
            "month_growth": growth_rate(1),
            "year_growth": growth_rate(12),
        }
    )


def compute_daily_trend(lines: DataFrame) -> DataFrame:
    """Compute daily revenue, its 7-day rolling mean and its ratio to the prior 28-day mean.

    Days without sales count as 0 in both means.
    """
    day_window = Window.partitionBy("country").orderBy(unix_date("sale_date"))

    def rolling_mean(start_offset: int, end_offset: int) -> Column:
        total = F.sum("revenue").over(day_window.rangeBetween(start_offset, end_offset))
        return round_money(coalesce(total, lit(0.0))) / (end_offset - start_offset + 1)

    baseline = col("baseline_28d")
    return (
        _aggregate_revenue_by_period(lines, "sale_date")
        .withColumns(
            {"mean_7d": rolling_mean(-6, 0), "baseline_28d": rolling_mean(-28, -1)}
        )
        .withColumn("spike_ratio", when(baseline > 0, col("revenue") / baseline))
    )


def monthly_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report month-over-month and year-over-year net revenue growth by country."""
    return compute_monthly_growth(read_table(spark, data_dir, "invoice_lines"))


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each country's daily net revenue with rolling means and a spike ratio."""
    return compute_daily_trend(read_table(spark, data_dir, "invoice_lines"))
