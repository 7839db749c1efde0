"""Price history, price outliers and price elasticity derived from invoice lines."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lag,
    lead,
    log,
    regr_intercept,
    regr_r2,
    regr_slope,
    row_number,
    struct,
    when,
)

from tillroll.functions.numbers import is_positive_finite
from tillroll.operators.admission import (
    filter_valid_dates,
    drop_blank_keys,
    exclude_returns,
)
from tillroll.operators.medians import compute_median_bounds
from tillroll.operators.skew import lookup_join
from tillroll.sources.tables import read_table
from tillroll.workspace import materialize


def _filter_priced_lines(lines: DataFrame) -> DataFrame:
    return drop_blank_keys(lines, "stock_code").filter(is_positive_finite("unit_price"))


def compute_price_periods(lines: DataFrame) -> DataFrame:
    """Return periods of consecutive selling days with the same most frequent price per product.

    `valid_to` is the first day of the next period. Lines are aggregated to one row per product
    and day before the window functions run.
    """
    daily_prices = (
        filter_valid_dates(exclude_returns(_filter_priced_lines(lines)))
        .groupBy("stock_code", "sale_date", "unit_price")
        .count()
        .groupBy("stock_code", "sale_date")
        .agg(F.max(struct("count", "unit_price"))["unit_price"].alias("unit_price"))
    )
    date_window = Window.partitionBy("stock_code").orderBy("sale_date")
    full_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    period_starts = daily_prices.withColumns(
        {
            "changed": ~col("unit_price").eqNullSafe(
                lag("unit_price").over(date_window)
            ),
            "days_left": count("*").over(full_window)
            - row_number().over(date_window)
            + 1,
        }
    ).filter("changed")
    return period_starts.select(
        "stock_code",
        col("sale_date").alias("valid_from"),
        lead("sale_date").over(date_window).alias("valid_to"),
        "unit_price",
        (col("days_left") - lead("days_left", 1, 0).over(date_window)).alias(
            "selling_days"
        ),
    )


def find_price_outliers(
    lines: DataFrame, factor: int = 4, min_lines: int = 10
) -> DataFrame:
    """Return lines priced above `median * factor` or below `median / factor` for their product."""
    priced_lines = _filter_priced_lines(lines).select(
        "invoice_no", "stock_code", "quantity", "unit_price"
    )
    median_prices = (
        compute_median_bounds(priced_lines, "stock_code", "unit_price")
        .filter(col("row_count") >= min_lines)
        .select("stock_code", col("lower_middle").alias("usual_price"))
    )
    price = col("unit_price")
    median_price = col("usual_price")
    return (
        lookup_join(priced_lines, materialize(median_prices), "stock_code")
        .filter((price > median_price * factor) | (price < median_price / factor))
        .select(
            *priced_lines.columns,
            median_price,
            (price / median_price).alias("price_ratio")
        )
    )


def fit_elasticities(
    lines: DataFrame, min_lines: int = 30, min_prices: int = 3
) -> DataFrame:
    """Fit a least-squares regression of ln(units) on ln(price) for each product.

    The fit needs only moments, which are partially aggregated before the shuffle, so a product's
    lines never have to be moved to a single partition.
    """
    y, x = log("units"), log("unit_price")
    r_squared = when(F.min("units") < F.max("units"), regr_r2(y, x))
    return (
        exclude_returns(_filter_priced_lines(lines))
        .groupBy("stock_code")
        .agg(
            count("*").alias("line_count"),
            count_distinct("unit_price").alias("prices"),
            F.round(regr_slope(y, x), 6).alias("elasticity"),
            F.round(regr_intercept(y, x), 6).alias("intercept"),
            F.round(r_squared, 6).alias("r_squared"),
        )
        .filter((col("line_count") >= min_lines) & (col("prices") >= min_prices))
        .drop("prices")
    )


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each product's price history as validity periods."""
    return compute_price_periods(read_table(spark, data_dir, "invoice_lines"))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List lines with outlier prices, such as those caused by a misplaced decimal point."""
    return find_price_outliers(read_table(spark, data_dir, "invoice_lines"))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of demand for each product."""
    return fit_elasticities(read_table(spark, data_dir, "invoice_lines"))
