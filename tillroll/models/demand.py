"""Weekly demand forecast per product, for inventory planning."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    date_add,
    datediff,
    explode,
    floor,
    greatest,
    inline,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
)

from tillroll.functions.columns import sum_if
from tillroll.models.fitting import fit_linear_model
from tillroll.operators.admission import filter_valid_dates, sold
from tillroll.operators.skew import aggregate_by_partition
from tillroll.sources.tables import read_table
from tillroll.workspace import materialize

DEFAULT_CUTOFF = date(2023, 10, 2)
HORIZON_WEEKS = 4
ACTIVE_WEEKS = 12
YEAR_WEEKS = 52


def forecast_demand(
    lines: DataFrame, cutoff: date, outlier_factor: float | None = 20.0
) -> DataFrame:
    """Return forecast and actual units per recently sold product for the four weeks from `cutoff`.

    Sales are too sparse for per-product models, so one global regression combines each product's
    moving averages with its sales in the same period last year. It is trained on rolling forecast
    origins spaced four weeks apart across the history.

    Training labels are capped at `outlier_factor` * (12-week average + 5 units), so that outliers
    such as a barcode entered as a quantity do not distort the fit. Pass None to disable the cap.
    """
    sales = sold(lines, "stock_code")
    examples = aggregate_by_partition(
        sales, ["stock_code"], lambda df: _build_forecast_examples(df, cutoff)
    )
    examples = materialize(examples)
    quarter_level = col("quarter_level")
    prediction = fit_linear_model(
        examples.filter(col("origin") < 0),
        features=[
            col("month_level"),
            quarter_level,
            col("year_level"),
            col("season_level"),
        ],
        label=least("demand", (quarter_level + 5) * outlier_factor),
        family="gaussian",
        fallback=quarter_level,
        # Down-weight high-volume products because variance grows with sales volume.
        weight=1 / (1 + greatest(quarter_level, "year_level", "season_level")),
    )
    return examples.filter(col("origin") == 0).select(
        "stock_code",
        date_add(lit(cutoff), 7 * col("ahead")).alias("week_start"),
        greatest(prediction, lit(0.0)).alias("forecast_units"),
        col("units").alias("actual_units"),
    )


def _build_forecast_examples(sales: DataFrame, cutoff: date) -> DataFrame:
    """Build one example per product, forecast origin and horizon week (`ahead`).

    Each row holds the moving averages known at the origin and the target week's sales. `demand`
    excludes uncharged lines, which are stock corrections and point-of-sale tests.
    """
    is_charged = isnull("unit_price") | (col("unit_price") > 0)
    weekly_sales = (
        filter_valid_dates(sales)
        .withColumn("week", floor(datediff("sale_date", lit(cutoff)) / 7))
        .groupBy("stock_code", "week")
        .agg(F.sum("units").alias("units"), sum_if(is_charged, "units").alias("demand"))
    )
    offset = col("week") - col("origin")

    def average_demand(first_week: int, last_week: int) -> Column:
        return sum_if(offset.between(first_week, last_week), "demand") / (
            last_week - first_week + 1
        )

    targets = [
        struct(
            lit(horizon).alias("ahead"),
            average_demand(horizon - YEAR_WEEKS - 3, horizon - YEAR_WEEKS + 3).alias(
                "season_level"
            ),
            sum_if(offset == horizon, "demand").alias("demand"),
            sum_if(offset == horizon, "units").alias("units"),
        )
        for horizon in range(HORIZON_WEEKS)
    ]
    first_origin = col("week") - pmod("week", lit(HORIZON_WEEKS))
    origins = sequence(first_origin, col("week") + YEAR_WEEKS + 3, lit(HORIZON_WEEKS))
    return (
        weekly_sales.withColumn("origin", explode(origins))
        .filter(col("origin") <= 0)
        .groupBy("stock_code", "origin")
        .agg(
            bool_or(offset.between(-ACTIVE_WEEKS, -1)).alias("active"),
            average_demand(-HORIZON_WEEKS, -1).alias("month_level"),
            average_demand(-ACTIVE_WEEKS, -1).alias("quarter_level"),
            average_demand(-YEAR_WEEKS, -1).alias("year_level"),
            array(*targets).alias("targets"),
        )
        .filter("active")
        .select("*", inline("targets"))
        .drop("active", "targets")
    )


def product_demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Forecast each product's weekly units for the four weeks from `cutoff`, a Monday."""
    return forecast_demand(read_table(spark, data_dir, "invoice_lines"), cutoff)
