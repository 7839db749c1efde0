"""Streaming revenue aggregations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, when
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.dates import SECONDS_PER_HOUR, seconds_between, utc_hour
from tillroll.functions.numbers import round_money, sum_money
from tillroll.operators.admission import filter_valid_revenue_lines, filter_valid_dates
from tillroll.operators.totals import country_revenue, compute_total_from_raw
from tillroll.sources.store import Store, Table
from tillroll.sources.tables import stream_table
from tillroll.streaming.sinks import start_writer, upsert_batches
from tillroll.workspace import generate_unique_path

LATENESS_THRESHOLD = 72 * SECONDS_PER_HOUR

SALES = Table(
    "sales", "country string, revenue double, line_count bigint", key=("country",)
)
HOURLY_REVENUE = Table(
    "hourly_revenue",
    "country string, hour_start timestamp, line_count bigint, revenue double, "
    "late_lines bigint, late_revenue double",
    key=("country", "hour_start"),
)


def start_sales_report(
    raw_lines: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain `SALES` so that it matches the batch report over all CSV lines received so far."""
    totals = compute_total_from_raw(country_revenue, raw_lines).withColumn(
        "revenue", round_money("revenue")
    )
    return upsert_batches(totals, output, SALES, interval)


def _with_late_flag(lines: DataFrame) -> DataFrame:
    is_late = seconds_between("sold_at", "received_at") > LATENESS_THRESHOLD
    return filter_valid_dates(filter_valid_revenue_lines(lines)).withColumn(
        "late", is_late
    )


def start_hourly_revenue(
    lines: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain `HOURLY_REVENUE`, aggregating late-arriving lines separately."""
    is_late, amount = col("late"), col("amount")
    hourly_totals = (
        _with_late_flag(lines)
        .groupBy("country", utc_hour("sold_at").alias("hour_start"))
        .agg(
            count_if(~is_late).alias("line_count"),
            sum_money(when(~is_late, amount)).alias("revenue"),
            count_if(is_late).alias("late_lines"),
            sum_money(when(is_late, amount)).alias("late_revenue"),
        )
    )
    return upsert_batches(hourly_totals, output, HOURLY_REVENUE, interval)


def start_late_lines(
    lines: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Append late-arriving lines to the Parquet table `<output>/late_lines`."""
    late_lines = _with_late_flag(lines).filter("late").select(*lines.columns)
    writer = late_lines.writeStream.format("parquet").option(
        "path", f"{output}/late_lines"
    )
    return start_writer(writer, f"{output}/_late_lines_checkpoint", interval)


def stream_sales_per_country(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the revenue-per-country report as CSV files arrive."""
    output = output or generate_unique_path(spark, "live-sales")
    start_sales_report(
        stream_table(spark, data_dir, "invoice_csv"), output
    ).awaitTermination()
    return Store(spark, output).read(SALES)


def stream_hourly_revenue(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report hourly revenue per country, tracking lines over three days late separately."""
    output = output or generate_unique_path(spark, "hourly-revenue")
    lines = stream_table(spark, data_dir, "invoice_lines")
    for query in [start_hourly_revenue(lines, output), start_late_lines(lines, output)]:
        query.awaitTermination()
    return Store(spark, output).read(HOURLY_REVENUE)
