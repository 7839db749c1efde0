"""Streaming jobs that maintain best-seller rankings and detect quick returns."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    date_add,
    date_sub,
    desc,
    explode,
    lit,
    row_number,
    sequence,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.dates import SECONDS_PER_DAY, seconds_between
from tillroll.operators.admission import filter_valid_dates, movements, sold
from tillroll.operators.skew import lookup_join, repartition_for_fanout
from tillroll.sources.store import Store, Table
from tillroll.sources.tables import stream_table
from tillroll.streaming.sinks import commit_batches, read_matching_history
from tillroll.workspace import materialize, generate_unique_path

WINDOW_DAYS = 7
TOP_N = 5

DAILY_UNITS = Table(
    "daily_units",
    "description string, units bigint, sale_date date",
    partition_by="sale_date",
)
BEST_SELLERS = Table(
    "best_sellers",
    "window_start date, rank bigint, description string, units_sold bigint",
    key=("window_start",),
)

MOVEMENTS = Table(
    "movements",
    "customer_id string, stock_code string, size bigint, is_return boolean, sold_at timestamp, "
    "sale_date date",
    partition_by="sale_date",
)
QUICK_RETURNS = Table(
    "quick_returns",
    "customer_id string, stock_code string, returned_at timestamp, units_returned bigint, "
    "purchased_at timestamp",
    key=("customer_id", "stock_code", "returned_at", "units_returned"),
)

_RETURN_JOIN_KEYS = ["customer_id", "stock_code", "size"]


def start_best_sellers(
    lines: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain `BEST_SELLERS` over seven-day windows that slide by one day."""
    sales = filter_valid_dates(sold(lines, "description")).select(*DAILY_UNITS.columns)
    return commit_batches(sales, output, _compute_best_seller_updates, interval)


def _compute_best_seller_updates(
    store: Store, sales: DataFrame
) -> dict[Table, DataFrame]:
    """Aggregate the batch's daily units and re-rank the affected windows.

    Units are stored and shuffled per day, which takes a seventh of the rows needed per window.
    Totals only increase, so only previously ranked products and those in the batch can rank.
    """
    sales_by_day = sales.groupBy("sale_date", "description")
    batch_units = materialize(sales_by_day.agg(F.sum("units").alias("units")))
    start_dates = sequence(date_sub("sale_date", WINDOW_DAYS - 1), "sale_date")
    window_start = explode(start_dates).alias("window_start")
    affected_windows = materialize(
        batch_units.select("sale_date").distinct().select(window_start).distinct()
    )

    overlap_days = WINDOW_DAYS - 1
    daily_units = read_matching_history(
        store, DAILY_UNITS, batch_units, ["description"], overlap_days, overlap_days
    ).unionByName(batch_units)
    window_totals = (
        repartition_for_fanout(daily_units, "description")
        .select("*", window_start)
        .groupBy("window_start", "description")
        .agg(F.sum("units").alias("units_sold"))
    )
    rank_window = Window.partitionBy("window_start").orderBy(
        desc("units_sold"), "description"
    )

    def select_top_n(df: DataFrame) -> DataFrame:
        ranked = df.withColumn("rank", row_number().over(rank_window))
        return ranked.filter(col("rank") <= TOP_N)

    candidates = (
        lookup_join(
            select_top_n(window_totals), affected_windows, "window_start", "semi"
        )
        .unionByName(store.read(BEST_SELLERS, among=affected_windows))
        .groupBy("window_start", "description")
        .agg(F.max("units_sold").alias("units_sold"))
    )
    rankings = select_top_n(candidates).withColumn("rank", col("rank").cast("bigint"))
    return {DAILY_UNITS: batch_units, BEST_SELLERS: rankings}


def start_quick_returns(
    lines: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain `QUICK_RETURNS`: returns that exactly match a purchase in the previous 24 hours."""
    derived_columns = {
        "size": F.abs(col("units").cast("bigint")),
        "is_return": col("units") < 0,
    }
    stock_movements = (
        movements(lines).withColumns(derived_columns).select(*MOVEMENTS.columns)
    )
    return commit_batches(stock_movements, output, _find_new_quick_returns, interval)


def _find_new_quick_returns(store: Store, batch: DataFrame) -> dict[Table, DataFrame]:
    """Match returns to purchases across the batch and the stored movements.

    Either side may arrive first, so history is read from one day before to one day after each date.
    A return is emitted only if it or its matching purchase is new in this batch.
    """
    new_movements = materialize(batch)
    history = read_matching_history(
        store, MOVEMENTS, new_movements, _RETURN_JOIN_KEYS, before=1, after=1
    )
    candidates = new_movements.withColumn("is_new", lit(True)).unionByName(
        history, allowMissingColumns=True
    )
    candidates = candidates if store.is_empty() else materialize(candidates)
    is_return = col("is_return")
    return_keys = materialize(
        candidates.filter(is_return).select(*_RETURN_JOIN_KEYS).distinct()
    )

    # A purchase can match returns on the same day or the next. Replicate it to both days so that
    # each day can be matched independently.
    day = col("sale_date")
    match_days = when(is_return, array(day)).otherwise(array(day, date_add(day, 1)))
    running_window = Window.partitionBy(*_RETURN_JOIN_KEYS, "day").orderBy("sold_at")
    quick_returns = (
        lookup_join(candidates, return_keys, _RETURN_JOIN_KEYS, "semi")
        .groupBy(*MOVEMENTS.columns)
        .agg(bool_or("is_new").alias("is_new"))
        .withColumn("day", explode(match_days))
        .withColumn(
            "bought",
            F.max(when(~is_return, struct("sold_at", "is_new"))).over(running_window),
        )
        .filter(is_return & (col("is_new") | col("bought.is_new")))
        .filter(seconds_between("bought.sold_at", "sold_at") <= SECONDS_PER_DAY)
        .withColumn("purchased_at", col("bought.sold_at"))
        .withColumnsRenamed({"sold_at": "returned_at", "size": "units_returned"})
    )
    return {MOVEMENTS: new_movements, QUICK_RETURNS: quick_returns}


def stream_top_products(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the top five products by units sold for each seven-day sliding window."""
    output = output or generate_unique_path(spark, "live-best-sellers")
    start_best_sellers(
        stream_table(spark, data_dir, "invoice_lines"), output
    ).awaitTermination()
    return Store(spark, output).read(BEST_SELLERS)


def stream_quick_returns(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flag purchases fully returned within 24 hours, which inflate the gross product ranking."""
    output = output or generate_unique_path(spark, "quick-returns")
    start_quick_returns(
        stream_table(spark, data_dir, "invoice_lines"), output
    ).awaitTermination()
    return Store(spark, output).read(QUICK_RETURNS)
