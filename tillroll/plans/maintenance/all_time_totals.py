"""All-time product and customer totals, built incrementally from saved totals and new lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    inline,
    isnotnull,
    lit,
    struct,
    trunc,
)

from tillroll.functions.columns import content_hash
from tillroll.functions.dates import utc_day
from tillroll.functions.text import trim_padding
from tillroll.operators.admission import drop_blank_keys
from tillroll.operators.skew import lookup_join
from tillroll.operators.totals import RANKED_TOTALS
from tillroll.sources.store import Store, Table
from tillroll.sources.tables import read_table
from tillroll.sources.tsv import parse_totals
from tillroll.workspace import materialize, generate_unique_path, scratch_scope

# Each saved total can use the full 64-bit range, so sum in a wider type to avoid overflow.
_WIDE_DECIMAL = "decimal(38, 0)"

TOTALS = Table(
    "totals",
    f"report string, key string, saved_total {_WIDE_DECIMAL}, added_total bigint",
    key=("report", "key"),
)
_ARRIVAL_DAYS = Table(
    "arrival_days", f"day date, lines bigint, checksum {_WIDE_DECIMAL}", key=("day",)
)
_DAILY_CONTRIBUTIONS = Table(
    "added_per_day",
    "day date, report string, key string, added bigint, month date",
    key=("day",),
    partition_by="month",
)


def initialize_totals(store: Store, saved_totals: DataFrame) -> None:
    """Initialize an empty store with the totals from previous runs, summed across periods."""
    if not store.is_empty():
        return
    initial_totals = (
        saved_totals.filter(col("report").isin(*RANKED_TOTALS))
        .groupBy(*TOTALS.key)
        .agg(F.sum(col("total").cast(_WIDE_DECIMAL)).alias("saved_total"))
    )
    store.commit(
        {TOTALS: initial_totals.withColumn("added_total", lit(0).cast("bigint"))}
    )


def merge_lines(store: Store, lines: DataFrame, batch_id: str) -> None:
    """Merge a batch of lines, upserting only changed keys. Skip it if `batch_id` is already committed."""
    if not store.has(batch_id):
        store.commit(
            {TOTALS: _compute_updated_totals(store, _compute_contributions(lines))},
            batch_id,
        )


def merge_arrivals(store: Store, lines: DataFrame) -> None:
    """Merge the changes to the `lines` table since the last call, in one batch per year.

    The store tracks each arrival day's row count, checksum and contributions. Changed days are
    reaggregated and their contributions replaced, so late data is counted regardless of its
    timestamp. Days deleted from the source table keep their contributions.
    """
    lines = lines.withColumn("day", utc_day("received_at"))
    checksum = F.sum(
        content_hash("description", "units", "customer_id").cast(_WIDE_DECIMAL)
    )
    daily_stats = lines.groupBy("day").agg(
        count("*").alias("lines"), checksum.alias("checksum")
    )
    changed_days = materialize(
        daily_stats.join(store.read(_ARRIVAL_DAYS), _ARRIVAL_DAYS.columns, "anti")
    )
    month = trunc("day", "month").alias("month")
    months_by_year = changed_days.groupBy(F.year("day")).agg(
        collect_set(month.cast("string"))
    )
    for year, months in sorted(months_by_year.collect()):
        with scratch_scope(store.spark):
            batch_days = changed_days.filter(F.year("day") == year)
            new = _compute_contributions(
                lookup_join(lines, batch_days.select("day"), "day", "semi"), "day"
            )
            old = store.read(
                _DAILY_CONTRIBUTIONS, months, batch_days.select("day")
            ).withColumnRenamed("added", "before")
            grouped = new.unionByName(old, allowMissingColumns=True).groupBy(
                "day", *TOTALS.key
            )
            agg_exprs = [
                coalesce(F.sum(name), lit(0)).alias(name)
                for name in ("added", "before")
            ]
            contributions = materialize(grouped.agg(*agg_exprs).select("*", month))
            deltas = contributions.withColumn("added", col("added") - col("before"))
            store.commit(
                {
                    TOTALS: _compute_updated_totals(store, deltas),
                    _DAILY_CONTRIBUTIONS: contributions,
                    _ARRIVAL_DAYS: batch_days,
                }
            )


def _compute_contributions(lines: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return each line's positive contribution (`added`) per `report` and `key`."""

    def build_entry(report: str, key_column: str, increment: Column) -> Column:
        columns = (
            lit(report).alias("report"),
            trim_padding(key_column).alias("key"),
            increment.alias("added"),
        )
        return struct(*columns)

    entries = array(
        build_entry("products", "description", col("units")),
        build_entry("customers", "customer_id", lit(1)),
    )
    return drop_blank_keys(
        lines.select(*passthrough_columns, inline(entries)), "key"
    ).filter(col("added") > 0)


def _compute_updated_totals(store: Store, contributions: DataFrame) -> DataFrame:
    """Return the changed `TOTALS` rows to upsert. `saved_total` is null for keys with no saved total."""
    deltas = contributions.groupBy(*TOTALS.key).agg(F.sum("added").alias("new"))
    merged = deltas.filter(col("new") != 0).join(
        store.read(TOTALS), list(TOTALS.key), "left"
    )
    return merged.withColumn(
        "added_total", coalesce("added_total", lit(0)) + col("new")
    )


def read_current_totals(store: Store) -> DataFrame:
    """Return the saved, added and combined totals. Values that overflow a bigint are null."""
    totals = store.read(TOTALS).filter(
        isnotnull("saved_total") | (col("added_total") > 0)
    )
    saved_total = coalesce("saved_total", lit(0))
    return totals.select(
        *TOTALS.key,
        saved_total.try_cast("bigint").alias("saved_total"),
        "added_total",
        (saved_total + col("added_total")).try_cast("bigint").alias("total"),
    )


def merge_saved_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the all-time totals by merging new lines into the totals from previous runs."""
    store = Store(spark, output or generate_unique_path(spark, "all-time-totals"))
    initialize_totals(store, parse_totals(read_table(spark, data_dir, "totals_tsv")))
    merge_arrivals(store, read_table(spark, data_dir, "invoice_lines"))
    return read_current_totals(store)
