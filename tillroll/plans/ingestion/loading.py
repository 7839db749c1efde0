"""Load CSV deliveries into a typed table so that reports do not have to reparse the text."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_distinct, lit

from tillroll.functions.dates import parse_invoice_timestamp, month_label, utc_day
from tillroll.operators.parsing import parse_lines, short_lines
from tillroll.operators.skew import lookup_join
from tillroll.schemas import (
    LINE_COLUMNS,
    LINE_LOCATION_SCHEMA,
    LOCATION_COLUMNS,
    TYPED_LINE_SCHEMA,
)
from tillroll.sources.invoice_csv import read_invoice_csv, unpack_deliveries
from tillroll.sources.store import Store, Table
from tillroll.sources.tables import read_table
from tillroll.workspace import materialize, generate_unique_path

NO_MONTH = "none"

LINES = Table(
    "lines",
    f"{LINE_LOCATION_SCHEMA}, {TYPED_LINE_SCHEMA}, invoice_month string",
    partition_by="invoice_month",
)
QUARANTINE = Table("quarantine", f"{LINE_LOCATION_SCHEMA}, line_text string")
LOADED_FILES = Table(
    "loaded_files", "file_id bigint, delivered_at timestamp, line_count bigint"
)


def invoice_month() -> Column:
    """Return the invoice month as `yyyy-MM`, or `NO_MONTH` if the invoice date is invalid."""
    return coalesce(
        month_label(utc_day(parse_invoice_timestamp("invoice_date"))), lit(NO_MONTH)
    )


def split_valid_and_quarantined(raw_lines: DataFrame) -> dict[Table, DataFrame]:
    """Parse raw lines into typed rows, quarantining lines with too few fields and dropping headers."""
    parsed = parse_lines(raw_lines, [*LOCATION_COLUMNS, *LINE_COLUMNS])
    parsed = parsed.withColumn("invoice_month", invoice_month())
    return {LINES: parsed, QUARANTINE: short_lines(raw_lines)}


def load_deliveries(store: Store, raw_lines: DataFrame) -> int:
    """Load each file not yet in `store` in full, and return the number of files loaded.

    The lines, quarantine and loaded-files tables are committed atomically, so an interrupted or
    repeated load never writes a line twice.
    """
    files = raw_lines.groupBy("file_id").agg(
        F.min("delivered_at").alias("delivered_at"), count("*").alias("line_count")
    )
    new_files = materialize(files.join(store.read(LOADED_FILES), "file_id", "anti"))
    file_count = new_files.count()
    if file_count:
        new_lines = lookup_join(
            raw_lines, new_files.select("file_id"), "file_id", "semi"
        )
        store.commit(
            {**split_valid_and_quarantined(new_lines), LOADED_FILES: new_files}
        )
    return file_count


def summarize_store_by_month(store: Store) -> DataFrame:
    """Return the line count, file count and net units in `store` per outcome and invoice month."""
    loaded = store.read(LINES).select(
        lit("loaded").alias("outcome"), "invoice_month", "file_id", "units"
    )
    quarantined = store.read(QUARANTINE).select(
        lit("quarantined").alias("outcome"),
        lit(NO_MONTH).alias("invoice_month"),
        "file_id",
    )
    return (
        loaded.unionByName(quarantined, allowMissingColumns=True)
        .groupBy("outcome", "invoice_month")
        .agg(
            count("*").alias("line_count"),
            count_distinct("file_id").alias("file_count"),
            coalesce(F.sum("units"), lit(0)).alias("net_units"),
        )
    )


def scan_invoice_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the delivered CSV files into the typed lines used by all reports."""
    return read_invoice_csv(spark, unpack_deliveries(spark, data_dir))


def load_invoice_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load each delivered file exactly once into a month-partitioned table and summarize the table."""
    store = Store(spark, output or generate_unique_path(spark, "invoice-table"))
    load_deliveries(store, read_table(spark, data_dir, "invoice_csv"))
    return summarize_store_by_month(store)
