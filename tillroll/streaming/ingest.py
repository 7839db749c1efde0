"""Streaming ingestion jobs that parse CSV lines and deduplicate invoice lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    first,
    isnotnull,
    isnull,
    lit,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.columns import content_hash
from tillroll.functions.dates import SECONDS_PER_DAY, seconds_between
from tillroll.operators.admission import with_sale_time
from tillroll.operators.skew import aggregate_by_partition, lookup_join
from tillroll.plans.ingestion import loading
from tillroll.schemas import LINE_COLUMNS, TYPED_LINE_SCHEMA
from tillroll.sources.store import Store, Table
from tillroll.sources.tables import stream_table
from tillroll.streaming.sinks import commit_batches, read_matching_history
from tillroll.workspace import materialize, generate_unique_path

# Lines that arrive more than this long after their sale time are rejected for manual review.
MAX_ALLOWED_LATENESS = 30 * SECONDS_PER_DAY

DISTINCT_LINES = Table(
    "lines",
    f"{TYPED_LINE_SCHEMA}, line_hash bigint, sale_date date",
    partition_by="sale_date",
    arranged=True,
)
REJECTED_LINES = Table(
    "set_aside", f"{TYPED_LINE_SCHEMA}, received_at timestamp, reason string"
)

_NUMERIC_COLUMNS = ("quantity", "unit_price")
_LINES_PER_FILE = 250_000


def start_csv_ingestion(
    raw_lines: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Append typed lines to `loading.LINES` and incomplete lines to `loading.QUARANTINE`."""
    return commit_batches(
        raw_lines,
        output,
        lambda _, batch: loading.split_valid_and_quarantined(batch),
        interval,
    )


def start_dropping_copies(
    lines: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate lines into `DISTINCT_LINES`; route undated or late lines to `REJECTED_LINES`."""
    return commit_batches(lines, output, _deduplicate_batch, interval)


def _deduplicate_batch(store: Store, batch: DataFrame) -> dict[Table, DataFrame]:
    is_too_late = seconds_between("sold_at", "received_at") > MAX_ALLOWED_LATENESS
    reason = when(isnull("sold_at"), "undated").when(is_too_late, "too_late")
    classified = with_sale_time(batch).withColumn("reason", reason)
    classified = materialize(classified.select(*REJECTED_LINES.columns, "sale_date"))
    line_hash = content_hash(*LINE_COLUMNS).alias("line_hash")
    accepted = classified.filter(isnull("reason")).select(
        *LINE_COLUMNS, line_hash, "sale_date"
    )
    # Duplicates share a sale date, so only that date's partition needs to be checked.
    emitted = read_matching_history(
        store, DISTINCT_LINES, accepted, ["line_hash"], before=0, after=0
    )
    emitted = emitted.withColumn("passed", lit(True))
    file_count = ceil(count("*") / _LINES_PER_FILE).alias("files")
    files_per_day = materialize(accepted.groupBy("sale_date").agg(file_count))

    # Duplicates also hash to the same file, so one shuffle covers deduplication and the write.
    def with_file_id(df: DataFrame) -> DataFrame:
        file_id = pmod(xxhash64("invoice_no", "invoice_date"), "files")
        return lookup_join(df, files_per_day, "sale_date").withColumn("file", file_id)

    lines = with_file_id(accepted.unionByName(emitted, allowMissingColumns=True))
    partition_keys = ["sale_date", "file"]
    new_lines = aggregate_by_partition(
        lines,
        partition_keys,
        _get_unemitted_lines,
        like=with_file_id(accepted),
        weight=2,
    )
    return {
        DISTINCT_LINES: new_lines.select("*", line_hash),
        REJECTED_LINES: classified.filter(isnotnull("reason")),
    }


def _get_unemitted_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate lines, dropping any group with an already emitted row (marked `passed`)."""
    # Grouping normalizes -0.0 to 0.0, so restore the numeric values from one of the original rows.
    return (
        lines.groupBy("sale_date", "file", *LINE_COLUMNS)
        .agg(
            count("passed").alias("passed"),
            *[first(name).alias(f"given_{name}") for name in _NUMERIC_COLUMNS],
        )
        .filter(col("passed") == 0)
        .withColumns({name: col(f"given_{name}") for name in _NUMERIC_COLUMNS})
    )


def stream_ingest_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest CSV lines into a typed table exactly once, quarantining incomplete lines."""
    output = output or generate_unique_path(spark, "ingested-lines")
    start_csv_ingestion(
        stream_table(spark, data_dir, "invoice_csv"), output
    ).awaitTermination()
    return Store(spark, output).read(loading.LINES).drop("invoice_month")


def stream_drop_repeated_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate a stream whose source repeats lines and resends invoices."""
    output = output or generate_unique_path(spark, "distinct-lines")
    start_dropping_copies(
        stream_table(spark, data_dir, "invoice_lines"), output
    ).awaitTermination()
    return Store(spark, output).read(DISTINCT_LINES).select(*LINE_COLUMNS)
