"""Compact the small files produced by daily appends into fewer, larger files."""

from functools import reduce
from math import ceil
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    floor,
    lit,
    pmod,
    spark_partition_id,
)

from tillroll.functions.dates import utc_day
from tillroll.operators.ordering import with_position
from tillroll.operators.skew import lookup_join
from tillroll.plans.ingestion.loading import invoice_month
from tillroll.schemas import SOURCE_TABLES
from tillroll.sources.store import Store, Table
from tillroll.sources.tables import read_table
from tillroll.workspace import materialize, generate_unique_path

TARGET_FILE_BYTES = 128 << 20
_LINES_PER_FILE = 5_000_000

# Above this many shuffle partitions, Spark buffers and spills each task's entire output.
_PARTITIONS_PER_SHUFFLE = 200
# Each shuffle rescans the input, so past this limit use more partitions per shuffle instead.
_MAX_SHUFFLES = 8

INVOICE_TABLE = Table(
    "lines",
    f"{SOURCE_TABLES['invoice_lines']}, invoice_month string",
    partition_by="invoice_month",
)


def store_by_arrival_day(store: Store, lines: DataFrame) -> None:
    """Initialize an empty store with `lines`, writing separate files per month and arrival day."""
    if not store.is_empty():
        return
    lines = lines.withColumns(
        {"day": utc_day("received_at"), "place": spark_partition_id()}
    )
    partition_counts = lines.groupBy("day").agg(
        F.ceil(count("*") / _LINES_PER_FILE).alias("wanted")
    )
    repartitioned = _repartition_by_day(lines, partition_counts).withColumn(
        "invoice_month", invoice_month()
    )
    store.commit({INVOICE_TABLE: repartitioned}, replace_parts=True)


def compact(store: Store, table: Table, target_bytes: int = TARGET_FILE_BYTES) -> int:
    """Compact the partitions of an append-only `table` that have more files than their size requires.

    All partitions are committed atomically, so an interrupted run changes nothing and repeating a
    completed run is a no-op. Returns the number of partitions rewritten.
    """
    partition_window = Window.partitionBy(table.partition_by)
    partition_bytes = F.sum("bytes").over(partition_window)
    target_count = F.ceil(partition_bytes / target_bytes)
    # Split each partition into equal byte ranges and assign each file to the range containing its midpoint.
    midpoint = F.sum("bytes").over(partition_window.orderBy("path")) - col("bytes") / 2
    files = _list_data_files(store, table).withColumns(
        {
            "due": count("*").over(partition_window) > target_count,
            "group": floor(midpoint / partition_bytes * target_count),
        }
    )
    grouped_files = files.filter("due").groupBy(table.partition_by, "group")
    file_groups = grouped_files.agg(collect_list("path").alias("paths")).collect()
    if file_groups:
        store.merge_files(
            table, [[unquote(path) for path in group.paths] for group in file_groups]
        )
    return len({group[table.partition_by] for group in file_groups})


def _repartition_by_day(lines: DataFrame, partition_counts: DataFrame) -> DataFrame:
    """Distribute each day's lines across its `wanted` partitions by source partition ID (`place`)."""
    end_offsets = with_position(
        materialize(partition_counts), ["day"], cumulate=["wanted"]
    )
    end_offsets = materialize(
        end_offsets.select(*partition_counts.columns, "running_wanted")
    )
    num_partitions = end_offsets.agg(F.sum("wanted")).first()[0] or 1
    partition_id = (col("running_wanted") - 1 - pmod("place", "wanted")).cast("int")
    assigned_lines = lookup_join(lines, end_offsets, "day").withColumn(
        "number", partition_id
    )
    range_size = max(_PARTITIONS_PER_SHUFFLE, ceil(num_partitions / _MAX_SHUFFLES))

    def shuffle_partition_range(start_id: int) -> DataFrame:
        range_lines = assigned_lines.filter(
            col("number").between(start_id, start_id + range_size - 1)
        )
        return range_lines.repartitionById(
            min(range_size, num_partitions - start_id), col("number") - start_id
        )

    return reduce(
        DataFrame.union,
        map(shuffle_partition_range, range(0, num_partitions, range_size)),
    )


def _list_data_files(store: Store, table: Table) -> DataFrame:
    """Return the partition value, `path` and size in `bytes` of each data file."""
    df = store.read(table)
    null_metadata = lit(None).cast("struct<file_path string, file_size bigint>")
    metadata = col("_metadata") if df.inputFiles() else null_metadata
    file_columns = metadata["file_path"].alias("path"), metadata["file_size"].alias(
        "bytes"
    )
    return df.select(table.partition_by, *file_columns).distinct()


def compact_invoice_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact the daily files in each monthly partition of the invoice table and summarize the result."""
    store = Store(spark, output or generate_unique_path(spark, "compacted-lines"))
    store_by_arrival_day(store, read_table(spark, data_dir, "invoice_lines"))

    def count_files_by_month(alias: str) -> DataFrame:
        return (
            _list_data_files(store, INVOICE_TABLE)
            .groupBy("invoice_month")
            .agg(count("*").alias(alias))
        )

    files_before = count_files_by_month("files_before")
    compact(store, INVOICE_TABLE, target_bytes)
    monthly_stats = (
        store.read(INVOICE_TABLE)
        .groupBy("invoice_month")
        .agg(
            count("*").alias("line_count"),
            count_distinct(utc_day("received_at")).alias("arrival_days"),
            coalesce(F.sum("units"), lit(0)).alias("net_units"),
        )
    )
    return monthly_stats.join(files_before, "invoice_month").join(
        count_files_by_month("files_after"), "invoice_month"
    )
