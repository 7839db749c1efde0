"""Report and totals files: headerless, unquoted `key<TAB>value` lines in UTF-8."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    get,
    monotonically_increasing_id,
    size,
    split,
)

from tillroll import folders
from tillroll.functions.columns import ColumnOrName, with_pushdown_barrier
from tillroll.functions.numbers import parse_integer
from tillroll.functions.text import (
    protect_leading_bom,
    sanitize_tsv_field,
    trim_padding,
)
from tillroll.operators.ordering import with_row_number
from tillroll.operators.skew import repartition_by_range
from tillroll.schemas import SOURCE_TABLES
from tillroll.sources.tables import create_empty_df, read_table
from tillroll.workspace import write_scratch

# Spark numbers part files with five digits; beyond that, file names no longer sort in report order.
_MAX_FILES = 100_000


def write_report(
    df: DataFrame,
    path: str,
    order_by: Sequence[ColumnOrName],
    files: int | None = None,
    folders_by: Sequence[str] = (),
) -> None:
    """Write a key and a value column as TSV, sorted by `order_by` across files in name order.

    Spark chooses the number of files unless `files` is given; each is written by one task.
    `folders_by` lists partition columns, and each partition gets its own report. Fails if `path`
    exists, leaving it untouched.
    """
    folders.require_absent(df.sparkSession, path)
    key_col, value_col = [name for name in df.columns if name not in folders_by][:2]
    order_by = [*folders_by, *order_by]
    partitioned = repartition_by_range(df, order_by, files and min(files, _MAX_FILES))
    line = concat_ws("\t", sanitize_tsv_field(key_col), col(value_col).cast("string"))
    (
        partitioned.sortWithinPartitions(*order_by)
        .select(*folders_by, line.alias("line_text"))
        .write.partitionBy(*folders_by)
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        .text(path)
    )


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the report at `path` has a `_SUCCESS` marker."""
    return folders.exists(spark, f"{path}/_SUCCESS")


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a report as `(position, line_text)`, numbering lines across files in name order."""
    lines = spark.read.text(path).select(
        col("_metadata.file_name").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("read_order"),
        col("value").alias("line_text"),
    )
    return with_row_number(lines, ["file", "block", "read_order"]).select(
        "position", "line_text"
    )


def parse_totals(lines: DataFrame) -> DataFrame:
    """Parse `line_text` into `key` and `total`, skipping malformed lines.

    After trimming, a valid line has exactly two tab-separated fields, the second a 64-bit integer.
    """
    fields = col("pieces")
    return (
        lines.withColumn(
            "pieces", with_pushdown_barrier(split(trim_padding("line_text"), "\t"))
        )
        .filter(size(fields) == 2)
        .withColumn("key", trim_padding(get(fields, 0)))
        .withColumn(
            "total",
            with_pushdown_barrier(
                parse_integer(trim_padding(get(fields, 1)), "bigint")
            ),
        )
        .filter(col("total").isNotNull())
        .drop("line_text", "pieces")
    )


def read_totals(spark: SparkSession, path: str) -> DataFrame:
    """Read saved totals files as `(key, total)`."""
    return parse_totals(spark.read.schema("line_text string").text(path))


def read_saved_runs(spark: SparkSession, path: str) -> DataFrame:
    """Read the totals of many runs, each in a folder `report=.../period_start=...`."""
    schema = SOURCE_TABLES["totals_tsv"]
    if not any(name.startswith("report=") for name in folders.list_names(spark, path)):
        return parse_totals(create_empty_df(spark, schema))
    # Spark reads an empty partition value as null, so restore the empty report name.
    return parse_totals(spark.read.schema(schema).text(path).fillna({"report": ""}))


def unpack_saved_runs(spark: SparkSession, data_dir: str) -> str:
    """Export the lines archived in `totals_tsv` as text files, with one directory per run."""
    raw_lines = read_table(spark, data_dir, "totals_tsv")
    raw_lines = raw_lines.withColumn("line_text", protect_leading_bom("line_text"))
    return write_scratch(
        spark, raw_lines.write.partitionBy("report", "period_start").text
    )
