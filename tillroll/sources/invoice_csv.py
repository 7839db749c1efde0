"""Invoice CSV files: UTF-8 text with one record per physical line."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.text import protect_leading_bom
from tillroll.operators.parsing import parse_lines
from tillroll.schemas import LINE_COLUMNS
from tillroll.sources.tables import read_table
from tillroll.workspace import write_scratch


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of a file, directory or glob pattern into a `line_text` column."""
    return spark.read.schema("line_text string").text(path).select("line_text")


def read_invoice_csv(
    spark: SparkSession, path: str, columns: Sequence[str] = LINE_COLUMNS
) -> DataFrame:
    """Read CSV files into typed lines, skipping headers and lines with too few fields."""
    return parse_lines(read_text_lines(spark, path), columns)


def unpack_deliveries(spark: SparkSession, data_dir: str) -> str:
    """Export the lines archived in `invoice_csv` as text files and return their directory."""
    raw_lines = read_table(spark, data_dir, "invoice_csv")
    return write_scratch(
        spark, raw_lines.select(protect_leading_bom("line_text")).write.text
    )
