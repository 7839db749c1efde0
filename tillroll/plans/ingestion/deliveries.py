"""File-level checks on deliveries: structural validation and duplicate detection."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    count_if,
    lit,
    min_by,
    octet_length,
    replace,
    row_number,
    sha2,
    size,
    struct,
    unhex,
    xxhash64,
)

from tillroll.operators import parsing
from tillroll.operators.ordering import with_position
from tillroll.operators.skew import lookup_join
from tillroll.schemas import CSV_FIELDS
from tillroll.sources.tables import read_table
from tillroll.workspace import materialize

# A single-line file (e.g. header only) is a prefix of too many files to count as a redelivery.
MIN_REDELIVERY_LINES = 2

_HASH_HALVES = ("low", "high")
_FINGERPRINT_COLUMNS = ("position", "running_low", "running_high")


def profile_field_counts(raw_lines: DataFrame) -> DataFrame:
    """Count each file's headers and data lines with too few, the expected or too many fields."""
    is_header = parsing.is_header()
    extra_field_count = size("fields") - len(CSV_FIELDS)
    quote_count = octet_length("line_text") - octet_length(
        replace("line_text", lit('"'))
    )
    return (
        parsing.split_quoted_fields(raw_lines)
        .groupBy("file_id")
        .agg(
            count("*").alias("line_count"),
            count_if(is_header).alias("header_lines"),
            min_by(is_header, "line_no").alias("starts_with_header"),
            count_if(~is_header & (extra_field_count < 0)).alias("short_lines"),
            count_if(~is_header & (extra_field_count == 0)).alias("regular_lines"),
            count_if(~is_header & (extra_field_count > 0)).alias("wide_lines"),
            count_if(~is_header & (quote_count % 2 == 1)).alias("odd_quote_lines"),
        )
    )


def find_redeliveries(raw_lines: DataFrame) -> DataFrame:
    """Return the files that are an exact duplicate or a prefix of an earlier file.

    To avoid pairwise comparison, every file prefix is fingerprinted and each file's full
    fingerprint is joined to the earliest file with a matching prefix.
    """
    prefixes = _compute_prefix_fingerprints(
        raw_lines, _find_files_with_shared_prefix(raw_lines)
    )
    full_files = prefixes.filter(col("position") == col("group_size"))
    file_fingerprints = materialize(full_files.select("file_id", *_FINGERPRINT_COLUMNS))
    distinct_fingerprints = materialize(
        file_fingerprints.select(*_FINGERPRINT_COLUMNS).distinct()
    )
    originals = (
        lookup_join(prefixes, distinct_fingerprints, _FINGERPRINT_COLUMNS, "semi")
        .groupBy(*_FINGERPRINT_COLUMNS)
        .agg(F.min(struct("arrival", "file_id", "group_size")).alias("original"))
    )
    return (
        lookup_join(file_fingerprints, materialize(originals), _FINGERPRINT_COLUMNS)
        .filter(col("file_id") != col("original.file_id"))
        .select(
            "file_id",
            col("original.file_id").alias("original_file_id"),
            col("position").alias("line_count"),
            (col("position") == col("original.group_size")).alias("complete"),
        )
    )


def _find_files_with_shared_prefix(raw_lines: DataFrame) -> DataFrame:
    """Return `(file_id, arrival)` of files with matching first lines; only these can be duplicates."""
    file_window = Window.partitionBy("file_id").orderBy("line_no")
    prefix_hashes = (
        raw_lines.select("file_id", "line_no", xxhash64("line_text").alias("digest"))
        .withColumn("position", row_number().over(file_window))
        .filter(col("position") <= MIN_REDELIVERY_LINES)
        .groupBy("file_id")
        .agg(
            bit_xor(xxhash64("position", "digest")).alias("opening"),
            count("*").alias("n"),
        )
        .filter(col("n") == MIN_REDELIVERY_LINES)
    )
    arrival_times = raw_lines.groupBy("file_id").agg(
        F.min("delivered_at").alias("arrival")
    )
    files = prefix_hashes.join(arrival_times, "file_id")
    prefix_counts = files.groupBy("opening").agg(
        F.min("file_id").alias("file_id"), count("*").alias("n")
    )
    candidates = files.join(prefix_counts.filter(col("n") == 1), "file_id", "anti")
    return materialize(candidates.select("file_id", "arrival"))


def _compute_prefix_fingerprints(raw_lines: DataFrame, files: DataFrame) -> DataFrame:
    """Compute an order-sensitive 128-bit fingerprint of the file prefix ending at each line."""
    line_digests = lookup_join(raw_lines, files, "file_id").select(
        "file_id", "arrival", "line_no", unhex(sha2("line_text", 256)).alias("digest")
    )
    hash_columns = [
        xxhash64(lit(half), "position", "digest").cast("decimal(28, 0)").alias(half)
        for half in _HASH_HALVES
    ]
    numbered = with_position(line_digests, ["line_no"], groups=["file_id"])
    hashed = numbered.select("file_id", "arrival", "line_no", *hash_columns)
    return with_position(hashed, ["line_no"], groups=["file_id"], cumulate=_HASH_HALVES)


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the structure of every delivered file before it is used in reports."""
    return profile_field_counts(read_table(spark, data_dir, "invoice_csv"))


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find complete or truncated redeliveries that would be double-counted."""
    return find_redeliveries(read_table(spark, data_dir, "invoice_csv"))
