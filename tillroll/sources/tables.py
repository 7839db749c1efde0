"""Parquet table I/O. A source table is the file or directory `<data_dir>/<name>.parquet`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, lit, xxhash64
from pyspark.sql.types import StructType

from tillroll import folders
from tillroll.schemas import SOURCE_TABLES

_BATCH_BYTES_PER_CORE = 256 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a whole source table."""
    return spark.read.schema(SOURCE_TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def get_table_version(df: DataFrame) -> str:
    """Return a fingerprint of the paths, sizes and modification times of the source files."""
    metadata_fields = ("file_path", "file_size", "file_modification_time")
    file_hash = xxhash64(*[f"_metadata.{field}" for field in metadata_fields])
    return str(
        df.select(file_hash.alias("stamp")).distinct().agg(bit_xor("stamp")).first()[0]
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int | None = None
) -> DataFrame:
    """Read a source table as a stream of existing and newly arriving files.

    A backlog is processed in micro-batches of about `batch_bytes`, by default a few tasks per core.
    """
    batch_bytes = (
        batch_bytes or _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    # The file stream source rejects a single file path but accepts a glob that matches it.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    return (
        spark.readStream.schema(SOURCE_TABLES[name])
        .option("maxBytesPerTrigger", batch_bytes)
        .option("maxFileAge", "36500d")
        .parquet(pattern)
    )


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new table and return a DataFrame that reads it. Fails if `path` exists."""
    folders.require_absent(df.sparkSession, path)
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame the optimizer knows is empty, so it can prune joins and unions with it."""
    null_cols = [
        lit(None).cast(f.dataType).alias(f.name) for f in StructType.fromDDL(schema)
    ]
    return spark.range(1).select(*null_cols).limit(0)
