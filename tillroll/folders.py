"""File system helpers that use the Hadoop FileSystem API to support any storage Spark can read."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def require_absent(spark: SparkSession, *paths: str) -> None:
    """Fail fast with `FileExistsError` if any output path already exists."""
    for path in paths:
        if exists(spark, path):
            raise FileExistsError(f"Output folder {path} already exists")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in `folder`, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def count_entries(spark: SparkSession, folder: str) -> int:
    """Count the entries in `folder`. This is much faster than fetching their names."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    return len(fs.listStatus(hadoop_path)) if fs.exists(hadoop_path) else 0


def create_marker(spark: SparkSession, path: str) -> None:
    """Atomically create an empty marker file, failing if it already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, False).close()
