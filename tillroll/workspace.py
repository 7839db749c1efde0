"""Scratch storage in a directory shared across the cluster.

Intermediate results are materialized there as Parquet. This truncates lineage, survives executor
loss, and gives the planner accurate size statistics before it chooses a join strategy.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillroll import folders

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_scoped_scratch_dirs: ContextVar[list[str] | None] = ContextVar(
    "scoped_scratch", default=None
)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`; only a local session may go without one."""
    context = spark.sparkContext
    shared_dir = (
        spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or context.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_DIR_CONFIG_KEY} to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-"))
    return context.getCheckpointDir()


def generate_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, the default location for job output."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def write_scratch(spark: SparkSession, write: Callable[[str], None]) -> str:
    """Call `write` with a new scratch directory path and return that path.

    The directory is deleted when the enclosing `scratch_scope` ends, or else on application exit.
    """
    return _write_scratch_in_scope(spark, write, _scoped_scratch_dirs.get())


def _write_scratch_in_scope(
    spark: SparkSession, write: Callable[[str], None], scope: list[str] | None
) -> str:
    scratch_dir = generate_unique_path(spark, "scratch")
    try:
        write(scratch_dir)
    finally:
        if scope is None:
            file_system, path = folders.resolve_hadoop_path(spark, scratch_dir)
            file_system.deleteOnExit(path)
        else:
            scope.append(scratch_dir)
    return scratch_dir


def _remove_scratch(spark: SparkSession, scratch_dirs: list[str]) -> None:
    for scratch_dir in scratch_dirs:
        file_system, path = folders.resolve_hadoop_path(spark, scratch_dir)
        file_system.delete(path, True)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch directories on exit. Required for long-running jobs.

    DataFrames built inside the block cannot be used after it exits.
    """
    scratch_dirs: list[str] = []
    token = _scoped_scratch_dirs.set(scratch_dirs)
    try:
        yield
    finally:
        _scoped_scratch_dirs.reset(token)
        _remove_scratch(spark, scratch_dirs)


class IterationScratch:
    """Scratch storage for a loop in which each iteration depends only on the previous one."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._outer_scope = _scoped_scratch_dirs.get()
        self._kept: list[str] = []

    @contextmanager
    def next(self) -> Iterator[None]:
        """Scope one iteration and delete its scratch directories on exit.

        If the iteration called `keep`, results retained by earlier iterations are deleted too.
        """
        previous_count = len(self._kept)
        with scratch_scope(self._spark):
            yield
        if len(self._kept) > previous_count:
            _remove_scratch(self._spark, self._kept[:previous_count])
            del self._kept[:previous_count]

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize `df` and retain the result beyond the current iteration."""
        scratch_dir = _write_scratch_in_scope(
            self._spark, df.write.parquet, self._outer_scope
        )
        self._kept.append(scratch_dir)
        return self._spark.read.schema(df.schema).parquet(scratch_dir)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to scratch storage as Parquet and return a DataFrame that reads it back."""
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(write_scratch(spark, df.write.parquet))


def is_smaller_than(df: DataFrame, limit_bytes: int) -> bool:
    """Return whether the total input file size of `df` is nonzero and below `limit_bytes`."""
    return 0 < get_input_size_bytes(df) < limit_bytes


def get_input_size_bytes(df: DataFrame) -> int:
    """Return the total input file size of `df`, taken from Spark's file listing."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    scans = (leaves.apply(index) for index in range(leaves.size()))
    relations = (
        scan.relation() for scan in scans if scan.nodeName() == "LogicalRelation"
    )
    return sum(relation.sizeInBytes() for relation in relations)
