"""Join and partitioning strategies for data with skewed keys."""

from collections.abc import Callable, Sequence
from math import ceil

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
)

from tillroll.functions.columns import ColumnOrName
from tillroll.session import shuffle_partitions
from tillroll.workspace import is_smaller_than, materialize

# Broadcast a lookup only if both its on-disk size and its uncompressed size are within limits.
BROADCAST_BYTES = 8 << 20
UNPACKED_BYTES = 64 << 20

ROWS_PER_SALT = 200_000
SAMPLE_FRACTION = 0.001

# Approximate number of rows that one task can aggregate in a few hundred megabytes.
ROWS_PER_TASK = 1_000_000

ONE_RANGE_BYTES = 2 << 20
_SMALL_TASK_BYTES = 8 << 20

# Logical plan nodes that cost no more than a scan.
_SCAN_PLAN_NODES = {
    "Project",
    "Filter",
    "Union",
    "LogicalRelation",
    "LocalRelation",
    "Range",
}


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed `df` to a `lookup` with few rows per key (inner, left, semi or anti).

    `lookup` must be file-backed (e.g. from `materialize`) with only filters or projections applied,
    so that the file size bounds its size. Small lookups are broadcast; others use a salted join.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), keys, how)
    return salted_join(df, lookup, keys, how)


def fits_broadcast(lookup: DataFrame) -> bool:
    """Check whether the measured size of the file-backed `lookup` is small enough to broadcast."""
    return is_smaller_than(lookup, BROADCAST_BYTES) and _fits_in_memory(lookup)


def _fits_in_memory(lookup: DataFrame) -> bool:
    """Check the uncompressed size of `lookup`, skipping the measurement for tiny files.

    Repetitive strings and arrays take far more space in memory than on disk.
    """
    if is_smaller_than(lookup, UNPACKED_BYTES // 1000):
        return True
    row_bytes = octet_length(struct("*").cast("string"))
    return (lookup.agg(F.sum(row_bytes)).first()[0] or 0) < UNPACKED_BYTES


def salted_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join by salting the hot keys of `df` and replicating their lookup rows for every salt.

    The salt is derived from the row's source partition ID. Unlike a random number, it is stable
    across task retries, and unlike a hash, it also separates identical rows.

    Counting rows and detecting hot keys both re-evaluate `df`, so it is materialized first unless
    it is a plain scan. The join uses more than the session's shuffle partitions if needed to sort.
    """
    df = df if _is_scan(df) else materialize(df)
    default_partitions = shuffle_partitions(df.sparkSession)
    # Sorting a row takes about half the memory of aggregating it.
    num_partitions = max(
        default_partitions, task_count_for_rows(df.sparkSession, df.count() / 2)
    )

    def sort_merge_join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
        if num_partitions > default_partitions:
            left = left.repartition(num_partitions, *on)
            right = right.repartition(num_partitions, *on)
        # The hint stops Spark from broadcasting `df`, whose size it underestimates after an explode.
        return left.join(right.hint("merge"), on, how)

    hot_keys = _find_hot_keys(df, keys, num_partitions, ROWS_PER_SALT)
    if hot_keys.isEmpty():
        return sort_merge_join(df, lookup, list(keys))

    def with_salt_count(side_df: DataFrame) -> DataFrame:
        salt_count = coalesce("_salts", lit(1)).alias("_salts")
        return side_df.join(
            broadcast(hot_keys), _hot_key_join_conditions(keys), "left"
        ).select(*side_df.columns, salt_count)

    salted_df = with_salt_count(df).withColumn(
        "_salt", spark_partition_id() % col("_salts")
    )
    salt_values = explode(sequence(lit(0), col("_salts") - 1))
    replicated_lookup = (
        with_salt_count(lookup).withColumn("_salt", salt_values).drop("_salts")
    )
    return sort_merge_join(
        salted_df.drop("_salts"), replicated_lookup, [*keys, "_salt"]
    ).drop("_salt")


def aggregate_by_partition(
    df: DataFrame,
    keys: Sequence[str],
    agg_fn: Callable[[DataFrame], DataFrame],
    like: DataFrame | None = None,
    weight: float = 1.0,
) -> DataFrame:
    """Run `agg_fn` on partitions of bounded size. All of its groupings must include `keys`.

    Intended for high-cardinality aggregations, with nearly as many groups as rows. Spark would hold
    every group in memory for a partial aggregation that gains little, then again after the shuffle
    in a fixed number of tasks. This repartitions by key once, scaling the partition count with the
    row count. Only keys too large for one task use Spark's default plan, where partial aggregation
    does reduce the shuffle.

    `df` is counted and sampled first; pass `like` to use a cheaper DataFrame with the same keys
    instead. `weight` scales the row count for wide rows or rows that `agg_fn` fans out.
    """
    like = df if like is None else like
    row_count = like.count()
    num_partitions = task_count_for_rows(df.sparkSession, row_count * weight)
    hot_keys = (
        _find_hot_keys(like, keys, num_partitions, ROWS_PER_TASK)
        if row_count > ROWS_PER_TASK
        else None
    )
    if hot_keys is None or hot_keys.isEmpty():
        return agg_fn(df.repartition(num_partitions, *keys))
    non_skewed_df, skewed_df = (
        df.join(broadcast(hot_keys), _hot_key_join_conditions(keys), how)
        for how in ("anti", "semi")
    )
    return agg_fn(non_skewed_df.repartition(num_partitions, *keys)).unionByName(
        agg_fn(skewed_df)
    )


def _is_scan(df: DataFrame) -> bool:
    def has_only_scan_nodes(plan: JavaObject) -> bool:
        children = plan.children()
        child_plans = (children.apply(index) for index in range(children.size()))
        return plan.nodeName() in _SCAN_PLAN_NODES and all(
            map(has_only_scan_nodes, child_plans)
        )

    return has_only_scan_nodes(df._jdf.queryExecution().analyzed())


def _find_hot_keys(
    df: DataFrame, keys: Sequence[str], num_partitions: int, rows_per_salt: int
) -> DataFrame:
    """Detect hot keys from a sample and return the number of salts for each.

    Returns at most `num_partitions` keys; any other key has less than one partition's share of rows.
    A key may get several salts per partition, because hashing does not distribute them evenly.
    """
    sampled = df.select(*keys).sample(fraction=SAMPLE_FRACTION, seed=0)
    required_salts = F.ceil(count("*") / (SAMPLE_FRACTION * rows_per_salt))
    return materialize(
        sampled.groupBy(*[col(key).alias(f"_hot_{key}") for key in keys])
        .agg(least(required_salts, lit(4 * num_partitions)).cast("int").alias("_salts"))
        .filter(col("_salts") > 1)
        .orderBy(desc("_salts"))
        .limit(num_partitions)
    )


def _hot_key_join_conditions(keys: Sequence[str]) -> list[Column]:
    return [col(key).eqNullSafe(col(f"_hot_{key}")) for key in keys]


def repartition_for_fanout(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition before a fan-out, whose parallelism Spark would base on its small input."""
    return df.repartition(task_count(df), *keys)


def repartition_by_range(
    df: DataFrame, order_by: Sequence[ColumnOrName], num_partitions: int | None = None
) -> DataFrame:
    """Range-partition by `order_by` into `num_partitions`, or as many as the data size requires.

    A plain scan that needs only one partition is coalesced to avoid sampling and a shuffle.
    """
    is_single_partition = (
        num_partitions == 1 if num_partitions else is_smaller_than(df, ONE_RANGE_BYTES)
    )
    if is_single_partition and _is_scan(df):
        return df.coalesce(1)
    return (
        df.repartitionByRange(num_partitions, *order_by)
        if num_partitions
        else df.repartitionByRange(*order_by)
    )


def rebalance(df: DataFrame, key: str | None) -> DataFrame:
    """Rebalance for a write partitioned by `key`, limiting small files and splitting large keys.

    Spark would give a small input to one task, which would create all directories sequentially.
    """
    if key is None:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if is_smaller_than(df, cores * _SMALL_TASK_BYTES):
        return df.repartition(cores, key)
    return df.hint("rebalance", key)


def task_count_for_rows(
    spark: SparkSession, row_count: float, rows_per_task: int | None = None
) -> int:
    """Return a task count that uses the available cores with at most `rows_per_task` rows each."""
    min_tasks = min(spark.sparkContext.defaultParallelism, shuffle_partitions(spark))
    return max(min_tasks, ceil(row_count / (rows_per_task or ROWS_PER_TASK)))


def task_count(df: DataFrame) -> int:
    """Return the session's shuffle partition count, capped at the core count for small inputs."""
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    num_partitions = shuffle_partitions(spark)
    return (
        cores
        if cores < num_partitions and is_smaller_than(df, cores * _SMALL_TASK_BYTES)
        else num_partitions
    )
