"""Streaming sinks that commit micro-batches to a store exactly once."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_add, date_sub, explode, sequence
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillroll.sources.store import Store, Table
from tillroll.workspace import materialize, scratch_scope

BatchChanges = Callable[[Store, DataFrame], Mapping[Table, DataFrame]]


def start_writer(
    writer: DataStreamWriter, checkpoint_dir: str, interval: str | None
) -> StreamingQuery:
    """Start a query that triggers every `interval`, such as `1 minute`.

    Without an interval, process all available data and then stop.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )


def commit_batches(
    stream: DataFrame, output: str, compute_changes: BatchChanges, interval: str | None
) -> StreamingQuery:
    """Apply `compute_changes` to each update-mode micro-batch and commit to the store at `output`.

    Spark does not prune columns for `compute_changes`, so select only those it needs in `stream`.
    """
    store = Store(stream.sparkSession, output)

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        commit_name = f"batch-{batch_id}"
        if store.has(commit_name):
            # Already committed before a restart. Consume the batch so that Spark updates its state.
            batch.write.format("noop").mode("append").save()
            return
        with scratch_scope(batch.sparkSession):
            store.commit(compute_changes(store, batch), commit_name)

    writer = stream.writeStream.outputMode("update").foreachBatch(commit_batch)
    return start_writer(writer, f"{output}/_checkpoint", interval)


def upsert_batches(
    aggregates: DataFrame, output: str, table: Table, interval: str | None
) -> StreamingQuery:
    """Upsert each micro-batch's updated rows from a streaming aggregation into a keyed table."""
    return commit_batches(
        aggregates, output, lambda _, updates: {table: updates}, interval
    )


def read_matching_history(
    store: Store,
    table: Table,
    batch: DataFrame,
    join_keys: Sequence[str],
    before: int,
    after: int,
) -> DataFrame:
    """Read stored rows that match `batch` on `join_keys`, pruning partitions by date.

    Reads from `before` days before to `after` days after each `sale_date` in the batch. `table`
    must be partitioned by day. Cost scales with the batch, regardless of history length.
    """
    if store.is_empty():
        return store.read(table)
    date_range = sequence(date_sub("sale_date", before), date_add("sale_date", after))
    dates = (
        batch.select("sale_date").distinct().select(explode(date_range).alias("day"))
    )
    partitions = [
        day for (day,) in dates.select(col("day").cast("string")).distinct().collect()
    ]
    return store.read(
        table, partitions, among=materialize(batch.select(*join_keys).distinct())
    )
