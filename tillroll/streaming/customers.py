"""Streaming customer activity tracking and sessionization."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    greatest,
    isnotnull,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.dates import (
    SECONDS_PER_DAY,
    SECONDS_PER_MINUTE,
    seconds_between,
    utc_day,
)
from tillroll.functions.text import has_text
from tillroll.operators.admission import (
    aggregate_by_invoice_date,
    drop_blank_keys,
    with_sale_time,
)
from tillroll.sources.store import Store, Table
from tillroll.sources.tables import stream_table
from tillroll.streaming.sinks import (
    commit_batches,
    read_matching_history,
    upsert_batches,
)
from tillroll.workspace import materialize, generate_unique_path

SESSION_GAP = 30 * SECONDS_PER_MINUTE

CUSTOMERS = Table(
    "customers",
    "customer_id string, purchase_count bigint, first_seen timestamp, last_seen timestamp, "
    "last_country string",
    key=("customer_id",),
)
# Sessions are partitioned by start day. The rare session longer than a day could overlap any later
# day, so it goes in a dedicated partition that every batch reads.
_LONG_SESSIONS = "long"
_SESSIONS = Table(
    "sessions",
    "customer_id string, session_start timestamp, session_end timestamp, line_count bigint, "
    "units_sold bigint, superseded boolean, day string",
    key=("customer_id", "session_start", "day"),
    partition_by="day",
)


def start_customer_activity(
    lines: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Start streaming upserts into `CUSTOMERS`. Recency uses invoice date, not arrival time."""
    location = when(
        isnotnull("sold_at") & has_text("country"), struct("sold_at", "country")
    )
    customers = (
        with_sale_time(drop_blank_keys(lines, "customer_id"))
        .groupBy("customer_id")
        .agg(
            count("*").alias("purchase_count"),
            F.min("sold_at").alias("first_seen"),
            F.max("sold_at").alias("last_seen"),
            F.max(location)["country"].alias("last_country"),
        )
    )
    return upsert_batches(customers, output, CUSTOMERS, interval)


def start_sessions(
    lines: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Sessionize the stream into `output`. A gap of over 30 minutes starts a new session."""
    activity = drop_blank_keys(lines, "customer_id").select(
        "customer_id", "invoice_date", "units"
    )
    return commit_batches(activity, output, _compute_session_updates, interval)


def read_sessions(store: Store) -> DataFrame:
    """Read the current sessions, including those that new lines could still extend."""
    return _drop_superseded(store.read(_SESSIONS))


def _drop_superseded(sessions: DataFrame) -> DataFrame:
    return sessions.filter(~col("superseded")).drop("superseded", "day")


def _compute_session_updates(
    store: Store, activity: DataFrame
) -> dict[Table, DataFrame]:
    """Merge a batch with its customers' stored sessions. A late line may merge two sessions.

    The batch is first sessionized per day. This spreads a hot customer key across tasks and leaves
    at most 47 partial sessions per customer and day to merge across days and with stored sessions.
    """
    per_minute = aggregate_by_invoice_date(
        activity, "customer_id", units_sold=greatest("units", lit(0))
    ).select(
        "customer_id",
        "sale_date",
        col("sold_at").alias("session_start"),
        col("sold_at").alias("session_end"),
        col("lines").alias("line_count"),
        "units_sold",
        lit(True).alias("is_new"),
    )
    day_keys = ["customer_id", "sale_date"]
    incoming = materialize(
        _merge_sessions(_with_session_start(per_minute, day_keys), day_keys)
    )

    stored = read_matching_history(
        store, _SESSIONS, incoming, ["customer_id"], before=2, after=1
    )
    if not store.is_empty():
        customer_ids = materialize(incoming.select("customer_id").distinct())
        stored = materialize(
            stored.union(store.read(_SESSIONS, [_LONG_SESSIONS], customer_ids))
        )
    stored = _drop_superseded(stored).withColumn("is_new", lit(False))
    segments = _with_session_start(
        incoming.drop("sale_date").unionByName(stored), ["customer_id"]
    )

    session_window = Window.partitionBy("customer_id", "start")
    partition = _session_partition("session_start", "session_end")
    new_partition = _session_partition("start", "end")
    key_changed = (col("start") != col("session_start")) | (partition != new_partition)
    segments_with_end = segments.withColumn(
        "end", F.max("session_end").over(session_window)
    )
    superseded = segments_with_end.filter(~col("is_new") & key_changed)
    upserts = _merge_sessions(segments, ["customer_id"]).filter("is_new")
    changes = upserts.withColumn("superseded", lit(False)).unionByName(
        superseded.drop("start", "end").withColumn("superseded", lit(True))
    )
    return {_SESSIONS: changes.withColumn("day", partition)}


def _session_partition(start_col: str, end_col: str) -> Column:
    is_long = seconds_between(start_col, end_col) > SECONDS_PER_DAY
    return when(is_long, _LONG_SESSIONS).otherwise(utc_day(start_col).cast("string"))


def _with_session_start(segments: DataFrame, group_keys: list[str]) -> DataFrame:
    """Add a `start` column with the start time of each activity segment's session."""
    time_window = Window.partitionBy(*group_keys).orderBy("session_start")
    prior_end = F.max("session_end").over(
        time_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_start = prior_end.isNull() | (
        seconds_between(prior_end, "session_start") > SESSION_GAP
    )
    with_starts = segments.withColumn("start", when(is_start, col("session_start")))
    return with_starts.withColumn("start", F.max("start").over(time_window))


def _merge_sessions(segments: DataFrame, group_keys: list[str]) -> DataFrame:
    return segments.groupBy(*group_keys, col("start").alias("session_start")).agg(
        F.max("session_end").alias("session_end"),
        F.sum("line_count").alias("line_count"),
        F.sum("units_sold").alias("units_sold"),
        bool_or("is_new").alias("is_new"),
    )


def stream_customer_activity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert each customer's line count and latest activity into the customer table."""
    output = output or generate_unique_path(spark, "live-customers")
    lines = stream_table(spark, data_dir, "invoice_lines")
    start_customer_activity(lines, output).awaitTermination()
    return Store(spark, output).read(CUSTOMERS)


def stream_customer_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Group each customer's lines into sessions, so that follow-up orders count as one visit."""
    output = output or generate_unique_path(spark, "sessions")
    start_sessions(
        stream_table(spark, data_dir, "invoice_lines"), output
    ).awaitTermination()
    return read_sessions(Store(spark, output))
