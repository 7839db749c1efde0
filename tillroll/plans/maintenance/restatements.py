"""Apply corrected and voided invoices to the stored lines and the monthly revenue report.

A revision either replaces all lines of its invoice or voids the invoice. The highest revision
takes precedence regardless of arrival order.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from tillroll.functions.columns import sum_if
from tillroll.functions.numbers import magnitude, sum_money
from tillroll.operators.admission import (
    filter_valid_revenue_lines,
    aggregate_by_invoice_date,
)
from tillroll.operators.skew import lookup_join
from tillroll.schemas import LINE_COLUMNS, TYPED_LINE_SCHEMA
from tillroll.sources.store import Store, Table
from tillroll.sources.tables import get_table_version, read_table
from tillroll.workspace import materialize, generate_unique_path, get_input_size_bytes

# Invoices are hashed into partitions of about this size, so a correction rewrites only one partition.
TARGET_PARTITION_BYTES = 128 << 20
_MIN_PARTITIONS = 32
_PARTITION_COUNT_PREFIX = "parts-"

# `revision` is null on original lines. A voided invoice keeps a tombstone row so that an older,
# late-arriving revision cannot restore it.
LINES = Table(
    "lines",
    f"{TYPED_LINE_SCHEMA}, revision int, voided boolean, part int",
    key=("invoice_no",),
    partition_by="part",
    rewrite=True,
)

# `corrections` is a checksum of the revisions applied to a report row. Unlike a large sum of
# doubles, it is deterministic across runs, so it can identify the rows that need to be replaced.
_CHECKSUM_TYPE = "decimal(38, 0)"
MONTHLY_REVENUE = Table(
    "monthly_revenue",
    f"country string, line_count bigint, revenue double, corrections {_CHECKSUM_TYPE}, month_start date",
    partition_by="month_start",
)
_ORIGINAL_SUMS = Table(
    "original_sums",
    "country string, month_start date, magnitude int, lines bigint, amount double",
)
_VERSION_PREFIX = "edition-"

_REPORT_KEYS = ["country", "month_start"]


def get_latest_revisions(restated: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the highest `revision` per invoice and `extra_keys`, and whether any of its rows is `voided`."""
    latest = F.max(struct("revision", "voided")).alias("latest")
    group_keys = ["invoice_no", *extra_keys]
    return restated.groupBy(*group_keys).agg(latest).select(*group_keys, "latest.*")


def _get_revision_lines(revisions: DataFrame, restated: DataFrame) -> DataFrame:
    """Return the `restated` rows that match a non-voided revision in the materialized `revisions`."""
    active_revisions = revisions.filter(~col("voided")).select("invoice_no", "revision")
    return lookup_join(restated, active_revisions, active_revisions.columns, "semi")


def _invoice_partition_id(num_partitions: int) -> Column:
    return pmod(xxhash64("invoice_no"), lit(num_partitions)).cast("int")


def initialize_lines(store: Store, lines: DataFrame) -> None:
    """Initialize an empty store with the original lines. The input size determines the partition count."""
    if store.is_empty():
        num_partitions = max(
            get_input_size_bytes(lines) // TARGET_PARTITION_BYTES, _MIN_PARTITIONS
        )
        new_columns = {
            "revision": lit(None).cast("int"),
            "voided": lit(False),
            "part": _invoice_partition_id(num_partitions),
        }
        store.commit(
            {LINES: lines.withColumns(new_columns)},
            f"{_PARTITION_COUNT_PREFIX}{num_partitions}",
        )


def apply_restatements(store: Store, restated: DataFrame) -> int:
    """Upsert or delete whole invoices in one commit and return the number of invoices changed.

    Revisions no newer than the stored one are ignored, so batches can be replayed or out of order.
    Only the restated invoices' partitions are read, and only those that change are rewritten.
    """
    if store.is_empty():
        raise ValueError(
            f"Store the original lines in {store.root} before correcting them"
        )
    partition_expr = _invoice_partition_id(
        int(store.batches()[0].removeprefix(_PARTITION_COUNT_PREFIX))
    )
    revisions = materialize(get_latest_revisions(restated))
    partition_ids = [
        partition_id
        for (partition_id,) in revisions.select(partition_expr).distinct().collect()
    ]
    applied_revisions = (
        store.read(LINES, partition_ids)
        .filter(col("revision").isNotNull())
        .groupBy("invoice_no")
        .agg(F.max("revision").alias("applied"))
    )
    newer_revisions = materialize(
        revisions.join(applied_revisions, "invoice_no", "left")
        .filter(isnull("applied") | (col("revision") > col("applied")))
        .drop("applied")
    )
    changed_count = newer_revisions.count()
    if changed_count:
        tombstones = newer_revisions.filter("voided")
        upserts = _get_revision_lines(newer_revisions, restated).unionByName(
            tombstones, allowMissingColumns=True
        )
        store.commit({LINES: upserts.withColumn("part", partition_expr)})
    return changed_count


def current_lines(store: Store) -> DataFrame:
    """Return the current non-voided lines for reporting. `revision` is 0 for lines never restated."""
    active_lines = store.read(LINES).filter(~col("voided"))
    return active_lines.select(
        *LINE_COLUMNS, coalesce("revision", lit(0)).alias("revision")
    )


def refresh_monthly_revenue(
    store: Store, lines: DataFrame, restated: DataFrame, source_version: str = ""
) -> DataFrame:
    """Apply all restatements to the stored report and return the affected rows.

    `lines` is fully aggregated only once per `source_version`. After that, each total is computed
    from the stored baseline by subtracting the restated invoices' lines and adding their revisions.
    """
    version_batches = [
        batch_id for batch_id in store.batches() if batch_id.startswith(_VERSION_PREFIX)
    ]
    if version_batches[-1:] != [_VERSION_PREFIX + source_version]:
        baseline = materialize(
            _aggregate_amounts(lines.withColumn("change", lit("original")))
        )
        baseline_report = _build_updated_report(
            store,
            _compute_restatement_effects(baseline.withColumn("corrections", lit(0))),
        )
        tables = {_ORIGINAL_SUMS: baseline, MONTHLY_REVENUE: baseline_report}
        store.commit(tables, _VERSION_PREFIX + source_version, replace_parts=True)

    revisions = materialize(get_latest_revisions(restated))
    removed = lookup_join(lines, revisions, "invoice_no").withColumn(
        "change", lit("removed")
    )
    added = _get_revision_lines(revisions, restated).withColumn("change", lit("added"))
    checksum = xxhash64("invoice_no", "revision").cast(_CHECKSUM_TYPE)
    changes = _aggregate_amounts(removed.unionByName(added), corrections=checksum)
    baseline = store.read(_ORIGINAL_SUMS).withColumn("change", lit("original"))
    effects = materialize(
        _compute_restatement_effects(
            changes.unionByName(baseline, allowMissingColumns=True)
        )
    )

    report = _build_updated_report(store, effects)
    changed_months = materialize(
        report.filter("differs").select("month_start").distinct()
    )
    if not changed_months.isEmpty():
        replacement_rows = lookup_join(report, changed_months, "month_start", "semi")
        store.commit({MONTHLY_REVENUE: replacement_rows}, replace_parts=True)
    affected = effects.filter(col("removed_lines") + col("added_lines") > 0)
    return affected.drop("line_count", "corrections")


def _aggregate_amounts(lines: DataFrame, **measures: Column) -> DataFrame:
    """Count valid lines and sum `amount` and `measures` per country, month, `change` and `magnitude`."""
    valid_lines = filter_valid_revenue_lines(lines).withColumn(
        "magnitude", magnitude("amount")
    )
    totals_by_date = aggregate_by_invoice_date(
        valid_lines, "country", "change", "magnitude", amount="amount", **measures
    )
    agg_exprs = [F.sum(name).alias(name) for name in ("lines", "amount", *measures)]
    return totals_by_date.groupBy(*_REPORT_KEYS, "change", "magnitude").agg(*agg_exprs)


def _compute_restatement_effects(aggregates: DataFrame) -> DataFrame:
    """Compute the lines removed and added, and the revenue before and after, per country and month."""
    sums_by_change = [
        sum_if(col("change") == change_type, measure).alias(f"{change_type}_{measure}")
        for change_type in ("original", "removed", "added")
        for measure in ("lines", "amount")
    ]
    checksum = (
        coalesce(F.sum("corrections"), lit(0)).cast(_CHECKSUM_TYPE).alias("corrections")
    )
    remaining_lines = col("original_lines") - col("removed_lines")
    remaining_amount = when(
        remaining_lines > 0, col("original_amount") - col("removed_amount")
    ).otherwise(0)
    return (
        aggregates.groupBy(*_REPORT_KEYS, "magnitude")
        .agg(*sums_by_change, checksum)
        .groupBy(*_REPORT_KEYS)
        .agg(
            F.sum("removed_lines").alias("removed_lines"),
            F.sum("added_lines").alias("added_lines"),
            sum_money("original_amount").alias("revenue_before"),
            sum_money(remaining_amount + col("added_amount")).alias("revenue_after"),
            F.sum(remaining_lines + col("added_lines")).alias("line_count"),
            checksum,
        )
    )


def _build_updated_report(store: Store, effects: DataFrame) -> DataFrame:
    """Build the report from `effects`, flagging changes in `differs`. Rows with no lines left are zeroed."""
    stored = store.read(MONTHLY_REVENUE).select(
        *_REPORT_KEYS, "line_count", "corrections"
    )
    stored = stored.toDF(*_REPORT_KEYS, "had_lines", "had_corrections")
    joined = effects.withColumnRenamed("revenue_after", "revenue").join(
        stored, _REPORT_KEYS, "full"
    )
    has_changed = struct("line_count", "corrections") != struct(
        "had_lines", "had_corrections"
    )
    return joined.fillna(0).withColumn("differs", has_changed)


def upsert_restated_invoices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the corrections to the stored invoice lines and return the current version."""
    store = Store(spark, output or generate_unique_path(spark, "current-lines"))
    initialize_lines(store, read_table(spark, data_dir, "invoice_lines"))
    apply_restatements(store, read_table(spark, data_dir, "restated_lines"))
    return current_lines(store)


def refresh_restated_revenue(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the corrections to the stored monthly revenue report and return the affected rows."""
    store = Store(spark, output or generate_unique_path(spark, "monthly-revenue"))
    lines = read_table(spark, data_dir, "invoice_lines")
    restated = read_table(spark, data_dir, "restated_lines")
    return refresh_monthly_revenue(store, lines, restated, get_table_version(lines))
