"""Check that loads, merges and restatements are idempotent and independent of batching."""

from datetime import UTC, date, datetime

from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod

from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    concurrent,
    create_df,
    line,
    get_physical_plan,
    collect_rows,
    snapshot_files,
    write_source_table,
)
from tillroll.plans.ingestion import deliveries, loading
from tillroll.plans.maintenance import all_time_totals, compaction, restatements
from tillroll.plans.reports import audit
from tillroll.sources.store import Store
from tillroll.sources.tables import read_table
from tillroll.sources.tsv import parse_totals


@concurrent
def test_each_file_is_loaded_once(spark, awkward_tables, tmp_path):
    raw_df = read_table(spark, awkward_tables, "invoice_csv")
    store = Store(spark, str(tmp_path))
    assert loading.load_deliveries(store, raw_df.filter("file_id > 95")) == 5
    assert loading.load_deliveries(store, raw_df) == 6
    snapshot = snapshot_files(tmp_path)
    assert loading.load_deliveries(store, raw_df) == 0
    assert snapshot_files(tmp_path) == snapshot

    assert_matches_sql(
        loading.summarize_store_by_month(store),
        loading.load_invoice_table,
        awkward_tables,
    )
    months = {folder.name.split("=")[1] for folder in tmp_path.rglob("invoice_month=*")}
    assert months == {"2024-01", "2024-02", "none"}
    assert (
        store.read(loading.QUARANTINE).exceptAll(raw_df.drop("delivered_at")).isEmpty()
    )


@concurrent
def test_rejected_lines_are_unchanged_and_partitioned_by_report(
    spark, awkward_tables, tmp_path
):
    audit.quarantine_rejected_lines(spark, awkward_tables, str(tmp_path / "rejected"))
    raw_rows = set(
        collect_rows(
            read_table(spark, awkward_tables, "invoice_csv").drop("delivered_at")
        )
    )
    for report in ("sales", "products", "customers"):
        rejected_df = spark.read.parquet(
            str(tmp_path / "rejected" / f"report={report}")
        )
        assert set(collect_rows(rejected_df.drop("reason"))) < raw_rows


def test_redeliveries_are_detected_when_files_span_tasks(
    spark, awkward_tables, as_if_large
):
    complete = [(100, 98, 301, True), (99, 98, 301, True)]
    truncated = [(97, 98, 100, False), (95, 96, 20, False)]
    assert_same_rows(
        deliveries.redelivered_files(spark, awkward_tables), complete + truncated
    )


@concurrent
def test_totals_are_unaffected_by_batching_and_replays(spark, awkward_tables, tmp_path):
    store = Store(spark, str(tmp_path))
    saved_df = parse_totals(read_table(spark, awkward_tables, "totals_tsv"))
    lines_df = read_table(spark, awkward_tables, "invoice_lines")
    for bucket in (1, 0, 1):
        all_time_totals.initialize_totals(store, saved_df)
        batch_df = lines_df.filter(pmod(F.hash("invoice_no"), 2) == bucket)
        all_time_totals.merge_lines(store, batch_df, f"half-{bucket}")
    totals_df = all_time_totals.read_current_totals(store)
    assert_matches_sql(totals_df, all_time_totals.merge_saved_totals, awkward_tables)


@concurrent
def test_incremental_run_merges_only_new_lines(spark, tmp_path):
    write_source_table(
        tmp_path, "totals_tsv", [("products", date(2021, 1, 1), "MUG\t10")]
    )
    lines = [
        line(units=day, received_at=datetime(2023, 1, day, tzinfo=UTC))
        for day in (1, 2)
    ]
    for line_count, added_units in [(1, 1), (2, 3), (2, 3)]:
        data_dir = write_source_table(tmp_path, "invoice_lines", lines[:line_count])
        totals_df = all_time_totals.merge_saved_totals(
            spark, data_dir, f"{tmp_path}/totals"
        )
        product_row = ("products", "MUG", 10, added_units, 10 + added_units)
        assert_same_rows(
            totals_df, [product_row, ("customers", "7", 0, line_count, line_count)]
        )


@concurrent
def test_incremental_run_counts_lines_regardless_of_received_at(spark, tmp_path):
    write_source_table(
        tmp_path, "totals_tsv", [("products", date(2021, 1, 1), "MUG\t10")]
    )
    backdated = line(units=7, received_at=datetime(2022, 6, 1, tzinfo=UTC))
    lines = [line(units=1), line(units=5), backdated]
    corrected = [line(units=2, customer_id="8")]
    runs = [
        (lines[:1], [("MUG", 11), ("7", 1)]),
        (lines, [("MUG", 23), ("7", 3)]),
        (corrected, [("MUG", 19), ("7", 1), ("8", 1)]),
        (lines, [("MUG", 23), ("7", 3)]),
    ]
    for source_rows, expected in runs:
        data_dir = write_source_table(tmp_path, "invoice_lines", source_rows)
        totals_df = all_time_totals.merge_saved_totals(
            spark, data_dir, f"{tmp_path}/totals"
        )
        assert_same_rows(totals_df.select("key", "total"), expected)


@concurrent
def test_saved_totals_allow_intermediate_sums_beyond_int64(spark, tmp_path):
    max_long = 2**63 - 1
    tsv_lines = [
        f"FITS\t{max_long}",
        "FITS\t5",
        "FITS\t-6",
        f"TOO MUCH\t{max_long}",
        "TOO MUCH\t1",
    ]
    write_source_table(
        tmp_path,
        "totals_tsv",
        [("products", date(2021, 1, 1), text) for text in tsv_lines],
    )
    totals_df = all_time_totals.merge_saved_totals(
        spark, write_source_table(tmp_path, "invoice_lines", [])
    )
    assert_same_rows(
        totals_df.select("key", "total"), [("FITS", max_long - 1), ("TOO MUCH", None)]
    )


@concurrent
def test_restatements_are_order_independent_and_idempotent(
    spark, awkward_tables, tmp_path
):
    store = Store(spark, str(tmp_path))
    restated_df = read_table(spark, awkward_tables, "restated_lines")
    restatements.initialize_lines(
        store, read_table(spark, awkward_tables, "invoice_lines")
    )
    for revisions in ([2], [0, 3], [1]):
        restatements.apply_restatements(
            store, restated_df.filter(col("revision").isin(revisions))
        )
    assert restatements.apply_restatements(store, restated_df) == 0
    current_df = restatements.current_lines(store)
    assert_matches_sql(
        current_df, restatements.upsert_restated_invoices, awkward_tables
    )


@concurrent
def test_refresh_rewrites_only_changed_month_partitions(spark, tmp_path):
    lines = [
        line(invoice_no=str(m), invoice_date=f"{m}/5/2023 9:00", units=m)
        for m in (1, 2, 3)
    ]
    redated = line(
        invoice_no="2", invoice_date="3/6/2023 9:00", units=5, revision=1, voided=False
    )
    lines_df = create_df(spark, lines, "invoice_lines")
    restated_df = create_df(spark, [redated], "restated_lines")
    store = Store(spark, str(tmp_path))
    january, february, march = (date(2023, month, 1) for month in (1, 2, 3))

    expected = [
        ("Northland", february, 1, 0, 2.0, 0.0),
        ("Northland", march, 0, 1, 3.0, 8.0),
    ]
    assert_same_rows(
        restatements.refresh_monthly_revenue(store, lines_df, restated_df), expected
    )
    report_df = store.read(restatements.MONTHLY_REVENUE).select(
        "month_start", "revenue"
    )
    assert_same_rows(report_df, [(january, 1.0), (february, 0.0), (march, 8.0)])
    rewritten_partitions = {
        folder.name for folder in tmp_path.glob("*/version=1/*/month_start=*")
    }
    assert rewritten_partitions == {f"month_start={february}", f"month_start={march}"}

    snapshot = snapshot_files(tmp_path)
    assert_same_rows(
        restatements.refresh_monthly_revenue(store, lines_df, restated_df), expected
    )
    assert snapshot_files(tmp_path) == snapshot


@concurrent
def test_refresh_aggregates_only_restated_invoices(spark, tmp_path):
    outlier = line(invoice_no="2", quantity=5e18)
    restated_df = create_df(
        spark, [line(invoice_no="2", revision=1, voided=False)], "restated_lines"
    )
    store = Store(spark, str(tmp_path))
    lines_df = create_df(spark, [line(unit_price=0.25), outlier], "invoice_lines")
    restatements.refresh_monthly_revenue(store, lines_df, restated_df.limit(0))
    original_invoice_df = lines_df.filter("invoice_no = 2")
    affected_df = restatements.refresh_monthly_revenue(
        store, original_invoice_df, restated_df
    )
    assert_same_rows(affected_df, [("Northland", date(2023, 1, 1), 1, 1, 5e18, 1.25)])


@concurrent
def test_refresh_detects_changed_source_lines(spark, tmp_path):
    write_source_table(
        tmp_path, "restated_lines", [line(units=3, revision=1, voided=False)]
    )
    for num_added in (0, 2):
        lines = [line()] + [line(invoice_no="2")] * num_added
        data_dir = write_source_table(tmp_path, "invoice_lines", lines)
        affected_df = restatements.refresh_restated_revenue(
            spark, data_dir, f"{tmp_path}/report"
        )
        assert [row[-2:] for row in collect_rows(affected_df)] == [
            (1 + num_added, 3 + num_added)
        ]


@concurrent
def test_restating_an_invoice_rewrites_only_one_file(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    lines = [line(invoice_no=str(number)) for number in range(400)]
    restatements.initialize_lines(store, create_df(spark, lines, "invoice_lines"))
    for number in range(20):
        files_before = set(restatements.current_lines(store).inputFiles())
        revision = line(invoice_no=str(number), units=2, revision=1, voided=False)
        restatements.apply_restatements(
            store, create_df(spark, [revision], "restated_lines")
        )
        assert (
            len(files_before - set(restatements.current_lines(store).inputFiles())) == 1
        )
    current_df = restatements.current_lines(store)
    assert "Exchange" not in get_physical_plan(current_df)
    expected = [(str(number), 2 if number < 20 else 1) for number in range(400)]
    assert_same_rows(current_df.select("invoice_no", "units"), expected)


@concurrent
def test_compaction_preserves_rows_and_is_idempotent(spark, tmp_path):
    arrival_times = [datetime(2023, 1, 1 + i % 10, tzinfo=UTC) for i in range(5000)]
    rows = [
        line(description=str(i % 999), received_at=t)
        for i, t in enumerate(arrival_times)
    ]
    rows += [line(invoice_date=None, unit_price=float("nan"), country=None)] * 2
    lines_df = create_df(spark, rows, "invoice_lines")
    store = Store(spark, str(tmp_path))
    compaction.store_by_arrival_day(store, lines_df)
    january_files = list(tmp_path.rglob("invoice_month=2023-01/part-*"))
    target_bytes = sum(file.stat().st_size for file in january_files) // 3 + 1

    assert (
        len(january_files) == 10
        and compaction.compact(store, compaction.INVOICE_TABLE, target_bytes) == 1
    )
    assert len(store.read(compaction.INVOICE_TABLE, ["2023-01"]).inputFiles()) in (2, 3)
    for expected_rewrites in (1, 0):
        assert compaction.compact(store, compaction.INVOICE_TABLE) == expected_rewrites
        assert_same_rows(
            store.read(compaction.INVOICE_TABLE).drop("invoice_month"),
            collect_rows(lines_df),
        )
