"""Check streaming results across batch boundaries, restarts and out-of-order arrivals."""

import re
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.helpers import (
    create_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    concurrent,
    append_source_batch,
    line,
    query_rows,
)
from tillroll.plans.ingestion import loading
from tillroll.schemas import SOURCE_TABLES
from tillroll.sources.store import Store
from tillroll.sources.tables import stream_table
from tillroll.streaming import customers, ingest, products, revenue

SOURCES = {
    ingest.stream_ingest_csv: "invoice_csv",
    ingest.stream_drop_repeated_lines: "invoice_lines",
    revenue.stream_sales_per_country: "invoice_csv",
    revenue.stream_hourly_revenue: "invoice_lines",
    products.stream_top_products: "invoice_lines",
    products.stream_quick_returns: "invoice_lines",
    customers.stream_customer_activity: "invoice_lines",
    customers.stream_customer_sessions: "invoice_lines",
}


def simulate_crash_before_commit(output: Path) -> None:
    """Delete each checkpoint's last commit to simulate a crash between batch write and commit."""
    for commits_dir in output.glob("_*checkpoint/commits"):
        last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        last_commit.unlink()
        (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)


def append_events(data_dir: Path, name: str, times: list[datetime], **overrides) -> str:
    """Append a Parquet file with one invoice line per event time and no arrival delay."""
    lines = [
        line(invoice_date=f"{t:%m/%d/%Y %H:%M}", received_at=t, **overrides)
        for t in times
    ]
    table_dir = data_dir / "invoice_lines.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(lines, SOURCE_TABLES["invoice_lines"]),
        table_dir / f"{name}.parquet",
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def files_read():
    """Record the input files of every DataFrame returned by `Store.read`."""
    files, original_read = [], Store.read

    def spy_read(*args, **kwargs):
        df = original_read(*args, **kwargs)
        files.extend(df.inputFiles())
        return df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Store, "read", spy_read)
        yield files


@concurrent
@pytest.mark.parametrize(
    ("start", "reach"),
    [
        (ingest.start_dropping_copies, range(1)),
        (products.start_quick_returns, range(-1, 2)),
        (products.start_best_sellers, range(-6, 7)),
        (customers.start_sessions, range(-2, 2)),
    ],
)
def test_batch_reads_only_date_partitions_in_its_window(
    spark, tmp_path, files_read, start, reach
):
    daily_times = [
        datetime(2023, 1, 1, 9, tzinfo=UTC) + timedelta(days) for days in range(365)
    ]
    output = f"{tmp_path}/output"
    for name, times in [("year", daily_times), ("day", [daily_times[165]])]:
        stream_df = stream_table(
            spark, append_events(tmp_path, name, times), "invoice_lines"
        )
        start(stream_df, output).awaitTermination()
    dates_read = set(
        re.findall(r"=(2023-..-..)/", " ".join(f for f in files_read if output in f))
    )
    assert dates_read == {
        str(date(2023, 6, 15) + timedelta(offset)) for offset in reach
    }


@concurrent
def test_multi_day_session_is_merged_across_batches(spark, tmp_path):
    start = datetime(2023, 1, 1, 20, tzinfo=UTC)
    output = f"{tmp_path}/output"
    times = [start + timedelta(minutes=30 * step) for step in range(250)]
    for batch_id, batch in enumerate(
        [times[1:40], times[40:249], times[249:], times[:1]]
    ):
        sessions_df = customers.stream_customer_sessions(
            spark, append_events(tmp_path, batch_id, batch), output
        )
        assert_matches_sql(
            sessions_df, customers.stream_customer_sessions, str(tmp_path)
        )


def test_running_stream_publishes_after_each_batch(
    spark, awkward_tables, tmp_path, monkeypatch
):
    monkeypatch.setattr("tillroll.sources.store.MERGE_EVERY", 2)
    data_dir = tmp_path / "data"
    store = Store(spark, str(tmp_path / "output"))
    for batch_index in range(3):
        append_source_batch(awkward_tables, "invoice_csv", data_dir, batch_index)
    stream_df = stream_table(spark, str(data_dir), "invoice_csv", batch_bytes=1)
    query = revenue.start_sales_report(
        stream_df, store.root, interval="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert query.isActive and all(
            store.has(f"batch-{batch_id}") for batch_id in range(3)
        )
    finally:
        query.stop()
    assert_matches_sql(
        store.read(revenue.SALES), revenue.stream_sales_per_country, str(data_dir)
    )


@concurrent
def test_short_lines_are_quarantined_unchanged(spark, awkward_tables, tmp_path):
    ingest.stream_ingest_csv(spark, awkward_tables, str(tmp_path))
    short_lines_sql = "SELECT file_id, line_no, line_text FROM csv_lines WHERE NOT (is_header OR is_record)"
    quarantined_df = Store(spark, str(tmp_path)).read(loading.QUARANTINE)
    assert_same_rows(quarantined_df, query_rows(awkward_tables, short_lines_sql))


@concurrent
def test_undated_and_too_late_lines_are_rejected(spark, awkward_tables, tmp_path):
    ingest.stream_drop_repeated_lines(spark, awkward_tables, str(tmp_path))
    rejected_sql = """SELECT invoice_no, invoice_date, if(sold_at IS NULL, 'undated', 'too_late')
                 FROM sale_lines
                 WHERE sold_at IS NULL
                    OR epoch_us(received_at) > epoch_us(sold_at + INTERVAL 30 DAYS)"""
    rejected_df = Store(spark, str(tmp_path)).read(ingest.REJECTED_LINES)
    rejected_df = rejected_df.select("invoice_no", "invoice_date", "reason")
    assert_same_rows(rejected_df, query_rows(awkward_tables, rejected_sql))


@concurrent
def test_late_lines_are_written_to_separate_table(spark, awkward_tables, tmp_path):
    revenue.stream_hourly_revenue(spark, awkward_tables, str(tmp_path))
    late_sql = """SELECT * EXCLUDE (sold_at, sale_date, month_start, amount) FROM sale_lines
              WHERE country <> '' AND amount IS NOT NULL
                AND epoch_us(received_at) > epoch_us(sold_at + INTERVAL 3 DAYS)"""
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/late_lines"),
        query_rows(awkward_tables, late_sql),
    )
