"""End-to-end tests for publishing the core reports by name, via the CLI, and after a restart."""

import gzip
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, raise_error

from tests.awkward import HEADER
from tests.helpers import (
    assert_same_rows,
    create_df,
    list_part_files,
    read_report_text,
    collect_rows,
    snapshot_files,
)
from tillroll import cli
from tillroll.operators import totals
from tillroll.plans.reports import audit, publishing, restart
from tillroll.sources.invoice_csv import read_invoice_csv, read_text_lines

LINES = [
    HEADER,
    "1001,A1,RED MUG,6,12/1/2023 8:26,2.5,501,Northland",
    '1001,B2,"CANDLE, SMALL",4,12/1/2023 8:26,1.25,501,Northland',
    "1002,A1,RED MUG,10,12/2/2023 9:00,2.5,502,Eastland",
    "C1003,A1,RED MUG,-2,12/3/2023 9:30,2.5,501,Northland",
    "1004,C3,TEA\tTOWEL,4,12/3/2023 10:00,3,,Eastland",
    "1005,D4,,5,12/4/2023 11:00,0,503,Öland",
]
EXPECTED_SALES_REPORT = "Eastland\t37.0\nNorthland\t15.0\nÖland\t0.0\n"
EXPECTED_PRODUCTS_REPORT = "RED MUG\t16\nCANDLE, SMALL\t4\nTEA TOWEL\t4\n"
EXPECTED_CUSTOMERS_REPORT = "501\t3\n502\t1\n503\t1\n"


@pytest.fixture
def csv_path(tmp_path) -> str:
    path = tmp_path / "invoices.csv"
    path.write_bytes("\r\n".join(LINES).encode())
    return str(path)


@pytest.fixture
def output(tmp_path) -> Path:
    return tmp_path / "my reports"


def test_cli_publishes_one_sorted_file_per_report(spark, csv_path, output, capsys):
    assert (
        cli.main(
            [*publishing.REPORTS, "--input", csv_path, "--output", str(output)], spark
        )
        == 0
    )
    for name, expected in zip(
        publishing.REPORTS,
        [EXPECTED_SALES_REPORT, EXPECTED_PRODUCTS_REPORT, EXPECTED_CUSTOMERS_REPORT],
    ):
        assert len(list_part_files(output / name)) == 1
        assert read_report_text(output / name) == expected
    saved_totals = read_report_text(output / "mostsoldproducts_totals")
    assert saved_totals == "CANDLE, SMALL\t4\nRED MUG\t16\nTEA TOWEL\t4\n"
    assert capsys.readouterr().out.count("published") == 3


def test_reports_are_independent_of_line_order_file_layout_and_compression(
    spark, tmp_path, output
):
    (tmp_path / "a.csv").write_bytes("\n".join(reversed(LINES[3:])).encode())
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress("\n".join(LINES[:3]).encode()))
    (tmp_path / "c.csv").write_bytes(b"")
    runs = publishing.run_reports(
        spark, list(publishing.REPORTS), f"{tmp_path}/?.*", str(output)
    )
    assert [read_report_text(run.folder) for run in runs] == [
        EXPECTED_SALES_REPORT,
        EXPECTED_PRODUCTS_REPORT,
        EXPECTED_CUSTOMERS_REPORT,
    ]


@pytest.mark.parametrize("names", [[], ["salespercountry", "bestsellers"]])
def test_rejects_missing_or_unknown_report_name(spark, csv_path, output, capsys, names):
    with pytest.raises(
        ValueError, match="salespercountry, mostsoldproducts, mostactivecustomers"
    ):
        publishing.run_reports(spark, names, csv_path, str(output))
    with pytest.raises(SystemExit, match="2"):
        cli.main([*names, "--input", csv_path, "--output", str(output)], spark)
    assert "mostactivecustomers" in capsys.readouterr().err
    assert not output.exists()


@pytest.mark.parametrize(
    "taken", ["salespercountry", "mostsoldproducts", "mostsoldproducts_totals"]
)
def test_existing_output_directory_is_not_modified(spark, csv_path, output, taken):
    (output / taken).mkdir(parents=True)
    (output / taken / "notes.txt").write_text("keep")
    files_before = snapshot_files(output)
    (run,) = publishing.run_reports(
        spark, [taken.removesuffix("_totals")], csv_path, str(output)
    )
    assert isinstance(run.error, FileExistsError)
    assert snapshot_files(output) == files_before


def test_failed_report_does_not_block_remaining_reports(
    spark, csv_path, output, capsys
):
    (output / "mostsoldproducts").mkdir(parents=True)
    path_args = ["--input", csv_path, "--output", str(output)]
    assert cli.main(["mostsoldproducts", "salespercountry", *path_args], spark) == 1
    assert "mostsoldproducts: failed" in capsys.readouterr().err
    assert read_report_text(output / "salespercountry") == EXPECTED_SALES_REPORT


def test_missing_input_fails_every_report(spark, tmp_path, output):
    runs = publishing.run_reports(
        spark, list(publishing.REPORTS), f"{tmp_path}/none", str(output)
    )
    assert [run.succeeded for run in runs] == [False] * 3
    assert not output.exists()


def test_ranking_is_not_published_when_totals_fail(spark, output):
    failing_df = spark.range(3).select(
        lit("MUG").alias("key"), raise_error("lost").cast("long")
    )
    with pytest.raises(Exception, match="lost"):
        publishing.publish_ranking(failing_df.toDF("key", "total"), str(output))
    assert not output.exists()


def test_published_revenue_is_not_rounded(spark, output):
    rows = [("A", 1.0, 0.123456), ("B", 1e7, 1.0)]
    lines = create_df(spark, rows, "country string, quantity double, unit_price double")
    publishing.publish_by_key(totals.country_revenue(lines), str(output))
    assert read_report_text(output) == "A\t0.123456\nB\t1.0E7\n"


def test_run_summary_metrics(spark, csv_path):
    expected_summary = [
        ("sales", 7, 1, 3),
        ("products", 7, 3, 3),
        ("customers", 7, 2, 3),
    ]
    assert_same_rows(
        audit.summarize_run(read_text_lines(spark, csv_path)), expected_summary
    )
    lines = read_invoice_csv(spark, csv_path)
    assert collect_rows(audit.compute_guest_share(lines)) == [(6, 1, 16.67)]
    assert collect_rows(audit.compute_guest_share(lines.limit(0))) == [(0, 0, None)]
    top_products_df = totals.get_top_n(totals.product_units(lines), 2)
    assert collect_rows(top_products_df) == [
        (1, "RED MUG", 16),
        (2, "CANDLE, SMALL", 4),
    ]


def test_restart_resumes_without_csv_and_is_idempotent(spark, csv_path, output):
    restart.save_totals(spark, csv_path, str(output))
    rankings = restart.finish_rankings(spark, f"{csv_path}.gone", str(output))
    assert [read_report_text(folder) for folder in rankings.values()] == [
        EXPECTED_PRODUCTS_REPORT,
        EXPECTED_CUSTOMERS_REPORT,
    ]

    files_before = snapshot_files(output)
    assert restart.finish_rankings(spark, csv_path, str(output)) == rankings
    assert (
        restart.restart_rankings_after_stop(spark, "no tables", str(output)).count()
        == 6
    )
    assert snapshot_files(output) == files_before


def test_restart_recomputes_partially_written_output(spark, csv_path, output):
    for stage in ("products/totals", "customers/ranking"):
        (output / stage / "attempt-1").mkdir(parents=True)
        (output / stage / "attempt-1" / "part-00000.txt").write_text("HALF\t99\n")
    with pytest.raises(FileNotFoundError, match="products, customers"):
        restart.rank_totals(spark, str(output))
    rankings = restart.finish_rankings(spark, csv_path, str(output))
    assert [read_report_text(folder) for folder in rankings.values()] == [
        EXPECTED_PRODUCTS_REPORT,
        EXPECTED_CUSTOMERS_REPORT,
    ]
