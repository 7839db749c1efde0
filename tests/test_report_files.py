"""Tests for writing and reading TSV reports."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import concat_ws, desc

from tests.awkward import HEADER
from tests.helpers import (
    assert_same_rows,
    create_df,
    line,
    list_part_files,
    read_report_text,
    write_source_table,
)
from tillroll.plans.reports import publishing, saved_runs, typed_totals
from tillroll.sources import tsv

TOTALS_SCHEMA = "key string, total bigint"
LARGE_REPORT_ROWS = [(f"key {i}", i * 7919 % 101) for i in range(2000)]
EXPECTED_RANKED_LINES = [
    f"{key}\t{total}"
    for key, total in sorted(LARGE_REPORT_ROWS, key=lambda row: (-row[1], row[0]))
]


def test_skips_malformed_totals(spark, tmp_path):
    # The malformed lines are synthetic.
    valid_lines = ["MUG\t5", " BOWL \t 7 ", "CUP\t-1", "JUG\t3\t"]
    malformed_lines = ["", "no tab", "A\tB\t2", "X\t1.5", " \t9"]
    (tmp_path / "totals.txt").write_text("\n".join(valid_lines + malformed_lines))
    expected = [("MUG", 5), ("BOWL", 7), ("CUP", -1), ("JUG", 3)]
    assert_same_rows(tsv.read_totals(spark, str(tmp_path)), expected)


def test_keys_are_written_unquoted_on_one_line_in_byte_order(spark, tmp_path):
    names = ["\U0001f381", "\uff21", 'say "hi", \\ ', "a\tb\rc\nd", " "]
    data_dir = write_source_table(
        tmp_path, "invoice_lines", [line(description=name) for name in names]
    )
    output = str(tmp_path / "units")
    units_df = typed_totals.units_per_product(spark, data_dir, output)
    assert_same_rows(units_df, [(name, 1) for name in names])
    assert (
        read_report_text(output)
        == ' \t1\na b c d\t1\nsay "hi", \\ \t1\n\uff21\t1\n\U0001f381\t1\n'
    )
    with pytest.raises(FileExistsError):
        typed_totals.lines_per_customer(spark, data_dir, output)


def test_preserves_sort_order_across_part_files_and_input_splits(spark, tmp_path):
    folder = str(tmp_path / "ranking")
    tsv.write_report(
        create_df(spark, LARGE_REPORT_ROWS, TOTALS_SCHEMA),
        folder,
        [desc("total"), "key"],
        files=5,
    )
    assert len(list_part_files(folder)) == 5
    assert read_report_text(folder).splitlines() == EXPECTED_RANKED_LINES

    spark.conf.set("spark.sql.files.maxPartitionBytes", 2000)
    try:
        assert_same_rows(
            tsv.read_numbered_lines(spark, folder),
            enumerate(EXPECTED_RANKED_LINES, start=1),
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_large_input_writes_one_ranking_file_and_multiple_totals_files(
    spark, tmp_path, as_if_large
):
    folder = str(tmp_path / "ranking")
    ranking_df = publishing.publish_ranking(
        create_df(spark, LARGE_REPORT_ROWS, TOTALS_SCHEMA), folder
    )
    assert len(list_part_files(folder)) == 1 < len(list_part_files(f"{folder}_totals"))
    assert read_report_text(folder).splitlines() == EXPECTED_RANKED_LINES
    assert read_report_text(f"{folder}_totals").splitlines() == sorted(
        EXPECTED_RANKED_LINES
    )
    lines = ranking_df.select("position", concat_ws("\t", "key", "total"))
    assert_same_rows(lines, enumerate(EXPECTED_RANKED_LINES, start=1))


def test_ranking_file_count_is_configurable(spark, tmp_path):
    folder = str(tmp_path / "ranking")
    publishing.publish_ranking(
        create_df(spark, LARGE_REPORT_ROWS, TOTALS_SCHEMA), folder, files=3
    )
    assert (
        len(list_part_files(folder)) == 3
        and read_report_text(folder).splitlines() == EXPECTED_RANKED_LINES
    )


@pytest.mark.parametrize("order", [1, -1])
def test_bom_in_stored_line_is_treated_as_data_regardless_of_row_order(
    spark, tmp_path, order
):
    raw_lines = ["\ufeff" + HEADER, "1,A,MUG,1,1/5/2024 9:00,1,7,Northland"][::order]
    rows = [
        (1, i, datetime(2024, 1, 5, tzinfo=UTC), text)
        for i, text in enumerate(raw_lines)
    ]
    ranking_df = publishing.most_active_customers(
        spark, write_source_table(tmp_path, "invoice_csv", rows)
    )
    assert_same_rows(ranking_df, [(1, "7", 1), (2, "CustomerID", 1)])


def test_publishes_one_sorted_ranking_per_saved_run(spark, tmp_path, as_if_large):
    runs = [
        (report, date(2021, month, 1)) for report in ("a", "b", "c") for month in (1, 4)
    ]
    rows = [(*run, *entry) for entry in LARGE_REPORT_ROWS for run in runs]
    saved_totals_df = create_df(
        spark, rows, f"report string, period_start date, {TOTALS_SCHEMA}"
    )
    saved_runs.publish_run_rankings(saved_totals_df, str(tmp_path / "out"))
    for report, period_start in runs:
        folder = tmp_path / "out" / f"report={report}" / f"period_start={period_start}"
        assert read_report_text(folder).splitlines() == EXPECTED_RANKED_LINES
