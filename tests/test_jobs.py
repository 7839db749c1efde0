"""Tests for discovering and running jobs by name."""

import pytest

from tests.helpers import assert_matches_sql, list_part_files
from tillroll import jobs
from tillroll.plans.reports.typed_totals import lines_per_customer


def test_lists_every_job_with_its_description(capsys):
    jobs.main([])
    listed_jobs = [
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    ]
    assert [
        name for name, description in listed_jobs if description.endswith(".")
    ] == list(jobs.discover_jobs())


def test_job_writes_to_given_output_and_result_paths(spark, awkward_tables, tmp_path):
    output_path = str(tmp_path / "totals")
    result_path = str(tmp_path / "rows")
    path_args = [
        "--data",
        awkward_tables,
        "--output",
        output_path,
        "--result",
        result_path,
    ]
    jobs.main(["lines_per_customer", *path_args], spark)
    assert list_part_files(output_path)
    assert_matches_sql(
        spark.read.parquet(result_path), lines_per_customer, awkward_tables
    )


def test_job_prints_output_path_and_result_rows(spark, awkward_tables, capsys):
    jobs.main(["lines_per_customer", "--data", awkward_tables], spark)
    status_line, *table_lines = capsys.readouterr().out.splitlines()
    assert list_part_files(
        status_line.removeprefix("lines_per_customer: published in ")
    )
    assert "purchase_count" in table_lines[1]


@pytest.mark.parametrize(
    "command",
    ["no_such_job --data in", "top_products", "top_products --data in --output out"],
)
def test_rejects_invalid_arguments(spark, command):
    with pytest.raises(SystemExit, match="2"):
        jobs.main(command.split(), spark)
