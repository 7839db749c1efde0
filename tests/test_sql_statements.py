"""Check that each job with a reference SQL query matches DuckDB's result for that query."""

from pathlib import Path

import pytest

import tillroll
from tests.helpers import assert_matches_sql, concurrent
from tillroll.jobs import discover_jobs
from tillroll.specs import get_job_sql

pytestmark = concurrent

JOBS_WITH_SQL = [job for job in discover_jobs().values() if get_job_sql(job)]
JOBS_WITHOUT_SQL = [job for job in discover_jobs().values() if not get_job_sql(job)]


@pytest.mark.parametrize("kind", ["awkward", "small", "empty"])
@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, tables, job, kind):
    assert_matches_sql(job(spark, tables[kind]), job, tables[kind])


@pytest.mark.parametrize("job", JOBS_WITHOUT_SQL)
def test_job_without_sql_returns_no_rows_for_empty_input(spark, empty_tables, job):
    assert job(spark, empty_tables).toArrow().num_rows == 0


def test_every_sql_file_is_used_by_a_job():
    used_sql = "\n".join(get_job_sql(job) for job in JOBS_WITH_SQL)
    files = Path(tillroll.__file__).parent.rglob("*.sql")
    assert [
        file.name for file in files if file.read_text(encoding="utf-8") not in used_sql
    ] == []
