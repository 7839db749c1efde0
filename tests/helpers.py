"""Helpers for building small test inputs and comparing results."""

import io
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.operators import skew
from tillroll.schemas import SOURCE_TABLES
from tillroll.specs import get_job_sql, with_shared_views

concurrent = pytest.mark.usefixtures("concurrent_runs")

_DEFAULT_INVOICE_LINE = {
    "invoice_no": "1",
    "stock_code": "A",
    "description": "MUG",
    "units": 1,
    "invoice_date": "1/1/2023 10:00",
    "unit_price": 1.0,
    "customer_id": "7",
    "country": "Northland",
    "received_at": datetime(2023, 1, 1, 10, tzinfo=UTC),
}


@contextmanager
def large_data_paths(
    spark: SparkSession, more: Mapping[str, str] = {}
) -> Iterator[None]:
    """Force the large-data code paths: many partitions, and salted instead of broadcast joins."""
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        **more,
    }
    original_conf = {name: spark.conf.get(name) for name in overrides}
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "BROADCAST_BYTES", 0)
        patch.setattr(skew, "ONE_RANGE_BYTES", 0)
        patch.setattr(skew, "ROWS_PER_SALT", 3)
        patch.setattr(skew, "SAMPLE_FRACTION", 1.0)
        for name, value in overrides.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name, value in original_conf.items():
                spark.conf.set(name, value)


def line(**overrides) -> dict:
    """Build a typed invoice line from defaults and `overrides`. `quantity` defaults to `units`."""
    values = {**_DEFAULT_INVOICE_LINE, **overrides}
    return {"quantity": values["units"], **values}


def create_arrow_table(rows: Iterable[dict | Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        r if isinstance(r, dict) else dict(zip(arrow_schema.names, r)) for r in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(
    spark: SparkSession, rows: Iterable[dict | Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame. `schema` is either a DDL string or the name of a source table."""
    schema = SOURCE_TABLES.get(schema, schema)
    return spark.createDataFrame(
        create_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def write_source_table(
    data_dir: Path, name: str, rows: Iterable[dict | Sequence]
) -> str:
    """Write one source table to `data_dir` and return the directory path."""
    pq.write_table(
        create_arrow_table(rows, SOURCE_TABLES[name]), data_dir / f"{name}.parquet"
    )
    return str(data_dir)


def append_source_batch(
    source_dir: str, table: str, data_dir: Path, batch_id: int
) -> None:
    """Append every third row of an unordered table, starting at `batch_id`, as a new file."""
    rows = pq.read_table(f"{source_dir}/{table}.parquet")
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        rows.take(list(range(batch_id, len(rows), 3))),
        table_dir / f"{batch_id}.parquet",
    )


def _as_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving order and converting timestamps to naive UTC."""
    table = _as_arrow(result)
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return list(zip(*[column.to_pylist() for column in columns]))


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over the source tables in `data_dir`."""
    with duckdb.connect() as conn:
        for name in SOURCE_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return conn.sql(sql).to_arrow_table()


def query_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query with the library's shared views available and return its rows."""
    return collect_rows(run_sql(data_dir, with_shared_views(sql)))


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(None if isinstance(value, float) else value) for value in row]
    floats = [
        math.inf if math.isnan(v) else round(v, 3) for v in row if isinstance(v, float)
    ]
    return non_floats, floats, repr(row)


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, including duplicates, within floating-point tolerance."""
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected = sorted(map(tuple, expected), key=_sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def assert_matches_sql(
    result: DataFrame | pa.Table, job: Callable, data_dir: str
) -> None:
    """Assert that column names, types and rows match the output of the job's reference SQL."""
    actual = _as_arrow(result)
    expected = run_sql(data_dir, get_job_sql(job))
    assert _get_column_types(actual) == _get_column_types(expected), (
        actual.schema,
        expected.schema,
    )
    assert_same_rows(collect_rows(actual), collect_rows(expected))


def list_part_files(directory: Path | str) -> list[Path]:
    return sorted(Path(directory).glob("part-*"))


def read_report_text(report_dir: Path | str) -> str:
    """Return the exact content of a report's part files, concatenated in filename order."""
    return b"".join(file.read_bytes() for file in list_part_files(report_dir)).decode()


def snapshot_files(directory: Path) -> dict[Path, bytes]:
    """Return the content of every file under `directory`, keyed by path."""
    return {path: path.read_bytes() for path in directory.rglob("*") if path.is_file()}


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by `explain`."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()
