"""Corpus table fixtures for end-to-end job tests."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.helpers import create_arrow_table
from tests.llm.corpus import CONFLICTING_COLUMNS, SCHEMAS, make_edge_case_tables


def _write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    for name, schema in SCHEMAS.items():
        table = create_arrow_table(tables.get(name, []), schema)
        for extra_column in set(CONFLICTING_COLUMNS) - set(table.column_names):
            table = table.append_column(extra_column, table.column(0))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="session")
def corpora(small_tables, tmp_path_factory) -> dict[str, str]:
    """Map dataset names to directories. `odd` and `empty` add columns to test name collisions."""
    return {
        "small": small_tables,
        "odd": _write_tables(
            tmp_path_factory.mktemp("odd-corpus"), make_edge_case_tables()
        ),
        "empty": _write_tables(tmp_path_factory.mktemp("empty-corpus"), {}),
    }
