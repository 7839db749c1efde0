"""Helpers for building column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    when,
    xxhash64,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a `Column`; return an existing `Column` unchanged."""
    return col(value) if isinstance(value, str) else value


def with_pushdown_barrier(expr: Column) -> Column:
    """Block predicate pushdown so downstream filters do not recompute an expensive expression.

    Spark pushes a filter below a projection by inlining the projected expression. It cannot do
    that with generator output, and this generator emits exactly one row per input row.
    """
    return explode(array(expr))


def sum_if(condition: Column, value: ColumnOrName) -> Column:
    """Sum `value` over the rows matching `condition`, returning 0 if none match."""
    return coalesce(F.sum(when(condition, as_column(value))), lit(0))


def content_hash(*cols: ColumnOrName) -> Column:
    """Return a 64-bit hash that, unlike plain `xxhash64`, is sensitive to null positions."""
    return xxhash64(*cols, *map(isnull, cols))
