"""Distributed row numbers, ranks and running totals.

A plain window processes a whole group, or the whole table, in one task. These operators instead
range-partition the rows into slices, number each slice independently, and add the offsets of the
preceding slices from a small lookup table. Group columns must not be null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    posexplode,
    rank,
    spark_partition_id,
    struct,
    when,
)

from tillroll.functions.columns import ColumnOrName
from tillroll.operators.skew import repartition_by_range, lookup_join
from tillroll.workspace import materialize

_SLICE = "_slice"
_LOCAL_POSITION = "_place"
_ROWS = "_rows"


def with_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], groups: Sequence[str] = ()
) -> DataFrame:
    """Add each row's 1-based `position` within its group using a single sort.

    The slices are materialized after sorting, so downstream actions do not repeat the sort.
    """
    order_by = [*groups, *order_by]
    sorted_df = repartition_by_range(df, order_by).sortWithinPartitions(*order_by)
    id_columns = {
        _SLICE: spark_partition_id(),
        _LOCAL_POSITION: monotonically_increasing_id(),
    }
    sliced = materialize(sorted_df.withColumns(id_columns))
    if _slice_count(sliced) == 1:
        group_start = (
            F.min(_LOCAL_POSITION).over(Window.partitionBy(*groups)) if groups else 0
        )
        columns = [
            *df.columns,
            (col(_LOCAL_POSITION) - group_start + 1).alias("position"),
        ]
        return (
            materialize(sliced.coalesce(1).select(columns))
            if groups
            else sliced.select(columns)
        )

    preceding_window = (
        Window.partitionBy(*groups)
        .orderBy(_SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = (
        coalesce(F.sum(_ROWS).over(preceding_window), lit(0)) - col(_LOCAL_POSITION) + 1
    )
    per_slice = sliced.groupBy(_SLICE, *groups)
    slice_stats = per_slice.agg(
        F.min(_LOCAL_POSITION).alias(_LOCAL_POSITION), count("*").alias(_ROWS)
    )
    offsets = materialize(slice_stats.select(_SLICE, *groups, offset.alias("_shift")))
    position = (col(_LOCAL_POSITION) + col("_shift")).alias("position")
    return lookup_join(sliced, offsets, [_SLICE, *groups]).select(*df.columns, position)


def with_position(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    groups: Sequence[str] = (),
    cumulate: Sequence[str] = (),
) -> DataFrame:
    """Add each row's 1-based `position` within its group, and the `group_size`.

    For each column in `cumulate`, also add `running_<column>`, the sum up to and including the
    row, and `overall_<column>`, the group total. Rows that tie on `order_by` share a slice,
    so the sort key should be nearly unique to avoid skew.
    """
    sliced = _materialize_slices(df, [*groups, *order_by])
    slice_window = Window.partitionBy(_SLICE, *groups).orderBy(*order_by)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    output_names = {name: (f"running_{name}", f"overall_{name}") for name in cumulate}
    output_names[_ROWS] = ("position", "group_size")
    new_columns = []
    for name, (running_name, overall_name) in output_names.items():
        new_columns.append(
            (
                F.sum(name).over(running_window)
                + _get_slice_offset("group.before", name)
            ).alias(running_name)
        )
        new_columns.append(
            (
                F.sum(name).over(full_window) + _get_slice_offset("group.outside", name)
            ).alias(overall_name)
        )
    offsets = _compute_slice_offsets(sliced, groups, list(output_names), "group")
    joined = _repartition_by_slice(sliced).join(offsets, [_SLICE, *groups], "left")
    return joined.select(*df.columns, *new_columns)


def with_rank(
    df: DataFrame, value_col: str, key: str, groups: Sequence[str] = ()
) -> DataFrame:
    """Add `rank` (1 plus the number of rows in the group with a larger value) and `group_size`.

    `key` does not break ties; it only distributes large sets of tied rows across slices.
    """
    sliced = _materialize_slices(df, [*groups, desc(value_col), key])
    slice_window = Window.partitionBy(_SLICE, *groups).orderBy(desc(value_col))
    full_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rank_offset = _get_slice_offset("group.before", _ROWS) - _get_slice_offset(
        "tie.before", _ROWS
    )
    tie_keys = [*groups, value_col]
    return (
        _repartition_by_slice(sliced)
        .join(
            _compute_slice_offsets(sliced, groups, [_ROWS], "group"),
            [_SLICE, *groups],
            "left",
        )
        .join(
            _compute_slice_offsets(sliced, tie_keys, [_ROWS], "tie"),
            [_SLICE, *tie_keys],
            "left",
        )
        .select(
            *df.columns,
            (rank().over(slice_window) + rank_offset).alias("rank"),
            (
                F.sum(_ROWS).over(full_window)
                + _get_slice_offset("group.outside", _ROWS)
            ).alias("group_size"),
        )
    )


def with_ranks(df: DataFrame, key: str, **measures: Column) -> DataFrame:
    """Rank rows with a unique `key` by several measures in one pass; also add `group_size`."""
    stacked = df.select(
        "*", posexplode(array(*measures.values())).alias("_which", "_value")
    )
    rank_columns = [
        F.max(when(col("_which") == i, col("rank"))).alias(name)
        for i, name in enumerate(measures)
    ]
    ranked = with_rank(stacked, "_value", key, groups=["_which"])
    return ranked.groupBy(*df.columns, "group_size").agg(*rank_columns)


def _materialize_slices(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Materialize rows with their slice ID, as Spark resamples range bounds on each evaluation."""
    partitioned = df.repartitionByRange(*order_by).withColumn(
        _SLICE, spark_partition_id()
    )
    return materialize(partitioned).withColumn(_ROWS, lit(1))


def _slice_count(sliced: DataFrame) -> int:
    """Return the file count as an upper bound on slices; each is written by its own task."""
    return max(len(sliced.inputFiles()), 1)


def _repartition_by_slice(sliced: DataFrame) -> DataFrame:
    """Partition directly by slice ID; hashing would give some tasks several slices, others none."""
    num_slices = _slice_count(sliced)
    return sliced.repartitionById(num_slices, col(_SLICE)) if num_slices > 1 else sliced


def _compute_slice_offsets(
    sliced: DataFrame, keys: Sequence[str], columns: Sequence[str], name: str
) -> DataFrame:
    """For keys that span slices, compute sums over the preceding slices and over all other slices.

    Only the first and last key of a slice can appear in another slice, so the result always has
    at most two rows per slice and is safe to broadcast.
    """
    subtotals = sliced.groupBy(_SLICE, *keys).agg(*[F.sum(c).alias(c) for c in columns])
    key_window = Window.partitionBy(*keys).orderBy(_SLICE)
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_sums = struct(
        *[F.sum(c).over(preceding_window).alias(c) for c in columns]
    )
    other_sums = struct(
        *[(F.sum(c).over(full_window) - col(c)).alias(c) for c in columns]
    )
    offsets = subtotals.select(
        _SLICE,
        *keys,
        count("*").over(full_window).alias("_slices"),
        struct(preceding_sums.alias("before"), other_sums.alias("outside")).alias(
            f"_{name}"
        ),
    )
    # With a single slice, the literal is false and the optimizer prunes this whole subplan.
    spans_slices = lit(_slice_count(sliced) > 1) & (col("_slices") > 1)
    return broadcast(offsets.filter(spans_slices).drop("_slices"))


def _get_slice_offset(field_path: str, column: str) -> Column:
    return coalesce(col(f"_{field_path}.{column}"), lit(0))
