"""Tests for the storage location and cleanup of intermediate results."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tillroll import workspace


def list_input_files(df) -> list[Path]:
    return [Path(urlparse(file).path) for file in df.inputFiles()]


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    materialized_df = workspace.materialize(spark.range(5))
    assert all(
        file.is_relative_to(checkpoint_dir)
        for file in list_input_files(materialized_df)
    )
    assert materialized_df.count() == 5


def test_cluster_requires_shared_checkpoint_dir():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(SimpleNamespace(sparkContext=cluster_context, conf={}))


def test_scratch_scope_deletes_only_files_created_inside_it(spark):
    outside_files = list_input_files(workspace.materialize(spark.range(5)))
    with workspace.scratch_scope(spark):
        inside_files = list_input_files(workspace.materialize(spark.range(5)))
    assert all(file.exists() for file in outside_files)
    assert inside_files and not any(file.exists() for file in inside_files)


def test_iteration_files_are_deleted_once_next_iteration_is_materialized(spark):
    scratch = workspace.IterationScratch(spark)
    first_df = scratch.keep(spark.range(5))
    with scratch.next():
        intermediate_df = workspace.materialize(first_df.limit(4))
        second_df = scratch.keep(intermediate_df.limit(3))
    with scratch.next():
        assert second_df.count() == 3
    assert not any(
        file.exists()
        for file in list_input_files(first_df) + list_input_files(intermediate_df)
    )
    assert second_df.count() == 3


def test_size_is_known_only_for_materialized_dataframes(spark):
    materialized_df = workspace.materialize(spark.range(5))
    assert workspace.is_smaller_than(materialized_df, 1 << 20)
    assert not workspace.is_smaller_than(materialized_df, 10)
    assert not workspace.is_smaller_than(spark.range(5), 1 << 20)


def test_scratch_dir_is_cleaned_up_after_failed_write(spark):
    created_dirs = []

    def fail_mid_write(folder: str) -> None:
        created_dirs.append(Path(folder))
        created_dirs[0].mkdir()
        raise OSError("disk full")

    with pytest.raises(OSError, match="disk full"), workspace.scratch_scope(spark):
        workspace.write_scratch(spark, fail_mid_write)
    assert not created_dirs[0].exists()
