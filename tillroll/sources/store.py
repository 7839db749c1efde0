"""Parquet tables with atomic batch commits.

Each batch is written to new directories and then published with a single empty commit marker:

    <root>/<table>/version=3/attempt=<id>/<column>=<value>/...parquet
    <root>/_commits/00000003-<id>-<batch name>

An interrupted batch leaves no marker, so it is invisible to readers and safe to retry. Files are
never overwritten, renamed or deleted. A store supports only one writer at a time.

Each table partition has its own stack of layers, one directory each. A batch may compact the top
of a stack into one layer, `attempt=<id>-<level>`, which supersedes all lower-level layers directly
below it. File groups compacted in parallel each get such a layer, `attempt=<id>_<number>-<level>`.
"""

import uuid
from collections import Counter, defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll import folders
from tillroll.operators.skew import lookup_join, rebalance
from tillroll.sources.tables import create_empty_df
from tillroll.workspace import materialize

# Number of same-level layers compacted into one layer of the next level. This keeps read and
# write amplification logarithmic in the number of batches.
MERGE_EVERY = 16


@dataclass(frozen=True)
class Table:
    """Definition of a store table, optionally partitioned by the `partition_by` column.

    Without `key`, the table is append-only. With it, each batch is an upsert that replaces all rows
    for the keys it contains. A key must not move between partitions, and only a partition's first
    batch may contain null keys. With `rewrite`, a batch rewrites the affected partitions
    (copy-on-write), so reads are plain scans. With `arranged`, each table partition's rows already
    arrive in a few Spark partitions, so no shuffle is needed.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    partition_by: str | None = None
    rewrite: bool = False
    arranged: bool = False

    @property
    def columns(self) -> list[str]:
        """The column names in schema order."""
        return StructType.fromDDL(self.schema).names


class _Commit(NamedTuple):
    version: int
    attempt: str
    batch: str


class _Layer(NamedTuple):
    part: str
    level: int
    folder: str


class Store:
    """A directory of tables that are updated together in atomic batches."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self._markers = f"{root}/_commits"
        self._known: list[_Commit] = []
        self._listed: dict[str, list[_Layer]] = {}

    def is_empty(self) -> bool:
        """Return whether the store has no commits."""
        return not self._commits()

    def batches(self) -> list[str]:
        """Return the names of the committed batches, oldest first."""
        return [commit.batch for commit in self._commits()]

    def has(self, batch_name: str) -> bool:
        """Return whether a batch with this name has been committed."""
        return batch_name in self.batches()

    def commit(
        self,
        changes: Mapping[Table, DataFrame],
        batch_name: str = "",
        replace_parts: bool = False,
    ) -> None:
        """Atomically write one batch to the tables in `changes`.

        With `replace_parts`, the rows fully replace the table partitions they belong to (dynamic
        partition overwrite), and each Spark partition is written to its own files.
        """
        commit = _Commit(len(self._commits()), uuid.uuid4().hex, batch_name)
        for table, df in changes.items():
            stacks = self._stacks(table)
            path = self._folder(table, commit)
            if replace_parts:
                _write(df, table, f"{path}-{_next_level(stacks.values())}")
            else:
                if not table.arranged:
                    df = rebalance(df.select(*table.columns), table.partition_by)
                _write(df, table, path)
                self._merge(table, path, stacks)
        self._publish(commit)

    def merge_files(self, table: Table, file_groups: Iterable[Sequence[str]]) -> None:
        """Compact each file group of an append-only table into one file, in a single commit.

        A group must not span partitions, and a partition's groups must cover all its files. One
        task copies each group's rows directly to the new file, with no shuffle or sort.
        """
        if table.key:
            raise ValueError(
                f"The files of {table.name} cannot be merged, because it has a key"
            )
        commit = _Commit(len(self._commits()), uuid.uuid4().hex, "")
        path = self._folder(table, commit)
        level = _next_level(self._stacks(table).values())
        fields = [
            f for f in StructType.fromDDL(table.schema) if f.name != table.partition_by
        ]

        def compact_group(files: Sequence[str], target_path: str) -> None:
            df = self.spark.read.schema(StructType(fields)).parquet(*files)
            df.coalesce(1).write.parquet(target_path)

        futures, group_counts = [], Counter()
        pool = ThreadPoolExecutor(self.spark.sparkContext.defaultParallelism)
        try:
            for files in file_groups:
                partition = files[0].split("/")[-2] if table.partition_by else ""
                group_counts[partition] += 1
                target_path = f"{path}_{group_counts[partition]}-{level}/{partition}"
                thread_target = inheritable_thread_target(self.spark)(compact_group)
                futures.append(pool.submit(thread_target, files, target_path))
            for future in futures:
                future.result()
        finally:
            pool.shutdown(cancel_futures=True)
        self._publish(commit)

    def read(
        self,
        table: Table,
        partitions: Collection | None = None,
        among: DataFrame | None = None,
    ) -> DataFrame:
        """Read a snapshot of the table at the latest commit, unaffected by later commits.

        `partitions` prunes the scan to the given partition values. `among` filters rows with a semi
        join on all its columns before any shuffle; it must be materialized and deduplicated.
        """
        stacks = self._stacks(table)
        names = (
            stacks
            if partitions is None
            else {f"{table.partition_by}={p}" for p in partitions}
        )
        return self._resolve(
            table, [stacks[name] for name in names if name in stacks], among
        )

    def superseded_folders(self, table: Table) -> list[str]:
        """List directories that new readers no longer need. Retention is left to the caller."""
        active_layers = {
            layer for stack in self._stacks(table).values() for layer in stack
        }
        return [
            layer.folder for layer in self._history(table) if layer not in active_layers
        ]

    def _publish(self, commit: _Commit) -> None:
        if len(self._commits()) != commit.version:
            raise RuntimeError(
                f"Another writer changed {self.root} while this batch was written"
            )
        marker = f"{commit.version:08d}-{commit.attempt}-{quote(commit.batch, safe='')}"
        folders.create_marker(self.spark, f"{self._markers}/{marker}")
        self._known = [*self._known, commit]

    def _merge(
        self, table: Table, path: str, stacks: Mapping[str, list[_Layer]]
    ) -> None:
        """Compact the new layers in `path` with earlier layers where needed."""
        pending_by_level = defaultdict(list)
        for new_layer in self._layers(table, path, level=0) if stacks else []:
            stack, level, depth = [*stacks.get(new_layer.part, []), new_layer], 0, 1
            while (
                sum(layer.level == level for layer in stack[:-depth]) >= MERGE_EVERY - 1
            ):
                level += 1
                depth = sum(layer.level < level for layer in stack)
            if table.rewrite:
                level, depth = _next_level(stacks.values()), len(stack)
            if depth > 1:
                pending_by_level[level].append(stack[-depth:])
        for level, layer_groups in pending_by_level.items():
            compacted = rebalance(
                self._resolve(table, layer_groups), table.partition_by
            )
            _write(compacted, table, f"{path}-{level}")

    def _resolve(
        self,
        table: Table,
        stacks: Sequence[list[_Layer]],
        among: DataFrame | None = None,
    ) -> DataFrame:
        def scan(layers: Iterable[_Layer]) -> DataFrame:
            schema = f"{table.schema}, version int, attempt string"
            if not (paths := [layer.folder for layer in layers]):
                return create_empty_df(self.spark, schema)
            reader = self.spark.read.schema(schema).option(
                "basePath", f"{self.root}/{table.name}"
            )
            df = reader.parquet(*paths)
            return (
                df if among is None else lookup_join(df, among, among.columns, "semi")
            )

        upsert_stacks = [stack for stack in stacks if table.key and len(stack) > 1]
        scan_only_stacks = (
            stack for stack in stacks if not table.key or len(stack) == 1
        )
        df = scan(layer for stack in scan_only_stacks for layer in stack)
        if upsert_stacks:
            deltas = scan(layer for stack in upsert_stacks for layer in stack[1:])
            latest = materialize(
                deltas.groupBy(*table.key).agg(F.max("version").alias("version"))
            )
            base = scan(stack[0] for stack in upsert_stacks)
            df = df.unionByName(
                lookup_join(base, latest.drop("version"), table.key, "anti")
            )
            df = df.unionByName(lookup_join(deltas, latest, latest.columns, "semi"))
        return df.select(*table.columns)

    def _stacks(self, table: Table) -> dict[str, list[_Layer]]:
        """Return the active layers of each partition, oldest first."""
        stacks: dict[str, list[_Layer]] = {}
        for layer in self._history(table):
            stack = stacks.setdefault(layer.part, [])
            while stack and stack[-1].level < layer.level:
                stack.pop()
            stack.append(layer)
        return stacks

    def _history(self, table: Table) -> list[_Layer]:
        """Return all committed layers. Commits are immutable, so directory listings are cached."""
        history = []
        for commit in self._commits():
            path = self._folder(table, commit)
            if path not in self._listed:
                parent, _, attempt_prefix = path.rpartition("/")
                self._listed[path] = [
                    layer
                    for name in folders.list_names(self.spark, parent)
                    if name.startswith(attempt_prefix)
                    for layer in self._layers(
                        table, f"{parent}/{name}", name.partition("-")[2]
                    )
                ]
            history += self._listed[path]
        return history

    def _layers(self, table: Table, path: str, level: int | str) -> list[_Layer]:
        partitions = [""]
        if table.partition_by:
            partitions = [
                name for name in folders.list_names(self.spark, path) if "=" in name
            ]
        return [_Layer(name, int(level or 0), f"{path}/{name}") for name in partitions]

    def _folder(self, table: Table, commit: _Commit) -> str:
        return f"{self.root}/{table.name}/version={commit.version}/attempt={commit.attempt}"

    def _commits(self) -> list[_Commit]:
        if folders.count_entries(self.spark, self._markers) != len(self._known):
            parts = (
                name.split("-", 2)
                for name in folders.list_names(self.spark, self._markers)
            )
            self._known = [
                _Commit(int(n), attempt, unquote(batch)) for n, attempt, batch in parts
            ]
        return self._known


def _next_level(stacks: Iterable[list[_Layer]]) -> int:
    return 1 + max((stack[0].level for stack in stacks), default=0)


def _write(df: DataFrame, table: Table, path: str) -> None:
    df.select(*table.columns).write.parquet(path, partitionBy=table.partition_by)
