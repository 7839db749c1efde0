"""Shuffle large numbers of small records as packed arrays, which are far smaller than Spark rows.

Records are stored as integer columns, one of which is the destination `bucket`. Packing is only
efficient when a task has many records per destination, so each task writes to at most `FAN_OUT`
routes. If there are more buckets than that, records are shuffled in multiple hops.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id

from tillroll.session import shuffle_partitions

FAN_OUT = 4096

PACKED_SCHEMA = "route int, packed binary"

Arrays = dict[str, np.ndarray]
Batches = Iterator[pa.RecordBatch]


def map_groups(
    df: DataFrame,
    group_col: str,
    num_groups: int,
    func: Callable[[Batches], Batches],
    schema: str,
) -> DataFrame:
    """Apply `func` to each group in `group_col`, distributing groups evenly across partitions."""
    num_partitions = min(num_groups, shuffle_partitions(df.sparkSession))
    return (
        df.repartitionById(num_partitions, col(group_col))
        .groupBy(group_col)
        .applyInArrow(func, schema)
    )


@dataclass(frozen=True)
class RecordPacker:
    """Packs records with the given column `types` and shuffles them into `buckets` buckets.

    Records are packed in batches of about `batch_rows`.
    """

    types: Mapping[str, str]
    buckets: int
    batch_rows: int

    def pack(self, chunks: Iterable[Arrays], hop: int = 0) -> Batches:
        """Group records by route, compress them, and yield batches of `PACKED_SCHEMA` rows."""
        stride = self._strides()[hop]
        compressor = zstandard.ZstdCompressor(level=1)
        for arrays in _rebatch(chunks, self.batch_rows):
            routes = (arrays["bucket"] // stride).astype(np.int32)
            order, group_starts = argsort_groups(routes)
            columns = [
                arrays[name].astype(dtype, copy=False)
                for name, dtype in self.types.items()
            ]
            packed = [
                b"".join(compressor.compress(column[indices]) for column in columns)
                for indices in np.split(order, group_starts)[1:]
            ]
            yield pa.record_batch(
                {"route": routes[order[group_starts]], "packed": packed}
            )

    def map_buckets(
        self, packed: DataFrame, func: Callable[[Arrays], Batches], schema: str
    ) -> DataFrame:
        """Shuffle the output of `pack` by bucket and apply `func` to each bucket's records."""
        num_partitions = shuffle_partitions(packed.sparkSession)
        for hop, stride in enumerate(self._strides()[:-1], start=1):
            # Intermediate hops only forward records, so a route can be salted across several tasks.
            salt = spark_partition_id() % math.ceil(
                num_partitions * stride / self.buckets
            )
            shuffled = packed.repartition("route", salt).sortWithinPartitions("route")
            packed = shuffled.mapInArrow(self._forwarder(hop), PACKED_SCHEMA)

        def unpack_bucket(batches: Batches) -> Batches:
            return func(_concat_arrays(list(self._unpack(batches))))

        unpack_bucket.__name__ = func.__name__
        return map_groups(packed, "route", self.buckets, unpack_bucket, schema)

    def _strides(self) -> list[int]:
        """Return the number of consecutive buckets that share a route at each hop."""
        strides = [1]
        while strides[0] * FAN_OUT < self.buckets:
            strides.insert(0, strides[0] * FAN_OUT)
        return strides

    def _forwarder(self, hop: int) -> Callable[[Batches], Batches]:
        def forward(batches: Batches) -> Batches:
            return self.pack(self._unpack(batches), hop)

        return forward

    def _unpack(self, batches: Batches) -> Iterator[Arrays]:
        decompressor = zstandard.ZstdDecompressor()
        for packed in (
            value for batch in batches for value in batch["packed"].to_pylist()
        ):
            arrays = {}
            for name, dtype in self.types.items():
                frame = decompressor.decompressobj()
                arrays[name] = np.frombuffer(frame.decompress(packed), dtype)
                packed = frame.unused_data
            yield arrays


def argsort_groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a stable argsort of 32-bit `keys` and the start offset of each distinct key in it."""
    ordered = np.sort(keys.astype(np.int64) << 32 | np.arange(len(keys)))
    return ordered & 0xFFFFFFFF, np.flatnonzero(np.diff(ordered >> 32, prepend=2**32))


def _rebatch(chunks: Iterable[Arrays], batch_rows: int) -> Iterator[Arrays]:
    """Combine chunks into batches of at least `batch_rows` records; the last may be smaller."""
    buffer, buffered_rows = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        buffered_rows += len(chunk["bucket"])
        if buffered_rows >= batch_rows:
            yield _concat_arrays(buffer)
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield _concat_arrays(buffer)


def _concat_arrays(chunks: list[Arrays]) -> Arrays:
    return {
        name: np.concatenate([chunk.pop(name) for chunk in chunks])
        for name in list(chunks[0])
    }
