"""Shuffle large numbers of small records as compressed blocks.

Shingles and suffixes produce one record for every few bytes of a corpus. Shuffling them as
individual rows would use several times the corpus size on disk. Instead, tasks emit one row per
bucket and record batch, and each bucket is read back as NumPy columns.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id

# Columns of equal length. Records being shuffled must include a "bucket" column.
Records = dict[str, np.ndarray]

BLOCKS = "key long, block binary"
# Maximum blocks per batch, which keeps blocks large enough to compress well. With more buckets,
# records are shuffled in multiple stages through progressively narrower bucket ranges.
FAN_OUT = 1024

_BATCH_BYTES = 24 * 2**20
_BUCKETS_PER_TASK = 4


@dataclass(frozen=True)
class Buckets:
    """Shuffles records into buckets numbered 0 to ``count`` - 1."""

    count: int
    fan_out: int

    @classmethod
    def sized(
        cls, spark: SparkSession, num_records: float, records_per_bucket: int
    ) -> Buckets:
        """Create enough buckets for the estimated record count, with at least one per core."""
        num_cores = spark.sparkContext.defaultParallelism
        return cls(max(num_cores, math.ceil(num_records / records_per_bucket)), FAN_OUT)

    def send(self, parts: Iterable[Records]) -> Iterator[pa.RecordBatch]:
        """Serialize records into rows with the ``BLOCKS`` schema. Runs inside a Spark task."""
        return _serialize_blocks(parts, self._first_width())

    def receive(
        self,
        blocks: DataFrame,
        process_buckets: Callable[[Iterator[Records]], Iterator[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        """Shuffle the blocks and pass each task's buckets to ``process_buckets`` as an iterator."""
        width = self._first_width()
        while width > 1:
            blocks = _repartition_blocks(blocks, width, width // self.fan_out)
            width //= self.fan_out

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            groups = groupby(_deserialize_blocks(batches), key=itemgetter(0))
            return process_buckets(
                joined([part for _, part in group]) for _, group in groups
            )

        # Assign partitions explicitly: hash partitioning so few keys would cause heavy skew.
        num_cores = blocks.sparkSession.sparkContext.defaultParallelism
        num_tasks = max(num_cores, math.ceil(self.count / _BUCKETS_PER_TASK))
        partitioned_df = blocks.repartitionById(
            num_tasks, (col("key") % num_tasks).cast("int")
        )
        return partitioned_df.sortWithinPartitions("key").mapInArrow(
            process_partition, schema
        )

    def _first_width(self) -> int:
        width = 1
        while width * self.fan_out < self.count:
            width *= self.fan_out
        return width


def joined(parts: list[Records]) -> Records:
    """Concatenate record batches into a single batch."""
    return {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}


def take_records(records: Records, rows: np.ndarray) -> Records:
    """Select records by index array or boolean mask."""
    return {name: column[rows] for name, column in records.items()}


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start.nonzero()[0]


def _repartition_blocks(blocks: DataFrame, width: int, next_width: int) -> DataFrame:
    # A retried task may produce different blocks, but emits the same records for each key.
    salted_df = blocks.withColumn("salt", spark_partition_id() % width)
    partitioned_df = salted_df.repartition("key", "salt").sortWithinPartitions("key")
    return partitioned_df.mapInArrow(
        lambda batches: _serialize_blocks(
            (part for _, part in _deserialize_blocks(batches)), next_width
        ),
        BLOCKS,
    )


def _serialize_blocks(parts: Iterable[Records], width: int) -> Iterator[pa.RecordBatch]:
    compressor = zstandard.ZstdCompressor(level=3)
    for batch in _batch_records(parts):
        keys = batch["bucket"] // width
        order = np.argsort(keys, kind="stable")
        starts = run_starts(keys[order])
        blocks = (
            pickle.dumps(take_records(batch, rows))
            for rows in np.split(order, starts[1:])
        )
        yield pa.record_batch(
            {
                "key": keys[order[starts]].astype(np.int64),
                "block": pa.array(map(compressor.compress, blocks), pa.binary()),
            }
        )


def _batch_records(parts: Iterable[Records]) -> Iterator[Records]:
    buffer, buffered_bytes = [], 0
    for part in parts:
        buffer.append(part)
        buffered_bytes += sum(column.nbytes for column in part.values())
        if buffered_bytes >= _BATCH_BYTES:
            batch = joined(buffer)
            buffer = []
            buffered_bytes = 0
            yield batch
    if buffered_bytes:
        yield joined(buffer)


def _deserialize_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Records]]:
    decompressor = zstandard.ZstdDecompressor()
    for batch in batches:
        for key, block in zip(batch["key"].to_pylist(), batch["block"]):
            yield key, pickle.loads(decompressor.decompress(block.as_buffer()))
