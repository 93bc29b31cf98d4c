"""Streaming sources with explicit schemas, and sinks shared by the streaming jobs.

Each job stores its checkpoint in its output folder and tags each commit with the micro-batch ID.
This keeps writes idempotent when Spark replays a batch after a restart.

No job sets a watermark, because every row must be processed however late it arrives.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from txnscore.plans.scratch import scratch_scope
from txnscore.plans.skew import has_low_parallelism
from txnscore.schema import REQUEST_SCHEMA, TRANSACTION_SCHEMA
from txnscore.session import session_settings
from txnscore.sources.files import HadoopPath
from txnscore.sources.outputs import MergedTables

# Streaming state has a row per customer or request, which may not fit in executor heap memory.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_query_start_lock = threading.Lock()


def transaction_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream transactions from Parquet files arriving at ``path``."""
    return _read_file_stream(spark, path, TRANSACTION_SCHEMA, files_per_batch)


def request_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream scoring requests from Parquet files arriving at ``path``.

    Parsing bodies is expensive, so batches are repartitioned across all cores unless the backlog
    already provides enough parallelism.
    """
    requests = _read_file_stream(spark, path, REQUEST_SCHEMA, files_per_batch)
    if files_per_batch or has_low_parallelism(
        spark.read.schema(REQUEST_SCHEMA).parquet(str(path))
    ):
        return requests.repartition(spark.sparkContext.defaultParallelism)
    return requests


def start(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    output: str,
    interval: str | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that triggers every ``interval`` (such as ``"1 minute"``).

    Without an interval, it processes the available input and stops. Scratch tables are released
    after each batch. State is stored in RocksDB unless the session configures another provider.
    """
    spark = stream.sparkSession
    writer = stream.writeStream.outputMode(mode).foreachBatch(
        scratch_scope()(write_batch)
    )
    writer = writer.option("checkpointLocation", f"{output}/_checkpoint")
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    # A query captures the session settings at startup, so they can be restored afterwards.
    with _query_start_lock:
        settings = {
            name: spark.conf.get(name, value) for name, value in _STATE_SETTINGS.items()
        }
        with session_settings(spark, settings):
            return writer.trigger(**trigger).start()


def start_merges(
    stream: DataFrame,
    tables: MergedTables,
    build_deltas: Callable[[DataFrame, int], Mapping[str, DataFrame]],
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Build deltas from each batch's updated rows and merge them into ``tables`` exactly once."""

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if tables.folder.has(batch_id):
            # The batch is already committed, but it must still run for Spark to save its state.
            batch_df.write.format("noop").mode("append").save()
        else:
            tables.add(build_deltas(batch_df, batch_id), batch_id)

    return start(stream, merge_batch, output, interval, mode="update")


def start_upserts(
    stream: DataFrame, key: str, output: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert the results of a streaming aggregation into ``output`` by ``key``.

    Each batch writes only its updated rows. Use ``current_rows`` to read the table.
    """

    def build_deltas(batch_df: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        return {"rows": batch_df.withColumn("_batch", lit(batch_id).cast("bigint"))}

    table = _upsert_table(stream.sparkSession, output, key)
    return start_merges(stream, table, build_deltas, output, interval)


def current_rows(spark: SparkSession, output: str, key: str) -> DataFrame:
    """Read the latest row per key from the table written by ``start_upserts``."""
    return _upsert_table(spark, output, key).read("rows").drop("_batch")


def _upsert_table(spark: SparkSession, output: str, key: str) -> MergedTables:
    return MergedTables(spark, output, {"rows": partial(_get_latest_rows, key=key)})


def _get_latest_rows(df: DataFrame, key: str) -> DataFrame:
    row = struct(*(name for name in df.columns if name != key))
    return df.groupBy(key).agg(max_by(row, "_batch").alias("row")).select(key, "row.*")


def _read_file_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None
) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if HadoopPath(spark, path).is_file():
        # The file source requires a folder or a glob, so convert a single file path to a glob.
        folder, separator, filename = str(path).rpartition("/")
        path = f"{folder}{separator}{{{filename}}}"
    return reader.parquet(str(path))
