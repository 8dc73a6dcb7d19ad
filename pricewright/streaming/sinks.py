"""Idempotent streaming sinks that provide exactly-once output across restarts.

Spark may replay a micro-batch with the same batch ID. Each batch is published atomically with its ID as the version
number, so batches that are already committed are detected and skipped.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pricewright.session import is_local_mode
from pricewright.storage.keyed_table import KeyedTable
from pricewright.storage.location import Location
from pricewright.storage.versions import VersionedFolder

_RETAINED_SNAPSHOTS = 10
_PROVIDER_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
# State grows without bound when there is no watermark, so keep it on disk and use changelog checkpointing.
_STATE_SETTINGS = {
    _PROVIDER_SETTING: _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_QUERY_START_LOCK = threading.Lock()

BatchWriter = Callable[[DataFrame, Location], object]


def append_batches(
    stream: DataFrame,
    output: VersionedFolder,
    tables: Sequence[str],
    write_batch: BatchWriter,
    every: str | None,
) -> StreamingQuery:
    """Append each micro-batch to ``tables`` as a new version, written by ``write_batch``.

    ``every`` is the trigger interval, such as ``"1 minute"``. With ``None`` the query stops once it has caught up.
    """

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        with output.append(batch_id, tables) as version:
            write_batch(batch_df, version)

    return _start_query(stream, "append", output, publish_batch, every)


def publish_snapshots(
    aggregated_df: DataFrame,
    output: VersionedFolder,
    write_batch: BatchWriter,
    every: str | None,
) -> StreamingQuery:
    """Publish a full snapshot of a small aggregate after each micro-batch. The latest version is the output."""

    def publish_snapshot(snapshot_df: DataFrame, batch_id: int) -> None:
        with output.publish(batch_id) as version:
            write_batch(snapshot_df, version)
        output.retire(keep=_RETAINED_SNAPSHOTS)

    return _start_query(aggregated_df, "complete", output, publish_snapshot, every)


def merge_batches(
    stream: DataFrame,
    table: KeyedTable,
    every: str | None,
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Upsert each micro-batch into a keyed table, applying ``transform`` first if it is given."""

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(transform(batch_df) if transform else batch_df, batch_id)

    return _start_query(stream, "append", table.folder, merge_batch, every)


def _start_query(
    stream: DataFrame,
    mode: str,
    output: VersionedFolder,
    handler: Callable[[DataFrame, int], None],
    every: str | None,
) -> StreamingQuery:
    last_published_id = output.last_number()

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > last_published_id:
            handler(batch_df, batch_id)
        else:
            # The batch is already published, but it must be fully consumed for Spark to update its state store.
            batch_df.write.format("noop").mode("append").save()

    writer = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", (output.root / "_checkpoint").path)
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .foreachBatch(process_batch_once)
    )
    with _default_state_settings(stream.sparkSession):
        return writer.start()


@contextmanager
def _default_state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings while a query starts and copies the session config."""
    defaults = dict(_STATE_SETTINGS)
    if is_local_mode(spark):
        # State partitions are never coalesced, and each of Spark's default 200 would open its own RocksDB instance.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    if spark.conf.get(_PROVIDER_SETTING, _ROCKSDB_PROVIDER) == _ROCKSDB_PROVIDER:
        # With format version 3, a join opens one state store per partition instead of four. Only RocksDB supports
        # it, and an existing checkpoint keeps the format that it was created with.
        defaults["spark.sql.streaming.join.stateFormatVersion"] = "3"
    with _QUERY_START_LOCK:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
