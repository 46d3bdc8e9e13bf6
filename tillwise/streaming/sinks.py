"""Streaming sinks that write to stored tables with exactly-once semantics across restarts."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillwise.session import apply_defaults
from tillwise.sources.store import Store
from tillwise.sources.tables import Sources

# Input per micro-batch: enough to keep a large cluster busy while limiting rework on restart.
BATCH_BYTES = 256 * 2**30

# State store defaults, applied only where the session has no explicit setting.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_SETTINGS_LOCK = Lock()


def _start_query(writer: DataStreamWriter, store: Store, name: str) -> StreamingQuery:
    """Start a query with the ``availableNow`` trigger and a checkpoint under the store root."""
    writer = writer.option(
        "checkpointLocation", f"{store.root.path}/_checkpoints/{name}"
    )
    # A query copies the session config at startup, so the config can be restored immediately.
    with _SETTINGS_LOCK:
        applied_keys = apply_defaults(store.spark, STATE_SETTINGS)
        try:
            return writer.trigger(availableNow=True).start()
        finally:
            for key in applied_keys:
                store.spark.conf.unset(key)


def start_append_sink(
    df: DataFrame, store: Store, name: str, *partition_by: str
) -> StreamingQuery:
    """Append a stream using Spark's file sink, whose metadata log hides uncommitted batches."""
    writer = df.writeStream.format("parquet").option(
        "path", f"{store.root.path}/{name}"
    )
    return _start_query(writer.partitionBy(*partition_by), store, name)


def read_appended(df: DataFrame, store: Store, name: str) -> DataFrame:
    """Read all rows that :func:`start_append_sink` has written for the stream ``df``."""
    return store.spark.read.schema(df.schema).parquet(f"{store.root.path}/{name}")


def start_foreach_batch_sink(
    df: DataFrame, store: Store, name: str, handler: Callable[[DataFrame], object]
) -> StreamingQuery:
    """Pass each micro-batch's new or updated rows to ``handler``, which must be idempotent."""
    writer = df.writeStream.outputMode("update").foreachBatch(
        lambda batch, _: handler(batch)
    )
    return _start_query(writer, store, name)


def start_upsert_sink(
    totals: DataFrame, store: Store, name: str, keys: Sequence[str]
) -> StreamingQuery:
    """Upsert the changed rows of a streaming aggregate.

    Rows hold totals rather than increments, so replaying a batch after a restart is idempotent.
    """
    return start_foreach_batch_sink(
        totals, store, name, lambda batch: store.upsert(name, batch, keys)
    )


def await_streams(*queries: StreamingQuery) -> None:
    """Wait for all streaming queries to finish. If one fails, the others are stopped too."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def refresh_aggregate_table(
    totals: DataFrame, store: Store, name: str, keys: Sequence[str]
) -> DataFrame:
    """Upsert a streaming aggregate into its table and return the updated table."""
    await_streams(start_upsert_sink(totals, store, name, keys))
    return store.read_or_create(name, totals.schema, keys)


@contextmanager
def backlog(
    sources: Sources, source: str, store: Store, name: str
) -> Iterator[DataFrame]:
    """Yield a static approximation of the rows that stream ``name`` will process in the block.

    Used to detect hot keys for the current run without scanning the full history.
    """
    start_ms = time.time_ns() // 10**6
    marker_dir = store.root / f"_checkpoints/{name}-caught-up"
    markers = marker_dir.children("*[0-9]")
    yield (
        sources.changed_since(source, int(markers[-1])) if markers else sources[source]
    )
    (marker_dir / str(start_ms)).publish_text("")
