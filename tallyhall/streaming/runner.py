"""Run streaming queries that write to tables through `foreachBatch`."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhall.sources.stores import UpsertTable

_POLL_SECONDS = 1

# Windows stay open for late events, so keep their state on disk rather than on the executor heap.
_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_query_start_lock = threading.Lock()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any RocksDB settings the caller has not set. A query copies the session config at startup."""
    with _query_start_lock:
        unset_keys = [
            key for key in _ROCKSDB_SETTINGS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, _ROCKSDB_SETTINGS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def run_stream(
    stream_df: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
    stop_event: threading.Event | None = None,
) -> None:
    """Pass each micro-batch of new or updated rows to `process_batch`, which must be idempotent.

    With `every`, batches are triggered at that interval until the query is stopped or `stop_event` is set.
    The run always ends with an `availableNow` trigger that processes any remaining input.
    """
    # An interrupted batch may still be unwinding when the final run retries it.
    batch_lock = threading.Lock()

    def process_batch_with_lock(batch_df: DataFrame, batch_id: int) -> None:
        with batch_lock:
            process_batch(batch_df, batch_id)

    def start_query(**trigger: str | bool) -> StreamingQuery:
        writer = stream_df.writeStream.outputMode("update").option(
            "checkpointLocation", f"{folder}/checkpoint"
        )
        with _use_rocksdb_state_store(stream_df.sparkSession):
            return (
                writer.foreachBatch(process_batch_with_lock).trigger(**trigger).start()
            )

    if every:
        query = start_query(processingTime=every)
        try:
            while not query.awaitTermination(_POLL_SECONDS) and not (
                stop_event and stop_event.is_set()
            ):
                continue
        finally:
            query.stop()
    start_query(availableNow=True).awaitTermination()


def upsert_stream(
    stream_df: DataFrame,
    folder: str,
    combine: Callable[[DataFrame], DataFrame],
    every: str | None = None,
) -> DataFrame:
    """Upsert a stream into the `UpsertTable` at `<folder>/table`, and return the table's contents."""
    table = UpsertTable(
        stream_df.sparkSession, f"{folder}/table", stream_df.schema, combine
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.upsert(batch_id, batch_df):
            # Spark only commits aggregation state if the batch is evaluated, so force it even if already written.
            batch_df.write.format("noop").mode("append").save()

    run_stream(stream_df, folder, process_batch, every)
    return table.read()
