"""Helpers for running batch logic on streaming micro-batches with ``foreachBatch``."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from postpulse.runtime import scratch
from postpulse.streaming.ledger import FileLedger

# State never expires, so use RocksDB to keep it on executor disk instead of the JVM heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def for_each_batch(
    stream: DataFrame,
    handle: Callable[[DataFrame, str], object],
    checkpoint: str,
    interval: str | None = None,
    output_mode: str = "append",
    ledger: FileLedger | None = None,
) -> StreamingQuery:
    """Start a query that calls ``handle(batch_df, label)`` per micro-batch and checkpoints to ``checkpoint``.

    The query triggers every ``interval``; without one, it processes the available data and stops. The label
    is an idempotency key that stays the same when a batch is replayed. It includes the query id, so batches
    of a new query are never mistaken for replays of an older one. Data materialised during a batch is
    cleaned up afterwards. If given, ``ledger`` records the input files of each batch.
    """
    query_id_future = Future()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = f"{query_id_future.result()}-{batch_id}"
        with scratch(stream.sparkSession):
            handle(batch_df, label)
        if ledger:
            ledger.record(batch_df, label, checkpoint)

    writer = (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
    )
    with _with_default_settings(stream.sparkSession, STATE_STORE_SETTINGS):
        query = writer.start(checkpointLocation=checkpoint)
    query_id_future.set_result(query.id)
    return query


@contextmanager
def _with_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs, so that a query can copy them at startup."""
    missing_settings = {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in missing_settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in missing_settings:
            spark.conf.unset(key)
