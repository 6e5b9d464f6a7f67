"""Start streaming jobs, and write their micro-batches exactly once."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from formwright.model import Relation
from formwright.sources.scratch import short_lived_tables
from formwright.sources.store import TableStore

# State grows with the data, so keep it in RocksDB rather than on the JVM heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a job with ``settings``, using ``STATE_SETTINGS`` as defaults for unset configs."""
    defaults = {
        name: value
        for name, value in STATE_SETTINGS.items()
        if spark.conf.get(name, None) is None
    }
    with session_settings(spark, defaults | dict(settings or {})):
        return writer.start()


def run_available_now(
    spark: SparkSession,
    writer: DataStreamWriter,
    settings: Mapping[str, str] | None = None,
) -> None:
    """Process all data that has arrived since the job last ran, then stop."""
    start(spark, writer.trigger(availableNow=True), settings).awaitTermination()


def checkpointed_writer(stream: DataFrame, folder: str) -> DataStreamWriter:
    """Return a writer whose checkpoint is co-located with its output, so the two stay in sync."""
    return stream.writeStream.option("checkpointLocation", f"{folder}/_checkpoint")


def make_idempotent_appender(
    store: TableStore, transform_batch: Callable[[DataFrame], Sequence[Relation]]
) -> Callable[[DataFrame, int], None]:
    """Return a ``foreachBatch`` function that appends each batch's tables in one commit.

    The commit records the batch ID, so a batch replayed after a crash is not appended twice.
    """

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= store.notes.get("batch_id", -1):
            batch.write.format("noop").mode(
                "append"
            ).save()  # Consume the batch to update state.
            return
        with short_lived_tables(store.spark):
            store.update(appended=transform_batch(batch), batch_id=batch_id)
        store.compact()

    return append_batch


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. A query started in the block keeps its own copy."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
