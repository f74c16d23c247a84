"""Helpers for starting and running streaming queries.

Spark's checkpoint records which files form each batch, and writes to the output tables are
idempotent per batch id. After a restart, a job replays at most its last batch, without duplicates.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from modelyard.functions.sql_text import string_literal
from modelyard.sources import files
from modelyard.sources.inputs import stream_table, table_path

# Defaults applied while a stream runs, unless already set on the session. RocksDB keeps state on
# disk rather than on the heap, and changelog checkpointing uploads only each batch's changes.
STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

DEFAULT_BATCH_BYTES = 256 * 1024**3


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and micro-batch size for a stream.

    By default a job processes all available files and then stops. With ``every``, such as
    '30 seconds', it keeps running and polls for new files at that interval.
    """

    files_per_batch: int | None = None
    every: str | None = None

    @property
    def limit(self) -> dict[str, str]:
        """File source options that limit the size of a micro-batch."""
        if self.files_per_batch:
            return {"maxFilesPerTrigger": str(self.files_per_batch)}
        return {"maxBytesPerTrigger": str(DEFAULT_BATCH_BYTES)}

    def read(self, spark: SparkSession, data_dir: str, name: str) -> DataFrame:
        return stream_table(spark, table_path(data_dir, name), name, self.limit)

    def read_backlog(
        self, spark: SparkSession, data_dir: str, name: str, path: str | None = None
    ) -> DataFrame:
        """Like ``read``, but with no byte limit, for jobs that order the whole backlog at once."""
        limit = self.limit if self.files_per_batch else {}
        return stream_table(spark, path or table_path(data_dir, name), name, limit)

    def seconds(self, spark: SparkSession) -> float:
        interval = spark.sql(f"SELECT INTERVAL {string_literal(self.every)}").first()[0]
        return interval.total_seconds()


def build_batch_writer(
    stream: DataFrame, handler: Callable[[DataFrame, int], None], folder: str
) -> DataStreamWriter:
    """Build a ``foreachBatch`` writer that calls ``handler``, for a checkpoint in ``folder``."""
    may_be_replay = files.exists(stream.sparkSession, f"{folder}/checkpoint")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        nonlocal may_be_replay
        if may_be_replay:
            # The handler skips outputs written before the restart, but the batch must still be
            # fully computed for Spark to commit its state.
            batch.write.format("noop").mode("append").save()
            may_be_replay = False
        handler(batch, batch_id)

    return stream.writeStream.foreachBatch(process_batch)


def run_foreach_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    folder: str,
    pacing: TriggerConfig,
) -> None:
    """Call ``handler`` with each batch and its id, resuming from the checkpoint in ``folder``."""
    writer = build_batch_writer(stream, handler, folder).outputMode("update")
    run_stream(stream.sparkSession, writer, folder, pacing)


def run_stream(
    spark: SparkSession, writer: DataStreamWriter, folder: str, pacing: TriggerConfig
) -> None:
    trigger = (
        {"processingTime": pacing.every} if pacing.every else {"availableNow": True}
    )
    with managed_query(spark, writer.trigger(**trigger), folder) as query:
        query.awaitTermination()


@contextmanager
def managed_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    folder: str,
    required: Mapping[str, str] | None = None,
) -> Iterator[StreamingQuery]:
    """Start a query and stop it on exit. The ``required`` settings override the session's."""
    defaults = {
        k: v for k, v in STREAM_SETTINGS.items() if spark.conf.get(k, None) is None
    }
    with _temporary_conf(spark, defaults):
        # A query copies the session's settings when it starts.
        with _temporary_conf(spark, required or {}):
            query = writer.option("checkpointLocation", f"{folder}/checkpoint").start()
        try:
            yield query
        finally:
            query.stop()


@contextmanager
def _temporary_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
