"""Streaming job runner. A job is a set of named sinks, each with its own checkpoint."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tremorlake.scratch import staged
from tremorlake.session import (
    SMALL_ARROW_BATCH_CONF,
    is_local,
    session_settings,
    shuffle_partitions,
)
from tremorlake.storage import qualified_uri
from tremorlake.tables.table import Table

Job = Mapping[str, DataStreamWriter]

STREAM_SETTINGS = {
    # Late data is never dropped, so state grows with the number of keys and must be stored on disk, not on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # A stream's configuration is fixed at startup, and any micro-batch may need to decode responses.
    **SMALL_ARROW_BATCH_CONF,
}

# On a local file system, Spark's default checkpoint manager spawns several processes per rename; this one does not.
LOCAL_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def foreach_batch_sink(
    stream: DataFrame, handler: Callable[[DataFrame], object], mode: str = "append"
) -> DataStreamWriter:
    """Build a sink that calls `handler` on each micro-batch. It must be idempotent, as a restart replays a batch.

    Each batch is materialized once and passed to `handler` in the job's own session, where AQE is enabled.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with staged(batch_df, stream.sparkSession) as staged_df:
            handler(staged_df)

    return stream.writeStream.outputMode(mode).foreachBatch(process_batch)


def append_exactly_once(stream: DataFrame, table: Table) -> DataStreamWriter:
    """Build a native file sink, whose commit log deduplicates replayed batches. It must be the table's only writer."""
    return stream.writeStream.format("parquet").option("path", table.path)


def start(
    spark: SparkSession, job: Job, checkpoint_dir: str, **trigger
) -> list[StreamingQuery]:
    """Start a job, or resume it from `checkpoint_dir`. `trigger` is passed to `DataStreamWriter.trigger`."""
    settings = dict(STREAM_SETTINGS)
    if is_local(spark):
        # Each shuffle partition gets a state store, and a single machine gains nothing from more stores than cores.
        num_state_stores = min(
            shuffle_partitions(spark), spark.sparkContext.defaultParallelism
        )
        settings["spark.sql.shuffle.partitions"] = str(num_state_stores)
    if qualified_uri(spark, checkpoint_dir).startswith("file:"):
        settings |= LOCAL_CHECKPOINT_SETTINGS
    with session_settings(spark, settings):
        return [
            (sink.trigger(**trigger) if trigger else sink)
            .option("checkpointLocation", f"{checkpoint_dir}/{name}")
            .start()
            for name, sink in job.items()
        ]


def run_available_now(spark: SparkSession, job: Job, checkpoint_dir: str) -> None:
    """Run a job until all currently available input has been processed."""
    queries = start(spark, job, checkpoint_dir, availableNow=True)
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
