"""Helpers for running streaming queries. Progress is checkpointed and persists across runs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from chargesift.scratch import releasing
from chargesift.session import session_settings

# Queries without a watermark never evict state, so keep it on disk instead of on the heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count metric would cost an extra lookup on every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def for_each_micro_batch(
    stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a writer that passes each micro-batch and its ID to ``process_batch``, then releases its scratch tables."""

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with releasing(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    return stream_df.writeStream.foreachBatch(process_with_cleanup)


def start(
    spark: SparkSession, writer: DataStreamWriter, checkpoint_dir: str
) -> StreamingQuery:
    """Start a streaming query, resuming from its checkpoint."""
    with session_settings(spark, _ROCKSDB_STATE_SETTINGS):
        return writer.option("checkpointLocation", checkpoint_dir).start()


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, checkpoint_dir: str
) -> None:
    """Process all data that has arrived since the last checkpoint, then stop the query."""
    start(spark, writer.trigger(availableNow=True), checkpoint_dir).awaitTermination()
