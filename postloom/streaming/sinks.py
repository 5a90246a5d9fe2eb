"""Write micro-batches to tables exactly once.

Streaming jobs in this package return a ``DataStreamWriter`` with its sink and checkpoint
configured. The caller sets the trigger and passes the writer to ``start``.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from postloom.session import changed_settings, use_default_settings
from postloom.sources.files import Location
from postloom.sources.scratch import materialize, scratch_scope

BatchHandler = Callable[[DataFrame, str], object]

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def foreach_batch(
    stream: DataFrame, checkpoint: Location, handler: BatchHandler
) -> DataStreamWriter:
    """Call ``handler(batch_df, batch_label)`` for every micro-batch.

    A batch retried after a restart keeps its label, so writes tagged with it are idempotent.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = (checkpoint / "metadata").read_json()["id"]
        with scratch_scope():
            handler(batch_df, f"{query_id}.{batch_id}")

    writer = stream.writeStream.option("checkpointLocation", checkpoint.path)
    return writer.foreachBatch(handle_batch)


def foreach_update_batch(
    aggregates: DataFrame, checkpoint: Location, handler: BatchHandler
) -> DataStreamWriter:
    """Like ``foreach_batch``, but pass only the updated rows of a streaming aggregation.

    The rows are materialized first. This updates the state even if ``handler`` skips the batch,
    and lets its joins use adaptive query execution, which Spark disables in stateful streams.
    """

    def handle_updates(updates_df: DataFrame, batch_label: str) -> None:
        handler(materialize(updates_df, read_by=aggregates.sparkSession), batch_label)

    return foreach_batch(aggregates, checkpoint, handle_updates).outputMode("update")


def start(
    writer: DataStreamWriter, state_partitions: int | None = None
) -> StreamingQuery:
    """Start a streaming query with the RocksDB state store, unless the session configures another.

    The state store and ``state_partitions`` cannot change after the first run, so choose them for
    the eventual state size. ``state_partitions`` defaults to the session's shuffle partition count.
    """
    spark = SparkSession.active()
    overrides = (
        {"spark.sql.shuffle.partitions": state_partitions} if state_partitions else {}
    )
    with use_default_settings(spark, _ROCKSDB_STATE_SETTINGS), changed_settings(
        spark, overrides
    ):
        return writer.start()
