"""Start streaming queries that write to the warehouse with exactly-once semantics."""

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starmart.scratch import is_local
from starmart.session import defaults
from starmart.sources.warehouse import Draft, Warehouse

# Sales can arrive arbitrarily late, so streams have no watermark and state must be kept off-heap.
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_STATE_SETTINGS = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}
# A stream copies the session config on startup, so streams must start one at a time.
_STREAM_START_LOCK = threading.Lock()


def publish_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    handler: Callable[[Draft, DataFrame], object],
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that passes each micro-batch to `handler` and publishes the draft.

    The batch id is committed with the tables. If the job stops between that commit and Spark's
    own, Spark replays the batch, and the stored id prevents it from being applied twice.

    Args:
        name: Identifies the checkpoint in the warehouse that the stream resumes from.
        every: A trigger interval such as "30 seconds". If omitted, the stream processes all
            available data and stops.
    """

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A new checkpoint restarts batch ids at 0, but also has a new query id.
        stream_id = (
            warehouse.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            or name
        )
        with warehouse.draft() as draft:
            if batch_id > draft.batches.get(stream_id, -1):
                handler(draft, batch_df)
                draft.batches[stream_id] = batch_id
            else:
                # Stateful operators commit their state only if the batch is evaluated.
                batch_df.write.format("noop").mode("append").save()

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(publish_batch)
        .trigger(**trigger)
    )
    with _STREAM_START_LOCK, defaults(
        stream_df.sparkSession, _get_stream_settings(stream_df.sparkSession)
    ):
        return writer.start(checkpointLocation=f"{warehouse.root}/_streams/{name}")


def _get_stream_settings(spark: SparkSession) -> dict[str, str]:
    """Return stream settings. Local mode uses one state store per core instead of Spark's 200."""
    local_settings = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    return _STATE_SETTINGS | local_settings if is_local(spark) else _STATE_SETTINGS
