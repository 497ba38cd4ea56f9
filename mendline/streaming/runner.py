"""Helpers for running streaming queries and persisting their results."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from mendline.location import Location
from mendline.scratch import materialize, scratch_scope
from mendline.session import default_settings, is_local
from mendline.sinks.keyed_table import KeyedTable

# State never expires in these jobs, so keep it on disk instead of the heap unless the session overrides this.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming query that is ready to start and checkpoints to ``folder/checkpoint``.

    ``read`` returns its persisted result.
    """

    spark: SparkSession
    writer: DataStreamWriter
    folder: Location
    read: Callable[[], DataFrame]

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Trigger every ``interval`` (e.g. ``"1 minute"``) or, if omitted, process all available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        # Each shuffle partition gets its own state stores, and Spark's default of 200 is far too many for one machine.
        local_conf = {
            "spark.sql.shuffle.partitions": str(
                self.spark.sparkContext.defaultParallelism
            )
        }
        with default_settings(
            self.spark,
            STATE_STORE_DEFAULTS | (local_conf if is_local(self.spark) else {}),
        ):
            return (
                self.writer.trigger(**trigger)
                .option("checkpointLocation", (self.folder / "checkpoint").uri)
                .start()
            )

    def catch_up(self) -> DataFrame:
        """Process all data that has arrived since the last run and return the persisted result."""
        self.start().awaitTermination()
        return self.read()


def for_each_batch(
    stream_df: DataFrame, handler: Callable[[DataFrame, int], object]
) -> DataStreamWriter:
    """Pass each micro-batch of new or updated rows and its batch ID to ``handler``, which must be idempotent.

    The batch is first materialized in the caller's session. It can then be read multiple times, has a known size,
    and its joins use adaptive query execution, which is disabled in a stateful stream's own session.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            handler(materialize(batch_df, spark), batch_id)

    return stream_df.writeStream.outputMode("update").foreachBatch(process_batch)


def upsert_to_table(
    aggregate_df: DataFrame, keys: Sequence[str], folder: Location
) -> StreamJob:
    """Upsert a streaming aggregate into ``folder/table``, writing only the groups that each micro-batch changes."""
    table = KeyedTable(
        aggregate_df.sparkSession, folder / "table", aggregate_df.schema.toDDL(), keys
    )
    writer = aggregate_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.upsert(batch_df)
    )
    return StreamJob(aggregate_df.sparkSession, writer, folder, table.read)
