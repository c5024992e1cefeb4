"""Shared options and the upsert sink for streaming jobs.

These jobs never drop late data, so watermarks cannot be used to evict state. State is stored in
tables or RocksDB instead of executor memory. Merges use only ``min``, ``max`` and ``distinct``,
so replaying a batch after a restart is idempotent.
"""

from collections.abc import Callable
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tableferry.session import changed_settings
from tableferry.sources.changes import MergeOnReadTable
from tableferry.sources.statements import create_local_dataframe

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamOptions:
    """Checkpoint, trigger and state store options for a streaming job.

    Attributes:
        checkpoint: Checkpoint location on shared storage, used to resume after a restart.
        interval: Trigger interval, such as '1 minute'. If unset, the job processes all available
            data and stops.
        state_partitions: Number of state store partitions, fixed when the job first starts.
            Defaults to the session's number of shuffle partitions.
    """

    checkpoint: str
    interval: str | None = None
    state_partitions: int | None = None

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return stream_df.writeStream.option(
            "checkpointLocation", self.checkpoint
        ).trigger(**trigger)


def use_rocksdb_state_store(
    spark: SparkSession, options: StreamOptions
) -> AbstractContextManager:
    """Temporarily apply RocksDB settings. Streams started within the context retain them."""
    num_partitions = options.state_partitions or spark.conf.get(
        _SHUFFLE_PARTITIONS_SETTING
    )
    return changed_settings(
        spark, _ROCKSDB_SETTINGS | {_SHUFFLE_PARTITIONS_SETTING: str(num_partitions)}
    )


def start_upsert_stream(
    stream_df: DataFrame,
    table: str,
    options: StreamOptions,
    *,
    merge: str = "SELECT DISTINCT * FROM {rows}",
    derive: str = "SELECT * FROM {rows}",
    summarize: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> StreamingQuery:
    """Upsert each batch's aggregates into a :class:`MergeOnReadTable`, writing only changes.

    Args:
        merge: SQL that combines partial aggregates. Must be idempotent.
        derive: SQL that computes the table from the merged aggregates at read time, allowing
            late-arriving rows to retract earlier results.
        summarize: Pre-aggregates each batch when ``merge`` cannot process its rows directly.
    """
    spark = stream_df.sparkSession
    schema = summarize(create_local_dataframe(spark, [], stream_df.schema)).schema
    sink_table = MergeOnReadTable(spark, table, schema, merge, derive)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        sink_table.upsert(summarize(batch_df))

    return (
        options.writer(stream_df)
        .outputMode("update")
        .foreachBatch(process_batch)
        .start()
    )
