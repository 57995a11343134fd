"""Helpers for writing streams to stored tables.

A job keeps its table and its checkpoint in one directory, and resumes when restarted on it.
A micro-batch may be replayed after a restart, so every batch handler must be idempotent. No job
sets a watermark, since exports can arrive weeks late and none may be dropped.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tiltbook.session import with_settings
from tiltbook.storage.keyed_table import KeyedTable

# State never expires, so keep it in RocksDB rather than on the heap, however the session was built.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class LiveTable:
    """A streaming query and a function that reads the table it maintains."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def when_done(self) -> DataFrame:
        """Wait for the query to terminate, then read the table."""
        self.query.awaitTermination()
        return self.read()


def start_append_stream(
    stream_df: DataFrame, folder: str, trigger_interval: str | None
) -> LiveTable:
    """Start appending the stream's rows to a plain Parquet table."""
    spark = stream_df.sparkSession
    table_path = f"{folder}/table"
    query = _start_query(
        spark,
        stream_df.writeStream.format("parquet").option("path", table_path),
        folder,
        trigger_interval,
    )
    return LiveTable(
        query, lambda: spark.read.schema(stream_df.schema).parquet(table_path)
    )


def start_foreach_batch(
    stream_df: DataFrame,
    folder: str,
    trigger_interval: str | None,
    handler: Callable[[DataFrame], object],
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new or updated rows to ``handler``."""
    writer = stream_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: handler(batch_df)
    )
    return _start_query(stream_df.sparkSession, writer, folder, trigger_interval)


def start_upsert_stream(
    updates_df: DataFrame,
    keys: Sequence[str],
    folder: str,
    trigger_interval: str | None,
) -> LiveTable:
    """Start upserting the updated rows of a streaming aggregation into a keyed table."""
    table = KeyedTable.shaped_like(updates_df, f"{folder}/table", keys)
    return LiveTable(
        start_foreach_batch(updates_df, folder, trigger_interval, table.upsert),
        table.read,
    )


def filter_to_batch_date_range(
    batch_df: DataFrame, stored_df: DataFrame, date_column: str = "as_of"
) -> DataFrame:
    """Filter ``stored_df`` to the batch's date range, so that the scan can skip older files."""
    min_date, max_date = batch_df.selectExpr(
        f"min({date_column})", f"max({date_column})"
    ).first()
    return stored_df.filter(F.col(date_column).between(min_date, max_date))


def _start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    folder: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that runs every ``trigger_interval``, or processes available data and stops if unset."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = writer.option("checkpointLocation", f"{folder}/checkpoint").trigger(
        **trigger
    )
    with with_settings(spark, _ROCKSDB_STATE_STORE_CONF):
        return writer.start()
