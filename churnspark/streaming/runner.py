"""Helpers for reading a table as a stream and merging each micro-batch into a target table exactly once."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from churnspark.schema import TABLE_SCHEMAS, to_ddl
from churnspark.sources import files
from churnspark.sources.keyed_table import KeyedTable
from churnspark.sources.tables import conform_to_schema, table_path
from churnspark.workspace import short_lived_scratch

# Without a watermark the state grows with the feed, so store it in RocksDB instead of executor memory.
_LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class ChangeSet(NamedTuple):
    """The changes from one micro-batch: rows to merge, a delete condition, and metadata to commit with them."""

    rows: DataFrame
    remove: Column | None = None
    facts: dict[str, Any] | None = None


def read_table_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read an input table as a file stream with its declared schema."""
    reader = spark.readStream.schema(to_ddl(TABLE_SCHEMAS[table_name]))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = table_path(data_dir, table_name)
    if files.is_file(spark, path):
        # The file source requires a directory or a glob, so use a glob that matches only this file.
        path = table_path(data_dir, f"{{{table_name}}}")
    return conform_to_schema(reader.parquet(path), table_name)


def start_merge_query(
    stream: DataFrame,
    table: KeyedTable,
    build_change_set: Callable[[DataFrame], ChangeSet] = ChangeSet,
    *,
    interval: str | None = None,
    after_merge: Callable[[], None] = lambda: None,
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a query that merges each micro-batch's change set into ``table``.

    The batch ID is committed with the changes, so a micro-batch replayed after a restart is skipped.
    ``after_merge`` is called after every micro-batch, including replays.
    ``interval`` is the trigger interval, such as '10 minutes'. If omitted, the query processes all available data
    and stops. ``settings`` apply only to this query and do not override values already set on the session.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= table.progress.get("micro_batch", -1):
            # Already merged, but the batch must still be consumed to bring the state store up to date.
            batch_df.write.format("noop").mode("overwrite").save()
        else:
            with short_lived_scratch(batch_df.sparkSession):
                changes = build_change_set(batch_df)
                table.merge(
                    changes.rows,
                    remove=changes.remove,
                    micro_batch=batch_id,
                    **(changes.facts or {}),
                )
        after_merge()

    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger(interval))
    )
    with _query_defaults(
        stream.sparkSession, {**_LARGE_STATE_SETTINGS, **(settings or {})}
    ):
        return writer.option("checkpointLocation", f"{table.folder}/checkpoint").start()


def trigger(interval: str | None) -> dict[str, Any]:
    """Return ``DataStreamWriter.trigger`` kwargs: ``processingTime`` if ``interval`` is set, else ``availableNow``."""
    return {"processingTime": interval} if interval else {"availableNow": True}


def await_termination(query: StreamingQuery) -> None:
    """Block until a self-terminating query finishes."""
    with running(query):
        pass


@contextmanager
def running(query: StreamingQuery) -> Iterator[None]:
    """Run the block concurrently with ``query``, then await termination. Always stop the query, even on failure."""
    try:
        yield
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _query_defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply ``settings`` to queries started inside the block, without overriding existing session values."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
