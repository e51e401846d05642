"""Streaming jobs that read only the update feed.

State is kept in Spark's state store, so the cost of a micro-batch is proportional to its own row count.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnspark.functions.dates import utc_date
from churnspark.functions.panel import has_key, is_missing, encode_plan_type
from churnspark.operators.versions import MERGED_PANEL, newest_version
from churnspark.schema import PANEL_KEY, PANEL_VALUES
from churnspark.sources.keyed_table import KeyedTable
from churnspark.streaming.runner import (
    ChangeSet,
    await_termination,
    running,
    start_merge_query,
    read_table_stream,
    trigger,
)
from churnspark.streaming.state import ROW_BASED_BATCH_SETTINGS, track_latest_rows
from churnspark.workspace import resolve_output_folder

FEED_COUNTS = (
    "n_received",
    "n_updates",
    "n_missing_key",
    "n_missing_amount",
    "n_unknown_plan",
    "n_churned",
)


def panel_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table that stores the latest version and version count of each customer-month."""
    return KeyedTable(
        spark, f"{folder}/panel", MERGED_PANEL | {"n_versions": "bigint"}, PANEL_KEY
    )


def start_panel_upsert(
    updates: DataFrame, table: KeyedTable, interval: str | None = None
) -> StreamingQuery:
    """Start a query that upserts the latest version of each customer-month into a ``panel_table``."""
    latest_df = (
        _deduplicate_updates(updates.filter(has_key()))
        .groupBy(*PANEL_KEY)
        .agg(newest_version(*PANEL_VALUES), F.count("*").alias("n_versions"))
    )
    return start_merge_query(
        latest_df.select(*PANEL_KEY, "newest.*", "n_versions"), table, interval=interval
    )


def start_setting_aside(
    updates: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that quarantines rows with a missing customer ID or date in ``<folder>/rows``."""
    writer = updates.filter(~has_key()).writeStream.option(
        "checkpointLocation", f"{folder}/checkpoint"
    )
    return writer.trigger(**trigger(interval)).start(f"{folder}/rows", format="parquet")


def stream_panel_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert the feed into ``panel`` and return the latest version of each customer-month."""
    folder = resolve_output_folder(spark, output_dir)
    table = panel_table(spark, folder)
    updates = read_table_stream(spark, data_dir, "panel_updates", files_per_batch)
    with running(start_panel_upsert(updates, table)):
        await_termination(start_setting_aside(updates, f"{folder}/set_aside"))
    return table.read().drop("written_at")


def alert_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table that stores one alert per churned customer."""
    columns = {
        "customer_id": "string",
        "first_churn_date": "date",
        "update_id": "bigint",
    }
    return KeyedTable(spark, f"{folder}/alerts", columns, ["customer_id"])


def start_churn_alerts(
    updates: DataFrame, table: KeyedTable, interval: str | None = None
) -> StreamingQuery:
    """Start a query that upserts alerts into an ``alert_table`` and deletes those reverted by a correction.

    The state holds the latest version per customer and date, so its size per customer is bounded by the number of
    calendar dates.
    """

    def build_change_set(histories: DataFrame) -> ChangeSet:
        churns = histories.withColumn(
            "first", F.expr("try_element_at(filter(recent, own -> own.churn = 1), -1)")
        )
        alerts = churns.selectExpr(
            "customer_id", "first.obs_date AS first_churn_date", "first.update_id"
        )
        return ChangeSet(alerts, remove=F.isnull("first_churn_date"))

    columns = ["obs_date", "update_id", "churn"]
    version = [F.unix_micros("written_at"), F.col("update_id")]
    histories = track_latest_rows(
        updates.filter(has_key()),
        columns,
        place=[F.unix_date("obs_date")],
        version=version,
    )
    return start_merge_query(
        histories,
        table,
        build_change_set,
        interval=interval,
        settings=ROW_BASED_BATCH_SETTINGS,
    )


def stream_first_churn(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Write each customer's earliest churn, after applying corrections, to ``alerts`` and return the result."""
    table = alert_table(spark, resolve_output_folder(spark, output_dir))
    await_termination(
        start_churn_alerts(
            read_table_stream(spark, data_dir, "panel_updates", files_per_batch), table
        )
    )
    return table.read()


def monitor_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table that stores feed counts by UTC write date."""
    columns = {"written_day": "date"} | dict.fromkeys(FEED_COUNTS, "bigint")
    return KeyedTable(spark, f"{folder}/daily", columns, ["written_day"])


def start_feed_monitor(
    updates: DataFrame, table: KeyedTable, interval: str | None = None
) -> StreamingQuery:
    """Start a query that updates a ``monitor_table``. Only ``n_received`` includes duplicate updates."""
    flag_columns = {
        "n_missing_key": ~has_key(),
        "n_missing_amount": is_missing("transaction_amount"),
        "n_unknown_plan": encode_plan_type().isNull(),
        "n_churned": F.col("churn") == 1,
    }
    dated_df = updates.withColumn("written_day", utc_date("written_at"))
    received_df = dated_df.select("written_day", F.lit(True).alias("n_received"))
    deduped_df = _deduplicate_updates(
        dated_df.withColumns(flag_columns).select(
            "update_id", "written_day", *flag_columns
        )
    )
    daily_counts = (
        received_df.unionByName(
            deduped_df.withColumn("n_updates", F.lit(True)), allowMissingColumns=True
        )
        .groupBy("written_day")
        .agg(*(F.count_if(name).alias(name) for name in FEED_COUNTS))
    )
    return start_merge_query(daily_counts, table, interval=interval)


def stream_feed_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Write the feed's daily volume, data quality and churn counts to ``daily`` and return the result."""
    table = monitor_table(spark, resolve_output_folder(spark, output_dir))
    await_termination(
        start_feed_monitor(
            read_table_stream(spark, data_dir, "panel_updates", files_per_batch), table
        )
    )
    return table.read()


def _deduplicate_updates(updates: DataFrame) -> DataFrame:
    """Deduplicate by ``update_id`` over the entire stream, without a watermark.

    Streaming deduplication shuffles every row, so duplicates are first dropped within each Arrow batch. This
    prevents skew when a source repeatedly resends the same update.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(batch["update_id"].to_numpy(), return_index=True)[1]
            )

    return updates.mapInArrow(
        deduplicate_batches, updates.schema.toNullable()
    ).dropDuplicates(["update_id"])
