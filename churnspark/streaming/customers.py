"""Streaming jobs that maintain one up-to-date row per customer.

Rows are never deleted, so a row that has left a customer's lookback window is never needed again. Spark's
state store therefore holds only that window, and a micro-batch never reads the target table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnspark.functions.panel import has_key, encode_plan_type
from churnspark.functions.trends import trend_features, trend_names
from churnspark.model import ChurnModel
from churnspark.operators.features import merged_panel_features
from churnspark.operators.scoring import score
from churnspark.schema import PANEL_KEY, PANEL_VALUES, TREND_ROWS
from churnspark.sources.keyed_table import KeyedTable
from churnspark.sources.model_store import load_saved_model
from churnspark.sources.tables import load_table
from churnspark.streaming.runner import (
    ChangeSet,
    await_termination,
    start_merge_query,
    read_table_stream,
)
from churnspark.streaming.state import ROW_BASED_BATCH_SETTINGS, track_latest_rows
from churnspark.workspace import resolve_output_folder

_TREND_COLUMNS = ("transaction_amount", "plan_type_encoded")


def trend_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of each customer's row count and the spend and plan trend features for their next row."""
    trend_schema = {
        name: "double" for source in _TREND_COLUMNS for name in trend_names(source)
    }
    columns = {
        "customer_id": "string",
        "n_rows": "bigint",
        "last_date": "date",
    } | trend_schema
    return KeyedTable(spark, f"{folder}/trends", columns, ["customer_id"])


def start_trend_state(
    panel: DataFrame, table: KeyedTable, interval: str | None = None
) -> StreamingQuery:
    """Start a query that updates a ``trend_table`` from a stream of panel rows, which may arrive out of order."""

    def build_change_set(batch_df: DataFrame) -> ChangeSet:
        trends = {"last_date": F.expr("recent[0].obs_date")}
        for source in _TREND_COLUMNS:
            trends |= trend_features(
                source,
                [
                    f"get(recent, {offset}).{source}"
                    for offset in reversed(range(TREND_ROWS))
                ],
            )
        return ChangeSet(batch_df.withColumns(trends))

    encoded_df = panel.filter(has_key()).withColumn(
        "plan_type_encoded", encode_plan_type()
    )
    sort_keys = [F.unix_date("obs_date"), F.col("row_id")]
    recent_df = track_latest_rows(
        encoded_df, ["obs_date", *_TREND_COLUMNS], place=sort_keys, keep=TREND_ROWS
    )
    return start_merge_query(
        recent_df,
        table,
        build_change_set,
        interval=interval,
        settings=ROW_BASED_BATCH_SETTINGS,
    )


def stream_trend_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update and return ``trends``, which holds each customer's spend and plan trends for next month's scoring."""
    table = trend_table(spark, resolve_output_folder(spark, output_dir))
    await_termination(
        start_trend_state(
            read_table_stream(spark, data_dir, "customer_months", files_per_batch),
            table,
        )
    )
    return table.read()


def score_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of each customer's churn score as of their latest observation date."""
    columns = {
        "customer_id": "string",
        "obs_date": "date",
        "churn_probability": "double",
        "predicted_churn": "int",
    }
    return KeyedTable(spark, f"{folder}/scores", columns, ["customer_id"])


def start_churn_scores(
    updates_df: DataFrame,
    table: KeyedTable,
    snapshot_df: DataFrame,
    price_index: DataFrame,
    model: ChurnModel,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that updates a ``score_table``, rescoring only the affected customers.

    ``snapshot_df`` is the stored panel, also read as a stream. It bootstraps the state, and updates take precedence over it.
    """

    def build_change_set(batch_df: DataFrame) -> ChangeSet:
        exploded_df = batch_df.selectExpr(
            "customer_id", "posexplode(recent) AS (back, own)"
        )
        history_df = exploded_df.select("customer_id", "back", "own.*")
        return ChangeSet(
            score(merged_panel_features(history_df, price_index), model).filter(
                "back = 0"
            )
        )

    combined_df = updates_df.unionByName(
        snapshot_df.select("row_id", *PANEL_KEY, *PANEL_VALUES),
        allowMissingColumns=True,
    )
    recent_df = track_latest_rows(
        combined_df.filter(has_key()),
        ["obs_date", *PANEL_VALUES],
        place=[F.unix_date("obs_date")],
        version=[F.unix_micros("written_at"), F.coalesce("update_id", "row_id")],
        keep=1 + TREND_ROWS,
    )
    return start_merge_query(
        recent_df,
        table,
        build_change_set,
        interval=interval,
        settings=ROW_BASED_BATCH_SETTINGS,
    )


def stream_churn_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update ``scores`` from the panel snapshot and the update feed, and return each customer's current churn score."""
    table = score_table(spark, resolve_output_folder(spark, output_dir))
    snapshot_df = read_table_stream(spark, data_dir, "customer_months")
    price_index = load_table(spark, data_dir, "price_index")
    updates_df = read_table_stream(spark, data_dir, "panel_updates", files_per_batch)
    await_termination(
        start_churn_scores(
            updates_df,
            table,
            snapshot_df,
            price_index,
            load_saved_model(spark, data_dir),
        )
    )
    return table.read()
