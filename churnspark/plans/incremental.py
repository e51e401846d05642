"""Jobs that update stored tables incrementally. Reruns with the same ``output_dir`` process only pending work."""

import math
from collections.abc import Callable, Collection, Mapping
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnspark.functions.dates import month_start
from churnspark.functions.panel import has_key
from churnspark.operators import versions
from churnspark.operators.features import merged_panel_features, panel_features
from churnspark.operators.imputation import exact_medians
from churnspark.operators.scoring import score
from churnspark.operators.versions import MERGED_PANEL
from churnspark.schema import FEATURES, PANEL_KEY, TABLE_SCHEMAS
from churnspark.session import get_parallelism
from churnspark.sources import files
from churnspark.sources.keyed_table import MAX_PARTITIONS, KeyedTable
from churnspark.sources.model_store import load_saved_model
from churnspark.sources.progress import CommitLog
from churnspark.sources.tables import (
    load_panel,
    load_table,
    overwrite_partitions,
    table_path,
    write_table,
)
from churnspark.workspace import (
    collect_bounded,
    create_local_dataframe,
    materialize,
    resolve_output_folder,
    short_lived_scratch,
)

MAX_DELIVERIES = 100_000
MAX_MONTHS = 12 * 500
# Target export size per customer bucket when creating a table, subject to MIN_BUCKETS.
EXPORT_BYTES_PER_BUCKET = 256 << 20
MIN_BUCKETS = 8
ROWS_PER_TASK = 500_000

FEATURE_TABLE = MERGED_PANEL | {
    name: TABLE_SCHEMAS["feature_matrix"][name] for name in FEATURES
}
PREDICTION_TABLE = MERGED_PANEL | dict.fromkeys(
    ["export_prediction", "previous_prediction", "predicted_churn"], "int"
)
MONTHLY_SCORES = "row_id bigint, customer_id string, obs_date date, month_start date, margin double, predicted_churn int"


def upsert_panel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries_per_merge: int | None = None,
) -> DataFrame:
    """Upsert the export and weekly update batches into ``panel``, and return one row per customer and date.

    The table is partitioned by month, and each merge reads only the partitions affected by its batches.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/panel"
    table = KeyedTable(
        spark,
        folder,
        MERGED_PANEL,
        PANEL_KEY,
        part="year(obs_date) * 100 + month(obs_date)",
    )

    def merge_updates(updates_df: DataFrame) -> DataFrame:
        return versions.merge_versions(
            table.read_matching(updates_df, PANEL_KEY), updates_df
        )

    _apply_deliveries(
        spark,
        data_dir,
        table,
        versions.resolve_export,
        merge_updates,
        deliveries_per_merge,
    )
    return table.read().drop("written_at")


def refresh_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries_per_merge: int | None = None,
) -> DataFrame:
    """Incrementally refresh and return the ``features`` table for the merged panel.

    Only customers with updates are recomputed, and only the rows those updates can affect are rewritten.
    """
    table, n_tasks = _create_customer_bucketed_table(
        spark,
        data_dir,
        f"{resolve_output_folder(spark, output_dir)}/features",
        FEATURE_TABLE,
    )
    price_index_df = load_table(spark, data_dir, "price_index")

    def build_initial_features(export_df: DataFrame) -> DataFrame:
        return merged_panel_features(
            versions.export_histories(export_df, n_tasks), price_index_df
        )

    def recompute_features(updates_df: DataFrame) -> DataFrame:
        history_df = table.read_matching(
            updates_df, ["customer_id"], or_more=True
        ).select(*MERGED_PANEL)
        merged_df = versions.updated_histories(
            versions.merge_versions(history_df, updates_df, n_tasks)
        )
        return versions.affected_rows(merged_panel_features(merged_df, price_index_df))

    _apply_deliveries(
        spark,
        data_dir,
        table,
        build_initial_features,
        recompute_features,
        deliveries_per_merge,
        gathered=bool(n_tasks),
    )
    return table.read().drop(*versions.VERSION)


def rescore_changed_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since_last_run: bool = False,
) -> DataFrame:
    """Merge all pending update batches into the ``predictions`` table, and return new or changed predictions.

    By default the baseline is the initial export's predictions, regardless of how many runs applied the batches.
    With ``since_last_run``, the baseline is the predictions from before the latest run that applied updates.
    """
    table, n_tasks = _create_customer_bucketed_table(
        spark,
        data_dir,
        f"{resolve_output_folder(spark, output_dir)}/predictions",
        PREDICTION_TABLE,
    )
    price_index_df = load_table(spark, data_dir, "price_index")
    model = load_saved_model(spark, data_dir)

    def predict(panel_df: DataFrame) -> DataFrame:
        return score(merged_panel_features(panel_df, price_index_df), model)

    def build_initial_predictions(export_df: DataFrame) -> DataFrame:
        baseline_columns = dict.fromkeys(
            ["export_prediction", "previous_prediction"], F.col("predicted_churn")
        )
        return predict(versions.export_histories(export_df, n_tasks)).withColumns(
            baseline_columns
        )

    def recompute_predictions(updates_df: DataFrame) -> DataFrame:
        existing_df = table.read_matching(updates_df, ["customer_id"], or_more=True)
        history_df = existing_df.selectExpr(
            *MERGED_PANEL, "export_prediction", "predicted_churn AS previous_prediction"
        )
        merged_df = versions.updated_histories(
            versions.merge_versions(history_df, updates_df, n_tasks)
        )
        return versions.affected_rows(predict(merged_df))

    _apply_deliveries(
        spark,
        data_dir,
        table,
        build_initial_predictions,
        recompute_predictions,
        None,
        gathered=bool(n_tasks),
    )
    predictions_df = table.last_merge() if since_last_run else table.read()
    baseline_column = "previous_prediction" if since_last_run else "export_prediction"
    comparison_df = predictions_df.selectExpr(
        *PANEL_KEY,
        f"{baseline_column} AS old_prediction",
        "predicted_churn AS new_prediction",
    )
    return comparison_df.filter("old_prediction IS DISTINCT FROM new_prediction")


def backfill_monthly_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    redo: Collection[date] = (),
    months_per_write: int = 6,
) -> DataFrame:
    """Backfill the month-partitioned ``scores`` table, imputing each month with its own medians.

    Completed months are checkpointed after each write and skipped on later runs. Months containing a date in
    ``redo`` are rescored, overwriting only those partitions.
    """
    folder = resolve_output_folder(spark, output_dir)
    commit_log = CommitLog(spark, f"{folder}/progress")
    completed_months = set(commit_log.get("complete_months", [])) - {
        str(day.replace(day=1)) for day in redo
    }
    if redo:
        commit_log.record(complete_months=sorted(completed_months))

    panel_df = load_panel(spark, data_dir).withColumn(
        "month_start", month_start("obs_date")
    )
    months = [
        month
        for (month,) in collect_bounded(
            panel_df.select("month_start").distinct(), MAX_MONTHS, "months"
        )
    ]
    empty_scores_df = create_local_dataframe(spark, [], MONTHLY_SCORES)
    if pending_months := sorted(
        month for month in months if str(month) not in completed_months
    ):
        model = load_saved_model(spark, data_dir)
        history_df = panel_df.filter(
            F.col("obs_date") < F.add_months(F.lit(pending_months[-1]), 1)
        )
        features_df = panel_features(
            history_df, load_table(spark, data_dir, "price_index")
        )
        pending_df = features_df.filter(F.col("month_start").isin(pending_months))
        materialized_df = materialize(
            pending_df.select("row_id", *PANEL_KEY, *FEATURES, "month_start"),
            "month_start",
        )
        medians = exact_medians(
            materialized_df, by="month_start", fallback=model.train_medians.of_group()
        )
        scores_df = score(materialized_df, model, medians).select(
            *empty_scores_df.columns
        )
        for month_batch in batched(pending_months, months_per_write):
            batch_df = scores_df.filter(F.col("month_start").isin(*month_batch))
            overwrite_partitions(batch_df, "month_start", f"{folder}/scores")
            completed_months |= set(map(str, month_batch))
            commit_log.record(complete_months=sorted(completed_months))
    if not completed_months:
        return empty_scores_df
    return (
        spark.read.schema(MONTHLY_SCORES)
        .parquet(f"{folder}/scores")
        .select(*empty_scores_df.columns)
    )


def _create_customer_bucketed_table(
    spark: SparkSession, data_dir: str, folder: str, columns: Mapping[str, str]
) -> tuple[KeyedTable, int | None]:
    """Return a customer-month table bucketed by customer, and the number of write tasks.

    Bucketing uses the same hash as Spark's shuffle, so when the task count is a multiple of the bucket count, rows
    partitioned by customer are also clustered by bucket. The task count is None if an existing table is bucketed
    differently.
    """
    export_bytes = files.get_size_in_bytes(
        spark, table_path(data_dir, "customer_months")
    )
    n_buckets = min(
        max(math.ceil(export_bytes / EXPORT_BYTES_PER_BUCKET), MIN_BUCKETS),
        MAX_PARTITIONS,
    )
    partition_expr = f"pmod(hash(customer_id), {n_buckets})"
    table = KeyedTable(spark, folder, columns, PANEL_KEY, part=partition_expr)
    n_rows = files.estimate_source_row_count(
        load_table(spark, data_dir, "customer_months")
    )
    n_tasks = n_buckets * math.ceil(
        max(get_parallelism(spark), n_rows / ROWS_PER_TASK) / n_buckets
    )
    return table, (
        n_tasks
        if table.is_new or table.progress.get("part") == partition_expr
        else None
    )


def _apply_deliveries(
    spark: SparkSession,
    data_dir: str,
    table: KeyedTable,
    from_export: Callable[[DataFrame], DataFrame],
    revise: Callable[[DataFrame], DataFrame],
    deliveries_per_merge: int | None,
    gathered: bool = False,
) -> None:
    """Initialize the table from the export if it is new, then merge the pending update batches in order.

    ``from_export`` receives the raw export and ``revise`` the deduplicated updates. Both return the rows to upsert;
    ``gathered`` indicates that those rows are already clustered by table partition.

    By default all pending batches are applied in a single merge. A batch whose rows have changed since it was applied
    is merged again, which is idempotent for previously applied rows. Rows with a null key are quarantined in the
    table's ``set_aside`` directory.
    """
    if table.is_new:
        export_df = load_table(spark, data_dir, "customer_months")
        write_table(export_df.filter(~has_key()), f"{table.folder}/set_aside/export")
        table.merge(
            from_export(export_df),
            gathered=gathered,
            applied_batches=[],
            batch_contents={},
        )

    updates_df = load_table(spark, data_dir, "panel_updates")
    checksums_df = updates_df.groupBy("batch_no").agg(
        F.count("*"), F.bit_xor(F.xxhash64("update_id"))
    )
    checksums = {
        str(batch_id): checksum
        for batch_id, *checksum in collect_bounded(
            checksums_df, MAX_DELIVERIES, "deliveries"
        )
    }
    applied_ids, applied_checksums = set(
        table.progress.get("applied_batches")
    ), table.progress.get("batch_contents", {})
    pending_ids = sorted(
        int(key)
        for key in checksums
        if int(key) not in applied_ids or applied_checksums.get(key) != checksums[key]
    )
    for batch_ids in batched(pending_ids, deliveries_per_merge or MAX_DELIVERIES):
        batches_df = updates_df.filter(F.col("batch_no").isin(*batch_ids))
        overwrite_partitions(
            batches_df.filter(~has_key()),
            "batch_no",
            f"{table.folder}/set_aside/deliveries",
        )
        with short_lived_scratch(spark):
            changes_df = revise(materialize(versions.resolve_updates(batches_df)))
            applied_ids, applied_checksums = applied_ids | set(
                batch_ids
            ), applied_checksums | {key: checksums[key] for key in map(str, batch_ids)}
            table.merge(
                changes_df,
                gathered=gathered,
                applied_batches=sorted(applied_ids),
                batch_contents=applied_checksums,
            )
