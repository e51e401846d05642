"""Tests that incremental tables reach the same state however updates are batched, replayed or interrupted."""

import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from churnspark.plans import incremental, incremental_sql
from churnspark.sources import keyed_table
from churnspark.sources.keyed_table import KeyedTable
from churnspark.sources.progress import CommitLog
from churnspark.workspace import create_local_dataframe
from tests import odd_tables
from tests.support import assert_matches_sql, physical_plan, run_sql, stopping_at_record

NULL_KEY_ROWS_SQL = "SELECT * FROM {} WHERE customer_id IS NULL OR obs_date IS NULL"


@pytest.mark.parametrize(
    ("rewrite_share", "n_unused"),
    [(0, 4), (1000, 3)],
    ids=["all layers", "changes only"],
)
def test_keyed_table_upserts_and_deletes_across_compactions(
    spark, tmp_path, monkeypatch, rewrite_share, n_unused
):
    monkeypatch.setattr(keyed_table, "REWRITE_SHARE", rewrite_share)
    monkeypatch.setattr(keyed_table, "MAX_LAYERS", 2)

    def open_table():
        return KeyedTable(spark, str(tmp_path), {"k": "string", "v": "int"}, ["k"])

    assert open_table().is_new and open_table().read().count() == 0
    expected = {}
    for batch in [
        {"a": 1, "b": 1, "x": None},
        {"a": 2, "c": 2},
        {"a": None, "c": 3},
        {"d": 4},
        {"a": 5, "b": None},
    ]:
        open_table().merge(
            create_local_dataframe(spark, batch.items(), "k string, v int"),
            remove=F.isnull("v"),
        )
        expected = {
            key: value for key, value in (expected | batch).items() if value is not None
        }
        assert sorted(map(tuple, open_table().read().collect())) == sorted(
            expected.items()
        )
    assert len(open_table().unused_folders()) == n_unused


def test_layer_and_commit_file_counts_stay_bounded_after_many_merges(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MAX_LAYERS", 2)
    table = KeyedTable(spark, str(tmp_path), {"k": "int", "v": "int"}, ["k"])
    for step in range(14):
        table.merge(create_local_dataframe(spark, [(step % 3, step)], "k int, v int"))
    assert sorted(map(tuple, table.read().collect())) == [(0, 12), (1, 13), (2, 11)]
    assert (
        len(list(tmp_path.glob("layers/*"))) <= 7
        and len(list(tmp_path.glob("progress/*.json"))) == 1
    )


def test_read_matching_prunes_partitions_and_does_not_shuffle_stored_table(
    spark, tmp_path, set_conf
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    KeyedTable(
        spark, str(tmp_path), {"id": "bigint", "v": "int"}, ["id"], "id % 10"
    ).merge(spark.range(5000).selectExpr("id", "0 AS v"))
    table = KeyedTable(
        spark, str(tmp_path), {"id": "bigint", "v": "int"}, ["id"], "id % 7"
    )
    table.merge(spark.range(100).selectExpr("id", "1 AS v"))
    # Corrupt every file in the partitions that should be pruned, so reading any of them fails.
    for path in tmp_path.glob("layers/*/_part=[!3]/*.parquet"):
        path.write_bytes(b"ruined")

    matching_df = table.read_matching(
        create_local_dataframe(spark, zip([13, 4003, 9003]), "id bigint"), ["id"]
    )
    plan_lines = physical_plan(matching_df).splitlines()
    assert sorted(map(tuple, matching_df.collect())) == [(13, 1), (4003, 0)]
    plan_nodes = [
        line for line in plan_lines if "Project" not in line and "- Filter" not in line
    ]
    scan_parents = [
        parent for parent, line in zip(plan_nodes, plan_nodes[1:]) if "FileScan" in line
    ]
    assert scan_parents and all(
        "BroadcastHashJoin" in line and "LeftSemi" in line for line in scan_parents
    )


def test_commit_log_rejects_concurrent_writer(spark, tmp_path):
    writer = CommitLog(spark, str(tmp_path))
    stale_writer = CommitLog(spark, str(tmp_path))
    writer.record(step=1, name="first")
    with pytest.raises(FileExistsError):
        stale_writer.record(step=9)
    writer.record(step=2)
    with pytest.raises(FileExistsError):
        stale_writer.record(step=9)
    reopened_log = CommitLog(spark, str(tmp_path))
    assert (reopened_log.get("step"), reopened_log.get("name")) == (2, "first")


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        (incremental.upsert_panel, "panel", incremental_sql.UPSERTED_PANEL),
        (incremental.refresh_features, "features", incremental_sql.REFRESHED_FEATURES),
    ],
    ids=["panel", "features"],
)
def test_batch_merges_resume_after_failure_and_are_idempotent(
    spark, odd_dir, tmp_path, set_conf, job, table, sql
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")

    def open_commit_log():
        return CommitLog(spark, f"{tmp_path}/{table}/progress")

    with stopping_at_record(3):
        job(spark, odd_dir, str(tmp_path), deliveries_per_merge=1)
    assert open_commit_log().get("applied_batches") == [1]

    assert_matches_sql(
        job(spark, odd_dir, str(tmp_path), deliveries_per_merge=2), sql, odd_dir
    )
    assert open_commit_log().get("applied_batches") == [1, 2, 3, 7]

    open_commit_log().record(applied_batches=[1, 2, 7])
    assert_matches_sql(job(spark, odd_dir, str(tmp_path)), sql, odd_dir)
    for source, subdir in {
        "customer_months": "export",
        "panel_updates": "deliveries",
    }.items():
        n_quarantined = spark.read.parquet(
            f"{tmp_path}/{table}/set_aside/{subdir}"
        ).count()
        assert (
            n_quarantined == run_sql(NULL_KEY_ROWS_SQL.format(source), odd_dir).num_rows
        )


def test_rescores_only_updated_customers_and_rerun_returns_same_changes(
    spark, odd_dir, tmp_path
):
    incremental.rescore_changed_rows(spark, odd_dir, str(tmp_path))
    table = KeyedTable(
        spark,
        f"{tmp_path}/predictions",
        incremental.PREDICTION_TABLE,
        ["customer_id", "obs_date"],
    )
    updated_customers = set(
        run_sql("SELECT customer_id FROM panel_updates", odd_dir)[
            "customer_id"
        ].to_pylist()
    )
    assert {
        row.customer_id for row in table.last_merge().collect()
    } <= updated_customers
    assert (
        table.read().count()
        == run_sql(incremental_sql.UPSERTED_PANEL, odd_dir).num_rows
    )

    rerun_df = incremental.rescore_changed_rows(spark, odd_dir, str(tmp_path))
    assert_matches_sql(rerun_df, incremental_sql.CHANGED_PREDICTIONS, odd_dir)


def test_changes_accumulate_across_runs_and_late_rows_of_applied_batch_are_merged(
    spark, tmp_path
):
    data_dir = tmp_path / "data"
    rng = random.Random(5)
    odd_tables.write_rows(data_dir, "customer_months", odd_tables.panel_rows(rng))
    odd_tables.write_rows(data_dir, "price_index", odd_tables.price_index_rows(rng))
    odd_tables.write_rows(data_dir, "saved_models", odd_tables.model_rows(rng))
    updates = odd_tables.update_rows(rng)
    early_rows = [
        row for row in updates if row["batch_no"] <= 2 and row["update_id"] % 3
    ]

    def rescore(**options):
        return incremental.rescore_changed_rows(
            spark, str(data_dir), f"{tmp_path}/out", **options
        )

    odd_tables.write_rows(data_dir, "panel_updates", early_rows, "early.parquet")
    first_predictions = {row[:2]: row.new_prediction for row in rescore().collect()}
    odd_tables.write_rows(
        data_dir,
        "panel_updates",
        [row for row in updates if row not in early_rows],
        "late.parquet",
    )
    assert_matches_sql(rescore(), incremental_sql.CHANGED_PREDICTIONS, data_dir)

    new_changes = rescore(since_last_run=True).collect()
    assert 0 < len(new_changes) < rescore().count()
    assert all(
        row.old_prediction == first_predictions[row[:2]]
        for row in new_changes
        if row[:2] in first_predictions
    )


def test_backfill_writes_only_incomplete_or_requested_months(spark, odd_dir, tmp_path):
    def backfill(**options):
        return incremental.backfill_monthly_scores(
            spark, odd_dir, str(tmp_path), **options
        )

    def list_score_files():
        return set(tmp_path.glob("scores/*/*.parquet"))

    def get_partition_months(paths):
        return {path.parent.name.removeprefix("month_start=") for path in paths}

    with stopping_at_record(2):
        backfill()
    complete_months = set(
        CommitLog(spark, f"{tmp_path}/progress").get("complete_months")
    )
    files_before = list_score_files()
    assert len(complete_months) == 6
    assert_matches_sql(backfill(), incremental_sql.MONTHLY_BATCH_SCORES, odd_dir)
    assert get_partition_months(files_before & list_score_files()) == complete_months

    files_before = list_score_files()
    assert_matches_sql(
        backfill(redo=[date(2025, 3, 14)]),
        incremental_sql.MONTHLY_BATCH_SCORES,
        odd_dir,
    )
    assert get_partition_months(files_before ^ list_score_files()) == {"2025-03-01"}
