"""Check that files round-trip unchanged and that invalid input is rejected or quarantined."""

import random
from dataclasses import replace
from datetime import date
from types import SimpleNamespace

import pandas as pd
import pytest

from churnspark import workspace
from churnspark.plans import intake, preparation
from churnspark.sources import files
from churnspark.sources.csv_tables import read_csv, read_price_index_csv, write_csv
from churnspark.sources.model_store import (
    load_model,
    load_scaler,
    save_model,
    load_saved_model,
)
from churnspark.sources.tables import load_table, write_table
from churnspark.workspace import create_local_dataframe
from tests.odd_tables import EDGE_CASE_STRINGS, price_index_rows, write_rows
from tests.support import assert_same_rows

HEADER = "customer_id,date,transaction_amount,plan_type,churn,issuing_date,remark"
# Synthetic CSV lines, most deliberately malformed, mapped to the expected rejection reason (None if valid).
LINES = {
    '007,2025-1-5,-3.50,"Legacy, annual",1.0,NA," say ""hi"" "': None,
    'A,2024-02-29,"",null,,2020-01-01,\\': None,
    "A,2025-01-31,1,Basic,0,2020-01-01": "bad_shape",
    "A,2025-01-31,1,Basic,0,2020-01-01,,": "bad_shape",
    'A,2025-01-31,1,Basic,0,2020-01-01,"open': "bad_shape",
    'A,2025-01-31,1,Basic,0,2020-01-01,"a"b': "bad_shape",
    "A,2025-02-29,oops,Basic,0,2020-01-01,": "bad_date",
    "A,2025-01-31,1,Basic,0, 2020-01-01,": "bad_date",
    HEADER: "bad_date",
    ',2025-01-31,"1,5",Basic,0,2020-01-01,': "bad_number",
    "A,2025-01-31,1,Basic,2147483648,2020-01-01,": "bad_number",
    '"NULL",2025-01-31,1,Basic,0,2020-01-01,': "missing_key",
    "A,nan,1,Basic,0,2020-01-01,": "missing_key",
}


def make_lines_df(spark, *lines):
    records = [("office.csv", line_no, text) for line_no, text in enumerate(lines, 1)]
    return create_local_dataframe(
        spark, records, "file_name string, line_no bigint, line_text string"
    )


def test_csv_round_trip_preserves_special_characters_and_double_precision(
    spark, tmp_path
):
    texts = [
        None,
        *EDGE_CASE_STRINGS,
        "\r",
        "\r\n",
        "text",
        "\N{BYTE ORDER MARK}x",
        "nul\0inside",
    ]
    records = [
        (text, number, text)
        for text in texts
        for number in (None, 0.1 + 0.2, 5e-324, -1.7e308)
    ]
    df = create_local_dataframe(
        spark, records, "text string, number double, again string"
    )
    write_csv(df, str(tmp_path))
    assert sorted(
        read_csv(spark, str(tmp_path), df.schema).collect(), key=repr
    ) == sorted(df.collect(), key=repr)


@pytest.mark.parametrize("write", [write_csv, write_table])
def test_overwrites_previous_output_but_not_unrelated_files(spark, tmp_path, write):
    write(spark.range(3), str(tmp_path))
    write(spark.range(3), str(tmp_path))
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError, match="Will not replace"):
            write(spark.range(3), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_strict_mode_fails_on_malformed_date_before_writing(spark, odd_dir, tmp_path):
    with pytest.raises(ValueError, match="Malformed date in line"):
        intake.ingest_panel_csv(spark, odd_dir, str(tmp_path), strict=True)
    assert not list(tmp_path.iterdir())


def test_price_index_columns_are_matched_by_header(spark, tmp_path):
    (tmp_path / "index.csv").write_text(
        "Value,Label,Period,Year,Series ID\n140.5,Jan,M01,2025,X\nNA,Feb,M02,2025,X\n"
    )
    rows = read_price_index_csv(spark, f"{tmp_path}/index.csv").collect()
    assert list(map(tuple, rows)) == [
        ("X", 2025, "M01", "Jan", 140.5),
        ("X", 2025, "M02", "Feb", None),
    ]

    (tmp_path / "short.csv").write_text("Series ID,Year,Period,Label\n")
    with pytest.raises(ValueError, match="lacks the columns: Value"):
        read_price_index_csv(spark, f"{tmp_path}/short.csv")


def test_export_is_globally_sorted_in_filename_order(spark, odd_dir, tmp_path):
    positions = dict(
        intake.sort_panel(spark, odd_dir, str(tmp_path))
        .select("row_id", "sort_position")
        .collect()
    )
    parts = [
        pd.read_parquet(path)
        for path in sorted((tmp_path / "sorted").glob("*.parquet"))
    ]
    assert list(pd.concat(parts).row_id.map(positions)) == list(
        range(1, len(positions) + 1)
    )
    assert "remark" in parts[0] and max(map(len, parts)) < len(positions) / 4


def test_validation_writes_invalid_rows_with_violations_and_checks_schema(
    spark, odd_dir, tmp_path
):
    reported_counts = intake.validate_panel(spark, odd_dir, str(tmp_path)).collect()
    stored_counts = (
        pd.read_parquet(tmp_path / "offenders").broken_rules.explode().value_counts()
    )
    assert stored_counts.to_dict() == {
        row.rule_name: row.n_rows for row in reported_counts
    }

    panel_df = load_table(spark, odd_dir, "customer_months")
    panel_df.withColumn("churn", panel_df.churn.cast("string")).write.parquet(
        f"{tmp_path}/customer_months.parquet"
    )
    write_rows(tmp_path, "price_index", price_index_rows(random.Random(0)))
    with pytest.raises(ValueError, match="churn is string, not int"):
        intake.validate_panel(spark, str(tmp_path))


@pytest.mark.parametrize("part", ["features.json", "scaler.json", "model.json"])
def test_load_model_rejects_mismatched_or_missing_artifacts(
    spark, odd_dir, tmp_path, part
):
    model = load_saved_model(spark, odd_dir)
    other_model = load_saved_model(spark, odd_dir, "flags nobody")
    save_model(spark, other_model, str(tmp_path))
    stale_artifact = files.read_json(spark, f"{tmp_path}/{part}")
    save_model(spark, model, str(tmp_path))
    assert load_model(spark, str(tmp_path)) == model

    files.write_json(spark, f"{tmp_path}/{part}", stale_artifact)
    with pytest.raises(ValueError, match="do not match"):
        load_model(spark, str(tmp_path))
    (tmp_path / part).unlink()
    with pytest.raises(FileNotFoundError, match=part):
        load_model(spark, str(tmp_path))


def test_scaler_round_trips_exactly(spark, odd_dir, tmp_path):
    stats_df = (
        preparation.scaler_stats(spark, odd_dir, str(tmp_path))
        .orderBy("feature_position")
        .drop("feature_position")
    )
    assert list(zip(*load_scaler(spark, str(tmp_path)))) == list(
        map(tuple, stats_df.collect())
    )


def test_materialize_writes_to_shared_folder(spark):
    df = spark.range(5)
    materialized_df = workspace.materialize(df)
    assert all(
        workspace.get_shared_folder(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )
    assert_same_rows(materialized_df.toArrow(), df.toArrow())
    with pytest.raises(ValueError, match="at most 4 numbers"):
        workspace.collect_bounded(materialized_df, 4, "numbers")


def test_scratch_context_removes_only_folders_created_inside_it(spark):
    before = workspace.create_scratch_folder(spark)
    with workspace.short_lived_scratch(spark):
        inside = workspace.create_scratch_folder(spark)
    after = workspace.create_scratch_folder(spark)
    assert [files.exists(spark, folder) for folder in (before, inside, after)] == [
        True,
        False,
        True,
    ]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_folder(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(session)
