"""End-to-end tests for training, inference and the CLI that runs them."""

import json
from datetime import date

import numpy as np
import pandas as pd
import pytest

from churnspark import cli
from churnspark.plans.incremental_sql import REFRESHED_FEATURES
from churnspark.plans.splits_sql import ROWS_UNTIL_FIRST_CHURN, TRAINING_MATRIX
from churnspark.schema import FEATURES, INTEGER_FEATURES
from churnspark.workspace import materialize
from tests.support import (
    brute_force_neighbours,
    read_csv_folder,
    stop,
    to_pandas,
)


def reference_oversampling(train, rng):
    minority = train[train.churn == 1][list(FEATURES)]
    neighbours = brute_force_neighbours(
        minority.index.to_numpy(), minority.to_numpy(), 5
    )
    base_ids = rng.choice(
        minority.index, int(0.7 * (train.churn == 0).sum() - len(minority))
    )
    neighbour_vectors = minority.loc[
        [neighbours[base_id][rng.integers(5)][1] for base_id in base_ids]
    ].to_numpy()
    synthetic = minority.loc[base_ids] + rng.random((len(base_ids), 1)) * (
        neighbour_vectors - minority.loc[base_ids].to_numpy()
    )
    synthetic[list(INTEGER_FEATURES)] = np.trunc(synthetic[list(INTEGER_FEATURES)])
    return pd.concat([train, synthetic.assign(churn=1)])


def test_cli_trains_and_predicts_from_csv_files(spark, small_dir, tmp_path, capsys):
    panel = pd.read_parquet(f"{small_dir}/customer_months.parquet").drop(
        columns=["row_id", "remark"]
    )
    panel.rename(columns={"obs_date": "date"}).assign(region="north").to_csv(
        tmp_path / "panel.csv", index=False
    )
    price_index = pd.read_parquet(f"{small_dir}/price_index.parquet")
    price_index.to_csv(
        tmp_path / "index.csv",
        index=False,
        header=["Series ID", "Year", "Period", "Label", "Value"],
    )
    common_args = [
        f"--panel={tmp_path}/panel.csv",
        f"--price-index={tmp_path}/index.csv",
        f"--model={tmp_path}/model",
    ]

    cli.main(["train", *common_args])
    assert json.loads(capsys.readouterr().out)["recall"] > 0
    cli.main(
        ["infer", *common_args, "--output", f"{tmp_path}/out", "--months-ahead", "3"]
    )

    valid_rows = panel.dropna(subset=["customer_id", "obs_date"])
    scored, future = (
        read_csv_folder(tmp_path / "out" / name) for name in ("scored", "future")
    )
    assert len(scored) == len(valid_rows) and set(scored.predicted_churn) == {0, 1}
    assert len(future) == 3 * (valid_rows.obs_date == valid_rows.obs_date.max()).sum()
    assert set(scored.region) == set(future.region) == {"north"}


def test_cli_builds_features_from_csv_files_with_different_schemas(spark, tmp_path):
    (tmp_path / "in").mkdir()
    # Synthetic files: one has a byte order mark and an extra column, the other a deliberately malformed line.
    (tmp_path / "in" / "a.csv").write_text(
        "customer_id,date,transaction_amount,plan_type,churn,issuing_date,sales.area\n01,2025-2-28,8,Basic,0,,north\n",
        encoding="utf-8-sig",
    )
    (tmp_path / "in" / "b.csv").write_text(
        "issuing_date,churn,plan_type,transaction_amount,date,customer_id\n,0,Premium,5,2025-1-31,01\noops\n"
    )
    (tmp_path / "index.csv").write_text("Period,Value\nM01,140\n")
    cli.main(
        [
            "features",
            f"--panel={tmp_path}/in",
            f"--price-index={tmp_path}/index.csv",
            f"--output={tmp_path}/out",
        ]
    )

    february = (
        read_csv_folder(tmp_path / "out" / "features").set_index("obs_month").loc[2]
    )
    assert list(
        february[["sales.area", "transaction_amount_lag_1m", "cpi_lag_1m"]]
    ) == ["north", 5, 140]
    assert pd.read_parquet(tmp_path / "out" / "quarantine").iloc[
        :, 1:
    ].values.tolist() == [[3, "oops", "bad_shape"]]


def test_cli_lists_and_runs_jobs(spark, small_dir, tmp_path, capsys):
    cli.main(["jobs"])
    assert "churn_spells" in capsys.readouterr().out
    cli.main(["run", "validate_panel", "--data", small_dir, "--output", str(tmp_path)])
    assert len(pd.read_parquet(tmp_path / "result")) == 8
    assert len(pd.read_parquet(tmp_path / "offenders")) > 0
