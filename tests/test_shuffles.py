"""Check that wide rows are not shuffled more often than necessary."""

from datetime import date

import pytest

from churnspark.operators import features, splits
from churnspark.operators.lookups import BROADCAST_ROWS_SETTING
from churnspark.plans import incremental
from churnspark.plans.incremental_sql import REFRESHED_FEATURES
from churnspark.sources.keyed_table import KeyedTable
from churnspark.sources.tables import load_table
from churnspark.workspace import create_local_dataframe, materialize
from tests.support import assert_matches_sql, physical_plan, stop


def count_shuffles(df):
    return physical_plan(df).count("Exchange hashpartitioning")


def corrected_features(spark, data_dir):
    table_names = ("customer_months", "panel_updates", "price_index")
    return features.corrected_features(
        *(load_table(spark, data_dir, name) for name in table_names)
    )


def test_each_feature_table_merge_shuffles_once(
    spark, odd_dir, tmp_path, set_conf, monkeypatch
):
    def merge_spy(table, df, **options):
        shuffle_counts.append(count_shuffles(df) + (not options.get("gathered")))
        original_merge(table, df, **options)

    original_merge = KeyedTable.merge
    shuffle_counts = []
    monkeypatch.setattr(KeyedTable, "merge", merge_spy)
    set_conf(BROADCAST_ROWS_SETTING, "0")
    assert_matches_sql(
        incremental.refresh_features(spark, odd_dir, str(tmp_path)),
        REFRESHED_FEATURES,
        odd_dir,
    )
    assert shuffle_counts == [1, 1]
    for layer_dir in tmp_path.glob("features/layers/*"):
        task_ids = [
            path.name.split("-")[1] for path in layer_dir.glob("_part=*/part-*")
        ]
        assert len(task_ids) == len(set(task_ids))


def test_corrected_features_shuffle_once(spark, odd_dir):
    corrected_df = corrected_features(spark, odd_dir)
    assert count_shuffles(corrected_df) == 1
    assert_matches_sql(corrected_df, REFRESHED_FEATURES, odd_dir)


def test_future_churn_label_shuffles_once_and_stops_at_first_churn(spark):
    # (month, day, label) tuples per customer. Customer A churns in mid-March and then reactivates.
    histories = {
        "A": [
            (1, 31, 0),
            (2, 10, 0),
            (2, 28, 0),
            (3, 10, 1),
            (3, 31, 0),
            (4, 30, 0),
            (5, 31, 1),
        ],
        "B": [(1, 31, 0), (2, 28, 9), (3, 31, 0)],
    }
    rows = [
        (customer_id, date(2025, month, day), churn)
        for customer_id, history in histories.items()
        for month, day, churn in history
    ]
    rows_with_ids = [(row_id, *row) for row_id, row in enumerate(rows)]
    panel_df = create_local_dataframe(
        spark,
        rows_with_ids,
        "row_id bigint, customer_id string, obs_date date, churn int",
    )
    labelled_df = splits.with_future_churn_label(panel_df, 2)
    assert count_shuffles(labelled_df) == 1
    assert dict(labelled_df.select("row_id", "churns_soon").collect()) == {
        0: 1,
        2: 1,
        7: 0,
        9: None,
    }
