"""Streams reach the batch result whatever the arrival order, the batch sizes and the restarts."""

import random
from datetime import UTC, date, datetime

import numpy as np
import pandas as pd
import pytest

from churnspark.sources.keyed_table import KeyedTable
from churnspark.sources.model_store import load_model, load_saved_model
from churnspark.streaming import customers, customers_sql, feed, feed_sql, learning
from churnspark.streaming.runner import read_table_stream
from tests import odd_tables
from tests.odd_tables import write_rows
from tests.support import (
    Stopped,
    assert_matches_sql,
    pairwise_auc,
    reference_balanced_loss,
    reference_margins,
    read_examples,
    stop,
    stopping_at_record,
    to_pandas,
)

STREAMS = {
    feed.stream_panel_upsert: ("panel_updates", feed_sql.LATEST_VERSIONS),
    feed.stream_first_churn: ("panel_updates", feed_sql.CHURN_ALERTS),
    feed.stream_feed_monitor: ("panel_updates", feed_sql.DAILY_FEED_COUNTS),
    customers.stream_trend_state: ("customer_months", customers_sql.CUSTOMER_TRENDS),
    customers.stream_churn_scores: ("panel_updates", customers_sql.LATEST_SCORES),
}


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_a_stream_survives_stops_on_both_sides_of_a_commit(spark, tmp_path, job):
    streamed, sql = STREAMS[job]
    data, rng = tmp_path / "data", random.Random(5)
    tables = {
        "customer_months": odd_tables.panel_rows(rng),
        "panel_updates": odd_tables.update_rows(rng),
        "price_index": odd_tables.price_index_rows(rng),
        "saved_models": odd_tables.model_rows(rng),
    }
    arriving = tables.pop(streamed)
    for table, rows in tables.items():
        write_rows(data, table, rows)

    def run():
        return job(spark, str(data), f"{tmp_path}/out", files_per_batch=1)

    write_rows(data, streamed, arriving[0::3], "a.parquet")
    write_rows(data, streamed, arriving[1::3], "b.parquet")
    with stopping_at_record(2), pytest.MonkeyPatch.context() as patch:
        # A micro-batch works from the state store, and has no need to open the stored table.
        patch.delattr(KeyedTable, "_layer")
        run()
    with stopping_at_record(1, recorded=True):
        run()
    write_rows(data, streamed, arriving[2::3], "c.parquet")
    assert_matches_sql(run(), sql, data)

    if job is feed.stream_panel_upsert:
        n_unkeyed = sum(
            row["customer_id"] is None or row["obs_date"] is None for row in arriving
        )
        assert spark.read.parquet(f"{tmp_path}/out/set_aside/rows").count() == n_unkeyed


def test_an_alert_is_added_moved_and_withdrawn(spark, tmp_path):
    january = date(2026, 1, 31)
    february = date(2026, 2, 28)
    # Each update's month, label and day of writing, and then the alert that must stand after it.
    story = [
        (february, 1, 5, [(february, 0)]),
        (january, 1, 5, [(january, 1)]),
        (january, 0, 4, [(january, 1)]),
        (january, None, 5, [(february, 0)]),
        (february, 0, 6, []),
    ]
    for update_id, (month, churn, day, alerts) in enumerate(story):
        version = {
            "update_id": update_id,
            "batch_no": 1,
            "written_at": datetime(2026, 3, day, tzinfo=UTC),
        }
        update = version | {"customer_id": "A", "obs_date": month, "churn": churn}
        write_rows(tmp_path, "panel_updates", [update], f"{update_id}.parquet")
        assert [
            row[1:]
            for row in feed.stream_first_churn(
                spark, str(tmp_path), f"{tmp_path}/out"
            ).collect()
        ] == alerts


def test_no_query_is_left_running_when_a_second_cannot_start(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(feed, "start_setting_aside", stop)
    with pytest.raises(Stopped):
        feed.stream_panel_upsert(spark, odd_dir, str(tmp_path))
    assert not spark.streams.active


def test_a_running_stream_publishes_its_model(spark, odd_dir, tmp_path):
    table = learning.prediction_table(spark, str(tmp_path))
    start = load_saved_model(spark, odd_dir)
    examples = read_table_stream(spark, odd_dir, "feature_matrix")
    query = learning.start_model_updates(
        examples, table, start, f"{tmp_path}/model", interval="1 second"
    )
    try:
        query.processAllAvailable()
        assert (
            load_model(spark, f"{tmp_path}/model")
            == learning.load_current_learner(table, start).model
            != start
        )
    finally:
        query.stop()


def log_odds(probability):
    return np.log(probability) - np.log1p(-probability)


def test_the_learning_model_beats_the_saved_one_on_rows_it_has_not_seen(
    spark, large_dir, tmp_path
):
    scores = to_pandas(
        learning.stream_model_updates(spark, large_dir, str(tmp_path)), "example_id"
    )
    assert len(scores) == len(pd.read_parquet(f"{large_dir}/feature_matrix.parquet"))
    rows = read_examples(large_dir)
    later = scores.loc[rows.query("obs_month >= 9").index]
    learned = log_odds(later.churn_probability)
    saved = log_odds(later.starting_probability)
    assert reference_balanced_loss(learned, later.churn) < reference_balanced_loss(
        saved, later.churn
    )
    assert pairwise_auc(learned, later.churn) > pairwise_auc(saved, later.churn)

    updated = load_model(spark, f"{tmp_path}/model")
    start = load_saved_model(spark, large_dir)
    losses = [
        reference_balanced_loss(reference_margins(model, rows), rows.churn)
        for model in (updated, start)
    ]
    assert losses[0] < losses[1]


def test_a_row_is_scored_before_it_is_learned_and_learned_only_once(spark, tmp_path):
    rows = odd_tables.example_rows(random.Random(5))
    first, second = rows[0::2], rows[1::2]

    def run(name, later_rows):
        write_rows(
            tmp_path / name, "saved_models", odd_tables.model_rows(random.Random(5))
        )
        write_rows(tmp_path / name, "feature_matrix", first, "a.parquet")
        with stopping_at_record(1, recorded=True):
            learning.stream_model_updates(
                spark, f"{tmp_path}/{name}", f"{tmp_path}/{name}/out"
            )
        write_rows(tmp_path / name, "feature_matrix", later_rows, "b.parquet")
        scores = learning.stream_model_updates(
            spark, f"{tmp_path}/{name}", f"{tmp_path}/{name}/out"
        )
        assert scores.count() == len(rows)
        return to_pandas(scores, "example_id").loc[
            [row["example_id"] for row in later_rows]
        ]

    scores = run("plain", second)
    assert scores.n_learned.min() == sum(row["churn"] in (0, 1) for row in first)
    relabelled = run(
        "relabelled",
        [row | {"churn": 1} if row["obs_month"] == 6 else row for row in second],
    )
    moved = ~np.isclose(
        scores.churn_probability, relabelled.churn_probability, rtol=1e-9, atol=0
    )
    assert not moved[scores.obs_month <= 6].any()
    assert moved[scores.obs_month > 6].mean() > 0.99
