"""Check that per-customer results stay correct when customers are bucketed into shared state store keys."""

import random

import pyarrow as pa
import pytest

from churnspark.streaming import customers, customers_sql, feed, feed_sql, state
from tests import odd_tables
from tests.odd_tables import write_rows
from tests.support import assert_matches_sql


@pytest.fixture
def check_shared_keys(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(state, "_BUCKETS", 3)
    data_dir = tmp_path / "data"
    rng = random.Random(5)
    source_tables = {
        "customer_months": odd_tables.panel_rows(rng),
        "panel_updates": odd_tables.update_rows(rng),
    }
    for table, rows in source_tables.items():
        write_rows(data_dir, table, rows[0::2], "a.parquet")
        write_rows(data_dir, table, rows[1::2], "b.parquet")
    write_rows(data_dir, "price_index", odd_tables.price_index_rows(rng))
    write_rows(data_dir, "saved_models", odd_tables.model_rows(rng))

    def check(job, table, sql):
        assert_matches_sql(
            job(spark, str(data_dir), f"{tmp_path}/out", files_per_batch=1),
            sql,
            data_dir,
        )
        assert (
            spark.read.format("statestore")
            .load(f"{tmp_path}/out/{table}/checkpoint")
            .count()
            == 3
        )

    return check


def test_alerts_use_bucketed_state_keys(check_shared_keys):
    check_shared_keys(feed.stream_first_churn, "alerts", feed_sql.CHURN_ALERTS)


def test_scores_use_bucketed_state_keys(check_shared_keys):
    check_shared_keys(
        customers.stream_churn_scores, "scores", customers_sql.LATEST_SCORES
    )


def test_trends_use_bucketed_state_keys(check_shared_keys):
    check_shared_keys(
        customers.stream_trend_state, "trends", customers_sql.CUSTOMER_TRENDS
    )


def read_state_rows(spark, checkpoint_dir):
    buckets = (
        spark.read.format("statestore")
        .load(checkpoint_dir)
        .select("value.groupState.*")
        .collect()
    )
    return pa.concat_tables(
        pa.ipc.open_stream(arrow_bytes).read_all() for (arrow_bytes,) in buckets
    ).to_pandas()


def test_score_state_retains_up_to_four_dates_per_customer_in_columnar_format(
    spark, tmp_path, check_shared_keys
):
    check_shared_keys(
        customers.stream_churn_scores, "scores", customers_sql.LATEST_SCORES
    )
    state_rows = read_state_rows(spark, f"{tmp_path}/out/scores/checkpoint")
    assert state_rows.customer_id.value_counts().max() == 4
    assert not state_rows.duplicated(["customer_id", "obs_date"]).any()
