"""Check that per-customer streams limit Arrow batches by row count, avoiding a byte-size check after every row."""

import pytest

from churnspark.sources.keyed_table import KeyedTable
from churnspark.streaming import customers, customers_sql, feed, feed_sql
from tests.support import assert_matches_sql

ARROW_MAX_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
STREAMS = {
    customers.stream_trend_state: customers_sql.CUSTOMER_TRENDS,
    customers.stream_churn_scores: customers_sql.LATEST_SCORES,
    feed.stream_first_churn: feed_sql.CHURN_ALERTS,
}


@pytest.fixture
def limits(monkeypatch):
    def merge_spy(table, df, **options):
        recorded_limits.append(df.sparkSession.conf.get(ARROW_MAX_BYTES_KEY))
        original_merge(table, df, **options)

    original_merge = KeyedTable.merge
    recorded_limits = []
    monkeypatch.setattr(KeyedTable, "merge", merge_spy)
    return recorded_limits


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_stream_disables_byte_limit_without_affecting_session(
    spark, odd_dir, limits, job
):
    assert_matches_sql(job(spark, odd_dir), STREAMS[job], odd_dir)
    assert limits == [str(2**31 - 1)]
    assert spark.conf.get(ARROW_MAX_BYTES_KEY, None) is None


def test_stream_respects_session_byte_limit(spark, odd_dir, limits, set_conf):
    set_conf(ARROW_MAX_BYTES_KEY, "1048576")
    assert_matches_sql(
        customers.stream_trend_state(spark, odd_dir),
        customers_sql.CUSTOMER_TRENDS,
        odd_dir,
    )
    assert limits == [spark.conf.get(ARROW_MAX_BYTES_KEY)] == ["1048576"]
