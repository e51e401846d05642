"""Test a micro-batch that is too large for a task to process in a single chunk."""

from churnspark.streaming import customers, customers_sql, state
from tests.support import assert_matches_sql
from tests.test_stream_state import read_state_rows


def test_trends_match_sql_when_bucket_is_merged_in_chunks(
    spark, tmp_path, monkeypatch, set_conf
):
    monkeypatch.setattr(state, "_BUCKETS", 1)
    # Every customer appears in each block of 20,000 rows, and one hot key accounts for 10% of the rows.
    panel_df = spark.range(600_000, numPartitions=10).selectExpr(
        "id AS row_id",
        "IF(id % 10 = 0, 'reseller', string(id % 20000)) AS customer_id",
        "date_add(DATE '2025-01-01', int(id % 11)) AS obs_date",
        "IF(id % 7 = 0, NULL, id % 997 / 4) AS transaction_amount",
        "element_at(array('Basic', 'Premium', 'other'), int(id % 3) + 1) AS plan_type",
        "0 AS churn",
        "DATE '2024-01-01' AS issuing_date",
    )
    panel_df.write.parquet(f"{tmp_path}/data/customer_months.parquet")
    set_conf("spark.sql.files.maxPartitionBytes", "4m")
    trends_df = customers.stream_trend_state(
        spark, f"{tmp_path}/data", f"{tmp_path}/out"
    )
    assert_matches_sql(trends_df, customers_sql.CUSTOMER_TRENDS, tmp_path / "data")
    state_rows = read_state_rows(spark, f"{tmp_path}/out/trends/checkpoint")
    assert (len(state_rows), state_rows.n_rows.sum()) == (3 * 18_001, 600_000)
