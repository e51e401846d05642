"""Tests that a forecast shuffles free-text values only for the rows it returns."""

from pyspark.sql import functions as F

from churnspark.operators import forecast
from churnspark.sources.tables import load_panel, load_table


def test_remark_is_shuffled_once_per_future_row(spark, odd_dir, monkeypatch):
    def with_trends_spy(df, options):
        shuffled_counts.append(df.filter("remark IS NOT NULL").count())
        return original_with_trends(df, options)

    original_with_trends = forecast.with_trends
    shuffled_counts = []
    monkeypatch.setattr(forecast, "with_trends", with_trends_spy)
    panel = load_panel(spark, odd_dir).withColumn(
        "remark", F.col("row_id").cast("string")
    )
    future_rows = forecast.future_features(
        panel, load_table(spark, odd_dir, "price_index")
    ).collect()
    assert shuffled_counts == [len(future_rows)]
    assert future_rows and all(row.remark == str(row.row_id) for row in future_rows)
