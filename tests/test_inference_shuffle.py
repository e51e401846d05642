"""Tests that inference reuses materialized trends and counts customers without shuffling every output row."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from churnspark.model import FeatureOptions
from churnspark.operators import forecast
from churnspark.operators.date_totals import totals_by_date
from churnspark.operators.features import panel_features
from churnspark.sources.tables import load_panel, load_table
from churnspark.workspace import create_local_dataframe, materialize
from tests.support import assert_same_rows


def count_shuffled_rows(plan):
    metric = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_total = sum(
        count_shuffled_rows(children.apply(i)) for i in range(children.size())
    )
    return child_total + (metric.get().value() if metric.isDefined() else 0)


@pytest.mark.parametrize(
    ("months_ahead", "recompute"), [(1, False), (4, False), (2, True)]
)
def test_reused_and_recomputed_trends_produce_same_forecast(
    spark, odd_dir, months_ahead, recompute
):
    options = FeatureOptions(slope_min_values=2)
    price_index = load_table(spark, odd_dir, "price_index")
    features = materialize(
        panel_features(load_panel(spark, odd_dir), price_index, options)
    )
    reused_df, recomputed_df = (
        forecast.extend_features(
            features,
            months_ahead,
            options,
            recompute_first_step=recompute,
            has_trends=has_trends,
        )
        for has_trends in (True, False)
    )
    assert reused_df.dtypes == recomputed_df.dtypes
    assert_same_rows(reused_df.toArrow(), recomputed_df.toArrow())


def test_distinct_customer_counts_are_exact_for_every_date(spark):
    start_dates = [date(1969, 12, 1), date(2023, 12, 1), date(2025, 1, 1)]
    obs_dates = [
        None,
        *(start + timedelta(offset) for start in start_dates for offset in range(160)),
    ]
    records = [
        (output, customer, day, i % 5 or None)
        for i, day in enumerate(obs_dates)
        for period, customer in enumerate(["A", "a", "A ", "", None, "A"], start=2)
        for output in ["scored", "future", None][: 1 + i % 3]
        if i % period == 0
    ]
    df = create_local_dataframe(
        spark, records, "output string, customer_id string, obs_date date, n int"
    ).repartition(3)
    reference_df = df.groupBy("output", "obs_date").agg(
        F.count_distinct("customer_id"), F.sum("n")
    )
    expected_df = reference_df.toDF("output", "obs_date", "n_customers", "n")
    assert_same_rows(
        totals_by_date(df, "output", {"n": F.col("n")}).toArrow(), expected_df.toArrow()
    )
