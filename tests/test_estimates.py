"""Tests that compare approximate jobs with exact results."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from churnspark.model import FillValues
from churnspark.operators.profiling import estimate_quantiles
from churnspark.operators.retention import estimate_active_customers
from churnspark.operators.surrogates import fit_local_surrogates
from churnspark.plans import profiling, retention
from churnspark.plans.retention_sql import EXACT_CUSTOMER_COUNTS
from churnspark.sources.tables import load_panel
from churnspark.workspace import create_local_dataframe
from tests.odd_tables import example_rows, model_rows, write_rows
from tests.support import run_sql, to_pandas


@pytest.mark.parametrize("folder", ["odd_dir", "large_dir"])
def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    features_pdf = pd.read_parquet(f"{data_dir}/feature_matrix.parquet")
    result = profiling.approx_feature_quantiles(spark, data_dir).collect()
    assert len(result) == len({row[:2] for row in result}) == 13 * 5
    for feature, percentile, n_present, estimate in result:
        values = features_pdf[feature].dropna()
        assert n_present == len(values) and (values == estimate).any()
        assert (values < estimate).sum() <= (percentile / 100 + 0.001) * n_present + 1
        assert (values <= estimate).sum() >= (percentile / 100 - 0.001) * n_present - 1


@pytest.mark.parametrize("values", [[], [None, float("nan")]])
def test_quantiles_are_null_for_empty_or_all_missing_column(spark, values):
    result = estimate_quantiles(
        create_local_dataframe(spark, zip(values), "x double"), ["x"], [50]
    )
    assert list(map(tuple, result.collect())) == [("x", 50, 0, None)]


@pytest.mark.parametrize("folder", ["odd_dir", "large_dir"])
def test_approx_customer_counts_are_within_tolerance_and_ignore_duplicates(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    key_columns = ["month_start", "plan_name"]
    estimates = to_pandas(
        retention.approx_customer_counts(spark, data_dir), key_columns
    )
    exact = (
        run_sql(EXACT_CUSTOMER_COUNTS, data_dir)
        .to_pandas()
        .set_index(key_columns)
        .sort_index()
    )
    pd.testing.assert_series_equal(estimates.n_rows, exact.n_rows)
    assert ((estimates - exact).abs() <= np.maximum(0.03 * exact, 2)).all(axis=None)

    panel = load_panel(spark, data_dir)
    with_duplicates = to_pandas(
        estimate_active_customers(panel.union(panel).repartition(5)), key_columns
    )
    pd.testing.assert_frame_equal(
        with_duplicates.drop(columns="n_rows"), estimates.drop(columns="n_rows")
    )


def test_surrogate_recovers_additive_model_and_reports_low_fidelity_for_interaction(
    spark,
):
    df = create_local_dataframe(
        spark,
        [(1, 3.0, 5.0), (2, None, 0.0), (3, 1.0, 2.0)],
        "id int, a double, b double",
    )

    def explain(formula):
        def scorer(perturbed_df):
            return perturbed_df.withColumn("churn_probability", F.expr(formula))

        return to_pandas(
            fit_local_surrogates(
                df, scorer, FillValues.fixed({"a": 1.0, "b": 2.0}), "id"
            ),
            "id",
        )

    expected = [[0.55, 0.2, -0.15, 0.5, 1], [0.6, 0, 0.1, 0.5, 1], [0.5, 0, 0, 0.5, 1]]
    np.testing.assert_allclose(explain("0.5 + a / 10 - b / 20"), expected, atol=1e-9)
    assert explain("CAST((a > 1) != (b > 2) AS DOUBLE)").fidelity[1] < 0.5
