"""Test logistic regression and the experiments that use it against single-node reference fits and MLlib."""

import random
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector

from churnspark.operators.logistic import FitSettings, fit_model
from churnspark.plans import experiments, preparation
from churnspark.schema import FEATURES, PLAN_CODES
from churnspark.sources.model_store import load_model
from churnspark.workspace import create_local_dataframe
from tests.odd_tables import example_rows, write_rows
from tests.support import (
    ReferenceLogisticFit,
    impute_medians,
    pairwise_auc,
    reference_balanced_loss,
    read_examples,
    to_pandas,
)


@pytest.fixture(scope="module")
def train(odd_dir):
    return read_examples(odd_dir).query("obs_month < 9")


@pytest.fixture(scope="module")
def holdout(odd_dir):
    return read_examples(odd_dir).query("obs_month >= 9")


def assert_same_coefficients(actual, reference_fit):
    assert dict(actual) == pytest.approx(reference_fit.coefficients.to_dict(), abs=1e-6)


def assert_same_metrics(actual, margins, labels):
    expected = pairwise_auc(margins, labels), reference_balanced_loss(margins, labels)
    assert (actual.roc_auc, actual.balanced_loss) == pytest.approx(expected, rel=1e-6)


def test_fit_matches_mllib(spark):
    rng = np.random.default_rng(0)
    features = rng.normal(size=(300, 2))
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = (features @ [1.0, -2.0] + rng.logistic(size=300) > 1).astype(int)
    df = create_local_dataframe(
        spark,
        zip(*features.T, features.tolist(), labels),
        "a double, b double, v array<double>, churn int",
    )
    model = fit_model(df, {"a": 0.0, "b": 0.0}, FitSettings(c=0.1, balanced=False))

    estimator = LogisticRegression(
        labelCol="churn", regParam=1 / (0.1 * 300), standardization=False, tol=1e-12
    )
    mllib_model = estimator.fit(df.withColumn("features", array_to_vector("v")))
    assert list(model.coefficients.values()) == pytest.approx(
        [mllib_model.intercept, *mllib_model.coefficients], abs=1e-5
    )


def test_fit_converges_on_separable_data_with_weak_regularization(spark):
    features = pd.DataFrame(
        {"x": [*np.linspace(-1, 1, 40), 1e5], "y": [*np.cos(np.arange(40)), -3e4]}
    )
    labels = (features.x > 0.8).astype(int)
    df = create_local_dataframe(
        spark, zip(features.x, features.y, labels), "x double, y double, churn int"
    )
    model = fit_model(df, {"x": 0.0, "y": 0.0}, FitSettings(c=1e6))
    assert model.coefficients == pytest.approx(
        ReferenceLogisticFit(features, labels, c=1e6).coefficients.to_dict(), rel=1e-5
    )

    with pytest.raises(ValueError, match="churn 1"):
        fit_model(df.where("churn = 0"), {"x": 0.0})


def test_rolling_origin_validation_trains_only_on_earlier_months(spark, tmp_path):
    rows = example_rows(random.Random(2))
    rows = [
        row
        for row in rows
        if row["obs_month"] != 11 and (row["obs_month"], row["churn"]) != (12, 1)
    ]
    write_rows(tmp_path, "feature_matrix", rows)
    examples = read_examples(tmp_path)
    result = to_pandas(
        experiments.rolling_origin_validation(spark, str(tmp_path)), "test_month"
    )
    assert list(result.index) == [9, 10, 11, 12]
    for month, actual in result.iterrows():
        train_rows = examples[examples.obs_month < month]
        test_rows = examples[examples.obs_month == month]
        assert (actual.n_train, actual.n_test) == (len(train_rows), len(test_rows))
        if month < 11:
            margins = ReferenceLogisticFit(
                impute_medians(train_rows), train_rows.churn
            ).margins(impute_medians(test_rows, train_rows))
            assert_same_metrics(actual, margins, test_rows.churn)
    assert result.loc[11:, ["roc_auc", "balanced_loss"]].isna().all(axis=None)


def test_tuning_cross_validates_and_saves_best_model(spark, odd_dir, train, tmp_path):
    result = to_pandas(
        experiments.tune_regularization(spark, odd_dir, str(tmp_path)), "c_exponent"
    )
    assert (
        list(result.index) == [-4, -3, -2, -1, 0]
        and (result.n_rows == len(train)).all()
    )
    for exponent, actual in result.iterrows():
        margins = np.zeros(len(train))
        for fold in range(3):
            held_out = train.index % 3 == fold
            fold_fit = ReferenceLogisticFit(
                impute_medians(train[~held_out]),
                train.churn[~held_out],
                c=10.0**exponent,
            )
            margins[held_out] = fold_fit.margins(
                impute_medians(train[held_out], train[~held_out])
            )
        assert actual.balanced_loss == pytest.approx(
            reference_balanced_loss(margins, train.churn), rel=1e-6
        )

    (best_exponent,) = result.index[result.is_best]
    assert best_exponent == result.balanced_loss.idxmin()
    refit = ReferenceLogisticFit(
        impute_medians(train), train.churn, c=10.0**best_exponent
    )
    assert_same_coefficients(load_model(spark, str(tmp_path)).coefficients, refit)


def test_imputation_strategies_match_reference(spark, odd_dir, train, holdout):
    strategies = {
        "median": lambda rows: impute_medians(rows, train),
        "zero": lambda rows: rows[list(FEATURES)].fillna(0),
        "median_flags": lambda rows: impute_medians(rows, train).join(
            rows[list(FEATURES)].isna() * 1.0, rsuffix="_gap"
        ),
    }
    result = to_pandas(experiments.compare_imputation(spark, odd_dir), "strategy")
    assert result.n_inputs.to_dict() == {"median": 13, "zero": 13, "median_flags": 26}
    for name, impute in strategies.items():
        margins = ReferenceLogisticFit(impute(train), train.churn).margins(
            impute(holdout)
        )
        assert_same_metrics(result.loc[name], margins, holdout.churn)


def test_rebalancing_strategies_match_reference(spark, odd_dir, train, holdout):
    original = impute_medians(train).assign(churn=train.churn)
    resampled = pd.concat(
        [
            original,
            to_pandas(preparation.smote_oversample(spark, odd_dir))[original.columns],
        ]
    )
    strategies = {
        "none": (original, False),
        "weights": (original, True),
        "smote": (resampled, False),
        "smote_weights": (resampled, True),
    }
    result = to_pandas(experiments.compare_rebalancing(spark, odd_dir), "strategy")
    assert set(result.index) == set(strategies)
    for name, (rows, balanced) in strategies.items():
        predicted = (
            ReferenceLogisticFit(
                rows[list(FEATURES)], rows.churn, balanced=balanced
            ).margins(impute_medians(holdout))
            > 0
        )
        churned = holdout.churn == 1
        metrics = result.loc[name]
        assert (metrics.n_fit_rows, metrics.n_test, metrics.n_churned) == (
            len(rows),
            len(holdout),
            churned.sum(),
        )
        assert (metrics.tp, metrics.fp) == (
            (predicted & churned).sum(),
            (predicted & ~churned).sum(),
        )
        assert metrics.recall == pytest.approx(predicted[churned].mean())


def test_fits_separate_model_per_plan(spark, odd_dir, train):
    result = to_pandas(experiments.logistic_fit_per_plan(spark, odd_dir))
    assert set(result.plan_name) == set(PLAN_CODES)
    for plan, actual in result.groupby("plan_name"):
        plan_rows = train[train.plan_type_encoded == PLAN_CODES[plan]]
        assert (actual.n_rows == len(plan_rows)).all()
        assert_same_coefficients(
            zip(actual.term, actual.coefficient),
            ReferenceLogisticFit(impute_medians(plan_rows), plan_rows.churn),
        )
    assert (result.query("term == 'plan_type_encoded'").coefficient == 0).all()


def test_skips_plans_with_no_churners_or_all_null_feature(spark, tmp_path):
    overrides_by_plan = {1: {"churn": 0}, 2: {"cpi_lag_1m": None}}
    rows = [
        row | overrides_by_plan.get(row["plan_type_encoded"], {})
        for row in example_rows(random.Random(2), 600)
    ]
    write_rows(tmp_path, "feature_matrix", rows)
    assert {
        row.plan_name
        for row in experiments.logistic_fit_per_plan(spark, str(tmp_path)).collect()
    } == {"Premium"}


def test_interaction_model_converges_to_reference_objective(spark, odd_dir, train):
    base_fit = ReferenceLogisticFit(impute_medians(train), train.churn)
    features = (impute_medians(train) - base_fit.means) / base_fit.scales
    for a, b in combinations_with_replacement(experiments.CUSTOMER_FEATURES, 2):
        features[f"{a}*{b}"] = features[a] * features[b]
    reference_fit = ReferenceLogisticFit(features, train.churn)
    coefficients = to_pandas(
        experiments.logistic_with_interactions(spark, odd_dir), "term"
    ).coefficient
    assert len(coefficients) == 29
    actual_objective = reference_fit.objective(
        coefficients[reference_fit.coefficients.index].to_numpy()
    )
    assert actual_objective == pytest.approx(
        reference_fit.objective(reference_fit.coefficients.to_numpy()), rel=1e-9
    )
