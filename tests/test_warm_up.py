"""Test that a warm start converges to the same minimum in fewer passes over the full dataset."""

import pytest

from churnspark.operators import logistic


def test_warm_start_gives_same_coefficients_in_fewer_passes(spark, monkeypatch):
    def sum_over_blocks_spy(blocks, block_sums):
        calls.append(blocks)
        return original_sum_over_blocks(blocks, block_sums)

    def fit_and_count_full_passes():
        calls.clear()
        model = logistic.fit_model(train_df, {"x": 0.0, "y": 0.0})
        return model.coefficients, sum(blocks is calls[0] for blocks in calls)

    random_df = spark.range(100_000, numPartitions=4).selectExpr(
        "randn(1) AS x", "randn(2) AS y", "rand(3) AS draw"
    )
    train_df = random_df.selectExpr(
        "x", "y", "int(draw < 1 / (1 + exp(2 - 4 * x + y))) AS churn"
    )
    original_sum_over_blocks = logistic.sum_over_blocks
    calls = []
    monkeypatch.setattr(logistic, "sum_over_blocks", sum_over_blocks_spy)
    cold_coefficients, cold_passes = fit_and_count_full_passes()
    monkeypatch.setattr(logistic, "WARM_UP_ROWS", 12_000)
    warm_coefficients, warm_passes = fit_and_count_full_passes()
    assert warm_coefficients == pytest.approx(cold_coefficients, abs=1e-7)
    assert warm_passes <= cold_passes - 2
