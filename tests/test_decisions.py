"""Tests for the decision jobs, using reference resampling, an in-memory fit, and failures before and after a decision."""

import numpy as np
import pandas as pd
import pytest

from churnspark.operators.bootstrap import metric_intervals
from churnspark.operators.campaigns import find_best_cutoffs
from churnspark.plans.incremental_sql import REFRESHED_FEATURES
from churnspark.workspace import create_local_dataframe
from tests.support import (
    stop,
    to_pandas,
)


def precision_recall_f1(tp, fp, fn):
    return [
        tp / max(tp + fp, 1),
        tp / max(tp + fn, 1),
        2 * tp / max(2 * tp + fp + fn, 1),
    ]


def test_campaign_cutoff_maximizes_profit(spark):
    # A call saves 50% of ten months' spend. By descending margin: 50, 0, 10, 5 (tied rows combined) and 0.
    rows = [
        (3.0, 1, 10.0),
        (2.0, 0, 99.0),
        (1.0, 1, 2.0),
        (-1.0, 1, 1.0),
        (-1.0, 1, -8.0),
        (-2.0, 1, None),
    ]
    scored_df = create_local_dataframe(
        spark, rows, "margin double, churn int, transaction_amount double"
    )
    best_cutoffs = sorted(
        map(
            tuple,
            find_best_cutoffs(
                scored_df, [2, 5, 60], share_saved=0.5, months_at_stake=10
            ).collect(),
        )
    )
    assert best_cutoffs == [
        (2, pytest.approx(0.268941421), 5, 4, 55, 54),
        (5, pytest.approx(0.952574127), 1, 1, 45, 45),
        (60, None, 0, 0, 0, -120),
    ]


def test_metric_intervals_are_zero_for_empty_input(spark):
    empty_df = create_local_dataframe(
        spark, [], "customer_id string, churn int, predicted_churn int"
    )
    assert [row[1:] for row in metric_intervals(empty_df, 10, seed=0).collect()] == [
        (0, 0, 0, 0)
    ] * 3
