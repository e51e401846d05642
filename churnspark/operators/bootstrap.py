"""Confidence intervals for classification metrics, using a customer-level cluster bootstrap."""

import numpy as np
from pyspark.sql import DataFrame

from churnspark.functions.scores import CLASSIFICATION_METRICS, confusion_matrix_counts
from churnspark.workspace import collect_bounded, create_local_dataframe

# With r rows there are fewer than 2 * r ** 0.75 distinct (tp, fp, fn) profiles. In practice the limited number of
# observation dates keeps the count in the hundreds.
MAX_PROFILES = 1_000_000
BOUND_PERCENTILES = (2.5, 97.5)


def metric_intervals(scored: DataFrame, n_resamples: int, seed: int) -> DataFrame:
    """Compute precision, recall and F1 with 95% confidence intervals by bootstrapping over customers.

    Customers with the same true positive, false positive and false negative counts are interchangeable. Spark
    counts the customers with each such profile, and each resample is one multinomial draw over those counts. This
    is equivalent to sampling customers with replacement, and takes one pass regardless of ``n_resamples``.
    """
    if n_resamples < 1:
        raise ValueError(f"Need at least one resample, not {n_resamples}")
    profiles = (
        scored.groupBy("customer_id")
        .agg(*confusion_matrix_counts())
        .groupBy("tp", "fp", "fn")
        .count()
    )
    table = np.array(
        sorted(collect_bounded(profiles, MAX_PROFILES, "profiles of outcomes")),
        np.int64,
    ).reshape(-1, 4)
    outcomes = table[:, :3]
    counts = table[:, 3]
    n_customers = int(table[:, 3].sum())

    def compute_metrics(customer_counts: np.ndarray) -> np.ndarray:
        tp, fp, fn = customer_counts @ outcomes
        return np.array([tp, tp, 2 * tp]) / np.maximum(
            [tp + fp, tp + fn, 2 * tp + fp + fn], 1
        )

    rng = np.random.default_rng(seed)
    probabilities = counts / max(n_customers, 1)
    resamples = (
        rng.multinomial(n_customers, probabilities) if n_customers else counts
        for _ in range(n_resamples)
    )
    lower, upper = np.percentile(
        list(map(compute_metrics, resamples)), BOUND_PERCENTILES, axis=0
    ).tolist()
    return create_local_dataframe(
        scored.sparkSession,
        zip(
            CLASSIFICATION_METRICS,
            [n_customers] * len(CLASSIFICATION_METRICS),
            compute_metrics(counts).tolist(),
            lower,
            upper,
        ),
        "metric string, n_customers bigint, estimate double, lower_bound double, upper_bound double",
    )
