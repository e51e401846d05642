"""Data profiling reports for the feature matrix."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnspark.functions.panel import has_valid_label
from churnspark.operators.profiling import (
    build_drift_report,
    estimate_quantiles,
    compute_pairwise_correlations,
)
from churnspark.schema import CUTOFF_MONTH, FEATURES
from churnspark.sources.tables import load_examples


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the features and the churn label, using labelled rows only."""
    return compute_pairwise_correlations(
        load_examples(spark, data_dir).filter(has_valid_label()), [*FEATURES, "churn"]
    )


def feature_drift(
    spark: SparkSession, data_dir: str, cutoff_month: int = CUTOFF_MONTH
) -> DataFrame:
    """Measure each feature's distribution drift between the training months and later months."""
    return build_drift_report(
        load_examples(spark, data_dir),
        FEATURES,
        is_recent=F.col("obs_month") >= cutoff_month,
    )


def approx_feature_quantiles(
    spark: SparkSession,
    data_dir: str,
    percent_levels: Sequence[int] = (1, 25, 50, 75, 99),
) -> DataFrame:
    """Estimate the requested percentiles of every feature in a single pass."""
    return estimate_quantiles(load_examples(spark, data_dir), FEATURES, percent_levels)
