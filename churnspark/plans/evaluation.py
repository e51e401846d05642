"""Evaluation reports for saved models. Unless stated otherwise, missing values are imputed with training medians."""

from pyspark.sql import DataFrame, SparkSession

from churnspark.operators import evaluation
from churnspark.operators.forecast import MONTHS_AHEAD
from churnspark.operators.imputation import exact_medians
from churnspark.operators.scoring import score
from churnspark.operators.splits import get_holdout_examples, assign_example_splits
from churnspark.plans.inference import (
    InferenceOptions,
    saved_model_forecast,
    score_present,
)
from churnspark.schema import ACTIVE_MODEL_NAME
from churnspark.sources.model_store import (
    METRICS_FILE,
    collect_models,
    save_metrics,
    load_saved_model,
)
from churnspark.sources.tables import load_examples, load_table
from churnspark.workspace import resolve_output_folder


def classification_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute holdout precision, recall and F1, imputing with holdout medians, and write ``metrics.json``."""
    scored_df = score_present(
        get_holdout_examples(load_examples(spark, data_dir)),
        load_saved_model(spark, data_dir),
    )
    return save_metrics(
        evaluation.classification_report(scored_df),
        resolve_output_folder(spark, output_dir),
    )


def published_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run ``classification_metrics`` and read back its JSON output."""
    folder = resolve_output_folder(spark, output_dir)
    classification_metrics(spark, data_dir, folder)
    reader = spark.read.schema("precision double, recall double, f1_score double")
    return reader.json(f"{folder}/{METRICS_FILE}", multiLine=True)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout precision, recall and F1 at each probability threshold, and flag the best threshold."""
    return evaluation.threshold_report(_score_holdout(spark, data_dir))


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute threshold-independent ranking metrics on the holdout set."""
    return evaluation.ranking_report(_score_holdout(spark, data_dir))


def decile_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn counts and lift for each holdout score decile, highest risk first."""
    return evaluation.lift_report(_score_holdout(spark, data_dir), "example_id")


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted probabilities with observed churn rates to show the upward bias from class balancing."""
    return evaluation.calibration_report(_score_holdout(spark, data_dir))


def metrics_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute classification metrics on all labelled rows by month, by plan, by both and overall."""
    labelled_df = assign_example_splits(load_examples(spark, data_dir))
    return evaluation.segment_report(
        score(labelled_df, load_saved_model(spark, data_dir))
    )


def compare_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's holdout metrics and count its disagreements with the active model."""
    models = collect_models(load_table(spark, data_dir, "saved_models"))
    return evaluation.model_comparison(
        get_holdout_examples(load_examples(spark, data_dir)), models, ACTIVE_MODEL_NAME
    )


def forecast_backtest(
    spark: SparkSession, data_dir: str, months_ahead: int = MONTHS_AHEAD
) -> DataFrame:
    """Backtest each ``forecast_churn`` horizon against the labels from subsequent update batches."""
    forecast_df = saved_model_forecast(spark, data_dir, InferenceOptions(months_ahead))
    return evaluation.backtest_report(
        forecast_df, load_table(spark, data_dir, "panel_updates")
    )


def batch_median_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the predictions that change when imputing with per-month medians instead of training medians.

    A high count means that a customer's prediction depends on the composition of the batch.
    """
    model = load_saved_model(spark, data_dir)
    examples_df = load_examples(spark, data_dir).filter("obs_month IS NOT NULL")
    medians = exact_medians(
        examples_df, by="obs_month", fallback=model.train_medians.of_group()
    )
    return evaluation.imputation_sensitivity_report(examples_df, model, medians)


def _score_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    return score(
        get_holdout_examples(load_examples(spark, data_dir)),
        load_saved_model(spark, data_dir),
    )
