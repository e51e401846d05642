"""Scoring expressions based on ``margin``, the log-odds of churn, and classification metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

CONFUSION_MATRIX_COLUMNS = ("tp", "fp", "fn", "tn")
CLASSIFICATION_METRICS = ("precision", "recall", "f1_score")


def probability() -> Column:
    """Return the churn probability. Extreme margins saturate to exactly 0 or 1."""
    return F.expr("1 / (1 + exp(-margin))")


def prediction() -> Column:
    """Return the predicted label: 1 if the margin is positive, and 0 otherwise."""
    return F.expr("CAST(margin > 0 AS INT)")


def logistic_loss(label: int) -> Column:
    """Compute the logistic loss of the margin for the given label, avoiding overflow."""
    return F.expr(
        f"greatest({'-margin' if label else 'margin'}, 0D) + log1p(exp(-abs(margin)))"
    )


def confusion_matrix_counts(weight_col: str = "1") -> list[Column]:
    """Build the aggregate expressions for the confusion matrix of ``predicted_churn`` against ``churn``.

    ``weight_col`` names the column that holds each row's frequency weight.
    """
    cases = zip(CONFUSION_MATRIX_COLUMNS, [(1, 1), (1, 0), (0, 1), (0, 0)])
    return [
        F.expr(
            f"coalesce(sum(IF(predicted_churn = {predicted} AND churn = {actual}, {weight_col}, 0)), 0) AS {name}"
        )
        for name, (predicted, actual) in cases
    ]


def classification_metrics() -> dict[str, Column]:
    """Compute precision, recall and F1 from the confusion matrix counts. Undefined metrics default to 0."""
    ratios = ["tp, tp + fp", "tp, tp + fn", "2 * tp, 2 * tp + fp + fn"]
    return {
        name: F.expr(f"coalesce(try_divide({ratio}), 0D)")
        for name, ratio in zip(CLASSIFICATION_METRICS, ratios)
    }
