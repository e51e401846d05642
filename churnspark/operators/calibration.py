"""Calibrate churn probabilities with Platt scaling (Platt, 1999)."""

from dataclasses import replace

from pyspark.sql import DataFrame

from churnspark.model import ChurnModel
from churnspark.operators.logistic import FitSettings, fit_model
from churnspark.operators.scoring import score


def calibrate(model: ChurnModel, examples: DataFrame) -> ChurnModel:
    """Return the model with its log-odds scaled and shifted to fit the observed churn in the labelled ``examples``.

    The calibrator is an unweighted logistic regression on the margin alone. Because it is linear, it is folded into
    the coefficients and intercept, so the result can be saved, applied and explained like any other model.
    """
    margins = score(examples, model).select("margin", "churn")
    calibrator = fit_model(margins, {"margin": 0.0}, FitSettings(balanced=False))
    (margin_term,) = calibrator.terms
    slope = margin_term.coefficient / margin_term.feature_scale
    return replace(
        model,
        terms=tuple(
            term._replace(coefficient=slope * term.coefficient) for term in model.terms
        ),
        intercept=calibrator.intercept
        + slope * (model.intercept - margin_term.feature_mean),
    )
