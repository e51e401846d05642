"""Model-agnostic prediction explanations using local linear surrogates (LIME; Ribeiro et al., 2016).

Each row is expanded into perturbed samples, in which some features are replaced with baseline values. A linear
model fitted to the samples' probabilities, weighted by proximity to the original row, gives each feature's
contribution. All rows share the same perturbation masks, so the least-squares fit is a fixed linear
projection of the probabilities: a sum that Spark partially aggregates before the shuffle.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnspark.functions.sql_text import double_literal, quoted
from churnspark.model import FillValues
from churnspark.schema import SEED
from churnspark.workspace import create_local_dataframe

# Adds a ``churn_probability`` column to a feature DataFrame, preserving its other columns.
Scorer = Callable[[DataFrame], DataFrame]

N_PERTURBATIONS = 64


def fit_local_surrogates(
    df: DataFrame,
    scorer: Scorer,
    baseline: FillValues,
    id_column: str,
    n_samples: int = N_PERTURBATIONS,
    seed: int = SEED,
) -> DataFrame:
    """Fit one linear surrogate per row, with coefficients on the probability scale.

    Each feature column holds that feature's contribution relative to its ``baseline`` value, on top of
    ``surrogate_intercept``. ``churn_probability`` is the model's prediction for the unperturbed row, and
    ``fidelity`` is the surrogate's weighted R-squared over the perturbed samples.
    """
    features = baseline.columns
    masks, weights, projection = _design(len(features), n_samples, seed)
    design_df = create_local_dataframe(
        df.sparkSession,
        zip(range(n_samples), masks.tolist(), weights.tolist(), projection.T.tolist()),
        "_copy int, _keeps array<boolean>, _weight double, _projection array<double>",
    )
    perturbed_exprs = [
        f"IF(_keeps[{i}], {baseline.sql(name)}, {double_literal(baseline.of_group()[name])}) AS {quoted(name)}"
        for i, name in enumerate(features)
    ]
    perturbed_df = (
        df.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(n_samples - 1))))
        .join(F.broadcast(design_df), "_copy")
        .selectExpr(id_column, "_copy", "_weight", "_projection", *perturbed_exprs)
    )
    terms = [*map(quoted, features), "surrogate_intercept"]
    surrogates_df = (
        scorer(perturbed_df)
        .groupBy(id_column)
        .agg(
            F.expr("max(IF(_copy = 0, churn_probability, NULL)) AS churn_probability"),
            *(
                F.expr(f"sum(_projection[{i}] * churn_probability) AS {term}")
                for i, term in enumerate(terms)
            ),
            F.expr("sum(_weight * churn_probability) AS _mean"),
            F.expr(
                "sum(_weight * churn_probability * churn_probability) AS _mean_square"
            ),
        )
    )

    # Explained variance is the quadratic form of the coefficients with the covariance matrix of the masks.
    covariance = np.atleast_2d(np.cov(masks.T, aweights=weights, ddof=0))
    explained_variance = " + ".join(
        f"{term} * ({' + '.join(f'{double_literal(value)} * {other_term}' for value, other_term in zip(row, terms))})"
        for term, row in zip(terms, covariance)
    )
    total_variance = "(_mean_square - _mean * _mean)"
    fidelity = f"IF({total_variance} > 1e-12, least(({explained_variance}) / {total_variance}, 1D), 1D) AS fidelity"
    return surrogates_df.selectExpr(id_column, "churn_probability", *terms, fidelity)


def _design(
    n_features: int, n_samples: int, seed: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the perturbation masks (True keeps a feature), sample weights and least-squares projection matrix.

    The first sample is unperturbed and the next ones replace one feature each, which makes every term
    identifiable. The rest are random.
    """
    if n_samples <= n_features + 1:
        raise ValueError(
            f"A surrogate of {n_features} features needs more than {n_features + 1} copies"
        )
    random_masks = (
        np.random.default_rng(seed).random((n_samples - n_features - 1, n_features))
        < 0.5
    )
    masks = np.vstack(
        [np.ones((1, n_features), bool), ~np.eye(n_features, dtype=bool), random_masks]
    )
    weights = np.exp(-2 * (~masks).mean(axis=1))
    weights /= weights.sum()
    design = np.column_stack([masks, np.ones(n_samples)])
    return (
        masks,
        weights,
        np.linalg.solve((design.T * weights) @ design, design.T * weights),
    )
