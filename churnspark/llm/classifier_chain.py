"""A logistic regression classifier chain over term presence features (Read et al., 2009).

Each classifier takes a document's terms and the probabilities predicted by the preceding classifiers. Training uses
out-of-fold predictions, so later classifiers learn how reliable earlier ones are on unseen documents.
"""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import NamedTuple

import numpy as np

from churnspark.llm.presence import TermPresenceMatrix

_L1, _L2 = 0.02, 0.05
# Convergence tolerance on the largest absolute gradient component. The loss is summed over documents, not averaged.
_MIN_GRADIENT = _L1 / 4
_NEGLIGIBLE_CURVATURE = 1e-4


class ChainClassifier(NamedTuple):
    """A binary classifier for one category, with a weight per vocabulary term and per preceding category."""

    category: str
    intercept: float
    weights: np.ndarray

    def probabilities(
        self, term_matrix: TermPresenceMatrix, previous_probs: np.ndarray
    ) -> np.ndarray:
        term_weights, chain_weights = np.split(self.weights, [term_matrix.n_terms])
        return _sigmoid(
            self.intercept
            + term_matrix.sum_per_text(term_weights)
            + previous_probs @ chain_weights
        )


class ChainModel(NamedTuple):
    """A fitted classifier chain: the vocabulary and the classifiers in chain order."""

    terms: tuple[str, ...]
    links: tuple[ChainClassifier, ...]

    @property
    def categories(self) -> list[str]:
        return [classifier.category for classifier in self.links]

    def predict(self, term_matrix: TermPresenceMatrix | np.ndarray) -> np.ndarray:
        """Predict probabilities from a binary document-term matrix, returning one column per category."""
        term_matrix = TermPresenceMatrix.of(term_matrix)
        probs = np.zeros((len(term_matrix.lengths), len(self.links)))
        for i, classifier in enumerate(self.links):
            probs[:, i] = classifier.probabilities(term_matrix, probs[:, :i])
        return probs


class _DesignMatrix(NamedTuple):
    """Term presence features followed by a few ``dense`` columns, the last of which is the intercept column."""

    present: TermPresenceMatrix
    dense: np.ndarray

    def per_text(self, coefficients: np.ndarray) -> np.ndarray:
        term_weights, dense_weights = np.split(coefficients, [self.present.n_terms])
        return self.present.sum_per_text(term_weights) + (
            self.dense * dense_weights
        ).sum(axis=1)

    def per_input(self, doc_values: np.ndarray) -> np.ndarray:
        return np.append(
            self.present.sum_per_term(doc_values),
            np.einsum("i,ij", doc_values, self.dense),
        )


def fit_chain_classifiers(
    term_matrix: TermPresenceMatrix | np.ndarray,
    labels: np.ndarray,
    folds: np.ndarray,
    categories: Sequence[str],
    term_masks: np.ndarray,
) -> tuple[tuple[ChainClassifier, ...], np.ndarray]:
    """Fit the chain and return its classifiers and each example's out-of-fold probabilities.

    Unknown ``labels`` are NaN. ``term_masks[category, fold]`` marks the terms selected with that fold's labels held
    out. The last entry for each category marks the terms selected using all labels.
    """
    term_matrix = TermPresenceMatrix.of(term_matrix)
    classifiers = []
    oof_probs = np.zeros(labels.shape)

    def fit_fold(i: int, fold: int) -> ChainClassifier:
        is_train = ~np.isnan(labels[:, i]) & (folds != fold)
        train_matrix = term_matrix.only(is_train, term_masks[i, fold])
        return ChainClassifier(
            categories[i],
            *fit_logistic(train_matrix, oof_probs[is_train, :i], labels[is_train, i])
        )

    for i in range(len(categories)):
        with ThreadPoolExecutor() as pool:
            fold_models = list(
                pool.map(partial(fit_fold, i), range(term_masks.shape[1]))
            )
        for fold, classifier in enumerate(fold_models[:-1]):
            oof_probs[folds == fold, i] = classifier.probabilities(
                term_matrix, oof_probs[:, :i]
            )[folds == fold]
        classifiers.append(fold_models[-1])
    return tuple(classifiers), oof_probs


def fit_logistic(
    term_matrix: TermPresenceMatrix, previous_probs: np.ndarray, labels: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit an elastic-net logistic regression with damped Newton steps and return the intercept and weights.

    If either class is missing, the result is an intercept-only model of the smoothed base rate.

    The L1 penalty zeroes the weights of terms that occur in a few positive documents by chance. Otherwise those
    weights would accumulate and inflate the scores of long documents. A weight that would change sign is clipped
    to zero, and can become nonzero again in any later step.
    """
    n_positive = labels.sum()
    weights = np.zeros(term_matrix.n_terms + previous_probs.shape[1])
    intercept = float(np.log((n_positive + 0.5) / (len(labels) - n_positive + 1)))
    if not 0 < n_positive < len(labels):
        return intercept, weights

    design = _DesignMatrix(
        term_matrix, np.column_stack([previous_probs, np.ones(len(labels))])
    )
    l1 = np.append(weights + _L1, 0)
    l2 = np.append(weights + _L2, 0)

    def compute_loss(margins: np.ndarray, coefs: np.ndarray) -> float:
        return np.sum(np.logaddexp(0, margins) - labels * margins) + np.sum(
            l1 * np.abs(coefs) + l2 * coefs**2 / 2
        )

    coefficients, margins, damping = (
        np.append(weights, intercept),
        np.full(len(labels), intercept),
        1.0,
    )
    while True:
        probs = _sigmoid(margins)
        gradient = design.per_input(probs - labels) + l2 * coefficients
        signs = np.sign(np.where(coefficients != 0, coefficients, -gradient))
        is_active = (coefficients != 0) | (np.abs(gradient) >= l1)
        pseudo_gradient = (gradient + l1 * signs) * is_active
        if not np.abs(pseudo_gradient).max() > _MIN_GRADIENT:
            return float(coefficients[-1]), coefficients[:-1]
        step = _newton_step(
            design, probs * (1 - probs), l2 + damping, pseudo_gradient, is_active
        )
        previous_loss = compute_loss(margins, coefficients)
        damping = max(damping / 3, 1e-6)
        while True:
            candidate = coefficients - step
            candidate[l1 * candidate * signs < 0] = 0
            margins = design.per_text(candidate)
            if not compute_loss(margins, candidate) > previous_loss:
                break
            step, damping = step / 2, damping * 3
        coefficients = candidate


def _newton_step(
    design: _DesignMatrix,
    curvature: np.ndarray,
    l2: np.ndarray,
    gradient: np.ndarray,
    is_active: np.ndarray,
) -> np.ndarray:
    """Solve for the Newton step on the active set by preconditioned conjugate gradient, without forming the Hessian.

    Confidently predicted documents have negligible curvature, so they contribute only through ``gradient``.
    """
    is_uncertain = curvature >= _NEGLIGIBLE_CURVATURE * curvature.max()
    design = _DesignMatrix(
        design.present.only(is_uncertain, is_active[: design.present.n_terms]),
        design.dense[is_uncertain],
    )
    curvature = curvature[is_uncertain]
    total_curvature = curvature.sum() + l2[-1]
    means = np.append(design.per_input(curvature)[:-1] / total_curvature, 0)
    centred_diagonal = (
        design._replace(dense=design.dense**2).per_input(curvature)
        - total_curvature * means**2
        + l2
    )

    def precondition(residual: np.ndarray) -> np.ndarray:
        # Centre the features so that frequent terms are not nearly collinear with the intercept.
        scaled = (residual - means * residual[-1]) / centred_diagonal * is_active
        scaled[-1] -= np.sum(means * scaled)
        return scaled

    step, residual, direction = (
        np.zeros(len(gradient)),
        gradient,
        precondition(gradient),
    )
    error = initial_error = np.sum(residual * direction)
    while error > initial_error / 100:
        hessian_product = (
            design.per_input(curvature * design.per_text(direction)) + l2 * direction
        ) * is_active
        step_size = error / np.sum(direction * hessian_product)
        step, residual = (
            step + step_size * direction,
            residual - step_size * hessian_product,
        )
        scaled, previous_error = precondition(residual), error
        error = np.sum(residual * scaled)
        direction = scaled + error / previous_error * direction
    return step


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
