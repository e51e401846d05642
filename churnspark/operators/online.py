"""Single-pass online logistic regression.

Each row's loss is replaced by the quadratic bound of Jaakkola and Jordan (2000), so the sufficient statistics
fit in one small matrix and one vector. Unlike a gradient step, an update has no learning rate and
cannot overshoot. Imputation medians and scaling parameters stay fixed at the initial model's values.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import Any, Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnspark.functions.panel import has_valid_label
from churnspark.model import ChurnModel
from churnspark.operators.blocks import design_matrix, pack_blocks, sum_over_blocks

# Strength of the prior centered on the initial model, as an equivalent number of training rows.
PRIOR_ROWS = 2_000


@dataclass(frozen=True)
class OnlineLearner:
    """An initial model and the sufficient statistics accumulated per class: row count, linear term and curvature."""

    start: ChurnModel
    evidence: np.ndarray
    prior_rows: int = PRIOR_ROWS

    @classmethod
    def resume(cls, initial_model: ChurnModel, saved_state: Any = None) -> Self:
        """Restore a learner from the output of ``saved()``, or start with empty statistics if none is given."""
        n_params = len(initial_model.terms) + 1
        return cls(
            initial_model,
            (
                np.zeros((2, 1 + n_params + n_params * n_params))
                if saved_state is None
                else np.array(saved_state)
            ),
        )

    def saved(self) -> Any:
        """Return the sufficient statistics as JSON-serializable lists."""
        return self.evidence.tolist()

    @property
    def n_learned(self) -> int:
        """The number of training rows processed."""
        return int(self.evidence[:, 0].sum())

    @property
    def model(self) -> ChurnModel:
        """The current class-balanced model, or the initial model until both classes have been observed."""
        label_counts = self.evidence[:, 0]
        if not label_counts.all():
            return self.start
        n_params = len(self.start.terms) + 1
        # Weight both classes to the minority class size so that a few churned rows cannot dominate the prior.
        balanced_stats = (label_counts.min() / label_counts) @ self.evidence
        prior_precision = self.prior_rows / 4
        curvature = balanced_stats[n_params + 1 :].reshape(
            n_params, n_params
        ) + prior_precision * np.eye(n_params)
        linear_term = balanced_stats[
            1 : n_params + 1
        ] + prior_precision * _get_parameter_vector(self.start)
        *coefficients, intercept = np.linalg.solve(curvature, linear_term).tolist()
        terms = (
            term._replace(coefficient=value)
            for term, value in zip(self.start.terms, coefficients)
        )
        return replace(self.start, terms=tuple(terms), intercept=intercept)

    def learn_in_steps(
        self, df: DataFrame, step_column: str, n_steps: int
    ) -> list[Self]:
        """Train on the labelled rows in a single pass, applying updates in zero-based ``step_column`` order.

        Learner ``i`` in the result is trained on the steps before ``i``, and the last is trained on all steps.
        """
        params = _get_parameter_vector(self.model)
        feature_stats = np.array(
            [
                (term.train_median, term.feature_mean, term.feature_scale)
                for term in self.start.terms
            ]
        )
        blocks_df = pack_blocks(
            df.filter(has_valid_label()), F.col(step_column), self.start.features
        )

        def compute_block_sums(
            step_idx: int, label: int, values: np.ndarray
        ) -> Iterator[tuple[int, np.ndarray]]:
            design = design_matrix(values, *feature_stats.T)
            abs_margins = np.maximum(np.abs(params @ design), 1e-6)
            curvature = (
                design * (np.tanh(abs_margins / 2) / (2 * abs_margins))
            ) @ design.T
            linear_term = (label - 0.5) * design.sum(axis=1)
            yield 2 * step_idx + label, np.concatenate(
                [[len(abs_margins)], linear_term, curvature.ravel()]
            )

        sums = sum_over_blocks(blocks_df, compute_block_sums)
        zero_stats = np.zeros(self.evidence.shape[1])
        learners = [self]
        for step_idx in range(n_steps):
            step_stats = np.array(
                [sums.get(2 * step_idx + label, zero_stats) for label in (0, 1)]
            )
            learners.append(replace(self, evidence=learners[-1].evidence + step_stats))
        return learners


def _get_parameter_vector(model: ChurnModel) -> np.ndarray:
    return np.array([*(term.coefficient for term in model.terms), model.intercept])
