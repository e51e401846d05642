"""Batched training of L2-regularized logistic regression models.

Each model minimizes half the sum of its squared coefficients plus C times the weighted sum of logistic losses.
The intercept is not regularized. With so few features, Newton's method converges in about six passes over the
data, while MLlib's L-BFGS needs about eighty because the price features are nearly collinear. The data is read
and cached once, and each pass is shared by every fold, segment and regularization setting in an experiment.
"""

from collections.abc import Collection, Hashable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnspark.model import ChurnModel, Term
from churnspark.operators.balance import LabelCounts
from churnspark.operators.blocks import (
    design_matrix,
    pack_blocks,
    sum_over_blocks,
    thin_blocks,
)
from churnspark.workspace import cached

MAX_PASSES = 200
# Convergence is quadratic, so the final coefficient error is roughly the square of this tolerance.
STEP_TOLERANCE = 1e-4
# Approximate sample size used to warm-start much larger training sets before fitting on all rows.
WARM_UP_ROWS = 200_000
MIN_WARM_UP_STRIDE = 8


class FitSettings(NamedTuple):
    """``c`` is the inverse regularization strength. ``balanced`` gives both classes the same total weight."""

    c: float = 1.0
    balanced: bool = True


class TrainingSet(NamedTuple):
    """The features, imputation values and data subsets used to train one model."""

    fill: Mapping[str, float]
    parts: Collection[Hashable] = (None,)


def fit_model(
    df: DataFrame,
    fill_values: Mapping[str, float],
    settings: FitSettings = FitSettings(),
) -> ChurnModel:
    """Impute and standardize the columns in ``fill_values``, then fit a model to the binary ``churn`` label."""
    return fit_models(df, {None: TrainingSet(fill_values)}, settings=[settings])[
        None, settings
    ]


def fit_models(
    df: DataFrame,
    training_sets: Mapping[Hashable, TrainingSet],
    *,
    by: str | None = None,
    settings: Sequence[FitSettings] = (FitSettings(),),
) -> dict[tuple[Hashable, FitSettings], ChurnModel]:
    """Fit one model per training set and setting. Scaling and class weights are computed per training set.

    The ``by`` column assigns each row to a subset. Training sets may share subsets.
    """
    columns = list(
        dict.fromkeys(
            name
            for training_set in training_sets.values()
            for name in training_set.fill
        )
    )
    subsets = list(
        dict.fromkeys(
            subset
            for training_set in training_sets.values()
            for subset in training_set.parts
        )
    )
    selections = [
        _BlockSelection(
            {*map(subsets.index, training_subsets)},
            [*map(columns.index, fill_values)],
            np.array([*fill_values.values()]),
        )
        for fill_values, training_subsets in training_sets.values()
    ]
    training_df = df.filter(F.col(by).isin(subsets)) if by else df
    subset_idx = F.array_position(F.lit(subsets), F.col(by)) - 1 if by else F.lit(0)
    with cached(pack_blocks(training_df, subset_idx, columns)) as blocks_df:
        problems = _build_training_problems(blocks_df, selections, settings)
        _warm_start(blocks_df, problems)
        _minimize(blocks_df, problems)

    models = {}
    for (name, (fill_values, _)), problem in zip(training_sets.items(), problems):
        for setting, optimizer in zip(settings, problem.searches):
            *coefficients, intercept = optimizer.point.tolist()
            terms = map(
                Term,
                fill_values,
                fill_values.values(),
                problem.means.tolist(),
                problem.scales.tolist(),
                coefficients,
            )
            models[name, setting] = ChurnModel(tuple(terms), intercept)
    return models


class _BlockSelection(NamedTuple):
    """A training set's subset and feature indices in the packed blocks, with its imputation values."""

    part_nos: set[int]
    lines: list[int]
    fills: np.ndarray


@dataclass
class _OptimizerState:
    """Newton optimizer state for one model. ``point`` holds the coefficients followed by the intercept."""

    label_weights: np.ndarray
    point: np.ndarray
    step: np.ndarray | None = None
    objective: float = np.inf
    converged: bool = False

    def sums(self, design: np.ndarray, label: int) -> np.ndarray:
        """Return one block's weighted loss, gradient and Hessian at ``point`` as a flat vector."""
        sign = 1.0 if label else -1.0
        losses = np.logaddexp(0.0, -sign * (self.point @ design))
        error_probs = -np.expm1(-losses)
        hessian = (design * (error_probs * (1 - error_probs))) @ design.T
        return self.label_weights[label] * np.concatenate(
            [[losses.sum()], -sign * (design @ error_probs), hessian.ravel()]
        )

    def advance(self, sums: np.ndarray) -> None:
        """Take a Newton step using the sums over all blocks, or halve the last step if the objective increased."""
        n_params = len(self.point)
        penalty_mask = np.append(np.ones(n_params - 1), 0.0)
        objective = sums[0] + penalty_mask @ self.point**2 / 2
        if objective <= self.objective * (1 + 1e-10):
            gradient = sums[1 : n_params + 1] + penalty_mask * self.point
            hessian = sums[n_params + 1 :].reshape(n_params, n_params) + np.diag(
                penalty_mask
            )
            self.objective, self.step = objective, -np.linalg.solve(hessian, gradient)
            self.point = self.point + self.step
            self.converged = np.abs(self.step).max() < STEP_TOLERANCE
        elif self.step is None:
            raise ValueError("The training rows hold numbers that are not finite")
        else:
            self.step = self.step / 2
            self.point = self.point - self.step


class _TrainingProblem(NamedTuple):
    """A training set with its scaling parameters and one optimizer per setting."""

    selection: _BlockSelection
    means: np.ndarray
    scales: np.ndarray
    searches: list[_OptimizerState]
    counts: LabelCounts


def _build_training_problems(
    blocks_df: DataFrame,
    selections: list[_BlockSelection],
    settings: Sequence[FitSettings],
) -> list[_TrainingProblem]:
    """Compute each training set's label counts and feature statistics in one pass, and initialize its optimizers."""

    def compute_block_sums(
        subset_idx: int, label: int, values: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        for problem_idx, (subset_indices, feature_indices, fill_values) in enumerate(
            selections
        ):
            if subset_idx in subset_indices:
                # Centering on the fill value maps missing values to 0 and avoids catastrophic cancellation in the variance.
                offsets = np.nan_to_num(values[feature_indices] - fill_values[:, None])
                label_counts = np.eye(2)[label] * values.shape[1]
                yield problem_idx, np.concatenate(
                    [label_counts, offsets.sum(axis=1), np.square(offsets).sum(axis=1)]
                )

    sums = sum_over_blocks(blocks_df, compute_block_sums)
    problems = []
    for problem_idx, selection in enumerate(selections):
        label_counts = (
            LabelCounts(*map(int, sums[problem_idx][:2]))
            if problem_idx in sums
            else LabelCounts(0, 0)
        )
        class_weights = np.array(label_counts.balanced_weights())
        mean, mean_square = sums[problem_idx][2:].reshape(2, -1) / sum(label_counts)
        variance = mean_square - mean**2
        scales = np.sqrt(np.where(variance > 1e-12 * mean_square, variance, 1.0))
        optimizers = [
            _OptimizerState(
                setting.c * (class_weights if setting.balanced else np.ones(2)),
                np.zeros(len(scales) + 1),
            )
            for setting in settings
        ]
        problems.append(
            _TrainingProblem(
                selection, selection.fills + mean, scales, optimizers, label_counts
            )
        )
    return problems


def _warm_start(blocks_df: DataFrame, problems: list[_TrainingProblem]) -> None:
    """Initialize each optimizer from a fit on a sample. This saves full passes without changing the optimum."""
    min_label_counts = np.min([problem.counts for problem in problems], axis=0)
    strides = np.maximum(2 * min_label_counts // WARM_UP_ROWS, 1)
    if strides.max() < MIN_WARM_UP_STRIDE:
        return
    sample_problems = [
        problem._replace(
            searches=[
                _OptimizerState(optimizer.label_weights * strides, optimizer.point)
                for optimizer in problem.searches
            ]
        )
        for problem in problems
    ]
    n_partitions = blocks_df.sparkSession.sparkContext.defaultParallelism
    with cached(
        thin_blocks(blocks_df, strides.tolist()).repartition(n_partitions)
    ) as sample_df:
        _minimize(sample_df, sample_problems)
    for problem, sample_problem in zip(problems, sample_problems):
        for optimizer, sample_optimizer in zip(
            problem.searches, sample_problem.searches
        ):
            optimizer.point = sample_optimizer.point


def _minimize(blocks_df: DataFrame, problems: list[_TrainingProblem]) -> None:
    """Run all optimizers to convergence, sharing one pass over the data per iteration."""
    optimizers = [optimizer for problem in problems for optimizer in problem.searches]

    def compute_block_sums(
        subset_idx: int, label: int, values: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        for problem_idx, (selection, means, scales, problem_optimizers, _) in enumerate(
            problems
        ):
            if subset_idx in selection.part_nos:
                design = design_matrix(
                    values[selection.lines], selection.fills, means, scales
                )
                for optimizer_idx, optimizer in enumerate(
                    problem_optimizers, problem_idx * len(problem_optimizers)
                ):
                    if not optimizer.converged:
                        yield optimizer_idx, optimizer.sums(design, label)

    for _ in range(MAX_PASSES):
        for optimizer_idx, sums in sum_over_blocks(
            blocks_df, compute_block_sums
        ).items():
            optimizers[optimizer_idx].advance(sums)
        if all(optimizer.converged for optimizer in optimizers):
            return
    raise RuntimeError(f"The logistic fit did not converge in {MAX_PASSES} passes")
