"""Estimate the accuracy of labeling rules from their votes, without ground truth (Dawid and Skene, 1979).

Each document has a latent label, good or bad. A rule that does not abstain has a separate accuracy for each class,
and rules are assumed conditionally independent given the label. Expectation-maximization (EM) alternates between
estimating each document's posterior and the rule accuracies. Documents with the same vote pattern are
interchangeable, so a single aggregation over the corpus provides the sufficient statistics for all iterations.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnspark.workspace import collect_bounded

GOOD, ABSTAIN, BAD = 1, 0, -1
MAX_RULES = 12

# Parameter priors and their strength, expressed as a pseudocount of documents.
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_ON_GOOD = 0.98
_PRIOR_ON_BAD = 0.35
_PRIOR_PSEUDOCOUNT = 20
# Rules are never fully independent, so clip estimates to at least this far from 0 and 1.
_MIN_ERROR_RATE = 0.01
_MAX_ITERATIONS, _TOLERANCE = 200, 1e-7

Votes = tuple[int, ...]


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents and each rule's per-class accuracy, excluding abstentions."""

    good_share: float
    accuracy_on_good: tuple[float, ...]
    accuracy_on_bad: tuple[float, ...]

    @property
    def prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def evidence(self) -> list[dict[int, float]]:
        """Return, for each rule, the log-likelihood ratio (good versus bad) of each possible vote."""
        return [
            {
                GOOD: math.log(sensitivity / (1 - specificity)),
                ABSTAIN: 0.0,
                BAD: math.log((1 - sensitivity) / specificity),
            }
            for sensitivity, specificity in zip(
                self.accuracy_on_good, self.accuracy_on_bad
            )
        ]

    def posterior(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its array of votes."""
        log_odds = F.lit(self.prior_log_odds)
        for rule, weights in enumerate(self.evidence()):
            log_odds += (
                F.when(votes[rule] == GOOD, weights[GOOD])
                .when(votes[rule] == BAD, weights[BAD])
                .otherwise(0.0)
            )
        return 1 / (1 + F.exp(-log_odds))


def fit_label_model(df: DataFrame, votes: Column, n_rules: int) -> LabelModel:
    """Fit the model to the ``votes`` array column of ``df``. Empty input returns the prior.

    Only the count of each vote pattern is collected to the driver, and there are at most ``3 ** n_rules`` patterns.
    """
    if not 0 < n_rules <= MAX_RULES:
        raise ValueError(f"Expected 1 to {MAX_RULES} rules, not {n_rules}")
    count_rows = collect_bounded(
        df.groupBy(votes.alias("votes")).count(), 3**n_rules, "patterns of votes"
    )
    pattern_counts = sorted((tuple(pattern), count) for pattern, count in count_rows)

    model = LabelModel(
        _PRIOR_GOOD_SHARE, (_PRIOR_ON_GOOD,) * n_rules, (_PRIOR_ON_BAD,) * n_rules
    )
    for _ in range(_MAX_ITERATIONS):
        previous = model
        model = _m_step(_e_step(model, pattern_counts), n_rules)
        if (
            math.dist(_flatten_parameters(previous), _flatten_parameters(model))
            < _TOLERANCE
        ):
            break
    return model


def _flatten_parameters(model: LabelModel) -> tuple[float, ...]:
    return model.good_share, *model.accuracy_on_good, *model.accuracy_on_bad


def _e_step(
    model: LabelModel, pattern_counts: Sequence[tuple[Votes, int]]
) -> list[tuple[Votes, float, float]]:
    """Return each vote pattern with its expected counts of good and bad documents."""
    rule_weights = model.evidence()
    expected_counts = []
    for votes, count in pattern_counts:
        log_odds = model.prior_log_odds + sum(
            weights[vote] for weights, vote in zip(rule_weights, votes)
        )
        n_good = count / (1 + math.exp(-log_odds))
        expected_counts.append((votes, n_good, count - n_good))
    return expected_counts


def _m_step(
    expected_counts: Sequence[tuple[Votes, float, float]], n_rules: int
) -> LabelModel:
    def estimate_rate(successes: float, failures: float, prior: float) -> float:
        smoothed = (successes + prior * _PRIOR_PSEUDOCOUNT) / (
            successes + failures + _PRIOR_PSEUDOCOUNT
        )
        return min(max(smoothed, _MIN_ERROR_RATE), 1 - _MIN_ERROR_RATE)

    sensitivities, specificities = [], []
    for rule in range(n_rules):
        good_by_vote = dict.fromkeys((GOOD, ABSTAIN, BAD), 0.0)
        bad_by_vote = dict.fromkeys((GOOD, ABSTAIN, BAD), 0.0)
        for votes, good, bad in expected_counts:
            good_by_vote[votes[rule]] += good
            bad_by_vote[votes[rule]] += bad
        sensitivities.append(
            estimate_rate(good_by_vote[GOOD], good_by_vote[BAD], _PRIOR_ON_GOOD)
        )
        # Clamp at chance level so that a worse-than-chance rule is ignored rather than inverted.
        specificities.append(
            max(
                estimate_rate(bad_by_vote[BAD], bad_by_vote[GOOD], _PRIOR_ON_BAD),
                1 - sensitivities[-1],
            )
        )

    n_good = sum(good for _, good, _ in expected_counts)
    n_bad = sum(bad for _, _, bad in expected_counts)
    return LabelModel(
        estimate_rate(n_good, n_bad, _PRIOR_GOOD_SHARE),
        tuple(sensitivities),
        tuple(specificities),
    )
