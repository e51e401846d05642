"""Quality filtering by weak supervision.

Each rule labels a document good or bad, or abstains. Rule accuracies are estimated from the corpus, and each
document is scored by its posterior probability of being good, so a single unreliable vote does not filter it out.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnspark.llm.columns import PassthroughColumns
from churnspark.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel, fit_label_model
from churnspark.llm.quality_signals import with_quality_signals
from churnspark.workspace import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


class QualityRule(NamedTuple):
    """A labeling function with two SQL predicates over document columns and signals. Abstains if neither holds."""

    name: str
    good_if: str
    bad_if: str

    def vote(self) -> Column:
        return (
            F.when(F.expr(self.bad_if), BAD)
            .when(F.expr(self.good_if), GOOD)
            .otherwise(ABSTAIN)
        )


DEFAULT_RULES = (
    QualityRule("symbols", "n_symbols < 0.02 * n_words", "n_symbols > 0.1 * n_words"),
    QualityRule(
        "letterless_words",
        "n_letterless_words < 0.1 * n_words",
        "n_letterless_words > 0.2 * n_words",
    ),
    QualityRule(
        "non_letters",
        "n_non_letters < 0.08 * word_chars",
        "n_non_letters > 0.25 * word_chars",
    ),
    QualityRule(
        "capitals", "n_capitals < 0.1 * word_chars", "n_capitals > 0.4 * word_chars"
    ),
    QualityRule(
        "stop_words", "n_stop_words > 0.1 * n_words", "n_stop_words < 0.03 * n_words"
    ),
    QualityRule(
        "sentences",
        "n_sentence_ends > 0.03 * n_words",
        "n_sentence_ends < 0.005 * n_words",
    ),
    QualityRule(
        "repeated_lines", "n_dup_lines < 0.1 * n_lines", "n_dup_lines > 0.4 * n_lines"
    ),
    QualityRule(
        "repeated_phrases",
        "n_repeat_words < 0.2 * n_words",
        "n_repeat_words > 0.4 * n_words",
    ),
    QualityRule(
        "word_length",
        "try_divide(word_chars, n_words) BETWEEN 4 AND 7",
        "try_divide(word_chars, n_words) NOT BETWEEN 3 AND 10",
    ),
)


class QualityAssessment(NamedTuple):
    """Scored documents and the fitted label model, whose accuracies are in rule order."""

    docs: DataFrame
    model: LabelModel


def assess_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    *,
    threshold: float = 0.5,
    keep_text: bool = True
) -> QualityAssessment:
    """Score the quality of each document. Text is read once and never shuffled.

    Input columns are preserved (``text`` only if ``keep_text`` is set). The counts from ``with_quality_signals``
    and the following columns are appended, replacing any input columns of the same name:

    ``votes``: one per rule; 1 for good, -1 for bad, 0 for abstain.
    ``quality``: the posterior probability that the document is good.
    ``base_failed``: true if it has fewer than 50 words or over half its words are repeats. Overrides the votes.
    ``kept``: true if ``base_failed`` is false and ``quality`` is at least ``threshold``.

    Null and empty texts fail, with every rule abstaining. Duplicate rows each contribute to the fit and are each
    scored. Empty input gives no rows and the prior model.
    """
    signals = with_quality_signals(docs)
    materialized = materialize(signals if keep_text else signals.drop("text"))
    votes = F.array(*[rule.vote() for rule in rules])
    model = fit_label_model(materialized, votes, len(rules))

    passthrough = PassthroughColumns(materialized.withColumn("votes", votes))
    n_words = passthrough["n_words"]
    n_repeat_words = passthrough["n_repeat_words"]
    scored = passthrough.rows.withColumns(
        {
            "quality": model.posterior(passthrough["votes"]),
            "base_failed": (n_words < MIN_WORDS)
            | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words),
        }
    ).withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold))
    return QualityAssessment(
        passthrough.restore(scored, ["quality", "base_failed", "kept"]), model
    )


def drop_low_quality(docs: DataFrame, *, threshold: float = 0.5) -> DataFrame:
    """Return the rows that pass ``assess_quality`` with the default rules, with all columns unchanged."""
    passthrough = PassthroughColumns(docs)
    scored = assess_quality(
        passthrough.rows.withColumnRenamed(passthrough.alias("text"), "text"),
        threshold=threshold,
    ).docs
    return passthrough.restore(
        scored.filter("kept").withColumnRenamed("text", passthrough.alias("text")), []
    )
