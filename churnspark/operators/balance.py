"""Label counts, class weights and oversampling targets for handling class imbalance."""

import math
from collections.abc import Hashable
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnspark.workspace import collect_bounded

# Target ratio of minority to majority class size after oversampling.
OVERSAMPLING_RATIO = 0.7
MAX_GROUPS = 10_000


class LabelCounts(NamedTuple):
    """Row counts per class, indexable by label."""

    active: int
    churned: int

    @property
    def minority(self) -> int:
        """The minority class label, or 1 on a tie."""
        return int(self.churned <= self.active)

    def balanced_weights(self) -> tuple[float, float]:
        """Return class weights that give each class half of the total weight."""
        if 0 in self:
            raise ValueError(f"There are no training rows with churn {self.index(0)}")
        return sum(self) / (2 * self.active), sum(self) / (2 * self.churned)

    def shortfall(self, ratio: float = OVERSAMPLING_RATIO) -> int:
        """Return the number of extra minority rows needed to reach ``ratio`` times the majority count."""
        return max(0, math.floor(ratio * max(self) - min(self)))

    def oversampled(self, ratio: float = OVERSAMPLING_RATIO) -> Self:
        """Return the label counts after oversampling the minority class."""
        return self._replace(
            **{self._fields[self.minority]: min(self) + self.shortfall(ratio)}
        )


def label_count_aggregates() -> list[Column]:
    """Return aggregate expressions that count the rows with churn 0 and churn 1."""
    return [
        F.expr("count_if(churn = 0) AS active"),
        F.expr("count_if(churn = 1) AS churned"),
    ]


def count_labels(df: DataFrame) -> LabelCounts:
    """Count the rows per label."""
    return LabelCounts(*df.agg(*label_count_aggregates()).first())


def count_labels_by(df: DataFrame, group_col: str) -> dict[Hashable, LabelCounts]:
    """Count the rows per label for each value of the low-cardinality column ``group_col``."""
    counts = df.groupBy(group_col).agg(*label_count_aggregates())
    return {
        group: LabelCounts(*values)
        for group, *values in collect_bounded(counts, MAX_GROUPS, "groups")
    }
