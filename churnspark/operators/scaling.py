"""Feature standardization using the mean and population standard deviation of the training data."""

from collections.abc import Sequence
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnspark.functions.sql_text import double_literal, quoted
from churnspark.schema import FEATURES


class Scaler(NamedTuple):
    """A fitted standard scaler with the mean and scale of each column."""

    features: tuple[str, ...]
    means: tuple[float, ...]
    scales: tuple[float, ...]

    @classmethod
    def from_moments(
        cls, columns: Sequence[str], mean_scale_pairs: Sequence[Sequence[float | None]]
    ) -> Self:
        """Build a scaler from the result of the ``moments`` aggregate."""
        means, scales = zip(*mean_scale_pairs)
        if None in means:
            raise ValueError("There are no training rows to fit a scaler on")
        return cls(tuple(columns), means, scales)

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace each column with ``(value - mean) / scale``."""
        scaled_cols = {
            name: F.expr(
                f"({quoted(name)} - {double_literal(mean)}) / {double_literal(scale)}"
            )
            for name, mean, scale in zip(*self)
        }
        return df.withColumns(scaled_cols)


def fit_scaler(df: DataFrame, columns: Sequence[str] = FEATURES) -> Scaler:
    """Fit a scaler in a single pass. Missing values should already be imputed."""
    return Scaler.from_moments(columns, df.agg(moments(columns)).first()[0])


def moments(columns: Sequence[str]) -> Column:
    """Build an aggregate of each column's mean and scale. A constant column gets scale 1 and scales to exactly 0."""
    mean_scale_exprs = (
        f"IF(min({name}) = max({name}), array(min({name}), 1D), array(avg({name}), stddev_pop({name})))"
        for name in map(quoted, columns)
    )
    return F.expr(f"array({', '.join(mean_scale_exprs)})")
