"""Lag, mean and slope features for a short time series stored in wide format.

Series values are passed as SQL expressions, oldest first. Nulls represent missing values.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnspark.functions.sql_text import double_literal


def trend_names(source: str) -> tuple[str, str, str]:
    """Return the lag, mean and slope feature names for the ``source`` column."""
    return f"{source}_lag_1m", f"{source}_mean_prev_3m", f"{source}_slope_3m"


def trend_features(
    source: str, values: Sequence[str], slope_min_values: int | None = None
) -> dict[str, Column]:
    """Build the lag, mean and slope expressions for ``source``, keyed by feature name."""
    trends = (
        F.expr(values[-1]),
        series_mean(values),
        series_slope(values, slope_min_values),
    )
    return dict(zip(trend_names(source), trends))


def series_count(values: Sequence[str]) -> Column:
    """Count the non-null values."""
    return F.expr(_count_non_null(values))


def series_mean(values: Sequence[str]) -> Column:
    """Return the mean of the non-null values, or null if there are none."""
    return F.expr(f"try_divide({_sum_non_null(values)}, {_count_non_null(values)})")


def series_slope(values: Sequence[str], min_values: int | None = None) -> Column:
    """Compute the least-squares slope of the values against their position in the series.

    Nulls are skipped without shifting the other positions. The slope is null with fewer than ``min_values``
    non-null values. By default, all values are required.
    """
    n_required = len(values) if min_values is None else min_values
    if not 2 <= n_required <= len(values):
        raise ValueError(
            f"A slope over {len(values)} rows needs from 2 to {len(values)} values, not {n_required}"
        )
    positions = [i - (len(values) - 1) / 2 for i in range(len(values))]
    products = [f"{double_literal(x)} * {value}" for x, value in zip(positions, values)]
    if n_required == len(values):
        # Centred positions sum to zero, and any null propagates. For three values this is (newest - oldest) / 2.
        return F.expr(
            f"({' + '.join(products)}) / {double_literal(sum(x**2 for x in positions))}"
        )

    n = _count_non_null(values)
    sum_x = _sum_where_not_null(values, [double_literal(x) for x in positions])
    sum_xx = _sum_where_not_null(values, [double_literal(x**2) for x in positions])
    slope = f"({n} * {_sum_non_null(products)} - {sum_x} * {_sum_non_null(values)}) / ({n} * {sum_xx} - {sum_x} * {sum_x})"
    return F.expr(f"CASE WHEN {n} >= {n_required} THEN {slope} END")


def _sum_non_null(values: Sequence[str]) -> str:
    return "(" + " + ".join(f"coalesce({value}, 0D)" for value in values) + ")"


def _count_non_null(values: Sequence[str]) -> str:
    return _sum_where_not_null(values, ["1"] * len(values))


def _sum_where_not_null(values: Sequence[str], terms: Sequence[str]) -> str:
    return (
        "("
        + " + ".join(
            f"IF({value} IS NULL, 0, {term})" for value, term in zip(values, terms)
        )
        + ")"
    )
