"""Median imputation of missing feature values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from churnspark.model import FillValues
from churnspark.operators.quantiles import compute_column_medians
from churnspark.schema import FEATURES, require_columns


def exact_medians(
    df: DataFrame,
    columns: Sequence[str] = FEATURES,
    *,
    by: str | None = None,
    fallback: Mapping[str, float] | None = None,
    skip_incomplete: bool = False,
) -> FillValues:
    """Compute each column's exact median, overall or grouped by the low-cardinality column ``by``.

    A column that is entirely missing in a group uses its ``fallback`` value. Without a fallback, this raises
    ``ValueError``, or omits the group if ``skip_incomplete`` is set.
    """
    require_columns(df, columns, "The feature table")
    medians_by_group = {}
    for group, column_stats in compute_column_medians(df, columns, by).items():
        medians = {name: stats.median for name, stats in column_stats.items()}
        empty_columns = [name for name, median in medians.items() if median is None]
        if fallback is not None or not empty_columns:
            medians_by_group[group] = medians | {
                name: fallback[name] for name in empty_columns
            }
        elif not skip_incomplete:
            scope = f" with {by} {group}" if by else ""
            raise ValueError(
                f"No median can fill a feature that is missing in every row{scope}: {', '.join(empty_columns)}"
            )
    return FillValues(tuple(columns), medians_by_group, by)


def impute_medians(
    df: DataFrame, columns: Sequence[str] = FEATURES, by: str | None = None
) -> DataFrame:
    """Impute missing values with each column's exact median. ``df`` is scanned twice."""
    return exact_medians(df, columns, by=by).fill(df)
