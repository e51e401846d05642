"""Exact, distributed order statistics for many columns at once.

Spark's ``median`` holds all distinct values of a column in a single task, and ``percentile_approx`` is not
exact. This module uses a histogram to find the bin that contains a target rank, then refines only that bin. Only
bin counts are shuffled. Two histogram passes are enough for millions of rows, and four for a trillion.
"""

from collections.abc import Callable, Hashable, Sequence
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnspark.functions.sql_text import present
from churnspark.workspace import create_local_dataframe

# Log-scale bins need no prior statistics: each is about 1.6% wider than the last, moving away from zero.
_INITIAL_BIN_SQL = "floor(signum(value) * log1p(abs(value)) * 64)"
MAX_BINS = 16_384
# Limit on the bins collected per pass. Refined histograms share this budget; too many groups raise an error.
MAX_FETCHED_BINS = 4_000_000


class RankedValues(NamedTuple):
    """Present and missing counts for one column in one group, and its values at the requested ranks."""

    n_present: int
    n_missing: int
    values: list[float]

    @property
    def median(self) -> float | None:
        """The median, assuming the ranks came from ``middle_ranks``."""
        return self.values[0] / 2 + self.values[1] / 2 if self.values else None


class _ValueRange(NamedTuple):
    """The range ``low`` to ``high`` of one column in one group, containing at most ``n_distinct`` distinct values."""

    grp: Hashable
    column_no: int
    low: float
    high: float
    n_distinct: int


def middle_ranks(n_values: int) -> list[int]:
    """Return the ranks of the two middle values. They are equal for an odd count."""
    return [(n_values + 1) // 2, n_values // 2 + 1]


def compute_column_medians(
    df: DataFrame, columns: Sequence[str], by: str | None = None
) -> dict[Hashable, dict[str, RankedValues]]:
    """Return each column's middle values per ``by`` group, or under the key None if ungrouped.

    ``by`` should have low cardinality. ``df`` is scanned once per histogram pass, so it should be materialized or
    cheap to recompute.
    """
    stats = compute_order_statistics(
        _unpivot_columns(df, columns, by).withColumn("n", F.lit(1)), middle_ranks
    )
    groups = dict.fromkeys(group for group, _ in stats)
    return {
        group if by else None: {
            name: stats[group, column_index]
            for column_index, name in enumerate(columns)
        }
        for group in groups
    }


def value_counts(
    df: DataFrame, columns: Sequence[str], by: str | None = None
) -> DataFrame:
    """Return value frequencies as ``grp``, ``column_no``, ``value`` and ``n``. Missing values appear as null."""
    return (
        _unpivot_columns(df, columns, by)
        .groupBy("grp", "column_no", "value")
        .agg(F.count("*").alias("n"))
    )


def compute_order_statistics(
    counts_df: DataFrame,
    rank_fn: Callable[[int], Sequence[int]],
    max_bins: int = MAX_BINS,
) -> dict[tuple[Hashable, int], RankedValues]:
    """Return the values at the ranks selected by ``rank_fn`` for each group and column index in ``counts_df``.

    ``rank_fn`` receives the number of non-missing values. Ranks are 1-based and ascending. A value may appear in
    multiple rows of ``counts_df``.
    """
    sizes, searches = {}, {}
    for key, bins in _compute_histograms(
        counts_df, ["grp", "column_no"], _INITIAL_BIN_SQL
    ).items():
        non_null_bins = bins.dropna()
        n_present = int(non_null_bins["n"].sum())
        sizes[key] = n_present, int(bins["n"].sum()) - n_present
        searches[key] = (
            [
                _find_bin_for_rank(key, non_null_bins, rank)
                for rank in rank_fn(n_present)
            ]
            if n_present
            else []
        )

    while ranges := list(
        {
            span
            for targets in searches.values()
            for span, _ in targets
            if span.low < span.high
        }
    ):
        refined = _split_ranges(
            counts_df,
            ranges,
            min(max_bins, max(MAX_FETCHED_BINS // len(ranges) - 1, 2)),
        )
        searches = {
            key: [
                (
                    _find_bin_for_rank(key, refined[span], rank)
                    if span in refined
                    else (span, rank)
                )
                for span, rank in targets
            ]
            for key, targets in searches.items()
        }
    return {
        key: RankedValues(*sizes[key], [span.low for span, _ in targets])
        for key, targets in searches.items()
    }


def _unpivot_columns(
    df: DataFrame, columns: Sequence[str], by: str | None
) -> DataFrame:
    unpivot_sql = (
        f"posexplode(array({', '.join(map(present, columns))})) AS (column_no, value)"
    )
    return df.selectExpr(f"{by or 0} AS grp", unpivot_sql)


def _find_bin_for_rank(
    key: tuple[Hashable, int], bins: pd.DataFrame, rank: int
) -> tuple[_ValueRange, int]:
    """Return the bin that contains ``rank`` and the relative rank within that bin."""
    cum_counts = bins["n"].to_numpy().cumsum()
    bin_index = int(cum_counts.searchsorted(rank))
    low, high, n_distinct = (
        bins[name].iat[bin_index].item() for name in ("low", "high", "n_distinct")
    )
    return _ValueRange(*key, low, high, n_distinct), rank - (
        int(cum_counts[bin_index - 1]) if bin_index else 0
    )


def _split_ranges(
    counts_df: DataFrame, ranges: Sequence[_ValueRange], max_bins: int
) -> dict[_ValueRange, pd.DataFrame]:
    """Build a histogram per range, with one bin per value if ``max_bins`` allows and equal-width bins otherwise."""
    group_type = counts_df.schema["grp"].dataType.simpleString()
    ranges_df = create_local_dataframe(
        counts_df.sparkSession,
        [(range_no, *span) for range_no, span in enumerate(ranges)],
        f"range_no int, grp {group_type}, column_no int, low double, high double, n_distinct bigint",
    )
    in_range_df = counts_df.join(F.broadcast(ranges_df), ["grp", "column_no"]).where(
        "value BETWEEN low AND high"
    )
    bin_sql = f"IF(n_distinct <= {max_bins}, value, floor((value - low) / (high - low) * {max_bins}))"
    return {
        ranges[range_no]: bins
        for (range_no,), bins in _compute_histograms(
            in_range_df, ["range_no"], bin_sql
        ).items()
    }


def _compute_histograms(
    counts_df: DataFrame, keys: Sequence[str], bin_sql: str
) -> dict[tuple, pd.DataFrame]:
    """Collect each key's non-empty bins in ascending order. The bin count does not grow with the row count."""
    agg_exprs = [
        "min(value) AS low",
        "max(value) AS high",
        "count(*) AS n_distinct",
        "sum(n) AS n",
    ]
    bins_df = counts_df.groupBy(*keys, F.expr(bin_sql).alias("bin")).agg(
        *map(F.expr, agg_exprs)
    )
    bins_pdf = (
        bins_df.drop("bin")
        .limit(MAX_FETCHED_BINS + 1)
        .toArrow()
        .to_pandas()
        .astype(dict.fromkeys(keys, object))
    )
    if len(bins_pdf) > MAX_FETCHED_BINS:
        raise ValueError("There are too many groups to find exact ranks for")
    return {
        tuple(bins.iloc[0][list(keys)]): bins
        for _, bins in bins_pdf.sort_values("low").groupby(list(keys))
    }
