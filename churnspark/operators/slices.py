"""Skew-tolerant window operations for groups of any size.

A window partitioned by customer puts each customer into one task, which fails when a reseller holds a third
of the table. This module splits oversized groups into slices, contiguous ranges of the sort order that are
processed in parallel. Small groups are not split and incur almost no overhead.

Slice boundaries come from a bounded sample, as in Spark's own range partitioning. Sampling affects only the
partitioning: every row is processed, and results do not depend on the sample.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType

from churnspark.sources.files import estimate_source_row_count
from churnspark.workspace import collect_bounded, create_local_dataframe

MAX_SLICES = 65_536
SAMPLES_PER_SLICE = 32
# Truncate strings in boundary keys so that free-text sort columns do not bloat the sample or the query plan.
BOUNDARY_PREFIX_LENGTH = 64

# Up to this many rows, computing running totals in a single task is faster than finding slice boundaries.
UNSLICED_ROWS_SETTING = "spark.churnspark.slices.maxUncutRows"
DEFAULT_UNSLICED_ROWS = 20_000

_SLICE_COLUMN = "_slice"


class _SliceBoundaries(NamedTuple):
    """Boundaries for the large groups matching ``applies``. ``marks`` holds sorted, JSON-encoded ``key`` values."""

    applies: Column
    key: Column
    key_type: DataType
    marks: list[str]

    def count_passed(self, df: DataFrame, name: str) -> DataFrame:
        """Add column ``name`` with the number of boundary marks at or before each row, or 0 in unsliced groups.

        Uses a binary search with one projection per step to stay within whole-stage codegen. Each step embeds
        only the marks that it can probe.
        """
        df = df.withColumns({"_key": F.when(self.applies, self.key), name: F.lit(0)})
        for power in reversed(range(len(self.marks).bit_length())):
            stride = 2**power
            probes = F.lit(f"[{','.join(self.marks[stride - 1 :: 2 * stride])}]")
            probe = F.get(
                F.from_json(probes, ArrayType(self.key_type)),
                F.shiftright(name, power + 1),
            )
            df = df.withColumn(
                name, F.col(name) + F.when(F.col("_key") >= probe, stride).otherwise(0)
            )
        return df.drop("_key")


def slice_count(n_rows: int) -> int:
    """Return the target number of slices: about 100 for a million rows, and 4,000 for a billion.

    Square-root scaling makes both the slices and the sample a smaller fraction of the table as it grows.
    """
    return min(math.isqrt(n_rows) // 8, MAX_SLICES)


def sample_for_slicing(
    df: DataFrame, samples_per_slice: int = SAMPLES_PER_SLICE
) -> DataFrame:
    """Sample about ``samples_per_slice`` rows for each slice of ``df``."""
    n_rows = _estimate_row_count(df)
    return df.sample(
        min(1.0, samples_per_slice * slice_count(n_rows) / max(n_rows, 1)), seed=0
    )


def get_lag_column_names(column: str, n_lags: int) -> list[str]:
    """Return the names of the lag columns that ``with_lag_values`` adds for ``column``, oldest first."""
    return [f"_{column}_{lag}_back" for lag in range(n_lags, 0, -1)]


def with_lag_values(
    df: DataFrame,
    columns: Sequence[str],
    n_lags: int,
    *,
    by: str,
    order: Sequence[str],
    small_groups: bool = False,
    derive: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add the values of ``columns`` from the previous ``n_lags`` rows of each group, using a single shuffle.

    ``order`` must be unique within a group. Rows just before each boundary are replicated to the next slice to
    supply its lag values, then dropped. Set ``small_groups`` to skip skew detection when group size has a known
    bound. ``derive`` adds row-level derived columns, which may be listed in ``columns``. It runs after the
    shuffle so that those columns are not shuffled.
    """
    if n_lags < 1:
        raise ValueError(
            f"The number of previous rows must be at least 1, not {n_lags}"
        )

    def add_lags(source_df: DataFrame, *keys: str) -> DataFrame:
        if derive:
            source_df = derive(source_df.repartition(*keys))
        window = Window.partitionBy(*keys).orderBy(*order)
        return source_df.withColumns(
            {
                name: F.lag(column, n_lags - i).over(window)
                for column in columns
                for i, name in enumerate(get_lag_column_names(column, n_lags))
            }
        )

    boundaries = (
        None if small_groups else _find_slice_boundaries(df, by, order, overlap=n_lags)
    )
    if boundaries is None:
        return add_lags(df, by)

    # Marks alternate between overlap starts and slice boundaries, so an odd count means the row is in an overlap.
    sliced_df = (
        boundaries.count_passed(df, "_marks")
        .selectExpr(
            "*", "explode(IF(_marks & 1 = 1, array(0, 1), array(0))) AS _borrowed"
        )
        .selectExpr(
            "* EXCEPT (_marks)", f"shiftright(_marks, 1) + _borrowed AS {_SLICE_COLUMN}"
        )
    )
    return (
        add_lags(sliced_df, by, _SLICE_COLUMN)
        .filter("_borrowed = 0")
        .drop("_borrowed", _SLICE_COLUMN)
    )


def with_circular_lag(
    df: DataFrame, column: str, name: str, *, order: Sequence[str]
) -> DataFrame:
    """Add ``name`` as the lag of ``column``, which must be non-null. The first row gets the last row's value."""
    (lag_col,) = get_lag_column_names(column, 1)
    last_value = df.orderBy(*map(F.desc, order)).limit(1).select(column).scalar()
    lagged_df = with_lag_values(
        df.withColumn("_ring", F.lit(0)), [column], 1, by="_ring", order=order
    )
    return lagged_df.withColumn(name, F.coalesce(lag_col, last_value)).drop(
        "_ring", lag_col
    )


def with_running_totals(
    df: DataFrame,
    counts: Mapping[str, Column],
    *,
    order: Sequence[Column | str],
    by: str | None = None,
) -> DataFrame:
    """Add a per-group cumulative sum, including the current row, for each named expression in ``counts``.

    Without ``by`` the whole table is one group. ``order`` is ascending and must be unique within a group.
    ``df`` is scanned several times, so it should be materialized or cheap to recompute.
    """
    group_cols = [by] if by else []

    def add_totals(source_df: DataFrame, *keys: str) -> DataFrame:
        running_window = (
            Window.partitionBy(*keys)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return source_df.withColumns(
            {name: F.sum(count).over(running_window) for name, count in counts.items()}
        )

    is_small = _estimate_row_count(df) <= int(
        df.sparkSession.conf.get(UNSLICED_ROWS_SETTING, str(DEFAULT_UNSLICED_ROWS))
    )
    boundaries = None if is_small else _find_slice_boundaries(df, by, order)
    if boundaries is None:
        # No group is larger than one slice.
        return add_totals(df, *group_cols)

    sliced_df = boundaries.count_passed(df, _SLICE_COLUMN)
    offsets_df = _compute_slice_offsets(
        sliced_df.filter(boundaries.applies), counts, group_cols
    )
    return (
        add_totals(sliced_df, *group_cols, _SLICE_COLUMN)
        .join(F.broadcast(offsets_df), [*group_cols, _SLICE_COLUMN], "left")
        .select(
            *df.columns,
            *[
                F.expr(f"{name} + coalesce(_{name}_before, 0) AS {name}")
                for name in counts
            ],
        )
    )


def with_global_row_number(
    df: DataFrame, order: Sequence[Column | str], name: str = "position"
) -> DataFrame:
    """Add consecutive row numbers starting at 1, ascending by ``order``."""
    return with_running_totals(df, {name: F.lit(1)}, order=order)


def get_top_n_per_group(
    df: DataFrame,
    n: int,
    *,
    by: Sequence[Column | str],
    order: Sequence[Column | str],
    rank: str | None = None,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in the ``rank`` column if given.

    Spark also applies the window group limit before the shuffle, so a skewed group shuffles only ``n`` rows per task.
    """
    rank_col = rank or "_place"
    ranked_df = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    )
    return ranked_df.filter(F.col(rank_col) <= n).drop("_place")


def _estimate_row_count(df: DataFrame) -> int:
    """Estimate the row count of the Parquet sources of ``df`` from a few footers, falling back to ``count()``."""
    return estimate_source_row_count(df) or df.count()


def _build_boundary_key(
    df: DataFrame, by: str | None, order: Sequence[Column | str]
) -> Column:
    """Build an order-preserving struct of the group and sort keys, ending with a prefix of the first long string."""
    sort_cols = [
        F.col(sort_col) if isinstance(sort_col, str) else sort_col for sort_col in order
    ]
    fields = [F.col(by) if by else F.lit(0)]
    not_truncated = F.lit(True)
    for sort_col, field in zip(sort_cols, df.select(*sort_cols).schema):
        is_string = isinstance(field.dataType, StringType)
        fields.append(
            F.when(
                not_truncated,
                (
                    F.substring(sort_col, 1, BOUNDARY_PREFIX_LENGTH)
                    if is_string
                    else sort_col
                ),
            )
        )
        if is_string:
            not_truncated &= (
                F.coalesce(F.length(sort_col), F.lit(0)) < BOUNDARY_PREFIX_LENGTH
            )
    return F.struct(*[field.alias(f"k{i}") for i, field in enumerate(fields)])


def _find_slice_boundaries(
    df: DataFrame, by: str | None, order: Sequence[Column | str], overlap: int = 0
) -> _SliceBoundaries | None:
    """Choose boundaries for the groups that exceed one slice, or return None if there are no such groups.

    With ``overlap``, each boundary is preceded by an extra mark that many sampled rows earlier. The sample is a
    subset of the input, so at least ``overlap`` rows lie between the mark and its boundary.
    """
    samples_per_slice = max(SAMPLES_PER_SLICE, 4 * overlap)
    key = _build_boundary_key(df, by, order)
    sample_df = (
        sample_for_slicing(df, samples_per_slice)
        .select(key["k0"].alias("grp"), key.alias("key"))
        .filter("grp IS NOT NULL")
    )

    ordered_window = Window.partitionBy("grp").orderBy("key")
    group_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_boundary = f"place % {samples_per_slice} = 0 AND place > 0"
    is_overlap_start = f"(place + {overlap}) % {samples_per_slice} = 0 AND place + {overlap} BETWEEN 1 AND n_keys - 1"
    marks_df = (
        sample_df.withColumn("before", F.lag("key").over(ordered_window))
        .filter("before IS DISTINCT FROM key")
        .withColumns(
            {
                "place": F.row_number().over(ordered_window) - 1,
                "n_keys": F.count("*").over(group_window),
            }
        )
        .filter(f"({is_boundary}) OR ({is_overlap_start})")
        .select("grp", "place", F.to_json("key").alias("mark"))
    )
    marks = sorted(collect_bounded(marks_df, 8 * MAX_SLICES, "cuts"))
    if not marks:
        return None
    in_sliced_group = (
        F.col(by).isin(sorted({row.grp for row in marks})) if by else F.lit(True)
    )
    return _SliceBoundaries(
        in_sliced_group,
        key,
        sample_df.schema["key"].dataType,
        [row.mark for row in marks],
    )


def _compute_slice_offsets(
    sliced_df: DataFrame, counts: Mapping[str, Column], group_cols: Sequence[str]
) -> DataFrame:
    """Return one row per slice with the totals of all preceding slices in its group."""
    sum_exprs = [
        F.coalesce(F.sum(count), F.lit(0)).alias(f"_{name}_before")
        for name, count in counts.items()
    ]
    totals_df = sliced_df.groupBy(_SLICE_COLUMN, *group_cols).agg(*sum_exprs)
    n_keys = 1 + len(group_cols)
    running_totals, records = {}, []
    for row in sorted(collect_bounded(totals_df, 16 * MAX_SLICES, "slices")):
        offsets = running_totals.get(row[1:n_keys], [0] * len(counts))
        records.append((*row[:n_keys], *offsets))
        running_totals[row[1:n_keys]] = [
            offset + slice_total for offset, slice_total in zip(offsets, row[n_keys:])
        ]
    return create_local_dataframe(sliced_df.sparkSession, records, totals_df.schema)
