"""Cumulative offsets over randomly ordered rows, for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnspark.session import get_parallelism

_RANGES_PER_TASK = 4


def with_offsets(
    df: DataFrame, length: Column, *, by: str, draw: Column, ties: Sequence[Column]
) -> DataFrame:
    """Add ``_offset``, the sum of ``length`` over all preceding rows in the same group.

    Rows are ordered by ``draw``, a 64-bit hash, then by ``ties``. The grouping key ``by`` must not be null. Each
    group is range-partitioned on the leading hash bits into a few equal ranges per task, so even a skewed group is
    sorted across the whole cluster. The range count does not affect results. ``df`` is read twice and shuffled once.
    """
    range_bits = (_RANGES_PER_TASK * get_parallelism(df.sparkSession) - 1).bit_length()
    bucketed = df.withColumns(
        {"_draw": draw, "_range": F.shiftright(draw, 64 - range_bits)}
    )
    group_window = Window.partitionBy(by).orderBy("_range")
    range_offsets = (
        bucketed.groupBy(by, "_range")
        .agg(F.sum(length).alias("_total"))
        .select(
            by,
            "_range",
            (F.sum("_total").over(group_window) - F.col("_total")).alias("_start"),
        )
    )
    cumsum_window = (
        Window.partitionBy(by, "_range")
        .orderBy("_draw", *ties)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        bucketed.join(range_offsets.hint("merge"), [by, "_range"])
        .withColumn(
            "_offset", F.col("_start") + F.sum(length).over(cumsum_window) - length
        )
        .select(*df.columns, "_offset")
    )
