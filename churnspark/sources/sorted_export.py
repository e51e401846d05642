"""Export a table as Parquet files that are globally sorted when read in file name order."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnspark.session import get_parallelism
from churnspark.sources.tables import write_table
from churnspark.workspace import collect_bounded, create_local_dataframe

# Spark pads part file numbers to five digits, so files beyond this limit would not sort correctly by name.
MAX_PARTITIONS = 100_000
MAX_FILES = 1_000_000


def write_sorted(df: DataFrame, order: Sequence[Column], path: str) -> DataFrame:
    """Write ``df`` sorted by ``order``, and return the written rows with a 1-based ``sort_position``.

    The position is the row's index within its file, offset by the row counts of the preceding files, so it needs
    no shuffle beyond the sort. If the last sort key is unique, a skewed group is split across many files.
    """
    spark = df.sparkSession
    sorted_df = df.repartitionByRange(
        min(get_parallelism(spark), MAX_PARTITIONS), *order
    ).sortWithinPartitions(*order)
    written_df = write_table(sorted_df, path).selectExpr(
        "*", "_metadata.file_name AS _file", "_metadata.row_index AS _place"
    )
    counts = dict(
        sorted(
            collect_bounded(
                written_df.groupBy("_file").count(), MAX_FILES, "exported files"
            )
        )
    )
    offsets_df = create_local_dataframe(
        spark,
        zip(counts, accumulate(counts.values(), initial=1)),
        "_file string, _start bigint",
    )
    return written_df.join(F.broadcast(offsets_df), "_file").selectExpr(
        "* EXCEPT (_file, _start, _place)", "_start + _place AS sort_position"
    )
