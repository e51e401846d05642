"""Loaders for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from churnspark.sources import files
from churnspark.sources.tables import table_path

# A single file up to this size is usually one row group, which Spark cannot split across tasks.
_ONE_ROW_GROUP_BYTES = 128 << 20
_MIN_BYTES_PER_TASK = 1 << 20


def load_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``documents``, ``pages`` or ``labels``. Repartition a single small file, since text processing is expensive."""
    path = table_path(data_dir, table)
    df = spark.read.parquet(path)
    if (
        not files.is_file(spark, path)
        or (size_bytes := files.get_size_in_bytes(spark, path)) > _ONE_ROW_GROUP_BYTES
    ):
        return df
    n_partitions = min(
        size_bytes // _MIN_BYTES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    # Sort within partitions so that row order is deterministic across task retries.
    return (
        df.repartition(n_partitions).sortWithinPartitions(*df.columns[:2])
        if n_partitions > 1
        else df
    )


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ``documents`` table, with columns ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return load_corpus_table(spark, data_dir, "documents")
