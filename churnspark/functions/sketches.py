"""Helpers for aggregations that build one sketch per task."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NUM_SALT_BUCKETS = 256


def merge_salt() -> Column:
    """Return a salt key for two-stage aggregation, so no single task merges the sketches of all input partitions."""
    return F.pmod(F.spark_partition_id(), F.lit(NUM_SALT_BUCKETS)).alias("merge_group")
