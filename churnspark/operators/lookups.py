"""Broadcast and salted lookup joins for data with skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnspark.operators.slices import (
    MAX_SLICES,
    SAMPLES_PER_SLICE,
    sample_for_slicing,
)
from churnspark.workspace import collect_bounded, create_local_dataframe

BROADCAST_ROWS_SETTING = "spark.churnspark.lookup.maxBroadcastRows"
DEFAULT_BROADCAST_ROWS = 250_000


def can_broadcast(lookup_df: DataFrame, n_rows: int) -> bool:
    """Return whether a narrow table with ``n_rows`` rows is within the broadcast threshold."""
    return n_rows <= int(
        lookup_df.sparkSession.conf.get(
            BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS)
        )
    )


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    *,
    spread_by: str,
    lookup_rows: int | None = None,
) -> DataFrame:
    """Left-join ``df`` with ``lookup_df``, which must have at most one row per join key.

    Small lookups are broadcast and larger ones use ``salted_join``. Unless ``lookup_rows`` is provided,
    ``lookup_df`` is counted first, so it should be materialized or cheap to compute.
    """
    if can_broadcast(
        lookup_df, lookup_df.count() if lookup_rows is None else lookup_rows
    ):
        return df.join(F.broadcast(lookup_df), list(join_keys), "left")
    return salted_join(df, lookup_df, join_keys, spread_by=spread_by)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], *, spread_by: str
) -> DataFrame:
    """Left-join a lookup of any size using a salted shuffle join. ``lookup_df`` must have at most one row per key.

    Rows with a hot key are salted by hashing ``spread_by`` into a number of buckets proportional to the key's
    row count. The matching lookup row is replicated to each bucket.
    """
    hot_keys_df = F.broadcast(_find_hot_keys(df, join_keys))
    salt_count = F.coalesce("_shares", F.lit(1))

    def with_salt_count(input_df: DataFrame) -> DataFrame:
        return input_df.withColumn("_key_hash", F.xxhash64(*join_keys)).join(
            hot_keys_df, "_key_hash", "left"
        )

    salted_df = with_salt_count(df).withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), salt_count)
    )
    replicated_df = with_salt_count(lookup_df).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    temp_columns = ("_key_hash", "_shares")
    return (
        salted_df.drop(*temp_columns)
        .join(replicated_df.drop(*temp_columns), [*join_keys, "_salt"], "left")
        .drop("_salt")
    )


def _find_hot_keys(df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Return the hash and salt bucket count of each key whose estimated row count exceeds one slice."""
    hot_keys_df = (
        sample_for_slicing(df)
        .groupBy(F.xxhash64(*join_keys).alias("_key_hash"))
        .agg(F.ceil(F.count("*") / SAMPLES_PER_SLICE).alias("_shares"))
        .filter("_shares > 1")
    )
    return create_local_dataframe(
        df.sparkSession,
        collect_bounded(hot_keys_df, 32 * MAX_SLICES, "hot keys"),
        hot_keys_df.schema,
    )
