"""Allocation of a word budget across sources: capped target sizes first, then per-shard block quotas.

Both steps take a DataFrame with one row per source.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_target_sizes(
    sources_df: DataFrame, budget_fraction: float, max_epochs: int
) -> DataFrame:
    """Add a ``target`` size for each source, based on its ``source_size`` and ``weight``.

    The budget, ``budget_fraction`` of the total size, is allocated in proportion to weight. Each target is capped
    at ``max_epochs`` times its source's size, and the excess is redistributed to the other sources (water-filling).
    Uncapped sources end up at the same level of words per unit of weight: the maximum, over k, of the level
    obtained by capping the k sources with the lowest cap-to-weight ratio.
    """
    weight = F.col("weight")
    cap = F.when(weight > 0, max_epochs * F.col("source_size")).otherwise(0)
    cap_ratio_window = Window.orderBy(F.try_divide(cap, weight), "source_key")
    capped_window = cap_ratio_window.rowsBetween(Window.unboundedPreceding, -1)
    uncapped_window = cap_ratio_window.rowsBetween(0, Window.unboundedFollowing)
    full_window = cap_ratio_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    remaining_budget = budget_fraction * F.sum("source_size").over(
        full_window
    ) - F.coalesce(F.sum(cap).over(capped_window), F.lit(0))
    levels_df = sources_df.withColumn(
        "level", F.try_divide(remaining_budget, F.sum(weight).over(uncapped_window))
    )
    level = F.coalesce(F.max("level").over(full_window), F.lit(0.0))
    return levels_df.withColumn(
        "target", F.least(cap.cast("double"), level * weight)
    ).drop("level")


def allocate_shard_quotas(
    targets_df: DataFrame, words_per_block: int, n_shards: int
) -> DataFrame:
    """Allocate blocks to sources for each shard using the Sainte-Laguë method.

    Each block goes to the source with the highest ``target / (2 * blocks allocated + 1)``, with ties broken by source
    name. Shards are equal slices of this allocation sequence, so every shard and every prefix of shards matches the
    target mix as closely as whole blocks allow. Returns ``source_key``, ``shard``, the block ``quota``, and
    ``first_block``, the number of the source's blocks allocated to earlier shards.

    With ``n`` sources, a source with share ``p`` receives between ``p * (h - n / 2)`` and ``p * (h + n / 2)`` of the
    first ``h`` blocks, rounded down and up respectively. Only the few quotients within those bounds need ranking,
    regardless of the total number of blocks.
    """
    active_sources_df = targets_df.filter("target > 0").selectExpr(
        "source_key",
        "target",
        "round(sum(target) OVER ()) AS total",
        "count(*) OVER () AS n_sources",
    )
    shards_df = active_sources_df.selectExpr(
        "*", f"explode(sequence(0, {n_shards - 1})) AS shard"
    ).selectExpr(
        "*",
        f"CAST(round(total / {words_per_block}) AS BIGINT) * (shard + 1) DIV {n_shards} AS awarded",
        "target / sum(target) OVER (PARTITION BY shard) AS share",
    )
    candidates_df = shards_df.withColumn(
        "sure", F.expr("greatest(floor(share * (awarded - n_sources / 2)), 0)")
    ).withColumn(
        "block",
        F.expr("explode(sequence(sure, ceil(share * (awarded + n_sources / 2))))"),
    )

    shard_window = Window.partitionBy("shard")
    quotient_window = shard_window.orderBy(
        F.desc(F.col("target") / (2 * F.col("block") + 1)), "source_key"
    )
    remaining_blocks = F.col("awarded") - F.sum(
        F.when(F.col("block") == F.col("sure"), F.col("sure"))
    ).over(shard_window)
    cumulative_df = (
        candidates_df.withColumn(
            "won", F.row_number().over(quotient_window) <= remaining_blocks
        )
        .groupBy("shard", "source_key")
        .agg((F.max("sure") + F.count_if("won")).alias("end_block"))
    )
    first_block = F.lag("end_block", 1, 0).over(
        Window.partitionBy("source_key").orderBy("shard")
    )
    return cumulative_df.select(
        "source_key",
        "shard",
        (F.col("end_block") - first_block).alias("quota"),
        first_block.alias("first_block"),
    )
