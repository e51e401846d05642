"""Weighted mixing of data sources.

Each source's documents are concatenated in a seeded random order, once per epoch, and the resulting stream is
split into blocks with a fixed word count. ``apportionment`` allocates each output shard an integer number of
blocks per source, and the shards consume the stream sequentially. The seed therefore determines the contents of
the blocks, and a document is repeated only after its source is exhausted.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnspark.llm.apportionment import allocate_shard_quotas, with_target_sizes
from churnspark.llm.columns import PassthroughColumns, word_count
from churnspark.llm.ordering import with_offsets
from churnspark.workspace import materialize

# Targets are computed in a single ordered pass, so sources must be low-cardinality (collections, not hosts).
MAX_SOURCES = 20_000
_MAX_BROADCAST_QUOTAS = 500_000


class MixConfig(NamedTuple):
    """Configuration for source mixing.

    ``weights`` maps sources to weights; unlisted sources are excluded. A plain sequence of weights is assigned
    round-robin to the sources, sorted by name with nulls last. The word budget is ``budget_share`` times the
    corpus word count, and no document is used more than ``max_epochs`` times.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget_share: float = 1.0
    max_epochs: int = 3
    block_words: int = 32
    n_shards: int = 64
    seed: int = 0


class MixResult(NamedTuple):
    """Documents with their shard assignments, and block quotas per ``source`` and ``shard``."""

    docs: DataFrame
    quotas: DataFrame


def mix_sources(
    docs: DataFrame, config: MixConfig, *, keep_text: bool = True
) -> MixResult:
    """Assign word ranges from ``docs`` to shards. The input must also have a ``source`` column.

    Input columns are preserved (``text`` only if ``keep_text`` is set). These columns are added or overwritten:

    ``size``, ``source_size``: word counts of the document and its source.
    ``target``: the number of words to sample from the source, met to within about one block.
    ``spans``: the document's shard assignments, as ``shard``, ``epoch``, ``first_word`` and ``n_words``.
    ``taken``: total words in those spans. A multiple of ``size``, except for one document per source.

    Null is treated as a regular source. Documents without words have no spans, and duplicate rows are separate
    documents. A long document may span many blocks and shards. Empty input gives an empty mix. Results are
    deterministic regardless of partitioning.
    """
    if (
        min(config.max_epochs, config.block_words, config.n_shards) < 1
        or config.budget_share < 0
    ):
        raise ValueError(
            f"Epochs, block size and shards must be positive, and the budget not negative: {config}"
        )
    passthrough = PassthroughColumns(docs)
    source = passthrough["source"].cast("string")
    sized_docs = passthrough.rows.withColumns(
        {
            "size": word_count(passthrough["text"]),
            # Non-null join key that preserves the source sort order, with nulls last.
            "source_key": F.coalesce(F.concat(F.lit("0"), source), F.lit("1")),
            "draw": F.xxhash64(
                F.lit(config.seed), passthrough["doc_id"], passthrough["text"]
            ),
        }
    )
    materialized = materialize(
        sized_docs
        if keep_text
        else sized_docs.withColumn(passthrough.alias("text"), F.lit(""))
    )

    sizes = materialize(
        materialized.groupBy("source_key", source.alias("source")).agg(
            F.sum("size").alias("source_size")
        )
    )
    if (n_sources := sizes.count()) > MAX_SOURCES:
        raise ValueError(f"Expected at most {MAX_SOURCES} sources, not {n_sources}")
    weighted = sizes.withColumn("weight", _source_weight(config.weights))
    targets = with_target_sizes(weighted, config.budget_share, config.max_epochs)
    quotas = allocate_shard_quotas(targets, config.block_words, config.n_shards).filter(
        "quota > 0"
    )
    ranges = F.sort_array(F.collect_list(F.struct("shard", "first_block", "quota")))
    plans = materialize(
        targets.join(
            quotas.groupBy("source_key").agg(ranges.alias("turns")),
            "source_key",
            "left",
        )
    )

    offsets = with_offsets(
        materialized,
        F.col("size"),
        by="source_key",
        draw=F.col("draw"),
        ties=[passthrough["doc_id"]],
    )
    # Above the broadcast limit, use a shuffle join and let adaptive query execution split skewed sources.
    can_broadcast = n_sources * config.n_shards <= _MAX_BROADCAST_QUOTAS
    joined = offsets.join(F.broadcast(plans) if can_broadcast else plans, "source_key")
    n_sampled_words = F.aggregate(
        "spans.n_words", F.lit(0).cast("long"), lambda acc, n_words: acc + n_words
    )
    docs_with_spans = joined.withColumn("spans", _shard_spans(config)).withColumn(
        "taken", n_sampled_words
    )
    mixed = passthrough.restore(
        docs_with_spans, ["size", "source_size", "target", "spans", "taken"]
    )
    return MixResult(
        mixed if keep_text else mixed.drop("text"),
        plans.select("source", F.inline("turns")),
    )


def resample_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row of ``docs`` as many times as it is sampled, rounding partial documents half up."""
    passthrough = PassthroughColumns(docs)
    renames = {passthrough.alias(name): name for name in ("doc_id", "text", "source")}
    mixed = mix_sources(passthrough.rows.withColumnsRenamed(renames), config).docs
    n_copies = F.round(F.try_divide("taken", "size")).cast("int")
    repeated = mixed.withColumn("copy", F.explode(F.array_repeat(F.lit(0), n_copies)))
    return passthrough.restore(
        repeated.withColumnsRenamed({name: alias for alias, name in renames.items()}),
        [],
    )


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError(f"Expected weights of 0 or more, not {weights}")
    if isinstance(weights, Mapping):
        weight_exprs = [
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return F.coalesce(*weight_exprs, F.lit(0.0))
    source_index = F.row_number().over(Window.orderBy("source_key")) - 1
    return F.lit([float(weight) for weight in values])[source_index % len(values)]


def _shard_spans(config: MixConfig) -> Column:
    """Intersect the document's word range in each epoch with each shard's block range."""
    doc_start = "(epoch * source_size + _offset)"
    start = f"greatest(turn.first_block * {config.block_words} - {doc_start}, 0)"
    end = f"least((turn.first_block + turn.quota) * {config.block_words} - {doc_start}, size)"
    span = f"named_struct('shard', turn.shard, 'epoch', epoch, 'first_word', {start}, 'n_words', {end} - {start})"
    epoch_spans = f"transform(filter(coalesce(turns, array()), turn -> {start} < {end}), turn -> {span})"
    return F.expr(
        f"flatten(transform(sequence(0, {config.max_epochs - 1}), epoch -> {epoch_spans}))"
    )
