"""Bin packing of document chunks into as few fixed-size training sequences as possible.

Spark computes a histogram of chunk lengths, ``packing_plan`` uses it to decide which lengths share a sequence,
and Spark assigns each chunk to a slot by its rank among chunks of the same length.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnspark.llm.columns import PassthroughColumns
from churnspark.llm.ordering import with_offsets
from churnspark.llm.packing_plan import plan_slots
from churnspark.workspace import collect_bounded, create_local_dataframe, materialize

# For longer sequences, lengths are grouped into at most this many buckets to bound the histogram and plan sizes.
MAX_LENGTH_CLASSES = 2048

_SLOTS_SCHEMA = "length_class long, first_rank long, end_rank long, first_sequence long, per_sequence long"


def assign_sequences(chunks: DataFrame, capacity: int, seed: int = 0) -> DataFrame:
    """Add each chunk's ``sequence_id`` (consecutive from 0) and its token ``offset`` within that sequence.

    ``chunks`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; other lengths raise
    ``ValueError``. Chunks of equal length are assigned in a random order determined by ``seed``, which separates
    adjacent chunks and keeps results deterministic. Duplicate rows and rows with a null id each get their own slot.
    Empty input gives no sequences. Input columns are preserved unless the two added columns overwrite them.
    """
    bucket_width = math.ceil(capacity / MAX_LENGTH_CLASSES)
    n_buckets = capacity // bucket_width
    passthrough = PassthroughColumns(chunks)
    length = passthrough["length"]
    length_bucket = F.when(
        length.between(1, capacity),
        F.least(F.ceil(length / bucket_width), F.lit(n_buckets)),
    )
    bucketed = materialize(passthrough.rows.withColumn("length_class", length_bucket))

    histogram = dict(
        collect_bounded(
            bucketed.groupBy("length_class").count(), n_buckets + 1, "classes of length"
        )
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have a length from 1 to {capacity}"
        )
    slots = create_local_dataframe(
        chunks.sparkSession, plan_slots(histogram, n_buckets), _SLOTS_SCHEMA
    )

    key_columns = [passthrough["doc_id"], passthrough["piece"]]
    sort_key = F.xxhash64(F.lit(seed), *key_columns)
    hashable_columns = [
        field.name
        for field in passthrough.rows.schema
        if "map<" not in field.dataType.simpleString()
    ]
    ranked = with_offsets(
        bucketed,
        F.lit(1),
        by="length_class",
        draw=sort_key,
        ties=[F.xxhash64(*hashable_columns)],
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(
        F.desc("length_class"), "_offset"
    )
    assigned_chunks = (
        ranked.join(F.broadcast(slots), "length_class")
        .filter("_offset >= first_rank AND _offset < end_rank")
        .withColumn(
            "sequence_id",
            F.expr("first_sequence + (_offset - first_rank) DIV per_sequence"),
        )
        .withColumn("offset", F.sum(length).over(sequence_window) - length)
    )
    return passthrough.restore(assigned_chunks, ["sequence_id", "offset"])


def assemble_sequences(assigned_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence with concatenated ``ids``, plus ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        assigned_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )
