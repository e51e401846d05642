"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Identical texts are deduplicated into one shingle set, and ``shingles`` counts the sets containing each shingle.
   Sets with too many unique shingles to reach the threshold are pruned. Similar sets that differ only in their
   unique shingles, such as filled-in copies of one form, are equivalent and collapse into one representative.
2. ``segments`` computes pigeonhole signatures for the remaining sets, with no false negatives.
3. ``tiles`` joins on the signatures and verifies each candidate pair using its 64-bit shingle hashes.
4. Each tile emits a spanning forest and link counts, and ``components`` merges the forests into connected components.

Exact duplicates and equivalent sets add rows but no comparisons. Any other large cluster of near-duplicates is first
connected through a few hub sets. For components and deduplication, it is then compared only with sets outside it.
For link counts, ``cliques`` finds the members that provably form a clique, and only the rest are compared in full.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from churnspark.llm import tiles
from churnspark.llm.batches import rebatch_by_size
from churnspark.llm.cliques import find_clique_members
from churnspark.llm.columns import PassthroughColumns, encode_utf8
from churnspark.llm.components import connected_components
from churnspark.llm.segments import Segmenter
from churnspark.llm.shingles import (
    estimate_bucket_count,
    select_shared_shingles,
    compute_shingle_stats,
    shingle_set,
    text_digest,
)
from churnspark.llm.tiles import BLOCK_ELEMENTS, NO_CLUSTER, Links
from churnspark.operators.lookups import join_lookup, salted_join
from churnspark.operators.slices import get_top_n_per_group
from churnspark.session import get_parallelism
from churnspark.workspace import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# For up to this many blocks of similar sets, verifying every tile is cheaper than a separate clustering pass.
_SMALL_JOIN_BLOCKS = 32
_HUBS_PER_GROUP = 16
_SET_METADATA_FIELDS = {
    "digest": pa.binary(),
    "first_id": pa.int64(),
    "n_copies": pa.int64(),
    "size": pa.int64(),
}
_SETS_SCHEMA = pa.schema(
    _SET_METADATA_FIELDS
    | {
        "n_elements": pa.int64(),
        "anchor": pa.int64(),
        "elements": pa.binary(),
        "n_sets": pa.binary(),
    }
)


class SimilarityConfig(NamedTuple):
    """Two documents are linked if the Jaccard similarity of their ``n_words``-word shingles is at least ``percent``%."""

    n_words: int = 5
    percent: int = 75


class JaccardJoin:
    """Similarity self-join of ``docs``. The constructor materializes the shingle sets; the methods run the join.

    Text is split into words on ASCII whitespace, and only A to Z are lowercased. A text shorter than the shingle
    length forms a single shingle. Null and blank texts have no shingles and never link, even to their duplicates.
    Rows with a null id are excluded from matching. Every other row is a separate document even if its id is
    duplicated, so identical rows link to each other. Long texts are not truncated, the threshold is inclusive, and
    empty input produces empty results. Other columns do not affect the join, regardless of their names.

    ``docs`` is scanned three times and must have a deterministic row order, as a stored table does.
    """

    def __init__(
        self,
        docs: DataFrame,
        similarity: SimilarityConfig = SimilarityConfig(),
        block_elements: int = BLOCK_ELEMENTS,
    ):
        self._segmenter = Segmenter(similarity.percent)
        self._docs = docs
        self._percent = similarity.percent
        self._block_elements = block_elements
        digest = text_digest("text").alias("digest")
        texts = docs.select(
            F.col("doc_id").cast("long"), encode_utf8("text").alias("text"), digest
        )
        with _eager_shuffle_cleanup(docs.sparkSession):
            self._members = materialize(
                texts.select("doc_id", "digest", F.length("text").alias("n_bytes"))
            )
            n_bytes = self._members.agg(F.sum("n_bytes")).first()[0] or 0
            n_buckets = max(
                estimate_bucket_count(n_bytes), get_parallelism(docs.sparkSession)
            )
            shingle_stats = compute_shingle_stats(docs, similarity.n_words, n_buckets)
            self._texts = materialize(
                _with_candidate_flags(shingle_stats, self._members, similarity.percent)
            )

            self._sets = materialize(
                _build_shared_shingle_sets(
                    texts, self._texts.where("may_link"), similarity, n_buckets
                )
            )
            self._nodes = materialize(
                tiles.with_node_ids(
                    materialize(_deduplicate_sets(self._sets)), block_elements
                )
            )

    def documents(self) -> DataFrame:
        """Return one result row per input row.

        The columns are ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the connected component),
        ``n_links`` (the number of other rows directly linked to it) and ``representative`` (the smallest id among
        documents with identical or equivalent sets, which all link to each other and share the same neighbors).
        """
        return _to_document_results(self._counted)

    def components(self) -> DataFrame:
        """Return ``documents`` without ``n_links``, which skips most comparisons within loosely connected clusters."""
        return _to_document_results(self._connected).drop("n_links")

    def pairs(self) -> DataFrame:
        """Return every linked pair of representatives, as ``doc_id <= other_id``, with its ``similarity``."""
        schema = "doc_id long, other_id long, similarity double"
        return tiles.verify_tiles(
            self._nodes, self._tiles, self._percent, _links_to_pairs, schema
        )

    def deduplicated(self) -> DataFrame:
        """Return the input row with the smallest id in each component, with all columns unchanged.

        Unlinked rows are retained, but deduplicated on id and text.
        """

        def make_row_key(doc_id: Column, digest: Column) -> Column:
            return F.concat(
                digest, F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")
            ).alias("identity")

        should_keep = F.expr(
            "doc_id IS NULL OR size = 0 OR (doc_id = component_id AND leads)"
        )
        keys_to_keep = self._connected.where(should_keep).select(
            make_row_key(F.col("doc_id"), F.col("digest"))
        )
        passthrough = PassthroughColumns(self._docs)
        rows = passthrough.rows.select(
            "*", make_row_key(passthrough["doc_id"], text_digest(passthrough["text"]))
        )
        return passthrough.restore(
            rows.dropDuplicates(["identity"]).join(
                keys_to_keep.distinct(), "identity", "left_semi"
            ),
            [],
        )

    @cached_property
    def _tiles(self) -> DataFrame:
        with _eager_shuffle_cleanup(self._docs.sparkSession):
            return tiles.candidate_tiles(self._nodes, self._nodes, self._segmenter)

    @cached_property
    def _large_groups(self) -> DataFrame | None:
        """The ``root`` of each ``node`` with a verified link to a large cluster's hubs, or None if no cluster is large."""
        large_group_nodes = self._nodes.where(F.col("n_own") > _SMALL_JOIN_BLOCKS)
        if large_group_nodes.isEmpty():
            return None
        hubs = get_top_n_per_group(
            large_group_nodes, _HUBS_PER_GROUP, by=["anchor"], order=["node"]
        )
        # Members missing their cluster's anchor fall under less frequent anchors, so probe with those nodes too.
        probe_nodes = self._nodes.where("n_own IS NOT NULL")
        return connected_components(
            self._forests(
                probe_nodes, tiles.candidate_tiles(probe_nodes, hubs, self._segmenter)
            )
        )

    @cached_property
    def _counted(self) -> DataFrame:
        """Join results with exact link counts."""
        with _eager_shuffle_cleanup(self._docs.sparkSession):
            if self._large_groups is None:
                return self._results(
                    self._nodes, self._forests(self._nodes, self._tiles)
                )
            return self._results_around(
                find_clique_members(self._nodes, self._large_groups, self._percent)
            )

    @cached_property
    def _connected(self) -> DataFrame:
        """Join results with exact components, but with ``n_links`` overestimated within large clusters."""
        with _eager_shuffle_cleanup(self._docs.sparkSession):
            return (
                self._counted
                if self._large_groups is None
                else self._results_around(self._large_groups)
            )

    def _results_around(self, clusters: DataFrame) -> DataFrame:
        """Compute results by treating each large cluster as a clique and verifying all other candidate pairs."""
        nodes = materialize(
            tiles.with_cluster_blocks(self._nodes, clusters, self._block_elements)
        )
        cross_cluster_edges = self._forests(
            nodes, tiles.cross_cluster_tiles(nodes, self._segmenter)
        )
        members = nodes.where(F.col("crowd") != NO_CLUSTER).select(
            "node", "crowd", "n_copies"
        )
        cluster_sizes = members.groupBy("crowd").agg(
            F.sum("n_copies").alias("n_in_crowd")
        )
        # Represent each cluster as a star graph centered on a negative id, which cannot collide with a real node.
        star_exprs = ("node", "-crowd AS other", "n_in_crowd - n_copies AS n_links")
        intra_cluster_edges = join_lookup(
            members, cluster_sizes, ["crowd"], spread_by="node"
        ).selectExpr(*star_exprs)
        return self._results(
            nodes, cross_cluster_edges.unionByName(intra_cluster_edges)
        )

    def _forests(self, nodes: DataFrame, candidates: DataFrame) -> DataFrame:
        schema = "node long, other long, n_links long"
        return materialize(
            tiles.verify_tiles(
                nodes, candidates, self._percent, _links_to_forest, schema
            )
        )

    def _results(self, nodes: DataFrame, forests: DataFrame) -> DataFrame:
        """Return each document's set size, link count and component. ``leads`` flags the component's canonical text."""
        node_stats = materialize(
            nodes.select("node", "kind", "digest", "first_id", "n_copies")
            .join(
                forests.groupBy("node").agg(F.sum("n_links").alias("n_links")),
                "node",
                "left",
            )
            .join(connected_components(forests), "node", "left")
            .withColumn("root", F.coalesce("root", "node"))
        )
        canonical_texts = node_stats.groupBy("root").agg(
            F.min(F.struct("first_id", "digest")).alias("leader")
        )
        node_results = salted_join(
            node_stats, canonical_texts, ["root"], spread_by="node"
        ).selectExpr("kind", "struct(first_id, n_copies, n_links, leader) AS of_kind")
        set_results = salted_join(
            self._sets.select("digest", "kind"),
            node_results,
            ["kind"],
            spread_by="digest",
        )
        results = self._texts.join(set_results, "digest", "left").selectExpr(
            "digest",
            "size",
            "coalesce(of_kind.first_id, first_id) AS first_id",
            "coalesce(of_kind.leader.first_id, first_id) AS component_id",
            "coalesce(of_kind.n_links, 0) + coalesce(of_kind.n_copies, n_copies) - 1 AS n_links",
            "coalesce(of_kind.leader.digest = digest, true) AS leads",
        )
        return salted_join(self._members, results, ["digest"], spread_by="doc_id")


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete shuffle files as soon as a step is materialized, since they are never read again."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _to_document_results(results: DataFrame) -> DataFrame:
    """Select the output columns, treating rows with a null id or no words as singleton components."""
    is_eligible = F.col("doc_id").isNotNull() & (F.col("size") > 0)

    def col_or_doc_id(name: str) -> Column:
        return F.when(is_eligible, F.col(name)).otherwise(F.col("doc_id"))

    return results.select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        col_or_doc_id("component_id").alias("component_id"),
        F.when(is_eligible, F.col("n_links")).otherwise(0).alias("n_links"),
        col_or_doc_id("first_id").alias("representative"),
    )


def _with_candidate_flags(
    stats: DataFrame, members: DataFrame, percent: int
) -> DataFrame:
    """Add each text's ``first_id``, ``n_copies`` and ``may_link`` (enough shared shingles to reach the threshold)."""
    copies = members.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.count("doc_id").alias("n_copies")
    )
    may_link = F.expr(
        f"n_copies > 0 AND size > 0 AND 100 * n_shared >= {percent} * size"
    )
    return stats.join(copies, "digest").withColumns(
        {"may_link": may_link, "shared": F.when(may_link, stats.shared)}
    )


def _build_shared_shingle_sets(
    texts: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
    n_buckets: int,
) -> DataFrame:
    """Return each candidate text's shared shingles (``elements``) and how many sets contain each (``n_sets``).

    Sets are equivalent and get the same ``kind`` if they have the same size and elements, and those elements alone
    meet the similarity threshold.
    """

    def build_set_record(text: bytes, shared: bytes, **metadata: object) -> dict:
        elements, n_sets = select_shared_shingles(
            shingle_set(text, similarity.n_words), shared, n_buckets
        )
        summary = {
            "n_elements": len(elements),
            "anchor": _select_anchor(elements, n_sets) if len(elements) else None,
        }
        return (
            metadata
            | summary
            | {"elements": elements.tobytes(), "n_sets": n_sets.tobytes()}
        )

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "text"):
            yield pa.RecordBatch.from_pylist(
                [build_set_record(**row) for row in batch.to_pylist()], _SETS_SCHEMA
            )

    is_collapsible = F.expr(
        f"100 * n_elements >= {similarity.percent} * (2 * size - n_elements)"
    )
    equivalence_key = F.unhex(
        F.md5(F.concat("elements", F.col("size").cast("string").cast("binary")))
    )
    candidate_keys = candidates.select(
        F.col("first_id").alias("doc_id"), "digest", F.lit(True).alias("wanted")
    )
    candidate_texts = join_lookup(
        texts, candidate_keys, ["doc_id", "digest"], spread_by="doc_id"
    ).where("wanted")
    return (
        candidate_texts.dropDuplicates(["digest"])
        .join(candidates, "digest")
        .select(*_SET_METADATA_FIELDS, "text", "shared")
        .mapInArrow(shingle_batches, from_arrow_schema(_SETS_SCHEMA))
        .where(f"100 * n_elements >= {similarity.percent} * size")
        .withColumn(
            "kind", F.when(is_collapsible, equivalence_key).otherwise(F.col("digest"))
        )
    )


def _select_anchor(elements: np.ndarray, n_sets: np.ndarray) -> int:
    """Anchor on the smallest element not far below the median frequency, so edited copies stay in the same group."""
    median_frequency = np.partition(n_sets, len(n_sets) // 2)[len(n_sets) // 2]
    return int(elements[np.argmax(n_sets >= median_frequency / 8)]) // 2


def _deduplicate_sets(sets: DataFrame) -> DataFrame:
    """Keep the set with the smallest id in each equivalence class, summing ``n_copies`` over the class."""
    first = F.min(
        F.struct(
            "first_id",
            *[
                name
                for name in _SETS_SCHEMA.names
                if name not in ("first_id", "n_copies")
            ],
        )
    )
    representatives = sets.groupBy("kind").agg(
        first.alias("first"), F.sum("n_copies").alias("n_copies")
    )
    return representatives.select("kind", "n_copies", "first.*")


def _links_to_forest(sets: pa.Table, links: Links) -> pa.Table:
    """Return each linked node with its component's smallest node and its linked row count, both within this tile."""
    larger, smaller, _ = links
    src = np.concatenate([larger, smaller])
    dst = np.concatenate([smaller, larger])
    roots = np.arange(sets.num_rows)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, roots[src], roots[dst])
        while (roots != roots[roots]).any():
            roots = roots[roots]
    n_links = np.bincount(src, sets["n_copies"].to_numpy()[dst], sets.num_rows).astype(
        np.int64
    )
    nodes = sets["node"].to_numpy()
    return pa.table({"node": nodes, "other": nodes[roots], "n_links": n_links}).filter(
        n_links > 0
    )


def _links_to_pairs(sets: pa.Table, links: Links) -> pa.Table:
    larger, smaller, overlap = links
    ids = sets["first_id"].to_numpy()
    sizes = sets["size"].to_numpy()
    return pa.table(
        {
            "doc_id": np.minimum(ids[larger], ids[smaller]),
            "other_id": np.maximum(ids[larger], ids[smaller]),
            "similarity": overlap / (sizes[larger] + sizes[smaller] - overlap),
        }
    )
