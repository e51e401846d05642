"""Signature join and exact verification, run on blocks of sets to avoid materializing candidate pairs.

Sets that are likely to be similar are assigned to the same block. Both the index and the probe side have one posting
list per signature and block. Two blocks with a matching signature form a tile. A single task receives the tile's
signature matches and one copy of each set they reference, and verifies every candidate pair. A large cluster of
near-duplicates is thus split into many tiles of bounded size. Block assignment affects only performance.

A cluster's tile count is quadratic in its block count, so once the pairs within a cluster are resolved,
``cross_cluster_tiles`` skips them.
"""

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnspark.llm.segments import Segmenter
from churnspark.llm.shingles import run_start_mask
from churnspark.operators.lookups import join_lookup
from churnspark.workspace import materialize

# Target number of elements per block. Every set counts as at least 1/512 of a block.
BLOCK_ELEMENTS = 1 << 18
_SETS_PER_BLOCK = 512
_POSITION_BITS = 20
_DEDICATED_BLOCK_IDS = 1 << 42
# Cluster ids are node ids, which are always positive, so 0 is a safe sentinel.
NO_CLUSTER = 0

Links = tuple[np.ndarray, np.ndarray, np.ndarray]


def unpack_sets(packed: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """Decode a binary column into one array of elements per set."""
    return [np.frombuffer(buffer, np.uint64) for buffer in packed.to_pylist()]


def node_block_id(node: Column | str) -> Column:
    """Extract the block id from a node id."""
    return F.shiftright(node, _POSITION_BITS)


def with_node_ids(sets: DataFrame, block_elements: int) -> DataFrame:
    """Add ``node``, an id encoding the set's block and its position in that block. ``sets`` should be materialized.

    Sets with the same ``anchor`` (one of their elements) are co-located. Light anchors share blocks, while an anchor
    exceeding half a block is salted across dedicated blocks. ``n_own`` is the number it fills, or null for light anchors.
    """
    weight = F.greatest(
        "n_elements", F.lit(math.ceil(block_elements / _SETS_PER_BLOCK))
    )
    n_blocks = math.ceil((sets.agg(F.sum(weight)).first()[0] or 1) / block_elements)
    heavy_anchors = (
        sets.groupBy("anchor")
        .agg((F.sum(weight) / block_elements).alias("n_own"))
        .filter("n_own > 0.5")
    )
    dedicated_block = F.pmod(
        F.xxhash64("anchor", F.pmod(F.xxhash64("digest"), F.ceil("n_own"))),
        F.lit(_DEDICATED_BLOCK_IDS),
    )
    block = F.when(F.col("n_own").isNotNull(), dedicated_block).otherwise(
        F.pmod(F.xxhash64("anchor"), F.lit(n_blocks))
    )
    position = F.row_number().over(Window.partitionBy("block").orderBy("digest"))
    return (
        join_lookup(
            sets,
            heavy_anchors,
            ["anchor"],
            spread_by="digest",
            lookup_rows=2 * n_blocks,
        )
        .withColumn("block", block)
        .select(
            *sets.columns,
            "n_own",
            (F.shiftleft("block", _POSITION_BITS) + position).alias("node"),
        )
    )


def with_cluster_blocks(
    nodes: DataFrame, roots: DataFrame, block_elements: int
) -> DataFrame:
    """Reassign node ids, giving each large component in ``roots`` dedicated blocks and a cluster id (``crowd``)."""
    with_roots = nodes.join(roots, "node", "left").withColumn(
        "anchor", F.coalesce("root", "anchor")
    )
    cluster_id = F.coalesce(
        F.when(F.col("n_own").isNotNull(), F.col("root")), F.lit(NO_CLUSTER)
    )
    return (
        with_node_ids(materialize(with_roots.drop("node", "n_own")), block_elements)
        .withColumn("crowd", cluster_id)
        .drop("root")
    )


def candidate_tiles(
    probe_nodes: DataFrame, index_nodes: DataFrame, segmenter: Segmenter
) -> DataFrame:
    """Join probe and index postings on signature, and group the matches (``meetings``) by block pair."""
    return _group_into_tiles(
        _build_probe_postings(probe_nodes, segmenter).join(
            _build_index_postings(index_nodes, segmenter).hint("merge"), "signature"
        )
    )


def cross_cluster_tiles(nodes: DataFrame, segmenter: Segmenter) -> DataFrame:
    """Build tiles without intra-cluster matches. Probes are routed to other clusters, so those are never generated."""
    target_clusters = (
        _build_index_postings(
            nodes.filter(F.col("crowd") != NO_CLUSTER), segmenter, "crowd"
        )
        .select(
            "signature", F.explode(F.array("crowd", F.lit(NO_CLUSTER))).alias("address")
        )
        .distinct()
    )
    probes = (
        _build_probe_postings(nodes, segmenter, "crowd")
        .join(target_clusters.hint("merge"), "signature", "left")
        .fillna(NO_CLUSTER, "address")
        .filter(f"address = {NO_CLUSTER} OR address != crowd")
        .selectExpr("signature", "probers", "address AS crowd")
    )
    return _group_into_tiles(
        probes.join(
            _build_index_postings(nodes, segmenter, "crowd").hint("merge"),
            ["signature", "crowd"],
        )
    )


def verify_tiles(
    nodes: DataFrame,
    tiles: DataFrame,
    percent: int,
    report: Callable[[pa.Table, Links], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``report`` to each tile's sets and verified links. Every link belongs to exactly one tile."""

    def verify_tile(sets: pa.Table, tile: pa.Table) -> pa.Table:
        sets = sets.sort_by("node")
        return report(
            sets,
            _verify_candidates(
                sets, tile["meetings"].combine_chunks().flatten(), percent
            ),
        )

    referenced_node = F.explode(
        F.array_union(F.flatten("meetings.probers"), F.flatten("meetings.holders"))
    )
    node_data = nodes.select("node", "size", "elements", "first_id", "n_copies")
    tile_nodes = tiles.select(
        F.col("low").alias("first"),
        F.col("high").alias("second"),
        referenced_node.alias("node"),
    )
    sets_by_tile = tile_nodes.join(node_data, "node").groupBy("first", "second")
    return sets_by_tile.cogroup(tiles.groupBy("low", "high")).applyInArrow(
        verify_tile, schema
    )


def _build_index_postings(
    nodes: DataFrame, segmenter: Segmenter, *group_cols: str
) -> DataFrame:
    """List the indexed nodes (``holders``) for each ``signature`` and block."""

    def compute_signatures(block: pa.Table) -> list[np.ndarray]:
        return list(
            map(
                segmenter.index_signatures,
                unpack_sets(block["elements"]),
                block["size"].to_pylist(),
            )
        )

    return _block_postings(
        nodes.select("node", "size", "elements", *group_cols),
        compute_signatures,
        "holders",
        group_cols,
    )


def _build_probe_postings(
    nodes: DataFrame, segmenter: Segmenter, *group_cols: str
) -> DataFrame:
    """List the probing nodes (``probers``) for each ``signature`` and block."""

    def compute_signatures(block: pa.Table) -> list[np.ndarray]:
        n_sets = [
            np.frombuffer(buffer, np.float32) for buffer in block["n_sets"].to_pylist()
        ]
        return list(
            map(
                segmenter.probe_signatures,
                unpack_sets(block["elements"]),
                n_sets,
                block["size"].to_pylist(),
            )
        )

    return _block_postings(
        nodes.select("node", "size", "elements", "n_sets", *group_cols),
        compute_signatures,
        "probers",
        group_cols,
    )


def _block_postings(
    nodes: DataFrame,
    compute_signatures: Callable[[pa.Table], list[np.ndarray]],
    name: str,
    group_cols: Sequence[str],
) -> DataFrame:
    """Collect the nodes for each ``signature`` into the array column ``name``, grouped by block and ``group_cols``."""

    def build_group_postings(block: pa.Table) -> pa.Table:
        postings = _build_posting_lists(block, compute_signatures(block))
        group_values = [
            pa.repeat(block[col_name][0], postings.num_rows) for col_name in group_cols
        ]
        return pa.table(
            [*postings.columns, *group_values], ["signature", name, *group_cols]
        )

    schema = ", ".join(
        [
            "signature long",
            f"{name} array<long>",
            *[f"{col_name} long" for col_name in group_cols],
        ]
    )
    return (
        nodes.withColumn("block", node_block_id("node"))
        .groupBy("block", *group_cols)
        .applyInArrow(build_group_postings, schema)
    )


def _group_into_tiles(matches: DataFrame) -> DataFrame:
    block_ids = [node_block_id(F.col(side)[0]) for side in ("probers", "holders")]
    return materialize(
        matches.filter("size(probers) > 1 OR probers != holders")
        .groupBy(F.least(*block_ids).alias("low"), F.greatest(*block_ids).alias("high"))
        .agg(F.collect_set(F.struct("probers", "holders")).alias("meetings"))
    )


def _build_posting_lists(
    block: pa.Table, signatures_per_set: list[np.ndarray]
) -> pa.Table:
    """Return each distinct signature in the block with its node ids in ascending order."""
    nodes = np.repeat(
        block["node"].to_numpy(),
        [len(set_signatures) for set_signatures in signatures_per_set],
    )
    signatures = np.concatenate(signatures_per_set).view(np.int64)
    order = np.lexsort((nodes, signatures))
    signatures = signatures[order]
    nodes = nodes[order]
    starts = np.flatnonzero(run_start_mask(signatures))
    posting_lists = pa.ListArray.from_arrays(
        np.append(starts, len(nodes)).astype(np.int32), nodes
    )
    return pa.table({"signature": signatures[starts], "nodes": posting_lists})


def _verify_candidates(sets: pa.Table, matches: pa.StructArray, percent: int) -> Links:
    """Return the candidate pairs that meet the Jaccard threshold, as two row index arrays and the intersection sizes."""
    nodes = sets["node"].to_numpy()
    sizes = sets["size"].to_numpy()

    def to_row_indices(posting_lists: pa.ListArray) -> list[np.ndarray]:
        return np.split(
            np.searchsorted(nodes, posting_lists.flatten()),
            np.cumsum(posting_lists.value_lengths())[:-1],
        )

    is_candidate = np.zeros((len(nodes), len(nodes)), bool)
    for probe_rows, index_rows in zip(*map(to_row_indices, matches.flatten())):
        is_candidate[probe_rows[:, None], index_rows] = True
    # Verify each pair once, from its larger set, regardless of which side was the probe.
    rank = np.argsort(np.argsort(sizes, kind="stable"))
    is_candidate = (
        (is_candidate | is_candidate.T)
        & (rank[:, None] > rank)
        & (100 * sizes >= percent * sizes[:, None])
    )

    elements = unpack_sets(sets["elements"])
    lengths = np.array([len(set_elements) for set_elements in elements])
    unique_elements, codes = np.unique(np.concatenate(elements), return_inverse=True)
    codes = np.split(codes, np.cumsum(lengths)[:-1])
    in_probe_set = np.zeros(len(unique_elements), np.int32)
    links = [np.zeros((3, 0), np.int64)]
    for probe_row in np.flatnonzero(is_candidate.any(axis=1)):
        candidates = np.flatnonzero(is_candidate[probe_row])
        in_probe_set[codes[probe_row]] = 1
        hits = in_probe_set[
            np.concatenate([codes[candidate] for candidate in candidates.tolist()])
        ]
        in_probe_set[codes[probe_row]] = 0
        overlaps = np.add.reduceat(
            hits, np.cumsum(lengths[candidates]) - lengths[candidates], dtype=np.int32
        ).astype(np.int64)
        is_similar = 100 * overlaps >= percent * (
            sizes[probe_row] + sizes[candidates] - overlaps
        )
        links.append(
            np.stack([np.full(len(candidates), probe_row), candidates, overlaps])[
                :, is_similar
            ]
        )
    return tuple(np.concatenate(links, axis=1))
