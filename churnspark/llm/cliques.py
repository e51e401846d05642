"""Clique detection in large near-duplicate clusters without pairwise comparisons.

Take any set of c elements as a core. Two sets containing a and b core elements share at least a + b - c elements.
They meet the Jaccard threshold if ``(100 + threshold_pct) * intersection >= threshold_pct * (size + other_size)``,
so it is sufficient that each satisfies ``(100 + threshold_pct) * (a - c / 2) >= threshold_pct * size``. A single
comparison with the core therefore proves that a set matches every other set that passes. The choice of core only
affects how many sets pass.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnspark.llm.tiles import unpack_sets, node_block_id
from churnspark.operators.lookups import salted_join
from churnspark.workspace import materialize


def find_clique_members(
    nodes_df: DataFrame, roots_df: DataFrame, threshold_pct: int
) -> DataFrame:
    """Return the ``(node, root)`` rows whose sets are similar enough to their cluster's core to guarantee a clique."""

    @F.arrow_udf("long")
    def count_overlap(sets: pa.Array, cores: pa.Array) -> pa.Array:
        pairs = zip(unpack_sets(sets), unpack_sets(cores))
        return pa.array(
            [
                len(np.intersect1d(elements, core, assume_unique=True))
                for elements, core in pairs
            ],
            pa.int64(),
        )

    clustered_df = nodes_df.select("node", "size", "elements").join(roots_df, "node")
    root_block_df = clustered_df.filter(node_block_id("node") == node_block_id("root"))
    cores_df = materialize(
        root_block_df.groupBy("root").applyInArrow(
            _majority_elements, "root long, core binary"
        )
    )
    core_size = F.length("core") / np.dtype(np.uint64).itemsize
    is_near_core = (100 + threshold_pct) * (
        count_overlap("elements", "core") - core_size / 2
    ) >= threshold_pct * F.col("size")
    return (
        salted_join(clustered_df, cores_df, ["root"], spread_by="node")
        .filter(is_near_core)
        .select("node", "root")
    )


def _majority_elements(sets: pa.Table) -> pa.Table:
    """Build a cluster's core from the elements that occur in more than half of the given sets."""
    elements, counts = np.unique(
        np.concatenate(unpack_sets(sets["elements"])), return_counts=True
    )
    return pa.table(
        {
            "root": sets["root"][:1],
            "core": [elements[2 * counts > sets.num_rows].tobytes()],
        }
    )
