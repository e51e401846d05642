"""Connected components by iterative graph contraction (based on Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnspark.workspace import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list ``(node, other)`` with its component's ``root``. Self-loops are ignored.

    Each iteration maps every node to the lowest-ranked of itself and its neighbours, then relabels the edges.
    The first two iterations rank by ID, which resolves stars and near-cliques. Later ones rank by a reseeded hash,
    which shrinks any graph by a constant factor. The iteration count therefore grows with the logarithm of component
    size rather than with diameter. Each iteration is materialized to survive executor loss. Edges of high-degree nodes
    are partially aggregated before the shuffle, and adaptive query execution splits the skewed join partitions.
    """
    remaining_df = materialize(edges_df.select("node", "other").filter("node != other"))
    mappings = []
    while not remaining_df.isEmpty():
        symmetric_df = remaining_df.selectExpr(
            "stack(2, node, other, other, node) AS (node, other)"
        )
        seed = len(mappings) // 2
        ranks = {
            endpoint: F.xxhash64(F.lit(seed), endpoint) if seed else F.lit(0)
            for endpoint in remaining_df.columns
        }
        candidates = [
            F.struct(rank.alias("rank"), F.col(endpoint).alias("id"))
            for endpoint, rank in ranks.items()
        ]
        mappings.append(
            materialize(
                symmetric_df.groupBy("node").agg(
                    F.min(F.least(*candidates))["id"].alias("root")
                )
            )
        )
        contracted_df = (
            remaining_df.join(mappings[-1], "node")
            .selectExpr("other AS node", "root AS other")
            .join(mappings[-1], "node")
        )
        ordered_endpoints = (
            "least(root, other) AS node",
            "greatest(root, other) AS other",
        )
        remaining_df = materialize(
            contracted_df.filter("root != other")
            .selectExpr(*ordered_endpoints)
            .distinct()
        )

    roots_df = (
        mappings.pop() if mappings else remaining_df.selectExpr("node", "other AS root")
    )
    for mapping_df in reversed(mappings):
        lookup_df = roots_df.selectExpr("node AS root", "root AS final")
        roots_df = materialize(
            mapping_df.join(lookup_df, "root", "left").selectExpr(
                "node", "coalesce(final, root) AS root"
            )
        )
    return roots_df
