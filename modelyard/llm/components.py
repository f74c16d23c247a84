"""Connected components, computed without collecting the graph, regardless of component size."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from modelyard.llm.corpus import materialize
from modelyard.operators.rows import join_skewed_lookup


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots are omitted.

    ``edges_df`` has endpoint columns ``a`` and ``b``. Each iteration links a node's smaller
    neighbors to its minimum neighbor, then links the node to that neighbor's own minimum neighbor.
    This preserves connectivity and shortens paths until every component is a star (based on Kiveris
    et al., 2014). Each iteration is materialized, so losing an executor recomputes only one.
    """
    node, root = col("node"), col("root")
    pairs_df = edges_df.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    pairs_df = materialize(pairs_df.where(node != root).distinct())
    while True:
        min_root_df = pairs_df.groupBy("node").agg(F.min("root").alias("lowest"))
        next_root_df = min_root_df.select(
            node.alias("root"), col("lowest").alias("next_root")
        )
        joined_df = join_skewed_lookup(
            join_skewed_lookup(pairs_df, min_root_df, ["node"]), next_root_df, ["root"]
        )
        is_min_root = root == col("lowest")
        new_root = coalesce("next_root", "root")
        updated_df = joined_df.select(
            when(is_min_root, node).otherwise(root).alias("node"),
            when(is_min_root, new_root).otherwise(col("lowest")).alias("root"),
            (~is_min_root | col("next_root").isNotNull()).alias("changed"),
        )
        updated_df = materialize(
            updated_df.groupBy("node", "root").agg(F.max("changed").alias("changed"))
        )
        pairs_df = updated_df.drop("changed")
        if not updated_df.agg(F.max("changed")).first()[0]:
            return pairs_df


def local_connected_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component, given an in-memory edge list."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        src, dst = roots[src], roots[dst]
        src, dst = src[src != dst], dst[src != dst]
    return roots
