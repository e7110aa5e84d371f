"""Connected components, computed in NumPy for the edges of one tile and in Spark for the full graph.

Both implementations hook every node to its smallest neighbor, flatten the trees by pointer jumping, and repeat
on the edges between different trees. This converges in a logarithmic number of steps, even on long chains.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from shelfwing.workspace import checkpoint, create_empty_df


def find_local_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, given edges from ``src`` to ``dst``."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        is_cross_edge = roots[src] != roots[dst]
        src = roots[src[is_cross_edge]]
        dst = roots[dst[is_cross_edge]]
    return roots


def _relabel_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their roots, and flag the relabeled rows as ``moved``."""
    joined_df = df.join(
        roots.select(col("node").alias(column), col("root").alias("new")),
        column,
        "left",
    )
    return joined_df.withColumns(
        {column: coalesce("new", column), "moved": col("new").isNotNull()}
    ).drop("new")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    oriented_edges = edges.selectExpr(
        "greatest(node, root) AS node", "least(node, root) AS root"
    )
    return checkpoint(oriented_edges.filter("node != root").distinct())


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node in its component, its ``root``, given (``node``, ``root``) edges.

    Nodes that are their own root are omitted. To limit skew, high-degree nodes are only grouped with partial
    aggregation, or joined in plain shuffles that adaptive query execution can split.
    """
    components = create_empty_df(edges.sparkSession, "node bigint, root bigint")
    edges = _canonicalize_edges(edges)
    while not edges.isEmpty():
        roots = checkpoint(edges.groupBy("node").agg(F.min("root").alias("root")))
        while (
            not (roots := checkpoint(_relabel_with_roots(roots, "root", roots)))
            .filter("moved")
            .isEmpty()
        ):
            continue
        components = checkpoint(
            _relabel_with_roots(components, "root", roots)
            .unionByName(roots)
            .select("node", "root")
        )
        edges = _canonicalize_edges(
            _relabel_with_roots(
                _relabel_with_roots(edges, "node", roots), "root", roots
            )
        )
    return components
