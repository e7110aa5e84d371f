"""Array-based implementation of Boruvka's spanning forest algorithm, for graphs that fit in one task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def merge_components(
    component: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge each component along its best edge; return the selected edges and each node's new component.

    Edges run from ``src`` to ``dst``. They must be sorted best first and connect different components.
    """
    endpoints = component[src], component[dst]
    best_edge = np.full(len(component), len(src))
    for endpoint in endpoints:
        np.minimum.at(best_edge, endpoint, np.arange(len(src)))
    ids = np.arange(len(component))
    linked_ids = ids[best_edge < len(src)]
    selected_edges = best_edge[linked_ids]
    parent = ids.copy()
    parent[linked_ids] = (
        endpoints[0][selected_edges] + endpoints[1][selected_edges] - linked_ids
    )
    # When two components select the same edge, the one with the smaller id becomes the root.
    parent = np.where(parent[parent] == ids, np.minimum(ids, parent), parent)
    while (parent[parent] != parent).any():
        parent = parent[parent]
    return np.unique(selected_edges), parent[component]


def finish_forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the spanning forest of ``u``-``v`` edges sorted best first, labelling each edge with its ``root``."""
    edge_batches = list(batches)
    if not edge_batches:
        return
    edges = pa.concat_batches(edge_batches)
    nodes = pa.concat_arrays([edges["u"], edges["v"]]).dictionary_encode()
    src, dst = nodes.indices.to_numpy().reshape(2, -1)
    component = np.arange(len(nodes.dictionary))
    in_forest = np.zeros(len(src), bool)
    while len(cross_edges := np.flatnonzero(component[src] != component[dst])):
        selected_edges, component = merge_components(
            component, src[cross_edges], dst[cross_edges]
        )
        in_forest[cross_edges[selected_edges]] = True
    yield edges.filter(in_forest).append_column(
        "root", nodes.dictionary.take(component[src[in_forest]])
    )
