"""Top-k search within given score windows over one tile of anchors and candidates.

By the Cauchy-Schwarz inequality, a candidate's scores against two anchors differ by at most the distance between
the anchors times the candidate's norm. Anchors are therefore traversed along their minimum spanning tree. Each child
widens its parent's score bounds and rescores only the candidates whose bounds overlap one of its windows. Candidates
are processed in slabs. After each slab, any window with k hits is tightened to the scores that could still qualify.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from shelfwing.llm.batches import list_offsets, find_run_starts

INT64_INFO = np.iinfo(np.int64)

# Number of cells per tree level whose score bounds are held in memory at a time.
CELLS_AT_ONCE = 2**18

# Number of candidates in the first slab, kept small so that windows tighten early. Later slabs double in size.
FIRST_SLAB = 256

# Scoring a cell individually costs about as much as this many cells of a matrix product.
CELLS_PER_SINGLE = 32

# Inner products are exact in float64 as long as neither vector's norm exceeds this value.
MAX_EXACT_NORM = 2.0**26

# Edge lengths are padded by this fraction of their endpoints' norms so that rounding never narrows a bound.
ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Vectors:
    """The vectors on one side of a tile, sorted by id and stored as int64 (``whole``) and float64 (``doubles``)."""

    ids: np.ndarray
    labels: np.ndarray
    whole: np.ndarray
    doubles: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table, width: int) -> "Vectors":
        """Build from sorted rows of ``vec_id``, ``label`` and ``vector``, zero-padding each vector to ``width``."""
        lists = rows["vector"].combine_chunks()
        ints = np.zeros((len(rows), width), np.int64)
        ints[np.arange(width) < np.diff(list_offsets(lists))[:, None]] = (
            lists.flatten().to_numpy()
        )
        doubles = ints.astype(np.float64)
        return cls(
            rows["vec_id"].to_numpy(),
            rows["label"].to_numpy(),
            ints,
            doubles,
            np.linalg.norm(doubles, axis=1),
        )

    def __getitem__(self, index: slice | np.ndarray) -> "Vectors":
        return Vectors(
            self.ids[index],
            self.labels[index],
            self.whole[index],
            self.doubles[index],
            self.norms[index],
        )


@dataclass(frozen=True)
class TreeLevel:
    """The anchors at one depth, their ``parents`` as indices into the previous level, and the ``edges``' lengths."""

    members: np.ndarray
    parents: np.ndarray
    edges: np.ndarray


def build_spanning_tree(anchors: Vectors) -> list[TreeLevel]:
    """Build the minimum spanning tree with Prim's algorithm. The root's parent is the zero vector, which scores 0."""
    size, points = len(anchors.ids), anchors.doubles
    min_sq_dist = np.full(size, np.inf)
    parent = np.zeros(size, np.int64)
    depth = np.zeros(size, np.int64)
    unvisited, current = np.arange(size) > 0, 0
    for _ in range(size - 1):
        sq_dist = (
            anchors.norms**2
            + anchors.norms[current] ** 2
            - 2 * (points @ points[current])
        )
        is_closer = unvisited & (sq_dist < min_sq_dist)
        min_sq_dist[is_closer], parent[is_closer] = sq_dist[is_closer], current
        current = min_sq_dist.argmin()
        unvisited[current], min_sq_dist[current], depth[current] = (
            False,
            np.inf,
            depth[parent[current]] + 1,
        )
    edge_lengths = np.linalg.norm(points - points[parent], axis=1)
    edge_lengths[0] = anchors.norms[0]
    edge_lengths += ROUNDING_TOLERANCE * (anchors.norms + anchors.norms[parent])
    members = np.split(
        np.argsort(depth, kind="stable"), np.cumsum(np.bincount(depth))[:-1]
    )
    level_pairs = zip([members[0], *members], members)
    return [
        TreeLevel(nodes, prev.searchsorted(parent[nodes]), edge_lengths[nodes])
        for prev, nodes in level_pairs
    ]


def _rescore(anchors: Vectors, candidates: Vectors, wanted: np.ndarray) -> np.ndarray:
    """Return a matrix with the exact score, clipped to the int64 range, in every ``wanted`` cell."""
    is_exact = (anchors.norms <= MAX_EXACT_NORM)[:, None] & (
        candidates.norms <= MAX_EXACT_NORM
    )
    if np.count_nonzero(wanted) * CELLS_PER_SINGLE > wanted.size:
        scores = (anchors.doubles @ candidates.doubles.T * is_exact).astype(np.int64)
    else:
        scores, (rows, columns) = np.zeros(wanted.shape, np.int64), np.nonzero(
            wanted & is_exact
        )
        scores[rows, columns] = np.einsum(
            "ij,ij->i", anchors.whole[rows], candidates.whole[columns]
        )
    for row in np.flatnonzero((wanted & ~is_exact).any(axis=1)):
        columns = np.flatnonzero(wanted[row] & ~is_exact[row])
        products = candidates.whole[columns].astype(object) @ anchors.whole[row].astype(
            object
        )
        scores[row, columns] = np.clip(products, INT64_INFO.min, INT64_INFO.max)
    return scores


def score_levels(
    anchors: Vectors, levels: list[TreeLevel], candidates: Vectors, windows: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each level's anchors, a mask of the candidates that may fall in their windows, and those scores.

    ``windows`` holds the minimum and maximum score for each anchor and window.
    """
    estimate = margin = np.zeros((1, len(candidates.ids)))
    for level in levels:
        estimate = estimate[level.parents]
        margin = margin[level.parents] + np.outer(level.edges, candidates.norms)
        lower_bound = estimate - margin
        upper_bound = estimate + margin
        overlaps = np.zeros(estimate.shape, bool)
        for low, high in (
            windows[level.members].astype(np.float64).transpose(1, 2, 0)[..., None]
        ):
            overlaps |= (upper_bound >= np.where(low <= high, low, np.inf)) & (
                lower_bound <= high
            )
        scores = _rescore(anchors[level.members], candidates, overlaps)
        estimate = np.where(overlaps, scores, estimate)
        margin = np.where(overlaps, 0, margin)
        yield level.members, overlaps, scores


def _first_k_per_window(hits: np.ndarray, k: int) -> np.ndarray:
    anchor, window, vec_id, score = hits.T
    hits = hits[np.lexsort([vec_id, ~score, window, anchor])]
    starts = find_run_starts(hits[:, 0], hits[:, 1])
    return hits[
        np.arange(len(hits)) - np.repeat(starts, np.diff(starts, append=len(hits))) < k
    ]


def _top_k_mask(rows: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of each row's top ``k`` scores, preferring earlier ones on ties. ``rows`` must be ascending."""
    sizes = np.bincount(rows)
    is_filled = np.arange(max(sizes.max(), k)) < sizes[:, None]
    padded = np.full(is_filled.shape, INT64_INFO.min)
    padded[is_filled] = scores
    kth = np.partition(padded, -k, axis=1)[:, [-k]]
    return ((padded > kth) | (padded == kth) & (np.cumsum(padded == kth, axis=1) <= k))[
        is_filled
    ]


def _slabs(size: int, max_slab_size: int) -> Iterator[slice]:
    start = 0
    while start < size:
        stop = start + min(max(start, FIRST_SLAB), max_slab_size)
        yield slice(start, stop)
        start = stop


def _tighten_windows(
    windows: np.ndarray, anchor_ids: np.ndarray, best: np.ndarray, k: int
) -> None:
    """Raise the lower bound of each window with ``k`` hits in the sorted ``best`` to its k-th score, in place."""
    starts = find_run_starts(best[:, 0], best[:, 1])
    anchor_id, window, _, score = best[
        starts[np.diff(starts, append=len(best)) == k] + k - 1
    ].T
    windows[anchor_ids.searchsorted(anchor_id), window, 0] = score


def top_k_in_windows(
    anchors: Vectors, candidates: Vectors, windows: np.ndarray, k: int, same_label: bool
) -> np.ndarray:
    """Return (anchor id, window index, candidate id, score) rows for the top ``k`` candidates in each window.

    A candidate must share the anchor's label if ``same_label`` is set, and have a different label otherwise.
    Candidates with the anchor's own id are excluded. Ties go to the smaller id.
    """
    levels = build_spanning_tree(anchors)
    windows = windows.copy()
    best = np.zeros((0, 4), np.int64)
    max_slab_size = max(CELLS_AT_ONCE // max(len(level.members) for level in levels), 1)
    for slab_slice in _slabs(len(candidates.ids), max_slab_size):
        slab, hits = candidates[slab_slice], [best]
        for members, overlaps, scores in score_levels(anchors, levels, slab, windows):
            ids = anchors.ids[members]
            bounds = windows[members]
            eligible = (
                overlaps
                & (scores >= bounds[:, :, 0].min(axis=1, keepdims=True))
                & (ids[:, None] != slab.ids)
            )
            eligible &= (anchors.labels[members, None] == slab.labels) == same_label
            rows, columns = np.nonzero(eligible)
            pair_scores = scores[rows, columns]
            for window, (low, high) in enumerate(bounds.transpose(1, 2, 0)):
                hit_idx = np.flatnonzero(
                    (pair_scores >= low[rows]) & (pair_scores <= high[rows])
                )
                if len(hit_idx) > k * len(members):
                    hit_idx = hit_idx[
                        _top_k_mask(rows[hit_idx], pair_scores[hit_idx], k)
                    ]
                hit = (
                    ids[rows[hit_idx]],
                    np.full(len(hit_idx), window),
                    slab.ids[columns[hit_idx]],
                    pair_scores[hit_idx],
                )
                hits.append(np.column_stack(hit))
        best = _first_k_per_window(np.concatenate(hits), k)
        _tighten_windows(windows, anchors.ids, best, k)
    return best
