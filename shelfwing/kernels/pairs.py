"""Kernels that select which cells of a tile a task emits."""

from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa

from shelfwing.kernels.forest import merge_components
from shelfwing.kernels.tile import Cells, Tile

Batches = Iterator[pa.RecordBatch]

# Maps an array of scores to a boolean mask of those to keep.
ScorePredicate = Callable[[np.ndarray], np.ndarray]


def _select_cells(cells: Cells, selector: np.ndarray) -> Cells:
    return cells[0][selector], cells[1][selector]


def _build_scored_batches(
    tile: Tile,
    scores: np.ndarray,
    cells: Cells,
    fields: Sequence[str],
    by_name: bool = True,
) -> Batches:
    metrics = {"score": scores[cells]}
    if "residue" in fields:
        metrics["residue"] = tile.residues(cells)
    if "dot" in fields:
        metrics["dot"] = tile.numerators(cells)
    if "n_shared_words" in fields:
        metrics["n_shared_words"] = tile.shared_words()[cells].astype(np.int64)
    return tile.describe(cells, fields, by_name, **metrics)


def _threshold_scores(tile: Tile, threshold: Fraction) -> np.ndarray:
    """Return the tile's scores, zeroing those below ``threshold`` when compared as exact fractions."""
    scores = tile.scores()
    if threshold > 0:
        rounded = float(threshold)
        scores[scores < rounded] = 0
        borderline = np.nonzero(scores == rounded)
        scores[
            _select_cells(
                borderline,
                tile.residues(borderline) < float(threshold - Fraction(rounded)),
            )
        ] = 0
    return scores


def _mask_skipped_books(tile: Tile, scores: np.ndarray) -> None:
    """Zero each row's score for the book named in its ``skip`` column, in place."""
    skip_columns = tile.column_of(tile.books["skip"].take(tile.rows))
    scores[np.flatnonzero(skip_columns >= 0), skip_columns[skip_columns >= 0]] = 0


def _sort_cells_by_score(tile: Tile, scores: np.ndarray, cells: Cells) -> Cells:
    """Sort cells by exact score descending, breaking ties by the smaller book name and then the larger."""
    a = tile.name_places[tile.rows[cells[0]]]
    b = tile.name_places[tile.columns[cells[1]]]
    return _select_cells(
        cells,
        np.lexsort(
            (np.maximum(a, b), np.minimum(a, b), -tile.residues(cells), -scores[cells])
        ),
    )


def top_k_per_row(
    scores: np.ndarray,
    k: int,
    tie_break: Callable[[Cells], np.ndarray],
    min_scores: np.ndarray | float = 0.0,
) -> Cells:
    """Return each row's top ``k`` positive cells that reach ``min_scores``.

    Ties are broken by higher ``tie_break``, then by name.
    """
    kth_idx = max(scores.shape[1] - k, 0)
    cutoffs = np.maximum(np.full(len(scores), np.finfo(scores.dtype).tiny), min_scores)
    exceeds_k = np.count_nonzero(scores >= cutoffs[:, None], axis=1) > k
    cutoffs[exceeds_k] = np.partition(scores[exceeds_k], kth_idx, axis=1)[:, kth_idx]
    cells = np.nonzero(scores >= cutoffs[:, None])
    cells = _select_cells(
        cells, np.lexsort((-tie_break(cells), -scores[cells], cells[0]))
    )
    rank = np.arange(len(cells[0])) - np.searchsorted(cells[0], cells[0])
    return _select_cells(cells, rank < k)


def filter_pairs_by_score(
    tile: Tile, fields: Sequence[str], predicate: ScorePredicate
) -> Batches:
    """Return the pairs whose score, which may be 0, satisfies ``predicate``."""
    scores = tile.scores()
    mask = predicate(scores)
    return _build_scored_batches(
        tile, scores, np.nonzero(np.triu(mask, 1) if tile.on_diagonal else mask), fields
    )


def every_pair(tile: Tile, fields: Sequence[str]) -> Batches:
    """Return all pairs, including those that score 0."""
    return filter_pairs_by_score(
        tile, fields, lambda scores: np.ones(scores.shape, bool)
    )


def score_quantiles(tile: Tile, fields: Sequence[str], n_parts: int) -> Batches:
    """Yield the quantiles that split the tile's distinct scores into ``n_parts`` equal-sized buckets."""
    yield pa.record_batch(
        [np.quantile(np.unique(tile.scores()), np.arange(1, n_parts) / n_parts)],
        names=fields,
    )


def find_overlapping_pairs(tile: Tile, fields: Sequence[str]) -> Batches:
    """Return the pairs that share a word, regardless of score, since stored weights can be 0 or negative."""
    return _build_scored_batches(
        tile, tile.scores(), np.nonzero(tile.shared_words()), fields
    )


def pairs_reaching(tile: Tile, fields: Sequence[str], threshold: Fraction) -> Batches:
    """Return the pairs with a positive score of at least ``threshold``."""
    scores = _threshold_scores(tile, threshold)
    return _build_scored_batches(tile, scores, np.nonzero(scores > 0), fields)


def best_pairs(tile: Tile, fields: Sequence[str], k: int) -> Batches:
    """Return the tile's top ``k`` pairs with a positive score."""
    scores = tile.scores()
    row_maxima = np.sort(scores.max(axis=1))
    cutoff = row_maxima[-k] if len(row_maxima) >= k else 0
    cells = _sort_cells_by_score(
        tile, scores, np.nonzero((scores >= cutoff) & (scores > 0))
    )
    return _build_scored_batches(tile, scores, (cells[0][:k], cells[1][:k]), fields)


def _top_k_cells(tile: Tile, scores: np.ndarray, k: int) -> Cells:
    _mask_skipped_books(tile, scores)
    return top_k_per_row(scores, k, tile.residues, tile.values("floor")[tile.rows])


def best_matches(tile: Tile, fields: Sequence[str], k: int) -> Batches:
    """Return each row's top ``k`` matches with a positive score of at least the row's ``floor``."""
    scores = tile.scores()
    return _build_scored_batches(
        tile, scores, _top_k_cells(tile, scores, k), fields, by_name=False
    )


def rows_with_matches(
    tile: Tile, fields: Sequence[str], k: int, schema: pa.Schema
) -> Batches:
    """Yield each row's book with its ``best_matches`` in a ``matches`` list column, cast to ``schema``."""
    scores = tile.scores()
    cells = _top_k_cells(tile, scores, k)
    arrays = [
        tile.books["book"].take(tile.columns[cells[1]]),
        scores[cells],
        tile.residues(cells),
    ]
    offsets = np.searchsorted(cells[0], np.arange(len(tile.rows) + 1))
    matches = pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(arrays, ["book_b", "score", "residue"])
    )
    yield tile.books.take(tile.rows).append_column("matches", matches).select(
        fields
    ).cast(schema)


def strongest_links(tile: Tile, fields: Sequence[str], threshold: Fraction) -> Batches:
    """Yield the maximum spanning forest of the tile's pairs with a positive score of at least ``threshold``.

    Any other pair is the minimum-weight edge of a cycle, so it cannot be in a larger graph's forest either.
    """
    scores = _threshold_scores(tile, threshold)
    component = tile.name_places
    scores[component[tile.rows, None] == component[tile.columns]] = 0
    while scores.any():
        row_comp = component[tile.rows]
        col_comp = component[tile.columns]
        best = np.full(len(component), np.finfo(np.float64).tiny)
        np.maximum.at(best, row_comp, scores.max(axis=1))
        np.maximum.at(best, col_comp, scores.max(axis=0))
        cells = _sort_cells_by_score(
            tile,
            scores,
            np.nonzero((scores == best[row_comp, None]) | (scores == best[col_comp])),
        )
        selected_edges, component = merge_components(
            component, tile.rows[cells[0]], tile.columns[cells[1]]
        )
        yield from _build_scored_batches(
            tile, scores, _select_cells(cells, selected_edges), fields
        )
        scores[component[tile.rows, None] == component[tile.columns]] = 0


def path_widths(tile: Tile, fields: Sequence[str]) -> Batches:
    """For each book in a diagonal tile, yield the bottleneck score of its widest path to one central book."""
    scores = tile.scores()
    scores += scores.T
    widths = np.zeros(len(scores))
    unvisited = np.ones(len(scores), bool)
    widths[np.median(scores, axis=1).argmax()] = np.inf
    while unvisited.any():
        book = np.where(unvisited, widths, -1).argmax()
        unvisited[book] = False
        widths = np.maximum(widths, np.minimum(scores[book], widths[book]))
    yield pa.record_batch([tile.books["book"], widths], names=fields)


def largest_contributions(
    tile: Tile, fields: Sequence[str], threshold: Fraction
) -> Batches:
    """Return the largest single-word contribution (``product``) for each pair that reaches ``threshold``."""
    scores = _threshold_scores(tile, threshold)
    _mask_skipped_books(tile, scores)
    cells = np.nonzero(scores > 0)
    return tile.describe(cells, fields, product=tile.largest_products(cells))


def close_in_other_words(
    tile: Tile, fields: Sequence[str], k: int, max_overlap: float
) -> Batches:
    """Return each row's ``k`` nearest neighbours by ``embedding`` with Jaccard word overlap at most ``max_overlap``."""
    embedding = (
        tile.books["embedding"].flatten().to_numpy().reshape(len(tile.length), -1)
    )
    cosine = embedding[tile.rows] @ embedding[tile.columns].T
    n_shared = tile.shared_words().astype(np.float64)
    jaccard = n_shared / (
        tile.n_terms[tile.rows, None] + tile.n_terms[tile.columns] - n_shared
    )
    cosine[jaccard > max_overlap] = 0
    _mask_skipped_books(tile, cosine)
    cells = top_k_per_row(cosine, k, lambda candidates: -jaccard[candidates])
    return tile.describe(
        cells, fields, by_name=False, cosine=cosine[cells], word_overlap=jaccard[cells]
    )
