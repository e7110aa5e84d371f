"""Streaming top-k selection of each query's matches across blocks of books."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfwing.kernels.blocks import iter_tiles
from shelfwing.kernels.pairs import best_matches

# The match buffer is pruned to the top k per query whenever it grows by this factor.
BUFFER_FACTOR = 1.25

_RANKING_SORT_KEYS = [
    ("query", "ascending"),
    ("score", "descending"),
    ("residue", "descending"),
    ("book_b", "ascending"),
]


class TopKMatches:
    """Tracks the top ``k`` matches for each of ``queries`` and the minimum scores (``floors``) new matches must reach.

    Each match has ``book_a`` (the query), ``book_b`` (the matched book), ``score`` and ``residue`` columns.
    """

    def __init__(self, queries: pa.Array, min_scores: np.ndarray, k: int):
        self.queries = queries
        self.floors = min_scores.copy()
        self.k = k
        self._found, self._n_kept = [], 0

    def add(self, matches: Iterable[pa.RecordBatch]) -> None:
        """Buffer additional matches, pruning the buffer if it has grown too large."""
        self._found += filter(len, matches)
        if sum(map(len, self._found)) > BUFFER_FACTOR * self._n_kept:
            self._cut()

    def best(self) -> list[pa.RecordBatch]:
        """Return up to ``k`` top matches per query."""
        if self._found:
            self._cut()
        return self._found

    def _cut(self) -> None:
        matches = pa.Table.from_batches(self._found).combine_chunks()
        query_idx = pc.index_in(matches["book_a"], self.queries)
        order = pc.sort_indices(
            matches.append_column("query", query_idx), _RANKING_SORT_KEYS
        ).to_numpy()
        sorted_query_idx = query_idx.to_numpy()[order]
        rank = np.arange(len(sorted_query_idx)) - np.searchsorted(
            sorted_query_idx, sorted_query_idx
        )
        top_matches = matches.take(order[rank < self.k])
        is_kth = rank == self.k - 1
        self.floors[sorted_query_idx[is_kth]] = matches["score"].to_numpy()[
            order[is_kth]
        ]
        self._found, self._n_kept = top_matches.to_batches(), len(top_matches)


def best_of_blocks(
    rows: pa.Table, blocks: Iterator[pa.Table], fields: Sequence[str], k: int
) -> list[pa.RecordBatch]:
    """Return each row's top ``k`` ``best_matches`` across all blocks."""
    top_k = TopKMatches(rows["book"].combine_chunks(), rows["floor"].to_numpy(), k)
    for column_block in blocks:
        rows_with_floors = rows.drop_columns("floor").append_column(
            "floor", pa.array(top_k.floors.copy())
        )
        for tile in iter_tiles(rows_with_floors, [column_block]):
            top_k.add(best_matches(tile, fields, k))
    return top_k.best()
