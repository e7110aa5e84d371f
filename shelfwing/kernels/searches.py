"""Kernels that evaluate a batch of searches against postings, one shard of books at a time."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfwing.kernels.leaders import TopKMatches
from shelfwing.kernels.pairs import top_k_per_row
from shelfwing.kernels.tile import Cells, division_residue

SEARCHES_PER_STEP = 128


class SearchBatch:
    """``(search, word)`` rows sorted by search. Each search spans ``n_terms`` rows of ``terms`` from ``first``."""

    def __init__(self, terms: pa.Table):
        self.terms = terms.sort_by("search")
        names, words = (
            self.terms[name].combine_chunks().dictionary_encode()
            for name in ("search", "word")
        )
        self.names = names.dictionary
        self.n_terms = np.bincount(names.indices.to_numpy())
        self.first = np.cumsum(self.n_terms) - self.n_terms
        self.words = words.dictionary
        self.word = words.indices.to_numpy()

    def cells(self, postings: pa.Table) -> tuple[Cells, pa.Array]:
        """Return each posting's word and book indices, and the books sorted by name.

        Words that appear in no search share one extra index.
        """
        books = postings["book"].combine_chunks().dictionary_encode()
        order = pc.sort_indices(books.dictionary).to_numpy()
        word_idx = (
            pc.index_in(postings["word"], self.words)
            .fill_null(len(self.words))
            .to_numpy()
        )
        return (
            word_idx,
            np.argsort(order)[books.indices.to_numpy()],
        ), books.dictionary.take(order)

    def combine(
        self, word_matrix: np.ndarray, operation: np.ufunc, search_idx: np.ndarray
    ) -> Iterator[Cells]:
        """Yield chunks of ``search_idx`` with each search's ``word_matrix`` rows reduced by ``operation``."""
        longest_first = search_idx[np.argsort(-self.n_terms[search_idx])]
        for start in range(0, len(search_idx), SEARCHES_PER_STEP):
            chunk = longest_first[start : start + SEARCHES_PER_STEP]
            offsets = self.first[chunk]
            sizes = self.n_terms[chunk]
            combined = word_matrix[self.word[offsets]]
            for position in range(1, sizes[0]):
                next_rows = word_matrix[self.word[offsets[sizes > position] + position]]
                operation(
                    combined[: len(next_rows)],
                    next_rows,
                    out=combined[: len(next_rows)],
                )
            yield chunk, combined


def _top_k_normalized_sums(
    sums: np.ndarray, lengths: np.ndarray, min_scores: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return the row, column, score and residue of each row's top ``k`` ``sums / lengths`` reaching ``min_scores``."""

    def compute_residues(cells: Cells) -> np.ndarray:
        return division_residue(sums[cells].astype(np.float64), lengths[cells[1]])

    scores = sums / lengths
    cells = top_k_per_row(scores, k, compute_residues, min_scores)
    return *cells, scores[cells], compute_residues(cells)


def best_books(
    terms: pa.Table, shards: Iterator[pa.Table], fields: Sequence[str], k: int
) -> list[pa.RecordBatch]:
    """Return each search's top ``k`` books that reach its ``floor``.

    A search skips any shard whose score upper bound, the sum of its words' maximum weights, is below that floor.
    """
    searches = SearchBatch(terms)
    top_k = TopKMatches(
        searches.names, searches.terms["floor"].to_numpy()[searches.first], k
    )
    for postings in shards:
        (cells, books), n = searches.cells(postings), postings["n"].to_numpy()
        lengths = np.ones(len(books))
        max_weights = np.zeros(len(searches.words) + 1)
        lengths[cells[1]] = postings["length"].to_numpy()
        np.maximum.at(max_weights, cells[0], n / lengths[cells[1]])
        counts = np.zeros(
            (len(max_weights), len(books)),
            np.min_scalar_type(int(np.bincount(cells[1], n).max())),
        )
        counts[cells] = n
        # The margin allows for floating-point rounding error in the sum.
        upper_bounds = np.add.reduceat(max_weights[searches.word], searches.first) * (
            1 + 1e-9
        )
        for chunk, sums in searches.combine(
            counts, np.add, np.flatnonzero(upper_bounds >= top_k.floors)
        ):
            row, column, *metrics = _top_k_normalized_sums(
                sums, lengths, top_k.floors[chunk], k
            )
            top_k.add(
                [
                    pa.record_batch(
                        [searches.names.take(chunk[row]), books.take(column), *metrics],
                        fields,
                    )
                ]
            )
    return top_k.best()


def count_holders(
    terms: pa.Table, shards: Iterator[pa.Table], fields: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Count the books that contain all of each search's words, omitting searches with no matches."""
    searches = SearchBatch(terms)
    n_books = np.zeros(len(searches.names), np.int64)
    for postings in shards:
        (word_idx, book_idx), books = searches.cells(postings)
        bitmaps = np.zeros((len(searches.words) + 1, len(books) // 64 + 1), np.uint64)
        np.bitwise_or.at(
            bitmaps,
            (word_idx, book_idx // 64),
            np.uint64(1) << (book_idx % 64).astype(np.uint64),
        )
        for chunk, intersection in searches.combine(
            bitmaps, np.bitwise_and, np.arange(len(n_books))
        ):
            n_books[chunk] += np.bitwise_count(intersection).sum(axis=1, dtype=np.int64)
    yield pa.record_batch([searches.names, n_books], fields).filter(n_books > 0)
