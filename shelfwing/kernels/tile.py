"""A tile of the score matrix, with one block of books as its rows and one block as its columns."""

from collections.abc import Callable, Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Values of the ``side`` column. In a diagonal tile of a symmetric matrix, each book is both a row and a column.
ROW, COLUMN, BOTH = 0, 1, 2

WORDS_PER_SLAB = 2048
PAIRS_PER_STEP = 128
ROWS_PER_BATCH = 65_536

Cells = tuple[np.ndarray, np.ndarray]


def _split_high_low(value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    scaled = value * (2.0**27 + 1)
    high = scaled - (scaled - value)
    return high, value - high


def division_residue(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    """Compute the rounding error of ``numerator / denominator`` using Dekker's exact product.

    For integers below 2**53, sorting by quotient and then by residue matches the order of the
    exact fractions, even when two different fractions round to the same double.
    """
    quotient = numerator / denominator
    product = quotient * denominator
    (q_high, q_low), (d_high, d_low) = _split_high_low(quotient), _split_high_low(
        denominator
    )
    product_error = (
        (q_high * d_high - product) + q_high * d_low + q_low * d_high
    ) + q_low * d_low
    return ((numerator - product) - product_error) / denominator + 0.0


class Tile:
    """The term vectors that Spark has grouped into one tile.

    Books are sorted by name, so comparing positions is equivalent to comparing names. ``rows`` and
    ``columns`` hold positions, and a cell is a pair of indices into them. If a ``slot`` column is
    present, it is the primary sort key and takes precedence over the name when ordering two books.
    """

    def __init__(self, books: pa.Table):
        sort_keys = [
            (name, "ascending")
            for name in ("slot", "book")
            if name in books.column_names
        ]
        self.books = books.sort_by(sort_keys).combine_chunks().to_batches()[0]
        side = self.values("side")
        self.rows = np.flatnonzero(side != COLUMN)
        self.columns = np.flatnonzero(side != ROW)
        self.on_diagonal = side[0] == BOTH
        self.length = np.maximum(self.values("length"), 1).astype(np.float64)
        terms = self.books["terms"]
        entries = terms.flatten()
        self.n_terms = terms.value_lengths().to_numpy()
        self._owner = terms.value_parent_indices().to_numpy()
        self._word = entries.field("word").dictionary_encode().indices.to_numpy()
        self._amount = entries.field("n").to_numpy().astype(np.float64)
        self._is_whole = pa.types.is_integer(entries.field("n").type)
        self._dots = None

    @cached_property
    def name_places(self) -> np.ndarray:
        """Map each position to the first one with the same name, since a book can be both a row and a column."""
        name_ids = self.books["book"].dictionary_encode().indices.to_numpy()
        return np.searchsorted(name_ids, name_ids)

    def values(self, name: str) -> np.ndarray:
        """Return a column of ``books`` as a NumPy array indexed by position."""
        return self.books[name].to_numpy(zero_copy_only=False)

    def column_of(self, names: pa.Array) -> np.ndarray:
        """Return the column index of each named book, or -1 if it is not among the columns."""
        return (
            pc.index_in(names, self.books["book"].take(self.columns))
            .fill_null(-1)
            .to_numpy()
        )

    def _common_words(self) -> np.ndarray:
        """Return a mask of the words that can affect a score: those in both a row and a different column."""
        n_words = self._word.max(initial=-1) + 1
        doc_freq = np.bincount(self._word, minlength=n_words)
        if self.on_diagonal:
            return doc_freq > 1
        row_doc_freq = np.bincount(
            self._word[self.values("side")[self._owner] == ROW], minlength=n_words
        )
        return (row_doc_freq > 0) & (row_doc_freq < doc_freq)

    def _slabs(self, values: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield dense matrices for the row and column books, ``WORDS_PER_SLAB`` shared words at a time."""
        is_shared = self._common_words()
        word_idx = np.where(is_shared, np.cumsum(is_shared) - 1, -1)[self._word]
        # Within a slab, row books precede column books, and each group is sorted by name.
        book_idx = np.argsort(np.argsort(self.values("side"), kind="stable"))[
            self._owner
        ]
        for start in range(0, is_shared.sum(), WORDS_PER_SLAB):
            width = min(WORDS_PER_SLAB, is_shared.sum() - start)
            in_slab = (word_idx >= start) & (word_idx < start + width)
            slab = np.zeros((len(self.length), width), values.dtype)
            slab[book_idx[in_slab], word_idx[in_slab] - start] = values[in_slab]
            yield slab[: len(self.rows)], slab[-len(self.columns) :]

    def _product(self, values: np.ndarray) -> np.ndarray:
        total = np.zeros((len(self.rows), len(self.columns)), values.dtype)
        for left, right in self._slabs(values):
            total += left @ right.T
        return np.triu(total, 1) if self.on_diagonal else total

    def _double_product(self) -> np.ndarray:
        """Compute the dot products in double precision.

        Infinite values are handled separately, as multiplying them by the zeros of books without the word gives NaN.
        """
        inf_words = np.unique(self._word[np.isinf(self._amount)])
        if not len(inf_words):
            return self._product(self._amount)
        total = self._product(np.where(np.isin(self._word, inf_words), 0, self._amount))
        for word in inf_words:
            values = np.full(len(self.length), np.nan)
            values[self._owner[self._word == word]] = self._amount[self._word == word]
            row_mask = ~np.isnan(values[self.rows])
            column_mask = ~np.isnan(values[self.columns])
            with np.errstate(invalid="ignore"):
                products = np.outer(
                    values[self.rows[row_mask]], values[self.columns[column_mask]]
                )
                total[np.ix_(row_mask, column_mask)] += products
        return np.triu(total, 1) if self.on_diagonal else total

    def dots(self) -> np.ndarray:
        """Compute the dot product of the term counts for every cell."""
        # No dot product exceeds the largest sum of squares, and float32 is exact for integers up to 2**24.
        fits_float32 = (
            self._is_whole
            and np.bincount(self._owner, self._amount**2).max(initial=0) <= 2**24
        )
        return (
            self._product(self._amount.astype(np.float32))
            if fits_float32
            else self._double_product()
        )

    def scores(self) -> np.ndarray:
        """Compute the score of every cell. Diagonal tiles populate only the strict upper triangle.

        Counts are multiplied before dividing by the lengths, so each score is independent of
        summation order and is the double nearest to the exact fraction.
        """
        self._dots = self.dots()
        lengths = np.outer(self.length[self.rows], self.length[self.columns])
        return np.divide(self._dots, lengths, out=lengths)

    def shared_words(self) -> np.ndarray:
        """Count the words shared by the two books of each cell."""
        return self._product(np.ones(len(self._word), np.float32))

    def _length_products(self, cells: Cells) -> np.ndarray:
        return self.length[self.rows[cells[0]]] * self.length[self.columns[cells[1]]]

    def largest_products(self, cells: Cells) -> np.ndarray:
        """Return the largest single-word contribution to each cell's score."""
        max_products = np.zeros(len(cells[0]))
        for left, right in self._slabs(self._amount):
            for start in range(0, len(max_products), PAIRS_PER_STEP):
                chunk = slice(start, start + PAIRS_PER_STEP)
                products = left[cells[0][chunk]] * right[cells[1][chunk]]
                max_products[chunk] = np.maximum(
                    max_products[chunk], products.max(axis=1)
                )
        return max_products / self._length_products(cells)

    def numerators(self, cells: Cells) -> np.ndarray:
        """Return the cells' dot products, assuming integer counts. Call ``scores`` first."""
        return self._dots[cells].astype(np.int64)

    def residues(self, cells: Cells) -> np.ndarray:
        """Return the ``division_residue`` of the cells' scores. Call ``scores`` first."""
        return division_residue(
            self._dots[cells].astype(np.float64), self._length_products(cells)
        )

    def describe(
        self,
        cells: Cells,
        fields: Sequence[str],
        by_name: bool = True,
        **metrics: np.ndarray,
    ) -> Iterator[pa.RecordBatch]:
        """Yield record batches with one row per cell and the given fields.

        A field is a key of ``metrics``, a book column suffixed with ``_a`` or ``_b``, or a column that is constant
        across the tile. Book ``a`` is the one that sorts first if ``by_name`` is set, and the row book otherwise.
        """
        a, b = self.rows[cells[0]], self.columns[cells[1]]
        if by_name:
            a, b = np.minimum(a, b), np.maximum(a, b)

        def get_column(field: str, chunk: slice) -> np.ndarray | pa.Array:
            if field in metrics:
                return metrics[field][chunk]
            if field.endswith("_b"):
                return self.books[field.removesuffix("_b")].take(b[chunk])
            return self.books[field.removesuffix("_a")].take(a[chunk])

        for start in range(0, len(a), ROWS_PER_BATCH):
            chunk = slice(start, start + ROWS_PER_BATCH)
            yield pa.record_batch({field: get_column(field, chunk) for field in fields})


# Maps a tile and the requested field names to output batches.
Kernel = Callable[[Tile, Sequence[str]], Iterator[pa.RecordBatch]]
