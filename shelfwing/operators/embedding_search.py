"""Approximate nearest-neighbour search for books with similar embeddings but low word overlap.

Uses an inverted file (IVF) index: each book is indexed in the cell of its nearest centroid, and each query
searches several of its nearest cells. That number is calibrated by an exact search for a few hundred probe books.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, pmod, xxhash64

from shelfwing.kernels import pairs
from shelfwing.kernels.weights import CELLS_PER_SLICE
from shelfwing.operators import tiles
from shelfwing.operators.approximate import N_PROBES, DEFAULT_RECALL, sample_probe_books
from shelfwing.operators.copies import limit_duplicates
from shelfwing.operators.ranking import top_per_group
from shelfwing.operators.tiles import BLOCK_SIZE
from shelfwing.workspace import checkpoint

BOOKS_PER_CELL = 512

# Centroids are sent to every task, so their number is capped. Beyond the cap, cells grow and are split into blocks.
MAX_CELLS = 65_536

MATCH_SCHEMA = "book_a string, book_b string, cosine double, word_overlap double"


def _sample_centroids(books: DataFrame, books_per_cell: int) -> np.ndarray:
    """Sample about one embedding per ``books_per_cell`` books, and at least one, to use as centroids."""
    n_books = books.count()
    n_cells = min(math.ceil(n_books / books_per_cell), MAX_CELLS)
    hash_bucket = pmod(xxhash64("book"), lit(max(n_books, 1)))
    sampled = (
        books.filter(hash_bucket < 2 * n_cells + 100)
        .orderBy(hash_bucket, "book")
        .limit(n_cells)
    )
    return np.array([row.embedding for row in sampled.select("embedding").collect()])


def _assign_to_cells(books: DataFrame, centres: np.ndarray, n_cells: int) -> DataFrame:
    """Assign each book to its ``n_cells`` nearest centroids, returning one row per book and ``cell``."""

    def append_nearest_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in pa.table(batch).to_batches(
                max(CELLS_PER_SLICE // len(centres), 1)
            ):
                cosines = (
                    chunk["embedding"].flatten().to_numpy().reshape(len(chunk), -1)
                    @ centres.T
                )
                cell_ids = np.argpartition(-cosines, n_cells - 1, axis=1)[:, :n_cells]
                cell_lists = pa.ListArray.from_arrays(
                    np.arange(len(chunk) + 1) * n_cells, cell_ids.ravel()
                )
                yield chunk.append_column("cells", cell_lists)

    schema = books.withColumn("cells", lit(None).cast("array<bigint>")).schema
    return checkpoint(books.mapInArrow(append_nearest_cells, schema)).selectExpr(
        "* EXCEPT (cells)", "explode(cells) AS cell"
    )


class EmbeddingSearch:
    """Finds each book's ``k`` nearest neighbours by embedding, among books with low word overlap.

    The input is term vectors with a unit-length ``embedding``. ``word_overlap``, the fraction of two
    books' distinct words that occur in both, is at most ``max_overlap``. Each query searches its
    ``n_searched`` nearest ``centres``, which achieves approximately the target ``recall``.
    """

    def __init__(
        self,
        books: DataFrame,
        k: int = 5,
        max_overlap: float = 0.15,
        recall: float = DEFAULT_RECALL,
        n_probes: int = N_PROBES,
        books_per_cell: int = BOOKS_PER_CELL,
    ):
        self._books, self._k = books, k
        self._kernel = partial(pairs.close_in_other_words, k=k, max_overlap=max_overlap)
        candidates = limit_duplicates(books, k + 1)
        self.centres = _sample_centroids(candidates, books_per_cell)
        self._filed = _assign_to_cells(candidates, self.centres, 1)
        self.n_searched = self._cells_needed(
            sample_probe_books(books, n_probes), recall
        )

    def _best(self, queries: DataFrame, indexed_books: DataFrame) -> DataFrame:
        query_rows = queries.withColumn("skip", col("book"))
        matches = tiles.map_groups(
            query_rows, indexed_books, "cell", self._kernel, MATCH_SCHEMA, BLOCK_SIZE
        )
        return top_per_group(
            matches, "book_a", [desc("cosine"), "word_overlap", "book_b"], self._k
        )

    def _cells_needed(self, probes: DataFrame, recall: float) -> int:
        exact_matches = self._best(
            *(df.withColumn("cell", lit(0)) for df in (probes, self._filed))
        )
        matches_with_cell = exact_matches.join(
            self._filed.selectExpr("book AS book_b", "cell"), "book_b"
        )
        cell_ranks = []
        for row in matches_with_cell.join(
            probes.selectExpr("book AS book_a", "embedding"), "book_a"
        ).collect():
            cosines = self.centres @ row.embedding
            cell_ranks.append(np.count_nonzero(cosines >= cosines[row.cell]))
        return (
            int(np.quantile(cell_ranks, recall, method="higher")) if cell_ranks else 1
        )

    def neighbours(self) -> DataFrame:
        """Return the top matches per ``book``, with ``rank``, ``neighbour``, ``cosine`` and ``word_overlap``."""
        top_matches = self._best(
            _assign_to_cells(self._books, self.centres, self.n_searched), self._filed
        )
        return top_matches.selectExpr(
            "book_a AS book", "rank", "book_b AS neighbour", "cosine", "word_overlap"
        )
