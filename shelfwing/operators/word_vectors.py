"""Word vectors from latent semantic analysis: words that occur in the same books get similar vectors.

The factorization uses a randomized range finder (Halko, Martinsson and Tropp, 2011), with matrix products
implemented as joins and aggregations. Book and word vectors stay in DataFrames, so the vocabulary size is
unbounded; only a Gram matrix of a few dozen rows and columns is collected to the driver.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from shelfwing.operators.skew import join_lookup_table
from shelfwing.operators.vectors import build_tfidf_unit_vectors
from shelfwing.workspace import checkpoint

DIMENSIONS = 16
OVERSAMPLING_DIMENSIONS = 8
POWER_ITERATIONS = 3

MIN_VARIANCE_RATIO = 1e-10


def _weighted_sum(n_dims: int) -> Column:
    """Return an aggregate expression for the element-wise sum of ``vector``, weighted by ``n``."""
    return expr(
        f"array({', '.join(f'sum(n * vector[{i}])' for i in range(n_dims))}) AS vector"
    )


def _orthonormalize(
    words: DataFrame, n_dims: int, max_components: int
) -> tuple[DataFrame, int]:
    """Project word vectors onto up to ``max_components`` unit-norm components; return them and the component count."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_gram = np.zeros((n_dims, n_dims))
        for batch in batches:
            matrix = batch["vector"].flatten().to_numpy().reshape(len(batch), n_dims)
            partial_gram += matrix.T @ matrix
        yield pa.record_batch(
            {"cell": np.arange(n_dims**2), "value": partial_gram.ravel()}
        )

    words = checkpoint(words)
    gram_cells = (
        words.select("vector")
        .mapInArrow(compute_partial_gram, "cell bigint, value double")
        .groupBy("cell")
        .sum("value")
    )
    gram = np.zeros(n_dims**2)
    for cell, value in gram_cells.collect():
        gram[cell] = value
    eigenvalues, eigenvectors = np.linalg.eigh(gram.reshape(n_dims, n_dims))
    top_indices = np.flatnonzero(eigenvalues >= MIN_VARIANCE_RATIO * eigenvalues[-1])[
        ::-1
    ][:max_components]
    projection = eigenvectors[:, top_indices] / np.sqrt(
        np.maximum(eigenvalues[top_indices], np.finfo(float).tiny)
    )

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            projected = (
                batch["vector"].flatten().to_numpy().reshape(len(batch), n_dims)
                @ projection
            )
            vectors = pa.ListArray.from_arrays(
                np.arange(len(batch) + 1) * len(top_indices), projected.ravel()
            )
            yield pa.record_batch({"word": batch["word"], "vector": vectors})

    return words.mapInArrow(project, "word string, vector array<double>"), len(
        top_indices
    )


class WordVectors:
    """Word embeddings fitted on term vectors of any vocabulary. ``words`` holds each ``word`` and its ``vector``."""

    def __init__(self, vectors: DataFrame, dimensions: int = DIMENSIONS):
        self._books = build_tfidf_unit_vectors(vectors, damped=True)
        self._width = dimensions + OVERSAMPLING_DIMENSIONS
        random_vector = f"transform(sequence(1, {self._width}), at -> xxhash64(book, at) / {2**63}D) AS vector"
        books = self._books.selectExpr("terms", random_vector)
        for iteration in range(POWER_ITERATIONS + 1):
            books = self._summed() if iteration else books
            words = (
                books.selectExpr("vector", "inline(terms)")
                .groupBy("word")
                .agg(_weighted_sum(self._width))
            )
            max_components = (
                dimensions if iteration == POWER_ITERATIONS else self._width
            )
            self.words, self._width = _orthonormalize(
                words, self._width, max_components
            )

    def _summed(self) -> DataFrame:
        term_embeddings = join_lookup_table(
            self._books.selectExpr("book", "inline(terms)"), self.words, ["word"]
        )
        return self._books.join(
            term_embeddings.groupBy("book").agg(_weighted_sum(self._width)), "book"
        )

    def books(self) -> DataFrame:
        """Return checkpointed term vectors with an ``embedding``: the L2-normalized weighted sum of word vectors."""
        norm = expr(
            "greatest(sqrt(aggregate(vector, 0D, (total, x) -> total + x * x)), 1e-12)"
        )
        embedding_expr = "zip_with(vector, array_repeat(norm, size(vector)), (x, norm) -> x / norm) AS embedding"
        return checkpoint(
            self._summed()
            .withColumn("norm", norm)
            .selectExpr("* EXCEPT (vector, norm)", embedding_expr)
        )
