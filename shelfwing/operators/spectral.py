"""Spectral analysis of the score matrix without materializing it.

With ``W`` the book-by-word weight matrix, the score matrix is ``W W'``. Its leading eigenvectors
and its random walk both follow from the word-by-word Gram matrix ``W' W``, which is aggregated in one
pass over the books. The cost is linear in the corpus size, and only vocabulary-sized sums are collected.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit

from shelfwing.kernels.weights import (
    SHARD_SCHEMA,
    add_shards,
    assemble_shards,
    sum_into_shards,
    iter_weight_slices,
)
from shelfwing.operators.vectors import postings, filter_nonempty_vectors
from shelfwing.workspace import checkpoint

# Models store a few values per word. Up to MAX_DIRECT_WORDS, W' W (32 MB) is computed in one pass;
# above that, it is applied to a few vectors at a time over several passes.
MAX_MODEL_WORDS = 250_000
MAX_DIRECT_WORDS = 2048
MAX_PASSES = 200
MAX_COLLECTED_VALUES = 2_000_000

DAMPING = 0.85
MIN_SINGULAR_RATIO = 1e-5


class WeightMatrix:
    """A view of book vectors as the distributed matrix ``W``, with one column per distinct word."""

    def __init__(self, vectors: DataFrame):
        self.vectors = vectors.select("book", "length", "terms")
        self._n_tasks = self.vectors.rdd.getNumPartitions()
        word_totals = (
            postings(vectors).groupBy("word").agg(F.sum("weight").alias("total"))
        )
        totals_table = word_totals.limit(MAX_MODEL_WORDS + 1).toArrow().sort_by("word")
        if totals_table.num_rows > MAX_MODEL_WORDS:
            raise ValueError(
                f"models support vocabularies of at most {MAX_MODEL_WORDS:,} words"
            )
        self.words = totals_table["word"].combine_chunks()
        self.column_sums = totals_table["total"].to_numpy()

    def total(
        self, statistic: Callable[[np.ndarray], np.ndarray], shape: tuple[int, int]
    ) -> np.ndarray:
        """Sum ``statistic``, which returns a matrix of the given shape, over row slices of ``W``.

        Each task computes a partial sum. If these are too large to collect, another stage aggregates them first.
        """
        words = self.words

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return sum_into_shards(
                statistic(weights) for _, weights in iter_weight_slices(batches, words)
            )

        shards = self.vectors.mapInArrow(compute_partial_sums, SHARD_SCHEMA)
        if self._n_tasks * math.prod(shape) > MAX_COLLECTED_VALUES:
            shards = shards.groupBy("shard").applyInArrow(add_shards, SHARD_SCHEMA)
        return assemble_shards(shards.toArrow(), shape)

    def per_book(
        self, transform: Callable[[np.ndarray], np.ndarray], output_column: str
    ) -> DataFrame:
        """Return each ``book`` with its row of ``transform(W)`` as an array column."""
        words = self.words

        def transform_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for books, weights in iter_weight_slices(batches, words):
                values = transform(weights)
                offsets = np.arange(len(books) + 1) * values.shape[1]
                yield pa.record_batch(
                    {
                        "book": books,
                        output_column: pa.ListArray.from_arrays(
                            offsets, values.ravel()
                        ),
                    }
                )

        return self.vectors.mapInArrow(
            transform_batches, f"book string, {output_column} array<double>"
        )

    def per_word(self, values: np.ndarray, output_column: str) -> DataFrame:
        """Return each ``word`` with its row of ``values`` as an array column."""
        column = pa.array(list(values), pa.list_(pa.float64()))
        return self.vectors.sparkSession.createDataFrame(
            pa.table({"word": self.words, output_column: column})
        )

    def leading_factors(
        self, k: int, max_direct_words: int = MAX_DIRECT_WORDS
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return up to ``k`` singular values in descending order, and their right singular vectors as columns."""
        n_words = len(self.words)
        if n_words == 0:
            return np.zeros(0), np.zeros((0, 0))
        if n_words <= max_direct_words:
            eigenvalues, components = np.linalg.eigh(
                self.total(lambda weights: weights.T @ weights, (n_words, n_words))
            )
        else:
            eigenvalues, components = self._iterate_subspace(k)
        singular_values = np.sqrt(np.maximum(eigenvalues[::-1][:k], 0))
        components = components[:, ::-1][:, :k]
        is_significant = singular_values > MIN_SINGULAR_RATIO * singular_values[0]
        signs = np.sign(
            components[
                np.abs(components).argmax(axis=0), np.arange(components.shape[1])
            ]
        )
        return singular_values[is_significant], (components * signs)[:, is_significant]

    def _iterate_subspace(
        self, k: int, tolerance: float = 1e-3
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the leading eigenpairs of ``W' W`` by subspace iteration, in ascending order."""
        product = np.random.default_rng(0).standard_normal((len(self.words), 3 * k))
        for _ in range(MAX_PASSES):
            basis = np.linalg.qr(product)[0]
            product = self.total(
                lambda weights, basis=basis: weights.T @ (weights @ basis), basis.shape
            )
            eigenvalues, rotation = np.linalg.eigh(basis.T @ product)
            residual_norms = np.linalg.norm(
                product @ rotation - basis @ rotation * eigenvalues, axis=0
            )
            if (
                residual_norms
                <= tolerance
                * np.maximum(eigenvalues, MIN_SINGULAR_RATIO**2 * eigenvalues[-1])
            )[-k:].all():
                return eigenvalues, basis @ rotation
        raise RuntimeError(f"the factors did not converge in {MAX_PASSES} passes")


def compute_latent_factors(
    vectors: DataFrame, k: int = 10, max_direct_words: int = MAX_DIRECT_WORDS
) -> DataFrame:
    """Return each book's ``coordinate`` on the ``k`` leading factors. Dot products of coordinates approximate scores."""
    matrix = WeightMatrix(filter_nonempty_vectors(vectors))
    singular_values, components = matrix.leading_factors(k, max_direct_words)
    coordinates = matrix.per_book(lambda weights: weights @ components, "coordinates")
    return coordinates.selectExpr(
        "book", "posexplode(coordinates) AS (place, coordinate)"
    ).select(
        "book",
        (col("place") + 1).alias("factor"),
        get(lit(singular_values.tolist()).cast("array<double>"), "place").alias(
            "singular_value"
        ),
        "coordinate",
    )


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve ``matvec(x) = rhs`` for ``x``, where ``matvec`` is a symmetric positive definite operator."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    for _ in range(MAX_PASSES):
        squared_residual_norm = np.vdot(residual, residual)
        if squared_residual_norm <= 1e-26 * np.vdot(rhs, rhs):
            return solution
        product = matvec(direction)
        step_size = squared_residual_norm / np.vdot(direction, product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = (
            residual + np.vdot(residual, residual) / squared_residual_norm * direction
        )
    raise RuntimeError(f"the walk did not converge in {MAX_PASSES} passes")


def centrality(
    vectors: DataFrame,
    damping: float = DAMPING,
    max_direct_words: int = MAX_DIRECT_WORDS,
) -> DataFrame:
    """Compute each book's PageRank in the graph whose edge weights are the similarity scores.

    Let ``d`` be a book's summed score with all others and ``e = d + damping * w.w``. Up to a common
    factor its rank is ``d * (damping * w.z + 1) / e``, or 1 if ``d`` is 0, where ``z``, the flow
    through each word, solves ``(I - damping * W' W / e) z = W' / e``. Solving that small system
    gives the stationary distribution without iterating the random walk.
    """
    matrix = WeightMatrix(vectors)
    column_sums = matrix.column_sums
    n_words = len(matrix.words)

    def compute_degree(weights: np.ndarray) -> np.ndarray:
        return (weights * (column_sums - weights)).sum(axis=1, keepdims=True)

    def compute_inverse_e(weights: np.ndarray) -> np.ndarray:
        d = compute_degree(weights)
        return 1 / np.where(
            d > 0, d + damping * (weights**2).sum(axis=1, keepdims=True), np.inf
        )

    def propagate_to_words(weights: np.ndarray, values: np.ndarray) -> np.ndarray:
        return weights.T @ (values * compute_inverse_e(weights))

    if n_words == 0:
        flow = np.zeros((0, 1))
    elif n_words <= max_direct_words:
        shape = (n_words, n_words + 1)
        augmented_matrix = matrix.total(
            lambda weights: propagate_to_words(
                weights, np.c_[weights, np.ones(len(weights))]
            ),
            shape,
        )
        flow = np.linalg.solve(
            np.eye(n_words) - damping * augmented_matrix[:, :-1],
            augmented_matrix[:, -1:],
        )
    else:
        flow = _solve_conjugate_gradient(
            lambda z: z
            - damping
            * matrix.total(
                lambda weights: propagate_to_words(weights, weights @ z), z.shape
            ),
            matrix.total(
                lambda weights: propagate_to_words(weights, np.ones(1)), (n_words, 1)
            ),
        )

    def compute_rank(weights: np.ndarray) -> np.ndarray:
        d = compute_degree(weights)
        return np.where(
            d > 0,
            d * (damping * (weights @ flow) + 1) * compute_inverse_e(weights),
            1.0,
        )

    ranks = checkpoint(
        matrix.per_book(compute_rank, "rank").selectExpr("book", "rank[0] AS rank")
    )
    rank_sum = ranks.selectExpr("coalesce(sum(rank), 1)").first()[0]
    return ranks.select("book", (col("rank") / rank_sum).alias("centrality"))
