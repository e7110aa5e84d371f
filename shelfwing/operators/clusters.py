"""Clustering and topic modelling of books, fitted in iterative passes over all term vectors."""

import math
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from shelfwing.kernels import fitting
from shelfwing.operators.spectral import MAX_PASSES, WeightMatrix
from shelfwing.operators.vectors import filter_nonempty_vectors
from shelfwing.workspace import create_empty_df

SEED = 7

# Clustering has converged when at most this fraction of the books would be reassigned.
CONVERGENCE_FRACTION = 0.01

# Topics separate slowly at first, so run a minimum number of passes, then stop once perplexity improves by under 1%.
MIN_TOPIC_PASSES = 6
CONVERGENCE_GAIN = 0.01
TOPIC_SMOOTHING = 1e-3


def cluster_books(vectors: DataFrame, k: int = 8) -> DataFrame:
    """Run k-means on L2-normalised word counts and return each book's ``cluster`` and ``distance`` to its centroid.

    Each pass scans all books and collects only sums per word and cluster. All books start in one
    cluster, and an empty cluster is reseeded by randomly splitting the cluster with the highest inertia.
    """
    matrix = WeightMatrix(filter_nonempty_vectors(vectors))
    n_words = len(matrix.words)
    if n_words == 0:
        return create_empty_df(
            vectors.sparkSession, "book string, cluster int, distance double"
        )
    rng = np.random.default_rng(SEED)
    prev_centroids = centroids = np.zeros((n_words, k))
    for iteration in range(MAX_PASSES):
        totals = matrix.total(
            partial(fitting.cluster_sums, centres=centroids, previous=prev_centroids),
            (n_words + 2, k),
        )
        sums = totals[:-2]
        sizes = totals[-2]
        n_reassigned = totals[-1]
        if iteration > 0 and n_reassigned.sum() <= CONVERGENCE_FRACTION * sizes.sum():
            break
        means = sums / np.maximum(sizes, 1)
        max_inertia_cluster = np.argmax(sizes * (1 - (means**2).sum(axis=0)))
        split_centroids = means[:, [max_inertia_cluster]] + 1e-6 * rng.standard_normal(
            (n_words, k)
        )
        prev_centroids = centroids
        centroids = np.where(sizes > 0, means, split_centroids)
    else:
        raise RuntimeError(f"the clusters did not converge in {MAX_PASSES} passes")
    assignments = matrix.per_book(
        partial(fitting.cluster_and_distance, centres=prev_centroids, means=means),
        "fit",
    )
    return assignments.selectExpr(
        "book", "int(fit[0]) AS cluster", "fit[1] AS distance"
    )


def learn_topics(vectors: DataFrame, k: int = 8) -> DataFrame:
    """Return each topic's word distribution (``kind`` = ``word``) and each book's topic mixture (``kind`` = ``book``).

    The model is probabilistic latent semantic analysis (PLSA), fitted by expectation maximisation. Each pass
    scans all books, fits their mixtures on the executors and collects only counts per word and topic.
    """
    counts = WeightMatrix(filter_nonempty_vectors(vectors).withColumn("length", lit(1)))
    n_words = len(counts.words)
    if n_words == 0:
        return create_empty_df(
            vectors.sparkSession,
            "kind string, item string, topic int, probability double",
        )
    topics = counts.column_sums[:, None] * np.random.default_rng(SEED).gamma(
        4, size=(n_words, k)
    )
    topics /= topics.sum(axis=0)
    log_likelihood = -math.inf
    for iteration in range(1, MAX_PASSES + 1):
        totals = counts.total(
            partial(fitting.topic_counts, topics=topics), (n_words, k + 1)
        )
        topics = totals[:, :k] + TOPIC_SMOOTHING
        topics /= topics.sum(axis=0)
        prev_log_likelihood = log_likelihood
        log_likelihood = totals[:, k].sum() / counts.column_sums.sum()
        if (
            iteration >= MIN_TOPIC_PASSES
            and log_likelihood - prev_log_likelihood < CONVERGENCE_GAIN
        ):
            break
    else:
        raise RuntimeError(f"the topics did not converge in {MAX_PASSES} passes")
    word_topics = counts.per_word(topics, "mix").selectExpr(
        "'word' AS kind", "word AS item", "mix"
    )
    book_topics = counts.per_book(
        partial(fitting.topic_mixes, topics=topics), "mix"
    ).selectExpr("'book'", "book", "mix")
    return word_topics.union(book_topics).selectExpr(
        "kind", "item", "posexplode(mix) AS (topic, probability)"
    )
