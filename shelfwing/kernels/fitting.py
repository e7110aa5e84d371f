"""Per-batch computations for one k-means or topic model iteration. Model matrices have one row per word."""

import numpy as np

# A book's topic mixture has converged once no other can improve its per-word likelihood by more than this fraction.
MIX_TOLERANCE = 0.01
MAX_MIX_STEPS = 10_000


def _normalize_rows(weights: np.ndarray) -> np.ndarray:
    return weights / np.linalg.norm(weights, axis=1, keepdims=True)


def _find_nearest_centroids(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmax(points @ centres - (centres**2).sum(axis=0) / 2, axis=1)


def cluster_sums(
    weights: np.ndarray, centres: np.ndarray, previous: np.ndarray
) -> np.ndarray:
    """Return each cluster's sum of unit vectors, followed by its size and its number of newly assigned books."""
    points = _normalize_rows(weights)
    assignments = _find_nearest_centroids(points, centres)
    is_reassigned = assignments != _find_nearest_centroids(points, previous)
    return (
        np.c_[points, np.ones(len(points)), is_reassigned].T
        @ np.eye(centres.shape[1])[assignments]
    )


def cluster_and_distance(
    weights: np.ndarray, centres: np.ndarray, means: np.ndarray
) -> np.ndarray:
    """Return each book's nearest centroid and its distance to that cluster's mean."""
    points = _normalize_rows(weights)
    assignments = _find_nearest_centroids(points, centres)
    return np.c_[assignments, np.linalg.norm(points - means.T[assignments], axis=1)]


def topic_mixes(counts: np.ndarray, topics: np.ndarray) -> np.ndarray:
    """Estimate each book's maximum-likelihood mixture of the given topics."""
    mixtures = np.full((len(counts), topics.shape[1]), 1 / topics.shape[1])
    active_rows = np.arange(len(counts))
    word_freqs = counts / counts.sum(axis=1, keepdims=True)
    for _ in range(MAX_MIX_STEPS):
        update_factors = (word_freqs / (mixtures[active_rows] @ topics.T)) @ topics
        mixtures[active_rows] *= update_factors
        # The log-likelihood is concave, so the largest update factor bounds the remaining improvement.
        is_unconverged = update_factors.max(axis=1) > 1 + MIX_TOLERANCE
        if not is_unconverged.any():
            return mixtures
        active_rows = active_rows[is_unconverged]
        word_freqs = word_freqs[is_unconverged]
    raise RuntimeError(f"the topic mixes did not converge in {MAX_MIX_STEPS} steps")


def topic_counts(counts: np.ndarray, topics: np.ndarray) -> np.ndarray:
    """Return each word's expected count per topic, with its log-likelihood in the last column."""
    mixtures = topic_mixes(counts, topics)
    likelihood = mixtures @ topics.T
    return np.c_[
        topics * ((counts / likelihood).T @ mixtures),
        (counts * np.log(likelihood)).sum(axis=0),
    ]
