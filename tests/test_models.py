"""Tests that validate models against dense linear algebra references or by accuracy on held-out data."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import count, expr

from shelfwing.kernels import fitting
from shelfwing.operators import clusters, delay_models, spectral
from shelfwing.operators.embedding_search import EmbeddingSearch
from shelfwing.operators.subjects import predict_subjects
from shelfwing.operators.tokens import count_split_tokens, sum_token_counts
from shelfwing.operators.word_vectors import WordVectors
from shelfwing.plans import flight_feed, learning
from shelfwing.plans.inputs import load_book_vectors
from shelfwing.sources.tables import read_table
from tests import brute_force
from tests.odd_tables import offset_time
from tests.support import (
    assert_rows,
    make_corpus,
    make_input_df,
    make_indexer,
    rows,
    read_table_rows,
)

all_sizes = pytest.mark.parametrize(
    "data_dir", ["tiny_sample_dir", "sample_dir", "odd_dir"], indirect=True
)


def build_weight_matrix(data_dir):
    """Return the books, words and dense weight matrix, excluding books with no vocabulary words."""
    return brute_force.to_dense_matrix(
        {book: row for book, row in brute_force.load_weights(data_dir).items() if row}
    )


def reference_centrality(data_dir):
    books, _, weights = brute_force.to_dense_matrix(brute_force.load_weights(data_dir))
    scores = weights @ weights.T
    np.fill_diagonal(scores, 0)
    scores[scores.sum(axis=1) == 0] = 1
    transition_matrix = 0.85 * scores / scores.sum(axis=1, keepdims=True) + 0.15 / len(
        books
    )
    return list(zip(books, np.linalg.matrix_power(transition_matrix, 512)[0].tolist()))


def assert_leading_factors(df, data_dir, k):
    books, _, weights = build_weight_matrix(data_dir)
    singular_values = np.linalg.svd(weights, compute_uv=False)[:k]
    singular_values = singular_values[singular_values > 1e-5 * singular_values[0]]
    actual = sorted(rows(df))
    assert [row[:2] for row in actual] == [
        (book, factor + 1) for book in books for factor in range(len(singular_values))
    ]
    assert [row[2] for row in actual] == pytest.approx(
        np.tile(singular_values, len(books))
    )
    coordinates = np.array([row[3] for row in actual]).reshape(len(books), -1)
    assert (coordinates / singular_values).T @ (
        coordinates / singular_values
    ) == pytest.approx(np.eye(len(singular_values)), abs=1e-5)
    residuals = np.linalg.norm(
        weights @ weights.T @ coordinates - singular_values**2 * coordinates, axis=0
    )
    assert (residuals <= 0.01 * singular_values**3).all()


def test_centrality_matches_stationary_distribution(spark, data_dir):
    assert_rows(
        learning.book_centrality(spark, data_dir), reference_centrality(data_dir)
    )


def test_centrality_with_distributed_aggregation(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(spectral, "MAX_COLLECTED_VALUES", 0)
    assert_rows(
        spectral.centrality(load_book_vectors(spark, sample_dir).repartition(3)),
        reference_centrality(sample_dir),
    )


@all_sizes
def test_latent_factors_are_singular_vectors(spark, data_dir):
    assert_leading_factors(learning.latent_factors(spark, data_dir), data_dir, 10)


def test_iterative_solvers_for_large_vocabulary_match_reference(
    spark, sample_dir, odd_dir
):
    assert_rows(
        spectral.centrality(load_book_vectors(spark, odd_dir), max_direct_words=0),
        reference_centrality(odd_dir),
    )
    assert_leading_factors(
        spectral.compute_latent_factors(load_book_vectors(spark, sample_dir), 10, 0),
        sample_dir,
        10,
    )


@all_sizes
def test_clusters_are_compact_and_converged(spark, data_dir):
    books, _, points = build_weight_matrix(data_dir)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    names, assignments, distances = map(
        np.array, zip(*sorted(rows(learning.book_clusters(spark, data_dir))))
    )
    cluster_ids, assignments = np.unique(assignments, return_inverse=True)
    assert names.tolist() == books and set(cluster_ids) <= set(range(8))
    assert len(cluster_ids) == min(8, len(np.unique(points, axis=0)))
    centroids = np.array(
        [
            points[assignments == cluster].mean(axis=0)
            for cluster in range(len(cluster_ids))
        ]
    )
    centroid_distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(books)), assignments], abs=1e-9
    )
    assert (distances <= centroid_distances.min(axis=1) + 1e-9).mean() >= 0.95
    assert (distances**2).sum() <= 0.95 * ((points - points.mean(axis=0)) ** 2).sum()


def test_clustering_with_fewer_distinct_books_than_clusters(spark):
    vectors = make_indexer(spark, ["cat", "dog"]).vectors(
        make_corpus(spark, {"a": "cat", "b": "cat cat", "c": "dog"})
    )
    (_, a, *_), (_, b, *_), (_, c, *_) = actual = sorted(
        rows(clusters.cluster_books(vectors))
    )
    assert a == b != c and {distance for *_, distance in actual} == {0}


@all_sizes
def test_topic_model_has_lower_perplexity_than_unigram_baseline(spark, data_dir):
    books, words, _ = build_weight_matrix(data_dir)
    all_counts = brute_force.count_words_by_book(
        brute_force.load_texts(data_dir), brute_force.load_base_stop_words(data_dir)
    )
    counts = np.array([[all_counts[book][word] for word in words] for book in books])
    actual = sorted(rows(learning.book_topics(spark, data_dir)))
    items = [("book", book) for book in books] + [("word", word) for word in words]
    assert [row[:3] for row in actual] == [
        (*item, topic) for item in items for topic in range(8)
    ]
    mixtures, topics = np.split(
        np.array([row[3] for row in actual]).reshape(-1, 8), [len(books)]
    )
    assert min(mixtures.min(), topics.min()) >= 0
    assert mixtures.sum(axis=1) == pytest.approx(1) and topics.sum(
        axis=0
    ) == pytest.approx(1)
    log_likelihood_gain = (
        counts * np.log(mixtures @ topics.T / (counts.sum(axis=0) / counts.sum()))
    ).sum() / counts.sum()
    assert np.exp(-log_likelihood_gain) <= 0.85


def load_book_labels(data_dir):
    books = brute_force.count_words_by_book(
        dict.fromkeys(brute_force.load_texts(data_dir))
    )
    subjects = defaultdict(set)
    for row in read_table_rows(data_dir, "book_subjects"):
        if row["book"] in books and row["subject"] is not None:
            subjects[row["book"]].add(row["subject"])
    return sorted(books), {
        book: min(subjects[book])
        for book in sorted(subjects)
        if len(subjects[book]) == 1
    }


@pytest.mark.parametrize("data_dir", ["large_sample_dir", "odd_dir"], indirect=True)
def test_subjects_are_predicted_for_held_out_books(spark, data_dir):
    books, labels = load_book_labels(data_dir)
    splits = {book: "train" if i % 5 else "test" for i, book in enumerate(labels, 1)}
    actual = sorted(rows(learning.book_subject_model(spark, data_dir)))
    assert [row[:3] for row in actual] == [
        (book, splits.get(book, "unlabelled"), labels.get(book)) for book in books
    ]
    assert {row[3] for row in actual} <= {
        labels[book] for book in labels if splits[book] == "train"
    }
    for split in ("train", "test"):
        assert (
            np.mean(
                [
                    subject == predicted
                    for _, row_split, subject, predicted in actual
                    if row_split == split
                ]
            )
            >= 0.7
        )


def test_held_out_label_does_not_leak_into_training(spark):
    counts = sum_token_counts(
        count_split_tokens(
            make_corpus(
                spark, {"a": "cat", "b": "cat", "c": "cat", "d": "owl", "e": "owl ship"}
            )
        )
    )
    subjects = make_input_df(
        spark, "book_subjects", zip("abcde", ["pets", "pets", "pets", "birds", "ships"])
    )
    assert ("e", "test", "ships", "birds") in rows(predict_subjects(counts, subjects))


def test_semantic_neighbours_share_subject_with_low_word_overlap(
    spark, large_sample_dir
):
    books, labels = load_book_labels(large_sample_dir)
    actual = rows(learning.semantic_nearest_books(spark, large_sample_dir))
    assert all(
        book != other and 0 < cosine < 1.000001 and overlap <= 0.15
        for book, _, other, cosine, overlap in actual
    )
    assert len({row[0] for row in actual}) >= 0.9 * len(books)
    assert (
        np.mean(
            [
                labels[a] == labels[b]
                for a, _, b, *_ in actual
                if a in labels and b in labels
            ]
        )
        >= 0.7
    )


def test_embedding_search_meets_recall_target_with_many_cells(spark, large_sample_dir):
    vectors = load_book_vectors(spark, large_sample_dir)
    model = WordVectors(vectors)
    word_embeddings = dict(rows(model.words))
    assert word_embeddings.keys() == set(build_weight_matrix(large_sample_dir)[1]) and {
        *map(len, word_embeddings.values())
    } == {16}
    books = model.books()
    search = EmbeddingSearch(books, n_probes=100, books_per_cell=10)
    assert len(search.centres) > 90 and search.n_searched < len(search.centres) / 3

    names, embeddings, words = zip(
        *sorted(rows(books.select("book", "embedding", "terms.word")))
    )
    cosines, words = np.array(embeddings) @ np.array(embeddings).T, [
        set(book_words) for book_words in words
    ]
    cosines[
        np.array([[len(a & b) > 0.15 * len(a | b) for b in words] for a in words])
    ] = 0
    top5_cutoffs = dict(zip(names, np.sort(cosines, axis=1)[:, -5]))
    hits = sum(
        cosine >= top5_cutoffs[book] - 1e-9
        for book, _, _, cosine, _ in rows(search.neighbours())
    )
    assert hits >= 0.9 * 5 * len(names)


@pytest.mark.parametrize("fit", [clusters.cluster_books, clusters.learn_topics])
def test_fit_raises_when_not_converged(spark, odd_dir, monkeypatch, fit):
    monkeypatch.setattr(clusters, "MAX_PASSES", 1)
    with pytest.raises(RuntimeError, match="did not converge"):
        fit(load_book_vectors(spark, odd_dir))


def test_topic_mixtures_converge_or_raise(monkeypatch):
    counts = np.array([[26.0, 74.0]])
    topics = np.array([[0.9, 0.1], [0.1, 0.9]])
    assert fitting.topic_mixes(counts, topics)[0] == pytest.approx([0.2, 0.8], abs=0.01)
    monkeypatch.setattr(fitting, "MAX_MIX_STEPS", 1)
    with pytest.raises(RuntimeError, match="did not converge"):
        fitting.topic_mixes(counts, topics)


def test_semantic_neighbours_on_edge_case_data(spark, odd_dir):
    actual = rows(learning.semantic_nearest_books(spark, odd_dir))
    assert all(
        book != other and cosine > 0 and overlap <= 0.15
        for book, _, other, cosine, overlap in actual
    )


def split_train_test_flights(data_dir):
    flights = {
        row["flight_id"]: row
        for row in read_table_rows(data_dir, "flights")
        if row["origin"] is not None
    }.values()
    flights = [
        flight | {"delayed": (flight["dep_delay"] or 0) > 0} for flight in flights
    ]
    train = [flight for flight in flights if flight["sched_dep"].year < 2008]
    return train, [flight for flight in flights if flight["sched_dep"].year >= 2008]


def test_delay_risk_beats_base_rate_baseline(spark, data_dir):
    train, test = split_train_test_flights(data_dir)
    actual = sorted(rows(flight_feed.delay_risk_model(spark, data_dir)))
    assert [row[:2] for row in actual] == sorted(
        (flight["flight_id"], flight["delayed"]) for flight in test
    )
    _, delayed, probability = map(np.array, zip(*actual))
    assert ((probability >= 0) & (probability <= 1)).all()
    if len(train) >= 10_000:
        base_rate = np.mean([flight["delayed"] for flight in train])
        assert ((probability - delayed) ** 2).mean() <= 0.97 * (
            (base_rate - delayed) ** 2
        ).mean()


def test_delay_rate_forecast_beats_base_rate_baseline(spark, data_dir):
    train, test = split_train_test_flights(data_dir)
    outcomes = defaultdict(list)
    for flight in test:
        if flight["sched_dep"].year == 2008:
            outcomes[flight["origin"], flight["sched_dep"].month].append(
                100.0 * flight["delayed"]
            )
    keys = [
        (origin, month)
        for origin in {flight["origin"] for flight in train}
        for month in range(1, 13)
    ]
    result = flight_feed.delay_rate_forecast(spark, data_dir).toArrow()
    expected = [
        (
            *key,
            len(outcomes[key]),
            float(np.mean(outcomes[key])) if outcomes[key] else None,
        )
        for key in keys
    ]
    assert_rows(result.drop("forecast_pct"), expected)
    assert all(0 <= forecast <= 100 for forecast in result["forecast_pct"].to_pylist())
    if len(train) >= 10_000:
        baseline_pct = 100 * np.mean([flight["delayed"] for flight in train])
        squared_errors = Counter()
        for *_, forecast, n, pct in (row for row in rows(result) if row[3]):
            squared_errors.update(
                model=n * (forecast - pct) ** 2, overall=n * (baseline_pct - pct) ** 2
            )
        assert squared_errors["model"] <= 0.95 * squared_errors["overall"]


def test_delay_predictions_have_no_target_leakage(spark, odd_dir):
    flights_df = read_table(spark, odd_dir, "flights")
    perturbed_df = flights_df.withColumn(
        "dep_delay", expr("IF(year(sched_dep) < 2008, dep_delay, 99)")
    )
    risk = delay_models.delay_risk
    forecast = delay_models.monthly_forecast
    assert_rows(
        risk(perturbed_df, 2008).drop("delayed"),
        rows(risk(flights_df, 2008).drop("delayed")),
    )
    assert_rows(
        forecast(perturbed_df, 2008).drop("actual_pct"),
        rows(forecast(flights_df, 2008).drop("actual_pct")),
    )


def test_delay_risk_in_session_with_observed_metrics(spark, odd_dir):
    session = spark.newSession()
    session.range(1).observe(Observation(), count("*")).collect()
    assert len(rows(flight_feed.delay_risk_model(session, odd_dir))) == len(
        split_train_test_flights(odd_dir)[1]
    )


def test_delay_risk_with_single_class_or_empty_training_set(spark):
    flights = [
        (1, offset_time(), offset_time(), None, None, "A", None, 5),
        (2, offset_time(9000), offset_time(), None, None, "B", None, 0),
    ]
    flights_df = make_input_df(spark, "flights", flights)
    assert rows(delay_models.delay_risk(flights_df, 2008)) == [(2, False, 1.0)]
    assert_rows(
        delay_models.delay_risk(flights_df, 2000), [(1, True, 0.5), (2, False, 0.5)]
    )
