"""Tests that approximate jobs stay within their error bounds."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from shelfwing.operators import approximate
from shelfwing.operators.tokens import count_split_tokens
from shelfwing.operators.vectors import (
    build_vocabulary_and_vectors,
    filter_nonempty_vectors,
)
from shelfwing.plans import corpus, flight_feed, matching
from shelfwing.plans.inputs import load_book_vectors
from shelfwing.sources.tables import read_table
from shelfwing.sources.vocabulary import load_stop_words
from shelfwing.workspace import checkpoint, repartition_small_scan
from tests import brute_force
from tests.support import assert_rows, make_corpus, make_indexer, rows, read_table_rows


def build_score_matrix(data_dir):
    books, _, weights = brute_force.to_dense_matrix(brute_force.load_weights(data_dir))
    scores = weights @ weights.T
    np.fill_diagonal(scores, 0)
    return {book: i for i, book in enumerate(books)}, scores


@pytest.fixture(scope="module")
def large(spark, large_sample_dir):
    return load_book_vectors(spark, large_sample_dir), *build_score_matrix(
        large_sample_dir
    )


def assert_finds_neighbours(df, book_to_index, scores):
    scores_by_book = defaultdict(list)
    for book, rank, neighbour, score in sorted(rows(df)):
        assert score > 0 and score == pytest.approx(
            scores[book_to_index[book], book_to_index[neighbour]]
        )
        assert rank == len(scores_by_book[book]) + 1 <= 10
        scores_by_book[book].append(score)
    assert all(
        book_scores == sorted(book_scores, reverse=True)
        for book_scores in scores_by_book.values()
    )
    hits = sum(
        (scores[book_to_index[book]] > score * (1 + 1e-9)).sum() < 10
        for book in scores_by_book
        for score in scores_by_book[book]
    )
    assert hits >= 0.9 * np.minimum((scores > 0).sum(axis=1), 10).sum()


def assert_finds_pairs(df, book_to_index, scores):
    actual = rows(df)
    assert len({(a, b) for a, b, _ in actual if a < b}) == len(actual)
    assert [score for *_, score in actual] == pytest.approx(
        [scores[book_to_index[a], book_to_index[b]] for a, b, _ in actual]
    )
    assert all(score >= 0.004 for *_, score in actual)
    assert len(actual) >= int(0.9 * (scores >= 0.004).sum() / 2)


def assert_quantiles(df, scores):
    exact_scores = scores[np.triu_indices(len(scores), 1)]
    estimates = dict(rows(df))
    assert sorted(estimates) == [10, 25, 50, 75, 90, 95, 99]
    for percentile, score in estimates.items():
        assert (exact_scores < score * (1 - 1e-9)).mean() * 100 <= percentile + 0.5
        assert (exact_scores <= score * (1 + 1e-9)).mean() * 100 >= percentile - 0.5


def test_approx_nearest_books(spark, data_dir):
    assert_finds_neighbours(
        matching.approx_nearest_books(spark, data_dir), *build_score_matrix(data_dir)
    )


def test_approx_similar_pairs(spark, data_dir):
    assert_finds_pairs(
        matching.approx_similar_pairs(spark, data_dir), *build_score_matrix(data_dir)
    )


def test_approx_score_quantiles(spark, data_dir):
    assert_quantiles(
        matching.approx_score_quantiles(spark, data_dir),
        build_score_matrix(data_dir)[1],
    )


def test_finds_neighbours_for_books_outside_probe_sample(large):
    vectors_df, book_to_index, scores = large
    assert_finds_neighbours(
        approximate.find_approx_nearest_books(vectors_df, n_probes=100, block_size=300),
        book_to_index,
        scores,
    )


def test_candidate_selection_prunes_most_books_in_large_corpus(spark, large_sample_dir):
    documents_df = read_table(spark, large_sample_dir, "documents").selectExpr(
        "string(doc_id) AS book", "text"
    )
    _, vectors_df = build_vocabulary_and_vectors(
        count_split_tokens(
            repartition_small_scan(documents_df), load_stop_words(spark)
        ),
        load_stop_words(spark),
    )
    vectors_df = filter_nonempty_vectors(checkpoint(vectors_df))
    assert (
        approximate.select_candidate_neighbours(
            vectors_df, 10, approximate.DEFAULT_RECALL, 100, 2048
        ).count()
        < 0.5 * vectors_df.count()
    )


def test_duplicate_books_inherit_pairs_from_representative(spark):
    texts = {
        f"{text} {i}": text for text in ("cat", "cat dog", "owl") for i in range(4)
    } | {"one": "dog"}
    scores = brute_force.pair_scores(
        brute_force.compute_weights(
            brute_force.count_words_by_book(texts), {"cat", "dog", "owl"}
        )
    )
    vectors_df = make_indexer(spark, ["cat", "dog", "owl"]).vectors(
        make_corpus(spark, texts)
    )
    expected = [(*pair, float(score)) for pair, score in scores.items() if score]
    assert_rows(approximate.compute_approx_pair_scores(vectors_df, 0.004), expected)


def test_finds_pairs_among_books_outside_probe_sample(large):
    vectors_df, book_to_index, scores = large
    assert_finds_pairs(
        approximate.compute_approx_pair_scores(
            vectors_df, 0.004, n_probes=100, block_size=300
        ),
        book_to_index,
        scores,
    )


def test_estimates_quantiles_from_sampled_pairs(large):
    vectors_df, _, scores = large
    assert_quantiles(
        approximate.estimate_score_quantiles(
            vectors_df, (10, 25, 50, 75, 90, 95, 99), n_pairs=100_000
        ),
        scores,
    )


def test_probes_widen_search_when_all_term_weights_are_low(spark):
    words = [f"w{i}" for i in range(200)]
    texts = {f"book {i}": " ".join(words) + " pad" * (i // 2) for i in range(12)}
    vectors_df = make_indexer(spark, words).vectors(make_corpus(spark, texts))
    assert (
        approximate.compute_approx_pair_scores(vectors_df, 0.004, n_probes=3).count()
        == 66
    )


def test_approx_distinct_words(spark, data_dir):
    files_by_group = defaultdict(list)
    for path, text in brute_force.load_texts(data_dir).items():
        for key in (("folder", path.rpartition("/")[0]), ("all", None)):
            files_by_group[key].append(brute_force.tokenize_text(text))
    actual = rows(corpus.approx_distinct_words(spark, data_dir))
    assert Counter(row[:2] for row in actual) == Counter(files_by_group.keys())
    for level, folder, n_files, n_words, estimate in actual:
        words = [word for tokens in files_by_group[level, folder] for word in tokens]
        assert (n_files, n_words) == (len(files_by_group[level, folder]), len(words))
        assert estimate == pytest.approx(len(set(words)), rel=0.05, abs=2)


def test_approx_frequent_words(spark, data_dir):
    stop_words = brute_force.load_base_stop_words(data_dir)
    texts = brute_force.load_texts(data_dir).values()
    counts = Counter(
        word
        for text in texts
        for word in brute_force.tokenize_text(text)
        if word not in stop_words
    )
    total = counts.total()
    estimates = dict(rows(corpus.approx_frequent_words(spark, data_dir)))
    assert {
        word for word, n in counts.items() if n >= 0.001 * total
    } <= estimates.keys()
    assert all(
        counts[word] >= 0.0008 * total and abs(counts[word] - n) <= 0.0002 * total
        for word, n in estimates.items()
    )


def test_approx_delay_quantiles(spark, data_dir):
    delays_by_group = defaultdict(dict)
    for flight in read_table_rows(data_dir, "flights"):
        if flight["origin"] is not None and flight["dep_delay"] is not None:
            delays_by_group[flight["origin"], flight["sched_dep"].month][
                flight["flight_id"]
            ] = flight["dep_delay"]
    actual = rows(flight_feed.approx_delay_quantiles(spark, data_dir))
    assert sorted(row[:3] for row in actual) == sorted(
        (*key, len(delays)) for key, delays in delays_by_group.items()
    )
    for origin, month, _, *estimates in actual:
        delays = np.array(list(delays_by_group[origin, month].values()))
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in delays
            assert (delays < estimate).mean() <= quantile + 0.005 and (
                delays <= estimate
            ).mean() >= quantile - 0.005
