"""Test large-data code paths by forcing tiny size limits and comparing with brute-force results."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from shelfwing.kernels.tile import WORDS_PER_SLAB, division_residue
from shelfwing.operators import graph, neighbours, search, similarity, tiles
from shelfwing.operators.catalog import build_forward_records
from shelfwing.operators.delay_chains import count_propagated_delays
from shelfwing.operators.folder_pairs import (
    build_folder_vectors,
    find_top_pairs_by_folder,
)
from shelfwing.operators.ranking import with_ordinal
from shelfwing.operators.skew import salted_join
from shelfwing.operators.tokens import count_strip_tokens, compute_term_counts
from shelfwing.operators.vectors import collect_term_vectors, filter_nonempty_vectors
from shelfwing.plans import corpus_sql, flight_feed_sql, matching, matching_sql
from shelfwing.plans.inputs import read_indexer, vectorize_corpus
from shelfwing.sources.corpus import read_corpus_table
from shelfwing.sources.search_index import SearchIndex, get_top_postings
from shelfwing.sources.tables import read_table
from shelfwing.workspace import checkpoint
from tests import brute_force
from tests.odd_tables import offset_time
from tests.support import (
    assert_matches_sql,
    assert_rows,
    make_corpus,
    make_input_df,
    make_indexer,
    get_physical_plan,
    rows,
    read_table_rows,
)

TEXTS, VOCABULARY = brute_force.make_skewed_corpus()
WEIGHTS = brute_force.compute_weights(
    brute_force.count_words_by_book(TEXTS), VOCABULARY
)
SCORES = brute_force.pair_scores(WEIGHTS)
BLOCK_SIZE = 11


@pytest.fixture(scope="module")
def vectors(spark):
    return make_indexer(spark, VOCABULARY).vectors(make_corpus(spark, TEXTS))


def attach_scores(pairs, scores=SCORES):
    return [(*pair, float(scores[pair])) for pair in pairs]


@pytest.mark.parametrize("threshold", [0, 0.002, 0.03, 2])
def test_pair_scores(vectors, threshold):
    expected_pairs = [
        pair
        for pair, score in SCORES.items()
        if score > 0 and score >= Fraction(str(threshold))
    ]
    assert sorted(
        rows(similarity.compute_pair_scores(vectors, threshold, block_size=BLOCK_SIZE))
    ) == attach_scores(expected_pairs)


def test_low_strength_vectors_use_fewer_tiles_and_duplicates_cause_no_skew(vectors):
    blocks = tiles.StrengthBlocks(filter_nonempty_vectors(vectors), BLOCK_SIZE)
    assignments = rows(blocks.placed(blocks.reach(0.03)).select("block", "reach"))
    assert (
        sum(reach for _, reach in assignments) < 0.7 * len(assignments) * blocks.count
    )
    assert max(Counter(block for block, _ in assignments).values()) < 2 * BLOCK_SIZE


@pytest.mark.parametrize("k", [3, 150])
def test_top_pairs(vectors, k):
    expected = [
        (rank, *pair)
        for rank, pair in enumerate(
            attach_scores(brute_force.rank_pairs(SCORES)[:k]), 1
        )
    ]
    assert sorted(rows(similarity.find_top_pairs(vectors, k, BLOCK_SIZE))) == expected


@pytest.mark.parametrize("k", [1, 4, 30])
def test_nearest_books(vectors, k):
    neighbours_df = neighbours.nearest_books(vectors, k, block_size=BLOCK_SIZE)
    assert sorted(rows(neighbours_df)) == sorted(brute_force.nearest(SCORES, k))


@pytest.mark.parametrize("edges_per_task", [0, 100, 10_000])
def test_spanning_forest(vectors, edges_per_task):
    forest, _ = brute_force.kruskal(WEIGHTS, brute_force.rank_pairs(SCORES))
    assert_rows(
        graph.build_spanning_forest(vectors, BLOCK_SIZE, edges_per_task),
        attach_scores(forest),
    )


def test_spanning_forest_from_input_tables(spark, data_dir):
    weights = brute_force.load_weights(data_dir)
    scores = brute_force.pair_scores(weights)
    forest, _ = brute_force.kruskal(weights, brute_force.rank_pairs(scores))
    assert_rows(
        matching.similarity_spanning_forest(spark, data_dir),
        attach_scores(forest, scores),
    )


@pytest.mark.parametrize("threshold", [0.001, 0.03])
def test_connected_components_across_many_blocks(vectors, threshold):
    _, components = brute_force.kruskal(
        WEIGHTS, [pair for pair in SCORES if SCORES[pair] >= Fraction(str(threshold))]
    )
    expected = [
        (book, min(component), len(component)) for book, component in components.items()
    ]
    assert_rows(
        graph.find_connected_components(vectors, threshold, block_size=5), expected
    )


def test_connected_components_on_long_chains(spark):
    book_ids = random.Random(2).sample(range(100, 1000), 40)
    texts = {
        str(book_id): f"w{i} w{i + 1}" for i, book_id in enumerate(book_ids) if i != 25
    } | {"alone": ""}
    vectors = make_indexer(spark, [f"w{i}" for i in range(41)]).vectors(
        make_corpus(spark, texts)
    )
    expected = [
        (str(book_id), str(min(chain)), len(chain))
        for chain in (book_ids[:25], book_ids[26:])
        for book_id in chain
    ]
    assert_rows(
        graph.find_connected_components(vectors, 0.25, BLOCK_SIZE, edges_per_task=5),
        [*expected, ("alone", "alone", 1)],
    )


@pytest.mark.parametrize("n", [4095, 4097])
def test_scores_are_exact_on_both_sides_of_the_single_precision_limit(spark, n):
    term_counts_df = spark.createDataFrame(
        [("a", "w", n), ("a", None, 7), ("b", "w", n)],
        "book string, word string, n int",
    )
    assert rows(
        similarity.compute_pair_scores(checkpoint(collect_term_vectors(term_counts_df)))
    ) == [("a", "b", n / (n + 7))]


def test_division_residue_equals_rounding_error():
    numerators, denominators = (
        np.random.default_rng(1).integers(1, 2**53, (2, 500)).tolist()
    )
    expected = [
        float(Fraction(a, b) - Fraction(a / b))
        for a, b in zip(numerators, denominators)
    ]
    assert (
        division_residue(
            np.array(numerators, float), np.array(denominators, float)
        ).tolist()
        == expected
    )


def test_pair_scores_when_vocabulary_spans_multiple_slabs(spark):
    words = [f"w{i}" for i in range(2 * WORDS_PER_SLAB + 5)]
    texts = {
        "a": " ".join(words),
        "b": " ".join(words + words[::3]),
        "c": " ".join(words[::2]),
    }
    scores = brute_force.pair_scores(
        brute_force.compute_weights(brute_force.count_words_by_book(texts), set(words))
    )
    vectors = make_indexer(spark, words).vectors(make_corpus(spark, texts))
    assert_rows(similarity.compute_pair_scores(vectors), attach_scores(scores, scores))


@pytest.fixture
def tiled(monkeypatch):
    """Record the number of books passed to each ``tiles.map_triangle`` call."""
    original_map_triangle = tiles.map_triangle
    book_counts = []
    monkeypatch.setattr(
        tiles,
        "map_triangle",
        lambda *args: book_counts.append(args[0].count())
        or original_map_triangle(*args),
    )
    return book_counts


def test_stored_matcher_pushes_down_strength_filter(vectors):
    matcher = neighbours.TopKMatcher(vectors, 2, BLOCK_SIZE)
    matcher.store_by_strength()
    assert sorted(rows(matcher.match(vectors, skip="book"))) == sorted(
        brute_force.nearest(SCORES, 2)
    )
    max_strength_df = vectors.orderBy(vectors.strength.desc()).limit(1)
    assert "GreaterThanOrEqual(strength" in get_physical_plan(
        matcher.match(max_strength_df, skip="book")
    )


def test_multi_block_folders_are_ranked_independently(spark):
    texts = {
        f"{folder}/{book}": text
        for folder in ("x", "y")
        for book, text in TEXTS.items()
    }
    single_folder_pairs = rows(
        similarity.find_top_pairs(
            vectorize_corpus(make_corpus(spark, TEXTS), [], size=9)[1], 30
        )
    )
    folder_vectors = build_folder_vectors(
        make_corpus(spark, texts | {"z/a": "other " * 999}), [], size=9
    )
    assert_rows(
        find_top_pairs_by_folder(folder_vectors, 30, BLOCK_SIZE),
        [(folder, *row) for folder in "xy" for row in single_folder_pairs],
    )


def test_search_candidate_fraction_decreases_as_corpus_grows(spark):
    terms_df = spark.range(8).selectExpr("id DIV 2 AS search", "string(id) AS word")

    def compute_candidate_fraction(n_books):
        weight_exprs = (
            "1L AS n",
            "bigint(1000 * sqrt(pmod(xxhash64(id), 1000000) + 1)) AS length",
        )
        index_df = spark.range(8 * n_books).selectExpr(
            "string(id % 8) AS word", "string(id DIV 8) AS book", *weight_exprs
        )
        return search.find_search_candidates(
            terms_df.join(get_top_postings(index_df, 10), "word"), index_df, 10
        ).count() / (4 * n_books)

    assert compute_candidate_fraction(20_000) < compute_candidate_fraction(200) / 20


def test_long_query_prunes_candidates_without_losing_top_books(spark):
    terms_df = spark.range(200).selectExpr("0L AS search", "string(id) AS word")
    weight_exprs = "1 + pmod(xxhash64(id), 50) AS n", "10000L AS length"
    index_df = spark.range(200 * 500).selectExpr(
        "string(id % 200) AS word", "string(id DIV 200) AS book", *weight_exprs
    )
    candidates_df = search.find_search_candidates(
        terms_df.join(get_top_postings(index_df, 10), "word"), index_df, 10
    )
    totals = dict(rows(index_df.groupBy("book").sum("n")))
    candidate_books = {book for _, book in rows(candidates_df)}
    assert {
        book for book, total in totals.items() if total >= sorted(totals.values())[-10]
    } <= candidate_books
    assert len(candidate_books) < 100


def assert_top_k_values(df, scores, k):
    """Assert that the (query, rank, match, value) rows hold each query's top ``k`` positive scores; ties may break either way."""
    actual = rows(df)
    assert len({(query, match) for query, _, match, _ in actual}) == len(actual)
    assert [value for *_, value in actual] == pytest.approx(
        [scores[query][match] for query, _, match, _ in actual]
    )
    top_scores = {
        query: sorted(map(float, scores[query].values()), reverse=True)[:k]
        for query in scores
    }
    expected = {
        (query, rank): value
        for query in top_scores
        for rank, value in enumerate(top_scores[query], 1)
        if value > 0
    }
    assert {(query, rank): value for query, rank, _, value in actual} == pytest.approx(
        expected
    )


def to_off_diagonal_dict(labels, matrix):
    return {
        a: {b: value for b, value in zip(labels, row) if b != a}
        for a, row in zip(labels, matrix.tolist())
    }


def test_related_words(spark, data_dir):
    _, words, matrix = brute_force.to_dense_matrix(brute_force.load_weights(data_dir))
    assert_top_k_values(
        matching.related_words(spark, data_dir),
        to_off_diagonal_dict(words, matrix.T @ matrix),
        10,
    )


def test_tfidf_cosine_neighbours(spark, data_dir):
    books, _, matrix = brute_force.to_dense_matrix(brute_force.load_weights(data_dir))
    matrix *= np.log(len(books) / (matrix > 0).sum(axis=0))
    matrix /= np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300)
    cosines = to_off_diagonal_dict(books, matrix @ matrix.T)
    assert_top_k_values(matching.tfidf_cosine_neighbours(spark, data_dir), cosines, 5)


def test_archive_best_matches(spark, data_dir):
    archive_weights = {}
    for record in read_table_rows(data_dir, "index_rows"):
        for posting in filter(None, record["postings"] or []):
            if posting["book"] is not None and 0 < (posting["weight"] or 0) < np.inf:
                weights = archive_weights.setdefault(
                    f"{record['index_dir']}|{posting['book']}", {}
                )
                weights[record["word"]] = max(
                    posting["weight"], weights.get(record["word"], 0)
                )
    book_weights = brute_force.load_weights(data_dir)
    scores = {
        book: {
            key: brute_force.dot(book_weights[book], archive_weights[key])
            for key in archive_weights
        }
        for book in book_weights
    }
    matches_df = matching.archive_best_matches(spark, data_dir)
    assert_top_k_values(
        matches_df.selectExpr(
            "book", "rank", "concat(index_dir, '|', archived_book)", "score"
        ),
        scores,
        3,
    )


def test_search_over_postings_and_multiple_bitmaps(spark, odd_dir, tmp_path):
    indexer = read_indexer(spark, odd_dir)
    requests_df = read_table(spark, odd_dir, "search_requests")
    vectors = indexer.vectors(read_corpus_table(spark, odd_dir))
    ranked_df = search.rank_books(
        requests_df,
        SearchIndex.build(vectors, f"{tmp_path}/index", 12, postings_per_folder=9),
    )
    assert_matches_sql(ranked_df, matching_sql.RANKED_SEARCH_RESULTS, odd_dir)
    counts_df = search.count_books_with_all_terms(
        requests_df, vectors, indexer.vocabulary, books_per_bitmap=7
    )
    assert_matches_sql(counts_df, matching_sql.BOOKS_WITH_ALL_TERMS, odd_dir)


def test_long_term_lists_are_split_across_records(spark, odd_dir):
    records_df = build_forward_records(
        compute_term_counts(count_strip_tokens(read_corpus_table(spark, odd_dir))),
        words_per_record=3,
    )
    exploded_df = records_df.filter("size(terms) <= 3").selectExpr(
        "book", "first_pos", "posexplode(terms) AS (place, term)"
    )
    entries_df = exploded_df.selectExpr(
        "book", "first_pos + place AS pos", "term.word", "term.n"
    )
    assert_matches_sql(entries_df, corpus_sql.FORWARD_ENTRIES, odd_dir)


@pytest.mark.parametrize("n_slices", [7, 150])
def test_delay_chains_cross_slice_boundaries(spark, odd_dir, n_slices):
    counts_df = count_propagated_delays(read_table(spark, odd_dir, "flights"), n_slices)
    assert_matches_sql(counts_df, flight_feed_sql.PROPAGATED_DELAY_COUNTS, odd_dir)


def test_single_delay_chain_spans_all_slices(spark):
    legs = [
        (
            hour,
            offset_time(hour),
            offset_time(hour),
            "A",
            "N1",
            f"P{hour % 3}",
            f"P{(hour + 1) % 3}",
            9,
        )
        for hour in range(60)
    ]
    counts_df = count_propagated_delays(
        make_input_df(spark, "flights", legs), n_slices=9
    )
    assert_rows(counts_df, [("P0", 20, 19, 59), ("P1", 20, 20, 0), ("P2", 20, 20, 0)])


def test_ordinals_are_contiguous_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    numbered_df, total = with_ordinal(
        session.range(1000).selectExpr("id * 37 % 1000 AS value"), ["value"], "place"
    )
    assert numbered_df.rdd.getNumPartitions() > 1
    assert (sorted(rows(numbered_df)), total) == (
        [(value, value) for value in range(1000)],
        1000,
    )


def test_salted_join_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(300).selectExpr("IF(id < 200, -1, id) AS key", "id")
    joined_df = salted_join(
        skewed_df.toDF("key", "a"), skewed_df.toDF("key", "b"), ["key"], limit=20
    ).filter("a < b")
    actual = rows(joined_df.selectExpr("a", "b", "spark_partition_id()"))
    assert sorted(row[:2] for row in actual) == list(combinations(range(200), 2))
    assert max(
        Counter(partition_id for *_, partition_id in actual).values()
    ) < 0.4 * len(actual)
