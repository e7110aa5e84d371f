"""Tests that shuffle volume grows linearly, not quadratically, with input size. All texts are synthetic."""

import json
import random
from collections import Counter
from fractions import Fraction
from functools import partial
from itertools import count

import pytest

from shelfwing.kernels import pairs
from shelfwing.operators import (
    approximate,
    copies,
    neighbours,
    phrases,
    search,
    similarity,
    tiles,
    tokens,
)
from shelfwing.operators.vectors import (
    TERMS_TYPE,
    postings,
    build_tfidf_unit_vectors,
    build_vectors_from_weights,
)
from shelfwing.plans import corpus, matching
from shelfwing.sources.search_index import SearchIndex, get_top_postings
from tests import brute_force
from tests.odd_tables import write_tables
from tests.support import assert_rows, make_corpus, make_input_df, make_indexer, rows

WORDS = [f"w{i}" for i in range(40)]
SMALL, LARGE, BLOCK = 100, 400, 20


def make_random_texts(n_texts, n_words, words=WORDS):
    rng = random.Random(n_words)
    return {str(i): " ".join(rng.choices(words, k=n_words)) for i in range(n_texts)}


def make_requests_df(spark, texts):
    return make_input_df(spark, "search_requests", enumerate(texts))


@pytest.fixture(scope="module")
def vectors(spark):
    return {
        size: make_indexer(spark, WORDS).vectors(
            make_corpus(spark, make_random_texts(size, 12))
        )
        for size in (SMALL, LARGE)
    }


@pytest.fixture
def shuffled(spark, tmp_path):
    """Return a function that runs a job and counts the shuffle records written, using Spark's event log."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark.sparkContext._jvm
    log_ids = count()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )

    def count_shuffle_records(job):
        log_name = f"events-{next(log_ids)}"
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            log_name,
            jvm.scala.Option.empty(),
            jvm.java.net.URI(tmp_path.as_uri()),
            conf,
        )
        sc.listenerBus().waitUntilEmpty()
        listener.start()
        sc.addSparkListener(listener)
        try:
            rows(job())
            sc.listenerBus().waitUntilEmpty()
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, (tmp_path / log_name).read_text().splitlines())
        metrics = [event["Task Metrics"] for event in events if "Task Metrics" in event]
        return sum(
            task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in metrics
        )

    return count_shuffle_records


@pytest.fixture
def assert_linear(shuffled):
    def check(job):
        small_records = shuffled(lambda: job(SMALL))
        large_records = shuffled(lambda: job(LARGE))
        assert large_records / LARGE < 1.25 * small_records / SMALL

    return check


def test_phrase_search_shuffle_is_linear_for_common_words(
    spark, tmp_path, assert_linear
):
    def job(size):
        index = matching.build_position_index(
            make_corpus(spark, make_random_texts(size, 60)), f"{tmp_path}/{size}"
        )
        queries = [
            *make_random_texts(size, 3).values(),
            *make_random_texts(size, 6).values(),
        ]
        return phrases.phrase_books(make_requests_df(spark, queries), index)

    assert_linear(job)


def test_phrase_search_counts_overlaps_and_does_not_span_unqueried_words(
    spark, tmp_path
):
    texts = make_random_texts(8, 300, ["a", "a", "a", "a", "b", "b", "gap"])
    queries = [
        phrase
        for n_words in range(1, 15)
        for phrase in make_random_texts(4, n_words, ["a", "a", "a", "b"]).values()
    ]
    expected = []
    for request_id, phrase in enumerate(map(str.split, queries)):
        ngrams = (
            (book, text.split()[pos : pos + len(phrase)])
            for book, text in texts.items()
            for pos in range(300)
        )
        counts = Counter(book for book, words in ngrams if words == phrase)
        ranked_books = sorted(counts, key=lambda book: (-counts[book], book))
        expected += [
            (request_id, rank, book, counts[book], len(counts))
            for rank, book in enumerate(ranked_books, 1)
        ]
    index = matching.build_position_index(
        make_corpus(spark, texts), f"{tmp_path}/index"
    )
    assert_rows(phrases.phrase_books(make_requests_df(spark, queries), index), expected)


def test_large_multi_row_document_is_spread_across_partitions(spark):
    lines = spark.range(100).selectExpr("'one' AS book", "'ten bytes.' AS text")
    for max_bytes, n_partitions in ((1000, 1), (999, 4)):
        repartitioned_df = tokens.repartition_by_document(lines, "book", max_bytes)
        assert (
            len(set(rows(repartitioned_df.selectExpr("spark_partition_id()"))))
            == n_partitions
        )


def test_term_counts_two_corpora_does_not_shuffle_a_row_per_word(
    spark, tmp_path, shuffled
):
    texts = make_random_texts(SMALL, 60)
    data_dir = write_tables(
        tmp_path,
        {
            "book_files": list(texts.items()),
            "documents": list(enumerate(texts.values())),
        },
    )
    assert shuffled(lambda: corpus.term_counts_two_corpora(spark, data_dir)) < 8 * SMALL


def test_partition_for_counting_bounds_partition_size_under_growth_and_skew(spark):
    for size in (500, 2000):
        texts = spark.range(0, size, 1, 4).selectExpr(
            "IF(id % 5 = 0, -1, id) AS book", "'ten bytes.' AS text"
        )
        split_dfs = tokens.partition_for_counting(texts, "book", bytes_per_task=500)
        regular_sizes, skewed_sizes = (
            Counter(rows(df.selectExpr("spark_partition_id()"))) for df in split_dfs
        )
        assert regular_sizes.total() == 0.8 * size and max(regular_sizes.values()) < 100
        assert list(skewed_sizes.values()) == [size / 20] * 4


@pytest.mark.parametrize("bytes_per_task", [8, 1000])
def test_strip_counts_handles_null_and_duplicate_ids(spark, bytes_per_task):
    texts = [
        (None, "cat owl"),
        (None, "Cat --"),
        (1, "cat cat"),
        (1, "cat cat"),
        (1, None),
        (2, "a"),
        (2, "a b"),
    ]
    texts += [(3, None), (3, None), (4, ""), (5, " "), (6, "one long row")]
    documents = make_input_df(spark, "documents", texts)
    expected = [
        (None, "cat", 2),
        (None, "owl", 1),
        (None, "", 1),
        (1, "cat", 4),
        (2, "a", 2),
        (2, "b", 1),
    ]
    expected += [(6, word, 1) for word in ("one", "long", "row")]
    assert_rows(corpus.strip_counts(documents, "doc_id", bytes_per_task), expected)
    assert_rows(corpus.strip_counts(documents.limit(0), "doc_id", bytes_per_task), [])


def test_cosine_neighbours_shuffle_is_linear(vectors, assert_linear):
    unit_vectors = {
        size: build_tfidf_unit_vectors(books) for size, books in vectors.items()
    }
    assert_linear(
        lambda size: neighbours.nearest_books(unit_vectors[size], 2, block_size=BLOCK)
    )


def test_map_grid_does_not_replicate_single_block_per_tile(vectors, shuffled):
    books = build_tfidf_unit_vectors(vectors[SMALL])
    multi_block = tiles.StrengthBlocks(books, 10)
    single_block = tiles.StrengthBlocks(books.filter("int(book) < 10"), 10)

    def job():
        kernel = partial(pairs.pairs_reaching, threshold=Fraction(0))
        return tiles.map_grid(
            multi_block.placed(1),
            single_block.placed(multi_block.count),
            kernel,
            similarity.SCORE_SCHEMA,
            (multi_block.count, 1),
        )

    assert shuffled(job) == multi_block.total + single_block.total
    weights = {
        book: {term["word"]: term["n"] for term in terms}
        for book, terms in rows(books.select("book", "terms"))
    }
    book_pairs = [(a, b) for a in weights for b in map(str, range(10))]
    cosines = [
        (
            *sorted((a, b)),
            sum(n * weights[b].get(word, 0) for word, n in weights[a].items()),
        )
        for a, b in book_pairs
    ]
    assert_rows(job(), [row for row in cosines if row[2] > 0])


@pytest.mark.parametrize("block_size", [1, 2, 3])
def test_edge_case_query_matches_are_independent_of_block_size(spark, block_size):
    books = make_indexer(spark, ["cat", "owl"]).vectors(
        make_corpus(spark, {"a": "cat", "b": "cat owl", "c": "owl x"})
    )
    query_rows = [(f"q{n}", n, [("cat", 1)], 1 / n) for n in range(1, 13)]
    query_rows += [
        (None, 1, [("owl", 1)], 1.0),
        ("stranger", 1, [("elk", 1)], 1.0),
        *[("twice", 2, [("cat", 1)], 0.5)] * 2,
    ]
    query_rows += [("empty", 0, [], 0.0), ("unknown", None, None, None)]
    queries = spark.createDataFrame(
        query_rows, f"book string, length bigint, terms {TERMS_TYPE}, strength double"
    )
    expected = [
        (f"q{n}", *match)
        for n in range(1, 13)
        for match in ((1, "a", 1 / n), (2, "b", 0.5 / n))
    ]
    expected += [
        (None, 1, "b", 0.5),
        (None, 2, "c", 0.5),
        ("twice", 1, "a", 0.5),
        ("twice", 2, "a", 0.5),
    ]
    matcher = neighbours.TopKMatcher(books, 2, block_size)
    assert_rows(matcher.match(queries), expected)
    assert_rows(matcher.match(queries.limit(0)), [])


def test_query_is_shuffled_once_per_pass_without_lower_bound_join(spark, shuffled):
    # Each book has a unique word, so it matches only itself when used as a query.
    books = spark.range(LARGE).selectExpr(
        "string(id) AS book",
        "1L AS length",
        "array(struct(string(id) AS word, 1L AS n)) AS terms",
        "1D AS strength",
    )
    matcher = neighbours.TopKMatcher(books, 1, LARGE // 5)
    # Four shuffle records per book: one as a query in each of the two passes, one as a book and one as a match.
    assert shuffled(lambda: matcher.match(books)) < 4.2 * LARGE


def test_no_query_is_dropped_when_first_strength_block_is_empty(spark):
    names = rows(
        spark.range(50)
        .selectExpr("string(id) AS book")
        .filter("pmod(xxhash64(book), 2) = 1")
        .limit(2)
    )
    (a,), (b,) = names
    books = make_indexer(spark, ["cat"]).vectors(
        make_corpus(spark, {a: "cat", b: "cat"})
    )
    assert tiles.StrengthBlocks(books, 1).placed(1).filter("block = 0").isEmpty()
    assert_rows(
        neighbours.nearest_books(books, 2, block_size=1),
        [(a, 1, b, 1.0), (b, 1, a, 1.0)],
    )


def test_limit_duplicates_ranks_only_heavily_duplicated_books(spark, monkeypatch):
    top_per_group = copies.top_per_group
    ranked_counts = []
    monkeypatch.setattr(
        copies,
        "top_per_group",
        lambda *args: ranked_counts.append(args[0].count()) or top_per_group(*args),
    )
    texts = make_random_texts(SMALL, 12)
    duplicates = {f"copy {i:02}": "w1 w2" for i in range(25)}
    for extra, expected_counts in (({}, []), (duplicates, [25])):
        books = make_indexer(spark, WORDS).vectors(make_corpus(spark, texts | extra))
        assert_rows(
            copies.limit_duplicates(books, 3).select("book"),
            [(book,) for book in [*texts, *list(extra)[:3]]],
        )
        assert ranked_counts == expected_counts


@pytest.mark.parametrize("n_buckets", [1, 1000])
def test_limit_duplicates_handles_edge_case_rows_and_bucket_collisions(
    spark, monkeypatch, n_buckets
):
    monkeypatch.setattr(copies, "N_BUCKETS", n_buckets)
    cat, owl = [("cat", 1)], [("owl", 1)]
    expected = [
        (None, None, 1, cat),
        (None, "a", 1, cat),
        ("x", "b", 1, cat),
        ("x", "b", 1, cat),
        ("x", "c", 2, cat),
    ]
    expected += [
        ("x", "d", 1, owl),
        ("x", "e", 0, []),
        ("x", "f", None, None),
        ("x", "g", None, None),
    ]
    excess_duplicates = [
        (None, "b", 1, cat),
        ("x", "b", 1, cat),
        ("x", "h", None, None),
    ]
    schema = f"folder string, book string, length bigint, terms {TERMS_TYPE}"
    books = spark.createDataFrame(excess_duplicates + expected, schema)
    assert_rows(
        copies.limit_duplicates(books, 2, ["folder"]),
        rows(spark.createDataFrame(expected, schema)),
    )
    assert_rows(copies.limit_duplicates(books.limit(0), 2), [])


def test_matching_counts_against_weights_is_independent_of_block_size(spark):
    books = make_indexer(spark, WORDS).vectors(
        make_corpus(spark, make_random_texts(SMALL, 16))
    )
    weight_vectors = build_vectors_from_weights(postings(books))
    assert_rows(
        neighbours.TopKMatcher(weight_vectors, 3, BLOCK).match(books),
        rows(neighbours.TopKMatcher(weight_vectors, 3).match(books)),
    )


def test_nearest_books_shuffle_is_linear_for_equal_strength_vectors(
    vectors, assert_linear
):
    assert_linear(
        lambda size: neighbours.nearest_books(vectors[size], 2, block_size=BLOCK)
    )
    scores = brute_force.pair_scores(
        brute_force.compute_weights(
            brute_force.count_words_by_book(make_random_texts(SMALL, 12)), WORDS
        )
    )
    assert_rows(
        neighbours.nearest_books(vectors[SMALL], 2, block_size=7),
        brute_force.nearest(scores, 2),
    )


def test_ranked_search_shuffle_is_linear(spark, tmp_path, vectors, assert_linear):
    indexes = {
        size: SearchIndex.build(books, f"{tmp_path}/{size}")
        for size, books in vectors.items()
    }
    assert_linear(
        lambda size: search.rank_books(
            make_requests_df(spark, make_random_texts(size, 6).values()),
            indexes[size],
            2,
        )
    )


def test_ranked_search_breaks_ties_by_name_across_shards(spark, vectors, monkeypatch):
    monkeypatch.setattr(search, "TERMS_PER_BLOCK", 100)
    queries = [
        set(text.split())
        for n_words in (2, 3, 9, 30)
        for text in make_random_texts(6, n_words).values()
    ]
    terms = spark.createDataFrame(
        [(query_id, word) for query_id, words in enumerate(queries) for word in words]
    )
    index = vectors[SMALL].selectExpr("book", "length", "inline(terms)")
    expected = []
    for query_id, words in enumerate(queries):
        sort_keys = [
            (-sum(word in words for word in text.split()), book)
            for book, text in make_random_texts(SMALL, 12).items()
        ]
        expected += [
            (query_id, book) for neg_score, book in sorted(sort_keys)[:3] if neg_score
        ]
    terms_with_top_postings = terms.toDF("search", "word").join(
        get_top_postings(index, 3), "word"
    )
    assert_rows(
        search.find_search_candidates(
            terms_with_top_postings, index, 3, books_per_shard=7
        ),
        expected,
    )


def test_thresholded_pair_scores_shuffle_is_linear(vectors, assert_linear):
    assert_linear(
        lambda size: similarity.compute_pair_scores(
            vectors[size], 0.06, block_size=BLOCK
        )
    )


def test_approx_nearest_books_shuffle_is_linear(vectors, assert_linear):
    assert_linear(
        lambda size: approximate.find_approx_nearest_books(
            vectors[size], 2, n_probes=BLOCK, block_size=BLOCK
        )
    )


def test_conjunctive_search_shuffle_is_linear(spark, vectors, assert_linear):
    def job(size):
        requests = make_requests_df(spark, make_random_texts(size, 3).values())
        vocabulary = make_indexer(spark, WORDS).vocabulary
        return search.count_books_with_all_terms(
            requests, vectors[size], vocabulary, books_per_bitmap=10
        )

    assert_linear(job)
