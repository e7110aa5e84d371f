"""Tests that the data scanned scales with the size of the batch or search, not the size of the store."""

from dataclasses import replace

import pytest

from shelfwing.operators import search
from shelfwing.plans.flight_stores import DelayCountStore, FlightStore
from shelfwing.sources.search_index import SearchIndex
from shelfwing.streaming import books, flights
from tests import brute_force
from tests.odd_tables import offset_time, make_flight_line
from tests.support import (
    assert_rows,
    make_corpus,
    list_data_files,
    make_input_df,
    make_indexer,
    rows,
    get_scan_metrics,
)


@pytest.fixture(scope="module")
def indexer(spark):
    return make_indexer(spark, ["cat", "dog", "owl"])


def get_lookup_scan_metrics(table, operation):
    """Run ``operation`` and return the number of rows and files its key lookup scans from ``table``."""
    original_read, captured_dfs = table.read, []

    def spy_read(*args, **kwargs):
        captured_dfs.append(original_read(*args, **kwargs))
        return captured_dfs[-1] if "after" not in kwargs else captured_dfs.pop()

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(table, "read", spy_read)
        operation()
    (lookup_df,) = captured_dfs
    return get_scan_metrics(lookup_df)


def with_two_row_groups(table):
    table.clustering = replace(table.clustering, rows_per_group=2)
    return table


def test_single_row_batch_reads_one_row_group_per_step(spark, tmp_path):
    vocabulary_stream = books.VocabularyStream(spark, f"{tmp_path}/words", [])
    table = with_two_row_groups(vocabulary_stream.counts)
    vocabulary_stream.apply(
        make_input_df(spark, "book_files", [(f"x/{i}", "cat dog") for i in range(60)]),
        1,
    )
    assert (
        get_lookup_scan_metrics(
            table,
            lambda: vocabulary_stream.apply(
                make_input_df(spark, "book_files", [("y/7", "owl")]), 2
            ),
        )[0]
        == 3
    )

    flight_rows = [
        (i, offset_time(), offset_time(), None, None, f"P{i % 60}", None, 9)
        for i in range(61)
    ]
    delay_stream = flights.DelaySpellStream(spark, f"{tmp_path}/spells")
    table = with_two_row_groups(delay_stream.spells)
    delay_stream.apply(make_input_df(spark, "flights", flight_rows[:60]))
    assert (
        get_lookup_scan_metrics(
            table,
            lambda: delay_stream.apply(
                make_input_df(spark, "flights", flight_rows[60:])
            ),
        )[0]
        == 2
    )

    flight_store = FlightStore(spark, f"{tmp_path}/flights")
    table = with_two_row_groups(flight_store.table)
    correction = (1, 7, offset_time(), True, offset_time(), None, None)
    flight_store.load(make_input_df(spark, "flights", flight_rows))
    assert (
        get_lookup_scan_metrics(
            table,
            lambda: flight_store.correct(
                make_input_df(spark, "flight_corrections", [correction])
            ),
        )[0]
        == 2
    )

    lines = [
        (f"{i // 12}.csv", i, make_flight_line(str(i % 12 + 1), "5", "IAH"))
        for i in range(13)
    ]
    count_store = DelayCountStore(spark, f"{tmp_path}/counts")
    table = with_two_row_groups(count_store.flights)
    count_store.deliver(make_input_df(spark, "flight_lines", lines[:12]))
    assert (
        get_lookup_scan_metrics(
            table,
            lambda: count_store.deliver(
                make_input_df(spark, "flight_lines", lines[12:])
            ),
        )[0]
        == 2
    )


def test_search_scans_only_files_for_query_terms(spark, tmp_path, monkeypatch):
    texts, vocabulary = brute_force.make_skewed_corpus()
    vectors_df = make_indexer(spark, vocabulary).vectors(make_corpus(spark, texts))
    SearchIndex.build(vectors_df, f"{tmp_path}/index", depth=3, postings_per_folder=4)
    index = SearchIndex(spark, f"{tmp_path}/index")
    captured_dfs = []
    original_postings = index.postings
    monkeypatch.setattr(
        index,
        "postings",
        lambda words: captured_dfs.append(original_postings(words)) or captured_dfs[-1],
    )

    requests = [(1, "w1 W7 unknown"), (2, "w2"), (3, "w5"), (4, "w29"), (5, "nothing")]
    weights = brute_force.compute_weights(
        brute_force.count_words_by_book(texts), vocabulary
    )
    expected = []
    for request_id, text in requests:
        terms = dict.fromkeys(brute_force.tokenize_text(text), 1)
        top_books = sorted(
            (-score, book)
            for book in weights
            if (score := brute_force.dot(weights[book], terms))
        )[:3]
        expected += [
            (request_id, rank, book, float(-score))
            for rank, (score, book) in enumerate(top_books, 1)
        ]
    assert_rows(
        search.rank_books(make_input_df(spark, "search_requests", requests), index, 3),
        expected,
    )
    assert (
        get_scan_metrics(*captured_dfs)[1] <= 2
        and len(list_data_files(tmp_path / "index/postings")) > 15
    )
    with pytest.raises(Exception, match="ranks up to 3 books"):
        search.rank_books(make_input_df(spark, "search_requests", requests), index, 4)
