"""Tests that stores and streams produce the same result regardless of input batching, failures and restarts."""

import random
from contextlib import contextmanager

import pyarrow.parquet as pq
import pytest

from shelfwing.plans import flight_stores_sql
from shelfwing.plans.flight_stores import DelayCountStore, FlightStore
from shelfwing.plans.inputs import read_indexer
from shelfwing.sources import files, formats
from shelfwing.sources.corpus import read_corpus_table
from shelfwing.sources.tables import read_parquet_stream, read_stop_words, read_table
from shelfwing.streaming import books, books_sql, flights, flights_sql, runner
from tests.odd_tables import TABLES, make_input_table
from tests.support import (
    assert_matches_sql,
    assert_rows,
    list_data_files,
    make_input_df,
    rows,
)


@contextmanager
def stopped_while_writing(folder_name):
    """Inject and expect a failure in the first write under ``folder_name``, leaving data files but no success marker."""
    original_save = formats.save

    def failing_save(df, path, *args, **options):
        if f"/{folder_name}/" not in path:
            return original_save(df, path, *args, **options)
        df.write.options(
            **dict.fromkeys(files.SUCCESS_MARKER_OPTIONS, "false")
        ).parquet(path)
        raise RuntimeError("simulated stop")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated stop"
    ):
        patch.setattr(formats, "save", failing_save)
        yield


def split_into_three_batches(table_name):
    """Shuffle the rows of an edge-case table and split them into three batches."""
    shuffled = random.Random(4).sample(TABLES[table_name], len(TABLES[table_name]))
    return [shuffled[start::3] for start in range(3)]


@pytest.fixture(scope="module")
def indexer(spark, odd_dir):
    return read_indexer(spark, odd_dir)


def test_deliveries_are_counted_exactly_once_across_failures_and_replays(
    spark, odd_dir, tmp_path
):
    store = DelayCountStore(spark, str(tmp_path))
    lines = read_table(spark, odd_dir, "flight_lines")
    store.deliver(lines.filter("file_name = 'd.csv'"))
    for table, file_name in (
        ("flights", "b.csv"),
        ("counts", "a.csv"),
        ("files", "b.csv"),
    ):
        with stopped_while_writing(table):
            store.deliver(lines.filter(f"file_name = '{file_name}'"))
    store.deliver(lines)
    files_before_replay = list_data_files(tmp_path)
    store.deliver(lines)
    assert list_data_files(tmp_path) == files_before_replay
    assert_matches_sql(
        store.rates(), flight_stores_sql.DEDUPLICATED_DELAY_RATES, odd_dir
    )
    assert_matches_sql(
        store.files.read(), "SELECT DISTINCT file_name FROM flight_lines", odd_dir
    )


def test_corrections_are_order_independent_and_idempotent(spark, odd_dir, tmp_path):
    store = FlightStore(spark, f"{tmp_path}/store")
    corrections = read_table(spark, odd_dir, "flight_corrections")
    store.load(read_table(spark, odd_dir, "flights"))
    initial_rows = rows(store.flights())
    with stopped_while_writing("store"):
        store.correct(corrections)
    assert_rows(store.flights(), initial_rows)
    for batch in split_into_three_batches("flight_corrections"):
        store.correct(make_input_df(spark, "flight_corrections", batch))
    files_before_replay = list_data_files(tmp_path)
    store.correct(corrections)
    assert list_data_files(tmp_path) == files_before_replay
    assert_matches_sql(store.flights(), flight_stores_sql.CORRECTED_FLIGHTS, odd_dir)


@pytest.fixture
def feed_in_three(spark, tmp_path, monkeypatch):
    """Return a function that streams a table in three batches and returns the last batch.

    The second batch fails once while writing each of ``failing_tables`` before it succeeds.
    """
    monkeypatch.setattr(runner, "BATCHES_PER_COMPACTION", 2)

    def run_batches(job, table_name, failing_tables):
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()
        for batch_index, batch in enumerate(split_into_three_batches(table_name)):
            pq.write_table(
                make_input_table(table_name, batch),
                input_dir / f"{batch_index}.parquet",
            )
            for table in failing_tables if batch_index == 1 else ():
                with stopped_while_writing(table):
                    runner.await_queries(
                        job.start(
                            read_parquet_stream(spark, str(input_dir), table_name)
                        )
                    )
            runner.await_queries(
                job.start(read_parquet_stream(spark, str(input_dir), table_name))
            )
        return make_input_df(spark, table_name, batch)

    return run_batches


def test_delay_rate_stream(spark, odd_dir, tmp_path, feed_in_three):
    job = flights.DelayRateStream(spark, f"{tmp_path}/store")
    feed_in_three(job, "flight_lines", ["report"])
    assert_matches_sql(job.report.read(), flights_sql.DELAY_RATES, odd_dir)
    short_lines_sql = f"WITH {flights_sql.LINES} SELECT file_name, line_no, line_text FROM lines WHERE kind = 'short'"
    assert_matches_sql(job.short_lines.read(), short_lines_sql, odd_dir)


def test_daily_delay_stream(spark, odd_dir, tmp_path, feed_in_three):
    job = flights.DailyDelayStream(spark, f"{tmp_path}/store")
    job.apply(feed_in_three(job, "flights", ["seen", "late", "daily"]), 3)
    assert_matches_sql(job.daily.read(), flights_sql.DAILY_DELAYS, odd_dir)
    late_records_sql = f"WITH {flights_sql.FEED} SELECT flight_id FROM feed WHERE received_at > sched_dep + INTERVAL 7 DAY"
    assert_matches_sql(job.late.read().select("flight_id"), late_records_sql, odd_dir)


def test_delay_spell_stream(spark, odd_dir, tmp_path, feed_in_three):
    job = flights.DelaySpellStream(spark, f"{tmp_path}/store")
    job.apply(feed_in_three(job, "flights", ["seen", "spells"]), 3)
    assert_matches_sql(job.spells.read(), flights_sql.DELAY_SPELLS, odd_dir)


def test_vocabulary_stream(spark, odd_dir, tmp_path, feed_in_three):
    job = books.VocabularyStream(
        spark, f"{tmp_path}/store", read_stop_words(spark, odd_dir), size=12
    )
    job.apply(feed_in_three(job, "book_files", ["counts", "vocabulary"]), 3)
    assert_matches_sql(
        job.vocabulary.read(), f"{books_sql.FINAL_VOCABULARY} WHERE rank <= 12", odd_dir
    )


def test_book_word_counts_accumulate_across_batches(spark, tmp_path):
    job = books.VocabularyStream(spark, str(tmp_path), [], size=1)
    job.apply(
        make_input_df(
            spark, "book_files", [("x/a", "cat cat"), ("x/b", "dog dog dog")]
        ),
        1,
    )
    job.apply(make_input_df(spark, "book_files", [("y/a", "cat cat")]), 2)
    assert rows(job.vocabulary.read()) == [(1, "cat", 4)]


def test_index_stream(spark, odd_dir, indexer, tmp_path, feed_in_three):
    job = books.IndexStream(spark, f"{tmp_path}/store", indexer)
    job.apply(feed_in_three(job, "book_updates", ["files"]), 3)
    assert_matches_sql(job.store.postings(), books_sql.POSTINGS_OF_UPDATES, odd_dir)


def test_match_stream(spark, odd_dir, indexer, tmp_path, feed_in_three):
    job = books.MatchStream(
        spark, f"{tmp_path}/store", read_corpus_table(spark, odd_dir), indexer
    )
    job.apply(feed_in_three(job, "book_updates", ["matches"]), 3)
    assert_matches_sql(job.matches.read(), books_sql.MATCHES_OF_UPDATES, odd_dir)
