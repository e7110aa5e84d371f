"""Tests for job execution: physical plans, size limits and scratch storage for intermediate results."""

import re
from types import SimpleNamespace

import pytest

from shelfwing import workspace
from shelfwing.operators.neighbours import nearest_books
from shelfwing.operators.tokens import count_split_tokens
from shelfwing.operators.vectors import build_term_vectors
from shelfwing.plans import corpus, flight_feed
from shelfwing.plans.inputs import load_book_vectors
from shelfwing.sources.corpus import read_corpus_table
from shelfwing.sources.tables import read_table
from shelfwing.sources.vocabulary import load_vocabulary
from tests.support import assert_rows, get_physical_plan, rows


@pytest.fixture(scope="module")
def no_auto_broadcast(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


def test_neighbour_top_k_limit_is_applied_before_shuffle(spark, odd_dir):
    plan = get_physical_plan(
        nearest_books(load_book_vectors(spark, odd_dir), block_size=10)
    )
    assert re.search(
        r"Exchange hashpartitioning\(book_a.*\n.*WindowGroupLimit .*Partial", plan
    )


def test_reports_use_predicate_pushdown_and_column_pruning(spark, odd_dir):
    plan = get_physical_plan(flight_feed.delay_rollup(spark, odd_dir))
    assert "PushedFilters: [IsNotNull(origin)]" in plan
    assert (
        "ReadSchema: struct<flight_id:bigint,sched_dep:timestamp_ntz,origin:string,dep_delay:int>"
        in plan
    )


def test_vocabulary_is_broadcast_only_within_size_limit(no_auto_broadcast, odd_dir):
    lines_df = read_table(no_auto_broadcast, odd_dir, "vocabulary_lines")
    token_counts_df = count_split_tokens(
        read_corpus_table(no_auto_broadcast, odd_dir), ["the"]
    )
    broadcast_df, shuffled_df = (
        build_term_vectors(token_counts_df, load_vocabulary(lines_df, limit))
        for limit in (10_000, 100)
    )
    assert "BroadcastHashJoin" in get_physical_plan(
        broadcast_df
    ) and "Broadcast" not in get_physical_plan(shuffled_df)
    assert_rows(shuffled_df, rows(broadcast_df))


def test_table_is_broadcast_only_within_size_limit(no_auto_broadcast):
    lookup_df = no_auto_broadcast.range(100)
    for limit, is_broadcast in ((10_000, True), (100, False)):
        joined_df = no_auto_broadcast.range(1000).join(
            workspace.broadcast_if_small(lookup_df, limit), "id"
        )
        assert ("Broadcast" in get_physical_plan(joined_df)) == is_broadcast


def test_collect_values_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="at most 5 things"):
        workspace.collect_values(spark.range(6), 5, "things")


def mock_cluster_session(conf):
    """Return a mock SparkSession with a YARN master and the given config."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_session_requires_checkpoint_dir():
    assert workspace.new_scratch_path(
        mock_cluster_session({"spark.checkpoint.dir": "hdfs:///s"}), "x"
    ).startswith("hdfs:///s/")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.new_scratch_path(mock_cluster_session({}), "x")
