"""Tests against hand-computed results for a small corpus and a few flights."""

import pytest

from shelfwing.operators import tokens
from shelfwing.operators.flight_lines import classify_lines
from shelfwing.operators.similarity import (
    compute_pair_scores,
    find_top_pairs,
    with_pair_label,
)
from shelfwing.operators.vectors import build_dense_postings, postings
from shelfwing.plans.flight_files import publish_delay_report
from shelfwing.plans.inputs import vectorize_corpus
from tests.odd_tables import make_flight_line
from tests.support import (
    assert_rows,
    make_corpus,
    make_input_df,
    make_indexer,
    rows,
    read_output_lines,
)

TEXTS = {
    "a": "The cat and the dog.\nThe cat sat",
    "b": "Dog, dog -- don't bite 42",
    "c": "cat|dog fish fish fish",
    "d": "zebra",
    "e": "",
}
STOP_WORDS = ["the", "and", "don", "t"]
VOCABULARY = ["cat", "dog", "fish", "the", "absent", "dog"]


@pytest.fixture(scope="module")
def vectors(spark):
    return make_indexer(spark, VOCABULARY, STOP_WORDS).vectors(
        make_corpus(spark, TEXTS)
    )


def make_flight_lines_df(spark, flights):
    lines = [
        ("file", line_no, make_flight_line(*fields))
        for line_no, fields in enumerate(flights, 1)
    ]
    return make_input_df(spark, "flight_lines", lines)


def test_removes_only_first_occurrence_of_each_stop_word_per_line(vectors):
    assert dict(rows(vectors.select("book", "length"))) == {
        "a": 5,
        "b": 4,
        "c": 5,
        "d": 1,
        "e": 0,
    }
    assert sorted(rows(postings(vectors).drop("n"))) == [
        ("cat", "a", 0.4),
        ("cat", "c", 0.2),
        ("dog", "a", 0.2),
        ("dog", "b", 0.5),
        ("dog", "c", 0.2),
        ("fish", "c", 0.6),
        ("the", "a", 0.2),
    ]


def test_all_stop_word_occurrences_can_be_removed(spark):
    vectors = make_indexer(spark, VOCABULARY, STOP_WORDS, "all").vectors(
        make_corpus(spark, {"a": TEXTS["a"]})
    )
    assert_rows(postings(vectors), [("cat", "a", 2, 0.5), ("dog", "a", 1, 0.25)])
    with pytest.raises(ValueError, match="stop_mode"):
        tokens.count_split_tokens(make_corpus(spark, TEXTS), stop_mode="some")


def test_scores_are_rounded_to_nearest_double(vectors):
    labelled_df = with_pair_label(compute_pair_scores(vectors)).select("pair", "score")
    assert dict(rows(labelled_df)) == {"a:b": 0.1, "a:c": 0.12, "b:c": 0.1}
    assert rows(find_top_pairs(vectors, 2)) == [(1, "a", "c", 0.12), (2, "a", "b", 0.1)]


def test_derived_vocabulary_ranks_by_peak_count_and_keeps_empty_token(spark):
    vocabulary, vectors = vectorize_corpus(make_corpus(spark, TEXTS), STOP_WORDS)
    ranked_words = [word for _, word, _ in sorted(rows(vocabulary))]
    assert ranked_words == [
        "fish",
        "cat",
        "dog",
        "",
        "bite",
        "cat|dog",
        "dont",
        "sat",
        "zebra",
    ]
    weights = [
        weight for _, _, weight in rows(build_dense_postings(vectors, vocabulary))
    ]
    assert (len(weights), sum(weight > 0 for weight in weights)) == (36, 10)
    assert rows(compute_pair_scores(vectors)) == [("a", "b", 1 / 24)]


def test_delay_reports(spark, tmp_path):
    iah_flights = [("1", "15"), ("1", "-5"), ("1", "NA"), ("2", "0"), ("2", "1")]
    lines_df = make_flight_lines_df(
        spark,
        [
            ("1", "120", "SFO"),
            ("1", "", "ORD"),
            *((*fields, "IAH") for fields in iah_flights),
        ],
    )
    publish_delay_report(lines_df, f"{tmp_path}/months")
    publish_delay_report(lines_df, f"{tmp_path}/origins", by_month=False)
    assert read_output_lines(tmp_path / "months") == [
        "IAH month 1\t33.33333333333333",
        "IAH month 2\t50.0",
        "ORD month 1\t0.0",
        "SFO month 1\t100.0",
    ]
    assert read_output_lines(tmp_path / "origins") == [
        "IAH\t40.0",
        "ORD\t0.0",
        "SFO\t100.0",
    ]


@pytest.mark.parametrize(
    "rule, delayed",
    [
        ("text", {"1", "15", "00", "0.0", "DepDelay"}),
        ("number", {"1", "15", "+5", " 5"}),
    ],
)
def test_delay_rules(spark, rule, delayed):
    delay_values = ["NA", "", "-5", "0", "1", "15", "00", "0.0", "DepDelay", "+5", " 5"]
    flights_df = classify_lines(
        make_flight_lines_df(spark, [("1", value, "IAH") for value in delay_values]),
        rule,
    )
    assert dict(rows(flights_df.select("delay", "delayed"))) == {
        value: value in delayed for value in delay_values
    }
