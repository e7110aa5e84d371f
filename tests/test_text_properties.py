"""Property-based tests comparing the tokenisers and the index text format with Python's string handling."""

import ast
import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from shelfwing.functions import literals
from shelfwing.operators import stored_index, tokens
from tests import brute_force
from tests.odd_tables import POSTINGS_TYPE
from tests.support import assert_rows, make_corpus, make_input_df, rows

RARE_CODE_POINTS = [
    0x00,
    0x0B,
    0x0C,
    0x1C,
    0x1F,
    0x7F,
    0x85,
    0xA0,
    0xDF,
    0x130,
    0x180E,
    0x200B,
    0x2028,
    0x212A,
    0xFEFF,
    0x1F408,
]
EDGE_CASE_CHARS = "aAbB19|'\"\\ ,:{}\t\r\n" + "".join(map(chr, RARE_CODE_POINTS))
TEXTS = st.text(EDGE_CASE_CHARS) | st.text()
CORPORA = st.lists(TEXTS, min_size=30, max_size=30).map(
    lambda texts: {str(n): text for n, text in enumerate(texts)}
)
WEIGHTS = st.floats(allow_nan=False, allow_infinity=False)
RECORDS = st.lists(
    st.tuples(TEXTS, st.dictionaries(TEXTS, WEIGHTS, max_size=4)),
    min_size=15,
    max_size=15,
)

few_examples = settings(max_examples=5, deadline=None, derandomize=True, database=None)


@few_examples
@given(CORPORA)
def test_lines_and_split_token_counts_match_python(spark, texts):
    corpus = make_corpus(spark, texts)
    lines = [
        (path, *line)
        for path, text in texts.items()
        for line in enumerate(text.splitlines(), 1)
    ]
    assert_rows(tokens.explode_numbered_lines(corpus), lines)
    counts = brute_force.count_words_by_book(texts, ["a", "1"])
    expected = [
        (book, *word_count) for book in counts for word_count in counts[book].items()
    ]
    assert_rows(
        tokens.compute_term_counts(tokens.count_split_tokens(corpus, ["a", "1"])),
        expected,
    )


@few_examples
@given(CORPORA)
def test_tokenize_strip_matches_python(spark, texts):
    expected = [
        (path, pos, "".join(re.findall("[a-z0-9|]", token.lower())))
        for path, text in texts.items()
        for pos, token in enumerate(text.split(), 1)
    ]
    assert_rows(tokens.tokenize_strip(make_corpus(spark, texts)), expected)


def test_tokenization_matches_python_across_unicode_code_points(spark):
    text = "x".join(
        chr(code) for code in range(0x11000) if not 0xD800 <= code <= 0xDFFF
    )
    corpus = make_corpus(spark, {"all": text})
    assert [
        line for _, _, line in sorted(rows(tokens.explode_numbered_lines(corpus)))
    ] == text.splitlines()
    assert [
        token[3] for token in sorted(rows(tokens.tokenize_split(corpus, [])))
    ] == brute_force.tokenize_text(text)
    stripped = [
        "".join(re.findall("[a-z0-9|]", token.lower())) for token in text.split()
    ]
    assert [
        word for _, _, word in sorted(rows(tokens.tokenize_strip(corpus)))
    ] == stripped


def test_very_long_line_and_word_are_tokenized_in_linear_time(spark):
    line = " ".join(map(str, range(100_000))) + " the" * 100_000
    corpus = make_corpus(
        spark, {"line": line, "word": "a\N{GREEK CAPITAL LETTER SIGMA}" * 100_000}
    )
    assert_rows(
        tokens.compute_document_lengths(tokens.count_split_tokens(corpus, ["the"])),
        [("line", 199_999), ("word", 100_000)],
    )
    assert_rows(
        tokens.compute_document_lengths(tokens.count_strip_tokens(corpus)),
        [("line", 200_000), ("word", 1)],
    )


def parse_index_lines(spark, lines):
    records = stored_index.parse_lines(
        make_input_df(spark, "index_lines", [("", *line) for line in enumerate(lines)])
    )
    parsed_rows = sorted(rows(records.select("line_no", "word", "postings")))
    return [
        (word, {entry["book"]: entry["weight"] for entry in entries})
        for _, word, entries in parsed_rows
    ]


@few_examples
@given(RECORDS)
def test_index_lines_round_trip_as_python_literals(spark, records):
    entries = pa.array(
        [list(postings.items()) for _, postings in records], POSTINGS_TYPE
    )
    df = spark.createDataFrame(
        pa.table({"word": [word for word, _ in records], "postings": entries})
    )
    formatted_lines = [
        line
        for (line,) in rows(
            df.select(literals.format_index_line(col("word"), col("postings")))
        )
    ]
    assert all(line.isascii() and line.isprintable() for line in formatted_lines)
    assert [ast.literal_eval(line) for line in formatted_lines] == records
    assert (
        parse_index_lines(
            spark, [*formatted_lines, *map(repr, records), *map(ascii, records)]
        )
        == records * 3
    )


def test_parses_very_long_index_line(spark):
    record = (
        "word",
        {"it's \\" * 5000: 1.0} | {f"book {i}": i / 7 for i in range(30_000)},
    )
    assert parse_index_lines(spark, [repr(record), repr(record)[:-1]]) == [record]


def test_surrogate_escapes_decode_to_valid_unicode(spark):
    surrogate_pair, lone_surrogate = (
        "".join(f"\\u{code:04x}" for code in codes)
        for codes in ([0xD83D, 0xDC08], [0xD83D])
    )
    assert parse_index_lines(
        spark, [f"('{surrogate_pair}', {{'{lone_surrogate}\\q': 1}})"]
    ) == [(chr(0x1F408), {chr(0xFFFD) + "\\q": 1.0})]
