import random
import re
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwing.llm import periodic_runs, queries
from shelfwing.llm.periodic_runs import (
    PeriodicRunConfig,
    collapse_runs,
    remove_periodic_runs,
)
from tests.llm.support import make_random_text, read_table_tuples, make_table_df
from tests.support import assert_rows, get_physical_plan, rows


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_find_runs(words, rule=PeriodicRunConfig()):
    """Find runs by trying every period in ascending order, so each run is reported with its smallest period."""
    periods = {}
    for period in range(1, len(words) // rule.min_repeats + 1):
        match_mask = bytes(map(str.__eq__, words, words[period:]))
        for match in re.finditer(
            b"\x01{%d,}" % (max(rule.min_words, rule.min_repeats * period) - period),
            match_mask,
        ):
            periods.setdefault((match.start(), len(match[0]) + period), period)
    return sorted(
        ((*span, period) for span, period in periods.items()), key=lambda run: run[::2]
    )


def reference_collapse_runs(doc_id, text, rule=PeriodicRunConfig()):
    words = split_words(text)
    runs = reference_find_runs(words, rule)
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    collapsed_text = " ".join(word for i, word in enumerate(words) if i not in dropped)
    return (
        doc_id,
        len(words),
        len(dropped),
        [dict(zip(("start", "length", "period"), run)) for run in runs],
        collapsed_text,
    )


def reference_collapsed_text(text):
    runs = reference_find_runs(split_words(text))
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    tokens = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]*", text or "")
    return text and "".join(token for i, token in enumerate(tokens) if i not in dropped)


def reference_report_row(doc_id, text):
    _, n_words, n_dropped, runs, collapsed_text = reference_collapse_runs(doc_id, text)
    runs = [tuple(run.values()) for run in runs]
    longest_run = max(runs, key=lambda run: run[1], default=None)
    digests = (
        sha256(text.encode()).hexdigest()
        for text in ("".join("%d,%d,%d\n" % run for run in runs), collapsed_text)
    )
    metrics = (
        (*longest_run, 1000 * longest_run[1] // longest_run[2]) if runs else (None,) * 4
    )
    return doc_id, len(runs), *metrics, *digests, n_words, n_dropped


def collapse_single_batch(texts, rule=PeriodicRunConfig()):
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    return rows(pa.Table.from_batches(periodic_runs._collapse_batches([batch], rule)))


PERIODIC_TEXTS = st.recursive(
    st.text("abc", max_size=4),
    lambda inner: st.tuples(st.lists(inner, max_size=3), st.integers(1, 6)).map(
        lambda run: "".join(run[0]) * run[1]
    ),
    max_leaves=6,
)


@settings(deadline=None, max_examples=400)
@given(
    st.lists(PERIODIC_TEXTS, min_size=1, max_size=4),
    st.integers(0, 9),
    st.integers(2, 5),
)
def test_nested_runs_match_brute_force(sequences, min_words, min_repeats):
    texts = [" ".join(text[:400]) for text in sequences]
    rule = PeriodicRunConfig(min_words, min_repeats)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(periodic_runs, "POSITIONS_PER_PAGE", 2)
        assert collapse_single_batch(texts, rule) == [
            reference_collapse_runs(*row, rule) for row in enumerate(texts)
        ]


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.none() | PERIODIC_TEXTS, min_size=1, max_size=4),
    st.integers(0, 99),
    st.sampled_from([9, 10_000]),
)
def test_run_removal_preserves_remaining_whitespace(sequences, seed, chunk_bytes):
    rng = random.Random(seed)
    separators = [" ", " ", "\n", "\r\n\t", "\x0b\x0c"]
    spaced_texts = [
        text and "".join(f"{rng.choice(separators)}{letter}é" for letter in text[:200])
        for text in sequences
    ]
    texts = [
        text and rng.choice([text, text.strip(), f"{text}\n"]) for text in spaced_texts
    ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(periodic_runs, "CHUNK_BYTES", chunk_bytes)
        (cleaned_batch,) = periodic_runs._cut(
            [pa.record_batch({"text": pa.array(texts, pa.string())})],
            PeriodicRunConfig(),
        )
    assert cleaned_batch["text"].to_pylist() == [
        reference_collapsed_text(text) for text in texts
    ]


def test_run_removal_preserves_rows_and_schema(spark):
    repetitive_text = "Title\n\n" + "buy now\n" * 50_000 + "\n  The end.\n"
    documents = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "a  a\ta"),
        (None, repetitive_text),
        (None, repetitive_text),
    ]
    df = make_table_df(spark, "documents", documents).selectExpr(
        "*", "array(doc_id) AS column0", "1.5 AS `x.y`"
    )
    cleaned_df = remove_periodic_runs(df)
    text_index = df.columns.index("text")
    replacements = {repetitive_text: "Title\n\nbuy now\n\n  The end.\n"}
    assert cleaned_df.dtypes == df.dtypes
    assert_rows(
        cleaned_df,
        [
            (
                *row[:text_index],
                replacements.get(row[text_index], row[text_index]),
                *row[text_index + 1 :],
            )
            for row in rows(df)
        ],
    )
    assert rows(remove_periodic_runs(make_table_df(spark, "documents", []))) == []


def test_texts_with_many_tandem_repeats():
    fibonacci, rng = ["a", "ab"], random.Random(1)
    while len(fibonacci[-1]) < 900:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    texts = [
        " ".join(fibonacci[-1]),
        *(" ".join(rng.choices("ab", k=500)) for _ in range(10)),
    ]
    for rule in (PeriodicRunConfig(), PeriodicRunConfig(2, 2)):
        assert collapse_single_batch(texts, rule) == [
            reference_collapse_runs(*row, rule) for row in enumerate(texts)
        ]


def test_very_long_texts_and_periods():
    passage = make_random_text("period", 30_000)
    n = 200_000
    unit_period_row, long_period_row = collapse_single_batch(
        [f"{'a ' * n}b{' a' * n}", f"x {' '.join([passage] * 4)} y"]
    )
    assert unit_period_row[3:] == (
        [dict(start=start, length=n, period=1) for start in (0, n + 1)],
        "a b a",
    )
    assert long_period_row[3:] == (
        [dict(start=1, length=120_000, period=30_000)],
        f"x {passage} y",
    )


def test_sample_matches_brute_force_without_shuffle(spark, tiny_sample_dir):
    expected = [
        reference_collapse_runs(*row)
        for row in read_table_tuples(tiny_sample_dir, "documents")
    ]
    assert_rows(queries.collapsed_texts(spark, tiny_sample_dir), expected)
    assert "Exchange" not in get_physical_plan(
        collapse_runs(queries.read_table(spark, tiny_sample_dir, "documents"))
    )


def test_edge_case_rows(spark):
    documents = [
        (1, None),
        (2, ""),
        (3, " \t\r\n"),
        (4, "a a a"),
        (5, "a a a"),
        (6, "a A " * 3),
        (None, "😀\x0b" * 6),
    ]
    documents += [
        (7, "a\N{NO-BREAK SPACE}a\x1ca\x85" * 9),
        (8, "b " * 8 + "c d " * 4),
    ] * 2
    df = make_table_df(spark, "documents", documents)
    assert_rows(
        queries.summarize_periodic_runs(df),
        [reference_report_row(*row) for row in documents],
    )
    assert (
        rows(queries.summarize_periodic_runs(make_table_df(spark, "documents", [])))
        == []
    )
