"""Corpus pipeline tests. All documents and insults are synthetic test data."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from shelfwing.llm.bpe import BytePairCodec
from shelfwing.llm.queries import WORD_VOCABULARY
from shelfwing.workspace import write_scratch
from tests.llm.support import (
    make_random_text,
    read_table_tuples,
    make_table_df,
    write_tables,
)
from tests.support import assert_rows, rows

ITEM = make_random_text("item", 30)
PASSAGE = make_random_text("passage", 60)


@pytest.fixture
def training_dir(spark, tmp_path):
    labels = [(i, int(i % 3 == 0)) for i in range(150)]
    documents = [
        (
            i,
            f"{make_random_text(i, 9)}. {'nitwit dimwit' * toxic} {make_random_text(-i - 1, 9)}.",
        )
        for i, toxic in labels
    ]
    return write_tables(
        tmp_path, documents=documents, labels=labels, benchmark=[(1, ITEM)]
    )


def test_each_stage_removes_expected_rows_and_preserves_schema(spark, training_dir):
    clean_rows = [
        (1, f"{make_random_text('a', 40)}\n{PASSAGE}"),
        (2, make_random_text("b", 200)),
        (3, None),
        (4, ""),
        (None, make_random_text("c", 30_000)),
    ]
    partial_duplicate = (5, f"{PASSAGE}\n{make_random_text('d', 20)}")
    removed_by_stage = {
        "toxicity": [(6, f"{make_random_text('e', 20)} nitwit dimwit")],
        "line_dedup": [(7, make_random_text("b", 200))],
        "jaccard_join": [(8, make_random_text("b", 201)), clean_rows[1]],
        "decontamination": [(9, f"{make_random_text('f', 50)} {ITEM}")],
    }
    expected = [*clean_rows, partial_duplicate, *sum(removed_by_stage.values(), [])]
    documents_df = make_table_df(spark, "documents", expected).withColumn(
        "n_chars", length("text").cast("bigint")
    )
    input_dtypes = documents_df.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        documents_df = write_scratch(stage(spark, documents_df, training_dir))
        for row in removed_by_stage[name]:
            expected.remove(row)
        if name == "line_dedup":
            expected[expected.index(partial_duplicate)] = (5, make_random_text("d", 20))
        assert documents_df.dtypes == input_dtypes
        expected_with_lengths = [
            (doc_id, text, None if text is None else len(text))
            for doc_id, text in expected
        ]
        assert_rows(
            documents_df.select("doc_id", "text", "n_chars"), expected_with_lengths
        )
    expected_ids = (
        BytePairCodec(WORD_VOCABULARY)
        .encode(pa.array([text or "" for _, text in expected]))
        .to_pylist()
    )
    encoded_df = corpus_pipeline.STAGES[-1][1](spark, documents_df, training_dir)
    assert_rows(
        encoded_df.select("doc_id", "ids"),
        [(doc_id, token_ids) for (doc_id, _), token_ids in zip(expected, expected_ids)],
    )


def make_article(seed, variant=0):
    """Generate eight lines of 40 words. A nonzero variant appends a distinguishing word to three lines."""
    lines = [make_random_text(f"{seed} {line_no}", 40) for line_no in range(8)]
    return "\n".join(
        f"{line} copy{variant}" if variant and line_no % 3 == 0 else line
        for line_no, line in enumerate(lines)
    )


def test_removes_near_duplicates_shortened_by_line_dedup(spark, tmp_path):
    near_duplicates = [
        (10 * group + variant, make_article(group, variant))
        for group in (1, 2, 3)
        for variant in range(4)
    ]
    shared_passage_rows = [
        (40 + i, f"{PASSAGE}\n{make_random_text(i, 70)}") for i in range(3)
    ]
    similar_after_line_dedup = [
        (50, make_random_text("g", 30)),
        (51, f"{PASSAGE}\n{make_random_text('g', 31)}"),
    ]
    edge_cases = [
        (60, None),
        (None, make_article(6)),
        (61, make_article(7)),
        (61, make_article(8)),
        near_duplicates[1],
    ]
    data_dir = write_tables(
        tmp_path,
        documents=near_duplicates
        + shared_passage_rows
        + similar_after_line_dedup
        + edge_cases,
    )
    # Simulate the toxicity filter dropping document 30, so 31 must become the third group's representative.
    documents_df = make_table_df(
        spark,
        "documents",
        [row for row in read_table_tuples(data_dir, "documents") if row[0] != 30],
    )
    line_dedup_df = write_scratch(
        corpus_pipeline.remove_repeated_lines(spark, documents_df, data_dir)
    )
    assert {11, 12, 13, 32, 51} <= {row[0] for row in rows(line_dedup_df)}
    expected_ids = {10, 20, 31, 40, 41, 42, 50, 60, 61, None}
    deduplicated_df = corpus_pipeline.remove_near_duplicates(
        spark, line_dedup_df, data_dir
    )
    assert_rows(
        deduplicated_df, [row for row in rows(line_dedup_df) if row[0] in expected_ids]
    )


def test_stored_duplicates_do_not_affect_different_texts_with_same_ids(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, documents=[(1, make_article(1)), (2, make_article(1, 1))]
    )
    unrelated_rows = [(1, make_article(2)), (2, make_article(3))]
    deduplicated_df = corpus_pipeline.remove_near_duplicates(
        spark, make_table_df(spark, "documents", unrelated_rows), data_dir
    )
    assert_rows(deduplicated_df.select("doc_id", "text"), unrelated_rows)


def test_encode_preserves_duplicate_rows(spark, tmp_path):
    documents_df = make_table_df(
        spark, "documents", [(1, PASSAGE), (1, PASSAGE), (1, ITEM)]
    )
    expected_ids = (
        BytePairCodec(WORD_VOCABULARY)
        .encode(pa.array([PASSAGE, PASSAGE, ITEM]))
        .to_pylist()
    )
    assert_rows(
        corpus_pipeline.encode(spark, documents_df, str(tmp_path)).select(
            "doc_id", "ids"
        ),
        [(1, token_ids) for token_ids in expected_ids],
    )


def test_empty_tables(spark, tmp_path):
    assert (
        rows(
            corpus_pipeline.run(
                spark, write_tables(tmp_path, documents=[], labels=[], benchmark=[])
            )
        )
        == []
    )
