"""Tests for reading and writing files on disk."""

import ast
import gzip
import logging
import math
import shutil
from itertools import groupby

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from shelfwing.operators.similarity import SCORE_SCHEMA
from shelfwing.operators.vectors import postings
from shelfwing.plans import flight_files, flight_files_sql
from shelfwing.plans.vocabulary import build_vocabulary
from shelfwing.sources.corpus import read_corpus_folders
from shelfwing.sources.rejects import get_rejects_path
from shelfwing.sources.tables import read_table
from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_rows,
    make_corpus,
    make_indexer,
    rows,
    read_table_rows,
)

TEXTS = {
    "10": "cat dog dog",
    "9": "cat",
    "it's \\ \N{DEGREE SIGN}": "dog cat pad",
    "d": "cat owl",
    "e": "cat",
}
WEIGHTS = brute_force.compute_weights(
    brute_force.count_words_by_book(TEXTS), {"cat", "dog"}
)
LABELLED_SCORES = [
    (f"{a}:{b}", float(score))
    for (a, b), score in brute_force.pair_scores(WEIGHTS).items()
]


@pytest.fixture(scope="module")
def entries(spark):
    return postings(
        make_indexer(spark, ["cat", "dog"]).vectors(make_corpus(spark, TEXTS))
    ).drop("n")


def test_read_corpus_folders_keeps_empty_files_and_special_names(
    spark, tmp_path, caplog
):
    contents = {
        "plain.txt": "one\r\ntwo\n",
        "empty.txt": "",
        "_first.txt": "underscore",
        "deep/er/still/_a+b 100% \N{DEGREE SIGN}?.txt": "deep",
        "vol:1.txt": "colon",
        ".hidden": "dot",
        "c._COPYING_": "copying",
        "_drafts/_empty.txt": "",
        "_drafts/one.txt": "draft",
        "deep/er/plain.txt": "\N{BYTE ORDER MARK}same name",
        "new scans/a+b 100%, it's %20.txt": "text",
        "new scans/c+d [1] #?.txt": "",
        "year=2007/\N{CYRILLIC SMALL LETTER ZHE}.txt": "\N{DEGREE SIGN}",
        "year=2007/\N{DEGREE SIGN}.txt": "",
    }
    for name, text in contents.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())
    # Synthetic file containing invalid UTF-8.
    (tmp_path / "latin.txt").write_bytes(b"caf\xe9 ok")
    (tmp_path / "packed.txt.gz").write_bytes(gzip.compress(b"cat dog"))
    # Synthetic truncated gzip file.
    (tmp_path / "cut.gz").write_bytes(gzip.compress(b"cat dog")[:-9])
    for name in ("_SUCCESS", ".plain.txt.crc", "_drafts/_SUCCESS"):
        (tmp_path / name).touch()
    contents |= {"packed.txt.gz": "cat dog", "cut.gz": None}
    contents["latin.txt"] = "caf\N{REPLACEMENT CHARACTER} ok"
    expected = [
        (f"file:{tmp_path}/{name}", name.split("/")[-1], text)
        for name, text in contents.items()
    ]
    assert_rows(
        read_corpus_folders(spark, str(tmp_path)).select("file_path", "book", "text"),
        expected,
    )
    assert "skipped: 3; unreadable files taken as empty: 1" in caplog.text


def test_read_corpus_folders_with_single_file_and_empty_or_missing_folder(
    spark, tmp_path
):
    (tmp_path / "none").mkdir()
    (tmp_path / "a b.txt").write_text("text")
    corpus = read_corpus_folders(spark, f"{tmp_path}/none", f"{tmp_path}/a b.txt")
    assert rows(corpus.select("book", "text")) == [("a b.txt", "text")]
    with pytest.raises(FileNotFoundError):
        read_corpus_folders(spark, f"{tmp_path}/missing")


def test_delay_report_has_same_labels_and_sorted_files_for_each_file_count(
    spark, data_dir
):
    result = flight_files.delay_report_in_files(spark, data_dir)
    percentages_sql = f"SELECT label, pct_delayed FROM ({flight_files_sql.DELAYS_BY_ORIGIN_AND_MONTH})"
    expected_sql = f"SELECT unnest([1, 2, 4, 8]) AS n_files, * FROM ({percentages_sql})"
    assert_matches_sql(result.drop("file_no", "line_no"), expected_sql, data_dir)
    sorted_rows = sorted(rows(result.select("n_files", "file_no", "line_no", "label")))
    files = {
        file: [line[2:] for line in lines]
        for file, lines in groupby(sorted_rows, lambda line: line[:2])
    }
    assert list(files) == [
        (n_files, file_no) for n_files in (1, 2, 4, 8) for file_no in range(n_files)
    ]
    assert all(
        lines == list(enumerate(sorted(label for _, label in lines), 1))
        for lines in files.values()
    )


def test_short_lines_are_counted_and_written_to_rejects(spark, odd_dir, tmp_path):
    lines = [
        row["line_text"].split(",") for row in read_table_rows(odd_dir, "flight_lines")
    ]
    short_lines = [
        (",".join(fields),)
        for fields in lines
        if len(fields) < 17 and fields[0] != "Year"
    ]
    report = flight_files.publish_delay_report(
        read_table(spark, odd_dir, "flight_lines"), f"{tmp_path}/report"
    )
    assert report.n_short_lines == len(short_lines) > 0
    assert_rows(
        spark.read.parquet(get_rejects_path(f"{tmp_path}/report")).select("line_text"),
        short_lines,
    )
