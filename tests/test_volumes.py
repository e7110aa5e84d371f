"""Tests for reading large files in parallel as byte-range splits."""

import bz2
import gzip
import random
import re
from collections import Counter
from itertools import groupby
from pathlib import Path

import pytest
from shelfwing.plans.volumes import index_pages
from shelfwing.sources.corpus import read_corpus_folders
from shelfwing.workspace import new_scratch_path
from tests.brute_force import tokenize_text
from tests.support import assert_rows, make_indexer, rows, write_files

VOCABULARY = ["cat", "dog", "owl"]


def make_volume_text(n_lines):
    """Generate lines of random words with LF, CR and CRLF endings. Random numbers keep the text from compressing well."""
    rng = random.Random(n_lines)
    words = ["Cat"] * 30 + ["dog,"] * 4 + ["owl", "\N{LINE SEPARATOR}"] + ["pad"] * 60
    lines = (
        " ".join([*rng.choices(words, k=3), str(rng.getrandbits(99))]) * (i % 5 > 0)
        for i in range(n_lines)
    )
    return "".join(line + rng.choice(["\n", "\r", "\r\n"]) for line in lines) + "cat"


def split_numbered_lines(text):
    return list(enumerate(re.split("\r\n|\r|\n", text), 1))


def reference_page_ranges(name, text, lines_per_page):
    counts = Counter(
        (word, (line_no - 1) // lines_per_page + 1)
        for line_no, line in split_numbered_lines(text)
        for word in tokenize_text(line)
    )
    for word in VOCABULARY:
        indexed_pages = enumerate(
            sorted(page for token, page in counts if token == word)
        )
        for _, run in groupby(indexed_pages, lambda entry: entry[1] - entry[0]):
            run_pages = [page for _, page in run]
            yield name, word, run_pages[0], run_pages[-1], sum(
                counts[word, page] for page in run_pages
            )


def test_split_and_whole_file_reads_produce_same_vectors(spark, tmp_path):
    text = make_volume_text(4000).encode()
    session = spark.newSession()
    contents = {
        "a [1].txt": text,
        "_b.bz2": bz2.compress(text),
        "c:.gz": gzip.compress(text),
    }
    write_files(tmp_path, contents | {"more/a [1].txt": b"owl", "empty": b""})
    session.conf.set("spark.sql.files.maxPartitionBytes", 20_000)
    split_corpus_df = read_corpus_folders(session, str(tmp_path), split_above=1000)
    partitions_df = (
        split_corpus_df.filter("book = 'a [1].txt'")
        .selectExpr("spark_partition_id()", "length(text) < 99")
        .distinct()
    )
    assert (
        [is_short for _, is_short in rows(partitions_df)].count(True)
        == partitions_df.count()
        > 5
    )
    indexer = make_indexer(session, VOCABULARY, ["pad"])
    assert_rows(
        indexer.vectors(split_corpus_df),
        rows(indexer.vectors(read_corpus_folders(session, str(tmp_path)))),
    )
