"""Tests for reading whole files from folders and globs, on executor-accessible and Hadoop-only file systems."""

import bz2
import gzip
import uuid
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from pyarrow.fs import LocalFileSystem, SubTreeFileSystem

from shelfwing.operators.vectors import postings
from shelfwing.plans.corpus import load_corpus
from shelfwing.plans.snapshots import scan_changes
from shelfwing.sources import files, listing
from shelfwing.sources.folders import read_files, read_folders
from shelfwing.sources.listing import list_files
from shelfwing.sources.patterns import PathPattern
from tests.support import assert_rows, list_data_files, rows, write_files

COMPRESSORS = {"gz": gzip.compress, "bz2": bz2.compress, "deflate": zlib.compress}


def compress_texts(texts):
    return {
        name: COMPRESSORS.get(name.rpartition(".")[2], bytes)(text.encode())
        for name, text in texts.items()
    }


def make_mounted_session(spark, folder):
    """Return a new session and a ViewFs URI with ``folder`` mounted at ``/shelf/books``. Only Hadoop can resolve ``/shelf``."""
    session = spark.newSession()
    mount_table = f"t{uuid.uuid4().hex}"
    session.conf.set(
        f"fs.viewfs.mounttable.{mount_table}.link./shelf/books", folder.as_uri()
    )
    return session, f"viewfs://{mount_table}"


@pytest.mark.parametrize(
    "pattern",
    [
        "*.txt",
        "b/*.txt",
        "*/*",
        "?",
        "{a.txt,b/{c,d}.*}",
        "[a-b]*/[!c]*",
        "[^a]*",
        r"x\[1\]/\*",
        "b/deep/*",
        "none*/*",
    ],
)
def test_path_pattern_matches_hadoop_glob(spark, tmp_path, pattern):
    names = [
        "a.txt",
        "a.TXT",
        "b/c.txt",
        "b/d.bz2",
        "b/deep/e.txt",
        "b2/f.txt/g",
        "x[1]/*",
        "x[1]/h",
        "x1/i",
    ]
    write_files(tmp_path, dict.fromkeys(names, b""))
    file_system, path = files.get_fs_and_path(spark, f"{tmp_path}/{pattern}")
    hadoop_matches = tuple(
        f"{status.getPath().toString()}/"
        for status in file_system.globStatus(path) or ()
    )
    parsed = PathPattern.parse(spark, f"{tmp_path}/{pattern}")
    for file in (f"file:{tmp_path}/{name}" for name in names):
        is_match = file.startswith(f"{parsed.root}/") and parsed.admits(
            file.removeprefix(parsed.root), False
        )
        assert is_match == f"{file}/".startswith(hadoop_matches)


@pytest.mark.parametrize(
    "pattern, direct",
    [("/shelf/books/*", True), ("/sh*/*", False)],
    ids=["tasks", "hadoop"],
)
def test_reads_special_names_and_all_codecs_through_viewfs(
    spark, tmp_path, monkeypatch, pattern, direct
):
    plain_names = [
        "a.txt",
        "_first",
        ".hidden",
        "c._COPYING_",
        "_drafts/a+b 100%, %20 [1] {2}*?",
        "y=1/\N{DEGREE SIGN}",
    ]
    statuses = dict.fromkeys(plain_names, "plain") | {
        "a.gz": "gzip",
        "deep/er/_a.bz2": "bzip2",
        "a.deflate": "deflate",
    }
    texts = {name: f"\N{BYTE ORDER MARK}cat\r\n{name}\n" for name in statuses} | {
        "empty": ""
    }
    # Synthetic files whose contents are invalid for the codec implied by their extension.
    corrupt = {"cut.bz2": bz2.compress(b"cat dog")[:-9], "false.deflate": b"cat dog"}
    write_files(
        tmp_path / "books",
        compress_texts(texts)
        | corrupt
        | {"_SUCCESS": b"", "_temporary/0": b"unfinished"},
    )
    for codec in ("lz4", "snappy"):
        spark.sql("SELECT 'cat dog'").write.text(
            str(tmp_path / codec), compression=codec
        )
        write_files(
            tmp_path / "books",
            {f"_b.{codec}": list_data_files(tmp_path / codec)[0].read_bytes()},
        )
        statuses[f"_b.{codec}"], texts[f"_b.{codec}"] = codec, "cat dog\n"
    statuses |= dict.fromkeys(corrupt, "unreadable") | {
        "empty": "plain",
        "_SUCCESS": "skipped",
        "_temporary": "skipped",
    }

    monkeypatch.setattr(listing, "ENTRIES_PER_PAGE", 7)
    session, root = make_mounted_session(spark, tmp_path / "books")
    listing_df = list_files(session, [root + pattern])
    assert set(rows(listing_df.select("direct"))) == {(direct,)}
    expected = [
        (f"{root}/shelf/books/{name}", status, texts.get(name))
        for name, status in statuses.items()
    ]
    assert_rows(
        read_files(listing_df).select("file_path", "status", "file_text"), expected
    )


def test_file_matched_by_multiple_paths_is_read_once(spark, tmp_path):
    write_files(
        tmp_path,
        compress_texts(
            {"b/a.txt": "one", "b/c.txt.bz2": "cat dog", "b/d.csv": "other"}
        ),
    )
    files_df = read_folders(
        spark, f"{tmp_path}/b/*.txt", f"{tmp_path}/*/*.txt*", f"{tmp_path}/b/c.txt.bz2"
    )
    assert_rows(files_df.select("file_text"), [("one",), ("cat dog",)])


def test_flat_folder_listing_is_sharded_and_paginated(spark, tmp_path, monkeypatch):
    write_files(tmp_path, {f"{i}.txt": b"" for i in range(400)})
    listed = rows(
        list_files(spark, [str(tmp_path)]).selectExpr(
            "inner_path", "spark_partition_id()"
        )
    )
    assert (
        len(dict(listed)) == len(listed) == 400
        and max(Counter(partition for _, partition in listed).values()) < 150
    )

    monkeypatch.setattr(listing, "ENTRIES_PER_PAGE", 30)
    folder_batch = pa.record_batch({"below": [""], "share": [0]})
    root = f"file:{tmp_path}"
    assert [
        len(page)
        for page in listing._children([folder_batch], PathPattern(root), root, 1, True)
    ] == [30] * 13 + [10]


def test_remote_store_is_arrow_accessible_only_if_arrow_and_hadoop_see_same_files(
    spark, tmp_path, monkeypatch
):
    write_files(tmp_path, {"a.txt": b"cat", "b/c.txt": b""})
    remote_fs = SubTreeFileSystem(str(tmp_path), LocalFileSystem())
    shards = [
        sorted(listing._list_folder_shard(remote_fs, "", shard, 2)) for shard in (0, 1)
    ]
    assert shards == [[("a.txt", False, 3), ("b", True, None)], []]

    monkeypatch.setattr(listing, "ARROW_SCHEMES", ["file"])
    assert listing.is_arrow_accessible(spark, f"file:{tmp_path}")
    probe_file = files.any_file(spark, str(tmp_path))
    for mismatch in (
        probe_file._replace(seconds=1),
        probe_file._replace(path="unknown://a"),
        None,
    ):
        monkeypatch.setattr(files, "any_file", lambda *_, result=mismatch: result)
        assert not listing.is_arrow_accessible(spark, f"file:{tmp_path}")
