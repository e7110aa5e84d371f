"""Read whole text files, plain or compressed, from directories and glob patterns on any file system.

Tasks open the listed files directly where possible. The rest are read through Spark's file sources, one page of
the listing at a time: files that require the session's Hadoop file systems or compression codecs.
"""

import bz2
import gzip
import math
import re
import zlib
from collections.abc import Collection, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import cache, partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast, col, count_if, expr, regexp_extract
from pyspark.sql.pandas.types import from_arrow_schema

from shelfwing.functions.paths import decode_uri
from shelfwing.sources import files
from shelfwing.sources.listing import arrow_location, list_files, pages
from shelfwing.workspace import get_parallelism, new_scratch_path, clone_session

# Suffix -> (format name, decompressor) for formats decompressed in Python. Deflate files have a zlib header.
DECOMPRESSORS = {
    ".gz": ("gzip", gzip.decompress),
    ".bz2": ("bzip2", bz2.decompress),
    ".deflate": ("deflate", zlib.decompress),
}

# Target input size per task, estimated cost of opening a file, and target size of each output batch.
BYTES_PER_TASK = 128 * 1024**2
FILE_OPEN_COST_BYTES = 256 * 1024
BYTES_PER_BATCH = 8 * 1024**2

COPY_THREADS = 16

_UNSUPPORTED_PATH_PATTERN = re.compile(r"(/[_.][^/]*|:[^/]*|\._COPYING_)\Z")

_PATH_FIELDS = dict.fromkeys(["file_path", "inner_path", "suffix"], pa.string())
_CONTENT_SCHEMA = pa.schema(
    _PATH_FIELDS
    | {"status": pa.string(), "reason": pa.string(), "content": pa.binary()}
)


def compression_suffix(path: Column | str, suffixes: Collection[str]) -> Column:
    """Return the path's suffix if it is one of ``suffixes``, otherwise an empty string."""
    return regexp_extract(path, f"({'|'.join(map(re.escape, suffixes))})\\z", 1)


def decompressed_path() -> Column:
    """Strip ``suffix`` from the ``inner_path`` of a ``read_files`` row, giving a path independent of compression."""
    return expr("left(inner_path, length(inner_path) - length(suffix))")


def _decompress_content(data: bytes, suffix: str) -> dict:
    status, decompress = DECOMPRESSORS.get(suffix, (suffix[1:] or "plain", bytes))
    try:
        return {"status": status, "content": data and decompress(data)}
    except (OSError, EOFError, ValueError, zlib.error) as error:
        return {
            "status": "unreadable",
            "reason": f"not valid {status} data: {error}",
            "content": None,
        }


def _to_record_batches(records: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    buffer, buffer_size = [], 0
    for record in records:
        buffer.append(record)
        buffer_size += len(record.get("content") or b"") + len(record["file_path"])
        if buffer_size >= BYTES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(buffer, _CONTENT_SCHEMA)
            buffer, buffer_size = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _CONTENT_SCHEMA)


def _read_and_decompress_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    cached_arrow_location = cache(arrow_location)

    def read_entry(entry: dict) -> dict:
        fs, root = cached_arrow_location(entry["location"])
        # Other errors may be transient, so let them propagate and trigger a Spark task retry.
        try:
            with fs.open_input_file(root + entry["below"]) as file:
                return _decompress_content(file.read(), entry["suffix"])
        except (FileNotFoundError, PermissionError) as error:
            return {"status": "unreadable", "reason": str(error)}

    entries = (entry for batch in batches for entry in batch.to_pylist())
    return _to_record_batches(
        entry | ({"status": "skipped"} if entry["skipped"] else read_entry(entry))
        for entry in entries
    )


def _decompress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    unreadable = {
        "status": "unreadable",
        "reason": "the file is gone, or its codec cannot read it",
    }
    rows = (row for batch in batches for row in batch.to_pylist())
    return _to_record_batches(
        row
        | (
            unreadable
            if row["content"] is None
            else _decompress_content(row["content"], row["suffix"])
        )
        for row in rows
    )


def _ensure_readable_path(spark: SparkSession, entry: Row) -> str:
    """Return a path Spark can read, copying the file to the scratch directory if its name is unsupported."""
    path = entry.location + entry.below
    if not _UNSUPPORTED_PATH_PATTERN.search(path):
        return path
    scratch_path = files.qualify_path(
        spark, new_scratch_path(spark, "renamed") + entry.suffix
    )
    files.copy_file(spark, path, scratch_path)
    return scratch_path


def _scan_files(
    spark: SparkSession, entries: list[Row], source: str, column: str, **options: bool
) -> DataFrame:
    """Read ``column`` from the listed files with a Spark file source and join it to their path columns."""
    with ThreadPoolExecutor(COPY_THREADS) as pool:
        paths = list(pool.map(partial(_ensure_readable_path, spark), entries))
    # Cap file discovery parallelism; otherwise Spark launches one task per file.
    n_cores = spark.sparkContext.defaultParallelism
    read_session = clone_session(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": n_cores}
    )
    escaped_paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]
    contents_df = read_session.read.load(
        escaped_paths, source, recursiveFileLookup=True, **options
    )
    paths_df = spark.createDataFrame(
        pa.table(
            {"path": paths}
            | {name: [row[name] for row in entries] for name in _PATH_FIELDS}
        )
    )
    return broadcast(paths_df).join(
        contents_df.select(decode_uri("_metadata.file_path").alias("path"), column),
        "path",
    )


def _read_with_hadoop(listing_df: DataFrame) -> DataFrame:
    spark = listing_df.sparkSession
    staging_path = new_scratch_path(listing_df.sparkSession, "contents")
    listing_df.where("size = 0").selectExpr(
        *_PATH_FIELDS, "X'' AS content"
    ).write.parquet(staging_path)
    for page in pages(listing_df.where("size > 0").toLocalIterator()):
        if binary_entries := [
            entry for entry in page if entry.suffix in ("", *DECOMPRESSORS)
        ]:
            contents_df = _scan_files(
                spark, binary_entries, "binaryFile", "content", ignoreMissingFiles=True
            )
            contents_df.select(*_PATH_FIELDS, "content").write.parquet(
                staging_path, "append"
            )
        if hadoop_codec_entries := [
            entry for entry in page if entry.suffix not in ("", *DECOMPRESSORS)
        ]:
            texts_df = _scan_files(
                spark,
                hadoop_codec_entries,
                "text",
                "value",
                wholetext=True,
                ignoreCorruptFiles=True,
            )
            texts_df.selectExpr(
                *_PATH_FIELDS, "binary(value) AS content"
            ).write.parquet(staging_path, "append")
    staged_df = spark.read.parquet(staging_path)
    missing_df = listing_df.join(staged_df, "file_path", "left_anti").selectExpr(
        *_PATH_FIELDS, "binary(NULL)"
    )
    return staged_df.union(missing_df).mapInArrow(
        _decompress_batches, from_arrow_schema(_CONTENT_SCHEMA)
    )


def read_files(
    listing_df: DataFrame, suffixes: Collection[str] | None = None
) -> DataFrame:
    """Read the files in a ``list_files`` result, returning their ``file_path``, ``inner_path`` and ``file_text``.

    Files ending in one of ``suffixes`` (default: those of all the session's codecs) are decompressed. Invalid UTF-8
    bytes are replaced with U+FFFD. The ``status`` is ``plain``, the compression format (such as ``gzip`` or ``lz4``),
    ``skipped``, or ``unreadable`` with a ``reason``. Each action on the result may re-read the files.
    """
    suffixes = (
        files.get_codec_suffixes(listing_df.sparkSession)
        if suffixes is None
        else suffixes
    )
    listing_df = listing_df.withColumn(
        "suffix", compression_suffix("file_path", suffixes)
    )
    use_arrow = col("skipped") | col("direct") & col("suffix").isin("", *DECOMPRESSORS)
    read_cost = expr(f"coalesce(sum(coalesce(size, 0) + {FILE_OPEN_COST_BYTES}), 0)")
    n_bytes, n_hadoop_files = listing_df.select(read_cost, count_if(~use_arrow)).first()
    repartitioned_df = listing_df.repartition(
        max(math.ceil(n_bytes / BYTES_PER_TASK), get_parallelism(listing_df)),
        "file_path",
    )
    contents_df = repartitioned_df.where(use_arrow).mapInArrow(
        _read_and_decompress_batches, from_arrow_schema(_CONTENT_SCHEMA)
    )
    if n_hadoop_files:
        contents_df = contents_df.union(
            _read_with_hadoop(repartitioned_df.where(~use_arrow))
        )
    text_expr = "make_valid_utf8(string(content)) AS file_text"
    return contents_df.selectExpr(
        "file_path", "inner_path", text_expr, "status", "reason", "suffix"
    )


def read_file_lines(listing_df: DataFrame) -> DataFrame:
    """Read the files in a ``list_files`` result as one ``file_path`` and ``file_text`` row per line.

    Use this for files too large for a single row. Plain and bzip2 files are split across tasks; other formats are
    streamed through Hadoop codecs. A leading byte order mark is dropped, and an unreadable file raises an error.
    """
    spark = listing_df.sparkSession
    entries_df = listing_df.withColumn("suffix", regexp_extract("below", r"\.\w+\z", 0))
    scan_dfs = (
        _scan_files(spark, page, "text", "value")
        for page in pages(entries_df.toLocalIterator())
    )
    line_dfs = (df.selectExpr("file_path", "make_valid_utf8(value)") for df in scan_dfs)
    return reduce(
        DataFrame.union, line_dfs, listing_df.selectExpr("file_path", "'' AS file_text")
    )


def read_folders(spark: SparkSession, *paths: str) -> DataFrame:
    """List the given files, directories and glob patterns, and read them with ``read_files``."""
    return read_files(list_files(spark, paths))
