"""List the files in directories and glob patterns as a DataFrame, on any file system the session can access.

Spark's built-in file sources collect every path on the driver, skip empty files and names starting with ``_`` or
``.``, and fail on names containing ``:``. This module accepts any file name and always paginates listings.

Each root is first resolved by Hadoop, including through mount tables such as ``viewfs``. If tasks can access the
resolved location directly, each level of the tree is listed in one job, with large directories sharded across tasks.
Other file systems are only accessible through the session's JVM, so they are listed page by page on the driver.
"""

import os
import re
import zlib
from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, expr, lit, nullif, struct
from pyspark.sql.pandas.types import from_arrow_schema

from shelfwing.sources import files
from shelfwing.sources.patterns import PathPattern
from shelfwing.workspace import checkpoint, new_scratch_path

# Matches Hadoop and Spark marker files, checksums and uncommitted output.
METADATA_FILE_PATTERN = re.compile(
    r"(?s)_(SUCCESS|temporary|spark_metadata|started_\d+|committed_\d+)|\..+\.crc"
)

# URI schemes of the remote file systems that Arrow supports.
ARROW_SCHEMES = ("hdfs", "s3", "s3a", "gs", "abfs", "abfss")

ENTRIES_PER_PAGE = 20_000

# ``below`` is the path relative to the root, with a leading slash; it is empty for the root itself.
_ENTRY_SCHEMA = pa.schema(
    {
        "below": pa.string(),
        "is_folder": pa.bool_(),
        "size": pa.int64(),
        "skipped": pa.bool_(),
    }
)


def arrow_location(qualified_path: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a result of ``files.resolve_path``."""
    fs, path = FileSystem.from_uri(
        quote(re.sub(r"\As3a:", "s3:", f"{qualified_path}/"), safe=":/@")
    )
    return fs, path.rstrip("/")


def pages(items: Iterable) -> Iterator[list]:
    """Lazily split ``items`` into lists of at most ``ENTRIES_PER_PAGE`` elements."""
    iterator = iter(items)
    return iter(lambda: list(islice(iterator, ENTRIES_PER_PAGE)), [])


def _make_entry(
    below: str, is_folder: bool, size: int | None, skip_bookkeeping: bool
) -> dict:
    skipped = (
        skip_bookkeeping
        and METADATA_FILE_PATTERN.fullmatch(below.rpartition("/")[2]) is not None
    )
    return {"below": below, "is_folder": is_folder, "size": size, "skipped": skipped}


def _list_folder_shard(
    fs: FileSystem, path: str, share: int, n_shares: int
) -> Iterator[tuple]:
    """Yield ``(name, is_folder, size)`` for the directory entries in shard ``share``.

    Local entries are sharded by name hash. Remote directories are listed entirely by shard 0.
    """
    if not isinstance(fs, LocalFileSystem):
        for info in fs.get_file_info(FileSelector(path)) if share == 0 else ():
            yield info.base_name, info.type == FileType.Directory, info.size
        return
    # Scanning names is cheap. The per-file stat calls are the slow part, so only those are sharded.
    with os.scandir(path.encode()) as entries:
        for entry in entries:
            if zlib.crc32(entry.name) % n_shares == share:
                size = entry.stat().st_size if entry.is_file() else None
                yield entry.name.decode(errors="replace"), entry.is_dir(), size


def _children(
    batches: Iterator[pa.RecordBatch],
    pattern: PathPattern,
    location: str,
    n_shares: int,
    skip_bookkeeping: bool,
) -> Iterator[pa.RecordBatch]:
    fs, root = arrow_location(location)
    entries = (
        _make_entry(f"{folder['below']}/{name}", is_folder, size, skip_bookkeeping)
        for batch in batches
        for folder in batch.to_pylist()
        for name, is_folder, size in _list_folder_shard(
            fs, root + folder["below"], folder["share"], n_shares
        )
        if pattern.admits(f"{folder['below']}/{name}", is_folder)
    )
    return (pa.RecordBatch.from_pylist(page, _ENTRY_SCHEMA) for page in pages(entries))


def _list_on_executors(
    spark: SparkSession, pattern: PathPattern, location: str, skip_bookkeeping: bool
) -> DataFrame:
    n_cores = spark.sparkContext.defaultParallelism
    should_recurse = expr("is_folder AND NOT skipped")
    folders_df = spark.range(1).selectExpr("'' AS below")
    n_folders = 1
    level_dfs = []
    while n_folders:
        n_shards = max(n_cores // n_folders, 1)
        shards_df = folders_df.selectExpr(
            "below", f"explode(sequence(0, {n_shards - 1})) AS share"
        ).repartition(n_cores)
        list_children = partial(
            _children,
            pattern=pattern,
            location=location,
            n_shares=n_shards,
            skip_bookkeeping=skip_bookkeeping,
        )
        level_dfs.append(
            checkpoint(
                shards_df.mapInArrow(list_children, from_arrow_schema(_ENTRY_SCHEMA))
            )
        )
        folders_df = level_dfs[-1].where(should_recurse)
        n_folders = folders_df.count()
    return reduce(DataFrame.union, level_dfs).where(~should_recurse)


def _list_with_hadoop(
    spark: SparkSession, pattern: PathPattern, location: str, skip_bookkeeping: bool
) -> DataFrame:
    def walk(folder: str) -> Iterator[dict]:
        for name, is_folder, size in files.iterate_folder(
            spark, f"{location}{folder}/"
        ):
            entry = _make_entry(f"{folder}/{name}", is_folder, size, skip_bookkeeping)
            if pattern.admits(entry["below"], is_folder):
                yield from (
                    walk(entry["below"])
                    if is_folder and not entry["skipped"]
                    else [entry]
                )

    staging_path = new_scratch_path(spark, "listing")
    schema = from_arrow_schema(_ENTRY_SCHEMA)
    for page in pages(walk("")):
        spark.createDataFrame(pa.Table.from_pylist(page, _ENTRY_SCHEMA)).coalesce(
            1
        ).write.parquet(staging_path, "append")
    return spark.read.schema(schema).parquet(
        *[staging_path] if files.exists(spark, staging_path) else []
    )


def is_arrow_accessible(spark: SparkSession, location: str) -> bool:
    """Return whether Arrow, which lacks the session's Hadoop configuration, sees the same data at ``location``.

    For remote file systems, compare a sample file's size and modification time as reported by Arrow and Hadoop.
    """
    if location.partition(":")[0] not in ARROW_SCHEMES:
        return location.startswith("file:")
    if (sample_file := files.any_file(spark, location)) is None:
        return False

    def probe(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            fs, path = arrow_location(sample_file.path)
            info = fs.get_file_info(path)
        except (OSError, pa.ArrowException):
            return
        yield pa.record_batch(
            {
                "agrees": [
                    info.size == sample_file.size
                    and info.mtime_ns // 10**9 == sample_file.seconds
                ]
            }
        )

    return (
        not spark.range(0, 1, 1, 1)
        .mapInArrow(probe, "agrees boolean")
        .where("agrees")
        .isEmpty()
    )


def _list_pattern(
    spark: SparkSession, pattern: PathPattern, skip_bookkeeping: bool
) -> DataFrame:
    location = files.resolve_path(spark, pattern.root)
    has_direct_access = is_arrow_accessible(spark, location)
    if files.is_file(spark, f"{location}/"):
        entries = (
            [_make_entry("", False, files.get_folder_size(spark, location), False)]
            if pattern.is_literal
            else []
        )
        entries_df = spark.createDataFrame(pa.Table.from_pylist(entries, _ENTRY_SCHEMA))
    else:
        entries_df = (_list_on_executors if has_direct_access else _list_with_hadoop)(
            spark, pattern, location, skip_bookkeeping
        )
    return entries_df.select(
        concat(lit(pattern.root), "below").alias("file_path"),
        coalesce(nullif("below", lit("")), lit(pattern.root.rpartition("/")[2])).alias(
            "inner_path"
        ),
        lit(location).alias("location"),
        "below",
        "size",
        "skipped",
        lit(has_direct_access).alias("direct"),
    )


def list_files(
    spark: SparkSession,
    paths: Sequence[str | PathPattern],
    skip_bookkeeping: bool = True,
) -> DataFrame:
    """Return one row per file matched by ``paths``, which may be files, directories or glob patterns.

    The columns are ``file_path``; ``inner_path`` (root-relative, with a leading ``/``); ``size``; ``skipped`` (set
    for files and directories excluded by ``METADATA_FILE_PATTERN``); ``location`` and ``below`` (which concatenate
    to the resolved path); and ``direct`` (whether tasks can access that path directly).
    """
    patterns = dict.fromkeys(
        PathPattern.parse(spark, path) if isinstance(path, str) else path
        for path in paths
    )
    listing_df = reduce(
        DataFrame.union,
        (_list_pattern(spark, pattern, skip_bookkeeping) for pattern in patterns),
    )
    if len(patterns) == 1:
        return listing_df
    return checkpoint(
        listing_df.groupBy("file_path")
        .agg(F.min(struct("*")).alias("file"))
        .select("file.*")
    )
