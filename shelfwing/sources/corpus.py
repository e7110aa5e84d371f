"""Read a corpus as one row per file, with columns ``file_path``, ``book`` (the base name) and ``text``."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, expr, lit

from shelfwing.functions.paths import base_name
from shelfwing.sources.folders import read_file_lines, read_files
from shelfwing.sources.listing import list_files
from shelfwing.sources.tables import read_table
from shelfwing.workspace import repartition_small_scan, write_scratch

logger = logging.getLogger(__name__)

LARGE_BOOK_BYTES = 32 * 1024**2


def to_corpus(book_files: DataFrame) -> DataFrame:
    """Convert rows with ``file_path`` and ``file_text`` to the corpus schema, preserving other columns."""
    return book_files.withColumn("book", base_name("file_path")).withColumnRenamed(
        "file_text", "text"
    )


def read_corpus_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus from the ``book_files`` table."""
    return to_corpus(repartition_small_scan(read_table(spark, data_dir, "book_files")))


def read_corpus_folders(
    spark: SparkSession, *paths: str, split_above: int | None = None
) -> DataFrame:
    """Read a corpus from the plain and compressed files in the given directories and glob patterns.

    Unreadable files get null text, and Spark's metadata files are skipped. Both counts are logged as a warning.

    Files larger than ``split_above`` bytes are read in parallel as one row per line and never fully loaded into
    memory. This suits word count jobs, where the counts from a book's rows can be summed.
    """
    listing_df = list_files(spark, paths)
    is_large = (
        lit(False)
        if split_above is None
        else expr(f"NOT skipped AND coalesce(size, 0) > {split_above}")
    )
    n_files, n_skipped, n_large = listing_df.select(
        count("*"), count_if("skipped"), count_if(is_large)
    ).first()
    if not n_files:
        logger.warning("no file found in %s", ", ".join(paths))
    contents_df = write_scratch(
        read_files(listing_df.filter(~is_large).filter("NOT skipped"))
    )
    if (n_unreadable := contents_df.filter("reason IS NOT NULL").count()) or n_skipped:
        logger.warning(
            "bookkeeping files skipped: %d; unreadable files taken as empty: %d",
            n_skipped,
            n_unreadable,
        )
    texts_df = contents_df.select("file_path", "file_text")
    return to_corpus(
        texts_df.union(read_file_lines(listing_df.filter(is_large)))
        if n_large
        else texts_df
    )
