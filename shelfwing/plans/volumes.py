"""Build a page index for volumes: text files that may be far too large for a single task."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfwing.operators.pages import (
    LINES_PER_PAGE,
    count_words_by_page,
    build_page_ranges,
)
from shelfwing.sources import files, formats
from shelfwing.sources.lines import LineScan

# Kept small because a bzip2 split decompresses to several times its size.
SPLIT_BYTES = 32 * 1024**2


@dataclass(frozen=True)
class PageIndex:
    """The output tables written by ``index_pages``."""

    pages: DataFrame
    line_offsets: DataFrame


def index_pages(
    spark: SparkSession,
    volumes_path: str,
    vocabulary: DataFrame,
    output: str,
    overwrite: bool = False,
    lines_per_page: int = LINES_PER_PAGE,
    split_bytes: int = SPLIT_BYTES,
) -> PageIndex:
    """Index the pages on which each vocabulary ``word`` occurs in a directory or glob, and write to ``output``.

    ``pages`` contains the ``build_page_ranges`` result for each volume, and ``line_offsets`` the starting line of
    each split of ``split_bytes``. Plain and bzip2 volumes are read line by line, with one task per split.
    """
    files.check_outputs_writable(spark, output, overwrite=overwrite)
    scan = LineScan(spark, [volumes_path], split_bytes)
    page_ranges_df = build_page_ranges(
        count_words_by_page(scan.lines(), vocabulary, lines_per_page)
    )
    return PageIndex(
        formats.write_and_reload(
            page_ranges_df.sortWithinPartitions("volume", "word", "first_page"),
            f"{output}/pages",
            overwrite,
        ),
        formats.write_and_reload(scan.offsets(), f"{output}/line_offsets", overwrite),
    )
