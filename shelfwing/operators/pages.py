"""Build back-of-the-book indexes that map each word to the page ranges where it occurs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode_outer, expr

from shelfwing.functions import text
from shelfwing.workspace import write_scratch

LINES_PER_PAGE = 50
PAGES_PER_BUCKET = 65_536


def count_words_by_page(
    lines: DataFrame, vocabulary: DataFrame, lines_per_page: int = LINES_PER_PAGE
) -> DataFrame:
    """Count each vocabulary ``word`` in the numbered lines, per ``volume`` and 1-based ``page``."""
    if lines_per_page < 1:
        raise ValueError("a page needs at least one line")
    words = lines.select(
        col("file_name").alias("volume"),
        expr(f"(line_no - 1) DIV {lines_per_page} + 1 AS page"),
        explode_outer(text.words("line_text")).alias("word"),
    )
    return (
        words.join(vocabulary, "word", "left_semi")
        .groupBy("volume", "word", "page")
        .agg(count("*").alias("n"))
    )


def _merge_adjacent_ranges(ranges: DataFrame, *keys: str) -> DataFrame:
    """Merge adjacent page ranges (gaps and islands). Adjacent ranges have the same number of gap pages before them."""
    window = (
        Window.partitionBy(*keys)
        .orderBy("first_page")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    n_gap_pages = col("last_page") - F.sum(expr("last_page - first_page + 1")).over(
        window
    )
    islands = ranges.withColumn("n_free", n_gap_pages).groupBy(*keys, "n_free")
    return islands.agg(
        F.min("first_page").alias("first_page"),
        F.max("last_page").alias("last_page"),
        F.sum("n").alias("n"),
    ).select("volume", "word", "first_page", "last_page", "n")


def build_page_ranges(
    counts: DataFrame, pages_per_bucket: int = PAGES_PER_BUCKET
) -> DataFrame:
    """Return each word's maximal ranges of consecutive pages, as ``first_page``, ``last_page`` and count ``n``.

    A common word may appear on every page of a huge volume. To avoid skew, ranges are first built within
    fixed-size buckets, and only those that touch a bucket boundary are merged in a second pass.
    """
    bucket_expr = f"page DIV {pages_per_bucket} AS stretch"
    pages = counts.selectExpr(
        "*", "page AS first_page", "page AS last_page", bucket_expr
    )
    ranges = write_scratch(_merge_adjacent_ranges(pages, "volume", "word", "stretch"))
    is_at_boundary = expr(
        f"first_page % {pages_per_bucket} = 0 OR (last_page + 1) % {pages_per_bucket} = 0"
    )
    return ranges.filter(~is_at_boundary).union(
        _merge_adjacent_ranges(ranges.filter(is_at_boundary), "volume", "word")
    )
