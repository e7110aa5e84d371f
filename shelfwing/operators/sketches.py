"""Approximate word statistics from fixed-size sketches, computed in one pass without shuffling words."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, posexplode_outer

from shelfwing.functions import text
from shelfwing.functions.paths import folder
from shelfwing.workspace import checkpoint

# 2**14 registers give a standard error of 0.8%.
HLL_BITS = 14

# The error of a frequent-items sketch with m counters is at most 3.5 / m of all occurrences.
FREQUENT_ITEMS_ERROR = 3.5
N_MERGE_GROUPS = 256


def estimate_distinct_words_by_folder(corpus: DataFrame) -> DataFrame:
    """Return exact file and word counts and an approximate distinct word count, per folder and overall."""
    words = corpus.select(folder("file_path").alias("folder"), "text").select(
        "folder", posexplode_outer(text.words("text")).alias("place", "word")
    )
    folder_sketches = checkpoint(
        words.groupBy("folder").agg(
            expr("count_if(coalesce(place, 0) = 0) AS n_files"),
            expr("count(word) AS n_words"),
            expr(f"hll_sketch_agg(word, {HLL_BITS}) AS sketch"),
        )
    )
    folder_stats = folder_sketches.selectExpr(
        "'folder' AS level",
        "folder",
        "n_files",
        "n_words",
        "hll_sketch_estimate(sketch) AS distinct_words",
    )
    overall_stats = folder_sketches.selectExpr(
        "'all'",
        "string(NULL)",
        "coalesce(sum(n_files), 0)",
        "coalesce(sum(n_words), 0)",
        "hll_sketch_estimate(hll_union_agg(sketch))",
    )
    return folder_stats.union(overall_stats)


def find_frequent_words(
    occurrences: DataFrame, min_support: float = 0.001, max_error: float = 0.0001
) -> DataFrame:
    """Return the words that make up at least the fraction ``min_support`` of rows, with an ``estimate`` of their count.

    An estimate is off by at most ``max_error`` times the row count. Every word at or above ``min_support``
    is reported, and none below ``min_support - 2 * max_error`` is.
    """
    n_counters = math.ceil(FREQUENT_ITEMS_ERROR / max_error)
    # Merge sketches in two levels so that no single task receives a sketch from every other task.
    grouped = occurrences.filter("word IS NOT NULL").selectExpr(
        "word", f"spark_partition_id() % {N_MERGE_GROUPS} AS lot"
    )
    partial_sketches = grouped.groupBy("lot").agg(
        expr(f"approx_top_k_accumulate(word, {n_counters}) AS sketch"),
        expr("count(*) AS n"),
    )
    merged_sketch = partial_sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {n_counters}) AS sketch"),
        expr("sum(n) AS n"),
    )
    items = merged_sketch.selectExpr(
        "n",
        f"inline(approx_top_k_estimate(sketch, {math.ceil(1 / (min_support - 2 * max_error))}))",
    )
    return items.filter(
        col("count") >= col("n") * (min_support - max_error)
    ).selectExpr("item AS word", "count AS estimate")
