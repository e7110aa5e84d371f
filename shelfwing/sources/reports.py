"""Read and write delay reports as tab-separated lines of key and percentage, sorted by key."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    lit,
    regexp_extract,
    replace,
    split,
    substring_index,
    transform,
)

from shelfwing.sources import formats
from shelfwing.sources.lines import read_numbered_lines

# Escape sequences for characters that would not round-trip through tab-separated text.
ESCAPES = {"\t": r"\t", "\n": r"\n", "\r": r"\r", "\ufeff": r"\ufeff"}


def _escape_key(key: Column) -> Column:
    key = replace(key, lit("\\"), lit("\\\\"))
    for character, escape in ESCAPES.items():
        key = replace(key, lit(character), lit(escape))
    return key


def _unescape_key(key: Column) -> Column:
    def unescape_segment(segment: Column) -> Column:
        for character, escape in ESCAPES.items():
            segment = replace(segment, lit(escape), lit(character))
        return segment

    return array_join(transform(split(key, r"\\\\"), unescape_segment), "\\")


def write_report(
    rates_df: DataFrame, key: str, path: str, n_files: int = 1, overwrite: bool = False
) -> None:
    """Write ``key`` and ``pct_delayed`` to ``n_files`` text files, range-partitioned and sorted by ``key``."""
    if n_files < 1:
        raise ValueError("a report needs at least one file")
    sorted_df = rates_df.repartitionByRange(n_files, key).sortWithinPartitions(key)
    line = concat(_escape_key(col(key)), lit("\t"), col("pct_delayed").cast("string"))
    formats.save(sorted_df.select(line.alias("value")), path, "text", overwrite)


def read_report(spark: SparkSession, path: str, key: str) -> DataFrame:
    """Recursively read the reports under ``path``, including each key's source file and line number."""
    return read_numbered_lines(spark, path).select(
        "file_name",
        regexp_extract("file_name", r"/part-(\d+)[^/]*\z", 1)
        .cast("int")
        .alias("file_no"),
        "line_no",
        _unescape_key(substring_index("line_text", "\t", 1)).alias(key),
        substring_index("line_text", "\t", -1).cast("double").alias("pct_delayed"),
    )
