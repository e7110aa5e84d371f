"""Parsing, cleaning, auditing and merging of index records.

A record has a ``word`` and its ``postings``, a list of ``(book, weight)``. ``index_dir`` identifies the index
it came from. A word's posting list may be split into ``n_parts`` records, numbered from 1 by ``part``;
without those columns, every record holds a complete list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, sort_array, struct

from shelfwing.functions import literals
from shelfwing.functions.postings import (
    is_valid_posting,
    deduplicate_postings,
    filter_valid_postings,
)
from shelfwing.operators.skew import with_salt_buckets

# A book's weights are relative frequencies and sum to at most 1; the excess allows for rounding error.
MAX_WEIGHT_SUM = 1.000001


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse well-formed ``line_text`` values into records, deduplicating postings by book. Other columns are kept."""
    line = col("line_text")
    fields = (
        literals.extract_key_text(line),
        literals.parse_index_entries(line),
        *literals.parse_part_marker(line),
    )
    well_formed = lines.filter(literals.is_index_line(line))
    parsed = well_formed.withColumns(
        dict(zip(("word", "postings", "part", "n_parts"), fields))
    )
    return parsed.drop("line_text").withColumn(
        "postings", deduplicate_postings(col("postings"))
    )


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that ``parse_lines`` skips: blank, truncated, or with a non-numeric weight."""
    return lines.filter(~literals.is_index_line(col("line_text")))


def clean_records(records: DataFrame) -> DataFrame:
    """Drop postings without a book or a finite weight, then deduplicate by book, keeping the last weight."""
    postings_column = col("postings")
    return records.withColumn(
        "postings", filter_valid_postings(postings_column)
    ).withColumn("postings", deduplicate_postings(postings_column))


def explode_postings(records: DataFrame, *columns: str) -> DataFrame:
    """Return one row per posting, with the given columns plus ``book`` and ``weight``."""
    # With a plain inline, Spark would add a filter that evaluates each list two more times.
    return records.selectExpr(*columns, "inline_outer(postings)").filter(
        "book IS NOT NULL"
    )


def collect_postings(postings: DataFrame, postings_per_record: int) -> DataFrame:
    """Group postings into one record per word, or several for a word with more than ``postings_per_record`` books."""
    posting_struct = struct(
        "book", *(name for name in postings.columns if name not in ("word", "book"))
    )
    salted = with_salt_buckets(postings, ["word"], "book", postings_per_record)
    records = salted.groupBy("word", "part", "n_parts").agg(
        sort_array(collect_list(posting_struct)).alias("postings")
    )
    return records.selectExpr("word", "postings", "part + 1 AS part", "n_parts")


def audit_indexes(records: DataFrame) -> DataFrame:
    """Count the issues that would distort each index's scores: invalid or duplicate postings and weight sums above 1."""
    record_stats = records.groupBy("index_dir").agg(
        expr("count(*) AS n_rows"),
        expr("count(DISTINCT word) AS n_words"),
        expr("count_if(coalesce(array_size(postings), 0) = 0) AS n_empty_rows"),
        expr("coalesce(sum(array_size(postings)), 0) AS n_postings"),
    )
    valid_postings = explode_postings(records, "index_dir", "word").filter(
        "weight > 0 AND weight <= 1"
    )
    book_stats = valid_postings.groupBy("index_dir", "book").agg(
        expr("count(*) AS n_valid"),
        expr("count(DISTINCT word) AS n_distinct"),
        expr("sum(weight) AS weight"),
    )
    index_stats = book_stats.groupBy("index_dir").agg(
        expr("sum(n_valid) AS n_valid"),
        expr("count(*) AS n_books"),
        expr("sum(n_valid - n_distinct) AS n_repeated"),
        expr(f"count_if(weight > {MAX_WEIGHT_SUM}D) AS n_overweight_books"),
    )
    return (
        record_stats.join(index_stats, "index_dir", "left")
        .fillna(0)
        .selectExpr(
            "index_dir",
            "n_rows",
            "n_words",
            "n_empty_rows",
            "n_valid",
            "n_postings - n_valid AS n_invalid",
            "n_books",
            "n_repeated",
            "n_overweight_books",
        )
    )


def get_latest_postings(records: DataFrame) -> DataFrame:
    """Return the latest posting per word and book, breaking ties by greatest ``index_dir``, then greatest weight."""
    postings = explode_postings(
        clean_records(records), "word", "written_at", "index_dir"
    )
    latest = postings.groupBy("word", "book").agg(
        expr("max(struct(written_at, index_dir, weight)) AS latest")
    )
    return latest.selectExpr(
        "word", "book", "latest.weight", "latest.index_dir AS source_index"
    )


def get_max_weights(records: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return the maximum finite positive weight per index, book and vocabulary word."""
    postings = explode_postings(
        records.join(vocabulary, "word", "left_semi"), "index_dir", "word"
    )
    positive_postings = postings.filter(
        is_valid_posting(col("book"), col("weight"))
    ).filter("weight > 0")
    return positive_postings.groupBy("index_dir", "book", "word").agg(
        F.max("weight").alias("weight")
    )
