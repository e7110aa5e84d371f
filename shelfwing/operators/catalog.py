"""Builds the file catalog and the forward index (each book's words) of a corpus."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from shelfwing.operators.ranking import with_ordinal
from shelfwing.operators.skew import join_lookup_table, with_salt_buckets
from shelfwing.workspace import checkpoint

WORDS_PER_RECORD = 250_000


def build_file_catalog(corpus: DataFrame) -> DataFrame:
    """Return each file with its book's matrix index, the number of files sharing its name and its character count."""
    name_counts = corpus.groupBy("book").agg(count("*").alias("n_same_name"))
    books, _ = with_ordinal(name_counts, ["book"], "ordinal")
    file_sizes = corpus.selectExpr(
        "file_path", "book", "bigint(coalesce(length(text), 0)) AS n_chars"
    )
    return file_sizes.join(books, "book").select(
        "file_path", "book", "ordinal", "n_same_name", "n_chars"
    )


def build_forward_records(
    counts: DataFrame, words_per_record: int = WORDS_PER_RECORD
) -> DataFrame:
    """Return each ``book`` with its ``terms``, an array of ``(word, n)`` sorted by word.

    A book with more than ``words_per_record`` words is split across multiple records. ``first_pos`` is
    the 1-based position of a record's first word in the book's full term list.
    """
    salted_counts = with_salt_buckets(
        checkpoint(counts), ["book"], "word", words_per_record
    )
    entries = salted_counts.filter("n_parts = 1").selectExpr(
        "book", "word", "n", "1L AS first_pos"
    )
    long_books = salted_counts.filter("n_parts > 1").select("book", "word", "n")
    if not long_books.isEmpty():
        numbered, _ = with_ordinal(long_books, ["book", "word"], "place")
        book_offsets = numbered.groupBy("book").agg(F.min("place").alias("start"))
        first_pos_sql = (
            f"(place - start) DIV {words_per_record} * {words_per_record} + 1"
        )
        entries = entries.union(
            join_lookup_table(numbered, book_offsets, ["book"]).selectExpr(
                "book", "word", "n", first_pos_sql
            )
        )
    return entries.groupBy("book", "first_pos").agg(
        expr("sort_array(collect_list(struct(word, n))) AS terms")
    )
