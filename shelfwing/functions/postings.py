"""Column expressions for posting lists (``array<struct<book string, weight double>>``) and book pairs."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    concat,
    greatest,
    least,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

POSTINGS_TYPE = "array<struct<book: string, weight: double>>"


def is_valid_posting(book: Column, weight: Column) -> Column:
    """Return whether a posting has a non-null book and a finite weight."""
    return book.isNotNull() & (F.abs(weight) < math.inf)


def filter_valid_postings(postings: Column) -> Column:
    """Drop invalid postings. A null list becomes an empty array."""
    valid_postings = F.filter(
        postings, lambda posting: is_valid_posting(posting.book, posting.weight)
    )
    return coalesce(valid_postings, array().cast(POSTINGS_TYPE))


def deduplicate_postings(postings: Column) -> Column:
    """Deduplicate postings by book, keeping the last occurrence."""
    sorted_entries = sort_array(
        transform(
            postings,
            lambda posting, position: struct(
                posting.book.alias("book"),
                position.alias("place"),
                posting.alias("entry"),
            ),
        )
    )
    next_entries = F.slice(sorted_entries, 2, size(postings))
    last_per_book = zip_with(
        sorted_entries,
        next_entries,
        lambda curr, nxt: when(~curr.book.eqNullSafe(nxt.book), curr.entry),
    )
    has_duplicates = size(array_distinct(postings.book)) < size(postings)
    return when(has_duplicates, array_compact(last_per_book)).otherwise(postings)


def pair_label(book_a: Column, book_b: Column) -> Column:
    """Build an ``a:b`` label with the names in lexicographic order, such as ``10:9``."""
    a = book_a.cast("string")
    b = book_b.cast("string")
    return concat(least(a, b), lit(":"), greatest(a, b))
