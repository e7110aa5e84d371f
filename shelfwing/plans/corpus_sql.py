"""DuckDB reference queries for the ``corpus`` jobs."""

from shelfwing.plans.inputs_sql import (
    BASE_STOP_WORDS,
    BOOK_NAME_EXPR,
    BOOK_TEXTS,
    SPLIT_TOKENS,
    STRIP_TOKENS,
)

FILE_CATALOG = f"""
WITH {BOOK_TEXTS}
SELECT part AS file_path, book, dense_rank() OVER (ORDER BY book) - 1 AS ordinal,
       count(*) OVER (PARTITION BY book) AS n_same_name, coalesce(length(text), 0) AS n_chars
FROM texts"""

NUMBERED_LINES = f"""
WITH {BOOK_TEXTS}, {BASE_STOP_WORDS}, {SPLIT_TOKENS} SELECT part AS file_path, line_no, line FROM lines"""

MARKED_SPLIT_TOKENS = f"""
WITH {BOOK_TEXTS}, {BASE_STOP_WORDS}, {SPLIT_TOKENS}
SELECT part AS file_path, line_no, pos, word, removed FROM split_tokens"""

NUMBERED_STRIP_TOKENS = f"WITH {BOOK_TEXTS}, {STRIP_TOKENS} SELECT part AS file_path, pos, word FROM strip_tokens"

COUNTS_WITH_EXTRA_STOP_WORDS = f"""
WITH {BOOK_TEXTS}, stops AS (SELECT word FROM stop_words WHERE list_name IN ('base', 'extra')), {SPLIT_TOKENS}
SELECT * FROM split_counts"""

COUNTS_OF_TWO_CORPORA = f"""
WITH texts AS (
    SELECT 'books' AS part, {BOOK_NAME_EXPR} AS book, file_text AS text FROM book_files
    UNION ALL SELECT 'documents', doc_id::VARCHAR, text FROM documents
), {STRIP_TOKENS}
SELECT part AS corpus, book AS doc, word, count(*) AS n FROM strip_tokens GROUP BY ALL"""

BOOK_LENGTHS = f"""
WITH {BOOK_TEXTS}, {BASE_STOP_WORDS}, {SPLIT_TOKENS}, {STRIP_TOKENS}
SELECT book,
       (SELECT count(*) FROM split_tokens WHERE book = books.book AND NOT removed) AS split_len,
       (SELECT count(*) FROM strip_tokens WHERE book = books.book) AS strip_len
FROM (SELECT DISTINCT book FROM texts) books"""

FORWARD_ENTRIES = f"""
WITH {BOOK_TEXTS}, {STRIP_TOKENS}
SELECT book, row_number() OVER (PARTITION BY book ORDER BY word) AS pos, word, n FROM strip_counts"""
