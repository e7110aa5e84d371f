"""DuckDB SQL equivalents of the final tables produced by the book streaming jobs."""

from shelfwing.plans.inputs_sql import (
    BOOK_NAME_EXPR,
    INDEXED_BOOKS,
    LATEST_UPDATES,
    SELF_INDEXED_BOOKS,
    SPLIT_POSTINGS,
)

FINAL_VOCABULARY = f"WITH {SELF_INDEXED_BOOKS} SELECT rank, word, peak FROM own"

POSTINGS_OF_UPDATES = f"""
WITH {LATEST_UPDATES},
texts AS (SELECT file_path AS part, {BOOK_NAME_EXPR} AS book, file_text AS text FROM latest WHERE NOT is_delete),
{SPLIT_POSTINGS}
SELECT word, book, n / length AS weight FROM postings"""

MATCHES_OF_UPDATES = f"""
WITH arrivals AS (SELECT DISTINCT update_id, {BOOK_NAME_EXPR} AS own_book, file_text FROM book_updates WHERE NOT is_delete),
arrived AS (
    WITH texts AS (SELECT update_id AS part, update_id AS book, file_text AS text FROM arrivals), {SPLIT_POSTINGS}
    SELECT book AS update_id, word, n, length FROM postings
),
indexed AS (WITH {INDEXED_BOOKS} FROM postings),
found AS (
    SELECT update_id, book, sum(a.n * b.n)::DOUBLE / any_value(a.length * b.length) AS score
    FROM arrived a JOIN arrivals USING (update_id) JOIN indexed b ON a.word = b.word AND book <> own_book
    GROUP BY update_id, book
)
SELECT update_id, (row_number() OVER (PARTITION BY update_id ORDER BY score DESC, book))::INT AS rank, book, score
FROM found QUALIFY rank <= 3"""
