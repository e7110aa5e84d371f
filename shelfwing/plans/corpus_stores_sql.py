"""DuckDB reference queries for the ``corpus_stores`` jobs, fully recomputed from the updated corpus."""

from shelfwing.plans.inputs_sql import (
    BOOK_NAME_EXPR,
    INDEXED_BOOKS,
    LATEST_UPDATES,
    SCORES,
    SPLIT_POSTINGS,
)

UPDATED_BOOKS = f"""
{LATEST_UPDATES},
texts AS (
    SELECT file_path AS part, {BOOK_NAME_EXPR} AS book, file_text AS text FROM book_files ANTI JOIN latest USING (file_path)
    UNION ALL SELECT file_path, {BOOK_NAME_EXPR}, file_text FROM latest WHERE NOT is_delete
), {SPLIT_POSTINGS}"""

UPDATED_POSTINGS = (
    f"WITH {UPDATED_BOOKS} SELECT word, book, n / length AS weight FROM postings"
)

SCORE_CHANGES = f"""
SELECT book_a, book_b, earlier.score AS old_score, later.score AS new_score
FROM (WITH {INDEXED_BOOKS}, {SCORES} FROM scores) earlier
FULL JOIN (WITH {UPDATED_BOOKS}, {SCORES} FROM scores) later USING (book_a, book_b)
WHERE book_a < book_b AND coalesce(earlier.dot::HUGEINT * later.scale <> later.dot::HUGEINT * earlier.scale, true)"""
