"""DuckDB reference queries for the ``matrix`` jobs."""

from shelfwing.plans.inputs_sql import (
    BASE_STOP_WORDS,
    BOOK_NAME_EXPR,
    SCORES,
    SELF_INDEXED_BOOKS,
    STRIP_TOKENS,
)

MATRIX = f"""
{SELF_INDEXED_BOOKS}, {SCORES},
books AS (SELECT book, row_number() OVER (ORDER BY book) - 1 AS ord FROM texts GROUP BY book),
cells AS (
    SELECT a.book AS book_a, b.book AS book_b, a.ord AS ord_a, b.ord AS ord_b, coalesce(score, 0) AS score
    FROM books a JOIN books b ON a.ord <> b.ord
    LEFT JOIN scores ON scores.book_a = a.book AND scores.book_b = b.book
),
every_tenth AS (SELECT row_number() OVER (ORDER BY score DESC) AS rank, score FROM cells QUALIFY rank % 10 = 1)"""

DENSE_POSTINGS = f"""
WITH {SELF_INDEXED_BOOKS},
wanted AS (SELECT book, unnest((SELECT list(word) FROM own)) AS word FROM (SELECT DISTINCT book FROM strip_counts))
SELECT word, book, coalesce(n / length, 0) AS weight FROM wanted LEFT JOIN postings USING (word, book)"""

MATRIX_CELLS = f"WITH {MATRIX} SELECT * FROM cells"

MATRIX_ROW_ENTRIES = f"""
WITH {MATRIX}
SELECT book_a AS book, row_number() OVER (PARTITION BY book_a ORDER BY book_b) - 1 AS pos, score FROM cells"""

SORTED_SCORES = (
    f"WITH {MATRIX} SELECT row_number() OVER (ORDER BY score) AS rank, score FROM cells"
)

EVERY_TENTH_SCORE = f"WITH {MATRIX} SELECT * FROM every_tenth"

PAIRS_AT_EVERY_TENTH_SCORE = f"""
WITH {MATRIX}
SELECT cells.*, n_hits FROM cells JOIN (SELECT score, count(*) AS n_hits FROM every_tenth GROUP BY score) USING (score)
WHERE ord_a > ord_b"""

TOP_PAIRS = f"""
WITH {SELF_INDEXED_BOOKS}, {SCORES}
SELECT (row_number() OVER (ORDER BY score DESC, book_a, book_b))::INT AS rank, book_a, book_b, score
FROM scores WHERE book_a < book_b QUALIFY rank <= 10"""

TOP_PAIRS_BY_FOLDER = f"""
WITH texts AS (
    SELECT array_to_string(string_split(file_path, '/')[:-2], '/') AS part, {BOOK_NAME_EXPR} AS book, file_text AS text
    FROM book_files
), {BASE_STOP_WORDS}, {STRIP_TOKENS},
counts AS (
    SELECT coalesce(part, '') AS folder, book, word, count(*) AS n, sum(n) OVER (PARTITION BY folder, book) AS length
    FROM strip_tokens GROUP BY folder, book, word
),
own AS (
    SELECT folder, word FROM counts WHERE word NOT IN (FROM stops) AND NOT regexp_full_match(word, '[0-9]+')
    GROUP BY folder, word QUALIFY row_number() OVER (PARTITION BY folder ORDER BY max(n) DESC, word) <= 1000
),
postings AS (FROM counts JOIN own USING (folder, word)),
scores AS (
    SELECT a.folder, a.book AS book_a, b.book AS book_b, sum(a.n * b.n) / any_value(a.length * b.length) AS score
    FROM postings a JOIN postings b ON a.folder = b.folder AND a.word = b.word AND a.book < b.book GROUP BY ALL
)
SELECT folder, (row_number() OVER (PARTITION BY folder ORDER BY score DESC, book_a, book_b))::INT AS rank,
       book_a, book_b, score
FROM scores QUALIFY rank <= 10"""
