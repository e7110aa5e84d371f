"""DuckDB reference queries for the ``indexing`` jobs."""

from shelfwing.plans.inputs_sql import (
    BASE_STOP_WORDS,
    INDEXED_BOOKS,
    SELF_INDEXED_BOOKS,
    SPLIT_TOKENS,
)

RECORD_ENTRIES = """
records AS MATERIALIZED (SELECT row_number() OVER () AS record_no, * FROM index_rows),
listed AS (
    SELECT * EXCLUDE (postings), generate_subscripts(postings, 1) AS place, unnest(postings, recursive := true)
    FROM records
),
entries AS (
    FROM listed WHERE book IS NOT NULL AND isfinite(weight)
    QUALIFY place = max(place) OVER (PARTITION BY record_no, book)
)"""

INDEX_POSTINGS = (
    f"WITH {INDEXED_BOOKS} SELECT word, book, n / length AS weight FROM postings"
)

CORPUS_VOCABULARY_POSTINGS = f"""
WITH {SELF_INDEXED_BOOKS}, {SPLIT_TOKENS}
SELECT word, book, n / sum(n) OVER (PARTITION BY book) AS weight FROM split_counts
QUALIFY word IN (SELECT word FROM own)"""

DOCUMENT_POSTINGS = f"""
WITH {BASE_STOP_WORDS},
counts AS (
    SELECT doc_id, word, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY doc_id) AS weight
    FROM (SELECT doc_id, lower(unnest(regexp_extract_all(text, '[A-Za-z0-9]+'))) AS word FROM documents)
    WHERE word NOT IN (FROM stops) GROUP BY doc_id, word
),
chosen AS (
    SELECT word FROM counts WHERE NOT regexp_full_match(word, '[0-9]+')
    GROUP BY word ORDER BY max(n) DESC, word LIMIT 1000
)
SELECT word, doc_id, n, weight FROM counts JOIN chosen USING (word)"""

INDEX_AUDIT = f"""
WITH {RECORD_ENTRIES},
checked AS (SELECT *, coalesce(book IS NOT NULL AND weight > 0 AND weight <= 1, false) AS is_valid FROM listed),
indexes AS (
    SELECT index_dir, count(*) AS n_rows, count(DISTINCT word) AS n_words,
           count(*) FILTER (coalesce(len(postings), 0) = 0) AS n_empty_rows
    FROM index_rows GROUP BY index_dir
)
SELECT *,
    (SELECT count(*) FROM checked WHERE index_dir = i.index_dir AND is_valid) AS n_valid,
    (SELECT count(*) FROM checked WHERE index_dir = i.index_dir AND NOT is_valid) AS n_invalid,
    (SELECT count(DISTINCT book) FROM checked WHERE index_dir = i.index_dir AND is_valid) AS n_books,
    (SELECT count(*) - count(DISTINCT (word, book)) FROM checked WHERE index_dir = i.index_dir AND is_valid)
        AS n_repeated,
    (SELECT count(*) FROM (
        SELECT book FROM checked WHERE index_dir = i.index_dir AND is_valid GROUP BY book HAVING sum(weight) > 1.000001
    )) AS n_overweight_books
FROM indexes i"""

MERGED_POSTINGS = f"""
WITH {RECORD_ENTRIES}
SELECT word, book, weight, index_dir FROM entries
QUALIFY row_number() OVER (PARTITION BY word, book ORDER BY written_at DESC, index_dir DESC, weight DESC) = 1"""
