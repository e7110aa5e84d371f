"""DuckDB SQL reference queries for the ``vocabulary`` jobs."""

from shelfwing.plans.inputs_sql import (
    PROVIDED_VOCABULARY,
    INDEXED_BOOKS,
    SELF_INDEXED_BOOKS,
)
from shelfwing.plans.matching_sql import REQUEST_WORDS

TOP_WORDS = f"WITH {SELF_INDEXED_BOOKS} SELECT * FROM own"

CONTENT_WORD_PEAKS = f"WITH {SELF_INDEXED_BOOKS} SELECT * FROM content_words"

VOCABULARY_FILE_WORDS = """
SELECT regexp_extract(line_text, '''([^'']*)''', 1) AS word, min(line_no) AS first_line_no, count(*) AS n_lines
FROM vocabulary_lines WHERE regexp_matches(line_text, '''[^'']*''') GROUP BY word"""

COVERAGE = f"""
WITH {INDEXED_BOOKS}
SELECT book, coalesce(sum(n), 0)::BIGINT AS n_words, coalesce(sum(n) FILTER (known), 0)::BIGINT AS n_covered,
       count(*) FILTER (known) AS n_terms, n_covered / nullif(n_words, 0) AS coverage
FROM (SELECT DISTINCT book FROM texts)
LEFT JOIN (SELECT *, word IN (FROM given) AS known FROM split_counts) USING (book)
GROUP BY book"""

VOCABULARY_CHANGES = f"""
WITH {SELF_INDEXED_BOOKS}, {PROVIDED_VOCABULARY}, words AS (SELECT word FROM own UNION SELECT word FROM given)
SELECT word,
       CASE WHEN word NOT IN (FROM given) THEN 'added' WHEN word IN (SELECT word FROM own) THEN 'kept'
            ELSE 'dropped' END AS status,
       coalesce((SELECT max(n) FROM strip_counts WHERE word = words.word), 0) AS peak
FROM words"""

UNINDEXED_SEARCH_WORDS = f"""
WITH {INDEXED_BOOKS}, {REQUEST_WORDS}
SELECT word, count(DISTINCT request_id) AS n_requests, count(DISTINCT book) AS n_books
FROM asked JOIN split_counts USING (word) WHERE word NOT IN (FROM given) AND word NOT IN (FROM stops) GROUP BY word"""
