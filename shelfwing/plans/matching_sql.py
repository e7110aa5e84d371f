"""DuckDB reference queries for the ``matching`` jobs whose rankings are unaffected by floating-point rounding."""

from shelfwing.plans.inputs_sql import (
    BOOK_NAME_EXPR,
    INDEXED_BOOKS,
    SCORES,
    SPLIT_POSTINGS,
)

NEIGHBOURS = f"""
{INDEXED_BOOKS}, {SCORES},
neighbours AS (
    SELECT book_a AS book, (row_number() OVER (PARTITION BY book_a ORDER BY score DESC, book_b))::INT AS rank,
           book_b AS neighbour, score
    FROM scores
)"""

REQUEST_WORDS = """
asked AS (
    SELECT DISTINCT request_id, lower(unnest(regexp_extract_all(search_text, '[A-Za-z0-9]+'))) AS word
    FROM search_requests
)"""

NEAREST_BOOKS = f"WITH {NEIGHBOURS} SELECT * FROM neighbours WHERE rank <= 10"

BEST_MATCH_WORDS = f"""
WITH {NEIGHBOURS}, best AS (SELECT book, neighbour, score FROM neighbours WHERE rank = 1)
SELECT best.book, (row_number() OVER (PARTITION BY best.book ORDER BY a.n * b.n DESC, a.word))::INT AS rank,
       neighbour, a.word, (a.n * b.n) / (a.length * b.length) AS product, product / score AS share
FROM best JOIN postings a ON a.book = best.book JOIN postings b ON b.book = neighbour AND b.word = a.word
QUALIFY rank <= 5"""

SIMILAR_PAIRS = f"""
WITH {INDEXED_BOOKS}, {SCORES}
SELECT book_a, book_b, score, n_shared_words FROM scores WHERE book_a < book_b AND dot * 250 >= scale"""

CONNECTED_COMPONENTS = f"""
WITH RECURSIVE {INDEXED_BOOKS}, {SCORES},
links AS MATERIALIZED (SELECT book_a, book_b FROM scores WHERE dot * 250 >= scale),
reached(book, other) AS (
    SELECT book, book FROM texts UNION SELECT book, book_b FROM reached JOIN links ON book_a = other
)
SELECT book, min(other) AS group_name, count(*) AS group_size FROM reached GROUP BY book"""

FOLDER_SCORES = f"""
WITH texts AS (SELECT file_path AS part, file_path AS book, file_text AS text FROM book_files),
{SPLIT_POSTINGS}, {SCORES},
files AS (SELECT book, regexp_extract(book, '(?s)^(.*)/', 1) AS folder FROM texts)
SELECT least(a.folder, b.folder) AS folder_a, greatest(a.folder, b.folder) AS folder_b, count(*) AS n_pairs,
       avg(coalesce(score, 0)) AS mean_score
FROM files a JOIN files b ON a.book < b.book LEFT JOIN scores ON book_a = a.book AND book_b = b.book
GROUP BY ALL"""

RANKED_SEARCH_RESULTS = f"""
WITH {INDEXED_BOOKS}, {REQUEST_WORDS},
found AS (
    SELECT request_id, book, sum(n)::DOUBLE / length AS score
    FROM asked JOIN postings USING (word) GROUP BY request_id, book, length
)
SELECT request_id, (row_number() OVER (PARTITION BY request_id ORDER BY score DESC, book))::INT AS rank, book, score
FROM found QUALIFY rank <= 10"""

BOOKS_WITH_ALL_TERMS = f"""
WITH {INDEXED_BOOKS}, {REQUEST_WORDS},
sizes AS (
    SELECT request_id, count(given.word) AS n_terms, count(asked.word) - count(given.word) AS n_unknown
    FROM (SELECT DISTINCT request_id FROM search_requests)
    LEFT JOIN asked USING (request_id) LEFT JOIN given ON given.word = asked.word GROUP BY request_id
),
held AS (SELECT request_id, book, count(*) AS n_terms FROM asked JOIN postings USING (word) GROUP BY ALL)
SELECT request_id, n_terms, n_unknown, count(book) AS n_books
FROM sizes LEFT JOIN held USING (request_id, n_terms) GROUP BY ALL"""

PHRASE_SEARCH_RESULTS = f"""
WITH requests AS (
    SELECT DISTINCT request_id, [lower(word) FOR word IN regexp_extract_all(search_text, '[A-Za-z0-9]+')] AS words
    FROM search_requests
), asked AS (
    SELECT request_id, len(words) AS n_words, generate_subscripts(words, 1) AS place, unnest(words) AS word
    FROM requests
), written AS (
    SELECT file_path, {BOOK_NAME_EXPR} AS book, generate_subscripts(words, 1) AS pos, lower(unnest(words)) AS word
    FROM (SELECT file_path, regexp_extract_all(file_text, '[A-Za-z0-9]+') AS words FROM book_files)
), matches AS (
    SELECT request_id, book FROM asked JOIN written USING (word)
    GROUP BY request_id, n_words, book, file_path, pos - place HAVING count(*) = n_words
)
SELECT request_id, (row_number() OVER (PARTITION BY request_id ORDER BY count(*) DESC, book))::INT AS rank, book,
       count(*) AS n_matches, count(*) OVER (PARTITION BY request_id) AS n_books
FROM matches GROUP BY request_id, book QUALIFY rank <= 10"""

RANKING_QUALITY = f"""
WITH {INDEXED_BOOKS}, {SCORES},
judged AS (
    SELECT book, min(subject) AS subject FROM book_subjects WHERE book IN (SELECT book FROM texts)
    GROUP BY book HAVING count(DISTINCT subject) = 1
), ranked AS (
    SELECT a.book, a.subject = b.subject AS is_relevant,
        row_number() OVER (PARTITION BY a.book ORDER BY coalesce(score, 0) DESC, b.book) AS rank
    FROM judged a JOIN judged b ON a.book <> b.book LEFT JOIN scores ON book_a = a.book AND book_b = b.book
), relevant AS (
    SELECT book, rank, row_number() OVER (PARTITION BY book ORDER BY rank) AS nth FROM ranked WHERE is_relevant
)
SELECT book, subject, count(rank) AS n_relevant, count(*) FILTER (rank <= 10) AS hits_at_10,
    avg(nth / rank) AS average_precision
FROM judged LEFT JOIN relevant USING (book) GROUP BY book, subject"""
