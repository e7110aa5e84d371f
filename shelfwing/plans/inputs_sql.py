"""DuckDB common table expressions shared by the ``*_sql`` modules.

The queries are deliberately naive, using self-joins and unpartitioned windows. They provide
an independent reference for validating the Spark jobs and are only suitable for small datasets.
"""

LINE_BREAK_PATTERN = r"\r\n|[\x0A-\x0D\x1C-\x1E\x{85}\x{2028}\x{2029}]"
TOKEN_PATTERN = r"[^\x09-\x0D\x1C-\x1F\x{85}\p{Z}]+"
BOOK_NAME_EXPR = "string_split(file_path, '/')[-1]"

BOOK_TEXTS = f"texts AS (SELECT file_path AS part, {BOOK_NAME_EXPR} AS book, file_text AS text FROM book_files)"

BASE_STOP_WORDS = (
    "stops AS (SELECT DISTINCT word FROM stop_words WHERE list_name = 'base')"
)

PROVIDED_VOCABULARY = """
given AS (
    SELECT DISTINCT regexp_extract(line_text, '''([^'']*)''', 1) AS word
    FROM vocabulary_lines WHERE regexp_matches(line_text, '''[^'']*''')
)"""

SPLIT_TOKENS = f"""
pieces AS (SELECT part, book, regexp_split_to_array(text, '{LINE_BREAK_PATTERN}') AS parts FROM texts),
lines AS (
    SELECT * EXCLUDE (n_parts) FROM (
        SELECT part, book, len(parts) AS n_parts, generate_subscripts(parts, 1) AS line_no, unnest(parts) AS line
        FROM pieces
    ) WHERE line_no < n_parts OR line <> ''
),
split_words AS (
    SELECT part, book, line_no, generate_subscripts(words, 1) AS pos, lower(unnest(words)) AS word
    FROM (SELECT *, regexp_extract_all(line, '[A-Za-z0-9]+') AS words FROM lines)
),
split_tokens AS (
    SELECT *, word IN (FROM stops) AND pos = min(pos) OVER (PARTITION BY part, book, line_no, word) AS removed
    FROM split_words
),
split_counts AS (SELECT book, word, count(*) AS n FROM split_tokens WHERE NOT removed GROUP BY ALL)"""

STRIP_TOKENS = f"""
strip_tokens AS (
    SELECT part, book, generate_subscripts(tokens, 1) AS pos,
           regexp_replace(lower(unnest(tokens)), '[^a-z0-9|]', '', 'g') AS word
    FROM (SELECT part, book, regexp_extract_all(text, '{TOKEN_PATTERN}') AS tokens FROM texts)
),
strip_counts AS (SELECT book, word, count(*) AS n FROM strip_tokens GROUP BY ALL)"""

CORPUS_VOCABULARY = """
content_words AS (
    SELECT word, max(n) AS peak, sum(n)::BIGINT AS total, count(*) AS n_books FROM strip_counts
    WHERE word NOT IN (FROM stops) AND NOT regexp_full_match(word, '[0-9]+') GROUP BY word
),
own AS (
    SELECT (row_number() OVER (ORDER BY peak DESC, word))::INT AS rank, word, peak
    FROM content_words QUALIFY rank <= 1000
)"""

SPLIT_POSTINGS = f"""
{BASE_STOP_WORDS}, {PROVIDED_VOCABULARY}, {SPLIT_TOKENS},
postings AS (
    SELECT * FROM (SELECT *, (sum(n) OVER (PARTITION BY book))::BIGINT AS length FROM split_counts)
    WHERE word IN (FROM given)
)"""

# Both define ``postings`` (book, word, n, length), for the index jobs and the matrix jobs respectively.
INDEXED_BOOKS = f"{BOOK_TEXTS}, {SPLIT_POSTINGS}"
SELF_INDEXED_BOOKS = f"""
{BOOK_TEXTS}, {BASE_STOP_WORDS}, {STRIP_TOKENS}, {CORPUS_VOCABULARY},
postings AS (
    SELECT * FROM (SELECT *, (sum(n) OVER (PARTITION BY book))::BIGINT AS length FROM strip_counts)
    WHERE word IN (SELECT word FROM own)
)"""

# Similarity scores for ordered pairs of distinct books that share at least one word.
SCORES = """
scores AS (
    SELECT a.book AS book_a, b.book AS book_b, count(*) AS n_shared_words, sum(a.n * b.n)::BIGINT AS dot,
           any_value(a.length * b.length) AS scale, dot::DOUBLE / scale AS score
    FROM postings a JOIN postings b ON a.word = b.word AND a.book <> b.book GROUP BY a.book, b.book
)"""

LATEST_UPDATES = """
latest AS (
    FROM book_updates
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY changed_at DESC, update_id DESC) = 1
)"""
