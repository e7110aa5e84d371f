"""What the queries return, as far as DuckDB SQL can state it. The tests compare the two."""

import string

from shelfwing.llm.queries import PAGE_RULES

_LOWER_TEXT = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"

# All columns of ``nearest_vectors``, for vectors of one length.
HIGHEST_INNER_PRODUCTS = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id WHERE q.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 10
"""

# The leading columns of ``language_model_scores``.
UNIGRAM_SCORES = rf"""
WITH tokens AS (
    SELECT doc_id, crc32(doc_id::VARCHAR) % 7 = 2 AS held_out,
        unnest(regexp_extract_all({_LOWER_TEXT}, '[^\x20\x09-\x0D]+') || ['']) AS token
    FROM documents
), counts AS (
    SELECT token, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(n), 0)::BIGINT AS train_tokens, count(*) AS n_distinct FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(n) AS n_known, train_tokens,
    sum(log10((coalesce(n, 0) + 1) / (train_tokens + n_distinct + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, train_tokens
"""

_WORDS = rf"regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

# The leading columns of ``benchmark_contamination``.
CONTAMINATION = f"""
WITH docs AS (
    SELECT doc_id, {_WORDS} AS words FROM documents
), items AS (
    SELECT item_id, {_WORDS} AS words, least(len(words), 13) AS size FROM benchmark WHERE size > 0
), windows AS (
    SELECT item_id, size, unnest([words[i : i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM items
), places AS (
    SELECT doc_id, unnest(range(1, len(words) - size + 2)) AS start,
        unnest([words[i : i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM docs, (SELECT DISTINCT size FROM items)
), hits AS (
    SELECT doc_id, count(DISTINCT pos) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS item_ids
    FROM (SELECT doc_id, item_id, unnest(range(start, start + size)) AS pos FROM places JOIN windows USING (phrase))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

# All columns of ``url_verdicts``.
URL_VERDICTS = f"""
WITH rules AS (
    SELECT rule, verdict, split_part(rule, '/', 1) AS host, rule[length(host) + 1 :] AS path
    FROM (VALUES {", ".join(map(repr, PAGE_RULES.items()))}) listed(rule, verdict)
), addresses AS (
    SELECT page_id, IF(contains(url, '://'), url[position('://' IN url) + 3 :], '') AS rest,
        split_part(split_part(rest, '?', 1), '#', 1) AS place,
        translate(split_part(place, '/', 1), '{string.ascii_uppercase}', '{string.ascii_lowercase}') AS host,
        place[length(host) + 1 :] AS path
    FROM pages
)
SELECT page_id, a.host, a.path, rule, coalesce(verdict, 'allow') AS verdict
FROM addresses a LEFT JOIN rules r ON ends_with('.' || a.host, '.' || r.host) AND starts_with(a.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

# All columns of ``training_triplets``, for vectors of one length.
TRIPLETS = """
WITH vectors AS (
    SELECT vec_id, label, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings WHERE label IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT a.vec_id AS anchor_id, c.vec_id, a.label = c.label AS agrees,
        list_dot_product(a.vector, c.vector)::BIGINT AS score
    FROM vectors a JOIN vectors c ON a.vec_id != c.vec_id WHERE a.vec_id % 100 = 0
), positives AS (
    FROM scores WHERE agrees QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT anchor_id, p.vec_id AS positive_id,
    (row_number() OVER (PARTITION BY anchor_id, p.vec_id ORDER BY n.score DESC, n.vec_id))::INT AS rank,
    n.vec_id AS negative_id, p.score AS positive_score, n.score AS negative_score
FROM positives p JOIN scores n USING (anchor_id)
WHERE NOT n.agrees AND 100 * n.score BETWEEN 80 * p.score AND 100 * p.score QUALIFY rank <= 5
"""
