"""DuckDB reference queries for the ``scoring`` jobs."""

from shelfwing.plans.indexing_sql import RECORD_ENTRIES
from shelfwing.plans.inputs_sql import INDEXED_BOOKS, SCORES

POSTING_PAIRS = f"""
WITH {RECORD_ENTRIES}
SELECT a.index_dir, a.word, a.book AS book_a, b.book AS book_b, a.weight * b.weight AS product
FROM entries a JOIN entries b ON a.record_no = b.record_no AND a.book < b.book"""

RECORD_SCORES = f"""
SELECT index_dir, book_a, book_b, book_a || ':' || book_b AS pair, sum(product) AS score
FROM ({POSTING_PAIRS}) GROUP BY index_dir, book_a, book_b"""

CORPUS_SCORES = f"""
WITH {INDEXED_BOOKS}, {SCORES}
SELECT book_a, book_b, book_a || ':' || book_b AS pair, score FROM scores WHERE book_a < book_b"""
