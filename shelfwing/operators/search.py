"""Batch search over the inverted index.

A request's terms are the distinct vocabulary words in its ``search_text``. Requests with the same
terms are deduplicated into one *search*, which is evaluated once.
"""

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_distinct,
    col,
    count_distinct,
    desc,
    explode,
    expr,
)

from shelfwing.functions import text
from shelfwing.kernels.blocks import SweepFunction
from shelfwing.kernels.searches import best_books, count_holders
from shelfwing.operators import similarity
from shelfwing.operators.ranking import top_per_group
from shelfwing.operators.skew import join_lookup_table
from shelfwing.operators.sweeps import map_stripes
from shelfwing.operators.tiles import BLOCK_SIZE, BOUND_SAFETY_FACTOR
from shelfwing.sources.search_index import SearchIndex, posting_sort_order
from shelfwing.workspace import checkpoint

# Number of books whose postings and bitmaps a task holds in memory at a time.
BOOKS_PER_BITMAP = 4096
TERMS_PER_BLOCK = 16_384


def _parse_requests(requests: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return one row per request with ``search`` (its sorted terms as one string), ``n_terms`` and ``n_unknown``."""
    words = requests.select(
        "request_id", array_distinct(text.words("search_text")).alias("words")
    ).selectExpr(
        "request_id",
        "coalesce(array_size(words), 0) AS n_words",
        "explode_outer(words) AS word",
    )
    words_with_terms = words.join(
        vocabulary.selectExpr("word AS term"), expr("word = term"), "left"
    )
    request_terms = words_with_terms.groupBy("request_id", "n_words").agg(
        expr("sort_array(collect_set(term)) AS terms")
    )
    return checkpoint(
        request_terms.selectExpr(
            "request_id",
            "array_join(terms, ' ') AS search",
            "bigint(size(terms)) AS n_terms",
            "bigint(n_words - size(terms)) AS n_unknown",
        )
    )


def _compute_score_lower_bounds(partial_scores: DataFrame, k: int) -> DataFrame:
    """Return each search's k-th best ``partial`` score as a lower bound (``floor``) on its k-th best full score."""
    ranked = top_per_group(partial_scores, "search", [desc("partial"), "book"], k)
    return ranked.filter(f"rank = {k}").selectExpr("search", "partial AS floor")


def _map_shards(
    terms: DataFrame,
    postings: DataFrame,
    sweep: SweepFunction,
    schema: str,
    books_per_shard: int,
) -> DataFrame:
    """Run ``sweep`` on term blocks (hashed by search) against posting shards (hashed by book). Both are read twice."""
    n_blocks = max(math.ceil(terms.count() / TERMS_PER_BLOCK), 1)
    n_shards = max(
        math.ceil(
            postings.agg(approx_count_distinct("book")).first()[0] / books_per_shard
        ),
        1,
    )
    term_blocks = terms.selectExpr(
        "*", f"int(pmod(xxhash64(search), {n_blocks})) AS block", f"{n_shards} AS reach"
    )
    posting_shards = postings.selectExpr(
        "*", f"int(pmod(xxhash64(book), {n_shards})) AS block", f"{n_blocks} AS reach"
    )
    return map_stripes(term_blocks, posting_shards, sweep, schema, (n_blocks, n_shards))


def find_search_candidates(
    terms: DataFrame, postings: DataFrame, k: int, books_per_shard: int = BLOCK_SIZE
) -> DataFrame:
    """Return the top ``k`` books for each ``search`` in ``terms``, which must include each word's posting list ``head``.

    The heads give a lower bound on each search's k-th score. Postings are summed only in the book shards whose
    maximum weights can reach that bound, which tightens as results are found. Each task emits only its top ``k``,
    so shuffle volume grows with the number of searches plus postings rather than with their product.
    """
    partial_scores = (
        terms.selectExpr("search", "inline(head)")
        .groupBy("search", "book")
        .agg(expr("sum(n / length) partial"))
    )
    terms_with_bounds = terms.join(
        _compute_score_lower_bounds(partial_scores, k).hint("merge"), "search", "left"
    )
    search_terms = checkpoint(
        terms_with_bounds.selectExpr(
            "search", "word", f"coalesce(floor, 0) * {BOUND_SAFETY_FACTOR}D AS floor"
        )
    )
    schema = f"book_a {dict(search_terms.dtypes)['search']}, book_b string, score double, residue double"
    candidates = _map_shards(
        search_terms, postings, partial(best_books, k=k), schema, books_per_shard
    )
    return top_per_group(
        candidates, "book_a", similarity.score_sort_order(), k
    ).selectExpr("book_a AS search", "book_b AS book")


def rank_books(requests: DataFrame, index: SearchIndex, k: int = 10) -> DataFrame:
    """Return each request's top ``k`` books by the sum of its term weights.

    Single-term searches are served from the stored head of the term's posting list. Full postings are read only
    for the terms of multi-term searches.
    """
    depth_error_sql = (
        f"raise_error(concat('the index ranks up to ', depth, ' books, not {k}'))"
    )
    heads = index.heads.selectExpr(
        "word", f"IF(depth < {k}, {depth_error_sql}, slice(head, 1, {k})) AS head"
    )
    parsed = _parse_requests(requests, heads)
    # Pasted text can make a search string very long, so the large joins use its lowest request ID as the join key.
    searches = checkpoint(
        parsed.groupBy("search", "n_terms").agg(F.min("request_id").alias("number"))
    )
    single_term_hits = (
        searches.filter("n_terms = 1")
        .join(heads, expr("search = word"))
        .selectExpr("number", "inline(head)")
    )

    terms = searches.filter("n_terms > 1").selectExpr(
        "number AS search", "explode(split(search, ' ')) AS word"
    )
    postings = index.postings(terms.select("word"))
    candidates = find_search_candidates(
        terms.join(heads, "word").repartition("search"), postings, k
    )
    # Spark underestimates the size of exploded DataFrames and would broadcast the terms without the hint.
    candidate_postings = candidates.join(terms.hint("merge"), "search").join(
        postings, ["book", "word"]
    )
    multi_term_hits = candidate_postings.groupBy(
        col("search").alias("number"), "book", "length"
    ).agg(F.sum("n").alias("n"))
    top_books = top_per_group(
        multi_term_hits.unionByName(single_term_hits), "number", posting_sort_order(), k
    )
    results = top_books.join(searches.select("number", "search"), "number")
    return join_lookup_table(parsed, results, ["search"]).selectExpr(
        "request_id", "rank", "book", "n / length AS score"
    )


def count_books_with_all_terms(
    requests: DataFrame,
    vectors: DataFrame,
    vocabulary: DataFrame,
    books_per_bitmap: int = BOOKS_PER_BITMAP,
) -> DataFrame:
    """Count the books that contain all of each request's terms; the count is 0 for a request with no terms.

    Posting lists are converted to bitmaps one book shard at a time. Each task intersects them for a block of
    searches and emits only the counts, so bitmaps are not copied per search.
    """
    # Pasted text can make a search string very long, so its terms are keyed by its hash.
    parsed = _parse_requests(requests, vocabulary).withColumn(
        "digest", expr("unhex(sha2(search, 256))")
    )
    searches = checkpoint(
        parsed.filter("n_terms > 0").select("digest", "search").distinct()
    )
    terms = searches.selectExpr("digest", "explode(split(search, ' '))").toDF(
        "search", "word"
    )
    postings = vectors.selectExpr("book", "explode(terms.word) AS word")
    partial_counts = _map_shards(
        terms,
        postings,
        count_holders,
        "digest binary, n_books bigint",
        books_per_bitmap,
    )
    book_counts = partial_counts.groupBy("digest").agg(
        F.sum("n_books").alias("n_books")
    )
    return join_lookup_table(parsed, book_counts, ["digest"], "left").selectExpr(
        "request_id", "n_terms", "n_unknown", "coalesce(n_books, 0) AS n_books"
    )


def find_unindexed_search_words(
    requests: DataFrame, word_stats: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Return the searched words that occur in the corpus but are not in the vocabulary.

    ``word_stats`` provides ``n_books`` for each corpus word; ``n_requests`` counts the requests containing the word.
    """
    words = requests.select(
        "request_id", explode(text.words("search_text")).alias("word")
    )
    request_counts = words.groupBy("word").agg(
        count_distinct("request_id").alias("n_requests")
    )
    return request_counts.join(word_stats.select("word", "n_books"), "word").join(
        vocabulary, "word", "left_anti"
    )
