"""Approximate similarity operators for corpora in which scoring every pair is too expensive.

Both searches evaluate only candidate pairs and report their exact scores, so they can produce false
negatives but never false positives. Candidate selection is tuned to the data: a few hundred probe
books are first compared with the whole corpus, and the pruning cutoff is chosen to retain the
fraction ``recall`` of their matches.
"""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, percentile_approx, xxhash64

from shelfwing.kernels import pairs
from shelfwing.operators import tiles
from shelfwing.operators.copies import find_duplicate_books, expand_duplicate_pairs
from shelfwing.operators.neighbours import TopKMatcher, nearest_books
from shelfwing.operators.similarity import (
    SCORE_SCHEMA,
    as_fraction,
    score_pairs_involving,
)
from shelfwing.operators.skew import join_lookup_table
from shelfwing.operators.tiles import BLOCK_SIZE
from shelfwing.operators.vectors import postings, filter_nonempty_vectors
from shelfwing.workspace import checkpoint, get_parallelism, create_empty_df

N_PROBES = 400
DEFAULT_RECALL = 0.98

# Pair search settings: the block size within a posting list, the fraction of books treated as skewed
# (dominated by one word), and the cap on the single-word product cutoff as a fraction of the threshold.
POSTING_BLOCK_SIZE = 512
SKEWED_FRACTION = 0.02
MAX_CUTOFF_FRACTION = 0.25

# Half a million pairs keep the standard error of a quantile's rank under 0.1 percentage points.
QUANTILE_SAMPLE_PAIRS = 500_000
MIN_GROUP_SIZE = 64


def sample_probe_books(vectors: DataFrame, n_probes: int) -> DataFrame:
    """Return a deterministic random sample of books, used to calibrate a search's recall."""
    return checkpoint(
        vectors.orderBy(xxhash64("book", lit("probe")), "book").limit(n_probes)
    )


def _compute_best_posting_ranks(vectors: DataFrame) -> DataFrame:
    """Return each book's best rank (``standing``) in any posting list, where rank counts the books in higher-weight bands."""
    entries = postings(vectors).selectExpr(
        "book", "word", f"{tiles.band('weight')} AS band"
    )
    n_preceding = F.sum("count").over(Window.partitionBy("word").orderBy("band")) - col(
        "count"
    )
    band_ranks = (
        entries.groupBy("word", "band")
        .count()
        .select("word", "band", n_preceding.alias("place"))
    )
    return checkpoint(
        join_lookup_table(entries, band_ranks, ["word", "band"])
        .groupBy("book")
        .agg(F.min("place").alias("standing"))
    )


def select_candidate_neighbours(
    vectors: DataFrame, k: int, recall: float, n_probes: int, block_size: int
) -> DataFrame:
    """Select the candidate books expected to cover the fraction ``recall`` of all ``k`` nearest neighbours.

    A high dot product requires a high term weight, so candidates come from the top of the posting lists. Their
    number depends on the vocabulary and the list depth estimated from the probes, not on the corpus size.
    """
    best_ranks = _compute_best_posting_ranks(vectors)
    probe_matches = TopKMatcher(vectors, k, block_size).match(
        sample_probe_books(vectors, n_probes), skip="book"
    )
    max_rank = (
        best_ranks.join(probe_matches, "book")
        .selectExpr(f"percentile_approx(standing, {recall})")
        .first()[0]
    )
    if max_rank is None:
        return vectors
    return checkpoint(
        vectors.join(best_ranks.filter(f"standing <= {max_rank}"), "book", "left_semi")
    )


def find_approx_nearest_books(
    vectors: DataFrame,
    k: int = 10,
    recall: float = DEFAULT_RECALL,
    n_probes: int = N_PROBES,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Approximate ``nearest_books`` at the target ``recall``, searching only ``select_candidate_neighbours``."""
    vectors = filter_nonempty_vectors(vectors)
    return nearest_books(
        vectors,
        k,
        select_candidate_neighbours(vectors, k, recall, n_probes, block_size),
        block_size,
    )


def _estimate_product_cutoff(
    vectors: DataFrame, threshold: float, recall: float, n_probes: int
) -> float:
    """Estimate a weight product that at least one word reaches in the fraction ``recall`` of pairs above the threshold."""
    probes = tiles.StrengthBlocks(
        sample_probe_books(vectors, n_probes).selectExpr("*", "book AS skip")
    )
    kernel = partial(pairs.largest_contributions, threshold=as_fraction(threshold))
    max_products = tiles.map_matches(
        probes,
        tiles.build_triangle_blocks(vectors),
        kernel,
        "product double",
        threshold,
    )
    observed_cutoff = max_products.selectExpr(
        f"percentile_approx(product, {1 - recall})"
    ).first()[0]
    # Cap the cutoff so that a few probes with many skewed pairs cannot narrow the search for all other books.
    return (
        min(observed_cutoff or math.inf, threshold * MAX_CUTOFF_FRACTION)
        * tiles.BOUND_SAFETY_FACTOR
    )


def _prune_posting_lists(
    vectors: DataFrame, cutoff: float, max_weight: float
) -> DataFrame:
    """Keep the postings whose weight product with some posting of the same word reaches ``cutoff``.

    ``place`` is a posting's position in its weight-ordered list, and ``n_partners`` is the number of
    leading postings whose weight is high enough to pair with it.
    """
    min_weight = cutoff / max_weight
    entries = (
        postings(vectors)
        .filter(col("weight") >= min_weight)
        .withColumn("band", expr(tiles.band("weight")))
    )
    bands_sql = f"sequence(0, {tiles.band(f'{min_weight!r}D')} + 1)"
    offset_sql = "aggregate(sizes, 0L, (total, size) -> total + IF(size.band < band, size.count, 0))"
    histograms = entries.groupBy("word", "band").count().groupBy("word")
    band_offsets = histograms.agg(
        expr("collect_list(struct(band, count)) AS sizes")
    ).selectExpr("word", f"transform({bands_sql}, band -> {offset_sql}) AS starts")
    partner_band_sql = tiles.band(f"{cutoff!r}D / weight")
    ranked_postings = join_lookup_table(entries, band_offsets, ["word"]).selectExpr(
        "word",
        "book",
        "starts[band] + pmod(xxhash64(book), starts[band + 1] - starts[band]) AS place",
        f"starts[least(greatest({partner_band_sql} + 1, 0), size(starts) - 1)] AS n_partners",
    )
    return checkpoint(ranked_postings.filter("n_partners > 0"))


def _find_pairs_by_prefix_filter(
    vectors: DataFrame, threshold: float, recall: float, n_probes: int, block_size: int
) -> DataFrame:
    peak_weight = expr("array_max(terms.n) / length")
    n_books, max_weight = vectors.agg(
        count("*"), percentile_approx(peak_weight, 1 - SKEWED_FRACTION)
    ).first()
    if n_books < 2:
        return create_empty_df(vectors.sparkSession, SCORE_SCHEMA)
    regular_books = vectors.filter(peak_weight <= max_weight)
    skewed_books = vectors.filter(peak_weight > max_weight)
    pruned_postings = _prune_posting_lists(
        regular_books,
        _estimate_product_cutoff(regular_books, threshold, recall, n_probes),
        max_weight,
    )
    n_postings, n_comparisons = pruned_postings.selectExpr(
        "count(*)", "coalesce(sum(double(n_partners)), 0)"
    ).first()
    blocked_vectors = pruned_postings.join(vectors, "book").selectExpr(
        "* EXCEPT (place, n_partners)",
        f"int(place DIV {block_size}) AS block",
        f"int(ceil(n_partners / {block_size})) AS reach",
    )
    parallelism = get_parallelism(vectors)
    n_tasks = max(
        int(n_postings * block_size + n_comparisons) // BLOCK_SIZE**2, parallelism
    )
    kernel = partial(pairs.pairs_reaching, threshold=as_fraction(threshold))
    pair_scores = tiles.map_triangle(
        blocked_vectors, kernel, SCORE_SCHEMA, n_tasks, ["word"]
    ).distinct()
    return pair_scores.union(
        score_pairs_involving(skewed_books, regular_books, threshold)
    )


def compute_approx_pair_scores(
    vectors: DataFrame,
    threshold: float,
    recall: float = DEFAULT_RECALL,
    n_probes: int = N_PROBES,
    block_size: int = POSTING_BLOCK_SIZE,
) -> DataFrame:
    """Return the pairs that score at least ``threshold``, with a recall of roughly ``recall`` or better.

    Most of a high score comes from a few high-weight words, so each posting list is sorted by weight and
    two books are compared only if their weight product for some word reaches a cutoff. The few books
    dominated by one word would pull in entire posting lists, so they are compared with all books instead.
    Only the first book in each group of duplicates is searched, and its pairs are expanded to the others.
    """
    if threshold <= 0:
        raise ValueError("the threshold must be above 0")
    vectors = filter_nonempty_vectors(vectors)
    duplicates = find_duplicate_books(vectors)
    deduplicated = checkpoint(
        join_lookup_table(
            vectors,
            duplicates.filter("book != first").select("book"),
            ["book"],
            "left_anti",
        )
    )
    self_score_sql = "aggregate(terms, 0D, (total, term) -> total + power(term.n, 2)) / power(length, 2) AS score"
    self_pairs = deduplicated.selectExpr(
        "book AS book_a", "book AS book_b", self_score_sql
    ).filter(col("score") >= threshold)
    pair_scores = _find_pairs_by_prefix_filter(
        deduplicated, threshold, recall, n_probes, block_size
    )
    return expand_duplicate_pairs(pair_scores.union(self_pairs), duplicates)


def estimate_score_quantiles(
    vectors: DataFrame, percentiles: Sequence[int], n_pairs: int = QUANTILE_SAMPLE_PAIRS
) -> DataFrame:
    """Estimate percentiles of the scores of all pairs, including zero scores.

    Books are hashed into groups that together contain at least ``n_pairs`` pairs, and only pairs within
    a group are scored. Every book is included, so outliers cannot be over- or under-represented.
    """
    n_books = max(vectors.count(), 1)
    group_size = min(max(2 * n_pairs // n_books, MIN_GROUP_SIZE), BLOCK_SIZE)
    n_groups = max(n_books // group_size, 1)
    blocked_vectors = vectors.selectExpr(
        "*", f"pmod(xxhash64(book), {n_groups}) AS lot", "0 AS block", "1 AS reach"
    )
    n_tasks = max(n_books // (10 * BLOCK_SIZE), min(n_groups, get_parallelism(vectors)))
    scores = tiles.map_triangle(
        blocked_vectors, pairs.every_pair, "score double", n_tasks, ["lot"]
    )
    estimates = scores.select(
        lit(list(percentiles)).alias("percentile"),
        percentile_approx(
            "score", [percentile / 100 for percentile in percentiles]
        ).alias("score"),
    )
    return estimates.selectExpr("inline(arrays_zip(percentile, score))")
