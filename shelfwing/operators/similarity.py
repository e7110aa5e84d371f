"""Exact scores of pairs of books.

A score is the plain dot product of two books' term frequencies. It is not a cosine: identical
books need not score 1, and short repetitive books score high. In every result ``book_a`` precedes
``book_b`` by code point, unless the caller's ``cut`` into blocks says otherwise.
"""

from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr, posexplode_outer

from shelfwing.functions.postings import pair_label
from shelfwing.kernels import pairs
from shelfwing.operators import tiles
from shelfwing.operators.copies import first_copies
from shelfwing.operators.ranking import top_rows
from shelfwing.operators.tiles import BLOCK_SIZE, EMITTING_BLOCK_SIZE
from shelfwing.operators.vectors import weight_vectors, with_terms
from shelfwing.workspace import checkpoint

SCORES = "book_a string, book_b string, score double"

# With ``residue``, what rounding took from the score, two scores compare as exact fractions.
EXACT_SCORES = f"{SCORES}, residue double"

# A score is the dot product of two books' counts over their lengths. These take far less room than their quotient.
FRACTIONS = "book_a string, book_b string, dot bigint, length_a bigint, length_b bigint"


def quotient(prefix: str = "") -> str:
    """SQL for the score of ``FRACTIONS`` whose numbers' names have a prefix: the same double as in ``SCORES``."""
    return f"{prefix}dot / (double({prefix}length_a) * {prefix}length_b)"


def best_first() -> list[Column | str]:
    """The order of ``EXACT_SCORES``: by score descending, then by name."""
    return [desc("score"), desc("residue"), "book_a", "book_b"]


def as_fraction(threshold: float) -> Fraction:
    """A threshold as the decimal number that was written, so 0.004 is exactly 1/250."""
    return Fraction(str(threshold))


def with_pair_label(scores: DataFrame) -> DataFrame:
    """Add ``pair``, the label ``a:b``, before the score."""
    others = [name for name in scores.columns if name != "score"]
    return scores.select(
        *others, pair_label(col("book_a"), col("book_b")).alias("pair"), "score"
    )


def pair_scores(
    vectors: DataFrame,
    threshold: float = 0,
    schema: str = SCORES,
    block_size: int | None = None,
    cut: tiles.Cut = tiles.Blocks,
) -> DataFrame:
    """Every pair that shares a word and scores at least ``threshold``.

    ``schema`` may add ``residue double`` and ``n_shared_words bigint`` to ``SCORES``, or be ``FRACTIONS``.
    """
    block_size = block_size or (BLOCK_SIZE if threshold else EMITTING_BLOCK_SIZE)
    blocks = cut(with_terms(vectors), block_size, tiles.blocks_to_fill_cores(vectors))
    return tiles.map_pairs(
        blocks,
        partial(pairs.pairs_reaching, threshold=as_fraction(threshold)),
        schema,
        threshold,
    )


def scores_involving(
    some: DataFrame,
    others: DataFrame,
    threshold: float = 0,
    schema: str = SCORES,
    cut: tiles.Cut = tiles.Blocks,
) -> DataFrame:
    """The ``pair_scores`` of two disjoint sets of books taken together, except those within ``others``."""
    kernel = partial(pairs.pairs_reaching, threshold=as_fraction(threshold))
    some = with_terms(some)
    others = with_terms(others)
    return tiles.map_pairs_involving(
        some, others, kernel, schema, threshold, EMITTING_BLOCK_SIZE, cut
    )


def top_pairs(
    vectors: DataFrame, k: int = 10, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """The ``k`` best pairs above 0, with their ``rank``.

    In a large corpus the strongest block is searched first. The k-th score found there is a floor
    that most other books cannot reach, so they are not compared at all.
    """
    kernel = partial(pairs.best_pairs, k=k)
    blocks = tiles.triangle_blocks(with_terms(vectors), block_size)
    floor = 0.0
    if blocks.total > block_size:
        blocks = tiles.triangle_blocks(first_copies(blocks.vectors, k + 1), block_size)
        strongest = tiles.map_triangle(
            blocks.placed(1).filter("block = 0"), kernel, EXACT_SCORES, 1
        )
        floor = strongest.selectExpr(f"IF(count(*) = {k}, min(score), 0)").first()[0]
    found = tiles.map_pairs(blocks, kernel, EXACT_SCORES, floor)
    return top_rows(found, best_first(), k).select("rank", "book_a", "book_b", "score")


def collection_scores(
    vectors: DataFrame, collection: Column, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """The mean score between the documents of every two collections, and within each.

    Scores are bilinear, so the sum over all pairs of documents is the score of the collections'
    summed vectors, and no two documents are ever compared. The result has ``collection_a``,
    ``collection_b``, ``n_pairs`` and ``mean_score``.
    """
    entries = vectors.select(
        collection.alias("book"),
        "length",
        posexplode_outer("terms").alias("place", "term"),
    )
    sums = checkpoint(
        entries.groupBy("book", col("term.word").alias("word")).agg(
            expr("sum(term.n / length) AS weight"),
            expr("sum((term.n / length) * (term.n / length)) AS squares"),
            expr("count_if(coalesce(place, 0) = 0) AS size"),
        )
    )
    inside = sums.groupBy("book").agg(
        expr("sum(size) AS size"),
        expr("coalesce(sum(weight * weight - squares), 0) / 2 AS score"),
    )
    blocks = tiles.triangle_blocks(
        weight_vectors(sums).join(inside.drop("score"), "book"), block_size
    )
    between = tiles.map_pairs(
        blocks, pairs.every_pair, f"{SCORES}, size_a bigint, size_b bigint"
    )
    totals = between.selectExpr(
        "book_a", "book_b", "size_a * size_b AS n_pairs", "score"
    ).union(
        inside.filter("size > 1").selectExpr(
            "book", "book", "size * (size - 1) DIV 2", "score"
        )
    )
    return totals.selectExpr(
        "book_a AS collection_a",
        "book_b AS collection_b",
        "n_pairs",
        "score / n_pairs AS mean_score",
    )
