"""Deduplicates books with identical vectors. Duplicates score the same, so searches compare only a few per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, pmod, xxhash64

from shelfwing.operators.ranking import top_per_group
from shelfwing.operators.skew import (
    salted_join,
    join_lookup_table,
    generate_salted_pairs,
)
from shelfwing.workspace import checkpoint

FINGERPRINT_EXPR = (
    "unhex(sha2(to_json(struct(length, terms.word, terms.n)), 256)) AS fingerprint"
)

# Number of hash buckets for vectors. A list of buckets takes at most a few MB, regardless of corpus size.
N_BUCKETS = 2**18


def limit_duplicates(
    vectors: DataFrame, k: int, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Keep only the first ``k`` duplicates of each vector, ordered by book name, per ``group_cols`` group.

    Ties are broken by name, so later duplicates can never appear in a top-``k`` result.

    Hashes are counted first, and only the buckets in which a hash occurs more than ``k`` times are shuffled and
    compared. ``vectors`` is scanned several times, and is returned unchanged if there is no such bucket.
    """
    vector_hash = xxhash64("length", "terms", *group_cols)
    frequent_hashes = (
        vectors.groupBy(vector_hash.alias("digest")).count().filter(f"count > {k}")
    )
    hot_buckets = checkpoint(
        frequent_hashes.select(pmod("digest", N_BUCKETS).alias("_bucket")).distinct()
    )
    if hot_buckets.isEmpty():
        return vectors
    in_hot_bucket = pmod(vector_hash, N_BUCKETS) == col("_bucket")
    candidates, non_candidates = (
        vectors.join(broadcast(hot_buckets), in_hot_bucket, how)
        for how in ("left_semi", "left_anti")
    )
    first_k = top_per_group(
        candidates.selectExpr("*", FINGERPRINT_EXPR),
        ["fingerprint", *group_cols],
        ["book"],
        k,
    )
    return checkpoint(non_candidates.union(first_k.drop("fingerprint", "rank")))


def find_duplicate_books(vectors: DataFrame) -> DataFrame:
    """Return each ``book`` that has duplicates, with the ``first`` and ``last`` book name in its group."""
    fingerprints = checkpoint(vectors.selectExpr("book", FINGERPRINT_EXPR))
    groups = fingerprints.groupBy("fingerprint").agg(
        F.min("book").alias("first"), F.max("book").alias("last")
    )
    return checkpoint(
        join_lookup_table(
            fingerprints, groups.filter("first < last"), ["fingerprint"]
        ).drop("fingerprint")
    )


def find_middle_duplicates(vectors: DataFrame) -> DataFrame:
    """Return each ``book`` that is neither first nor last in its duplicate group, with the group's ``last`` book."""
    return (
        find_duplicate_books(vectors)
        .filter("first < book AND book < last")
        .select("book", "last")
    )


def expand_duplicate_pairs(scores: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Expand scores between each group's first book to all ``duplicates``. A self-pair scores the pairs within its group."""
    scores = checkpoint(scores)
    self_scores = scores.filter("book_a = book_b").selectExpr(
        "book_a AS first", "score"
    )
    intra_group = generate_salted_pairs(
        join_lookup_table(duplicates, self_scores, ["first"]),
        ["first", "score"],
        "book",
    ).select("a", "b", "score")
    inter_group = scores.filter("book_a != book_b")
    for book_col in ("book_a", "book_b"):
        later_duplicates = duplicates.filter("book != first").selectExpr(
            f"first AS {book_col}", "book"
        )
        expanded = (
            salted_join(inter_group, later_duplicates, [book_col])
            .withColumn(book_col, col("book"))
            .drop("book")
        )
        inter_group = inter_group.unionByName(checkpoint(expanded))
    ordered_pairs = inter_group.selectExpr(
        "least(book_a, book_b) AS book_a", "greatest(book_a, book_b) AS book_b", "score"
    )
    return ordered_pairs.union(intra_group)
