"""Top-k similar pairs per folder, treating each folder as a separate corpus with its own vocabulary."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, desc, expr

from shelfwing.functions.paths import base_name, folder
from shelfwing.kernels import pairs
from shelfwing.operators import tiles
from shelfwing.operators.copies import limit_duplicates
from shelfwing.operators.ranking import top_per_group
from shelfwing.operators.similarity import EXACT_SCORE_SCHEMA, score_sort_order
from shelfwing.operators.skew import join_lookup_table
from shelfwing.operators.tiles import BLOCK_SIZE
from shelfwing.operators.tokens import (
    filter_content_terms,
    count_strip_tokens,
    sum_token_counts,
)
from shelfwing.operators.vectors import collect_term_vectors, filter_nonempty_vectors
from shelfwing.operators.vocabulary import VOCABULARY_SIZE
from shelfwing.workspace import checkpoint, get_parallelism


def build_folder_vectors(
    corpus: DataFrame, stop_words: Collection[str], size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Build each book's term vector from strip tokens, using the top ``size`` words of its ``folder`` as vocabulary."""
    documents = corpus.select(
        concat_ws("/", folder("file_path"), base_name("file_path")).alias("path"),
        "text",
    )
    counts = checkpoint(
        sum_token_counts(count_strip_tokens(documents, "path"), "path")
    ).withColumn("folder", folder("path"))
    max_counts = (
        filter_content_terms(counts.filter("n > 0"), stop_words)
        .groupBy("folder", "word")
        .agg(F.max("n").alias("peak"))
    )
    vocabularies = top_per_group(max_counts, "folder", [desc("peak"), "word"], size)
    term_counts = join_lookup_table(
        counts,
        vocabularies.selectExpr("folder", "word", "word AS term"),
        ["folder", "word"],
        "left",
    )
    vectors = collect_term_vectors(
        term_counts.selectExpr("path", "term AS word", "n"), "path"
    )
    return vectors.withColumns(
        {"folder": folder("path"), "book": base_name("path")}
    ).drop("path")


def find_top_pairs_by_folder(
    vectors: DataFrame, k: int = 10, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return the top ``k`` pairs with a positive score in each ``folder``, with their ``rank``.

    Each folder's highest-strength block is searched first. The k-th score found there is a lower bound
    for the folder, used to prune the blocks in which a book cannot reach that score.
    """

    def compute_top_pairs(blocked_books: DataFrame) -> DataFrame:
        n_replicas = blocked_books.selectExpr("coalesce(sum(reach), 0)").first()[0]
        n_tasks = max(n_replicas // (2 * block_size), get_parallelism(blocked_books))
        kernel = partial(pairs.best_pairs, k=k)
        scored_pairs = tiles.map_triangle(
            blocked_books,
            kernel,
            f"folder string, {EXACT_SCORE_SCHEMA}",
            n_tasks,
            ["folder"],
        )
        return top_per_group(scored_pairs, "folder", score_sort_order(), k)

    def band_offset_sql(band_expr: str) -> str:
        return f"aggregate(bands, 0L, (total, other) -> total + IF(other.band < {band_expr}, other.count, 0))"

    nonempty_vectors = checkpoint(filter_nonempty_vectors(vectors))
    books = limit_duplicates(nonempty_vectors, k + 1, ["folder"]).withColumn(
        "band", expr(tiles.band("strength"))
    )
    histograms = books.groupBy("folder", "band").count().groupBy("folder")
    with_histogram = join_lookup_table(
        books,
        histograms.agg(expr("collect_list(struct(band, count)) AS bands")),
        ["folder"],
    )
    band_start = band_offset_sql("band")
    band_end = band_offset_sql("band + 1")
    block_expr = f"int(({band_start} + pmod(xxhash64(book), {band_end} - {band_start})) DIV {block_size}) AS block"
    with_block = with_histogram.selectExpr("*", block_expr)

    first_block_pairs = compute_top_pairs(
        with_block.filter("block = 0").selectExpr("* EXCEPT (bands)", "1 AS reach")
    )
    lower_bounds = first_block_pairs.filter(f"rank = {k}").selectExpr(
        "folder", f"score * {tiles.BOUND_SAFETY_FACTOR!r}D AS floor"
    )
    with_lower_bound = join_lookup_table(
        with_block, lower_bounds, ["folder"], "left"
    ).fillna({"floor": 0.0})
    with_cutoff_band = with_lower_bound.withColumn(
        "weakest", expr(tiles.band("floor / strength"))
    )
    reach_expr = f"int(ceil({band_offset_sql('weakest + 1')} / {block_size})) AS reach"
    return compute_top_pairs(
        with_cutoff_band.selectExpr("* EXCEPT (bands)", reach_expr)
    ).select("folder", "rank", "book_a", "book_b", "score")
