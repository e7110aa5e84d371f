"""Exact k-nearest-neighbour search by similarity score."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfwing.kernels import leaders, pairs
from shelfwing.operators import tiles
from shelfwing.operators.copies import limit_duplicates
from shelfwing.operators.ranking import top_per_group
from shelfwing.operators.similarity import EXACT_SCORE_SCHEMA, score_sort_order
from shelfwing.operators.tiles import BLOCK_SIZE
from shelfwing.operators.vectors import postings, filter_nonempty_vectors
from shelfwing.workspace import checkpoint, get_parallelism, write_scratch

MATCH_LIST_TYPE = "array<struct<book_b: string, score: double, residue: double>>"


class TopKMatcher:
    """Finds the top ``k`` matches in a fixed set of books. Reusable across query batches.

    Each query is first scored against the highest-strength block. The k-th score found there is its
    lower bound, and blocks that cannot reach that bound are pruned. Each task emits at most ``k``
    matches per query, regardless of how many blocks it scans.
    """

    def __init__(self, books: DataFrame, k: int, block_size: int = BLOCK_SIZE):
        self.k = k
        self.block_size = block_size
        self.books = tiles.StrengthBlocks(filter_nonempty_vectors(books), block_size)
        if self.books.count > 1:
            self.books = tiles.StrengthBlocks(
                limit_duplicates(self.books.vectors, k + 1), block_size
            )

    def store_by_strength(self) -> None:
        """Materialize the books sorted by strength, so that each query batch can skip reading pruned blocks."""
        self.books = tiles.StrengthBlocks(
            write_scratch(self.books.vectors.orderBy("strength")), self.block_size
        )

    def _ranked(self, candidates: DataFrame) -> DataFrame:
        return top_per_group(candidates, "book_a", score_sort_order(), self.k)

    def _with_first_matches(
        self, query_blocks: tiles.StrengthBlocks, first_block: DataFrame
    ) -> DataFrame:
        """Add each query's ``matches`` in the highest-strength block and the resulting lower bound, ``floor``.

        Each query is scored in a single tile, which emits the query row with its matches, so no join is needed.
        """
        column_defs = [
            f"{name} {dtype}"
            for name, dtype in query_blocks.vectors.drop("strength", "floor").dtypes
        ]
        schema = ", ".join([*column_defs, f"matches {MATCH_LIST_TYPE}"])
        kernel = partial(
            pairs.rows_with_matches,
            k=self.k,
            schema=to_arrow_schema(StructType.fromDDL(schema)),
        )
        with_matches = checkpoint(
            tiles.map_grid(
                query_blocks.placed(1),
                first_block,
                kernel,
                schema,
                (query_blocks.count, 1),
            )
        )
        # Books are assigned to blocks by hash, so a very small block can be empty and produce no tiles.
        if with_matches.isEmpty():
            with_matches = query_blocks.vectors.withColumn(
                "matches", array().cast(MATCH_LIST_TYPE)
            )
        return with_matches.withColumn(
            "floor", expr(f"coalesce(get(matches, {self.k - 1}).score, 0)")
        )

    def match(self, queries: DataFrame, skip: str | None = None) -> DataFrame:
        """Return each query's top matches with a positive score, as ``query``, ``rank``, ``book`` and ``score``.

        Ties are broken by ascending name. ``skip`` is a query column that names a book to exclude.
        """
        kernel = partial(pairs.best_matches, k=self.k)
        parallelism = get_parallelism(queries)
        queries = filter_nonempty_vectors(queries).selectExpr(
            "book", "length", "terms", "strength", f"string({skip or 'NULL'}) AS skip"
        )
        if self.books.count > 1:
            # ``strength`` is not passed to tiles, so keep a copy for the second pass.
            queries = queries.withColumn("own_strength", col("strength"))
        query_blocks = tiles.StrengthBlocks(
            queries.withColumn("floor", lit(0.0)), self.block_size, parallelism
        )
        min_strength, _ = self.books.strength_limits(0)
        first_block = self.books.placed(query_blocks.count).where(
            f"block = 0 AND strength >= {min_strength}D"
        )
        if self.books.count == 1:
            candidates = tiles.map_grid(
                query_blocks.placed(1),
                first_block,
                kernel,
                EXACT_SCORE_SCHEMA,
                (query_blocks.count, 1),
            )
        else:
            first_pass = self._with_first_matches(query_blocks, first_block)
            # Normalize strength by each query's lower bound so that min_score=1 applies to all queries.
            normalized_strength = expr("own_strength / greatest(floor, 1e-100)")
            normalized = first_pass.withColumn("strength", normalized_strength).drop(
                "own_strength", "matches"
            )
            query_blocks = tiles.StrengthBlocks(
                normalized, self.block_size, parallelism // (self.books.count - 1)
            )
            sweep = partial(leaders.best_of_blocks, k=self.k)
            second_pass = tiles.map_matches(
                query_blocks,
                self.books,
                kernel,
                EXACT_SCORE_SCHEMA,
                min_score=1,
                first_column=1,
                sweep=sweep,
            )
            candidates = first_pass.selectExpr(
                "book AS book_a", "inline(matches)"
            ).union(second_pass)
        return self._ranked(candidates).selectExpr(
            "book_a AS query", "rank", "book_b AS book", "score"
        )


def nearest_books(
    vectors: DataFrame,
    k: int = 10,
    candidates: DataFrame | None = None,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return the top ``k`` matches per ``book``, excluding itself, with ``rank``, ``neighbour`` and ``score``."""
    matches = TopKMatcher(
        vectors if candidates is None else candidates, k, block_size
    ).match(vectors, skip="book")
    return matches.toDF("book", "rank", "neighbour", "score")


def explain_matches(
    matches: DataFrame, vectors: DataFrame, n_words: int = 5
) -> DataFrame:
    """Return the shared words that contribute most to each score, given one ``neighbour`` per ``book``.

    The join key for postings includes both book and word, which avoids skew when one book is the
    best match of many others.
    """
    book_vectors = matches.select("book", "neighbour").join(vectors, "book")
    book_terms = book_vectors.selectExpr("book", "neighbour", "length", "inline(terms)")
    neighbour_terms = postings(vectors).selectExpr(
        "book AS neighbour", "word", "n AS their_n", "weight AS their_weight"
    )
    # Force a sort-merge join: Spark underestimates the size of exploded DataFrames and would broadcast these.
    shared_terms = book_terms.join(
        neighbour_terms.hint("merge"), ["neighbour", "word"]
    ).selectExpr(
        "book",
        "neighbour",
        "word",
        "double(n) * their_n AS counts",
        "n / length * their_weight AS product",
    )
    contributions = shared_terms.withColumn(
        "share", col("counts") / F.sum("counts").over(Window.partitionBy("book"))
    )
    top_terms = top_per_group(contributions, "book", [desc("counts"), "word"], n_words)
    return top_terms.select("book", "rank", "neighbour", "word", "product", "share")
