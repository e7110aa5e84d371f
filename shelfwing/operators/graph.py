"""Maximum spanning forest and connected components of the book similarity graph.

In a large corpus only two books from each group of duplicates are compared, and each tile emits only its
local spanning forest, which has fewer edges than books. Until the remaining edges fit in one task,
distributed Boruvka steps merge every node with its best neighbour, at least halving the node count.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, max_by
from pyspark.sql.types import StructField, StructType

from shelfwing.kernels import pairs
from shelfwing.kernels.forest import finish_forest
from shelfwing.operators import tiles
from shelfwing.operators.copies import find_middle_duplicates
from shelfwing.operators.ranking import top_per_group
from shelfwing.operators.similarity import (
    EXACT_SCORE_SCHEMA,
    as_fraction,
    score_sort_order,
)
from shelfwing.operators.skew import join_lookup_table
from shelfwing.operators.tiles import BLOCK_SIZE
from shelfwing.operators.vectors import filter_nonempty_vectors
from shelfwing.workspace import broadcast_if_small, checkpoint, write_scratch

EDGES_PER_TASK = 250_000

# Up to this many blocks, scoring all tiles is cheaper than finding the largest component first.
MAX_SINGLE_PASS_BLOCKS = 6


def _build_duplicate_edges(duplicates: DataFrame, edges: DataFrame) -> DataFrame:
    """Connect each excluded duplicate to the best neighbour of the ``last`` book in its duplicate group.

    Ties are broken by name, so all duplicates except the first are leaves attached to the same node.
    """
    symmetric_edges = edges.selectExpr(
        "stack(2, book_a, book_b, book_b, book_a) AS (book_a, book_b)",
        "score",
        "residue",
    )
    last_duplicate_edges = symmetric_edges.join(
        duplicates.selectExpr("last AS book_a").distinct(), "book_a", "left_semi"
    )
    best_edges = top_per_group(
        last_duplicate_edges, "book_a", score_sort_order(), 1
    ).withColumnRenamed("book_a", "last")
    leaf_edges = join_lookup_table(duplicates, best_edges, ["last"])
    return leaf_edges.selectExpr(
        "least(book, book_b)", "greatest(book, book_b)", "score", "residue"
    )


def _find_edges(
    vectors: DataFrame,
    block_size: int,
    search_fn: Callable[[tiles.StrengthBlocks], DataFrame],
) -> DataFrame:
    """Find edges with ``search_fn``. In a multi-block corpus, most duplicates skip the search and are attached later."""
    blocks = tiles.build_triangle_blocks(filter_nonempty_vectors(vectors), block_size)
    if blocks.total <= block_size:
        return search_fn(blocks)
    duplicates = find_middle_duplicates(blocks.vectors)
    remaining_vectors = blocks.vectors.join(
        broadcast_if_small(duplicates), "book", "left_anti"
    )
    edges = write_scratch(
        search_fn(tiles.build_triangle_blocks(remaining_vectors, block_size))
    )
    return edges.union(_build_duplicate_edges(duplicates, edges))


def _find_roots(best_edges: DataFrame) -> DataFrame:
    """Resolve each node's ``root`` by pointer jumping along ``u`` -> ``v``, doubling the distance with each join."""
    pointers = best_edges.selectExpr("u AS node", "v AS root")
    while True:
        joined = pointers.join(pointers.toDF("root", "next"), "root")
        # Two nodes that point to each other would loop forever, so the smaller one becomes the root.
        updated = write_scratch(
            joined.selectExpr(
                "node",
                "IF(next = node, least(node, root), next) AS root",
                "next != root AS moving",
            )
        )
        pointers = updated.select("node", "root")
        if updated.filter("moving").isEmpty():
            return pointers


def _iter_merge_steps(
    scored_pairs: DataFrame, edges_per_task: int
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield, for each merge step, the edges (``link``) added to the forest and the ``node`` to ``root`` mapping."""
    # Nodes u and v represent contracted trees that grow with each step. Better edges have a smaller link struct.
    link_expr = "struct(-score AS cost, -residue AS fine_cost, book_a, book_b) AS link"
    edges = write_scratch(
        scored_pairs.selectExpr("book_a AS u", "book_b AS v", link_expr)
    )
    while edges.count() > edges_per_task:
        symmetric_edges = edges.selectExpr("stack(2, u, v, v, u) AS (u, v)", "link")
        best_per_node = symmetric_edges.groupBy("u").agg(
            expr("min(struct(link, v)) AS best")
        )
        best_edges = write_scratch(best_per_node.select("u", "best.v", "best.link"))
        roots = _find_roots(best_edges)
        yield best_edges.select("link").distinct(), roots
        relabelled = edges.join(roots.toDF("u", "new_u"), "u").join(
            roots.toDF("v", "new_v"), "v"
        )
        cross_edges = relabelled.filter("new_u != new_v").selectExpr(
            "least(new_u, new_v) AS u", "greatest(new_u, new_v) AS v", "link"
        )
        edges = write_scratch(
            cross_edges.groupBy("u", "v").agg(F.min("link").alias("link"))
        )
    schema = StructType(
        [*edges.schema, StructField("root", edges.schema["u"].dataType)]
    )
    final_edges = (
        edges.coalesce(1).sortWithinPartitions("link").mapInArrow(finish_forest, schema)
    )
    yield final_edges.select("link"), final_edges.selectExpr(
        "stack(2, u, v) AS node", "root"
    ).distinct()


def _members(books: DataFrame, edges: DataFrame, edges_per_task: int) -> DataFrame:
    """Label each ``book`` with the ``node`` that identifies its connected component."""
    membership = books.selectExpr("book", "book AS node")
    for _, roots in _iter_merge_steps(edges, edges_per_task):
        membership = join_lookup_table(membership, roots, ["node"], "left").selectExpr(
            "book", "coalesce(root, node) AS node"
        )
    return checkpoint(membership)


def _connecting_links(
    blocks: tiles.StrengthBlocks, threshold: float, block_size: int, edges_per_task: int
) -> DataFrame:
    """Return enough edges scoring at least ``threshold`` to connect every component.

    In a large corpus most books belong to one giant component, and edges to the highest-strength block
    identify most of it. Pairs within that subset cannot change connectivity, so they are not scored.
    """
    kernel = partial(pairs.strongest_links, threshold=as_fraction(threshold))
    if blocks.total <= MAX_SINGLE_PASS_BLOCKS * block_size:
        return tiles.map_pairs(blocks, kernel, EXACT_SCORE_SCHEMA, threshold)
    first_pass_input = blocks.placed(
        f"least({blocks.reach(threshold)}, IF(block = 0, {blocks.count}, 1))"
    )
    first_pass_edges = write_scratch(
        tiles.map_triangle(
            first_pass_input, kernel, EXACT_SCORE_SCHEMA, 2 * blocks.count
        )
    )
    membership = _members(blocks.vectors, first_pass_edges, edges_per_task)
    largest_component = (
        membership.groupBy("node").count().agg(max_by("node", "count")).first()[0]
    )
    books = checkpoint(blocks.vectors.join(membership, "book"))
    component_books = books.filter(col("node") == largest_component)
    other_books = books.filter(col("node") != largest_component)
    return first_pass_edges.union(
        tiles.map_pairs_involving(
            other_books,
            component_books,
            kernel,
            EXACT_SCORE_SCHEMA,
            threshold,
            block_size,
        )
    )


def _find_candidate_forest_edges(
    blocks: tiles.StrengthBlocks, block_size: int
) -> DataFrame:
    """Return a superset of the edges in the maximum spanning forest.

    In a large corpus all books are first scored against the highest-strength block, giving each a path to one
    central book. The bottleneck (minimum) score on that path is the book's lower bound. An edge below the bounds
    of both endpoints would be the minimum edge of a cycle, so blocks where a book cannot reach its bound are pruned.
    """
    kernel = partial(pairs.strongest_links, threshold=as_fraction(0))
    if blocks.total <= MAX_SINGLE_PASS_BLOCKS * block_size:
        return tiles.map_pairs(blocks, kernel, EXACT_SCORE_SCHEMA)
    first_pass_input = blocks.placed(f"IF(block = 0, {blocks.count}, 1)")
    first_pass_edges = write_scratch(
        tiles.map_triangle(
            first_pass_input, kernel, EXACT_SCORE_SCHEMA, 2 * blocks.count
        )
    )
    bottlenecks = tiles.map_triangle(
        blocks.placed(1).filter("block = 0"),
        pairs.path_widths,
        "via string, width double",
        1,
    )
    symmetric_edges = first_pass_edges.selectExpr(
        "stack(2, book_a, book_b, book_b, book_a) AS (book, via)", "score"
    )
    lower_bounds = (
        join_lookup_table(symmetric_edges, bottlenecks, ["via"])
        .groupBy("book")
        .agg(expr("max(least(score, width)) AS floor"))
    )
    # Normalize strength by each book's lower bound so that min_score=1 applies to all books.
    with_lower_bound = blocks.vectors.join(lower_bounds, "book", "left")
    normalized = with_lower_bound.withColumn(
        "strength", expr("strength / greatest(floor, 1e-100)")
    )
    query_blocks = tiles.StrengthBlocks(checkpoint(normalized), block_size)
    return first_pass_edges.union(
        tiles.map_matches(
            query_blocks,
            blocks,
            kernel,
            EXACT_SCORE_SCHEMA,
            min_score=1,
            first_column=1,
        )
    ).distinct()


def build_spanning_forest(
    vectors: DataFrame,
    block_size: int = BLOCK_SIZE,
    edges_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Build the maximum spanning forest over all pairs with a positive score, breaking ties by ascending name.

    Cutting the forest at any score gives the single-linkage clusters for that threshold.
    """
    edges = _find_edges(
        vectors,
        block_size,
        lambda blocks: _find_candidate_forest_edges(blocks, block_size),
    )
    forest = reduce(
        DataFrame.union,
        (added_edges for added_edges, _ in _iter_merge_steps(edges, edges_per_task)),
    )
    return forest.selectExpr("link.book_a", "link.book_b", "-link.cost AS score")


def find_connected_components(
    vectors: DataFrame,
    threshold: float,
    block_size: int = BLOCK_SIZE,
    edges_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Assign each book to its connected component in the graph of pairs scoring at least ``threshold``.

    ``group_name`` is the component's first book by name and ``group_size`` is its number of books.
    """
    edges = _find_edges(
        vectors,
        block_size,
        lambda blocks: _connecting_links(blocks, threshold, block_size, edges_per_task),
    )
    membership = _members(vectors, edges, edges_per_task)
    components = membership.groupBy("node").agg(
        F.min("book").alias("group_name"), count("*").alias("group_size")
    )
    return join_lookup_table(membership, components, ["node"]).select(
        "book", "group_name", "group_size"
    )
