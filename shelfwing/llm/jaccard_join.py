"""Jaccard similarity self-join on word shingles, using a MinHash LSH forest and exact verification.

Documents with identical shingle sets are first deduplicated into one *node*. Nodes that share a subtree of the
forest are grouped by a common *anchor* node and partitioned into *blocks* of bounded size. A *tile* is either one
block or the members of two blocks that share a subtree; a single task searches its tries and verifies its
candidates. Every pair therefore belongs to exactly one tile, a skewed subtree is spread over many tasks, and
candidate pairs are never shuffled.

Text is lowercased and split on whitespace. A text shorter than the shingle width forms a single shingle. A null
text or one without words matches nothing. Every row counts as a document, including duplicate rows. Ids may be
null and other columns are ignored. Texts are never truncated, and empty input produces no clusters.
"""

import hashlib
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    max_by,
    monotonically_increasing_id,
    struct,
)

from shelfwing.llm.batches import (
    list_array,
    map_text_batches,
    find_run_starts,
    iter_text_chunks,
    align_batches_to_groups,
)
from shelfwing.llm.components import find_connected_components, find_local_roots
from shelfwing.llm.documents import (
    DOC_KEY_TYPE,
    doc_id,
    doc_key,
    join_on_doc_key,
    unique_column_name,
    valid_utf8_text,
)
from shelfwing.llm.lsh_forest import LSHForest, compute_shingle_sets
from shelfwing.operators.ranking import top_per_group
from shelfwing.operators.skew import join_lookup_table
from shelfwing.workspace import checkpoint, create_empty_df, write_scratch

BLOCK_NODES = 1024
BLOCK_SHINGLES = 500_000
PROBES_PER_BLOCK = 8

_SIGNATURE_SCHEMA = (
    f"doc_key {DOC_KEY_TYPE}, digest binary, n_shingles bigint, subtrees array<bigint>"
)


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], forest: LSHForest
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        shingle_sets = compute_shingle_sets(chunk["text"], forest.width)
        subtrees = forest.subtrees(forest.labels(shingle_sets))
        yield pa.record_batch(
            {
                "doc_key": chunk["doc_key"],
                "digest": [
                    hashlib.blake2b(shingles, digest_size=16).digest()
                    for shingles in shingle_sets
                ],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "subtrees": list_array(
                    subtrees.ravel(), np.arange(len(shingle_sets) + 1) * forest.n_trees
                ),
            }
        )


def _summarize_tile(
    tile: pa.RecordBatch, a: np.ndarray, b: np.ndarray, _: np.ndarray
) -> pa.RecordBatch:
    """Return each linked node's count of similar documents and the smallest node in its component within the tile."""
    nodes = tile["node"].to_numpy()
    n_copies = tile["n_copies"].to_numpy()
    n_links = (
        np.bincount(a, n_copies[b], len(nodes))
        + np.bincount(b, n_copies[a], len(nodes))
    ).astype(np.int64)
    is_linked = n_links > 0
    roots = nodes[find_local_roots(len(nodes), a, b)]
    return pa.record_batch(
        {
            "node": nodes[is_linked],
            "root": roots[is_linked],
            "n_links": n_links[is_linked],
        }
    )


def _build_pair_batch(
    tile: pa.RecordBatch, a: np.ndarray, b: np.ndarray, similarity: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "a": tile["doc_key"].take(a),
            "b": tile["doc_key"].take(b),
            "jaccard": similarity,
        }
    )


def _search_tiles(
    batches: Iterator[pa.RecordBatch], forest: LSHForest, report: Callable
) -> Iterator[pa.RecordBatch]:
    for batch in align_batches_to_groups(iter_text_chunks(batches), ["low", "high"]):
        shingle_sets = [
            shingles
            for chunk in iter_text_chunks([batch])
            for shingles in compute_shingle_sets(chunk["text"], forest.width)
        ]
        low, high, blocks = (
            batch[name].to_numpy() for name in ("low", "high", "block")
        )
        tile_starts = find_run_starts(low, high).tolist()
        results = []
        for start, stop in zip(tile_starts, [*tile_starts[1:], len(batch)]):
            n_left = np.count_nonzero(blocks[start:stop] == low[start])
            results.append(
                report(
                    batch.slice(start, stop - start),
                    *forest.links(shingle_sets[start:stop], n_left),
                )
            )
        yield pa.concat_batches(results)


class JaccardJoin:
    """An LSH forest index of documents, materialised once and queried for similar pairs and duplicate clusters."""

    def __init__(
        self,
        documents: DataFrame,
        forest: LSHForest = LSHForest(),
        block_nodes: int = BLOCK_NODES,
    ):
        self._texts = documents.select(doc_key(), valid_utf8_text())
        self._forest = forest
        self._block_nodes = block_nodes
        signatures = map_text_batches(
            self._texts, partial(_compute_signatures, forest=forest), _SIGNATURE_SCHEMA
        )
        self._rows = write_scratch(signatures)
        first_doc = F.min(struct("doc_key", "n_shingles", "subtrees")).alias("first")
        distinct_sets = (
            self._rows.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(first_doc, count("*").alias("n_copies"))
        )
        node_id = monotonically_increasing_id().alias("node")
        self._nodes = write_scratch(
            distinct_sets.select(node_id, "digest", "n_copies", "first.*")
        )
        node_subtrees = self._nodes.select(
            "node", "n_shingles", explode("subtrees").alias("subtree")
        )
        shared_subtrees = (
            node_subtrees.groupBy("subtree")
            .agg(F.min("node").alias("first"), count("*").alias("n"))
            .filter("n > 1")
        )
        self._members = checkpoint(
            join_lookup_table(node_subtrees, shared_subtrees.drop("n"), ["subtree"])
        )
        min_neighbors = checkpoint(
            self._members.groupBy("node", "n_shingles").agg(
                F.min("first").alias("first")
            )
        )
        with_anchors = min_neighbors.join(
            min_neighbors.selectExpr("node AS first", "first AS anchor"), "first"
        )
        self._blocks = self._into_blocks(
            with_anchors.selectExpr("node", "n_shingles", "anchor", "false AS settled")
        )

    def _into_blocks(self, nodes: DataFrame) -> DataFrame:
        """Hash-partition each ``(anchor, settled)`` group into ``n_blocks`` blocks and add each node's ``block``."""
        nodes = checkpoint(nodes)
        group_cols = ["anchor", "settled"]
        n_blocks_expr = f"ceil(greatest(count(*) / {self._block_nodes}, sum(n_shingles) / {BLOCK_SHINGLES})) AS n_blocks"
        skewed_groups = (
            nodes.groupBy(group_cols).agg(expr(n_blocks_expr)).filter("n_blocks > 1")
        )
        with_block_counts = join_lookup_table(
            nodes, skewed_groups, group_cols, "left"
        ).fillna({"n_blocks": 1})
        return with_block_counts.selectExpr(
            "*", "xxhash64(anchor, settled, pmod(xxhash64(node), n_blocks)) AS block"
        )

    def _visits(self, blocks: DataFrame) -> DataFrame:
        """Return each ``node`` with its ``block`` and every ``other`` block in which it has a candidate match.

        Blocks with the same ``camp`` value are not compared, and their pairs are never generated.
        """
        member_blocks = self._members.join(blocks, "node")
        buckets = checkpoint(
            member_blocks.groupBy("subtree", "camp", "block").agg(
                collect_list("node").alias("nodes")
            )
        )
        other_blocks = buckets.selectExpr(
            "subtree", "camp AS other_camp", "block AS other"
        )
        cross_group = buckets.join(
            other_blocks.drop("other").distinct(), "subtree"
        ).filter("camp != other_camp")
        by_block_pair = cross_group.join(
            other_blocks, ["subtree", "other_camp"]
        ).groupBy("block", "other")
        candidates = by_block_pair.agg(
            array_distinct(flatten(collect_list("nodes"))).alias("nodes")
        )
        return candidates.select(explode("nodes").alias("node"), "block", "other")

    def _all_visits(self) -> DataFrame:
        intra_block = self._blocks.selectExpr("node", "block", "block AS other")
        return intra_block.union(
            self._visits(self._blocks.withColumn("camp", col("block")))
        )

    def _search(
        self, assignments: DataFrame, report: Callable, schema: str
    ) -> DataFrame:
        """Shuffle each node's text to its assigned tiles and apply ``report`` to the links found in each tile."""
        candidate_nodes = self._nodes.select("doc_key", "node", "n_copies").join(
            self._blocks, "node", "left_semi"
        )
        texts = join_lookup_table(
            self._texts, candidate_nodes, ["doc_key"]
        ).dropDuplicates(["node"])
        tiles = assignments.selectExpr(
            "node",
            "block",
            "least(block, other) AS low",
            "greatest(block, other) AS high",
        )
        partitioned = texts.join(tiles, "node").repartition("low", "high")
        ordered = partitioned.sortWithinPartitions("low", "high", "block", "node")
        return map_text_batches(
            ordered, partial(_search_tiles, forest=self._forest, report=report), schema
        )

    def _summaries(self, assignments: DataFrame) -> DataFrame:
        return checkpoint(
            self._search(
                assignments, _summarize_tile, "node bigint, root bigint, n_links bigint"
            )
        )

    def _connecting_links(self) -> DataFrame:
        """Return enough links to connect every cluster, at a cost linear in the size of a near-duplicate group.

        Each block of a skewed group is first searched together with the group's first few nodes, the probes.
        Nodes connected to the best-connected probe are marked ``settled``: they share one ``camp`` value and are
        not compared with each other again. The rest are assigned to new blocks and compared with all their candidates.
        """
        skewed_nodes = self._blocks.filter("n_blocks > 1")
        if skewed_nodes.isEmpty():
            return self._summaries(self._all_visits())
        probes = top_per_group(
            skewed_nodes, "anchor", ["node"], PROBES_PER_BLOCK
        ).select("anchor", "node")
        replicated_probes = (
            skewed_nodes.select("anchor", "block").distinct().join(probes, "anchor")
        )
        probe_assignments = (
            skewed_nodes.select("node", "block")
            .union(replicated_probes.select("node", "block"))
            .distinct()
        )
        probe_links = self._summaries(
            probe_assignments.withColumn("other", col("block"))
        )
        node_roots = checkpoint(
            probe_links.join(skewed_nodes, "node")
            .select("node", "anchor", "root")
            .distinct()
        )
        top_roots = (
            node_roots.groupBy("anchor", "root")
            .count()
            .groupBy("anchor")
            .agg(max_by("root", "count").alias("root"))
        )
        settled = join_lookup_table(
            node_roots, top_roots, ["anchor", "root"]
        ).selectExpr("node", "true AS settled")
        nodes = self._blocks.select("node", "n_shingles", "anchor").join(
            settled, "node", "left"
        )
        blocks = self._into_blocks(nodes.fillna({"settled": False}))
        blocks = blocks.withColumn("camp", expr("IF(settled, anchor, block)"))
        intra_block = blocks.filter("NOT settled").selectExpr(
            "node", "block", "block AS other"
        )
        return probe_links.union(
            self._summaries(intra_block.union(self._visits(blocks)))
        )

    def _classes(self, links: DataFrame, nodes: DataFrame) -> DataFrame:
        """Return every row with its node's columns and the ``class_key`` and ``class_size`` derived from ``links``."""
        with_roots = nodes.join(
            find_connected_components(links), "node", "left"
        ).withColumn("root", coalesce("root", "node"))
        with_roots = checkpoint(with_roots.drop("subtrees", "n_shingles"))
        clusters = with_roots.groupBy("root").agg(
            F.min("doc_key").alias("class_key"), F.sum("n_copies").alias("class_size")
        )
        clustered_nodes = join_lookup_table(
            with_roots.drop("doc_key"), clusters.filter("class_size > 1"), ["root"]
        )
        rows = join_lookup_table(
            self._rows.select("doc_key", "digest"), clustered_nodes, ["digest"], "left"
        )
        return rows.withColumn("class_key", coalesce("class_key", "doc_key")).fillna(
            {"class_size": 1}
        )

    def link_counts(self) -> DataFrame:
        """Return ``doc_id``, ``class_id``, ``class_size`` and ``n_links`` (the number of similar rows) for every row.

        A class is a cluster, or connected component, of linked documents, identified by its smallest id (nulls
        first). Counting links requires verifying every pair of distinct near-duplicates, which ``classes`` avoids.
        """
        links = self._summaries(self._all_visits())
        nodes = self._nodes.join(
            links.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node", "left"
        )
        return self._classes(links, nodes).selectExpr(
            "doc_key.doc_id",
            "class_key.doc_id AS class_id",
            "class_size",
            "coalesce(n_links, 0) + coalesce(n_copies - 1, 0) AS n_links",
        )

    def classes(self) -> DataFrame:
        """Return ``doc_key``, ``class_key`` (the smallest key in the cluster) and ``class_size`` for every row."""
        return self._classes(self._connecting_links(), self._nodes).select(
            "doc_key", "class_key", "class_size"
        )

    def pairs(self) -> DataFrame:
        """Return similar pairs of ``representatives`` as ``doc_a``, the later ``doc_b`` and their ``jaccard`` score."""
        matches = self._search(
            self._all_visits(),
            _build_pair_batch,
            f"a {DOC_KEY_TYPE}, b {DOC_KEY_TYPE}, jaccard double",
        )
        return matches.selectExpr(
            "least(a, b).doc_id AS doc_a", "greatest(a, b).doc_id AS doc_b", "jaccard"
        )

    def representatives(self) -> DataFrame:
        """Return ``doc_id`` and ``representative`` (the smallest id with the same shingles) for every row with words."""
        representative_ids = self._nodes.selectExpr(
            "digest", "doc_key.doc_id AS representative"
        )
        return join_lookup_table(self._rows, representative_ids, ["digest"]).select(
            "doc_key.doc_id", "representative"
        )


def _select_representatives(clusters: DataFrame, owners: DataFrame) -> DataFrame:
    """Return each duplicated ``doc_key``, its row ``count``, and ``stays``, true if it is first in all its clusters.

    ``owners`` maps the ``doc_key`` of each previous version to its ``owner``, the key of the current document.
    """
    members = clusters.filter("class_size > 1").groupBy("doc_key", "class_key").count()
    resolved = checkpoint(
        members.join(owners, "doc_key", "left").selectExpr(
            "coalesce(owner, doc_key) AS doc_key",
            "class_key",
            "IF(owner IS NULL, count, 0) AS count",
        )
    )
    with_min_key = join_lookup_table(
        resolved,
        resolved.groupBy("class_key").agg(F.min("doc_key").alias("leader")),
        ["class_key"],
    )
    return with_min_key.groupBy("doc_key").agg(
        expr("every(doc_key = leader) AS stays"), F.sum("count").alias("count")
    )


def drop_near_duplicates(
    documents: DataFrame,
    forest: LSHForest = LSHForest(),
    block_nodes: int = BLOCK_NODES,
    versions: DataFrame | None = None,
) -> DataFrame:
    """Keep the row with the smallest id from each near-duplicate cluster, with all its columns.

    If several rows share that id and text, only one is kept. ``versions`` holds previous versions of documents:
    the old ``text`` and, as ``owner``, the document's current ``doc_key``. A document is also dropped if one of its
    previous versions clusters with any version of an earlier document, so edited duplicates are still detected.
    """
    if versions is None:
        versions = create_empty_df(
            documents.sparkSession, f"owner {DOC_KEY_TYPE}, text string"
        )
    previous_texts = versions.select("owner.doc_id", "text", "owner")
    texts = documents.select(doc_id(), "text").union(previous_texts.drop("owner"))
    clusters = JaccardJoin(texts, forest, block_nodes).classes()
    keys = checkpoint(
        _select_representatives(
            clusters, previous_texts.select(doc_key(), "owner").distinct()
        )
    )
    unique_docs = join_on_doc_key(
        documents, keys.filter("NOT stays OR count > 1").select("doc_key"), "left_anti"
    )
    duplicate_keys = keys.filter("stays AND count > 1").select("doc_key")
    if duplicate_keys.isEmpty():
        return unique_docs
    key_col = unique_column_name(documents, "doc_key")
    exact_duplicates = join_on_doc_key(
        documents, duplicate_keys, "left_semi"
    ).withColumn(key_col, doc_key())
    return unique_docs.union(exact_duplicates.dropDuplicates([key_col]).drop(key_col))
