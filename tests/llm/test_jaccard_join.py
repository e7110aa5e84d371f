import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from shelfwing.llm import queries
from shelfwing.llm.batches import align_batches_to_groups
from shelfwing.llm.components import find_connected_components
from shelfwing.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from shelfwing.llm.lsh_forest import LSHForest
from tests.llm.support import make_random_text, read_table_tuples, make_table_df
from tests.support import assert_rows, rows


def shingles(text):
    words = (text or "").lower().split()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))) - {
        ()
    }


def reference_jaccard_join(documents):
    """Return the near-duplicate edges and each row's ID, cluster ID, cluster size and degree."""
    shingle_sets = [shingles(text) for _, text in documents]
    pairs = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(range(len(shingle_sets)), 2)
    )
    scored_pairs = (
        (a, b, n / (len(shingle_sets[a]) + len(shingle_sets[b]) - n))
        for a, b, n in pairs
        if n
    )
    edges = [edge for edge in scored_pairs if edge[2] >= 0.8]
    clusters = [{i} for i in range(len(shingle_sets))]
    for a, b, _ in edges:
        if clusters[a] is not clusters[b]:
            clusters[a] |= clusters[b]
            for member in clusters[b]:
                clusters[member] = clusters[a]
    ids = [doc_id for doc_id, _ in documents]
    cluster_ids = [
        min((ids[member] for member in cluster), key=lambda i: (i is not None, i))
        for cluster in clusters
    ]
    degrees = Counter(i for edge in edges for i in edge[:2])
    return edges, [
        (doc_id, cluster_ids[i], len(clusters[i]), degrees[i])
        for i, doc_id in enumerate(ids)
    ]


def apply_random_edits(text, seed, n_edits):
    words, rng = text.split(), random.Random(seed)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.fixture(scope="module")
def odd_documents():
    dense_cluster = [
        apply_random_edits(make_random_text(1, 160), seed, seed % 4)
        for seed in range(70)
    ]
    chain = [
        " ".join(make_random_text(2, 400).split()[start : start + 100])
        for start in range(0, 200, 8)
    ]
    exactly_at_threshold = ["a b c d e f g h", "a b c d e f g h i"]
    long_text = make_random_text(3, 60_000)
    edge_cases = [
        None,
        "",
        " \n",
        "One two",
        "one\tTWO ",
        "one two three",
        make_random_text(4, 30),
    ]
    texts = (
        dense_cluster
        + chain
        + exactly_at_threshold
        + [long_text, apply_random_edits(long_text, 1, 50)]
        + edge_cases
    )
    random.Random(5).shuffle(texts)
    return [
        *enumerate(texts),
        *[(500, make_random_text(6, 20))] * 3,
        (500, make_random_text(7, 20)),
        (None, "a b c d e f g h"),
    ]


def test_sample_matches_brute_force(spark, tiny_sample_dir):
    _, expected = reference_jaccard_join(
        read_table_tuples(tiny_sample_dir, "documents")
    )
    assert_rows(queries.near_duplicate_classes(spark, tiny_sample_dir), expected)


def test_dense_clusters_chains_and_edge_cases_in_small_blocks(spark, odd_documents):
    edges, expected = reference_jaccard_join(odd_documents)
    join = JaccardJoin(make_table_df(spark, "documents", odd_documents), block_nodes=8)
    assert_rows(join.link_counts(), expected)

    representative_by_id = dict(rows(join.representatives()))
    expected_pairs = [
        (*(representative_by_id[odd_documents[i][0]] for i in edge[:2]), edge[2])
        for edge in edges
        if edge[2] < 1
    ]
    pairs = rows(join.pairs())
    assert {(frozenset(pair[:2]), pair[2]) for pair in pairs} == {
        (frozenset(pair[:2]), pair[2]) for pair in expected_pairs
    }
    assert len(set(pairs)) == len(pairs)


def test_keeps_one_row_per_cluster(spark, odd_documents):
    _, assignments = reference_jaccard_join(odd_documents)
    documents_df = make_table_df(spark, "documents", odd_documents)
    deduplicated_df = drop_near_duplicates(documents_df, block_nodes=8)
    assert deduplicated_df.columns == documents_df.columns
    assert_rows(
        deduplicated_df.select("doc_id", "text"),
        {
            row
            for row, assignment in zip(odd_documents, assignments)
            if assignment[0] == assignment[1]
        },
    )


def test_dense_cluster_is_deduplicated_with_linear_work(spark, monkeypatch):
    text = make_random_text(1, 200)
    documents = [(i, apply_random_edits(text, i, 1)) for i in range(400)] + [
        (i, apply_random_edits(text, i, 9)) for i in range(400, 408)
    ]
    original_search = JaccardJoin._search
    probe_counts = []

    def spy_search(join, probes_df, *args):
        probe_counts.append(probes_df.count())
        return original_search(join, probes_df, *args)

    monkeypatch.setattr(JaccardJoin, "_search", spy_search)
    deduplicated_df = drop_near_duplicates(
        make_table_df(spark, "documents", documents), block_nodes=16
    )
    assert_rows(
        deduplicated_df.select("doc_id"),
        {(assignment[1],) for assignment in reference_jaccard_join(documents)[1]},
    )
    # Replicating every document to all 26 blocks would take over 10,000 probes.
    assert sum(probe_counts) < 4 * len(documents)


def test_shortest_prefix_meets_target_recall_at_threshold():
    hashes = np.random.default_rng(1).integers(0, 2**63, (3000, 100)).astype(np.uint64)
    for forest in (LSHForest(), LSHForest(recall=0.9, n_trees=8)):
        left, right = (
            forest.subtrees(forest.labels(sets))
            for sets in (hashes[:, :90], hashes[:, 10:])
        )
        min_prefix_length = min(forest.prefixes())
        assert (
            forest.recall_at(min_prefix_length + 1)
            < forest.recall
            <= (left == right).any(axis=1).mean()
        )
        assert (left == right).mean() == pytest.approx(0.8**min_prefix_length, abs=0.01)


def test_connected_components_of_shuffled_chain_and_star(spark):
    chain = random.Random(1).sample(range(100, 160), 60)
    edges = [*zip(chain, chain[1:]), *((99, leaf) for leaf in range(30))]
    expected = [(node, 100) for node in range(101, 160)] + [
        (node, 0) for node in (*range(1, 30), 99)
    ]
    assert_rows(
        find_connected_components(
            spark.createDataFrame(edges, "node bigint, root bigint")
        ),
        expected,
    )


@pytest.mark.parametrize("size", [1, 2, 3, 10])
def test_groups_are_not_split_across_batches(size):
    keys = [1, 1, 1, 1, 2, 3, 3, 4, 4, 4]
    batches = [
        batch["key"].to_pylist()
        for batch in align_batches_to_groups(
            pa.table({"key": keys}).to_batches(size), ["key"]
        )
    ]
    assert sum(batches, []) == keys
    assert all(
        previous[-1] != current[0] for previous, current in zip(batches, batches[1:])
    )


def test_empty_table(spark):
    assert rows(JaccardJoin(make_table_df(spark, "documents", [])).link_counts()) == []
