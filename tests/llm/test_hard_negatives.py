import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr, lit

from shelfwing.llm import anchor_tree, queries, queries_sql
from shelfwing.llm.anchor_tree import (
    INT64_INFO,
    Vectors,
    top_k_in_windows,
    score_levels,
    build_spanning_tree,
)
from shelfwing.llm.hard_negatives import (
    MiningConfig,
    assign_anchor_blocks,
    mine_negatives,
)
from tests.llm.support import make_arrow_table, assert_leading_columns_match_sql
from tests.support import assert_rows, get_physical_plan, rows


def make_vectors_df(spark, records, vector_ddl="vector array<bigint>"):
    df = spark.createDataFrame(
        make_arrow_table(f"vec_id bigint, label int, {vector_ddl}", records)
    ).repartition(3)
    return df.withColumns(
        {
            name: lit("extra")
            for name in ("pool", "windows", "score", "rank", "row", "a.b")
        }
    )


def reference_hard_negatives(records, anchor_modulus, rule=MiningConfig()):
    triplets = []
    for anchor_id, anchor_label, anchor in (
        row for row in records if row[0] % anchor_modulus == 0
    ):
        dot_products = (
            (sum(a * b for a, b in zip(anchor, vector)), vec_id, label)
            for vec_id, label, vector in records
        )
        ranked = sorted(
            (-min(max(dot, INT64_INFO.min), INT64_INFO.max), *row)
            for dot, *row in dot_products
            if row[0] != anchor_id
        )
        positives = [
            (vec_id, -score) for score, vec_id, label in ranked if label == anchor_label
        ]
        negatives = [
            (vec_id, -score) for score, vec_id, label in ranked if label != anchor_label
        ]
        for positive_id, positive_score in positives[: rule.n_positives]:
            hard_negatives = [
                row
                for row in negatives
                if rule.min_percent * positive_score
                <= 100 * row[1]
                <= rule.max_percent * positive_score
            ]
            for rank, (negative_id, score) in enumerate(
                hard_negatives[: rule.n_negatives], 1
            ):
                triplets.append(
                    (anchor_id, positive_id, rank, negative_id, positive_score, score)
                )
    return triplets


def make_clustered_vectors(n_rows, seed):
    centroids = np.random.default_rng(0).normal(0, 100, (20, 32))
    rng = np.random.default_rng(seed)
    points = (
        centroids[np.arange(n_rows) % 20] + rng.normal(0, 4, (n_rows, 32))
    ).astype(int)
    ids = np.arange(n_rows) + seed * 10_000
    return Vectors.of(
        pa.table(
            {"vec_id": ids, "label": rng.integers(0, 3, n_rows), "vector": list(points)}
        ),
        32,
    )


def test_sample_triplets_match_sql(spark, large_sample_dir):
    assert_leading_columns_match_sql(
        queries.training_triplets(spark, large_sample_dir),
        queries_sql.TRIPLETS,
        large_sample_dir,
    )


@pytest.mark.parametrize(
    "rule", [MiningConfig(), MiningConfig(40, 2, 33, 150)], ids=["default", "wide"]
)
def test_small_blocks_with_ties_duplicates_and_label_skew(spark, rule):
    rng = random.Random(2)
    records = [
        (
            i,
            rng.choice([0, 0, 0, 1, 2, i // 9]),
            [2, 1, 0] if i % 3 == 0 else rng.choices(range(-3, 4), k=3),
        )
        for i in range(-20, 160)
    ]
    triplets_df = mine_negatives(
        make_vectors_df(spark, records),
        col("vec_id") % 4 == 0,
        rule,
        anchor_block=12,
        shard_rows=40,
    )
    assert_rows(triplets_df, reference_hard_negatives(records, 4, rule))


def test_clustered_anchors_prune_candidates_without_losing_recall(monkeypatch):
    anchors = make_clustered_vectors(400, 1)
    candidates = make_clustered_vectors(2000, 2)
    exact_scores = anchors.whole @ candidates.whole.T
    windows = np.stack(
        [exact_scores.max(axis=1) * 4 // 5, exact_scores.max(axis=1) - 1], axis=1
    )[:, None]
    in_window = (exact_scores >= windows[:, :, 0]) & (exact_scores <= windows[:, :, 1])
    n_rescored = 0
    for members, overlaps, scores in score_levels(
        anchors, build_spanning_tree(anchors), candidates, windows
    ):
        assert (overlaps >= in_window[members]).all() and (
            scores == exact_scores[members]
        )[overlaps].all()
        n_rescored += overlaps.sum()
    assert n_rescored < 0.2 * exact_scores.size

    monkeypatch.setattr(anchor_tree, "CELLS_AT_ONCE", 9000)
    in_window &= anchors.labels[:, None] != candidates.labels
    expected = [
        [anchors.ids[row], 0, vec_id, -score]
        for row in range(len(exact_scores))
        for score, vec_id in sorted(
            zip(-exact_scores[row, in_window[row]], candidates.ids[in_window[row]])
        )[:3]
    ]
    for cells_per_single in (1, 10_000):
        monkeypatch.setattr(anchor_tree, "CELLS_PER_SINGLE", cells_per_single)
        assert (
            top_k_in_windows(anchors, candidates, windows, 3, same_label=False).tolist()
            == expected
        )


def test_full_windows_are_narrowed_to_prune_positives(monkeypatch):
    anchors = make_clustered_vectors(400, 1)
    candidates = make_clustered_vectors(4000, 2)
    rescore_counts = []
    original_rescore = anchor_tree._rescore
    monkeypatch.setattr(
        anchor_tree,
        "_rescore",
        lambda *args: rescore_counts.append(args[2].sum()) or original_rescore(*args),
    )
    exact_scores = anchors.whole @ candidates.whole.T
    same_label = anchors.labels[:, None] == candidates.labels
    expected = [
        [anchors.ids[row], 0, vec_id, -score]
        for row in range(len(exact_scores))
        for score, vec_id in sorted(
            zip(-exact_scores[row, same_label[row]], candidates.ids[same_label[row]])
        )[:3]
    ]
    unbounded_windows = np.tile([INT64_INFO.min, INT64_INFO.max], (400, 1, 1))
    assert (
        top_k_in_windows(
            anchors, candidates, unbounded_windows, 3, same_label=True
        ).tolist()
        == expected
    )
    assert (
        sum(rescore_counts) < 0.3 * exact_scores.size
        and (unbounded_windows[:, 0, 0] == INT64_INFO.min).all()
    )


@pytest.mark.parametrize("first_slab", [1, 7, 256])
def test_ties_break_by_smallest_id_across_candidate_batches(monkeypatch, first_slab):
    monkeypatch.setattr(anchor_tree, "FIRST_SLAB", first_slab)
    points = np.random.default_rng(4).integers(-1, 2, (300, 2))
    vectors = Vectors.of(
        pa.table({"vec_id": range(300), "label": [0] * 300, "vector": list(points)}), 2
    )
    expected = [
        [row, 0, vec_id, -negated_score]
        for row, scores in enumerate(points[:20] @ points.T)
        for negated_score, vec_id in sorted(
            (-score, i) for i, score in enumerate(scores) if i != row and score <= 1
        )[:4]
    ]
    assert (
        top_k_in_windows(
            vectors[:20], vectors, np.tile([-2, 1], (20, 1, 1)), 4, same_label=True
        ).tolist()
        == expected
    )


def test_anchor_blocks_have_shorter_spanning_trees_than_random_blocks(spark):
    anchors = make_clustered_vectors(400, 1)
    df = make_vectors_df(
        spark,
        zip(anchors.ids.tolist(), anchors.labels.tolist(), anchors.whole.tolist()),
    )
    blocked_df, n_blocks = assign_anchor_blocks(
        df.select("vec_id", "label", "vector"), 20
    )
    blocks = np.array(
        [block for _, block in sorted(rows(blocked_df.select("vec_id", "block")))]
    )

    def sum_edge_lengths(blocks):
        trees = (
            build_spanning_tree(anchors[blocks == block]) for block in range(n_blocks)
        )
        return sum(level.edges.sum() for levels in trees for level in levels[1:])

    assert np.bincount(blocks).tolist() == [20] * 20
    assert sum_edge_lengths(blocks) < 0.3 * sum_edge_lengths(
        np.random.default_rng(1).permutation(blocks)
    )


def test_edge_case_rows(spark):
    large_value = 2**31 + 1
    valid_rows = [
        (0, 1, [5, 1]),
        (1, 1, [2]),
        (2, 2, [2, 0, 7]),
        (3, 2, []),
        (4, 1, [0, 0]),
        (5, 1, [-3]),
        (6, 7, [1]),
    ]
    valid_rows += [
        (8, 3, [large_value, 1]),
        (9, 3, [large_value, 2]),
        (11, 4, [large_value, 1]),
        (13, 4, [large_value, 3]),
        (15, 2, [1] * 5000),
    ]
    valid_rows += [
        (16, 5, [INT64_INFO.max, INT64_INFO.min]),
        (17, 5, [INT64_INFO.max]),
        (19, 5, [INT64_INFO.min]),
    ]
    invalid_rows = [
        (None, 2, [2]),
        (20, None, [2]),
        (22, 2, None),
        (24, 2, [2, None]),
        (1, 2, [2]),
        *valid_rows[:3],
    ]
    triplets_df = mine_negatives(
        make_vectors_df(spark, valid_rows + invalid_rows), expr("vec_id % 2 = 0")
    )
    assert not re.search("Cartesian|NestedLoop", get_physical_plan(triplets_df))
    assert_rows(triplets_df, reference_hard_negatives(valid_rows, 2))


def test_non_finite_embeddings_and_empty_table(spark):
    embeddings = [
        (0, 1, [1.0]),
        (1, 1, [1.0]),
        (2, 2, [0.9]),
        (3, 2, [1.0, math.nan]),
        (4, 1, [math.inf]),
    ]
    triplets_df = queries.mine_triplets(
        make_vectors_df(spark, embeddings, "embedding array<float>")
    )
    assert rows(triplets_df) == [(0, 1, 1, 2, 256 * 256, 256 * 230)]
    assert rows(mine_negatives(make_vectors_df(spark, []), lit(True))) == []
