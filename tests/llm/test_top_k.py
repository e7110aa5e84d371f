import math
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwing.llm import queries, queries_sql, top_k
from tests.llm.support import assert_leading_columns_match_sql, make_table_df
from tests.support import assert_rows, get_physical_plan, rows


def sort_by_dimension(vectors):
    order = np.argsort(vectors, axis=0)
    return order, np.take_along_axis(vectors, order, axis=0)


def test_query_matches_sql(spark, large_sample_dir):
    result_df = queries.nearest_vectors(spark, large_sample_dir)
    assert "Cartesian" not in get_physical_plan(
        result_df
    ) and "NestedLoop" not in get_physical_plan(result_df)
    assert_leading_columns_match_sql(
        result_df, queries_sql.HIGHEST_INNER_PRODUCTS, large_sample_dir
    )


@settings(deadline=None, max_examples=200)
@given(
    st.integers(0, 10**6),
    st.integers(1, 40),
    st.integers(1, 6),
    st.integers(1, 5),
    st.sampled_from([1, 3, 500]),
)
def test_pruned_search_matches_full_sort(seed, n_rows, n_dims, k, max_abs):
    rng = np.random.default_rng(seed)
    vectors, query_vectors = (
        rng.integers(-max_abs, max_abs + 1, (n, n_dims)).astype(float)
        for n in (n_rows, 4)
    )
    allowed = rng.random((4, n_rows)) < 0.9
    selected = top_k.best_rows(query_vectors, *sort_by_dimension(vectors), allowed, k)
    for scores, allowed_mask, selected_mask in zip(
        query_vectors @ vectors.T, allowed, selected
    ):
        expected = [
            row for row in np.argsort(-scores, kind="stable") if allowed_mask[row]
        ][:k]
        assert sorted(expected) == np.flatnonzero(selected_mask).tolist()


def test_scan_stops_early_when_no_unseen_row_can_reach_top_k():
    vectors = np.random.default_rng(1).integers(-9, 10, (1000, 4)).astype(float)
    vectors[:3] = 100
    order, values = sort_by_dimension(vectors)
    # These indices are out of bounds, so the search fails if it reads the middle of the sorted lists.
    order[300:700] = 10**9
    selected = top_k.best_rows(
        np.ones((1, 4)), order, values, np.ones((1, 1000), bool), 3
    )
    assert np.flatnonzero(selected[0]).tolist() == [0, 1, 2]


def test_edge_case_vectors_across_shards_match_brute_force(spark):
    rng = random.Random(2)
    valid_rows = [
        (i, [rng.randint(-2, 2) / 2 for _ in range(3)]) for i in range(-5, 60)
    ]
    valid_rows += [(i, [0.5, 0.5, 0.5]) for i in range(60, 90)]
    valid_rows += [
        (90, []),
        (91, [1.0]),
        (92, [2.0**20, 2.0**-10, 0.0, 1.0]),
        (93, [2.0**20, 2.0**-10, -(2.0**-12)]),
    ]
    invalid_rows = [
        (94, None),
        (95, [1.0, None]),
        (96, [math.nan]),
        (97, [-math.inf]),
        (None, [9.0]),
    ]
    vectors_df = top_k.quantize(
        make_table_df(spark, "embeddings", valid_rows + valid_rows[:9] + invalid_rows),
        1024,
    )
    quantized = {
        vec_id: [math.floor(1024 * x) for x in vector] for vec_id, vector in valid_rows
    }
    expected = []
    for query_id, query_vector in quantized.items():
        ranked = sorted(
            (-sum(map(math.prod, zip(query_vector, candidate))), i)
            for i, candidate in quantized.items()
            if i != query_id
        )
        expected += [
            (query_id, rank, vec_id, -negated_score)
            for rank, (negated_score, vec_id) in enumerate(ranked[:4], 1)
        ]
    assert_rows(
        top_k.top_k(vectors_df, vectors_df, 4, shard_rows=30, query_block=60), expected
    )


@pytest.mark.parametrize("outlier", [10**9, 10**11, -(2**63)])
def test_only_outliers_fall_back_from_float64(monkeypatch, outlier):
    vectors = np.random.default_rng(3).integers(-1024, 1024, (500, 16))
    vectors[7, 2] = outlier
    table = pa.table(
        {"vec_id": range(500), "hash": range(500), "vector": vectors.tolist()}
    )
    fallback_counts = []
    original_best_rows = top_k.best_rows

    def spy_best_rows(query_vectors, order, values, allowed, k):
        fallback_counts.append(0 if values.dtype == np.float64 else allowed.size)
        return original_best_rows(query_vectors, order, values, allowed, k)

    monkeypatch.setattr(top_k, "best_rows", spy_best_rows)
    hits = top_k.search_shard(table.slice(0, 100), table, 3).to_pylist()
    assert sum(fallback_counts) <= 500 + 100
    actual_scores = {(hit["query_id"], hit["vec_id"]): hit["score"] for hit in hits}
    for query_id, scores in enumerate(
        vectors[:100].astype(object) @ vectors.astype(object).T
    ):
        for negated_score, vec_id in sorted(
            (-score, i) for i, score in enumerate(scores) if i != query_id
        )[:3]:
            assert actual_scores[query_id, vec_id] == min(-negated_score, 2**63 - 1)


def test_distinct_vectors_with_same_id_are_separate_queries_and_candidates(spark):
    vectors_df = top_k.quantize(
        make_table_df(spark, "embeddings", [(1, [1.0]), (1, [2.0]), (2, [3.0])]), 1
    )
    assert_rows(
        top_k.top_k(vectors_df, vectors_df, 2),
        [(1, 1, 2, 3), (1, 1, 2, 6), (2, 1, 1, 6), (2, 2, 1, 3)],
    )


def test_score_overflow_and_fewer_than_k_candidates(spark):
    vectors_df = top_k.quantize(
        make_table_df(spark, "embeddings", [(1, [3e38]), (2, [-3e38])]), 1024
    )
    assert_rows(
        top_k.top_k(vectors_df, vectors_df, 10),
        [(1, 1, 2, -(2**63)), (2, 1, 1, -(2**63))],
    )
    assert rows(top_k.top_k(vectors_df, vectors_df.limit(0), 10)) == []
    assert rows(top_k.top_k(vectors_df.limit(0), vectors_df.limit(0), 10)) == []
