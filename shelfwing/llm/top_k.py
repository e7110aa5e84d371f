"""Exact top-k inner product search using the no-random-access (NRA) algorithm (Fagin, Lotem and Naor, 2001).

Candidates are hash-partitioned into shards, and each shard keeps one sorted list per dimension. Query components
can have either sign, so the lists are scanned sequentially from both ends inwards. Any unread entry lies between
the two frontiers, which gives a lower and an upper bound on every score. A query terminates once no candidate
outside its top k has an upper bound that reaches the k-th lower bound; only then are the exact top-k scores computed.
"""

import itertools
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shelfwing.llm.batches import list_offsets
from shelfwing.operators.skew import MAX_TASKS

SHARD_ROWS = 8192
QUERY_BLOCK_SIZE = 8192

# Number of queries whose score bounds are held in one matrix.
QUERIES_PER_BATCH = 128

HITS_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "query_hash": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.int64(),
    }
)
INT64_INFO = np.iinfo(np.int64)
MAX_EXACT_DOUBLE = 2**53


def quantize(embeddings: DataFrame, scale: int, keep: Sequence[str] = ()) -> DataFrame:
    """Return ``vec_id``, ``vector`` (``floor(scale * x)`` for each ``x`` in ``embedding``) and the ``keep`` columns.

    Vectors that are null or contain a null or non-finite component are dropped.
    """
    is_finite_expr = (
        "forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('inf'))"
    )
    quantized_expr = f"transform(embedding, x -> floor({scale} * double(x)))"
    return embeddings.where(is_finite_expr).selectExpr(
        "vec_id", f"{quantized_expr} AS vector", *keep
    )


def _iter_value_bounds(
    rows: np.ndarray, values: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Scan the sorted lists, half of the unread entries per step, and yield each entry's lower and upper bound."""
    n_rows, dims = len(rows), np.arange(rows.shape[1])
    seen = np.zeros(rows.shape, bool)
    seen_values = np.zeros_like(values)
    depth = 0
    while 2 * depth < n_rows:
        stop = depth + max((n_rows - 2 * depth) // 4, 1)
        for entries in (slice(depth, stop), slice(n_rows - stop, n_rows - depth)):
            seen[rows[entries], dims] = True
            seen_values[rows[entries], dims] = values[entries]
        depth = stop
        yield np.where(seen, seen_values, values[depth - 1]), np.where(
            seen, seen_values, values[n_rows - depth]
        )


def best_rows(
    queries: np.ndarray,
    rows: np.ndarray,
    values: np.ndarray,
    allowed: np.ndarray,
    k: int,
) -> np.ndarray:
    """Prune the query-by-candidate mask ``allowed`` to each query's top ``k``, breaking ties by lowest row index.

    Each column of ``values`` is sorted in ascending order, and ``rows`` holds the candidate row index of each entry.
    """
    n_rows, mask = len(rows), allowed.copy()
    value_bounds = _iter_value_bounds(rows, values)
    while len(active_queries := np.flatnonzero(mask.sum(axis=1) > k)):
        mins, maxs = next(value_bounds)
        active_rows = np.flatnonzero(mask[active_queries].any(axis=0))
        mins = mins[active_rows]
        maxs = maxs[active_rows]
        cells = np.ix_(active_queries, active_rows)
        # Scaling by 2 * n_rows and subtracting the row index keeps the bounds integral and makes all scores distinct.
        scaled_queries = queries[active_queries] * n_rows
        midpoint = scaled_queries @ (mins + maxs).T - active_rows
        radius = abs(scaled_queries) @ (maxs - mins).T
        lower = midpoint - radius
        active_mask = mask[cells]
        kth_lower = np.partition(
            np.where(active_mask, lower, lower.min(keepdims=True)), -k, axis=1
        )[:, [-k]]
        mask[cells] = active_mask & (midpoint + radius >= kth_lower)
    return mask


def _to_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert vector columns to matrices, zero-padded to a common width."""
    arrays = [column.combine_chunks() for column in columns]
    lengths_by_column = [np.diff(list_offsets(vectors)) for vectors in arrays]
    width = max(1, *(int(lengths.max()) for lengths in lengths_by_column))
    matrices = [
        np.zeros((len(lengths), width), np.int64) for lengths in lengths_by_column
    ]
    for matrix, vectors, lengths in zip(matrices, arrays, lengths_by_column):
        matrix[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrices


def select_exact_dtype(queries: np.ndarray, candidates: np.ndarray) -> type:
    """Return the fastest dtype that exactly represents every scaled score bound for two integer matrices."""
    max_product = math.prod(
        max(int(matrix.max()), -int(matrix.min()), 1)
        for matrix in (queries, candidates)
    )
    bound = 4 * max_product * candidates.size
    return (
        np.float64
        if bound <= MAX_EXACT_DOUBLE
        else np.int64 if bound <= INT64_INFO.max else object
    )


def split_by_magnitude(vectors: np.ndarray, limit: int) -> list[np.ndarray]:
    """Return the indices of rows with all components within ``limit`` in magnitude, then the rest, omitting empty groups."""
    exceeds_limit = ((vectors > limit) | (vectors < -limit)).any(axis=1)
    return [
        np.flatnonzero(mask) for mask in (~exceeds_limit, exceeds_limit) if mask.any()
    ]


def _search(
    queries: np.ndarray,
    query_ids: np.ndarray,
    candidates: np.ndarray,
    ids: np.ndarray,
    k: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of query rows, their top ``k`` candidate rows and the scores, excluding each query's own id."""
    dtype = select_exact_dtype(queries, candidates)
    rows = np.argsort(candidates, axis=0)
    queries = queries.astype(dtype)
    candidates = candidates.astype(dtype)
    values = np.take_along_axis(candidates, rows, axis=0)
    for start in range(0, len(queries), QUERIES_PER_BATCH):
        batch = slice(start, start + QUERIES_PER_BATCH)
        query_rows, hit_rows = np.nonzero(
            best_rows(queries[batch], rows, values, query_ids[batch, None] != ids, k)
        )
        scores = (queries[start + query_rows] * candidates[hit_rows]).sum(axis=1)
        yield start + query_rows, hit_rows, np.clip(
            scores, INT64_INFO.min, INT64_INFO.max
        ).astype(np.int64)


def search_shard(queries: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    """Return a ``HITS_SCHEMA`` table containing a superset of each query's top ``k`` candidates in a shard.

    Vectors too large for exact float64 arithmetic are searched separately, so only they need a slower dtype.
    """
    if not len(queries) or not len(shard):
        return HITS_SCHEMA.empty_table()
    shard = shard.sort_by("vec_id")
    query_ids, query_hashes, ids = (
        column.to_numpy()
        for column in (queries["vec_id"], queries["hash"], shard["vec_id"])
    )
    query_vecs, shard_vecs = _to_matrices(queries["vector"], shard["vector"])
    limit = math.isqrt(MAX_EXACT_DOUBLE // (4 * shard_vecs.size))
    hits = []
    for query_idx, shard_idx in itertools.product(
        split_by_magnitude(query_vecs, limit), split_by_magnitude(shard_vecs, limit)
    ):
        for query_rows, hit_rows, scores in _search(
            query_vecs[query_idx],
            query_ids[query_idx],
            shard_vecs[shard_idx],
            ids[shard_idx],
            k,
        ):
            query_rows = query_idx[query_rows]
            hit_rows = shard_idx[hit_rows]
            hits.append(
                pa.table(
                    [
                        query_ids[query_rows],
                        query_hashes[query_rows],
                        ids[hit_rows],
                        scores,
                    ],
                    HITS_SCHEMA,
                )
            )
    return pa.concat_tables(hits)


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    shard_rows: int = SHARD_ROWS,
    query_block: int = QUERY_BLOCK_SIZE,
) -> DataFrame:
    """Return the ``k`` candidates with the highest inner product for each query, or all if there are fewer.

    Both inputs need ``vec_id`` and an integer ``vector``; other columns are ignored. Returns ``query_id``,
    a 1-based ``rank``, ``vec_id`` and ``score``. Ties are broken by smallest id, and a query never matches its own id.
    Rows with a null id, vector or component are dropped, and rows are deduplicated on id and vector.
    Different vectors with the same id are separate queries and candidates. Shorter vectors are zero-padded,
    and scores are clamped to the range of a long. If either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def prepare_vectors(df: DataFrame) -> DataFrame:
        valid_df = df.where("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
        typed_df = valid_df.selectExpr(
            "bigint(vec_id) AS vec_id", "cast(vector AS array<bigint>) AS vector"
        )
        return typed_df.withColumn("hash", xxhash64("vec_id", "vector"))

    queries = prepare_vectors(queries)
    candidates = prepare_vectors(candidates)
    n_buckets = {
        "block": queries.count() // query_block + 1,
        "shard": candidates.count() // shard_rows + 1,
    }
    n_tasks = min(2 * n_buckets["block"] * n_buckets["shard"], MAX_TASKS)

    def group_by_tile(df: DataFrame, bucket_col: str, replica_col: str):
        bucketed_df = df.distinct().withColumn(
            bucket_col, pmod("hash", lit(n_buckets[bucket_col])).cast("int")
        )
        replicated_df = bucketed_df.withColumn(
            replica_col, explode(sequence(lit(0), lit(n_buckets[replica_col] - 1)))
        )
        return replicated_df.repartition(n_tasks, "block", "shard").groupBy(
            "block", "shard"
        )

    tiles = group_by_tile(queries, "block", "shard").cogroup(
        group_by_tile(candidates, "shard", "block")
    )
    hits_df = tiles.applyInArrow(
        lambda block, shard: search_shard(block, shard, k),
        from_arrow_schema(HITS_SCHEMA),
    )
    rank = row_number().over(
        Window.partitionBy("query_id", "query_hash").orderBy(desc("score"), "vec_id")
    )
    return hits_df.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )
