"""Mine hard negatives for contrastive training: rows with a different label that score just below a positive.

Anchor blocks are paired with candidate shards to form tiles of bounded size, which ``anchor_tree`` searches. The first
pass compares only rows with the same label to find the positives. Each positive defines a score window for the second
pass. A tile returns only a few rows per window, so neither a large label nor many duplicate vectors cause task skew.
In the second pass, anchors with a similar direction share a block, which keeps the edges of the block's tree short.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    desc,
    expr,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shelfwing.llm.anchor_tree import INT64_INFO, Vectors, top_k_in_windows
from shelfwing.llm.batches import list_offsets
from shelfwing.operators.ranking import top_per_group, with_ordinal
from shelfwing.operators.skew import MAX_TASKS
from shelfwing.workspace import (
    broadcast_if_small,
    checkpoint,
    get_parallelism,
    write_scratch,
)

ANCHOR_BLOCK_SIZE = 4096
SHARD_ROWS = 8192

HITS_SCHEMA = pa.schema(
    dict.fromkeys(["anchor_id", "window", "vec_id", "score"], pa.int64())
)


@dataclass(frozen=True)
class MiningConfig:
    """Positives per anchor, negatives per positive, and the negatives' score range in percent of the positive's."""

    n_positives: int = 5
    n_negatives: int = 5
    min_percent: int = 80
    max_percent: int = 100

    def __post_init__(self):
        if min(self.n_positives, self.n_negatives) < 1:
            raise ValueError("ask for at least one positive and one negative")

    def window(self, score_col: str) -> Column:
        """Return the inclusive integer score bounds for a positive's negatives."""

        def build_bound_sql(round_fn: str, percent: int) -> str:
            scaled_sql = (
                f"{round_fn}(CAST({score_col} AS decimal(19)) * {percent} * 0.01)"
            )
            return f"bigint(greatest(least({scaled_sql}, {INT64_INFO.max}), {INT64_INFO.min}))"

        return expr(
            f"struct({build_bound_sql('ceil', self.min_percent)} AS low, {build_bound_sql('floor', self.max_percent)} AS high)"
        )


def _search_tile(
    anchors: pa.Table, shard: pa.Table, k: int, same_label: bool
) -> pa.Table:
    if not len(anchors) or not len(shard):
        return HITS_SCHEMA.empty_table()
    anchors, shard = anchors.sort_by("vec_id"), shard.sort_by("vec_id")
    n_dims = max(
        pc.max(pc.list_value_length(table["vector"])).as_py()
        for table in (anchors, shard)
    )
    window_lists = anchors["windows"].combine_chunks()
    window_counts = np.diff(list_offsets(window_lists))
    # Pad with empty windows so that every anchor has the same number.
    windows = np.tile(
        [INT64_INFO.max, INT64_INFO.min], (len(anchors), window_counts.max(), 1)
    )
    windows[np.arange(window_counts.max()) < window_counts[:, None]] = np.column_stack(
        window_lists.flatten().flatten()
    )
    hits = top_k_in_windows(
        Vectors.of(anchors, n_dims), Vectors.of(shard, n_dims), windows, k, same_label
    )
    return pa.table(list(hits.T), HITS_SCHEMA)


def assign_anchor_blocks(anchors: DataFrame, block_size: int) -> tuple[DataFrame, int]:
    """Split anchors into balanced blocks of at most ``block_size``; return them with ``block``, and the block count.

    Anchors are sorted by the positions of their largest and smallest components, which similar vectors usually share.
    """
    positions_sql = ", ".join(
        f"array_position(vector, array_{agg}(vector))" for agg in ("max", "min")
    )
    with_direction_df = anchors.withColumn("direction", expr(f"array({positions_sql})"))
    numbered_df, n_anchors = with_ordinal(
        with_direction_df, ["direction", "label", "vec_id"], "block"
    )
    n_blocks = max(math.ceil(n_anchors / block_size), 1)
    block = expr(f"block * {n_blocks} DIV {max(n_anchors, 1)}")
    return numbered_df.withColumn("block", block).drop("direction"), n_blocks


def _assign_pools(
    anchors: DataFrame,
    rows: DataFrame,
    by_label: bool,
    anchor_block: int,
    shard_rows: int,
) -> tuple[DataFrame, DataFrame, float]:
    """Assign anchors to a ``block`` and candidates to a ``shard``, and return both with the number of tiles.

    Both sides also get the ``pool`` within which they are compared, and its size in ``blocks`` and ``shards``.
    """

    def assign_hash_bucket(df: DataFrame, bucket_col: str) -> DataFrame:
        return df.withColumn(
            bucket_col, expr(f"pmod(xxhash64(vec_id), ceil({bucket_col}s))")
        )

    if not by_label:
        (anchors, blocks), shards = (
            assign_anchor_blocks(anchors, anchor_block),
            rows.count() // shard_rows + 1,
        )
        pool_columns = {"pool": lit(0), "blocks": lit(blocks), "shards": lit(shards)}
        return (
            anchors.withColumns(pool_columns),
            assign_hash_bucket(rows.withColumns(pool_columns), "shard"),
            blocks * shards,
        )
    blocks = anchors.groupBy("label").agg((count("*") / anchor_block).alias("blocks"))
    shards = rows.groupBy("label").agg((count("*") / shard_rows).alias("shards"))
    pools_df = broadcast_if_small(
        checkpoint(blocks.join(shards, "label").withColumn("pool", col("label")))
    )
    n_tiles = pools_df.selectExpr("coalesce(sum(ceil(blocks) * shards), 0)").first()[0]
    return (
        assign_hash_bucket(anchors.join(pools_df, "label"), "block"),
        assign_hash_bucket(rows.join(pools_df, "label"), "shard"),
        n_tiles,
    )


def _search(
    anchors: DataFrame,
    rows: DataFrame,
    k: int,
    same_label: bool,
    anchor_block: int,
    shard_rows: int,
) -> DataFrame:
    """Return the top ``k`` hits by score in each of the anchors' ``windows``, as ``HITS_SCHEMA`` plus ``rank``."""
    anchors, rows, n_tiles = _assign_pools(
        anchors, rows, same_label, anchor_block, shard_rows
    )
    n_tasks = min(max(math.ceil(2 * n_tiles), get_parallelism(rows)), MAX_TASKS)

    def group_by_tile(df: DataFrame, bucket_col: str, other_bucket_col: str):
        replicated_df = df.selectExpr(
            "* EXCEPT (pool, blocks, shards)",
            f"pool AS {bucket_col}_pool",
            f"explode(sequence(0L, ceil({other_bucket_col}s) - 1)) AS {other_bucket_col}",
        )
        tile_keys = f"{bucket_col}_pool", "block", "shard"
        return replicated_df.repartition(n_tasks, *tile_keys).groupBy(*tile_keys)

    tiles = group_by_tile(anchors, "block", "shard").cogroup(
        group_by_tile(rows, "shard", "block")
    )
    hits = tiles.applyInArrow(
        lambda block, shard: _search_tile(block, shard, k, same_label),
        from_arrow_schema(HITS_SCHEMA),
    )
    return top_per_group(hits, ["anchor_id", "window"], [desc("score"), "vec_id"], k)


def mine_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    rule: MiningConfig = MiningConfig(),
    anchor_block: int = ANCHOR_BLOCK_SIZE,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Mine hard negatives for the rows of ``vectors`` that satisfy ``is_anchor``.

    ``vectors`` must have ``vec_id``, an integer ``label`` and an integer ``vector``; other columns are ignored.
    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    A score is the exact inner product with the anchor. Positives are the top-scoring other rows with the anchor's
    label. Their negatives are the top-scoring rows with other labels inside the score window set by ``rule``, ranked
    from 1. Ties are broken by the smaller id. A positive with no negatives produces no rows, as does an empty input.

    Rows with a null id, label, vector or vector component are dropped. Rows are deduplicated by id, keeping the first
    when ordered by label and vector. Vectors may have any length, with shorter ones zero-padded, and scores are
    clamped to the bigint range.
    """
    typed_df = vectors.selectExpr(
        "bigint(vec_id) AS vec_id",
        "bigint(label) AS label",
        "CAST(vector AS array<bigint>) AS vector",
    )
    valid_df = typed_df.dropna().where("forall(vector, x -> x IS NOT NULL)")
    deduplicated_df = valid_df.groupBy("vec_id").agg(
        F.min(struct("label", "vector")).alias("row")
    )
    candidates = write_scratch(deduplicated_df.select("vec_id", "row.*"))
    anchors = write_scratch(candidates.where(is_anchor))
    search = partial(_search, anchor_block=anchor_block, shard_rows=shard_rows)

    unbounded_windows = array(
        struct(
            lit(int(INT64_INFO.min)).alias("low"),
            lit(int(INT64_INFO.max)).alias("high"),
        )
    )
    positive_hits = search(
        anchors.withColumn("windows", unbounded_windows),
        candidates,
        rule.n_positives,
        same_label=True,
    )
    positives = write_scratch(
        positive_hits.selectExpr(
            "anchor_id",
            "rank - 1 AS window",
            "vec_id AS positive_id",
            "score AS positive_score",
        )
    )
    sorted_windows = sort_array(
        collect_list(struct("window", rule.window("positive_score").alias("bounds")))
    )
    windows_df = positives.groupBy(col("anchor_id").alias("vec_id")).agg(
        sorted_windows.bounds.alias("windows")
    )
    negatives = search(
        anchors.join(windows_df, "vec_id"),
        candidates,
        rule.n_negatives,
        same_label=False,
    )
    return negatives.join(positives, ["anchor_id", "window"]).selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )
