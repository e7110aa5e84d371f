"""Block nested loop join of row blocks and column blocks, without replicating a block for each block pair.

Each block is materialized once, as a single row. A shuffle-free Cartesian join then lets a task buffer one row block
while streaming a *stripe* (a subset of the column blocks), one block at a time. The input is therefore stored on disk
once regardless of the number of block pairs, and a task can aggregate its results across its stripe.

Both inputs must have block assignments: each row has a ``block`` ID and a ``reach``, the number of leading blocks on
the other side that it must be compared with.
"""

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from shelfwing.kernels import blocks
from shelfwing.operators.skew import MAX_TASKS
from shelfwing.workspace import checkpoint, get_parallelism

MIN_STRIPES = 4


def choose_stripe_count(
    rows: DataFrame, shape: tuple[int, int], blocks_per_stripe: float = math.inf
) -> int:
    """Return a stripe count that keeps all cores busy. It grows with the data only if ``blocks_per_stripe`` is set."""
    target = max(
        MIN_STRIPES,
        math.ceil(get_parallelism(rows) / shape[0]),
        math.ceil(shape[1] / blocks_per_stripe),
    )
    return min(target, shape[1], max(MAX_TASKS // shape[0], MIN_STRIPES))


def _materialize_blocks(
    blocked_df: DataFrame, n_blocks: int, n_stripes: int = 1
) -> DataFrame:
    """Pack each block into its own partition, assigning blocks round-robin to stripes of adjacent partitions."""
    blocks_per_stripe = math.ceil(n_blocks / n_stripes)
    task_expr = f"int(block % {n_stripes} * {blocks_per_stripe} + block DIV {n_stripes}) AS task"
    partitioned = (
        blocked_df.filter("reach > 0")
        .selectExpr("*", task_expr)
        .repartitionById(n_stripes * blocks_per_stripe, "task")
    )
    return checkpoint(
        partitioned.groupBy("task", "block").applyInArrow(
            blocks.pack, "block int, reach int, packed binary"
        )
    )


def map_stripes(
    rows: DataFrame,
    columns: DataFrame | None,
    sweep: blocks.SweepFunction,
    schema: str,
    shape: tuple[int, int],
    n_stripes: int | None = None,
) -> DataFrame:
    """Run ``sweep`` on each block of ``rows`` with each stripe of ``columns``; ``shape`` gives their block counts.

    If ``columns`` is None, self-join ``rows``, pairing each block with itself and all later blocks.
    """
    n_stripes = n_stripes or choose_stripe_count(rows, shape)
    join_condition = expr("row_reach > column_block AND column_reach > row_block")
    if columns is None:
        buffered = streamed = _materialize_blocks(rows, shape[0], n_stripes)
        join_condition &= expr("row_block <= column_block")
    else:
        buffered = _materialize_blocks(rows, shape[0])
        streamed = _materialize_blocks(columns, shape[1], n_stripes)
    # Spark buffers the right side of a Cartesian join and streams the left.
    stripes = (
        streamed.toDF("column_block", "column_reach", "columns")
        .coalesce(n_stripes)
        .hint("shuffle_replicate_nl")
    )
    block_pairs = stripes.join(
        buffered.toDF("row_block", "row_reach", "rows"), join_condition
    ).select("row_block", "rows", "columns")
    return block_pairs.mapInArrow(
        partial(
            blocks.run_sweeps, sweep=sweep, fields=StructType.fromDDL(schema).names
        ),
        schema,
    )
