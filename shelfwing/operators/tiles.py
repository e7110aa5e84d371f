"""Tiled computation of a book-by-book matrix.

Self-joining an index on ``word`` produces a row for every word that two books share, and sends all
pairs for a common word to one task. Instead, books are partitioned into blocks, Spark replicates each
vector to the tiles that involve its block, and each tile is one matrix product. As a result:

* task memory depends only on the block size, and common words or duplicate books cause no skew;
* each pair is fully scored in exactly one tile, so no partial sums are shuffled;
* a kernel reduces the tile within the task, for example to its top-scoring pairs;
* blocks are ordered by descending strength (L2 norm), and a vector is not sent to tiles in which it
  cannot reach the minimum score.

Replicating each vector per tile grows quadratically with the corpus. When both sides have many
blocks, the blocks are instead materialized once and read by the tasks; see ``sweeps``.

A ``placed`` DataFrame holds vectors with block assignments: each book's ``block`` ID and its
``reach``, the number of leading blocks on the other side that it must be compared with.
"""

import math
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from shelfwing.functions.slots import block_sql, slot_sql
from shelfwing.kernels.blocks import SweepFunction, tile_by_tile
from shelfwing.kernels.tile import BOTH, COLUMN, ROW, Kernel, Tile
from shelfwing.operators.ranking import bigint_array_sql, with_ordinal
from shelfwing.operators.skew import MAX_TASKS
from shelfwing.operators.sweeps import map_stripes, choose_stripe_count
from shelfwing.workspace import broadcast_if_small, checkpoint, get_parallelism

# A full tile of 2048 x 2048 doubles takes 32 MB; a kernel holds several such arrays.
BLOCK_SIZE = 2048
# When most cells are emitted, writing dominates the cost, and smaller tiles balance it better across tasks.
PAIR_OUTPUT_BLOCK_SIZE = 1024
MIN_BLOCK_SIZE = 200
# Up to this replication factor, a single shuffle is faster than materializing the blocks.
MAX_REPLICATION = 4
TILES_PER_TASK = 8
BANDS_PER_DOUBLING = 8
# Strengths above this value or below its inverse are clamped into the first and last band.
MAX_STRENGTH = 1e15

# Prevents rounding errors in strengths from pruning a pair whose score is right at its bound.
BOUND_SAFETY_FACTOR = 1 - 1e-9


def band(strength: str) -> str:
    """Return SQL that buckets a strength or weight into about 800 log-scale bands; larger values get lower bands."""
    clamped = f"least(greatest({strength}, {1 / MAX_STRENGTH}D), {MAX_STRENGTH}D)"
    return f"int(floor(-{BANDS_PER_DOUBLING} * log2({clamped})))"


def _choose_block_count_and_size(
    total: int, block_size: int, target_blocks: int
) -> tuple[int, int]:
    count = max(
        math.ceil(total / block_size), min(target_blocks, total // MIN_BLOCK_SIZE), 1
    )
    return count, max(math.ceil(total / count), 1)


class StrengthBlocks:
    """Vectors partitioned into equal-sized blocks by descending strength.

    A histogram of strength bands sets the boundaries and a hash orders books within a band, so no sort
    is needed and assignments are deterministic across task retries. To keep all cores busy on a small
    corpus, at least ``target_blocks`` blocks are created, provided they stay reasonably large.
    """

    def __init__(
        self, vectors: DataFrame, block_size: int = BLOCK_SIZE, target_blocks: int = 1
    ):
        self.vectors = vectors
        band_counts = dict(vectors.groupBy(expr(band("strength"))).count().collect())
        self._first_band = min(band_counts, default=0)
        bands = range(self._first_band, max(band_counts, default=0) + 1)
        self._starts = list(
            accumulate((band_counts.get(band_id, 0) for band_id in bands), initial=0)
        )
        self.total = self._starts[-1]
        self.count, self._size = _choose_block_count_and_size(
            self.total, block_size, target_blocks
        )

    def _stronger_than(self, band_expr: str) -> str:
        index = f"least(greatest({band_expr} - ({self._first_band}), 0), {len(self._starts) - 1})"
        return f"{bigint_array_sql(self._starts)}[{index}]"

    def reach(self, min_score: float) -> str:
        """Return SQL for the number of these blocks in which a vector can score at least ``min_score``."""
        if min_score <= 0:
            return str(self.count)
        cutoff_band = band(
            f"{min_score * BOUND_SAFETY_FACTOR!r}D / greatest(strength, 1e-300)"
        )
        return f"int(ceil({self._stronger_than(cutoff_band + ' + 1')} / {self._size}))"

    def strength_limits(self, block: int) -> tuple[float, float]:
        """Return strength bounds for blocks 0 through ``block``, for use as range filters on a sorted table."""
        last_band = self._first_band + bisect_left(
            self._starts, (block + 1) * self._size
        )
        low, high = (
            2 ** (-band_id / BANDS_PER_DOUBLING)
            for band_id in (last_band + 1, self._first_band - 1)
        )
        return low if low > 1 / MAX_STRENGTH else 0.0, (
            high if high < MAX_STRENGTH else math.inf
        )

    def placed(self, reach: str | int) -> DataFrame:
        """Return the vectors with their ``block`` and the given ``reach``."""
        start = self._stronger_than(band("strength"))
        end = self._stronger_than(band("strength") + " + 1")
        block = f"int(({start} + pmod(xxhash64(book), greatest({end} - {start}, 1))) DIV {self._size})"
        return self.vectors.selectExpr("*", f"{block} AS block", f"{reach} AS reach")


class LengthBlocks:
    """Vectors partitioned into equal-sized blocks by ascending book length. All block pairs are compared.

    A score's denominator is the product of two lengths, so equal scores tend to fall into the same tile.
    """

    def __init__(self, vectors: DataFrame, block_size: int):
        self.vectors, self.total = with_ordinal(vectors, ["length", "book"], "_place")
        self.count, self._size = _choose_block_count_and_size(
            self.total, block_size, count_blocks_for_cores(vectors)
        )

    def reach(self, min_score: float) -> str:
        """Return SQL for the total block count, since blocks cannot be pruned by length."""
        return str(self.count)

    def placed(self, reach: str | int) -> DataFrame:
        """Return the vectors with their ``block`` and the given ``reach``."""
        block = f"int(_place DIV {self._size})"
        return self.vectors.selectExpr(
            "* EXCEPT (_place)", f"{block} AS block", f"{reach} AS reach"
        )


class SlotBlocks:
    """Vectors partitioned into roughly equal blocks by at least ``min_bits`` leading bits of each book name's slot.

    A tile's pairs then belong to one directory of a table clustered by book, and follow that table's pair ordering:
    ``book_a`` is the book with the lower slot, not the one whose name sorts first.
    """

    def __init__(
        self,
        vectors: DataFrame,
        block_size: int,
        target_blocks: int = 1,
        min_bits: int = 0,
    ):
        self.vectors = vectors
        self.total = vectors.count()
        min_blocks, _ = _choose_block_count_and_size(
            self.total, block_size, target_blocks
        )
        self._bits = max((min_blocks - 1).bit_length(), min_bits)
        self.count = 2**self._bits

    def reach(self, min_score: float) -> str:
        """Return SQL for the total block count, since blocks cannot be pruned by slot."""
        return str(self.count)

    def strength_limits(self, block: int) -> tuple[float, float]:
        """Return the full strength range, since any block can contain any strength."""
        return 0.0, math.inf

    def placed(self, reach: str | int) -> DataFrame:
        """Return the vectors with their ``slot``, their ``block`` and the given ``reach``."""
        block = block_sql("book", self._bits)
        return self.vectors.selectExpr(
            "*", f"{slot_sql('book')} AS slot", f"{block} AS block", f"{reach} AS reach"
        )


# Partitions vectors into blocks, given the block size and the target block count.
BlockPartitioner = Callable[[DataFrame, int, int], StrengthBlocks | SlotBlocks]


def map_tiles(
    replicas: DataFrame,
    kernel: Kernel,
    schema: str,
    number: str,
    n_tiles: int,
    group: Sequence[str] = (),
) -> DataFrame:
    """Run ``kernel`` on vectors that have ``row_block``, ``column_block`` and ``side`` columns.

    ``number`` is a SQL expression for a tile's index within its group. It assigns tiles to tasks
    round-robin, since hash partitioning would distribute them unevenly.
    """
    fields = StructType.fromDDL(schema).names

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = Tile(pa.Table.from_batches(batches))
        if len(tile.rows) and len(tile.columns):
            yield from kernel(tile, fields)

    n_tasks = min(max(n_tiles, 1), MAX_TASKS)
    offset = f"hash({', '.join(group)})" if group else "0"
    with_task_id = replicas.selectExpr(
        "*", f"int(pmod({number} + {offset}, {n_tasks})) AS task"
    )
    tiles = with_task_id.repartitionById(n_tasks, "task").groupBy(
        "task", *group, "row_block", "column_block"
    )
    return tiles.applyInArrow(apply_kernel, schema)


def _with_partner_blocks(placed: DataFrame, first_block: int = 0) -> DataFrame:
    exploded = placed.filter(f"reach > {first_block}").selectExpr(
        "*", f"explode(sequence({first_block}, reach - 1)) AS partner"
    )
    return exploded.drop("reach", "strength")


def map_triangle(
    placed: DataFrame,
    kernel: Kernel,
    schema: str,
    n_tiles: int,
    group: Sequence[str] = (),
) -> DataFrame:
    """Run ``kernel`` over each ``group``, covering each unordered pair of books within ``reach`` exactly once."""
    replicas = _with_partner_blocks(placed).selectExpr(
        "* EXCEPT (block, partner)",
        "least(block, partner) AS row_block",
        "greatest(block, partner) AS column_block",
        f"CASE WHEN block < partner THEN {ROW} WHEN block > partner THEN {COLUMN} ELSE {BOTH} END AS side",
    )
    tile_index = "bigint(column_block) * (column_block + 1) DIV 2 + row_block"
    return map_tiles(replicas, kernel, schema, tile_index, n_tiles, group)


def map_grid(
    rows: DataFrame,
    columns: DataFrame,
    kernel: Kernel,
    schema: str,
    shape: tuple[int, int],
    group: Sequence[str] = (),
    first_column: int = 0,
) -> DataFrame:
    """Run ``kernel`` on ``rows`` against ``columns``, both with block assignments; ``shape`` gives their block counts.

    A single column block that is joined with many row blocks is materialized once instead of being replicated.
    """
    if shape[0] > MAX_REPLICATION and shape[1] == 1 and not group and not first_column:
        return map_stripes(
            rows, columns, partial(tile_by_tile, kernel=kernel), schema, shape
        )
    passthrough_cols = "* EXCEPT (block, partner)"
    left = _with_partner_blocks(rows, first_column).selectExpr(
        passthrough_cols,
        "block AS row_block",
        "partner AS column_block",
        f"{ROW} AS side",
    )
    right = _with_partner_blocks(columns.filter(f"block >= {first_column}")).selectExpr(
        passthrough_cols,
        "partner AS row_block",
        "block AS column_block",
        f"{COLUMN} AS side",
    )
    replicas = left.unionByName(right, allowMissingColumns=True)
    tile_index = f"bigint(column_block) * {shape[0]} + row_block"
    return map_tiles(
        replicas,
        kernel,
        schema,
        tile_index,
        shape[0] * (shape[1] - first_column),
        group,
    )


def map_groups(
    rows: DataFrame,
    columns: DataFrame,
    group: str,
    kernel: Kernel,
    schema: str,
    block_size: int,
) -> DataFrame:
    """Run ``kernel`` on ``rows`` against ``columns`` per ``group``, handling skew. Both inputs are read twice."""

    def count_blocks(df: DataFrame, count_col: str) -> DataFrame:
        return df.groupBy(group).agg(
            expr(f"int(ceil(count(*) / {block_size})) AS {count_col}")
        )

    shapes = checkpoint(
        count_blocks(rows, "height").join(count_blocks(columns, "width"), group)
    )
    max_height, n_tiles = shapes.selectExpr(
        "coalesce(max(height), 1)", "coalesce(sum(height * width), 1)"
    ).first()
    shapes = broadcast_if_small(shapes)

    def assign_blocks(df: DataFrame, count_col: str, reach_col: str) -> DataFrame:
        block = f"int(pmod(xxhash64(book), {count_col})) AS block"
        return df.join(shapes, group).selectExpr(
            "* EXCEPT (height, width)", block, f"{reach_col} AS reach"
        )

    left = assign_blocks(rows, "height", "width")
    right = assign_blocks(columns, "width", "height")
    return map_grid(
        left,
        right,
        kernel,
        schema,
        (max_height, math.ceil(n_tiles / max_height)),
        [group],
    )


def count_blocks_for_cores(vectors: DataFrame) -> int:
    """Return the block count that gives about one upper-triangle tile per core."""
    return math.isqrt(2 * get_parallelism(vectors))


def build_triangle_blocks(
    vectors: DataFrame, block_size: int = BLOCK_SIZE
) -> StrengthBlocks:
    """Partition vectors into blocks for ``map_pairs``."""
    return StrengthBlocks(vectors, block_size, count_blocks_for_cores(vectors))


def map_pairs(
    blocks: StrengthBlocks | LengthBlocks | SlotBlocks,
    kernel: Kernel,
    schema: str,
    min_score: float = 0,
) -> DataFrame:
    """Run ``kernel`` on the tiles covering all pairs within one corpus that can score at least ``min_score``."""
    blocked_df = blocks.placed(blocks.reach(min_score))
    shape = (blocks.count, blocks.count)
    if blocks.count <= MAX_REPLICATION:
        return map_triangle(blocked_df, kernel, schema, math.comb(blocks.count + 1, 2))
    sweep = partial(tile_by_tile, kernel=kernel, symmetric=True)
    return map_stripes(
        blocked_df,
        None,
        sweep,
        schema,
        shape,
        choose_stripe_count(blocked_df, shape, TILES_PER_TASK),
    )


def map_matches(
    rows: StrengthBlocks | SlotBlocks,
    columns: StrengthBlocks | SlotBlocks,
    kernel: Kernel,
    schema: str,
    min_score: float = 0,
    first_column: int = 0,
    sweep: SweepFunction | None = None,
) -> DataFrame:
    """Run ``kernel`` on the tiles covering all row-column pairs that can score at least ``min_score``.

    If given, ``sweep`` replaces the kernel when a task processes many blocks, to aggregate results across them.
    """
    left = rows.placed(columns.reach(min_score))
    right = columns.placed(rows.reach(min_score))
    right = right.filter(col("strength") >= min_score / rows.strength_limits(0)[1])
    shape = (rows.count, columns.count)
    if 2 * min(rows.count, columns.count - first_column) <= MAX_REPLICATION:
        return map_grid(left, right, kernel, schema, shape, first_column=first_column)
    left = left.filter(f"reach > {first_column}")
    right = right.filter(f"block >= {first_column}")
    if sweep:
        return map_stripes(left, right, sweep, schema, shape)
    n_stripes = choose_stripe_count(left, shape, TILES_PER_TASK)
    return map_stripes(
        left, right, partial(tile_by_tile, kernel=kernel), schema, shape, n_stripes
    )


def map_pairs_involving(
    target_vectors: DataFrame,
    other_vectors: DataFrame,
    kernel: Kernel,
    schema: str,
    min_score: float,
    block_size: int,
    partitioner: BlockPartitioner = StrengthBlocks,
) -> DataFrame:
    """Like ``map_pairs`` over two disjoint sets of books, but excluding pairs within ``other_vectors``."""
    rows = partitioner(target_vectors, block_size, 1)
    columns = partitioner(other_vectors, block_size, get_parallelism(other_vectors))
    return map_pairs(rows, kernel, schema, min_score).union(
        map_matches(rows, columns, kernel, schema, min_score)
    )
