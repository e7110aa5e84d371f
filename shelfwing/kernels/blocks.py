"""Serialization of row blocks into single binary values, and iteration over the tiles formed by block pairs."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfwing.kernels.tile import BOTH, COLUMN, ROW, Kernel, Tile

# Maps a row block and an iterator of its column blocks to record batches with the given fields.
SweepFunction = Callable[
    [pa.Table, Iterator[pa.Table], Sequence[str]], Iterable[pa.RecordBatch]
]


def pack(block: pa.Table) -> pa.Table:
    """Serialize a block into one row: its ``block`` id, maximum ``reach`` and compressed Arrow IPC data (``packed``)."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, block.schema, options=options) as writer:
        writer.write_table(block.combine_chunks())
    max_reach = pa.array([pc.max(block["reach"]).as_py()], pa.int32())
    return pa.table(
        {
            "block": block["block"][:1],
            "reach": max_reach,
            "packed": [sink.getvalue().to_pybytes()],
        }
    )


def _deserialize_table(packed: pa.Scalar) -> pa.Table:
    return pa.ipc.open_stream(
        packed.as_py(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def run_sweeps(
    batches: Iterator[pa.RecordBatch], sweep: SweepFunction, fields: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Run ``sweep`` on consecutive ``(block id, row block, column block)`` records per id, deserializing lazily."""
    block_pairs = chain.from_iterable(zip(*batch.columns) for batch in batches)
    for _, group in groupby(block_pairs, lambda pair: pair[0].as_py()):
        _, rows, first_columns = next(group)
        yield from sweep(
            _deserialize_table(rows),
            map(
                _deserialize_table,
                chain([first_columns], (columns for *_, columns in group)),
            ),
            fields,
        )


def _filter_candidate_books(
    books: pa.Table, other_block: pa.Table, side: int
) -> pa.Table:
    candidates = books.filter(pc.greater(books["reach"], other_block["block"][0]))
    return candidates.append_column("side", pa.array(np.full(len(candidates), side)))


def iter_tiles(
    rows: pa.Table, blocks: Iterable[pa.Table], symmetric: bool = False
) -> Iterator[Tile]:
    """Yield the non-empty tiles of ``rows`` with each vector block. If ``symmetric``, a self-pair is a diagonal tile."""
    for columns in blocks:
        if symmetric and rows["block"][0] == columns["block"][0]:
            sides = [_filter_candidate_books(rows, rows, BOTH)]
        else:
            sides = [
                _filter_candidate_books(rows, columns, ROW),
                _filter_candidate_books(columns, rows, COLUMN),
            ]
        if all(map(len, sides)):
            yield Tile(pa.concat_tables(sides, promote_options="permissive"))


def tile_by_tile(
    rows: pa.Table,
    blocks: Iterator[pa.Table],
    fields: Sequence[str],
    kernel: Kernel,
    symmetric: bool = False,
) -> Iterator[pa.RecordBatch]:
    """Sweep by applying ``kernel`` to each tile and yielding its output batches."""
    for tile in iter_tiles(rows, blocks, symmetric):
        yield from kernel(tile, fields)
