"""Conversion of term vectors to slices of the book-by-word weight matrix, and sharded sums over those slices."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CELLS_PER_SLICE = 1_000_000
VALUES_PER_SHARD = 131_072

SHARD_SCHEMA = "shard int, payload binary"


def iter_weight_slices(
    batches: Iterable[pa.RecordBatch], words: pa.Array
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield book names and their dense weights (one column per word) in slices of bounded size."""
    rows_per_slice = max(CELLS_PER_SLICE // max(len(words), 1), 1)
    for batch in batches:
        for start in range(0, batch.num_rows, rows_per_slice):
            books = batch.slice(start, rows_per_slice)
            entries = books["terms"].flatten()
            book_idx = np.repeat(
                np.arange(books.num_rows), books["terms"].value_lengths().to_numpy()
            )
            word_idx = pc.index_in(entries.field("word"), words).to_numpy()
            weights = np.zeros((books.num_rows, len(words)))
            weights[book_idx, word_idx] = (
                entries.field("n").to_numpy() / books["length"].to_numpy()[book_idx]
            )
            yield books["book"], weights


def _build_shard_batch(shard_id: int, values: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"shard": pa.array([shard_id], pa.int32()), "payload": [values.tobytes()]}
    )


def sum_into_shards(matrices: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Sum one task's matrices and split the result into shards that can be aggregated in parallel."""
    total = sum(matrices)
    if isinstance(total, np.ndarray):
        flat = total.ravel()
        for shard_id, start in enumerate(range(0, len(flat), VALUES_PER_SHARD)):
            yield _build_shard_batch(shard_id, flat[start : start + VALUES_PER_SHARD])


def add_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate the partial sums from all tasks for a single shard."""
    total = 0
    for batch in batches:
        shard_id = batch["shard"][0].as_py()
        total = total + sum(
            np.frombuffer(payload.as_buffer()) for payload in batch["payload"]
        )
    yield _build_shard_batch(shard_id, total)


def assemble_shards(shards: pa.Table, shape: tuple[int, int]) -> np.ndarray:
    """Reassemble the shards into a matrix, summing those with the same shard id."""
    flat = np.zeros(shape[0] * shape[1])
    for shard_id, payload in zip(shards["shard"].to_pylist(), shards["payload"]):
        flat[
            shard_id * VALUES_PER_SHARD : (shard_id + 1) * VALUES_PER_SHARD
        ] += np.frombuffer(payload.as_buffer())
    return flat.reshape(shape)
