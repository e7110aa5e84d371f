"""Context-tree weighting over bytes (Willems, Shtarkov and Tjalkens, 1995).

Each byte is coded as eight binary decisions. Each decision has a tree whose nodes at depth d correspond to
the d preceding bytes. A node gives half its weight to its own Krichevsky-Trofimov (KT) estimate and half to
the product of its children, which mixes all depths. The estimates depend only on counts, so training reduces
to counting n-grams: a byte and its context, packed into one integer with the oldest byte least significant.

The subtrees under each two-byte context, the *branches*, are independent and are weighted in parallel. A
branch has at most ``256 ** (depth - 1)`` n-grams regardless of corpus size. Only the top of the tree above
them (``crown``), at most 65,280 nodes, is collected to the driver.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import shiftright

from shelfwing.llm.batches import flat_bytes, list_array, align_batches_to_groups

DEPTH = 4
BRANCH_DEPTH = 2
MAX_DEPTH = 6

# Prepended to each text as its initial context and appended as its end marker. Never occurs in valid UTF-8.
BOUNDARY = b"\xff"


def extract_byte_ngrams(texts: pa.Array, depth: int) -> pa.ListArray:
    """Return the packed n-gram for each byte of each text, including the end marker."""
    data, offsets = flat_bytes(
        pc.binary_join_element_wise(
            BOUNDARY * depth, texts.cast(pa.binary()), BOUNDARY, b""
        )
    )
    windows = np.ndarray(
        len(data), "<i8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    in_bounds = np.ones(len(data), bool)
    in_bounds[(offsets[1:, None] - np.arange(1, depth + 1)).ravel()] = False
    ngrams = windows[in_bounds]
    ngrams &= 256 ** (depth + 1) - 1
    return list_array(ngrams, offsets - depth * np.arange(len(offsets)))


def _log_gamma(values: np.ndarray) -> np.ndarray:
    unique_values, inverse = np.unique(values, return_inverse=True)
    return np.array([math.lgamma(value) for value in unique_values.tolist()])[inverse]


@dataclass
class _Level:
    """The tree nodes at one depth. Each key packs a leading 1 bit, the byte's preceding bits, and the context."""

    keys: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_children: np.ndarray | None = None

    def __post_init__(self):
        total = self.zeros + self.ones
        log_kt = (
            _log_gamma(self.zeros + 0.5)
            + _log_gamma(self.ones + 0.5)
            - _log_gamma(total + 1)
            - math.log(math.pi)
        )
        log_sum = np.logaddexp(
            log_kt, log_kt if self.log_children is None else self.log_children
        )
        self.log_weighted = log_sum - math.log(2)
        self.own_share = np.exp(log_kt - log_sum)
        self.estimates = (np.stack([self.zeros, self.ones]) + 0.5) / (total + 1)

    def parents(self) -> tuple["_Level", np.ndarray]:
        """Return the parent level and the index of each node's parent in it."""
        keys, parent_indices = np.unique(self.keys >> 8, return_inverse=True)
        sums = (
            np.bincount(parent_indices, values)
            for values in (self.zeros, self.ones, self.log_weighted)
        )
        return _Level(keys, *sums), parent_indices

    def mix(
        self, node_indices: np.ndarray, bits: np.ndarray, child_probs: np.ndarray
    ) -> np.ndarray:
        """Return the probability of ``bits`` at the given nodes, mixing their own estimates with ``child_probs``."""
        return child_probs + self.own_share[node_indices] * (
            self.estimates[bits, node_indices] - child_probs
        )


def _compute_branch_weights(
    batch: pa.RecordBatch, depth: int
) -> Iterator[tuple[_Level, np.ndarray, np.ndarray, np.ndarray]]:
    """For each of the eight decisions, yield the branch roots and each n-gram's root index, bit and probability."""
    ngrams = batch["token"].to_numpy()
    counts = batch["n"].to_numpy()
    prefixed_bytes = ngrams >> 8 * depth | 256
    contexts = ngrams & 256**depth - 1
    for shift in range(8):
        bits = prefixed_bytes >> shift & 1
        keys, node_indices = np.unique(
            (prefixed_bytes >> shift + 1) << 8 * depth | contexts, return_inverse=True
        )
        level = _Level(
            keys,
            np.bincount(node_indices, counts * (1 - bits)),
            np.bincount(node_indices, counts * bits),
        )
        probs = level.estimates[bits, node_indices]
        for _ in range(depth - BRANCH_DEPTH):
            level, parent_indices = level.parents()
            node_indices = parent_indices[node_indices]
            probs = level.mix(node_indices, bits, probs)
        yield level, node_indices, bits, probs


def _compute_branch_roots(
    batches: Iterator[pa.RecordBatch], depth: int
) -> Iterator[pa.RecordBatch]:
    for batch in align_batches_to_groups(batches, ["branch"]):
        for roots, *_ in _compute_branch_weights(batch, depth):
            columns = {
                "zeros": roots.zeros,
                "ones": roots.ones,
                "log_weighted": roots.log_weighted,
            }
            yield pa.record_batch({"parent": roots.keys >> 8} | columns)


def _compute_code_lengths(
    batches: Iterator[pa.RecordBatch], depth: int, crown: pa.Table
) -> Iterator[pa.RecordBatch]:
    sums = np.zeros((3, 256**BRANCH_DEPTH))
    sums[:, crown["parent"].to_numpy()] = [
        column.to_numpy() for column in crown.columns[1:]
    ]
    lower_level = _Level(np.arange(sums.shape[1]), *sums)
    top_level, _ = lower_level.parents()
    for batch in align_batches_to_groups(batches, ["branch"]):
        code_lengths = np.zeros(len(batch))
        for roots, root_indices, bits, probs in _compute_branch_weights(batch, depth):
            keys = roots.keys[root_indices]
            code_lengths -= np.log2(
                top_level.mix(keys >> 16, bits, lower_level.mix(keys >> 8, bits, probs))
            )
        yield pa.record_batch(
            {
                "token": batch["token"],
                "n_all": batch["n_all"],
                "code_bits": code_lengths,
            }
        )


def compute_ngram_code_lengths(counts: DataFrame, depth: int) -> DataFrame:
    """Compute ``code_bits`` for each n-gram in ``counts``, using context trees built from the training counts ``n``."""
    branch_key = shiftright("token", 8 * (depth - BRANCH_DEPTH)).bitwiseAND(
        256**BRANCH_DEPTH - 1
    )
    branches_df = (
        counts.withColumn("branch", branch_key)
        .repartition("branch")
        .sortWithinPartitions("branch")
    )
    roots_df = branches_df.mapInArrow(
        partial(_compute_branch_roots, depth=depth),
        "parent bigint, zeros double, ones double, log_weighted double",
    )
    crown = roots_df.groupBy("parent").sum("zeros", "ones", "log_weighted").toArrow()
    return branches_df.mapInArrow(
        partial(_compute_code_lengths, depth=depth, crown=crown),
        "token bigint, n_all bigint, code_bits double",
    )
