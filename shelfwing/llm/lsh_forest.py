"""Word shingling, MinHash signatures and LSH forest search within one tile of documents.

Each tree in the forest is a trie of signatures, stored as a sorted array (Bawa, Condie and Ganesan, 2005). In each
tree, two sets with Jaccard similarity s share a prefix of length d with probability ``s ** d``.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from shelfwing.llm.batches import list_offsets, find_run_starts

SHINGLES_PER_BATCH = 1024
COLUMNS_PER_BATCH = 2048

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _update_hash(state: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Mix ``values`` into the state of an order-dependent hash."""
    state = (state ^ values) * _HASH_MULTIPLIER
    return state ^ state >> 29


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles.

    Texts are split on whitespace and lowercased. A text with fewer than ``width`` words produces one shingle,
    and a text with no words produces none.
    """
    word_lists = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(texts))
    words = word_lists.flatten().dictionary_encode()
    offsets = list_offsets(word_lists)
    vocab = (
        pc.utf8_lower(words.dictionary).cast(pa.binary()).to_numpy(zero_copy_only=False)
    )
    hashes = np.where(vocab == b"", 0, pd.util.hash_array(vocab, categorize=False))[
        words.indices.to_numpy()
    ]
    sizes = np.where(
        hashes[offsets[:-1]] == 0, 0, np.maximum(np.diff(offsets) - width + 1, 1)
    )
    # Zero-pad each text so that a short text still fills one shingle.
    padded = np.insert(hashes, np.repeat(offsets[1:], width), 0)
    shingles = np.zeros(max(len(padded) - width, 0), np.uint64)
    for shift in range(width):
        shingles = _update_hash(shingles, padded[shift : shift + len(shingles)])
    starts = offsets[:-1] + width * np.arange(len(sizes))
    sorted_shingles = (
        np.sort(shingles[start : start + size])
        for start, size in zip(starts.tolist(), sizes.tolist())
    )
    return [values[find_run_starts(values)] for values in sorted_shingles]


def compute_intersection_sizes(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the exact intersection size of every left/right pair of sets.

    When ``right is left``, the diagonal (each set paired with itself) is not meaningful.
    """
    sets = left if right is left else [*left, *right]
    values = np.concatenate(sets)
    order = np.argsort(values)
    set_ids = np.repeat(np.arange(len(sets)), [len(values) for values in sets])[order]
    starts = find_run_starts(values[order])
    right_start = len(sets) - len(right)
    sizes = np.diff(starts, append=len(set_ids))
    in_both = (np.minimum.reduceat(set_ids, starts) < len(left)) & (
        np.maximum.reduceat(set_ids, starts) >= right_start
    )
    is_shared = in_both & (sizes > 1)
    set_ids = set_ids[np.repeat(is_shared, sizes)]
    columns = np.repeat(np.arange(is_shared.sum()), sizes[is_shared])
    counts = np.zeros((len(left), len(right)))
    for batch_start in range(0, is_shared.sum(), COLUMNS_PER_BATCH):
        batch = slice(
            *np.searchsorted(columns, [batch_start, batch_start + COLUMNS_PER_BATCH])
        )
        incidence = np.zeros(
            (len(sets), columns[batch][-1] - batch_start + 1), np.float32
        )
        incidence[set_ids[batch], columns[batch] - batch_start] = 1
        counts += incidence[: len(left)] @ incidence[right_start:].T
    return counts


@dataclass(frozen=True)
class LSHForest:
    """LSH forest for Jaccard similarity search over ``width``-word shingles.

    A pair exactly at ``threshold`` is found with probability at least ``recall``, and more similar pairs with higher
    probability. The defaults search prefix lengths from 8 down to 5, giving a false negative rate of about 3e-6
    at similarity 0.8 and below 1e-8 at 0.85.
    """

    width: int = 5
    threshold: float = 0.8
    recall: float = 0.99999
    n_trees: int = 32
    depth: int = 8

    def __post_init__(self):
        if (
            self.width < 1
            or not 0 < self.threshold <= 1
            or self.recall_at(1) < self.recall
        ):
            raise ValueError(
                "a forest needs a positive width, a threshold in (0, 1] and enough trees for its recall"
            )

    def recall_at(self, prefix_len: int) -> float:
        """Return the probability that a pair at the threshold shares a prefix of this length in at least one tree."""
        return 1 - (1 - self.threshold**prefix_len) ** self.n_trees

    def prefixes(self) -> Iterator[int]:
        """Yield prefix lengths from the full depth down to the first that meets the target recall."""
        for prefix_len in range(self.depth, 0, -1):
            yield prefix_len
            if self.recall_at(prefix_len) >= self.recall:
                return

    def labels(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return MinHash signatures with shape ``(n_sets, n_trees, depth)``.

        Each tree and level uses its own permutation and keeps 16 bits of the set's minimum hash.
        """
        seeds = np.arange(1, self.n_trees * self.depth + 1, dtype=np.uint64)
        multipliers = (
            _update_hash(_update_hash(seeds, _HASH_MULTIPLIER), _HASH_MULTIPLIER) | 1
        ).astype(np.uint32)
        min_hashes = np.full((len(sets), len(multipliers)), 2**32 - 1, np.uint32)
        for row, shingles in zip(min_hashes, sets):
            odd_hashes = (shingles | 1).astype(np.uint32)[:, None]
            for start in range(0, len(odd_hashes), SHINGLES_PER_BATCH):
                np.minimum(
                    row,
                    (odd_hashes[start : start + SHINGLES_PER_BATCH] * multipliers).min(
                        axis=0
                    ),
                    out=row,
                )
        return (
            (min_hashes >> 1)
            .astype(np.uint16)
            .reshape(len(sets), self.n_trees, self.depth)
        )

    def subtrees(self, signatures: np.ndarray) -> np.ndarray:
        """Return bucket keys with shape ``(n_sets, n_trees)``.

        Each key hashes the shortest searched prefix, so all of a set's candidates in that tree share its key.
        """
        keys = np.arange(self.n_trees, dtype=np.uint64) << 16
        for level in range(min(self.prefixes())):
            keys = _update_hash(keys, signatures[:, :, level])
        return keys.view(np.int64)

    def candidates(self, signatures: np.ndarray, pair_mask: np.ndarray) -> np.ndarray:
        """Return a mask of the pairs in ``pair_mask`` that collide in at least one trie.

        Rows correspond to the leading signatures and columns to the trailing ones. The prefix is shortened until
        every pair has matched or the target recall is met.
        """
        n_left, n_right = pair_mask.shape
        tries = np.ascontiguousarray(signatures.swapaxes(0, 1))
        order = np.argsort(
            tries.view(f"S{tries.itemsize * self.depth}")[:, :, 0], axis=1
        )
        tries = np.take_along_axis(tries, order[:, :, None], axis=1)
        lcp = np.logical_and.accumulate(tries[:, 1:] == tries[:, :-1], axis=2).sum(
            axis=2
        )
        unmatched = pair_mask.copy()
        node_ids = np.zeros(order.shape, np.int32)
        for prefix_len in self.prefixes():
            np.put_along_axis(
                node_ids, order[:, 1:], np.cumsum(lcp < prefix_len, axis=1), axis=1
            )
            for tree_node_ids in node_ids:
                unmatched &= tree_node_ids[:n_left, None] != tree_node_ids[-n_right:]
            if not unmatched.any():
                break
        return pair_mask & ~unmatched

    def links(
        self, sets: Sequence[np.ndarray], n_left: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return both indices and the exact Jaccard similarity of a tile's candidate pairs that meet the threshold.

        The first ``n_left`` sets are compared with the remaining sets, or with each other if none remain.
        """
        left = sets[:n_left]
        right = sets[n_left:] or left
        pair_mask = np.ones((len(left), len(right)), bool)
        i, j = np.nonzero(
            self.candidates(
                self.labels(sets), np.triu(pair_mask, 1) if right is left else pair_mask
            )
        )
        intersection_sizes = compute_intersection_sizes(left, right)[i, j]
        sizes = np.array([len(shingles) for shingles in sets])
        j = j + len(sets) - len(right)
        similarity = intersection_sizes / (sizes[i] + sizes[j] - intersection_sizes)
        is_match = similarity >= self.threshold
        return i[is_match], j[is_match], similarity[is_match]
