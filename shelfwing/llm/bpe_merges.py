"""Vectorized BPE merges, applied to many words at once by iterating over a flat NumPy array of symbols."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from shelfwing.llm.batches import sizes_to_offsets, concat_ranges, find_run_starts

NO_MERGE = np.iinfo(np.int32).max


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _drop_overlaps(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each consecutive run, so that only the left pair in ``aaa`` is merged."""
    indices = np.arange(len(positions))
    run_starts = find_run_starts(positions - indices)
    return positions[
        (indices - np.repeat(run_starts, np.diff(run_starts, append=len(positions))))
        % 2
        == 0
    ]


@dataclass(frozen=True)
class MergeTable:
    """Lookup table of BPE merges.

    ``keys`` holds the packed token id pairs in sorted order, ``ranks`` the rank of each pair, and ``products``
    the merged token ids indexed by rank.
    """

    keys: np.ndarray
    ranks: np.ndarray
    products: np.ndarray

    @classmethod
    def of(cls, merges: Sequence[tuple[int, int, int]]) -> "MergeTable":
        """Build a table from ``(left, right, merged)`` token ids given in rank order."""
        left, right, merged_ids = np.array(merges, np.int32).reshape(-1, 3).T
        keys = _pair_keys(left, right)
        order = np.argsort(keys)
        # Append a sentinel key larger than any pair so that binary searches stay in bounds.
        ranks = np.append(order, NO_MERGE).astype(np.int32)
        return cls(np.append(keys[order], np.iinfo(np.int64).max), ranks, merged_ids)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = _pair_keys(left, right)
        indices = np.searchsorted(self.keys, pair_keys)
        return np.where(self.keys[indices] == pair_keys, self.ranks[indices], NO_MERGE)

    def merge(
        self, symbols: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges until none remain, and return the flattened token ids and their offsets.

        ``sizes`` gives the number of symbols in each word, and no word may be empty. Each iteration merges
        all occurrences of each word's lowest-ranked pair. Ranks are recomputed only for pairs adjacent to a
        new symbol, and fully merged words are removed from the array.
        """
        output_starts = sizes_to_offsets(sizes)[:-1]
        n_ids = np.zeros_like(sizes)
        ids = np.empty_like(symbols)
        active_words = np.arange(len(sizes))
        # ranks[i] is the rank of the pair formed by symbols i and i + 1.
        ranks = self._ranks(symbols, np.roll(symbols, -1))
        while len(active_words):
            offsets = sizes_to_offsets(sizes)
            ranks[offsets[1:] - 1] = NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            is_done = min_ranks == NO_MERGE
            is_active = np.repeat(~is_done, sizes)
            ids[concat_ranges(output_starts[active_words[is_done]], sizes[is_done])] = (
                symbols[~is_active]
            )
            n_ids[active_words[is_done]] = sizes[is_done]

            positions = _drop_overlaps(
                np.flatnonzero((ranks == np.repeat(min_ranks, sizes)) & is_active)
            )
            word_indices = np.searchsorted(offsets, positions, side="right") - 1
            new_positions = (
                positions
                - np.arange(len(positions))
                - sizes_to_offsets(sizes * is_done)[word_indices]
            )
            merged_ids = self.products[ranks[positions]]
            is_active[positions + 1] = False
            symbols = symbols[is_active]
            ranks = ranks[is_active]
            active_words = active_words[~is_done]
            sizes = (sizes - np.bincount(word_indices, minlength=len(sizes)))[~is_done]
            symbols[new_positions] = merged_ids
            ranks[new_positions - 1] = self._ranks(
                symbols[new_positions - 1], merged_ids
            )
            ranks[new_positions] = self._ranks(
                merged_ids, symbols.take(new_positions + 1, mode="clip")
            )
        return ids[concat_ranges(output_starts, n_ids)], sizes_to_offsets(n_ids)
