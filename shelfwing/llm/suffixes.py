"""Suffix array construction for the repeated parts of a batch of texts, given as one array of word ids."""

import numpy as np

from shelfwing.llm.batches import coverage_mask

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_repeated_positions(symbols: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return the positions covered by a repeated n-gram. Hash collisions can only cause false positives."""
    codes = symbols.astype(np.uint64)
    n_ngrams = max(len(symbols) - ngram_size + 1, 0)
    hashes = np.zeros(n_ngrams, np.uint64)
    for offset in range(ngram_size):
        hashes = (
            hashes ^ hashes >> 29 ^ codes[offset : offset + n_ngrams]
        ) * _HASH_MULTIPLIER
    # Pack the position into the low bits of each hash, so a plain sort can replace an argsort.
    position_bits = n_ngrams.bit_length()
    keys = np.sort(
        hashes >> position_bits << position_bits | np.arange(n_ngrams, dtype=np.uint64)
    )
    duplicates = np.flatnonzero(keys[1:] >> position_bits == keys[:-1] >> position_bits)
    starts = (
        keys[np.concatenate([duplicates, duplicates + 1])] & 2**position_bits - 1
    ).astype(np.int64)
    return np.flatnonzero(coverage_mask(starts, starts + ngram_size, len(symbols)))


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the longest common prefix (LCP) length of each suffix with the next.

    The last symbol must be unique. Uses prefix doubling until all ranks are distinct (Manber and Myers, 1993),
    then computes the LCP lengths bit by bit from the ranks of the shorter prefixes.
    """
    size = len(symbols)
    ranks_by_level = []
    keys = symbols
    while True:
        unique_keys, ranks = np.unique(keys, return_inverse=True)
        if len(unique_keys) == size:
            break
        prefix_length = 1 << len(ranks_by_level)
        ranks_by_level.append(ranks.astype(np.int32))
        keys = ranks * (size + 1)
        keys[:-prefix_length] += ranks[prefix_length:] + 1
    suffix_array = np.argsort(ranks)
    lcp = np.zeros(size - 1, np.int64)
    for level, ranks in reversed(list(enumerate(ranks_by_level))):
        lcp[ranks[suffix_array[:-1] + lcp] == ranks[suffix_array[1:] + lcp]] += (
            1 << level
        )
    return suffix_array, lcp
