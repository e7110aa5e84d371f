"""Gap-weighted subsequence kernel for sentences (Lodhi, Saunders, Shawe-Taylor et al., 2002).

A string's feature vector sums its subsequences, each weighted by a decay factor per skipped character, spaces
included. The kernel is the dot product of two such vectors. Only subsequences that occur in a landmark contribute to
a sentence's kernel with the landmarks, so these are stored in a trie that is traversed from all positions at once.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from shelfwing.llm.sentences import Sentences


@dataclass(frozen=True)
class SubsequenceKernel:
    """A sum of kernels, one per value in ``decays``, over subsequences of the given ``lengths``.

    A decay of 0 matches only exact spellings, which lets a model learn how much gap tolerance each landmark needs.
    A subsequence's weight is multiplied by ``growth`` per character, and it may skip at most ``max_gap`` characters.
    """

    lengths: tuple[int, ...] = (6, 7)
    decays: tuple[float, ...] = (0.0, 0.6)
    growth: float = 3.0
    max_gap: int = 3

    def subsequences(self, string: str) -> Iterator[tuple[str, int]]:
        """Yield each subsequence of a short string with the number of characters it skips."""
        for length in self.lengths:
            for positions in combinations(range(len(string)), length):
                if (gap := positions[-1] - positions[0] + 1 - length) <= self.max_gap:
                    yield "".join(string[i] for i in positions), gap


class Landmarks:
    """Short, L2-normalized reference strings that all sentences are compared with. Each gives one column per decay."""

    def __init__(
        self, strings: Sequence[str], kernel: SubsequenceKernel = SubsequenceKernel()
    ):
        self.strings, self.kernel = tuple(strings), kernel
        entries = [
            (i, *occurrence)
            for i, string in enumerate(strings)
            for occurrence in kernel.subsequences(string)
        ]
        pattern_ids = {
            pattern: i
            for i, pattern in enumerate(sorted({entry[1] for entry in entries}))
        }
        self._build_trie(pattern_ids)

        gap_weights = np.power.outer(kernel.decays, np.arange(kernel.max_gap + 1))
        length_weights = kernel.growth ** np.fromiter(
            map(len, pattern_ids), int, len(pattern_ids)
        )
        vectors = np.zeros((len(kernel.decays), len(strings), len(pattern_ids)))
        for i, pattern, gap in entries:
            vectors[:, i, pattern_ids[pattern]] += (
                gap_weights[:, gap] * length_weights[pattern_ids[pattern]]
            )
        norms = np.linalg.norm(vectors, axis=2, keepdims=True)
        self._vectors = vectors / norms
        self._match_weights = (
            gap_weights[:, None]
            * length_weights[:, None]
            / kernel.growth ** max(kernel.lengths)
        )

    def __len__(self) -> int:
        return len(self.strings) * len(self.kernel.decays)

    def _build_trie(self, pattern_ids: dict[str, int]) -> None:
        """Build the trie. Node 0 is the dead state, node 1 is the root, and symbol 0 is any character in no landmark."""
        alphabet = sorted({ord(char) for pattern in pattern_ids for char in pattern})
        self._symbols = np.zeros(max(alphabet, default=0) + 2, np.int32)
        self._symbols[alphabet] = np.arange(len(alphabet)) + 1
        prefixes = sorted(
            {
                "",
                *(
                    pattern[: i + 1]
                    for pattern in pattern_ids
                    for i in range(len(pattern))
                ),
            }
        )
        node_ids = {prefix: i for i, prefix in enumerate(prefixes, 1)}
        self._children = np.zeros((len(node_ids) + 1, len(alphabet) + 1), np.int32)
        for prefix in prefixes[1:]:
            self._children[node_ids[prefix[:-1]], self._symbols[ord(prefix[-1])]] = (
                node_ids[prefix]
            )
        self._patterns = np.array(
            [-1, *(pattern_ids.get(prefix, -1) for prefix in prefixes)]
        )

    def matches(self, sentences: Sentences) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence index and match id (pattern and gap) of every subsequence shared with a landmark."""
        n_gaps, (_, n_symbols) = self.kernel.max_gap + 1, self._children.shape
        symbols = self._symbols.take(sentences.codes, mode="clip")
        # Active trie traversals as (start positions, current nodes), indexed by the number of characters skipped so far.
        frontier, results = [
            (np.arange(len(symbols)), self._children[1].take(symbols))
        ], []
        symbols = np.pad(symbols, (0, max(self.kernel.lengths) + n_gaps))
        for length in range(2, max(self.kernel.lengths) + 1):
            starts, rows = (np.concatenate(arrays) for arrays in zip(*frontier))
            group_ends, rows, frontier = (
                np.cumsum([len(nodes) for _, nodes in frontier]),
                rows * n_symbols,
                [],
            )
            for gap in range(n_gaps):
                eligible = slice(group_ends[min(gap, len(group_ends) - 1)])
                span = length + gap - 1
                nodes = self._children.take(
                    rows[eligible] + symbols[span:].take(starts[eligible])
                )
                active = np.flatnonzero(nodes != 0)
                frontier.append((starts.take(active), nodes.take(active)))
                if length in self.kernel.lengths:
                    match_starts = frontier[-1][0]
                    pattern_ids = self._patterns[frontier[-1][1]]
                    sentence_ids = (
                        sentences.bounds.searchsorted(match_starts, "right") - 1
                    )
                    is_match = (pattern_ids >= 0) & (
                        match_starts + span <= sentences.bounds[sentence_ids + 1]
                    )
                    results.append(
                        (sentence_ids[is_match], pattern_ids[is_match] * n_gaps + gap)
                    )
        return tuple(np.concatenate(arrays) for arrays in zip(*results))

    def with_wider_gaps(self, match_ids: np.ndarray) -> np.ndarray:
        """Increase each match's gap by one character, dropping matches that would exceed ``max_gap``."""
        return (
            match_ids[match_ids % (self.kernel.max_gap + 1) < self.kernel.max_gap] + 1
        )

    def match_values(self, weights: np.ndarray) -> np.ndarray:
        """Return each match id's contribution to a sentence's kernel row times ``weights`` (a vector or matrix)."""
        by_decay = weights.reshape(
            len(self.kernel.decays), len(self.strings), *weights.shape[1:]
        )
        by_pattern = np.einsum("dlp,dl...->dp...", self._vectors, by_decay)
        values = np.einsum("dpg,dp...->pg...", self._match_weights, by_pattern)
        return values.reshape(values.shape[0] * values.shape[1], *weights.shape[1:])

    def whitening(self) -> np.ndarray:
        """Return the Nyström map, which projects kernel rows to vectors whose dot products approximate the kernel."""
        gram = np.einsum(
            "dlp,de,emp->dlem",
            self._vectors,
            np.eye(len(self._vectors)),
            self._vectors,
            optimize=True,
        )
        eigenvalues, eigenvectors = np.linalg.eigh(gram.reshape(len(self), len(self)))
        above_tolerance = eigenvalues > 1e-6
        return eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
