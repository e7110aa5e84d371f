"""Detect and collapse periodic runs (consecutively repeated word sequences) of any period.

A *run* is a maximal span in which words one ``period`` apart are equal. Adjacent suffixes in the suffix array are
merged in descending order of longest common prefix (LCP), as in Kruskal's algorithm, and each component keeps its
positions sorted. When two positions become adjacent and their distance is at most their LCP, they span one period
of a run. That period is minimal, because otherwise a position between them would have been merged earlier.
"""

import math
from bisect import bisect, insort
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from shelfwing.llm.batches import (
    Batches,
    coverage_mask,
    flat_bytes,
    list_array,
    list_offsets,
    map_text_batches,
    sizes_to_offsets,
    iter_text_chunks,
)
from shelfwing.llm.documents import doc_id, valid_utf8_text
from shelfwing.llm.suffixes import find_repeated_positions, build_suffix_array

RUNS_TYPE = "array<struct<start: bigint, length: bigint, period: bigint>>"

# Texts are suffix-sorted together in chunks that fit in the CPU cache.
CHUNK_BYTES = 512 * 1024
POSITIONS_PER_PAGE = 1024

_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


@dataclass(frozen=True)
class PeriodicRunConfig:
    """Detection thresholds: a run needs at least ``min_words`` words and ``min_repeats`` full periods."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self):
        if self.min_repeats < 2:
            raise ValueError("a run repeats its period at least twice")

    @property
    def min_match(self) -> int:
        """The minimum LCP between the start of a run and the position one period later."""
        return max(
            math.ceil(self.min_words * (self.min_repeats - 1) / self.min_repeats),
            self.min_repeats - 1,
        )


class _PagedSortedSet:
    """A sorted set stored in pages, so that inserting into a large set shifts few elements."""

    __slots__ = ("pages", "bounds", "size")

    def __init__(self, position: int):
        self.pages = [[position]]
        self.bounds = []
        self.size = 1

    def add(self, position: int) -> tuple[float, float]:
        """Insert a position and return its predecessor and successor, using -inf or inf if there is none."""
        page_idx = bisect(self.bounds, position)
        page = self.pages[page_idx]
        insert_idx = bisect(page, position)
        predecessor = page[insert_idx - 1] if insert_idx else -math.inf
        if insert_idx < len(page):
            successor = page[insert_idx]
        else:
            successor = (
                self.bounds[page_idx] if page_idx < len(self.bounds) else math.inf
            )
        page.insert(insert_idx, position)
        self.size += 1
        if len(page) == 2 * POSITIONS_PER_PAGE:
            self.pages[page_idx : page_idx + 1] = (
                page[:POSITIONS_PER_PAGE],
                page[POSITIONS_PER_PAGE:],
            )
            insort(self.bounds, page[POSITIONS_PER_PAGE])
        return predecessor, successor


def _find_run_seeds(
    suffix_array: np.ndarray, lcp: np.ndarray, min_match: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(first position, distance, LCP)`` for position pairs that become adjacent with distance <= LCP."""
    edges = np.flatnonzero(lcp >= min_match)
    edges = edges[np.argsort(-lcp[edges], kind="stable")]
    # Each component is a suffix array range that is only accessed at its endpoints, so the union-find lookup is O(1).
    starts = suffix_array.tolist()
    other_end = list(range(len(suffix_array)))
    components = {}
    for edge, match_len in zip(edges.tolist(), lcp[edges].tolist()):
        first, last = other_end[edge], other_end[edge + 1]
        larger = components.pop(first, None) or _PagedSortedSet(starts[edge])
        smaller = components.pop(edge + 1, None) or _PagedSortedSet(starts[edge + 1])
        if larger.size < smaller.size:
            larger, smaller = smaller, larger
        to_merge = [-math.inf, *chain.from_iterable(smaller.pages), math.inf]
        for prev_position, position, next_position in zip(
            to_merge, to_merge[1:], to_merge[2:]
        ):
            predecessor, successor = larger.add(position)
            if predecessor > prev_position and position - predecessor <= match_len:
                yield predecessor, position - predecessor, match_len
            if successor < next_position and successor - position <= match_len:
                yield position, successor - position, match_len
        other_end[first], other_end[last], components[first] = last, first, larger


def _find_runs(symbols: np.ndarray, rule: PeriodicRunConfig) -> np.ndarray:
    """Return each run's start, length and period, sorted by start and then period. Texts must not share symbols."""
    positions = find_repeated_positions(symbols, rule.min_match)
    # Suffix-sort only the repeated spans, terminating each with a unique sentinel.
    ends = np.append(np.flatnonzero(np.diff(positions) > 1) + 1, len(positions))
    repeated = np.insert(symbols[positions], ends, -1 - np.arange(len(ends)))
    positions = np.insert(positions, ends, -1)
    seeds = chain.from_iterable(
        _find_run_seeds(*build_suffix_array(repeated), rule.min_match)
    )
    start, period, match_len = np.fromiter(seeds, np.int64).reshape(-1, 3).T
    is_start = repeated[start - 1] != repeated[start + period - 1]
    is_long_enough = match_len + period >= np.maximum(
        rule.min_words, rule.min_repeats * period
    )
    runs = np.column_stack([positions[start], match_len + period, period])[
        is_start & is_long_enough
    ]
    return runs[np.lexsort([runs[:, 2], runs[:, 0]])]


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words, per-text offsets and each word's text index."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    offsets = sizes_to_offsets(is_word)[list_offsets(tokens)]
    return (
        tokens.flatten().filter(is_word),
        offsets,
        np.repeat(np.arange(len(texts)), np.diff(offsets)),
    )


def _find_runs_and_keep_mask(
    words: pa.Array, text_ids: np.ndarray, rule: PeriodicRunConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts, lengths and periods of all runs, and a mask that drops each run after its first period."""
    runs = _find_runs(
        text_ids << 32 | words.dictionary_encode().indices.to_numpy(), rule
    ).T
    starts, lengths, periods = runs
    return runs, ~coverage_mask(starts + periods, starts + lengths, len(words))


def _remove_words(texts: pa.Array, word_indices: np.ndarray) -> pa.Array:
    """Remove the given words and the whitespace before each.

    ``word_indices`` count words across all texts and must not include the first word of any text.
    """
    data, offsets = flat_bytes(texts)
    is_space = _IS_SPACE[data]
    is_boundary = np.append(is_space, True)
    is_boundary[offsets] = True
    word_ends = np.flatnonzero(~is_space & is_boundary[1:]) + 1
    keep_mask = ~coverage_mask(
        word_ends[word_indices - 1], word_ends[word_indices], len(data)
    )
    buffers = pa.py_buffer(sizes_to_offsets(keep_mask)[offsets]), pa.py_buffer(
        data[keep_mask]
    )
    return pa.LargeStringArray.from_buffers(len(texts), *buffers).cast(texts.type)


def _cut(batches: Batches, rule: PeriodicRunConfig) -> Batches:
    for batch in filter(len, batches):
        cleaned = []
        for chunk in iter_text_chunks(
            [pa.record_batch({"text": batch["text"].fill_null("")})], limit=CHUNK_BYTES
        ):
            words, _, text_ids = _split_words(chunk["text"])
            _, keep_mask = _find_runs_and_keep_mask(words, text_ids, rule)
            cleaned.append(
                chunk["text"]
                if keep_mask.all()
                else _remove_words(chunk["text"], np.flatnonzero(~keep_mask))
            )
        texts = pc.if_else(
            batch["text"].is_null(), batch["text"], pa.concat_arrays(cleaned)
        )
        yield batch.set_column(
            batch.schema.get_field_index("text"), batch.schema.field("text"), texts
        )


def _collapse_batches(batches: Batches, rule: PeriodicRunConfig) -> Batches:
    for chunk in iter_text_chunks(batches, limit=CHUNK_BYTES):
        words, offsets, text_ids = _split_words(chunk["text"])
        (starts, lengths, periods), keep_mask = _find_runs_and_keep_mask(
            words, text_ids, rule
        )
        runs = pa.record_batch(
            {
                "start": starts - offsets[text_ids[starts]],
                "length": lengths,
                "period": periods,
            }
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_words": np.diff(offsets),
                "n_dropped": np.diff(sizes_to_offsets(~keep_mask)[offsets]),
                "runs": list_array(
                    runs.to_struct_array(), np.searchsorted(starts, offsets)
                ),
                "collapsed": pc.binary_join(
                    list_array(
                        words.filter(keep_mask), sizes_to_offsets(keep_mask)[offsets]
                    ),
                    " ",
                ),
            }
        )


def collapse_runs(
    documents: DataFrame, rule: PeriodicRunConfig = PeriodicRunConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_dropped``, ``runs`` and ``collapsed`` for each row, without a shuffle.

    Words are split on ASCII whitespace and compared exactly. ``runs`` lists each run's ``start`` (a zero-based word
    index), ``length`` and minimal ``period``, sorted by start and then period. Runs may overlap or nest. A word is
    dropped if it falls after the first period of any run, and ``collapsed`` joins the rest with single spaces.

    Null and empty texts have no words or runs. Each text is searched in full regardless of length, in roughly
    O(n log^2 n) time. Duplicate rows each produce a result, ids may be null, other columns are ignored, and empty
    input produces empty output.
    """
    schema = f"doc_id bigint, n_words bigint, n_dropped bigint, runs {RUNS_TYPE}, collapsed string"
    return map_text_batches(
        documents.select(doc_id(), valid_utf8_text()),
        partial(_collapse_batches, rule=rule),
        schema,
    )


def remove_periodic_runs(
    documents: DataFrame, rule: PeriodicRunConfig = PeriodicRunConfig()
) -> DataFrame:
    """Remove the words that ``collapse_runs`` drops from ``text``, preserving all rows and columns.

    Each word is removed along with its preceding whitespace. All other whitespace is preserved, so downstream steps
    still see the lines and paragraphs. Null texts, empty texts and texts without runs are unchanged, except that
    invalid UTF-8 bytes become U+FFFD. Texts may be any length, duplicate rows are preserved, and empty input
    produces empty output. No shuffle is required.
    """
    valid_df = documents.withColumn("text", make_valid_utf8("text"))
    # Rename the other columns before passing them to Python, since Spark parses a dot as nested field access.
    renamed_df = valid_df.toDF(
        *(
            name if name == "text" else f"column{i}"
            for i, name in enumerate(valid_df.columns)
        )
    )
    return map_text_batches(
        renamed_df, partial(_cut, rule=rule), renamed_df.schema
    ).toDF(*documents.columns)
