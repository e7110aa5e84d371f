"""Splits a batch of texts into sentences, normalized to lowercase letters and single spaces."""

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfwing.llm.batches import find_run_starts

SPACE, LINE_FEED = map(ord, " \n")

# A run of at least this many letters, separated by single characters, is treated as one s p a c e d out word.
MIN_SPACED_LETTERS = 4

# Maps leetspeak characters to the letters they replace. ``!`` is substituted separately, and only before a letter.
LEET_SUBSTITUTIONS = dict(zip("013457@$", "oieastas"))

# A sentence ends at whitespace following one of these characters, and at every line feed.
SENTENCE_TERMINATORS = ".!?。"


@dataclass(frozen=True)
class Sentences:
    """The code points of a batch of texts. ``bounds`` holds the positions of the spaces that delimit sentences.

    ``offsets`` groups the sentences by text. Every text has at least one sentence.
    """

    codes: np.ndarray
    bounds: np.ndarray
    offsets: np.ndarray

    def plain_texts(self) -> list[str]:
        """Return each normalized text as a string."""
        decoded = self.codes.tobytes().decode("utf-32-le")
        text_bounds = self.bounds[self.offsets].tolist()
        return [
            decoded[start : end + 1] for start, end in zip(text_bounds, text_bounds[1:])
        ]


def _find_letter_separators(is_letter: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Return the positions of the separator characters within spaced-out words."""
    isolated_letters = (
        np.flatnonzero(is_letter[1:-1] & ~is_letter[:-2] & ~is_letter[2:]) + 1
    )
    separators = isolated_letters[:-1][np.diff(isolated_letters) == 2] + 1
    separators = separators[codes[separators] != LINE_FEED]
    run_lengths = np.diff(
        find_run_starts(separators - 2 * np.arange(len(separators))),
        append=len(separators),
    )
    return separators[np.repeat(run_lengths >= MIN_SPACED_LETTERS - 1, run_lengths)]


def split_sentences(texts: pa.Array) -> Sentences:
    """Normalize texts and split them into sentences.

    Obfuscations such as ``i.d.i.o.t`` and ``1d10t`` become ``idiot``. Any other run of non-letters becomes one space.
    """
    lowercased = pc.utf8_lower(texts)
    codes = np.frombuffer(
        "\n".join(["", *lowercased.to_pylist(), ""]).encode("utf-32-le"), np.uint32
    ).astype(np.intp)
    unique_codes = np.flatnonzero(np.bincount(codes))
    code_lookup = np.zeros(unique_codes[-1] + 1, np.uint32)
    letter_lookup = np.zeros(unique_codes[-1] + 1, bool)
    for code in unique_codes.tolist():
        letter_lookup[code] = unicodedata.category(chr(code))[0] in "LM"
        code_lookup[code] = (
            code if letter_lookup[code] else ord(LEET_SUBSTITUTIONS.get(chr(code), " "))
        )
    normalized = code_lookup[codes]
    is_letter = letter_lookup[codes]
    normalized[:-1][(codes[:-1] == ord("!")) & is_letter[1:]] = ord("i")

    spaces = np.flatnonzero(normalized == SPACE)[1:]
    dropped = np.sort(
        np.concatenate(
            [
                spaces[normalized[spaces - 1] == SPACE],
                _find_letter_separators(is_letter, codes),
            ]
        )
    )
    candidate_ends = spaces[
        np.isin(codes[spaces - 1], list(map(ord, SENTENCE_TERMINATORS)))
    ]
    sentence_ends = np.append(
        candidate_ends[codes[candidate_ends] <= SPACE],
        np.flatnonzero(codes == LINE_FEED)[1:],
    )
    text_ends = np.cumsum(pc.utf8_length(lowercased).to_numpy() + 1)
    sentence_ends, text_ends = (
        ends - dropped.searchsorted(ends, "right")
        for ends in (sentence_ends, text_ends)
    )
    inner_ends = np.setdiff1d(sentence_ends, np.append(0, text_ends))
    offsets = np.append(
        0, inner_ends.searchsorted(text_ends) + np.arange(len(texts)) + 1
    )
    return Sentences(
        np.delete(normalized, dropped),
        np.sort(np.concatenate([[0], inner_ends, text_ends])),
        offsets,
    )
