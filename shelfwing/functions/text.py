"""Column expressions for line splitting and tokenization.

There are two tokenization modes, and they are not interchangeable:

* ``split``: a word is a run of ASCII letters and digits, so "Don't" yields ``don`` and ``t``.
* ``strip``: text is split on whitespace and other characters are then stripped from each token,
  so "Don't" yields ``dont`` and "--" yields an empty token.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
)

# Java regexes for line breaks, split-mode words, strip-mode delimiters and stripped characters.
# In Java, \v matches U+000A to U+000D, U+0085, U+2028 and U+2029. Java matches an
# enumerated character class faster than one made of ranges.
LINE_BREAK_PATTERN = r"[\v\x1C\x1D\x1E]"
WORD = r"\p{Alnum}+"
WHITESPACE_PATTERN = r"[\t\n\x0B\f\r\x1C\x1D\x1E\x1F\x85\p{Z}]+"
STRIPPED_CHARS_PATTERN = (
    r"[^ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789| ]"
)

# The only non-ASCII letters whose lowercase form contains an ASCII letter, mapped to that letter.
LOWER_TO_ASCII = {
    "\N{KELVIN SIGN}": "k",
    "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}": "i",
}

# Java rescans the surrounding word to lowercase this letter, which is very slow for long words.
SIGMA = "\N{GREEK CAPITAL LETTER SIGMA}"


def lines(text: Column | str) -> Column:
    """Split text into lines, treating CRLF as one break. A trailing break yields an empty last element."""
    return split(replace(text, lit("\r\n"), lit("\n")), LINE_BREAK_PATTERN)


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase runs of ASCII letters and digits, preserving order."""
    for letter in (*LOWER_TO_ASCII, SIGMA):
        text = replace(text, lit(letter), lit(" "))
    return regexp_extract_all(lower(text), lit(WORD), 0)


def tokenize_and_strip(text: Column | str) -> Column:
    """Split on whitespace, lowercase, and keep only ``a-z``, ``0-9`` and ``|``; return null if there are no tokens."""
    for letter, lowercase in LOWER_TO_ASCII.items():
        text = replace(text, lit(letter), lit(lowercase))
    single_spaced = array_join(array_remove(split(text, WHITESPACE_PATTERN), ""), " ")
    return split(
        lower(
            regexp_replace(nullif(single_spaced, lit("")), STRIPPED_CHARS_PATTERN, "")
        ),
        " ",
    )


def is_in_word_list(word: Column, word_list: Iterable[str]) -> Column:
    """Return whether the word exactly matches an entry in ``word_list``."""
    return word.isin(sorted(set(word_list)))


def is_number(word: Column) -> Column:
    """Return whether the word consists only of digits. An empty string is not a number."""
    return word.rlike(r"\A\d+\z")


def is_content_word(word: Column, stop_words: Iterable[str]) -> Column:
    """Return whether the word is eligible for a vocabulary: neither a stop word nor a number."""
    return ~is_in_word_list(word, stop_words) & ~is_number(word)
