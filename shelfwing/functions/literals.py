r"""Text serialization of vocabularies, indexes and scores: one Python-style tuple per line.

::

    (u'cat', 3)
    (u'cat', {u'a.txt': 0.4, u'caf\xe9.txt': 2.5E-5})
    (u'the', {u'a.txt': 0.2})  # part 2 of 3
    (u'a.txt:b.txt', 0.1)

Lines are parsed with regular expressions and are never evaluated.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    conv,
    decode,
    forall,
    format_string,
    get,
    left,
    length,
    lit,
    lpad,
    ltrim,
    map_from_arrays,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    right,
    rtrim,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_element_at,
    try_reflect,
    unhex,
    upper,
    when,
)

# Java regexes for the components of a line. Possessive quantifiers avoid stack overflows on long lines.
_ESCAPE = r"\\(?:x\p{XDigit}{2}|u\p{XDigit}{4}|U00(?:0\p{XDigit}|10)\p{XDigit}{4}|N\{[-\p{Alnum} ]++\}|[^xuUN])"
_STRING = rf"""[uU]?(?:'(?:[^'\\\r\n]++|{_ESCAPE})*+'|"(?:[^"\\\r\n]++|{_ESCAPE})*+")"""
_NUMBER = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_ENTRY = rf"{_STRING}\s*+:\s*+{_NUMBER}"
_TUPLE_PREFIX = rf"\A\s*+\(\s*+({_STRING})\s*+,\s*+"
_TUPLE_SUFFIX = r"\s*+,?\s*+\)\s*+"
_PART_MARKER = r" part (\d{1,9}) of (\d{1,9})\z"
INDEX_LINE_PATTERN = rf"{_TUPLE_PREFIX}\{{\s*+(?:{_ENTRY}\s*+(?:,\s*+|(?=\}})))*+\}}{_TUPLE_SUFFIX}(?:#{_PART_MARKER}|\z)"
SCORE_LINE_PATTERN = rf"{_TUPLE_PREFIX}({_NUMBER}|NaN){_TUPLE_SUFFIX}\z"

_SURROGATE_PAIR = r"\\u[dD][89abAB]\p{XDigit}{2}\\u[dD][c-fC-F]\p{XDigit}{2}"
_SEGMENT = rf"[^\\]+|{_SURROGATE_PAIR}|\\[0-7]{{1,3}}|{_ESCAPE}"
_IDEOGRAPH_CODE = r"(?<=\ACJK UNIFIED IDEOGRAPH-)\p{XDigit}{4,5}\z"
_PLAIN_RUN = r"[\p{Print}&&[^'\\]]++"
_ESCAPED_COLON = r"\x3a"

# Single-character escape sequences and their decoded values.
SHORT_ESCAPES = {
    r"\\": "\\",
    r"\'": "'",
    r"\"": '"',
    r"\a": "\a",
    r"\b": "\b",
    r"\f": "\f",
    r"\n": "\n",
    r"\r": "\r",
    r"\t": "\t",
    r"\v": "\v",
}


def _escape_segment(piece: Column) -> Column:
    """Escape a single special character, or return a run of plain text unchanged."""
    code_point = F.ascii(piece)
    return (
        when(piece.isin("\\", "'"), concat(lit("\\"), piece))
        .when(code_point.between(0x20, 0x7E), piece)
        .when(code_point <= 0xFF, format_string(r"\x%02x", code_point))
        .when(code_point <= 0xFFFF, format_string(r"\u%04x", code_point))
        .otherwise(format_string(r"\U%08x", code_point))
    )


def _lookup_named_code_point(piece: Column) -> Column:
    """Return the hex code point of a named Unicode escape, or null if the name is unknown."""
    name = upper(substr(piece, lit(4), length(piece) - 4))
    code_point = try_reflect(lit("java.lang.Character"), lit("codePointOf"), name)
    return coalesce(
        F.hex(code_point.cast("int")), regexp_substr(name, lit(_IDEOGRAPH_CODE))
    )


def _unescape_segment(piece: Column) -> Column:
    """Decode one escape sequence. Plain text and unknown escapes are returned unchanged."""
    is_octal = piece.rlike(r"\A\\[0-7]")
    digits = regexp_replace(piece, r"\\[xuU]?", "")
    converted_hex = when(is_octal, conv(digits, 8, 16)).when(
        piece.startswith(r"\N"), _lookup_named_code_point(piece)
    )
    hex_code = lpad(converted_hex.otherwise(digits), 8, "0")
    escape_map = map_from_arrays(
        lit(list(SHORT_ESCAPES)), lit(list(SHORT_ESCAPES.values()))
    )
    return (
        when(
            ~piece.rlike(r"\A\\[0-7xuUN]"),
            coalesce(try_element_at(escape_map, piece), piece),
        )
        .when(piece.rlike(_SURROGATE_PAIR), decode(unhex(hex_code), "UTF-16BE"))
        .when(hex_code.rlike(r"(?i)\A0000d[89a-f]"), lit("\ufffd"))
        # Prepend a byte order mark to set the endianness and allow U+FEFF itself to be decoded.
        .otherwise(decode(unhex(concat(lit("0000FEFF"), hex_code)), "UTF-32"))
    )


def escape(text: Column) -> Column:
    """Escape text to printable ASCII for use in a single-quoted literal."""
    segments = regexp_extract_all(text, lit(f"(?s){_PLAIN_RUN}|."), 0)
    return when(text.rlike(rf"\A{_PLAIN_RUN}\z"), text).otherwise(
        array_join(transform(segments, _escape_segment), "")
    )


def quote(text: Column) -> Column:
    """Format text as a ``u'...'`` string literal."""
    return concat(lit("u'"), escape(text), lit("'"))


def unquote(literal: Column) -> Column:
    """Decode a single- or double-quoted string literal with an optional ``u`` prefix."""
    quoted = ltrim(literal, lit("uU"))
    body = substr(quoted, lit(2), length(quoted) - 2)
    segments = regexp_extract_all(body, lit(_SEGMENT), 0)
    decoded = array_join(transform(segments, _unescape_segment), "")
    return when(literal.contains("\\"), decoded).otherwise(body)


def number(value: Column) -> Column:
    """Format a double with round-trip precision. Infinity has no literal, so it is written as ``1e999``."""
    return replace(value.cast("string"), lit("Infinity"), lit("1e999"))


def format_pair_line(name: Column, value: Column) -> Column:
    """Format a ``(u'name', value)`` line."""
    return concat(lit("("), quote(name), lit(", "), value.cast("string"), lit(")"))


def format_score_line(book_a: Column, book_b: Column, score: Column) -> Column:
    """Format a ``(u'a:b', score)`` line. Colons in ``book_a`` are escaped, so the first unescaped one is the separator."""
    escaped_book_a = replace(escape(book_a), lit(":"), lit(_ESCAPED_COLON))
    return concat(
        lit("(u'"),
        escaped_book_a,
        lit(":"),
        escape(book_b),
        lit("', "),
        number(score),
        lit(")"),
    )


def format_index_line(word: Column, postings: Column) -> Column:
    """Format the index line for a word and its ``(book, weight)`` postings."""
    entries = transform(
        postings,
        lambda posting: concat(quote(posting.book), lit(": "), number(posting.weight)),
    )
    return format_pair_line(word, concat(lit("{"), array_join(entries, ", "), lit("}")))


def format_part_marker(part: Column, n_parts: Column) -> Column:
    """Format the trailing comment for a list split across lines; empty for a single-part list."""
    return when(
        n_parts > 1, format_string("  # part %d of %d", part, n_parts)
    ).otherwise("")


def parse_part_marker(line: Column) -> tuple[Column, Column]:
    """Return the one-based part number and the total part count of a well-formed index line."""
    comment = substring_index(right(line, lit(40)), "#", -1)
    return tuple(
        coalesce(regexp_extract(comment, _PART_MARKER, group).try_cast("int"), lit(1))
        for group in (1, 2)
    )


def is_index_line(line: Column) -> Column:
    """Return whether the line is a well-formed index line whose named Unicode escapes are all valid."""
    escapes = regexp_extract_all(line, lit(_ESCAPE), 0)
    has_valid_names = forall(
        escapes,
        lambda piece: ~piece.startswith(r"\N")
        | _lookup_named_code_point(piece).isNotNull(),
    )
    return line.rlike(INDEX_LINE_PATTERN) & (~line.contains(r"\N") | has_valid_names)


def extract_key_literal(line: Column) -> Column:
    """Extract the raw key literal of a well-formed line: an index line's word or a score line's pair."""
    return regexp_extract(line, _TUPLE_PREFIX, 1)


def extract_key_text(line: Column) -> Column:
    """Return the decoded result of ``extract_key_literal``."""
    return unquote(extract_key_literal(line))


def find_pair_separator(label: Column) -> Column:
    """Return the one-based position of the separator in a decoded pair literal, or null if it is the first colon."""
    first_book = unquote(concat(substring_index(label, ":", 1), lit("'")))
    return when(label.contains(_ESCAPED_COLON), length(first_book) + 1)


def parse_index_entries(line: Column) -> Column:
    """Parse the ``(book, weight)`` entries of a well-formed index line, without filtering or deduplication."""

    def parse_entry(entry: Column) -> Column:
        weight = substring_index(entry, ":", -1)
        book_literal = rtrim(
            left(entry, length(entry) - length(weight)), lit(": \t\n\v\f\r")
        )
        return struct(
            unquote(book_literal).alias("book"),
            weight.try_cast("double").alias("weight"),
        )

    # Anchor each match to the end of the previous one, so text inside a book name is never parsed as an entry.
    entry_pattern = rf"(?:{_TUPLE_PREFIX}\{{|\G\s*+,)\s*+({_ENTRY})"
    return transform(regexp_extract_all(line, lit(entry_pattern), 2), parse_entry)


def parse_score(line: Column) -> Column:
    """Parse the score from a score line; return null if the line is malformed."""
    return regexp_extract(line, SCORE_LINE_PATTERN, 2).try_cast("double")


def parse_vocabulary_word(line: Column) -> Column:
    """Return the raw text between the first two single quotes, or null if there are fewer than two."""
    parts = split(line, "'", 3)
    return when(size(parts) == 3, get(parts, 1))
