"""Column expressions for parsing comma-separated flight lines and classifying delays.

Lines are split on every comma. Quoting is not supported, and fields keep their case and padding.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    octet_length,
    replace,
    substring_index,
    try_divide,
    when,
)

# Record layout: zero-based field positions, field count and sentinel values.
MONTH_FIELD = 1
DELAY_FIELD = 15
ORIGIN_FIELD = 16
CAUSE_FIELDS = {
    "carrier": 24,
    "weather": 25,
    "traffic": 26,
    "security": 27,
    "aircraft": 28,
}
FULL_FIELD_COUNT = 29
HEADER_MARKER = "Year"
MISSING_VALUE = "NA"

NUMBER_PATTERN = r"\A *[+-]?\d+(\.\d+)? *\z"
MINUTES_PATTERN = r"\A\d{1,9}\z"
MONTH_PATTERN = r"\A(0?[1-9]|1[012])\z"


def truncate_after_field(line: Column, position: int) -> Column:
    """Truncate the line after the field at ``position``; lines with no later field are unchanged."""
    return substring_index(line, ",", position + 1)


def field_from_end(line: Column, offset: int = 0) -> Column:
    """Return the field ``offset`` positions before the last. For a few fields, this is cheaper than a full split."""
    return substring_index(substring_index(line, ",", -1 - offset), ",", 1)


def width(line: Column) -> Column:
    """Return the number of fields in the line."""
    return octet_length(line) - octet_length(replace(line, lit(","))) + 1


def is_header(line: Column) -> Column:
    """Return whether the line is a header row. Headers can also appear in the middle of a file."""
    return truncate_after_field(line, 0) == HEADER_MARKER


def is_truncated(line: Column) -> Column:
    """Return whether the line ends before the origin field."""
    return octet_length(truncate_after_field(line, ORIGIN_FIELD - 1)) == octet_length(
        line
    )


def is_missing(field: Column) -> Column:
    """Return whether the field is empty or marked as missing."""
    return field.isin(MISSING_VALUE, "")


def number(field: Column) -> Column:
    """Parse a plain decimal number, optionally padded with spaces; return null if invalid."""
    return when(field.rlike(NUMBER_PATTERN), field.try_cast("double"))


def parse_minutes(field: Column) -> Column:
    """Parse one to nine digits as minutes; return 0 if invalid."""
    return when(field.rlike(MINUTES_PATTERN), field.try_cast("bigint")).otherwise(0)


def parse_month(field: Column) -> Column:
    """Parse one or two digits as a month from 1 to 12; return null if invalid."""
    return when(field.rlike(MONTH_PATTERN), field.try_cast("int"))


def delayed_as_text(delay: Column) -> Column:
    """Apply the delay rule of the published reports: not missing and lexicographically greater than ``0``.

    This is correct for plain integers, but counts ``00`` as delayed and ``+5`` as on time.
    """
    return (delay != MISSING_VALUE) & (delay > "0")


def is_positive_delay(delay: Column) -> Column:
    """Return whether the delay is greater than 0. A null delay counts as not delayed."""
    return coalesce(delay > 0, lit(False))


def month_label(origin: Column | str, month: Column | str) -> Column:
    """Build the monthly report key, such as ``IAH month 7``."""
    return concat(origin, lit(" month "), month)


def percentage(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator * 100``, or null if the denominator is 0."""
    return try_divide(numerator, denominator) * 100
