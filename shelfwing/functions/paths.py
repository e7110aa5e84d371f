"""Column expressions for parsing file paths."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    left,
    length,
    lit,
    replace,
    substring_index,
    url_decode,
)


def base_name(path: Column | str) -> Column:
    """Return the last path component. Files with the same base name are treated as one book."""
    return substring_index(path, "/", -1)


def folder(path: Column | str) -> Column:
    """Return the parent directory, or an empty string if the path has no ``/``."""
    return left(path, length(path) - length(base_name(path)) - 1)


def decode_uri(uri: Column | str) -> Column:
    """Percent-decode a path reported by Spark's file readers."""
    return url_decode(replace(uri, lit("+"), lit("%2B")))
