"""Glob patterns in Hadoop syntax: ``*``, ``?``, ``[a-z]``, ``[!a]``, ``{one,two}`` and ``\\`` to escape.

Patterns are matched segment by segment during listing, so directories that cannot contain a match are pruned
and matches do not need to be collected on the driver.
"""

import glob
import re
from dataclasses import dataclass
from fnmatch import fnmatchcase

from pyspark.sql import SparkSession

from shelfwing.sources import files

_WILDCARD_PATTERN = re.compile(r"[*?\[{\\]")
_TOKEN_PATTERN = re.compile(r"(?s)\\.|\[[!^]?.[^\]]*\]|.")


def _to_fnmatch(token: str) -> str:
    if token.startswith("\\"):
        return glob.escape(token[-1])
    return f"[!{token[2:]}" if token.startswith("[^") else token


def _expand_braces(pattern: str) -> list[str]:
    """Expand brace groups into one ``fnmatch`` pattern per combination of alternatives."""
    expansions, open_groups = [""], []
    for token in _TOKEN_PATTERN.findall(pattern):
        if token == "{":
            open_groups.append((expansions, []))
        elif token == "," and open_groups:
            open_groups[-1][1].extend(expansions)
            expansions = open_groups[-1][0]
        elif token == "}" and open_groups:
            expansions = open_groups.pop()[1] + expansions
        else:
            expansions = [prefix + _to_fnmatch(token) for prefix in expansions]
    if open_groups:
        raise ValueError(f"a brace is not closed in {pattern!r}")
    return expansions


@dataclass(frozen=True)
class PathPattern:
    """A glob that selects the files under ``root`` whose leading path segments match one of ``choices``.

    A matching directory is included recursively.
    """

    root: str
    choices: tuple[tuple[str, ...], ...] = ((),)

    @classmethod
    def under(cls, spark: SparkSession, root: str, pattern: str = "") -> "PathPattern":
        """Create a pattern relative to ``root``, which is treated as a literal path."""
        if not files.exists(spark, root):
            raise FileNotFoundError(f"{root} does not exist")
        choices = (
            tuple(filter(None, choice.split("/"))) for choice in _expand_braces(pattern)
        )
        return cls(files.qualify_path(spark, root), tuple(choices))

    @classmethod
    def parse(cls, spark: SparkSession, path: str) -> "PathPattern":
        """Parse ``path`` as a literal path if it exists, or as a glob rooted before its first wildcard segment."""
        wildcard = _WILDCARD_PATTERN.search(path)
        if wildcard is None or files.exists(spark, path):
            return cls.under(spark, path)
        root_end = path.rfind("/", 0, wildcard.start()) + 1
        return cls.under(spark, path[:root_end] or ".", path[root_end:])

    @property
    def is_literal(self) -> bool:
        """Whether the pattern matches the root itself, and therefore everything under it."""
        return () in self.choices

    def admits(self, relative_path: str, is_folder: bool) -> bool:
        """Return whether a root-relative path is a matching file or a directory that may contain one."""
        segments = relative_path.split("/")[1:]
        return any(
            (is_folder or len(segments) >= len(choice))
            and all(map(fnmatchcase, segments, choice))
            for choice in self.choices
        )
