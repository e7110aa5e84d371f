"""Allows or blocks URLs against a rule table of any size, using only equi-joins.

A rule is an *expression*: a host followed by a path prefix, such as ``example.org/en/1``. It matches that host and
its subdomains. Each URL is expanded into the expressions that could match it, and these are joined to the rules on a
prefix of their SHA-256 digests. The hash prefixes remain small enough to broadcast even when the rules are far too
large, so only the few URLs that pass this prefilter are compared by full digest.

A rule's path may end anywhere, not only at a slash. Host suffixes are therefore looked up first, and a path is
truncated only to the path lengths that occur in the rules for those hosts.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    conv,
    expr,
    length,
    lit,
    max_by,
    regexp_extract,
    sha2,
    struct,
    substr,
    substring,
    substring_index,
    translate,
    when,
)

from shelfwing.llm.documents import unique_column_name
from shelfwing.operators.skew import join_lookup_table
from shelfwing.workspace import broadcast_if_small, checkpoint

ALLOW, BLOCK = "allow", "block"
PREFIX_BYTES = 4

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _validate_verdict(verdict: str) -> None:
    if verdict not in (ALLOW, BLOCK):
        raise ValueError(f"a verdict is {ALLOW!r} or {BLOCK!r}, not {verdict!r}")


def extract_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host (from the first ``://`` up to ``/``) and the path (up to ``?`` or ``#``).

    Both are empty if the URL is null or has no ``://``. A port or user name is treated as part of the host.
    """
    url_or_empty = coalesce(url, lit(""))
    return _ascii_lower(
        regexp_extract(url_or_empty, _HOST_AND_PATH_PATTERN, 1)
    ), regexp_extract(url_or_empty, _HOST_AND_PATH_PATTERN, 2)


class UrlRules:
    """A rule set built once from ``rule`` and ``verdict`` rows and reusable across any number of URL tables.

    Rows containing a null and rules without a host are ignored. A verdict other than ``allow`` or ``block`` is an
    error. ``prefix_bytes`` trades prefix table size against prefilter false positives; it does not affect results.
    """

    def __init__(self, rules: DataFrame, prefix_bytes: int = PREFIX_BYTES):
        if not 1 <= prefix_bytes <= 7:
            raise ValueError("a prefix has 1 to 7 bytes")
        self._prefix_bytes = prefix_bytes
        host = substring_index("rule", "/", 1)
        parsed_rules = rules.select(
            _ascii_lower(host).alias("host"),
            substr("rule", length(host) + 1).alias("path"),
            "verdict",
        )
        self._rules = checkpoint(
            parsed_rules.filter("host != '' AND verdict IS NOT NULL").distinct()
        )
        self._most_labels, self._longest_path, invalid_verdict = self._rules.select(
            expr("coalesce(max(size(split(host, '[.]'))), 1)"),
            expr("coalesce(max(length(path)), 0)"),
            F.min(when(~col("verdict").isin(ALLOW, BLOCK), col("verdict"))),
        ).first()
        if invalid_verdict is not None:
            _validate_verdict(invalid_verdict)

    def _prefix(self, digest: Column) -> Column:
        return (
            conv(substring(digest, 1, 2 * self._prefix_bytes), 16, 10)
            .cast("bigint")
            .alias("prefix")
        )

    def _stem(self, host: Column, path: Column) -> Column:
        """Truncate a URL to its stem, the part that rules can match. URLs sharing a stem are evaluated once."""
        return struct(
            substring_index(host, ".", -self._most_labels).alias("host"),
            substring(path, 1, self._longest_path).alias("path"),
        )

    def _expressions(self, stems: DataFrame) -> DataFrame:
        """Expand each ``stem`` into the ``digest`` of every expression that could be a matching rule."""
        suffixes = stems.selectExpr(
            "stem", "explode(sequence(1, size(split(stem.host, '[.]')))) AS n_labels"
        )
        suffixes = suffixes.selectExpr(
            "stem", "substring_index(stem.host, '.', -n_labels) AS host"
        )
        host_prefix = self._prefix(sha2("host", 256))
        path_lengths = self._rules.select(
            host_prefix, length("path").alias("n_chars")
        ).distinct()
        candidates = join_lookup_table(
            suffixes.select("*", host_prefix), path_lengths, ["prefix"]
        ).filter("n_chars <= length(stem.path)")
        return candidates.selectExpr(
            "stem", "sha2(concat(host, left(stem.path, n_chars)), 256) AS digest"
        )

    def _winners(self, stems: DataFrame) -> DataFrame:
        """Return the highest-precedence rule and its verdict (``winner``) for each ``stem`` that matches a rule."""
        rules = self._rules.selectExpr(
            "concat(host, path) AS rule", "verdict", "sha2(rule, 256) AS digest"
        )
        prefix = self._prefix(col("digest"))
        expressions = self._expressions(stems).select("*", prefix)
        candidates = join_lookup_table(
            expressions, rules.select(prefix).distinct(), ["prefix"], "left_semi"
        )
        matches = candidates.join(broadcast_if_small(rules), "digest")
        precedence = struct(length("rule"), col("verdict") == BLOCK, "rule")
        return matches.groupBy("stem").agg(
            max_by(struct("rule", "verdict"), precedence).alias("winner")
        )

    def judge(
        self, pages: DataFrame, default: str = ALLOW, output: str = "judgement"
    ) -> DataFrame:
        """Add a struct column ``output`` with the ``host``, ``path``, ``rule`` and ``verdict`` of each row's ``url``.

        The longest matching rule wins; ties go to a block rule, then to the last rule in code point order. If no rule
        matches, as for null and empty URLs, the rule is null and the verdict is ``default``. URLs may be of any
        length. Duplicate rows and all other columns are preserved, and empty input gives empty output.
        """
        _validate_verdict(default)
        host, path = extract_host_and_path(col("url"))
        stem_col = unique_column_name(pages, f"{output}_stem")
        match_col = unique_column_name(pages, f"{output}_winner")
        keyed_pages = pages.withColumn(stem_col, self._stem(host, path))
        best_matches = self._winners(
            keyed_pages.select(col(stem_col).alias("stem")).distinct()
        )
        result_struct = struct(
            host.alias("host"),
            path.alias("path"),
            col(match_col).rule.alias("rule"),
            coalesce(col(match_col).verdict, lit(default)).alias("verdict"),
        )
        joined = join_lookup_table(
            keyed_pages, best_matches.toDF(stem_col, match_col), [stem_col], "left"
        )
        return joined.withColumn(output, result_struct).drop(stem_col, match_col)

    def drop_blocked(self, pages: DataFrame, default: str = ALLOW) -> DataFrame:
        """Return the rows that ``judge`` allows, without adding any columns.

        Pages are joined only to the stems whose verdict differs from the default. A broad rule that agrees with the
        default therefore does not grow the lookup table, and full pages are shuffled only if there are many overrides.
        """
        _validate_verdict(default)
        stem_col = unique_column_name(pages, "stem")
        keyed_pages = pages.withColumn(
            stem_col, self._stem(*extract_host_and_path(col("url")))
        )
        best_matches = self._winners(
            keyed_pages.select(col(stem_col).alias("stem")).distinct()
        )
        overrides = best_matches.filter(col("winner.verdict") != default).select(
            col("stem").alias(stem_col)
        )
        allowed_pages = join_lookup_table(
            keyed_pages,
            overrides,
            [stem_col],
            "left_anti" if default == ALLOW else "left_semi",
        )
        return allowed_pages.drop(stem_col)
