"""Removes runs of lines that duplicate an earlier run, detected by winnowing over line hashes.

A *run* is at least ``min_lines`` consecutive lines, or fewer lines totalling at least ``min_chars`` characters.
The shortest run starting at each line is a window, and its minimum line hash is a fingerprint, so two copies
of any run are guaranteed to share a fingerprint (Schleimer, Wilkerson and Aiken, 2003). Only repeated
fingerprints are expanded, in both directions, and identical expansions are matched with a group-by. The cost
is therefore linear rather than quadratic in the number of documents sharing a passage, and a match is found
even if its fingerprint first occurs in a different context. Longer duplicates are covered by chains of matches.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_min,
    btrim,
    coalesce,
    col,
    element_at,
    explode,
    expr,
    first,
    inline,
    least,
    length,
    lit,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfwing.llm.documents import doc_key, join_on_doc_key, text_or_empty
from shelfwing.operators.skew import join_lookup_table
from shelfwing.workspace import write_scratch


@dataclass(frozen=True)
class LineDedupConfig:
    """Thresholds that define a run. With the defaults, any span of whole lines with over 50 words qualifies.

    If ``sentences`` is set, each sentence is treated as a line. Use this for texts with one paragraph per line,
    where a duplicate passage may start and end mid-line.
    """

    min_lines: int = 3
    min_chars: int = 100
    sentences: bool = False

    def split(self, text: Column) -> Column:
        """Split text into lines, or into sentences that keep their trailing space or newline."""
        return F.split(text, "(?<=[.!?] |\n)" if self.sentences else "\n")

    def join(self, lines: Column) -> Column:
        """Join lines back into text; the inverse of ``split``."""
        return array_join(lines, "" if self.sentences else "\n")

    @property
    def reach(self) -> int:
        """The maximum number of lines in a match. At least two, so a match can span the blank lines between them."""
        return max(self.min_lines, 2)

    def holds(self, lines: Column) -> Column:
        """Return whether consecutive hashed lines are long enough to form a run."""
        n_chars = aggregate(lines, lit(0), lambda acc, line: acc + line.chars)
        return (F.size(lines) >= self.min_lines) | (n_chars >= self.min_chars)


def _hash_lines(lines: Column) -> Column:
    """Return the line number (``no``), ``hash`` and length (``chars``) of each non-blank line."""
    trimmed = transform(
        lines,
        lambda line, line_no: struct(
            line_no.alias("no"), btrim(line, lit(" \t\r\n")).alias("text")
        ),
    )
    return transform(
        F.filter(trimmed, lambda line: line.text != ""),
        lambda line: struct(
            line.no.alias("no"),
            xxhash64(line.text).alias("hash"),
            length(line.text).alias("chars"),
        ),
    )


def _winnow(lines: Column, rule: LineDedupConfig) -> Column:
    """Return the fingerprint positions in the hashed lines, taking the leftmost minimum hash of each window."""

    def find_min_position(_: Column, start: Column) -> Column:
        spans = (
            F.slice(lines, start + 1, size) for size in range(1, rule.min_lines + 1)
        )
        window = coalesce(*(when(rule.holds(span), span) for span in spans))
        indexed_hashes = transform(
            window,
            lambda line, offset: struct(line.hash, (start + offset).alias("position")),
        )
        return array_min(indexed_hashes).position

    return array_distinct(array_compact(transform(lines, find_min_position)))


def _extract_fingerprints(winnowed: DataFrame, rule: LineDedupConfig) -> DataFrame:
    """Return each ``fingerprint`` with its context lines (``around``) and its offset within them (``at``)."""
    lines = col("lines")

    def build_fingerprint(position: Column) -> Column:
        offset = least(position, lit(rule.reach - 1))
        context = F.slice(lines, position - offset + 1, offset + rule.reach)
        return struct(
            lines[position].hash.alias("fingerprint"),
            context.alias("around"),
            offset.alias("at"),
        )

    return winnowed.select("doc_key", inline(transform("positions", build_fingerprint)))


def _expand_fingerprints(fingerprints: DataFrame, rule: LineDedupConfig) -> DataFrame:
    """Expand each fingerprint into all runs of up to ``rule.reach`` lines that contain it."""
    offset, run = col("at"), col("run")
    spans = [
        when(offset >= lookback, F.slice("around", offset - lookback + 1, size))
        for size in range(1, rule.reach + 1)
        for lookback in range(size)
    ]
    runs = F.filter(array_compact(array(*spans)), rule.holds)
    return fingerprints.select("doc_key", explode(runs).alias("run")).select(
        struct(run.hash.alias("hashes"), run.chars.alias("chars")).alias("content"),
        struct("doc_key", run[0].no.alias("no")).alias("start"),
        element_at(run, -1).no.alias("last_no"),
    )


def find_repeated_lines(
    documents: DataFrame, rule: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Return ``doc_key`` and the sorted, zero-based ``line_nos`` of the runs that duplicate an earlier run."""
    hashed = documents.select(
        doc_key(), _hash_lines(rule.split(text_or_empty())).alias("lines")
    )
    winnowed = write_scratch(
        hashed.withColumn("positions", _winnow(col("lines"), rule))
    )
    fingerprints = winnowed.selectExpr(
        "explode(transform(positions, at -> lines[at].hash)) AS fingerprint"
    )
    repeated = (
        fingerprints.groupBy("fingerprint")
        .count()
        .filter("count > 1")
        .select("fingerprint")
    )
    runs = _expand_fingerprints(
        join_lookup_table(
            _extract_fingerprints(winnowed, rule),
            repeated,
            ["fingerprint"],
            "left_semi",
        ),
        rule,
    )
    starts = runs.groupBy("content").agg(
        F.min("start").alias("first_start"), F.max("start").alias("last_start")
    )
    matched = join_lookup_table(
        runs, starts.filter("first_start < last_start").drop("last_start"), ["content"]
    )
    duplicates = matched.filter("start > first_start").selectExpr(
        "start.doc_key", "sequence(start.no, last_no) AS nos"
    )
    return duplicates.groupBy("doc_key").agg(
        expr("sort_array(array_distinct(flatten(collect_set(nos)))) AS line_nos")
    )


def dedup_lines(
    documents: DataFrame,
    rule: LineDedupConfig = LineDedupConfig(),
    output: str = "removed_lines",
) -> DataFrame:
    """Remove runs that duplicate an earlier run from ``text``, keeping all rows and columns of ``documents``.

    The ``output`` column lists the zero-based numbers of the removed lines, replacing any column of that name.
    Lines are split on ``\\n`` and trimmed for comparison. Blank lines are not compared, and are removed only
    from inside a duplicate run. Occurrences are ordered by ``doc_id`` (nulls first), then by line number, so the
    first occurrence of every distinct line is kept. Different texts with the same id are ordered by their hash;
    rows with the same id and text count as one document and all get the same result. A text with nothing to
    remove, including a null or empty one, is returned unchanged, and a fully duplicated text becomes empty.
    Texts are never truncated for comparison, and empty input produces empty output.
    """
    duplicate_lines = find_repeated_lines(documents, rule).withColumnRenamed(
        "line_nos", output
    )
    removed_nos = col(output)

    def drop_duplicate_lines(lines: Column) -> Column:
        return transform(
            array_except(sequence(lit(0), F.size(lines) - 1), removed_nos),
            lambda i: lines[i],
        )

    # Bind the lines to a lambda argument so the text is split once rather than once per retained line.
    deduped_text = rule.join(
        transform(array(rule.split(col("text"))), drop_duplicate_lines)[0]
    )
    return join_on_doc_key(documents.drop(output), duplicate_lines, "left").withColumns(
        {
            "text": when(removed_nos.isNull(), col("text")).otherwise(deduped_text),
            output: coalesce(removed_nos, array()),
        }
    )


def _hash_unambiguous_texts(documents: DataFrame, rule: LineDedupConfig) -> DataFrame:
    """Return ``doc_id``, ``doc_key`` and the line hashes (``lines``) for ids with exactly one distinct text."""
    hashes = transform(rule.split(text_or_empty()), lambda line: xxhash64(line))
    by_id = documents.select(doc_key(), hashes.alias("lines")).groupBy("doc_key.doc_id")
    key_ranges = by_id.agg(
        F.min("doc_key").alias("low"),
        F.max("doc_key").alias("high"),
        first("lines").alias("lines"),
    )
    return key_ranges.filter("low = high").selectExpr(
        "doc_id", "low AS doc_key", "lines"
    )


def recover_original_texts(
    documents: DataFrame,
    originals: DataFrame,
    rule: LineDedupConfig = LineDedupConfig(),
) -> DataFrame:
    """Return the ``doc_key`` (as ``owner``) and the original ``text`` of each document that had lines removed.

    A document qualifies if the text with its id in ``originals`` differs but contains all of its lines. Null ids,
    and ids with multiple distinct texts in either input, have no known original. Lines are compared by hash only.
    """
    current = _hash_unambiguous_texts(documents, rule).toDF("doc_id", "owner", "kept")
    joined = _hash_unambiguous_texts(originals, rule).join(
        current.hint("merge"), "doc_id"
    )
    shortened = joined.filter(
        "owner != doc_key AND size(array_except(kept, lines)) = 0"
    ).select("doc_key", "owner")
    return join_on_doc_key(
        originals.select("doc_id", "text"), shortened, "inner"
    ).select("owner", "text")
