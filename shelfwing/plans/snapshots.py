"""Diff two corpus snapshots to produce the change feed for incremental index and score updates."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, isnull, lit, xxhash64

from shelfwing.sources import files, formats
from shelfwing.sources.folders import read_files, decompressed_path
from shelfwing.sources.listing import list_files
from shelfwing.sources.patterns import PathPattern
from shelfwing.sources.rejects import log_rejects
from shelfwing.workspace import checkpoint

_STATUS_EXPR = """CASE
    WHEN reason IS NOT NULL THEN 'unreadable'
    WHEN old_digest IS NULL THEN 'added'
    WHEN new_digest IS NULL THEN 'removed'
    WHEN old_digest = new_digest THEN 'unchanged'
    ELSE 'changed' END"""


@dataclass(frozen=True)
class CorpusChanges:
    """The output tables written by ``scan_changes``."""

    report: DataFrame
    updates: DataFrame


def _fingerprint_snapshot(
    listing_df: DataFrame, suffixes: Collection[str] | None, prefix: str
) -> DataFrame:
    """Return the digest, length and source file per ``file_path``, with a reason if it is unreadable or ambiguous."""
    digests_df = (
        read_files(listing_df, suffixes)
        .withColumn("file_path", decompressed_path())
        .selectExpr(
            "file_path",
            "unhex(sha2(file_text, 256)) AS digest",
            "length(file_text) AS chars",
            "inner_path",
            "reason",
        )
    )
    conflict_expr = (
        "IF(min(digest) != max(digest), 'its plain and compressed files differ', NULL)"
    )
    return digests_df.groupBy("file_path").agg(
        F.min("digest").alias(f"{prefix}_digest"),
        F.min("chars").cast("bigint").alias(f"{prefix}_chars"),
        F.min("inner_path").alias(f"{prefix}_file"),
        expr(
            f"concat('{prefix}: ', coalesce(min(reason), {conflict_expr})) AS {prefix}_reason"
        ),
    )


def _build_updates(
    report: DataFrame,
    listing_df: DataFrame,
    suffixes: Collection[str] | None,
    changed_at: datetime,
) -> DataFrame:
    upsert_paths_df = report.filter("status IN ('added', 'changed')").selectExpr(
        "new_file AS inner_path"
    )
    upserts_df = read_files(
        checkpoint(listing_df.join(upsert_paths_df, "inner_path", "left_semi")),
        suffixes,
    )
    text_expr = "coalesce(file_text, raise_error(concat(inner_path, ' changed during the scan: ', reason))) AS file_text"
    deletes_df = report.filter("status = 'removed'").selectExpr(
        "file_path", "string(NULL)"
    )
    timestamp = (
        lit(changed_at.replace(tzinfo=None).isoformat())
        .cast("timestamp_ntz")
        .alias("changed_at")
    )
    update_id = xxhash64("file_path", timestamp).alias("update_id")
    is_delete = isnull("file_text").alias("is_delete")
    changes_df = upserts_df.select(
        decompressed_path().alias("file_path"), expr(text_expr)
    ).union(deletes_df)
    return changes_df.select(update_id, "file_path", timestamp, is_delete, "file_text")


def scan_changes(
    spark: SparkSession,
    old_root: str,
    new_root: str,
    pattern: str,
    output: str,
    changed_at: datetime | None = None,
    overwrite: bool = False,
    suffixes: Collection[str] | None = None,
    skip_bookkeeping: bool = True,
) -> CorpusChanges:
    """Compare the contents of files matching ``pattern`` under two roots and write two tables under ``output``.

    ``report`` contains every ``file_path`` (root-relative, with a leading ``/`` and no compression suffix), its
    ``status`` (``added``, ``removed``, ``changed`` or ``unchanged``), and its ``old_chars`` and ``new_chars``. A file
    that cannot be read gets the status ``unreadable`` and a ``reason``, and is never treated as removed.

    ``updates`` contains the added, changed and removed files in the schema that ``IndexStore`` and ``ScoreStore``
    expect, timestamped with ``changed_at`` (default: the current UTC time). The comparison shuffles digests rather
    than file contents, and only the files in ``updates`` are read twice.
    """
    files.check_outputs_writable(spark, output, overwrite=overwrite)
    old_df, new_df = (
        list_files(spark, [PathPattern.under(spark, root, pattern)], skip_bookkeeping)
        for root in (old_root, new_root)
    )
    joined_df = _fingerprint_snapshot(old_df, suffixes, "old").join(
        _fingerprint_snapshot(new_df, suffixes, "new"), "file_path", "full"
    )
    diff_df = joined_df.withColumn(
        "reason", coalesce("new_reason", "old_reason")
    ).selectExpr(
        "file_path",
        f"{_STATUS_EXPR} AS status",
        "old_chars",
        "new_chars",
        "new_file",
        "reason",
    )
    report = formats.write_and_reload(diff_df, f"{output}/report", overwrite)
    log_rejects(
        report.filter("reason IS NOT NULL").count(),
        "unreadable files",
        f"{output}/report",
    )
    updates = _build_updates(
        report, new_df, suffixes, changed_at or datetime.now(timezone.utc)
    )
    return CorpusChanges(
        report, formats.write_and_reload(updates, f"{output}/updates", overwrite)
    )
