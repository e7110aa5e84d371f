"""Quarantine and count invalid input lines so they can be inspected and are never silently dropped."""

import logging

from pyspark.sql import DataFrame

from shelfwing.sources import formats

logger = logging.getLogger(__name__)


def get_rejects_path(output: str) -> str:
    """Return the path for the rejected lines of a job that writes to ``output``."""
    return f"{output.rstrip('/')}.rejected"


def log_rejects(count: int, description: str, path: str) -> None:
    """Log a warning with the number of rejected records, if any."""
    if count:
        logger.warning("set aside %d %s in %s", count, description, path)


def write_rejects(
    rejects_df: DataFrame, description: str, path: str, overwrite: bool = False
) -> int:
    """Write rejected lines as Parquet, then log and return their count.

    Each row counts as one line, or as ``n_copies`` duplicate lines if that column is present.
    """
    formats.save(rejects_df, path, "snappy", overwrite)
    count_expr = (
        "coalesce(sum(n_copies), 0)" if "n_copies" in rejects_df.columns else "count(*)"
    )
    count = (
        formats.load(rejects_df.sparkSession, path, "snappy", rejects_df.schema)
        .selectExpr(count_expr)
        .first()[0]
    )
    log_rejects(count, description, path)
    return count
