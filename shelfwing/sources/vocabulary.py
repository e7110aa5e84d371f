"""I/O for stop word lists and for vocabulary files, which have lines such as ``(u'cat', 3)``."""

import logging
from collections.abc import Iterable

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count

from shelfwing.functions import literals
from shelfwing.sources import formats
from shelfwing.sources.lines import read_lines
from shelfwing.sources.tables import MAX_STOP_WORDS
from shelfwing.workspace import BROADCAST_THRESHOLD_BYTES, collect_values

logger = logging.getLogger(__name__)

# Memory overhead per broadcast word, in addition to its text.
BYTES_PER_ENTRY = 64


def _add_word_column(lines: DataFrame) -> DataFrame:
    return lines.withColumn("word", literals.parse_vocabulary_word(col("line_text")))


def get_distinct_words(lines: DataFrame) -> DataFrame:
    """Return each distinct word in numbered vocabulary lines, with its first line number and line count."""
    return (
        _add_word_column(lines)
        .filter("word IS NOT NULL")
        .groupBy("word")
        .agg(F.min("line_no").alias("first_line_no"), count("*").alias("n_lines"))
    )


def get_lines_without_word(lines: DataFrame) -> DataFrame:
    """Return the vocabulary lines from which no word can be parsed."""
    return _add_word_column(lines).filter("word IS NULL").drop("word")


def load_vocabulary(
    lines: DataFrame, broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES
) -> DataFrame:
    """Return the distinct vocabulary words for use in joins, logging a warning with the count of unparsable lines.

    The result has a broadcast hint only if the file's estimated size is at most ``broadcast_bytes``.
    """
    size_expr = f"coalesce(sum(octet_length(line_text) + {BYTES_PER_ENTRY}), 0)"
    size_bytes, n_unparsable = (
        _add_word_column(lines).selectExpr(size_expr, "count_if(word IS NULL)").first()
    )
    if n_unparsable:
        logger.warning("vocabulary lines without a word: %d", n_unparsable)
    words = get_distinct_words(lines).select("word")
    return broadcast(words) if size_bytes <= broadcast_bytes else words


def write_vocabulary(vocabulary: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write a ranked vocabulary as ``(u'word', peak)`` lines in rank order."""
    line = literals.format_pair_line(col("word"), col("peak"))
    formats.save(
        vocabulary.orderBy("rank").select(line.alias("value")), path, "text", overwrite
    )


def load_stop_words(
    spark: SparkSession, path: str | None = None, extra: Iterable[str] = ()
) -> list[str]:
    """Load stop words from ``path`` (one per line), defaulting to Spark's English list, and add ``extra``."""
    if path is None:
        base_words = StopWordsRemover.loadDefaultStopWords("english")
    else:
        stop_words_df = (
            read_lines(spark, path)
            .filter("line_text != ''")
            .select("line_text")
            .distinct()
        )
        base_words = collect_values(stop_words_df, MAX_STOP_WORDS, "stop words")
    return sorted({*base_words, *extra})
