"""Split texts into lines and tokens, and count words.

Text DataFrames have a key column and a ``text`` column, in which null is treated as empty. Rows with
the same key are parts of one document.

Both tokenizers produce *partial counts*: rows of key, ``word`` and ``n``, whose sum per key and word
is the word's count. They are meant to be aggregated, which Spark starts map-side in the tokenizing
tasks. A text with no words emits one row with a null word and a count of 0, so that it is not dropped.
"""

import math
from collections.abc import Collection, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    col,
    count,
    explode_outer,
    expr,
    lit,
    octet_length,
    posexplode,
    size,
    transform,
    when,
)

from shelfwing.functions import text
from shelfwing.operators.skew import MAX_TASKS
from shelfwing.workspace import broadcast_if_small, checkpoint, get_parallelism

STOP_MODES = ("first_per_line", "all")

TEXT_BYTES_PER_TASK = 8 * 1024**2
MAX_DOCUMENT_BYTES = 64 * 1024**2
# A counting task holds each document's distinct words in memory twice, at about 100 bytes per short word.
COUNT_BYTES_PER_TASK = 4 * 1024**2


def _compute_document_sizes(texts: DataFrame, key: str) -> DataFrame:
    return texts.groupBy(key).agg(
        F.sum(octet_length("text")).alias("_bytes"), count("*").alias("_rows")
    )


def _choose_task_count(texts: DataFrame, n_bytes: int, bytes_per_task: int) -> int:
    return min(
        max(math.ceil(n_bytes / bytes_per_task), get_parallelism(texts)), MAX_TASKS
    )


def repartition_by_document(
    texts: DataFrame, key: str, max_bytes: int = MAX_DOCUMENT_BYTES
) -> DataFrame:
    """Repartition by document into small partitions, so that grouping by key and word neither shuffles nor spills.

    Falls back to round-robin partitioning if any multi-row document exceeds ``max_bytes``.
    ``texts`` is read twice.
    """
    sizes = _compute_document_sizes(texts, key)
    total_bytes, is_skewed = sizes.selectExpr(
        "coalesce(sum(_bytes), 0)", f"any(_rows > 1 AND _bytes > {max_bytes})"
    ).first()
    n_tasks = _choose_task_count(texts, total_bytes, TEXT_BYTES_PER_TASK)
    return texts.repartition(n_tasks) if is_skewed else texts.repartition(n_tasks, key)


def partition_for_counting(
    texts: DataFrame, key: str, bytes_per_task: int = COUNT_BYTES_PER_TASK
) -> list[DataFrame]:
    """Split the texts into one or two DataFrames with disjoint documents, each partitioned for word counting.

    The first is repartitioned by document into small partitions, so counting needs no further shuffle. Multi-row
    documents larger than ``bytes_per_task`` go into a second DataFrame, which is not repartitioned. ``texts`` is
    read twice, or four times if there are such documents.
    """
    is_large = f"_rows > 1 AND _bytes > {bytes_per_task}"
    sizes = _compute_document_sizes(texts, key)
    total_bytes, has_large = sizes.selectExpr(
        f"coalesce(sum(IF({is_large}, 0, _bytes)), 0)", f"any({is_large})"
    ).first()
    n_tasks = _choose_task_count(texts, total_bytes, bytes_per_task)
    if not has_large:
        return [texts.repartition(n_tasks, key)]
    large_keys = broadcast_if_small(
        checkpoint(sizes.filter(is_large).select(col(key).alias("_large")))
    )
    join_condition = col(key).eqNullSafe(col("_large"))
    regular_texts = texts.join(large_keys, join_condition, "left_anti")
    return [
        regular_texts.repartition(n_tasks, key),
        texts.join(large_keys, join_condition, "left_semi"),
    ]


def explode_numbered_lines(texts: DataFrame, key: str = "file_path") -> DataFrame:
    """Return one row per ``line`` with its 1-based ``line_no``. A trailing line break does not start a new line."""
    line_arrays = texts.select(key, text.lines("text").alias("lines")).withColumn(
        "n_pieces", size("lines")
    )
    lines = line_arrays.selectExpr(
        key, "n_pieces", "posexplode_outer(lines) AS (place, line)"
    )
    filtered_lines = lines.filter("line != '' OR place + 1 < n_pieces")
    return filtered_lines.selectExpr(key, "bigint(place) + 1 AS line_no", "line")


def tokenize_split(
    texts: DataFrame, stop_words: Collection[str], key: str = "file_path"
) -> DataFrame:
    """Return split tokens with line and position; ``removed`` flags each stop word's first occurrence per line."""
    lines = explode_numbered_lines(texts, key).select(
        key, "line_no", text.words("line").alias("words")
    )
    line_stop_words = F.filter(
        array_distinct("words"), lambda word: text.is_in_word_list(word, stop_words)
    )
    with_stop_positions = lines.withColumn(
        "firsts", transform(line_stop_words, lambda word: array_position("words", word))
    )
    tokens = with_stop_positions.selectExpr(
        key, "line_no", "firsts", "posexplode_outer(words) AS (place, word)"
    )
    return tokens.filter("word IS NOT NULL").selectExpr(
        key,
        "line_no",
        "bigint(place) + 1 AS pos",
        "word",
        "array_contains(firsts, bigint(place) + 1) AS removed",
    )


def tokenize_strip(texts: DataFrame, key: str = "file_path") -> DataFrame:
    """Return each strip token's ``word``, which may be empty, with its 1-based ``pos`` in the text."""
    tokens = texts.select(
        key, posexplode(text.tokenize_and_strip("text")).alias("place", "word")
    )
    return tokens.selectExpr(key, "bigint(place) + 1 AS pos", "word")


def count_split_tokens(
    texts: DataFrame,
    stop_words: Collection[str] = (),
    key: str = "book",
    stop_mode: str = "first_per_line",
) -> DataFrame:
    """Return partial counts of split tokens after stop word removal.

    By default only the first occurrence of each stop word per line is removed, as all stored indexes
    assume. ``stop_mode="all"`` removes every occurrence.
    """
    if stop_mode not in STOP_MODES:
        raise ValueError(f"stop_mode must be one of {STOP_MODES}")
    is_stop_word = text.is_in_word_list(col("word"), stop_words)
    if stop_mode == "all" or not stop_words:
        words = texts.select(key, explode_outer(text.words("text")).alias("word"))
        masked_words = words.withColumn("word", when(~is_stop_word, col("word")))
        return masked_words.selectExpr(key, "word", "int(word IS NOT NULL) AS n")
    lines = texts.select(key, explode_outer(text.lines("text")).alias("line"))
    tokenized = lines.select(key, text.words("line").alias("words")).withColumn(
        "n_words", size("words")
    )
    # Append each line's distinct words; the stop words among them count -1, canceling one occurrence each.
    tokens = tokenized.selectExpr(
        key,
        "n_words",
        "posexplode_outer(concat(words, array_distinct(words))) AS (place, word)",
    )
    filtered_tokens = tokens.filter(
        expr("place IS NULL OR place < n_words") | is_stop_word
    )
    return filtered_tokens.selectExpr(
        key,
        "word",
        "CASE WHEN place < n_words THEN 1 WHEN place >= 0 THEN -1 ELSE 0 END AS n",
    )


def count_strip_tokens(texts: DataFrame, key: str = "book") -> DataFrame:
    """Return partial counts of strip tokens, including stop words, numbers and empty tokens."""
    tokens = texts.select(
        key, explode_outer(text.tokenize_and_strip("text")).alias("word")
    )
    return tokens.selectExpr(key, "word", "int(word IS NOT NULL) AS n")


def sum_token_counts(token_counts: DataFrame, key: str = "book") -> DataFrame:
    """Aggregate partial counts to one row per key and word."""
    return token_counts.groupBy(key, "word").agg(F.sum("n").alias("n"))


def compute_term_counts(token_counts: DataFrame, key: str = "book") -> DataFrame:
    """Return the count ``n`` of every word that occurs in each document."""
    return sum_token_counts(token_counts, key).filter("n > 0")


def compute_document_lengths(token_counts: DataFrame, key: str = "book") -> DataFrame:
    """Return each document's ``length`` in words (0 if it has none), the denominator of its term weights."""
    return token_counts.groupBy(key).agg(F.sum("n").alias("length"))


def filter_content_terms(counts: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Keep the counts of words that are neither stop words nor numbers."""
    return counts.filter(text.is_content_word(col("word"), stop_words))


def union_term_counts(corpora: Mapping[str, DataFrame]) -> DataFrame:
    """Union the term counts of several corpora into one DataFrame of ``corpus``, ``doc``, ``word`` and ``n``."""
    labeled_counts = (
        counts.select(
            lit(name).alias("corpus"),
            counts[0].cast("string").alias("doc"),
            "word",
            "n",
        )
        for name, counts in corpora.items()
    )
    return reduce(DataFrame.unionByName, labeled_counts)
