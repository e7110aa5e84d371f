"""Document keys, plus the join and sampling helpers shared by the operators.

A documents table has an integer ``doc_id`` and a ``text``; null text is treated as empty. Ids may be null or
duplicated, so results are joined back to rows on ``doc_key``, a composite of the id and a hash of the text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    xxhash64,
)

from shelfwing.operators.skew import join_lookup_table

DOC_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"

_SAMPLE_HASH_RANGE = 2**62


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to bigint."""
    return col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty(column: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return coalesce(col(column), lit("")).alias(column)


def valid_utf8_text(column: str = "text") -> Column:
    """Return ``text_or_empty`` with invalid UTF-8, which Python cannot decode, replaced by U+FFFD."""
    return make_valid_utf8(text_or_empty(column)).alias(column)


def doc_key() -> Column:
    """Return the join key that links results to a document row. It is never null."""
    return struct(doc_id(), xxhash64(text_or_empty()).alias("text_hash")).alias(
        "doc_key"
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_on_doc_key(documents: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join ``documents`` to ``results`` on ``doc_key``. Texts are shuffled only if ``results`` is large."""
    join_key = unique_column_name(documents, "doc_key")
    keyed_df = documents.withColumn(join_key, doc_key())
    return join_lookup_table(
        keyed_df, results.withColumnRenamed("doc_key", join_key), [join_key], how
    ).drop(join_key)


def sample_training_rows(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Sample one row for each of at most ``limit`` values of ``key``, deterministically for any partitioning."""
    key_hash = pmod(xxhash64(key), lit(_SAMPLE_HASH_RANGE))
    hashes_df = df.select(key_hash.alias("draw")).distinct()
    fraction = min(1.0, (2 * limit + 100) / max(hashes_df.count(), 1))
    lowest_hashes_df = (
        hashes_df.filter(col("draw") <= int(fraction * _SAMPLE_HASH_RANGE))
        .orderBy("draw")
        .limit(limit)
    )
    sampled_df = df.filter(
        key_hash <= lit(lowest_hashes_df.agg(F.max("draw")).first()[0])
    )
    return sampled_df.groupBy(key).agg(F.min(struct("*")).alias("row")).select("row.*")
