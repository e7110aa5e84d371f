"""Training data pipeline that filters, deduplicates and tokenizes a corpus.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the source tables. All but the
last preserve the input columns, regardless of their names. Null text is treated as empty, ids may be null or
duplicated, no stage truncates long texts, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from shelfwing.llm.decontamination import decontaminate
from shelfwing.llm.documents import unique_column_name
from shelfwing.llm.jaccard_join import drop_near_duplicates
from shelfwing.llm.line_dedup import dedup_lines, recover_original_texts
from shelfwing.llm.queries import encode_with_digests, read_table, train_toxicity_model
from shelfwing.llm.toxicity import drop_toxic
from shelfwing.sources.tables import get_table_path
from shelfwing.workspace import repartition_small_scan, write_scratch


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the stored labels."""
    return drop_toxic(repartition_small_scan(docs), train_toxicity_model(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate runs of lines, keeping the first; update ``n_chars`` and drop documents that become blank."""
    removed_col = unique_column_name(docs, "removed_lines")
    is_unchanged = size(removed_col) == 0
    deduped_df = dedup_lines(docs, output=removed_col).filter(
        is_unchanged | col("text").rlike(r"\S")
    )
    if "n_chars" in docs.columns:
        deduped_df = deduped_df.withColumn(
            "n_chars", when(is_unchanged, col("n_chars")).otherwise(length("text"))
        )
    return deduped_df.drop(removed_col)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of exact or near duplicates.

    Line deduplication removes the lines that a near duplicate shares with its original, so affected documents are
    compared on both their current and source text. Only ``docs`` are compared, and their text is not modified.
    """
    original_texts_df = write_scratch(
        recover_original_texts(docs, read_table(spark, sf_dir, "documents"))
    )
    return drop_near_duplicates(
        repartition_small_scan(docs), versions=original_texts_df
    )


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids``, token count, and digests of the ids and the decoded text."""
    return encode_with_digests(repartition_small_scan(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet for the next stage."""
    docs = spark.read.parquet(get_table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        docs = write_scratch(stage(spark, docs, sf_dir))
    return docs
