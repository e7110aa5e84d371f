"""Jobs that build, load and evaluate a vocabulary."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from shelfwing.operators import tokens
from shelfwing.operators.search import find_unindexed_search_words
from shelfwing.operators.vectors import compute_vocabulary_coverage
from shelfwing.operators.vocabulary import (
    VOCABULARY_SIZE,
    top_words,
    vocabulary_changes,
    word_statistics,
)
from shelfwing.plans.inputs import load_book_vectors, read_indexer
from shelfwing.sources import files, formats
from shelfwing.sources.corpus import read_corpus_table
from shelfwing.sources.rejects import get_rejects_path, write_rejects
from shelfwing.sources.tables import read_stop_words, read_table
from shelfwing.sources.vocabulary import (
    get_distinct_words,
    get_lines_without_word,
    write_vocabulary,
)
from shelfwing.workspace import checkpoint, new_scratch_path


def _compute_word_statistics(corpus: DataFrame) -> DataFrame:
    return word_statistics(tokens.sum_token_counts(tokens.count_strip_tokens(corpus)))


def build_vocabulary(
    corpus: DataFrame,
    stop_words: Collection[str],
    output: str,
    size: int = VOCABULARY_SIZE,
    overwrite: bool = False,
) -> DataFrame:
    """Write the corpus's top strip tokens as a vocabulary file for the index jobs, and return them."""
    files.check_outputs_writable(corpus.sparkSession, output, overwrite=overwrite)
    vocabulary = checkpoint(
        top_words(_compute_word_statistics(corpus), stop_words, size)
    )
    write_vocabulary(vocabulary, output, overwrite)
    return vocabulary


def import_vocabulary(
    lines_df: DataFrame, output: str, overwrite: bool = False
) -> DataFrame:
    """Write a vocabulary file as a table of distinct words. Lines without a word go to the rejects path."""
    files.check_outputs_writable(
        lines_df.sparkSession, output, get_rejects_path(output), overwrite=overwrite
    )
    words_df = get_distinct_words(lines_df)
    formats.save(words_df, output, "snappy", overwrite)
    write_rejects(
        get_lines_without_word(lines_df),
        "vocabulary lines without a word",
        get_rejects_path(output),
        overwrite,
    )
    return formats.load(lines_df.sparkSession, output, "snappy", words_df.schema)


def vocabulary_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the corpus's top 1000 words and write them as a vocabulary file."""
    corpus = read_corpus_table(spark, data_dir)
    return build_vocabulary(
        corpus, read_stop_words(spark, data_dir), new_scratch_path(spark, "vocabulary")
    )


def vocabulary_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a vocabulary file into a table of distinct words, and report lines that contain no word."""
    return import_vocabulary(
        read_table(spark, data_dir, "vocabulary_lines"),
        new_scratch_path(spark, "vocabulary"),
    )


def content_word_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every candidate vocabulary word with its maximum per-book count, total count and document frequency."""
    return tokens.filter_content_terms(
        _compute_word_statistics(read_corpus_table(spark, data_dir)),
        read_stop_words(spark, data_dir),
    )


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute vocabulary coverage per book, to find books that similarity scoring would miss."""
    return compute_vocabulary_coverage(load_book_vectors(spark, data_dir))


def vocabulary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the current vocabulary file with a vocabulary rebuilt from the corpus."""
    stats_df = checkpoint(
        _compute_word_statistics(read_corpus_table(spark, data_dir)).select(
            "word", "peak"
        )
    )
    current_words_df = get_distinct_words(
        read_table(spark, data_dir, "vocabulary_lines")
    )
    return vocabulary_changes(
        current_words_df,
        top_words(stats_df, read_stop_words(spark, data_dir)),
        stats_df,
    )


def vocabulary_search_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find search terms that occur in the corpus but are missing from the vocabulary."""
    indexer = read_indexer(spark, data_dir)
    token_counts_df = tokens.count_split_tokens(
        read_corpus_table(spark, data_dir), indexer.stop_words, stop_mode="all"
    )
    requests_df = read_table(spark, data_dir, "search_requests")
    return find_unindexed_search_words(
        requests_df,
        word_statistics(tokens.sum_token_counts(token_counts_df)),
        indexer.vocabulary,
    )
