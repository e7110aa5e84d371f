"""Jobs that load a corpus and extract its file catalog, lines, tokens and word counts."""

from collections.abc import Collection
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, posexplode

from shelfwing.functions.paths import base_name
from shelfwing.operators import catalog, sketches, tokens
from shelfwing.sources import files, formats
from shelfwing.sources.corpus import read_corpus_table
from shelfwing.sources.folders import read_files, decompressed_path
from shelfwing.sources.listing import list_files
from shelfwing.sources.rejects import get_rejects_path, write_rejects
from shelfwing.sources.tables import read_stop_words, read_table
from shelfwing.workspace import checkpoint, new_scratch_path, repartition_small_scan

FORWARD_RECORD_SCHEMA = (
    "book string, first_pos bigint, terms array<struct<word: string, n: bigint>>"
)


@dataclass(frozen=True)
class LoadedCorpus:
    """Result of a load: the stored ``books``, and a ``quarantine`` of rejected files (``file_path``, ``reason``)."""

    books: DataFrame
    quarantine: DataFrame


def load_corpus(
    spark: SparkSession,
    books: str,
    output: str,
    overwrite: bool = False,
    plain_names: bool = False,
    suffixes: Collection[str] | None = None,
    skip_bookkeeping: bool = True,
) -> LoadedCorpus:
    """Ingest plain and compressed files from a directory or glob pattern into a table that other jobs can read.

    The table has ``file_path`` (rooted at the directory, or the one before the first wildcard), ``book``, ``status``
    and ``file_text``, as in ``read_files``. Unreadable files, and Spark's metadata files if ``skip_bookkeeping`` is
    set, go to a rejects table with the reason. Only rejects are opened twice; texts are written directly to the table.

    ``plain_names`` strips compression suffixes, as ``scan_changes`` does; ``stored_as`` retains them.
    """
    files.check_outputs_writable(
        spark, output, get_rejects_path(output), overwrite=overwrite
    )
    listing = list_files(spark, [books], skip_bookkeeping)
    path = decompressed_path() if plain_names else col("inner_path")
    name_cols = (
        path.alias("file_path"),
        base_name(path).alias("book"),
        col("inner_path").alias("stored_as"),
    )
    texts = read_files(listing, suffixes).filter("file_text IS NOT NULL")
    stored = formats.write_and_reload(
        texts.select(*name_cols, "status", "file_text"), output, overwrite
    )
    missing_files = checkpoint(
        listing.join(
            stored.select("stored_as"), expr("inner_path = stored_as"), "left_anti"
        )
    )
    reason_expr = "IF(status = 'skipped', 'bookkeeping', coalesce(reason, 'it changed during the load')) AS reason"
    rejects = read_files(missing_files, suffixes).selectExpr(
        "inner_path AS file_path", reason_expr
    )
    write_rejects(
        rejects, "files that were not read", get_rejects_path(output), overwrite
    )
    return LoadedCorpus(
        stored, formats.load(spark, get_rejects_path(output), "snappy", rejects.schema)
    )


def write_forward_index(
    corpus: DataFrame,
    output: str,
    overwrite: bool = False,
    words_per_record: int = catalog.WORDS_PER_RECORD,
) -> DataFrame:
    """Write each book's sorted list of strip tokens and their counts, and return the records.

    Lists longer than ``words_per_record`` are split across records, each starting at its ``first_pos``.
    """
    records = catalog.build_forward_records(
        tokens.compute_term_counts(tokens.count_strip_tokens(corpus)), words_per_record
    )
    formats.save(records, output, "snappy", overwrite)
    return formats.load(corpus.sparkSession, output, "snappy", FORWARD_RECORD_SCHEMA)


def describe_corpus(
    corpus: DataFrame,
    output: str,
    overwrite: bool = False,
    words_per_record: int = catalog.WORDS_PER_RECORD,
) -> None:
    """Write a corpus's ``catalog``, numbered ``lines`` and ``forward_index`` under ``output``."""
    files.check_outputs_writable(corpus.sparkSession, output, overwrite=overwrite)
    formats.save(
        catalog.build_file_catalog(corpus), f"{output}/catalog", "snappy", overwrite
    )
    formats.save(
        tokens.explode_numbered_lines(corpus), f"{output}/lines", "snappy", overwrite
    )
    write_forward_index(corpus, f"{output}/forward_index", overwrite, words_per_record)


def strip_counts(
    texts: DataFrame,
    key: str = "book",
    bytes_per_task: int = tokens.COUNT_BYTES_PER_TASK,
) -> DataFrame:
    """Return the count ``n`` of every strip token in each document, using partitions of a few documents each."""
    subsets = tokens.partition_for_counting(texts, key, bytes_per_task)
    return reduce(
        DataFrame.union,
        (
            tokens.compute_term_counts(tokens.count_strip_tokens(df, key), key)
            for df in subsets
        ),
    )


def corpus_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each file with its book name, matrix index and size, and report name collisions."""
    return catalog.build_file_catalog(read_corpus_table(spark, data_dir))


def corpus_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the corpus into numbered lines, each tagged with its file path."""
    return tokens.explode_numbered_lines(read_corpus_table(spark, data_dir))


def tokens_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize line by line as the index jobs do, flagging the stop words that they remove."""
    return tokens.tokenize_split(
        read_corpus_table(spark, data_dir), read_stop_words(spark, data_dir)
    )


def tokens_strip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize on whitespace and strip punctuation within tokens, as the matrix jobs do."""
    return tokens.tokenize_strip(read_corpus_table(spark, data_dir))


def term_counts_extra_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each book's split tokens, with the user's extra stop words added to the base list."""
    stop_words = read_stop_words(spark, data_dir, ["base", "extra"])
    return tokens.compute_term_counts(
        tokens.count_split_tokens(read_corpus_table(spark, data_dir), stop_words)
    )


def term_counts_two_corpora(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count strip tokens per document in the ``books`` and ``documents`` corpora, and union the results."""
    documents = repartition_small_scan(read_table(spark, data_dir, "documents"))
    return tokens.union_term_counts(
        {
            "books": strip_counts(read_corpus_table(spark, data_dir)),
            "documents": strip_counts(documents, "doc_id"),
        }
    )


def book_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each book's length under both tokenizers. These are the denominators of all term weights."""
    corpus = read_corpus_table(spark, data_dir)
    split_lengths = tokens.compute_document_lengths(
        tokens.count_split_tokens(corpus, read_stop_words(spark, data_dir))
    )
    strip_lengths = tokens.compute_document_lengths(tokens.count_strip_tokens(corpus))
    return split_lengths.toDF("book", "split_len").join(
        strip_lengths.toDF("book", "strip_len"), "book"
    )


def forward_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the forward index of each book's words and counts, and return one row per stored entry."""
    records = write_forward_index(
        read_corpus_table(spark, data_dir), new_scratch_path(spark, "forward-index")
    )
    entries = records.select(
        "book", "first_pos", posexplode("terms").alias("place", "term")
    )
    return entries.selectExpr("book", "first_pos + place AS pos", "term.word", "term.n")


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct words per folder and overall, to size a vocabulary or index."""
    return sketches.estimate_distinct_words_by_folder(
        read_corpus_table(spark, data_dir)
    )


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent content words, whose long posting lists drive the cost of computing similarity."""
    stop_words = read_stop_words(spark, data_dir)
    token_counts = tokens.count_split_tokens(
        read_corpus_table(spark, data_dir), stop_words, stop_mode="all"
    )
    return sketches.find_frequent_words(token_counts)
