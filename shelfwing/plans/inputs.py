"""Build the term vectors used as input by most corpus jobs."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfwing.operators.tokens import count_split_tokens, count_strip_tokens
from shelfwing.operators.vectors import build_vocabulary_and_vectors, build_term_vectors
from shelfwing.operators.vocabulary import VOCABULARY_SIZE
from shelfwing.sources.corpus import read_corpus_table
from shelfwing.sources.tables import read_stop_words, read_table
from shelfwing.sources.vocabulary import load_vocabulary, get_lines_without_word
from shelfwing.workspace import checkpoint


@dataclass(frozen=True)
class Indexer:
    """Text vectorizer for the index jobs, using the split tokenizer, stop words and a provided vocabulary.

    If the vocabulary was loaded from a file, ``wordless`` holds the lines that contain no vocabulary word.
    """

    vocabulary: DataFrame
    stop_words: Collection[str] = ()
    stop_mode: str = "first_per_line"
    wordless: DataFrame | None = None

    @classmethod
    def from_lines(
        cls,
        lines: DataFrame,
        stop_words: Collection[str],
        stop_mode: str = "first_per_line",
    ) -> "Indexer":
        """Create an indexer from the numbered lines of a vocabulary file."""
        return cls(
            load_vocabulary(lines), stop_words, stop_mode, get_lines_without_word(lines)
        )

    def vectors(self, texts: DataFrame, key: str = "book") -> DataFrame:
        """Build and checkpoint a term vector for each document in ``texts``."""
        token_counts = count_split_tokens(texts, self.stop_words, key, self.stop_mode)
        return checkpoint(build_term_vectors(token_counts, self.vocabulary, key))


def read_indexer(spark: SparkSession, data_dir: str) -> Indexer:
    """Create an indexer from the ``vocabulary_lines`` table and the base stop words."""
    return Indexer.from_lines(
        read_table(spark, data_dir, "vocabulary_lines"),
        read_stop_words(spark, data_dir),
    )


def load_book_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build term vectors for ``book_files`` with the same settings as the index jobs."""
    return read_indexer(spark, data_dir).vectors(read_corpus_table(spark, data_dir))


def vectorize_corpus(
    corpus: DataFrame, stop_words: Collection[str], size: int = VOCABULARY_SIZE
) -> tuple[DataFrame, DataFrame]:
    """Return a vocabulary built from the corpus with the strip tokenizer, and the checkpointed term vectors."""
    vocabulary, vectors = build_vocabulary_and_vectors(
        count_strip_tokens(corpus), stop_words, size
    )
    return vocabulary, checkpoint(vectors)


def load_self_indexed_books(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Run ``vectorize_corpus`` on ``book_files`` with the base stop words."""
    return vectorize_corpus(
        read_corpus_table(spark, data_dir), read_stop_words(spark, data_dir)
    )
