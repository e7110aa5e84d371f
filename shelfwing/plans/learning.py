"""Machine learning jobs that model the structure of a corpus."""

from pyspark.sql import DataFrame, SparkSession

from shelfwing.operators import clusters, spectral
from shelfwing.operators.embedding_search import EmbeddingSearch
from shelfwing.operators.subjects import predict_subjects
from shelfwing.operators.tokens import (
    filter_content_terms,
    count_split_tokens,
    sum_token_counts,
)
from shelfwing.operators.vectors import collect_term_vectors
from shelfwing.operators.word_vectors import WordVectors
from shelfwing.plans.inputs import load_book_vectors
from shelfwing.sources.corpus import read_corpus_table
from shelfwing.sources.tables import read_stop_words, read_table
from shelfwing.workspace import checkpoint


def book_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank books by centrality in the similarity matrix to find the most representative ones."""
    return spectral.centrality(load_book_vectors(spark, data_dir))


def latent_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ten latent factors per book whose dot products approximate the similarity scores."""
    return spectral.compute_latent_factors(load_book_vectors(spark, data_dir), 10)


def book_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the books into eight clusters based on their term vectors."""
    return clusters.cluster_books(load_book_vectors(spark, data_dir), 8)


def book_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model with eight topics and return each topic's words and each book's topic distribution."""
    return clusters.learn_topics(load_book_vectors(spark, data_dir), 8)


def book_subject_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on the word counts of labelled books and predict a subject for every book."""
    word_counts = sum_token_counts(
        count_split_tokens(read_corpus_table(spark, data_dir))
    )
    return predict_subjects(word_counts, read_table(spark, data_dir, "book_subjects"))


def semantic_nearest_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train embeddings for all content words and find similar books, even those with few words in common."""
    token_counts = count_split_tokens(read_corpus_table(spark, data_dir))
    vectors = checkpoint(
        collect_term_vectors(
            filter_content_terms(token_counts, read_stop_words(spark, data_dir))
        )
    )
    return EmbeddingSearch(WordVectors(vectors).books()).neighbours()
