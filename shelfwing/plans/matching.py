"""Similarity and search jobs that use the split tokenizer and the provided vocabulary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, from_json, to_json

from shelfwing.functions.paths import folder
from shelfwing.operators import (
    approximate,
    evaluation,
    graph,
    index_scores,
    neighbours,
    phrases,
    search,
    similarity,
)
from shelfwing.operators.stored_index import get_max_weights
from shelfwing.operators.vectors import (
    build_tfidf_unit_vectors,
    build_vectors_from_weights,
)
from shelfwing.plans.inputs import load_book_vectors, read_indexer
from shelfwing.sources import files, formats
from shelfwing.sources.corpus import read_corpus_table
from shelfwing.sources.search_index import SearchIndex
from shelfwing.sources.tables import read_table
from shelfwing.workspace import new_scratch_path

# Minimum score (inclusive) for two books to be considered similar.
SIMILARITY_THRESHOLD = 0.004


def match_archive(
    vectors: DataFrame, records: DataFrame, vocabulary: DataFrame, k: int = 3
) -> DataFrame:
    """Return each book's top ``k`` matches among the archived books in the stored index records."""
    archive_key = to_json(array("index_dir", "book")).alias("book")
    archive = build_vectors_from_weights(
        get_max_weights(records, vocabulary).select(archive_key, "word", "weight")
    )
    matches = (
        neighbours.TopKMatcher(archive, k)
        .match(vectors)
        .withColumn("book", from_json("book", "array<string>"))
    )
    return matches.selectExpr(
        "query AS book",
        "rank",
        "book[0] AS index_dir",
        "book[1] AS archived_book",
        "score",
    )


def build_position_index(
    corpus: DataFrame, output: str, overwrite: bool = False
) -> DataFrame:
    """Write a positional index to Parquet, sorted by word within each file, and return it."""
    files.check_outputs_writable(corpus.sparkSession, output, overwrite=overwrite)
    positions = phrases.build_word_positions(corpus)
    formats.save(positions.sortWithinPartitions("word"), output, "snappy", overwrite)
    return formats.load(corpus.sparkSession, output, "snappy", positions.schema)


def evaluate_similarity(
    vectors: DataFrame, subjects: DataFrame, output: str, overwrite: bool = False
) -> DataFrame:
    """Write and return ranking metrics for each labelled book, treating books with the same subject as relevant.

    Per-book metrics are written to ``<output>/books``, and per-subject and overall means to ``<output>/means``.
    """
    files.check_outputs_writable(vectors.sparkSession, output, overwrite=overwrite)
    metrics = evaluation.ranking_quality(
        evaluation.with_sole_subject(vectors, subjects)
    )
    saved_metrics = formats.write_and_reload(metrics, f"{output}/books", overwrite)
    formats.save(
        evaluation.mean_quality(saved_metrics), f"{output}/means", "snappy", overwrite
    )
    return saved_metrics


def nearest_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most similar books for each book."""
    return neighbours.nearest_books(load_book_vectors(spark, data_dir), 10)


def best_match_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five words that contribute most to the score of each book's best match."""
    vectors = load_book_vectors(spark, data_dir)
    return neighbours.explain_matches(neighbours.nearest_books(vectors, 1), vectors, 5)


def tfidf_cosine_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's five nearest neighbours by TF-IDF cosine similarity, which downweights common words."""
    vectors = build_tfidf_unit_vectors(load_book_vectors(spark, data_dir))
    return neighbours.nearest_books(vectors, 5).withColumnRenamed("score", "cosine")


def archive_best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each book to the three most similar archived books, using only the archive's stored indexes."""
    indexer = read_indexer(spark, data_dir)
    vectors = indexer.vectors(read_corpus_table(spark, data_dir))
    return match_archive(
        vectors, read_table(spark, data_dir, "index_rows"), indexer.vocabulary
    )


def similar_pairs_over_threshold(
    spark: SparkSession, data_dir: str, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Find all book pairs with a similarity score of at least ``threshold``."""
    schema = f"{similarity.SCORE_SCHEMA}, n_shared_words bigint"
    return similarity.compute_pair_scores(
        load_book_vectors(spark, data_dir), threshold, schema
    )


def similarity_groups(
    spark: SparkSession, data_dir: str, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Group books into the connected components of the thresholded similarity graph."""
    return graph.find_connected_components(
        load_book_vectors(spark, data_dir), threshold
    )


def similarity_spanning_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the maximum spanning forest of the similarity graph, the basis for single-linkage clustering."""
    return graph.build_spanning_forest(load_book_vectors(spark, data_dir))


def folder_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean file similarity score for each pair of folders and within each folder."""
    vectors = read_indexer(spark, data_dir).vectors(
        read_corpus_table(spark, data_dir), "file_path"
    )
    mean_scores = similarity.compute_collection_scores(vectors, folder("file_path"))
    return mean_scores.toDF("folder_a", "folder_b", "n_pairs", "mean_score")


def related_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten related words for each vocabulary word, based on co-occurrence in books."""
    return index_scores.related_words(load_book_vectors(spark, data_dir), 10)


def similarity_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate how highly the similarity score ranks books with the same subject, and write the report."""
    subjects = read_table(spark, data_dir, "book_subjects")
    return evaluate_similarity(
        load_book_vectors(spark, data_dir),
        subjects,
        new_scratch_path(spark, "evaluation"),
    )


def search_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a search index and query it for the top ten books for each search request."""
    index = SearchIndex.build(
        load_book_vectors(spark, data_dir), new_scratch_path(spark, "search-index"), 10
    )
    return search.rank_books(read_table(spark, data_dir, "search_requests"), index, 10)


def search_all_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the books that contain all in-vocabulary terms of each search request."""
    indexer = read_indexer(spark, data_dir)
    vectors = indexer.vectors(read_corpus_table(spark, data_dir))
    return search.count_books_with_all_terms(
        read_table(spark, data_dir, "search_requests"), vectors, indexer.vocabulary
    )


def search_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a positional index of all words and run each search request against it as an exact phrase query."""
    index = build_position_index(
        read_corpus_table(spark, data_dir), new_scratch_path(spark, "positions")
    )
    return phrases.phrase_books(
        read_table(spark, data_dir, "search_requests"), index, 10
    )


def approx_nearest_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each book's ten approximate nearest neighbours with high recall, without scoring every pair."""
    return approximate.find_approx_nearest_books(load_book_vectors(spark, data_dir), 10)


def approx_similar_pairs(
    spark: SparkSession, data_dir: str, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Find nearly all book pairs scoring at least ``threshold``, using their high-weight terms."""
    scores = approximate.compute_approx_pair_scores(
        load_book_vectors(spark, data_dir), threshold
    )
    return scores.withColumnRenamed("score", "estimate")


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the pairwise scores to help choose a similarity threshold."""
    return approximate.estimate_score_quantiles(
        load_book_vectors(spark, data_dir), (10, 25, 50, 75, 90, 95, 99)
    )
