"""Streaming jobs that maintain a vocabulary, an inverted index and similarity matches as books arrive."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc
from pyspark.sql.streaming import StreamingQuery

from shelfwing.operators.changes import latest_changes
from shelfwing.operators.neighbours import TopKMatcher
from shelfwing.operators.ranking import select_top_k
from shelfwing.operators.tokens import (
    filter_content_terms,
    count_strip_tokens,
    sum_token_counts,
    compute_term_counts,
)
from shelfwing.operators.vocabulary import VOCABULARY_SIZE
from shelfwing.plans.corpus_stores import IndexStore
from shelfwing.plans.inputs import Indexer, read_indexer
from shelfwing.sources.clustering import Clustering
from shelfwing.sources.corpus import to_corpus, read_corpus_table
from shelfwing.sources.tables import read_stop_words, stream_table
from shelfwing.sources.versioned import KeyedTable, LogTable
from shelfwing.streaming.runner import start, await_queries
from shelfwing.workspace import (
    broadcast_if_small,
    checkpoint,
    new_scratch_path,
    repartition_small_scan,
)


class VocabularyStream:
    """Maintains the top words by ``peak`` (maximum count in any book). A book's files may span many batches.

    Peaks never decrease, so the only candidates are the previous top words and the words of the books
    in the batch. Only those books' counts are re-aggregated, from a log table clustered by book.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        stop_words: Collection[str],
        size: int = VOCABULARY_SIZE,
    ):
        self.path = path
        self.stop_words = stop_words
        self.size = size
        self.counts = LogTable(
            spark,
            f"{path}/counts",
            "book string, word string, n bigint",
            Clustering(["book"]),
        )
        self.vocabulary = KeyedTable(
            spark, f"{path}/vocabulary", "rank int, word string, peak bigint", ["word"]
        )

    def apply(self, book_files: DataFrame, batch_no: int) -> None:
        """Append the batch's term counts unless they were committed before a restart, then re-rank the words."""
        if self.counts.version() < batch_no:
            counts = compute_term_counts(
                count_strip_tokens(to_corpus(repartition_small_scan(book_files)))
            )
            self.counts.append(filter_content_terms(counts, self.stop_words), batch_no)
        changed_books = (
            self.counts.read(after=self.vocabulary.version()).select("book").distinct()
        )
        totals = sum_token_counts(
            self.counts.read(touching=changed_books).join(
                broadcast_if_small(changed_books), "book", "left_semi"
            )
        )
        candidates = totals.selectExpr("word", "n AS peak").union(
            self.vocabulary.read().select("word", "peak")
        )
        peaks = candidates.groupBy("word").agg(F.max("peak").alias("peak"))
        self.vocabulary.replace(
            select_top_k(peaks, [desc("peak"), "word"], self.size), batch_no
        )

    def start(
        self, book_files: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start consuming a stream with ``file_path`` and ``file_text`` columns."""
        return [
            start(
                book_files,
                self.apply,
                f"{self.path}/progress",
                interval,
                compact=[self.counts],
            )
        ]


class IndexStream:
    """Maintains an ``IndexStore`` from a stream of file updates, which may arrive out of order."""

    def __init__(self, spark: SparkSession, path: str, indexer: Indexer):
        self.path = path
        self.store = IndexStore(spark, path, indexer)

    def apply(self, updates: DataFrame, _: int = 0) -> None:
        """Merge a batch of updates into the index."""
        self.store.update(updates)

    def start(
        self, updates: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start consuming a stream of file updates."""
        tables = [self.store.table, self.store.files.table]
        return [
            start(
                updates, self.apply, f"{self.path}/progress", interval, compact=tables
            )
        ]


class MatchStream:
    """Finds the ``k`` corpus books most similar to each incoming text, excluding the book it updates."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        corpus: DataFrame,
        indexer: Indexer,
        k: int = 3,
    ):
        self.path, self.indexer = path, indexer
        self.matcher = TopKMatcher(indexer.vectors(corpus), k)
        self.matcher.store_by_strength()
        match_schema = "update_id bigint, rank int, book string, score double"
        self.matches = LogTable(
            spark,
            f"{path}/matches",
            match_schema,
            Clustering(["update_id"], is_serial=True),
        )

    def apply(self, updates: DataFrame, _: int = 0) -> None:
        """Compute and append matches for the updates that have no stored matches yet."""
        deduplicated = latest_changes(
            updates.filter("NOT is_delete"), "update_id", ["changed_at"]
        )
        texts = checkpoint(to_corpus(self.matches.unseen(deduplicated, "update_id")))
        book_names = texts.selectExpr(
            "update_id", "book AS own_book", "string(update_id) AS book"
        )
        queries = self.indexer.vectors(repartition_small_scan(texts), "update_id").join(
            book_names, "update_id"
        )
        self.matches.append(
            self.matcher.match(queries, skip="own_book").selectExpr(
                "bigint(query) AS update_id", "*"
            )
        )

    def start(
        self, updates: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start consuming a stream of file updates."""
        return [
            start(
                updates,
                self.apply,
                f"{self.path}/progress",
                interval,
                compact=[self.matches],
            )
        ]


def stream_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top 1000 vocabulary words as books arrive."""
    job = VocabularyStream(
        spark, new_scratch_path(spark, "vocabulary"), read_stop_words(spark, data_dir)
    )
    await_queries(job.start(stream_table(spark, data_dir, "book_files")))
    return job.vocabulary.read()


def stream_index_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain an inverted index from a stream of file changes that arrive out of order."""
    job = IndexStream(
        spark, new_scratch_path(spark, "index"), read_indexer(spark, data_dir)
    )
    await_queries(job.start(stream_table(spark, data_dir, "book_updates")))
    return job.store.postings()


def stream_new_book_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each incoming text against the indexed corpus and return its three most similar books."""
    corpus = read_corpus_table(spark, data_dir)
    indexer = read_indexer(spark, data_dir)
    job = MatchStream(spark, new_scratch_path(spark, "matches"), corpus, indexer)
    await_queries(job.start(stream_table(spark, data_dir, "book_updates")))
    return job.matches.read()
