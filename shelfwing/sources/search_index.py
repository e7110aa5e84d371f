"""An inverted index clustered by word, so that a search reads only the files containing its query terms."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from shelfwing.operators.copies import limit_duplicates
from shelfwing.operators.ranking import top_per_group
from shelfwing.operators.vectors import filter_nonempty_vectors
from shelfwing.sources import files, formats
from shelfwing.sources.clustering import Clustering

DEFAULT_TOP_POSTINGS = 10
POSTINGS_PER_FOLDER = 4_000_000
POSTINGS_PER_GROUP = 32_768

POSTING_SCHEMA = "book string, n bigint, length bigint"


def posting_sort_order() -> list[Column | str]:
    """Return sort keys that order rows by the exact fraction ``n / length`` descending, then by ``book``."""
    # With 25 decimal places, the quotient still distinguishes fractions that round to the same double.
    return [
        expr("n / length").desc(),
        expr("CAST(n AS decimal(13)) / CAST(length AS decimal(24))").desc(),
        "book",
    ]


def get_top_postings(postings: DataFrame, depth: int) -> DataFrame:
    """Return each ``word`` with its top ``depth`` postings by weight, as the sorted array ``head``."""
    top_postings = top_per_group(postings, "word", posting_sort_order(), depth)
    head_expr = "sort_array(collect_list(struct(rank, struct(book, n, length) AS posting))).posting AS head"
    return top_postings.groupBy("word").agg(expr(head_expr), lit(depth).alias("depth"))


def _build_clustering(postings_per_folder: int = POSTINGS_PER_FOLDER) -> Clustering:
    return Clustering(["word"], POSTINGS_PER_GROUP, postings_per_folder)


class SearchIndex:
    """The index stored at ``path``: ``postings`` clustered by word, and each word's top postings in ``heads``.

    Supports top-k queries up to the ``depth`` it was built with. At most ``depth`` books with identical vectors
    are indexed, since ties are broken by name and the rest can never reach the top k.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        schema = f"word string, head array<struct<{POSTING_SCHEMA}>>, depth int"
        self.heads = formats.load(spark, f"{path}/heads", "snappy", schema)

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        path: str,
        depth: int = DEFAULT_TOP_POSTINGS,
        overwrite: bool = False,
        postings_per_folder: int = POSTINGS_PER_FOLDER,
    ) -> "SearchIndex":
        """Build an index from term vectors and write it to ``path``."""
        files.check_outputs_writable(vectors.sparkSession, path, overwrite=overwrite)
        books = limit_duplicates(filter_nonempty_vectors(vectors), depth)
        postings = books.selectExpr("book", "length", "inline(terms)")
        _build_clustering(postings_per_folder).save(
            postings, f"{path}/postings", overwrite=overwrite
        )
        formats.save(
            get_top_postings(postings, depth), f"{path}/heads", "snappy", overwrite
        )
        return cls(vectors.sparkSession, path)

    def postings(self, words: DataFrame) -> DataFrame:
        """Read ``word``, ``book``, term count ``n`` and book ``length`` for a single-column DataFrame of words."""
        layout = _build_clustering()
        return layout.load(
            self.spark,
            [f"{self.path}/postings"],
            f"word string, {POSTING_SCHEMA}",
            layout.condition(words),
        )
