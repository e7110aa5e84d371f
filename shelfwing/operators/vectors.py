"""Term vectors: the internal representation of an index, with one row per book.

``book``      book name, unique within the DataFrame
``length``    total word count, including out-of-vocabulary words
``terms``     in-vocabulary words as ``array<struct<word, n>>``; a term's weight is ``n / length``
``strength``  L2 norm of the weights

The score of two books is the dot product of their weights. It cannot exceed the product of their
strengths, which lets searches prune pairs without false negatives. Row size is bounded by the
vocabulary size, regardless of how many files share the book's name.

Most operators read their input vectors several times, so pass stored or checkpointed DataFrames.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_except, collect_list, concat, expr, posexplode

from shelfwing.operators.skew import join_lookup_table
from shelfwing.operators.tokens import sum_token_counts
from shelfwing.operators.vocabulary import VOCABULARY_SIZE, top_words, word_statistics
from shelfwing.workspace import broadcast_if_small, checkpoint, write_scratch

TERMS_TYPE = "array<struct<word: string, n: bigint>>"


def collect_term_vectors(token_counts: DataFrame, key: str = "book") -> DataFrame:
    """Aggregate partial counts into term vectors. Out-of-vocabulary words must already be null."""
    is_term = "word IS NOT NULL AND n > 0"
    return (
        sum_token_counts(token_counts, key)
        .groupBy(key)
        .agg(
            expr("sum(n) AS length"),
            expr(
                f"sort_array(collect_list(IF({is_term}, struct(word, n), NULL))) AS terms"
            ),
            expr(
                f"sqrt(sum(IF({is_term}, double(n) * n, 0))) / greatest(sum(n), 1) AS strength"
            ),
        )
    )


def build_term_vectors(
    token_counts: DataFrame, vocabulary: DataFrame, key: str = "book"
) -> DataFrame:
    """Build one vector per document, including empty documents, over the vocabulary's ``word`` column.

    Out-of-vocabulary words only contribute to the length, so they are collapsed to null before the shuffle.
    """
    vocabulary_terms = vocabulary.selectExpr("word AS term").distinct()
    masked_counts = token_counts.join(
        vocabulary_terms, expr("word = term"), "left"
    ).selectExpr(key, "term AS word", "n")
    return collect_term_vectors(masked_counts, key)


def build_vocabulary_and_vectors(
    token_counts: DataFrame,
    stop_words: Collection[str],
    size: int = VOCABULARY_SIZE,
    key: str = "book",
) -> tuple[DataFrame, DataFrame]:
    """Return a vocabulary of the corpus's top words and the term vectors over it, tokenizing the texts only once."""
    counts = write_scratch(sum_token_counts(token_counts, key))
    vocabulary = checkpoint(top_words(word_statistics(counts), stop_words, size))
    return vocabulary, build_term_vectors(counts, broadcast_if_small(vocabulary), key)


def combine_vectors(file_vectors: DataFrame) -> DataFrame:
    """Merge per-file vectors into one vector per ``book``."""
    oov_term = "struct(string(NULL) AS word, aggregate(terms, length, (rest, term) -> rest - term.n) AS n)"
    return collect_term_vectors(
        file_vectors.selectExpr("book", f"inline(array_append(terms, {oov_term}))")
    )


def build_vectors_from_weights(weights: DataFrame) -> DataFrame:
    """Build checkpointed vectors from rows of ``book``, ``word`` and ``weight``, with ``length`` set to 1."""
    return checkpoint(
        weights.groupBy("book").agg(
            expr("1L AS length"),
            expr(
                "sort_array(collect_list(IF(weight != 0, struct(word, weight AS n), NULL))) AS terms"
            ),
            expr("sqrt(coalesce(sum(weight * weight), 0)) AS strength"),
        )
    )


def filter_nonempty_vectors(vectors: DataFrame) -> DataFrame:
    """Keep books with at least one vocabulary word. All others score 0 against every book."""
    return vectors.filter("size(terms) > 0")


def postings(vectors: DataFrame, key: str = "book") -> DataFrame:
    """Return the inverted index in long format: ``word``, key, count ``n`` and ``weight``."""
    return vectors.selectExpr(key, "length", "inline(terms)").selectExpr(
        "word", key, "n", "n / length AS weight"
    )


def build_dense_postings(vectors: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return a weight for every vocabulary word in every non-empty book, with 0 where the word is absent.

    Missing words are appended to each book's array, which avoids a join or shuffle. The vocabulary
    must be of bounded size, like the output of ``top_words``.
    """
    all_words = vocabulary.select(collect_list("word")).scalar()
    books = vectors.filter("length > 0").selectExpr(
        "book", "length", "terms.word AS words", "terms.n AS counts"
    )
    padded_words = concat("words", array_except(all_words, "words"))
    exploded = books.select(
        "book", "length", "counts", posexplode(padded_words).alias("place", "word")
    )
    return exploded.selectExpr(
        "word", "book", "coalesce(get(counts, place), 0) / length AS weight"
    )


def compute_vocabulary_coverage(vectors: DataFrame) -> DataFrame:
    """Compute the number and fraction of each book's words that are in the vocabulary."""
    return vectors.selectExpr(
        "book",
        "length AS n_words",
        "aggregate(terms, 0L, (total, term) -> total + term.n) AS n_covered",
        "bigint(size(terms)) AS n_terms",
    ).selectExpr("*", "try_divide(n_covered, n_words) AS coverage")


def build_tfidf_unit_vectors(vectors: DataFrame, damped: bool = False) -> DataFrame:
    """Build L2-normalized TF-IDF vectors, so that scores are cosine similarities.

    The IDF is ``ln(N / d)``, where ``N`` is the number of books and ``d`` the document frequency.
    ``damped`` uses the sublinear term frequency ``ln(1 + n)``. Books whose vector becomes zero are dropped.
    """
    postings_df = postings(vectors)
    idf_df = (
        postings_df.groupBy("word")
        .agg(expr(f"ln({vectors.count()}L / count(*)) AS idf"))
        .filter("idf > 0")
    )
    tf_expr = "log1p(n)" if damped else "n"
    weighted = join_lookup_table(postings_df, idf_df, ["word"]).selectExpr(
        "book", "word", f"{tf_expr} * idf AS n"
    )
    tfidf_vectors = weighted.groupBy("book").agg(
        expr("sort_array(collect_list(struct(word, n))) AS terms"),
        expr("sqrt(sum(n * n)) AS norm"),
    )
    normalized_terms = "zip_with(terms, array_repeat(norm, size(terms)), (term, norm) -> struct(term.word, term.n / norm AS n))"
    return checkpoint(
        tfidf_vectors.selectExpr(
            "book", "1L AS length", f"{normalized_terms} AS terms", "1.0D AS strength"
        )
    )
