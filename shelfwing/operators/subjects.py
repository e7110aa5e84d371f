"""Subject classification for books, trained on the word counts of labelled books."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

from shelfwing.operators.ranking import with_ordinal
from shelfwing.operators.skew import join_lookup_table
from shelfwing.workspace import checkpoint

TEST_SPLIT_INTERVAL = 5


def assign_train_test_roles(books: DataFrame, subjects: DataFrame) -> DataFrame:
    """Assign a ``role`` to each book with exactly one ``subject``: ``test`` for every fifth by name, else ``train``."""
    book_subjects = (
        subjects.filter("subject IS NOT NULL")
        .groupBy("book")
        .agg(F.min("subject").alias("subject"), F.max("subject").alias("other"))
    )
    labelled = (
        book_subjects.filter("subject = other")
        .join(books, "book", "left_semi")
        .drop("other")
    )
    numbered, _ = with_ordinal(labelled, ["book"], "place")
    return numbered.selectExpr(
        "book",
        f"IF((place + 1) % {TEST_SPLIT_INTERVAL} = 0, 'test', 'train') AS role",
        "subject",
    )


def _build_subject_centroids(
    counts: DataFrame, training_labels: DataFrame, n_training: int
) -> DataFrame:
    """Return the coefficient (``vote``) applied to ``log1p(count)`` for each ``word`` and ``predicted`` subject."""
    training_counts = counts.filter("n > 0").join(training_labels, "book")
    idf = training_counts.groupBy("word").agg(
        expr(f"ln({n_training + 1}L / count(*)) AS idf")
    )
    tfidf = join_lookup_table(training_counts, idf, ["word"]).withColumn(
        "weight", expr("log1p(n) * idf")
    )
    book_norms = tfidf.groupBy("book").agg(expr("sqrt(sum(weight * weight)) AS norm"))
    centroids = checkpoint(
        join_lookup_table(tfidf, book_norms, ["book"])
        .groupBy("subject", "word", "idf")
        .agg(expr("sum(weight / norm) AS weight"))
    )
    centroid_norms = centroids.groupBy("subject").agg(
        expr("sqrt(sum(weight * weight)) AS norm")
    )
    centroids_with_norms = join_lookup_table(centroids, centroid_norms, ["subject"])
    return centroids_with_norms.selectExpr(
        "word", "subject AS predicted", "weight / norm * idf AS vote"
    )


def predict_subjects(counts: DataFrame, subjects: DataFrame) -> DataFrame:
    """Return each book's ``role``, its labelled ``subject`` if any, and its ``predicted`` subject.

    Each book is assigned the subject whose TF-IDF centroid is nearest by cosine similarity (Rocchio
    classification), which tolerates label noise and class imbalance. A book with no known words falls
    back to the most common training subject. ``counts`` must already be aggregated per book and word.
    """
    counts = checkpoint(counts)
    books = counts.select("book").distinct()
    roles = assign_train_test_roles(books, subjects)
    training_labels = roles.filter("role = 'train'").select("book", "subject")
    n_training, most_common_subject = (
        training_labels.groupBy("subject")
        .count()
        .selectExpr(
            "coalesce(sum(count), 0)", "min_by(subject, struct(-count, subject))"
        )
        .first()
    )
    counts_with_coefficients = join_lookup_table(
        counts, _build_subject_centroids(counts, training_labels, n_training), ["word"]
    )
    subject_scores = counts_with_coefficients.groupBy("book", "predicted").agg(
        expr("sum(log1p(n) * vote) AS total")
    )
    predictions = subject_scores.groupBy("book").agg(
        expr("min_by(predicted, struct(-total, predicted)) AS predicted")
    )
    return (
        books.join(roles, "book", "left")
        .join(predictions, "book", "left")
        .select(
            "book",
            coalesce("role", lit("unlabelled")).alias("role"),
            "subject",
            coalesce("predicted", lit(most_common_subject)).alias("predicted"),
        )
    )
