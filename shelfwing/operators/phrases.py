"""Positional inverted index and exact phrase search."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_first,
    collect_list,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    lead,
    posexplode,
    row_number,
    when,
)

from shelfwing.functions import text
from shelfwing.operators.ranking import top_per_group
from shelfwing.operators.skew import join_lookup_table, estimate_task_count
from shelfwing.operators.tokens import repartition_by_document
from shelfwing.workspace import checkpoint, write_scratch

WORDS_PER_NGRAM = 4


def build_word_positions(corpus: DataFrame) -> DataFrame:
    """Return one row per ``word``, ``file_path`` and ``book``, with the word's sorted zero-based ``positions``."""
    documents = repartition_by_document(corpus, "file_path")
    words = documents.select(
        "file_path", "book", posexplode(text.words("text")).alias("position", "word")
    )
    return words.groupBy("word", "file_path", "book").agg(
        expr("sort_array(collect_list(position)) AS positions")
    )


def _pieces(phrases: DataFrame) -> DataFrame:
    """Split each phrase into ``n_pieces`` n-grams (``piece``), each with its ``offset``. The last two may overlap."""
    last_offset_sql = f"greatest(size(words) - {WORDS_PER_NGRAM}, 0)"
    with_offsets = phrases.selectExpr(
        "*",
        f"array_union(sequence(0, {last_offset_sql}, {WORDS_PER_NGRAM}), array({last_offset_sql})) AS offsets",
    )
    ngram_sql = (
        f"struct(offset, array_join(slice(words, offset + 1, {WORDS_PER_NGRAM}), ' '))"
    )
    explode_ngrams_sql = (
        f"inline(transform(offsets, offset -> {ngram_sql})) AS (offset, piece)"
    )
    return with_offsets.selectExpr(
        "phrase_id", "size(offsets) AS n_pieces", explode_ngrams_sql
    )


def _find_ngram_positions(index: DataFrame, ngrams: DataFrame) -> DataFrame:
    """Build a positional index for the given multi-word n-grams (``piece``).

    The n-grams' words are sorted by position within each file, and the few n-grams starting at each position are
    looked up in ``ngrams``. The cost therefore scales with the index size, however many n-grams share a word.
    """
    word_postings = join_lookup_table(
        index,
        ngrams.selectExpr("explode(split(piece, ' ')) AS word").distinct(),
        ["word"],
        "left_semi",
    )
    n_tasks = estimate_task_count(
        word_postings.selectExpr(f"sum(size(positions)) * {WORDS_PER_NGRAM}").first()[
            0
        ],
        index,
    )
    words = word_postings.repartition(n_tasks, "file_path").withColumn(
        "at", explode(array_distinct("positions"))
    )
    position_window = Window.partitionBy("file_path").orderBy("at")
    steps = range(1, WORDS_PER_NGRAM)
    lead_columns = {
        f"{name}{step}": lead(name, step).over(position_window)
        for name in ("word", "at")
        for step in steps
    }
    word_columns = ["word", *(f"word{step}" for step in steps)]
    ngram_columns = [
        when(expr(f"at{step} = at + {step}"), concat_ws(" ", *word_columns[: step + 1]))
        for step in steps
    ]
    candidates = words.withColumns(lead_columns).select(
        "file_path", "book", "at", explode(array(*ngram_columns)).alias("piece")
    )
    grouped_matches = join_lookup_table(
        candidates, ngrams, ["piece"], "left_semi"
    ).groupBy("piece", "file_path", "book")
    return write_scratch(grouped_matches.agg(collect_list("at").alias("positions")))


def _extend_matches(
    matches: DataFrame,
    ngrams: DataFrame,
    index: DataFrame,
    min_rarity: int,
    max_rarity_sql: str,
) -> DataFrame:
    """Keep the ``starts`` at which every n-gram in the inclusive ``rarity`` range also occurs at its offset."""
    matches = checkpoint(matches)
    required_ngrams = ngrams.filter(
        f"rarity BETWEEN {min_rarity} AND {max_rarity_sql}"
    ).select("phrase_id", "piece", "offset")
    ngram_postings = join_lookup_table(
        index.drop("book"),
        required_ngrams.select("piece").distinct(),
        ["piece"],
        "left_semi",
    )
    candidates = (
        join_lookup_table(matches, required_ngrams, ["phrase_id"])
        .join(ngram_postings.hint("merge"), ["piece", "file_path"])
        .withColumn(
            "starts",
            expr("array_intersect(starts, transform(positions, at -> at - offset))"),
        )
        .groupBy(matches.drop("starts").columns)
        .agg(expr("collect_list(starts) AS each"))
        .filter(f"size(each) = {max_rarity_sql} - {min_rarity} + 1")
    )
    intersected = candidates.selectExpr(
        "* EXCEPT (each)",
        "reduce(each, each[0], (a, b) -> array_intersect(a, b)) AS starts",
    )
    return intersected.filter("size(starts) > 0").unionByName(
        matches.filter(f"n_pieces < {min_rarity}")
    )


def phrase_books(requests: DataFrame, index: DataFrame, k: int = 10) -> DataFrame:
    """Return each request's top ``k`` books by exact phrase matches, and the number of matching books (``n_books``).

    ``index`` is the stored output of ``build_word_positions``. Phrases are deduplicated, so each is evaluated once.
    A phrase of up to ``WORDS_PER_NGRAM`` words is joined only to the files that contain it. A longer phrase starts
    from the files containing its rarest n-gram, and its other n-grams are looked up only in the remaining candidates.
    """
    parsed = requests.select(
        "request_id", text.words("search_text").alias("words")
    ).filter("size(words) > 0")
    request_phrases = checkpoint(
        parsed.distinct().withColumn(
            "phrase_id", expr("unhex(md5(array_join(words, ' ')))")
        )
    )
    ngrams = checkpoint(
        _pieces(request_phrases.select("phrase_id", "words").distinct())
    )
    ngram_index = _find_ngram_positions(
        index, ngrams.filter("contains(piece, ' ')").select("piece").distinct()
    )
    combined_index = ngram_index.unionByName(index.withColumnRenamed("word", "piece"))
    short_matches = join_lookup_table(
        combined_index,
        ngrams.filter("n_pieces = 1").select("piece", "phrase_id"),
        ["piece"],
    )

    ngram_counts = ngrams.filter("n_pieces > 1").join(
        ngram_index.groupBy("piece").count(), "piece", "left"
    )
    rarity_rank = row_number().over(
        Window.partitionBy("phrase_id").orderBy(asc_nulls_first("count"), "offset")
    )
    ngrams = checkpoint(ngram_counts.withColumn("rarity", rarity_rank))
    long_matches = join_lookup_table(
        ngram_index, ngrams.filter("rarity = 1"), ["piece"]
    ).selectExpr(
        "phrase_id",
        "n_pieces",
        "file_path",
        "book",
        "transform(positions, at -> at - offset) AS starts",
    )
    # Few candidate files remain after the second n-gram, so the rest are looked up in a single step.
    long_matches = _extend_matches(
        _extend_matches(long_matches, ngrams, ngram_index, 2, "2"),
        ngrams,
        ngram_index,
        3,
        "n_pieces",
    )

    matches = long_matches.select("phrase_id", "book", "starts").union(
        short_matches.select("phrase_id", "book", "positions")
    )
    match_counts = write_scratch(
        matches.groupBy("phrase_id", "book").agg(expr("sum(size(starts)) AS n_matches"))
    )
    top_books = top_per_group(match_counts, "phrase_id", [desc("n_matches"), "book"], k)
    results = top_books.join(
        match_counts.groupBy("phrase_id").agg(count("*").alias("n_books")), "phrase_id"
    )
    return join_lookup_table(request_phrases, results, ["phrase_id"]).select(
        "request_id", "rank", "book", "n_matches", "n_books"
    )
