"""A persistent positional inverted index with phrase and proximity search, implemented in pure Spark SQL.

Each task indexes its own documents and writes their postings sorted by term. The build therefore never shuffles
postings, and even the most frequent term's posting list is spread across all files. A lexicon stores the length of
every posting list, so a search can be planned without reading any postings. The search then scans them twice: once
for the two rarest terms of each phrase, and once for the remaining terms in documents where those two match.
"""

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    expr,
    inline,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_extract_all,
    translate,
    when,
    xxhash64,
)

from shelfwing.llm.documents import DOC_KEY_TYPE, doc_key, text_or_empty
from shelfwing.operators.skew import join_lookup_table
from shelfwing.workspace import checkpoint, write_scratch

# Matches sequences of ASCII letters, ASCII digits and non-ASCII characters.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

POSTINGS_SCHEMA = f"term bigint, doc bigint, pos int, doc_key {DOC_KEY_TYPE}"
LEXICON_SCHEMA = "term bigint, count bigint"

# Join on position buckets of this size to avoid a quadratic blowup when a word repeats within a document.
POSITION_BUCKET_SIZE = 32

# Counts the phrase terms matched to distinct positions, greedily assigning each the earliest one available.
_MATCH_POSITIONS_SQL = """aggregate(
    sort_array(hits),
    named_struct('n', 0, 'term', bigint(NULL), 'offset', 0, 'pos', 0),
    (last, hit) -> IF(
        hit.term = last.term AND (hit.offset = last.offset OR hit.pos <= last.pos),
        last,
        named_struct('n', last.n + 1, 'term', hit.term, 'offset', hit.offset, 'pos', hit.pos)),
    last -> last.n)"""


def words(text: Column) -> Column:
    """Tokenize text into words, preserving case."""
    return regexp_extract_all(text, lit(WORD), 0)


def term(word: Column) -> Column:
    """Return the 64-bit hash used to index a word. Only ASCII letters are lowercased before hashing."""
    ascii_lower = translate(word, string.ascii_uppercase, string.ascii_lowercase)
    return xxhash64(
        when(octet_length(word) == length(word), lower(word)).otherwise(ascii_lower)
    )


@dataclass(frozen=True)
class PositionalIndex:
    """An inverted index with one posting per word occurrence: ``term``, row id ``doc`` and zero-based ``pos``.

    A sentinel posting for the empty string follows each row's last word and stores the row's ``doc_key``. The
    ``lexicon`` maps each ``term`` to its posting ``count``.
    """

    postings: DataFrame
    lexicon: DataFrame

    @classmethod
    def build(cls, documents: DataFrame, path: str) -> "PositionalIndex":
        """Index every row of ``documents`` and write the index to ``path``, which must be a new directory."""
        words_with_sentinel = array_append(words(text_or_empty()), "")
        tokenized_df = documents.select(
            monotonically_increasing_id().alias("doc"),
            doc_key(),
            words_with_sentinel.alias("words"),
        )
        word = col("word")
        postings = tokenized_df.select(
            "doc", "doc_key", posexplode("words").alias("pos", "word")
        ).select(
            term(word).alias("term"),
            "doc",
            "pos",
            when(word == "", col("doc_key")).alias("doc_key"),
        )
        spark = documents.sparkSession
        postings.sortWithinPartitions("term").write.parquet(f"{path}/postings")
        stored_postings = spark.read.schema(POSTINGS_SCHEMA).parquet(f"{path}/postings")
        stored_postings.groupBy("term").count().write.parquet(f"{path}/lexicon")
        return cls.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PositionalIndex":
        """Load an index written by ``build``."""
        postings = spark.read.schema(POSTINGS_SCHEMA).parquet(f"{path}/postings")
        return cls(
            postings, spark.read.schema(LEXICON_SCHEMA).parquet(f"{path}/lexicon")
        )

    def documents(self) -> DataFrame:
        """Return ``doc``, ``doc_key`` and ``n_words`` for every indexed row."""
        sentinels = self.postings.filter(col("term") == term(lit("")))
        return sentinels.selectExpr("doc", "doc_key", "bigint(pos) AS n_words")

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all occurrences of ``phrases``, each given as a unique ``phrase_id`` and an array of ``terms``.

        Returns ``phrase_id``, ``doc``, ``start``, ``length`` and ``exact``. A match is anchored on the phrase's
        rarest term. Every other term must be within ``slop`` of its expected position, and the match is ``exact``
        if all terms are at their expected positions. A word cannot match more than one term. Matches may overlap,
        and an empty phrase has no matches.
        """
        plans = checkpoint(self._rarest_first(phrases))
        rare_postings = write_scratch(
            _select_planned_postings(
                self.postings, plans.select(F.slice("lists", 1, 2).alias("lists"))
            )
        )
        anchor_terms = plans.selectExpr(
            "phrase_id",
            "length",
            "inline(slice(lists, 1, 1))",
            "get(lists, 1) AS second",
        )
        anchors = join_lookup_table(rare_postings, anchor_terms, ["term"]).selectExpr(
            "phrase_id",
            "doc",
            "pos - offset AS start",
            "length",
            "pos AS anchor",
            "second",
        )
        key_cols = anchors.drop("second").columns
        single_term_matches = anchors.filter("length = 1").select(
            *key_cols, lit(True).alias("exact")
        )
        candidates = _join_within_slop(
            anchors.filter("length > 1").select(*key_cols, "second.*"),
            rare_postings,
            slop,
        )
        candidates = checkpoint(candidates.select(key_cols).distinct())

        # Few candidates remain after the second term, so read all posting lists except the rarest in one pass.
        remaining_terms = plans.select(
            "phrase_id", F.slice("lists", 2, col("length")).alias("lists")
        )
        probes = join_lookup_table(candidates, remaining_terms, ["phrase_id"]).select(
            *key_cols, inline("lists")
        )
        candidate_postings = join_lookup_table(
            self.postings, candidates.select("doc").distinct(), ["doc"], "left_semi"
        )
        grouped_hits = _join_within_slop(
            probes, _select_planned_postings(candidate_postings, remaining_terms), slop
        ).groupBy(key_cols)
        candidate_hits = grouped_hits.agg(
            expr("count_if(pos = start + offset) = length - 1 AS exact"),
            expr("collect_list(struct(term, offset, pos)) AS hits"),
        )
        matches = candidate_hits.filter(
            f"exact OR (size(hits) >= length - 1 AND {_MATCH_POSITIONS_SQL} = length - 1)"
        )
        return matches.drop("hits").unionByName(single_term_matches).drop("anchor")

    def _rarest_first(self, phrases: DataFrame) -> DataFrame:
        """Return each phrase's posting ``lists`` to intersect, shortest first, skipping phrases with unindexed terms."""
        terms = phrases.selectExpr(
            "phrase_id", "size(terms) AS length", "posexplode(terms) AS (offset, term)"
        )
        term_counts = join_lookup_table(
            terms,
            self.lexicon.join(terms.select("term").distinct(), "term", "left_semi"),
            ["term"],
        )
        sorted_lists = expr(
            "sort_array(collect_list(struct(count, offset, term))) AS lists"
        )
        return (
            term_counts.groupBy("phrase_id", "length")
            .agg(sorted_lists)
            .filter("size(lists) = length")
        )


def _select_planned_postings(postings: DataFrame, plans: DataFrame) -> DataFrame:
    """Filter ``postings`` to the terms in the ``lists`` column of ``plans``."""
    terms = plans.selectExpr("explode(lists.term) AS term").distinct()
    return join_lookup_table(
        postings.select("term", "doc", "pos"), terms, ["term"], "left_semi"
    )


def _join_within_slop(probes: DataFrame, postings: DataFrame, slop: int) -> DataFrame:
    """Join each probe to its term's postings within ``slop`` of ``start + offset``, excluding the ``anchor`` position."""
    buckets_sql = f"sequence((start + offset - {slop}) div {POSITION_BUCKET_SIZE}, (start + offset + {slop}) div {POSITION_BUCKET_SIZE})"
    # Force a sort-merge join: postings compress so well that Spark would underestimate long lists and broadcast them.
    bucketed_postings = postings.withColumn(
        "cell", expr(f"pos div {POSITION_BUCKET_SIZE}")
    ).hint("merge")
    joined_df = probes.selectExpr("*", f"explode({buckets_sql}) AS cell").join(
        bucketed_postings, ["doc", "term", "cell"]
    )
    return joined_df.filter(f"abs(pos - start - offset) <= {slop} AND pos != anchor")
