"""Detect benchmark passages in training documents with a positional index, using only Spark SQL."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, expr, transform

from shelfwing.llm.documents import join_on_doc_key, text_or_empty
from shelfwing.llm.positional_index import PositionalIndex, term, words
from shelfwing.operators.skew import join_lookup_table
from shelfwing.workspace import checkpoint, new_scratch_path

WINDOW_SIZE = 13
CONTAMINATION_THRESHOLD_PERCENT = 5

# Counts the positions covered by `spans`, which may overlap and must be sorted by start.
_COVERAGE_SQL = """aggregate(
    spans,
    named_struct('n', 0L, 'reach', 0),
    (sofar, span) -> named_struct(
        'n', sofar.n + greatest(span.stop - greatest(span.start, sofar.reach), 0),
        'reach', greatest(sofar.reach, span.stop)),
    sofar -> sofar.n)"""


def build_benchmark_windows(
    benchmark: DataFrame, window_size: int = WINDOW_SIZE
) -> DataFrame:
    """Return ``item_id``, ``phrase_id`` and ``terms`` for each item's sliding windows of ``window_size`` words.

    An item with fewer words produces a single window, and an item with no words produces none.
    """
    items_df = benchmark.select(
        "item_id", transform(words(text_or_empty()), term).alias("terms")
    )
    windows_sql = f"transform(sequence(1, greatest(size(terms) - {window_size} + 1, 1)), at -> slice(terms, at, {window_size}))"
    windows_df = items_df.filter("size(terms) > 0").selectExpr(
        "item_id", f"explode({windows_sql}) AS terms"
    )
    return windows_df.selectExpr(
        "item_id", "xxhash64(terms) AS phrase_id", "terms"
    ).distinct()


def measure_contamination(
    index: PositionalIndex,
    benchmark: DataFrame,
    window_size: int = WINDOW_SIZE,
    threshold_percent: int = CONTAMINATION_THRESHOLD_PERCENT,
    slop: int = 0,
) -> DataFrame:
    """Measure how much of each indexed document matches windows from ``benchmark`` (``item_id``, ``text``).

    Returns one row per indexed row, including duplicates, with ``doc_id``, ``doc_key``, ``n_words`` and:

    - ``spans``: the word spans of exact matches.
    - ``n_hit``: the number of words covered by those spans.
    - ``item_ids``: the sorted ids of the items that match exactly.
    - ``near_item_ids``: the items that match only when words may be up to ``slop`` positions off.
    - ``contaminated``: whether ``n_hit`` is positive and at least ``threshold_percent`` percent of ``n_words``.

    Null and empty texts have no words. Items that share an id are listed once; an item with a null id counts
    toward hits but is not listed. Texts of any length are indexed in full. An empty index produces no rows,
    and an empty benchmark produces no hits.
    """
    windows_df = checkpoint(build_benchmark_windows(benchmark, window_size))
    matches_df = index.search(windows_df.select("phrase_id", "terms").distinct(), slop)
    span_sql = "named_struct('start', start, 'stop', start + length)"
    doc_matches_df = (
        join_lookup_table(
            matches_df, windows_df.select("phrase_id", "item_id"), ["phrase_id"]
        )
        .groupBy("doc")
        .agg(
            expr(f"sort_array(collect_set(IF(exact, {span_sql}, NULL))) AS spans"),
            expr("sort_array(collect_set(IF(exact, item_id, NULL))) AS item_ids"),
            expr("sort_array(collect_set(item_id)) AS all_item_ids"),
        )
    )
    report_df = index.documents().join(doc_matches_df, "doc", "left")
    report_df = report_df.withColumns(
        {
            name: coalesce(name, array())
            for name in ("spans", "item_ids", "all_item_ids")
        }
    )
    return report_df.selectExpr(
        "doc_key.doc_id",
        "doc_key",
        "n_words",
        "spans",
        f"{_COVERAGE_SQL} AS n_hit",
        "item_ids",
        "array_except(all_item_ids, item_ids) AS near_item_ids",
    ).withColumn(
        "contaminated",
        expr(f"n_hit > 0 AND 100 * n_hit >= {threshold_percent} * n_words"),
    )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_SIZE,
    threshold_percent: int = CONTAMINATION_THRESHOLD_PERCENT,
) -> DataFrame:
    """Drop the rows of ``documents`` that ``measure_contamination`` flags as contaminated, keeping all columns."""
    index = PositionalIndex.build(
        documents, new_scratch_path(documents.sparkSession, "postings")
    )
    report_df = measure_contamination(index, benchmark, window_size, threshold_percent)
    return join_on_doc_key(
        documents,
        report_df.filter("contaminated").select("doc_key").distinct(),
        "left_anti",
    )
