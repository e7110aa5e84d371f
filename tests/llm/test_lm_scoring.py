import math
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit, median

from shelfwing.llm import queries, queries_sql
from shelfwing.llm.lm_scoring import score_documents
from shelfwing.workspace import checkpoint
from tests.llm.support import (
    assert_leading_columns_match_sql,
    make_random_text,
    make_table_df,
)
from tests.support import assert_rows, rows


def get_bit_contexts(text, depth):
    """Yield ((bit prefix, *previous bytes in reverse), bit) for each bit of the text and its terminator."""
    data = b"\xff" * depth + (text or "").encode().lower() + b"\xff"
    for offset in range(depth, len(data)):
        bits = f"{data[offset]:08b}"
        for bit_index in range(8):
            yield (bits[:bit_index], *data[offset - depth : offset][::-1]), int(
                bits[bit_index]
            )


class SequentialContextTree:
    """Reference implementation of standard context-tree weighting, updated one bit at a time."""

    def __init__(self):
        self.nodes = defaultdict(
            lambda: {"counts": [0, 0], "own": 0.0, "children": 0.0, "weighted": 0.0}
        )

    def code(self, context, bit, learn):
        """Return the bit's natural log probability, i.e. the change in the root's weighted log probability."""
        delta = None
        for length in range(len(context), 0, -1):
            node = self.nodes[context[:length]]
            log_kt = node["own"] + math.log(
                (node["counts"][bit] + 0.5) / (sum(node["counts"]) + 1)
            )
            log_children = log_kt if delta is None else node["children"] + delta
            log_weighted = max(log_kt, log_children) + math.log(
                (1 + math.exp(-abs(log_kt - log_children))) / 2
            )
            delta = log_weighted - node["weighted"]
            if learn:
                node["counts"][bit] += 1
                node.update(own=log_kt, children=log_children, weighted=log_weighted)
        return delta


@pytest.mark.parametrize("depth, common_bytes", [(2, 0), (4, 2000), (6, 10**6)])
def test_scores_match_sequential_context_tree_weighting(spark, depth, common_bytes):
    texts = [
        make_random_text(1, 150),
        "Abra cadabra ÉÉ 😀\x00",
        None,
        "",
        " \t\n",
        "aaaa" * 500,
        make_random_text(2, 40),
        "unseen Ω",
    ]
    documents = [*enumerate(texts), (1, texts[1]), (1, "another text"), (None, "no id")]
    tree = SequentialContextTree()
    for doc_id, text in documents:
        if doc_id not in (6, 7):
            for context, bit in get_bit_contexts(text, depth):
                tree.code(context, bit, learn=True)
    expected = [
        (
            doc_id,
            len((text or "").encode().split()) + 1,
            sum(
                tree.code(context, bit, learn=False)
                for context, bit in get_bit_contexts(text, depth)
            )
            / math.log(10),
        )
        for doc_id, text in documents
    ]
    scores_df = score_documents(
        make_table_df(spark, "documents", documents),
        col("doc_id") >= 6,
        depth,
        common_bytes,
    )
    assert_rows(scores_df.select("doc_id", "n_tokens", "score"), expected)


def test_baseline_matches_sql_and_held_out_text_is_compressed(spark, sample_dir):
    scores_df = checkpoint(queries.language_model_scores(spark, sample_dir))
    assert_leading_columns_match_sql(scores_df, queries_sql.UNIGRAM_SCORES, sample_dir)
    assert 1 < scores_df.filter("held_out").agg(median("bits_per_byte")).first()[0] < 3


def test_untrained_model_scores_long_text_at_eight_bits_per_byte(spark):
    scores_df = score_documents(
        make_table_df(spark, "documents", [(1, "ab " * 1_000_000)]), lit(True)
    )
    assert_rows(
        scores_df.select("n_tokens", "n_known", "train_tokens", "bits_per_byte"),
        [(1_000_001, 0, 0, 8.0)],
    )


def test_empty_table(spark):
    assert (
        rows(score_documents(make_table_df(spark, "documents", []), lit(False))) == []
    )
