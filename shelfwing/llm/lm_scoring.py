"""Scores documents with a byte-level context-tree weighting model and a unigram baseline."""

import math

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import octet_length

from shelfwing.llm.context_tree import (
    BRANCH_DEPTH,
    DEPTH,
    MAX_DEPTH,
    extract_byte_ngrams,
    compute_ngram_code_lengths,
)
from shelfwing.llm.documents import doc_id, valid_utf8_text
from shelfwing.llm.token_sums import (
    COMMON_BYTES,
    TokenValues,
    count_tokens,
    sum_token_values,
)
from shelfwing.workspace import write_scratch


def _tokenize_words(texts: pa.Array) -> pa.ListArray:
    """Lowercase each text, split it on ASCII whitespace and append an empty string as the end-of-text token."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    terminated = pc.if_else(
        pc.equal(trimmed, ""), trimmed, pc.binary_join_element_wise(trimmed, "", " ")
    )
    return pc.ascii_split_whitespace(terminated)


def score_documents(
    documents: DataFrame,
    held_out: Column,
    depth: int = DEPTH,
    common_bytes: int = COMMON_BYTES,
) -> DataFrame:
    """Train on all rows except those where ``held_out`` is true, then score every row. ASCII letters are lowercased.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words plus one end-of-text token), ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (the log10 probability under a unigram model with add-one smoothing),
    ``score`` (the log10 probability of the text's bytes and end marker under context-tree weighting with up to
    ``depth`` bytes of context) and the corresponding ``bits_per_byte``. Scoring does not update the model.

    A null or empty text consists of the end-of-text token only. Duplicate rows are counted and scored separately,
    ids may be null, and other columns are ignored. With no training rows, every byte costs eight bits.
    ``common_bytes`` limits how much of each model is broadcast to all tasks; it does not affect the result.
    Texts are never truncated, and empty input produces empty output.
    """
    if not BRANCH_DEPTH <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be from {BRANCH_DEPTH} to {MAX_DEPTH}")

    def tokenize_ngrams(texts: pa.Array) -> pa.ListArray:
        return extract_byte_ngrams(pc.ascii_lower(texts), depth)

    texts = documents.select(
        doc_id(), valid_utf8_text(), (~held_out.eqNullSafe(True)).alias("train")
    )
    word_counts = count_tokens(texts, _tokenize_words, "string")
    n_tokens, vocab_size = word_counts.selectExpr(
        "coalesce(sum(n), 0)", "count_if(n > 0)"
    ).first()
    unigrams = word_counts.selectExpr(
        "token",
        "n_all",
        "1D AS n_tokens",
        "double(n > 0) AS n_known",
        f"log10((n + 1) / {n_tokens + vocab_size + 1}D) AS base_score",
    )
    code_lengths = write_scratch(
        compute_ngram_code_lengths(
            count_tokens(texts, tokenize_ngrams, "bigint"), depth
        )
    )
    models = [
        TokenValues(_tokenize_words, unigrams),
        TokenValues(tokenize_ngrams, code_lengths),
    ]
    return sum_token_values(
        texts.withColumn("n_bytes", octet_length("text")), models, common_bytes
    ).selectExpr(
        "doc_id",
        "NOT train AS held_out",
        "bigint(n_tokens) AS n_tokens",
        "bigint(n_known) AS n_known",
        f"{n_tokens}L AS train_tokens",
        "base_score",
        f"-code_bits * {math.log10(2)}D AS score",
        "code_bits / (n_bytes + 1) AS bits_per_byte",
    )
