"""Extracts the main text of web pages by labelling their blocks with a minimum cut.

A classifier scores each block with its log-odds of being content, which sets the capacity of its edge to the
source or sink. Smoothness edges penalise different labels on blocks that are consecutive or close in the DOM
tree, so a short line inside an article is kept and an isolated sentence among menus is dropped.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, xxhash64

from shelfwing.llm.batches import list_array, map_text_batches, iter_text_chunks
from shelfwing.llm.documents import sample_training_rows, valid_utf8_text
from shelfwing.llm.html_blocks import HEADING_TAGS, Block, extract_blocks
from shelfwing.llm.linear_models import fit_linear, logistic_loss
from shelfwing.llm.min_cut import find_min_cut_source_set

SAMPLE_PAGES = 2000
SAMPLE_BLOCKS = 50_000

# Prior weights of the shape and cue features. Training starts from these and is regularised towards them.
SHAPE_WEIGHTS = {
    "bias": -4.5,
    "log_length": 0.6,
    "link_share": -8.0,
    "ends_sentence": 0.5,
    "is_paragraph": 0.5,
    "is_heading": 1.0,
    "is_title": 1.0,
    "parent_share": 3.5,
    "has_copyright_sign": -2.0,
}
CUE_WEIGHTS = {
    "article": 5.0,
    "main": 3.5,
    "content_name": 1.5,
    "furniture_tag": -12.0,
    "advert_name": -12.0,
    "comment_name": -12.0,
    "furniture_name": -14.0,
    "page_header": -10.0,
    "form": -10.0,
}
PRIOR_WEIGHTS = SHAPE_WEIGHTS | CUE_WEIGHTS
RIDGE_PENALTY = 0.01

# In priority order: only the first of these cues present on a block is used.
CONTENT_CUES = ("article", "main", "content_name")

# Cues that often wrap an entire article, and the weight multiplier for prose that is marked up as content.
LAYOUT_CUES = ("furniture_name", "page_header", "form")
MARKED_PROSE_WEIGHT = 8

# Log-odds penalty for labelling a block differently from the previous one in its page, parent and grandparent.
SMOOTHNESS_COSTS = (0.25, 1.25, 0.5)

# Scale factor for converting log-odds to integer edge capacities.
CAPACITY_SCALE = 100


def _compute_cue_strengths(blocks: list[Block]) -> Iterator[list[float]]:
    """Yield each block's cue strengths, ignoring layout cues that wrap most of the prose and so carry no signal.

    A wrapper must span more than one block, so a page that contains only a notice keeps that notice's cues.
    """
    prose_by_layout = {frozenset(): []}
    for block in blocks:
        if all(kind in LAYOUT_CUES or kind in CONTENT_CUES for kind in block.cues):
            layout = frozenset(
                block.cues[kind] for kind in LAYOUT_CUES if kind in block.cues
            )
            weight = (
                MARKED_PROSE_WEIGHT
                if "article" in block.cues or "main" in block.cues
                else 1
            )
            prose_by_layout.setdefault(layout, []).append(
                block.prose_chars * weight / (2 if layout else 1)
            )
    wrapper_cues = max(
        prose_by_layout,
        key=lambda layout: sum(prose_by_layout[layout])
        * (len(prose_by_layout[layout]) > 1 or not layout),
    )
    for block in blocks:
        superseded = [kind for kind in CONTENT_CUES if kind in block.cues][1:]
        strengths = {
            kind: cue.strength
            for kind, cue in block.cues.items()
            if cue not in wrapper_cues and kind not in superseded
        }
        yield [strengths.get(kind, 0) for kind in CUE_WEIGHTS]


def _extract_features(blocks: list[Block]) -> np.ndarray:
    """Return a page's feature matrix, with one row per block and columns in ``PRIOR_WEIGHTS`` order."""
    prose_by_parent = Counter()
    for block in blocks:
        prose_by_parent[block.parent] += block.prose_chars
    max_prose_chars = max(1, *prose_by_parent.values(), 0)
    rows = [
        (
            1,
            math.log(len(block.text)),
            min(block.link_chars / len(block.text), 1),
            block.text[-1] in '.!?…。"”',
            block.tag == "p",
            block.tag in HEADING_TAGS,
            block.tag == "h1",
            prose_by_parent[block.parent] / max_prose_chars,
            "©" in block.text,
            *strengths,
        )
        for block, strengths in zip(blocks, _compute_cue_strengths(blocks))
    ]
    return np.array(rows, np.float64).reshape(-1, len(PRIOR_WEIGHTS))


def _build_smoothness_edges(blocks: list[Block]) -> Iterator[tuple[int, int, int]]:
    scopes = (
        [0] * len(blocks),
        [block.parent for block in blocks],
        [block.grandparent for block in blocks],
    )
    for element_ids, cost in zip(scopes, SMOOTHNESS_COSTS):
        last_index = {}
        weight = round(cost * CAPACITY_SCALE)
        for index, element_id in enumerate(element_ids):
            if element_id in last_index:
                yield last_index[element_id], index, weight
            last_index[element_id] = index


def _label_training_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Label blocks by their enclosing article or boilerplate tag, zeroing those features to avoid label leakage."""
    article_col, boilerplate_col = (
        list(PRIOR_WEIGHTS).index(kind) for kind in ("article", "furniture_tag")
    )
    negative_cue_cols = [
        i
        for i, (name, weight) in enumerate(PRIOR_WEIGHTS.items())
        if name in CUE_WEIGHTS and weight < 0
    ]
    for chunk in iter_text_chunks(batches, "html"):
        features = np.concatenate(
            [
                _extract_features(extract_blocks(html))
                for html in chunk["html"].to_pylist()
            ]
        )
        is_content = (features[:, article_col] > 0) & ~features[
            :, negative_cue_cols
        ].any(axis=1)
        has_label = is_content | (features[:, boilerplate_col] > 0)
        features[:, [article_col, boilerplate_col]] = 0
        feature_lists = list_array(
            features[has_label].ravel(),
            np.arange(has_label.sum() + 1) * features.shape[1],
        )
        yield pa.record_batch(
            {"features": feature_lists, "is_content": is_content[has_label]}
        )


@dataclass(frozen=True)
class BlockClassifier:
    """Logistic regression over a block's shape features and markup cues."""

    weights: tuple[float, ...] = tuple(PRIOR_WEIGHTS.values())

    @classmethod
    def fit(
        cls,
        pages: DataFrame,
        max_pages: int = SAMPLE_PAGES,
        max_blocks: int = SAMPLE_BLOCKS,
    ) -> "BlockClassifier":
        """Train on at most ``max_blocks`` blocks sampled from at most ``max_pages`` pages.

        Labels come from pages that mark up their articles and boilerplate, and the learned weights generalise
        to pages that do not. If the sample has no such pages, the prior weights are kept.
        """
        sample = sample_training_rows(
            pages.select("page_id", valid_utf8_text("html")), "page_id", max_pages
        )
        blocks = map_text_batches(
            sample, _label_training_blocks, "features array<double>, is_content boolean"
        )
        table = (
            blocks.orderBy(xxhash64("features", "is_content"))
            .limit(max_blocks)
            .toArrow()
        )
        features = (
            table["features"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, len(PRIOR_WEIGHTS))
        )
        weights = fit_linear(
            features,
            table["is_content"].to_numpy(),
            logistic_loss,
            RIDGE_PENALTY,
            np.array(cls().weights),
        )
        return cls(tuple(weights.tolist()))

    def main_text(self, html: str) -> str:
        """Return the text of the blocks that the page's minimum cut labels as content, one block per line."""
        blocks = extract_blocks(html)
        log_odds = _extract_features(blocks) @ self.weights
        content_indices = find_min_cut_source_set(
            np.rint(log_odds * CAPACITY_SCALE).astype(int).tolist(),
            _build_smoothness_edges(blocks),
        )
        return "\n".join(blocks[i].text for i in sorted(content_indices))


def extract_text(pages: DataFrame, classifier: BlockClassifier) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` extracted from ``html`` and its ``n_chars`` for every row.

    Blocks are joined with newlines in page order, and ``<br>`` also ends a block. Null, empty and all-boilerplate
    pages produce empty text, as does a tie between the labels. Malformed HTML is parsed on a best-effort basis,
    with no limit on length or nesting depth. Duplicate rows and null ids or URLs pass through, other columns are
    ignored, and empty input produces empty output.
    """

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, "html"):
            texts = pa.array(
                [classifier.main_text(html) for html in chunk["html"].to_pylist()],
                pa.string(),
            )
            yield chunk.drop_columns("html").append_column("text", texts)

    html_df = pages.select(
        col("page_id").cast("bigint"), "url", valid_utf8_text("html")
    )
    extracted = map_text_batches(
        html_df, extract_batches, "page_id bigint, url string, text string"
    )
    return extracted.withColumn("n_chars", length("text").cast("bigint"))
