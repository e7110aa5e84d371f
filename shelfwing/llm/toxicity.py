"""Scores documents for toxicity with a sentence-level string-kernel support vector machine (SVM).

A Nyström approximation embeds each sentence as a low-dimensional vector, on which the SVM is trained. Its landmarks
are character n-grams that distinguish toxic documents. The SVM is then retrained with virtual examples (Schölkopf,
Burges and Vapnik, 1996): high-scoring toxic sentences with a character inserted into every match. A document's score
is based on the decision values in its most toxic passages, so clean text around an insult does not dilute it.
"""

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    desc,
    expr,
    length,
    sort_array,
)

from shelfwing.llm.batches import (
    Batches,
    list_array,
    list_offsets,
    map_text_batches,
    sizes_to_offsets,
    segment_sums,
    iter_text_chunks,
)
from shelfwing.llm.documents import (
    DOC_KEY_TYPE,
    doc_id,
    doc_key,
    join_on_doc_key,
    sample_training_rows,
    valid_utf8_text,
)
from shelfwing.llm.linear_models import (
    fit_linear,
    logistic_loss,
    sigmoid,
    squared_hinge_loss,
)
from shelfwing.llm.sentences import split_sentences
from shelfwing.llm.string_kernel import SubsequenceKernel, Landmarks
from shelfwing.operators.ranking import top_per_group
from shelfwing.operators.skew import join_lookup_table
from shelfwing.workspace import checkpoint, get_parallelism

TOXICITY_THRESHOLD = 0.3

SAMPLE_PER_LABEL = 3000
SAMPLE_SENTENCES = 12_000
N_LANDMARKS = 128

# A landmark candidate must be MIN_ODDS_RATIO times more frequent in toxic documents, with a log-likelihood ratio of
# at least MIN_SURPRISE nats. Candidates are ranked by n_toxic / (n_clean + DOUBT), where DOUBT is a smoothing term.
MIN_ODDS_RATIO = 5
MIN_SURPRISE = 6
DOUBT = 4
CANDIDATES_PER_LANDMARK = 32

# Decay factor applied to a toxic document's weight each time a landmark it contains is selected.
SAY_LEFT = 0.7

# Decision values are clipped to this range, over which a sentence's evidence grows from zero to its maximum.
# Evidence is quantised so that a text's score does not depend on floating-point rounding in sums over its batch.
EVIDENCE_MARGINS = (-0.5, 2.0)
EVIDENCE_STEPS = 1024

# Toxic sentences with a decision value above the threshold yield virtual examples, weighted relative to a real one.
HIGH_TOXICITY_THRESHOLD = 0.5
VIRTUAL_EXAMPLE_WEIGHT = 0.3

# Sizes, in sentences, of the sliding windows over which evidence is summed.
PASSAGE_SIZES = (1, 8, 32)

# Smoothing term added to the text length when computing evidence per thousand characters.
EXTRA_CHARACTERS = 100

SVM_L2_PENALTY = 3e-4
CALIBRATION_L2_PENALTY = 1e-4

# Prior calibration weights: a text is assumed clean, and every evidence feature raises its toxicity score.
DEFAULT_CALIBRATION = np.array([-5.0, *[1.0] * (len(PASSAGE_SIZES) + 1)])

CHUNK_BYTES = 128 * 1024


@dataclass(frozen=True)
class ToxicityModel:
    """A trained SVM (``coefficients`` for the landmark features and a ``bias``) with its ``calibration`` weights."""

    landmarks: Landmarks
    coefficients: np.ndarray
    bias: float
    calibration: np.ndarray

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Return calibration features per text: an intercept, log1p of each window size's peak evidence, and log1p of density."""
        sentences = split_sentences(texts)
        sentence_ids, matches = self.landmarks.matches(sentences)
        match_scores = self.landmarks.match_values(self.coefficients)[matches]
        decisions = np.clip(
            np.bincount(sentence_ids, match_scores, len(sentences.bounds) - 1)
            + self.bias,
            *EVIDENCE_MARGINS,
        )
        prefix_sums = (
            sizes_to_offsets(
                np.rint((decisions - EVIDENCE_MARGINS[0]) * EVIDENCE_STEPS)
            )
            / EVIDENCE_STEPS
        )
        starts = sentences.offsets[:-1]
        stops = np.arange(1, len(prefix_sums))
        min_starts = np.repeat(starts, np.diff(sentences.offsets))
        window_sums = (
            prefix_sums[stops] - prefix_sums[np.maximum(stops - size, min_starts)]
            for size in PASSAGE_SIZES
        )
        max_evidence = [np.maximum.reduceat(totals, starts) for totals in window_sums]
        density = (
            1000
            * np.diff(prefix_sums[sentences.offsets])
            / (np.diff(sentences.bounds[sentences.offsets]) + EXTRA_CHARACTERS)
        )
        return np.column_stack(
            [np.ones(len(texts)), *np.log1p([*max_evidence, density])]
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return sigmoid((self.evidence(texts) * self.calibration).sum(axis=1))


def _extract_char_ngrams(sample: DataFrame, lengths: tuple[int, ...]) -> DataFrame:
    """Return each document's distinct character n-grams (``piece``) of the given lengths, from space-padded words."""

    def extract_ngrams(text: str) -> list[str]:
        words = (f" {word} " for word in set(text.split()))
        return list(
            {
                word[i : i + size]
                for word in words
                for size in lengths
                for i in range(len(word) - size + 1)
            }
        )

    def extract_batches(batches: Batches) -> Batches:
        for chunk in iter_text_chunks(batches, limit=CHUNK_BYTES):
            ngrams = pa.array(
                map(extract_ngrams, split_sentences(chunk["text"]).plain_texts()),
                pa.list_(pa.string()),
            )
            yield chunk.select(["doc_id", "toxic"]).append_column("pieces", ngrams)

    doc_ngrams = map_text_batches(
        sample, extract_batches, "doc_id bigint, toxic boolean, pieces array<string>"
    )
    return doc_ngrams.selectExpr("doc_id", "toxic", "explode(pieces) AS piece")


def _select_candidate_ngrams(
    sample: DataFrame, toxic_fraction: float, lengths: tuple[int, ...], limit: int
) -> pa.Table:
    """Return significant n-grams with the toxic documents that contain them, selected round-robin across documents.

    Every document contributes its best n-gram, then its next best. A global ranking would let the n-grams
    of one heavily duplicated toxic text fill every slot.
    """

    def log_likelihood_sql(count_col: str, fraction: float) -> str:
        return f"coalesce({count_col} * ln(try_divide({count_col}, {fraction}D * (n_toxic + n_clean))), 0)"

    by_ngram = _extract_char_ngrams(sample, lengths).groupBy("piece")
    significant = by_ngram.agg(
        expr("count_if(toxic) AS n_toxic"), expr("count_if(NOT toxic) AS n_clean")
    ).filter(
        f"n_toxic / (n_clean + 1) * {1 - toxic_fraction}D >= {MIN_ODDS_RATIO * toxic_fraction}D "
        f"AND {log_likelihood_sql('n_toxic', toxic_fraction)} + {log_likelihood_sql('n_clean', 1 - toxic_fraction)} >= {MIN_SURPRISE}"
    )
    toxic_ngrams = checkpoint(
        join_lookup_table(
            _extract_char_ngrams(sample.filter("toxic"), lengths),
            significant,
            ["piece"],
        )
    )
    score_order = [expr(f"n_toxic / (n_clean + {DOUBT})").desc(), "piece"]
    best_ranks = (
        top_per_group(toxic_ngrams, "doc_id", score_order, limit)
        .groupBy(significant.columns)
        .agg(F.min("rank").alias("turn"))
    )
    selected = toxic_ngrams.join(
        broadcast(best_ranks.orderBy("turn", *score_order).limit(limit)),
        "piece",
        "left_semi",
    )
    posting_lists = selected.groupBy("piece", "n_clean").agg(
        sort_array(collect_list("doc_id")).alias("holders")
    )
    longest_first = [("size", "descending"), ("piece", "ascending")]
    return (
        posting_lists.withColumn("size", length("piece"))
        .toArrow()
        .sort_by(longest_first)
    )


def _select_by_greedy_coverage(candidates: pa.Table, limit: int) -> list[str]:
    """Greedily select the highest-scoring n-grams, down-weighting documents that are already covered."""
    posting_lists = candidates["holders"].combine_chunks()
    offsets, (doc_ids, doc_indices) = list_offsets(posting_lists), np.unique(
        posting_lists.flatten().to_numpy(), return_inverse=True
    )
    doc_weights = np.ones(len(doc_ids))
    costs = candidates["n_clean"].to_numpy() + float(DOUBT)
    selected = []
    for _ in range(min(limit, len(candidates))):
        best = int((segment_sums(doc_weights[doc_indices], offsets) / costs).argmax())
        doc_weights[doc_indices[offsets[best] : offsets[best + 1]]] *= SAY_LEFT
        costs[best] = np.inf
        selected.append(candidates["piece"][best].as_py())
    return selected


def _featurize_sentences(batches: Batches, landmarks: Landmarks) -> Batches:
    """Yield batches with one row per sentence: its landmark ``matches`` and its document's label."""
    for chunk in iter_text_chunks(batches, limit=CHUNK_BYTES):
        sentences = split_sentences(chunk["text"])
        sentence_ids, matches = landmarks.matches(sentences)
        offsets = sizes_to_offsets(
            np.bincount(sentence_ids, minlength=len(sentences.bounds) - 1)
        )
        toxic = np.repeat(
            chunk["toxic"].to_numpy(zero_copy_only=False), np.diff(sentences.offsets)
        )
        yield pa.record_batch(
            {
                "toxic": toxic,
                "matches": list_array(
                    matches[np.lexsort([matches, sentence_ids])], offsets
                ),
            }
        )


def _fit_svm(
    sample: DataFrame,
    landmarks: Landmarks,
    class_weights: np.ndarray,
    max_sentences: int,
) -> ToxicityModel:
    """Fit the SVM on deduplicated, count-weighted sentences, capped by priority sampling (Duffield et al., 2007)."""
    if not landmarks:
        return ToxicityModel(landmarks, np.zeros(0), -1.0, DEFAULT_CALIBRATION)
    featurize = partial(_featurize_sentences, landmarks=landmarks)
    sentence_counts = (
        map_text_batches(sample, featurize, "toxic boolean, matches array<bigint>")
        .groupBy("toxic", "matches")
        .count()
    )
    prioritized = sentence_counts.withColumn(
        "priority",
        expr("count * 1e9 / (pmod(xxhash64(toxic, matches), 1000000000) + 1)"),
    )
    table = (
        prioritized.orderBy(desc("priority"), "toxic", "matches")
        .limit(max_sentences + 1)
        .toArrow()
    )
    priority_cutoff = table["priority"][-1].as_py() if len(table) > max_sentences else 0
    table = table[:max_sentences]
    toxic = table["toxic"].to_numpy()
    sentences = table["matches"].to_numpy()
    sample_weights = (
        np.maximum(table["count"].to_numpy(), priority_cutoff)
        * class_weights[toxic.astype(int)]
    )
    whitening = landmarks.whitening()
    match_embeddings = landmarks.match_values(whitening)

    def build_features(examples: list[np.ndarray]) -> np.ndarray:
        rows = np.ones((len(examples), match_embeddings.shape[1] + 1))
        for row, matches in zip(rows, examples):
            match_ids, match_counts = np.unique(matches, return_counts=True)
            row[1:] = match_counts @ match_embeddings[match_ids]
        return rows

    features = build_features(sentences)
    weights = fit_linear(
        features, toxic, squared_hinge_loss, SVM_L2_PENALTY, None, sample_weights
    )
    highly_toxic = toxic & (features @ weights > HIGH_TOXICITY_THRESHOLD)
    features = np.vstack(
        [
            features,
            build_features(
                [
                    landmarks.with_wider_gaps(matches)
                    for matches in sentences[highly_toxic]
                ]
            ),
        ]
    )
    toxic = np.append(toxic, toxic[highly_toxic])
    sample_weights = np.append(
        sample_weights, VIRTUAL_EXAMPLE_WEIGHT * sample_weights[highly_toxic]
    )
    weights = fit_linear(
        features, toxic, squared_hinge_loss, SVM_L2_PENALTY, None, sample_weights
    )
    return ToxicityModel(
        landmarks, whitening @ weights[1:], float(weights[0]), DEFAULT_CALIBRATION
    )


def _calibrate_model(
    sample: DataFrame, model: ToxicityModel, class_weights: np.ndarray
) -> ToxicityModel:
    def compute_evidence(batches: Batches) -> Batches:
        for chunk in iter_text_chunks(batches, limit=CHUNK_BYTES):
            yield pa.record_batch(
                {
                    "toxic": chunk["toxic"],
                    "evidence": list(model.evidence(chunk["text"])),
                }
            )

    table = map_text_batches(
        sample, compute_evidence, "toxic boolean, evidence array<double>"
    ).toArrow()
    evidence = (
        table["evidence"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(table), len(DEFAULT_CALIBRATION))
    )
    toxic = table["toxic"].to_numpy()
    weights = fit_linear(
        evidence,
        toxic,
        logistic_loss,
        CALIBRATION_L2_PENALTY,
        DEFAULT_CALIBRATION,
        class_weights[toxic.astype(int)],
    )
    return replace(model, calibration=weights)


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_per_label: int = SAMPLE_PER_LABEL,
    max_sentences: int = SAMPLE_SENTENCES,
    n_landmarks: int = N_LANDMARKS,
    kernel: SubsequenceKernel = SubsequenceKernel(),
) -> ToxicityModel:
    """Train a toxicity model on at most ``max_per_label`` full texts per label; a text may be a single sentence.

    Each sentence inherits its text's label, and the SVM is fitted on an unbiased sample of ``max_sentences`` distinct
    sentences. ``labels`` has ``doc_id`` and ``toxic`` (1 or 0). Null labels and labels of unknown documents are ignored,
    and conflicting labels resolve to toxic. Features come from the text only. Scores are calibrated to the fraction of
    labelled documents that are toxic; without toxic examples, including for empty input, every text scores nearly 0.
    """
    doc_labels = (
        labels.filter("toxic IS NOT NULL")
        .groupBy(doc_id())
        .agg(expr("max(int(toxic) = 1) AS toxic"))
    )
    doc_labels = checkpoint(
        doc_labels.join(documents.select(doc_id()).distinct(), "doc_id", "left_semi")
    )
    label_counts = dict(doc_labels.groupBy("toxic").count().collect())
    toxic_ids = sample_training_rows(
        doc_labels.filter("toxic"), "doc_id", max_per_label
    )
    clean_ids = sample_training_rows(
        doc_labels.filter("NOT toxic"), "doc_id", max_per_label
    )
    texts = join_lookup_table(
        documents.select(doc_id(), valid_utf8_text()),
        toxic_ids.union(clean_ids),
        ["doc_id"],
    )
    sample = texts.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    sample = checkpoint(sample.repartition(min(get_parallelism(sample), max_per_label)))

    n_labelled = np.array([label_counts.get(label, 0) for label in (False, True)])
    n_sampled = np.minimum(n_labelled, max_per_label)
    class_weights = n_labelled / np.maximum(n_sampled, 1)
    toxic_fraction = float(n_sampled[1] / max(n_sampled.sum(), 1))
    candidates = _select_candidate_ngrams(
        sample, toxic_fraction, kernel.lengths, CANDIDATES_PER_LANDMARK * n_landmarks
    )
    landmarks = Landmarks(_select_by_greedy_coverage(candidates, n_landmarks), kernel)
    return _calibrate_model(
        sample, _fit_svm(sample, landmarks, class_weights, max_sentences), class_weights
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``doc_key`` and a ``score`` from 0 to 1 for every row, based only on its untruncated text.

    Null and empty texts get the score of a text with no evidence. Duplicate rows are each scored, ids may
    be null, other columns are ignored and empty input gives empty output.
    """

    def score_batches(batches: Batches) -> Batches:
        for chunk in iter_text_chunks(batches, limit=CHUNK_BYTES):
            yield pa.record_batch(
                {
                    "doc_key": chunk["doc_key"],
                    "score": model.probabilities(chunk["text"]),
                }
            )

    scores = map_text_batches(
        documents.select(doc_key(), valid_utf8_text()),
        score_batches,
        f"doc_key {DOC_KEY_TYPE}, score double",
    )
    return scores.select("doc_key.doc_id", "doc_key", "score")


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows of ``documents`` that score below ``threshold``, preserving all columns."""
    rejected = score_toxicity(documents, model).filter(col("score") >= threshold)
    return join_on_doc_key(
        documents, rejected.select("doc_key").distinct(), "left_anti"
    )
