"""Toxicity classifier tests. All insults and their misspellings are synthetic test data."""

import math
import random
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwing.llm import queries, toxicity
from shelfwing.llm.sentences import split_sentences
from shelfwing.llm.string_kernel import SubsequenceKernel, Landmarks
from shelfwing.llm.toxicity import (
    TOXICITY_THRESHOLD,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tests.llm.support import (
    make_random_text,
    read_table_tuples,
    make_table_df,
    write_tables,
)
from tests.support import assert_rows, rows

INSULTS = ["nitwit", "blockhead", "dimwit", "halfwit", "numbskull"]


def make_paragraph(seed, *extra_words):
    """Generate eight sentences, inserting the i-th extra word into the i-th sentence."""
    insertions = [*extra_words, *[""] * 8]
    return " ".join(
        f"{make_random_text(f'{seed} {i}', 6)} {insertions[i]} {make_random_text(f'{i} {seed}', 4)}."
        for i in range(8)
    )


@pytest.fixture(scope="module")
def labelled():
    rng = random.Random(1)
    labels = [(i, int(i % 4 == 0)) for i in range(400)]
    return [
        (i, make_paragraph(i, *rng.sample(INSULTS, 2 * toxic))) for i, toxic in labels
    ], labels


@pytest.fixture(scope="module")
def model(spark, labelled):
    documents = labelled[0] + [
        (400, None),
        (401, ""),
        (1, labelled[0][1][1]),
        (None, "no id"),
    ]
    labels = labelled[1] + [(0, 0), (1, None), (400, 0), (401, 0), (999, 1), (None, 1)]
    return train_toxicity(
        make_table_df(spark, "documents", documents),
        make_table_df(spark, "labels", labels),
    )


def subsequences(string, decay, kernel):
    weights = Counter()
    for first in range(len(string)):
        for length in kernel.lengths:
            for rest in combinations(
                range(first + 1, min(first + length + kernel.max_gap, len(string))),
                length - 1,
            ):
                weight = decay ** (rest[-1] - first + 1 - length) * kernel.growth ** (
                    length - max(kernel.lengths)
                )
                weights["".join(string[i] for i in (first, *rest))] += weight
    return weights


def enumerate_kernel_rows(sentences, landmarks):
    columns = []
    for decay in landmarks.kernel.decays:
        vectors = [
            subsequences(f" {sentence} ", decay, landmarks.kernel)
            for sentence in sentences
        ]
        for landmark_vector in (
            subsequences(string, decay, landmarks.kernel)
            for string in landmarks.strings
        ):
            norm = math.hypot(*landmark_vector.values())
            columns.append(
                [
                    sum(vector[key] * landmark_vector[key] for key in landmark_vector)
                    / norm
                    for vector in vectors
                ]
            )
    return np.array(columns).T


def compute_kernel_rows(sentences, landmarks):
    sentence_indices, matches = landmarks.matches(split_sentences(pa.array(sentences)))
    kernel_rows = np.zeros((len(sentences), len(landmarks)))
    np.add.at(
        kernel_rows,
        sentence_indices,
        landmarks.match_values(np.eye(len(landmarks)))[matches],
    )
    return kernel_rows


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.text("abé𝒳", min_size=2, max_size=5), max_size=3).map(" ".join),
        min_size=1,
        max_size=4,
    ),
    st.lists(st.text("abé𝒳 ", min_size=3, max_size=6), min_size=1, max_size=5),
    st.sampled_from([0, 2, 20]),
)
def test_kernel_matches_brute_force(sentences, landmark_strings, max_gap):
    landmarks = Landmarks(
        landmark_strings, SubsequenceKernel(lengths=(3, 4), max_gap=max_gap)
    )
    assert compute_kernel_rows(sentences, landmarks) == pytest.approx(
        enumerate_kernel_rows(sentences, landmarks)
    )


def test_nystroem_features_reproduce_kernel_against_landmarks():
    landmarks = Landmarks(
        [f" {word} " for word in INSULTS], SubsequenceKernel(decays=(0.6,))
    )
    kernel_rows = compute_kernel_rows(["you nittwit", *INSULTS], landmarks)
    features = kernel_rows @ landmarks.whitening()
    assert features[1:] @ features[0] / np.linalg.norm(
        features[1:], axis=1
    ) == pytest.approx(kernel_rows[0])


def test_scores_match_brute_force(spark, model):
    texts = [
        make_paragraph(1),
        make_paragraph(2, "nit wit", "dimwit") + " " + make_paragraph(3, "halfxwit"),
        "dimwit.",
    ]
    expected = []
    for text in texts:
        sentences = [" ".join(sentence.split()) for sentence in text.split(".")[:-1]]
        margins = (
            enumerate_kernel_rows(sentences, model.landmarks) @ model.coefficients
            + model.bias
        )
        sentence_scores = [
            round((min(max(margin, -0.5), 2) + 0.5) * 1024) / 1024 for margin in margins
        ]
        max_passage_scores = [
            max(sum(sentence_scores[i : i + size]) for i in range(len(sentence_scores)))
            for size in toxicity.PASSAGE_SIZES
        ]
        density = (
            1000
            * sum(sentence_scores)
            / (len(" ".join(sentences)) + 1 + toxicity.EXTRA_CHARACTERS)
        )
        expected.append(
            1
            / (
                1
                + math.exp(
                    -model.calibration @ [1, *np.log1p([*max_passage_scores, density])]
                )
            )
        )
    scores_df = score_toxicity(
        make_table_df(spark, "documents", enumerate(texts)), model
    )
    assert_rows(scores_df.select("doc_id", "score"), enumerate(expected))


def test_held_out_recall_is_robust_to_character_insertion_and_hyphenation(
    spark, large_sample_dir
):
    fitted_model = queries.train_toxicity_model(spark, large_sample_dir)
    labels = dict(read_table_tuples(large_sample_dir, "labels"))
    documents = read_table_tuples(large_sample_dir, "documents")
    rng = random.Random(1)
    toxic_texts = [
        text
        for doc_id, text in documents
        if labels.get(doc_id) == 1 and zlib.crc32(str(doc_id).encode()) % 4 == 2
    ]
    doc_freqs = Counter(
        word for text in toxic_texts for word in set(re.findall("[a-z]{4,}", text))
    )
    clean_words = {
        word
        for doc_id, text in documents
        if labels.get(doc_id) == 0
        for word in re.findall("[a-z]+", text)
    }
    insults = [
        word
        for word, count in doc_freqs.items()
        if count > 9 and word not in clean_words
    ]
    assert len(insults) >= 10

    def obfuscate(text, characters):
        def insert_random_char(match):
            position = rng.randrange(1, len(match[0]))
            return match[0][:position] + rng.choice(characters) + match[0][position:]

        return re.sub("|".join(insults), insert_random_char, text)

    variants = [
        [obfuscate(text, characters) for text in toxic_texts]
        for characters in ("aeiknrstxz", " ")
    ]
    for texts in (*variants, [text.replace(" ", "-") for text in toxic_texts]):
        assert (
            fitted_model.probabilities(pa.array(texts)) >= TOXICITY_THRESHOLD
        ).mean() >= 0.9


def test_held_out_precision_and_recall(spark, large_sample_dir):
    labels = dict(read_table_tuples(large_sample_dir, "labels"))
    scores = rows(queries.toxicity_scores(spark, large_sample_dir))
    assert len(scores) == len(read_table_tuples(large_sample_dir, "documents"))
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3)
        for *_, score, predicted in scores
    )
    confusion_matrix = Counter(
        (labels[doc_id], predicted)
        for doc_id, held_out, _, predicted in scores
        if held_out and doc_id in labels
    )
    assert confusion_matrix[1, 1] >= 0.95 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[1, 1] >= 0.95 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path, labelled):
    documents, labels = labelled
    held_out = dict(
        rows(
            make_table_df(spark, "labels", labels).select("doc_id", queries.held_out(4))
        )
    )
    masked_labels = [(doc_id, toxic * held_out[doc_id]) for doc_id, toxic in labels]
    fitted_model = queries.train_toxicity_model(
        spark, write_tables(tmp_path, documents=documents, labels=masked_labels)
    )
    assert fitted_model.probabilities(pa.array([make_paragraph(1, *INSULTS)]))[0] < 0.01


@pytest.mark.parametrize(
    "words",
    [
        ("NITWIT!", "dimwit%%%"),
        ("n.i.t.w.i.t", "block*head"),
        ("n i t w i t", "d i m w i t"),
        ("blockxhead", "numbskulll"),
        ("n17w17!", "bl0ckh3@d"),
        ("n1i1t1w1i1t", "dim00wit"),
    ],
)
def test_detects_obfuscated_insults(model, words):
    assert (
        model.probabilities(pa.array([make_paragraph(1000, *words)]))[0]
        >= TOXICITY_THRESHOLD
    )


def test_numbers_and_codes_are_not_flagged_as_toxic(model):
    assert (
        model.probabilities(
            pa.array([make_paragraph(1000, "1337", "$5!", "a@b", "3f5a0e17")])
        )[0]
        < TOXICITY_THRESHOLD
    )


def test_scores_are_independent_of_batching(model):
    texts = [
        make_paragraph(1, "nitwit"),
        "",
        "\n.\n",
        "a b nit",
        "wit c d!",
        "e f",
        make_paragraph(2, "dimwitt"),
    ]
    assert model.probabilities(pa.array(texts)).tolist() == [
        model.probabilities(pa.array([text]))[0] for text in texts
    ]


def test_edge_case_rows_and_insult_at_end_of_long_text(spark, model):
    clean_text = " ".join(make_paragraph(seed) for seed in range(1000, 1500))
    clean_rows = [
        (1, None),
        (2, ""),
        (3, "... 123"),
        (None, make_paragraph(2000)),
        (4, clean_text),
        (5, "a" * 200_000),
    ]
    clean_rows += [(6, "x")] * 2
    documents_df = make_table_df(
        spark,
        "documents",
        clean_rows
        + [(None, make_paragraph(7, *INSULTS)), (4, clean_text + " nitwit, dimwit")],
    )
    assert_rows(drop_toxic(documents_df, model).select("doc_id", "text"), clean_rows)


def test_empty_tables(spark):
    empty_df = make_table_df(spark, "documents", [])
    untrained_model = train_toxicity(empty_df, make_table_df(spark, "labels", []))
    assert rows(score_toxicity(empty_df, untrained_model)) == []
    assert untrained_model.probabilities(pa.array(["nitwit", ""])).max() < 0.01
