"""Pure-Python reference implementations of the text jobs, using exact fractions. For small inputs only."""

import ast
import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np

from tests.support import read_table_rows


def tokenize_text(text):
    return [word.lower() for word in re.findall("[A-Za-z0-9]+", text or "")]


def count_words_by_book(texts, stop_words=()):
    """Return word counts keyed by book name, given a dict of file path to text."""
    counts_by_book = {}
    for path, text in texts.items():
        counts = counts_by_book.setdefault(path.rsplit("/", 1)[-1], Counter())
        for line in (text or "").splitlines():
            counts.update(Counter(tokenize_text(line)) - Counter(set(stop_words)))
    return counts_by_book


def compute_weights(counts, vocabulary):
    return {
        book: {
            word: Fraction(n, word_counts.total())
            for word, n in word_counts.items()
            if word in vocabulary
        }
        for book, word_counts in counts.items()
    }


def load_texts(data_dir):
    return {
        row["file_path"]: row["file_text"]
        for row in read_table_rows(data_dir, "book_files")
    }


def load_base_stop_words(data_dir):
    return {
        row["word"]
        for row in read_table_rows(data_dir, "stop_words")
        if row["list_name"] == "base"
    }


def load_weights(data_dir):
    """Return the term weights that the index jobs should produce for the books in ``data_dir``."""
    matches = (
        re.search("'(.*?)'", row["line_text"])
        for row in read_table_rows(data_dir, "vocabulary_lines")
    )
    counts = count_words_by_book(load_texts(data_dir), load_base_stop_words(data_dir))
    return compute_weights(counts, {match[1] for match in matches if match})


def to_dense_matrix(weights):
    """Return the book names, the words and the dense book-by-word matrix."""
    books = sorted(weights)
    words = sorted({word for row in weights.values() for word in row})
    return (
        books,
        words,
        np.array(
            [[float(weights[book].get(word, 0)) for word in words] for book in books]
        ),
    )


def dot(a, b):
    return sum(a[word] * b[word] for word in a.keys() & b.keys())


def pair_scores(weights):
    """Return the dot product of every unordered pair of books, including zeros."""
    return {
        (a, b): dot(weights[a], weights[b]) for a, b in combinations(sorted(weights), 2)
    }


def rank_pairs(scores):
    """Return the pairs with a positive score, in descending score order."""
    return sorted(
        (pair for pair in scores if scores[pair] > 0),
        key=lambda pair: (-scores[pair], pair),
    )


def nearest(scores, k):
    neighbours = defaultdict(list)
    for a, b in rank_pairs(scores):
        neighbours[a].append((b, float(scores[a, b])))
        neighbours[b].append((a, float(scores[a, b])))
    return [
        (book, rank, *match)
        for book in neighbours
        for rank, match in enumerate(neighbours[book][:k], 1)
    ]


def kruskal(books, pairs):
    """Return the spanning forest built from ``pairs`` in the given order, and each book's connected component."""
    components = {book: {book} for book in books}
    forest = []
    for a, b in pairs:
        if components[a] is not components[b]:
            forest.append((a, b))
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return forest, components


def parse_index_line(line):
    """Parse an index line into its word and postings, or return ``None`` if it is malformed."""
    try:
        word, postings = ast.literal_eval(line.strip())
    except (SyntaxError, ValueError):
        return None
    if any(type(weight) not in (int, float) for weight in postings.values()):
        return None
    return word, {book: float(weight) for book, weight in postings.items()}


def score_posting_lists(posting_lists):
    """Compute pair scores from ``(index_dir, postings dict)`` tuples."""
    scores = defaultdict(float)
    for index_dir, postings in posting_lists:
        for a, b in combinations(sorted(postings), 2):
            scores[index_dir, a, b] += postings[a] * postings[b]
    return scores


def make_skewed_corpus(n_books=60, seed=1):
    """Generate texts and their vocabulary, with widely varying vector norms and a third of the books duplicated."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(30)]
    texts = {"empty": "", "null": None, "unseen": "other words", "loner": "w29"}
    for i in range(n_books):
        book_vocabulary = rng.sample(vocabulary[:-1], rng.randint(1, 5))
        words = rng.choices(book_vocabulary, k=rng.randint(1, 12)) + [
            "pad"
        ] * rng.choice([0, 3, 20, 100, 400])
        texts[f"{rng.randrange(1000)}-{i}"] = (
            "w1 w2 w2 " + "pad " * 9 if i % 3 == 0 else " ".join(words)
        )
    return texts, vocabulary
