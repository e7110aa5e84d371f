import random

import pytest

from shelfwing.llm import queries
from shelfwing.llm.line_dedup import LineDedupConfig, dedup_lines
from tests.llm.support import make_random_text, read_table_tuples, make_table_df
from tests.support import assert_rows, rows


def reference_dedup_lines(documents, rule):
    """Remove repeated runs of up to eight lines by exact comparison, without fingerprinting."""
    seen, result = set(), []
    for doc_id, text in sorted(documents):
        lines = text.split("\n")
        non_blank = [
            (line_no, line.strip(" \t\r"))
            for line_no, line in enumerate(lines)
            if line.strip(" \t\r")
        ]
        removed = set()
        for start in range(len(non_blank)):
            for stop in range(start + 1, min(start + 8, len(non_blank)) + 1):
                run = tuple(line for _, line in non_blank[start:stop])
                if run in seen and (
                    len(run) >= rule.min_lines or sum(map(len, run)) >= rule.min_chars
                ):
                    removed.update(
                        range(non_blank[start][0], non_blank[stop - 1][0] + 1)
                    )
                seen.add(run)
        result.append(
            (
                doc_id,
                "\n".join(
                    line for line_no, line in enumerate(lines) if line_no not in removed
                ),
                sorted(removed),
            )
        )
    return result


def run_dedup_lines(spark, documents, rule=LineDedupConfig()):
    return dedup_lines(make_table_df(spark, "documents", documents), rule).select(
        "doc_id", "text", "removed_lines"
    )


def test_sample_matches_brute_force(spark, sample_dir):
    expected = reference_dedup_lines(
        read_table_tuples(sample_dir, "documents"), LineDedupConfig()
    )
    assert_rows(
        queries.deduplicated_lines(spark, sample_dir).drop("n_removed"), expected
    )


@pytest.mark.parametrize(
    "rule", [LineDedupConfig(1, 99), LineDedupConfig(3, 12), LineDedupConfig(5, 20)]
)
def test_winnowing_finds_all_duplicate_runs_of_frequent_lines(spark, rule):
    rng = random.Random(3)
    lines = ["a", "b ", "\tb\r", "cc", "é😀", "", " ", "seven 7", "a line of 13."]
    documents = [
        (i, "\n".join(rng.choices(lines, k=rng.randint(0, 14)))) for i in range(120)
    ]
    assert_rows(
        run_dedup_lines(spark, documents, rule), reference_dedup_lines(documents, rule)
    )


def test_extends_matches_in_both_directions_and_keeps_isolated_short_lines(spark):
    passage = make_random_text(1, 51)
    documents = [(i, f"Hello.\nown {i}\nNote:\n{passage}\nThanks.") for i in range(300)]
    expected = [(*documents[0], [])] + [
        (i, f"Hello.\nown {i}", [2, 3, 4]) for i in range(1, 300)
    ]
    assert_rows(run_dedup_lines(spark, documents), expected)


def test_sentence_mode_removes_duplicate_passage_within_line(spark):
    passage = " ".join(f"{make_random_text(i, 13)}." for i in range(4))
    original = (1, f"One. {passage} Two.\nYes.")
    edge_cases = [(3, None), (4, ""), (5, "Yes. \n\nNo!  ")]
    documents = [original, (2, f"Yes.\nThree? {passage} Four.\n"), *edge_cases]
    expected = [
        (2, "Yes.\nThree? Four.\n", [2, 3, 4, 5]),
        *((*row, []) for row in [original, *edge_cases]),
    ]
    assert_rows(
        run_dedup_lines(spark, documents, LineDedupConfig(sentences=True)), expected
    )


def test_edge_case_rows(spark):
    run = "x\ny\nz"
    numbers = "\n".join(map(str, range(40_000)))
    documents = [
        (None, run),
        (1, None),
        (2, ""),
        (3, run),
        (3, run),
        *[(4, "p\nq\nr")] * 2,
    ]
    documents.append((5, f"{numbers}\n{numbers}"))
    expected = [
        (None, run, []),
        (1, None, []),
        (2, "", []),
        *[(3, "", [0, 1, 2]), (4, "p\nq\nr", [])] * 2,
    ]
    assert_rows(
        run_dedup_lines(spark, documents),
        [*expected, (5, numbers, list(range(40_000, 80_000)))],
    )


def test_empty_table(spark):
    assert rows(run_dedup_lines(spark, [])) == []
