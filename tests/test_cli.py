"""End-to-end CLI tests that read and write real files."""

import gzip

import pyarrow.parquet as pq
import pytest

from shelfwing import cli
from shelfwing.plans.flight_stores import DelayCountStore
from tests.odd_tables import make_input_table, make_flight_line
from tests.support import list_data_files, rows, read_output_lines


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``@`` to a temporary directory containing synthetic inputs."""
    contents = {
        "books/a.txt": "The cat and the dog",
        "books/more/b.txt": "dog dog owl zzz",
        "books/empty.txt": "",
        "words.txt": "(u'cat', 1)\n(u'dog', 2)\n",
        "stop.txt": "the\nand\n",
        "flights/1.csv": "\n".join(
            [
                "Year,Month",
                make_flight_line("1", "+5", "IAH"),
                make_flight_line("2", "7", "IAH"),
                "cut",
            ]
        ),
    }
    for name, text in contents.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(text)

    def run_cli(command):
        cli.run_command(
            spark,
            cli.build_parser().parse_args(command.replace("@", f"{tmp_path}/").split()),
        )

    return run_cli


def read_output_rows(output_dir, *columns):
    return sorted(
        rows(pq.read_table(list_data_files(output_dir), columns=list(columns)))
    )


def test_delay_report(run, tmp_path, capsys):
    run("delay-report @flights @out --files 2")
    assert read_output_lines(tmp_path / "out") == [
        "IAH month 1\t0.0",
        "IAH month 2\t100.0",
    ]
    assert (
        len(list_data_files(tmp_path / "out")) == 2
        and "short lines set aside: 1" in capsys.readouterr().out
    )
    with pytest.raises(FileExistsError):
        run("delay-report @flights @out")
    run("delay-report @flights @out --by origin --rule number --overwrite")
    assert read_output_lines(tmp_path / "out") == ["IAH\t100.0"]


def test_output_cannot_overwrite_input(run, tmp_path):
    with pytest.raises(FileExistsError, match="holds the input"):
        run("delay-report @flights/1.csv @books/../flights --overwrite")
    assert (tmp_path / "flights/1.csv").exists()


def test_flight_stores(run, spark, tmp_path):
    run("audit-flights @flights @audit")
    assert read_output_rows(
        tmp_path / "audit", "n_headers", "n_short", "n_flights"
    ) == [(1, 1, 2)]
    run("load-flights @flights @loaded")
    assert read_output_rows(tmp_path / "loaded/flights", "line_no", "dep_delay") == [
        (2, 5.0),
        (3, 7.0),
    ]
    run("deliver-flights @flights @counts")
    expected = [("IAH", "1", 1, 0, 0.0), ("IAH", "2", 1, 1, 100.0)]
    assert (
        sorted(rows(DelayCountStore(spark, f"{tmp_path}/counts").rates())) == expected
    )
    run("follow-flight-lines @flights @live")
    assert read_output_rows(tmp_path / "live/report", "month", "pct_delayed") == [
        ("1", 0.0),
        ("2", 100.0),
    ]
    assert read_output_rows(tmp_path / "live/short_lines", "line_text") == [("cut",)]


def test_vocabulary_index_and_scoring_pipeline(run, tmp_path):
    run("build-vocabulary @books @vocabulary --size 2")
    assert read_output_lines(tmp_path / "vocabulary") == ["(u'dog', 2)", "(u'cat', 1)"]
    run("import-vocabulary @vocabulary @listed")
    assert read_output_rows(tmp_path / "listed", "word", "first_line_no") == [
        ("cat", 2),
        ("dog", 1),
    ]
    run(
        "build-index @books @vocabulary @index --format text --stop-mode all --extra-stop-word zzz"
    )
    run("score-index @index @scores --format text")
    assert read_output_lines(tmp_path / "scores") == [
        "(u'a.txt:b.txt', 0.3333333333333333)"
    ]
    run("import-index @index @records")
    assert read_output_rows(tmp_path / "records", "word", "postings")[0] == (
        "cat",
        [("a.txt", 0.5)],
    )


def test_corpus_reports(run, tmp_path):
    run("describe-corpus @books @about")
    assert read_output_rows(tmp_path / "about/catalog", "book", "n_chars") == [
        ("a.txt", 19),
        ("b.txt", 15),
        ("empty.txt", 0),
    ]
    run("build-index @books @words.txt @by_path --full-paths")
    assert read_output_rows(tmp_path / "by_path", "word", "postings")[0] == (
        "cat",
        [(f"file:{tmp_path}/books/a.txt", 1 / 3)],
    )
    run("pair-report @books @out")
    assert read_output_rows(tmp_path / "out/pairs", "book_a", "book_b", "score") == [
        ("b.txt", "a.txt", 0.1)
    ]
    assert read_output_rows(tmp_path / "out/matrix", "scores") == [
        ([0.0, 0.0],),
        ([0.1, 0.0],),
        ([0.1, 0.0],),
    ]
    assert len(read_output_rows(tmp_path / "out/index", "weight")) == 8
    assert rows(pq.read_table(list_data_files(tmp_path / "out/scores"))) == list(
        enumerate([0.0] * 4 + [0.1] * 2, 1)
    )


def test_top_pairs_and_folder_pairs(run, tmp_path):
    run("top-pairs @books @top --best 1")
    assert read_output_rows(tmp_path / "top", "rank", "book_a", "book_b", "score") == [
        (1, "a.txt", "b.txt", 0.25 * 0.4)
    ]
    (tmp_path / "shelf").mkdir()
    (tmp_path / "shelf/c.gz").write_bytes(gzip.compress(b"dog cat"))
    (tmp_path / "shelf/d").write_text("dog")
    run("folder-pairs @books @shelf @by_folder")
    assert read_output_rows(tmp_path / "by_folder", "folder", "book_a", "score") == [
        (f"file:{tmp_path}/shelf", "c.gz", 0.5)
    ]


def test_loaded_corpus_is_valid_input_for_downstream_jobs(run, tmp_path):
    (tmp_path / "books/c.gz").write_bytes(gzip.compress(b"owl dog\ndog, dog"))
    # Synthetic corrupt file: it has a .gz extension but is not compressed.
    (tmp_path / "books/more/bad.gz").write_text("broken")
    run("load-corpus @books @books.parquet")
    expected = [
        ("/a.txt", "plain"),
        ("/c.gz", "gzip"),
        ("/empty.txt", "plain"),
        ("/more/b.txt", "plain"),
    ]
    assert (
        read_output_rows(tmp_path / "books.parquet", "file_path", "status") == expected
    )
    ((path, reason),) = read_output_rows(
        tmp_path / "books.parquet.rejected", "file_path", "reason"
    )
    assert path == "/more/bad.gz" and "gzip" in reason

    run("nearest-books @books.parquet @words.txt @nearest --best 1")
    assert ("b.txt", "c.gz") in read_output_rows(
        tmp_path / "nearest", "book", "neighbour"
    )
    pq.write_table(
        make_input_table("search_requests", [(7, "Dog dog")]),
        tmp_path / "requests.parquet",
    )
    run("index-positions @books.parquet @positions")
    run("search-phrases @positions @requests.parquet @answers")
    assert read_output_rows(tmp_path / "answers", "rank", "book", "n_matches") == [
        (1, "c.gz", 2),
        (2, "b.txt", 1),
    ]


def test_word_search_and_similarity_evaluation(run, tmp_path):
    pq.write_table(
        make_input_table("search_requests", [(7, "Dog, cat"), (8, "dog")]),
        tmp_path / "requests.parquet",
    )
    run("index-words @books @words.txt @index --best 1")
    run("search-words @index @requests.parquet @answers --best 1")
    assert read_output_rows(tmp_path / "answers", "request_id", "book", "score") == [
        (7, "a.txt", 2 / 3),
        (8, "b.txt", 0.5),
    ]
    pq.write_table(
        make_input_table(
            "book_subjects", [("a.txt", "x"), ("b.txt", "y"), ("empty.txt", "x")]
        ),
        tmp_path / "s",
    )
    run("evaluate-similarity @books @words.txt @s @report")
    expected = [("a.txt", 0.5), ("b.txt", None), ("empty.txt", 1)]
    assert (
        read_output_rows(tmp_path / "report/books", "book", "average_precision")
        == expected
    )
    assert read_output_rows(
        tmp_path / "report/means", "n_books", "mean_average_precision"
    ) == [(1, None), (2, 0.75), (3, 0.75)]


def test_snapshot_diff_and_page_index(run, tmp_path):
    run("scan-changes @books/more @books *.txt @changes --changed-at 2020-01-02")
    expected = [("/a.txt", False), ("/b.txt", True), ("/empty.txt", False)]
    assert (
        read_output_rows(tmp_path / "changes/updates", "file_path", "is_delete")
        == expected
    )
    run("index-pages @books/*/*.txt @words.txt @pages")
    assert read_output_rows(
        tmp_path / "pages/pages", "word", "first_page", "last_page", "n"
    ) == [("dog", 1, 1, 2)]
    with pytest.raises(FileExistsError, match="holds the input"):
        run("index-pages @books/*/*.txt @words.txt @books/more --overwrite")


def test_delay_causes(run, tmp_path):
    fields = make_flight_line("1", "9", "SFO").split(",")[:24]
    (tmp_path / "causes.csv").write_text(
        "\n".join([",".join([*fields, "6", "NA", "2", "0", "-1"])] * 2 + ["cut"])
    )
    run("delay-causes @causes.csv @out")
    zero_delay_rows = [
        ("SFO", cause, 0, 0, 0.0) for cause in ("aircraft", "security", "weather")
    ]
    expected = sorted(
        [
            ("SFO", "carrier", 2, 12, 75.0),
            ("SFO", "traffic", 2, 4, 25.0),
            *zero_delay_rows,
        ]
    )
    assert (
        read_output_rows(
            tmp_path / "out", "origin", "cause", "n_flights", "minutes", "pct_minutes"
        )
        == expected
    )


def test_commands_with_table_inputs(run, odd_dir, tmp_path):
    run(f"run vocabulary_load {odd_dir} @words")
    assert ("cat", 1, 2) in read_output_rows(
        tmp_path / "words", "word", "first_line_no", "n_lines"
    )
    run(f"follow-flights {odd_dir}/flights.parquet @feed")
    assert read_output_rows(
        tmp_path / "feed/days/daily", "origin"
    ) and read_output_rows(tmp_path / "feed/spells/spells", "origin")
    run(f"follow-updates {odd_dir}/book_updates.parquet @words.txt @index")
    assert ("10.txt",) in read_output_rows(tmp_path / "index/postings", "book")


def test_commands_that_update_stores(run, odd_dir, tmp_path):
    run(
        f"correct-flights {odd_dir}/flights.parquet {odd_dir}/flight_corrections.parquet @corrected"
    )
    assert ("NEW",) in rows(
        pq.read_table(list_data_files(tmp_path / "corrected"), columns=["origin"])
    )
    run(f"update-index @books @words.txt {odd_dir}/book_updates.parquet @index")
    assert {("a.txt",), ("10.txt",)} <= set(
        read_output_rows(tmp_path / "index/postings", "book")
    )
    run(f"follow-books {odd_dir}/book_files.parquet @top --size 1")
    assert read_output_rows(tmp_path / "top/vocabulary", "word") == [("filler",)]
    run(f"follow-matches {odd_dir}/book_updates.parquet @books @words.txt @matched")
    assert (1, "a.txt") in read_output_rows(
        tmp_path / "matched/matches", "update_id", "book"
    )


def test_every_table_job_has_docstring():
    assert all(job.__doc__ for job in cli.get_table_jobs().values())
    assert {
        "nearest_books",
        "stream_vocabulary",
        "delay_rollup",
    } <= cli.get_table_jobs().keys()
