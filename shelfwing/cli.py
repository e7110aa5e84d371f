"""Command-line interface: ``python -m shelfwing <command> ...``.

Input paths ending in ``.parquet`` are read as tables. All others are read as text files, specified by a directory
or a glob pattern such as 'books/*/*.{txt,bz2}'.
"""

import inspect
import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from shelfwing.operators import neighbours, search, similarity
from shelfwing.operators.catalog import WORDS_PER_RECORD
from shelfwing.operators.flight_lines import DELAY_RULES, audit_files
from shelfwing.operators.matrix import SCORES_PER_RECORD
from shelfwing.operators.pages import LINES_PER_PAGE
from shelfwing.operators.phrases import phrase_books
from shelfwing.operators.tokens import STOP_MODES
from shelfwing.operators.vocabulary import VOCABULARY_SIZE
from shelfwing.plans import (
    corpus,
    corpus_stores,
    flight_feed,
    flight_files,
    flight_stores,
    indexing,
    learning,
    matching,
    matrix,
    scoring,
    snapshots,
    vocabulary,
    volumes,
)
from shelfwing.plans.inputs import Indexer, vectorize_corpus
from shelfwing.session import spark_session
from shelfwing.sources import files, formats
from shelfwing.sources.corpus import LARGE_BOOK_BYTES, to_corpus, read_corpus_folders
from shelfwing.sources.index import POSTINGS_PER_RECORD, index_from_lines, read_index
from shelfwing.sources.lines import read_lines, read_numbered_lines, stream_lines
from shelfwing.sources.patterns import PathPattern
from shelfwing.sources.search_index import SearchIndex
from shelfwing.sources.tables import SCHEMAS, read_parquet_stream
from shelfwing.sources.vocabulary import load_vocabulary, load_stop_words
from shelfwing.streaming import books as book_streams
from shelfwing.streaming import flights as flight_streams
from shelfwing.streaming.runner import await_queries
from shelfwing.workspace import repartition_small_scan

JOB_MODULES = (
    flight_files,
    flight_feed,
    flight_stores,
    flight_streams,
    corpus,
    vocabulary,
    indexing,
    scoring,
    matrix,
    matching,
    learning,
    corpus_stores,
    book_streams,
)


def get_table_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all jobs that run on a directory of tables, keyed by name."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _is_parquet_path(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _read_table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def _read_input_lines(
    spark: SparkSession, path: str, table_name: str, numbered: bool = True
) -> DataFrame:
    if _is_parquet_path(path):
        return _read_table(spark, path, table_name)
    return read_numbered_lines(spark, path) if numbered else read_lines(spark, path)


def _books(spark: SparkSession, paths: Sequence[str], whole: bool = False) -> DataFrame:
    dfs = [
        to_corpus(repartition_small_scan(_read_table(spark, path, "book_files")))
        for path in paths
        if _is_parquet_path(path)
    ]
    if text_paths := [path for path in paths if not _is_parquet_path(path)]:
        dfs.append(
            read_corpus_folders(
                spark, *text_paths, split_above=None if whole else LARGE_BOOK_BYTES
            )
        )
    return reduce(DataFrame.unionByName, dfs)


def _read_corpus(
    spark: SparkSession, args: Namespace, whole: bool = False
) -> DataFrame:
    corpus_df = _books(spark, [args.corpus], whole)
    return (
        corpus_df.withColumn("book", corpus_df.file_path)
        if args.full_paths
        else corpus_df
    )


def _load_stop_words(spark: SparkSession, args: Namespace) -> list[str]:
    return load_stop_words(spark, args.stop_words, args.extra_stop_word)


def _build_indexer(spark: SparkSession, args: Namespace) -> Indexer:
    lines_df = _read_input_lines(spark, args.vocabulary, "vocabulary_lines")
    return Indexer.from_lines(lines_df, _load_stop_words(spark, args), args.stop_mode)


def delay_report(spark: SparkSession, args: Namespace) -> None:
    """Write the percentage of delayed flights per origin and month, or per origin, as sorted text."""
    lines_df = _read_input_lines(spark, args.flights, "flight_lines", numbered=False)
    by_month = args.by == "origin-month"
    report = flight_files.publish_delay_report(
        lines_df, args.output, by_month, args.files, args.overwrite, args.rule
    )
    print(f"short lines set aside: {report.n_short_lines}")


def delay_causes(spark: SparkSession, args: Namespace) -> None:
    """Write the breakdown of each origin's delay minutes by the five recorded causes."""
    lines_df = _read_input_lines(spark, args.flights, "flight_lines", numbered=False)
    flight_files.publish_cause_report(lines_df, args.output, args.overwrite)


def audit_flights(spark: SparkSession, args: Namespace) -> None:
    """Write per-file counts of headers, malformed lines, unparseable delays and duplicate lines."""
    files.check_outputs_writable(spark, args.output, overwrite=args.overwrite)
    audit_df = audit_files(
        _read_input_lines(spark, args.flights, "flight_lines", numbered=False)
    )
    formats.save(audit_df, args.output, "snappy", args.overwrite)


def load_flights(spark: SparkSession, args: Namespace) -> None:
    """Load flight lines into a typed table, and quarantine those that cannot be parsed."""
    flight_files.load_flight_lines(
        _read_input_lines(spark, args.flights, "flight_lines"), args.store
    )


def deliver_flights(spark: SparkSession, args: Namespace) -> None:
    """Incrementally merge new flight files into the stored delay counts."""
    lines_df = _read_input_lines(spark, args.flights, "flight_lines", numbered=False)
    flight_stores.DelayCountStore(spark, args.store).deliver(lines_df)


def correct_flights(spark: SparkSession, args: Namespace) -> None:
    """Merge late-arriving corrections into the stored flight table, running the initial load if needed."""
    store = flight_stores.FlightStore(spark, args.store)
    if store.table.version() == 0:
        store.load(_read_table(spark, args.flight_table, "flights"))
    store.correct(_read_table(spark, args.corrections, "flight_corrections"))


def load_corpus(spark: SparkSession, args: Namespace) -> None:
    """Load plain and compressed books into a table, and quarantine unreadable files."""
    corpus.load_corpus(
        spark, args.folder, args.output, args.overwrite, args.plain_names
    )


def scan_changes(spark: SparkSession, args: Namespace) -> None:
    """Diff two corpus snapshots, and write the changes as input for update-index and update-scores."""
    changes = snapshots.scan_changes(
        spark,
        args.old_root,
        args.new_root,
        args.pattern,
        args.output,
        args.changed_at,
        args.overwrite,
    )
    changes.report.groupBy("status").count().orderBy("status").show()


def index_pages(spark: SparkSession, args: Namespace) -> None:
    """Write the page ranges of each vocabulary word in text volumes of any size."""
    words = load_vocabulary(
        _read_input_lines(spark, args.vocabulary, "vocabulary_lines")
    )
    volumes.index_pages(
        spark, args.volumes, words, args.output, args.overwrite, args.lines_per_page
    )


def describe_corpus(spark: SparkSession, args: Namespace) -> None:
    """Write a corpus's file catalog, numbered lines and forward index."""
    corpus.describe_corpus(
        _read_corpus(spark, args, whole=True),
        args.output,
        args.overwrite,
        args.words_per_record,
    )


def build_vocabulary(spark: SparkSession, args: Namespace) -> None:
    """Write a corpus's top words as a vocabulary file."""
    vocabulary.build_vocabulary(
        _read_corpus(spark, args),
        _load_stop_words(spark, args),
        args.output,
        args.size,
        args.overwrite,
    )


def import_vocabulary(spark: SparkSession, args: Namespace) -> None:
    """Load a vocabulary file into a table of distinct words."""
    vocabulary.import_vocabulary(
        _read_input_lines(spark, args.vocabulary, "vocabulary_lines"),
        args.output,
        args.overwrite,
    )


def build_index(spark: SparkSession, args: Namespace) -> None:
    """Build the inverted index of a corpus for a given vocabulary."""
    corpus_df = _read_corpus(spark, args)
    indexer = _build_indexer(spark, args)
    indexing.build_index(
        corpus_df,
        indexer,
        args.output,
        args.format,
        args.overwrite,
        args.postings_per_record,
    )


def import_index(spark: SparkSession, args: Namespace) -> None:
    """Convert an index stored as text into Snappy Parquet records."""
    indexing.import_text_index(
        _read_input_lines(spark, args.index, "index_lines"), args.output, args.overwrite
    )


def score_index(spark: SparkSession, args: Namespace) -> None:
    """Write the similarity score of every pair of books that share a word in a stored index."""
    if args.format == "text" and _is_parquet_path(args.index):
        index = index_from_lines(
            repartition_small_scan(_read_table(spark, args.index, "index_lines"))
        )
    else:
        index = read_index(spark, args.index, args.format)
    result = scoring.score_index(index, args.output, args.format, args.overwrite)
    print(
        f"pairs stored: {result.totals.n_pairs}, scoring from {result.totals.lowest} to {result.totals.highest}"
    )
    print(f"malformed lines set aside: {result.n_malformed_lines}")


def index_and_score(spark: SparkSession, args: Namespace) -> None:
    """Write a corpus's index and then its scores. Rerun to resume after an interruption."""
    corpus_df = _read_corpus(spark, args)
    indexer = _build_indexer(spark, args)
    result = scoring.index_and_score(
        corpus_df, indexer, args.output, args.format, args.postings_per_record
    )
    print(f"scores: {result.path}")


def _update_store(
    store: corpus_stores.IndexStore | corpus_stores.ScoreStore,
    spark: SparkSession,
    args: Namespace,
) -> None:
    if store.table.version() == 0:
        store.load(_read_corpus(spark, args))
    store.update(_read_table(spark, args.updates, "book_updates"))


def update_index(spark: SparkSession, args: Namespace) -> None:
    """Merge file updates into a stored index, bootstrapping it from the corpus on the first run."""
    _update_store(
        corpus_stores.IndexStore(spark, args.store, _build_indexer(spark, args)),
        spark,
        args,
    )


def update_scores(spark: SparkSession, args: Namespace) -> None:
    """Merge file updates into stored scores, bootstrapping them from the corpus on the first run."""
    _update_store(
        corpus_stores.ScoreStore(spark, args.store, _build_indexer(spark, args)),
        spark,
        args,
    )


def compare_formats(spark: SparkSession, args: Namespace) -> None:
    """Write the index and scores in all four formats, and show their sizes."""
    corpus_df = _read_corpus(spark, args)
    indexer = _build_indexer(spark, args)
    scoring.compare_formats(
        corpus_df, indexer, args.output, args.overwrite, args.postings_per_record
    ).show()


def pair_report(spark: SparkSession, args: Namespace) -> None:
    """Write a corpus's dense index, score matrix, sorted scores and the book pairs for every tenth score."""
    corpus_df = _read_corpus(spark, args)
    stop_words = _load_stop_words(spark, args)
    pairs_df = matrix.report_corpus(
        corpus_df,
        stop_words,
        args.output,
        args.size,
        overwrite=args.overwrite,
        scores_per_record=args.scores_per_record,
    )
    formats.save(pairs_df, f"{args.output}/pairs", "snappy", args.overwrite)


def top_pairs(spark: SparkSession, args: Namespace) -> None:
    """Write the most similar book pairs, using a vocabulary built from the corpus."""
    files.check_outputs_writable(spark, args.output, overwrite=args.overwrite)
    _, vectors = vectorize_corpus(
        _read_corpus(spark, args), _load_stop_words(spark, args), args.size
    )
    formats.save(
        similarity.find_top_pairs(vectors, args.best),
        args.output,
        "snappy",
        args.overwrite,
    )


def folder_pairs(spark: SparkSession, args: Namespace) -> None:
    """Write the most similar book pairs per folder, treating each as a corpus with its own vocabulary."""
    corpus_df = _books(spark, args.folders)
    stop_words = _load_stop_words(spark, args)
    matrix.report_folder_pairs(
        corpus_df, stop_words, args.output, args.size, args.best, args.overwrite
    )


def nearest_books(spark: SparkSession, args: Namespace) -> None:
    """Write the nearest neighbours of each book."""
    files.check_outputs_writable(spark, args.output, overwrite=args.overwrite)
    vectors = _build_indexer(spark, args).vectors(_read_corpus(spark, args))
    formats.save(
        neighbours.nearest_books(vectors, args.best),
        args.output,
        "snappy",
        args.overwrite,
    )


def evaluate_similarity(spark: SparkSession, args: Namespace) -> None:
    """Write per-book and mean ranking metrics for catalogued books, treating same-subject books as relevant."""
    files.check_outputs_writable(spark, args.output, overwrite=args.overwrite)
    vectors = _build_indexer(spark, args).vectors(_read_corpus(spark, args))
    matching.evaluate_similarity(
        vectors,
        _read_table(spark, args.subjects, "book_subjects"),
        args.output,
        args.overwrite,
    )


def index_words(spark: SparkSession, args: Namespace) -> None:
    """Build an index optimized for ranked search."""
    files.check_outputs_writable(spark, args.output, overwrite=args.overwrite)
    SearchIndex.build(
        _build_indexer(spark, args).vectors(_read_corpus(spark, args)),
        args.output,
        args.best,
        args.overwrite,
    )


def search_words(spark: SparkSession, args: Namespace) -> None:
    """Write the top-ranked books for each search request, using only the posting lists of its query terms."""
    files.check_outputs_writable(spark, args.output, overwrite=args.overwrite)
    requests_df = _read_table(spark, args.requests, "search_requests")
    index = SearchIndex(spark, args.search_index)
    formats.save(
        search.rank_books(requests_df, index, args.best),
        args.output,
        "snappy",
        args.overwrite,
    )


def index_positions(spark: SparkSession, args: Namespace) -> None:
    """Build a positional index (each word's files and positions) for phrase search."""
    matching.build_position_index(
        _read_corpus(spark, args, whole=True), args.output, args.overwrite
    )


def search_phrases(spark: SparkSession, args: Namespace) -> None:
    """Run search requests as exact phrase queries against a positional index."""
    files.check_outputs_writable(spark, args.output, overwrite=args.overwrite)
    requests_df = _read_table(spark, args.requests, "search_requests")
    index = formats.load(spark, args.positions, "snappy")
    formats.save(
        phrase_books(requests_df, index, args.best),
        args.output,
        "snappy",
        args.overwrite,
    )


def follow_flight_lines(spark: SparkSession, args: Namespace) -> None:
    """Update the delay report by origin and month from a file stream of flight lines."""
    lines_df = (
        read_parquet_stream(spark, args.feed, "flight_lines")
        if _is_parquet_path(args.feed)
        else stream_lines(spark, args.feed)
    )
    await_queries(
        flight_streams.DelayRateStream(spark, args.store).start(lines_df, args.every)
    )


def follow_flights(spark: SparkSession, args: Namespace) -> None:
    """Update daily delays and delay spells from a Parquet stream of flights."""
    flights_df = read_parquet_stream(spark, args.feed, "flights")
    daily_queries = flight_streams.DailyDelayStream(spark, f"{args.store}/days").start(
        flights_df, args.every
    )
    spell_queries = flight_streams.DelaySpellStream(
        spark, f"{args.store}/spells"
    ).start(flights_df, args.every)
    await_queries(daily_queries + spell_queries)


def follow_updates(spark: SparkSession, args: Namespace) -> None:
    """Update an index from a Parquet stream of book updates."""
    job = book_streams.IndexStream(spark, args.store, _build_indexer(spark, args))
    await_queries(
        job.start(read_parquet_stream(spark, args.feed, "book_updates"), args.every)
    )


def follow_books(spark: SparkSession, args: Namespace) -> None:
    """Update a vocabulary from a Parquet stream of books."""
    job = book_streams.VocabularyStream(
        spark, args.store, _load_stop_words(spark, args), args.size
    )
    await_queries(
        job.start(read_parquet_stream(spark, args.feed, "book_files"), args.every)
    )


def follow_matches(spark: SparkSession, args: Namespace) -> None:
    """Match the texts in a Parquet stream of book updates against a corpus."""
    job = book_streams.MatchStream(
        spark, args.store, _read_corpus(spark, args), _build_indexer(spark, args)
    )
    await_queries(
        job.start(read_parquet_stream(spark, args.feed, "book_updates"), args.every)
    )


def run(spark: SparkSession, args: Namespace) -> None:
    """Run a job on a directory of tables, and write its result as Parquet."""
    files.check_outputs_writable(spark, args.output, overwrite=args.overwrite)
    formats.save(
        get_table_jobs()[args.job](spark, args.data_dir),
        args.output,
        "snappy",
        args.overwrite,
    )


ARGUMENTS = {
    "flights": dict(help="comma-separated flight files"),
    "flight_table": dict(help="a Parquet table of typed flights"),
    "corrections": dict(help="a Parquet table of flight corrections"),
    "updates": dict(help="a Parquet table of added, changed and deleted files"),
    "corpus": dict(help="a folder or pattern of text files, or a table of them"),
    "folder": dict(help="a folder or pattern of text files"),
    "old_root": dict(help="the folder of the earlier snapshot"),
    "new_root": dict(help="the folder of the later snapshot"),
    "pattern": dict(help="the files to compare under both roots, such as '*/*.txt*'"),
    "volumes": dict(help="a folder or pattern of plain or compressed text files"),
    "folders": dict(nargs="+", help="folders of text files, or tables of them"),
    "positions": dict(help="the output of index-positions"),
    "search_index": dict(help="the output of index-words"),
    "subjects": dict(help="a Parquet table of book and subject"),
    "requests": dict(help="a Parquet table of request_id and search_text"),
    "vocabulary": dict(help="a vocabulary file with lines such as (u'cat', 3)"),
    "index": dict(help="a stored inverted index"),
    "feed": dict(help="the folder in which new files appear"),
    "store": dict(help="the folder of the job's tables, kept from run to run"),
    "output": dict(help="the folder to write"),
    "job": dict(
        choices=get_table_jobs(), metavar="job", help="one of the jobs listed below"
    ),
    "data_dir": dict(help="the folder of the input tables"),
    "--full-paths": dict(
        action="store_true",
        help="name books by path, so that equal base names stay apart",
    ),
    "--plain-names": dict(
        action="store_true",
        help="name files without compression suffixes, as scan-changes does",
    ),
    "--by": dict(
        choices=["origin-month", "origin"],
        default="origin-month",
        help="the key of the report",
    ),
    "--rule": dict(
        choices=DELAY_RULES,
        default="text",
        help="compare the delay as text or read it as a number",
    ),
    "--files": dict(type=int, default=1, help="the number of files to write"),
    "--format": dict(
        choices=formats.FORMATS,
        default="snappy",
        help="parquet is uncompressed Parquet",
    ),
    "--size": dict(
        type=int, default=VOCABULARY_SIZE, help="the number of vocabulary words"
    ),
    "--best": dict(type=int, default=10, help="the length of each ranking"),
    "--postings-per-record": dict(
        type=int, default=POSTINGS_PER_RECORD, help="a longer list is stored in parts"
    ),
    "--words-per-record": dict(
        type=int, default=WORDS_PER_RECORD, help="a longer word list is stored in parts"
    ),
    "--scores-per-record": dict(
        type=int,
        default=SCORES_PER_RECORD,
        help="a longer matrix row is stored in parts",
    ),
    "--lines-per-page": dict(
        type=int, default=LINES_PER_PAGE, help="the length of a page"
    ),
    "--changed-at": dict(
        type=datetime.fromisoformat,
        help="the time of the updates; the default is now, in UTC",
    ),
    "--stop-words": dict(
        metavar="FILE",
        help="one stop word per line; the default is Spark's English list",
    ),
    "--extra-stop-word": dict(
        metavar="WORD", action="append", default=[], help="may be given several times"
    ),
    "--stop-mode": dict(
        choices=STOP_MODES,
        default="first_per_line",
        help="which stop word occurrences to remove",
    ),
    "--every": dict(
        metavar="INTERVAL",
        help="keep running, e.g. '1 minute'; the default is to catch up and end",
    ),
    "--overwrite": dict(action="store_true", help="replace the output if it exists"),
}
INPUT_PATHS = (
    *("flights", "corpus", "folder", "old_root", "new_root", "volumes"),
    *(
        "vocabulary",
        "index",
        "positions",
        "search_index",
        "subjects",
        "requests",
        "data_dir",
        "stop_words",
    ),
)
STOP_OPTIONS = ("--stop-words", "--extra-stop-word")
INDEXER_OPTIONS = (*STOP_OPTIONS, "--stop-mode")
STORED_INDEX_OPTIONS = (*INDEXER_OPTIONS, "--postings-per-record")

COMMANDS = {
    delay_report: ("flights", "output", "--by", "--rule", "--files", "--overwrite"),
    delay_causes: ("flights", "output", "--overwrite"),
    audit_flights: ("flights", "output", "--overwrite"),
    load_flights: ("flights", "store"),
    deliver_flights: ("flights", "store"),
    correct_flights: ("flight_table", "corrections", "store"),
    load_corpus: ("folder", "output", "--plain-names", "--overwrite"),
    scan_changes: (
        "old_root",
        "new_root",
        "pattern",
        "output",
        "--changed-at",
        "--overwrite",
    ),
    index_pages: ("volumes", "vocabulary", "output", "--lines-per-page", "--overwrite"),
    describe_corpus: ("corpus", "output", "--words-per-record", "--overwrite"),
    build_vocabulary: ("corpus", "output", "--size", *STOP_OPTIONS, "--overwrite"),
    import_vocabulary: ("vocabulary", "output", "--overwrite"),
    build_index: (
        "corpus",
        "vocabulary",
        "output",
        "--format",
        *STORED_INDEX_OPTIONS,
        "--overwrite",
    ),
    import_index: ("index", "output", "--overwrite"),
    score_index: ("index", "output", "--format", "--overwrite"),
    index_and_score: (
        "corpus",
        "vocabulary",
        "output",
        "--format",
        *STORED_INDEX_OPTIONS,
    ),
    update_index: ("corpus", "vocabulary", "updates", "store", *INDEXER_OPTIONS),
    update_scores: ("corpus", "vocabulary", "updates", "store", *INDEXER_OPTIONS),
    compare_formats: (
        "corpus",
        "vocabulary",
        "output",
        *STORED_INDEX_OPTIONS,
        "--overwrite",
    ),
    pair_report: (
        "corpus",
        "output",
        "--size",
        *STOP_OPTIONS,
        "--scores-per-record",
        "--overwrite",
    ),
    top_pairs: ("corpus", "output", "--best", "--size", *STOP_OPTIONS, "--overwrite"),
    folder_pairs: (
        "folders",
        "output",
        "--best",
        "--size",
        *STOP_OPTIONS,
        "--overwrite",
    ),
    nearest_books: (
        "corpus",
        "vocabulary",
        "output",
        "--best",
        *INDEXER_OPTIONS,
        "--overwrite",
    ),
    evaluate_similarity: (
        "corpus",
        "vocabulary",
        "subjects",
        "output",
        *INDEXER_OPTIONS,
        "--overwrite",
    ),
    index_words: (
        "corpus",
        "vocabulary",
        "output",
        "--best",
        *INDEXER_OPTIONS,
        "--overwrite",
    ),
    search_words: ("search_index", "requests", "output", "--best", "--overwrite"),
    index_positions: ("corpus", "output", "--overwrite"),
    search_phrases: ("positions", "requests", "output", "--best", "--overwrite"),
    follow_flight_lines: ("feed", "store", "--every"),
    follow_flights: ("feed", "store", "--every"),
    follow_updates: ("feed", "vocabulary", "store", *INDEXER_OPTIONS, "--every"),
    follow_books: ("feed", "store", "--size", *STOP_OPTIONS, "--every"),
    follow_matches: (
        "feed",
        "corpus",
        "vocabulary",
        "store",
        *INDEXER_OPTIONS,
        "--every",
    ),
    run: ("job", "data_dir", "output", "--overwrite"),
}


def build_parser() -> ArgumentParser:
    """Build the argument parser. The selected subcommand's handler is stored in ``args.command``."""
    parser = ArgumentParser(prog="shelfwing", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, arg_names in COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
            formatter_class=RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=command)
        for name in (
            (*arg_names, "--full-paths") if "corpus" in arg_names else arg_names
        ):
            subparser.add_argument(name, **ARGUMENTS[name])
        if command is run:
            subparser.epilog = "jobs:\n" + "\n".join(
                f"  {name}: {job.__doc__}" for name, job in get_table_jobs().items()
            )
    return parser


def _output_contains_input(
    spark: SparkSession, output_path: str, input_path: str
) -> bool:
    """Return whether ``output_path`` contains the input file or directory, or could contain a match of its glob."""
    pattern = PathPattern.parse(spark, input_path)
    if pattern.is_literal or not files.contains(spark, f"{pattern.root}/", output_path):
        return files.contains(spark, output_path, f"{pattern.root}/")
    return pattern.admits(
        files.qualify_path(spark, output_path).removeprefix(pattern.root),
        is_folder=True,
    )


def run_command(spark: SparkSession, args: Namespace) -> None:
    """Run a parsed command, raising ``FileExistsError`` if overwriting its output would delete an input."""
    if getattr(args, "overwrite", False):
        for path in filter(
            None,
            [
                *(getattr(args, name, None) for name in INPUT_PATHS),
                *getattr(args, "folders", ()),
            ],
        ):
            if _output_contains_input(spark, args.output, path):
                raise FileExistsError(
                    f"{args.output} holds the input {path} and cannot be replaced"
                )
    args.command(spark, args)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the command in its own Spark session."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    with spark_session(f"shelfwing {args.command.__name__}") as spark:
        try:
            run_command(spark, args)
        except (FileExistsError, FileNotFoundError) as error:
            raise SystemExit(f"shelfwing: {error}") from error
