"""Command-line entry point: ``python -m shelfwing.llm <job> <data_dir> <output>``."""

from argparse import ArgumentParser, RawDescriptionHelpFormatter

from shelfwing.llm import queries
from shelfwing.session import spark_session
from shelfwing.sources import files, formats

JOBS = {
    job.__name__: job
    for job in (
        queries.secret_spans,
        queries.language_model_scores,
        queries.formatted_conversations,
        queries.nearest_vectors,
        queries.page_texts,
        queries.near_duplicate_classes,
        queries.deduplicated_lines,
        queries.token_digests,
        queries.toxicity_scores,
        queries.benchmark_contamination,
        queries.url_verdicts,
        queries.collapsed_texts,
        queries.training_triplets,
    )
}


def main() -> None:
    """Run one job on a directory of input tables and write the result as Parquet."""
    jobs_help = "jobs:\n" + "\n".join(
        f"  {name}: {job.__doc__}" for name, job in JOBS.items()
    )
    parser = ArgumentParser(
        prog="shelfwing.llm",
        epilog=jobs_help,
        formatter_class=RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="job", help="one of the jobs listed below"
    )
    parser.add_argument("data_dir", help="the folder of the input tables")
    parser.add_argument("output", help="the new folder to write")
    args = parser.parse_args()
    with spark_session(f"shelfwing {args.job}") as spark:
        files.check_outputs_writable(spark, args.output, overwrite=False)
        formats.save(JOBS[args.job](spark, args.data_dir), args.output, "snappy")


if __name__ == "__main__":
    main()
