"""Jobs that process raw flight CSV lines."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract

from shelfwing.functions.flights import month_label
from shelfwing.operators import flight_lines
from shelfwing.operators.delays import sum_delay_counts, with_delay_percentage
from shelfwing.sources import files, formats
from shelfwing.sources.rejects import get_rejects_path, log_rejects, write_rejects
from shelfwing.sources.reports import read_report, write_report
from shelfwing.sources.tables import read_table
from shelfwing.sources.versioned import KeyedTable
from shelfwing.workspace import checkpoint, new_scratch_path

LOADED_FLIGHT_SCHEMA = (
    "file_name string, line_no bigint, month int, origin string, dep_delay double"
)
QUARANTINE_SCHEMA = "file_name string, line_no bigint, line_text string, reason string"
FILE_COUNTS = (1, 2, 4, 8)


@dataclass(frozen=True)
class DelayReport:
    """A published report's delay rates and the number of lines rejected for having too few fields."""

    rates: DataFrame
    n_short_lines: int


def _compute_delay_rates(counts: DataFrame, by_month: bool) -> DataFrame:
    group_key = month_label("origin", "month").alias("label") if by_month else "origin"
    return with_delay_percentage(
        sum_delay_counts(counts.filter("reject IS NULL"), group_key)
    )


def _quarantine_short_lines(counts: DataFrame, output: str, overwrite: bool) -> int:
    short_lines = counts.filter("reject IS NOT NULL").selectExpr(
        "reject.*", "n_flights AS n_copies"
    )
    return write_rejects(
        short_lines, "short flight lines", get_rejects_path(output), overwrite
    )


def publish_delay_report(
    lines: DataFrame,
    output: str,
    by_month: bool = True,
    n_files: int = 1,
    overwrite: bool = False,
    rule: str = "text",
) -> DelayReport:
    """Write the percentage of delayed flights per origin, or per origin and month, as sorted text.

    The input is scanned once. Headers are skipped, and lines with too few fields are quarantined next to the output.
    """
    files.check_outputs_writable(
        lines.sparkSession, output, get_rejects_path(output), overwrite=overwrite
    )
    counts = checkpoint(flight_lines.aggregate_lines(lines, rule))
    rates = _compute_delay_rates(counts, by_month)
    write_report(rates, rates.columns[0], output, n_files, overwrite)
    return DelayReport(rates, _quarantine_short_lines(counts, output, overwrite))


def publish_delay_report_copies(
    lines: DataFrame,
    output: str,
    file_counts: tuple[int, ...] = FILE_COUNTS,
    overwrite: bool = False,
) -> DelayReport:
    """Write the monthly report to ``<output>/n_files=<count>`` for each file count, scanning the input once."""
    files.check_outputs_writable(
        lines.sparkSession, output, get_rejects_path(output), overwrite=overwrite
    )
    counts = checkpoint(flight_lines.aggregate_lines(lines))
    rates = checkpoint(_compute_delay_rates(counts, by_month=True))
    for n_files in file_counts:
        write_report(rates, "label", f"{output}/n_files={n_files}", n_files, overwrite)
    return DelayReport(rates, _quarantine_short_lines(counts, output, overwrite))


def publish_cause_report(
    lines: DataFrame, output: str, overwrite: bool = False
) -> DataFrame:
    """Write each origin's delay minutes, broken down by the five causes, to Parquet and return the result."""
    files.check_outputs_writable(lines.sparkSession, output, overwrite=overwrite)
    report = flight_lines.sum_minutes_by_cause(lines)
    formats.save(report, output, "snappy", overwrite)
    return formats.load(lines.sparkSession, output, "snappy", report.schema)


def load_flight_lines(lines: DataFrame, output: str) -> DataFrame:
    """Load numbered lines into a typed table, quarantine unparseable lines, and return the table.

    Each run replaces ``<output>/flights`` and ``<output>/quarantine`` with a new version, so the
    load is idempotent and readers never see a partially written table.
    """
    spark = lines.sparkSession
    key_cols = ["file_name", "line_no"]
    flights_table = KeyedTable(
        spark, f"{output}/flights", LOADED_FLIGHT_SCHEMA, key_cols
    )
    quarantine_table = KeyedTable(
        spark, f"{output}/quarantine", QUARANTINE_SCHEMA, key_cols
    )
    quarantine_table.replace(flight_lines.find_unparseable_lines(lines))
    flights_table.replace(flight_lines.parse_flights(lines))
    log_rejects(
        quarantine_table.read().count(),
        "unreadable flight lines",
        quarantine_table.path,
    )
    return flights_table.read()


def delay_report_by_origin_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the percentage of delayed flights per origin and month, aggregated across years."""
    return publish_delay_report(
        read_table(spark, data_dir, "flight_lines"), new_scratch_path(spark, "report")
    ).rates


def delay_report_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the percentage of delayed flights per origin."""
    lines = read_table(spark, data_dir, "flight_lines")
    return publish_delay_report(
        lines, new_scratch_path(spark, "report"), by_month=False
    ).rates


def delay_report_in_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the monthly report as 1, 2, 4 and 8 files, and return each label's file and line number."""
    output = new_scratch_path(spark, "reports")
    publish_delay_report_copies(read_table(spark, data_dir, "flight_lines"), output)
    n_files = (
        regexp_extract("file_name", r"/n_files=(\d+)/[^/]*\z", 1)
        .cast("int")
        .alias("n_files")
    )
    return read_report(spark, output, "label").select(
        n_files, "label", "pct_delayed", "file_no", "line_no"
    )


def flight_lines_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw lines into a typed table and quarantine unparseable lines."""
    return load_flight_lines(
        read_table(spark, data_dir, "flight_lines"), new_scratch_path(spark, "flights")
    )


def flight_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each file for headers, malformed lines, unparseable delays and duplicate lines."""
    return flight_lines.audit_files(read_table(spark, data_dir, "flight_lines"))


def delay_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how the delay percentages change when delays are compared as numbers instead of strings."""
    return flight_lines.compare_delay_rules(read_table(spark, data_dir, "flight_lines"))
