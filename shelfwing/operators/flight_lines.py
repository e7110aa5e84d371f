"""Classify raw flight lines as flights or rejects, parse them into typed columns and audit their files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    sha2,
    split,
    struct,
    unhex,
    when,
)

from shelfwing.functions import flights

# Rules for deriving the delayed flag from the raw delay field.
DELAY_RULES = {
    "text": flights.delayed_as_text,
    "number": lambda delay: flights.is_positive_delay(flights.number(delay)),
}


def classify_lines(lines: DataFrame, rule: str = "text") -> DataFrame:
    """Add each line's ``kind`` (header, short or flight) and, for flights, the raw field values.

    ``origin``, ``month`` and ``delay`` are strings; ``delayed`` is derived using one of ``DELAY_RULES``.
    """
    line = col("line_text")
    kind = (
        when(flights.is_header(line), "header")
        .when(flights.is_truncated(line), "short")
        .otherwise("flight")
    )
    extracted = lines.withColumn(
        "head", flights.truncate_after_field(line, flights.ORIGIN_FIELD)
    ).select(
        *lines.columns,
        kind.alias("kind"),
        flights.field_from_end(col("head")).alias("origin"),
        flights.field_from_end(
            flights.truncate_after_field(line, flights.MONTH_FIELD)
        ).alias("month"),
        flights.field_from_end(
            col("head"), flights.ORIGIN_FIELD - flights.DELAY_FIELD
        ).alias("delay"),
    )
    return extracted.withColumn("delayed", DELAY_RULES[rule](col("delay")))


def filter_flight_lines(lines: DataFrame) -> DataFrame:
    """Classify lines and keep only the flights."""
    return classify_lines(lines).filter("kind = 'flight'")


def short_lines(lines: DataFrame) -> DataFrame:
    """Return the non-header lines that are truncated before the origin field."""
    return classify_lines(lines).filter("kind = 'short'").select(lines.columns)


def with_digest(lines: DataFrame) -> DataFrame:
    """Add a SHA-256 ``digest`` for detecting duplicate lines without shuffling their text."""
    return lines.withColumn("digest", unhex(sha2("line_text", 256)))


def aggregate_lines(lines: DataFrame, rule: str = "text") -> DataFrame:
    """Count flights and delays per origin and month, emitting each short line as a ``reject`` in the same pass."""
    keyed = classify_lines(
        lines.filter(~flights.is_header(col("line_text"))), rule
    ).selectExpr(
        "IF(kind = 'flight', origin, NULL) AS origin",
        "IF(kind = 'flight', month, NULL) AS month",
        f"IF(kind = 'short', struct({', '.join(lines.columns)}), NULL) AS reject",
        "delayed",
    )
    return keyed.groupBy("origin", "month", "reject").agg(
        count("*").alias("n_flights"), count_if("delayed").alias("n_delayed")
    )


def _parse_typed_columns(lines: DataFrame) -> DataFrame:
    delay = col("delay")
    typed = classify_lines(lines).withColumns(
        {"month": flights.parse_month(col("month")), "dep_delay": flights.number(delay)}
    )
    reject_reason = (
        when(col("kind") == "short", "too few fields")
        .when(col("month").isNull(), "unreadable month")
        .when(
            col("dep_delay").isNull() & ~flights.is_missing(delay), "unreadable delay"
        )
    )
    # The inline generator blocks predicate pushdown, so each line is parsed once instead of once per field.
    fields = struct("month", "origin", "dep_delay", reject_reason.alias("reason"))
    return typed.filter("kind != 'header'").select(
        *lines.columns, inline(array(fields))
    )


def parse_flights(lines: DataFrame) -> DataFrame:
    """Parse flights into typed columns, keeping those with a valid month and a valid or missing delay."""
    origin = when(~flights.is_missing(col("origin")), col("origin"))
    valid_rows = _parse_typed_columns(lines).filter("reason IS NULL")
    return valid_rows.select(
        "file_name", "line_no", "month", origin.alias("origin"), "dep_delay"
    )


def find_unparseable_lines(lines: DataFrame) -> DataFrame:
    """Return the non-header lines that ``parse_flights`` rejects, with the ``reason``."""
    return (
        _parse_typed_columns(lines)
        .filter("reason IS NOT NULL")
        .select("file_name", "line_no", "line_text", "reason")
    )


def audit_files(lines: DataFrame) -> DataFrame:
    """Compute data quality metrics per file: lines by kind, and malformed, unparseable or resent flights.

    A flight is resent if its text duplicates an earlier line, so it is enough to count the distinct
    lines that first appear in each file. This avoids ranking duplicates, however often a line repeats.
    """
    delay = col("delay")
    is_flight = col("kind") == "flight"
    is_missing = flights.is_missing(delay)
    counts = (
        classify_lines(lines)
        .groupBy("file_name")
        .agg(
            expr("count(*) AS n_lines"),
            expr("count_if(kind = 'header') AS n_headers"),
            expr("count_if(kind = 'short') AS n_short"),
            count_if(is_flight).alias("n_flights"),
            count_if(
                is_flight
                & (flights.width(col("line_text")) != flights.FULL_FIELD_COUNT)
            ).alias("n_odd_width"),
            count_if(is_flight & is_missing).alias("n_missing_delay"),
            count_if(
                is_flight & ~is_missing & ~delay.rlike(flights.NUMBER_PATTERN)
            ).alias("n_bad_delay"),
        )
    )
    first_seen = (
        with_digest(filter_flight_lines(lines))
        .groupBy("digest")
        .agg(F.min("file_name").alias("file_name"))
    )
    first_seen_counts = first_seen.groupBy("file_name").agg(count("*").alias("n_first"))
    return counts.join(first_seen_counts, "file_name", "left").selectExpr(
        "* EXCEPT (n_first)", "n_flights - coalesce(n_first, 0) AS n_resent"
    )


def sum_minutes_by_cause(lines: DataFrame) -> DataFrame:
    """Compute delayed flights, delay ``minutes`` and percentage of the origin's minutes, per origin and ``cause``.

    Headers and lines with missing fields are skipped. Causes are unpivoted to rows only after aggregation.
    """
    line = col("line_text")
    cause_fields = flights.CAUSE_FIELDS
    complete_lines = lines.filter(
        ~flights.is_header(line) & (flights.width(line) >= flights.FULL_FIELD_COUNT)
    )
    split_lines = complete_lines.select(
        split(line, ",", flights.FULL_FIELD_COUNT + 1).alias("fields")
    )
    parsed = split_lines.select(
        split_lines.fields[flights.ORIGIN_FIELD].alias("origin"),
        *(
            flights.parse_minutes(split_lines.fields[position]).alias(cause)
            for cause, position in cause_fields.items()
        ),
    )
    agg_exprs = (
        f"struct('{name}' AS cause, count_if({name} > 0) AS n_flights, sum({name}) AS minutes)"
        for name in cause_fields
    )
    origin_totals = parsed.groupBy("origin").agg(
        expr(f"array({', '.join(agg_exprs)}) AS causes"),
        expr(f"sum({' + '.join(cause_fields)}) AS total"),
    )
    unpivoted = origin_totals.selectExpr("origin", "total", "inline(causes)")
    return unpivoted.withColumn(
        "pct_minutes", flights.percentage("minutes", "total")
    ).drop("total")


def compare_delay_rules(lines: DataFrame) -> DataFrame:
    """Compare the delay percentage under the text and numeric rules, per origin and month."""
    with_both_rules = filter_flight_lines(lines).withColumn(
        "by_number", DELAY_RULES["number"](col("delay"))
    )
    return with_both_rules.groupBy("origin", "month").agg(
        count("*").alias("n_flights"),
        flights.percentage(count_if("delayed"), count("*")).alias("pct_text"),
        flights.percentage(count_if("by_number"), count("*")).alias("pct_numeric"),
        expr("count_if(delayed != by_number) AS n_disagree"),
    )
