"""Delay rate aggregations and reports.

A flights DataFrame has one row per flight, with its ``origin`` and a ``delayed`` flag. Every report
first aggregates flights to counts, which benefits from partial aggregation before the shuffle.
Window functions run only over those counts, so busy airports do not cause skew.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    percentile_approx,
    unix_date,
)

from shelfwing.functions.flights import is_positive_delay, percentage
from shelfwing.operators.ranking import top_per_group

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def select_distinct_flights(feed: DataFrame, *extra_exprs: str) -> DataFrame:
    """Return a typed feed's deduplicated flights with a non-null origin, plus the SQL columns in ``extra_exprs``.

    Resent records are exact duplicates, so only the columns that a report needs are shuffled.
    """
    delayed = is_positive_delay(col("dep_delay")).alias("delayed")
    return (
        feed.filter("origin IS NOT NULL")
        .select("flight_id", "origin", delayed, *map(expr, extra_exprs))
        .distinct()
    )


def _count_aggregates() -> list[Column]:
    return [
        F.sum("n_flights").alias("n_flights"),
        F.sum("n_delayed").alias("n_delayed"),
    ]


def count_delays(flights: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute ``n_flights`` and ``n_delayed`` per key."""
    return flights.groupBy(*keys).agg(
        count("*").alias("n_flights"), count_if("delayed").alias("n_delayed")
    )


def sum_delay_counts(counts: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum delay counts per key."""
    return counts.groupBy(*keys).agg(*_count_aggregates())


def with_delay_percentage(counts: DataFrame) -> DataFrame:
    """Add ``pct_delayed`` to delay counts."""
    return counts.withColumn("pct_delayed", percentage("n_delayed", "n_flights"))


def count_delays_by_month(feed: DataFrame) -> DataFrame:
    """Count flights and delays per origin and calendar month, across all years."""
    return count_delays(
        select_distinct_flights(feed, "month(sched_dep) AS month"), "origin", "month"
    )


def count_delays_by_year_month(feed: DataFrame) -> DataFrame:
    """Count flights and delays per origin, year and month."""
    flights = select_distinct_flights(
        feed, "year(sched_dep) AS year", "month(sched_dep) AS month"
    )
    return count_delays(flights, "origin", "year", "month")


def rollup_delay_rates(feed: DataFrame) -> DataFrame:
    """Compute delay rates at each aggregation ``level``: origin and month, origin, month, and overall."""
    level = expr(
        "array('origin_month', 'origin', 'month', 'all')[int(grouping_id())] AS level"
    )
    cube = (
        count_delays_by_month(feed)
        .cube("origin", "month")
        .agg(level, *_count_aggregates())
    )
    return with_delay_percentage(
        cube.select("level", "origin", "month", "n_flights", "n_delayed")
    )


def rank_worst_origins(
    feed: DataFrame, k: int = 10, min_flights: int = 20
) -> DataFrame:
    """Return each month's top ``k`` origins by delay rate, among those with at least ``min_flights`` flights."""
    # 24 decimal places are enough to distinguish any two rates over up to 10**12 flights.
    delay_rate = expr("CAST(n_delayed AS decimal(14)) / CAST(n_flights AS decimal(23))")
    eligible_counts = count_delays_by_month(feed).filter(
        col("n_flights") >= min_flights
    )
    ranked = top_per_group(
        eligible_counts.withColumn("share", delay_rate),
        "month",
        [desc("share"), "origin"],
        k,
    )
    return with_delay_percentage(
        ranked.select("month", "rank", "origin", "n_flights", "n_delayed")
    )


def compare_year_over_year(feed: DataFrame) -> DataFrame:
    """Compare each origin's monthly delay rate with the same month of the previous year."""
    prior_year_window = (
        Window.partitionBy("origin", "month").orderBy("year").rangeBetween(-1, -1)
    )
    rates = with_delay_percentage(count_delays_by_year_month(feed)).withColumn(
        "pct_year_before", F.max("pct_delayed").over(prior_year_window)
    )
    return rates.selectExpr("*", "pct_delayed - pct_year_before AS change_points")


def compute_trailing_rates(feed: DataFrame, days: int = 30) -> DataFrame:
    """Compute the rolling delay rate over the last ``days`` calendar days, for each origin and day with flights."""
    daily_counts = count_delays(
        select_distinct_flights(feed, "to_date(sched_dep) AS day"), "origin", "day"
    )
    trailing_window = (
        Window.partitionBy("origin").orderBy(unix_date("day")).rangeBetween(1 - days, 0)
    )
    return with_delay_percentage(
        daily_counts.withColumns(
            {
                name: F.sum(name).over(trailing_window)
                for name in ("n_flights", "n_delayed")
            }
        )
    )


def compare_carriers_to_baseline(feed: DataFrame) -> DataFrame:
    """Compute each carrier's ratio of actual to expected delays, given its mix of origins and months."""
    counts = count_delays(
        select_distinct_flights(feed, "month(sched_dep) AS month", "carrier"),
        "origin",
        "month",
        "carrier",
    )
    window = Window.partitionBy("origin", "month")
    with_base_rate = counts.withColumn(
        "base_rate", F.sum("n_delayed").over(window) / F.sum("n_flights").over(window)
    )
    by_carrier = with_base_rate.filter("carrier IS NOT NULL").groupBy("carrier")
    totals = by_carrier.agg(
        *_count_aggregates(), expr("sum(n_flights * base_rate) AS expected_delayed")
    )
    return totals.selectExpr("*", "try_divide(n_delayed, expected_delayed) AS ratio")


def find_restated_rates(old_feed: DataFrame, new_feed: DataFrame) -> DataFrame:
    """Return the origins and months whose counts differ between two feed snapshots, with old and new values."""

    def compute_prefixed_rates(feed: DataFrame, prefix: str) -> DataFrame:
        column_names = (f"{prefix}_{name}" for name in ("flights", "delayed", "pct"))
        return with_delay_percentage(count_delays_by_month(feed)).toDF(
            "origin", "month", *column_names
        )

    joined = compute_prefixed_rates(old_feed, "old").join(
        compute_prefixed_rates(new_feed, "new"), ["origin", "month"], "full"
    )
    filled = joined.fillna(
        0, ["old_flights", "old_delayed", "new_flights", "new_delayed"]
    )
    return filled.filter("old_flights != new_flights OR old_delayed != new_delayed")


def estimate_delay_quantiles(feed: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of non-null delays per origin and month."""
    flights = select_distinct_flights(
        feed.filter("dep_delay IS NOT NULL"), "month(sched_dep) AS month", "dep_delay"
    )
    quantiles = percentile_approx("dep_delay", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    aggregated = flights.groupBy("origin", "month").agg(
        count("*").alias("n_flights"), quantiles.alias("p")
    )
    return aggregated.selectExpr(
        "origin", "month", "n_flights", "p[0] AS p50", "p[1] AS p90", "p[2] AS p99"
    )
