"""Streaming jobs that maintain delay tables as flight records arrive.

These tables accept arbitrarily late records, so state cannot be bounded by a watermark. Only the
small origin-and-month counts live in Spark's state store. Flight IDs are instead deduplicated
against a log table, from which each batch reads only the time range it covers.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from shelfwing.operators.delay_spells import (
    EPISODE_GAP_MINUTES,
    EPISODE_SCHEMA,
    merge_episodes,
    build_partial_episodes,
)
from shelfwing.operators.delays import (
    count_delays,
    select_distinct_flights,
    with_delay_percentage,
)
from shelfwing.operators.flight_lines import filter_flight_lines, short_lines
from shelfwing.sources.clustering import Clustering
from shelfwing.sources.tables import stream_table
from shelfwing.sources.versioned import KeyedTable, LogTable
from shelfwing.streaming.runner import start, await_queries
from shelfwing.workspace import checkpoint, new_scratch_path

LATE_THRESHOLD_HOURS = 168


class DelayRateStream:
    """Maintains delay rates by origin and month from raw lines. Short lines are quarantined in a separate table."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        schema = "origin string, month string, n_flights bigint, n_delayed bigint, pct_delayed double"
        self.report = KeyedTable(spark, f"{path}/report", schema, ["origin", "month"])
        self.short_lines = LogTable(
            spark,
            f"{path}/short_lines",
            "file_name string, line_no bigint, line_text string",
        )

    def _store_rates(self, updated_counts: DataFrame, _: int) -> None:
        self.report.merge(with_delay_percentage(updated_counts))

    def _store_short_lines(self, lines: DataFrame, batch_no: int) -> None:
        if self.short_lines.version() < batch_no:
            self.short_lines.append(lines, batch_no)

    def start(
        self, lines: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start consuming a stream of raw flight lines."""
        counts = count_delays(filter_flight_lines(lines), "origin", "month")
        short_lines_df = short_lines(lines)
        checkpoint_dir = f"{self.path}/progress"
        return [
            start(
                counts,
                self._store_rates,
                f"{checkpoint_dir}/report",
                interval,
                "update",
                compact=[self.report],
            ),
            start(
                short_lines_df,
                self._store_short_lines,
                f"{checkpoint_dir}/short_lines",
                interval,
                compact=[self.short_lines],
            ),
        ]


class DailyDelayStream:
    """Maintains delays per origin and day. Flights received over a week late are counted and stored separately."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        flight_schema = "flight_id bigint, origin string, delayed boolean, sched_dep timestamp_ntz, received_at timestamp_ntz"
        daily_schema = "origin string, day date, n_flights bigint, n_delayed bigint, pct_delayed double, n_late bigint"
        self.seen = LogTable(spark, f"{path}/seen", flight_schema)
        self.late = LogTable(spark, f"{path}/late", flight_schema)
        self.daily = KeyedTable(spark, f"{path}/daily", daily_schema, ["origin", "day"])

    def apply(self, batch: DataFrame, _: int = 0) -> None:
        """Append the batch's new flights to the log, then incrementally update both output tables from it."""
        flights = select_distinct_flights(batch, "sched_dep", "received_at")
        self.seen.append(self.seen.unseen(flights, "flight_id", near="sched_dep"))
        version = self.seen.version()
        is_late = f"received_at > sched_dep + INTERVAL {LATE_THRESHOLD_HOURS} HOURS"
        self.late.append(
            self.seen.read(after=self.late.version()).filter(is_late), version
        )

        def sum_daily_counts(df: DataFrame) -> DataFrame:
            aggregates = (
                F.sum(name).alias(name) for name in ("n_flights", "n_delayed", "n_late")
            )
            return df.groupBy(self.daily.key).agg(*aggregates)

        new_counts = sum_daily_counts(
            self.seen.read(after=self.daily.version()).selectExpr(
                "origin",
                "to_date(sched_dep) AS day",
                f"int({is_late}) AS n_late",
                "1 - n_late AS n_flights",
                "n_flights * int(delayed) AS n_delayed",
            )
        )
        existing_counts = self.daily.lookup(new_counts.select(self.daily.key)).select(
            new_counts.columns
        )
        self.daily.merge(
            with_delay_percentage(sum_daily_counts(existing_counts.union(new_counts))),
            version=version,
        )

    def start(
        self, feed: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start consuming a stream of typed flight records."""
        return [
            start(
                feed,
                self.apply,
                f"{self.path}/progress",
                interval,
                compact=[self.seen, self.late, self.daily],
            )
        ]


class DelaySpellStream:
    """Sessionizes each origin's delayed flights into episodes, with at most an hour between consecutive flights.

    New flights are merged with adjacent stored episodes, so a late-arriving record can bridge two episodes.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        flight_schema = (
            "flight_id bigint, origin string, sched_dep timestamp_ntz, dep_delay int"
        )
        self.seen = LogTable(spark, f"{path}/seen", flight_schema)
        self.spells = KeyedTable(
            spark,
            f"{path}/spells",
            EPISODE_SCHEMA,
            ["origin", "first_dep"],
            Clustering(["origin"]),
        )

    def _spells_near(self, partial_episodes: DataFrame) -> DataFrame:
        """Return stored episodes within the session gap of a day on which their origin has a partial episode."""
        days = partial_episodes.selectExpr(
            "origin", "stack(2, to_date(first_dep), to_date(last_dep)) AS day"
        ).distinct()
        gap = f"INTERVAL {EPISODE_GAP_MINUTES} MINUTES"
        padded_days_expr = f"explode(sequence(to_date(first_dep - {gap}), to_date(last_dep + {gap}))) AS day"
        bounds = partial_episodes.selectExpr(
            f"string(min(first_dep) - {gap})", f"string(max(last_dep) + {gap})"
        ).first()
        earliest, latest = (lit(bound).cast("timestamp_ntz") for bound in bounds)
        overlaps_range = (col("last_dep") >= earliest) & (col("first_dep") <= latest)
        episodes = (
            self.spells.read(touching=partial_episodes.select("origin"))
            .filter(overlaps_range)
            .selectExpr("*", padded_days_expr)
        )
        return (
            episodes.join(days, ["origin", "day"], "left_semi").drop("day").distinct()
        )

    def apply(self, batch: DataFrame, _: int = 0) -> None:
        """Append the batch's new delayed flights to the log, then replace the affected episodes."""
        delayed_flights = select_distinct_flights(
            batch.filter("dep_delay > 0"), "sched_dep", "dep_delay"
        )
        self.seen.append(
            self.seen.unseen(delayed_flights, "flight_id", near="sched_dep")
        )
        partial_episodes = checkpoint(
            build_partial_episodes(self.seen.read(after=self.spells.version()))
        )
        affected_episodes = self._spells_near(partial_episodes)
        self.spells.merge(
            merge_episodes(partial_episodes.unionByName(affected_episodes)),
            removed=affected_episodes,
            version=self.seen.version(),
        )

    def start(
        self, feed: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start consuming a stream of typed flight records."""
        return [
            start(
                feed,
                self.apply,
                f"{self.path}/progress",
                interval,
                compact=[self.seen, self.spells],
            )
        ]


def stream_delay_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the delay report by origin and month as flight lines arrive."""
    job = DelayRateStream(spark, new_scratch_path(spark, "delay-rates"))
    await_queries(job.start(stream_table(spark, data_dir, "flight_lines")))
    return job.report.read()


def stream_daily_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delays per airport and day from a stream with duplicate and late-arriving records."""
    job = DailyDelayStream(spark, new_scratch_path(spark, "daily-delays"))
    await_queries(job.start(stream_table(spark, data_dir, "flights")))
    return job.daily.read()


def stream_delay_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize a stream of flights into episodes of delayed departures per airport."""
    job = DelaySpellStream(spark, new_scratch_path(spark, "delay-spells"))
    await_queries(job.start(stream_table(spark, data_dir, "flights")))
    return job.spells.read()
