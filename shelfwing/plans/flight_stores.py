"""Flight tables that are updated incrementally from file batches and corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from shelfwing.functions.flights import MONTH_FIELD, truncate_after_field
from shelfwing.operators.changes import effective_changes
from shelfwing.operators.delays import (
    sum_delay_counts,
    count_delays,
    find_restated_rates,
    with_delay_percentage,
)
from shelfwing.operators.flight_lines import filter_flight_lines, with_digest
from shelfwing.operators.ranking import with_ordinal
from shelfwing.sources.clustering import Clustering
from shelfwing.sources.tables import read_table
from shelfwing.sources.versioned import KeyedTable, LogTable
from shelfwing.workspace import broadcast_if_small, checkpoint, new_scratch_path


class DelayCountStore:
    """Delay counts per origin and month across all ingested files, deduplicated by line.

    Each batch appends its new lines to the ``flights`` log, updates ``counts`` from that log, and
    finally records its file names in ``files``. Every step is idempotent, so recovering from a failure
    only requires resubmitting the files, in any batching. The log is clustered by each line's year and
    month prefix, so a batch is deduplicated only against stored lines from the same months.
    """

    def __init__(self, spark: SparkSession, path: str):
        key_cols = ["origin", "month"]
        flight_schema = (
            "digest binary, period string, origin string, month string, delayed boolean"
        )
        self.flights = LogTable(
            spark, f"{path}/flights", flight_schema, Clustering(["period"])
        )
        self.counts = KeyedTable(
            spark,
            f"{path}/counts",
            "origin string, month string, n_flights bigint, n_delayed bigint",
            key_cols,
        )
        self.files = LogTable(spark, f"{path}/files", "file_name string")

    def _new_files(self, lines: DataFrame) -> DataFrame:
        return (
            lines.select("file_name")
            .distinct()
            .join(self.files.read(), "file_name", "left_anti")
        )

    def _load(self, lines: DataFrame, new_files: DataFrame) -> None:
        flights = filter_flight_lines(
            lines.join(broadcast_if_small(new_files), "file_name", "left_semi")
        )
        with_period = flights.withColumn(
            "period", truncate_after_field(col("line_text"), MONTH_FIELD)
        )
        deduplicated = with_digest(with_period).select(self.flights.columns).distinct()
        self.flights.append(self.flights.unseen(deduplicated, "digest"))
        delta = count_delays(
            self.flights.read(after=self.counts.version()), *self.counts.key
        )
        self.counts.replace(
            sum_delay_counts(self.counts.read().union(delta), *self.counts.key),
            self.flights.version(),
        )
        self.files.append(new_files)

    def deliver(self, lines: DataFrame) -> None:
        """Ingest a batch of complete files, skipping files that are already loaded."""
        new_files = checkpoint(self._new_files(lines))
        if not new_files.isEmpty():
            self._load(lines, new_files)

    def backfill(self, lines: DataFrame, n_deliveries: int) -> None:
        """Ingest a backlog in batches ordered by file name, so that a failure loses at most one batch."""
        pending_files, n_files = with_ordinal(
            self._new_files(lines), ["file_name"], "place"
        )
        batches = pending_files.groupBy(
            expr(f"place * {n_deliveries} DIV {max(n_files, 1)}")
        )
        for _, first_file, last_file in sorted(
            batches.agg(F.min("file_name"), F.max("file_name")).collect()
        ):
            in_batch = col("file_name").between(first_file, last_file)
            self._load(
                lines.filter(in_batch),
                pending_files.filter(in_batch).select("file_name"),
            )

    def rates(self) -> DataFrame:
        """Return the stored counts with the percentage of delayed flights."""
        return with_delay_percentage(self.counts.read())


class FlightStore:
    """The source flight table for delay reports, updated with late-arriving corrections.

    Each row records the correction that produced it, and deleted flights are retained as tombstones.
    Corrections are therefore idempotent and can be applied in any order, across any number of runs.
    The table is clustered by flight ID, so a run reads only the row groups of the affected flights.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            "flight_id bigint, sched_dep timestamp_ntz, origin string, dep_delay int, "
            "in_feed boolean, is_delete boolean, issued_at timestamp_ntz, correction_id bigint"
        )
        self.table = KeyedTable(
            spark,
            path,
            schema,
            ["flight_id"],
            Clustering(["flight_id"], is_serial=True),
        )

    def load(self, feed: DataFrame) -> None:
        """Overwrite the table with the deduplicated flights from ``feed``."""
        flights = feed.select(
            "flight_id", "sched_dep", "origin", "dep_delay"
        ).distinct()
        self.table.replace(
            flights.selectExpr("*", "true AS in_feed", "false AS is_delete")
        )

    def correct(self, corrections: DataFrame) -> None:
        """Apply inserts, updates and deletes in a single merge, using the latest correction per flight."""
        existing = self.table.read(touching=corrections.select("flight_id"))
        changes = effective_changes(
            corrections, existing, "flight_id", ["issued_at", "correction_id"]
        )
        upserts = checkpoint(
            changes.selectExpr(
                "* EXCEPT (stored)", "coalesce(stored.in_feed, false) AS in_feed"
            )
        )
        if not upserts.isEmpty():
            self.table.merge(upserts)

    def flights(self) -> DataFrame:
        """Return the non-deleted flights with a ``status`` of ``kept``, ``updated`` or ``inserted``."""
        status = "CASE WHEN correction_id IS NULL THEN 'kept' WHEN in_feed THEN 'updated' ELSE 'inserted' END AS status"
        active_flights = self.table.read().filter("NOT is_delete")
        return active_flights.selectExpr(
            "flight_id", "sched_dep", "origin", "dep_delay", status
        )


def delay_counts_incremental(
    spark: SparkSession, data_dir: str, n_deliveries: int = 3
) -> DataFrame:
    """Merge the flight files into the stored delay counts in batches, counting duplicate lines once."""
    store = DelayCountStore(spark, new_scratch_path(spark, "delay-counts"))
    store.backfill(read_table(spark, data_dir, "flight_lines"), n_deliveries)
    return store.rates()


def flight_corrections_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the flights into a table, then merge late-arriving corrections and deletes into it."""
    store = FlightStore(spark, new_scratch_path(spark, "flights"))
    store.load(read_table(spark, data_dir, "flights"))
    store.correct(read_table(spark, data_dir, "flight_corrections"))
    return store.flights()


def delay_rates_restated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new delay metrics for each origin and month changed by late-arriving corrections."""
    return find_restated_rates(
        read_table(spark, data_dir, "flights"),
        flight_corrections_merge(spark, data_dir),
    )
