"""Delay propagation: chains of consecutive delayed flights operated by the same aircraft."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lag,
    last,
    lead,
    spark_partition_id,
    struct,
)

from shelfwing.operators.delays import select_distinct_flights
from shelfwing.workspace import checkpoint

MAX_TURNAROUND_HOURS = 12


def _inherits_delay_sql(prev_leg: str, leg: str) -> str:
    """Build a SQL predicate for whether ``leg`` inherits its delay from the immediately preceding ``prev_leg``."""
    return (
        f"coalesce({leg}.delayed AND {prev_leg}.delayed AND {prev_leg}.tail_num = {leg}.tail_num"
        f" AND {prev_leg}.dest = {leg}.origin"
        f" AND {leg}.sched_dep <= {prev_leg}.sched_dep + INTERVAL {MAX_TURNAROUND_HOURS} HOURS, false)"
    )


def _trace_chains_in_slices(feed: DataFrame, n_slices: int) -> DataFrame:
    """Trace delay chains within each slice (a range partition by aircraft and time) and aggregate flight counts.

    ``root`` is the origin of a flight's chain, as far as it is visible within the slice. ``slice`` is null
    unless the row belongs to the slice's first chain (``opening``) or is its ``last_leg``.
    """
    sort_cols = ["tail_num", "sched_dep", "flight_id"]
    flights = select_distinct_flights(feed, "tail_num", "sched_dep", "dest")
    partitioned = flights.repartitionByRange(n_slices, *sort_cols).withColumn(
        "slice", spark_partition_id()
    )
    leg = struct("tail_num", "sched_dep", "origin", "dest", "delayed")
    legs = partitioned.repartitionById(n_slices, "slice").withColumn("leg", leg)
    slice_window = Window.partitionBy("slice").orderBy(*sort_cols)
    running_window = slice_window.rowsBetween(Window.unboundedPreceding, 0)
    linked_legs = legs.select(
        "*",
        lag("leg").over(slice_window).alias("previous"),
        lead("flight_id").over(slice_window).alias("next"),
    ).selectExpr("*", f"{_inherits_delay_sql('previous', 'leg')} AS inherits")
    with_roots = linked_legs.select(
        "*",
        last(expr("IF(inherits, NULL, origin)"), ignorenulls=True)
        .over(running_window)
        .alias("root"),
        (count_if(~col("inherits")).over(running_window) == 1).alias("opening"),
    )
    group_keys = with_roots.selectExpr(
        "origin",
        "delayed",
        "inherits",
        "root",
        "opening",
        "IF(opening OR next IS NULL, slice, NULL) AS slice",
        "IF(previous IS NULL, leg, NULL) AS first_leg",
        "IF(next IS NULL, leg, NULL) AS last_leg",
    )
    return checkpoint(group_keys.groupBy(group_keys.columns).agg(count("*").alias("n")))


def _compute_boundary_corrections(chain_counts: DataFrame) -> DataFrame:
    """Compute count adjustments for chains that cross a slice boundary."""
    slice_summaries = (
        chain_counts.filter("slice IS NOT NULL")
        .groupBy("slice")
        .agg(
            expr("any_value(first_leg, true) AS first_leg"),
            expr("any_value(last_leg, true) AS last_leg"),
            expr("any_value(IF(last_leg IS NULL, NULL, root), true) AS last_root"),
            expr("sum(IF(opening, n, 0)) AS n_opening"),
            expr("every(opening) AS one_chain"),
        )
    )
    # Sorting in a single partition is cheap here: there is only one row per slice, i.e. per task.
    global_window = Window.partitionBy(spark_partition_id()).orderBy("slice")
    linked_slices = (
        slice_summaries.repartition(1)
        .withColumn("previous", lag("last_leg").over(global_window))
        .selectExpr("*", f"{_inherits_delay_sql('previous', 'first_leg')} AS runs_on")
    )
    latest_root = last(
        expr("IF(runs_on AND one_chain, NULL, last_root)"), ignorenulls=True
    )
    with_roots = linked_slices.withColumn(
        "root",
        latest_root.over(global_window.rowsBetween(Window.unboundedPreceding, -1)),
    )
    return with_roots.filter("runs_on").selectExpr(
        "stack(2, first_leg.origin, 0L, 1L, 1 - n_opening, root, 0L, 0L, n_opening)"
    )


def count_propagated_delays(feed: DataFrame, n_slices: int | None = None) -> DataFrame:
    """Count delayed flights, inherited delays and delays propagated downstream for each origin.

    A delayed flight inherits its delay if the aircraft's previous flight was delayed, flew to this
    origin and was scheduled at most ``MAX_TURNAROUND_HOURS`` earlier. ``n_passed_on`` counts all
    flights with an inherited delay in the chains that start at an origin.

    To avoid skew, flights are range-partitioned into equal slices by aircraft and time instead of being
    grouped by aircraft, so a placeholder tail number with millions of flights is spread across many
    tasks. By default there is one slice per shuffle partition.
    """
    chain_counts = _trace_chains_in_slices(
        feed,
        n_slices or int(feed.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    count_cols = ["n_delayed", "n_inherited", "n_passed_on"]
    partial_counts = chain_counts.selectExpr(
        "stack(2, origin, IF(delayed, n, 0), IF(inherits, n, 0), 0L, root, 0L, 0L, IF(inherits, n, 0))"
    ).toDF("origin", *count_cols)
    return (
        partial_counts.union(_compute_boundary_corrections(chain_counts))
        .groupBy("origin")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )
