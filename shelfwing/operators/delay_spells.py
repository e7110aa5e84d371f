"""Sessionize each airport's delayed flights into episodes, given a maximum gap between departures."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr

EPISODE_GAP_MINUTES = 60

EPISODE_SCHEMA = "origin string, first_dep timestamp_ntz, last_dep timestamp_ntz, n_delayed bigint, delay_minutes bigint"


def _aggregate_episodes(episodes: DataFrame, group_expr: str) -> DataFrame:
    merged = episodes.groupBy("origin", expr(group_expr).alias("number")).agg(
        F.min("first_dep").alias("first_dep"),
        F.max("last_dep").alias("last_dep"),
        F.sum("n_delayed").alias("n_delayed"),
        F.sum("delay_minutes").alias("delay_minutes"),
    )
    return merged.drop("number")


def build_partial_episodes(
    delayed_flights: DataFrame, gap_minutes: int = EPISODE_GAP_MINUTES
) -> DataFrame:
    """Pre-aggregate delayed flights by origin and tumbling window of ``gap_minutes``.

    An origin's flights within one window always belong to the same episode.
    """
    single_flight_episodes = delayed_flights.selectExpr(
        "origin",
        "sched_dep AS first_dep",
        "sched_dep AS last_dep",
        "1 AS n_delayed",
        "dep_delay AS delay_minutes",
    )
    return _aggregate_episodes(
        single_flight_episodes,
        f"(first_dep - TIMESTAMP_NTZ '0001-01-01 00:00:00') DIV INTERVAL {gap_minutes} MINUTES",
    )


def merge_episodes(
    episodes: DataFrame, gap_minutes: int = EPISODE_GAP_MINUTES
) -> DataFrame:
    """Merge each origin's partial or complete episodes that overlap or are at most ``gap_minutes`` apart.

    An origin has at most one partial episode per tumbling window, so partition size is bounded by the
    time range rather than the flight volume.
    """
    window = Window.partitionBy("origin").orderBy("first_dep", "last_dep")
    max_previous_dep = F.max("last_dep").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_episode = expr(f"first_dep > reached + INTERVAL {gap_minutes} MINUTES")
    numbered = episodes.withColumn("reached", max_previous_dep).withColumn(
        "spell_no", count_if(is_new_episode).over(window)
    )
    return _aggregate_episodes(numbered, "spell_no")
