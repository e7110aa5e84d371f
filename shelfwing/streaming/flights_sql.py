"""DuckDB SQL equivalents of the final tables produced by the flight streaming jobs."""

from shelfwing.plans.flight_feed_sql import FEED
from shelfwing.plans.flight_files_sql import LINES, RATE_AGGREGATES

DELAY_RATES = f"WITH {LINES} SELECT origin, month, {RATE_AGGREGATES} FROM line_flights GROUP BY origin, month"

DAILY_DELAYS = f"""
WITH {FEED}, marked AS (SELECT *, epoch_us(received_at) - epoch_us(sched_dep) > 168 * 3600000000 AS late FROM feed)
SELECT origin, day, count(*) FILTER (NOT late) AS n_flights, count(*) FILTER (delayed AND NOT late) AS n_delayed,
       n_delayed / nullif(n_flights, 0) * 100 AS pct_delayed, count(*) FILTER (late) AS n_late
FROM marked GROUP BY origin, day"""

DELAY_SPELLS = f"""
WITH {FEED},
marked AS (
    SELECT *, sched_dep - INTERVAL 60 MINUTE > lag(sched_dep) OVER (PARTITION BY origin ORDER BY sched_dep) AS starts
    FROM feed WHERE delayed
),
numbered AS (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY origin ORDER BY sched_dep) AS spell_no FROM marked)
SELECT origin, min(sched_dep) AS first_dep, max(sched_dep) AS last_dep, count(*) AS n_delayed,
       sum(dep_delay)::BIGINT AS delay_minutes
FROM numbered GROUP BY origin, spell_no"""
