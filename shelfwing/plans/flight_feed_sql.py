"""DuckDB reference queries for the ``flight_feed`` jobs."""

from shelfwing.plans.flight_files_sql import RATE_AGGREGATES

FEED = """
feed AS (
    SELECT DISTINCT *, coalesce(dep_delay > 0, false) AS delayed, year(sched_dep)::INT AS year,
           month(sched_dep)::INT AS month, sched_dep::DATE AS day
    FROM flights WHERE origin IS NOT NULL
)"""

DELAY_ROLLUP = f"""
WITH {FEED}
SELECT 'origin_month' AS level, origin, month, {RATE_AGGREGATES} FROM feed GROUP BY origin, month
UNION ALL SELECT 'origin', origin, NULL, {RATE_AGGREGATES} FROM feed GROUP BY origin
UNION ALL SELECT 'month', NULL, month, {RATE_AGGREGATES} FROM feed GROUP BY month
UNION ALL SELECT 'all', NULL, NULL, {RATE_AGGREGATES} FROM feed HAVING count(*) > 0"""

WORST_ORIGINS = f"""
WITH {FEED}, rates AS (SELECT month, origin, {RATE_AGGREGATES} FROM feed GROUP BY month, origin HAVING count(*) >= 20)
SELECT month, (row_number() OVER (PARTITION BY month ORDER BY n_delayed / n_flights DESC, origin))::INT AS rank,
       origin, n_flights, n_delayed, pct_delayed
FROM rates QUALIFY rank <= 10"""

YEAR_OVER_YEAR = f"""
WITH {FEED}, rates AS (SELECT origin, year, month, {RATE_AGGREGATES} FROM feed GROUP BY origin, year, month)
SELECT a.*, b.pct_delayed AS pct_year_before, a.pct_delayed - b.pct_delayed AS change_points
FROM rates a LEFT JOIN rates b ON a.origin = b.origin AND a.month = b.month AND a.year = b.year + 1"""

TRAILING_RATES = f"""
WITH {FEED}, days AS (SELECT DISTINCT origin, day FROM feed)
SELECT days.origin, days.day, {RATE_AGGREGATES}
FROM days JOIN feed ON feed.origin = days.origin AND feed.day BETWEEN days.day - 29 AND days.day
GROUP BY days.origin, days.day"""

CARRIERS_VS_BASELINE = f"""
WITH {FEED}, rated AS (SELECT *, avg(delayed::INT) OVER (PARTITION BY origin, month) AS base_rate FROM feed)
SELECT carrier, count(*) AS n_flights, count(*) FILTER (delayed) AS n_delayed, sum(base_rate) AS expected_delayed,
       n_delayed / nullif(expected_delayed, 0) AS ratio
FROM rated WHERE carrier IS NOT NULL GROUP BY carrier"""

PROPAGATED_DELAY_COUNTS = f"""
WITH {FEED},
linked AS (
    SELECT *, coalesce(
        tail_num IS NOT NULL AND delayed AND lag(delayed) OVER legs AND lag(dest) OVER legs = origin
        AND sched_dep - INTERVAL 12 HOUR <= lag(sched_dep) OVER legs, false) AS inherits
    FROM feed WINDOW legs AS (PARTITION BY tail_num ORDER BY sched_dep, flight_id)
),
chained AS (
    SELECT *, sum((NOT inherits)::INT) OVER (ORDER BY tail_num, sched_dep, flight_id) AS chain_no FROM linked
)
SELECT origin, count(*) FILTER (delayed) AS n_delayed, count(*) FILTER (inherits) AS n_inherited,
       sum(if(inherits, 0, chain_size - 1))::BIGINT AS n_passed_on
FROM (SELECT *, count(*) OVER (PARTITION BY chain_no) AS chain_size FROM chained) GROUP BY origin"""
