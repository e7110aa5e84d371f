"""DuckDB reference queries for the ``flight_stores`` jobs."""

from shelfwing.plans.flight_files_sql import LINES, RATE_AGGREGATES

DEDUPLICATED_DELAY_RATES = f"""
WITH {LINES}
SELECT origin, month, {RATE_AGGREGATES}
FROM (SELECT DISTINCT line_text, origin, month, delayed FROM line_flights) GROUP BY origin, month"""

CORRECTED_FLIGHTS = """
WITH latest AS (
    FROM flight_corrections
    QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY issued_at DESC, correction_id DESC) = 1
)
SELECT DISTINCT flight_id, sched_dep, origin, dep_delay, 'kept' AS status
FROM flights ANTI JOIN latest USING (flight_id)
UNION ALL
SELECT flight_id, sched_dep, origin, dep_delay, if(flight_id IN (SELECT flight_id FROM flights), 'updated', 'inserted')
FROM latest WHERE NOT is_delete"""

RESTATED_RATES = f"""
SELECT origin, month(sched_dep)::INT AS month,
       count(*) FILTER (is_old) AS old_flights, count(*) FILTER (is_old AND dep_delay > 0) AS old_delayed,
       old_delayed / nullif(old_flights, 0) * 100 AS old_pct,
       count(*) FILTER (NOT is_old) AS new_flights, count(*) FILTER (NOT is_old AND dep_delay > 0) AS new_delayed,
       new_delayed / nullif(new_flights, 0) * 100 AS new_pct
FROM (
    SELECT DISTINCT flight_id, sched_dep, origin, dep_delay, true AS is_old FROM flights
    UNION ALL SELECT flight_id, sched_dep, origin, dep_delay, false FROM ({CORRECTED_FLIGHTS})
)
WHERE origin IS NOT NULL GROUP BY 1, 2 HAVING old_flights <> new_flights OR old_delayed <> new_delayed"""
