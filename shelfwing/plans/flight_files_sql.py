"""DuckDB reference queries for the ``flight_files`` jobs."""

LINES = """
lines AS (
    SELECT *, string_split(line_text, ',') AS fields, fields[2] AS month, fields[16] AS delay, fields[17] AS origin,
           CASE WHEN fields[1] = 'Year' THEN 'header' WHEN len(fields) < 17 THEN 'short' ELSE 'flight' END AS kind,
           delay <> 'NA' AND delay > '0' AS delayed,
           if(regexp_full_match(delay, ' *[+-]?[0-9]+([.][0-9]+)? *'), try_cast(delay AS DOUBLE), NULL) AS minutes
    FROM flight_lines
),
line_flights AS (FROM lines WHERE kind = 'flight')"""

RATE_AGGREGATES = """
count(*) AS n_flights, count(*) FILTER (delayed) AS n_delayed,
count(*) FILTER (delayed) / count(*) * 100 AS pct_delayed"""

DELAYS_BY_ORIGIN_AND_MONTH = f"""
WITH {LINES} SELECT origin || ' month ' || month AS label, {RATE_AGGREGATES} FROM line_flights GROUP BY label"""

DELAYS_BY_ORIGIN = (
    f"WITH {LINES} SELECT origin, {RATE_AGGREGATES} FROM line_flights GROUP BY origin"
)

LOADED_FLIGHTS = f"""
WITH {LINES}
SELECT file_name, line_no, try_cast(month AS INT) AS month, nullif(nullif(origin, 'NA'), '') AS origin,
       minutes AS dep_delay
FROM line_flights
WHERE regexp_full_match(month, '[0-9][0-9]?') AND try_cast(month AS INT) BETWEEN 1 AND 12
  AND (minutes IS NOT NULL OR delay IN ('NA', ''))"""

FILE_AUDIT = f"""
WITH {LINES}
SELECT file_name, count(*) AS n_lines,
       count(*) FILTER (kind = 'header') AS n_headers,
       count(*) FILTER (kind = 'short') AS n_short,
       count(*) FILTER (kind = 'flight') AS n_flights,
       count(*) FILTER (kind = 'flight' AND len(fields) <> 29) AS n_odd_width,
       count(*) FILTER (kind = 'flight' AND delay IN ('NA', '')) AS n_missing_delay,
       count(*) FILTER (kind = 'flight' AND delay NOT IN ('NA', '') AND minutes IS NULL) AS n_bad_delay,
       count(*) FILTER (kind = 'flight' AND copy_no > 1) AS n_resent
FROM (SELECT *, row_number() OVER (PARTITION BY line_text ORDER BY file_name, line_no) AS copy_no FROM lines)
GROUP BY file_name"""

DELAY_RULE_COMPARISON = f"""
WITH {LINES}
SELECT origin, month, count(*) AS n_flights,
       count(*) FILTER (delayed) / count(*) * 100 AS pct_text,
       count(*) FILTER (minutes > 0) / count(*) * 100 AS pct_numeric,
       count(*) FILTER (delayed <> coalesce(minutes > 0, false)) AS n_disagree
FROM line_flights GROUP BY origin, month"""
