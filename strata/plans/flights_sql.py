"""Reference SQL (DuckDB dialect) for the flight reports, used to test them.

Each constant states a report's result directly over the ``flight_lines``
table, parsing lines in SQL with the same rules as the Spark job.
"""

from __future__ import annotations


def _int(x: str) -> str:
    t = f"trim({x}, ' ')"
    return f"CASE WHEN regexp_full_match({t}, '-?[0-9]+') THEN try_cast({t} AS BIGINT) END"


# Typed flight rows: 12 comma-separated fields, valid date, integer record id,
# non-empty airport codes; integer fields that do not parse become NULL.
FLIGHT_ROWS_SQL = f"""
SELECT drop_file, line_no, received_at,
  CASE WHEN regexp_full_match(f[1], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_cast(f[1] AS DATE) END AS flight_date,
  {_int('f[2]')} AS airline_id,
  {_int('f[3]')} AS flight_number,
  upper(trim(f[4], ' ')) AS origin,
  upper(trim(f[5], ' ')) AS airport,
  CAST({_int('f[6]')} AS INTEGER) AS departure_time,
  {_int('f[7]')} AS departure_delay,
  CAST({_int('f[8]')} AS INTEGER) AS arrival_time,
  {_int('f[9]')} AS delay,
  {_int('f[10]')} AS air_time,
  {_int('f[11]')} AS distance,
  {_int('f[12]')} AS record_id,
  len(f) AS n_fields
FROM (SELECT drop_file, line_no, received_at, string_split(regexp_replace(line, '\\r$', ''), ',') AS f FROM flight_lines)
"""

FLIGHTS_CTE = f"""WITH parsed AS ({FLIGHT_ROWS_SQL}),
flights AS (SELECT * EXCLUDE (n_fields) FROM parsed
            WHERE n_fields = 12 AND flight_date IS NOT NULL AND record_id IS NOT NULL
              AND origin <> '' AND airport <> '')
"""

DELAY_REPORT_SQL = FLIGHTS_CTE + """
SELECT airport, count(*) AS delay_count, CAST(sum(delay) AS BIGINT) AS delay_total
FROM flights WHERE delay > 0 GROUP BY airport
"""

DELAY_TOTALS_SQL = FLIGHTS_CTE + """
SELECT airport, CAST(sum(delay) AS BIGINT) AS delay_total FROM flights WHERE delay > 0 GROUP BY airport
"""

DELAY_REPORT_SKIP_HEADER_SQL = DELAY_REPORT_SQL.replace("FROM flight_lines)", "FROM flight_lines WHERE line_no <> 1)")

DEPARTURE_DELAY_REPORT_SQL = FLIGHTS_CTE + """
SELECT origin, count(*) AS dep_delay_count, CAST(sum(departure_delay) AS BIGINT) AS dep_delay_total
FROM flights WHERE departure_delay > 0 GROUP BY origin
"""

AIRLINE_DAILY_DELAYS_SQL = FLIGHTS_CTE + """
SELECT airline_id, flight_date, count(*) AS flights, count(*) FILTER (WHERE delay > 0) AS delayed,
       CAST(coalesce(sum(delay) FILTER (WHERE delay > 0), 0) AS BIGINT) AS delay_total, avg(delay) AS avg_delay
FROM flights GROUP BY airline_id, flight_date
"""

AIRPORT_TRAFFIC_SQL = FLIGHTS_CTE + """
SELECT airport, count(*) AS flights, count(delay) AS timed, count(*) FILTER (WHERE delay <= 0) AS on_time,
       CASE WHEN count(delay) > 0 THEN (count(*) FILTER (WHERE delay <= 0)) / count(delay) END AS on_time_share
FROM flights GROUP BY airport
"""

TOP_DELAYED_AIRPORTS_SQL = FLIGHTS_CTE + """,
r AS (SELECT airport, count(*) AS delay_count, CAST(sum(delay) AS BIGINT) AS delay_total
      FROM flights WHERE delay > 0 GROUP BY airport)
SELECT CAST(row_number() OVER (ORDER BY delay_total DESC, airport) AS INTEGER) AS rank, airport, delay_count, delay_total
FROM r QUALIFY rank <= 10
"""

WORST_FLIGHTS_PER_AIRPORT_SQL = FLIGHTS_CTE + """
SELECT airport, CAST(row_number() OVER (PARTITION BY airport ORDER BY delay DESC, record_id, drop_file, line_no) AS INTEGER) AS rank,
       record_id, flight_date, delay, drop_file, line_no
FROM flights WHERE delay IS NOT NULL QUALIFY rank <= 3
"""

DELAY_ROLLUP_SQL = FLIGHTS_CTE + """
SELECT CASE grouping(airline_id, airport) WHEN 0 THEN 'airline_airport' WHEN 1 THEN 'airline' ELSE 'all' END AS level,
       airline_id, airport, count(*) AS delay_count, CAST(sum(delay) AS BIGINT) AS delay_total
FROM flights WHERE delay > 0 GROUP BY ROLLUP (airline_id, airport)
"""

DELAY_HISTOGRAM_SQL = FLIGHTS_CTE + """
SELECT airport, CAST(floor(delay / 15) * 15 AS BIGINT) AS bucket, count(*) AS rows
FROM flights WHERE delay IS NOT NULL GROUP BY ALL
"""

AIRPORT_ROLLING_WEEK_SQL = FLIGHTS_CTE + """,
d AS (SELECT airport, flight_date, CAST(coalesce(sum(delay) FILTER (WHERE delay > 0), 0) AS BIGINT) AS day_total
      FROM flights GROUP BY ALL)
SELECT a.airport, a.flight_date, a.day_total,
       CAST((SELECT sum(b.day_total) FROM d b WHERE b.airport = a.airport
             AND b.flight_date BETWEEN a.flight_date - INTERVAL 6 DAY AND a.flight_date) AS BIGINT) AS week_total
FROM d a
"""

LATE_ARRIVALS_SQL = FLIGHTS_CTE + """
SELECT airport, count(*) FILTER (WHERE date_diff('day', flight_date, CAST(received_at AS DATE)) >= 7) AS late_rows,
       count(*) AS rows, CAST(max(date_diff('day', flight_date, CAST(received_at AS DATE))) AS INTEGER) AS max_lag_days
FROM flights GROUP BY airport HAVING late_rows > 0
"""

ROUTE_DELAY_REPORT_SQL = FLIGHTS_CTE + """
SELECT origin, airport, count(*) AS delay_count, CAST(sum(delay) AS BIGINT) AS delay_total, max(delay) AS max_delay
FROM flights WHERE delay > 0 GROUP BY origin, airport
"""

ROUTE_MONTHLY_TREND_SQL = FLIGHTS_CTE + """,
m AS (SELECT origin, airport, CAST(date_trunc('month', flight_date) AS DATE) AS month, CAST(sum(delay) AS BIGINT) AS delay_total
      FROM flights WHERE delay > 0 GROUP BY ALL)
SELECT a.origin, a.airport, a.month, a.delay_total, b.delay_total AS prev_total
FROM m a LEFT JOIN m b ON a.origin = b.origin AND a.airport = b.airport AND b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)
"""

AIRLINE_MONTHLY_RANK_SQL = FLIGHTS_CTE + """,
m AS (SELECT CAST(date_trunc('month', flight_date) AS DATE) AS month, airline_id, count(*) AS timed,
             (count(*) FILTER (WHERE delay <= 0)) / count(*) AS on_time_share
      FROM flights WHERE airline_id IS NOT NULL AND delay IS NOT NULL GROUP BY ALL)
SELECT month, airline_id, timed, on_time_share,
       CAST(dense_rank() OVER (PARTITION BY month ORDER BY on_time_share DESC) AS INTEGER) AS rank
FROM m
"""

FLIGHTS_LATEST_SQL = FLIGHTS_CTE + """
SELECT * FROM flights QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY received_at DESC, drop_file DESC, line_no DESC) = 1
"""

FLIGHT_CORRECTIONS_SQL = FLIGHTS_CTE + """,
v AS (SELECT record_id, count(DISTINCT (flight_date, airline_id, flight_number, origin, airport, departure_time,
              departure_delay, arrival_time, delay, air_time, distance)) AS versions,
             first(delay ORDER BY received_at, drop_file, line_no) AS first_delay,
             last(delay ORDER BY received_at, drop_file, line_no) AS last_delay
      FROM flights GROUP BY record_id)
SELECT * FROM v WHERE versions >= 2
"""

DROP_FILE_PROFILE_SQL = FLIGHTS_CTE.replace("WITH parsed AS (", "WITH parsed0 AS (") .replace(
    "flights AS (SELECT * EXCLUDE (n_fields) FROM parsed\n", "flights AS (SELECT * EXCLUDE (n_fields) FROM parsed0\n"
) + """,
l AS (SELECT drop_file, line_no, received_at, regexp_replace(line, '\\r$', '') AS t FROM flight_lines),
k AS (SELECT l.*, f.record_id IS NOT NULL AS is_flight, f.delay FROM l LEFT JOIN flights f USING (drop_file, line_no))
SELECT drop_file, max(received_at) AS received_at, count(*) AS lines, count(*) FILTER (WHERE t = '') AS blank_lines,
  count(*) FILTER (WHERE t = 'flight_date,airline_id,flight_number,origin,airport,departure_time,departure_delay,arrival_time,delay,air_time,distance,record_id') AS header_lines,
  count(*) FILTER (WHERE is_flight) AS flight_rows, count(*) - count(*) FILTER (WHERE is_flight) AS quarantined,
  count(*) FILTER (WHERE is_flight AND delay IS NULL) AS null_delays
FROM k GROUP BY drop_file
"""

DUPLICATE_DELIVERIES_SQL = FLIGHTS_CTE + """,
r AS (SELECT drop_file, row_number() OVER (PARTITION BY flight_date, airline_id, flight_number, origin, airport, departure_time,
              departure_delay, arrival_time, delay, air_time, distance, record_id
              ORDER BY received_at, drop_file, line_no) > 1 AS rep FROM flights)
SELECT drop_file, count(*) AS flight_rows, count(*) FILTER (WHERE rep) AS repeats FROM r GROUP BY drop_file
"""

DELAY_REPORT_AS_OF_SQL = FLIGHTS_CTE + """,
days AS (SELECT DISTINCT CAST(received_at AS DATE) AS as_of FROM flight_lines)
SELECT d.as_of, f.airport, count(*) AS delay_count, CAST(sum(f.delay) AS BIGINT) AS delay_total
FROM days d JOIN flights f ON CAST(f.received_at AS DATE) <= d.as_of
WHERE f.delay > 0 GROUP BY d.as_of, f.airport
"""

FLIGHT_LINES_INGEST_SQL = FLIGHTS_CTE + "SELECT * FROM flights"

DELAY_REPORT_NESTED_SQL = FLIGHTS_CTE + """
SELECT airport, {'delay_count': [count(*)], 'delay_total': [CAST(sum(delay) AS BIGINT)]} AS delays
FROM flights WHERE delay > 0 GROUP BY airport
"""

_RECURSIVE_FLIGHTS = FLIGHTS_CTE.replace("WITH parsed AS (", "WITH RECURSIVE parsed AS (", 1)

ROUTE_COMPONENTS_SQL = _RECURSIVE_FLIGHTS + """,
e AS (SELECT DISTINCT origin AS a, airport AS b FROM flights UNION SELECT DISTINCT airport, origin FROM flights),
nodes AS (SELECT a AS node FROM e UNION SELECT b FROM e),
reach(node, other) AS (SELECT node, node FROM nodes UNION SELECT r.node, e.b FROM reach r JOIN e ON r.other = e.a)
SELECT node AS airport, min(other) AS component FROM reach GROUP BY node
"""

HOP_DISTANCE_SQL = _RECURSIVE_FLIGHTS + """,
e AS (SELECT DISTINCT origin AS a, airport AS b FROM flights),
src AS (SELECT airport FROM flights GROUP BY airport ORDER BY count(*) DESC, airport LIMIT 1),
bfs(node, hops) AS (SELECT airport, 0 FROM src
                    UNION SELECT e.b, bfs.hops + 1 FROM bfs JOIN e ON bfs.node = e.a WHERE bfs.hops < 64)
SELECT node AS airport, CAST(min(hops) AS INTEGER) AS hops FROM bfs GROUP BY node
"""

DAILY_DELAY_WATERMARK_SQL = FLIGHTS_CTE + """
SELECT flight_date, airport, count(*) AS delay_count, CAST(sum(delay) AS BIGINT) AS delay_total
FROM flights WHERE delay > 0 AND received_at < CAST(flight_date + INTERVAL 3 DAY AS TIMESTAMP)
GROUP BY flight_date, airport
"""

AIRPORT_DELAY_SHARE_SQL = FLIGHTS_CTE + """,
m AS (SELECT CAST(date_trunc('month', flight_date) AS DATE) AS month, airport, CAST(sum(delay) AS BIGINT) AS delay_total
      FROM flights WHERE delay > 0 GROUP BY ALL)
SELECT month, airport, delay_total, delay_total / sum(delay_total) OVER (PARTITION BY month) AS share FROM m
"""

POSITIVE_DELAY_ROWS_SQL = FLIGHTS_CTE + "SELECT * FROM flights WHERE delay > 0"

FLIGHTS_PER_AIRPORT_SQL = FLIGHTS_CTE + "SELECT airport, count(*) AS flights FROM flights GROUP BY airport"

QUARANTINE_TREND_SQL = FLIGHTS_CTE + """,
l AS (SELECT drop_file, line_no, received_at, regexp_replace(line, '\\r$', '') AS t FROM flight_lines)
SELECT CAST(received_at AS DATE) AS delivery_day,
  CASE WHEN t = '' THEN 'blank'
       WHEN t = 'flight_date,airline_id,flight_number,origin,airport,departure_time,departure_delay,arrival_time,delay,air_time,distance,record_id' THEN 'header'
       WHEN len(string_split(t, ',')) < 12 THEN 'cut' WHEN len(string_split(t, ',')) > 12 THEN 'over-long'
       WHEN NOT regexp_full_match(split_part(t, ',', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR try_cast(split_part(t, ',', 1) AS DATE) IS NULL THEN 'bad date'
       ELSE 'other' END AS cause,
  count(*) AS lines
FROM l ANTI JOIN flights USING (drop_file, line_no) GROUP BY ALL
"""

ORIGIN_PUNCTUALITY_SQL = FLIGHTS_CTE + """,
f AS (SELECT *, CAST(date_trunc('month', flight_date) AS DATE) AS month FROM flights),
arrivals AS (SELECT airport, month, count(*) FILTER (WHERE delay <= 0) / count(delay) AS share
             FROM f GROUP BY airport, month HAVING count(delay) > 0)
SELECT f.origin, f.month, count(*) AS flights, count(departure_delay) AS timed, count(*) FILTER (WHERE departure_delay <= 0) AS on_time,
  CASE WHEN count(departure_delay) > 0 THEN count(*) FILTER (WHERE departure_delay <= 0) / count(departure_delay) END AS on_time_share,
  any_value(a.share) AS arrival_share
FROM f LEFT JOIN arrivals a ON a.airport = f.origin AND a.month = f.month GROUP BY f.origin, f.month
"""
