"""Reference SQL (DuckDB dialect) for the customer jobs, used to test them.

Lines are parsed in SQL: a regular expression splits CSV fields for the
quote-aware customer rows, a plain split serves the trusted triples.
"""

from __future__ import annotations


def _zip(x: str) -> str:
    t = f"trim({x}, ' ')"
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN try_cast({t} AS BIGINT) END"


def _unquote(x: str) -> str:
    v = f"CASE WHEN length({x}) >= 2 AND starts_with({x}, '\"') AND ends_with({x}, '\"') THEN replace(substr({x}, 2, length({x}) - 2), '\"\"', '\"') ELSE {x} END"
    return f"nullif({v}, '')"


# Customer rows: header line 1 skipped, blank lines dropped, lines of exactly
# five CSV fields kept.
CUSTOMER_ROWS_CTE = f"""WITH cl AS (
  SELECT drop_file, line_no, received_at, line,
         regexp_replace(regexp_replace(line, '^\\x{{FEFF}}', ''), '\\r$', '') AS t FROM customer_lines),
cf AS (SELECT *, list_transform(regexp_extract_all(t, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1), lambda x: {_unquote('x')}) AS f
       FROM cl WHERE line_no <> 1 AND t <> ''),
customer_rows AS (SELECT drop_file, line_no, received_at, f[1] AS customer_id, f[2] AS customer_unique_id,
                         f[3] AS zip_code, f[4] AS city, f[5] AS state FROM cf WHERE len(f) = 5),
current AS (
  SELECT customer_id, customer_unique_id, {_zip('zip_code')} AS zip_code, city, state, received_at AS updated_at
  FROM customer_rows WHERE {_zip('zip_code')} IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY received_at DESC, drop_file DESC, line_no DESC) = 1),
"""

STATE = "nullif(upper(trim(state, ' ')), '')"

CUSTOMER_LINES_INGEST_SQL = CUSTOMER_ROWS_CTE + "x AS (SELECT 1) SELECT * FROM customer_rows"

CUSTOMER_UPSERT_SQL = CUSTOMER_ROWS_CTE + "x AS (SELECT 1) SELECT * FROM current"

CUSTOMERS_PER_STATE_SQL = CUSTOMER_ROWS_CTE + f"""x AS (SELECT 1)
SELECT {STATE} AS state, count(*) AS customers, count(DISTINCT zip_code) AS zips FROM current GROUP BY 1
"""

REPEAT_CUSTOMERS_SQL = CUSTOMER_ROWS_CTE + f"""x AS (SELECT 1)
SELECT customer_unique_id, count(*) AS ids, count(DISTINCT {STATE}) AS states FROM current
GROUP BY customer_unique_id HAVING count(*) >= 2
"""

ZIP_STATE_CONFLICTS_SQL = CUSTOMER_ROWS_CTE + f"""x AS (SELECT zip_code, {STATE} AS st FROM current WHERE zip_code > 0)
SELECT zip_code, count(DISTINCT st) AS states, count(*) AS customers FROM x WHERE st IS NOT NULL
GROUP BY zip_code HAVING count(DISTINCT st) >= 2
"""

CUSTOMERS_TEXT_EXPORT_SQL = CUSTOMER_ROWS_CTE + """q AS (
  SELECT customer_id, list_transform([customer_id, customer_unique_id, CAST(zip_code AS VARCHAR), city, state],
    lambda v: CASE WHEN v IS NULL THEN 'NULL' WHEN contains(v, ',') OR contains(v, '"') THEN '"' || replace(v, '"', '""') || '"' ELSE v END) AS parts
  FROM current)
SELECT customer_id, array_to_string(parts, ',') AS line FROM q
"""

CUSTOMER_HISTORY_CTE = CUSTOMER_ROWS_CTE + f"""app AS (
  SELECT customer_id, customer_unique_id, zip_code AS zip_text, {_zip('zip_code')} AS zip_code, city, state,
         received_at, drop_file, line_no
  FROM customer_rows WHERE {_zip('zip_code')} IS NOT NULL),
starts AS (
  SELECT * FROM app
  WINDOW w AS (PARTITION BY customer_id ORDER BY received_at, drop_file, line_no)
  QUALIFY lag((customer_unique_id, zip_text, city, state)) OVER w IS DISTINCT FROM (customer_unique_id, zip_text, city, state)
       OR row_number() OVER w = 1),
history AS (
  SELECT customer_id, CAST(row_number() OVER w AS INTEGER) AS version, received_at AS valid_from,
         lead(received_at) OVER w AS valid_to, lead(received_at) OVER w IS NULL AS is_current,
         customer_unique_id, zip_code, city, state
  FROM starts WINDOW w AS (PARTITION BY customer_id ORDER BY received_at, drop_file, line_no)),
"""

CUSTOMER_HISTORY_SQL = CUSTOMER_HISTORY_CTE + "x AS (SELECT 1) SELECT * FROM history"

CUSTOMER_MOVES_SQL = CUSTOMER_HISTORY_CTE + f"""p AS (
  SELECT lag({STATE}) OVER w AS from_state, {STATE} AS to_state, lag(version) OVER w AS prev
  FROM history WINDOW w AS (PARTITION BY customer_id ORDER BY version))
SELECT from_state, to_state, count(*) AS moves FROM p
WHERE prev IS NOT NULL AND from_state IS DISTINCT FROM to_state GROUP BY ALL
"""

CUSTOMER_SNAPSHOT_DIFF_SQL = CUSTOMER_ROWS_CTE + f"""app AS (
  SELECT customer_id, (customer_unique_id, {_zip('zip_code')}, city, state) AS v, received_at, drop_file, line_no
  FROM customer_rows WHERE {_zip('zip_code')} IS NOT NULL),
e AS (SELECT customer_id, v FROM app WHERE received_at < TIMESTAMP '2025-07-01'
      QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY received_at DESC, drop_file DESC, line_no DESC) = 1),
l AS (SELECT customer_id, v FROM app WHERE received_at < TIMESTAMP '2026-01-01'
      QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY received_at DESC, drop_file DESC, line_no DESC) = 1)
SELECT coalesce(e.customer_id, l.customer_id) AS customer_id,
       CASE WHEN e.customer_id IS NOT NULL AND l.customer_id IS NOT NULL AND e.v IS NOT DISTINCT FROM l.v THEN 'suprime'
            WHEN l.customer_id IS NULL THEN 'delete' WHEN e.customer_id IS NULL THEN 'insert' ELSE 'update' END AS change
FROM e FULL OUTER JOIN l ON e.customer_id = l.customer_id
"""

CUSTOMER_DROP_PROFILE_SQL = CUSTOMER_ROWS_CTE + f"""k AS (
  SELECT cl.drop_file, cl.received_at, cl.line_no, regexp_replace(cl.line, '\\r$', '') AS raw_t,
         r.line_no IS NOT NULL AS is_row, r.zip_code
  FROM cl LEFT JOIN customer_rows r ON cl.drop_file = r.drop_file AND cl.line_no = r.line_no)
SELECT drop_file, max(received_at) AS received_at, count(*) AS lines,
       count(*) FILTER (WHERE line_no <> 1 AND raw_t = '') AS blank_lines,
       count(*) FILTER (WHERE is_row) AS customer_rows,
       count(*) - 1 - count(*) FILTER (WHERE line_no <> 1 AND raw_t = '') - count(*) FILTER (WHERE is_row) AS quarantined,
       count(*) FILTER (WHERE is_row AND {_zip('zip_code')} IS NULL) AS bad_zips
FROM k GROUP BY drop_file
"""

# Trusted triples: data lines (line 1 skipped), one trailing CR removed, blank
# lines skipped, split on every comma, quotes deleted, at least 5 fields.
TRIPLES_CTE = """WITH tl AS (
  SELECT drop_file, line_no, received_at, regexp_replace(line, '\\r$', '') AS t FROM customer_lines WHERE line_no <> 1),
ts AS (SELECT *, list_transform(string_split(t, ','), lambda x: replace(x, '"', '')) AS f FROM tl WHERE t <> ''),
triples AS (SELECT drop_file, line_no, received_at, f[1] AS customer_id, f[2] AS customer_unique_id, f[3] AS zip_code
            FROM ts WHERE len(f) >= 5),
"""

ZIP_CHECK_SQL = TRIPLES_CTE + """x AS (SELECT 1)
SELECT count(*) FILTER (WHERE zip_code IS NULL OR NOT regexp_full_match(zip_code, '[0-9]+')) = 0 AS all_digits,
       count(*) FILTER (WHERE zip_code IS NULL OR NOT regexp_full_match(zip_code, '[0-9]+')) AS bad_rows FROM triples
"""

ZIP_QUARANTINE_SQL = TRIPLES_CTE + f"""x AS (SELECT 1)
SELECT drop_file, line_no, customer_id, zip_code FROM triples WHERE {_zip('zip_code')} IS NULL
"""

CUSTOMERS_FILTERED_SQL = TRIPLES_CTE + f"""x AS (SELECT 1)
SELECT customer_id, customer_unique_id, zip_code FROM triples WHERE {_zip('zip_code')} > 0
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY received_at, drop_file, line_no) = 1
"""

CUSTOMERS_DISTINCT_SQL = TRIPLES_CTE + """x AS (SELECT 1)
SELECT DISTINCT customer_id, customer_unique_id, zip_code FROM triples
"""

CUSTOMERS_LAYERED_SQL = TRIPLES_CTE + f"""x AS (SELECT 1)
SELECT customer_id, customer_unique_id, {_zip('zip_code')} AS zip_code FROM triples WHERE {_zip('zip_code')} IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY received_at, drop_file, line_no) = 1
"""

# Good dump lines: a list literal of three quoted strings.
_ITEM = """(?:'([^'"\\\\]*)'|"([^'"\\\\]*)")"""
_DUMP = ("^\\[" + _ITEM + " *, *" + _ITEM + " *, *" + _ITEM + "\\]$").replace("'", "''")
DUMP_CTE = f"""WITH dl AS (SELECT drop_file, line_no, regexp_replace(line, '\\r$', '') AS t FROM dump_lines),
dumps AS (SELECT drop_file, line_no,
   regexp_extract(t, '{_DUMP}', 1) || regexp_extract(t, '{_DUMP}', 2) AS customer_id,
   regexp_extract(t, '{_DUMP}', 3) || regexp_extract(t, '{_DUMP}', 4) AS customer_unique_id,
   regexp_extract(t, '{_DUMP}', 5) || regexp_extract(t, '{_DUMP}', 6) AS zip_code
 FROM dl WHERE regexp_full_match(t, '{_DUMP}')),
"""

DUMP_LINES_INGEST_SQL = DUMP_CTE + "x AS (SELECT 1) SELECT * FROM dumps"

DUMP_INDEX_BY_ID_SQL = DUMP_CTE + """x AS (SELECT 1)
SELECT customer_id, customer_unique_id, zip_code FROM dumps
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY drop_file DESC, line_no DESC) = 1
"""

TRUSTED_UNION_SQL = TRIPLES_CTE + DUMP_CTE.replace("WITH ", "", 1) + """x AS (SELECT 1)
SELECT customer_id, customer_unique_id, zip_code, 'customer_lines' AS source FROM triples
UNION ALL SELECT customer_id, customer_unique_id, zip_code, 'dump_lines' AS source FROM dumps
"""

CUSTOMER_ZIP_CHANGES_SQL = CUSTOMER_HISTORY_CTE + """x AS (SELECT 1)
SELECT b.customer_id, b.valid_from AS changed_at, a.zip_code AS old_zip, b.zip_code AS new_zip
FROM history a JOIN history b ON a.customer_id = b.customer_id AND b.version = a.version + 1
WHERE a.zip_code <> b.zip_code
"""

DUMP_TRIPLES_SQL = DUMP_CTE + "x AS (SELECT 1) SELECT customer_id, customer_unique_id, zip_code FROM dumps"

EARLIEST_TRIPLE_SQL = TRIPLES_CTE + """x AS (SELECT 1)
SELECT customer_id, customer_unique_id, zip_code FROM triples
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY received_at, drop_file, line_no) = 1
"""
