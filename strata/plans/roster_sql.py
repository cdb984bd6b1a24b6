"""Reference SQL (DuckDB dialect) for the roster jobs, used to test them."""

from __future__ import annotations

_ROW = "{'name': name, 'amount': amount, 'country': country, 'department': department, 'date_text': date_text}"
_ORDER = "name NULLS FIRST, amount NULLS FIRST, country NULLS FIRST, department NULLS FIRST, date_text NULLS FIRST"


def _pair(incoming: str = "2025-06-30", current: str = "2025-05-31") -> str:
    return f"""WITH pair AS (
  SELECT emp_id,
         coalesce(list({_ROW} ORDER BY {_ORDER}) FILTER (WHERE snap_date = DATE '{incoming}'), []) AS data1,
         coalesce(list({_ROW} ORDER BY {_ORDER}) FILTER (WHERE snap_date = DATE '{current}'), []) AS data2
  FROM staff_snapshots WHERE snap_date IN (DATE '{incoming}', DATE '{current}') GROUP BY emp_id),
labelled AS (
  SELECT *, CASE WHEN data1 IS NOT DISTINCT FROM data2 THEN 'suprime' WHEN len(data1) = 0 THEN 'delete'
                 WHEN len(data2) = 0 THEN 'insert' ELSE 'update' END AS change FROM pair)
"""


SNAPSHOT_COGROUP_SQL = _pair() + "SELECT emp_id, data1, data2 FROM pair"

CHANGE_CLASSIFY_SQL = _pair() + "SELECT emp_id, change FROM labelled"

CHANGE_REPORT_SQL = _pair() + """
SELECT emp_id, change, change = 'suprime' AS suprime, change = 'insert' AS "insert", change = 'update' AS "update",
       change = 'delete' AS "delete", list_concat(data1, data2) AS rows FROM labelled
"""

SNAPSHOT_UPSERT_SQL = """
SELECT emp_id, name, amount, country, department, date_text FROM staff_snapshots c
WHERE snap_date = DATE '2025-05-31'
  AND NOT EXISTS (SELECT 1 FROM staff_snapshots i WHERE i.snap_date = DATE '2025-06-30' AND i.emp_id = c.emp_id)
UNION ALL
SELECT emp_id, name, amount, country, department, date_text FROM staff_snapshots WHERE snap_date = DATE '2025-06-30'
"""

SNAPSHOT_MERGE_SQL = """
SELECT emp_id, name, amount, country, department, date_text FROM staff_snapshots WHERE snap_date = DATE '2025-06-30'
"""

CHANGE_COUNTS_BY_MONTH_SQL = f"""WITH d AS (SELECT snap_date, lag(snap_date) OVER (ORDER BY snap_date) AS prev
           FROM (SELECT DISTINCT snap_date FROM staff_snapshots)),
g AS (
  SELECT d.snap_date, s.emp_id,
    coalesce(list({_ROW.replace('name', 's.name', 1)} ORDER BY {_ORDER}) FILTER (WHERE s.snap_date = d.snap_date), []) AS data1,
    coalesce(list({_ROW.replace('name', 's.name', 1)} ORDER BY {_ORDER}) FILTER (WHERE s.snap_date = d.prev), []) AS data2
  FROM d JOIN staff_snapshots s ON s.snap_date IN (d.snap_date, d.prev) WHERE d.prev IS NOT NULL
  GROUP BY d.snap_date, s.emp_id)
SELECT snap_date, CASE WHEN data1 IS NOT DISTINCT FROM data2 THEN 'suprime' WHEN len(data1) = 0 THEN 'delete'
                       WHEN len(data2) = 0 THEN 'insert' ELSE 'update' END AS change, count(*) AS keys
FROM g GROUP BY ALL
"""

DEPARTMENT_TOTALS_SQL = """
SELECT snap_date, department, count(DISTINCT emp_id) AS employees, count(*) AS row_count,
       CAST(sum(amount) AS BIGINT) AS amount_total
FROM staff_snapshots GROUP BY snap_date, department
"""

STAFF_DUPLICATE_KEYS_SQL = """
SELECT snap_date, emp_id, count(*) AS row_count,
       count(DISTINCT (name, amount, country, department, date_text)) AS distinct_rows
FROM staff_snapshots GROUP BY snap_date, emp_id HAVING count(*) > 1
"""

_SINGLE = """WITH d AS (SELECT snap_date, row_number() OVER (ORDER BY snap_date) AS idx
           FROM (SELECT DISTINCT snap_date FROM staff_snapshots)),
one AS (SELECT emp_id, s.snap_date, d.idx, any_value(department) AS department, any_value(amount) AS amount,
               bool_and(TRUE) AS x
        FROM staff_snapshots s JOIN d USING (snap_date) GROUP BY emp_id, s.snap_date, d.idx
        HAVING count(DISTINCT (name, amount, country, department, date_text)) = 1),
p AS (SELECT b.emp_id, b.snap_date, a.department AS from_department, b.department AS to_department,
             a.amount AS old_amount, b.amount AS new_amount
      FROM one a JOIN one b ON a.emp_id = b.emp_id AND b.idx = a.idx + 1)
"""

DEPARTMENT_TRANSITIONS_SQL = _SINGLE + """
SELECT snap_date, from_department, to_department, count(*) AS employees FROM p
WHERE from_department IS DISTINCT FROM to_department GROUP BY ALL
"""

PAY_CHANGES_SQL = _SINGLE + """
SELECT emp_id, snap_date, old_amount, new_amount FROM p WHERE old_amount IS DISTINCT FROM new_amount
"""

STAFF_HISTORY_SQL = f"""WITH d AS (SELECT snap_date, row_number() OVER (ORDER BY snap_date) AS idx
           FROM (SELECT DISTINCT snap_date FROM staff_snapshots)),
st AS (SELECT emp_id, s.snap_date, d.idx, list({_ROW} ORDER BY {_ORDER}) AS rows
       FROM staff_snapshots s JOIN d USING (snap_date) GROUP BY emp_id, s.snap_date, d.idx),
m AS (SELECT *, CASE WHEN lag(idx) OVER w = idx - 1 AND lag(rows) OVER w IS NOT DISTINCT FROM rows THEN 0 ELSE 1 END AS s
      FROM st WINDOW w AS (PARTITION BY emp_id ORDER BY idx)),
r AS (SELECT *, sum(s) OVER (PARTITION BY emp_id ORDER BY idx) AS run FROM m),
v AS (SELECT emp_id, run, min(snap_date) AS valid_from, max(idx) AS e, first(rows) AS rows FROM r GROUP BY emp_id, run)
SELECT emp_id, valid_from, d.snap_date AS valid_to, d.snap_date IS NULL AS is_current, rows
FROM v LEFT JOIN d ON d.idx = v.e + 1
"""

CHANGE_COUNTS_DESCRIBED_SQL = f"""WITH counts AS ({CHANGE_COUNTS_BY_MONTH_SQL}),
kinds(change, description) AS (VALUES
  ('suprime', 'unchanged: the same rows on both sides'),
  ('delete', 'removed: no incoming rows'),
  ('insert', 'added: no current rows'),
  ('update', 'changed: rows differ'))
SELECT c.snap_date, c.change, k.description, c.keys FROM counts c LEFT JOIN kinds k USING (change)
"""

# An employee changed at a snapshot when its rows differ from those of the snapshot before.
ROSTER_MERGE_INCREMENTAL_SQL = """
WITH states AS (
  SELECT emp_id, snap_date, list_sort(list({'n': name, 'a': amount, 'c': country, 'd': department, 't': date_text})) AS rows
  FROM staff_snapshots GROUP BY emp_id, snap_date),
days AS (SELECT snap_date, lag(snap_date) OVER (ORDER BY snap_date) AS before FROM (SELECT DISTINCT snap_date FROM staff_snapshots)),
changed AS (
  SELECT s.emp_id, max(s.snap_date) AS changed_on
  FROM states s JOIN days d USING (snap_date) LEFT JOIN states p ON p.emp_id = s.emp_id AND p.snap_date = d.before
  WHERE p.emp_id IS NULL OR p.rows IS DISTINCT FROM s.rows GROUP BY s.emp_id)
SELECT emp_id, name, amount, country, department, date_text, changed_on
FROM staff_snapshots JOIN changed USING (emp_id) WHERE snap_date = (SELECT max(snap_date) FROM staff_snapshots)
"""
