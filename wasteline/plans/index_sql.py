"""DuckDB statements of the efficiency-index queries, used by the tests as an independent check.

The logs are registered as views ``biowaste_log`` and ``or_case_log``.
"""

from wasteline.plans.ledger_sql import _WS, LEDGER_CTES, _num

_MONTHS = (
    "'January', 'February', 'March', 'April', 'May', 'June', "
    "'July', 'August', 'September', 'October', 'November', 'December'"
)


def _key(x: str) -> str:
    return f"coalesce(regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g'), 'nan')"


def _month_no(x: str) -> str:
    return f"coalesce(nullif(list_position([{_MONTHS}], {x}), 0), 1)"


def log_ctes() -> str:
    """CTEs ``bio`` and ``cas``: one cleaned row per distinct (file_id, row_no)."""
    return f"""
WITH bio AS (
  SELECT file_id, row_no, {_key("any_value(year)")} AS year, {_key("any_value(month)")} AS month,
         {_num("any_value(weight_lbs)")} AS weight, any_value(department) AS department,
         min(logged_at) AS logged_at
  FROM biowaste_log GROUP BY file_id, row_no
),
cas AS (
  SELECT file_id, row_no, {_key("any_value(year)")} AS year, {_key("any_value(month)")} AS month,
         {_num("any_value(surgery_hours)")} AS hours, any_value(room) AS room,
         any_value(case_ref) AS case_ref, min(logged_at) AS logged_at
  FROM or_case_log GROUP BY file_id, row_no
),
bm AS (SELECT year, month, sum(weight) AS bio_weight, count(*) AS rows FROM bio GROUP BY year, month),
cm AS (SELECT year, month, sum(hours) AS surg_hours, count(*) AS cases FROM cas GROUP BY year, month),
idx AS (
  SELECT month || ' ' || year AS label, year, month, bio_weight, surg_hours,
         CAST(printf('%.4f', 0.7 * bio_weight / nullif(surg_hours, 0)) AS DOUBLE) AS metric,
         CAST(row_number() OVER (ORDER BY {_num("year", "2024.0")}, {_month_no("month")}, year, month) AS INTEGER)
           AS position
  FROM bm JOIN cm USING (year, month)
)"""


LOG_CTES = log_ctes()

# Biohazard pounds per period text.
BIOWASTE_MONTHLY_SQL = LOG_CTES + "\nSELECT year, month, bio_weight, rows FROM bm"

# Surgery hours per period text.
CASE_HOURS_MONTHLY_SQL = LOG_CTES + "\nSELECT year, month, surg_hours, cases FROM cm"

# The monthly efficiency index in calendar order.
EFFICIENCY_INDEX_SQL = LOG_CTES + "\nSELECT label, bio_weight, surg_hours, metric, position FROM idx"

# Periods present in only one log.
UNMATCHED_PERIODS_SQL = LOG_CTES + """
SELECT coalesce(bm.year, cm.year) AS year, coalesce(bm.month, cm.month) AS month,
       CASE WHEN bm.year IS NOT NULL THEN 'biowaste' ELSE 'cases' END AS side,
       coalesce(bm.rows, cm.cases) AS rows
FROM bm FULL OUTER JOIN cm ON bm.year = cm.year AND bm.month = cm.month
WHERE bm.year IS NULL OR cm.year IS NULL"""

_VALID_PERIOD = f"(regexp_matches(year, '^\\d{{4}}$') AND list_contains([{_MONTHS}], month))"

# Period texts that cannot be placed in the calendar.
MONTH_SPELLING_AUDIT_SQL = LOG_CTES + f"""
SELECT log, field, value, count(*) AS rows FROM (
  SELECT 'biowaste' AS log, 'year' AS field, year AS value FROM bio WHERE NOT regexp_matches(year, '^\\d{{4}}$')
  UNION ALL SELECT 'biowaste', 'month', month FROM bio WHERE NOT list_contains([{_MONTHS}], month)
  UNION ALL SELECT 'cases', 'year', year FROM cas WHERE NOT regexp_matches(year, '^\\d{{4}}$')
  UNION ALL SELECT 'cases', 'month', month FROM cas WHERE NOT list_contains([{_MONTHS}], month)
) GROUP BY ALL"""

# The index per case workbook.
INDEX_BY_WORKBOOK_SQL = LOG_CTES + f""",
bw AS (SELECT file_id, year, month, sum(weight) AS bio_weight FROM bio GROUP BY ALL),
cw AS (SELECT file_id, year, month, sum(hours) AS surg_hours FROM cas GROUP BY ALL)
SELECT file_id, month || ' ' || year AS label, year, month, bio_weight, surg_hours,
       CAST(printf('%.4f', 0.7 * bio_weight / nullif(surg_hours, 0)) AS DOUBLE) AS metric,
       CAST(row_number() OVER (PARTITION BY file_id ORDER BY {_num("year", "2024.0")}, {_month_no("month")}, year, month)
            AS INTEGER) AS position
FROM bw JOIN cw USING (file_id, year, month)"""

# Change against the previous present period.
INDEX_MONTHLY_CHANGE_SQL = LOG_CTES + """,
l AS (SELECT label, position, metric, lag(metric) OVER (ORDER BY position) AS prev_metric FROM idx)
SELECT label, position, metric, prev_metric,
       CASE WHEN prev_metric <> 0 THEN metric - prev_metric END AS change,
       CASE WHEN prev_metric <> 0 THEN (metric - prev_metric) / prev_metric * 100 END AS pct_change
FROM l"""

# Five highest periods.
INDEX_TOP_MONTHS_SQL = LOG_CTES + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY metric DESC, position) AS INTEGER) AS rank, label, metric, bio_weight, surg_hours
  FROM idx WHERE metric IS NOT NULL) WHERE rank <= 5"""

# Biohazard pounds per period and department.
DEPARTMENT_BIOWASTE_SQL = LOG_CTES + """,
d AS (SELECT year, month, department, sum(weight) AS bio_weight FROM bio GROUP BY ALL)
SELECT year, month, department, bio_weight,
       bio_weight / nullif(sum(bio_weight) OVER (PARTITION BY year, month), 0) AS share FROM d"""

# Hours and cases per period and room.
ROOM_HOURS_MONTHLY_SQL = LOG_CTES + """
SELECT year, month, room, sum(hours) AS surg_hours, count(*) AS cases, sum(hours) / count(*) AS avg_hours
FROM cas GROUP BY ALL"""

# Case references logged in two or more rows.
REPEATED_CASES_SQL = LOG_CTES + """
SELECT case_ref, count(*) AS entries, sum(hours) AS hours, count(DISTINCT file_id) AS files
FROM cas GROUP BY case_ref HAVING count(*) >= 2"""

# Per workbook and log quality counts.
LOG_QUALITY_REPORT_SQL = LOG_CTES + f""",
braw AS (SELECT file_id, row_no, any_value(weight_lbs) AS m FROM biowaste_log GROUP BY ALL),
craw AS (SELECT file_id, row_no, any_value(surgery_hours) AS m FROM or_case_log GROUP BY ALL),
refs AS (SELECT file_id, case_ref, count(*) AS n FROM cas GROUP BY ALL),
rr AS (SELECT file_id, sum(CASE WHEN n > 1 THEN n ELSE 0 END) AS repeated_refs FROM refs GROUP BY file_id)
SELECT b.file_id, 'biowaste' AS log, count(*) AS rows,
       count(*) FILTER (WHERE NOT {_VALID_PERIOD}) AS bad_period,
       count(*) FILTER (WHERE NOT coalesce(regexp_matches(r.m, '^\\s*[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?\\s*$'), false)) AS bad_measure,
       CAST(0 AS BIGINT) AS repeated_refs
FROM bio b JOIN braw r USING (file_id, row_no) GROUP BY b.file_id
UNION ALL
SELECT c.file_id, 'cases', count(*),
       count(*) FILTER (WHERE NOT {_VALID_PERIOD}),
       count(*) FILTER (WHERE NOT coalesce(regexp_matches(r.m, '^\\s*[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?\\s*$'), false)),
       CAST(any_value(rr.repeated_refs) AS BIGINT)
FROM cas c JOIN craw r USING (file_id, row_no) JOIN rr USING (file_id) GROUP BY c.file_id"""

# Least-squares fit of bio_weight on surg_hours.
INDEX_REGRESSION_SQL = LOG_CTES + """,
f AS (
  SELECT count(*) AS n, covar_pop(surg_hours, bio_weight) AS cov, var_pop(surg_hours) AS vx,
         var_pop(bio_weight) AS vy, avg(surg_hours) AS mx, avg(bio_weight) AS my
  FROM idx WHERE surg_hours > 0
)
SELECT n, CASE WHEN n >= 2 AND vx > 0 THEN cov / vx END AS slope,
       CASE WHEN n >= 2 AND vx > 0 THEN my - cov / vx * mx END AS intercept,
       CASE WHEN n >= 2 AND vx > 0 THEN CASE WHEN vy > 0 THEN cov * cov / (vx * vy) ELSE 1.0 END END AS r2
FROM f"""

# Ledger biohazard pounds against logged biohazard pounds.
BIOHAZARD_RECONCILIATION_SQL = LEDGER_CTES + f""",
lg AS (SELECT month_year, sum(weight) AS lw FROM ledger WHERE material_class = 'Biohazard' GROUP BY month_year),
bl AS (
  SELECT file_id, row_no, {_key("any_value(year)")} AS year, {_key("any_value(month)")} AS month,
         {_num("any_value(weight_lbs)")} AS weight
  FROM biowaste_log GROUP BY file_id, row_no
),
gl AS (
  SELECT year || '-' || lpad(CAST(list_position([{_MONTHS}], month) AS VARCHAR), 2, '0') AS month_year,
         sum(weight) AS gw
  FROM bl WHERE {_VALID_PERIOD} GROUP BY ALL
)
SELECT coalesce(lg.month_year, gl.month_year) AS month_year, coalesce(lw, 0.0) AS ledger_weight,
       coalesce(gw, 0.0) AS log_weight, coalesce(lw, 0.0) - coalesce(gw, 0.0) AS diff
FROM lg FULL OUTER JOIN gl ON lg.month_year = gl.month_year"""

# The index from log rows entered by 2025-07-01 UTC.
INDEX_AS_OF_SQL = LOG_CTES.replace(
    "FROM biowaste_log GROUP BY", "FROM biowaste_log WHERE logged_at <= TIMESTAMPTZ '2025-07-01 00:00:00+00' GROUP BY"
).replace(
    "FROM or_case_log GROUP BY", "FROM or_case_log WHERE logged_at <= TIMESTAMPTZ '2025-07-01 00:00:00+00' GROUP BY"
) + "\nSELECT label, bio_weight, surg_hours, metric, position FROM idx"

# Index at first close (next month's first day plus ten days) versus today.
INDEX_RESTATEMENT_SQL = LOG_CTES + f""",
dl AS (
  SELECT year, month,
         CAST(make_date(CAST(year AS INTEGER), list_position([{_MONTHS}], month), 1) + INTERVAL 1 MONTH + INTERVAL 10 DAY
              AS TIMESTAMP) AS deadline
  FROM idx WHERE {_VALID_PERIOD}
),
bf AS (SELECT b.year, b.month, sum(weight) AS w, count(*) AS n FROM bio b JOIN dl USING (year, month)
       WHERE CAST(b.logged_at AS TIMESTAMP) <= dl.deadline GROUP BY ALL),
cf AS (SELECT c.year, c.month, sum(hours) AS h, count(*) AS n FROM cas c JOIN dl USING (year, month)
       WHERE CAST(c.logged_at AS TIMESTAMP) <= dl.deadline GROUP BY ALL)
SELECT i.label, CAST(printf('%.4f', 0.7 * bf.w / nullif(cf.h, 0)) AS DOUBLE) AS first_metric,
       i.metric AS final_metric,
       i.metric - CAST(printf('%.4f', 0.7 * bf.w / nullif(cf.h, 0)) AS DOUBLE) AS delta
FROM idx i JOIN dl USING (year, month) LEFT JOIN bf USING (year, month) LEFT JOIN cf USING (year, month)"""
