"""DuckDB statements of the summary queries, used by the tests as an independent check.

They share the ledger CTEs of ``ledger_sql`` and the standard selections of
``summary_jobs`` (site 'Northgate Medical Center' for the selection views,
class 'Biohazard' for the record list, years 2024-2026 for grids).
"""

from wasteline.plans.ledger_sql import LEDGER_CTES

_DOMAINS = """,
dom AS (
  SELECT dimension, value,
         CAST(row_number() OVER (PARTITION BY dimension ORDER BY value) AS INTEGER) AS position
  FROM (SELECT DISTINCT 'site' AS dimension, site_name AS value FROM ledger
        UNION SELECT DISTINCT 'class', material_class FROM ledger)
  WHERE value NOT IN ('nan', '')
),
yrs AS (SELECT unnest(['2024', '2025', '2026']) AS year),
sel AS (SELECT * FROM ledger WHERE site_name = 'Northgate Medical Center')"""

_BASE = LEDGER_CTES + _DOMAINS


def _fmt(x: str) -> str:
    return f"format('{{:,}}', CAST(floor({x} + 0.5) AS BIGINT))"


# Total pounds of the standard selection with display text.
SELECTION_TOTAL_SQL = _BASE + f"""
SELECT coalesce(sum(weight), 0.0) AS total_weight, {_fmt("coalesce(sum(weight), 0.0)")} || ' lbs' AS displayed FROM sel"""

# Monthly trend of the standard selection.
SELECTION_MONTHLY_TREND_SQL = _BASE + f"""
SELECT month_year, sum(weight) AS weight, {_fmt("sum(weight)")} AS displayed,
       CAST(row_number() OVER (ORDER BY month_year) AS INTEGER) AS position
FROM sel GROUP BY month_year"""

# Dense year x domain-class grid of the standard selection.
SELECTION_ANNUAL_GRID_SQL = _BASE + """
SELECT y.year, d.value AS material_class, coalesce(sum(s.weight), 0.0) AS weight
FROM yrs y CROSS JOIN (SELECT value FROM dom WHERE dimension = 'class') d
LEFT JOIN sel s ON s.year = y.year AND s.material_class = d.value
GROUP BY y.year, d.value"""

# Records of class 'Biohazard'.
FILTERED_RECORDS_SQL = _BASE + "\nSELECT * FROM ledger WHERE material_class = 'Biohazard'"

# Pounds and rows per month with month position.
MONTHLY_WEIGHT_SQL = _BASE + """
SELECT month_year, sum(weight) AS weight, count(*) AS rows,
       CAST(row_number() OVER (ORDER BY month_year) AS INTEGER) AS position
FROM ledger GROUP BY month_year"""

# Pounds and rows per (year, class label).
ANNUAL_CLASS_TOTALS_SQL = _BASE + """
SELECT year, material_class, sum(weight) AS weight, count(*) AS rows FROM ledger GROUP BY ALL"""

# The unfiltered grid pivoted to one row per domain class.
ANNUAL_CLASS_PIVOT_SQL = _BASE + """
SELECT d.value AS material_class,
  coalesce(sum(l.weight) FILTER (WHERE l.year = '2024'), 0.0) AS y2024,
  coalesce(sum(l.weight) FILTER (WHERE l.year = '2025'), 0.0) AS y2025,
  coalesce(sum(l.weight) FILTER (WHERE l.year = '2026'), 0.0) AS y2026,
  d.position
FROM dom d LEFT JOIN ledger l ON l.material_class = d.value
WHERE d.dimension = 'class' GROUP BY d.value, d.position"""

# Totals for every selector state.
ALL_SELECTION_TOTALS_SQL = _BASE + f""",
sites AS (SELECT value AS site FROM dom WHERE dimension = 'site' UNION ALL SELECT NULL),
classes AS (SELECT value AS material FROM dom WHERE dimension = 'class' UNION ALL SELECT NULL),
t AS (
  SELECT s.site, c.material,
    (SELECT coalesce(sum(weight), 0.0) FROM ledger l
     WHERE (s.site IS NULL OR l.site_name = s.site) AND (c.material IS NULL OR l.material_class = c.material)) AS w
  FROM sites s CROSS JOIN classes c
)
SELECT site, material, w AS total_weight, {_fmt("w")} || ' lbs' AS displayed FROM t"""

# Monthly pounds and rows per site label.
SITE_MONTHLY_TOTALS_SQL = _BASE + """
SELECT site_name, month_year, sum(weight) AS weight, count(*) AS rows FROM ledger GROUP BY ALL"""

# Dense site x year x class grid over the domains.
SITE_CLASS_ANNUAL_SQL = _BASE + """
SELECT s.value AS site_name, y.year, c.value AS material_class, coalesce(sum(l.weight), 0.0) AS weight
FROM (SELECT value FROM dom WHERE dimension = 'site') s
CROSS JOIN yrs y CROSS JOIN (SELECT value FROM dom WHERE dimension = 'class') c
LEFT JOIN ledger l ON l.site_name = s.value AND l.year = y.year AND l.material_class = c.value
GROUP BY ALL"""

# Ten heaviest sites per year.
TOP_SITES_SQL = _BASE + """,
ps AS (SELECT year, site_name, sum(weight) AS weight FROM ledger GROUP BY ALL),
yt AS (SELECT year, sum(weight) AS yw FROM ps GROUP BY year),
r AS (
  SELECT year, site_name, weight,
         row_number() OVER (PARTITION BY year ORDER BY weight DESC, site_name) AS rank
  FROM ps WHERE site_name NOT IN ('nan', '')
)
SELECT r.year, CAST(r.rank AS INTEGER) AS rank, r.site_name, r.weight, r.weight / nullif(yt.yw, 0) AS share
FROM r JOIN yt USING (year) WHERE r.rank <= 10"""

# Month-over-month change over every calendar month.
MONTHLY_WEIGHT_CHANGE_SQL = _BASE + """,
m AS (SELECT month_year, sum(weight) AS weight FROM ledger GROUP BY month_year),
cal AS (
  SELECT strftime(d, '%Y-%m') AS month_year FROM (
    SELECT unnest(generate_series(CAST(min(month_year) || '-01' AS DATE), CAST(max(month_year) || '-01' AS DATE),
                                  INTERVAL 1 MONTH)) AS d FROM m)
),
dm AS (SELECT c.month_year, coalesce(m.weight, 0.0) AS weight FROM cal c LEFT JOIN m USING (month_year)),
lg AS (SELECT month_year, weight, lag(weight) OVER (ORDER BY month_year) AS prev_weight FROM dm)
SELECT month_year, weight, prev_weight, weight - prev_weight AS change,
       (weight - prev_weight) / nullif(prev_weight, 0) * 100 AS pct_change
FROM lg"""

# Each class label's share of its year's pounds.
CLASS_SHARE_BY_YEAR_SQL = _BASE + """,
a AS (SELECT year, material_class, sum(weight) AS weight FROM ledger GROUP BY ALL)
SELECT year, material_class, weight, weight / nullif(sum(weight) OVER (PARTITION BY year), 0) AS share FROM a"""

# Year-over-year change per domain class.
YEARLY_CLASS_CHANGE_SQL = _BASE + """,
ys AS (
  SELECT CAST(unnest(generate_series(CAST(min(year) AS INTEGER), CAST(max(year) AS INTEGER))) AS VARCHAR) AS year
  FROM ledger
),
g AS (
  SELECT c.value AS material_class, y.year, coalesce(sum(l.weight), 0.0) AS weight
  FROM (SELECT value FROM dom WHERE dimension = 'class') c CROSS JOIN ys y
  LEFT JOIN ledger l ON l.material_class = c.value AND l.year = y.year
  GROUP BY ALL
)
SELECT material_class, year, weight,
       lag(weight) OVER (PARTITION BY material_class ORDER BY year) AS prev_weight,
       weight - lag(weight) OVER (PARTITION BY material_class ORDER BY year) AS change
FROM g"""

# Labels that differ only in case or inner spacing.
LABEL_VARIANTS_SQL = _BASE + """,
lab AS (
  SELECT dimension, label, count(*) AS rows, sum(weight) AS weight FROM (
    SELECT 'site' AS dimension, site_name AS label, weight FROM ledger
    UNION ALL SELECT 'class', material_class, weight FROM ledger)
  WHERE label NOT IN ('nan', '') GROUP BY ALL
),
f AS (
  SELECT *, lower(regexp_replace(label, '[\\s\\x{0b}\\x{1c}-\\x{1f}\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+', ' ', 'g')) AS folded
  FROM lab
)
SELECT dimension, label, folded, rows, weight FROM (
  SELECT *, count(*) OVER (PARTITION BY dimension, folded) AS n FROM f) WHERE n >= 2"""

# Pounds and rows per hauler and month.
HAULER_MONTHLY_SQL = LEDGER_CTES + """,
h AS (
  SELECT strftime(service_date, '%Y-%m') AS month_year, weight,
    coalesce(regexp_replace(list_filter(key, lambda p: p.name = 'hauler')[1].value,
      '^[\\s\\x{0b}\\x{1c}-\\x{1f}\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+|[\\s\\x{0b}\\x{1c}-\\x{1f}\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+$', '', 'g'), 'nan') AS hauler
  FROM clean WHERE service_date IS NOT NULL
)
SELECT hauler, month_year, count(*) AS rows, sum(weight) AS weight FROM h GROUP BY ALL"""

# Total, monthly trend and grid of the standard selection as one result.
SUSTAINABILITY_SUMMARY_SQL = _BASE + f"""
SELECT 'total' AS kind, CAST(NULL AS VARCHAR) AS key1, CAST(NULL AS VARCHAR) AS key2,
       coalesce(sum(weight), 0.0) AS weight, {_fmt("coalesce(sum(weight), 0.0)")} || ' lbs' AS displayed FROM sel
UNION ALL
SELECT 'month', month_year, NULL, sum(weight), {_fmt("sum(weight)")} FROM sel GROUP BY month_year
UNION ALL
SELECT 'grid', y.year, d.value, coalesce(sum(s.weight), 0.0), NULL
FROM yrs y CROSS JOIN (SELECT value FROM dom WHERE dimension = 'class') d
LEFT JOIN sel s ON s.year = y.year AND s.material_class = d.value
GROUP BY y.year, d.value"""

# Monthly pounds and rows per (site, class) label pair.
SITE_CLASS_MONTHLY_SQL = _BASE + """
SELECT site_name, material_class, month_year, sum(weight) AS weight, count(*) AS rows FROM ledger GROUP BY ALL"""
