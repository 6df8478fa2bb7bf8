"""DuckDB statements of the ledger quality reports, used by the tests as an independent check."""

from wasteline.plans.ledger_sql import LEDGER_CTES, _NUMBER, ledger_ctes

_UNREADABLE = f"(weight_text IS NOT NULL AND NOT regexp_matches(weight_text, '{_NUMBER}'))"

# Blank data rows per current file.
BLANK_ROWS_SQL = LEDGER_CTES + """,
nb AS (SELECT DISTINCT file_id, row_no FROM aligned)
SELECT c.source, count(*) AS blank
FROM drows d JOIN cur c USING (file_id) LEFT JOIN nb USING (file_id, row_no)
WHERE nb.file_id IS NULL GROUP BY c.source"""

# Groups of equal raw rows.
DUPLICATE_PICKUPS_SQL = LEDGER_CTES + """
SELECT rep_source AS first_source, rep_row AS first_row, copies, files,
       list_filter(key, lambda p: p.name = 'ticket')[1].value AS ticket
FROM clean WHERE copies >= 2"""

# Rows dropped for an unreadable date.
UNDATED_QUARANTINE_SQL = LEDGER_CTES + """
SELECT rep_source AS source, rep_row AS row_no, date_text, site_text, class_text, weight_text
FROM clean WHERE service_date IS NULL"""

# Published rows with an unreadable weight text.
WEIGHT_PARSE_EXCEPTIONS_SQL = LEDGER_CTES + f"""
SELECT rep_source AS source, rep_row AS row_no, weight_text
FROM clean WHERE service_date IS NOT NULL AND {_UNREADABLE}"""

# Per current file stage counts.
LEDGER_QUALITY_REPORT_SQL = LEDGER_CTES + f""",
rd AS (SELECT c.source, count(*) AS read FROM drows d JOIN cur c USING (file_id) GROUP BY c.source),
nb AS (SELECT source, count(*) AS nonblank FROM aligned GROUP BY source),
kp AS (
  SELECT rep_source AS source, count(*) AS kept,
         count(*) FILTER (WHERE service_date IS NULL) AS undated,
         count(*) FILTER (WHERE service_date IS NOT NULL) AS published,
         count(*) FILTER (WHERE service_date IS NOT NULL AND (weight_text IS NULL OR {_UNREADABLE})) AS zero_weight
  FROM clean GROUP BY rep_source
)
SELECT c.source, coalesce(rd.read, 0) AS read,
       coalesce(rd.read, 0) - coalesce(nb.nonblank, 0) AS blank,
       coalesce(nb.nonblank, 0) - coalesce(kp.kept, 0) AS duplicate,
       coalesce(kp.undated, 0) AS undated, coalesce(kp.published, 0) AS published,
       coalesce(kp.zero_weight, 0) AS zero_weight
FROM cur c LEFT JOIN rd USING (source) LEFT JOIN nb USING (source) LEFT JOIN kp USING (source)"""

# Published rows and pounds per crediting source.
SOURCE_FILE_TOTALS_SQL = LEDGER_CTES + """
SELECT rep_source AS source, count(*) AS rows, sum(weight) AS weight,
       min(strftime(service_date, '%Y-%m')) AS first_month, max(strftime(service_date, '%Y-%m')) AS last_month
FROM clean WHERE service_date IS NOT NULL GROUP BY rep_source"""

# Rows that landed after their month closed plus ten days.
LATE_ARRIVALS_SQL = LEDGER_CTES + """,
p AS (
  SELECT strftime(service_date, '%Y-%m') AS month_year, weight, arrival,
         CAST(date_trunc('month', service_date) + INTERVAL 1 MONTH + INTERVAL 10 DAY AS TIMESTAMP) AS deadline
  FROM clean WHERE service_date IS NOT NULL
)
SELECT month_year, count(*) AS rows, sum(weight) AS weight,
       count(*) FILTER (WHERE CAST(arrival AS TIMESTAMP) > deadline) AS late_rows,
       coalesce(sum(weight) FILTER (WHERE CAST(arrival AS TIMESTAMP) > deadline), 0.0) AS late_weight
FROM p GROUP BY month_year"""

# Rows added and removed by the latest version of re-delivered paths.
VERSION_CHANGES_SQL = """
WITH v AS (
  SELECT source, file_id, error,
         row_number() OVER (PARTITION BY source ORDER BY modified_at DESC, file_id DESC) AS rn,
         count(*) OVER (PARTITION BY source) AS versions
  FROM workbook_files WHERE starts_with(source, 'landing/pickups/')
),
multi AS (SELECT * FROM v WHERE versions >= 2),
rows AS (
  SELECT m.source, m.rn, any_value(r.cells) AS cells
  FROM pickup_rows r JOIN multi m USING (file_id)
  WHERE r.row_no > 0 AND m.rn <= 2 AND m.error IS NULL
  GROUP BY m.source, m.rn, r.file_id, r.row_no
),
c AS (
  SELECT source, cells, count(*) FILTER (WHERE rn = 1) AS nl, count(*) FILTER (WHERE rn = 2) AS np
  FROM rows GROUP BY source, cells
),
d AS (
  SELECT source, sum(greatest(nl - np, 0)) AS added, sum(greatest(np - nl, 0)) AS removed FROM c GROUP BY source
)
SELECT m.source, m.versions, CAST(coalesce(d.added, 0) AS BIGINT) AS added,
       CAST(coalesce(d.removed, 0) AS BIGINT) AS removed, m.error IS NULL AS latest_readable
FROM multi m LEFT JOIN d USING (source) WHERE m.rn = 1"""

# Monthly pounds of the ledger rebuilt from what had landed by 2025-01-01 UTC.
MONTHLY_WEIGHT_AS_OF_SQL = ledger_ctes(
    "modified_at <= TIMESTAMPTZ '2025-01-01 00:00:00+00'", "loaded_at <= TIMESTAMPTZ '2025-01-01 00:00:00+00'"
) + "\nSELECT month_year, sum(weight) AS weight, count(*) AS rows FROM ledger GROUP BY month_year"

# Monthly pounds and rows of the whole ledger (what the streamed monthly table converges to).
MONTHLY_WEIGHT_STREAM_SQL = LEDGER_CTES + "\nSELECT month_year, sum(weight) AS weight, count(*) AS rows FROM ledger GROUP BY month_year"
