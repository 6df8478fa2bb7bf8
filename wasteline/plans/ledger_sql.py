"""DuckDB statements of the ledger queries, used by the tests as an independent check.

Each constant is a complete query over the landing tables registered as
views under their own names (``workbook_files``, ``pickup_rows``). They
state the same rules as the Spark plans in a second engine; they are not
used to run anything in production.
"""

# White space that Python's str.strip() removes: RE2's \s plus \v, the
# ASCII separators \x1c-\x1f and the Unicode space characters.
_WS = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

_MISSING = (
    "'#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', "
    "'<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'"
)

_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def _trim(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _num(x: str, default: str = "0.0") -> str:
    return f"coalesce(CASE WHEN regexp_matches({x}, '{_NUMBER}') THEN TRY_CAST(trim({x}) AS DOUBLE) END, {default})"


def _date(x: str) -> str:
    return (
        f"coalesce("
        f"CASE WHEN regexp_matches({x}, '^\\s*\\d{{4}}-\\d{{1,2}}-\\d{{1,2}}') THEN TRY_CAST({_trim(x)} AS TIMESTAMP) END, "
        f"CASE WHEN regexp_matches({x}, '^\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}$') THEN try_strptime({x}, '%m/%d/%Y') END, "
        f"CASE WHEN regexp_matches({x}, '^\\d{{1,2}}/\\d{{1,2}}/\\d{{4}} \\d{{1,2}}:\\d{{2}}$') "
        f"THEN try_strptime({x}, '%m/%d/%Y %H:%M') END)"
    )


def _label(x: str) -> str:
    return f"coalesce({_trim(x)}, 'nan')"


def ledger_ctes(files_filter: str = "TRUE", rows_filter: str = "TRUE") -> str:
    """CTEs ``cur``, ``hnames``, ``res``, ``aligned``, ``groups`` and ``clean``.

    ``aligned`` has one row per distinct data row with its key (sorted list of
    non-missing (name, value) pairs); ``groups`` one row per distinct key with
    its smallest (source, row_no), copies, files and first arrival; ``clean``
    adds the raw and parsed fields to ``groups``.
    """
    return f"""
WITH wf AS (SELECT * FROM workbook_files WHERE {files_filter}),
pr AS (SELECT * FROM pickup_rows WHERE {rows_filter}),
pick AS (
  SELECT source, file_id, modified_at, error, sheets,
         row_number() OVER (PARTITION BY source ORDER BY modified_at DESC, file_id DESC) AS rn,
         count(*) OVER (PARTITION BY source) AS versions
  FROM wf WHERE starts_with(source, 'landing/pickups/')
),
cur AS (
  SELECT source, file_id, modified_at, versions FROM pick
  WHERE rn = 1 AND error IS NULL AND coalesce(list_contains(sheets, 'RawData'), false)
),
hdr AS (
  SELECT h.file_id, c.source, any_value(h.cells) AS cells
  FROM pr h JOIN cur c USING (file_id) WHERE h.row_no = 0 GROUP BY ALL
),
hnames AS (
  SELECT file_id, source,
         list_transform(cells, lambda x: lower({_trim("regexp_replace(coalesce(x, ''), '" + _WS + "+', ' ', 'g')")})) AS names
  FROM hdr
),
hpos AS (
  SELECT source, file_id, unnest(names) AS name, unnest(generate_series(1, len(names))) AS pos FROM hnames
),
hlist AS (
  SELECT name, source AS first_source, pos AS first_pos FROM (
    SELECT name, source, pos, row_number() OVER (PARTITION BY name ORDER BY source, pos) AS r
    FROM hpos WHERE name <> '') WHERE r = 1
),
targets AS (
  SELECT * FROM (VALUES ('service_date', 'service date'), ('site_name', 'site name'),
                        ('material_class', 'material class'), ('weight', 'weight (lbs)')) t(col, target)
),
res AS (
  SELECT col, target, name FROM (
    SELECT t.col, t.target, h.name,
           row_number() OVER (PARTITION BY t.col ORDER BY (h.name <> t.target), h.first_source, h.first_pos) AS r
    FROM targets t JOIN hlist h
      ON h.name = t.target OR contains(t.target, h.name) OR contains(h.name, t.target)
  ) WHERE r = 1
),
drows AS (
  SELECT r.file_id, r.row_no, any_value(r.cells) AS cells, min(r.loaded_at) AS loaded_at
  FROM pr r JOIN cur c USING (file_id) WHERE r.row_no > 0 GROUP BY ALL
),
cells_long AS (
  SELECT d.file_id, d.row_no, d.loaded_at, unnest(d.cells) AS value,
         unnest(generate_series(1, len(d.cells))) AS pos
  FROM drows d
),
named AS (
  SELECT c.file_id, c.row_no, c.loaded_at, coalesce(h.names[c.pos], '') AS name, c.value
  FROM cells_long c JOIN hnames h USING (file_id)
),
aligned AS (
  SELECT n.file_id, any_value(h.source) AS source, n.row_no, min(n.loaded_at) AS loaded_at,
         list({{'name': n.name, 'value': n.value}} ORDER BY n.name, n.value) AS key
  FROM named n JOIN hnames h USING (file_id)
  WHERE n.value IS NOT NULL AND n.value <> '' AND n.value NOT IN ({_MISSING})
  GROUP BY n.file_id, n.row_no
),
groups AS (
  SELECT key, min((source, row_no)) AS rep, count(*) AS copies, count(DISTINCT file_id) AS files,
         min(loaded_at) AS arrival
  FROM aligned GROUP BY key
),
rn AS (
  SELECT max(name) FILTER (WHERE col = 'service_date') AS d, max(name) FILTER (WHERE col = 'site_name') AS s,
         max(name) FILTER (WHERE col = 'material_class') AS c, max(name) FILTER (WHERE col = 'weight') AS w
  FROM res
),
fields AS (
  SELECT g.*, g.rep[1] AS rep_source, g.rep[2] AS rep_row,
    list_filter(key, lambda p: p.name = rn.d)[1].value AS date_text,
    list_filter(key, lambda p: p.name = rn.s)[1].value AS site_text,
    list_filter(key, lambda p: p.name = rn.c)[1].value AS class_text,
    list_filter(key, lambda p: p.name = rn.w)[1].value AS weight_text
  FROM groups g, rn
),
clean AS (
  SELECT *, {_date("date_text")} AS service_date, {_num("weight_text")} AS weight,
         {_label("site_text")} AS site_name, {_label("class_text")} AS material_class
  FROM fields
),
ledger AS (
  SELECT strftime(service_date, '%Y') AS year, strftime(service_date, '%Y-%m') AS month_year,
         site_name, material_class, weight
  FROM clean WHERE service_date IS NOT NULL
)"""


LEDGER_CTES = ledger_ctes()

# Newest readable version of each pickup path.
CURRENT_PICKUP_FILES_SQL = LEDGER_CTES + "\nSELECT source, file_id, modified_at, versions FROM cur"

# Column positions each current file gives to the four resolved targets.
HEADER_RESOLUTION_SQL = LEDGER_CTES + """
SELECT h.source,
  CAST(nullif(list_position(h.names, (SELECT name FROM res WHERE col = 'service_date')), 0) AS INTEGER) AS date_pos,
  CAST(nullif(list_position(h.names, (SELECT name FROM res WHERE col = 'site_name')), 0) AS INTEGER) AS site_pos,
  CAST(nullif(list_position(h.names, (SELECT name FROM res WHERE col = 'material_class')), 0) AS INTEGER) AS class_pos,
  CAST(nullif(list_position(h.names, (SELECT name FROM res WHERE col = 'weight')), 0) AS INTEGER) AS weight_pos
FROM hnames h"""

# The typed, de-duplicated ledger.
CLEAN_LEDGER_SQL = LEDGER_CTES + "\nSELECT * FROM ledger"

# Site and class domains with code-point positions.
LEDGER_DOMAINS_SQL = LEDGER_CTES + """,
vals AS (
  SELECT DISTINCT 'site' AS dimension, site_name AS value FROM ledger
  UNION SELECT DISTINCT 'class', material_class FROM ledger
)
SELECT dimension, value,
       CAST(row_number() OVER (PARTITION BY dimension ORDER BY value) AS INTEGER) AS position
FROM vals WHERE value NOT IN ('nan', '')"""
