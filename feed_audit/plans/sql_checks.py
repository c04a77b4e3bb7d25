"""Plain-SQL statements of what the ready-made jobs return, for cross-checking.

Each constant is one self-contained query, written for DuckDB over the source tables
registered as views under their own names (``sellout_rows``, ``scrape_log``, …), at
the audit instant of the catalog (2026-12-30 09:30: window 2026-12-09 .. 2026-12-29,
execution 202612300930). They restate the rules independently of the Spark code:
set-based, no windows over series, exact quantiles via ``quantile_cont``.
"""

from __future__ import annotations

_EXEC = "202612300930"
_LO, _HI = "DATE '2026-12-09'", "DATE '2026-12-29'"
_WS = "' ' || chr(9) || chr(13) || chr(10)"


def _selected() -> str:
    return f"""
runs AS (
  SELECT DISTINCT client, scrape_id, config_report_id, report_start_date, report_end_date
  FROM scrape_log
  WHERE report_start_date BETWEEN {_LO} AND {_HI} OR report_end_date BETWEEN {_LO} AND {_HI}
),
attached AS (
  SELECT DISTINCT r.client, r.scrape_id, c.report_type, c.provider, r.config_report_id
  FROM runs r JOIN report_config c ON c.client = r.client AND c.config_report_id = r.config_report_id
)"""


def _day(col: str) -> str:
    label = f"trim({col}, {_WS})"
    return (f"CASE WHEN regexp_full_match({label}, '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}') "
            f"THEN CAST(try_strptime({label}, '%Y/%m/%d') AS DATE) END")


def _rows(table: str, report: str) -> str:
    return f"""
{report.lower()}_rows_p AS (
  SELECT f.*, a.provider, {_day('f.daily')} AS day
  FROM {table} f
  JOIN (SELECT DISTINCT client, scrape_id, provider FROM attached WHERE report_type = '{report}') a
    ON a.client = f.client AND a.scrape_id = f.scrape_id
)"""


_SELLOUT_TOTALS = f"""
sellout_totals AS (
  SELECT 'SELLOUT' AS report_type, client, provider, strftime(day, '%Y/%m/%d') AS daily,
         CAST(COALESCE(SUM(pos_qty), 0) AS DOUBLE) AS scrapper_pos_qty,
         CAST(COALESCE(SUM(pos_sales), 0) AS DOUBLE) AS scrapper_pos_sales,
         CAST(COUNT(*) AS DOUBLE) AS scrapper_rows
  FROM sellout_rows_p WHERE day IS NOT NULL GROUP BY client, provider, day
)"""

_INVENTORY_TOTALS = f"""
inventory_totals AS (
  SELECT 'INVENTORY' AS report_type, client, provider, strftime(day, '%Y/%m/%d') AS daily,
         CAST(COALESCE(SUM(curr_on_hand_qty), 0) AS DOUBLE) AS scrapper_curr_on_hand_qty,
         CAST(COUNT(*) AS DOUBLE) AS scrapper_rows
  FROM inventory_rows_p WHERE day IS NOT NULL GROUP BY client, provider, day
)"""

_LONG = """
long AS (
  SELECT report_type, client, provider, daily, 'scrapper_pos_qty' AS metric, scrapper_pos_qty AS value FROM sellout_totals
  UNION ALL SELECT report_type, client, provider, daily, 'scrapper_pos_sales', scrapper_pos_sales FROM sellout_totals
  UNION ALL SELECT report_type, client, provider, daily, 'scrapper_rows', scrapper_rows FROM sellout_totals
  UNION ALL SELECT report_type, client, provider, daily, 'scrapper_curr_on_hand_qty', scrapper_curr_on_hand_qty FROM inventory_totals
  UNION ALL SELECT report_type, client, provider, daily, 'scrapper_rows', scrapper_rows FROM inventory_totals
),
quart AS (
  SELECT report_type, client, provider, metric, COUNT(*) AS n_days,
         quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
  FROM long GROUP BY report_type, client, provider, metric
),
fences AS (
  SELECT *, CASE WHEN q1 - 3 * (q3 - q1) > 0 THEN q1 - 3 * (q3 - q1) ELSE 1.0 END AS lower,
         q3 + 3 * (q3 - q1) AS upper
  FROM quart
),
outliers AS (
  SELECT l.report_type, l.client, l.provider, l.metric, l.daily, l.value,
         l.value < f.lower AS below, l.value > f.upper AS above
  FROM long l JOIN fences f USING (report_type, client, provider, metric)
  WHERE l.value < f.lower OR l.value > f.upper
),
gate AS (
  SELECT DISTINCT report_type, client, provider FROM outliers
  WHERE metric IN ('scrapper_pos_qty', 'scrapper_pos_sales', 'scrapper_curr_on_hand_qty')
),
flagged_keys AS (
  SELECT DISTINCT o.report_type, o.client, o.provider, o.daily
  FROM outliers o JOIN gate g USING (report_type, client, provider)
),
suspicious AS (
  SELECT t.report_type, t.client, t.provider, t.daily, t.scrapper_pos_qty, t.scrapper_pos_sales,
         0.0 AS scrapper_curr_on_hand_qty, t.scrapper_rows
  FROM sellout_totals t JOIN flagged_keys k USING (report_type, client, provider, daily)
  UNION ALL
  SELECT t.report_type, t.client, t.provider, t.daily, 0.0, 0.0, t.scrapper_curr_on_hand_qty, t.scrapper_rows
  FROM inventory_totals t JOIN flagged_keys k USING (report_type, client, provider, daily)
),
keyed AS (
  SELECT s.*, CAST(replace(s.daily, '/', '') AS BIGINT) AS daily_id, c.client_id, p.provider_id, r.report_id,
         CAST(""" + _EXEC + """ AS BIGINT) AS execution_id
  FROM suspicious s
  JOIN client_ids c USING (client) JOIN provider_ids p USING (provider) JOIN report_ids r USING (report_type)
)"""

_ALL = "WITH " + ",".join([
    _selected(), _rows("sellout_rows", "SELLOUT"), _rows("inventory_rows", "INVENTORY"),
    _SELLOUT_TOTALS, _INVENTORY_TOTALS, _LONG,
])

_FACTS = """execution_id, report_id, client_id, provider_id, daily_id,
  scrapper_pos_qty, scrapper_pos_sales, scrapper_curr_on_hand_qty, scrapper_rows"""

# ---- one query each -------------------------------------------------------------------

SCAN_SELLOUT = "SELECT sellout_id, client, scrape_id, daily, pos_qty, pos_sales FROM sellout_rows"
SCAN_INVENTORY = "SELECT inventory_id, client, scrape_id, daily, curr_on_hand_qty FROM inventory_rows"
SCAN_SCRAPE_LOG = """SELECT client, scrape_id, config_report_id, report_start_date, report_end_date, status
FROM scrape_log"""

SELECT_REPORT_CONFIG = """SELECT DISTINCT report_type, client, provider, config_report_id
FROM report_config WHERE client IN (SELECT client FROM client_ids)"""

FILTER_SCRAPES_IN_WINDOW = _ALL + "\nSELECT * FROM runs"
ATTACH_PROVIDER = _ALL + "\nSELECT * FROM attached"

SEMI_JOIN_SCRAPES = _ALL + """
SELECT sellout_id, client, scrape_id FROM sellout_rows s
WHERE EXISTS (SELECT 1 FROM attached a WHERE a.report_type = 'SELLOUT'
              AND a.client = s.client AND a.scrape_id = s.scrape_id)"""

EXTRACT_SELLOUT = _ALL + """
SELECT sellout_id, client, provider, scrape_id, daily,
       CAST(pos_qty AS DOUBLE) AS scrapper_pos_qty, CAST(pos_sales AS DOUBLE) AS scrapper_pos_sales
FROM sellout_rows_p"""

EXTRACT_INVENTORY = _ALL + """
SELECT inventory_id, client, provider, scrape_id, daily, CAST(curr_on_hand_qty AS DOUBLE) AS scrapper_curr_on_hand_qty
FROM inventory_rows_p"""

RAW_SELLOUT_EXPORT = _ALL + """
SELECT daily, CAST(pos_qty AS DOUBLE) AS scrapper_pos_qty, CAST(pos_sales AS DOUBLE) AS scrapper_pos_sales
FROM sellout_rows_p"""

DAILY_TOTALS_SELLOUT = _ALL + "\nSELECT * FROM sellout_totals"
DAILY_TOTALS_INVENTORY = _ALL + "\nSELECT * FROM inventory_totals"

SERIES_QUARTILES = _ALL + "\nSELECT * FROM quart"

IQR_FENCES = _ALL + """
SELECT f.report_type, f.client, f.provider, f.metric, f.q1, f.q3, f.lower, f.upper,
       COUNT(*) FILTER (WHERE l.value < f.lower) AS n_low, COUNT(*) FILTER (WHERE l.value > f.upper) AS n_high
FROM fences f JOIN long l USING (report_type, client, provider, metric)
GROUP BY ALL"""

METRIC_OUTLIERS = _ALL + "\nSELECT * FROM outliers"

KPI_GATE = _ALL + """
SELECT q.report_type, q.client, q.provider,
       COALESCE(bool_or(o.metric <> 'scrapper_rows'), false) AS kpi_outlier,
       COALESCE(bool_or(o.metric = 'scrapper_rows'), false) AS rows_outlier,
       COALESCE(bool_or(o.metric <> 'scrapper_rows'), false) AS passes
FROM (SELECT DISTINCT report_type, client, provider FROM quart) q
LEFT JOIN outliers o USING (report_type, client, provider)
GROUP BY q.report_type, q.client, q.provider"""

SELLOUT_DAYS_TO_RESCRAPE = _ALL + """
SELECT client, provider, daily, scrapper_pos_qty, scrapper_pos_sales, scrapper_rows
FROM suspicious WHERE report_type = 'SELLOUT'"""

INVENTORY_DAYS_TO_RESCRAPE = _ALL + """
SELECT client, provider, daily, scrapper_curr_on_hand_qty, scrapper_rows
FROM suspicious WHERE report_type = 'INVENTORY'"""

SUSPICIOUS_DAYS = _ALL + "\nSELECT * FROM suspicious"

_REASON = f"""CASE WHEN daily IS NULL THEN 'missing'
       WHEN trim(daily, {_WS}) = '' THEN 'blank'
       WHEN NOT regexp_full_match(trim(daily, {_WS}), '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}') THEN 'format'
       WHEN try_strptime(trim(daily, {_WS}), '%Y/%m/%d') IS NULL THEN 'impossible' END"""

VALIDATE_DAY_LABELS = f"""
SELECT * FROM (
  SELECT 'sellout_rows' AS source, sellout_id AS row_id, client, scrape_id, daily, {_REASON} AS reason FROM sellout_rows
  UNION ALL
  SELECT 'inventory_rows', inventory_id, client, scrape_id, daily, {_REASON} FROM inventory_rows
) WHERE reason IS NOT NULL"""

SCRAPE_ROW_COUNTS = _ALL + f""",
run_types AS (SELECT DISTINCT client, scrape_id, report_type FROM attached),
facts AS (
  SELECT 'SELLOUT' AS report_type, client, scrape_id, {_day('daily')} AS day FROM sellout_rows
  UNION ALL SELECT 'INVENTORY', client, scrape_id, {_day('daily')} FROM inventory_rows
)
SELECT r.client, r.scrape_id, r.report_type, COUNT(f.scrape_id) AS n_rows,
       COUNT(f.scrape_id) FILTER (WHERE f.day IS NULL) AS n_bad_day,
       strftime(MIN(f.day), '%Y/%m/%d') AS first_day, strftime(MAX(f.day), '%Y/%m/%d') AS last_day
FROM run_types r LEFT JOIN facts f USING (client, scrape_id, report_type)
GROUP BY r.client, r.scrape_id, r.report_type"""

FLAGGED_DAY_SOURCES = _ALL + """,
contributing AS (
  SELECT 'SELLOUT' AS report_type, client, provider, strftime(day, '%Y/%m/%d') AS daily, scrape_id
  FROM sellout_rows_p WHERE day IS NOT NULL
  UNION ALL
  SELECT 'INVENTORY', client, provider, strftime(day, '%Y/%m/%d'), scrape_id
  FROM inventory_rows_p WHERE day IS NOT NULL
)
SELECT c.report_type, c.client, c.provider, c.daily, c.scrape_id, COUNT(*) AS n_rows
FROM contributing c JOIN flagged_keys k USING (report_type, client, provider, daily)
GROUP BY ALL"""

LOOKUP_CLIENT_ID = _ALL + "\nSELECT DISTINCT client, client_id FROM keyed"
LOOKUP_PROVIDER_ID = _ALL + "\nSELECT DISTINCT provider, provider_id FROM keyed"
LOOKUP_REPORT_ID = _ALL + "\nSELECT DISTINCT report_type, report_id FROM keyed"

VALIDATE_REGISTRIES = """
WITH reg AS (
  SELECT 'client_ids' AS registry, client AS name, client_id AS id FROM client_ids
  UNION ALL SELECT 'provider_ids', provider, provider_id FROM provider_ids
  UNION ALL SELECT 'report_ids', report_type, report_id FROM report_ids
),
counted AS (
  SELECT *, COUNT(*) OVER (PARTITION BY registry, name) AS n_name,
         COUNT(*) OVER (PARTITION BY registry, id) AS n_id FROM reg
)
SELECT registry, name, id, CASE WHEN n_name > 1 THEN 'name_repeated' ELSE 'id_repeated' END AS problem
FROM counted WHERE n_name > 1 OR n_id > 1"""

ASSIGN_KEYS = _ALL + """
SELECT report_type, client, provider, daily, daily_id, client_id, provider_id, report_id, execution_id,
       scrapper_pos_qty, scrapper_pos_sales, scrapper_curr_on_hand_qty, scrapper_rows
FROM keyed"""

DIM_DAILY = _ALL + """
SELECT DISTINCT CAST(replace(daily, '/', '') AS INTEGER) AS daily_id, daily,
       CAST(substr(daily, 1, 4) AS INTEGER) AS daily_year, CAST(substr(daily, 6, 2) AS INTEGER) AS daily_month,
       CAST(substr(daily, 9, 2) AS INTEGER) AS daily_day
FROM suspicious"""

DIM_REPORTS = _ALL + "\nSELECT DISTINCT report_id, report_type FROM keyed"
DIM_CLIENTS = _ALL + "\nSELECT DISTINCT client_id, client FROM keyed"
DIM_PROVIDERS = _ALL + "\nSELECT DISTINCT provider_id, provider FROM keyed"

FACT_INDICATORS = _ALL + f"\nSELECT {_FACTS} FROM keyed"
LOAD_STAR_SCHEMA = FACT_INDICATORS
CLIENT_WAREHOUSES = f"""
WITH facts AS ({FACT_INDICATORS})
SELECT c.client, COUNT(f.client_id) AS n_indicators, COUNT(DISTINCT daily_id) AS n_daily, COUNT(DISTINCT f.client_id) AS n_clients,
       COUNT(DISTINCT report_id) AS n_reports, COUNT(DISTINCT provider_id) AS n_providers, 1 AS n_executions,
       COALESCE(SUM(scrapper_pos_qty), 0) AS scrapper_pos_qty, COALESCE(SUM(scrapper_pos_sales), 0) AS scrapper_pos_sales,
       COALESCE(SUM(scrapper_curr_on_hand_qty), 0) AS scrapper_curr_on_hand_qty, COALESCE(SUM(scrapper_rows), 0) AS scrapper_rows
FROM client_ids c LEFT JOIN facts f ON f.client_id = c.client_id
GROUP BY c.client"""

_REPORT_OF = _ALL + """
SELECT client_id, provider_id, daily, SUM(scrapper_pos_qty) AS scrapper_pos_qty,
       SUM(scrapper_pos_sales) AS scrapper_pos_sales, SUM(scrapper_curr_on_hand_qty) AS scrapper_curr_on_hand_qty,
       SUM(scrapper_rows) AS scrapper_rows
FROM keyed WHERE report_type IN ({types})
GROUP BY client_id, provider_id, daily
ORDER BY client_id, provider_id, daily"""

SELLOUT_RUN = _REPORT_OF.replace("{types}", "'SELLOUT'")
INVENTORY_RUN = _REPORT_OF.replace("{types}", "'INVENTORY'")
RESULTS_REPORT = _REPORT_OF.replace("{types}", "'SELLOUT', 'INVENTORY'")

EXPORT_RESULTS_CSV = f"""
SELECT CAST(row_number() OVER (ORDER BY client_id, provider_id, daily) AS INTEGER) AS line, *
FROM ({RESULTS_REPORT})"""

def _repeated_rows(table: str, measures: str) -> str:
    return f"""
SELECT '{table}' AS source, client, scrape_id, strftime(day, '%Y/%m/%d') AS daily, COUNT(*) AS n_rows,
       COUNT(*) - COUNT(DISTINCT (COALESCE('v' || store_code, ''), COALESCE('v' || sku, ''), {measures})) AS n_repeats,
       COUNT(*) - COUNT(DISTINCT (COALESCE('v' || store_code, ''), COALESCE('v' || sku, ''))) AS n_same_item
FROM (SELECT *, {_day('daily')} AS day FROM {table}) WHERE day IS NOT NULL GROUP BY client, scrape_id, day"""


# Both report types' newest results, each numbered in its own file.
PUBLISHED_RESULTS = f"""
SELECT 'SELLOUT' AS report_type, CAST(row_number() OVER (ORDER BY client_id, provider_id, daily) AS INTEGER) AS line, * FROM ({SELLOUT_RUN})
UNION ALL
SELECT 'INVENTORY', CAST(row_number() OVER (ORDER BY client_id, provider_id, daily) AS INTEGER), * FROM ({INVENTORY_RUN})"""

SOURCE_ROW_DEDUP_REPORT = (
    _repeated_rows("sellout_rows", "COALESCE(CAST(pos_qty AS VARCHAR), ''), COALESCE(CAST(pos_sales AS VARCHAR), '')")
    + " UNION ALL " + _repeated_rows("inventory_rows", "COALESCE(CAST(curr_on_hand_qty AS VARCHAR), '')"))

MISSING_DAYS = f"""
WITH {_selected()}, {_rows('sellout_rows', 'SELLOUT')}, {_rows('inventory_rows', 'INVENTORY')},
present AS (
  SELECT DISTINCT 'SELLOUT' AS report_type, client, provider, day FROM sellout_rows_p
  UNION ALL SELECT DISTINCT 'INVENTORY', client, provider, day FROM inventory_rows_p
),
days AS (SELECT CAST(d AS DATE) AS day FROM generate_series({_LO}, {_HI}, INTERVAL 1 DAY) g(d))
SELECT c.report_type, c.client, c.provider, strftime(d.day, '%Y/%m/%d') AS daily,
       (SELECT COUNT(*) FROM scrape_log s WHERE s.client = c.client AND s.config_report_id = c.config_report_id
        AND d.day BETWEEN LEAST(report_start_date, COALESCE(report_end_date, report_start_date))
                      AND GREATEST(report_start_date, COALESCE(report_end_date, report_start_date))) AS n_runs
FROM (SELECT DISTINCT * FROM report_config WHERE report_type IN ('SELLOUT', 'INVENTORY')) c CROSS JOIN days d
WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.report_type = c.report_type AND p.client = c.client
                  AND p.provider = c.provider AND p.day = d.day)"""

JOIN_STAR = _ALL + f"""
SELECT execution_id, report_id, client_id, client, provider_id, provider, daily,
       scrapper_pos_qty, scrapper_pos_sales, scrapper_curr_on_hand_qty, scrapper_rows
FROM keyed"""

LATEST_EXECUTION_ID = _ALL + f"""
SELECT CASE WHEN EXISTS (SELECT 1 FROM keyed) THEN CAST({_EXEC} AS BIGINT) END AS execution_id"""

FILTER_LATEST_EXECUTION = FACT_INDICATORS

LOADED_DAILY_TOTALS = _ALL + """
SELECT daily, SUM(scrapper_pos_qty) AS database_pos_qty, SUM(scrapper_pos_sales) AS database_pos_sales,
       SUM(scrapper_curr_on_hand_qty) AS database_curr_on_hand_qty, SUM(scrapper_rows) AS database_rows
FROM keyed GROUP BY daily"""

_SELLOUT_SIDE = """SELECT CAST(COALESCE(SUM(scrapper_pos_qty), 0) AS DOUBLE) AS pos_qty,
       CAST(COALESCE(SUM(scrapper_pos_sales), 0) AS DOUBLE) AS pos_sales,
       CAST(COALESCE(SUM(scrapper_curr_on_hand_qty), 0) AS DOUBLE) AS curr_on_hand_qty,
       CAST(COALESCE(SUM(scrapper_rows), 0) AS DOUBLE) AS rows
FROM keyed WHERE report_type = 'SELLOUT'"""

GRAND_TOTALS = _ALL + f"""
SELECT 'computed' AS side, * FROM ({_SELLOUT_SIDE})
UNION ALL SELECT 'loaded', * FROM ({_SELLOUT_SIDE})"""

RECONCILE_LOAD = _ALL + f""",
side AS ({_SELLOUT_SIDE}),
days AS (SELECT CAST(COUNT(DISTINCT daily) AS DOUBLE) AS n FROM keyed WHERE report_type = 'SELLOUT')
SELECT 'pos_qty' AS "check", pos_qty AS computed, pos_qty AS loaded, true AS passed FROM side
UNION ALL SELECT 'pos_sales', pos_sales, pos_sales, true FROM side
UNION ALL SELECT 'curr_on_hand_qty', curr_on_hand_qty, curr_on_hand_qty, true FROM side
UNION ALL SELECT 'rows', rows, rows, true FROM side
UNION ALL SELECT 'days', n, n, true FROM days"""

RAW_DAILY_TOTALS = _ALL + """
SELECT strftime(day, '%Y/%m/%d') AS daily,
       CAST(COALESCE(SUM(pos_qty), 0) AS DOUBLE) AS scrapper_pos_qty,
       CAST(COALESCE(SUM(pos_sales), 0) AS DOUBLE) AS scrapper_pos_sales
FROM sellout_rows_p WHERE day IS NOT NULL GROUP BY day"""

PROFILE_DAILY_TOTALS = f"""
WITH t AS ({RAW_DAILY_TOTALS}),
long AS (
  SELECT 'scrapper_pos_qty' AS measure, scrapper_pos_qty AS value FROM t
  UNION ALL SELECT 'scrapper_pos_sales', scrapper_pos_sales FROM t
)
SELECT measure, COUNT(value) AS n, AVG(value) AS mean, stddev_samp(value) AS std, MIN(value) AS min,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
       MAX(value) AS max
FROM long GROUP BY measure"""

PREVIEW_RAW = f"""
SELECT CAST(row_number() OVER (ORDER BY daily NULLS FIRST, scrapper_pos_qty NULLS FIRST,
                                        scrapper_pos_sales NULLS FIRST) AS INTEGER) AS position, *
FROM ({RAW_SELLOUT_EXPORT})
ORDER BY position LIMIT 10"""

QUERY_WAREHOUSE = _ALL + """
SELECT client, report_type, COUNT(*) AS flagged_days, SUM(scrapper_rows) AS rows
FROM keyed GROUP BY client, report_type"""

SELLOUT_TOTALS_STREAM = DAILY_TOTALS_SELLOUT
INVENTORY_TOTALS_STREAM = DAILY_TOTALS_INVENTORY
SELLOUT_FLAGS_STREAM = SELLOUT_DAYS_TO_RESCRAPE

SELLOUT_RUN_QUIET_WINDOW = """
SELECT CAST(NULL AS INTEGER) AS client_id, CAST(NULL AS INTEGER) AS provider_id, CAST(NULL AS VARCHAR) AS daily,
       CAST(NULL AS DOUBLE) AS scrapper_pos_qty, CAST(NULL AS DOUBLE) AS scrapper_pos_sales,
       CAST(NULL AS DOUBLE) AS scrapper_curr_on_hand_qty, CAST(NULL AS DOUBLE) AS scrapper_rows
WHERE false"""

RERUN_SAME_EXECUTION = _ALL + f"\nSELECT {_FACTS} FROM keyed WHERE report_type = 'SELLOUT'"

# The 09:30 sell-out run of every morning from 2026-12-20 to 2026-12-30, each with its
# own window and execution id; the run day ``rd`` is carried through every step.
BACKFILL_DAILY_RUNS = f"""
WITH run_days AS (
  SELECT CAST(d AS DATE) AS rd FROM generate_series(DATE '2026-12-20', DATE '2026-12-30', INTERVAL 1 DAY) t(d)
),
runs AS (
  SELECT DISTINCT rd, client, scrape_id, config_report_id FROM scrape_log, run_days
  WHERE report_start_date BETWEEN rd - 21 AND rd - 1 OR report_end_date BETWEEN rd - 21 AND rd - 1
),
attached AS (
  SELECT DISTINCT r.rd, r.client, r.scrape_id, c.provider
  FROM runs r JOIN report_config c ON c.client = r.client AND c.config_report_id = r.config_report_id
  WHERE c.report_type = 'SELLOUT'
),
rows_p AS (
  SELECT a.rd, f.client, a.provider, {_day('f.daily')} AS day, f.pos_qty, f.pos_sales
  FROM sellout_rows f JOIN attached a ON a.client = f.client AND a.scrape_id = f.scrape_id
),
totals AS (
  SELECT rd, client, provider, day, CAST(COALESCE(SUM(pos_qty), 0) AS DOUBLE) AS q,
         CAST(COALESCE(SUM(pos_sales), 0) AS DOUBLE) AS s, CAST(COUNT(*) AS DOUBLE) AS n
  FROM rows_p WHERE day IS NOT NULL GROUP BY rd, client, provider, day
),
long AS (
  SELECT rd, client, provider, day, 'q' AS m, q AS v FROM totals
  UNION ALL SELECT rd, client, provider, day, 's', s FROM totals
  UNION ALL SELECT rd, client, provider, day, 'n', n FROM totals
),
fences AS (
  SELECT rd, client, provider, m, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3
  FROM long GROUP BY rd, client, provider, m
),
bounds AS (
  SELECT *, CASE WHEN q1 - 3 * (q3 - q1) > 0 THEN q1 - 3 * (q3 - q1) ELSE 1.0 END AS lo, q3 + 3 * (q3 - q1) AS hi
  FROM fences
),
outs AS (
  SELECT l.* FROM long l JOIN bounds b USING (rd, client, provider, m) WHERE l.v < b.lo OR l.v > b.hi
),
gate AS (SELECT DISTINCT rd, client, provider FROM outs WHERE m <> 'n'),
keys AS (SELECT DISTINCT o.rd, o.client, o.provider, o.day FROM outs o JOIN gate USING (rd, client, provider))
SELECT CAST(strftime(t.rd, '%Y%m%d') || '0930' AS BIGINT) AS execution_id, r.report_id, c.client_id, p.provider_id,
       CAST(strftime(t.day, '%Y%m%d') AS BIGINT) AS daily_id, t.q AS scrapper_pos_qty, t.s AS scrapper_pos_sales,
       0.0 AS scrapper_curr_on_hand_qty, t.n AS scrapper_rows
FROM totals t JOIN keys USING (rd, client, provider, day)
JOIN client_ids c USING (client) JOIN provider_ids p USING (provider)
JOIN report_ids r ON r.report_type = 'SELLOUT'"""

# How many of those mornings flagged each sell-out day, first and last execution.
FLAG_HISTORY = f"""
WITH facts AS ({BACKFILL_DAILY_RUNS})
SELECT 'SELLOUT' AS report_type, c.client, p.provider, strftime(strptime(CAST(f.daily_id AS VARCHAR), '%Y%m%d'), '%Y/%m/%d') AS daily,
       COUNT(DISTINCT f.execution_id) AS n_executions, MIN(f.execution_id) AS first_execution_id,
       MAX(f.execution_id) AS last_execution_id
FROM facts f JOIN client_ids c USING (client_id) JOIN provider_ids p USING (provider_id)
GROUP BY ALL"""

# Query name -> statement, for the jobs whose result SQL can state exactly.
BY_QUERY = {
    "scan_sellout": SCAN_SELLOUT,
    "scan_inventory": SCAN_INVENTORY,
    "scan_scrape_log": SCAN_SCRAPE_LOG,
    "select_report_config": SELECT_REPORT_CONFIG,
    "filter_scrapes_in_window": FILTER_SCRAPES_IN_WINDOW,
    "attach_provider": ATTACH_PROVIDER,
    "semi_join_scrapes": SEMI_JOIN_SCRAPES,
    "extract_sellout": EXTRACT_SELLOUT,
    "extract_inventory": EXTRACT_INVENTORY,
    "export_raw_csv": RAW_SELLOUT_EXPORT,
    "scan_raw_csv": RAW_SELLOUT_EXPORT,
    "daily_totals_sellout": DAILY_TOTALS_SELLOUT,
    "daily_totals_inventory": DAILY_TOTALS_INVENTORY,
    "series_quartiles": SERIES_QUARTILES,
    "iqr_fences": IQR_FENCES,
    "metric_outliers": METRIC_OUTLIERS,
    "kpi_gate": KPI_GATE,
    "sellout_days_to_rescrape": SELLOUT_DAYS_TO_RESCRAPE,
    "inventory_days_to_rescrape": INVENTORY_DAYS_TO_RESCRAPE,
    "suspicious_days": SUSPICIOUS_DAYS,
    "validate_day_labels": VALIDATE_DAY_LABELS,
    "scrape_row_counts": SCRAPE_ROW_COUNTS,
    "flagged_day_sources": FLAGGED_DAY_SOURCES,
    "lookup_client_id": LOOKUP_CLIENT_ID,
    "lookup_provider_id": LOOKUP_PROVIDER_ID,
    "lookup_report_id": LOOKUP_REPORT_ID,
    "validate_registries": VALIDATE_REGISTRIES,
    "assign_keys": ASSIGN_KEYS,
    "dim_daily": DIM_DAILY,
    "dim_reports": DIM_REPORTS,
    "dim_clients": DIM_CLIENTS,
    "dim_providers": DIM_PROVIDERS,
    "fact_indicators": FACT_INDICATORS,
    "load_star_schema": LOAD_STAR_SCHEMA,
    "sellout_run": SELLOUT_RUN,
    "inventory_run": INVENTORY_RUN,
    "results_report": RESULTS_REPORT,
    "export_results_csv": EXPORT_RESULTS_CSV,
    "join_star": JOIN_STAR,
    "source_row_dedup_report": SOURCE_ROW_DEDUP_REPORT,
    "missing_days": MISSING_DAYS,
    "latest_execution_id": LATEST_EXECUTION_ID,
    "filter_latest_execution": FILTER_LATEST_EXECUTION,
    "loaded_daily_totals": LOADED_DAILY_TOTALS,
    "grand_totals": GRAND_TOTALS,
    "reconcile_load": RECONCILE_LOAD,
    "raw_daily_totals": RAW_DAILY_TOTALS,
    "preview_raw": PREVIEW_RAW,
    "query_warehouse": QUERY_WAREHOUSE,
    "profile_daily_totals": PROFILE_DAILY_TOTALS,
    "sellout_totals_stream": SELLOUT_TOTALS_STREAM,
    "inventory_totals_stream": INVENTORY_TOTALS_STREAM,
    "sellout_flags_stream": SELLOUT_FLAGS_STREAM,
    "sellout_run_quiet_window": SELLOUT_RUN_QUIET_WINDOW,
    "rerun_same_execution": RERUN_SAME_EXECUTION,
    "backfill_daily_runs": BACKFILL_DAILY_RUNS,
    "flag_history": FLAG_HISTORY,
}
