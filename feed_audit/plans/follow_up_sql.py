"""Plain-SQL statements of what the follow-up jobs return, as in ``sql_checks`` and at the same instant."""

from __future__ import annotations

from feed_audit.plans.sql_checks import _ALL, _HI, _LO, MISSING_DAYS, _day

RESCRAPE_ORDERS = _ALL + f""",
missing AS (SELECT * FROM ({MISSING_DAYS})),
days AS (
  SELECT c.client, c.report_type, c.config_report_id, CAST(strptime(d.daily, '%Y/%m/%d') AS DATE) AS day, bool_or(d.flagged) AS flagged
  FROM (SELECT report_type, client, provider, daily, true AS flagged FROM flagged_keys
        UNION ALL SELECT report_type, client, provider, daily, false FROM missing) d
  JOIN report_config c USING (report_type, client, provider)
  GROUP BY ALL
),
-- A range starts on each day whose day before is not to be scraped, and ends before the next gap.
starts AS (
  SELECT * FROM days d WHERE NOT EXISTS (
    SELECT 1 FROM days p WHERE p.client = d.client AND p.report_type = d.report_type
      AND p.config_report_id = d.config_report_id AND p.day = d.day - 1)
),
ends AS (
  SELECT * FROM days d WHERE NOT EXISTS (
    SELECT 1 FROM days p WHERE p.client = d.client AND p.report_type = d.report_type
      AND p.config_report_id = d.config_report_id AND p.day = d.day + 1)
),
ranges AS (
  SELECT s.client, s.report_type, s.config_report_id, s.day AS start_date, MIN(e.day) AS end_date
  FROM starts s JOIN ends e ON e.client = s.client AND e.report_type = s.report_type
    AND e.config_report_id = s.config_report_id AND e.day >= s.day
  GROUP BY ALL
)
SELECT r.client, r.report_type, r.config_report_id, r.start_date, r.end_date, COUNT(*) AS n_days,
       COUNT(*) FILTER (WHERE d.flagged) AS n_flagged, COUNT(*) FILTER (WHERE NOT d.flagged) AS n_missing
FROM ranges r JOIN days d ON d.client = r.client AND d.report_type = r.report_type
  AND d.config_report_id = r.config_report_id AND d.day BETWEEN r.start_date AND r.end_date
GROUP BY r.client, r.report_type, r.config_report_id, r.start_date, r.end_date"""

FLAGGED_DAY_EVIDENCE = _ALL + """,
contributing AS (
  SELECT 'SELLOUT' AS report_type, client, provider, strftime(day, '%Y/%m/%d') AS daily, scrape_id, store_code, sku,
         CAST(pos_qty AS DOUBLE) AS a, CAST(pos_sales AS DOUBLE) AS b FROM sellout_rows_p WHERE day IS NOT NULL
  UNION ALL
  SELECT 'INVENTORY', client, provider, strftime(day, '%Y/%m/%d'), scrape_id, store_code, sku,
         CAST(curr_on_hand_qty AS DOUBLE), NULL FROM inventory_rows_p WHERE day IS NOT NULL
),
own AS (SELECT c.* FROM contributing c JOIN flagged_keys k USING (report_type, client, provider, daily)),
distinct_rows AS (
  SELECT report_type, client, provider, daily, COUNT(*) AS n
  FROM (SELECT DISTINCT report_type, client, provider, daily, store_code, sku, a, b FROM own)
  GROUP BY ALL
),
sides AS (
  SELECT report_type, client, provider, daily, bool_or(below) AS too_low, bool_or(above) AS too_high FROM outliers GROUP BY ALL
)
SELECT o.report_type, o.client, o.provider, o.daily, s.too_low, s.too_high,
       COUNT(DISTINCT o.scrape_id) AS n_runs, COUNT(*) AS n_rows,
       COUNT(*) FILTER (WHERE a IS NULL AND b IS NULL) AS n_empty,
       COUNT(*) FILTER (WHERE (a = 0 AND COALESCE(b, 0) = 0) OR (b = 0 AND COALESCE(a, 0) = 0)) AS n_zero,
       COUNT(*) - ANY_VALUE(d.n) AS n_repeats
FROM own o JOIN sides s USING (report_type, client, provider, daily)
JOIN distinct_rows d USING (report_type, client, provider, daily)
GROUP BY o.report_type, o.client, o.provider, o.daily, s.too_low, s.too_high"""


def _standing(rows: str, runs: str) -> str:
    """Views ``dated`` (the rows with their source and day) and ``standing`` (those of the newest covering run)."""
    return f"""
logged AS (
  SELECT DISTINCT client, scrape_id, config_report_id, created_at,
         LEAST(report_start_date, COALESCE(report_end_date, report_start_date)) AS first_day,
         GREATEST(report_start_date, COALESCE(report_end_date, report_start_date)) AS last_day
  FROM scrape_log WHERE {runs}
),
dated AS (
  SELECT f.*, l.config_report_id, l.created_at FROM (SELECT *, {_day('daily')} AS day FROM {rows}) f
  JOIN logged l ON l.client = f.client AND l.scrape_id = f.scrape_id AND f.day BETWEEN l.first_day AND l.last_day
),
standing AS (
  SELECT * FROM dated d WHERE NOT EXISTS (
    SELECT 1 FROM (SELECT DISTINCT client, config_report_id, day, created_at, scrape_id FROM dated) n
    WHERE n.client = d.client AND n.config_report_id = d.config_report_id AND n.day = d.day
      AND (n.created_at > d.created_at OR (n.created_at = d.created_at AND n.scrape_id > d.scrape_id)))
)"""


REGENERATED_SELLOUT = f"""WITH {_standing('sellout_rows', 'true')}
SELECT sellout_id, client, scrape_id, strftime(day, '%Y/%m/%d') AS daily, store_code, sku, product_name, pos_qty, pos_sales, loaded_at
FROM standing"""


def _tested(table: str, kind: str, measures: dict[str, str]) -> str:
    """Views ``kept`` (standing rows of the selected runs of one report type), ``after`` (their totals) and ``after_flags``."""
    selected = f"(client, scrape_id) IN (SELECT (client, scrape_id) FROM attached WHERE report_type = '{kind}')"
    sums = ", ".join(f"CAST(COALESCE(SUM({c}), 0) AS DOUBLE) AS {n}" for c, n in measures.items())
    long = " UNION ALL ".join(f"SELECT client, provider, day, '{n}' AS m, {n} AS v FROM after" for n in [*measures.values(), "n"])
    return f"""{_standing(table, selected)},
kept AS (
  SELECT s.*, a.provider FROM standing s
  JOIN (SELECT DISTINCT client, scrape_id, provider FROM attached WHERE report_type = '{kind}') a USING (client, scrape_id)
),
after AS (SELECT client, provider, day, {sums}, CAST(COUNT(*) AS DOUBLE) AS n FROM kept GROUP BY client, provider, day),
after_long AS ({long}),
after_fences AS (
  SELECT client, provider, m, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM after_long GROUP BY client, provider, m
),
after_outliers AS (
  SELECT l.* FROM after_long l JOIN after_fences f USING (client, provider, m)
  WHERE l.v > q3 + 3 * (q3 - q1) OR l.v < CASE WHEN q1 - 3 * (q3 - q1) > 0 THEN q1 - 3 * (q3 - q1) ELSE 1.0 END
),
after_flags AS (
  SELECT DISTINCT client, provider, day FROM after_outliers
  WHERE (client, provider) IN (SELECT (client, provider) FROM after_outliers WHERE m <> 'n')
)"""


REGENERATION_CHECK = _ALL + "," + _tested("sellout_rows", "SELLOUT", {"pos_qty": "q", "pos_sales": "s"}) + """,
flags AS (
  SELECT client, provider, daily FROM flagged_keys WHERE report_type = 'SELLOUT'
  UNION SELECT client, provider, strftime(day, '%Y/%m/%d') FROM after_flags
)
SELECT f.client, f.provider, f.daily,
       EXISTS (SELECT 1 FROM flagged_keys k WHERE k.report_type = 'SELLOUT' AND k.client = f.client AND k.provider = f.provider AND k.daily = f.daily) AS flagged_before,
       EXISTS (SELECT 1 FROM after_flags k WHERE k.client = f.client AND k.provider = f.provider AND strftime(k.day, '%Y/%m/%d') = f.daily) AS flagged_after,
       CAST(b.scrapper_rows AS BIGINT) AS rows_before, CAST(COALESCE(a.n, 0) AS BIGINT) AS rows_after,
       CAST(b.scrapper_pos_qty AS BIGINT) AS qty_before, CAST(COALESCE(a.q, 0) AS BIGINT) AS qty_after
FROM flags f JOIN sellout_totals b USING (client, provider, daily)
LEFT JOIN after a ON a.client = f.client AND a.provider = f.provider AND strftime(a.day, '%Y/%m/%d') = f.daily"""


def _released(table: str, kind: str, row_id: str, measures: dict[str, str], columns: str) -> str:
    return _ALL + "," + _tested(table, kind, measures) + f"""
SELECT '{kind}' AS report_type, {row_id} AS row_id, client, provider, strftime(day, '%Y/%m/%d') AS daily, scrape_id, store_code, sku, {columns}
FROM kept WHERE (client, provider, day) NOT IN (SELECT (client, provider, day) FROM after_flags)"""


BI_RELEASE = f"""
SELECT * FROM ({_released('sellout_rows', 'SELLOUT', 'sellout_id', {'pos_qty': 'q', 'pos_sales': 's'}, 'pos_qty, pos_sales, NULL AS curr_on_hand_qty')})
UNION ALL
SELECT * FROM ({_released('inventory_rows', 'INVENTORY', 'inventory_id', {'curr_on_hand_qty': 'q'}, 'NULL, NULL, curr_on_hand_qty')})"""

_DATED = f"""
facts AS (
  SELECT 'SELLOUT' AS report_type, client, scrape_id, {_day('daily')} AS day FROM sellout_rows
  UNION ALL SELECT 'INVENTORY', client, scrape_id, {_day('daily')} FROM inventory_rows
)"""

OVERSIZED_SCRAPE_DAYS = f"""WITH {_DATED}
SELECT c.report_type, f.client, c.provider, f.scrape_id, strftime(f.day, '%Y/%m/%d') AS daily, COUNT(*) AS n_rows, z.max_daily_rows
FROM facts f
JOIN (SELECT DISTINCT client, scrape_id, config_report_id FROM scrape_log) l USING (client, scrape_id)
JOIN report_config c ON c.client = f.client AND c.config_report_id = l.config_report_id AND c.report_type = f.report_type
JOIN site_sizes z ON z.client = f.client AND z.report_type = f.report_type AND z.provider = c.provider
WHERE f.day IS NOT NULL
GROUP BY ALL HAVING COUNT(*) > z.max_daily_rows"""

UNCHECKED_ROWS = _ALL + f""",{_DATED}
SELECT f.report_type, f.client, f.scrape_id, strftime(f.day, '%Y/%m/%d') AS daily, COUNT(*) AS n_rows,
       CASE WHEN NOT EXISTS (SELECT 1 FROM scrape_log l WHERE l.client = f.client AND l.scrape_id = f.scrape_id) THEN 'no run'
            WHEN NOT EXISTS (SELECT 1 FROM scrape_log l JOIN report_config c ON c.client = l.client AND c.config_report_id = l.config_report_id
                             WHERE l.client = f.client AND l.scrape_id = f.scrape_id AND c.report_type = f.report_type) THEN 'no configuration'
            ELSE 'not selected' END AS reason
FROM facts f
WHERE f.day BETWEEN {_LO} AND {_HI} AND NOT EXISTS (
  SELECT 1 FROM attached a WHERE a.report_type = f.report_type AND a.client = f.client AND a.scrape_id = f.scrape_id)
GROUP BY ALL"""

SUSPICIOUS_PRODUCTS = _ALL + """,
units AS (
  SELECT client, provider, sku, day, COALESCE(SUM(pos_qty), 0) AS units FROM sellout_rows_p
  WHERE day IS NOT NULL AND sku IS NOT NULL GROUP BY ALL
),
quarters AS (
  SELECT client, provider, sku, quantile_cont(CAST(units AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(units AS DOUBLE), 0.75) AS q3
  FROM units GROUP BY ALL
),
bounds AS (
  SELECT client, provider, sku, CASE WHEN q1 - 3 * (q3 - q1) > 0 THEN q1 - 3 * (q3 - q1) ELSE 1.0 END AS lower, q3 + 3 * (q3 - q1) AS upper
  FROM quarters
)
SELECT client, provider, sku, strftime(day, '%Y/%m/%d') AS daily, CAST(units AS BIGINT) AS units, lower, upper
FROM units JOIN bounds USING (client, provider, sku) WHERE units < lower OR units > upper"""

WARNING_TIMELINESS = _ALL + f""",
mornings AS (SELECT CAST(m AS DATE) AS m, m + INTERVAL 570 MINUTE AS at FROM generate_series(TIMESTAMP '2026-12-10', TIMESTAMP '2026-12-30', INTERVAL 1 DAY) g(m)),
seen AS (
  SELECT m.m, f.client, c.provider, {_day('f.daily')} AS day, f.pos_qty, f.pos_sales
  FROM mornings m
  JOIN (SELECT DISTINCT client, scrape_id, config_report_id, report_start_date AS a, report_end_date AS b, created_at FROM scrape_log) l
    ON l.created_at <= m.at AND (l.a BETWEEN m.m - 21 AND m.m - 1 OR l.b BETWEEN m.m - 21 AND m.m - 1)
  JOIN report_config c ON c.client = l.client AND c.config_report_id = l.config_report_id AND c.report_type = 'SELLOUT'
  JOIN sellout_rows f ON f.client = l.client AND f.scrape_id = l.scrape_id AND f.loaded_at <= m.at
),
m_totals AS (
  SELECT m, client, provider, day, CAST(COALESCE(SUM(pos_qty), 0) AS DOUBLE) AS q, CAST(COALESCE(SUM(pos_sales), 0) AS DOUBLE) AS s,
         CAST(COUNT(*) AS DOUBLE) AS n
  FROM seen WHERE day IS NOT NULL GROUP BY m, client, provider, day
),
m_long AS (
  SELECT m, client, provider, day, 'q' AS k, q AS v FROM m_totals UNION ALL SELECT m, client, provider, day, 's', s FROM m_totals
  UNION ALL SELECT m, client, provider, day, 'n', n FROM m_totals
),
m_fences AS (SELECT m, client, provider, k, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM m_long GROUP BY ALL),
m_outliers AS (
  SELECT l.* FROM m_long l JOIN m_fences f USING (m, client, provider, k)
  WHERE l.v > q3 + 3 * (q3 - q1) OR l.v < CASE WHEN q1 - 3 * (q3 - q1) > 0 THEN q1 - 3 * (q3 - q1) ELSE 1.0 END
),
warnings AS (
  SELECT client, provider, day, MIN(m) AS first_warning FROM m_outliers
  WHERE (m, client, provider) IN (SELECT (m, client, provider) FROM m_outliers WHERE k <> 'n') GROUP BY ALL
),
firsts AS (SELECT client, provider, day, MIN(m) AS first_data FROM m_totals GROUP BY ALL),
final AS (SELECT client, provider, CAST(strptime(daily, '%Y/%m/%d') AS DATE) AS day FROM flagged_keys WHERE report_type = 'SELLOUT')
SELECT client, provider, strftime(day, '%Y/%m/%d') AS daily, first_data, first_warning, f.d IS NOT NULL AS suspicious
FROM (SELECT client, provider, day FROM warnings UNION SELECT client, provider, day FROM final)
LEFT JOIN warnings USING (client, provider, day) LEFT JOIN firsts USING (client, provider, day)
LEFT JOIN (SELECT *, day AS d FROM final) f USING (client, provider, day)"""
