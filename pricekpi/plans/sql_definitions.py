"""SQL definitions (DuckDB dialect) stating what each query returns.

Each constant is one self-contained statement over the landed tables,
registered as views under their own names (``sheet_rows``,
``series_catalog``, ``index_responses``, ``index_sources``,
``kpi_history``).  They are written independently of the DataFrame code, as
plain set-based SQL, and the tests compare the two.  Refresh queries use
today's date as the run date, like the jobs do by default.
"""

from __future__ import annotations


def _r2(x: str) -> str:
    """Round half to even at 2 places on the binary double; -0.0 becomes 0.0."""
    return f"(CASE WHEN isinf({x}) OR isnan({x}) THEN ({x}) ELSE round_even(({x}) * 100, 0) / 100 + 0.0 END)"


RUN_DATE = "strftime(current_date, '%Y-%m-%d')"
ANCHOR = "DATE '2022-12-01'"
DECIMAL_RE = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"

SHEET_HEADERS_CTE = """
hdr AS (SELECT path, any_value(cells) AS header FROM sheet_rows WHERE row_no = 4 GROUP BY path),
sheet_headers AS (
  SELECT p.path, h.header,
         CAST(CASE WHEN list_position(h.header, 'Data') > 0 THEN list_position(h.header, 'Data') END AS INTEGER) AS date_col,
         CAST(CASE WHEN list_position(h.header, 'À vista R$') > 0 THEN list_position(h.header, 'À vista R$') END AS INTEGER) AS price_col
  FROM (SELECT DISTINCT path FROM sheet_rows) p LEFT JOIN hdr h USING (path)
),
headers AS (
  SELECT *, coalesce(date_col IN (1, 2) AND price_col IN (1, 2), false) AS valid FROM sheet_headers
)"""

SHEET_ROWS_CTE = (
    SHEET_HEADERS_CTE
    + f""",
data_raw AS (
  SELECT r.commodity, r.path, r.row_no,
         CASE WHEN h.date_col = 1 THEN r.cells[1] ELSE r.cells[2] END AS date_text,
         CASE WHEN h.date_col = 1 THEN r.cells[2] ELSE r.cells[1] END AS price_text
  FROM sheet_rows r JOIN headers h ON r.path = h.path AND h.valid
  WHERE r.row_no > 4
),
data_rows AS (
  SELECT commodity, path, row_no, date_text, price_text,
         CASE WHEN regexp_full_match(date_text, '(0?[1-9]|1[0-2])/[0-9]{{4}}')
              THEN make_date(CAST(split_part(date_text, '/', 2) AS INTEGER), CAST(split_part(date_text, '/', 1) AS INTEGER), 1)
         END AS month,
         trim(price_text, ' ') AS t
  FROM data_raw
),
parsed AS (
  SELECT commodity, path, row_no, date_text, price_text, month,
         CASE WHEN t IS NOT NULL AND t <> '' AND regexp_full_match(t, '{DECIMAL_RE}') THEN CAST(t AS DOUBLE) END AS price,
         (t IS NULL OR t = '' OR regexp_full_match(t, '{DECIMAL_RE}')) AS ok
  FROM data_rows
),
sheet_clean AS (SELECT path, row_no, month, price_text, price, ok, commodity FROM parsed WHERE month IS NOT NULL)"""
)

SERIES_CTE = (
    SHEET_ROWS_CTE
    + f""",
bounds AS (
  SELECT path, min(month) AS first_month, max(month) AS last_month, count(*) AS n_rows,
         count(DISTINCT month) AS months, bool_or(NOT ok) AS has_bad
  FROM sheet_clean GROUP BY path
),
calendar AS (
  SELECT b.path, CAST(m AS DATE) AS month, b.has_bad
  FROM bounds b, generate_series(CAST(b.first_month AS TIMESTAMP), CAST(b.last_month AS TIMESTAMP), INTERVAL 1 MONTH) g(m)
),
calendar_rows AS (
  SELECT c.path, c.month, s.row_no, s.price, c.has_bad
  FROM calendar c LEFT JOIN sheet_clean s ON s.path = c.path AND s.month = c.month
),
carried AS (
  SELECT path, month, row_no, CAST(month + INTERVAL 1 MONTH AS DATE) AS kpi_month, price AS own_price,
         {_r2("last_value(price IGNORE NULLS) OVER (PARTITION BY path ORDER BY month, row_no NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)")} AS price
  FROM calendar_rows WHERE NOT has_bad
)"""
)

FEED_CTE = f"""
resp AS (
  SELECT response_id, index_code, fetched_at, status, body,
         CASE WHEN status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'ARRAY'
              THEN json_extract(body, '$[*]') END AS items
  FROM index_responses
),
resp_ok AS (
  SELECT *, items IS NOT NULL
         AND coalesce(list_bool_and(list_transform(items, lambda e: json_type(e) = 'OBJECT')), true)
         AND coalesce(list_bool_and(list_transform(items, lambda e:
               json_type(e, '$.valor') IS NULL OR json_type(e, '$.valor') = 'NULL'
               OR (json_type(e, '$.valor') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR')
                   AND regexp_full_match(trim(json_extract_string(e, '$.valor'), ' '), '{DECIMAL_RE}')))), true) AS usable
  FROM resp
),
status AS (
  SELECT response_id, index_code, fetched_at, status,
         CASE WHEN status IS NULL THEN 'request_error'
              WHEN status <> 200 THEN 'http_error'
              WHEN NOT coalesce(usable, false) THEN 'bad_body'
              WHEN len(items) = 0 THEN 'empty' ELSE 'ok' END AS outcome,
         items
  FROM resp_ok
),
records AS (
  SELECT response_id, index_code, fetched_at, CAST(pos AS INTEGER) AS position,
         CASE WHEN regexp_full_match(d, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN CAST(try_strptime(d, '%d/%m/%Y') AS DATE) END AS month,
         CAST(trim(v, ' ') AS DOUBLE) AS rate
  FROM (
    SELECT response_id, index_code, fetched_at, pos,
           json_extract_string(e, '$.data') AS d, json_extract_string(e, '$.valor') AS v
    FROM (SELECT response_id, index_code, fetched_at, generate_subscripts(items, 1) AS pos, unnest(items) AS e
          FROM status WHERE outcome = 'ok')
  )
),
chosen AS (
  SELECT index_code, response_id FROM (
    SELECT index_code, response_id,
           row_number() OVER (PARTITION BY index_code ORDER BY fetched_at DESC, response_id DESC) AS rn
    FROM status WHERE outcome IN ('ok', 'empty')) WHERE rn = 1
),
feed AS (SELECT r.* FROM records r JOIN chosen c USING (response_id)),
running AS (
  SELECT index_code, position, month, rate,
         CASE WHEN rate IS NOT NULL THEN {_r2("sum(rate) OVER (PARTITION BY index_code ORDER BY month NULLS FIRST, position ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)")} END AS running
  FROM feed
),
latest AS (SELECT response_id, max(month) AS latest_month FROM feed GROUP BY response_id),
factors AS (
  SELECT c.index_code, c.response_id,
         coalesce(bool_or(f.month = {ANCHOR}), false) AS has_anchor,
         first(f.rate ORDER BY f.position) FILTER (WHERE f.month = {ANCHOR}) AS anchor_rate,
         any_value(l.latest_month) AS latest_month,
         first(f.rate ORDER BY f.position) FILTER (WHERE f.month = l.latest_month) AS latest_rate
  FROM chosen c LEFT JOIN feed f USING (response_id) LEFT JOIN latest l USING (response_id)
  GROUP BY c.index_code, c.response_id
),
factor AS (SELECT *, 1 + (anchor_rate - latest_rate) / 100 AS factor FROM factors)"""

KPI_CTE = (
    SERIES_CTE
    + ","
    + FEED_CTE
    + f""",
wb AS (
  SELECT h.path, h.valid, coalesce(b.bad_rows, 0) AS bad_rows
  FROM headers h LEFT JOIN (SELECT path, count(*) AS bad_rows FROM sheet_clean WHERE NOT ok GROUP BY path) b USING (path)
),
series_status AS (
  SELECT c.series_id, c.workbook_path AS path, c.commodity, c.index_code, wb.path IS NOT NULL AS with_workbook,
         CASE WHEN wb.path IS NULL THEN NULL
              WHEN NOT wb.valid THEN 'bad_header'
              WHEN wb.bad_rows > 0 THEN 'bad_price'
              WHEN c.index_code IS NULL OR f.index_code IS NULL THEN 'no_index'
              WHEN NOT f.has_anchor THEN 'no_anchor' END AS reason,
         coalesce(wb.bad_rows, 0) AS bad_rows
  FROM series_catalog c LEFT JOIN wb ON wb.path = c.workbook_path LEFT JOIN factor f ON f.index_code = c.index_code
),
adjusted AS (
  SELECT s.series_id, r.position, p.row_no, r.month, p.price, r.rate, r.running,
         {_r2("p.price * f.factor")} AS adjusted
  FROM series_status s
  JOIN running r ON r.index_code = s.index_code
  JOIN factor f ON f.index_code = s.index_code
  LEFT JOIN carried p ON p.path = s.path AND p.kpi_month = r.month
  WHERE s.with_workbook AND s.reason IS NULL
),
with_prev AS (
  SELECT *, last_value(adjusted IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY month NULLS FIRST, position, row_no NULLS FIRST
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM adjusted
),
new_rows AS (
  SELECT series_id, month AS dt_cmdty, position, row_no, adjusted AS cmdty_vl_rs_um,
         {_r2("CASE WHEN adjusted IS NULL OR prev IS NULL THEN NULL WHEN prev = 0 THEN CASE WHEN adjusted > 0 THEN CAST('inf' AS DOUBLE) WHEN adjusted < 0 THEN CAST('-inf' AS DOUBLE) END ELSE adjusted / prev - 1 END")} AS cmdty_var_mes_perc
  FROM with_prev
),
kept_new AS (SELECT * FROM new_rows WHERE dt_cmdty IS NOT NULL AND cmdty_vl_rs_um IS NOT NULL AND cmdty_var_mes_perc IS NOT NULL),
hist AS (
  SELECT line_id, series_id, CAST(dt_cmdty AS DATE) AS dt_cmdty, nome_cmdty, tipo_cmdty, cmdty_um,
         cmdty_vl_rs_um, cmdty_var_mes_perc, dt_etl, obs
  FROM kpi_history
),
cand AS (
  SELECT series_id, dt_cmdty, nome_cmdty, tipo_cmdty, cmdty_um, cmdty_vl_rs_um, cmdty_var_mes_perc, obs,
         0 AS src, line_id AS o1, 0 AS o2 FROM hist
  UNION ALL
  SELECT series_id, dt_cmdty, NULL, NULL, NULL, cmdty_vl_rs_um, cmdty_var_mes_perc, NULL,
         1, position, row_no FROM kept_new
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY series_id, dt_cmdty ORDER BY src DESC, o1 DESC, o2 DESC) AS rn,
         bool_or(src = 0) OVER (PARTITION BY series_id, dt_cmdty) AS has_hist,
         bool_or(src = 1) OVER (PARTITION BY series_id, dt_cmdty) AS has_new,
         max(CASE WHEN src = 0 THEN o1 END) OVER (PARTITION BY series_id, dt_cmdty) AS max_line
  FROM cand
),
old_vals AS (
  SELECT series_id, dt_cmdty, max(CASE WHEN src = 0 AND o1 = max_line THEN cmdty_vl_rs_um END) AS old_value,
         bool_or(src = 0 AND o1 = max_line AND cmdty_vl_rs_um IS NULL) AS old_null
  FROM ranked GROUP BY series_id, dt_cmdty
),
changes AS (
  SELECT r.series_id, r.dt_cmdty,
         coalesce(r.nome_cmdty, c.label_name) AS nome_cmdty,
         coalesce(r.tipo_cmdty, c.label_type) AS tipo_cmdty,
         coalesce(r.cmdty_um, c.label_unit) AS cmdty_um,
         r.cmdty_vl_rs_um,
         {_r2("r.cmdty_var_mes_perc")} AS cmdty_var_mes_perc,
         {RUN_DATE} AS dt_etl, r.obs,
         CASE WHEN r.has_new AND r.has_hist THEN 'replaced' WHEN r.has_new THEN 'inserted' ELSE 'kept' END AS action,
         CASE WHEN r.has_new AND r.has_hist THEN o.old_value END AS old_value
  FROM ranked r
  JOIN old_vals o ON o.series_id = r.series_id AND o.dt_cmdty IS NOT DISTINCT FROM r.dt_cmdty
  LEFT JOIN series_catalog c ON c.series_id = r.series_id
  WHERE r.rn = 1
),
refreshed AS (
  SELECT series_id, dt_cmdty, nome_cmdty, tipo_cmdty, cmdty_um, cmdty_vl_rs_um, cmdty_var_mes_perc, dt_etl, obs FROM changes
)"""
)


def _with(cte: str, select: str) -> str:
    return "WITH" + cte + "\n" + select


SHEET_HEADERS_SQL = _with(SHEET_HEADERS_CTE, "SELECT path, header, date_col, price_col, valid FROM headers")
SHEET_CLEAN_SQL = _with(SHEET_ROWS_CTE, "SELECT path, row_no, month, price_text, price, ok FROM sheet_clean")
SHEET_BAD_PRICES_SQL = _with(
    SHEET_ROWS_CTE, "SELECT path, row_no, commodity, month, price_text FROM sheet_clean WHERE NOT ok"
)
SHEET_DROPPED_ROWS_SQL = _with(
    SHEET_ROWS_CTE, "SELECT path, row_no, date_text, price_text FROM parsed WHERE month IS NULL"
)
SHEET_REPEATED_MONTHS_SQL = _with(
    SHEET_ROWS_CTE,
    """SELECT path, month, count(*) AS rows, min(row_no) AS first_row_no, max(row_no) AS last_row_no,
       first(price ORDER BY row_no) AS first_price, first(price ORDER BY row_no DESC) AS last_price
FROM sheet_clean GROUP BY path, month HAVING count(*) > 1""",
)
SHEET_LAYOUT_VARIANTS_SQL = _with(
    SHEET_HEADERS_CTE,
    """SELECT header, count(DISTINCT path) AS workbooks, any_value(valid) AS valid, min(path) AS example_path
FROM headers GROUP BY header""",
)
DUPLICATE_WORKBOOK_CONTENT_SQL = _with(
    SHEET_ROWS_CTE,
    """, content AS (
  SELECT path, list_sort(list({'m': month, 't': price_text})) AS c FROM sheet_clean GROUP BY path
), groups AS (SELECT c, count(*) AS group_size, min(path) AS group_path FROM content GROUP BY c HAVING count(*) > 1)
SELECT path, group_path, group_size FROM content JOIN groups USING (c)""",
)
SERIES_DATE_BOUNDS_SQL = _with(
    SERIES_CTE,
    """SELECT path, first_month, last_month, n_rows AS rows, months,
       CAST(date_diff('month', first_month, last_month) + 1 AS BIGINT) AS span_months,
       CAST(date_diff('month', first_month, last_month) + 1 - months AS BIGINT) AS missing_months
FROM bounds""",
)
SERIES_MONTH_CALENDAR_SQL = _with(SERIES_CTE, "SELECT path, month, row_no, price FROM calendar_rows")
PRICE_FORWARD_FILL_SQL = _with(SERIES_CTE, "SELECT path, month, row_no, kpi_month, price FROM carried")
NOMINAL_MONTHLY_CHANGE_SQL = _with(
    SERIES_CTE,
    f""", prevs AS (
  SELECT *, lag(price) OVER (PARTITION BY path ORDER BY month, row_no NULLS FIRST) AS prev FROM carried
)
SELECT path, kpi_month, row_no, price,
       {_r2("CASE WHEN price IS NULL OR prev IS NULL THEN NULL WHEN prev = 0 THEN CASE WHEN price > 0 THEN CAST('inf' AS DOUBLE) WHEN price < 0 THEN CAST('-inf' AS DOUBLE) END ELSE price / prev - 1 END")} AS change
FROM prevs""",
)
PRICE_GAP_REPORT_SQL = _with(
    SERIES_CTE,
    """, marked AS (
  SELECT path, own_price IS NULL AS unpriced,
         sum(CASE WHEN own_price IS NOT NULL THEN 1 ELSE 0 END) OVER (PARTITION BY path ORDER BY month, row_no NULLS FIRST
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM carried
), runs AS (
  SELECT path, run, sum(CASE WHEN unpriced THEN 1 ELSE 0 END) AS len FROM marked GROUP BY path, run
)
SELECT path,
       CAST(coalesce(sum(len) FILTER (WHERE run = 0), 0) AS BIGINT) AS leading,
       CAST(coalesce(sum(len) FILTER (WHERE run > 0), 0) AS BIGINT) AS filled,
       CAST(count(*) FILTER (WHERE run > 0 AND len > 0) AS BIGINT) AS runs,
       CAST(coalesce(max(len) FILTER (WHERE run > 0), 0) AS BIGINT) AS longest_run
FROM runs GROUP BY path""",
)

INDEX_RESPONSE_STATUS_SQL = _with(
    FEED_CTE,
    """SELECT response_id, index_code, fetched_at, status, outcome,
       CAST(CASE WHEN outcome IN ('ok', 'empty') THEN len(items) END AS INTEGER) AS records
FROM status""",
)
INDEX_FEED_RECORDS_SQL = _with(FEED_CTE, "SELECT response_id, index_code, fetched_at, position, month, rate FROM records")
LATEST_INDEX_FEED_SQL = _with(FEED_CTE, "SELECT response_id, index_code, fetched_at, position, month, rate FROM feed")
INDEX_RUNNING_SUM_SQL = _with(FEED_CTE, "SELECT index_code, position, month, rate, running FROM running")
ADJUSTMENT_FACTORS_SQL = _with(
    FEED_CTE,
    "SELECT index_code, response_id, has_anchor, anchor_rate, latest_month, latest_rate, factor FROM factor",
)
INDEX_MONTH_GAPS_SQL = _with(
    FEED_CTE,
    """, spans AS (SELECT index_code, min(month) AS lo, max(month) AS hi FROM feed WHERE month IS NOT NULL GROUP BY index_code)
SELECT s.index_code, CAST(g.m AS DATE) AS month
FROM spans s, generate_series(CAST(s.lo AS TIMESTAMP), CAST(s.hi AS TIMESTAMP), INTERVAL 1 MONTH) g(m)
WHERE NOT EXISTS (SELECT 1 FROM feed f WHERE f.index_code = s.index_code AND f.month = CAST(g.m AS DATE))""",
)
INDEX_REPEATED_MONTHS_SQL = _with(
    FEED_CTE,
    """SELECT index_code, month, count(*) AS records, first(rate ORDER BY position) AS first_rate,
       first(rate ORDER BY position DESC) AS last_rate
FROM feed WHERE month IS NOT NULL GROUP BY index_code, month HAVING count(*) > 1""",
)
FETCH_HEALTH_BY_INDEX_SQL = _with(
    FEED_CTE,
    """, per_code AS (
  SELECT index_code, count(*) AS fetches, count(*) FILTER (WHERE outcome IN ('ok', 'empty')) AS usable,
         max(fetched_at) FILTER (WHERE outcome IN ('ok', 'empty')) AS last_usable_at, max(fetched_at) AS last_fetch_at
  FROM status GROUP BY index_code
), codes AS (SELECT index_code FROM per_code UNION SELECT index_code FROM index_sources)
SELECT c.index_code, coalesce(p.fetches, 0) AS fetches, coalesce(p.usable, 0) AS usable,
       coalesce(p.fetches, 0) - coalesce(p.usable, 0) AS failed, p.last_usable_at, p.last_fetch_at,
       c.index_code IN (SELECT index_code FROM index_sources) AS listed
FROM codes c LEFT JOIN per_code p USING (index_code)""",
)

KPI_QUARANTINE_SQL = _with(
    KPI_CTE, "SELECT series_id, path, reason, bad_rows FROM series_status WHERE with_workbook AND reason IS NOT NULL"
)
INFLATION_ADJUST_SQL = _with(
    KPI_CTE, "SELECT series_id, position, row_no, month, price, rate, running, adjusted FROM adjusted"
)
KPI_NEW_ROWS_SQL = _with(
    KPI_CTE,
    "SELECT series_id, dt_cmdty, position, row_no, cmdty_vl_rs_um, cmdty_var_mes_perc FROM kept_new",
)
KPI_UPSERT_CHANGES_SQL = _with(KPI_CTE, "SELECT * FROM changes")
PRICE_KPI_REFRESH_SQL = _with(KPI_CTE, "SELECT * FROM refreshed")
KPI_TABLE_SHAPE_SQL = _with(KPI_CTE, "SELECT count(*) AS rows, CAST(9 AS INTEGER) AS columns FROM refreshed")

HISTORY_LOAD_SQL = """SELECT line_id, series_id, CAST(dt_cmdty AS DATE) AS dt_cmdty, nome_cmdty, tipo_cmdty, cmdty_um,
       cmdty_vl_rs_um, cmdty_var_mes_perc, dt_etl, obs FROM kpi_history"""
HISTORY_DEDUP_SQL = f"""SELECT line_id, series_id, dt_cmdty, nome_cmdty, tipo_cmdty, cmdty_um, cmdty_vl_rs_um,
       cmdty_var_mes_perc, dt_etl, obs FROM (
  SELECT *, row_number() OVER (PARTITION BY series_id, dt_cmdty ORDER BY line_id DESC) AS rn FROM ({HISTORY_LOAD_SQL})
) WHERE rn = 1"""
HISTORY_ORPHANS_SQL = """SELECT * FROM kpi_history h WHERE NOT EXISTS (SELECT 1 FROM series_catalog c WHERE c.series_id = h.series_id)"""
HISTORY_LABEL_FILL_SQL = f"""SELECT h.line_id, h.series_id, h.dt_cmdty, coalesce(h.nome_cmdty, c.label_name) AS nome_cmdty,
       coalesce(h.tipo_cmdty, c.label_type) AS tipo_cmdty, coalesce(h.cmdty_um, c.label_unit) AS cmdty_um,
       h.cmdty_vl_rs_um, h.cmdty_var_mes_perc, h.dt_etl, h.obs
FROM ({HISTORY_LOAD_SQL}) h LEFT JOIN series_catalog c USING (series_id)"""

# Reports over the refreshed table.
COMMODITY_MONTHLY_CHANGE_SQL = _with(
    KPI_CTE,
    """SELECT c.commodity, r.dt_cmdty, count(DISTINCT r.series_id) AS series, count(*) AS rows,
       CAST(sum(CASE WHEN NOT isinf(r.cmdty_var_mes_perc) AND NOT isnan(r.cmdty_var_mes_perc)
                     THEN CAST(round_even(r.cmdty_var_mes_perc * 100, 0) AS BIGINT) END) AS DOUBLE)
         / count(*) FILTER (WHERE NOT isinf(r.cmdty_var_mes_perc) AND NOT isnan(r.cmdty_var_mes_perc)) / 100 AS mean_change,
       count(*) FILTER (WHERE r.cmdty_var_mes_perc > 0) AS rising,
       count(*) FILTER (WHERE r.cmdty_var_mes_perc < 0) AS falling
FROM refreshed r JOIN series_catalog c USING (series_id)
WHERE r.dt_cmdty IS NOT NULL GROUP BY c.commodity, r.dt_cmdty""",
)
TOP_MONTHLY_MOVERS_SQL = _with(
    KPI_CTE,
    """SELECT dt_cmdty, CAST(rank AS INTEGER) AS rank, series_id, cmdty_vl_rs_um, cmdty_var_mes_perc FROM (
  SELECT *, row_number() OVER (PARTITION BY dt_cmdty ORDER BY abs(cmdty_var_mes_perc) DESC, series_id) AS rank
  FROM refreshed WHERE dt_cmdty IS NOT NULL AND cmdty_var_mes_perc IS NOT NULL
        AND NOT isinf(cmdty_var_mes_perc) AND NOT isnan(cmdty_var_mes_perc)
) WHERE rank <= 10""",
)
SERIES_LATEST_KPI_SQL = _with(
    KPI_CTE,
    """SELECT r.series_id, r.dt_cmdty, r.cmdty_vl_rs_um, r.cmdty_var_mes_perc, r.dt_etl, m.months
FROM refreshed r JOIN (SELECT series_id, max(dt_cmdty) AS last, count(*) AS months FROM refreshed
                       WHERE dt_cmdty IS NOT NULL GROUP BY series_id) m
  ON m.series_id = r.series_id AND r.dt_cmdty = m.last""",
)
INFINITE_CHANGES_SQL = _with(
    KPI_CTE,
    """SELECT r.series_id, r.dt_cmdty, c.commodity, r.cmdty_vl_rs_um, r.cmdty_var_mes_perc
FROM refreshed r LEFT JOIN series_catalog c USING (series_id) WHERE isinf(r.cmdty_var_mes_perc)""",
)
LARGE_MOVES_SQL = _with(
    KPI_CTE,
    """SELECT r.series_id, r.dt_cmdty, c.commodity, r.cmdty_var_mes_perc,
       CASE WHEN r.cmdty_var_mes_perc > 0 THEN 'up' ELSE 'down' END AS direction
FROM refreshed r LEFT JOIN series_catalog c USING (series_id)
WHERE NOT isinf(r.cmdty_var_mes_perc) AND NOT isnan(r.cmdty_var_mes_perc) AND abs(r.cmdty_var_mes_perc) >= 0.25""",
)
MARKET_COVERAGE_SQL = _with(
    KPI_CTE,
    """, pub AS (SELECT series_id, min(dt_cmdty) AS f, max(dt_cmdty) AS l FROM kept_new GROUP BY series_id)
SELECT c.commodity, count(*) AS series, count(DISTINCT c.market) AS markets,
       count(*) FILTER (WHERE s.with_workbook) AS with_workbook,
       count(*) FILTER (WHERE s.with_workbook AND s.reason IS NOT NULL) AS quarantined,
       count(*) FILTER (WHERE p.f IS NOT NULL) AS publishing, min(p.f) AS first_month, max(p.l) AS last_month
FROM series_catalog c LEFT JOIN series_status s USING (series_id) LEFT JOIN pub p USING (series_id)
GROUP BY c.commodity""",
)
REFRESH_IMPACT_BY_COMMODITY_SQL = _with(
    KPI_CTE,
    """SELECT c.commodity, count(*) FILTER (WHERE action = 'inserted') AS inserted,
       count(*) FILTER (WHERE action = 'replaced') AS replaced, count(*) FILTER (WHERE action = 'kept') AS kept,
       count(*) FILTER (WHERE action = 'replaced' AND x.cmdty_vl_rs_um IS DISTINCT FROM x.old_value) AS changed_value
FROM changes x LEFT JOIN series_catalog c USING (series_id) GROUP BY c.commodity""",
)
KPI_RESULT_CHECKS_SQL = _with(
    KPI_CTE,
    f"""SELECT 'duplicate_key' AS "check", CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) AS rows
FROM (SELECT count(*) AS n FROM refreshed GROUP BY series_id, dt_cmdty)
UNION ALL SELECT 'null_date', count(*) FILTER (WHERE dt_cmdty IS NULL) FROM refreshed
UNION ALL SELECT 'null_label', count(*) FILTER (WHERE nome_cmdty IS NULL OR tipo_cmdty IS NULL OR cmdty_um IS NULL) FROM refreshed
UNION ALL SELECT 'etl_not_run_date', count(*) FILTER (WHERE dt_etl IS DISTINCT FROM {RUN_DATE}) FROM refreshed
UNION ALL SELECT 'null_value', count(*) FILTER (WHERE cmdty_vl_rs_um IS NULL) FROM refreshed
UNION ALL SELECT 'infinite_change', count(*) FILTER (WHERE isinf(cmdty_var_mes_perc)) FROM refreshed""",
)

HISTORY_DUPLICATE_KEYS_SQL = f"""SELECT series_id, dt_cmdty, count(*) AS lines,
       count(DISTINCT (nome_cmdty, tipo_cmdty, cmdty_um, cmdty_vl_rs_um, cmdty_var_mes_perc, dt_etl, obs)) = 1 AS identical,
       max(line_id) AS kept_line_id, min(line_id) AS first_line_id
FROM ({HISTORY_LOAD_SQL}) GROUP BY series_id, dt_cmdty HAVING count(*) > 1"""

HISTORY_LABEL_CONFLICTS_SQL = f"""WITH h AS ({HISTORY_LOAD_SQL}),
stacked AS (
  SELECT series_id, 'nome_cmdty' AS label, nome_cmdty AS history_value FROM h
  UNION ALL SELECT series_id, 'tipo_cmdty', tipo_cmdty FROM h
  UNION ALL SELECT series_id, 'cmdty_um', cmdty_um FROM h
),
defaults AS (
  SELECT series_id, 'nome_cmdty' AS label, label_name AS catalog_value FROM series_catalog
  UNION ALL SELECT series_id, 'tipo_cmdty', label_type FROM series_catalog
  UNION ALL SELECT series_id, 'cmdty_um', label_unit FROM series_catalog
)
SELECT s.series_id, s.label, s.history_value, d.catalog_value, count(*) AS lines
FROM stacked s JOIN defaults d USING (series_id, label)
WHERE s.history_value IS NOT NULL AND s.history_value IS DISTINCT FROM d.catalog_value
GROUP BY s.series_id, s.label, s.history_value, d.catalog_value"""

WORKBOOK_CATALOG_MISMATCH_SQL = """SELECT 'no_workbook' AS kind, c.series_id, c.workbook_path AS path, c.commodity
FROM series_catalog c WHERE NOT EXISTS (SELECT 1 FROM sheet_rows r WHERE r.path = c.workbook_path)
UNION ALL
SELECT 'unregistered', CAST(NULL AS BIGINT), r.path, min(r.commodity)
FROM sheet_rows r WHERE NOT EXISTS (SELECT 1 FROM series_catalog c WHERE c.workbook_path = r.path)
GROUP BY r.path"""

CATALOG_CHECKS_SQL = _with(
    FEED_CTE,
    """, paths AS (SELECT DISTINCT path FROM sheet_rows),
sharing AS (SELECT workbook_path, count(*) AS n FROM series_catalog GROUP BY workbook_path),
flags AS (
  SELECT c.series_id,
         c.index_code IS NULL AS no_index_code,
         c.index_code IS NOT NULL AND c.index_code NOT IN (SELECT index_code FROM index_sources) AS unknown_index,
         c.index_code IN (SELECT index_code FROM index_sources) AND c.index_code NOT IN (SELECT index_code FROM chosen) AS no_usable_feed,
         c.workbook_path NOT IN (SELECT path FROM paths) AS no_workbook,
         c.label_name IS NULL OR c.label_type IS NULL OR c.label_unit IS NULL AS missing_label,
         s.n > 1 AS shared_path
  FROM series_catalog c JOIN sharing s USING (workbook_path)
)
SELECT series_id, 'no_index_code' AS "check" FROM flags WHERE no_index_code
UNION ALL SELECT series_id, 'unknown_index' FROM flags WHERE unknown_index
UNION ALL SELECT series_id, 'no_usable_feed' FROM flags WHERE no_usable_feed
UNION ALL SELECT series_id, 'no_workbook' FROM flags WHERE no_workbook
UNION ALL SELECT series_id, 'missing_label' FROM flags WHERE missing_label
UNION ALL SELECT series_id, 'shared_path' FROM flags WHERE shared_path""",
)

STALE_SERIES_SQL = _with(
    SERIES_CTE,
    """SELECT c.series_id, c.workbook_path AS path, c.commodity, b.last_month
FROM series_catalog c JOIN headers h ON h.path = c.workbook_path AND h.valid
LEFT JOIN bounds b ON b.path = c.workbook_path
WHERE b.last_month IS NULL OR b.last_month < DATE '2026-06-01'""",
)

FACTOR_HISTORY_SQL = _with(
    FEED_CTE,
    f""", usable AS (SELECT response_id, index_code, fetched_at FROM status WHERE outcome IN ('ok', 'empty')),
lm AS (SELECT response_id, max(month) AS latest_month FROM records GROUP BY response_id),
st AS (
  SELECT u.response_id, any_value(u.index_code) AS index_code, any_value(u.fetched_at) AS fetched_at,
         coalesce(bool_or(r.month = {ANCHOR}), false) AS has_anchor,
         first(r.rate ORDER BY r.position) FILTER (WHERE r.month = {ANCHOR}) AS anchor_rate,
         any_value(lm.latest_month) AS latest_month,
         first(r.rate ORDER BY r.position) FILTER (WHERE r.month = lm.latest_month) AS latest_rate
  FROM usable u LEFT JOIN records r USING (response_id) LEFT JOIN lm USING (response_id)
  GROUP BY u.response_id
)
SELECT response_id, index_code, fetched_at, has_anchor, anchor_rate, latest_month, latest_rate,
       1 + (anchor_rate - latest_rate) / 100 AS factor
FROM st""",
)

FEED_REVISIONS_SQL = _with(
    FEED_CTE,
    """, usable AS (
  SELECT response_id, index_code,
         lag(response_id) OVER (PARTITION BY index_code ORDER BY fetched_at, response_id) AS prev_response_id
  FROM status WHERE outcome IN ('ok', 'empty')
),
monthly AS (
  SELECT response_id, month, first(rate ORDER BY position) AS rate FROM records WHERE month IS NOT NULL
  GROUP BY response_id, month
)
SELECT u.index_code, n.month, u.prev_response_id, u.response_id, o.rate AS old_rate, n.rate AS new_rate
FROM usable u JOIN monthly n ON n.response_id = u.response_id
JOIN monthly o ON o.response_id = u.prev_response_id AND o.month = n.month
WHERE o.rate IS DISTINCT FROM n.rate""",
)

INDEX_AS_OF_SQL = _with(
    FEED_CTE,
    """, as_of AS (
  SELECT response_id FROM (
    SELECT response_id, row_number() OVER (PARTITION BY index_code ORDER BY fetched_at DESC, response_id DESC) AS rn
    FROM status WHERE outcome IN ('ok', 'empty') AND fetched_at <= TIMESTAMP '2026-07-01 00:00:00') WHERE rn = 1
)
SELECT r.response_id, r.index_code, r.fetched_at, r.position, r.month, r.rate FROM records r JOIN as_of USING (response_id)""",
)

# Jobs whose output is the refreshed table itself (written, restarted or streamed).
KPI_REFRESH_RERUN_SQL = PRICE_KPI_REFRESH_SQL
KPI_CSV_EXPORT_SQL = PRICE_KPI_REFRESH_SQL
STREAMING_KPI_REFRESH_SQL = PRICE_KPI_REFRESH_SQL
STREAMING_SHEET_INGEST_SQL = SHEET_CLEAN_SQL
STREAMING_FEED_LATEST_SQL = LATEST_INDEX_FEED_SQL
STREAMING_FETCH_HEALTH_SQL = FETCH_HEALTH_BY_INDEX_SQL
KPI_PARTITIONED_EXPORT_SQL = _with(
    KPI_CTE,
    """SELECT r.*, coalesce(c.commodity, '__unknown__') AS commodity
FROM refreshed r LEFT JOIN series_catalog c USING (series_id)""",
)
SINGLE_SERIES_KPI_SQL = _with(
    KPI_CTE,
    """SELECT dt_cmdty, nome_cmdty, tipo_cmdty, cmdty_um, cmdty_vl_rs_um, cmdty_var_mes_perc, dt_etl, obs
FROM refreshed WHERE series_id = (SELECT min(series_id) FROM series_status WHERE with_workbook AND reason IS NULL)""",
)

KPI_SERIES_GAPS_SQL = _with(
    KPI_CTE,
    """, m AS (
  SELECT DISTINCT series_id, CAST(date_trunc('month', dt_cmdty) AS DATE) AS month FROM refreshed WHERE dt_cmdty IS NOT NULL
), spans AS (SELECT series_id, min(month) AS lo, max(month) AS hi FROM m GROUP BY series_id)
SELECT s.series_id, CAST(g.x AS DATE) AS month
FROM spans s, generate_series(CAST(s.lo AS TIMESTAMP), CAST(s.hi AS TIMESTAMP), INTERVAL 1 MONTH) g(x)
WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.series_id = s.series_id AND m.month = CAST(g.x AS DATE))""",
)

_ALL_FETCHES_CTE = FEED_CTE.replace(
    "FROM index_responses", "FROM (SELECT * FROM index_archive UNION ALL BY NAME SELECT * FROM index_responses)"
)
INDEX_ANCHOR_COVERAGE_SQL = _with(
    _ALL_FETCHES_CTE,
    f""", usable AS (
  SELECT s.index_code, s.fetched_at, s.response_id,
         EXISTS (SELECT 1 FROM records r WHERE r.response_id = s.response_id AND r.month = {ANCHOR}) AS carries
  FROM status s WHERE outcome IN ('ok', 'empty')
), ordered AS (
  SELECT *, row_number() OVER (PARTITION BY index_code ORDER BY fetched_at, response_id) AS k FROM usable
), last_carrying AS (SELECT index_code, max(k) AS k FROM ordered WHERE carries GROUP BY index_code)
SELECT c.index_code, count(o.k) AS usable,
       coalesce(list(o.response_id ORDER BY o.k) FILTER (WHERE o.carries), []) AS carrying,
       min(o.fetched_at) FILTER (WHERE o.carries) AS first_carried_at,
       max(o.fetched_at) FILTER (WHERE o.carries) AS last_carried_at,
       max(o.fetched_at) FILTER (WHERE o.k = l.k + 1) AS stopped_at
FROM (SELECT DISTINCT index_code FROM status) c LEFT JOIN ordered o USING (index_code) LEFT JOIN last_carrying l USING (index_code)
GROUP BY c.index_code""",
)
INDEX_RATE_HISTORY_SQL = _with(
    _ALL_FETCHES_CTE,
    """, spoken AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY response_id, month ORDER BY position) AS n FROM records WHERE month IS NOT NULL) WHERE n = 1
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY index_code, month ORDER BY fetched_at DESC, response_id DESC) AS newest,
         row_number() OVER (PARTITION BY index_code, month ORDER BY fetched_at, response_id) AS oldest,
         count(*) OVER (PARTITION BY index_code, month) AS fetches
  FROM spoken
), current_fetch AS (
  SELECT index_code, first(response_id ORDER BY fetched_at DESC, response_id DESC) AS response_id
  FROM status WHERE outcome IN ('ok', 'empty') AND response_id IN (SELECT response_id FROM index_responses) GROUP BY index_code
)
SELECT n.index_code, n.month, n.rate, n.response_id, n.fetched_at, o.rate AS first_rate, n.fetches,
       EXISTS (SELECT 1 FROM records r JOIN current_fetch c USING (response_id) WHERE r.index_code = n.index_code AND r.month = n.month) AS served
FROM ranked n JOIN ranked o ON o.index_code = n.index_code AND o.month = n.month AND o.oldest = 1 WHERE n.newest = 1""",
)
KPI_VALUE_DRIFT_SQL = _with(
    KPI_CTE,
    """, compared AS (
  SELECT series_id, dt_cmdty, old_value, cmdty_vl_rs_um AS new_value, cmdty_vl_rs_um - old_value AS change
  FROM changes WHERE action = 'replaced' AND old_value IS NOT NULL AND isfinite(old_value)
)
SELECT series_id, count(*) AS compared, count(*) FILTER (WHERE change <> 0) AS changed,
       first(dt_cmdty ORDER BY abs(change) DESC, dt_cmdty) AS dt_cmdty, first(old_value ORDER BY abs(change) DESC, dt_cmdty) AS old_value,
       first(new_value ORDER BY abs(change) DESC, dt_cmdty) AS new_value, first(change ORDER BY abs(change) DESC, dt_cmdty) AS change
FROM compared GROUP BY series_id""",
)
KPI_REFRESH_ACCUMULATED_SQL = _with(
    KPI_CTE.replace(
        "factor AS (SELECT *, 1 + (anchor_rate - latest_rate) / 100 AS factor FROM factors)",
        f"""factor AS (
  SELECT f.*, 1 + ((SELECT first(running ORDER BY position) FROM running r WHERE r.index_code = f.index_code AND r.month = {ANCHOR})
                 - (SELECT first(running ORDER BY position) FROM running r WHERE r.index_code = f.index_code AND r.month = f.latest_month)) / 100 AS factor
  FROM factors f
)""",
    ),
    "SELECT * FROM refreshed",
)
