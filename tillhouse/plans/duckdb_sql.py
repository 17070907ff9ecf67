"""Independent SQL formulations of the jobs' results, for DuckDB.

Each constant computes one job's rows over the source tables registered as
views under their own names.  They are written separately from the Spark
code (ranking windows instead of aggregates, range joins instead of expanded
day tables, and so on) so that the tests comparing the two catch mistakes
that a shared formulation would repeat.  Shared steps are common table
expressions composed below.
"""

from __future__ import annotations

# Trim of spaces, tabs and no-break spaces at both ends, in RE2 syntax.
_TRIM = r"regexp_replace({x}, '^[ \t\x{{00A0}}]+|[ \t\x{{00A0}}]+$', '', 'g')"


def _trim(x: str) -> str:
    return _TRIM.format(x=x)


def _digits(x: str) -> str:
    t = _trim(x)
    return f"CASE WHEN regexp_full_match({t}, '[0-9]+') THEN TRY_CAST({t} AS BIGINT) END"


def _iso(x: str) -> str:
    t = _trim(x)
    return f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({t} AS DATE) END"


def _dec(x: str) -> str:
    t = _trim(x)
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
            f"THEN TRY_CAST({t} AS DECIMAL(6,2)) END")


def _code(x: str) -> str:
    t = f"lower({_trim(x)})"
    return f"CASE WHEN {t} <> '' THEN {t} END"


def _vkey(id_col: str, d: str) -> str:
    return f"CAST({id_col} * 100000000 + year({d}) * 10000 + month({d}) * 100 + day({d}) AS BIGINT)"


def _history(log: str, id_col: str, tracked: list[str], untracked: list[str], prefix: str) -> str:
    """CTEs <prefix>_day, <prefix>_ver: versions of a full-state change log."""
    lags = ", ".join(f"lag({c}) OVER w AS prev_{c}" for c in tracked)
    changed = " OR ".join(f"{c} IS DISTINCT FROM prev_{c}" for c in tracked)
    latest = ", ".join(f"arg_max_null({c}, (effective_date, change_seq)) AS {c}" for c in untracked)
    tcols = ", ".join(tracked)
    ucols = ", ".join(f"u.{c}" for c in untracked)
    latest_cte = (f"{prefix}_latest AS (SELECT {id_col}, {latest} FROM (SELECT DISTINCT * FROM {log}) GROUP BY {id_col}),"
                  if untracked else "")
    join = f"JOIN {prefix}_latest u USING ({id_col})" if untracked else ""
    sel_u = f", {ucols}" if untracked else ""
    return f"""
{prefix}_day AS (
  SELECT * FROM (SELECT DISTINCT * FROM {log})
  QUALIFY row_number() OVER (PARTITION BY {id_col}, effective_date ORDER BY change_seq DESC) = 1),
{prefix}_start AS (
  SELECT {id_col}, effective_date, {tcols}, lag(effective_date) OVER w AS prev_day, {lags}
  FROM {prefix}_day WINDOW w AS (PARTITION BY {id_col} ORDER BY effective_date)),
{latest_cte}
{prefix}_ver AS (
  SELECT s.{id_col}, CAST(row_number() OVER (PARTITION BY s.{id_col} ORDER BY s.effective_date) AS INTEGER) AS version_no,
         s.effective_date AS valid_from,
         lead(s.effective_date) OVER (PARTITION BY s.{id_col} ORDER BY s.effective_date) AS valid_to,
         {", ".join("s." + c for c in tracked)}{sel_u}
  FROM {prefix}_start s {join}
  WHERE s.prev_day IS NULL OR {changed})"""


PRODUCT_VERSIONS = _history("product_changes", "product_id", ["brand", "product_name"],
                            ["barcode", "department_id", "department_name", "list_price"], "pv")
VENDOR_VERSIONS = _history("vendor_changes", "vendor_id", ["vendor_name", "state_code", "is_certified"],
                           ["contact_email"], "vv")
STAFF_VERSIONS = _history("staff_changes", "employee_id", ["marital_status"],
                          ["employee_name", "home_store_id", "hire_date"], "sv")
DEVICE_VERSIONS = _history("device_changes", "channel_id", ["device_serial"], ["store_id", "device_model"], "dv")

SALES_FACT = PRODUCT_VERSIONS + """,
bc AS (SELECT barcode, min(product_id) AS product_id FROM product_changes GROUP BY barcode),
sl AS (
  SELECT s.*, CAST(s.scan_ts AS DATE) AS sale_date,
         CAST(hour(s.scan_ts) * 60 + minute(s.scan_ts) AS INTEGER) AS minute_of_day,
         COALESCE(bc.product_id, -1) AS product_id
  FROM (SELECT DISTINCT * FROM pos_scans) s LEFT JOIN bc USING (barcode)),
sl_promo AS (
  SELECT sl.transaction_id, sl.line_no, p.promotion_id
  FROM sl JOIN promotions p ON p.product_id = sl.product_id AND p.start_date <= sl.sale_date AND sl.sale_date < p.end_date
  QUALIFY row_number() OVER (PARTITION BY sl.transaction_id, sl.line_no ORDER BY p.start_date DESC, p.promotion_id DESC) = 1),
sales AS (
  SELECT sl.transaction_id, sl.line_no, sl.sale_date, sl.minute_of_day, sl.store_id, sl.channel_id, sl.employee_id,
         sl.product_id,
         COALESCE(""" + _vkey("v.product_id", "v.valid_from") + """, -1) AS product_version_key,
         COALESCE(pr.promotion_id, -2) AS promotion_id, sl.quantity, sl.gross_amount,
         CAST(sl.gross_amount - CAST(round(sl.gross_amount * (1 - sl.discount_rate), 2) AS DECIMAL(18,2)) AS DECIMAL(18,2)) AS discount_amount,
         CAST(round(sl.gross_amount * (1 - sl.discount_rate), 2) AS DECIMAL(18,2)) AS net_amount,
         sl.scan_ts, sl.exported_at, sl.barcode
  FROM sl
  LEFT JOIN pv_ver v ON v.product_id = sl.product_id AND v.valid_from <= sl.sale_date
                     AND (v.valid_to IS NULL OR sl.sale_date < v.valid_to)
  LEFT JOIN sl_promo pr USING (transaction_id, line_no))"""

PURCHASE_FACT = VENDOR_VERSIONS + """,
pl AS (SELECT DISTINCT * FROM purchase_lines),
purchases AS (
  SELECT pl.order_id, pl.line_no, pl.store_id, pl.vendor_id,
         COALESCE(""" + _vkey("v.vendor_id", "v.valid_from") + """, -1) AS vendor_version_key,
         pl.product_id, pl.order_date, pl.delivery_date,
         CAST(pl.delivery_date - pl.order_date AS INTEGER) AS lead_days,
         CASE WHEN pl.delivery_date IS NULL THEN 'open'
              WHEN pl.delivery_date < pl.order_date THEN 'invalid' ELSE 'delivered' END AS delivery_status,
         pl.quantity, pl.cost_amount
  FROM pl LEFT JOIN vv_ver v ON v.vendor_id = pl.vendor_id AND v.valid_from <= pl.order_date
                           AND (v.valid_to IS NULL OR pl.order_date < v.valid_to))"""

HOME = """
home AS (SELECT employee_id, arg_max_null(home_store_id, (effective_date, change_seq)) AS home_store_id
         FROM staff_changes GROUP BY employee_id)"""

OVERTIME_FACT = HOME + """,
ot_rows AS (SELECT DISTINCT * FROM overtime_rows),
overtime AS (
  SELECT o.employee_id, o.work_date, h.home_store_id, sum(o.hours) AS hours, count(*) AS entries
  FROM ot_rows o JOIN home h USING (employee_id)
  WHERE o.work_date IS NOT NULL AND o.hours IS NOT NULL AND o.hours > 0 AND o.hours <= 24
  GROUP BY o.employee_id, o.work_date, h.home_store_id)"""


def _hr_classes(table: str, date_field: str, keep_last: bool, extra: dict[str, str], checks: list[tuple[str, str]],
                prefix: str) -> str:
    order = "DESC" if keep_last else "ASC"
    extras = ", ".join(f"{expr} AS {name}" for name, expr in extra.items())
    check_case = " ".join(f"WHEN {cond} THEN '{name}'" for name, cond in checks)
    return f"""
{prefix}_lines AS (
  SELECT *, employee_id AS raw_employee_id, {date_field} AS raw_date,
         {_digits('employee_id')} AS emp, {_iso(date_field)} AS d, {extras}
  FROM (SELECT DISTINCT * FROM {table})),
{prefix}_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY emp, d ORDER BY source_file {order}, line_no {order}) AS rk,
         count(*) OVER (PARTITION BY emp, d) AS entries
  FROM {prefix}_lines WHERE emp IS NOT NULL AND d IS NOT NULL),
{prefix}_known AS (SELECT DISTINCT employee_id AS emp, true AS known FROM staff_changes),
{prefix}_class AS (
  SELECT r.*, CASE WHEN rk > 1 THEN 'duplicate'
                   WHEN (CASE {check_case} END) IS NOT NULL THEN 'anomaly' ELSE 'loaded' END AS reason,
         CASE WHEN rk = 1 THEN (CASE {check_case} END) END AS detail
  FROM {prefix}_ranked r LEFT JOIN {prefix}_known k USING (emp)
  UNION ALL BY NAME
  SELECT l.*, NULL AS rk, NULL AS entries, NULL AS known, 'bad_key' AS reason,
         CASE WHEN emp IS NULL THEN 'employee_id' ELSE '{date_field}' END AS detail
  FROM {prefix}_lines l WHERE emp IS NULL OR d IS NULL)"""


ABSENCE_CLASSES = _hr_classes(
    "absence_rows", "absence_date", False,
    {"h": _dec("hours"), "cat": _code("category")},
    [("unknown_employee", "k.known IS NULL"), ("hours", "r.h IS NULL OR r.h <= 0 OR r.h > 24"),
     ("category", "r.cat IS NULL")], "ab")
MISCONDUCT_CLASSES = _hr_classes(
    "misconduct_rows", "incident_date", True,
    {"mtype": _code("misconduct_type"), "dec": _code("decision")},
    [("unknown_employee", "k.known IS NULL"), ("misconduct_type", "r.mtype IS NULL")], "mc")

ABSENCE_FACT = ABSENCE_CLASSES + "," + HOME + """,
absence AS (
  SELECT c.emp AS employee_id, c.d AS absence_date, c.h AS hours, c.cat AS category, h.home_store_id,
         c.source_file, c.line_no
  FROM ab_class c LEFT JOIN home h ON h.employee_id = c.emp WHERE c.reason = 'loaded')"""

MISCONDUCT_FACT = MISCONDUCT_CLASSES + "," + HOME + """,
misconduct AS (
  SELECT c.emp AS employee_id, c.d AS incident_date, c.mtype AS misconduct_type, c.dec AS decision, c.notes,
         h.home_store_id, c.source_file, c.line_no
  FROM mc_class c LEFT JOIN home h ON h.employee_id = c.emp WHERE c.reason = 'loaded')"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(p.strip().rstrip(",") for p in parts) + "\n"


LOAD_POS_SCANS = _with(SALES_FACT) + """
SELECT transaction_id, line_no, sale_date, minute_of_day, store_id, channel_id, employee_id, product_id,
       product_version_key, promotion_id, quantity, gross_amount, discount_amount, net_amount FROM sales"""

SALES_DAILY_BY_STORE = _with(SALES_FACT) + """
SELECT sale_date, store_id, product_id, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(gross_amount) AS DECIMAL(28,2)) AS gross_sales, CAST(sum(net_amount) AS DECIMAL(28,2)) AS net_sales,
       count(DISTINCT transaction_id) AS transactions, count(*) AS lines
FROM sales GROUP BY ALL"""

BARCODE_LOOKUP = """
WITH bc AS (SELECT barcode, min(product_id) AS product_id FROM product_changes GROUP BY barcode)
SELECT s.barcode, COALESCE(bc.product_id, -1) AS product_id, count(*) AS lines
FROM (SELECT DISTINCT transaction_id, line_no, barcode FROM pos_scans) s LEFT JOIN bc USING (barcode)
GROUP BY ALL"""

SCAN_PRODUCT_AS_OF = _with(SALES_FACT) + """
SELECT s.transaction_id, s.line_no, s.product_id, s.product_version_key, v.brand, v.product_name
FROM sales s LEFT JOIN pv_ver v ON s.product_version_key = """ + _vkey("v.product_id", "v.valid_from")

SCAN_PROMOTION_MATCH = """
WITH bc AS (SELECT barcode, min(product_id) AS product_id FROM product_changes GROUP BY barcode),
days AS (SELECT DISTINCT bc.product_id, CAST(s.scan_ts AS DATE) AS sale_date FROM pos_scans s JOIN bc USING (barcode)),
cov AS (
  SELECT d.product_id, d.sale_date, p.promotion_id, p.promotion_type,
         count(*) OVER (PARTITION BY d.product_id, d.sale_date) AS covering,
         row_number() OVER (PARTITION BY d.product_id, d.sale_date ORDER BY p.start_date DESC, p.promotion_id DESC) AS rk
  FROM days d JOIN promotions p ON p.product_id = d.product_id AND p.start_date <= d.sale_date AND d.sale_date < p.end_date)
SELECT d.product_id, d.sale_date, COALESCE(c.covering, 0) AS covering, COALESCE(c.promotion_id, -2) AS promotion_id,
       COALESCE(c.promotion_type, 'none') AS promotion_type
FROM days d LEFT JOIN (SELECT * FROM cov WHERE rk = 1) c USING (product_id, sale_date)"""

PROMOTION_OVERLAP_REPORT = """
SELECT a.product_id, a.promotion_id AS promotion_a, b.promotion_id AS promotion_b,
       greatest(a.start_date, b.start_date) AS overlap_start, least(a.end_date, b.end_date) AS overlap_end,
       CAST(least(a.end_date, b.end_date) - greatest(a.start_date, b.start_date) AS INTEGER) AS overlap_days
FROM promotions a JOIN promotions b ON a.product_id = b.product_id AND a.promotion_id < b.promotion_id
WHERE greatest(a.start_date, b.start_date) < least(a.end_date, b.end_date)"""


def _dim(versions: str, prefix: str, key: str, id_col: str, cols: list[str], unknown: dict[str, str]) -> str:
    sel = ", ".join(cols)
    unk = ", ".join(unknown.get(c, "NULL") + f" AS {c}" for c in cols)
    return _with(versions) + f"""
SELECT {_vkey(id_col, 'valid_from')} AS {key}, {id_col}, version_no, valid_from, valid_to, valid_to IS NULL AS is_current,
       {sel}
FROM {prefix}_ver
UNION ALL
SELECT -1, -1, 0, NULL, NULL, true, {unk}"""


BUILD_PRODUCT_HISTORY = _dim(PRODUCT_VERSIONS, "pv", "product_version_key", "product_id",
                             ["brand", "product_name", "barcode", "department_id", "department_name", "list_price"],
                             {"product_name": "'Unknown'"})
BUILD_VENDOR_HISTORY = _dim(VENDOR_VERSIONS, "vv", "vendor_version_key", "vendor_id",
                            ["vendor_name", "state_code", "is_certified", "contact_email"],
                            {"vendor_name": "'Unknown'"})
BUILD_STAFF_HISTORY = _dim(STAFF_VERSIONS, "sv", "staff_version_key", "employee_id",
                           ["marital_status", "employee_name", "home_store_id", "hire_date"],
                           {"employee_name": "'Unknown'"})
BUILD_DEVICE_HISTORY = _dim(DEVICE_VERSIONS, "dv", "channel_version_key", "channel_id",
                            ["device_serial", "store_id", "device_model"], {})

BUILD_STORE_DIM = """
SELECT DISTINCT * FROM stores
UNION ALL SELECT -1, 'Unknown', NULL, NULL, NULL, NULL, NULL"""

BUILD_PROMOTION_DIM = """
SELECT promotion_id, promotion_code, product_id, promotion_type, start_date, end_date,
       CAST(end_date - start_date AS INTEGER) AS days, discount_rate FROM promotions
UNION ALL SELECT -2, NULL, NULL, 'none', NULL, NULL, NULL, NULL"""

BUILD_DATE_DIM = """
WITH d AS (
  SELECT CAST(scan_ts AS DATE) AS d FROM pos_scans UNION ALL SELECT order_date FROM purchase_lines
  UNION ALL SELECT delivery_date FROM purchase_lines UNION ALL SELECT work_date FROM overtime_rows),
r AS (SELECT make_date(year(min(d)), 1, 1) AS lo, make_date(year(max(d)), 12, 31) AS hi FROM d),
cal AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS calendar_date FROM r)
SELECT calendar_date, CAST(strftime(calendar_date, '%Y%m%d') AS INTEGER) AS date_key,
       CAST(year(calendar_date) AS INTEGER) AS year, CAST(quarter(calendar_date) AS INTEGER) AS quarter,
       CAST(month(calendar_date) AS INTEGER) AS month, CAST(day(calendar_date) AS INTEGER) AS day,
       CAST(isoyear(calendar_date) AS INTEGER) AS iso_year, CAST(weekofyear(calendar_date) AS INTEGER) AS iso_week,
       CAST(isodow(calendar_date) AS INTEGER) AS iso_weekday, CAST(date_trunc('month', calendar_date) AS DATE) AS month_start,
       isodow(calendar_date) >= 6 AS is_weekend
FROM cal"""

LOAD_PURCHASE_LINES = _with(PURCHASE_FACT) + "SELECT * FROM purchases"

LOAD_OVERTIME = _with(OVERTIME_FACT) + "SELECT * FROM overtime"

LOAD_ABSENCE = _with(ABSENCE_FACT) + "SELECT * FROM absence"

LOAD_MISCONDUCT = _with(MISCONDUCT_FACT) + "SELECT * FROM misconduct"

ABSENCE_QUARANTINE = _with(ABSENCE_CLASSES) + """
SELECT source_file, line_no, reason, detail, raw_employee_id AS employee_id, raw_date AS absence_date, hours, category
FROM ab_class WHERE reason <> 'loaded'"""

MISCONDUCT_QUARANTINE = _with(MISCONDUCT_CLASSES) + """
SELECT source_file, line_no, reason, detail, raw_employee_id AS employee_id, raw_date AS incident_date,
       misconduct_type, decision
FROM mc_class WHERE reason <> 'loaded'"""

ABSENCE_FIRST_ENTRY = _with(ABSENCE_CLASSES) + """
SELECT emp AS employee_id, d AS absence_date, source_file, line_no, h AS hours, cat AS category, entries
FROM ab_ranked WHERE rk = 1"""

MISCONDUCT_LAST_ENTRY = _with(MISCONDUCT_CLASSES) + """
SELECT emp AS employee_id, d AS incident_date, source_file, line_no, mtype AS misconduct_type, dec AS decision, entries
FROM mc_ranked WHERE rk = 1"""

HR_LOAD_AUDIT = _with(ABSENCE_CLASSES, MISCONDUCT_CLASSES) + """
SELECT 'absence' AS source, count(*) AS lines_read, count(*) FILTER (reason = 'loaded') AS loaded,
       count(*) FILTER (reason = 'bad_key') AS bad_key, count(*) FILTER (reason = 'duplicate') AS duplicate,
       count(*) FILTER (reason = 'anomaly') AS anomaly FROM ab_class
UNION ALL
SELECT 'misconduct', count(*), count(*) FILTER (reason = 'loaded'), count(*) FILTER (reason = 'bad_key'),
       count(*) FILTER (reason = 'duplicate'), count(*) FILTER (reason = 'anomaly') FROM mc_class"""

PURCHASE_TOP_PRODUCTS = _with(PURCHASE_FACT) + """
SELECT vendor_id, store_id, CAST(rank_no AS INTEGER) AS rank_no, product_id, units_ordered, order_lines FROM (
  SELECT vendor_id, store_id, product_id, CAST(COALESCE(sum(quantity), 0) AS BIGINT) AS units_ordered,
         count(*) AS order_lines,
         row_number() OVER (PARTITION BY vendor_id, store_id ORDER BY COALESCE(sum(quantity), 0) DESC, product_id) AS rank_no
  FROM purchases GROUP BY vendor_id, store_id, product_id)
WHERE rank_no <= 3"""

VENDOR_EFFICIENCY = _with(PURCHASE_FACT) + """,
st AS (
  SELECT vendor_id, count(*) AS lines, count(*) FILTER (delivery_status = 'open') AS open_lines,
         count(*) FILTER (delivery_status = 'invalid') AS invalid_lines,
         count(*) FILTER (delivery_status = 'delivered') AS delivered_lines,
         avg(lead_days) FILTER (delivery_status = 'delivered') AS mean_lead,
         quantile_cont(lead_days, 0.5) FILTER (delivery_status = 'delivered') AS median_lead,
         quantile_cont(lead_days, 0.9) FILTER (delivery_status = 'delivered') AS p90_lead,
         CAST(max(lead_days) FILTER (delivery_status = 'delivered') AS INTEGER) AS max_lead
  FROM purchases GROUP BY vendor_id)
SELECT *, CAST(dense_rank() OVER (ORDER BY mean_lead ASC NULLS LAST) AS INTEGER) AS efficiency_rank FROM st"""

SALES_TOP_BY_DAY_PART = _with(SALES_FACT) + """
SELECT day_part, CAST(rank_no AS INTEGER) AS rank_no, product_id, units FROM (
  SELECT day_part, product_id, CAST(sum(quantity) AS BIGINT) AS units,
         row_number() OVER (PARTITION BY day_part ORDER BY sum(quantity) DESC, product_id) AS rank_no
  FROM (SELECT *, CASE WHEN minute_of_day < 360 THEN 'night' WHEN minute_of_day < 720 THEN 'morning'
                       WHEN minute_of_day < 1080 THEN 'afternoon' ELSE 'evening' END AS day_part
        FROM sales WHERE product_id <> -1)
  GROUP BY day_part, product_id)
WHERE rank_no <= 3"""

SALES_ROLLUP_GEOGRAPHY = _with(SALES_FACT) + """
SELECT st.state_code, s.store_id, CAST(grouping(st.state_code) + grouping(s.store_id) AS INTEGER) AS rollup_level,
       CAST(sum(s.quantity) AS BIGINT) AS units, CAST(sum(s.net_amount) AS DECIMAL(28,2)) AS net_sales,
       count(DISTINCT s.transaction_id) AS transactions
FROM sales s LEFT JOIN stores st USING (store_id)
GROUP BY ROLLUP (st.state_code, s.store_id)"""

_DEPT = """
dept AS (SELECT product_id, arg_max_null(department_id, (effective_date, change_seq)) AS department_id
         FROM product_changes GROUP BY product_id)"""

SALES_ROLLUP_PRODUCT = _with(SALES_FACT, _DEPT) + """
SELECT d.department_id, s.product_id, CAST(grouping(d.department_id) + grouping(s.product_id) AS INTEGER) AS rollup_level,
       CAST(sum(s.quantity) AS BIGINT) AS units, CAST(sum(s.net_amount) AS DECIMAL(28,2)) AS net_sales,
       CAST(sum(s.discount_amount) AS DECIMAL(28,2)) AS discount
FROM sales s LEFT JOIN dept d USING (product_id)
GROUP BY ROLLUP (d.department_id, s.product_id)"""

SALES_ROLLUP_CALENDAR = _with(SALES_FACT) + """
SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month,
       CAST(grouping(year(sale_date)) + grouping(month(sale_date)) AS INTEGER) AS rollup_level,
       CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(net_amount) AS DECIMAL(28,2)) AS net_sales,
       count(DISTINCT transaction_id) AS transactions
FROM sales GROUP BY ROLLUP (year(sale_date), month(sale_date))"""

SALES_CUBE_DEPARTMENT_PROMOTION_YEAR = _with(SALES_FACT, _DEPT) + """,
x AS (SELECT d.department_id, COALESCE(p.promotion_type, 'none') AS promotion_type,
             CAST(year(s.sale_date) AS INTEGER) AS year, s.quantity, s.net_amount, s.discount_amount
      FROM sales s LEFT JOIN dept d USING (product_id) LEFT JOIN promotions p USING (promotion_id))
SELECT department_id, promotion_type, year,
       CAST(4 * grouping(department_id) + 2 * grouping(promotion_type) + grouping(year) AS INTEGER) AS grouping_level,
       CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(net_amount) AS DECIMAL(28,2)) AS net_sales,
       CAST(sum(discount_amount) AS DECIMAL(28,2)) AS discount
FROM x GROUP BY CUBE (department_id, promotion_type, year)"""

CASHIER_MONTHLY_SALES = _with(SALES_FACT) + """
SELECT employee_id, CAST(date_trunc('month', sale_date) AS DATE) AS sale_month, count(DISTINCT transaction_id) AS transactions,
       count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(net_amount) AS DECIMAL(28,2)) AS net_sales,
       count(DISTINCT store_id) AS stores
FROM sales WHERE employee_id IS NOT NULL GROUP BY ALL"""

LATE_SCAN_REPORT = """
WITH s AS (SELECT DISTINCT transaction_id, line_no, store_id, scan_ts, exported_at FROM pos_scans)
SELECT store_id, CAST(date_trunc('month', CAST(scan_ts AS DATE)) AS DATE) AS sale_month, count(*) AS lines,
       count(*) FILTER (exported_at - scan_ts > INTERVAL 24 HOUR) AS late_lines,
       count(*) FILTER (exported_at - scan_ts > INTERVAL 24 HOUR) / count(*) AS late_share,
       max(epoch_us(exported_at) - epoch_us(scan_ts)) / 3600000000.0 AS max_delay_hours
FROM s GROUP BY ALL"""

ORPHAN_KEYS_REPORT = """
WITH s AS (SELECT DISTINCT transaction_id, line_no, barcode, employee_id, channel_id FROM pos_scans),
p AS (SELECT DISTINCT order_id, line_no, vendor_id, product_id FROM purchase_lines),
o AS (SELECT DISTINCT workbook, sheet, row_no, employee_id FROM overtime_rows)
SELECT 'pos_scans' AS source, 'barcode' AS key_kind, barcode AS key_value, count(*) AS lines FROM s
  WHERE barcode NOT IN (SELECT barcode FROM product_changes) GROUP BY ALL
UNION ALL SELECT 'pos_scans', 'employee_id', CAST(employee_id AS VARCHAR), count(*) FROM s
  WHERE employee_id IS NOT NULL AND employee_id NOT IN (SELECT employee_id FROM staff_changes) GROUP BY ALL
UNION ALL SELECT 'pos_scans', 'channel_id', CAST(channel_id AS VARCHAR), count(*) FROM s
  WHERE channel_id NOT IN (SELECT channel_id FROM device_changes) GROUP BY ALL
UNION ALL SELECT 'purchase_lines', 'vendor_id', CAST(vendor_id AS VARCHAR), count(*) FROM p
  WHERE vendor_id NOT IN (SELECT vendor_id FROM vendor_changes) GROUP BY ALL
UNION ALL SELECT 'purchase_lines', 'product_id', CAST(product_id AS VARCHAR), count(*) FROM p
  WHERE product_id NOT IN (SELECT product_id FROM product_changes) GROUP BY ALL
UNION ALL SELECT 'overtime_rows', 'employee_id', CAST(employee_id AS VARCHAR), count(*) FROM o
  WHERE employee_id IS NOT NULL AND employee_id NOT IN (SELECT employee_id FROM staff_changes) GROUP BY ALL"""

MISCONDUCT_ANALYSIS = _with(MISCONDUCT_FACT) + """
SELECT CAST(date_trunc('month', incident_date) AS DATE) AS month, home_store_id, misconduct_type, decision,
       count(*) AS incidents, count(DISTINCT employee_id) AS employees
FROM misconduct GROUP BY ALL"""

MISCONDUCT_RECURRENCE = _with(MISCONDUCT_FACT) + """
SELECT employee_id, count(*) AS incidents, min(incident_date) AS first_date, max(incident_date) AS latest_date,
       (max(incident_date) - min(incident_date)) / (count(*) - 1) AS mean_days_between,
       count(DISTINCT misconduct_type) AS types, arg_max_null(decision, incident_date) AS last_decision
FROM misconduct GROUP BY employee_id HAVING count(*) >= 2"""

ABSENCE_SPELLS = _with(ABSENCE_FACT) + """
SELECT employee_id, min(absence_date) AS spell_start, max(absence_date) AS spell_end, CAST(count(*) AS INTEGER) AS days,
       CAST(sum(hours) AS DECIMAL(28,2)) AS hours
FROM (SELECT *, sum(CASE WHEN prev = absence_date - 1 THEN 0 ELSE 1 END) OVER (PARTITION BY employee_id ORDER BY absence_date) AS spell
      FROM (SELECT *, lag(absence_date) OVER (PARTITION BY employee_id ORDER BY absence_date) AS prev FROM absence))
GROUP BY employee_id, spell"""

BOUGHT_VS_SOLD_MONTHLY = _with(SALES_FACT, PURCHASE_FACT) + """,
b AS (SELECT product_id, CAST(date_trunc('month', order_date) AS DATE) AS month, CAST(sum(quantity) AS BIGINT) AS units_bought,
             sum(cost_amount) AS cost FROM purchases GROUP BY ALL),
s AS (SELECT product_id, CAST(date_trunc('month', sale_date) AS DATE) AS month, CAST(sum(quantity) AS BIGINT) AS units_sold,
             sum(net_amount) AS net_sales FROM sales WHERE product_id <> -1 GROUP BY ALL)
SELECT COALESCE(b.product_id, s.product_id) AS product_id, COALESCE(b.month, s.month) AS month,
       COALESCE(b.units_bought, 0) AS units_bought, CAST(COALESCE(b.cost, 0) AS DECIMAL(28,2)) AS cost,
       COALESCE(s.units_sold, 0) AS units_sold, CAST(COALESCE(s.net_sales, 0) AS DECIMAL(28,2)) AS net_sales
FROM b FULL OUTER JOIN s ON b.product_id = s.product_id AND b.month = s.month"""

STOCK_BALANCE_ESTIMATE = _with(SALES_FACT, PURCHASE_FACT) + """,
a AS (SELECT max(sale_date) AS as_of FROM sales),
r AS (SELECT store_id, product_id, CAST(sum(quantity) AS BIGINT) AS received FROM purchases, a
      WHERE delivery_status = 'delivered' AND quantity IS NOT NULL AND delivery_date <= as_of GROUP BY ALL),
s AS (SELECT store_id, product_id, CAST(sum(quantity) AS BIGINT) AS sold FROM sales, a
      WHERE product_id <> -1 AND sale_date <= as_of GROUP BY ALL)
SELECT COALESCE(r.store_id, s.store_id) AS store_id, COALESCE(r.product_id, s.product_id) AS product_id,
       COALESCE(received, 0) AS received, COALESCE(sold, 0) AS sold, COALESCE(received, 0) - COALESCE(sold, 0) AS balance
FROM r FULL OUTER JOIN s ON r.store_id = s.store_id AND r.product_id = s.product_id"""

BASKET_MIX = _with(SALES_FACT, _DEPT) + """,
t AS (SELECT s.transaction_id,
             count(DISTINCT CASE WHEN s.product_id <> -1 AND s.quantity > 0 THEN s.product_id END) AS products,
             count(DISTINCT CASE WHEN s.product_id <> -1 AND s.quantity > 0 THEN d.department_id END) AS departments,
             sum(s.net_amount) AS net
      FROM sales s LEFT JOIN dept d USING (product_id) GROUP BY s.transaction_id)
SELECT products, departments, count(*) AS baskets, count(*) / sum(count(*)) OVER () AS share,
       CAST(sum(net) AS DECIMAL(28,2)) AS net_sales
FROM t WHERE products > 0 GROUP BY products, departments"""

BASKET_PAIR_AFFINITY = _with(SALES_FACT) + """,
items AS (SELECT DISTINCT transaction_id, product_id FROM sales WHERE product_id <> -1 AND quantity > 0),
n AS (SELECT count(DISTINCT transaction_id) AS n FROM items),
c AS (SELECT product_id, count(*) AS cnt FROM items GROUP BY product_id),
pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_baskets
          FROM items a JOIN items b ON a.transaction_id = b.transaction_id AND a.product_id < b.product_id
          GROUP BY ALL HAVING count(*) >= 2)
SELECT product_a, product_b, pair_baskets, pair_baskets / n.n AS support, pair_baskets / ca.cnt AS confidence_a_to_b,
       pair_baskets / cb.cnt AS confidence_b_to_a, pair_baskets * n.n / (ca.cnt * cb.cnt) AS lift
FROM pairs JOIN c ca ON ca.product_id = product_a JOIN c cb ON cb.product_id = product_b, n"""

PROMOTION_PERFORMANCE = _with(SALES_FACT) + """,
r AS (SELECT min(sale_date) AS lo, max(sale_date) AS hi FROM sales),
w AS (SELECT promotion_id, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units, sum(gross_amount) AS gross,
             sum(discount_amount) AS disc, sum(net_amount) AS net FROM sales WHERE promotion_id <> -2 GROUP BY ALL)
SELECT p.promotion_id, p.promotion_type, p.product_id,
       CAST(greatest(least(p.end_date, r.hi + 1) - greatest(p.start_date, r.lo), 0) AS INTEGER) AS active_days,
       COALESCE(w.lines, 0) AS lines, COALESCE(w.units, 0) AS units,
       CAST(COALESCE(w.gross, 0) AS DECIMAL(28,2)) AS gross_sales, CAST(COALESCE(w.disc, 0) AS DECIMAL(28,2)) AS discount_given,
       CAST(COALESCE(w.net, 0) AS DECIMAL(28,2)) AS net_sales,
       CASE WHEN greatest(least(p.end_date, r.hi + 1) - greatest(p.start_date, r.lo), 0) > 0
            THEN COALESCE(w.units, 0) / greatest(least(p.end_date, r.hi + 1) - greatest(p.start_date, r.lo), 0) END
         AS units_per_active_day
FROM promotions p LEFT JOIN w USING (promotion_id), r"""

SALES_WEEKDAY_HOUR_PROFILE = _with(SALES_FACT) + """,
r AS (SELECT min(sale_date) AS lo, max(sale_date) AS hi FROM sales),
g AS (SELECT CAST(wd AS INTEGER) AS iso_weekday, CAST(h AS INTEGER) AS hour FROM range(1, 8) t(wd), range(0, 24) u(h)),
a AS (SELECT CAST(isodow(sale_date) AS INTEGER) AS iso_weekday, CAST(minute_of_day // 60 AS INTEGER) AS hour,
             count(DISTINCT transaction_id) AS transactions, CAST(sum(quantity) AS BIGINT) AS units,
             sum(net_amount) AS net FROM sales GROUP BY ALL),
dd AS (SELECT CAST(isodow(d) AS INTEGER) AS iso_weekday, count(*) AS days
       FROM (SELECT unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS d FROM r) GROUP BY ALL)
SELECT g.iso_weekday, g.hour, COALESCE(a.transactions, 0) AS transactions, COALESCE(a.units, 0) AS units,
       CAST(COALESCE(a.net, 0) AS DECIMAL(28,2)) AS net_sales, COALESCE(dd.days, 0) AS days,
       CASE WHEN COALESCE(dd.days, 0) > 0 THEN CAST(COALESCE(a.net, 0) AS DOUBLE) / dd.days END AS net_per_day
FROM g LEFT JOIN a USING (iso_weekday, hour) LEFT JOIN dd USING (iso_weekday)"""

SALES_PRODUCT_MOVEMENT = _with(SALES_FACT) + """,
r AS (SELECT min(sale_date) AS lo, max(sale_date) AS hi FROM sales),
grid AS (SELECT p.product_id, CAST(unnest(generate_series(r.lo, r.hi, INTERVAL 1 DAY)) AS DATE) AS sale_date
         FROM (SELECT DISTINCT product_id FROM product_changes) p, r),
u AS (SELECT product_id, sale_date, sum(quantity) AS units FROM sales GROUP BY ALL),
d AS (SELECT g.product_id, g.sale_date, CAST(COALESCE(u.units, 0) AS BIGINT) AS units FROM grid g LEFT JOIN u USING (product_id, sale_date)),
m AS (SELECT *, CAST(sum(units) OVER (PARTITION BY product_id ORDER BY sale_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS BIGINT) AS units_7d FROM d)
SELECT product_id, sale_date, units, units_7d,
       lag(units_7d, 7) OVER (PARTITION BY product_id ORDER BY sale_date) AS units_prev_7d,
       units_7d - lag(units_7d, 7) OVER (PARTITION BY product_id ORDER BY sale_date) AS change_7d
FROM m"""

ABSENCE_TREND = _with(ABSENCE_FACT) + """,
r AS (SELECT CAST(date_trunc('month', min(absence_date)) AS DATE) AS lo, CAST(date_trunc('month', max(absence_date)) AS DATE) AS hi FROM absence),
grid AS (SELECT s.home_store_id, CAST(unnest(generate_series(r.lo, r.hi, INTERVAL 1 MONTH)) AS DATE) AS month
         FROM (SELECT DISTINCT home_store_id FROM absence) s, r),
a AS (SELECT home_store_id, CAST(date_trunc('month', absence_date) AS DATE) AS month, count(*) AS days, sum(hours) AS hours
      FROM absence GROUP BY ALL),
j AS (SELECT g.home_store_id, g.month, COALESCE(a.days, 0) AS absence_days,
             CAST(COALESCE(a.hours, 0) AS DECIMAL(28,2)) AS hours FROM grid g LEFT JOIN a USING (home_store_id, month))
SELECT home_store_id, month, absence_days, hours,
       absence_days - lag(absence_days) OVER (PARTITION BY home_store_id ORDER BY month) AS change_days,
       avg(absence_days) OVER (PARTITION BY home_store_id ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS mean_3m_days
FROM j"""

ABSENCE_APPRAISAL = _with(ABSENCE_FACT) + """,
e AS (SELECT h.employee_id, h.home_store_id, COALESCE(a.days, 0) AS absence_days,
             CAST(COALESCE(a.hours, 0) AS DECIMAL(28,2)) AS hours, COALESCE(sp.spells, 0) AS spells
      FROM home h
      LEFT JOIN (SELECT employee_id, count(*) AS days, sum(hours) AS hours FROM absence GROUP BY ALL) a USING (employee_id)
      LEFT JOIN (SELECT employee_id, count(*) AS spells FROM absence x
                 WHERE NOT EXISTS (SELECT 1 FROM absence y WHERE y.employee_id = x.employee_id
                                   AND y.absence_date = x.absence_date - 1) GROUP BY ALL) sp USING (employee_id))
SELECT employee_id, home_store_id, absence_days, hours, spells,
       CASE WHEN count(*) OVER (PARTITION BY home_store_id) > 1
            THEN (rank() OVER (PARTITION BY home_store_id ORDER BY absence_days) - 1)
                 / (count(*) OVER (PARTITION BY home_store_id) - 1) ELSE 0.0 END AS pct_in_store
FROM e"""

UNCERTIFIED_VENDOR_PURCHASES = _with(PURCHASE_FACT) + """
SELECT p.order_id, p.line_no, p.vendor_id, p.order_date, v.is_certified,
       CASE WHEN p.vendor_version_key = -1 THEN 'no_vendor_version'
            WHEN v.is_certified IS NULL THEN 'certification_unknown' ELSE 'not_certified' END AS reason
FROM purchases p LEFT JOIN vv_ver v ON p.vendor_version_key = """ + _vkey("v.vendor_id", "v.valid_from") + """
WHERE p.vendor_version_key = -1 OR v.is_certified IS NULL OR NOT v.is_certified"""

POS_REPLACEMENT_FREQUENCY = _with(DEVICE_VERSIONS) + """
SELECT channel_id, any_value(store_id) AS store_id, count(*) AS versions, count(*) - 1 AS replacements,
       min(valid_from) AS first_installed,
       CASE WHEN DATE '2025-01-01' - min(valid_from) > 0
            THEN (count(*) - 1) * 365.0 / (DATE '2025-01-01' - min(valid_from)) END AS replacements_per_365,
       avg(valid_to - valid_from) FILTER (valid_to IS NOT NULL) AS mean_retired_life_days
FROM dv_ver GROUP BY channel_id"""

POS_DEVICE_REPLACEMENTS = _with(DEVICE_VERSIONS) + """
SELECT channel_id, store_id, valid_from AS replaced_on, old_serial, device_serial AS new_serial,
       CAST(valid_from - prev_from AS INTEGER) AS old_life_days
FROM (SELECT *, lag(device_serial) OVER w AS old_serial, lag(valid_from) OVER w AS prev_from
      FROM dv_ver WINDOW w AS (PARTITION BY channel_id ORDER BY valid_from))
WHERE version_no > 1"""

VENDOR_SCORECARD = _with(PURCHASE_FACT) + """,
eff AS (SELECT vendor_id, avg(lead_days) FILTER (delivery_status = 'delivered') AS mean_lead FROM purchases GROUP BY ALL),
rk AS (SELECT vendor_id, mean_lead, CAST(dense_rank() OVER (ORDER BY mean_lead ASC NULLS LAST) AS INTEGER) AS efficiency_rank FROM eff),
vol AS (SELECT vendor_id, count(DISTINCT store_id) AS stores, count(DISTINCT product_id) AS products, count(*) AS order_lines,
               sum(cost_amount) AS total_cost FROM purchases GROUP BY ALL)
SELECT v.vendor_id, c.vendor_name, c.state_code, c.is_certified, n.versions, COALESCE(vol.stores, 0) AS stores,
       COALESCE(vol.products, 0) AS products, COALESCE(vol.order_lines, 0) AS order_lines,
       CAST(COALESCE(vol.total_cost, 0) AS DECIMAL(28,2)) AS total_cost, rk.mean_lead, rk.efficiency_rank
FROM (SELECT DISTINCT vendor_id FROM vendor_changes) v
LEFT JOIN (SELECT * FROM vv_ver WHERE valid_to IS NULL) c USING (vendor_id)
LEFT JOIN (SELECT vendor_id, count(*) AS versions FROM vv_ver GROUP BY ALL) n USING (vendor_id)
LEFT JOIN vol USING (vendor_id) LEFT JOIN rk USING (vendor_id)"""

# Queries with an exact, independently computable answer, by job name.
ORACLES: dict[str, str] = {
    "load_pos_scans": LOAD_POS_SCANS,
    "incremental_scan_load": LOAD_POS_SCANS,
    "stream_scan_ingest": LOAD_POS_SCANS,
    "sales_daily_by_store": SALES_DAILY_BY_STORE,
    "scan_promotion_match": SCAN_PROMOTION_MATCH,
    "promotion_overlap_report": PROMOTION_OVERLAP_REPORT,
    "build_product_history": BUILD_PRODUCT_HISTORY,
    "build_vendor_history": BUILD_VENDOR_HISTORY,
    "history_batch_replay": BUILD_VENDOR_HISTORY,
    "build_staff_history": BUILD_STAFF_HISTORY,
    "history_batch_apply": BUILD_STAFF_HISTORY,
    "build_device_history": BUILD_DEVICE_HISTORY,
    "build_store_dim": BUILD_STORE_DIM,
    "build_promotion_dim": BUILD_PROMOTION_DIM,
    "build_date_dim": BUILD_DATE_DIM,
    "load_purchase_lines": LOAD_PURCHASE_LINES,
    "load_overtime": LOAD_OVERTIME,
    "load_absence": LOAD_ABSENCE,
    "stream_absence_ingest": LOAD_ABSENCE,
    "load_misconduct": LOAD_MISCONDUCT,
    "absence_quarantine": ABSENCE_QUARANTINE,
    "misconduct_quarantine": MISCONDUCT_QUARANTINE,
    "absence_first_entry": ABSENCE_FIRST_ENTRY,
    "misconduct_last_entry": MISCONDUCT_LAST_ENTRY,
    "hr_load_audit": HR_LOAD_AUDIT,
    "purchase_top_products": PURCHASE_TOP_PRODUCTS,
    "vendor_efficiency": VENDOR_EFFICIENCY,
    "sales_top_by_day_part": SALES_TOP_BY_DAY_PART,
    "sales_rollup_geography": SALES_ROLLUP_GEOGRAPHY,
    "sales_rollup_product": SALES_ROLLUP_PRODUCT,
    "sales_rollup_calendar": SALES_ROLLUP_CALENDAR,
    "sales_cube_department_promotion_year": SALES_CUBE_DEPARTMENT_PROMOTION_YEAR,
    "cashier_monthly_sales": CASHIER_MONTHLY_SALES,
    "bought_vs_sold_monthly": BOUGHT_VS_SOLD_MONTHLY,
    "stock_balance_estimate": STOCK_BALANCE_ESTIMATE,
    "promotion_performance": PROMOTION_PERFORMANCE,
    "sales_weekday_hour_profile": SALES_WEEKDAY_HOUR_PROFILE,
    "sales_product_movement": SALES_PRODUCT_MOVEMENT,
    "uncertified_vendor_purchases": UNCERTIFIED_VENDOR_PURCHASES,
    "pos_replacement_frequency": POS_REPLACEMENT_FREQUENCY,
    "pos_device_replacements": POS_DEVICE_REPLACEMENTS,
    "vendor_scorecard": VENDOR_SCORECARD,
}


def _windows(versions: str, prefix: str, id_col: str, attrs: list[str], lo: str, hi: str) -> str:
    """CTE win: versions after the first with old_<attr> and clipped windows
    [bs, be) before and [as_, ae) after the change."""
    lags = ", ".join(f"lag({a}) OVER w AS old_{a}" for a in attrs)
    return versions + f""",
rng AS (SELECT {lo} AS lo, {hi} AS hi),
ch AS (SELECT v.*, lag(valid_from) OVER w AS prev_from, {lags}
       FROM {prefix}_ver v WINDOW w AS (PARTITION BY {id_col} ORDER BY valid_from)),
win AS (SELECT ch.*, greatest(valid_from - 90, prev_from, lo) AS bs, least(valid_from, hi + 1) AS be,
               greatest(valid_from, lo) AS as_, least(valid_from + 90, COALESCE(valid_to, valid_from + 90), hi + 1) AS ae
        FROM ch, rng WHERE version_no > 1)"""


SALES_REBRAND_EFFECT = _with(SALES_FACT, _windows("", "pv", "product_id", ["brand", "product_name"],
                                                   "(SELECT min(sale_date) FROM sales)",
                                                   "(SELECT max(sale_date) FROM sales)").lstrip(",")) + """,
sums AS (
  SELECT w.product_id, w.valid_from,
         sum(s.quantity) FILTER (s.sale_date >= w.bs AND s.sale_date < w.be) AS ub,
         sum(s.net_amount) FILTER (s.sale_date >= w.bs AND s.sale_date < w.be) AS nb,
         sum(s.quantity) FILTER (s.sale_date >= w.as_ AND s.sale_date < w.ae) AS ua,
         sum(s.net_amount) FILTER (s.sale_date >= w.as_ AND s.sale_date < w.ae) AS na
  FROM win w LEFT JOIN sales s ON s.product_id = w.product_id GROUP BY w.product_id, w.valid_from)
SELECT w.product_id, """ + _vkey("w.product_id", "w.valid_from") + """ AS product_version_key, w.valid_from AS change_date,
       w.old_brand, w.brand AS new_brand, w.old_product_name AS old_name, w.product_name AS new_name,
       CAST(greatest(w.be - w.bs, 0) AS INTEGER) AS days_before, CAST(COALESCE(ub, 0) AS BIGINT) AS units_before,
       CAST(COALESCE(nb, 0) AS DECIMAL(28,2)) AS net_before,
       CASE WHEN greatest(w.be - w.bs, 0) > 0 THEN COALESCE(ub, 0) / greatest(w.be - w.bs, 0) END AS units_per_day_before,
       CAST(greatest(w.ae - w.as_, 0) AS INTEGER) AS days_after, CAST(COALESCE(ua, 0) AS BIGINT) AS units_after,
       CAST(COALESCE(na, 0) AS DECIMAL(28,2)) AS net_after,
       CASE WHEN greatest(w.ae - w.as_, 0) > 0 THEN COALESCE(ua, 0) / greatest(w.ae - w.as_, 0) END AS units_per_day_after
FROM win w JOIN sums USING (product_id, valid_from)"""

VENDOR_CHANGE_IMPACT = _with(PURCHASE_FACT, _windows("", "vv", "vendor_id", ["vendor_name", "state_code", "is_certified"],
                                                      "(SELECT min(order_date) FROM purchases)",
                                                      "(SELECT max(order_date) FROM purchases)").lstrip(",")) + """,
sums AS (
  SELECT w.vendor_id, w.valid_from,
         count(p.order_id) FILTER (p.order_date >= w.bs AND p.order_date < w.be) AS lb,
         count(p.order_id) FILTER (p.order_date >= w.bs AND p.order_date < w.be AND p.delivery_status = 'delivered') AS db,
         avg(p.lead_days) FILTER (p.order_date >= w.bs AND p.order_date < w.be AND p.delivery_status = 'delivered') AS mb,
         count(p.order_id) FILTER (p.order_date >= w.as_ AND p.order_date < w.ae) AS la,
         count(p.order_id) FILTER (p.order_date >= w.as_ AND p.order_date < w.ae AND p.delivery_status = 'delivered') AS da,
         avg(p.lead_days) FILTER (p.order_date >= w.as_ AND p.order_date < w.ae AND p.delivery_status = 'delivered') AS ma
  FROM win w LEFT JOIN purchases p ON p.vendor_id = w.vendor_id GROUP BY w.vendor_id, w.valid_from)
SELECT w.vendor_id, """ + _vkey("w.vendor_id", "w.valid_from") + """ AS vendor_version_key, w.valid_from AS change_date,
       concat_ws(',', CASE WHEN w.vendor_name IS DISTINCT FROM w.old_vendor_name THEN 'vendor_name' END,
                 CASE WHEN w.state_code IS DISTINCT FROM w.old_state_code THEN 'state_code' END,
                 CASE WHEN w.is_certified IS DISTINCT FROM w.old_is_certified THEN 'is_certified' END) AS changed,
       lb AS lines_before, db AS delivered_before, mb AS mean_lead_before,
       la AS lines_after, da AS delivered_after, ma AS mean_lead_after
FROM win w JOIN sums USING (vendor_id, valid_from)"""

OVERTIME_MARITAL_CHANGE_EFFECT = _with(OVERTIME_FACT, _windows(STAFF_VERSIONS, "sv", "employee_id", ["marital_status"],
                                                                "(SELECT min(work_date) FROM overtime)",
                                                                "(SELECT max(work_date) FROM overtime)")) + """,
sums AS (
  SELECT w.employee_id, w.valid_from,
         sum(o.hours) FILTER (o.work_date >= w.bs AND o.work_date < w.be) AS hb,
         sum(o.hours) FILTER (o.work_date >= w.as_ AND o.work_date < w.ae) AS ha
  FROM win w LEFT JOIN overtime o ON o.employee_id = w.employee_id GROUP BY w.employee_id, w.valid_from)
SELECT w.employee_id, """ + _vkey("w.employee_id", "w.valid_from") + """ AS staff_version_key, w.valid_from AS change_date,
       w.old_marital_status AS old_status, w.marital_status AS new_status,
       CAST(greatest(w.be - w.bs, 0) AS INTEGER) AS days_before, COALESCE(hb, 0.0) AS hours_before,
       CASE WHEN greatest(w.be - w.bs, 0) > 0 THEN COALESCE(hb, 0.0) / greatest(w.be - w.bs, 0) END AS hours_per_day_before,
       CAST(greatest(w.ae - w.as_, 0) AS INTEGER) AS days_after, COALESCE(ha, 0.0) AS hours_after,
       CASE WHEN greatest(w.ae - w.as_, 0) > 0 THEN COALESCE(ha, 0.0) / greatest(w.ae - w.as_, 0) END AS hours_per_day_after
FROM win w JOIN sums USING (employee_id, valid_from)"""

SALES_PROMOTION_LIFT = _with(SALES_FACT) + """,
r AS (SELECT min(sale_date) AS lo, max(sale_date) AS hi FROM sales),
grid AS (SELECT p.product_id, CAST(unnest(generate_series(r.lo, r.hi, INTERVAL 1 DAY)) AS DATE) AS d
         FROM (SELECT DISTINCT product_id FROM product_changes) p, r),
units AS (SELECT product_id, sale_date AS d, sum(quantity) AS u FROM sales GROUP BY ALL),
chosen AS (
  SELECT g.product_id, g.d, p.promotion_type
  FROM grid g JOIN promotions p ON p.product_id = g.product_id AND p.start_date <= g.d AND g.d < p.end_date
  QUALIFY row_number() OVER (PARTITION BY g.product_id, g.d ORDER BY p.start_date DESC, p.promotion_id DESC) = 1),
days AS (SELECT g.product_id, g.d, c.promotion_type, COALESCE(u.u, 0) AS u
         FROM grid g LEFT JOIN chosen c USING (product_id, d) LEFT JOIN units u USING (product_id, d)),
base AS (SELECT product_id, count(*) FILTER (promotion_type IS NULL) AS base_days,
                sum(u) FILTER (promotion_type IS NULL) AS base_units FROM days GROUP BY product_id),
promo AS (SELECT product_id, promotion_type, count(*) AS promoted_days, sum(u) AS promoted_units
          FROM days WHERE promotion_type IS NOT NULL GROUP BY ALL)
SELECT p.product_id, p.promotion_type, p.promoted_days, CAST(p.promoted_units AS BIGINT) AS promoted_units,
       p.promoted_units / p.promoted_days AS units_per_day, b.base_days,
       CASE WHEN b.base_days > 0 THEN COALESCE(b.base_units, 0) / b.base_days END AS baseline_per_day,
       CASE WHEN b.base_days > 0 AND COALESCE(b.base_units, 0) > 0
            THEN (p.promoted_units / p.promoted_days) / (COALESCE(b.base_units, 0) / b.base_days) - 1 END AS lift
FROM promo p JOIN base b USING (product_id)"""

SALES_BRAND_VS_REBRAND = _with(SALES_FACT) + """,
v AS (SELECT v.*, first_value(brand) OVER (PARTITION BY product_id ORDER BY valid_from) AS original_brand FROM pv_ver v),
s AS (SELECT product_version_key, sum(net_amount) AS net FROM sales WHERE product_version_key <> -1 GROUP BY ALL),
j AS (SELECT v.original_brand, v.product_id, v.version_no, s.net FROM v
      LEFT JOIN s ON s.product_version_key = """ + _vkey("v.product_id", "v.valid_from") + """)
SELECT original_brand, count(DISTINCT product_id) AS products,
       CAST(COALESCE(sum(net), 0) AS DECIMAL(28,2)) AS overall_sales,
       CAST(COALESCE(sum(net) FILTER (version_no = 1), 0) AS DECIMAL(28,2)) AS original_sales,
       CAST(COALESCE(sum(net) FILTER (version_no > 1), 0) AS DECIMAL(28,2)) AS rebranded_sales,
       CASE WHEN COALESCE(sum(net), 0) <> 0
            THEN CAST(COALESCE(sum(net) FILTER (version_no > 1), 0) AS DOUBLE) / CAST(sum(net) AS DOUBLE) END AS rebranded_share
FROM j GROUP BY original_brand"""

DEVICE_SALES_THROUGHPUT = _with(SALES_FACT, DEVICE_VERSIONS) + """,
r AS (SELECT min(sale_date) AS lo, max(sale_date) AS hi FROM sales),
t AS (SELECT """ + _vkey("v.channel_id", "v.valid_from") + """ AS k, count(DISTINCT s.transaction_id) AS tx, sum(s.net_amount) AS net
      FROM dv_ver v JOIN sales s ON s.channel_id = v.channel_id AND s.sale_date >= v.valid_from
                                AND (v.valid_to IS NULL OR s.sale_date < v.valid_to)
      GROUP BY ALL)
SELECT """ + _vkey("v.channel_id", "v.valid_from") + """ AS channel_version_key, v.channel_id, v.store_id, v.device_serial,
       CAST(greatest(least(COALESCE(v.valid_to, r.hi + 1), r.hi + 1) - greatest(v.valid_from, r.lo), 0) AS BIGINT) AS days,
       COALESCE(t.tx, 0) AS transactions, CAST(COALESCE(t.net, 0) AS DECIMAL(28,2)) AS net_sales,
       CASE WHEN greatest(least(COALESCE(v.valid_to, r.hi + 1), r.hi + 1) - greatest(v.valid_from, r.lo), 0) > 0
            THEN COALESCE(t.tx, 0) / greatest(least(COALESCE(v.valid_to, r.hi + 1), r.hi + 1) - greatest(v.valid_from, r.lo), 0)
       END AS transactions_per_day
FROM dv_ver v CROSS JOIN r LEFT JOIN t ON t.k = """ + _vkey("v.channel_id", "v.valid_from")

ABSENCE_WEEKDAY_PATTERN = _with(ABSENCE_FACT) + """,
r AS (SELECT min(absence_date) AS lo, max(absence_date) AS hi FROM absence),
cal AS (SELECT CAST(isodow(d) AS INTEGER) AS iso_weekday, count(*) AS calendar_days
        FROM (SELECT unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS d FROM r) GROUP BY ALL),
a AS (SELECT category, CAST(isodow(absence_date) AS INTEGER) AS iso_weekday, count(*) AS absence_days,
             CAST(sum(hours) AS DECIMAL(28,2)) AS hours FROM absence GROUP BY ALL)
SELECT a.category, a.iso_weekday, a.absence_days, a.hours, cal.calendar_days,
       a.absence_days / cal.calendar_days AS per_calendar_day,
       a.absence_days / sum(a.absence_days) OVER (PARTITION BY a.category) AS share
FROM a JOIN cal USING (iso_weekday)"""

ABSENCE_RECRUITMENT_NEED = _with(ABSENCE_FACT, OVERTIME_FACT.replace(HOME + ",", "")) + """,
a AS (SELECT home_store_id, CAST(date_trunc('month', absence_date) AS DATE) AS month, CAST(sum(hours) AS DOUBLE) AS ah
      FROM absence GROUP BY ALL),
o AS (SELECT home_store_id, CAST(date_trunc('month', work_date) AS DATE) AS month, sum(hours) AS oh
      FROM overtime GROUP BY ALL),
u AS (SELECT home_store_id, month FROM a UNION SELECT home_store_id, month FROM o),
r AS (SELECT min(month) AS lo, max(month) AS hi FROM u),
grid AS (SELECT s.home_store_id, CAST(unnest(generate_series(r.lo, r.hi, INTERVAL 1 MONTH)) AS DATE) AS month
         FROM (SELECT DISTINCT home_store_id FROM u) s, r),
j AS (SELECT g.home_store_id, g.month, COALESCE(a.ah, 0.0) AS absence_hours, COALESCE(o.oh, 0.0) AS overtime_hours
      FROM grid g LEFT JOIN a USING (home_store_id, month) LEFT JOIN o USING (home_store_id, month))
SELECT home_store_id, month, absence_hours, overtime_hours,
       avg((absence_hours + overtime_hours) / 160) OVER (PARTITION BY home_store_id ORDER BY month
                                                         ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS cover_fte
FROM j"""

OVERTIME_BY_MARITAL_STATUS = _with(OVERTIME_FACT, STAFF_VERSIONS) + """,
r AS (SELECT min(work_date) AS lo, max(work_date) AS hi FROM overtime),
o AS (SELECT o.*, CASE WHEN v.employee_id IS NULL THEN 'unknown' ELSE v.marital_status END AS status
      FROM overtime o LEFT JOIN sv_ver v ON v.employee_id = o.employee_id AND v.valid_from <= o.work_date
                                         AND (v.valid_to IS NULL OR o.work_date < v.valid_to)),
sd AS (SELECT marital_status AS status,
              sum(greatest(least(COALESCE(valid_to, hi + 1), hi + 1) - greatest(valid_from, lo), 0)) AS status_days
       FROM sv_ver, r GROUP BY ALL),
agg AS (SELECT status, count(DISTINCT employee_id) AS employees, count(*) AS overtime_days, sum(hours) AS hours
        FROM o GROUP BY status)
SELECT agg.status AS marital_status, employees, overtime_days, hours,
       CASE WHEN agg.status = 'unknown' THEN NULL ELSE CAST(COALESCE(sd.status_days, 0) AS BIGINT) END AS status_days,
       CASE WHEN agg.status <> 'unknown' AND COALESCE(sd.status_days, 0) > 0 THEN hours / sd.status_days
            WHEN agg.status IS NULL AND COALESCE(sd.status_days, 0) > 0 THEN hours / sd.status_days END AS hours_per_status_day
FROM agg LEFT JOIN sd ON agg.status IS NOT DISTINCT FROM sd.status"""

EMPLOYEE_WORKFORCE_PROFILE = _with(SALES_FACT, ABSENCE_FACT, MISCONDUCT_FACT.replace("," + HOME, ""),
                                   OVERTIME_FACT.replace(HOME + ",", ""), STAFF_VERSIONS) + """
SELECT h.employee_id, h.home_store_id, c.marital_status,
       COALESCE(ot.d, 0) AS overtime_days, COALESCE(ot.h, 0.0) AS overtime_hours,
       COALESCE(ab.d, 0) AS absence_days, CAST(COALESCE(ab.h, 0) AS DECIMAL(28,2)) AS absence_hours,
       COALESCE(mc.n, 0) AS incidents, mc.last AS last_incident_date, COALESCE(tx.n, 0) AS transactions
FROM home h
LEFT JOIN (SELECT employee_id, marital_status FROM sv_ver WHERE valid_to IS NULL) c USING (employee_id)
LEFT JOIN (SELECT employee_id, count(*) AS d, sum(hours) AS h FROM overtime GROUP BY ALL) ot USING (employee_id)
LEFT JOIN (SELECT employee_id, count(*) AS d, sum(hours) AS h FROM absence GROUP BY ALL) ab USING (employee_id)
LEFT JOIN (SELECT employee_id, count(*) AS n, max(incident_date) AS last FROM misconduct GROUP BY ALL) mc USING (employee_id)
LEFT JOIN (SELECT employee_id, count(DISTINCT transaction_id) AS n FROM sales WHERE employee_id IS NOT NULL GROUP BY ALL) tx
  USING (employee_id)"""

STORE_MONTHLY_SCORECARD = _with(SALES_FACT, PURCHASE_FACT, ABSENCE_FACT, MISCONDUCT_FACT.replace("," + HOME, ""),
                                OVERTIME_FACT.replace(HOME + ",", "")) + """,
r AS (SELECT CAST(date_trunc('month', min(sale_date)) AS DATE) AS lo, CAST(date_trunc('month', max(sale_date)) AS DATE) AS hi FROM sales),
grid AS (SELECT s.store_id, CAST(unnest(generate_series(r.lo, r.hi, INTERVAL 1 MONTH)) AS DATE) AS month
         FROM (SELECT DISTINCT store_id FROM stores) s, r),
sa AS (SELECT store_id, CAST(date_trunc('month', sale_date) AS DATE) AS month, sum(net_amount) AS net,
              count(DISTINCT transaction_id) AS tx FROM sales GROUP BY ALL),
rc AS (SELECT store_id, CAST(date_trunc('month', delivery_date) AS DATE) AS month, sum(quantity) AS units
       FROM purchases WHERE delivery_status = 'delivered' AND quantity IS NOT NULL GROUP BY ALL),
ab AS (SELECT home_store_id AS store_id, CAST(date_trunc('month', absence_date) AS DATE) AS month, count(*) AS n FROM absence GROUP BY ALL),
ot AS (SELECT home_store_id AS store_id, CAST(date_trunc('month', work_date) AS DATE) AS month, sum(hours) AS h FROM overtime GROUP BY ALL),
mc AS (SELECT home_store_id AS store_id, CAST(date_trunc('month', incident_date) AS DATE) AS month, count(*) AS n FROM misconduct GROUP BY ALL)
SELECT g.store_id, g.month, CAST(COALESCE(sa.net, 0) AS DECIMAL(28,2)) AS net_sales, COALESCE(sa.tx, 0) AS transactions,
       CAST(COALESCE(rc.units, 0) AS BIGINT) AS units_received, COALESCE(ab.n, 0) AS absence_days,
       COALESCE(ot.h, 0.0) AS overtime_hours, COALESCE(mc.n, 0) AS incidents
FROM grid g LEFT JOIN sa USING (store_id, month) LEFT JOIN rc USING (store_id, month) LEFT JOIN ab USING (store_id, month)
LEFT JOIN ot USING (store_id, month) LEFT JOIN mc USING (store_id, month)"""

BUILD_HR_CODE_DIM = _with(ABSENCE_FACT, MISCONDUCT_FACT.replace("," + HOME, "")) + """,
codes AS (SELECT 'absence_category' AS kind, category AS code FROM absence
          UNION ALL SELECT 'misconduct_type', misconduct_type FROM misconduct
          UNION ALL SELECT 'decision', decision FROM misconduct)
SELECT kind, code, CAST(row_number() OVER (PARTITION BY kind ORDER BY code COLLATE C) AS INTEGER) AS code_id,
       count(*) AS usage
FROM codes WHERE code IS NOT NULL GROUP BY kind, code"""

BUILD_TIME_OF_DAY_DIM = """
SELECT CAST(m AS INTEGER) AS minute_of_day, CAST(m // 60 AS INTEGER) AS hour, CAST(m % 60 AS INTEGER) AS minute,
       CASE WHEN m < 360 THEN 'night' WHEN m < 720 THEN 'morning' WHEN m < 1080 THEN 'afternoon' ELSE 'evening' END AS day_part
FROM range(0, 1440) t(m)"""

STREAM_TOO_LATE_LINES = """
SELECT store_id, count(*) AS too_late_lines
FROM (SELECT DISTINCT transaction_id, line_no, store_id, scan_ts, exported_at FROM pos_scans)
WHERE exported_at - scan_ts > INTERVAL 48 HOUR GROUP BY store_id"""

VENDOR_ON_TIME_DELIVERY = _with(PURCHASE_FACT) + """
SELECT vendor_id, CAST(date_trunc('month', order_date) AS DATE) AS order_month, count(*) AS lines,
       count(*) FILTER (delivery_status = 'delivered') AS delivered_lines,
       count(*) FILTER (delivery_status = 'delivered' AND lead_days <= 7) AS on_time_lines,
       count(*) FILTER (delivery_status = 'open') AS open_lines,
       CASE WHEN count(*) FILTER (delivery_status = 'delivered') > 0
            THEN count(*) FILTER (delivery_status = 'delivered' AND lead_days <= 7)
                 / count(*) FILTER (delivery_status = 'delivered') END AS on_time_share
FROM purchases GROUP BY ALL"""

PROMOTION_CANNIBALISATION = _with(SALES_FACT, _DEPT) + """,
r AS (SELECT min(sale_date) AS lo, max(sale_date) AS hi FROM sales),
grid AS (SELECT p.product_id, CAST(unnest(generate_series(r.lo, r.hi, INTERVAL 1 DAY)) AS DATE) AS d
         FROM (SELECT DISTINCT product_id FROM product_changes) p, r),
pu AS (SELECT g.product_id, dept.department_id, g.d, COALESCE(sum(s.quantity), 0) AS u
       FROM grid g JOIN dept USING (product_id) LEFT JOIN sales s ON s.product_id = g.product_id AND s.sale_date = g.d
       GROUP BY ALL),
pr AS (SELECT p.promotion_id, p.product_id, dept.department_id, p.promotion_type, p.start_date, p.end_date
       FROM promotions p JOIN dept USING (product_id) WHERE p.end_date > p.start_date),
covered AS (SELECT DISTINCT pr.department_id, pu.d FROM pr JOIN pu ON pu.product_id = pr.product_id
            AND pu.d >= pr.start_date AND pu.d < pr.end_date),
during AS (SELECT pr.promotion_id, count(DISTINCT own.d) AS promoted_days,
                  sum(CASE WHEN other.product_id <> pr.product_id THEN other.u ELSE 0 END) AS other_units
           FROM pr JOIN pu own ON own.product_id = pr.product_id AND own.d >= pr.start_date AND own.d < pr.end_date
           JOIN pu other ON other.department_id = pr.department_id AND other.d = own.d
           GROUP BY pr.promotion_id),
base AS (SELECT pr.promotion_id, count(DISTINCT pu.d) AS base_days,
                sum(CASE WHEN pu.product_id <> pr.product_id THEN pu.u ELSE 0 END) AS other_base
         FROM pr JOIN pu ON pu.department_id = pr.department_id
         WHERE NOT EXISTS (SELECT 1 FROM covered c WHERE c.department_id = pu.department_id AND c.d = pu.d)
         GROUP BY pr.promotion_id)
SELECT pr.promotion_id, pr.product_id, pr.department_id, pr.promotion_type, during.promoted_days,
       CAST(during.other_units AS BIGINT) AS other_units, during.other_units / during.promoted_days AS other_per_day,
       COALESCE(base.base_days, 0) AS base_days,
       CASE WHEN COALESCE(base.base_days, 0) > 0 THEN base.other_base / base.base_days END AS other_per_base_day,
       CASE WHEN COALESCE(base.base_days, 0) > 0 AND base.other_base > 0
            THEN (during.other_units / during.promoted_days) / (base.other_base / base.base_days) - 1 END AS change
FROM pr JOIN during USING (promotion_id) LEFT JOIN base USING (promotion_id)"""

ORACLES.update({
    "promotion_cannibalisation": PROMOTION_CANNIBALISATION,
    "vendor_on_time_delivery": VENDOR_ON_TIME_DELIVERY,
    "stream_too_late_lines": STREAM_TOO_LATE_LINES,
    "sales_rebrand_effect": SALES_REBRAND_EFFECT,
    "vendor_change_impact": VENDOR_CHANGE_IMPACT,
    "sales_promotion_lift": SALES_PROMOTION_LIFT,
    "sales_brand_vs_rebrand": SALES_BRAND_VS_REBRAND,
    "device_sales_throughput": DEVICE_SALES_THROUGHPUT,
    "store_monthly_scorecard": STORE_MONTHLY_SCORECARD,
    "build_hr_code_dim": BUILD_HR_CODE_DIM,
    "build_time_of_day_dim": BUILD_TIME_OF_DAY_DIM,
})

VENDOR_PROMISE_KEEPING = _with(PURCHASE_FACT) + """,
dp AS (SELECT DISTINCT order_id, line_no, confirm_seq, promised_date FROM delivery_promises WHERE promised_date IS NOT NULL),
agreed AS (SELECT * FROM dp QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY confirm_seq) = 1),
latest AS (SELECT * FROM dp QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY confirm_seq DESC) = 1),
x AS (SELECT p.*, a.promised_date AS a, l.promised_date AS l, a.promised_date IS NOT NULL AND delivery_status = 'delivered' AS judged
      FROM purchases p LEFT JOIN agreed a USING (order_id, line_no) LEFT JOIN latest l USING (order_id, line_no))
SELECT vendor_id, count(*) AS lines, count(a) AS promised_lines, count(*) FILTER (a <> l) AS revised_lines,
       count(*) FILTER (judged) AS judged_lines, count(*) FILTER (judged AND delivery_date <= a) AS kept_lines,
       count(*) FILTER (judged AND delivery_date <= a) / nullif(count(*) FILTER (judged), 0) AS kept_share,
       avg(CASE WHEN delivery_date > a THEN delivery_date - a ELSE 0 END) FILTER (judged) AS mean_days_late,
       count(*) FILTER (delivery_status = 'open' AND l < (SELECT max(order_date) FROM purchases)) AS overdue_lines
FROM x GROUP BY vendor_id"""

STORE_OPENING_RAMP = _with(SALES_FACT) + """,
r AS (SELECT min(sale_date) AS lo, max(sale_date) AS hi FROM sales),
peers AS (SELECT store_id FROM stores, r WHERE opened_date <= lo),
d AS (SELECT store_id, opened_date, CAST(unnest(generate_series(opened_date, hi, INTERVAL 1 DAY)) AS DATE) AS day
      FROM stores, r WHERE opened_date > lo AND opened_date <= hi),
w AS (SELECT store_id, opened_date, CAST((day - opened_date) // 7 AS INTEGER) AS week_no, min(day) AS a, max(day) AS b, CAST(count(*) AS INTEGER) AS days
      FROM d GROUP BY ALL),
x AS (SELECT w.*, COALESCE((SELECT sum(net_amount) FROM sales s WHERE s.store_id = w.store_id AND sale_date BETWEEN a AND b), 0) AS net_sales,
             COALESCE((SELECT sum(net_amount) FROM sales s WHERE s.store_id IN (SELECT store_id FROM peers) AND sale_date BETWEEN a AND b), 0)
               / days / nullif((SELECT count(*) FROM peers), 0) AS peer_rate
      FROM w)
SELECT store_id, opened_date, week_no, days, net_sales, net_sales / days AS sales_per_day, peer_rate AS peer_sales_per_day,
       net_sales / days / nullif(peer_rate, 0) AS share_of_peers FROM x"""

CASHIER_IRREGULARITIES = _with(SALES_FACT, MISCONDUCT_FACT) + """,
l AS (SELECT store_id, employee_id, CAST(quantity < 0 AS INTEGER) AS void,
             CAST(product_id <> -1 AND discount_rate > 0 AND NOT EXISTS (
               SELECT 1 FROM promotions p WHERE p.product_id = sl.product_id AND p.start_date <= sl.sale_date
               AND sl.sale_date < p.end_date AND p.discount_rate >= sl.discount_rate) AS INTEGER) AS unbacked
      FROM sl WHERE employee_id IS NOT NULL),
e AS (SELECT *, avg(void) OVER (PARTITION BY store_id) AS ev, avg(unbacked) OVER (PARTITION BY store_id) AS eu FROM l)
SELECT employee_id, count(*) AS lines, sum(void) AS void_lines, sum(ev) AS expected_voids, sum(unbacked) AS unbacked_lines,
       sum(eu) AS expected_unbacked, CASE WHEN sum(ev) + sum(eu) > 0 THEN (sum(void) + sum(unbacked)) / (sum(ev) + sum(eu)) END AS irregularity,
       (SELECT count(*) FROM misconduct m WHERE m.employee_id = e.employee_id) AS incidents
FROM e GROUP BY employee_id"""

CUSTOMER_NEXT_VISIT_PRODUCTS = _with(SALES_FACT) + """,
items AS (SELECT DISTINCT transaction_id AS t, product_id AS p FROM sales WHERE product_id <> -1 AND quantity > 0),
v AS (SELECT customer_id, transaction_id AS t, (SELECT min(scan_ts) FROM pos_scans s WHERE s.transaction_id = c.transaction_id) AS start
      FROM (SELECT DISTINCT transaction_id, customer_id FROM loyalty_swipes WHERE customer_id IS NOT NULL) c
      WHERE transaction_id IN (SELECT t FROM items)),
o AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY start, t) AS k FROM v),
s AS (SELECT a.t AS t1, b.t AS t2, CAST(b.start AS DATE) - CAST(a.start AS DATE) AS days FROM o a JOIN o b ON a.customer_id = b.customer_id AND b.k = a.k + 1),
f AS (SELECT p, count(*) AS n FROM s JOIN items ON t = t1 GROUP BY p),
g AS (SELECT p, count(*) AS n FROM s JOIN items ON t = t2 GROUP BY p)
SELECT x.p AS product_a, y.p AS product_b, count(*) AS steps, f.n AS from_steps, g.n AS to_steps, count(*) / f.n AS confidence,
       count(*) * (SELECT count(*) FROM s) / (f.n * g.n) AS lift, avg(days) AS mean_days
FROM s JOIN items x ON x.t = t1 JOIN items y ON y.t = t2 JOIN f ON f.p = x.p JOIN g ON g.p = y.p
GROUP BY x.p, y.p, f.n, g.n"""

ORACLES.update({
    "vendor_promise_keeping": VENDOR_PROMISE_KEEPING,
    "store_opening_ramp": STORE_OPENING_RAMP,
    "cashier_irregularities": CASHIER_IRREGULARITIES,
    "customer_next_visit_products": CUSTOMER_NEXT_VISIT_PRODUCTS,
})

STORE_PROMOTION_RESPONSE = _with(SALES_FACT) + """,
r AS (SELECT min(sale_date) AS lo, max(sale_date) AS hi FROM sales),
grid AS (SELECT store_id, product_id, CAST(unnest(generate_series(greatest(opened_date, lo), hi, INTERVAL 1 DAY)) AS DATE) AS d
         FROM stores, r, (SELECT DISTINCT product_id FROM product_changes WHERE product_id IN (SELECT product_id FROM promotions))),
chosen AS (SELECT g.product_id, g.d, arg_max(p.promotion_type, (p.start_date, p.promotion_id)) AS promotion_type
           FROM (SELECT DISTINCT product_id, d FROM grid) g JOIN promotions p ON p.product_id = g.product_id AND p.start_date <= g.d AND g.d < p.end_date
           GROUP BY g.product_id, g.d),
units AS (SELECT store_id, product_id, sale_date AS d, sum(quantity) AS u FROM sales WHERE quantity > 0 GROUP BY ALL),
x AS (SELECT g.*, promotion_type, COALESCE(u, 0) AS u FROM grid g LEFT JOIN chosen USING (product_id, d) LEFT JOIN units USING (store_id, product_id, d)),
b AS (SELECT store_id, product_id, avg(u) AS rate FROM x WHERE promotion_type IS NULL GROUP BY ALL),
s AS (SELECT store_id, promotion_type, CAST(sum(u) AS BIGINT) AS promoted_units, sum(rate) AS expected_units
      FROM x JOIN b USING (store_id, product_id) WHERE promotion_type IS NOT NULL GROUP BY ALL)
SELECT *, promoted_units / nullif(expected_units, 0) AS response,
       sum(promoted_units) OVER w / nullif(sum(expected_units) OVER w, 0) AS chain_response
FROM s WINDOW w AS (PARTITION BY promotion_type)"""

# Deliveries are taken apart into single units, and each month adds up those it uses.
GROSS_MARGIN_FIFO = _with(SALES_FACT, PURCHASE_FACT) + """,
got AS (SELECT store_id, product_id, cost_amount, quantity, unnest(generate_series(1, quantity)) AS k, delivery_date, order_id, line_no
        FROM purchases WHERE delivery_status = 'delivered' AND quantity > 0 AND cost_amount IS NOT NULL),
unit AS (SELECT *, row_number() OVER (PARTITION BY store_id, product_id ORDER BY delivery_date, order_id, line_no, k) AS n FROM got),
c AS (SELECT store_id, product_id, n, CAST(round(CAST(sum(CASE WHEN k = quantity THEN cost_amount ELSE 0 END) OVER (PARTITION BY store_id, product_id ORDER BY n) AS DOUBLE)
             + CASE WHEN k < quantity THEN CAST(cost_amount AS DOUBLE) * k / quantity ELSE 0 END + 1e-8, 2) AS DECIMAL(28,2)) AS spent FROM unit),
total AS (SELECT store_id, product_id, max(n) AS total FROM c GROUP BY ALL),
m AS (SELECT store_id, product_id, CAST(date_trunc('month', sale_date) AS DATE) AS month, CAST(sum(quantity) AS BIGINT) AS units,
             CAST(sum(net_amount) AS DECIMAL(28,2)) AS net_sales FROM sales WHERE product_id <> -1 GROUP BY ALL),
p AS (SELECT m.*, greatest(0, least(COALESCE(total, 0), sum(units) OVER (PARTITION BY store_id, product_id ORDER BY month))) AS b,
             greatest(0, least(COALESCE(total, 0), sum(units) OVER (PARTITION BY store_id, product_id ORDER BY month) - units)) AS a
      FROM m LEFT JOIN total USING (store_id, product_id)),
q AS (SELECT p.*, CAST(b - a AS BIGINT) AS costed_units, CAST(COALESCE(e.spent, 0) - COALESCE(s.spent, 0) AS DECIMAL(28,2)) AS cost
      FROM p LEFT JOIN c e ON e.store_id = p.store_id AND e.product_id = p.product_id AND e.n = b
      LEFT JOIN c s ON s.store_id = p.store_id AND s.product_id = p.product_id AND s.n = a)
SELECT store_id, product_id, month, units, net_sales, costed_units, cost, CASE WHEN costed_units = units THEN net_sales - cost END AS margin FROM q"""

MONTH_END_CLOSE = _with(SALES_FACT) + """,
m AS (SELECT DISTINCT CAST(date_trunc('month', t) AS DATE) AS month FROM (SELECT exported_at AS t FROM pos_scans UNION ALL SELECT scan_ts FROM pos_scans)),
b AS (SELECT transaction_id, line_no, min(month) AS booked_month FROM sales JOIN m ON month >= date_trunc('month', sale_date)
      AND exported_at < month + INTERVAL 1 MONTH + INTERVAL 3 DAY GROUP BY ALL)
SELECT store_id, booked_month, CAST(date_trunc('month', sale_date) AS DATE) AS sale_month, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(net_amount) AS DECIMAL(28,2)) AS net_sales FROM sales JOIN b USING (transaction_id, line_no) GROUP BY ALL"""

ABSENCE_WORK_CONFLICTS = _with(SALES_FACT, ABSENCE_FACT, OVERTIME_FACT.replace(HOME + ",", "")) + """,
x AS (SELECT a.employee_id, a.absence_date, a.category, a.hours AS absence_hours,
             (SELECT count(DISTINCT transaction_id) FROM sales s WHERE s.employee_id = a.employee_id AND s.sale_date = a.absence_date) AS transactions,
             (SELECT count(DISTINCT store_id) FROM sales s WHERE s.employee_id = a.employee_id AND s.sale_date = a.absence_date) AS stores,
             COALESCE((SELECT sum(hours) FROM overtime o WHERE o.employee_id = a.employee_id AND o.work_date = a.absence_date), 0) AS overtime_hours
      FROM absence a)
SELECT * FROM x WHERE transactions > 0 OR overtime_hours > 0"""

ORACLES.update({
    "store_promotion_response": STORE_PROMOTION_RESPONSE,
    "gross_margin_fifo": GROSS_MARGIN_FIFO,
    "month_end_close": MONTH_END_CLOSE,
})
