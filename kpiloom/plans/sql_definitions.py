"""SQL definitions (DuckDB dialect) stating what the jobs return, over views named like the tables.

Each constant is an independent statement of a job's result, written directly in
SQL over the raw tables; the test suite runs it in DuckDB and compares it with the
Spark job row by row. Shared definitions (current incidents, the flat view, clean
retail lines) are common table expressions prefixed to each statement.
"""

from __future__ import annotations

TELECOM = "'Telecom Service Assurance'"
RETAIL = "'Retail Sales Analytics'"

# Current incidents, the flat incident view and the clean retail lines.
BASE_CTES = """
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY incident_id ORDER BY load_ts DESC) AS rn FROM fact_incident
  ) WHERE rn = 1
),
flat AS (
  SELECT d.date_id, d.date, d.year, d.quarter, d.month_number, d.month_name, d.month_short, d.year_month,
         s.site_id, s.zone, s.state_ut, s.circle, s.city, s.site_cluster, s.site_type,
         v.vendortech_id, v.vendor, v.technology,
         f.incident_id, f.fault_id, f.fault_name, f.fault_category, f.network_layer, f.fault_type, f.severity,
         f.resolution_type, f.resolution_minutes, f.sla_target_minutes,
         CASE WHEN lower(trim(f.sla_breach)) = 'yes' THEN 1 ELSE 0 END AS sla_breach_flag,
         f.customers_impacted, f.dispatch_required, f.dispatch_cost, f.estimated_operational_cost,
         f.estimated_service_impact_cost, f.estimated_total_incident_cost, f.repeat_fault, f.escalation
  FROM cur f
  JOIN dim_date d ON f.date_id = d.date_id
  JOIN dim_site s ON f.site_id = s.site_id
  JOIN dim_vendortechnology v ON f.vendortech_id = v.vendortech_id
),
lines AS (SELECT DISTINCT ON (line_id) * FROM retail_lines),
clean AS (
  SELECT * REPLACE (CAST(try_strptime(order_date, '%d-%m-%Y') AS DATE) AS order_date) FROM lines
  WHERE regexp_matches(order_date, '^[0-9]{2}-[0-9]{2}-[0-9]{4}$')
    AND try_strptime(order_date, '%d-%m-%Y') IS NOT NULL
)
"""


def _pct(x: str) -> str:
    return f"replace(format('{{:,.2f}}', ({x}) * 100), ',', '') || '%'"


def _money(x: str) -> str:
    return f"CASE WHEN ({x}) < 0 THEN '-' ELSE '' END || '₹' || format('{{:,.2f}}', abs({x}))"


def _round2(x: str) -> str:
    return f"CAST(replace(format('{{:,.2f}}', {x}), ',', '') AS DOUBLE)"


def _direction(cur: str, prev: str) -> str:
    ch = f"(({cur}) - ({prev})) / ({prev}) * 100"
    return f"CASE WHEN abs({ch}) < 1 THEN 'Stable' WHEN {ch} > 0 THEN 'Increase' ELSE 'Decrease' END"


INCIDENT_KPI_COLUMNS = """
  count(*) AS incident_count,
  avg(sla_breach_flag) AS sla_breach_rate,
  avg(resolution_minutes) AS avg_resolution_time,
  CAST(sum(estimated_total_incident_cost) AS DOUBLE) AS total_cost,
  CAST(sum(dispatch_cost) AS DOUBLE) AS dispatch_cost,
  CAST(sum(customers_impacted) AS BIGINT) AS customers_impacted,
  CAST(sum(estimated_total_incident_cost) AS DOUBLE) / nullif(count(*), 0) AS cost_per_incident
"""

RETAIL_KPI_COLUMNS = """
  CAST(sum(sales) AS DOUBLE) AS sales,
  CAST(sum(profit) AS DOUBLE) AS profit,
  CAST(sum(profit) AS DOUBLE) / nullif(CAST(sum(sales) AS DOUBLE), 0) AS profit_margin,
  CAST(sum(sales) AS DOUBLE) / nullif(count(order_id), 0) AS average_order_value,
  count(*) AS orders,
  CAST(sum(quantity) AS BIGINT) AS quantity,
  avg(time_for_shipping) AS avg_shipping_days,
  CAST(sum(shipping_cost) AS DOUBLE) AS shipping_cost
"""

INCIDENT_KPIS_SQL = BASE_CTES + f"""
, k AS (SELECT {INCIDENT_KPI_COLUMNS} FROM flat)
SELECT * FROM (
  SELECT 1 AS position, 'incident_count' AS metric, CAST(incident_count AS DOUBLE) AS value FROM k
  UNION ALL SELECT 2, 'sla_breach_rate', sla_breach_rate FROM k
  UNION ALL SELECT 3, 'avg_resolution_time', avg_resolution_time FROM k
  UNION ALL SELECT 4, 'total_cost', total_cost FROM k
  UNION ALL SELECT 5, 'dispatch_cost', dispatch_cost FROM k
  UNION ALL SELECT 6, 'customers_impacted', CAST(customers_impacted AS DOUBLE) FROM k
  UNION ALL SELECT 7, 'cost_per_incident', cost_per_incident FROM k
)
"""

RETAIL_KPIS_SQL = BASE_CTES + f"""
, k AS (SELECT {RETAIL_KPI_COLUMNS} FROM clean)
SELECT * FROM (
  SELECT 1 AS position, 'sales' AS metric, sales AS value FROM k
  UNION ALL SELECT 2, 'profit', profit FROM k
  UNION ALL SELECT 3, 'profit_margin', profit_margin FROM k
  UNION ALL SELECT 4, 'average_order_value', average_order_value FROM k
  UNION ALL SELECT 5, 'orders', CAST(orders AS DOUBLE) FROM k
  UNION ALL SELECT 6, 'quantity', CAST(quantity AS DOUBLE) FROM k
  UNION ALL SELECT 7, 'avg_shipping_days', avg_shipping_days FROM k
  UNION ALL SELECT 8, 'shipping_cost', shipping_cost FROM k
)
"""

SLA_BREACH_RATE_STATUS_SQL = BASE_CTES + f"""
, r AS (SELECT avg(sla_breach_flag) AS value FROM flat)
SELECT 'sla_breach_rate' AS metric, value,
       CASE WHEN value IS NULL THEN NULL ELSE {_pct('value')} END AS display_value,
       CASE WHEN value IS NULL THEN NULL WHEN value <= 0.06 THEN 'Good' WHEN value <= 0.10 THEN 'Warning'
            ELSE 'Critical' END AS status
FROM r
"""

INCIDENT_KPIS_BY_ZONE_SQL = BASE_CTES + f"SELECT zone, {INCIDENT_KPI_COLUMNS} FROM flat GROUP BY zone"

RETAIL_KPIS_BY_MARKET_SEGMENT_SQL = BASE_CTES + f"SELECT market, segment, {RETAIL_KPI_COLUMNS} FROM clean GROUP BY market, segment"

MONTHLY_CIRCLE_KPIS_SQL = BASE_CTES + """
SELECT year_month, circle, count(*) AS incident_count, avg(sla_breach_flag) AS sla_breach_rate,
       avg(resolution_minutes) AS avg_resolution_time,
       CAST(sum(estimated_total_incident_cost) AS DOUBLE) AS total_cost,
       CAST(sum(customers_impacted) AS BIGINT) AS customers_impacted,
       CAST(sum(estimated_total_incident_cost) AS DOUBLE) / count(*) AS cost_per_incident
FROM flat GROUP BY year_month, circle
"""

INCIDENT_WEEKLY_SERIES_SQL = BASE_CTES + f"""
SELECT CAST(date_trunc('week', date) AS DATE) AS week_start, {INCIDENT_KPI_COLUMNS}
FROM flat GROUP BY 1
"""

RETAIL_WEEKLY_SERIES_SQL = BASE_CTES + f"""
SELECT CAST(date_trunc('week', order_date) AS DATE) AS week_start, {RETAIL_KPI_COLUMNS}
FROM clean GROUP BY 1
"""

REPORTING_PERIODS_SQL = BASE_CTES + f"""
SELECT {TELECOM} AS project, strftime(min(date), '%Y-%m-%d') AS start_date, strftime(max(date), '%Y-%m-%d') AS end_date FROM flat
UNION ALL
SELECT {RETAIL}, strftime(min(order_date), '%Y-%m-%d'), strftime(max(order_date), '%Y-%m-%d') FROM clean
"""

INCIDENT_BREACH_RATE_IN_RANGE_SQL = BASE_CTES + """
SELECT DATE '2025-01-01' AS start_date, DATE '2025-03-31' AS end_date, count(*) AS incidents,
       avg(sla_breach_flag) AS breach_rate, avg(resolution_minutes) AS avg_resolution_time
FROM flat WHERE date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'
"""

KPI_COST_SHARES_SQL = BASE_CTES + """
, s AS (SELECT CAST(sum(estimated_total_incident_cost) AS DOUBLE) AS t, CAST(sum(dispatch_cost) AS DOUBLE) AS d,
               CAST(sum(estimated_service_impact_cost) AS DOUBLE) AS i FROM flat)
SELECT t AS total_cost, d / nullif(t, 0) AS dispatch_cost_share, i / nullif(t, 0) AS service_impact_cost_share FROM s
"""

KPI_FLAG_RATES_SQL = BASE_CTES + """
SELECT avg(CASE WHEN lower(trim(escalation)) = 'yes' THEN 1 ELSE 0 END) AS escalation_rate,
       avg(CASE WHEN lower(trim(repeat_fault)) = 'yes' THEN 1 ELSE 0 END) AS repeat_fault_rate,
       avg(CASE WHEN lower(trim(dispatch_required)) = 'yes' THEN 1 ELSE 0 END) AS dispatch_rate
FROM flat
"""


def _comparison(source: str, date_col: str, days: int, value: str, by: str | None, nulls_ok_count: bool) -> str:
    """Latest ``days`` against the ``days`` before, anchored on the latest date overall."""
    keys = f"{by}, " if by else ""
    grp = f"GROUP BY {by}" if by else ""
    cur = f"{value.format(cond=f'{date_col} BETWEEN a.l - {days - 1} AND a.l')}"
    prev = f"{value.format(cond=f'{date_col} BETWEEN a.l - {2 * days - 1} AND a.l - {days}')}"
    return f"""
, a AS (SELECT max({date_col}) AS l FROM {source}),
w AS (SELECT {keys}{cur} AS cur, {prev} AS prev FROM {source}, a {grp})
SELECT {keys}'Last {days} Days' AS "window", CAST(cur AS DOUBLE) AS current, CAST(prev AS DOUBLE) AS previous,
       {_round2('(cur - prev) / prev * 100')} AS change_pct, {_direction('cur', 'prev')} AS direction
FROM w WHERE cur IS NOT NULL AND prev IS NOT NULL AND prev <> 0
"""


BREACH_RATE_7DAY_COMPARISON_SQL = BASE_CTES + _comparison(
    "flat", "date", 7, "avg(CASE WHEN {cond} THEN sla_breach_flag END)", None, False
)

INCIDENT_COUNT_7DAY_COMPARISON_SQL = BASE_CTES + _comparison(
    "flat", "date", 7, "count(CASE WHEN {cond} THEN 1 END)", None, True
)

ZONE_BREACH_RATE_COMPARISON_SQL = BASE_CTES + """
, a AS (SELECT max(date) AS l FROM flat),
w AS (SELECT zone, avg(CASE WHEN date BETWEEN a.l - 6 AND a.l THEN sla_breach_flag END) AS cur,
             avg(CASE WHEN date BETWEEN a.l - 13 AND a.l - 7 THEN sla_breach_flag END) AS prev
      FROM flat, a GROUP BY zone)
SELECT zone, cur AS current, prev AS previous, """ + _round2("(cur - prev) / prev * 100") + " AS change_pct, " + _direction(
    "cur", "prev"
) + """ AS direction FROM w WHERE cur IS NOT NULL AND prev IS NOT NULL AND prev <> 0
"""

MARKET_SALES_28DAY_COMPARISON_SQL = BASE_CTES + """
, a AS (SELECT max(order_date) AS l FROM clean),
w AS (SELECT market, CAST(sum(CASE WHEN order_date BETWEEN a.l - 27 AND a.l THEN sales END) AS DOUBLE) AS cur,
             CAST(sum(CASE WHEN order_date BETWEEN a.l - 55 AND a.l - 28 THEN sales END) AS DOUBLE) AS prev
      FROM clean, a GROUP BY market)
SELECT market, 'Last 28 Days' AS "window", cur AS current, prev AS previous, """ + _round2(
    "(cur - prev) / prev * 100"
) + " AS change_pct, " + _direction("cur", "prev") + """ AS direction
FROM w WHERE cur IS NOT NULL AND prev IS NOT NULL AND prev <> 0
"""

DAILY_BREACH_RATE_ROLLING_7DAY_SQL = BASE_CTES + """
, d AS (SELECT date AS day, count(*) AS n, sum(sla_breach_flag) AS s FROM flat GROUP BY date),
cal AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d),
r AS (
  SELECT c.day,
         (SELECT coalesce(sum(n), 0) FROM d WHERE d.day BETWEEN c.day - 6 AND c.day) AS cn,
         (SELECT sum(s) FROM d WHERE d.day BETWEEN c.day - 6 AND c.day) AS cs,
         (SELECT coalesce(sum(n), 0) FROM d WHERE d.day BETWEEN c.day - 13 AND c.day - 7) AS pn,
         (SELECT sum(s) FROM d WHERE d.day BETWEEN c.day - 13 AND c.day - 7) AS ps
  FROM cal c
)
SELECT day, CAST(cn AS BIGINT) AS current_rows, CAST(cs AS DOUBLE) / nullif(cn, 0) AS current_rate,
       CAST(pn AS BIGINT) AS previous_rows, CAST(ps AS DOUBLE) / nullif(pn, 0) AS previous_rate,
       CASE WHEN cn = 0 OR pn = 0 OR ps = 0 THEN NULL ELSE
         """ + _direction("CAST(cs AS DOUBLE) / cn", "CAST(ps AS DOUBLE) / pn") + """ END AS direction
FROM r
"""


def _top(source: str, name: str, dim: str, value: str, desc: bool, k: int) -> str:
    order = "DESC" if desc else "ASC"
    return f"""
SELECT '{name}' AS diagnostic, CAST(row_number() OVER (ORDER BY value {order}, category ASC NULLS LAST) AS INTEGER) AS rank,
       category, value
FROM (SELECT CAST({dim} AS VARCHAR) AS category, {value} AS value FROM {source} GROUP BY {dim}) WHERE value IS NOT NULL
QUALIFY rank <= {k}
"""


INCIDENT_BREACH_DIAGNOSTICS_SQL = BASE_CTES + f"""
SELECT diagnostic, rank, category, value, {_pct('value')} AS display FROM (
  {_top('flat', 'top_state', 'state_ut', 'avg(sla_breach_flag)', True, 3)}
  UNION ALL {_top('flat', 'top_vendor', 'vendor', 'avg(sla_breach_flag)', True, 3)}
  UNION ALL {_top('flat', 'top_fault', 'fault_category', 'avg(sla_breach_flag)', True, 3)}
)
"""

RETAIL_DIAGNOSTICS_SQL = BASE_CTES + f"""
SELECT diagnostic, rank, category, value, {_money('value')} AS display FROM (
  {_top('clean', 'top_sales_market', 'market', 'CAST(sum(sales) AS DOUBLE)', True, 3)}
  UNION ALL {_top('clean', 'top_profit_category', 'category', 'CAST(sum(profit) AS DOUBLE)', True, 3)}
  UNION ALL {_top('clean', 'bottom_profit_subcategory', 'sub_category', 'CAST(sum(profit) AS DOUBLE)', False, 3)}
  UNION ALL {_top('clean', 'top_shipping_cost_ship_mode', 'ship_mode', 'CAST(sum(shipping_cost) AS DOUBLE)', True, 3)}
)
"""

LOWEST_PROFIT_SUBCATEGORY_HEADLINE_SQL = BASE_CTES + f"""
, b AS ({_top('clean', 'bottom_profit_subcategory', 'sub_category', 'CAST(sum(profit) AS DOUBLE)', False, 1)})
SELECT (SELECT 'Lowest Profit Subcategory: ' || category || ' (' || {_money('value')} || ')' FROM b) AS headline
"""

TOP_VENDORS_BY_BREACH_PER_ZONE_SQL = BASE_CTES + f"""
SELECT zone, CAST(row_number() OVER (PARTITION BY zone ORDER BY value DESC, vendor ASC NULLS LAST) AS INTEGER) AS rank,
       vendor, value, incidents, {_pct('value')} AS display
FROM (SELECT zone, vendor, avg(sla_breach_flag) AS value, count(*) AS incidents FROM flat GROUP BY zone, vendor)
QUALIFY rank <= 3
"""

BOTTOM_PROFIT_COUNTRIES_SQL = BASE_CTES + f"""
SELECT CAST(row_number() OVER (ORDER BY value ASC, country ASC NULLS LAST) AS INTEGER) AS rank, country, value, sales,
       {_money('value')} AS display
FROM (SELECT country, CAST(sum(profit) AS DOUBLE) AS value, CAST(sum(sales) AS DOUBLE) AS sales FROM clean GROUP BY country)
WHERE value IS NOT NULL QUALIFY rank <= 5
"""

TOP_COST_SITES_SQL = BASE_CTES + """
SELECT CAST(row_number() OVER (ORDER BY total_cost DESC, site_id ASC) AS INTEGER) AS rank, site_id, zone, state_ut,
       incidents, breach_rate, total_cost
FROM (SELECT site_id, min(zone) AS zone, min(state_ut) AS state_ut, count(*) AS incidents,
             avg(sla_breach_flag) AS breach_rate, CAST(sum(estimated_total_incident_cost) AS DOUBLE) AS total_cost
      FROM flat GROUP BY site_id)
WHERE total_cost IS NOT NULL QUALIFY rank <= 10
"""

REPEAT_FAULT_HOTSPOTS_SQL = BASE_CTES + """
SELECT CAST(row_number() OVER (ORDER BY repeat_incidents DESC, site_id ASC) AS INTEGER) AS rank, site_id,
       repeat_incidents, incidents, CAST(repeat_incidents AS DOUBLE) / incidents AS repeat_rate
FROM (SELECT site_id, CAST(sum(CASE WHEN lower(trim(repeat_fault)) = 'yes' THEN 1 ELSE 0 END) AS BIGINT) AS repeat_incidents,
             count(*) AS incidents FROM flat GROUP BY site_id)
QUALIFY rank <= 20
"""

VENDOR_TECHNOLOGY_SCORECARD_SQL = BASE_CTES + """
SELECT vendor, technology, count(*) AS incidents, avg(sla_breach_flag) AS sla_breach_rate,
       avg(resolution_minutes) AS avg_resolution_time, CAST(sum(estimated_total_incident_cost) AS DOUBLE) AS total_cost,
       CASE WHEN avg(sla_breach_flag) <= 0.06 THEN 'Good' WHEN avg(sla_breach_flag) <= 0.10 THEN 'Warning'
            ELSE 'Critical' END AS status
FROM flat GROUP BY vendor, technology
"""

ESCALATION_BY_SEVERITY_SQL = BASE_CTES + """
SELECT upper(trim(severity)) AS severity, count(*) AS incidents,
       avg(CASE WHEN lower(trim(escalation)) = 'yes' THEN 1 ELSE 0 END) AS escalation_rate,
       avg(CASE WHEN lower(trim(dispatch_required)) = 'yes' THEN 1 ELSE 0 END) AS dispatch_rate,
       avg(sla_breach_flag) AS sla_breach_rate, avg(resolution_minutes) AS avg_resolution_time
FROM flat GROUP BY 1
"""

RESOLUTION_VS_SEVERITY_BASELINE_SQL = BASE_CTES + """
, r AS (SELECT zone, upper(trim(severity)) AS sev, resolution_minutes FROM flat
        WHERE resolution_minutes IS NOT NULL AND severity IS NOT NULL),
m AS (SELECT sev, avg(resolution_minutes) AS m FROM r GROUP BY sev)
SELECT zone, count(*) AS incidents, avg(resolution_minutes) AS actual, avg(m) AS expected,
       avg(resolution_minutes) / avg(m) AS ratio
FROM r JOIN m USING (sev) GROUP BY zone
"""

INCIDENT_DIMENSION_PROFILE_SQL = BASE_CTES + " UNION ALL ".join(
    f"""SELECT '{d}' AS dimension, CAST({d} AS VARCHAR) AS value, count(*) AS incidents, avg(sla_breach_flag) AS breach_rate,
       avg(resolution_minutes) AS avg_resolution_time, CAST(sum(estimated_total_incident_cost) AS DOUBLE) AS total_cost
FROM flat GROUP BY {d}
"""
    for d in ["state_ut", "city", "zone", "vendor", "technology", "severity", "fault_category", "resolution_type"]
)

LOSS_MAKING_SUBCATEGORIES_SQL = BASE_CTES + """
SELECT category, sub_category, count(*) AS lines, count(CASE WHEN profit < 0 THEN 1 END) AS loss_lines,
       CAST(count(CASE WHEN profit < 0 THEN 1 END) AS DOUBLE) / count(*) AS loss_share,
       CAST(sum(profit) AS DOUBLE) AS total_profit, CAST(sum(sales) AS DOUBLE) AS total_sales
FROM clean GROUP BY category, sub_category
"""

DISCOUNT_MARGIN_PROFILE_SQL = BASE_CTES + """
SELECT discount, count(*) AS lines, CAST(sum(sales) AS DOUBLE) AS sales, CAST(sum(profit) AS DOUBLE) AS profit,
       CAST(sum(profit) AS DOUBLE) / nullif(CAST(sum(sales) AS DOUBLE), 0) AS profit_margin
FROM clean GROUP BY discount
"""

SHIPPING_BY_MODE_PRIORITY_SQL = BASE_CTES + """
SELECT ship_mode, order_priority, count(*) AS lines, avg(time_for_shipping) AS avg_shipping_days,
       CAST(sum(shipping_cost) AS DOUBLE) AS shipping_cost, CAST(sum(shipping_cost) AS DOUBLE) / count(*) AS shipping_cost_per_line
FROM clean GROUP BY ship_mode, order_priority
"""

RETAIL_MONTHLY_BY_MARKET_SQL = BASE_CTES + """
SELECT strftime(order_date, '%Y-%m') AS month, market, CAST(sum(sales) AS DOUBLE) AS sales,
       CAST(sum(profit) AS DOUBLE) AS profit, CAST(sum(profit) AS DOUBLE) / nullif(CAST(sum(sales) AS DOUBLE), 0) AS profit_margin,
       count(*) AS lines, count(DISTINCT order_id) AS distinct_orders
FROM clean GROUP BY 1, 2
"""

RETAIL_LINES_QUARANTINE_SQL = BASE_CTES + """
SELECT line_id, order_id, order_date, CASE WHEN order_date IS NULL THEN 'missing_date' ELSE 'bad_date' END AS reason
FROM lines
WHERE order_date IS NULL OR NOT regexp_matches(order_date, '^[0-9]{2}-[0-9]{2}-[0-9]{4}$')
   OR try_strptime(order_date, '%d-%m-%Y') IS NULL
"""

FLAT_VIEW_ROW_AUDIT_SQL = BASE_CTES + """
, k AS (
  SELECT c.incident_id,
         (SELECT count(*) FROM dim_date d WHERE d.date_id = c.date_id) AS nd,
         (SELECT count(*) FROM dim_site s WHERE s.site_id = c.site_id) AS ns,
         (SELECT count(*) FROM dim_vendortechnology v WHERE v.vendortech_id = c.vendortech_id) AS nv
  FROM cur c
)
SELECT count(*) AS current_incidents,
       count(CASE WHEN nd = 0 THEN 1 END) AS dropped_date,
       count(CASE WHEN nd > 0 AND ns = 0 THEN 1 END) AS dropped_site,
       count(CASE WHEN nd > 0 AND ns > 0 AND nv = 0 THEN 1 END) AS dropped_vendortech,
       count(CASE WHEN nd > 0 AND ns > 0 AND nv > 0 THEN 1 END) AS kept_incidents,
       (SELECT count(*) FROM flat) AS flat_rows,
       (SELECT count(*) FROM flat) - count(CASE WHEN nd > 0 AND ns > 0 AND nv > 0 THEN 1 END) AS extra_rows
FROM k
"""

REPORT_COVERAGE_SQL = """
WITH k AS (SELECT project, kpi FROM kpi_model)
SELECT report_id, count(*) AS requested, count(CASE WHEN k.kpi IS NOT NULL THEN 1 END) AS succeeded,
       CAST(count(CASE WHEN k.kpi IS NOT NULL THEN 1 END) AS DOUBLE) / count(*) AS coverage,
       CAST(count(CASE WHEN k.kpi IS NOT NULL THEN 1 END) AS DOUBLE) / count(*) >= 0.5 AS sufficient
FROM report_requests r LEFT JOIN k ON r.project = k.project AND r.kpi = k.kpi
GROUP BY report_id
"""


def _route(rules: list[tuple[list[str], list[str], bool]]) -> str:
    q = "lower(question)"
    parts = []
    for keywords, kpis, require_all in rules:
        joiner = " AND " if require_all else " OR "
        cond = joiner.join(f"contains({q}, '{k}')" for k in keywords)
        arr = "[" + ", ".join(f"'{k}'" for k in kpis) + "]"
        parts.append(f"WHEN {cond} THEN {arr}")
    return "CASE WHEN question IS NULL THEN CAST([] AS VARCHAR[]) " + " ".join(parts) + " ELSE CAST([] AS VARCHAR[]) END"


_RETAIL_ALL = ["sales", "profit", "profit_margin", "average_order_value", "orders", "quantity", "avg_shipping_days", "shipping_cost"]
_TELECOM_ALL = ["incident_count", "sla_breach_rate", "avg_resolution_time", "total_cost", "dispatch_cost", "customers_impacted", "cost_per_incident"]

ROUTE_RETAIL_QUESTIONS_SQL = f"""
SELECT question_id, kpis, len(kpis) > 0 AS routed FROM (
  SELECT question_id, {_route([
    (["business performance"], _RETAIL_ALL, False),
    (["profit margin"], ["profit_margin"], False),
    (["shipping cost"], ["shipping_cost"], False),
    (["sales"], ["sales"], False),
    (["tables", "subcategory", "lose money", "loss", "profit"], ["profit"], False),
  ])} AS kpis FROM questions WHERE project = {RETAIL})
"""

ROUTE_INCIDENT_QUESTIONS_SQL = f"""
SELECT question_id, kpis, len(kpis) > 0 AS routed FROM (
  SELECT question_id, {_route([
    (["service assurance", "business performance", "summary", "management", "focus", "priority"], _TELECOM_ALL, False),
    (["incident count", "total incident", "incidents"], ["incident_count"], False),
    (["sla", "breach", "vendor", "tejas", "zte", "nokia", "goa", "bihar", "uttarakhand", "optical network",
      "power & environment", "access equipment", "field engineer", "hire", "replace"], ["sla_breach_rate"], False),
    (["resolution"], ["avg_resolution_time"], False),
    (["dispatch"], ["dispatch_cost"], False),
    (["customer", "impact"], ["customers_impacted"], True),
    (["cost per incident"], ["cost_per_incident"], False),
    (["cost-to-serve", "cost to serve", "total cost"], ["total_cost"], False),
  ])} AS kpis FROM questions WHERE project = {TELECOM})
"""


# KPI values of both projects joined to the model, with display text and report status.
FACTS_CTES = BASE_CTES + f"""
, ik AS (SELECT {INCIDENT_KPI_COLUMNS} FROM flat),
rk AS (SELECT {RETAIL_KPI_COLUMNS} FROM clean),
kv AS (
  SELECT {TELECOM} AS project, 'incident_count' AS metric, CAST(incident_count AS DOUBLE) AS value FROM ik
  UNION ALL SELECT {TELECOM}, 'sla_breach_rate', sla_breach_rate FROM ik
  UNION ALL SELECT {TELECOM}, 'avg_resolution_time', avg_resolution_time FROM ik
  UNION ALL SELECT {TELECOM}, 'total_cost', total_cost FROM ik
  UNION ALL SELECT {TELECOM}, 'dispatch_cost', dispatch_cost FROM ik
  UNION ALL SELECT {TELECOM}, 'customers_impacted', CAST(customers_impacted AS DOUBLE) FROM ik
  UNION ALL SELECT {TELECOM}, 'cost_per_incident', cost_per_incident FROM ik
  UNION ALL SELECT {RETAIL}, 'sales', sales FROM rk
  UNION ALL SELECT {RETAIL}, 'profit', profit FROM rk
  UNION ALL SELECT {RETAIL}, 'profit_margin', profit_margin FROM rk
  UNION ALL SELECT {RETAIL}, 'average_order_value', average_order_value FROM rk
  UNION ALL SELECT {RETAIL}, 'orders', CAST(orders AS DOUBLE) FROM rk
  UNION ALL SELECT {RETAIL}, 'quantity', CAST(quantity AS DOUBLE) FROM rk
  UNION ALL SELECT {RETAIL}, 'avg_shipping_days', avg_shipping_days FROM rk
  UNION ALL SELECT {RETAIL}, 'shipping_cost', shipping_cost FROM rk
),
model AS (SELECT DISTINCT * FROM kpi_model),
facts AS (
  SELECT m.project, m.position, m.kpi AS metric, m.label, m.display_format, m.direction, m.good, m.warning, kv.value,
    CASE WHEN kv.value IS NULL THEN NULL
         WHEN m.display_format = 'integer' THEN format('{{:,.0f}}', kv.value)
         WHEN m.display_format = 'percent' THEN {_pct('kv.value')}
         WHEN m.display_format = 'minutes' THEN replace(format('{{:,.2f}}', kv.value), ',', '') || ' minutes'
         WHEN m.display_format = 'days' THEN replace(format('{{:,.2f}}', kv.value), ',', '') || ' days'
         WHEN m.display_format = 'currency' THEN {_money('kv.value')} END AS display_value,
    CASE WHEN kv.value IS NULL THEN NULL WHEN m.good IS NULL THEN 'Descriptive'
         WHEN m.direction = 'lower_is_better' THEN
           CASE WHEN kv.value <= m.good THEN 'Good' WHEN kv.value <= m.warning THEN 'Warning' ELSE 'Critical' END
         ELSE 'Invalid Rule' END AS status
  FROM model m JOIN kv ON kv.project = m.project AND kv.metric = m.kpi
)
"""

KPI_DISPLAY_VALUES_SQL = FACTS_CTES + "SELECT project, metric, value, display_format, display_value FROM facts"

RECONCILIATION_CTES = FACTS_CTES + """
, rec AS (
  SELECT e.project, e.kpi, e.expected, f.value AS actual,
    CASE WHEN f.metric IS NULL THEN concat('Calculation failed: Unknown KPI: ', chr(39), e.kpi, chr(39))
         WHEN f.value IS NULL THEN 'No data returned'
         WHEN e.expected IS NULL THEN 'No expected value'
         WHEN NOT isnan(f.value) AND NOT isnan(e.expected)
              AND (f.value = e.expected OR NOT isinf(f.value) AND NOT isinf(e.expected) AND abs(f.value - e.expected)
                   <= greatest(1e-6 * greatest(abs(f.value), abs(e.expected)), 1e-9)) THEN NULL
         ELSE 'Value does not match ground truth' END AS reason
  FROM kpi_expectations e LEFT JOIN facts f ON f.project = e.project AND f.metric = e.kpi
)
"""

KPI_RECONCILIATION_SQL = RECONCILIATION_CTES + "SELECT project, kpi, expected, actual, reason IS NULL AS passed, reason FROM rec"

KPI_RECONCILIATION_GATE_SQL = RECONCILIATION_CTES + """
SELECT p.project, count(rec.kpi) AS checked, count(CASE WHEN rec.reason IS NOT NULL THEN 1 END) AS failed,
       count(CASE WHEN rec.reason IS NOT NULL THEN 1 END) = 0 AS open
FROM (SELECT DISTINCT project FROM kpi_model) p LEFT JOIN rec ON rec.project = p.project
GROUP BY p.project
"""

RESULTS_CTES = FACTS_CTES + """
, res AS (
  SELECT r.report_id, r.position, r.project, r.kpi,
    CASE WHEN r.kpi IS NULL THEN 'Unknown KPI: None'
         WHEN f.metric IS NULL THEN concat('Unknown KPI: ', chr(39), r.kpi, chr(39))
         WHEN f.value IS NULL THEN 'No data available for this KPI.' END AS error,
    f.value, f.display_value, f.status, f.label
  FROM report_requests r LEFT JOIN facts f ON f.project = r.project AND f.metric = r.kpi
)
"""

REPORT_METRIC_RESULTS_SQL = RESULTS_CTES + """
SELECT report_id, position, project, kpi, error IS NULL AS success, error,
       CASE WHEN error IS NULL THEN value END AS value,
       CASE WHEN error IS NULL THEN display_value END AS display_value,
       CASE WHEN error IS NULL THEN status END AS status
FROM res
"""

REPORT_SCORECARDS_SQL = RESULTS_CTES + """
SELECT report_id, position, label, display_value, status FROM res WHERE error IS NULL
"""

INCIDENT_SCORECARD_SQL = FACTS_CTES + f"""
SELECT position, label, display_value, status FROM facts WHERE project = {TELECOM} AND value IS NOT NULL
"""

DIMENSION_DUPLICATE_KEYS_SQL = BASE_CTES + """
, d AS (
  SELECT 'dim_date' AS table_name, CAST(date_id AS BIGINT) AS key_value, count(*) AS n_rows,
         count(DISTINCT (date_id, date, year, quarter, month_number, month_name, month_short, year_month)) AS n_distinct_rows
  FROM dim_date GROUP BY date_id HAVING count(*) > 1
  UNION ALL
  SELECT 'dim_site', site_id, count(*), count(DISTINCT (site_id, zone, state_ut, circle, city, site_cluster, site_type))
  FROM dim_site GROUP BY site_id HAVING count(*) > 1
  UNION ALL
  SELECT 'dim_vendortechnology', vendortech_id, count(*), count(DISTINCT (vendortech_id, vendor, technology))
  FROM dim_vendortechnology GROUP BY vendortech_id HAVING count(*) > 1
)
SELECT d.table_name, d.key_value, d.n_rows, d.n_distinct_rows,
  (SELECT count(DISTINCT c.incident_id) FROM cur c WHERE
     (d.table_name = 'dim_date' AND c.date_id = d.key_value) OR
     (d.table_name = 'dim_site' AND c.site_id = d.key_value) OR
     (d.table_name = 'dim_vendortechnology' AND c.vendortech_id = d.key_value)) AS incidents_affected
FROM d
"""

INCIDENT_FEED_VALIDATION_SQL = """
WITH a AS (
  SELECT incident_id, load_ts, count(*) AS n_copies, any_value(date_id) AS date_id, any_value(site_id) AS site_id,
         any_value(vendortech_id) AS vendortech_id, any_value(resolution_minutes) AS resolution_minutes,
         any_value(customers_impacted) AS customers_impacted, any_value(dispatch_cost) AS dc,
         any_value(estimated_operational_cost) AS oc, any_value(estimated_service_impact_cost) AS ic,
         any_value(estimated_total_incident_cost) AS tc
  FROM fact_incident GROUP BY incident_id, load_ts
),
r AS (
  SELECT incident_id, load_ts, n_copies, list_filter([
    CASE WHEN date_id IS NULL THEN 'missing_date' END,
    CASE WHEN date_id IS NOT NULL AND date_id NOT IN (SELECT date_id FROM dim_date WHERE date_id IS NOT NULL) THEN 'unknown_date' END,
    CASE WHEN site_id IS NULL THEN 'missing_site' END,
    CASE WHEN site_id IS NOT NULL AND site_id NOT IN (SELECT site_id FROM dim_site WHERE site_id IS NOT NULL) THEN 'unknown_site' END,
    CASE WHEN vendortech_id IS NULL OR vendortech_id NOT IN (SELECT vendortech_id FROM dim_vendortechnology WHERE vendortech_id IS NOT NULL) THEN 'unknown_vendortech' END,
    CASE WHEN resolution_minutes IS NULL THEN 'missing_resolution' END,
    CASE WHEN coalesce(resolution_minutes < 0, false) OR coalesce(customers_impacted < 0, false) OR coalesce(dc < 0, false)
           OR coalesce(oc < 0, false) OR coalesce(ic < 0, false) OR coalesce(tc < 0, false) THEN 'negative_measure' END,
    CASE WHEN dc IS NOT NULL AND oc IS NOT NULL AND ic IS NOT NULL AND tc IS NOT NULL AND tc <> dc + oc + ic THEN 'total_mismatch' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM a
)
SELECT incident_id, load_ts, reasons, n_copies FROM r WHERE len(reasons) > 0
"""

_ROUTE_RETAIL_EXPR = _route([
    (["business performance"], _RETAIL_ALL, False),
    (["profit margin"], ["profit_margin"], False),
    (["shipping cost"], ["shipping_cost"], False),
    (["sales"], ["sales"], False),
    (["tables", "subcategory", "lose money", "loss", "profit"], ["profit"], False),
])
_ROUTE_TELECOM_EXPR = _route([
    (["service assurance", "business performance", "summary", "management", "focus", "priority"], _TELECOM_ALL, False),
    (["incident count", "total incident", "incidents"], ["incident_count"], False),
    (["sla", "breach", "vendor", "tejas", "zte", "nokia", "goa", "bihar", "uttarakhand", "optical network",
      "power & environment", "access equipment", "field engineer", "hire", "replace"], ["sla_breach_rate"], False),
    (["resolution"], ["avg_resolution_time"], False),
    (["dispatch"], ["dispatch_cost"], False),
    (["customer", "impact"], ["customers_impacted"], True),
    (["cost per incident"], ["cost_per_incident"], False),
    (["cost-to-serve", "cost to serve", "total cost"], ["total_cost"], False),
])

ROUTED_CTE = f"""
routed AS (
  SELECT question_id, asked_at, project, question,
    CASE WHEN project = {RETAIL} THEN {_ROUTE_RETAIL_EXPR}
         WHEN project = {TELECOM} THEN {_ROUTE_TELECOM_EXPR}
         ELSE CAST([] AS VARCHAR[]) END AS kpis
  FROM questions
)
"""

UNROUTED_QUESTION_DIGEST_SQL = "WITH " + ROUTED_CTE + r"""
, n AS (
  SELECT project, question_id, asked_at,
    regexp_replace(regexp_replace(lower(question), '[\t\n\x0b\f\r\x{85}\p{Z}\x1c-\x1f]+', ' ', 'g'), '^ | $', '', 'g') AS normalized
  FROM routed WHERE len(kpis) = 0 AND question IS NOT NULL
)
SELECT project, normalized, count(*) AS n_questions, min(asked_at) AS first_asked, min(question_id) AS example_id
FROM n WHERE normalized <> '' GROUP BY project, normalized
"""

QUESTION_DEMAND_BY_KPI_SQL = "WITH " + ROUTED_CTE + """
SELECT strftime(CAST(asked_at AS TIMESTAMP), '%Y-%m') AS month, project, metric, count(*) AS questions
FROM (SELECT asked_at, project, unnest(list_distinct(kpis)) AS metric FROM routed WHERE len(kpis) > 0)
GROUP BY 1, 2, 3
"""

QUESTION_ANSWER_EVIDENCE_SQL = FACTS_CTES + ", " + ROUTED_CTE + f""",
periods AS (
  SELECT {TELECOM} AS project, strftime(min(date), '%Y-%m-%d') AS start_date, strftime(max(date), '%Y-%m-%d') AS end_date FROM flat
  UNION ALL SELECT {RETAIL}, strftime(min(order_date), '%Y-%m-%d'), strftime(max(order_date), '%Y-%m-%d') FROM clean
),
ex AS (
  SELECT question_id, project, unnest(kpis) AS metric, unnest(generate_series(1, len(kpis))) AS kpi_position
  FROM routed WHERE len(kpis) > 0
)
SELECT ex.question_id, true AS routed, CAST(ex.kpi_position AS INTEGER) AS kpi_position, ex.metric, f.value,
       f.display_value, f.status, p.start_date, p.end_date
FROM ex JOIN facts f ON f.project = ex.project AND f.metric = ex.metric AND f.value IS NOT NULL
LEFT JOIN periods p ON p.project = ex.project
UNION ALL
SELECT question_id, false, NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM routed WHERE len(kpis) = 0
"""

KPI_7DAY_COMPARISONS_SQL = BASE_CTES + f"""
, ia AS (SELECT max(date) AS l FROM flat),
iw AS (
  SELECT CASE WHEN date BETWEEN ia.l - 6 AND ia.l THEN 'c' WHEN date BETWEEN ia.l - 13 AND ia.l - 7 THEN 'p' END AS w,
         {INCIDENT_KPI_COLUMNS}
  FROM flat, ia GROUP BY 1
),
ra AS (SELECT max(order_date) AS l FROM clean),
rw AS (
  SELECT CASE WHEN order_date BETWEEN ra.l - 6 AND ra.l THEN 'c' WHEN order_date BETWEEN ra.l - 13 AND ra.l - 7 THEN 'p' END AS w,
         {RETAIL_KPI_COLUMNS}
  FROM clean, ra GROUP BY 1
),
lv AS (
  SELECT w, {TELECOM} AS project, 'incident_count' AS metric, CAST(incident_count AS DOUBLE) AS v FROM iw
  UNION ALL SELECT w, {TELECOM}, 'sla_breach_rate', sla_breach_rate FROM iw
  UNION ALL SELECT w, {TELECOM}, 'avg_resolution_time', avg_resolution_time FROM iw
  UNION ALL SELECT w, {TELECOM}, 'total_cost', total_cost FROM iw
  UNION ALL SELECT w, {TELECOM}, 'dispatch_cost', dispatch_cost FROM iw
  UNION ALL SELECT w, {TELECOM}, 'customers_impacted', CAST(customers_impacted AS DOUBLE) FROM iw
  UNION ALL SELECT w, {TELECOM}, 'cost_per_incident', cost_per_incident FROM iw
  UNION ALL SELECT w, {RETAIL}, 'sales', sales FROM rw
  UNION ALL SELECT w, {RETAIL}, 'profit', profit FROM rw
  UNION ALL SELECT w, {RETAIL}, 'profit_margin', profit_margin FROM rw
  UNION ALL SELECT w, {RETAIL}, 'average_order_value', average_order_value FROM rw
  UNION ALL SELECT w, {RETAIL}, 'orders', CAST(orders AS DOUBLE) FROM rw
  UNION ALL SELECT w, {RETAIL}, 'quantity', CAST(quantity AS DOUBLE) FROM rw
  UNION ALL SELECT w, {RETAIL}, 'avg_shipping_days', avg_shipping_days FROM rw
  UNION ALL SELECT w, {RETAIL}, 'shipping_cost', shipping_cost FROM rw
),
pv AS (
  SELECT project, metric, max(CASE WHEN w = 'c' THEN v END) AS cur, max(CASE WHEN w = 'p' THEN v END) AS prev
  FROM lv GROUP BY project, metric
)
SELECT project, metric, 'Last 7 Days' AS "window", cur AS current, prev AS previous,
       {_round2('(cur - prev) / prev * 100')} AS change_pct, {_direction('cur', 'prev')} AS direction
FROM pv WHERE cur IS NOT NULL AND prev IS NOT NULL AND prev <> 0
"""


INCIDENT_CURRENT_UPSERT_SQL = BASE_CTES + "SELECT * FROM cur"

INCIDENT_FLAT_VIEW_SQL = BASE_CTES + "SELECT * FROM flat"

RETAIL_LINES_INGEST_SQL = BASE_CTES + "SELECT * FROM clean"

STREAM_DAILY_INCIDENT_KPIS_SQL = BASE_CTES + """
SELECT date, count(*) AS incident_count, avg(sla_breach_flag) AS sla_breach_rate,
       CAST(sum(estimated_total_incident_cost) AS DOUBLE) AS total_cost
FROM flat GROUP BY date
"""

STREAM_BREACH_ALERTS_SQL = BASE_CTES + """
SELECT date, count(*) AS incident_count, avg(sla_breach_flag) AS sla_breach_rate
FROM flat GROUP BY date HAVING avg(sla_breach_flag) > 0.10
"""

# Hours from 00:00 UTC of the incident day (date_id read as yyyyMMdd) to the arrival.
_DELAY_HOURS = """(epoch_us(load_ts) - epoch_us(CAST(try_strptime(CAST(date_id AS VARCHAR), '%Y%m%d') AS TIMESTAMP))) / 3600000000.0"""

STREAM_LATE_INCIDENTS_SQL = f"""
SELECT DISTINCT incident_id, load_ts, date_id, {_DELAY_HOURS} AS delay_hours
FROM fact_incident WHERE {_DELAY_HOURS} >= 48
"""

STREAM_ARRIVAL_HOURLY_COUNTS_SQL = f"""
WITH h AS (
  SELECT to_timestamp(floor(epoch_us(load_ts) / 3600000000) * 3600) AS window_start, incident_id,
         coalesce({_DELAY_HOURS} >= 48, false) AS late
  FROM fact_incident
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS arrivals,
       count(DISTINCT incident_id) AS distinct_incidents, count(CASE WHEN late THEN 1 END) AS late_arrivals
FROM h GROUP BY window_start
"""

STREAM_SITE_ALARM_STORMS_SQL = """
WITH firsts AS (
  SELECT incident_id, arg_min(site_id, load_ts) AS site_id, min(load_ts) AS first_ts FROM fact_incident GROUP BY incident_id
),
g AS (
  SELECT site_id, first_ts,
    CASE WHEN lag(first_ts) OVER (PARTITION BY site_id ORDER BY first_ts, incident_id) IS NULL
           OR epoch_us(first_ts) - epoch_us(lag(first_ts) OVER (PARTITION BY site_id ORDER BY first_ts, incident_id)) > 6 * 3600000000
         THEN 1 ELSE 0 END AS new_session, incident_id
  FROM firsts WHERE site_id IS NOT NULL
),
s AS (SELECT *, sum(new_session) OVER (PARTITION BY site_id ORDER BY first_ts, incident_id ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT site_id, min(first_ts) AS session_start, max(first_ts) AS session_end, count(*) AS incidents
FROM s GROUP BY site_id, sid HAVING count(*) >= 3
"""

STREAM_QUESTION_ROUTING_SQL = "WITH " + ROUTED_CTE + """
SELECT question_id, asked_at, project, kpis, len(kpis) > 0 AS routed FROM routed
"""

INCIDENT_STREAM_INGEST_SQL = INCIDENT_CURRENT_UPSERT_SQL

INCIDENT_REPEAT_CHAINS_SQL = BASE_CTES + """
, nodes AS (SELECT DISTINCT ON (incident_id) incident_id, site_id, fault_id, date FROM flat),
days AS (SELECT DISTINCT site_id, fault_id, date FROM nodes),
runs AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR date - prev > 7 THEN 1 ELSE 0 END)
              OVER (PARTITION BY site_id, fault_id ORDER BY date ROWS UNBOUNDED PRECEDING) AS run
  FROM (SELECT *, lag(date) OVER (PARTITION BY site_id, fault_id ORDER BY date) AS prev FROM days)
),
keyed AS (SELECT n.incident_id, n.date, r.site_id, r.fault_id, r.run FROM nodes n JOIN runs r USING (site_id, fault_id, date)),
chains AS (
  SELECT site_id, fault_id, run, min(incident_id) AS chain_id, count(*) AS chain_size, min(date) AS chain_start, max(date) AS chain_end
  FROM keyed GROUP BY site_id, fault_id, run HAVING count(*) >= 2
)
SELECT k.incident_id, c.chain_id, c.chain_size, c.chain_start, c.chain_end
FROM keyed k JOIN chains c USING (site_id, fault_id, run)
"""

PRIORITIZED_FINDINGS_SQL = FACTS_CTES + """
, f AS (
  SELECT project, position, metric,
    CASE WHEN status IN ('Critical', 'Warning') THEN 1
         WHEN value < 0 THEN 2
         WHEN metric IN ('sla_breach_rate', 'sales', 'profit', 'shipping_cost') THEN 3
         WHEN display_format = 'currency' THEN 4
         ELSE 5 END AS priority_class
  FROM facts WHERE value IS NOT NULL
)
SELECT project, CAST(row_number() OVER (PARTITION BY project ORDER BY priority_class, position, metric) AS INTEGER) AS rank,
       metric, priority_class
FROM f
"""

# The incidents known at each month's close: the view is rebuilt from the rows that had arrived by then.
MONTHLY_CLOSE_RESTATEMENTS_SQL = BASE_CTES + """,
closes AS (
  SELECT DISTINCT year_month, CAST(year_month || '-01' AS DATE) + INTERVAL 1 MONTH + INTERVAL 4 DAY AS closes_at FROM dim_date
),
known AS (
  SELECT * FROM (
    SELECT c.year_month AS closing, f.*, row_number() OVER (PARTITION BY c.year_month, incident_id ORDER BY load_ts DESC) AS rn
    FROM closes c JOIN fact_incident f ON f.load_ts < c.closes_at
  ) WHERE rn = 1
),
closed AS (
  SELECT d.year_month, count(*) AS n, avg(CASE WHEN lower(trim(k.sla_breach)) = 'yes' THEN 1 ELSE 0 END) AS rate, CAST(sum(k.estimated_total_incident_cost) AS DOUBLE) AS cost
  FROM known k JOIN dim_date d ON k.date_id = d.date_id AND k.closing = d.year_month
  JOIN dim_site USING (site_id) JOIN dim_vendortechnology USING (vendortech_id)
  GROUP BY d.year_month
),
today AS (
  SELECT year_month, count(*) AS n, avg(sla_breach_flag) AS rate, CAST(sum(estimated_total_incident_cost) AS DOUBLE) AS cost FROM flat GROUP BY year_month
)
SELECT year_month, coalesce(c.n, 0), coalesce(t.n, 0), c.rate, t.rate, c.cost, t.cost FROM closed c FULL JOIN today t USING (year_month)
"""

INCIDENT_WORKLOAD_BASELINE_SQL = BASE_CTES + """,
span AS (SELECT min(date) AS first, max(date) AS last FROM flat),
weeks AS (SELECT last - 7 * CAST(k AS INTEGER) AS week_end FROM span, unnest(range((last - first + 1) // 7)) AS r(k)),
counted AS (
  SELECT circle, week_end, (SELECT count(*) FROM flat f WHERE f.circle = c.circle AND f.date BETWEEN week_end - 6 AND week_end) AS incidents
  FROM (SELECT DISTINCT circle FROM flat) c, weeks
),
based AS (
  SELECT *, count(*) OVER w AS before, avg(incidents) OVER w AS baseline, stddev_pop(incidents) OVER w AS spread
  FROM counted WINDOW w AS (PARTITION BY circle ORDER BY week_end ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)
)
SELECT circle, week_end, incidents, CASE WHEN before = 12 THEN baseline END, CASE WHEN before = 12 THEN spread END,
       CASE WHEN before = 12 AND spread > 0 THEN (incidents - baseline) / spread END
FROM based
"""

BREACH_RATE_CHANGE_BREAKDOWN_SQL = BASE_CTES + """,
recent AS (SELECT *, date > (SELECT max(date) FROM flat) - 7 AS now FROM flat WHERE date > (SELECT max(date) FROM flat) - 14),
totals AS (SELECT count(*) FILTER (now) AS n1, count(*) FILTER (NOT now) AS n0, coalesce(sum(sla_breach_flag) FILTER (NOT now), 0) AS b0 FROM recent),
valued AS (
  """ + "\n  UNION ALL ".join(
    f"SELECT '{name}' AS dimension, {name} AS value, now, sla_breach_flag AS flag FROM recent"
    for name in ("state_ut", "city", "zone", "vendor", "technology", "severity", "fault_category", "resolution_type")
) + """
),
counted AS (
  SELECT dimension, value, count(*) FILTER (now) AS i1, count(*) FILTER (NOT now) AS i0,
         CAST(coalesce(sum(flag) FILTER (now), 0) AS BIGINT) AS f1, CAST(coalesce(sum(flag) FILTER (NOT now), 0) AS BIGINT) AS f0
  FROM valued GROUP BY dimension, value
)
SELECT dimension, value, i1, i0, f1, f0, round((f1 - b0 / n0 * i1) / n1 - (f0 - b0 / n0 * i0) / n0, 8) FROM counted, totals WHERE n1 > 0 AND n0 > 0
"""


def sql_definitions() -> dict[str, str]:
    """SQL definitions by job name."""
    return {
        "incident_kpis": INCIDENT_KPIS_SQL,
        "retail_kpis": RETAIL_KPIS_SQL,
        "sla_breach_rate_status": SLA_BREACH_RATE_STATUS_SQL,
        "incident_kpis_by_zone": INCIDENT_KPIS_BY_ZONE_SQL,
        "retail_kpis_by_market_segment": RETAIL_KPIS_BY_MARKET_SEGMENT_SQL,
        "monthly_circle_kpis": MONTHLY_CIRCLE_KPIS_SQL,
        "incident_weekly_series": INCIDENT_WEEKLY_SERIES_SQL,
        "retail_weekly_series": RETAIL_WEEKLY_SERIES_SQL,
        "reporting_periods": REPORTING_PERIODS_SQL,
        "incident_breach_rate_in_range": INCIDENT_BREACH_RATE_IN_RANGE_SQL,
        "kpi_cost_shares": KPI_COST_SHARES_SQL,
        "kpi_flag_rates": KPI_FLAG_RATES_SQL,
        "breach_rate_7day_comparison": BREACH_RATE_7DAY_COMPARISON_SQL,
        "incident_count_7day_comparison": INCIDENT_COUNT_7DAY_COMPARISON_SQL,
        "zone_breach_rate_comparison": ZONE_BREACH_RATE_COMPARISON_SQL,
        "market_sales_28day_comparison": MARKET_SALES_28DAY_COMPARISON_SQL,
        "daily_breach_rate_rolling_7day": DAILY_BREACH_RATE_ROLLING_7DAY_SQL,
        "incident_breach_diagnostics": INCIDENT_BREACH_DIAGNOSTICS_SQL,
        "retail_diagnostics": RETAIL_DIAGNOSTICS_SQL,
        "lowest_profit_subcategory_headline": LOWEST_PROFIT_SUBCATEGORY_HEADLINE_SQL,
        "top_vendors_by_breach_per_zone": TOP_VENDORS_BY_BREACH_PER_ZONE_SQL,
        "bottom_profit_countries": BOTTOM_PROFIT_COUNTRIES_SQL,
        "top_cost_sites": TOP_COST_SITES_SQL,
        "repeat_fault_hotspots": REPEAT_FAULT_HOTSPOTS_SQL,
        "vendor_technology_scorecard": VENDOR_TECHNOLOGY_SCORECARD_SQL,
        "escalation_by_severity": ESCALATION_BY_SEVERITY_SQL,
        "resolution_vs_severity_baseline": RESOLUTION_VS_SEVERITY_BASELINE_SQL,
        "incident_dimension_profile": INCIDENT_DIMENSION_PROFILE_SQL,
        "loss_making_subcategories": LOSS_MAKING_SUBCATEGORIES_SQL,
        "discount_margin_profile": DISCOUNT_MARGIN_PROFILE_SQL,
        "shipping_by_mode_priority": SHIPPING_BY_MODE_PRIORITY_SQL,
        "retail_monthly_by_market": RETAIL_MONTHLY_BY_MARKET_SQL,
        "retail_lines_quarantine": RETAIL_LINES_QUARANTINE_SQL,
        "flat_view_row_audit": FLAT_VIEW_ROW_AUDIT_SQL,
        "report_coverage": REPORT_COVERAGE_SQL,
        "route_retail_questions": ROUTE_RETAIL_QUESTIONS_SQL,
        "route_incident_questions": ROUTE_INCIDENT_QUESTIONS_SQL,
        "kpi_display_values": KPI_DISPLAY_VALUES_SQL,
        "kpi_reconciliation": KPI_RECONCILIATION_SQL,
        "kpi_reconciliation_gate": KPI_RECONCILIATION_GATE_SQL,
        "report_metric_results": REPORT_METRIC_RESULTS_SQL,
        "report_scorecards": REPORT_SCORECARDS_SQL,
        "incident_scorecard": INCIDENT_SCORECARD_SQL,
        "dimension_duplicate_keys": DIMENSION_DUPLICATE_KEYS_SQL,
        "incident_feed_validation": INCIDENT_FEED_VALIDATION_SQL,
        "unrouted_question_digest": UNROUTED_QUESTION_DIGEST_SQL,
        "question_demand_by_kpi": QUESTION_DEMAND_BY_KPI_SQL,
        "question_answer_evidence": QUESTION_ANSWER_EVIDENCE_SQL,
        "kpi_7day_comparisons": KPI_7DAY_COMPARISONS_SQL,
        "incident_current_upsert": INCIDENT_CURRENT_UPSERT_SQL,
        "incident_flat_view": INCIDENT_FLAT_VIEW_SQL,
        "retail_lines_ingest": RETAIL_LINES_INGEST_SQL,
        "stream_daily_incident_kpis": STREAM_DAILY_INCIDENT_KPIS_SQL,
        "stream_breach_alerts": STREAM_BREACH_ALERTS_SQL,
        "stream_late_incidents": STREAM_LATE_INCIDENTS_SQL,
        "stream_arrival_hourly_counts": STREAM_ARRIVAL_HOURLY_COUNTS_SQL,
        "stream_site_alarm_storms": STREAM_SITE_ALARM_STORMS_SQL,
        "stream_question_routing": STREAM_QUESTION_ROUTING_SQL,
        "incident_stream_ingest": INCIDENT_STREAM_INGEST_SQL,
        "incident_repeat_chains": INCIDENT_REPEAT_CHAINS_SQL,
        "prioritized_findings": PRIORITIZED_FINDINGS_SQL,
        "incident_brief_run": INCIDENT_SCORECARD_SQL,
        "monthly_close_restatements": MONTHLY_CLOSE_RESTATEMENTS_SQL,
        "incident_workload_baseline": INCIDENT_WORKLOAD_BASELINE_SQL,
        "breach_rate_change_breakdown": BREACH_RATE_CHANGE_BREAKDOWN_SQL,
    }
