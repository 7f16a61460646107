"""Expected results of the quality queries, as DuckDB SQL over the raw tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from starloom.sources.expected_sql import (
    DOUBLE_COLUMNS,
    TABLE_COLUMNS,
    WHITESPACE_PATTERN,
    ascii_lower,
    current,
    is_missing_sql,
    fill_unknown_sql,
    nan_to_null,
    union,
)

# Each table's checks as column:rules, where N is not_null, P is is_positive and U is fill_unknown.
_RULES = {
    "music_customers": "customer_id:N first_name:N last_name:N company:U",
    "music_employees": "employee_id:N first_name:N last_name:N title:U",
    "music_invoices": "invoice_id:N customer_id:N total:NP",
    "music_invoice_lines": "invoice_line_id:N invoice_id:N track_id:N unit_price:NP",
    "music_tracks": "track_id:N name:N milliseconds:P",
    "music_albums": "album_id:N title:N artist_id:N",
    "food_customers": "customer_id:N company_name:N contact_name:U",
    "food_employees": "employee_id:N last_name:N first_name:N",
    "food_orders": "order_id:N customer_id:N employee_id:N",
    "food_order_details": "order_id:N product_id:N unit_price:NP quantity:NP",
    "food_products": "product_id:N product_name:N unit_price:P",
}
AUDITED_TABLES = tuple(_RULES)


def _check_sql(
    table: str, source_sql: str, column_name: str, step: int, rule_code: str
) -> str:
    role = "validator"
    value = (
        f"replace({column_name}::VARCHAR, 'nan', 'NaN')"
        if column_name in DOUBLE_COLUMNS
        else column_name
    )
    if rule_code == "N":
        rule = "not_null"
        message = "Value cannot be null"
        status = f"if({is_missing_sql(column_name)}, 'failed', 'passed')"
    elif rule_code == "P":
        rule = "is_positive"
        message = "Value must be non-negative"
        status = f"if({step} > 1 AND {is_missing_sql(column_name)}, 'skipped', if({column_name} < 0, 'failed', 'passed'))"
    else:
        rule = "fill_unknown"
        message = "Valid value"
        status = f"if({is_missing_sql(column_name)}, 'success', 'failed')"
        role = "transformer"
        value = fill_unknown_sql(column_name)
    return f"""
        SELECT '{"chinook" if table.startswith("music") else "northwind"}' AS db_name, '{table}' AS table_name,
               {TABLE_COLUMNS[table][0]}::VARCHAR AS row_key, '{column_name}' AS column_name, {step} AS step,
               '{role}' AS role_type, '{rule}' AS rule_name, {status} AS status, {value}::VARCHAR AS value,
               if(status = 'failed', '{message}', NULL) AS details,
               {"extract_date" if "extract_date" in TABLE_COLUMNS[table] else "NULL::DATE"} AS extract_date
        FROM {source_sql}"""


def _table_checks_sql(
    tables: Iterable[str], rows_of: Callable[[str], str] = current
) -> str:
    return union(
        _check_sql(table, rows_of(table), column_name, step, rule_code)
        for table in tables
        for column_name, rule_codes in (
            entry.split(":") for entry in _RULES[table].split()
        )
        for step, rule_code in enumerate(rule_codes, start=1)
    )


ALL_CHECKS = _table_checks_sql(AUDITED_TABLES)

DATED_CHECKS = _table_checks_sql(
    ["music_customers", "food_customers", "food_products"], rows_of=str
)

CLEAN_FOOD_CUSTOMERS = f"SELECT * REPLACE ({fill_unknown_sql('contact_name')} AS contact_name) FROM food_customers"

NOT_NULL_RESULTS = f"""
SELECT 'music_tracks' AS table_name, track_id AS row_key, NOT {is_missing_sql("name")} AS passed FROM music_tracks
UNION ALL SELECT 'music_invoices', invoice_id, NOT {is_missing_sql("total")} FROM music_invoices
UNION ALL SELECT 'food_orders', order_id, employee_id IS NOT NULL FROM food_orders
"""

NON_NEGATIVE_RESULTS = rf"""
SELECT 'music_tracks' AS table_name, track_id AS row_key, coalesce(milliseconds >= 0, true) AS passed FROM music_tracks
UNION ALL SELECT 'music_invoices', invoice_id, NOT coalesce(total < 0, false) FROM music_invoices
UNION ALL
SELECT 'food_employees', employee_id,
       coalesce(regexp_full_match(bare, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                AND NOT regexp_matches(bare, '^-[0.]*[1-9]'), false)
FROM (SELECT *, regexp_replace(extension, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g') AS bare FROM food_employees)
"""

FILLED_COMPANIES = f"""
SELECT customer_id, {fill_unknown_sql("company")} AS company, {is_missing_sql("c.company")} AS filled
FROM {current("music_customers")} c
"""

FILLED_TOTALS = f"""
SELECT invoice_id, coalesce({nan_to_null("total")}, 0) AS total, {is_missing_sql("total")} AS filled FROM music_invoices
"""

LINE_CELL_STATUSES = f"""
SELECT line_id,
       unit_price,
       if({nan_to_null("unit_price")} >= 0, 'valid', 'dirty') AS unit_price_status,
       coalesce(quantity, 0) AS quantity,
       CASE WHEN d.quantity < 0 THEN 'dirty' WHEN d.quantity IS NULL THEN 'success' ELSE 'error' END AS quantity_status,
       coalesce({nan_to_null("discount")}, 0) AS discount,
       if({is_missing_sql("discount")}, 'success', 'error') AS discount_status,
       product_id,
       'pending' AS product_id_status
FROM food_order_details d
"""

FALLBACK_PRICES = f"""
SELECT invoice_line_id, if(failed_rule IS NULL, unit_price, 0.99) AS unit_price,
       if(failed_rule IS NULL, 'valid', 'recovered') AS status, failed_rule
FROM (SELECT *, CASE WHEN {is_missing_sql("unit_price")} THEN 'not_null'
                     WHEN unit_price < 0 THEN 'is_positive' END AS failed_rule
      FROM music_invoice_lines)
"""

CHECKED_EMAILS = f"""
SELECT customer_id, if(details IS NULL, {ascii_lower("email")}, email) AS email,
       if(details IS NULL, 'success', 'dirty') AS status, details
FROM (SELECT *, CASE WHEN {is_missing_sql("email")} THEN 'Value cannot be null'
                     WHEN NOT regexp_full_match(email, '[^@ ]+@[^@ ]+') THEN 'Bad email' END AS details
      FROM {current("music_customers")})
"""

AUDIT_LOG = f"""
SELECT * EXCLUDE (extract_date) FROM ({_table_checks_sql(["food_order_details", "music_invoices", "music_customers"])})
"""

FAILED_CHECKS = f"""
SELECT table_name, row_key, column_name, rule_name, role_type FROM ({ALL_CHECKS}) WHERE status = 'failed'
"""

CHECK_TOTALS = f"""
SELECT count(*) AS total_checks, count(*) FILTER (status IN ('passed', 'success')) AS passed_checks,
       count(*) FILTER (status = 'failed') AS failed_checks
FROM ({ALL_CHECKS})
"""

CHECKS_PER_STATUS = f"""
SELECT replace(status, 'success', 'passed') AS status, count(*) AS check_count FROM ({ALL_CHECKS}) GROUP BY 1
"""

FAILURES_PER_TABLE_AND_RULE = f"""
SELECT table_name, rule_name, count(*) AS check_count FROM ({FAILED_CHECKS}) GROUP BY ALL
"""

QUALITY_REPORT = f"""
SELECT 'total' AS section, 'ALL' AS table_name, 'ALL' AS rule_name, 'ALL' AS status, total_checks AS check_count
FROM ({CHECK_TOTALS})
UNION ALL SELECT 'status', 'ALL', 'ALL', status, check_count FROM ({CHECKS_PER_STATUS})
UNION ALL SELECT 'failure', table_name, rule_name, 'failed', check_count FROM ({FAILURES_PER_TABLE_AND_RULE})
"""

FAILURE_TREND = f"""
SELECT table_name, extract_date, column_name, count(*) AS row_count,
       count(*) FILTER (status = 'failed') AS failed_count, failed_count / row_count AS failure_rate,
       lag(failure_rate) OVER (PARTITION BY table_name, column_name ORDER BY extract_date) AS previous_rate,
       coalesce(failure_rate > previous_rate, false) AS worse
FROM ({DATED_CHECKS})
WHERE role_type = 'validator'
GROUP BY 1, 2, 3
"""

QUARANTINE_OUTCOMES = f"""
SELECT line_id, if(reasons = '', 'accepted', 'quarantined') AS outcome, nullif(reasons, '') AS reasons
FROM (SELECT line_id,
             concat_ws(',',
                       if(d.order_id IS NULL, 'order_id:not_null', NULL),
                       if(product_id IS NULL, 'product_id:not_null', NULL),
                       if({is_missing_sql("unit_price")}, 'unit_price:not_null', NULL),
                       if(unit_price < 0, 'unit_price:is_positive', NULL),
                       if(quantity IS NULL, 'quantity:not_null', NULL),
                       if(quantity < 0, 'quantity:is_positive', NULL),
                       if(d.order_id IS NOT NULL AND o.order_id IS NULL, 'order_id:orphan', NULL)) AS reasons
      FROM food_order_details d LEFT JOIN food_orders o ON d.order_id = o.order_id)
"""
