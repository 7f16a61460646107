"""Expected results of the warehouse queries, as DuckDB SQL over the landed tables.

The hashed ``sales_key`` is omitted from the facts because DuckDB has no equivalent hash function.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from starloom.quality.expected_sql import ALL_CHECKS, AUDITED_TABLES, DATED_CHECKS
from starloom.sources.expected_sql import (
    TABLE_COLUMNS,
    current,
    lookup_list_sql,
    fill_unknown_sql,
    nan_to_null,
    union,
)

_FACT_KEY = "source_system_id, source_order_id, product_id"
_CALENDAR_DAYS = "(DATE '2031-01-01' - DATE '2000-01-01')"


def _prefixed_key_sql(prefix: str, name: str) -> str:
    return f"'{prefix}' || {name}"


def _padded_key_sql(prefix: str, name: str) -> str:
    return f"if({name} >= 0, printf('{prefix[0]}%04d', {name}), 'N/A')"


def _fill_nulls_sql(query: str, keep: str = "") -> str:
    fill_columns = f"* EXCLUDE ({keep})" if keep else "*"
    return f"SELECT coalesce(COLUMNS({fill_columns}), 'N/A'){keep and ', ' + keep} FROM ({query})"


def _parse_date_sql(column: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d([ T]([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?)?"
    return f"if(regexp_full_match(trim({column}, ' '), '{pattern}'), try_cast(trim({column}, ' ')[:10] AS DATE), NULL)"


def _as_of_sql(day: str, table: str) -> str:
    """Return SQL for the table as of the end of ``day``."""
    if "extract_date" in TABLE_COLUMNS[table]:
        latest_date_sql = (
            f"SELECT max(extract_date) FROM {table} WHERE extract_date <= '{day}'"
        )
        return f"(SELECT * FROM {table} WHERE extract_date = ({latest_date_sql}))"
    return (
        f"(FROM {table} WHERE landed_at::DATE <= '{day}')"
        if "landed_at" in TABLE_COLUMNS[table]
        else table
    )


_in_october = partial(_as_of_sql, "2024-10-31")
_in_november = partial(_as_of_sql, "2024-11-30")


def _customers_sql(
    rows_of: Callable[[str], str] = current,
    employee_key: Callable[[str, str], str] = _prefixed_key_sql,
) -> str:
    return _fill_nulls_sql(
        f"""
        SELECT 'CH_' || customer_id AS customer_id, {fill_unknown_sql("company")} AS company_name,
               first_name AS contact_first_name, last_name AS contact_last_name, NULL AS contact_title, address, city,
               state AS state_region, postal_code, country, phone, email,
               {employee_key("CH_", "support_rep_id")} AS support_rep_id, 'Chinook' AS source_system, extract_date
        FROM {rows_of("music_customers")}
        UNION ALL
        SELECT 'NW_' || customer_id, company_name, split_part(contact, ' ', 1),
               if(contains(contact, ' '), substr(contact, strpos(contact, ' ') + 1), 'UNKNOWN'), contact_title,
               address, city, region, postal_code, country, phone, NULL, NULL, 'Northwind', extract_date
        FROM (SELECT *, {fill_unknown_sql("contact_name")} AS contact FROM {rows_of("food_customers")})""",
        keep="extract_date",
    )


def _employees_sql(employee_key: Callable[[str, str], str]) -> str:
    query = _fill_nulls_sql(
        f"""
        SELECT {employee_key("CH_", "employee_id")} AS employee_id, first_name, last_name,
               {fill_unknown_sql("title")} AS title, NULL AS title_of_courtesy, birth_date::DATE AS birth_date,
               hire_date::DATE AS hire_date, address, city, state AS state_region, postal_code, country, phone,
               NULL AS extension, email, {employee_key("CH_", "reports_to")} AS reports_to, 'Chinook' AS source_system
        FROM music_employees
        UNION ALL
        SELECT {employee_key("NW_", "employee_id")}, first_name, last_name, title, title_of_courtesy,
               {_parse_date_sql("birth_date")}, {_parse_date_sql("hire_date")}, address, city, region, postal_code, country, home_phone,
               extension, NULL, {employee_key("NW_", "reports_to")}, 'Northwind'
        FROM food_employees""",
        keep="birth_date, hire_date",
    )
    return f"""
        SELECT employee_id, first_name, last_name, title, title_of_courtesy, birth_date, hire_date, address, city,
               state_region, postal_code, country, phone, extension, email, reports_to, source_system
        FROM ({query})"""


def _products_sql(rows_of: Callable[[str], str] = current) -> str:
    return _fill_nulls_sql(
        f"""
        SELECT 'CH_' || track_id AS product_id, name AS product_name, 'Digital Music Track' AS product_type,
               'Music' AS category_name, genre_name, composer AS composer_supplier, unit_price
        FROM music_tracks LEFT JOIN {lookup_list_sql("genre")} USING (genre_id)
        UNION ALL
        SELECT 'NW_' || product_id, product_name, 'Food & Beverage Item', category_name, NULL, supplier_name, unit_price
        FROM {rows_of("food_products")}
        LEFT JOIN {lookup_list_sql("category")} USING (category_id)
        LEFT JOIN {lookup_list_sql("supplier")} USING (supplier_id)""",
        keep="unit_price",
    )


def sales_lines_sql(rows_of: Callable[[str], str] = current) -> str:
    """Return SQL joining the raw order lines of both sources to their headers, using natural keys."""
    return f"""
        SELECT *, unit_price * quantity * (1 - discount) AS sales_amount,
               strftime(order_date, '%Y%m%d')::INT AS date_key
        FROM (SELECT 1 AS source_system_id, 'CH_' AS prefix, invoice_line_id AS line_id, invoice_id AS order_id,
                     track_id AS product_id, customer_id::VARCHAR AS customer_id, support_rep_id AS employee_id,
                     invoice_date AS order_date, unit_price, quantity, 0::DOUBLE AS discount
              FROM {rows_of("music_invoice_lines")}
              JOIN {rows_of("music_invoices")} USING (invoice_id)
              LEFT JOIN {rows_of("music_customers")} USING (customer_id)
              UNION ALL
              SELECT 2, 'NW_', line_id, order_id, product_id, customer_id, employee_id, order_date, unit_price,
                     quantity, discount
              FROM {rows_of("food_order_details")} JOIN {rows_of("food_orders")} USING (order_id))"""


def _fact_sql(rows_of: Callable[[str], str] = current) -> str:
    return f"""
        SELECT date_key, coalesce(prefix || customer_id, 'UNKNOWN') AS customer_id,
               coalesce(prefix || employee_id, 'UNKNOWN') AS employee_id,
               coalesce(prefix || product_id, 'UNKNOWN') AS product_id, source_system_id,
               prefix || order_id AS source_order_id, unit_price, quantity, discount, sales_amount, line_id
        FROM ({sales_lines_sql(rows_of)})"""


def _deduplicate_sql(query: str, key: str, order_by: str) -> str:
    return f"SELECT * FROM ({query}) QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) = 1"


def _merge_runs_sql(
    build_sql: Callable[..., str],
    key: str,
    order_by: str = "run DESC",
    seen: Sequence[Callable] = (_in_november, current),
) -> str:
    runs_sql = f"SELECT *, 1 AS run FROM ({build_sql(seen[0])}) UNION ALL SELECT *, 2 FROM ({build_sql(seen[1])})"
    return _deduplicate_sql(runs_sql, key, order_by)


def _keyed_fact_sql(rows_of: Callable[[str], str] = current) -> str:
    return f"SELECT * EXCLUDE (line_id) FROM ({_deduplicate_sql(_fact_sql(rows_of), _FACT_KEY, 'line_id DESC')})"


def _count(query: str, expr: str = "*") -> str:
    return f"(SELECT count({expr}) FROM ({query}))"


CUSTOMER_DIMENSION = f"SELECT * EXCLUDE (extract_date) FROM ({_customers_sql()})"

EMPLOYEE_DIMENSION = _employees_sql(_prefixed_key_sql)

PADDED_EMPLOYEE_DIMENSION = _employees_sql(_padded_key_sql)

PRODUCT_DIMENSION = _products_sql()

STAGED_FACT = f"SELECT * EXCLUDE (line_id) FROM ({_fact_sql()})"

KEYED_FACT = _keyed_fact_sql()

NUMBERED_FACT = f"""
SELECT 10000 + row_number() OVER (ORDER BY source_system_id, line_id) AS sales_key, date_key,
       coalesce(prefix || customer_id, 'UNKNOWN') AS customer_id,
       if(source_system_id = 1, 'N/A', {_padded_key_sql("N", "employee_id")}) AS employee_id,
       coalesce(prefix || product_id, 'UNKNOWN') AS product_id, source_system_id, order_id::VARCHAR AS source_order_id,
       unit_price, quantity, discount, sales_amount
FROM ({sales_lines_sql()})
"""

RAW_CUSTOMERS = f"""
SELECT 'Chinook' AS source_system, customer_id::VARCHAR AS source_customer_id, company AS company_name,
       trim(concat(first_name, ' ', last_name), ' ') AS contact_name, NULL AS contact_title, address, city,
       state AS region, postal_code, country, phone, fax, email, support_rep_id::VARCHAR AS support_rep_id
FROM {current("music_customers")}
UNION ALL
SELECT 'Northwind', customer_id, company_name, contact_name, contact_title, address, city, region, postal_code,
       country, phone, fax, NULL, NULL
FROM {current("food_customers")}
"""

NUMBERED_CUSTOMERS = f"""
SELECT row_number() OVER (ORDER BY source_system, source_customer_id) AS customer_key, * FROM ({RAW_CUSTOMERS})
"""

_FILLED_COLUMNS = {
    "music_customers": "company",
    "music_employees": "title",
    "food_customers": "contact_name",
}

CLEAN_SNAPSHOT_COUNTS = union(
    f"""SELECT '{"chinook" if table.startswith(("music", "genre")) else "northwind"}' AS db_name,
               '{table}' AS table_name, '2024-12-31' AS run_date, count(*) AS row_count,
               count(*) FILTER ({fill_unknown_sql(_FILLED_COLUMNS[table]) if table in _FILLED_COLUMNS else "''"} = 'UNKNOWN')
                   AS unknown_cells
        FROM {current(table) if table in TABLE_COLUMNS else lookup_list_sql(table)}"""
    for table in (*AUDITED_TABLES, "genre", "category", "supplier")
    if table != "music_albums"
)

AUDITED_INGEST_COUNTS = f"""
SELECT if(table_name LIKE 'music%', 'chinook', 'northwind') AS db_name, table_name, 'loaded' AS outcome,
       2 * n AS snapshot_rows, count(status) AS audit_records, count(*) FILTER (status = 'failed') AS failed_records
FROM ({union(f"SELECT '{table}' AS table_name, count(*) AS n FROM {current(table)}" for table in AUDITED_TABLES)})
LEFT JOIN ({ALL_CHECKS}) USING (table_name)
GROUP BY table_name, n
UNION ALL SELECT 'northwind', 'food_shippers', 'skipped', 0, 0, 0
"""

_REFRESHED_FACT = _merge_runs_sql(_fact_sql, _FACT_KEY, "run DESC, line_id DESC")

REFRESHED_SALES = f"""
SELECT f.* EXCLUDE (line_id, run), company_name, title AS employee_title, product_name,
       if(date_key BETWEEN 20000101 AND 20301231, dayname(try_strptime(date_key::VARCHAR, '%Y%m%d')), NULL)
           AS day_of_week
FROM ({_REFRESHED_FACT}) f
LEFT JOIN ({_merge_runs_sql(_customers_sql, "customer_id")}) USING (customer_id)
LEFT JOIN ({EMPLOYEE_DIMENSION}) USING (employee_id)
LEFT JOIN ({_merge_runs_sql(_products_sql, "product_id")}) USING (product_id)
"""

MART_ROWS_PER_REFRESH = f"""
SELECT 'dim_source_system' AS table_name, 2::BIGINT AS rows_before, 2::BIGINT AS rows_after, NULL::DOUBLE AS net_sales
UNION ALL SELECT 'dim_date', {_CALENDAR_DAYS}, {_CALENDAR_DAYS}, NULL
UNION ALL SELECT 'dim_customers', {_count(_customers_sql(_in_november))},
                 {_count(_merge_runs_sql(_customers_sql, "customer_id"))}, NULL
UNION ALL SELECT 'dim_employees', {_count(EMPLOYEE_DIMENSION)}, {_count(EMPLOYEE_DIMENSION)}, NULL
UNION ALL SELECT 'dim_products', {_count(_products_sql(_in_november))},
                 {_count(_merge_runs_sql(_products_sql, "product_id"))}, NULL
UNION ALL SELECT 'fact_orders', {_count(_fact_sql(_in_november), f"DISTINCT ({_FACT_KEY})")}, count(*),
                 coalesce(sum(sales_amount), 0)
          FROM ({_REFRESHED_FACT})
"""


def _changes_since_november_sql(
    table: str, key: str, build_sql: Callable[..., str]
) -> str:
    stored_sql = _merge_runs_sql(build_sql, key, seen=(_in_october, _in_november))
    return f"""
        WITH old AS (SELECT * EXCLUDE (run) FROM ({stored_sql})), new AS ({build_sql(current)}),
             shared AS (SELECT {key} FROM old INTERSECT SELECT {key} FROM new), same AS (FROM old INTERSECT FROM new)
        SELECT '{table}' AS table_name, {_count("FROM new")} - {_count("FROM shared")} AS inserted_rows,
               {_count("FROM shared")} - {_count("FROM same")} AS updated_rows, {_count("FROM same")} AS unchanged_rows,
               {_count("FROM old")} - {_count("FROM shared")} AS vanished_rows"""


def _undated_customers_sql(rows_of: Callable[[str], str]) -> str:
    return f"SELECT * EXCLUDE (extract_date) FROM ({_customers_sql(rows_of)})"


CHANGES_SINCE_NOVEMBER = union(
    [
        _changes_since_november_sql(
            "dim_customers", "customer_id", _undated_customers_sql
        ),
        _changes_since_november_sql(
            "dim_employees", "employee_id", lambda rows_of: EMPLOYEE_DIMENSION
        ),
        _changes_since_november_sql("dim_products", "product_id", _products_sql),
        _changes_since_november_sql("fact_orders", _FACT_KEY, _keyed_fact_sql),
        "SELECT 'dim_source_system', 0, 0, 2, 0",
        f"SELECT 'dim_date', 0, 0, {_CALENDAR_DAYS}, 0",
    ]
)

_NON_NAN_SALES_SUM = "coalesce(sum(sales_amount) FILTER (NOT isnan(sales_amount)), 0)"

SALES_PER_REFRESH = f"""
SELECT (SELECT {_NON_NAN_SALES_SUM} FROM ({_keyed_fact_sql(_in_november)})) AS sales_before,
       (SELECT {_NON_NAN_SALES_SUM} FROM ({_REFRESHED_FACT})) AS sales_after
"""

YEARLY_CATEGORY_SALES_PER_REFRESH = union(
    f"""SELECT '{day}' AS run_date, if(source_system_id = 1, 'Chinook', 'Northwind') AS source_system_name,
               if(date_key BETWEEN 20000101 AND 20301231, date_key // 10000, NULL) AS year, category_name,
               count(*) AS line_count, count(DISTINCT c.customer_id) AS customer_count,
               count(DISTINCT e.employee_id) AS employee_count, round({_NON_NAN_SALES_SUM}, 4) AS net_sales
        FROM ({_merge_runs_sql(_keyed_fact_sql, _FACT_KEY, seen=snapshots)}) f
        LEFT JOIN ({_merge_runs_sql(_customers_sql, "customer_id", seen=snapshots)}) c ON f.customer_id = c.customer_id
        LEFT JOIN ({EMPLOYEE_DIMENSION}) e ON f.employee_id = e.employee_id
        LEFT JOIN ({_merge_runs_sql(_products_sql, "product_id", seen=snapshots)}) USING (product_id)
        GROUP BY 1, 2, 3, 4"""
    for day, snapshots in (
        ("2024-11-30", (_in_november, _in_november)),
        ("2024-12-31", (_in_november, current)),
    )
)

_WHOLESALE_LINES = f"""
SELECT * REPLACE ({nan_to_null("unit_price")} AS unit_price, {nan_to_null("discount")} AS discount)
FROM (SELECT 'WS_' || l_orderkey AS source_order_id, coalesce('WS_' || l_partkey, 'UNKNOWN') AS product_id,
             coalesce('WS_' || o_custkey, 'UNKNOWN') AS customer_id, strftime(o_orderdate, '%Y%m%d')::INT AS date_key,
             p_retailprice AS unit_price, try_cast(trunc(l_quantity) AS INT) AS quantity, l_discount AS discount,
             if(c_custkey IS NULL, NULL, coalesce(c_name, 'N/A')) AS company_name,
             if(p_partkey IS NULL, NULL, coalesce(p_name, 'N/A')) AS product_name, l_linenumber
      FROM lineitem JOIN orders ON l_orderkey = o_orderkey
      LEFT JOIN part ON l_partkey = p_partkey
      LEFT JOIN customer ON o_custkey = c_custkey)
"""

SALES_OF_THREE_SOURCES = f"""
SELECT source_system_id, source_order_id, product_id, customer_id, employee_id, date_key, f.unit_price, quantity,
       discount, sales_amount, company_name, product_name
FROM ({KEYED_FACT}) f
LEFT JOIN ({CUSTOMER_DIMENSION}) USING (customer_id)
LEFT JOIN ({PRODUCT_DIMENSION}) USING (product_id)
UNION ALL
SELECT 3, source_order_id, product_id, customer_id, 'UNKNOWN', date_key, unit_price, quantity, discount,
       unit_price * quantity * (1 - discount), company_name, product_name
FROM ({_deduplicate_sql(_WHOLESALE_LINES, "source_order_id, product_id", "l_linenumber DESC, quantity DESC, discount DESC")})
"""

QUALITY_GATE_DECISIONS = f"""
WITH RECURSIVE offered AS (
    SELECT table_name, extract_date::VARCHAR AS run_date, count(DISTINCT row_key) AS row_count,
           count(DISTINCT row_key) FILTER (status = 'failed' AND role_type = 'validator') AS dirty_rows,
           row_number() OVER (PARTITION BY table_name ORDER BY extract_date) AS turn
    FROM ({DATED_CHECKS})
    GROUP BY table_name, extract_date),
decided AS (
    SELECT *, offered AS visible FROM offered WHERE turn = 1
    UNION ALL
    SELECT o.*, if(100 * (o.dirty_rows * visible.row_count - visible.dirty_rows * o.row_count)
                       > o.row_count * visible.row_count, visible, o)
    FROM decided d JOIN offered o ON o.table_name = d.table_name AND o.turn = d.turn + 1)
SELECT table_name, run_date, row_count, dirty_rows, if(visible.turn = turn, 'published', 'held') AS outcome,
       visible.run_date AS visible_date, visible.row_count AS visible_rows
FROM decided
"""

STAGED_AND_STORED_ROWS = f"""
SELECT *, staged_rows - mart_rows AS collapsed_rows
FROM (SELECT 'dim_source_system' AS table_name, 2::BIGINT AS staged_rows, 2::BIGINT AS mart_rows
      UNION ALL SELECT 'dim_date', {_CALENDAR_DAYS}, {_CALENDAR_DAYS}
      UNION ALL SELECT 'dim_customers', count(*), count(DISTINCT customer_id) FROM ({CUSTOMER_DIMENSION})
      UNION ALL SELECT 'dim_employees', count(*), count(DISTINCT employee_id) FROM ({EMPLOYEE_DIMENSION})
      UNION ALL SELECT 'dim_products', count(*), count(DISTINCT product_id) FROM ({PRODUCT_DIMENSION})
      UNION ALL SELECT 'fact_orders', count(*), count(DISTINCT ({_FACT_KEY})) FROM ({STAGED_FACT}))
"""

_FOOD_FACT_BY_YEAR = f"""
SELECT * FROM ({_fact_sql()})
JOIN (SELECT DISTINCT line_id, year(landed_at) AS batch FROM food_order_details) USING (line_id)
WHERE source_system_id = 2
"""

FOOD_FACT_AFTER_YEARLY_LOADS = f"""
SELECT source_order_id, product_id, date_key, unit_price, quantity, discount, sales_amount
FROM ({_deduplicate_sql(_FOOD_FACT_BY_YEAR, _FACT_KEY, "batch DESC, line_id DESC")})
"""

LAST_SEEN_CUSTOMERS = f"""
SELECT * EXCLUDE (extract_date) FROM ({_deduplicate_sql(_customers_sql(rows_of=str), "customer_id", "extract_date DESC")})
"""

CUSTOMERS_OF_ALL_EXTRACTS = f"""
SELECT customer_id, company_name, city, support_rep_id, source_system FROM ({_customers_sql(str, _padded_key_sql)})
"""

SALES_AFTER_MONTHLY_LOADS = """
SELECT coalesce(strftime(order_date, '%Y-%m'), 'UNKNOWN') AS order_month, count(*) FILTER (stands) AS line_count,
       coalesce(sum(unit_price * quantity * (1 - discount)) FILTER (stands), 0) AS net_sales,
       least(greatest(strftime(max(entered_at), '%Y-%m'), '2024-09'), '2024-12') AS last_load
FROM (SELECT order_date, unit_price, quantity, discount, greatest(d.landed_at, o.landed_at) AS entered_at,
             row_number() OVER (PARTITION BY order_id, product_id ORDER BY line_id DESC) = 1 AS stands
      FROM food_order_details d JOIN food_orders o USING (order_id))
GROUP BY 1
"""

EXPORTED_TABLE_COUNTS = f"""
SELECT 'dim_source_system' AS table_name, 2::BIGINT AS row_count, 2::BIGINT AS key_count, NULL::DOUBLE AS net_sales
UNION ALL SELECT 'dim_date', {_CALENDAR_DAYS}, {_CALENDAR_DAYS}, NULL
UNION ALL SELECT 'dim_customers', count(*), count(DISTINCT customer_id), NULL FROM ({CUSTOMERS_OF_ALL_EXTRACTS})
UNION ALL SELECT 'dim_employees', count(*), count(DISTINCT employee_id), NULL FROM ({PADDED_EMPLOYEE_DIMENSION})
UNION ALL SELECT 'dim_products', count(*), count(DISTINCT product_id), NULL FROM ({_products_sql(rows_of=str)})
UNION ALL SELECT 'fact_orders', count(*), count(*), coalesce(sum(sales_amount) FILTER (NOT isnan(sales_amount)), 0)
          FROM ({sales_lines_sql()})
"""

RAW_ORDER_LINES = """
SELECT 1 AS source_system_id, invoice_line_id AS line_id, invoice_id AS order_id, track_id AS product_id, unit_price,
       quantity, 0::DOUBLE AS discount
FROM music_invoice_lines
UNION ALL SELECT 2, line_id, order_id, product_id, unit_price, quantity, discount FROM food_order_details
"""

ORDER_HEADERS = """
SELECT 1 AS source_system_id, invoice_id AS order_id, customer_id::VARCHAR AS customer_id, invoice_date AS order_date,
       landed_at
FROM music_invoices
UNION ALL SELECT 2, order_id, customer_id, order_date, landed_at FROM food_orders
"""

CUSTOMER_KEYS = f"""
SELECT source_system, source_customer_id,
       if(source_system = 'Chinook', 'CH_', 'NW_') || source_customer_id AS customer_id
FROM ({RAW_CUSTOMERS})
"""

SUPPORT_REP_KEYS = f"""
SELECT customer_id, support_rep_id, coalesce('CH_' || support_rep_id, 'N/A') AS support_rep_key
FROM {current("music_customers")}
"""

PADDED_SELLER_KEYS = f"SELECT order_id, employee_id, {_padded_key_sql('N', 'employee_id')} AS employee_key FROM food_orders"

SALES_KEYS_WITHOUT_COLLISIONS = f"""
SELECT count(DISTINCT ({_FACT_KEY})) AS key_count, key_count AS hash_count, 0::BIGINT AS collisions
FROM ({STAGED_FACT})
"""

CONTACT_NAME_PARTS = f"""
SELECT customer_id, contact_name, coalesce(string_split(contact_name, ' ')[1], 'UNKNOWN') AS first_name,
       if(contains(contact_name, ' '), substr(contact_name, strpos(contact_name, ' ') + 1), 'UNKNOWN') AS last_name
FROM {current("food_customers")}
"""

CUSTOMER_FULL_NAMES = f"""
SELECT customer_id, first_name, last_name, trim(concat(first_name, ' ', last_name), ' ') AS full_name
FROM {current("music_customers")}
"""

PARSED_EMPLOYEE_DATES = f"""
SELECT employee_id, birth_date AS birth_date_text, hire_date AS hire_date_text,
       {_parse_date_sql("e.birth_date")} AS birth_date, {_parse_date_sql("e.hire_date")} AS hire_date
FROM food_employees e
"""

ORDER_DATE_KEYS = f"""
SELECT source_system_id, order_id, order_date, strftime(order_date, '%Y%m%d')::INT AS date_key FROM ({ORDER_HEADERS})
"""

TRADING_DAYS = f"""
SELECT *, day(full_date)::INT AS day_of_month, dayname(full_date) AS day_of_week, month(full_date)::INT AS month,
       monthname(full_date) AS month_name, quarter(full_date)::INT AS quarter, year(full_date)::INT AS year
FROM (SELECT order_date::DATE AS full_date, count(*) AS order_count FROM ({ORDER_HEADERS})
      WHERE order_date IS NOT NULL GROUP BY 1)
"""

LINE_AMOUNTS = """
SELECT line_id, unit_price, quantity, discount, unit_price * quantity AS gross_amount,
       unit_price * quantity * (1 - discount) AS sales_amount
FROM food_order_details
"""

CONFORMED_LINES = f"""
SELECT * REPLACE (order_id::VARCHAR AS order_id, product_id::VARCHAR AS product_id) FROM ({RAW_ORDER_LINES})
"""

FILLED_EMPLOYEES = """
SELECT employee_id, coalesce(COLUMNS('^(first_name|last_name|title)$'), 'N/A'), reports_to, birth_date, hire_date,
       coalesce(COLUMNS('^(address|city|state|country|postal_code|phone|email)$'), 'N/A')
FROM music_employees
"""

NUMERIC_TRACK_COLUMNS = (
    "SELECT track_id, album_id, genre_id, milliseconds, unit_price FROM music_tracks"
)

STACKED_EMPLOYEES = f"""
SELECT 'Chinook' AS source_system, * REPLACE (birth_date::DATE AS birth_date, hire_date::DATE AS hire_date)
FROM music_employees
UNION ALL BY NAME
SELECT 'Northwind' AS source_system, * REPLACE ({_parse_date_sql("birth_date")} AS birth_date, {_parse_date_sql("hire_date")} AS hire_date)
FROM food_employees
"""

TRACKS_WITH_GENRE = f"""
SELECT track_id, name, genre_id, genre_name FROM music_tracks LEFT JOIN {lookup_list_sql("genre")} USING (genre_id)
"""

PRODUCTS_WITH_NAMES = f"""
SELECT product_id, product_name, category_name, supplier_name
FROM {current("food_products")}
LEFT JOIN {lookup_list_sql("category")} USING (category_id)
LEFT JOIN {lookup_list_sql("supplier")} USING (supplier_id)
"""

INVOICES_WITH_REP = f"""
SELECT invoice_id AS order_id, customer_id::VARCHAR AS customer_id, invoice_date AS order_date,
       support_rep_id AS employee_id
FROM music_invoices LEFT JOIN {current("music_customers")} USING (customer_id)
"""

LINES_WITH_ORDER = """
SELECT line_id, order_id, product_id, customer_id, employee_id, order_date
FROM food_order_details JOIN food_orders USING (order_id)
"""
