"""DuckDB reference queries that compute the expected report results from the raw tables."""

from __future__ import annotations

from starloom.plans.expected_sql import (
    CUSTOMER_DIMENSION,
    RAW_ORDER_LINES,
    EMPLOYEE_DIMENSION,
    ORDER_HEADERS,
    PRODUCT_DIMENSION,
    PRODUCTS_WITH_NAMES,
    STAGED_FACT,
    sales_lines_sql,
)
from starloom.profiling.expected_sql import quantiles_sql
from starloom.sources.expected_sql import (
    TABLE_COLUMNS,
    ascii_lower,
    current,
    is_missing_sql,
    lookup_list_sql,
    nan_to_null,
    union,
)

_MART_LINES = f"""(
    SELECT *, coalesce(sales_amount, 0) AS amount FROM ({sales_lines_sql()})
    QUALIFY row_number() OVER (PARTITION BY source_system_id, order_id, product_id ORDER BY line_id DESC) = 1)"""

_IN_CALENDAR = "year(order_date) BETWEEN 2000 AND 2030"

_ALBUMS = f"""(
    SELECT album_id, artist_name, title AS album_title
    FROM music_albums JOIN {lookup_list_sql("artist")} USING (artist_id))"""

_BASKETS = """
SELECT DISTINCT order_id, product_id FROM food_order_details JOIN food_orders USING (order_id)
WHERE product_id IS NOT NULL
"""

_EXTRACTS = """
SELECT extract_date, row_number() OVER w AS extract_no, lead(extract_date) OVER w AS next_date
FROM (SELECT DISTINCT extract_date FROM music_customers) WINDOW w AS (ORDER BY extract_date)
"""


def _most_frequent_value_sql(column: str) -> str:
    return f"""(
        SELECT {column} FROM members
        WHERE master_id = person.master_id AND NOT {is_missing_sql(column)} AND {column} NOT IN ('N/A', 'UNKNOWN')
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"""


def _normalize_text_sql(text: str) -> str:
    return f"nullif(trim(regexp_replace({ascii_lower(text)}, ' +', ' ', 'g'), ' '), '')"


CUSTOMERS_AND_ORDERS_PER_COUNTRY = f"""
SELECT coalesce(country, 'N/A') AS country,
       count(DISTINCT customer_id) FILTER (source_system_id = 1) AS music_customer_count,
       count(DISTINCT customer_id) FILTER (source_system_id = 2) AS food_customer_count,
       count(order_id) FILTER (source_system_id = 1) AS music_order_count,
       count(order_id) FILTER (source_system_id = 2) AS food_order_count
FROM (SELECT 1 AS source_system_id, customer_id::VARCHAR AS customer_id, country FROM {current("music_customers")}
      UNION ALL SELECT 2, customer_id, country FROM {current("food_customers")})
LEFT JOIN ({ORDER_HEADERS}) USING (source_system_id, customer_id)
GROUP BY 1
"""

FIRST_ORDER_LINES = "SELECT * FROM food_order_details ORDER BY line_id LIMIT 5"

GROSS_REVENUE = """
SELECT 'Chinook' AS source_system, sum(unit_price * quantity) AS gross_revenue FROM music_invoice_lines
UNION ALL SELECT 'Northwind', sum(unit_price * quantity) FROM food_order_details
"""

ORDERS_PER_YEAR = """
SELECT left(order_date::VARCHAR, 4) AS order_year, count(*) AS order_count FROM food_orders
WHERE order_date IS NOT NULL GROUP BY 1
"""

ARTIST_ALBUMS = f"SELECT artist_name, album_title FROM {_ALBUMS}"

FIRST_ARTIST_ALBUMS = f"""
SELECT (row_number() OVER (ORDER BY artist_name NULLS FIRST, album_id))::INT AS row_no, artist_name, album_title
FROM {_ALBUMS} QUALIFY row_no <= 10
"""

ALBUMS_PER_ARTIST = f"""
SELECT artist_name, count(*) AS album_count FROM {_ALBUMS} WHERE artist_name IS NOT NULL GROUP BY 1
"""

TOP_ARTISTS_BY_ALBUMS = f"""
SELECT (row_number() OVER (ORDER BY album_count DESC, artist_name))::INT AS rank_no, *
FROM ({ALBUMS_PER_ARTIST}) QUALIFY rank_no <= 10
"""

NET_SALES_BY_SOURCE_YEAR = f"""
SELECT if(source_system_id = 1, 'Chinook', 'Northwind') AS source_system_name, year(order_date)::INT AS year,
       count(*) AS line_count, count(DISTINCT order_id) AS order_count, sum(amount) AS net_sales
FROM {_MART_LINES} WHERE {_IN_CALENDAR} GROUP BY 1, 2
"""

MONTHLY_SALES_TREND = f"""
WITH sales AS (
    SELECT source_system_id, date_trunc('month', order_date)::DATE AS month_start, sum(amount) AS amount
    FROM {_MART_LINES} WHERE {_IN_CALENDAR} GROUP BY 1, 2
), months AS (
    SELECT source_system_id,
           unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM sales GROUP BY 1
)
SELECT source_system_id, month_start, coalesce(amount, 0) AS net_sales,
       lag(net_sales) OVER w AS prior_month_sales, lag(net_sales, 12) OVER w AS prior_year_sales,
       sum(net_sales) OVER (PARTITION BY source_system_id, year(month_start) ORDER BY month_start) AS year_to_date
FROM months LEFT JOIN sales USING (source_system_id, month_start)
WINDOW w AS (PARTITION BY source_system_id ORDER BY month_start)
"""

SALES_CUBE = f"""
SELECT year, category_name, country, count(*) AS line_count,
       count(DISTINCT (source_system_id, order_id)) AS order_count, sum(amount) AS net_sales
FROM (SELECT year(order_date)::INT AS year, coalesce(category_name, 'N/A') AS category_name,
             coalesce(country, 'N/A') AS country, source_system_id, order_id, amount
      FROM {_MART_LINES} l
      LEFT JOIN ({PRODUCT_DIMENSION}) p ON p.product_id = prefix || l.product_id
      LEFT JOIN ({CUSTOMER_DIMENSION}) c ON c.customer_id = prefix || l.customer_id
      WHERE {_IN_CALENDAR})
GROUP BY CUBE (year, category_name, country)
HAVING count(*) > 0
"""

TOP_PRODUCTS_PER_GROUP = f"""
SELECT source_system_id, group_name,
       (row_number() OVER (PARTITION BY source_system_id, group_name ORDER BY net_sales DESC, id))::INT AS rank_no,
       product_id, net_sales
FROM (SELECT source_system_id, if(source_system_id = 1, genre_name, category_name) AS group_name, p.product_id,
             l.product_id AS id, round(sum(amount), 4) AS net_sales
      FROM {_MART_LINES} l JOIN ({PRODUCT_DIMENSION}) p ON p.product_id = prefix || l.product_id
      GROUP BY ALL)
QUALIFY rank_no <= 10
"""

PRODUCT_ABC_CLASSES = f"""
SELECT product_id, rank_no, net_sales, (earlier + net_sales) / whole AS cumulative_share,
       CASE WHEN earlier / whole < 0.8 THEN 'A' WHEN earlier / whole < 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM (SELECT *, row_number() OVER w AS rank_no, sum(net_sales) OVER () AS whole,
             coalesce(sum(net_sales) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS earlier
      FROM (SELECT product_id, round(sum(amount), 4) AS net_sales FROM {_MART_LINES}
            WHERE source_system_id = 2 AND product_id IS NOT NULL GROUP BY 1)
      WHERE net_sales > 0 AND isfinite(net_sales)
      WINDOW w AS (ORDER BY net_sales DESC, product_id))
"""

DISCOUNT_IMPACT = f"""
SELECT coalesce(category_name, 'N/A') AS category_name,
       CASE WHEN discount = 0 THEN 'none' WHEN discount > 0 AND discount <= 0.1 THEN 'low'
            WHEN discount > 0.1 AND discount <= 1 THEN 'high' ELSE 'invalid' END AS discount_band,
       count(*) AS line_count, sum(quantity)::BIGINT AS units, sum(unit_price * quantity) AS gross_sales,
       sum(unit_price * quantity * discount) AS discount_given, sum(amount) AS net_sales
FROM {_MART_LINES} LEFT JOIN ({PRODUCTS_WITH_NAMES}) USING (product_id)
WHERE source_system_id = 2 AND sales_amount IS NOT NULL
GROUP BY 1, 2
"""

BASKET_PAIRS = f"""
WITH baskets AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS orders FROM ({_BASKETS}))
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders, a.orders AS orders_a,
       b.orders AS orders_b, count(*) * (SELECT count(DISTINCT order_id) FROM baskets) / (a.orders * b.orders) AS lift
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.orders, b.orders
HAVING count(*) >= 5
"""

FREQUENT_PRODUCT_SETS = f"""
WITH RECURSIVE baskets AS ({_BASKETS}), sets AS (
    SELECT order_id, [product_id] AS items FROM baskets
    UNION ALL
    SELECT order_id, items || [product_id] AS grown FROM sets JOIN baskets USING (order_id)
    WHERE product_id > items[-1] AND len(items) < 4
    QUALIFY count(*) OVER (PARTITION BY grown) >= 20
)
SELECT array_to_string(items, ',') AS products, len(items)::INT AS set_size, count(*) AS order_count
FROM sets WHERE len(items) >= 3 GROUP BY items
"""

EMPLOYEE_HIERARCHY = """
WITH RECURSIVE employees AS (
    SELECT 'CH_' || employee_id AS employee_id, 'CH_' || reports_to AS manager FROM music_employees
    UNION ALL SELECT 'NW_' || employee_id, 'NW_' || reports_to FROM food_employees
), below AS (
    SELECT employee_id, if(manager IS NULL, 'rooted', 'broken') AS status, employee_id AS top_id, 0 AS depth
    FROM employees WHERE manager IS NULL OR manager NOT IN (SELECT employee_id FROM employees)
    UNION ALL
    SELECT e.employee_id, status, top_id, depth + 1 FROM employees e JOIN below ON e.manager = below.employee_id
)
SELECT employee_id, coalesce(status, 'circular') AS chain_status, top_id, depth
FROM employees LEFT JOIN below USING (employee_id)
"""

TEAM_SALES = f"""
WITH RECURSIVE teams AS (
    SELECT employee_id AS lead, employee_id AS member FROM food_employees
    UNION
    SELECT lead, employee_id FROM teams JOIN food_employees ON reports_to = member
)
SELECT lead AS employee_id, coalesce(sum(sales) FILTER (member = lead), 0) AS own_sales, count(*) AS team_size,
       coalesce(sum(sales), 0) AS team_sales
FROM teams
LEFT JOIN (SELECT employee_id AS member, sum(amount) AS sales FROM {_MART_LINES} WHERE source_system_id = 2 GROUP BY 1)
USING (member)
GROUP BY lead
"""

EMPLOYEE_SCORECARD = f"""
SELECT *, (rank() OVER (PARTITION BY source_system_id, year ORDER BY net_sales DESC))::INT AS sales_rank
FROM (SELECT source_system_id, year(order_date)::INT AS year, coalesce(prefix || employee_id, 'UNKNOWN') AS employee_id,
             count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS customer_count,
             round(sum(amount), 4) AS net_sales
      FROM {_MART_LINES} WHERE {_IN_CALENDAR} GROUP BY 1, 2, 3)
"""

RFM_SCORES = f"""
SELECT prefix || customer_id AS customer_id, recency_days, order_count, net_sales,
       (1 + 5 * (rank() OVER (w ORDER BY recency_days DESC) - 1) // count(*) OVER w)::INT AS r_score,
       (1 + 5 * (rank() OVER (w ORDER BY order_count) - 1) // count(*) OVER w)::INT AS f_score,
       (1 + 5 * (rank() OVER (w ORDER BY net_sales) - 1) // count(*) OVER w)::INT AS m_score
FROM (SELECT prefix, customer_id, (DATE '2024-12-31' - max(order_date)::DATE)::INT AS recency_days,
             count(DISTINCT order_id) AS order_count, round(sum(amount), 4) AS net_sales
      FROM {_MART_LINES} WHERE customer_id IS NOT NULL AND year(order_date) BETWEEN 2000 AND 2024 GROUP BY 1, 2)
WINDOW w AS (PARTITION BY prefix)
"""

COHORT_RETENTION = f"""
WITH orders AS (
    SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY source_system_id, customer_id))::DATE
                  AS cohort_month
    FROM ({ORDER_HEADERS}) WHERE customer_id IS NOT NULL AND {_IN_CALENDAR}
)
SELECT source_system_id, cohort_month, date_diff('month', cohort_month, order_date)::INT AS months_since,
       count(DISTINCT customer_id) AS active_customers, cohort_size, active_customers / cohort_size AS retention
FROM orders
JOIN (SELECT source_system_id, cohort_month, count(DISTINCT customer_id) AS cohort_size FROM orders GROUP BY ALL)
USING (source_system_id, cohort_month)
GROUP BY 1, 2, 3, cohort_size
"""

EXACT_ACTIVE_CUSTOMERS = f"""
SELECT source_system_id, period, count(*) AS order_count, count(DISTINCT customer_id) AS customer_estimate
FROM (SELECT *, unnest([strftime(order_date, '%Y-%m'), strftime(order_date, '%Y'), 'ALL']) AS period
      FROM ({ORDER_HEADERS}) WHERE customer_id IS NOT NULL AND {_IN_CALENDAR})
GROUP BY ALL
"""

_CUSTOMERS_WITH_KEYS = f"""
SELECT *, regexp_replace(phone, '[^0-9]', '', 'g') AS digits,
       if(length(digits) >= 7 AND trim(digits, '0') != '', digits, NULL) AS phone_key,
       if(contains(email, '@'), {ascii_lower("trim(email, ' ')")}, NULL) AS email_key
FROM ({CUSTOMER_DIMENSION})
"""

IDENTITY_CLUSTERS = f"""
WITH RECURSIVE records AS ({_CUSTOMERS_WITH_KEYS}), keys AS (
    SELECT customer_id, unnest([phone_key, email_key]) AS shared FROM records
), reached AS (
    SELECT customer_id, customer_id AS other FROM records
    UNION
    SELECT reached.customer_id, b.customer_id
    FROM reached JOIN keys a ON a.customer_id = other JOIN keys b USING (shared)
)
SELECT customer_id, min(other) AS master_id, count(*) AS cluster_size FROM reached GROUP BY 1
"""

GOLDEN_CUSTOMERS = f"""
WITH members AS MATERIALIZED (SELECT * FROM ({_CUSTOMERS_WITH_KEYS}) JOIN ({IDENTITY_CLUSTERS}) USING (customer_id))
SELECT master_id, cluster_size, {_most_frequent_value_sql("company_name")} AS company_name,
       {_most_frequent_value_sql("contact_first_name")} AS contact_first_name, {_most_frequent_value_sql("contact_last_name")} AS contact_last_name,
       {_most_frequent_value_sql("city")} AS city, {_most_frequent_value_sql("country")} AS country, {_most_frequent_value_sql("phone_key")} AS phone,
       {_most_frequent_value_sql("email_key")} AS email
FROM (SELECT DISTINCT master_id, cluster_size FROM members) person
"""

FUZZY_CUSTOMER_MATCHES = f"""
WITH pairs AS (
    SELECT m.customer_id AS music_customer_id, f.customer_id AS food_customer_id,
           regexp_extract_all({_normalize_text_sql("first_name || ' ' || last_name")}, '(?s).') AS a,
           regexp_extract_all({_normalize_text_sql("contact_name")}, '(?s).') AS b, list_distinct(a || b) AS alphabet
    FROM {current("music_customers")} m JOIN {current("food_customers")} f
    ON {_normalize_text_sql("m.country")} = {_normalize_text_sql("f.country")} AND {_normalize_text_sql("m.postal_code")} = {_normalize_text_sql("f.postal_code")}
)
-- DuckDB counts edits in bytes, so each pair's code points are first respelt as one byte each.
SELECT music_customer_id, food_customer_id,
       levenshtein(array_to_string([chr(list_position(alphabet, c)) FOR c IN a], ''),
                   array_to_string([chr(list_position(alphabet, c)) FOR c IN b], ''))::INT AS distance
FROM pairs WHERE a IS NOT NULL AND b IS NOT NULL AND distance <= 2
"""

_CHANGED_COLUMN_EXPRS = ", ".join(
    f"if(old.{column} IS DISTINCT FROM new.{column}, '{column}', NULL)"
    for column in TABLE_COLUMNS["music_customers"][1:-1]
)

CUSTOMER_CHANGES = f"""
WITH rows AS (SELECT * FROM music_customers JOIN ({_EXTRACTS}) USING (extract_date)), compared AS (
    SELECT coalesce(new.customer_id, old.customer_id) AS customer_id,
           coalesce(new.extract_date, old.next_date) AS extract_date,
           CASE WHEN old.customer_id IS NULL THEN 'inserted' WHEN new.customer_id IS NULL THEN 'deleted'
                ELSE 'updated' END AS change_type,
           concat_ws(',', {_CHANGED_COLUMN_EXPRS}) AS changed
    FROM (FROM rows WHERE next_date IS NOT NULL) old
    FULL JOIN (FROM rows WHERE extract_no > 1) new
    ON old.customer_id = new.customer_id AND old.next_date = new.extract_date
)
SELECT customer_id, extract_date, change_type, if(change_type = 'updated', changed, NULL) AS changed_columns
FROM compared WHERE change_type != 'updated' OR changed != ''
"""

CUSTOMER_VERSIONS = f"""
SELECT customer_id, (row_number() OVER (PARTITION BY customer_id ORDER BY min(extract_date)))::INT AS version_no,
       company, address, city, country, support_rep_id, min(extract_date) AS valid_from,
       if(count(next_date) = count(*), max(next_date), NULL) AS valid_to, valid_to IS NULL AS is_current
FROM (SELECT *, extract_no - row_number() OVER (
          PARTITION BY customer_id, company, address, city, country, support_rep_id ORDER BY extract_no) AS island
      FROM music_customers JOIN ({_EXTRACTS}) USING (extract_date))
GROUP BY customer_id, company, address, city, country, support_rep_id, island
"""

REP_AT_INVOICE_TIME = f"""
WITH used AS (
    SELECT invoice_id, i.customer_id,
           coalesce(max(extract_date) FILTER (extract_date <= invoice_date::DATE), min(extract_date)) AS extract_used
    FROM music_invoices i LEFT JOIN music_customers c ON i.customer_id = c.customer_id AND invoice_date IS NOT NULL
    GROUP BY 1, 2
)
SELECT invoice_id, extract_used, coalesce('CH_' || earlier.support_rep_id, 'UNKNOWN') AS rep_then,
       coalesce('CH_' || latest.support_rep_id, 'UNKNOWN') AS rep_now, rep_then != rep_now AS reassigned
FROM used
LEFT JOIN music_customers earlier ON used.customer_id = earlier.customer_id AND extract_used = earlier.extract_date
LEFT JOIN {current("music_customers")} latest ON used.customer_id = latest.customer_id
"""

REVENUE_BUCKETS = f"""
SELECT source_system_id, bucket, count(*) AS row_count, coalesce(sum(unit_price * quantity), 0) AS gross_amount,
       coalesce(sum(unit_price * quantity * (1 - discount)), 0) AS net_amount
FROM (SELECT *, CASE WHEN landed_at IS NULL THEN 'orphan'
                     WHEN row_number() OVER (PARTITION BY source_system_id, line_id) > 1 THEN 'copy'
                     WHEN line_id < max(line_id) OVER (PARTITION BY source_system_id, order_id, product_id)
                         THEN 'superseded'
                     WHEN unit_price IS NULL OR quantity IS NULL OR discount IS NULL THEN 'no_amount'
                     ELSE 'loaded' END AS bucket
      FROM ({RAW_ORDER_LINES}) LEFT JOIN ({ORDER_HEADERS}) USING (source_system_id, order_id))
GROUP BY ALL
"""

FACT_KEY_CONFLICTS = f"""
SELECT source_system_id, prefix || order_id AS source_order_id, coalesce(prefix || product_id, 'UNKNOWN') AS product_id,
       count(*) AS line_count, kept AS kept_line_id,
       coalesce(sum(quantity) FILTER (line_id < kept), 0)::BIGINT AS dropped_quantity
FROM (SELECT *, max(line_id) OVER (PARTITION BY source_system_id, order_id, product_id) AS kept
      FROM (SELECT DISTINCT * FROM ({sales_lines_sql()})))
GROUP BY 1, 2, 3, kept HAVING count(*) > 1
"""

INVOICE_TOTAL_PROBLEMS = f"""
SELECT invoice_id, {nan_to_null("total")} AS total, count(invoice_line_id) AS line_count,
       round(coalesce(sum({nan_to_null("unit_price")} * quantity), 0), 4) AS line_total,
       CASE WHEN line_count = 0 THEN 'no_lines' WHEN {nan_to_null("total")} IS NULL THEN 'no_total'
            WHEN abs(total - line_total) > 0.005 THEN 'mismatch' END AS problem
FROM music_invoices LEFT JOIN (SELECT DISTINCT * FROM music_invoice_lines) USING (invoice_id)
GROUP BY invoice_id, total HAVING problem IS NOT NULL
"""

_VALID_KEY_PREDICATES = {
    "date_key": "BETWEEN 20000101 AND 20301231",
    "customer_id": f"IN (SELECT customer_id FROM ({CUSTOMER_DIMENSION}))",
    "employee_id": f"IN (SELECT employee_id FROM ({EMPLOYEE_DIMENSION}))",
    "product_id": f"IN (SELECT product_id FROM ({PRODUCT_DIMENSION}))",
}

DANGLING_FACT_KEYS = union(
    f"""SELECT source_system_id, '{key}' AS key_name, count(*) AS fact_rows, count(*) FILTER (missing) AS missing_rows,
               count(*) FILTER (orphan) AS orphan_rows, count(DISTINCT {key}) FILTER (orphan) AS orphan_keys
        FROM (SELECT *, coalesce({key}::VARCHAR, 'UNKNOWN') = 'UNKNOWN' AS missing,
                     NOT missing AND {key} NOT {predicate} AS orphan
              FROM ({STAGED_FACT}))
        GROUP BY 1"""
    for key, predicate in _VALID_KEY_PREDICATES.items()
)

MISSING_DIMENSION_MEMBERS = union(
    f"""SELECT source_system_id, '{key}' AS key_name, {key}::VARCHAR AS key_value, count(*) AS fact_rows,
               coalesce(sum(sales_amount), 0) AS sales_amount
        FROM ({STAGED_FACT}) WHERE {key}::VARCHAR != 'UNKNOWN' AND {key} NOT {predicate} GROUP BY 1, 3"""
    for key, predicate in _VALID_KEY_PREDICATES.items()
)

ARRIVAL_DELAYS = f"""
WITH delays AS (
    SELECT source_system_id, strftime(landed_at, '%Y-%m') AS landed_month,
           if(landed_at >= order_date, (epoch_us(landed_at) - epoch_us(order_date)) / 1e6, NULL) AS value
    FROM ({ORDER_HEADERS})
)
SELECT *
FROM (SELECT source_system_id, landed_month, count(*) AS order_count, count(*) - count(value) AS undated_count,
             count(*) FILTER (value > 86400) AS late_count
      FROM delays GROUP BY ALL)
LEFT JOIN ({quantiles_sql("FROM delays", "source_system_id, landed_month", median_delay=0.5, p99_delay=0.99)})
USING (source_system_id, landed_month)
"""
