"""DuckDB SQL over the raw tables for the model outputs that do not depend on training."""

from __future__ import annotations

from starloom.plans.expected_sql import ORDER_HEADERS
from starloom.sources.expected_sql import current, lookup_list_sql, nan_to_null

DISCOUNT_RESPONSE = f"""
SELECT category_id, count(*) AS line_count,
       if(count(DISTINCT discount) > 1, regr_slope(ln(quantity), discount), NULL) AS slope,
       if(count(DISTINCT discount) > 1, regr_intercept(ln(quantity), discount), NULL) AS intercept,
       if(count(DISTINCT discount) > 1 AND count(DISTINCT quantity) > 1, corr(ln(quantity), discount) ^ 2, NULL)
           AS r_squared
FROM (SELECT DISTINCT * FROM food_order_details WHERE quantity > 0 AND discount BETWEEN 0 AND 1)
JOIN {current("food_products")} USING (product_id)
WHERE category_id IS NOT NULL
GROUP BY 1
"""

CUSTOMER_SPEND = f"""
SELECT customer_id, (DATE '2024-12-31' - max(invoice_date)::DATE)::INT AS recency_days, count(*) AS invoice_count,
       greatest(round(coalesce(sum({nan_to_null("total")}), 0), 4), 0) AS spend
FROM music_invoices WHERE customer_id IS NOT NULL AND year(invoice_date) BETWEEN 2000 AND 2024 GROUP BY 1
"""

REPEAT_ORDER_OUTCOMES = """
SELECT customer_id,
       (DATE '2024-07-01' - (max(order_date) FILTER (order_date < '2024-07-01'))::DATE)::INT AS recency_days,
       max(order_date) >= '2024-07-01' AS ordered_again
FROM food_orders WHERE customer_id IS NOT NULL AND year(order_date) BETWEEN 2000 AND 2024
GROUP BY 1 HAVING recency_days IS NOT NULL
"""

DAILY_ORDERS_OF_LAST_QUARTER = f"""
SELECT days.source_system_id, full_date, count(order_id) AS actual_orders
FROM (SELECT unnest([1, 2]) AS source_system_id, range::DATE AS full_date
      FROM range(DATE '2024-10-01', DATE '2025-01-01', INTERVAL 1 DAY)) days
LEFT JOIN ({ORDER_HEADERS}) h ON h.source_system_id = days.source_system_id AND order_date::DATE = full_date
GROUP BY ALL
"""

TRACK_SPLITS = f"""
SELECT track_id, CASE WHEN genre_id IS NULL OR genre_id NOT IN (SELECT genre_id FROM {lookup_list_sql("genre")})
                      THEN 'unlabelled' WHEN track_id % 5 = 0 THEN 'test' ELSE 'train' END AS split
FROM music_tracks
"""

FIRST_PURCHASES = """
SELECT customer_id, track_id, min(invoice_date) < '2024-07-01' AS before_cutoff
FROM music_invoice_lines JOIN music_invoices USING (invoice_id)
WHERE customer_id IS NOT NULL AND track_id IS NOT NULL AND invoice_date IS NOT NULL
GROUP BY 1, 2
"""

ORDERS_WITH_LINES = """
SELECT order_id, customer_id, order_date FROM food_orders WHERE order_id IN (SELECT order_id FROM food_order_details)
"""
