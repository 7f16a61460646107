"""Expected results of the profiling queries, as DuckDB SQL over the raw tables."""

from __future__ import annotations

from collections.abc import Iterable

from starloom.sources.expected_sql import TABLE_COLUMNS, nan_to_null, union

_NUMERIC_COLUMNS = {
    "food_order_details": [
        "line_id",
        "order_id",
        "product_id",
        "unit_price",
        "quantity",
        "discount",
    ],
    "music_invoices": ["invoice_id", "customer_id", "total"],
    "music_tracks": ["track_id", "album_id", "genre_id", "milliseconds", "unit_price"],
    "music_customers": ["customer_id", "support_rep_id"],
}


def _column_counts_sql(tables: Iterable[str], by: str = "NULL") -> str:
    return union(
        f"""SELECT '{table}' AS table_name, {by} AS extract_date, '{name}' AS column_name,
                   {position} AS column_position,
                   replace(replace(replace(lower(typeof(min({name}))), 'varchar', 'string'), 'integer', 'int'),
                           'timestamp', 'timestamp_ntz') AS data_type,
                   count(*) AS row_count, count(*) - count({nan_to_null(name)}) AS missing_count,
                   count(DISTINCT {nan_to_null(name)}) AS distinct_count,
                   row_count - distinct_count - least(missing_count, 1) AS duplicate_count
            FROM {table} {"" if by == "NULL" else f"GROUP BY {by}"}"""
        for table in tables
        for position, name in enumerate(TABLE_COLUMNS[table], start=1)
        if name != by
    )


def quantiles_sql(values_sql: str, keys: str, **quantiles: float) -> str:
    """Build SQL for interpolated quantiles of ``value`` grouped by ``keys``, using a full sort and ignoring nulls."""

    def value_at(rank: str) -> str:
        return f"sorted[{rank}::BIGINT + 1]"

    columns = []
    for name, p in quantiles.items():
        position = f"({p}::DOUBLE * (len(sorted) - 1))"
        low = value_at(f"floor{position}")
        high = value_at(f"ceil{position}")
        interpolated = f"{low} + ({high} - {low}) * ({position} - floor{position})"
        columns.append(f"if({low} = {high}, {low}, {interpolated}) AS {name}")
    return f"""
        SELECT {keys}, {", ".join(columns)}
        FROM (SELECT {keys}, list(value ORDER BY value) AS sorted
              FROM ({values_sql}) WHERE value IS NOT NULL GROUP BY ALL)"""


def _iqr_bounds_sql(values_sql: str, keys: str) -> str:
    return f"""
        SELECT {keys}, q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound
        FROM ({quantiles_sql(values_sql, keys, q1=0.25, q3=0.75)})"""


def _format_percent_sql(count: str) -> str:
    return f"if(row_count = 0 OR {count} IS NULL, 'N/A', printf('%.2f%%', {count} / row_count * 100))"


NUMERIC_CELLS = union(
    f"SELECT '{table}' AS table_name, '{name}' AS column_name, {nan_to_null(name)}::DOUBLE AS value FROM {table}"
    for table, names in _NUMERIC_COLUMNS.items()
    for name in names
)

COLUMN_COUNTS = _column_counts_sql(TABLE_COLUMNS)

_COLUMN_OUTLIERS = f"""
SELECT * EXCLUDE (outliers), if(data_type IN ('int', 'bigint', 'double'), coalesce(outliers, 0), NULL) AS outlier_count
FROM ({_column_counts_sql(_NUMERIC_COLUMNS)})
LEFT JOIN (SELECT table_name, column_name, lower_bound, upper_bound,
                  count(*) FILTER (value < lower_bound OR value > upper_bound) AS outliers
           FROM ({NUMERIC_CELLS}) JOIN ({_iqr_bounds_sql(NUMERIC_CELLS, "table_name, column_name")})
           USING (table_name, column_name)
           GROUP BY ALL) USING (table_name, column_name)
"""

CATALOG_INVENTORY = f"""
SELECT table_name, column_name, column_position, data_type, row_count, row_count - missing_count AS non_null_count
FROM ({COLUMN_COUNTS})
"""

MISSING_VALUES = f"""
SELECT table_name, column_name, missing_count, {_format_percent_sql("missing_count")} AS missing_pct FROM ({COLUMN_COUNTS})
"""

DUPLICATE_VALUES = f"""
SELECT table_name, column_name, duplicate_count, {_format_percent_sql("duplicate_count")} AS duplicate_pct
FROM ({COLUMN_COUNTS}) WHERE row_count > 0
"""

DUPLICATE_ROWS = union(f"""SELECT '{table}' AS table_name, count(*) AS total_rows,
               total_rows - count(DISTINCT row({", ".join(map(nan_to_null, names))})) AS duplicate_rows,
               duplicate_rows / total_rows * 100 AS duplicate_pct
        FROM {table} HAVING count(*) > 0""" for table, names in TABLE_COLUMNS.items())

TABLE_PROFILE = f"""
SELECT table_name, column_name, data_type, missing_count, {_format_percent_sql("missing_count")} AS missing_pct,
       {_format_percent_sql("duplicate_count")} AS duplicate_pct, coalesce(outlier_count::VARCHAR, 'N/A') AS outlier_count,
       {_format_percent_sql("c.outlier_count")} AS outlier_pct
FROM ({_COLUMN_OUTLIERS}) c
WHERE table_name != 'music_tracks' AND row_count > 0
"""

OUTLIERS_PER_COLUMN = f"""
SELECT table_name, column_name, outlier_count,
       printf('%.2f', outlier_count / greatest(row_count, 1) * 100)::DOUBLE AS outlier_percentage,
       lower_bound, upper_bound
FROM ({_COLUMN_OUTLIERS})
WHERE table_name != 'music_customers' AND outlier_count IS NOT NULL
"""

LINES_WITH_OUTLYING_QUANTITY = f"""
WITH fences AS ({_iqr_bounds_sql("SELECT 1 AS everything, quantity::DOUBLE AS value FROM food_order_details", "everything")})
SELECT * FROM food_order_details
WHERE quantity < (SELECT lower_bound FROM fences) OR quantity > (SELECT upper_bound FROM fences)
"""

MISPRICED_LINES = f"""
WITH prices AS (SELECT DISTINCT line_id, product_id, {nan_to_null("unit_price")} AS value FROM food_order_details)
SELECT line_id, product_id, value AS unit_price, lower_bound, upper_bound
FROM prices JOIN ({_iqr_bounds_sql("SELECT * FROM prices", "product_id")}) USING (product_id)
WHERE value < lower_bound - 0.001 OR value > upper_bound + 0.001
"""

PROFILE_DRIFT = f"""
SELECT table_name, extract_date, column_name, row_count, missing_count, distinct_count,
       missing_count / row_count AS missing_rate, lag(missing_count / row_count) OVER w AS previous_missing_rate,
       coalesce(50 * abs(missing_count * lag(row_count) OVER w - lag(missing_count) OVER w * row_count)
                > row_count * lag(row_count) OVER w, false) AS drifted
FROM ({_column_counts_sql(["music_customers", "food_customers", "food_products"], by="extract_date")})
WINDOW w AS (PARTITION BY table_name, column_name ORDER BY extract_date)
"""

VALUE_PATTERNS = union(
    rf"""SELECT '{table}' AS table_name, '{name}' AS column_name,
                regexp_replace(regexp_replace({name}, '\pL+', 'a', 'g'), '[0-9]', '9', 'g') AS pattern,
                count(*) AS value_count, count(*) / sum(count(*)) OVER () AS share, min({name}) AS example
         FROM {table} WHERE {name} IS NOT NULL GROUP BY pattern"""
    for table, names in {
        "music_customers": ["phone", "postal_code"],
        "food_customers": ["phone", "postal_code"],
        "food_employees": ["extension", "birth_date", "hire_date"],
    }.items()
    for name in names
)

KEY_FREQUENCIES = union(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, {name}::VARCHAR AS key_value,
               (sum(count(*)) OVER ())::BIGINT AS value_count, count(*) AS count_estimate
        FROM {table} WHERE {name} IS NOT NULL GROUP BY {name}"""
    for table, name in [
        ("food_order_details", "product_id"),
        ("food_orders", "customer_id"),
        ("food_orders", "employee_id"),
        ("music_invoice_lines", "track_id"),
        ("music_invoices", "customer_id"),
    ]
)

HOT_KEYS = (
    f"SELECT * FROM ({KEY_FREQUENCIES}) WHERE count_estimate * 100 >= value_count"
)
