"""DuckDB SQL fragments that describe the source tables.

Each package's ``expected_sql`` module defines the expected results of its queries in single-node reference SQL. The
tests run both implementations and compare the results; the Spark code never uses the SQL.
"""

from __future__ import annotations

from collections.abc import Iterable

TABLE_COLUMNS = {
    "music_customers": (
        "customer_id first_name last_name company address city state country postal_code phone fax email "
        "support_rep_id extract_date"
    ).split(),
    "music_employees": (
        "employee_id first_name last_name title reports_to birth_date hire_date address city state country "
        "postal_code phone email"
    ).split(),
    "music_invoices": "invoice_id customer_id invoice_date total landed_at".split(),
    "music_invoice_lines": "invoice_line_id invoice_id track_id unit_price quantity landed_at".split(),
    "music_tracks": "track_id name album_id genre_id composer milliseconds unit_price".split(),
    "music_albums": "album_id title artist_id".split(),
    "food_customers": (
        "customer_id company_name contact_name contact_title address city region postal_code country phone fax "
        "extract_date"
    ).split(),
    "food_employees": (
        "employee_id last_name first_name title title_of_courtesy birth_date hire_date address city region "
        "postal_code country home_phone extension notes reports_to"
    ).split(),
    "food_orders": "order_id customer_id employee_id order_date landed_at".split(),
    "food_order_details": "line_id order_id product_id unit_price quantity discount landed_at".split(),
    "food_products": "product_id product_name supplier_id category_id unit_price extract_date".split(),
    "lookup_names": "lookup_id list_name name".split(),
}

DOUBLE_COLUMNS = ("total", "unit_price", "discount")

WHITESPACE_PATTERN = r"[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]"


def union(selects: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(f"({select})" for select in selects)


def current(table: str) -> str:
    """Return SQL for the table's latest extract, or for the whole table if it has no ``extract_date``."""
    if "extract_date" not in TABLE_COLUMNS[table]:
        return table
    return f"(SELECT * FROM {table} WHERE extract_date = (SELECT max(extract_date) FROM {table}))"


def lookup_list_sql(name: str) -> str:
    return f"(SELECT lookup_id AS {name}_id, name AS {name}_name FROM lookup_names WHERE list_name = '{name}')"


def nan_to_null(name: str) -> str:
    """Return SQL mapping NaN to null. DuckDB can optimize ``isnan`` away using Parquet statistics, which ignore NaN."""
    return (
        f"if(contains({name}::VARCHAR, 'nan'), NULL, {name})"
        if name in DOUBLE_COLUMNS
        else name
    )


def is_missing_sql(name: str) -> str:
    """Return a SQL predicate that checks whether the column is null, NaN or blank."""
    return f"({nan_to_null(name)} IS NULL OR regexp_full_match({name}::VARCHAR, '{WHITESPACE_PATTERN}*'))"


def fill_unknown_sql(name: str) -> str:
    return f"(CASE WHEN {is_missing_sql(name)} THEN 'UNKNOWN' ELSE {name} END)"


def ascii_lower(expr: str) -> str:
    return (
        f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )
