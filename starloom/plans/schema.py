"""Star schema definitions: five dimensions and one fact table. Consumers rely on the column names, order and types."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from starloom.sources.mart import MartTable

CALENDAR_START = date(2000, 1, 1)
CALENDAR_END = date(2030, 12, 31)

# Orders are range-partitioned by id. Ids increase over time, so a day's changes touch few partitions.
ORDERS_PER_PARTITION = 1_000_000
ORDER_RANGE = f"order_id DIV {ORDERS_PER_PARTITION}"
_ORDER_NUMBER = "try_cast(substring_index(source_order_id, '_', -1) AS bigint)"


def _string_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


_ADDRESS_COLUMNS = _string_columns(
    "address", "city", "state_region", "postal_code", "country", "phone"
)

DIM_SOURCE_SYSTEM = MartTable(
    "dim_source_system",
    {"source_system_id": "int", **_string_columns("source_system_name", "description")},
    key=("source_system_id",),
)

DIM_DATE = MartTable(
    "dim_date",
    {
        "date_key": "int",
        "full_date": "date",
        "day_of_month": "int",
        "day_of_week": "string",
        "month": "int",
        "month_name": "string",
        "quarter": "int",
        "year": "int",
    },
    key=("date_key",),
)

DIM_CUSTOMERS = MartTable(
    "dim_customers",
    {
        **_string_columns(
            "customer_id",
            "company_name",
            "contact_first_name",
            "contact_last_name",
            "contact_title",
        ),
        **_ADDRESS_COLUMNS,
        **_string_columns("email", "support_rep_id", "source_system"),
    },
    key=("customer_id",),
)

DIM_EMPLOYEES = MartTable(
    "dim_employees",
    {
        **_string_columns(
            "employee_id", "first_name", "last_name", "title", "title_of_courtesy"
        ),
        "birth_date": "date",
        "hire_date": "date",
        **_ADDRESS_COLUMNS,
        **_string_columns("extension", "email", "reports_to", "source_system"),
    },
    key=("employee_id",),
)

DIM_PRODUCTS = MartTable(
    "dim_products",
    {
        **_string_columns(
            "product_id",
            "product_name",
            "product_type",
            "category_name",
            "genre_name",
            "composer_supplier",
        ),
        "unit_price": "double",
    },
    key=("product_id",),
)

# Keyed by the composite natural key rather than its hash, sales_key, so that a hash collision can never drop a sale.
# The most selective column comes first, because Spark sorts fastest when the key prefix resolves the comparison.
FACT_ORDERS = MartTable(
    "fact_orders",
    {
        "sales_key": "bigint",
        "date_key": "int",
        **_string_columns("customer_id", "employee_id", "product_id"),
        "source_system_id": "int",
        "source_order_id": "string",
        "unit_price": "double",
        "quantity": "int",
        "discount": "double",
        "sales_amount": "double",
    },
    key=("source_order_id", "product_id", "source_system_id"),
    partition=f"concat_ws('_', source_system_id, {_ORDER_NUMBER} DIV {ORDERS_PER_PARTITION})",
)

DIMENSIONS = (DIM_SOURCE_SYSTEM, DIM_DATE, DIM_CUSTOMERS, DIM_EMPLOYEES, DIM_PRODUCTS)
STAR_TABLES = (*DIMENSIONS, FACT_ORDERS)

# A full rebuild has its own employee and order key formats, and assigns sequential keys without deduplicating lines.
NUMBERED_FACT_ORDERS = MartTable(
    FACT_ORDERS.name, FACT_ORDERS.columns, key=("sales_key",), key_scheme="rebuilt"
)
REBUILT_TABLES = (
    *(replace(table, key_scheme="rebuilt") for table in DIMENSIONS),
    NUMBERED_FACT_ORDERS,
)

# Fact table for incremental and streaming loads. Lines arrive out of order, so each row is versioned by its line id.
LIVE_FACT_ORDERS = replace(
    FACT_ORDERS,
    name="live_fact_orders",
    columns={**FACT_ORDERS.columns, "line_id": "bigint"},
    version="line_id",
)

# Food order headers already processed by those loads, retained for joining to late-arriving lines.
ORDER_HEADERS = MartTable(
    "order_headers",
    {
        "order_id": "bigint",
        "customer_id": "string",
        "employee_id": "bigint",
        "order_date": "timestamp_ntz",
        "landed_at": "timestamp_ntz",
    },
    key=("order_id",),
    partition=ORDER_RANGE,
)
