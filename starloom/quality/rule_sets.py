"""The tables to ingest and the data quality rules for their columns."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from starloom.quality.chain import clean
from starloom.quality.rules import ColumnRules, fill_unknown, is_positive, not_null
from starloom.sources.catalog import (
    FOOD,
    LOOKUP_LISTS,
    MUSIC,
    TableReader,
    get_source_system,
)


class TableRules(NamedTuple):
    database: str
    table: str
    columns: ColumnRules


RuleSet = Sequence[TableRules]

# Column rules for each source table. Columns that are not listed pass through unchecked.
COLUMN_RULES: dict[str, ColumnRules] = {
    "music_customers": {
        "customer_id": [not_null],
        "first_name": [not_null],
        "last_name": [not_null],
        "company": [fill_unknown],
    },
    "music_employees": {
        "employee_id": [not_null],
        "first_name": [not_null],
        "last_name": [not_null],
        "title": [fill_unknown],
    },
    "music_invoices": {
        "invoice_id": [not_null],
        "customer_id": [not_null],
        "total": [not_null, is_positive],
    },
    "music_invoice_lines": {
        "invoice_line_id": [not_null],
        "invoice_id": [not_null],
        "track_id": [not_null],
        "unit_price": [not_null, is_positive],
    },
    "music_tracks": {
        "track_id": [not_null],
        "name": [not_null],
        "milliseconds": [is_positive],
    },
    "music_albums": {
        "album_id": [not_null],
        "title": [not_null],
        "artist_id": [not_null],
    },
    "food_customers": {
        "customer_id": [not_null],
        "company_name": [not_null],
        "contact_name": [fill_unknown],
    },
    "food_employees": {
        "employee_id": [not_null],
        "last_name": [not_null],
        "first_name": [not_null],
    },
    "food_orders": {
        "order_id": [not_null],
        "customer_id": [not_null],
        "employee_id": [not_null],
    },
    "food_order_details": {
        "order_id": [not_null],
        "product_id": [not_null],
        "unit_price": [not_null, is_positive],
        "quantity": [not_null, is_positive],
    },
    "food_products": {
        "product_id": [not_null],
        "product_name": [not_null],
        "unit_price": [is_positive],
    },
    **{name: {"lookup_id": [not_null], "name": [not_null]} for name in LOOKUP_LISTS},
}


def get_rule_set(*tables: str) -> RuleSet:
    """Return the configured rule set for the given source tables."""
    return tuple(
        TableRules(get_source_system(table).database, table, COLUMN_RULES[table])
        for table in tables
    )


# The 13 tables that the star schema is built from.
WAREHOUSE_RULES = get_rule_set(
    "music_customers",
    "music_employees",
    "music_invoices",
    "music_invoice_lines",
    "music_tracks",
    "genre",
    *FOOD.tables,
    *FOOD.lookup_lists,
)

# The 11 audited tables, including albums but excluding the lookup lists.
AUDIT_RULES = get_rule_set(*MUSIC.tables, *FOOD.tables)


def clean_tables(read_table: TableReader) -> TableReader:
    """Wrap a table reader so that it applies each table's configured rules."""

    def read_cleaned(name: str) -> DataFrame:
        return clean(read_table(name), COLUMN_RULES.get(name, {}))

    return read_cleaned
