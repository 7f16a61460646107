"""A unified customer table built directly from both raw sources, for analysts who need the uncleaned values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import full_name
from starloom.operators.conform import conform_to_schema, column_or_default
from starloom.operators.ordering import with_row_number
from starloom.sources.catalog import FOOD, MUSIC, SourceSystem, TableReader

_NATURAL_KEY = ["source_system", "source_customer_id"]
_CONTACT_COLUMNS = ["company_name", "contact_name", "contact_title"]
_ADDRESS_COLUMNS = [
    "address",
    "city",
    "region",
    "postal_code",
    "country",
    "phone",
    "fax",
    "email",
]
_CUSTOMER_SCHEMA = dict.fromkeys(
    [*_NATURAL_KEY, *_CONTACT_COLUMNS, *_ADDRESS_COLUMNS, "support_rep_id"], "string"
)


def union_raw_customers(tables: TableReader) -> DataFrame:
    """Union the customers of both systems in a common schema, preserving nulls and blanks."""

    def conform_customers(system: SourceSystem, customers: DataFrame) -> DataFrame:
        natural_key = {
            "source_system": F.lit(system.name),
            "source_customer_id": F.col("customer_id"),
        }
        return conform_to_schema(customers, _CUSTOMER_SCHEMA, natural_key)

    music = tables("music_customers").withColumnsRenamed(
        {"company": "company_name", "state": "region"}
    )
    music = music.withColumn(
        "contact_name",
        full_name(
            column_or_default(music, "first_name"),
            column_or_default(music, "last_name"),
        ),
    )
    return conform_customers(MUSIC, music).union(
        conform_customers(FOOD, tables("food_customers"))
    )


def build_numbered_customers(tables: TableReader) -> DataFrame:
    """Union the raw customers and add a sequential surrogate ``customer_key`` starting at 1."""
    return with_row_number(
        union_raw_customers(tables), "customer_key", _NATURAL_KEY
    ).select("customer_key", *_CUSTOMER_SCHEMA)
