"""Catalog of the two source systems and their tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

# A callable that reads a source table by name, such as from the raw zone, SQLite files, the lake or a dict.
TableReader = Callable[[str], DataFrame]


@dataclass(frozen=True)
class SourceSystem:
    id: int
    name: str
    description: str
    database: str
    key_prefix: str
    padded_key_prefix: str
    tables: tuple[str, ...]
    lookup_lists: tuple[str, ...]


# Downstream consumers of the mart identify the two systems by these ids, names and key prefixes.
MUSIC = SourceSystem(
    id=1,
    name="Chinook",
    description="Digital Media Store",
    database="chinook",
    key_prefix="CH_",
    padded_key_prefix="C",
    tables=(
        "music_customers",
        "music_employees",
        "music_invoices",
        "music_invoice_lines",
        "music_tracks",
        "music_albums",
    ),
    lookup_lists=("genre", "artist"),
)
FOOD = SourceSystem(
    id=2,
    name="Northwind",
    description="Food and Beverage",
    database="northwind",
    key_prefix="NW_",
    padded_key_prefix="N",
    tables=(
        "food_customers",
        "food_employees",
        "food_orders",
        "food_order_details",
        "food_products",
    ),
    lookup_lists=("category", "supplier"),
)
SYSTEMS = (MUSIC, FOOD)

# Both systems' id-to-name lookups land in this table, with list_name as the discriminator column.
LOOKUP_TABLE = "lookup_names"
LOOKUP_LISTS = (*MUSIC.lookup_lists, *FOOD.lookup_lists)
LANDED_TABLES = (*MUSIC.tables, *FOOD.tables, LOOKUP_TABLE)

# These tables land as one full snapshot per extract_date.
DATED_TABLES = ("music_customers", "food_customers", "food_products")

# Fallback for tracks that have no price in the music source.
DEFAULT_TRACK_PRICE = 0.99

# Default run date for jobs: the last day of the latest year of landed data.
YEAR_END = date(2024, 12, 31)


def get_source_system(table: str) -> SourceSystem:
    for system in SYSTEMS:
        if table in system.tables or table in system.lookup_lists:
            return system
    raise KeyError(f"No source system has a table called {table!r}")
