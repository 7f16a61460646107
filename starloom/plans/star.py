"""Build the six star schema tables from cleaned source tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import calendar_parts, date_key, parse_date
from starloom.functions.keys import numeric_foreign_key, padded_key, prefixed_key
from starloom.functions.missing import NOT_APPLICABLE, UNKNOWN
from starloom.functions.text import split_name
from starloom.operators.conform import (
    conform_to_schema,
    fill_missing_text,
    literal_frame,
    column_or_default,
    union_by_name,
)
from starloom.operators.joins import lookup_join
from starloom.operators.ordering import with_row_number
from starloom.plans import orders, schema
from starloom.sources.catalog import (
    DEFAULT_TRACK_PRICE,
    FOOD,
    MUSIC,
    SYSTEMS,
    SourceSystem,
    TableReader,
)
from starloom.sources.mart import MartTable
from starloom.steps import run_concurrently

# Type and category labels for each source's products in the product dimension.
TRACK_TYPE = "Digital Music Track"
TRACK_CATEGORY = "Music"
FOOD_TYPE = "Food & Beverage Item"


def build_date_dimension(
    spark: SparkSession,
    start_date: date = schema.CALENDAR_START,
    end_date: date = schema.CALENDAR_END,
) -> DataFrame:
    """Build the date dimension with one row per day from ``start_date`` to ``end_date``, inclusive."""
    offsets = spark.range((end_date - start_date).days + 1, numPartitions=1)
    dates = offsets.select(
        F.date_add(F.lit(start_date), F.col("id").cast("int")).alias("full_date")
    )
    return conform_to_schema(
        dates,
        schema.DIM_DATE.columns,
        {"date_key": date_key("full_date"), **calendar_parts("full_date")},
    )


def with_lookup_name(
    df: DataFrame, tables: TableReader, lookup_table: str
) -> DataFrame:
    """Look up ``<lookup_table>_name`` by ``<lookup_table>_id``. It is null if the id is null, unmatched or absent."""
    join_key = f"{lookup_table}_id"
    lookup_df = tables(lookup_table).select(
        F.col("lookup_id").alias(join_key), F.col("name").alias(f"{lookup_table}_name")
    )
    return lookup_join(
        df.withColumn(join_key, column_or_default(df, join_key).cast("bigint")),
        lookup_df,
        join_key,
    )


class StarSchema:
    """Builds the star schema from one snapshot of each source table. Only ``standing_lines`` deduplicates.

    In the dimensions, null strings and missing string columns become ``N/A``. Null dates and prices stay null.
    """

    def __init__(self, spark: SparkSession, tables: TableReader) -> None:
        self.spark = spark
        self.tables = tables

    def build(self, table: MartTable) -> DataFrame:
        """Build one of the six tables, conformed to its schema."""
        builders = {
            schema.DIM_SOURCE_SYSTEM.name: self.source_systems,
            schema.DIM_DATE.name: lambda: build_date_dimension(self.spark),
            schema.DIM_CUSTOMERS.name: self.customers,
            schema.DIM_EMPLOYEES.name: self.employees,
            schema.DIM_PRODUCTS.name: self.products,
            schema.FACT_ORDERS.name: lambda: self.order_lines().drop("line_id"),
        }
        return builders[table.name]()

    def source_systems(self) -> DataFrame:
        rows = [
            (system.id, system.name, self._description(system)) for system in SYSTEMS
        ]
        return literal_frame(self.spark, rows, schema.DIM_SOURCE_SYSTEM.ddl)

    def customers(self, systems: Sequence[SourceSystem] = SYSTEMS) -> DataFrame:
        """Build the customer dimension for the given systems, without merging customers across systems."""
        return fill_missing_text(
            union_by_name(self._customers_of(system) for system in systems)
        )

    def employees(self) -> DataFrame:
        music = self._employees_of(
            MUSIC, self.tables("music_employees"), region="state", phone="phone"
        )
        food = self._employees_of(
            FOOD, self.tables("food_employees"), region="region", phone="home_phone"
        )
        return fill_missing_text(union_by_name([music, food]))

    def products(self) -> DataFrame:
        """Build the product dimension from tracks and food products, with genre, category and supplier names."""
        tracks = self._with_names(self.tables("music_tracks"), "genre")
        track_columns = {
            "product_id": prefixed_key(MUSIC.key_prefix, "track_id"),
            "product_name": F.col("name"),
            "product_type": F.lit(TRACK_TYPE),
            "category_name": F.lit(TRACK_CATEGORY),
            "composer_supplier": column_or_default(tracks, "composer"),
            "unit_price": column_or_default(tracks, "unit_price", DEFAULT_TRACK_PRICE),
        }
        food = self._with_names(self.tables("food_products"), "category", "supplier")
        food_columns = {
            "product_id": prefixed_key(FOOD.key_prefix, "product_id"),
            "product_type": F.lit(FOOD_TYPE),
            "composer_supplier": column_or_default(food, "supplier_name"),
            "unit_price": column_or_default(food, "unit_price", 0.0),
        }
        target_schema = schema.DIM_PRODUCTS.columns
        return fill_missing_text(
            union_by_name(
                [
                    conform_to_schema(tracks, target_schema, track_columns),
                    conform_to_schema(food, target_schema, food_columns),
                ]
            )
        )

    def order_lines(self) -> DataFrame:
        """Build a fact row, including ``line_id``, for every source line with a matching order."""

        def build_system_fact(system: SourceSystem) -> DataFrame:
            lines = orders.read_lines(self.tables, system)
            headers = orders.read_headers_with_seller(self.tables, system)
            return orders.build_fact_rows(orders.join_headers(lines, headers), system)

        return union_by_name(run_concurrently(self.spark, build_system_fact, SYSTEMS))

    def standing_lines(self) -> DataFrame:
        """Build the deduplicated fact table, keeping the latest line for each key."""

        def build_system_fact(system: SourceSystem) -> DataFrame:
            lines = orders.read_lines(self.tables, system)
            headers = orders.read_headers_with_seller(self.tables, system)
            return orders.build_deduplicated_fact_rows(lines, headers, system)

        return union_by_name(run_concurrently(self.spark, build_system_fact, SYSTEMS))

    def _customers_of(self, system: SourceSystem) -> DataFrame:
        if system == MUSIC:
            customers = self.tables("music_customers")
            mapping = {
                "company_name": column_or_default(customers, "company"),
                "contact_first_name": column_or_default(customers, "first_name"),
                "contact_last_name": column_or_default(customers, "last_name"),
                "state_region": column_or_default(customers, "state"),
                "support_rep_id": self._employee_key(
                    MUSIC, column_or_default(customers, "support_rep_id")
                ),
            }
        else:
            customers = self.tables("food_customers")
            first_name, last_name = split_name(
                column_or_default(customers, "contact_name"), missing=UNKNOWN
            )
            mapping = {
                "contact_first_name": first_name,
                "contact_last_name": last_name,
                "state_region": column_or_default(customers, "region"),
            }
        mapping |= {
            "customer_id": prefixed_key(system.key_prefix, "customer_id"),
            "source_system": F.lit(system.name),
        }
        return conform_to_schema(customers, schema.DIM_CUSTOMERS.columns, mapping)

    def _employees_of(
        self, system: SourceSystem, employees: DataFrame, region: str, phone: str
    ) -> DataFrame:
        mapping = {
            "employee_id": self._employee_key(system, F.col("employee_id")),
            "birth_date": parse_date(column_or_default(employees, "birth_date")),
            "hire_date": parse_date(column_or_default(employees, "hire_date")),
            "state_region": column_or_default(employees, region),
            "phone": column_or_default(employees, phone),
            "reports_to": self._employee_key(
                system, column_or_default(employees, "reports_to")
            ),
            "source_system": F.lit(system.name),
        }
        return conform_to_schema(employees, schema.DIM_EMPLOYEES.columns, mapping)

    def _description(self, system: SourceSystem) -> str:
        return system.description

    def _employee_key(self, system: SourceSystem, employee_id: Column) -> Column:
        return numeric_foreign_key(system.key_prefix, employee_id, NOT_APPLICABLE)

    def _with_names(self, products: DataFrame, *lookup_tables: str) -> DataFrame:
        for lookup_table in lookup_tables:
            products = with_lookup_name(products, self.tables, lookup_table)
        return products


class NumberedStarSchema(StarSchema):
    """Builds the full-rebuild star schema, for consumers that need fixed-width employee keys and a gap-free fact key.

    It needs no lookup tables, leaves order ids unprefixed, and does not attribute music sales to an employee.
    """

    FIRST_SALES_KEY = 10001
    FOOD_DESCRIPTION = "Food and Beverage Distributor"

    def order_lines(self) -> DataFrame:
        """Build fact rows with sequential keys, sorted by source system (music first) and then by line id.

        The sort uses the numeric ids, and the string keys are built only afterwards.
        """
        joined = union_by_name(
            run_concurrently(self.spark, self._joined_lines, SYSTEMS)
        )
        sort_columns = ["source_system_id", "line_id"]
        line_count = orders.read_all_lines(self.tables).count()
        numbered = with_row_number(
            joined,
            "sales_key",
            sort_columns,
            self.FIRST_SALES_KEY,
            in_order=True,
            rows=line_count,
        )
        is_music = F.col("source_system_id") == MUSIC.id
        music_columns = self._fact_columns(MUSIC)
        food_columns = self._fact_columns(FOOD)
        mapping = {
            name: F.when(is_music, music_columns[name]).otherwise(food_columns[name])
            for name in music_columns
            if name != "sales_key"
        }
        return conform_to_schema(numbered, schema.LIVE_FACT_ORDERS.columns, mapping)

    def _joined_lines(self, system: SourceSystem) -> DataFrame:
        lines = orders.read_lines(self.tables, system).select(
            *orders.LINE_KEY, "line_id", *orders.LINE_MEASURES
        )
        return orders.join_headers_by_range(
            lines, orders.read_headers(self.tables, system)
        ).drop("has_header")

    def _fact_columns(self, system: SourceSystem) -> dict[str, Column]:
        return orders.build_fact_columns(system) | {
            "source_order_id": F.col("order_id"),
            "employee_id": self._employee_key(system, F.col("employee_id")),
        }

    def _description(self, system: SourceSystem) -> str:
        return self.FOOD_DESCRIPTION if system == FOOD else system.description

    def _employee_key(self, system: SourceSystem, employee_id: Column) -> Column:
        return padded_key(system.padded_key_prefix, employee_id)

    def _with_names(self, products: DataFrame, *lookup_tables: str) -> DataFrame:
        return products
