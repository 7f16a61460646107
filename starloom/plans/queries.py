"""Warehouse jobs over the raw zone. Each takes a SparkSession and the raw data directory.

Jobs that persist data write it to a new directory in the shared workspace and read their result back from there.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import date_key, in_date_range
from starloom.functions.measures import sum_or_zero
from starloom.functions.missing import UNKNOWN
from starloom.operators.conform import (
    prepend_literal_columns,
    literal_frame,
    union_by_name,
)
from starloom.operators.joins import lookup_join
from starloom.plans import orders
from starloom.plans.audited_ingest import (
    AUDIT_LOG_TABLE,
    LOADED,
    OUTCOME_SCHEMA,
    TableOutcome,
    ingest_with_audit,
)
from starloom.plans.incremental import IncrementalFact, Load
from starloom.plans.schema import (
    DIM_CUSTOMERS,
    DIM_DATE,
    DIM_EMPLOYEES,
    DIM_PRODUCTS,
    FACT_ORDERS,
    NUMBERED_FACT_ORDERS,
    REBUILT_TABLES,
    STAR_TABLES,
)
from starloom.plans.star import NumberedStarSchema, StarSchema
from starloom.plans.unified import build_numbered_customers
from starloom.quality.chain import FAILED
from starloom.quality.rule_sets import (
    AUDIT_RULES,
    WAREHOUSE_RULES,
    TableRules,
    clean_tables,
)
from starloom.quality.rules import fill_unknown
from starloom.sources.catalog import FOOD, LOOKUP_LISTS, YEAR_END, TableReader
from starloom.sources.lake import Lake
from starloom.sources.mart import Mart, MartTable
from starloom.sources.raw import EXTRACT_DATE, LANDED_AT, RawZone, list_extract_dates
from starloom.steps import run_concurrently
from starloom.workspace import new_scratch_path

OCTOBER_END = date(2024, 10, 31)
NOVEMBER_END = date(2024, 11, 30)

MONTHLY_LOADS = (
    Load("2024-09", date(2024, 10, 1)),
    Load("2024-10", date(2024, 11, 1)),
    Load("2024-11", date(2024, 12, 1)),
    Load("2024-12", None),
)

_REBUILD_RULES = [entry for entry in WAREHOUSE_RULES if entry.table not in LOOKUP_LISTS]


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the conformed customer dimension from the cleaned, current customers of both sources."""
    return _build_current_star(spark, data_dir).customers()


def dim_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the conformed employee dimension from the cleaned employees of both sources."""
    return _build_current_star(spark, data_dir).employees()


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension from tracks and current food products, with genre, category and supplier names."""
    return _build_current_star(spark, data_dir).products()


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the pre-load sales fact: every raw line with a matching order, with conformed keys and its sales amount."""
    return _build_current_star(spark, data_dir).build(FACT_ORDERS)


def padded_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the employee dimension with the zero-padded keys of a full rebuild, such as ``C0007`` and ``N0007``."""
    return NumberedStarSchema(
        spark, clean_tables(RawZone(spark, data_dir).current)
    ).employees()


def numbered_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table directly from the raw zone, with the gap-free sequential keys of a full rebuild."""
    return NumberedStarSchema(
        spark, clean_tables(RawZone(spark, data_dir).current)
    ).build(NUMBERED_FACT_ORDERS)


def unified_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uncleaned, current customers of both sources with an integer surrogate key."""
    return build_numbered_customers(RawZone(spark, data_dir).current)


def audited_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest one date twice in append mode and return each table's outcome, stored row count and audit counts.

    The ``food_shippers`` table is configured but missing from the source, which the ingest must tolerate.
    """
    sources = RawZone(spark, data_dir).current
    lake = Lake(spark, new_scratch_path(spark, "lake"))
    rule_set = [TableRules(FOOD.database, "food_shippers", {}), *AUDIT_RULES]
    ingest_with_audit(sources, rule_set, lake, YEAR_END)
    outcomes = ingest_with_audit(sources, rule_set, lake, YEAR_END)

    def count_snapshot_rows(result: TableOutcome) -> DataFrame:
        snapshot = lake.snapshot(result.db_name, result.table_name, YEAR_END)
        return prepend_literal_columns(
            snapshot.agg(F.count("*").alias("snapshot_rows")),
            table_name=result.table_name,
        )

    snapshot_counts = union_by_name(
        run_concurrently(
            spark,
            count_snapshot_rows,
            [result for result in outcomes if result.outcome == LOADED],
        )
    )
    audit_counts = (
        lake.snapshot(*AUDIT_LOG_TABLE, YEAR_END)
        .groupBy("table_name")
        .agg(
            F.count("*").alias("audit_records"),
            F.count_if(F.col("status") == FAILED).alias("failed_records"),
        )
    )
    return (
        literal_frame(spark, outcomes, OUTCOME_SCHEMA)
        .join(F.broadcast(snapshot_counts), "table_name", "left")
        .join(F.broadcast(audit_counts), "table_name", "left")
        .select(
            "db_name",
            "table_name",
            "outcome",
            "snapshot_rows",
            "audit_records",
            "failed_records",
        )
        .fillna(0)
    )


def month_end_sources(spark: SparkSession, data_dir: str) -> dict[date, TableReader]:
    """Return a table reader per run date: one for data landed by the end of November, and one for all data."""
    return {
        NOVEMBER_END: RawZone(spark, data_dir, NOVEMBER_END).current,
        YEAR_END: RawZone(spark, data_dir).current,
    }


def labelled_sales(mart: Mart, columns: Sequence[str] = ()) -> DataFrame:
    """Enrich the mart's fact table with the company name, employee title, product name and weekday of each sale.

    Pass ``columns`` to select a subset. Unused columns are pruned before the lookup joins, so they are not shuffled.
    """
    labels = {
        "company_name": (DIM_CUSTOMERS, "company_name"),
        "employee_title": (DIM_EMPLOYEES, "title"),
        "product_name": (DIM_PRODUCTS, "product_name"),
        "day_of_week": (DIM_DATE, "day_of_week"),
    }
    columns = columns or [*FACT_ORDERS.columns, *labels]
    labels = {label: source for label, source in labels.items() if label in columns}
    required_columns = {
        *columns,
        *(name for dimension, _ in labels.values() for name in dimension.key),
    }
    sales = fact = mart.read(FACT_ORDERS).drop(
        *FACT_ORDERS.columns.keys() - required_columns
    )
    for label, (dimension, name) in labels.items():
        lookup_df = mart.read(dimension).select(
            *dimension.key, F.col(name).alias(label)
        )
        sales = lookup_join(
            sales, lookup_df, dimension.key, keys_like=fact, hashed=True
        )
    return sales.select(*columns)


def mart_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert food order lines in one batch per landing year, replay the last batch, and return the fact table."""
    sources = RawZone(spark, data_dir).current
    mart = Mart(spark, new_scratch_path(spark, "mart"))
    lines = orders.read_lines(sources, FOOD)
    headers = orders.read_headers(sources, FOOD)
    years = sorted(
        row[0] for row in lines.select(F.year(LANDED_AT)).distinct().collect()
    )
    for year in years + years[-1:]:
        batch_df = lines.filter(
            in_date_range(LANDED_AT, date(year, 1, 1), date(year, 12, 31))
        )
        mart.upsert(
            FACT_ORDERS,
            orders.build_deduplicated_fact_rows(batch_df, headers, FOOD),
            unique=True,
            clustered=True,
        )
    fact = mart.read(FACT_ORDERS)
    return fact.select(
        "source_order_id",
        "product_id",
        "date_key",
        *orders.LINE_MEASURES,
        "sales_amount",
    )


def mart_upsert_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each extract into the customer dimension, oldest first. Deleted customers keep their last known values."""
    mart = Mart(spark, new_scratch_path(spark, "mart"))
    raw_tables = RawZone(spark, data_dir).tables(["music_customers", "food_customers"])
    for extract_date in list_extract_dates(
        union_by_name(table.select(EXTRACT_DATE) for table in raw_tables.values())
    ):
        extracts = {
            name: table.filter(F.col(EXTRACT_DATE) == extract_date)
            for name, table in raw_tables.items()
        }
        mart.upsert(
            DIM_CUSTOMERS, StarSchema(spark, clean_tables(extracts.get)).customers()
        )
    return mart.read(DIM_CUSTOMERS)


def mart_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the customer table with five columns from all extracts, keeping duplicate keys, and return it."""
    raw = RawZone(spark, data_dir)
    mart = Mart(spark, new_scratch_path(spark, "mart"))
    mart.insert(DIM_CUSTOMERS, StarSchema(spark, clean_tables(raw.current)).customers())
    columns = ["customer_id", "company_name", "city", "support_rep_id", "source_system"]
    narrow_table = MartTable(
        DIM_CUSTOMERS.name,
        {name: DIM_CUSTOMERS.columns[name] for name in columns},
        DIM_CUSTOMERS.key,
    )
    mart.replace(
        narrow_table,
        NumberedStarSchema(spark, clean_tables(raw.table)).customers().select(*columns),
    )
    return mart.read(narrow_table)


def incremental_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monthly food fact loads and return each order month's line count, net sales and latest load."""
    loader = IncrementalFact(Mart(spark, new_scratch_path(spark, "mart")))
    loader.run(RawZone(spark, data_dir).current, MONTHLY_LOADS)
    fact = loader.fact()
    loaded_lines = loader.entered_lines()
    sales = fact.groupBy(_order_month(F.col("date_key"))).agg(
        F.count("*").alias("line_count"), sum_or_zero("sales_amount").alias("net_sales")
    )
    latest_loads = loaded_lines.groupBy(_order_month(date_key("order_date"))).agg(
        F.max("load_no").alias("load_no")
    )
    load_name = F.element_at(
        F.lit([load.name for load in MONTHLY_LOADS]), F.col("load_no")
    )
    return sales.join(
        latest_loads.select("order_month", load_name.alias("last_load")), "order_month"
    )


def _build_current_star(spark: SparkSession, data_dir: str) -> StarSchema:
    return StarSchema(spark, clean_tables(RawZone(spark, data_dir).current))


def _order_month(date_key_col: Column) -> Column:
    digits = F.lpad(date_key_col.cast("string"), 8, "0")
    month = F.concat(F.substring(digits, 1, 4), F.lit("-"), F.substring(digits, 5, 2))
    return F.coalesce(month, F.lit(UNKNOWN)).alias("order_month")
