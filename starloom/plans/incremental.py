"""Incremental loading of the food fact table from newly landed rows."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import midnight
from starloom.operators.conform import conform_to_schema, literal_frame
from starloom.operators.dedupe import keep_last
from starloom.operators.ranges import Reduction
from starloom.plans import orders
from starloom.plans.schema import LIVE_FACT_ORDERS, ORDER_HEADERS, ORDER_RANGE
from starloom.sources.catalog import FOOD, TableReader
from starloom.sources.mart import Mart, MartTable
from starloom.sources.raw import LANDED_AT
from starloom.workspace import cleanup_materialized_on_exit

LOAD_LOG = MartTable(
    "load_log",
    {"load_no": "int", "load_name": "string", "landed_before": "date"},
    key=("load_no",),
)

_LINE_SCHEMA = {
    **dict.fromkeys(["line_id", "order_id", "product_id"], "bigint"),
    **{name: LIVE_FACT_ORDERS.columns[name] for name in orders.LINE_MEASURES},
}

# All landed lines. load_no is the load that matched the line to its order header, or null while it is unmatched.
LANDED_LINES = MartTable(
    "landed_lines",
    {**_LINE_SCHEMA, "order_date": "timestamp_ntz", "load_no": "int"},
    key=("line_id",),
    partition=ORDER_RANGE,
)


class Load(NamedTuple):
    """A batch of rows landed between the previous load's cutoff and ``landed_before`` (no upper bound if None)."""

    name: str
    landed_before: date | None


def store_headers(mart: Mart, food_orders: DataFrame) -> None:
    """Upsert order headers into the mart, partitioned by order id range so later joins can prune partitions."""
    mart.upsert(
        ORDER_HEADERS,
        conform_to_schema(food_orders, ORDER_HEADERS.columns).dropna(subset="order_id"),
    )


def join_stored_headers(
    mart: Mart, lines: DataFrame, how: str = "inner", **reductions: Reduction
) -> DataFrame:
    """Join lines to the headers written by ``store_headers``, reading only the partitions containing their orders."""
    return orders.join_headers_by_range(
        lines, mart.read(ORDER_HEADERS, near=lines), how, **reductions
    )


def upsert_live_fact(mart: Mart, lines: DataFrame) -> None:
    """Upsert lines that have a stored header, selecting the latest line per key before building string keys."""
    latest_lines = join_stored_headers(
        mart, lines.select(*_LINE_SCHEMA), reduce_rows=_get_latest_line_per_product
    )
    mart.upsert(
        LIVE_FACT_ORDERS,
        orders.build_fact_rows(latest_lines, FOOD),
        unique=True,
        clustered=True,
    )


class IncrementalFact:
    """Loads each order line into the mart's live fact table once both the line and its header have landed.

    A load reads only its own time window of the sources, and only the affected order id ranges of the stored headers,
    lines and facts. Every step is a keyed upsert and the load log is written last, so a load interrupted at any point
    can safely be rerun.
    """

    def __init__(self, mart: Mart) -> None:
        self.mart = mart
        self.spark = mart.spark

    def run(self, sources: TableReader, loads: Iterable[Load]) -> None:
        """Run the loads in order, skipping those that have already finished."""
        finished = self.finished_loads()
        for load in loads:
            if load.name not in (finished_load.name for finished_load in finished):
                self._run_load(sources, load, finished)
                finished.append(load)

    def finished_loads(self) -> list[Load]:
        return [
            Load(row.load_name, row.landed_before)
            for row in sorted(self.mart.read(LOAD_LOG).collect())
        ]

    def fact(self) -> DataFrame:
        return self.mart.read(LIVE_FACT_ORDERS)

    def entered_lines(self) -> DataFrame:
        """Return all lines matched to a header, including superseded ones, with the ``load_no`` that matched them."""
        return self.mart.read(LANDED_LINES).filter(F.isnotnull("load_no"))

    def waiting_lines(self, near: DataFrame | None = None) -> DataFrame:
        """Return lines whose header has not landed, limited to the order id ranges in ``near`` if given."""
        return self.mart.read(LANDED_LINES, near).filter(F.isnull("load_no"))

    @cleanup_materialized_on_exit()
    def _run_load(self, sources: TableReader, load: Load, finished: list[Load]) -> None:
        load_no = len(finished) + 1
        is_new = _landed_between(finished[-1], load) if finished else _landed_by(load)
        new_headers = orders.read_headers(sources, FOOD).filter(is_new)
        store_headers(self.mart, new_headers)

        # Lines with a null order id can never be matched, so drop them instead of keeping them pending.
        new_lines = conform_to_schema(
            orders.read_lines(sources, FOOD).filter(is_new & F.isnotnull("order_id")),
            _LINE_SCHEMA,
        )
        candidates = new_lines.unionByName(
            self.waiting_lines(near=new_headers).select(*_LINE_SCHEMA)
        )
        upsert_live_fact(self.mart, candidates)
        lines = join_stored_headers(
            self.mart, candidates, "left", reduce_rows=_deduplicate_lines
        )
        derived_columns = {"load_no": F.when(F.col("has_header"), load_no)}
        self.mart.upsert(
            LANDED_LINES,
            conform_to_schema(lines, LANDED_LINES.columns, derived_columns),
            unique=True,
            clustered=True,
        )
        self.mart.insert(
            LOAD_LOG, literal_frame(self.spark, [(load_no, *load)], LOAD_LOG.ddl)
        )


def _get_latest_line_per_product(lines: DataFrame, order: list[str]) -> DataFrame:
    return keep_last(lines, [*order, "product_id"], ["line_id"])


def _deduplicate_lines(lines: DataFrame, order: list[str]) -> DataFrame:
    """Deduplicate by line id within each order. Rows sharing a line id are duplicates, so they never span orders."""
    return keep_last(lines, [*order, "line_id"])


def _landed_by(load: Load) -> Column:
    return (
        F.lit(True)
        if load.landed_before is None
        else F.col(LANDED_AT) < midnight(load.landed_before)
    )


def _landed_between(previous: Load, load: Load) -> Column:
    if (load.landed_before or date.max) <= (previous.landed_before or date.max):
        raise ValueError(f"Load {load.name!r} must end after load {previous.name!r}")
    return ~_landed_by(previous) & _landed_by(load)
