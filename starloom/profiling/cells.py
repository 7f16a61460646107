"""Two ways to compute a statistic for every column of several tables in a single pass over each table.

Fixed-size statistics use one wide aggregation. Statistics that group by value first unpivot the tables to one row
per cell, identifying each column by a small integer, which is far cheaper to hash and shuffle than its names.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from starloom.functions.columns import column
from starloom.functions.missing import nan_to_null
from starloom.operators.conform import literal_frame, union_by_name

NamedTables = Mapping[str, DataFrame]

COLUMN_KEY = ["table_name", "column_name"]


class ProfiledColumn(NamedTuple):
    number: int
    table: str
    name: str
    position: int
    data_type: DataType

    @property
    def value(self) -> Column:
        """The column expression, with NaN converted to null."""
        return nan_to_null(column(self.name), self.data_type)


class ColumnSet:
    """The columns to profile across ``tables``: those of type ``kind``, excluding the grouping columns ``by``."""

    def __init__(
        self,
        tables: NamedTables,
        kind: type[DataType] = DataType,
        by: Sequence[str] = (),
    ) -> None:
        self.tables = tables
        self.by = list(by)
        matching_fields = sorted(
            (table_name, field.dataType.simpleString(), position, field)
            for table_name, table in tables.items()
            for position, field in enumerate(table.schema, start=1)
            if isinstance(field.dataType, kind) and field.name not in by
        )
        # Sorted by table and type, so that columns unpivoted together have consecutive numbers.
        self.columns = [
            ProfiledColumn(column_no, table_name, field.name, position, field.dataType)
            for column_no, (table_name, _, position, field) in enumerate(
                matching_fields
            )
        ]

    def aggregate(self, statistic: Callable[[ProfiledColumn], Column]) -> DataFrame:
        """Return ``column_no``, ``row_count``, ``value_count`` and ``result`` per column, even for empty tables."""

        def aggregate_table(
            table: DataFrame, columns: list[ProfiledColumn]
        ) -> DataFrame:
            column_stats = (
                F.struct(
                    F.count(c.value).alias("value_count"), statistic(c).alias("result")
                )
                for c in columns
            )
            wide_df = table.agg(
                F.count("*").alias("row_count"), F.array(*column_stats).alias("figures")
            )
            return _unpivot(wide_df, ["row_count"], F.col("figures"), columns).select(
                "column_no", "row_count", "value.*"
            )

        return union_by_name(
            itertools.starmap(aggregate_table, self._runs(lambda c: c.table))
        )

    def as_doubles(self) -> DataFrame:
        """Unpivot to one row per cell, with its ``column_no`` and its ``value`` cast to double."""
        return union_by_name(
            _unpivot(
                table,
                self.by,
                F.array(*(c.value.cast("double") for c in columns)),
                columns,
            )
            for table, columns in self._runs(lambda c: c.table)
        )

    def by_type(self) -> list[DataFrame]:
        """Unpivot to one row per cell, returning one DataFrame per data type to avoid casting ``value``."""
        dfs_by_type: dict[DataType, list[DataFrame]] = {}
        for table, columns in self._runs(lambda c: (c.table, c.data_type)):
            cells = _unpivot(
                table, self.by, F.array(*(c.value for c in columns)), columns
            )
            dfs_by_type.setdefault(columns[0].data_type, []).append(cells)
        return [union_by_name(dfs) for dfs in dfs_by_type.values()]

    def named(self, stats_df: DataFrame) -> DataFrame:
        """Replace ``column_no`` with ``table_name``, ``column_name``, ``column_position`` and ``data_type``."""
        rows = [
            (c.number, c.table, c.name, c.position, c.data_type.simpleString())
            for c in self.columns
        ]
        metadata_schema = "column_no int, table_name string, column_name string, column_position int, data_type string"
        metadata_df = literal_frame(stats_df.sparkSession, rows, metadata_schema)
        return F.broadcast(metadata_df).join(stats_df, "column_no").drop("column_no")

    def _runs(
        self, key: Callable[[ProfiledColumn], object]
    ) -> list[tuple[DataFrame, list[ProfiledColumn]]]:
        groups = (list(group) for _, group in itertools.groupby(self.columns, key))
        return [(self.tables[group[0].table], group) for group in groups]


def _unpivot(
    df: DataFrame,
    id_columns: Sequence[str],
    values: Column,
    columns: list[ProfiledColumn],
) -> DataFrame:
    exploded = df.select(*id_columns, F.posexplode(values).alias("position", "value"))
    return exploded.selectExpr(
        *id_columns, f"position + {columns[0].number} AS column_no", "value"
    )
