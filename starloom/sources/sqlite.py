"""Read tables from landed SQLite database files on the executors.

Spark has no built-in SQLite connector. Files on a mount shared by all executors are opened in place and split by rowid
range, falling back to the primary key, so many tasks can read one large file. SQLite cannot open files on HDFS or an
object store. A single remote file is distributed through Spark's file cache and split the same way, regardless of
size. Multiple remote files already provide parallelism, so each is loaded into memory by one task; only those larger
than ``spark.sql.sources.binaryFile.maxLength`` use the cache, because every executor downloads every cached file.
"""

from __future__ import annotations

import os
import sqlite3
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing
from pathlib import Path
from typing import NamedTuple
from urllib.parse import unquote, urlparse

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from starloom.functions.columns import column, snake_case
from starloom.sources.catalog import LOOKUP_LISTS, get_source_system
from starloom.workspace import register_module_by_value

register_module_by_value(__name__)

BYTES_PER_TASK = 64 * 1024 * 1024

_ROWS_PER_BATCH = 20_000
_MAX_KEY_SPLITS = 16
_MAX_FILE_LENGTH_SETTING = "spark.sql.sources.binaryFile.maxLength"


class _DatabaseFiles(NamedTuple):
    """A DataFrame with one row per file and lazily read content, plus the files that tasks can open directly."""

    rows: DataFrame
    openable: list[str]
    is_openable: Column


class _TypeMapping(NamedTuple):
    """Maps a declared type to Arrow and Spark. SQLite does not enforce types, so unconvertible values become null."""

    select: str
    arrow_type: pa.DataType
    spark_type: str


_NUMERIC_CAST_SQL = (
    "CASE WHEN typeof({0}) IN ('integer', 'real') THEN CAST({0} AS %s) END"
)
_TEXT_CAST_SQL = "CAST({0} AS TEXT)"
_TEXT_MAPPING = _TypeMapping(_TEXT_CAST_SQL, pa.string(), "string")
# Keyed by substrings of the declared type name. The first match is used.
_TYPE_MAPPINGS = {
    ("INT",): _TypeMapping(_NUMERIC_CAST_SQL % "INTEGER", pa.int64(), "bigint"),
    ("REAL", "FLOA", "DOUB", "NUMERIC", "DECIMAL"): _TypeMapping(
        _NUMERIC_CAST_SQL % "REAL", pa.float64(), "double"
    ),
    ("DATETIME", "TIMESTAMP"): _TypeMapping(
        _TEXT_CAST_SQL, pa.string(), "timestamp_ntz"
    ),
    ("DATE",): _TypeMapping(_TEXT_CAST_SQL, pa.string(), "date"),
    ("BLOB",): _TypeMapping("CAST({0} AS BLOB)", pa.binary(), "binary"),
}


def read_sqlite(
    spark: SparkSession,
    paths: str | Sequence[str],
    table: str,
    *,
    rowid_as: str | None = None,
    bytes_per_task: int = BYTES_PER_TASK,
) -> DataFrame:
    """Read ``table`` with its declared schema from the files, directories or glob patterns in ``paths``.

    The files are never modified. ``rowid_as`` names an extra column holding each row's rowid within its file.
    """
    databases = _load_database_files(spark, paths)
    declared_columns = _query_first_file(
        databases, "SELECT name, type FROM pragma_table_xinfo(?)", table
    )
    if not declared_columns:
        raise LookupError(f"There is no table {table!r} in {paths}")
    type_mappings = {
        name: _get_type_mapping(declared_type)
        for name, declared_type in declared_columns
    }
    select_exprs = [
        mapping.select.format(f"t.{_quote_identifier(name)}")
        for name, mapping in type_mappings.items()
    ]
    if rowid_as:
        type_mappings[rowid_as] = _get_type_mapping("INTEGER")
        select_exprs.append("t._rowid_")
    statement = f"SELECT {', '.join(select_exprs)} FROM {_quote_identifier(table)} AS t"
    schema = pa.schema(
        (name, mapping.arrow_type) for name, mapping in type_mappings.items()
    )

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (row for batch in batches for row in batch.to_pylist()):
            with closing(_connect(split["path"], split["content"])) as connection:
                cursor = connection.execute(
                    statement
                    + _build_split_clause(
                        connection, table, split["part"], split["parts"]
                    )
                )
                while rows := cursor.fetchmany(_ROWS_PER_BATCH):
                    yield pa.record_batch(
                        [
                            pa.array(values, f.type)
                            for values, f in zip(zip(*rows), schema)
                        ],
                        schema,
                    )

    raw_df = _plan_input_splits(databases, bytes_per_task).mapInArrow(
        read_splits, from_arrow_schema(schema)
    )
    typed_columns = (
        column(name).try_cast(mapping.spark_type).alias(name)
        for name, mapping in type_mappings.items()
    )
    return raw_df.select(*typed_columns)


def read_sqlite_database(
    spark: SparkSession, paths: str | Sequence[str]
) -> dict[str, DataFrame]:
    """Return a DataFrame for each table, keyed by name, excluding SQLite's internal tables."""
    statement = "SELECT name, type FROM sqlite_master WHERE type = ? AND substr(name, 1, 7) != 'sqlite_' ORDER BY name"
    tables = _query_first_file(_load_database_files(spark, paths), statement, "table")
    return {name: read_sqlite(spark, paths, name) for name, _ in tables}


class SqliteSources:
    """Exposes the source systems' SQLite databases under the warehouse's table and column names."""

    # Maps warehouse table names to source table names.
    TABLE_NAMES = {
        "music_customers": "Customer",
        "music_employees": "Employee",
        "music_invoices": "Invoice",
        "music_invoice_lines": "InvoiceLine",
        "music_tracks": "Track",
        "music_albums": "Album",
        "genre": "Genre",
        "artist": "Artist",
        "food_customers": "Customers",
        "food_employees": "Employees",
        "food_orders": "Orders",
        "food_order_details": "Order Details",
        "food_products": "Products",
        "category": "Categories",
        "supplier": "Suppliers",
    }

    def __init__(
        self, spark: SparkSession, paths_by_database: Mapping[str, str]
    ) -> None:
        self.spark = spark
        self.paths_by_database = paths_by_database

    def current(self, name: str) -> DataFrame:
        paths = self.paths_by_database[get_source_system(name).database]
        # Order details have no ID column; the rowid provides their insertion order.
        rowid_as = "line_id" if name == "food_order_details" else None
        df = read_sqlite(self.spark, paths, self.TABLE_NAMES[name], rowid_as=rowid_as)
        df = df.toDF(*map(snake_case, df.columns))
        if name in LOOKUP_LISTS:
            lookup_renames = {
                f"{name}_id": "lookup_id",
                "category_name": "name",
                "company_name": "name",
            }
            return df.withColumnsRenamed(lookup_renames)
        return df


def _load_database_files(
    spark: SparkSession, paths: str | Sequence[str]
) -> _DatabaseFiles:
    try:
        binary_df = spark.read.format("binaryFile").load(
            paths if isinstance(paths, str) else list(paths)
        )
    except AnalysisException as error:
        raise FileNotFoundError(f"No SQLite file at {paths}") from error
    uris = binary_df.inputFiles()
    if not uris:
        raise FileNotFoundError(f"No SQLite file at {paths}")
    # Unlike the plain path column, _metadata.file_path is percent-encoded, which SQLite URIs require.
    files_df = binary_df.select(
        F.col("_metadata.file_path").alias("path"), "length", "content"
    )
    if all(map(_is_mounted, uris)) or (
        len(uris) == 1 and _try_distribute_file(spark, *uris)
    ):
        return _DatabaseFiles(files_df, uris, F.lit(True))
    is_large = F.col("length") > int(spark.conf.get(_MAX_FILE_LENGTH_SETTING))
    large_file_uris = [
        row.path for row in files_df.where(is_large).select("path").collect()
    ]
    for uri in large_file_uris:
        if not _try_distribute_file(spark, uri):
            raise ValueError(
                f"{uri} is beyond {_MAX_FILE_LENGTH_SETTING}, so it needs a file name of its own"
            )
    return _DatabaseFiles(files_df, large_file_uris, is_large)


def _try_distribute_file(spark: SparkSession, uri: str) -> bool:
    """Distribute the file via Spark's file cache, which is keyed by base name. Return False on a name collision."""
    same_name_uris = [
        cached
        for cached in spark.sparkContext.listFiles
        if _get_file_name(cached) == _get_file_name(uri)
    ]
    if not same_name_uris:
        spark.sparkContext.addFile(uri)
    return all(urlparse(cached) == urlparse(uri) for cached in same_name_uris)


def _get_file_name(uri: str) -> str:
    return unquote(urlparse(uri).path.rpartition("/")[2])


def _is_mounted(uri: str) -> bool:
    return uri.startswith("file:")


def _query_first_file(
    databases: _DatabaseFiles, statement: str, bind_value: str
) -> list[tuple[str, str]]:
    """Run a catalog query against the first file and return its (name, type) pairs."""

    def run_query(path: str, content: bytes | None) -> list[tuple[str, str]]:
        with closing(_connect(path, content)) as connection:
            return connection.execute(statement, [bind_value]).fetchall()

    if databases.openable:
        return run_query(min(databases.openable), None)
    query_udf = F.udf(
        run_query, "array<struct<name: string, type: string>>", useArrow=True
    )
    result = databases.rows.limit(1).select(query_udf("path", "content")).first()[0]
    return [tuple(row) for row in result]


def _plan_input_splits(databases: _DatabaseFiles, bytes_per_task: int) -> DataFrame:
    unsplit_df = databases.rows.where(~databases.is_openable).selectExpr(
        "path", "content", "0 AS part", "1 AS parts"
    )
    if not databases.openable:
        return unsplit_df
    num_parts = F.ceil(F.col("length") / bytes_per_task).alias("parts")
    part_counts_df = databases.rows.where(databases.is_openable).select(
        "path", num_parts
    )
    part = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    splits_df = part_counts_df.select(
        "*", part.alias("part"), F.lit(None).cast("binary").alias("content")
    )
    return splits_df.repartition(splits_df.count()).unionByName(unsplit_df)


def _connect(path: str, content: bytes | None) -> sqlite3.Connection:
    if content is not None:
        connection = sqlite3.connect(":memory:")
        connection.deserialize(bytes(content))
        return connection
    if not _is_mounted(path):
        path = Path(SparkFiles.get(_get_file_name(path))).as_uri()
    # 'immutable' stops SQLite from creating lock files next to a landed file, but ignores rows in a write-ahead log.
    has_wal = os.path.exists(f"{unquote(urlparse(path).path)}-wal")
    return sqlite3.connect(f"{path}?mode=ro&immutable={int(not has_wal)}", uri=True)


def _build_split_clause(
    connection: sqlite3.Connection, table: str, part: int, num_parts: int
) -> str:
    """Build a SQL clause selecting one of ``num_parts`` equal rowid ranges, falling back to a primary key split."""
    if num_parts == 1:
        return ""
    try:
        bounds_sql = ", ".join(
            f"(SELECT {agg}(_rowid_) FROM {_quote_identifier(table)})"
            for agg in ("min", "max")
        )
        min_rowid, max_rowid = connection.execute(f"SELECT {bounds_sql}").fetchone()
    except sqlite3.OperationalError:
        min_rowid = max_rowid = None
    if min_rowid is None:
        return _build_key_split_clause(connection, table, part, num_parts)
    start, stop = (
        min_rowid + (max_rowid - min_rowid + 1) * n // num_parts
        for n in (part, part + 1)
    )
    return f" WHERE t._rowid_ BETWEEN {start} AND {stop - 1}"


def _build_key_split_clause(
    connection: sqlite3.Connection, table: str, part: int, num_parts: int
) -> str:
    """Build a SQL clause selecting one equal-sized split in primary key order. Views use only the first split.

    OFFSET makes SQLite scan all preceding rows, so splits are capped at ``_MAX_KEY_SPLITS``; later ones are empty.
    """
    primary_key_sql = """SELECT k.name, k.coll, k.desc FROM pragma_index_list(?) AS i, pragma_index_xinfo(i.name) AS k
        WHERE i.origin = 'pk' AND k.key ORDER BY k.seqno"""
    order_by = [
        f"t.{_quote_identifier(name)} COLLATE {_quote_identifier(collation)} {'DESC' if is_descending else 'ASC'}"
        for name, collation, is_descending in connection.execute(
            primary_key_sql, [table]
        )
    ]
    if not order_by or part >= _MAX_KEY_SPLITS:
        return " WHERE 0" if part else ""
    (row_count,) = connection.execute(
        f"SELECT count(*) FROM {_quote_identifier(table)}"
    ).fetchone()
    start, stop = (
        row_count * n // min(num_parts, _MAX_KEY_SPLITS) for n in (part, part + 1)
    )
    return f" ORDER BY {', '.join(order_by)} LIMIT {stop - start} OFFSET {start}"


def _get_type_mapping(declared_type: str) -> _TypeMapping:
    name = declared_type.upper()
    return next(
        (
            mapping
            for substrings, mapping in _TYPE_MAPPINGS.items()
            if any(s in name for s in substrings)
        ),
        _TEXT_MAPPING,
    )


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'
