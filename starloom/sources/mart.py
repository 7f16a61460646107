"""Data mart storage: Parquet tables with declared schemas, keys and atomic loads.

Each table is plain partitioned Parquet. A load writes its changed partitions to a new folder, then commits by writing
a small manifest that lists the current folders of every partition::

    fact_orders/load=000001/part=1_0/    current
    fact_orders/load=000001/part=2_0/    replaced by the next load
    fact_orders/load=000002/part=2_0/    current
    fact_orders/load=000002/_manifest.json

Readers need no merge-on-read and never see a partial load. Only one writer per table is supported at a time.
"""

from __future__ import annotations

import copy
import json
import re
import threading
import uuid
from collections import Counter
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from urllib.parse import unquote

from pyspark.errors import SparkRuntimeException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.columns import column, quote_identifier
from starloom.functions.keys import hash_key
from starloom.operators.changes import compare_snapshots, prune_unchanged_buckets
from starloom.operators.conform import (
    prepend_literal_columns,
    literal_frame,
    union_by_name,
)
from starloom.operators.dedupe import keep_last
from starloom.operators.ordering import range_partition_and_sort
from starloom.operators.sizing import (
    estimate_size_bytes,
    fits_broadcast,
    get_shuffle_partitions,
)
from starloom.sources import files
from starloom.sources.parquet import get_compression_options
from starloom.sources.sql import query_tables
from starloom.workspace import (
    cleanup_materialized_on_exit,
    materialize,
    materialize_with_metric,
)

_PARTITION_COLUMN = "part"
_MANIFEST_FILE = "_manifest.json"
_LOAD_NAME_PATTERN = re.compile(r"load=(\d+)")
_REJECTION_MESSAGE = "Batch rejected"
_FILES_PER_PARTITION = 16
_FOLDERS_PER_PARTITION = 8
_SMALL_PARTITION_BYTES = 1024 * 1024
_IS_UPDATE_COLUMN = "_replaces"
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_FILES = 32

_active_write_counts: Counter[SparkSession] = Counter()
_writes_lock = threading.Lock()


class BatchRejected(ValueError):
    """Raised when a batch fails validation against its target table. No rows are committed."""


@dataclass(frozen=True)
class MartTable:
    """A table definition: name, columns with their SQL types, and key.

    For rows with the same key, the most recently loaded takes precedence. If ``version`` names a column, the highest
    version takes precedence regardless of load order. ``partition`` is a SQL expression whose value must be the same
    for all rows of a key and never an empty string; without it the table has a single partition. ``key_scheme``
    identifies the key encoding, since rows with different schemes must never be mixed.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    version: str | None = None
    partition: str | None = None
    key_scheme: str = "standard"

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{quote_identifier(name)} {sql_type}"
            for name, sql_type in self.columns.items()
        )


@dataclass(frozen=True)
class _Manifest:
    """Table state after a load. ``awaits`` is its required commit marker; ``databases`` are where it is published."""

    table: MartTable
    folders: Mapping[str, Sequence[str]] = field(default_factory=dict)
    databases: Sequence[str] = ()
    awaits: str | None = None


class Mart:
    """A database of tables under ``root``. All load methods create the database and table if they do not exist."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._awaited: str | None = None

    def exists(self, table: MartTable) -> bool:
        return self._manifest(table.name) is not None

    def tables(self) -> list[MartTable]:
        """Return each stored table's definition as of its latest committed load."""
        return [manifest.table for manifest in self._manifests()]

    def read(self, table: MartTable, near: DataFrame | None = None) -> DataFrame:
        """Read the latest committed snapshot, which is empty before the first load and unaffected by later loads.

        If ``near`` is given, prune the scan to the partitions of its rows. It must contain the partitioning columns.
        """
        folders = (self._manifest(table.name) or _Manifest(table)).folders
        if near is None or len(folders) < 2:
            return self._scan(table, folders, folders)
        return self._scan(
            table,
            folders,
            {
                row[0]
                for row in near.select(_build_partition_expr(table))
                .distinct()
                .collect()
            },
        )

    def sql(self, query: str) -> DataFrame:
        """Run a Spark SQL query against the current snapshots of the stored tables, referenced by name."""
        dfs_by_name = {table.name: self.read(table) for table in self.tables()}
        if not dfs_by_name:
            raise FileNotFoundError(f"There is no mart at {self.root}")
        return query_tables(self.spark, dfs_by_name, query)

    def row_counts(self, tables: Iterable[MartTable]) -> DataFrame:
        """Return the ``table_name`` and current ``row_count`` of each table."""
        return union_by_name(
            prepend_literal_columns(
                self.read(table).agg(F.count("*").alias("row_count")),
                table_name=table.name,
            )
            for table in tables
        )

    def create(self, table: MartTable) -> None:
        """Create the database folder and an empty table with the declared schema, if the table does not exist."""
        if not self.exists(table):
            self._load(_Manifest(table))

    def insert(self, table: MartTable, batch: DataFrame) -> None:
        """Append the batch without deduplicating keys."""
        self._load(self._manifest_to_extend(table), enforce_table_schema(table, batch))

    def overwrite(self, table: MartTable, batch: DataFrame) -> None:
        """Overwrite the table's data and schema with the batch, without sorting or deduplicating it."""
        previous_manifest = self._manifest(table.name) or _Manifest(table)
        self._load(
            _Manifest(table, databases=previous_manifest.databases),
            enforce_table_schema(table, batch),
        )

    def replace(self, table: MartTable, batch: DataFrame) -> None:
        """Overwrite the table with the batch sorted by key, both across and within files."""
        self.overwrite(
            table,
            range_partition_and_sort(enforce_table_schema(table, batch), table.key),
        )

    @cleanup_materialized_on_exit()
    def upsert(
        self,
        table: MartTable,
        batch: DataFrame,
        order_by: Sequence[str] = (),
        *,
        unique: bool = False,
        clustered: bool = False,
    ) -> None:
        """Insert rows with new keys and fully replace rows with matching keys, leaving all others unchanged.

        The batch is deduplicated to the last row per key by ``order_by``, whose columns need not be in the table, and
        is computed once. Only the partitions it touches are read, and only those with changed rows are rewritten.
        If the batch covers most of a large partition, its staged files replace that partition.

        Set ``unique`` only if the batch has no duplicate keys, and ``clustered`` if each of its tasks holds rows for
        only a few table partitions. Each flag avoids one shuffle of the batch.
        """
        manifest = self._manifest_to_extend(table)
        incoming_df = enforce_table_schema(table, batch, keep=order_by)
        if not unique:
            order_columns = dict.fromkeys(filter(None, [table.version, *order_by]))
            incoming_df = keep_last(incoming_df, table.key, list(order_columns))
        incoming_df = incoming_df.select(*map(quote_identifier, table.columns))
        if not clustered:
            incoming_df = _repartition_for_write(table, incoming_df)
        if not manifest.folders:
            self._load(manifest, incoming_df)
            return
        staging = files.StagingFolder(self.spark, self.root)
        try:
            _write_table_files(table, incoming_df, staging.path)
            self._merge(*self._complete_copies(manifest, staging.path))
        finally:
            staging.discard()

    @contextmanager
    def together(self) -> Iterator[Mart]:
        """Yield a mart whose loads (one per table) commit atomically on exit, or not at all if the block fails."""
        transaction = copy.copy(self)
        transaction._awaited = f"_finished/{uuid.uuid4().hex}"
        yield transaction
        files.create_marker(self.spark, f"{self.root}/{transaction._awaited}")
        for manifest in self._manifests():
            self._update_views(manifest)

    def publish(self, database: str, tables: Iterable[MartTable]) -> None:
        """Register the tables as views in a catalog database for SQL clients. Later loads refresh the views."""
        for table in tables:
            manifest = self._manifest(table.name) or _Manifest(table)
            self._load(
                replace(manifest, databases=sorted({*manifest.databases, database}))
            )

    def obsolete(self, table: MartTable) -> list[str]:
        """List the folders of replaced partitions and abandoned loads, excluding loads that may still be running.

        Deleting them is left to the storage owner.
        """
        manifests = (
            (number, self._read_manifest(table.name, number))
            for number in self._load_numbers(table.name)
        )
        last_committed, manifest = next(
            ((number, candidate) for number, candidate in manifests if candidate),
            (0, _Manifest(table)),
        )
        active_folders = {name for names in manifest.folders.values() for name in names}
        active_loads, obsolete_folders = {
            name.partition("/")[0] for name in active_folders
        }, []
        for load_name in (
            _format_load_name(number)
            for number in self._load_numbers(table.name)
            if number < last_committed
        ):
            if load_name in active_loads:
                obsolete_folders += [
                    name
                    for name in self._written(manifest.table, load_name).values()
                    if name not in active_folders
                ]
            else:
                obsolete_folders.append(load_name)
        return [f"{self.root}/{table.name}/{name}" for name in sorted(obsolete_folders)]

    def _complete_copies(
        self, manifest: _Manifest, staging_path: str
    ) -> tuple[_Manifest, dict[str, str]]:
        """Append missing existing rows to nearly complete staged partitions so they can replace the stored ones.

        Return the manifest without the superseded partitions, and the staged partitions that may contain changes.
        """
        table, folders = manifest.table, manifest.folders
        staged_paths = self._partition_paths(table, staging_path)
        common_partitions = staged_paths.keys() & folders.keys()
        # In a versioned table, an existing row may be newer than the staged row with the same key.
        if table.version or not common_partitions:
            return manifest, staged_paths
        existing_df = self._scan(table, folders, common_partitions)
        incoming_df = self._open(
            table, [staged_paths[part] for part in common_partitions]
        )
        if fits_broadcast(existing_df) or 2 * estimate_size_bytes(
            incoming_df
        ) < estimate_size_bytes(existing_df):
            return manifest, staged_paths
        unchanged_partitions, superseded_partitions, missing_df = compare_snapshots(
            existing_df, incoming_df, table.key, _build_partition_expr(table)
        )
        if missing_df is not None:
            _write_table_files(
                table, _repartition_for_write(table, missing_df), staging_path, "append"
            )
        pruned_manifest = replace(
            manifest,
            folders={
                part: folders[part] for part in folders.keys() - superseded_partitions
            },
        )
        return pruned_manifest, {
            part: staged_paths[part]
            for part in staged_paths.keys() - unchanged_partitions
        }

    def _merge(self, manifest: _Manifest, staged_paths: Mapping[str, str]) -> None:
        """Upsert the staged partitions. New partitions are moved as is; retained rows are copied without a shuffle."""
        table, folders, merged_df = manifest.table, manifest.folders, None
        new_partition_paths = [
            path for part, path in staged_paths.items() if part not in folders
        ]
        if common_partitions := staged_paths.keys() & folders.keys():
            existing_df = self._scan(table, folders, common_partitions)
            incoming_df = self._open(
                table, [staged_paths[part] for part in common_partitions]
            )
            if table.partition:
                existing_df, incoming_df, _ = prune_unchanged_buckets(
                    existing_df,
                    incoming_df,
                    table.key,
                    _build_partition_expr(table),
                    keep_vanished=False,
                )
            partition_exprs = _build_partition_expr(table), F.when(
                F.col(_IS_UPDATE_COLUMN), _build_partition_expr(table)
            )
            new_or_changed_df = _get_new_or_changed_rows(
                table, incoming_df, existing_df
            )
            changes_df, (affected_partitions, updated_partitions) = (
                materialize_with_metric(
                    new_or_changed_df, F.array(*map(F.collect_set, partition_exprs))
                )
            )
            if affected_partitions:
                partitions_to_rewrite = {
                    part
                    for part in affected_partitions
                    if part in updated_partitions
                    or self._needs_compacting(manifest, part)
                }
                retained_df = self._scan(table, folders, partitions_to_rewrite)
                if updated_partitions:
                    updated_keys_df = changes_df.filter(_IS_UPDATE_COLUMN).select(
                        *map(quote_identifier, table.key)
                    )
                    # Materialized separately from the inserts, the updated keys are usually small enough to broadcast.
                    updated_keys_df = (
                        updated_keys_df
                        if fits_broadcast(updated_keys_df)
                        else materialize(updated_keys_df)
                    )
                    retained_df = retained_df.join(
                        updated_keys_df, list(table.key), "left_anti"
                    )
                merged_df = _repartition_for_write(
                    table, changes_df.drop(_IS_UPDATE_COLUMN)
                ).unionByName(retained_df)
                folders = {
                    part: folders[part]
                    for part in folders.keys() - partitions_to_rewrite
                }
        if new_partition_paths or merged_df is not None:
            self._load(
                replace(manifest, folders=folders), merged_df, new_partition_paths
            )

    def _needs_compacting(self, manifest: _Manifest, part: str) -> bool:
        """Return whether a partition is small or fragmented enough to be compacted instead of appended to."""
        if len(manifest.folders[part]) >= _FOLDERS_PER_PARTITION:
            return True
        return (
            estimate_size_bytes(self._scan(manifest.table, manifest.folders, [part]))
            < _SMALL_PARTITION_BYTES
        )

    def _load(
        self,
        base_manifest: _Manifest,
        df: DataFrame | None = None,
        staged_paths: Collection[str] = (),
    ) -> None:
        """Commit a load that adds ``df`` and the partitions at ``staged_paths`` to the folders in ``base_manifest``."""
        table = base_manifest.table
        folders = dict(base_manifest.folders)
        load_name = _format_load_name(
            max(self._load_numbers(table.name), default=0) + 1
        )
        target = f"{self.root}/{table.name}/{load_name}"
        if df is not None:
            _write_table_files(table, df, target)
        for path in staged_paths:
            files.move(
                self.spark,
                path,
                f"{target}/{path.rpartition('/')[2]}" if table.partition else target,
            )
        if df is not None or staged_paths:
            for part, name in self._written(table, load_name).items():
                folders[part] = [*folders.get(part, ()), name]
        manifest = replace(base_manifest, folders=folders, awaits=self._awaited)
        files.write_text(
            self.spark, f"{target}/{_MANIFEST_FILE}", json.dumps(asdict(manifest))
        )
        if not manifest.awaits:
            self._update_views(manifest)

    def _written(self, table: MartTable, load_name: str) -> dict[str, str]:
        """Map each partition written by a load to its path relative to the table folder."""
        folder = f"{self.root}/{table.name}/"
        return {
            part: path.removeprefix(folder)
            for part, path in self._partition_paths(table, folder + load_name).items()
        }

    def _partition_paths(self, table: MartTable, folder: str) -> dict[str, str]:
        if not table.partition:
            return {"all": folder}
        names = files.list_names(self.spark, folder)
        return {
            unquote(name.partition("=")[2]): f"{folder}/{name}"
            for name in names
            if name.startswith(f"{_PARTITION_COLUMN}=")
        }

    def _scan(
        self,
        table: MartTable,
        folders: Mapping[str, Sequence[str]],
        partitions: Collection[str],
    ) -> DataFrame:
        names = (name for part in partitions for name in folders.get(part, ()))
        return self._open(table, [f"{self.root}/{table.name}/{name}" for name in names])

    def _open(self, table: MartTable, paths: Sequence[str]) -> DataFrame:
        return (
            self.spark.read.schema(table.ddl).parquet(*paths)
            if paths
            else literal_frame(self.spark, [], table.ddl)
        )

    def _load_numbers(self, table_name: str) -> list[int]:
        """Return a table's load numbers, including uncommitted loads, newest first."""
        matches = map(
            _LOAD_NAME_PATTERN.fullmatch,
            files.list_names(self.spark, f"{self.root}/{table_name}"),
        )
        return sorted((int(match[1]) for match in matches if match), reverse=True)

    def _manifests(self) -> Iterator[_Manifest]:
        table_names = (
            name
            for name in files.list_names(self.spark, self.root)
            if not name.startswith("_")
        )
        return filter(None, map(self._manifest, table_names))

    def _manifest(self, table_name: str) -> _Manifest | None:
        return next(
            filter(
                None,
                (
                    self._read_manifest(table_name, number)
                    for number in self._load_numbers(table_name)
                ),
            ),
            None,
        )

    def _read_manifest(self, table_name: str, load_number: int) -> _Manifest | None:
        """Read a load's manifest, or return ``None`` if the load is not committed."""
        path = f"{self.root}/{table_name}/{_format_load_name(load_number)}/{_MANIFEST_FILE}"
        if not files.exists(self.spark, path):
            return None
        manifest_data = json.loads(files.read_text(self.spark, path))
        if manifest_data["awaits"] and not files.exists(
            self.spark, f"{self.root}/{manifest_data['awaits']}"
        ):
            return None
        table = MartTable(**manifest_data.pop("table"))
        return _Manifest(replace(table, key=tuple(table.key)), **manifest_data)

    def _manifest_to_extend(self, table: MartTable) -> _Manifest:
        manifest = self._manifest(table.name) or _Manifest(table)
        differences = {
            name: value
            for name, value in asdict(manifest.table).items()
            if value != getattr(table, name)
        }
        if differences:
            hint = "replace the table, or load another mart"
            raise BatchRejected(
                f"{_REJECTION_MESSAGE} by {table.name}, which is stored with {differences}; {hint}"
            )
        return manifest

    def _update_views(self, manifest: _Manifest) -> None:
        table = manifest.table
        folders = [name for names in manifest.folders.values() for name in names]
        for database in map(quote_identifier, manifest.databases):
            # Qualify the path because the catalog resolves relative paths against its warehouse directory.
            root = files.qualify_path(self.spark, self.root)
            if folders:
                location = quote_identifier(
                    f"{root}/{table.name}/{{{','.join(folders)}}}"
                )
                view_query = f"SELECT {', '.join(map(quote_identifier, table.columns))} FROM parquet.{location}"
            else:
                null_columns = (
                    f"CAST(NULL AS {sql_type}) AS {quote_identifier(name)}"
                    for name, sql_type in table.columns.items()
                )
                view_query = f"SELECT {', '.join(null_columns)} WHERE false"
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {_quote_sql_string(root)}"
            )
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {database}.{quote_identifier(table.name)} AS {view_query}"
            )


def enforce_table_schema(
    table: MartTable, batch: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Match the batch's columns to the table schema by name and cast them to the declared types.

    Missing or unknown columns are rejected immediately. Null keys and invalid casts fail the write job instead,
    which avoids a separate validation pass.
    """
    batch_types = dict(batch.dtypes)
    missing = [name for name in table.columns if name not in batch_types]
    unknown = [
        name for name in batch_types if name not in table.columns and name not in keep
    ]
    if missing or unknown:
        raise BatchRejected(
            f"{_REJECTION_MESSAGE} by {table.name}: missing columns {missing}, unknown columns {unknown}"
        )

    def reject(reason: str) -> Column:
        return F.raise_error(f"{_REJECTION_MESSAGE} by {table.name}: {reason}")

    def cast_and_validate(name: str, sql_type: str) -> Column:
        value = column(name)
        if batch_types[name] != sql_type:
            value = F.when(
                value.isNotNull(),
                F.coalesce(
                    value.try_cast(sql_type), reject(f"{name} is not {sql_type}")
                ),
            )
        if name in table.key:
            value = F.coalesce(value, reject(f"key column {name} is null"))
        return value.alias(name)

    extra_columns = [
        quote_identifier(name) for name in keep if name not in table.columns
    ]
    return batch.select(
        *(
            cast_and_validate(name, sql_type)
            for name, sql_type in table.columns.items()
        ),
        *extra_columns,
    )


@contextmanager
def _translate_rejection_errors() -> Iterator[None]:
    """Re-raise job failures caused by the row checks in ``enforce_table_schema`` as ``BatchRejected``."""
    try:
        yield
    except SparkRuntimeException as error:
        message = (error.getMessageParameters() or {}).get("errorMessage", "")
        if message.startswith(_REJECTION_MESSAGE):
            raise BatchRejected(message) from error
        raise


def _repartition_for_write(table: MartTable, df: DataFrame) -> DataFrame:
    """Rebalance by table partition if the write would otherwise produce many small files per partition."""
    if not table.partition or get_shuffle_partitions(df) <= _FILES_PER_PARTITION:
        return df
    return (
        df.withColumn(_PARTITION_COLUMN, _build_partition_expr(table))
        .hint("rebalance", _PARTITION_COLUMN)
        .drop(_PARTITION_COLUMN)
    )


def _write_table_files(
    table: MartTable, df: DataFrame, folder: str, mode: str = "error"
) -> None:
    options = get_compression_options(df, many_valued=table.key[:1])
    with _translate_rejection_errors():
        if not table.partition:
            df.write.options(**options).parquet(folder, mode)
            return
        with _allow_concurrent_file_writers(df.sparkSession):
            df.withColumn(
                _PARTITION_COLUMN, _build_partition_expr(table)
            ).write.options(**options).parquet(
                folder, mode, partitionBy=_PARTITION_COLUMN
            )


@contextmanager
def _allow_concurrent_file_writers(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output file writers so tasks need not sort and spill their rows before a partitioned write.

    Loads run concurrently, so the setting is reference-counted and the last load to finish unsets it. A value
    already configured on the session is left unchanged.
    """
    with _writes_lock:
        owns_setting = (
            spark in _active_write_counts
            or spark.conf.get(_OPEN_FILES_SETTING, None) is None
        )
        if owns_setting:
            _active_write_counts[spark] += 1
            spark.conf.set(_OPEN_FILES_SETTING, _OPEN_FILES)
    try:
        yield
    finally:
        if owns_setting:
            with _writes_lock:
                _active_write_counts[spark] -= 1
                if not _active_write_counts[spark]:
                    del _active_write_counts[spark]
                    spark.conf.unset(_OPEN_FILES_SETTING)


def _get_new_or_changed_rows(
    table: MartTable, incoming_df: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Return new or changed incoming rows, excluding those older than the existing row with the same key.

    Each row is flagged as an update or an insert. For existing rows, only a 128-bit key hash, a row hash and the
    version are shuffled.
    """
    key_columns = [column(name) for name in table.key]
    comparison_exprs = {
        "_key_high": F.xxhash64(*key_columns),
        "_key_low": F.xxhash64(F.lit(1), *key_columns),
        "_content": hash_key(*map(column, table.columns)),
        "_version": column(table.version) if table.version else F.lit(0),
    }
    existing_hashes_df = existing_df.select(
        *(expr.alias(name) for name, expr in comparison_exprs.items())
    )
    same_key_high, same_key_low, same_content, _ = (
        expr == F.col(name) for name, expr in comparison_exprs.items()
    )
    is_unchanged_or_stale = (
        same_key_high
        & same_key_low
        & (same_content | (comparison_exprs["_version"] < F.col("_version")))
    )
    # Both joins use the same hashes as join keys, so the second does not reshuffle the incoming rows.
    existing_keys_df = existing_hashes_df.select("_key_high", "_key_low").distinct()
    changes_df = incoming_df.join(
        existing_hashes_df, is_unchanged_or_stale, "left_anti"
    ).join(existing_keys_df, same_key_high & same_key_low, "left")
    return changes_df.select(
        *map(quote_identifier, table.columns),
        F.isnotnull("_key_high").alias(_IS_UPDATE_COLUMN),
    )


def _build_partition_expr(table: MartTable) -> Column:
    return F.expr(
        f"coalesce(string({table.partition}), 'none')" if table.partition else "'all'"
    )


def _format_load_name(load_number: int) -> str:
    return f"load={load_number:06d}"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
