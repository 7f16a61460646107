"""Clean zone storage: full snapshots of source tables under ``<root>/<database>/<table>/run_date=<date>``."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.conform import column_or_default, union_by_name
from starloom.sources import files
from starloom.sources.versions import (
    ADD,
    FULL,
    SUCCESS_MARKER_OPTION,
    WRITE_COLUMN,
    VersionedFolder,
)

RUN_DATE = "run_date"

_STREAM_METADATA_FOLDER = "_spark_metadata"
_IN_PROGRESS_PREFIXES = (f"{WRITE_COLUMN}=", "_temporary")
_REPLACED = "_replaced"


@dataclass(frozen=True)
class StagedSnapshot:
    """A staged write that is not yet visible to readers. Committing or discarding it does not run a Spark job."""

    draft: files.StagingFolder
    target: VersionedFolder
    replaced_folder: str

    def replace(self) -> None:
        """Commit the staged rows as the run date's snapshot and archive earlier writes outside the table folder."""
        self.target.adopt(self.draft.path, FULL)
        for path in self.target.obsolete():
            files.move(
                self.target.spark,
                path,
                f"{self.replaced_folder}/{path.rpartition('/')[2]}",
            )

    def append(self) -> None:
        self.target.adopt(self.draft.path, ADD)

    def discard(self) -> None:
        self.draft.discard()


class Lake:
    """Reads and writes snapshots. Reads return only committed data, with ``run_date`` as a string column.

    Each date partition contains only its current rows, so external Parquet readers can also query the lake.

    Externally written tables are supported too: Parquet files directly under a date partition, streaming file sink
    output, and unpartitioned folders, for which ``run_date`` is null.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")

    def table_folder(self, database: str, table: str) -> str:
        return f"{self.root}/{database}/{table.replace(' ', '_')}"

    def tables(self) -> list[tuple[str, str]]:
        """List all tables as ``(database, table)`` pairs."""
        databases = (
            name
            for name in files.list_names(self.spark, self.root)
            if not name.startswith(("_", "."))
        )
        return [
            (name, table)
            for name in databases
            for table in files.list_names(self.spark, f"{self.root}/{name}")
        ]

    def replace(
        self, df: DataFrame, database: str, table: str, run_date: date | str
    ) -> None:
        """Overwrite only the ``run_date`` partition with ``df``, even if ``df`` is empty. Reruns are idempotent."""
        self.stage(df, database, table, run_date).replace()

    def append(
        self, df: DataFrame, database: str, table: str, run_date: date | str
    ) -> None:
        """Append ``df`` to the ``run_date`` partition."""
        self.stage(df, database, table, run_date).append()

    def stage(
        self,
        df: DataFrame,
        database: str,
        table: str,
        run_date: date | str,
        **options: str,
    ) -> StagedSnapshot:
        """Write ``df`` to a staging folder for the caller to commit. A failed write is cleaned up.

        ``options`` are passed to the Parquet writer.
        """
        folder = self.table_folder(database, table)
        if WRITE_COLUMN in df.columns:
            raise ValueError(
                f"The lake's folders use the column name {WRITE_COLUMN!r}; rename it in {table}"
            )
        if files.exists(self.spark, f"{folder}/{_STREAM_METADATA_FOLDER}"):
            raise ValueError(
                f"A stream writes {database}.{table}, and its readers would not see this snapshot"
            )
        target = VersionedFolder(self.spark, _get_partition_path(folder, run_date))
        staging = files.StagingFolder(self.spark, self.root)
        try:
            df.drop(RUN_DATE).write.options(**options).option(
                SUCCESS_MARKER_OPTION, False
            ).parquet(staging.path)
        except Exception:
            staging.discard()
            raise
        return StagedSnapshot(staging, target, self._replaced_folder(target.folder))

    def snapshot(self, database: str, table: str, run_date: date | str) -> DataFrame:
        """Read the snapshot for ``run_date``."""
        folder, names = self._find(database, table)
        if _STREAM_METADATA_FOLDER in names:
            return self.history(database, table).filter(
                F.col(RUN_DATE) == str(run_date)
            )
        return self._read(
            folder, self._finished_paths(_get_partition_path(folder, run_date))
        )

    def latest(self, database: str, table: str) -> DataFrame:
        """Read the latest committed snapshot, even if empty. Uses a folder listing to avoid scanning older ones."""
        folder, names = self._find(database, table)
        if _STREAM_METADATA_FOLDER in names:
            history_df = self.history(database, table)
            return history_df.filter(
                F.col(RUN_DATE) == history_df.agg(F.max(RUN_DATE)).scalar()
            )
        if not _filter_partition_names(names):
            return self._read_flat(folder)
        return self._read(folder, next(self._newest_first(folder, names), []))

    def history(self, database: str, table: str) -> DataFrame:
        """Read all committed snapshots. Columns missing from a snapshot are filled with nulls."""
        folder, names = self._find(database, table)
        if _STREAM_METADATA_FOLDER in names:
            return _cast_run_date_to_string(self.spark.read.parquet(folder))
        if not _filter_partition_names(names):
            return self._read_flat(folder)
        return self._read(
            folder,
            [path for paths in self._newest_first(folder, names) for path in paths],
        )

    def obsolete(self, database: str, table: str, keep: int | None = None) -> list[str]:
        """List the folders of replaced or abandoned writes and of all but the latest ``keep`` committed snapshots.

        Retained snapshots do not depend on these folders. Deleting them is left to the storage owner.
        """
        if keep is not None and keep < 1:
            raise ValueError("A table's newest snapshot is always kept")
        folder, names = self._find(database, table)
        snapshots = [
            VersionedFolder(self.spark, f"{folder}/{name}")
            for name in _filter_partition_names(names)
        ]
        expired = (
            [snapshot for snapshot in snapshots if snapshot.current()][:-keep]
            if keep
            else []
        )
        archived_partitions = files.list_paths(
            self.spark, self._replaced_folder(folder)
        )
        return [
            *(
                path
                for partition in archived_partitions
                for path in files.list_paths(self.spark, partition)
            ),
            *(
                path
                for snapshot in snapshots
                if snapshot not in expired
                for path in snapshot.obsolete()
            ),
            *(snapshot.folder for snapshot in expired),
        ]

    def _replaced_folder(self, folder: str) -> str:
        return f"{self.root}/{_REPLACED}{folder.removeprefix(self.root)}"

    def _find(self, database: str, table: str) -> tuple[str, list[str]]:
        """Return the table folder and its entry names, falling back to a case-insensitive match on the table name."""
        expected_path = self.table_folder(database, table)
        if names := files.list_names(self.spark, expected_path):
            return expected_path, names
        for name in files.list_names(self.spark, f"{self.root}/{database}"):
            folder = f"{self.root}/{database}/{name}"
            if folder.lower() == expected_path.lower():
                return folder, files.list_names(self.spark, folder)
        raise FileNotFoundError(
            f"The lake has no table {database}.{table}: {expected_path} does not exist"
        )

    def _newest_first(self, folder: str, names: list[str]) -> Iterator[list[str]]:
        """Yield each partition's paths, newest first, skipping partitions that contain only uncommitted writes."""
        for date_folder in (
            f"{folder}/{name}" for name in reversed(_filter_partition_names(names))
        ):
            paths = self._finished_paths(date_folder)
            if paths or not any(
                name.startswith(_IN_PROGRESS_PREFIXES)
                for name in files.list_names(self.spark, date_folder)
            ):
                yield paths

    def _finished_paths(self, date_folder: str) -> list[str]:
        writes = VersionedFolder(self.spark, date_folder).current()
        paths = [write.path for write in writes]
        is_overwritten = bool(writes) and writes[0].kind == FULL
        if not is_overwritten and any(
            map(files.is_data_file, files.list_names(self.spark, date_folder))
        ):
            paths.append(f"{date_folder}/*.parquet")
        return paths

    def _read(self, folder: str, paths: list[str]) -> DataFrame:
        if not paths:
            raise FileNotFoundError(
                f"The snapshot wanted from {folder} has no finished data files"
            )
        # Read external and managed files separately because a single scan cannot mix partition depths.
        external_paths = [path for path in paths if path.endswith(".parquet")]
        managed_paths = [path for path in paths if not path.endswith(".parquet")]
        reader = self.spark.read.options(
            basePath=folder, mergeSchema=len(paths) > 1 or bool(external_paths)
        )
        return _cast_run_date_to_string(
            union_by_name(
                reader.parquet(*group)
                for group in (managed_paths, external_paths)
                if group
            ).drop(WRITE_COLUMN)
        )

    def _read_flat(self, folder: str) -> DataFrame:
        reader = self.spark.read.options(
            mergeSchema=True, recursiveFileLookup=True, pathGlobFilter="*.parquet"
        )
        try:
            return _cast_run_date_to_string(reader.parquet(folder))
        except AnalysisException as error:
            if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
                raise FileNotFoundError(f"No Parquet files under {folder}") from error
            raise


def _get_partition_path(table_folder: str, run_date: date | str) -> str:
    return f"{table_folder}/{RUN_DATE}={date.fromisoformat(str(run_date))}"


def _filter_partition_names(names: list[str]) -> list[str]:
    return [name for name in names if name.startswith(f"{RUN_DATE}=")]


def _cast_run_date_to_string(df: DataFrame) -> DataFrame:
    return df.withColumn(RUN_DATE, column_or_default(df, RUN_DATE).cast("string"))
