"""Mart backup and restore. Each backup is itself a mart, copied by the executors without a shuffle."""

from __future__ import annotations

import re
from datetime import datetime

from pyspark.sql import SparkSession

from starloom.sources import files
from starloom.sources.mart import Mart
from starloom.sources.versions import SUCCESS_MARKER
from starloom.steps import RetryPolicy, run_concurrently

BACKUP_RETRY = RetryPolicy(times=1, never_on=(FileExistsError, FileNotFoundError))

_BACKUP_NAME_PATTERN = re.compile(r"backup_mart_\d{8}_\d{6}")


def create_backup(
    mart: Mart, location: str, timestamp: datetime, retry: RetryPolicy = BACKUP_RETRY
) -> str:
    """Copy every mart table to a backup under ``location``, named after ``timestamp``, and return the backup name.

    A failed attempt cleans up its partial output.
    """
    name = f"backup_mart_{timestamp:%Y%m%d_%H%M%S}"

    def write_backup() -> None:
        staging = files.StagingFolder(mart.spark, location)
        try:
            _copy_tables(mart, Mart(mart.spark, staging.path))
            files.move(mart.spark, staging.path, f"{location}/{name}")
        finally:
            staging.discard()
        files.create_marker(mart.spark, f"{location}/{name}/{SUCCESS_MARKER}")

    retry.run(f"Backup {name}", write_backup)
    return name


def list_completed_backups(spark: SparkSession, location: str) -> list[str]:
    """Return the names of the completed backups under ``location``, oldest first."""
    names = filter(_BACKUP_NAME_PATTERN.fullmatch, files.list_names(spark, location))
    return [
        name
        for name in names
        if files.exists(spark, f"{location}/{name}/{SUCCESS_MARKER}")
    ]


def restore_backup(mart: Mart, location: str, name: str | None = None) -> str:
    """Atomically restore the mart's tables from the named backup (the latest by default) and return its name."""
    candidates = [
        backup_name
        for backup_name in list_completed_backups(mart.spark, location)
        if name in (None, backup_name)
    ]
    if not candidates:
        raise FileNotFoundError(
            f"There is no complete {name or 'backup'} under {location}"
        )
    _copy_tables(Mart(mart.spark, f"{location}/{candidates[-1]}"), mart)
    return candidates[-1]


def _copy_tables(source: Mart, target: Mart) -> None:
    # Open every table before copying any, to isolate the copy from loads that commit while it runs.
    source_tables = [(table, source.read(table)) for table in source.tables()]
    if not source_tables:
        raise FileNotFoundError(f"There is no mart at {source.root}")
    with target.together() as transaction:
        run_concurrently(
            source.spark,
            lambda table_and_df: transaction.overwrite(*table_and_df),
            source_tables,
        )
