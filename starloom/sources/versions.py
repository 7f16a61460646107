"""Versioned writes to a Parquet dataset that leave files in use by readers untouched.

Overwriting in place loses the old rows if the job fails, and breaks any query reading them. Instead, each write goes
to a new numbered subdirectory and is committed only once Spark has written its ``_SUCCESS`` marker::

    write=000001-full/    superseded by the next full write
    write=000002-full/    current snapshot
    write=000003-add/     rows appended to that snapshot
    write=000004-full/    no marker: in progress or failed

Only one writer at a time is supported. Nothing is deleted; ``obsolete`` lists what a retention job may remove.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starloom.sources import files

WRITE_COLUMN = "write"

# Write modes: FULL replaces the existing rows and ADD appends to them.
FULL, ADD = "full", "add"

SUCCESS_MARKER = "_SUCCESS"
SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

_WRITE_NAME_PATTERN = re.compile(rf"{WRITE_COLUMN}=(\d+)-({FULL}|{ADD})")


@dataclass(frozen=True, order=True)
class WriteVersion:
    number: int
    kind: str
    path: str


@dataclass(frozen=True)
class VersionedFolder:
    spark: SparkSession
    folder: str

    def write(
        self, df: DataFrame, kind: str = FULL, partition_by: Sequence[str] = ()
    ) -> None:
        df.write.option(SUCCESS_MARKER_OPTION, True).partitionBy(*partition_by).parquet(
            self._next_path(kind)
        )

    def adopt(self, uncommitted_dir: str, kind: str) -> None:
        """Commit a Parquet directory as the next version. The marker is written last, as moves may not be atomic."""
        path = self._next_path(kind)
        files.move(self.spark, uncommitted_dir, path)
        files.create_marker(self.spark, f"{path}/{SUCCESS_MARKER}")

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read all rows of the current versions. Passing ``schema`` avoids a schema inference job."""
        paths = [version.path for version in self.current()]
        if not paths:
            raise FileNotFoundError(f"No finished write under {self.folder}")
        return (self.spark.read.schema(schema) if schema else self.spark.read).parquet(
            *paths
        )

    def current(self) -> list[WriteVersion]:
        """Return the latest committed full write and the appends committed after it, oldest first."""
        active = []
        for version in reversed(self._started()):
            if files.exists(self.spark, f"{version.path}/{SUCCESS_MARKER}"):
                active.append(version)
                if version.kind == FULL:
                    break
        return active[::-1]

    def obsolete(self) -> list[str]:
        """Return the directories that no new reader will use, excluding writes that may still be in progress."""
        active = self.current()
        return [
            version.path
            for version in self._started()
            if active and version < active[-1] and version not in active
        ]

    def _next_path(self, kind: str) -> str:
        next_number = (
            max((version.number for version in self._started()), default=0) + 1
        )
        return f"{self.folder}/{WRITE_COLUMN}={next_number:06d}-{kind}"

    def _started(self) -> list[WriteVersion]:
        matches = filter(
            None,
            map(
                _WRITE_NAME_PATTERN.fullmatch, files.list_names(self.spark, self.folder)
            ),
        )
        return sorted(
            WriteVersion(int(match[1]), match[2], f"{self.folder}/{match[0]}")
            for match in matches
        )
