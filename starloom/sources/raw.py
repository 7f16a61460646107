"""Raw zone access: unprocessed source tables, each stored as one Parquet dataset."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import midnight
from starloom.sources.catalog import LANDED_TABLES, LOOKUP_LISTS, LOOKUP_TABLE
from starloom.steps import run_concurrently

EXTRACT_DATE = "extract_date"
LANDED_AT = "landed_at"


class RawZone:
    """Reads ``<folder>/<table>.parquet``. With ``as_of``, returns only data that landed by the end of that day."""

    def __init__(
        self, spark: SparkSession, folder: str, as_of: date | None = None
    ) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.as_of = as_of
        self._opened: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        """Read a lookup list or all extracts of a raw table, applying the ``as_of`` cutoff."""
        if name in LOOKUP_LISTS:
            return self.table(LOOKUP_TABLE).filter(F.col("list_name") == name)
        if name not in self._opened:
            self._opened[name] = self._visible(
                self.spark.read.parquet(f"{self.folder}/{name}.parquet")
            )
        return self._opened[name]

    def tables(self, names: Iterable[str] = LANDED_TABLES) -> dict[str, DataFrame]:
        """Read several raw tables concurrently and return them keyed by name."""
        names = list(names)
        return dict(zip(names, run_concurrently(self.spark, self.table, names)))

    def current(self, name: str) -> DataFrame:
        """Return the current state of a source table, using the latest extract if it has an ``extract_date``."""
        raw_df = self.table(name)
        return get_latest_extract(raw_df) if EXTRACT_DATE in raw_df.columns else raw_df

    def _visible(self, raw_df: DataFrame) -> DataFrame:
        if self.as_of and EXTRACT_DATE in raw_df.columns:
            return raw_df.filter(F.col(EXTRACT_DATE) <= self.as_of)
        if self.as_of and LANDED_AT in raw_df.columns:
            return raw_df.filter(
                F.col(LANDED_AT) < midnight(self.as_of + timedelta(days=1))
            )
        return raw_df


def get_latest_extract(extracts: DataFrame) -> DataFrame:
    return extracts.filter(
        F.col(EXTRACT_DATE) == extracts.agg(F.max(EXTRACT_DATE)).scalar()
    )


def list_extract_dates(extracts: DataFrame) -> list[date]:
    """Return the distinct extract dates, oldest first."""
    return sorted(row[0] for row in extracts.select(EXTRACT_DATE).distinct().collect())


def split_extracts(extracts: DataFrame) -> dict[date, DataFrame]:
    """Split a table into one DataFrame per extract date, oldest first."""
    return {
        day: extracts.filter(F.col(EXTRACT_DATE) == day)
        for day in list_extract_dates(extracts)
    }
