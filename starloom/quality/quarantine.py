"""Quarantine rows that fail validation, recording every failure reason."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.columns import column
from starloom.operators.joins import lookup_join
from starloom.quality.chain import build_checks
from starloom.quality.rules import ColumnRules
from starloom.sources.versions import VersionedFolder

ACCEPTED, QUARANTINED = "accepted", "quarantined"


class QuarantineResult(NamedTuple):
    accepted: DataFrame
    quarantined: DataFrame


def with_failure_reasons(
    df: DataFrame, rules: ColumnRules, parents: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Add a comma-separated ``reasons`` column listing each row's failures, or null if there are none.

    Failed validators (``<column>:<validator>``) come first, followed by orphaned foreign keys (``<column>:orphan``).
    ``parents`` maps each foreign key column to a single-column DataFrame of distinct parent keys.
    """
    validations = [check for check in build_checks(df, rules) if check.validates]
    reasons = [
        F.when(check.failed, f"{check.column_name}:{check.rule.name}")
        for check in validations
    ]
    joined_df = df
    for position, (foreign_key, parent_keys) in enumerate((parents or {}).items()):
        match_flag = f"_found_{position}"
        joined_df = lookup_join(
            joined_df,
            parent_keys.toDF(foreign_key).withColumn(match_flag, F.lit(True)),
            foreign_key,
            keys_like=df,
        )
        reasons.append(
            F.when(
                column(foreign_key).isNotNull() & F.isnull(match_flag),
                f"{foreign_key}:orphan",
            )
        )
    return joined_df.select(
        *map(column, df.columns),
        F.nullif(F.concat_ws(",", *reasons), F.lit("")).alias("reasons"),
    )


def quarantine(
    df: DataFrame,
    rules: ColumnRules,
    output_dir: str,
    parents: Mapping[str, DataFrame] | None = None,
) -> QuarantineResult:
    """Write the rows, unchanged, to an accepted and a quarantined table, and read both back.

    The two tables are partitions of a single write, so the input is scanned once and a job failure cannot leave a row
    in both or in neither.
    """
    outcome = F.when(F.isnull("reasons"), ACCEPTED).otherwise(QUARANTINED)
    labeled_df = with_failure_reasons(df, rules, parents).withColumn("outcome", outcome)
    target = VersionedFolder(df.sparkSession, output_dir)
    target.write(labeled_df, partition_by=["outcome"])
    stored_df = target.read(labeled_df.schema)
    return QuarantineResult(
        accepted=stored_df.filter(F.col("outcome") == ACCEPTED).drop(
            "outcome", "reasons"
        ),
        quarantined=stored_df.filter(F.col("outcome") == QUARANTINED).drop("outcome"),
    )
