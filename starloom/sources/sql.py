"""Ad hoc SQL across source systems."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.columns import quote_identifier


def qualify_table_names(
    sources: Mapping[str, Mapping[str, DataFrame]],
) -> dict[str, DataFrame]:
    """Return all source tables keyed by ``<alias>_<table>``, with spaces replaced by underscores."""
    return {
        f"{alias}_{name}".replace(" ", "_"): df
        for alias, tables in sources.items()
        for name, df in tables.items()
    }


def query_sources(
    spark: SparkSession, sources: Mapping[str, Mapping[str, DataFrame]], query: str
) -> DataFrame:
    """Run a Spark SQL query against the source tables, referenced by their qualified names."""
    return query_tables(spark, qualify_table_names(sources), query)


def query_tables(
    spark: SparkSession, dfs_by_name: Mapping[str, DataFrame], query: str
) -> DataFrame:
    """Run a Spark SQL query against named DataFrames.

    Each DataFrame is exposed as a common table expression (CTE), so the session's views are unaffected.
    """
    ctes = ", ".join(
        f"{quote_identifier(name)} AS (SELECT * FROM {{table_{n}}})"
        for n, name in enumerate(dfs_by_name)
    )
    escaped_query = (
        query.strip().removesuffix(";").replace("{", "{{").replace("}", "}}")
    )
    dfs_by_placeholder = {f"table_{n}": df for n, df in enumerate(dfs_by_name.values())}
    return spark.sql(f"WITH {ctes} (\n{escaped_query}\n)", **dfs_by_placeholder)
