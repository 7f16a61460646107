"""Tests for loading and labelling a new source's sales when lookup tables are too large to broadcast."""

from __future__ import annotations

import re
from dataclasses import replace
from datetime import date

import pytest

from starloom.operators import joins
from starloom.operators.conform import conform_to_schema
from starloom.plans.queries import labelled_sales
from starloom.plans.schema import FACT_ORDERS, STAR_TABLES
from tests.comparing import assert_rows, get_executed_plan

ORDERS, LINES = 10_000, 30_000

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_labelled_sales_joins_only_required_dimensions(spark, mart):
    for table in STAR_TABLES:
        source_df = spark.range(1).selectExpr(
            *(f"id AS {name}" for name in table.key), "'Tea' AS product_name"
        )
        mart.insert(table, conform_to_schema(source_df, table.columns))
    sales_df = labelled_sales(mart, ["source_order_id", "product_name"])
    assert not re.search(
        "sales_key|customer_id|employee_id|date_key", get_executed_plan(sales_df)
    )
    assert_rows(sales_df, [("0", "Tea")])


@pytest.mark.parametrize("key", ["id % 1000", "if(id % 2 = 0, 7, id % 1000)"])
def test_large_hash_join_adds_partitions_instead_of_sorting(spark, monkeypatch, key):
    monkeypatch.setattr(joins, "_HASHED_BYTES_PER_TASK", 1_000)
    df = spark.range(LINES).selectExpr(f"{key} AS k")
    lookup_df = spark.range(1000).selectExpr("id AS k", "-id AS v")
    joined_df = joins.lookup_join(df, lookup_df, "k", hashed=True)
    assert (
        "Sort" not in get_executed_plan(joined_df)
        and joined_df.filter("v = -k").count() == LINES
    )
    assert joined_df.rdd.getNumPartitions() > int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
