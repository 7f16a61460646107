"""Tests that loads shuffle and write each row only a few times, regardless of the mart's existing data."""

from __future__ import annotations

import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from starloom.operators.dedupe import keep_last
from starloom.operators.joins import lookup_join
from starloom.operators.ranges import range_partitioned_join
from starloom.plans.backup import create_backup, restore_backup
from starloom.plans.incremental import IncrementalFact, Load, store_headers
from starloom.plans.queries import mart_upsert
from starloom.plans.schema import FACT_ORDERS, LIVE_FACT_ORDERS
from starloom.plans.staging_queries import sales_key_collisions
from starloom.plans.star import NumberedStarSchema
from starloom.sources.mart import MartTable
from starloom.sources.raw import RawZone
from starloom.streaming.deliveries import run_available_now, read_delivery_stream
from starloom.streaming.ingest import upsert_food_fact
from starloom.streaming.order_matching import match_lines, read_matched_lines
from tests.comparing import assert_rows, list_input_files, get_executed_plan, to_tuples
from tests.costs import capture_spark_metrics

ORDERS, LINES = 1_000, 60_000
ITEMS_TABLE = MartTable(
    "items", {"id": "bigint", "label": "string"}, key=("id",), partition="id DIV 100000"
)


@pytest.fixture(autouse=True)
def small_broadcasts(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "2kb")


@pytest.fixture(scope="module")
def sales_dir(raw_zone):
    """Create a raw zone of synthetic food orders spanning two ID ranges, with 60 distinct products per order."""
    ingest_metadata = {"landed_at": datetime(2024, 1, 1)}
    orders = [{"order_id": n * 2_000, **ingest_metadata} for n in range(ORDERS)]
    lines = [
        {**orders[n % ORDERS], "line_id": n, "product_id": n // ORDERS, "quantity": 1}
        for n in range(LINES)
    ]
    return raw_zone(food_orders=orders, food_order_details=lines)


def with_modified_lines(read_table):
    """Wrap ``read_table`` to drop order line 0, change the quantity of line 1 and change the product of line 2."""
    updates = {
        "quantity": F.expr("if(line_id = 1, 9, 1)"),
        "product_id": F.expr("if(line_id = 2, 99, product_id)"),
    }
    lines_df = (
        read_table("food_order_details").filter("line_id > 0").withColumns(updates)
    )
    return lambda name: lines_df if name == "food_order_details" else read_table(name)


def items(spark, num_rows):
    return spark.range(num_rows, numPartitions=1).selectExpr(
        "id", "md5(string(id)) AS label"
    )


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize(
    "key",
    ["nullif(id DIV 4 - 500, 3)", "if(id % 4 > 0, 7, id)", "if(id % 4 > 0, NULL, id)"],
)
def test_range_partitioned_join_matches_standard_join_without_skew(
    spark, configure, as_if_large, how, key
):
    configure("spark.sql.files.maxPartitionBytes", "1mb")
    df = spark.range(160_000, numPartitions=16).selectExpr(f"{key} AS k", "id")
    lookup_df = spark.range(-400, 150_000).selectExpr("id AS k", "-id AS v")
    joined_df = range_partitioned_join(
        df, lookup_df.union(lookup_df.limit(50)), "k", how, reduce_lookup=keep_last
    )
    aggregates = F.count("*"), F.sum(F.hash("k", "id", "v"))
    _, partition_sizes, checksums = zip(
        *to_tuples(joined_df.groupBy(F.spark_partition_id()).agg(*aggregates).toArrow())
    )
    assert_rows(
        df.join(lookup_df, "k", how).agg(*aggregates),
        [(sum(partition_sizes), sum(checksums))],
    )
    assert max(partition_sizes) < 60_000


def test_incremental_load_shuffles_lines_once_per_table(spark, sales_dir, mart):
    loader = IncrementalFact(mart)
    with capture_spark_metrics(spark) as metrics:
        loader.run(RawZone(spark, sales_dir).current, [Load("all", None)])
    assert loader.fact().count() == loader.entered_lines().count() == LINES
    assert (
        LINES < metrics["shuffled"] < 2.2 * LINES and metrics["written"] < 2.2 * LINES
    )


def test_upsert_appends_new_keys_and_updates_without_shuffling_large_partition(
    spark, mart, frame
):
    mart.upsert(ITEMS_TABLE, items(spark, 60_000))
    files_before = list_input_files(mart.read(ITEMS_TABLE))
    mart.upsert(
        ITEMS_TABLE, frame(ITEMS_TABLE.ddl, [(70_000, "new"), (100_000, "new")])
    )
    assert set(files_before) < set(list_input_files(mart.read(ITEMS_TABLE)))
    with capture_spark_metrics(spark) as metrics:
        mart.upsert(
            ITEMS_TABLE, frame(ITEMS_TABLE.ddl, [(5, "changed"), (70_000, "changed")])
        )
    assert 0 < metrics["shuffled"] < 20_000 and mart.read(ITEMS_TABLE).count() == 60_002
    assert_rows(
        mart.read(ITEMS_TABLE).filter("length(label) < 32"),
        [(5, "changed"), (70_000, "changed"), (100_000, "new")],
    )
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


@pytest.mark.parametrize("key", ["id % 1000", "if(id % 2 = 0, 7, id % 1000)"])
def test_hash_lookup_join_avoids_sort(spark, key):
    df = spark.range(LINES).selectExpr(f"{key} AS k")
    lookup_df = spark.range(1000).selectExpr("id AS k", "-id AS v")
    joined_df = lookup_join(df, lookup_df, "k", hashed=True)
    assert (
        "Sort" not in get_executed_plan(joined_df)
        and joined_df.filter("v = -k").count() == LINES
    )


def test_replayed_batch_is_shuffled_once_per_upsert(spark, sales_dir, configure):
    configure("spark.sql.shuffle.partitions", 20)
    with capture_spark_metrics(spark) as metrics:
        fact_df = mart_upsert(spark, sales_dir)
    assert fact_df.count() == LINES and 2 * LINES < metrics["shuffled"] < 3 * LINES


def test_streaming_upsert_shuffles_rows_once(
    spark, sales_dir, mart, tmp_path, configure
):
    configure("spark.sql.shuffle.partitions", 20)
    raw = RawZone(spark, sales_dir)
    table = "food_order_details"
    store_headers(mart, raw.table("food_orders"))
    raw.table(table).write.parquet(f"{tmp_path}/inbox/{table}")
    with capture_spark_metrics(spark) as metrics:
        run_available_now(
            upsert_food_fact(
                read_delivery_stream(spark, f"{tmp_path}/inbox", table), mart
            ),
            f"{tmp_path}/checkpoint",
        )
    assert (
        mart.read(LIVE_FACT_ORDERS).count() == LINES
        and LINES < metrics["shuffled"] < 1.2 * LINES
    )


def test_key_collision_count_scales_partitions_with_input_size(
    spark, sales_dir, configure
):
    configure("spark.sql.shuffle.partitions", 2)
    configure("spark.sql.files.maxPartitionBytes", "1mb")
    counts_df = sales_key_collisions(spark, sales_dir)
    assert re.findall(
        r"Exchange hashpartitioning\(sales_key.*?(\d+)\)", get_executed_plan(counts_df)
    ) == ["3"]
    assert_rows(counts_df, [(LINES, LINES, 0)])


def test_streamed_lines_are_counted_and_matched_in_one_shuffle(
    spark, sales_dir, mart, tmp_path
):
    tables = RawZone(spark, sales_dir).tables(["food_order_details", "food_orders"])
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/inbox/{name}")
    with capture_spark_metrics(spark) as metrics:
        streams = (
            read_delivery_stream(spark, f"{tmp_path}/inbox", name) for name in tables
        )
        run_available_now(match_lines(*streams, mart), f"{tmp_path}/checkpoint")
    assert read_matched_lines(mart).filter("matched").count() == LINES
    # The upsert accounts for the second shuffle.
    assert (
        LINES < metrics["shuffled"] < 2.2 * LINES and metrics["written"] < 1.2 * LINES
    )


def test_rebuild_scales_sort_partitions_with_input_size(spark, sales_dir, configure):
    configure("spark.sql.shuffle.partitions", 2)
    configure("spark.sql.files.maxPartitionBytes", "1mb")
    fact_df = NumberedStarSchema(spark, RawZone(spark, sales_dir).current).order_lines()
    rows = to_tuples(
        fact_df.select("sales_key", "line_id", F.spark_partition_id()).toArrow()
    )
    assert [row[:2] for row in rows] == [
        (NumberedStarSchema.FIRST_SALES_KEY + n, n) for n in range(LINES)
    ]
    assert len({row[2] for row in rows}) == 3


def test_backup_and_restore_copy_rows_without_sorting(spark, mart, tmp_path):
    mart.insert(ITEMS_TABLE, items(spark, 100).withColumn("id", F.col("id") * 5_000))
    with capture_spark_metrics(spark) as metrics:
        create_backup(mart, f"{tmp_path}/backups", datetime(2024, 1, 1))
        restore_backup(mart, f"{tmp_path}/backups")
    assert (metrics["written"], metrics["shuffled"], metrics["memory"]) == (200, 0, 0)


def test_upsert_into_new_partitions_writes_once_without_shuffle(spark, mart):
    mart.upsert(ITEMS_TABLE, items(spark, 1_000))
    with capture_spark_metrics(spark) as metrics:
        mart.upsert(
            ITEMS_TABLE,
            items(spark, 1_000).withColumn("id", F.col("id") + 100_000),
            unique=True,
        )
    assert (
        metrics["written"],
        metrics["shuffled"],
        mart.read(ITEMS_TABLE).count(),
    ) == (1_000, 0, 2_000)
