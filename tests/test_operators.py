"""Tests that compare generic operators with brute-force results, using the query plans for large datasets."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.operators import changes, hierarchy, ordering
from starloom.operators.components import cluster_by_keys
from starloom.operators.conform import conform_to_schema, column_or_default
from starloom.operators.dedupe import keep_last
from starloom.operators.itemsets import frequent_itemsets
from starloom.operators.joins import lookup_join
from starloom.operators.quantiles import exact_quantiles
from starloom.operators.similarity import edit_distance_join
from tests.comparing import assert_rows, get_executed_plan, to_tuples

pytestmark = pytest.mark.usefixtures("as_if_large")

NAN = float("nan")


def test_conform_resolves_columns_by_mapping_then_name_then_null(frame):
    source_df = frame("id int, price double, extra string", [(1, None, "x")])
    mapping = {
        "key": F.col("id"),
        "price": column_or_default(source_df, "price", 0.99),
        "discount": column_or_default(source_df, "discount", 0.0),
    }
    schema = {
        "key": "string",
        "id": "bigint",
        "price": "double",
        "discount": "double",
        "absent": "date",
    }
    conformed_df = conform_to_schema(source_df, schema, mapping)
    assert conformed_df.dtypes == list(schema.items())
    assert_rows(conformed_df, [("1", 1, None, 0.0, None)])


def test_keep_last_preserves_whole_rows_and_treats_null_as_key(frame):
    df = frame(
        "k int, seq int, v string",
        [(1, 1, "old"), (1, 2, None), (None, 1, "a"), (None, 1, "b")],
    )
    assert_rows(
        keep_last(df.repartition(3), ["k"], ["seq"]), [(1, 2, None), (None, 1, "b")]
    )


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_lookup_join_mitigates_skew_and_matches_plain_join(spark, how, hot_key):
    skewed_df = spark.range(120_000, numPartitions=32).selectExpr(
        f"if(id % 2 = 0, {hot_key}, id % 1000) AS k"
    )
    lookup_df = spark.range(900).selectExpr("id AS k", "-id AS v")
    joined_df = lookup_join(skewed_df, lookup_df, "k", how)
    assert_rows(
        joined_df.groupBy("k", "v").count(),
        to_tuples(
            skewed_df.join(lookup_df, "k", how).groupBy("k", "v").count().toArrow()
        ),
    )
    max_partition_rows = (
        joined_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    )
    assert max_partition_rows < 30_000


def test_lookup_join_respects_broadcast_threshold(spark, configure):
    df = spark.range(10_000)
    lookup_df = spark.range(5_000).withColumn("v", F.lit(1))
    configure("spark.sql.autoBroadcastJoinThreshold", "1kb")
    assert "Broadcast" not in get_executed_plan(lookup_join(df, lookup_df, "id"))
    configure("spark.sql.autoBroadcastJoinThreshold", "1mb")
    assert "BroadcastHashJoin" in get_executed_plan(lookup_join(df, lookup_df, "id"))


def test_lookup_join_renames_conflicting_columns(frame):
    tracks_df = frame("k int, name string", [(1, "track"), (2, "other")])
    genres_df = frame("k int, name string", [(1, "genre")])
    joined_df = lookup_join(tracks_df, genres_df, "k", suffix="_genre")
    assert joined_df.columns == ["k", "name", "name_genre"]
    assert_rows(joined_df, [(1, "track", "genre"), (2, "other", None)])


def test_row_numbers_are_consecutive_across_partitions_and_duplicates(frame):
    values = [None, *random.Random(1).choices(range(300), k=500), *[150] * 250]
    numbered_df = ordering.with_row_number(
        frame("v int", [(v,) for v in values]).repartition(5), "n", ["v"], start=10001
    )
    assert_rows(numbered_df, zip([None, *sorted(values[1:])], itertools.count(10001)))
    assert "SinglePartition" not in get_executed_plan(numbered_df)


def test_row_numbers_are_stable_after_shuffle_output_loss(spark):
    numbered_df = ordering.with_row_number(
        spark.range(5000).withColumn("tie", F.col("id") % 7), "n", ["tie"]
    )
    initial_rows = to_tuples(numbered_df.toArrow())
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_rows(numbered_df.select("*"), initial_rows)


def test_sort_distributes_skewed_key_across_partitions(spark):
    skewed_df = spark.range(40_000, numPartitions=16).selectExpr(
        "if(id % 2 = 0, 7, id) AS v"
    )
    partition_sizes_df = (
        ordering.range_partition_and_sort(skewed_df, ["v"])
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert partition_sizes_df.agg(F.max("count")).first()[0] < 10_000


def test_running_totals_match_brute_force(frame):
    rows = [("hot" if n % 3 else f"g{n % 7}", n, n % 11 - 2) for n in range(400)]
    totals_df = ordering.with_running_totals(
        frame("g string, n int, x int", rows), [F.desc("n")], ["x"], ["g"]
    )
    expected = [
        (
            g,
            n,
            x,
            sum(y for h, m, y in rows if h == g and m > n),
            sum(y for h, _, y in rows if h == g),
        )
        for g, n, x in rows
    ]
    assert_rows(totals_df.select("g", "n", "x", "x_before", "x_total"), expected)


def test_tied_scores_have_same_count_below(frame):
    rows = [(n % 2, float(1 if n % 3 else n % 17)) for n in range(200)]
    scores = {"below": F.col("x"), "above": ordering.descending_score("x")}
    ranked_df = ordering.with_counts_below(
        frame("g int, x double", rows), ["g"], scores
    )
    group_values = {g: [x for h, x in rows if h == g] for g in (0, 1)}
    expected = [
        (
            g,
            x,
            sum(y < x for y in group_values[g]),
            sum(y > x for y in group_values[g]),
            100,
        )
        for g, x in rows
    ]
    assert_rows(ranked_df.select("g", "x", "below", "above", "group_size"), expected)


def test_first_rows_per_group_applies_limit_before_shuffle(spark):
    top_rows_df = ordering.first_rows_per_group(
        spark.range(100).withColumn("g", F.col("id") % 2), ["g"], [F.desc("id")], 2, "n"
    )
    assert "Partial" in next(
        line
        for line in reversed(get_executed_plan(top_rows_df).splitlines())
        if "WindowGroupLimit" in line
    )
    assert_rows(top_rows_df, [(98, 0, 1), (96, 0, 2), (99, 1, 1), (97, 1, 2)])


def test_quantiles_are_exact_across_distributions(frame):
    rng = random.Random(2)
    groups = {
        "single": [3.5],
        "constant": [0.1] * 50,
        "dense ids": [1e15 + n for n in range(1001)],
        "around zero": [rng.gauss(0, 1e-200) for _ in range(200)] + [0.0, -0.0],
        "heavy tails": [
            rng.choice([-1, 1]) * 10 ** rng.uniform(-30, 300) for _ in range(300)
        ],
        "adjacent doubles": [1.0, math.nextafter(1.0, 2)] * 8,
        "with infinities": [-math.inf, math.inf, *map(float, range(300))],
    }
    rows = [
        (name, x) for name, values in groups.items() for x in (*values, None, NAN)
    ] + [("no values", None)]
    quantiles_df = exact_quantiles(
        frame("g string, x double", rows),
        ["g"],
        "x",
        {"q1": 0.25, "median": 0.5, "p99": 0.99},
    )
    quantiles_by_group = {
        name: quantiles for name, *quantiles in quantiles_df.collect()
    }
    assert quantiles_by_group.keys() == groups.keys()
    for name, values in groups.items():
        assert quantiles_by_group[name] == pytest.approx(
            np.quantile(values, [0.25, 0.5, 0.99]).tolist(), rel=1e-13, abs=0
        ), name


def test_cluster_by_keys_links_records_transitively(frame):
    ids = random.Random(3).sample(range(1000), 120)
    chained_rows = [
        (record_id, f"p{n // 2}", f"e{(n + 1) // 2}")
        for n, record_id in enumerate(ids[:70])
    ]
    shared_key_rows = [(record_id, "shared", None) for record_id in ids[70:117]]
    # Equal values in different key columns must not link records.
    isolated_rows = [
        (ids[117], None, None),
        (ids[118], None, None),
        (ids[119], "e3", "p3"),
    ]
    clusters_df = cluster_by_keys(
        frame(
            "id int, phone string, email string",
            chained_rows + shared_key_rows + isolated_rows,
        ),
        "id",
        ["phone", "email"],
    )
    groups = [ids[:70], ids[70:117], *([record_id] for record_id in ids[117:])]
    assert_rows(
        clusters_df,
        [
            (record_id, min(group), len(group))
            for group in groups
            for record_id in group
        ],
    )


def _generate_manager_map() -> dict[int, int | None]:
    rng = random.Random(4)
    deep_chain = {0: None} | {n: n - 1 for n in range(1, 40)}
    cycle_with_tail = {40: 46} | {n: n - 1 for n in range(41, 70)}
    return (
        deep_chain
        | cycle_with_tail
        | {70: 70, 71: 999}
        | {n: rng.randrange(n) for n in range(72, 160)}
    )


def _get_manager_chain(managers: dict[int, int | None], node: int) -> list[int]:
    chain = [node]
    while managers[chain[-1]] in managers and managers[chain[-1]] not in chain:
        chain.append(managers[chain[-1]])
    return chain


def test_flatten_classifies_rooted_broken_and_circular_chains(frame):
    managers, expected = _generate_manager_map(), []
    for node in managers:
        chain = _get_manager_chain(managers, node)
        if managers[chain[-1]] in chain:
            expected.append((node, "circular", None, None))
        else:
            expected.append(
                (
                    node,
                    "rooted" if managers[chain[-1]] is None else "broken",
                    chain[-1],
                    len(chain) - 1,
                )
            )
    assert_rows(
        hierarchy.flatten(
            frame("id int, manager int", managers.items()), "id", "manager"
        ),
        expected,
    )


def test_roll_up_counts_each_node_once_despite_cycles(frame):
    managers = _generate_manager_map()
    nodes_df = frame(
        "id int, manager int, x bigint",
        [(node, manager, node * node) for node, manager in managers.items()],
    )
    expected = [
        (
            node,
            node * node,
            sum(n * n for n in managers if node in _get_manager_chain(managers, n)),
        )
        for node in managers
    ]
    assert_rows(hierarchy.roll_up(nodes_df, "id", "manager", ["x"]), expected)


def _edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, start=1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize(("max_edits", "crowded_from"), [(1, 1000), (2, 1000), (2, 10)])
def test_edit_distance_join_finds_all_matching_pairs(frame, max_edits, crowded_from):
    rng = random.Random(5)
    long_text = "".join(rng.choices("abc", k=300))

    def generate_rows(*extra_texts: str) -> list[tuple]:
        texts = [
            "".join(rng.choices("ab𝒜é", k=rng.randrange(9))) for _ in range(120)
        ] + list(extra_texts)
        return [(n, n % 2 if n < 120 else 0, text) for n, text in enumerate(texts)]

    medium_texts = [long_text[:length] for length in range(37, 45)]
    left_rows = generate_rows(long_text, *medium_texts)
    right_rows = generate_rows(
        "x" + long_text[:-1], long_text[:-3] + "xyz", *medium_texts
    )
    pairs_df = edit_distance_join(
        frame(
            "l int, block int, name string",
            [*left_rows, (900, None, "ab"), (901, 0, None)],
        ),
        frame(
            "r int, block int, name string",
            [*right_rows, (900, None, "ab"), (901, 0, None)],
        ),
        ["block"],
        "name",
        max_edits,
        crowded_from,
    )
    candidate_pairs = [
        (i, j, _edit_distance(a, b))
        for i, left_block, a in left_rows
        for j, right_block, b in right_rows
        if left_block == right_block
    ]
    assert_rows(
        pairs_df.select("l", "r", "distance"),
        [pair for pair in candidate_pairs if pair[2] <= max_edits],
    )


@pytest.mark.parametrize("tile_width", [3, 512])
def test_itemset_counts_are_independent_of_tile_width(frame, tile_width):
    rng = random.Random(6)
    baskets = [
        sorted(rng.sample(range(24), size))
        for size in [24, 20, 15, 12, 9, 7, *rng.choices(range(1, 6), k=50)]
    ]
    rows = [(n, item) for n, basket in enumerate(baskets) for item in basket]
    itemsets_by_size = frequent_itemsets(
        frame("b int, i int", [*rows, *rows[:30], (None, 1), (99, None)]),
        "b",
        "i",
        4,
        4,
        tile_width,
    )
    for size, itemsets_df in itemsets_by_size.items():
        counts = Counter(
            items
            for basket in baskets
            for items in itertools.combinations(basket, size)
        )
        assert_rows(
            itemsets_df,
            [(*items, count) for items, count in counts.items() if count >= 4],
        )


DAYS = [date(2024, month, 1) for month in (1, 2, 3, 4)]


@pytest.fixture
def extracts(frame):
    """Return four monthly snapshots.

    Key 1 is updated and reverted. Key 2 is deleted, reinserted unchanged and deleted again.
    Key 3 first appears in the third snapshot, with a null value.
    """
    history_by_key = {
        1: ["a", "b", "a", "a"],
        2: ["x", ..., "x", ...],
        3: [..., ..., None, None],
    }
    rows = [
        (key, value, day)
        for key, history in history_by_key.items()
        for value, day in zip(history, DAYS)
        if value is not ...
    ]
    return frame("k int, v string, day date", rows)


def test_diff_reports_reappearing_keys_as_inserted(extracts):
    expected = [
        (1, DAYS[1], "updated", "v"),
        (1, DAYS[2], "updated", "v"),
        (3, DAYS[2], "inserted", None),
    ]
    expected += [
        (2, DAYS[1], "deleted", None),
        (2, DAYS[2], "inserted", None),
        (2, DAYS[3], "deleted", None),
    ]
    assert_rows(changes.diff_extracts(extracts, ["k"], "day"), expected)


def test_scd2_history_reproduces_every_extract(extracts):
    versions = changes.build_scd2_history(extracts, ["k"], ["v"], "day").collect()
    assert len(versions) == 6
    reconstructed_rows = [
        (v.k, v.v, day)
        for day in DAYS
        for v in versions
        if v.valid_from <= day < (v.valid_to or date.max)
    ]
    assert_rows(extracts, reconstructed_rows)


def test_as_of_join_returns_each_event_once(frame, extracts):
    cases = [
        (1, date(2020, 1, 1), "a", DAYS[0]),
        (1, DAYS[1], "b", DAYS[1]),
        (2, date(2024, 2, 15), "x", DAYS[0]),
        (2, date(2030, 1, 1), "x", DAYS[2]),
        (1, None, None, None),
        (9, DAYS[1], None, None),
        (None, DAYS[1], None, None),
    ]
    events_df = frame("k int, at date", [case[:2] for case in cases])
    assert_rows(
        changes.as_of_join(events_df, extracts, ["k"], F.col("at"), "day"), cases
    )
