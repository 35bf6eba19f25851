"""Tests for scaling primitives and for query plans that rely on Spark's optimizer."""

from __future__ import annotations

import random
import re
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from chattermap.operators.mentions import timestamped_mentions
from chattermap.plans import joins, ordering
from chattermap.plans.adjacency import Flow
from chattermap.plans.checkpoints import checkpoint, fits_broadcast, snapshot
from chattermap.plans.joins import (
    HOT_KEY_ROWS_SETTING,
    SALT,
    HotKeys,
    join_lookup,
    join_many_to_many,
)
from chattermap.queries import posts
from chattermap.sources.datasets import read_posts
from tests.support import assert_rows_equal, frame, get_query_plan, settings

SKEWED_ROWS = (
    [("hot", i % 3) for i in range(30)] + [(None, 0)] * 9 + [("a", 1), ("b", 2)]
)
LOOKUP_ROWS = [("hot", 10), ("hot", 11), ("a", 12), (None, 13), ("z", 14)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, large_scale, how):
    facts = frame(spark, SKEWED_ROWS, "key string, x int")
    lookup = frame(spark, LOOKUP_ROWS, "key string, y int")
    joined = join_lookup(facts, lookup, "key", how)
    plan = get_query_plan(joined, "simple")
    assert re.search(rf"SortMergeJoin \[key#\d+, {SALT}", plan)
    # Only the bounded list of hottest keys is broadcast.
    broadcast_inputs = re.findall(r"BroadcastExchange.*\n\W*(\w+\(limit=\d+)?", plan)
    assert set(broadcast_inputs) == {"TakeOrderedAndProject(limit=1000"}
    assert_rows_equal(joined, facts.join(lookup, "key", how).collect())


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_streamed_lookup_matches_plain_join(spark, large_scale, how):
    facts = frame(spark, SKEWED_ROWS, "key string, x int")
    lookup = frame(spark, LOOKUP_ROWS[1:], "key string, y int")
    joined = join_lookup(facts, lookup, "key", how, streamed=True)
    assert re.search(
        rf"ShuffledHashJoin \[key#\d+, {SALT}.*BuildRight",
        get_query_plan(joined, "simple"),
    )
    assert_rows_equal(joined, facts.join(lookup, "key", how).collect())


def test_streamed_lookup_salts_hot_key_and_matches_keys_in_same_bucket(
    spark, large_scale
):
    facts = spark.range(60_000).selectExpr("IF(id % 2 = 0, 0, id) AS key", "id")
    lookup = spark.range(60_000).selectExpr("int(id) AS key")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined = join_lookup(facts, lookup, "key", streamed=True)
        partition_sizes = [
            size for _, size in joined.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 60_000 / 3


def test_streamed_lookup_scales_partitions_with_key_count(
    spark, large_scale, monkeypatch
):
    monkeypatch.setattr(joins, "_HASHED_BYTES", 4000)
    joined = join_lookup(spark.range(10_000), spark.range(10_000), "id", streamed=True)
    partition_sizes = [
        size for _, size in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 10_000 and max(partition_sizes) < 400


def test_join_with_skew_on_both_sides_matches_plain_join(spark, large_scale):
    left = frame(spark, SKEWED_ROWS, "key string, x int")
    right = frame(spark, LOOKUP_ROWS * 4, "key string, y int")
    joined = join_many_to_many(left, right, ["key"])
    assert_rows_equal(joined, left.join(right, "key").collect())


@pytest.mark.parametrize("sizes", [(3000, 300), (300, 3000)])
def test_hot_key_join_output_is_spread_across_partitions(spark, sizes):
    left, right = (
        spark.range(size, numPartitions=1).selectExpr(
            "string(id DIV 9999) AS key", f"id AS n{size}"
        )
        for size in sizes
    )
    partition_sizes = (
        join_many_to_many(left, right, ["key"]).groupBy(F.spark_partition_id()).count()
    )
    assert partition_sizes.agg(F.max("count")).first()[0] < 900_000 / 2


def test_salting_matches_keys_of_different_integer_types(spark, large_scale):
    facts = frame(spark, [(7, i) for i in range(20)], "key long, x int")
    lookup = frame(spark, [(7,)], "key int")
    assert join_lookup(facts, lookup, "key").count() == 20


@pytest.mark.parametrize(
    "other_column", ["id", "0"], ids=["different rows", "exact copies"]
)
def test_salting_splits_key_with_one_third_of_rows(spark, other_column):
    df = spark.range(90_000, numPartitions=16).selectExpr(
        "IF(id % 3 = 0, -1, id) AS key", other_column
    )
    with settings(spark, {HOT_KEY_ROWS_SETTING: "1000"}):
        hot_keys = HotKeys(df, ["key"])
    max_group_size = (
        hot_keys.split(df)
        .groupBy(hot_keys.join_keys)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_group_size <= 30_000 / 4


def test_salting_splits_all_hot_keys_when_more_than_1000(spark, either_scale):
    df = spark.range(1500 * 40).selectExpr("id % 1500 AS key", "id")
    hot_keys = HotKeys(df, ["key"], limit=20)
    salted = hot_keys.split(df)
    salt_counts = salted.groupBy("key").agg(F.count_distinct(SALT).alias("parts"))
    assert salt_counts.where("parts > 4").count() == 1500
    replicated = hot_keys.replicate(spark.range(2000).toDF("key"))
    assert salted.join(replicated, hot_keys.join_keys).count() == 60_000


def test_broadcasting_depends_on_measured_bytes(spark):
    small, large = (
        snapshot(frame(spark, [("é" * n,)], "name string")) for n in (10, 600)
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1KB"}):
        assert small.is_small and not large.is_small
        assert fits_broadcast(spark, 1024) and not fits_broadcast(spark, 1025)


def test_snapshots_are_reliable_checkpoints(spark):
    lineage = snapshot(spark.range(3)).frame.rdd.toDebugString().decode()
    assert "ReliableCheckpointRDD" in lineage


def test_flow_shuffles_only_state_once_per_step(spark):
    cycle = spark.range(50).selectExpr(
        "id AS src", "(id + 1) % 50 AS dst", "0.5D AS share"
    )
    state = checkpoint(spark.range(50).selectExpr("id AS node", "8D AS score"))
    with Flow(checkpoint(cycle)) as flow:
        final_state = flow.step(flow.step(flow.step(state)))
        plan = get_query_plan(final_state, "simple")
        assert plan.count("InMemoryTableScan") == 3
        # One shuffle populates the cache, one partitions the initial state, and each step adds one.
        assert (
            len(set(re.findall(r"Exchange hashpartitioning\((\w+#\d+)", plan))) == 2 + 3
        )
        assert_rows_equal(final_state, [(node, 1.0) for node in range(50)])


@pytest.mark.parametrize("groups", [["team"], []])
def test_running_totals_across_range_partitions(spark, large_scale, groups):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot"] * 6 + ["a", None]), i, rng.randint(-3, 3))
        for i in range(200)
    ]
    expected = []
    for team in ("hot", "a", None) if groups else ("all",):
        group_rows = [row for row in reversed(rows) if team in (row[0], "all")]
        expected += [
            (*row, total)
            for row, total in zip(group_rows, accumulate(r[2] for r in group_rows))
        ]
    df = frame(spark, rows, "team string, place int, amount int")
    totals = ordering.running_total(
        df, groups, [F.desc("place")], F.col("amount"), "total"
    )
    assert_rows_equal(totals, expected)


def test_explode_positions_generates_all_positions_across_blocks(spark):
    df = frame(
        spark, [("a", 1), ("b", 10_000), ("c", 25_001)], "name string, depth long"
    )
    grouped = ordering.explode_positions(df, "depth").groupBy("name")
    actual = grouped.agg(F.count("*"), F.count_distinct("position"), F.max("position"))
    assert_rows_equal(
        actual, [(name, depth, depth, depth) for name, depth in df.collect()]
    )


def test_top_per_group_applies_partial_limit_before_shuffle(spark):
    df = spark.range(100).selectExpr("id % 2 AS team", "id")
    assert "Partial" in get_query_plan(ordering.top_per_group(df, ["team"], ["id"], 3))


def test_keyword_search_pushes_down_filter_and_avoids_shuffle(spark, tiny_data):
    plan = get_query_plan(posts.keyword_search(spark, tiny_data))
    assert "StringContains(text,going live)" in plan and "Exchange" not in plan
    assert "ReadSchema: struct<id:bigint,text:string>" in plan


def test_regexes_run_once_per_post_after_at_sign_filter(spark, tiny_data):
    plan = get_query_plan(timestamped_mentions(read_posts(spark, tiny_data)))
    assert plan.count("regexp_extract") == 1 and plan.count("RLIKE") == 1
    assert "StringContains(text,@)" in plan and "like_num" not in plan
