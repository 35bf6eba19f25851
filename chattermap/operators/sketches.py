"""Approximate aggregations using bounded-size sketches that are merged before any shuffle."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattermap.functions.rows import aggregate
from chattermap.functions.times import weekday_prefix
from chattermap.operators.mentions import filter_links, mention_posts
from chattermap.operators.numbering import assign_vertex_ids
from chattermap.plans.adjacency import Adjacency
from chattermap.plans.checkpoints import checkpoint, snapshot

# HyperLogLog precision, as log2 of the register count; standard error is 1.04 / sqrt(registers).
AUDIENCE_PRECISION = 13
REACH_PRECISION = 9
_MERGE_GROUPS = 256


def audience_sketches(posts: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` (a few KB) of the authors who mention each target ``node``."""
    mentions = mention_posts(posts).selectExpr("dst AS node", "src").dropna()
    # Hash first: the sketch skips empty strings, but the empty string is a valid author.
    sketch = F.hll_sketch_agg(F.xxhash64("src"), AUDIENCE_PRECISION)
    return mentions.groupBy("node").agg(sketch.alias("sketch"))


def merge_sketches(sketches: DataFrame) -> DataFrame:
    """Union the sketches for each ``node`` into a single ``sketch``."""
    return sketches.groupBy("node").agg(F.hll_union_agg("sketch").alias("sketch"))


def estimate_in_degrees(sketches: DataFrame) -> DataFrame:
    """Estimate each target's distinct author count. Expects one audience sketch per target."""
    return sketches.select("node", F.hll_sketch_estimate("sketch").alias("in_degree"))


def approx_like_quantiles(posts: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Return the post count and approximate p50, p90 and p99 of likes per weekday.

    The weekday is taken as written in ``create_time``. Posts without a like count are excluded.
    """
    quantiles = F.percentile_approx(
        "like_num", [0.5, 0.9, 0.99], math.ceil(1 / rank_error)
    )
    return (
        posts.dropna(subset="like_num")
        .groupBy(weekday_prefix("create_time").alias("day"))
        .agg(F.count("*").alias("n_posts"), quantiles.alias("q"))
        .selectExpr("day", "n_posts", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99")
    )


def approx_heavy_targets(
    posts: DataFrame, share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Return all targets with at least ``share`` of the mentions, and none below ``share - error``.

    Each task builds one frequent-items sketch, whose frequency error is under ``error / 2``. The
    sketches are merged in two stages, so that no task has to read all of them.
    """
    if not 0 < error < share:
        raise ValueError("the error must be positive and smaller than the share")
    max_tracked = math.ceil(8 / error)
    max_results = math.ceil(1 / (share - error / 2))
    partial = aggregate(
        mention_posts(posts).dropna(subset="dst"),
        [F.pmod(F.spark_partition_id(), _MERGE_GROUPS)],
        sketch=f"approx_top_k_accumulate(dst, {max_tracked})",
        total="count(*)",
    )
    # Spark cannot combine zero sketches; grouping by a constant key avoids that on empty input.
    combine_expr = f"approx_top_k_combine(sketch, {max_tracked})"
    merged = aggregate(partial, [F.lit("all")], sketch=combine_expr, total="sum(total)")
    top_k_expr = f"inline(approx_top_k_estimate(sketch, {2 * max_results})) AS (target, mentions)"
    is_heavy_hitter = F.col("mentions") >= F.col("total") * (share - error / 2)
    return merged.selectExpr(top_k_expr, "total").where(is_heavy_hitter).drop("total")


def approx_reach(
    edges: DataFrame, hops: int = 5, precision: int = REACH_PRECISION
) -> DataFrame:
    """Estimate the number of vertices within ``hops`` of each vertex, including itself.

    Each vertex keeps a HyperLogLog sketch of its reachable set and merges its successors' sketches
    once per hop (Boldi et al., 2011), so reachable pairs are never materialized.
    """
    graph = assign_vertex_ids(edges.select("src", "dst").dropna())
    reversed_edges = checkpoint(
        graph.loops().union(filter_links(graph.edges).select("dst", "src"))
    )
    first_hop = (reversed_edges if hops else graph.loops()).groupBy(
        F.col("dst").alias("node")
    )
    sketches = snapshot(
        first_hop.agg(F.hll_sketch_agg("src", precision).alias("sketch"))
    )
    with Adjacency(reversed_edges) as adjacency:
        for _ in range(1, hops):
            neighbor_sketches = adjacency.follow(sketches).selectExpr(
                "dst AS node", "sketch"
            )
            sketches = snapshot(merge_sketches(neighbor_sketches))
    reach = F.hll_sketch_estimate("sketch").alias("reach")
    return graph.with_names(sketches.frame.select("node", reach))
