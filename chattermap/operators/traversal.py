"""Breadth-first searches. Edges with a null endpoint are ignored; duplicates have no effect.

The edges are read once per hop, so they should be a stored table or a checkpoint.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chattermap.functions.rows import aggregate, union_all
from chattermap.functions.times import utc_timestamp
from chattermap.operators.mentions import (
    distinct_links,
    filter_links,
    timestamped_mentions,
)
from chattermap.plans.adjacency import Adjacency
from chattermap.plans.checkpoints import Snapshot, checkpoint, snapshot
from chattermap.plans.joins import join_lookup, filter_new_rows

_LEVELS_PER_MERGE = 8
_MIN_TIMESTAMP = -(2**62)


def start_row(spark: SparkSession, start: str) -> DataFrame:
    """Return the seed row ``(node, distance)`` for ``start``, which need not be in the graph."""
    if start is None:
        raise ValueError("a search needs a start that is not null")
    return spark.sql("SELECT :start AS node, 0L AS distance", {"start": start})


def bfs_frontier(edges: DataFrame, distances: DataFrame, level: int) -> DataFrame:
    """Return the unvisited successors of the vertices at ``level``, with distance ``level + 1``."""
    frontier = distances.where(F.col("distance") == level).selectExpr("node AS src")
    successors = join_lookup(
        filter_links(edges), frontier, "src", "left_semi"
    ).selectExpr("dst AS node")
    unvisited = successors.distinct().join(distances, "node", "left_anti")
    return unvisited.withColumn("distance", F.lit(level + 1).cast("long"))


def bfs_distances(edges: DataFrame, start: str, n_iter: int) -> DataFrame:
    """Return the hop ``distance`` of every ``node`` within ``n_iter`` hops of ``start``."""
    seed = start_row(edges.sparkSession, start)
    return _run_bfs(_traversable_edges(edges), seed, proceed=f"distance < {n_iter:d}")


def bfs_many_starts(edges: DataFrame, requests: DataFrame) -> DataFrame:
    """Run all requests ``(request_id, start_node, n_iter)`` as a batch, one search per start node.

    A request with a null start, or a null or negative limit, produces no rows.
    """
    valid = requests.where("start_node IS NOT NULL AND n_iter >= 0")
    max_hops = {"n_iter": "max(n_iter)"}
    starts = aggregate(valid, ["start_node"], **max_hops)
    seeds = starts.selectExpr("*", "start_node AS node", "0L AS distance")
    reached = _run_bfs(
        _traversable_edges(edges), seeds, "distance < n_iter", ["start_node"], max_hops
    )
    results = join_lookup(reached.drop("n_iter"), valid, "start_node").where(
        "distance <= n_iter"
    )
    return results.select("request_id", "node", "distance")


def shortest_paths(edges: DataFrame, start: str, n_iter: int) -> DataFrame:
    """Return distances, shortest-path counts, and the ``path`` via the smallest predecessors."""
    seed = start_row(edges.sparkSession, start)
    seed = seed.selectExpr("*", "1L AS path_count", "array(node) AS path")
    carry = {
        "path_count": "sum(path_count)",
        "path": "array_append(min_by(path, src), node)",
    }
    return _run_bfs(
        checkpoint(distinct_links(edges)), seed, f"distance < {n_iter:d}", carry=carry
    )


def hops_to_nearest(edges: DataFrame, goals: DataFrame) -> DataFrame:
    """Return the hop distance and ``nearest`` goal for each vertex that can reach a goal ``node``.

    Ties between equidistant goals are broken by smallest name. There is no hop limit.
    """
    seeds = (
        goals.selectExpr("node", "0L AS distance", "node AS nearest")
        .dropna()
        .distinct()
    )
    reversed_edges = filter_links(edges).selectExpr("dst AS src", "src AS dst")
    return _run_bfs(reversed_edges, seeds, carry={"nearest": "min(nearest)"})


def shortened_distances(
    edges: DataFrame, new_edges: DataFrame, distances: DataFrame, n_iter: int
) -> DataFrame:
    """Return ``(node, old_distance, new_distance)`` where ``new_edges`` reduce the distance.

    ``edges`` must already include the new edges, and ``distances`` is the result of a search
    without them. Only the new edges and the vertices whose distance improves are traversed.
    """
    previous = snapshot(distances.select("node", "distance"))
    best = previous.frame
    traversed = join_lookup(
        _traversable_edges(new_edges), previous.select("node AS src", "distance"), "src"
    )
    with Adjacency(_traversable_edges(edges)) as adjacency:
        while True:
            candidates = traversed.selectExpr("dst AS node", "distance + 1 AS distance")
            improved = _relax_costs(
                candidates.where(f"distance <= {n_iter:d}"), best, "distance"
            )
            if not improved.rows:
                break
            best = best.union(improved.frame)
            traversed = adjacency.follow(improved)
    shortest = aggregate(best, ["node"], new_distance="min(distance)")
    comparison = previous.frame.toDF("node", "old_distance").join(
        shortest, "node", "right"
    )
    return comparison.where("old_distance IS DISTINCT FROM new_distance")


def earliest_reach(posts: DataFrame, start: str, max_posts: int) -> DataFrame:
    """Return each account's earliest arrival time from ``start`` within ``max_posts`` mentions.

    Each mention in a path must be posted by the previous mention's target, and strictly later.
    """
    mentions = checkpoint(
        timestamped_mentions(posts).selectExpr("src", "dst", "second AS sent")
    )
    seed = start_row(posts.sparkSession, start).selectExpr(
        "node", f"{_MIN_TIMESTAMP} AS second"
    )
    improved = snapshot(seed)
    best = improved.frame
    with Adjacency(mentions) as adjacency:
        for _ in range(max_posts):
            later_mentions = adjacency.follow(improved).where("sent > second")
            candidates = later_mentions.selectExpr("dst AS node", "sent AS second")
            improved = _relax_costs(candidates, best, "second")
            if not improved.rows:
                break
            best = best.union(improved.frame)
    earliest = aggregate(
        best.where(F.col("node") != start), ["node"], second="min(second)"
    )
    return earliest.select("node", utc_timestamp("second").alias("reached_at"))


def _run_bfs(
    edges: DataFrame,
    seeds: DataFrame,
    proceed: str = "true",
    search_keys: Sequence[str] = (),
    carry: Mapping[str, str] | None = None,
) -> DataFrame:
    """Run BFS from the seeds ``(node, distance, ...)``, returning them and all vertices reached.

    Only rows that satisfy the SQL predicate ``proceed`` are expanded. The ``search_keys`` columns
    distinguish searches in the same batch. Each additional column needs a SQL aggregate in
    ``carry``, which derives it from the rows of a vertex's predecessors ``src``.
    """
    key = [*search_keys, "node"]
    aggregates = {"distance": "min(distance) + 1", **(carry or {})}
    frontier = visited = snapshot(seeds, proceeding=f"count_if({proceed})")
    with Adjacency(edges) as adjacency:
        for level in count(1):
            if not frontier.measures["proceeding"]:
                return visited.frame
            successors = adjacency.follow(frontier.where(proceed)).withColumnRenamed(
                "dst", "node"
            )
            reached = aggregate(successors, key, **aggregates)
            if frontier.is_small and not visited.is_small:
                # In the long tail of a search, scan the large visited set instead of shuffling it.
                unvisited = filter_new_rows(snapshot(reached), visited.frame, key)
            else:
                unvisited = reached.join(visited.join_side, key, "left_anti")
            frontier = snapshot(unvisited, proceeding=f"count_if({proceed})")
            visited = visited.union(frontier)
            if level % _LEVELS_PER_MERGE == 0 and frontier.measures["proceeding"]:
                visited = snapshot(visited.frame.repartition(*key))


def _traversable_edges(edges: DataFrame) -> DataFrame:
    return filter_links(edges).select("src", "dst")


def _relax_costs(
    candidates: DataFrame, known_costs: DataFrame, cost_col: str
) -> Snapshot:
    """Return the minimum candidate cost for each ``node`` that is new or whose cost improves."""
    combined = union_all([candidates, known_costs.withColumnRenamed(cost_col, "known")])
    min_costs = aggregate(
        combined, ["node"], offer=f"min({cost_col})", known="min(known)"
    )
    improved = min_costs.where("known IS NULL OR offer < known")
    return snapshot(improved.selectExpr("node", f"offer AS {cost_col}"))
