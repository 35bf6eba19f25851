"""Approximate betweenness centrality from the shortest paths between sampled vertex pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattermap.functions.rows import aggregate, union_all
from chattermap.operators.mentions import symmetrize_edges, filter_links
from chattermap.operators.numbering import IndexedGraph, assign_vertex_ids
from chattermap.plans.adjacency import Adjacency
from chattermap.plans.checkpoints import Snapshot, checkpoint, scratch_tables, snapshot
from chattermap.plans.joins import join_lookup
from chattermap.plans.ordering import top_per_group, top_rows

# Expand both frontiers of a search at once if neither has more than this many edges to traverse.
_SMALL_EXPANSION_THRESHOLD = 64
_VISIT_KEY = ["pair", "forward", "node", "distance"]
_LEVEL_KEY = ["pair", "forward", "distance"]


def approx_betweenness(
    edges: DataFrame, samples: int = 2000, seed: int = 0
) -> DataFrame:
    """Estimate each vertex's share of the shortest paths between ordered pairs of other vertices.

    Finds all shortest paths for ``samples`` random pairs using balanced bidirectional BFS, which
    expands the frontier with fewer edges (Borassi and Natale, 2016). The frontiers tend to meet at
    a hub without expanding it, so each search visits only a small part of the graph. The standard
    error at betweenness b is at most sqrt(b / samples), regardless of graph size. The result is
    exact if the graph has at most ``samples`` pairs.
    """
    graph = assign_vertex_ids(edges.select("src", "dst").dropna())
    n_sources, n_targets = graph.vertices.frame.selectExpr(
        "count_if(out_rows > 0)", "count_if(in_rows > 0)"
    ).first()
    n_pairs = min(samples, n_sources * n_targets)
    if not n_pairs:
        return graph.vertices.frame.selectExpr("name AS node", "0D AS betweenness")

    endpoints = _sample_pairs(
        graph, min(n_sources, n_pairs), min(n_targets, n_pairs), n_pairs, seed
    )
    steps = _bidirectional_bfs(graph, endpoints)
    interior = _path_shares(endpoints, steps).join(
        endpoints.join_side, ["pair", "node"], "left_anti"
    )

    total_pairs = max(graph.vertices.rows * (graph.vertices.rows - 1), 1)
    estimate = F.least(
        F.sum("share") * (n_sources * n_targets / n_pairs / total_pairs), F.lit(1.0)
    )
    estimates = interior.groupBy("node").agg(estimate.alias("betweenness"))
    return graph.with_names(estimates).fillna(0.0, "betweenness")


def _sample_pairs(
    graph: IndexedGraph, n_sources: int, n_targets: int, n_pairs: int, seed: int
) -> Snapshot:
    """Return both endpoints of ``n_pairs`` distinct pairs of random sources and targets."""
    pairs = graph.edges.sparkSession.range(n_pairs).toDF("pair")

    def sample_endpoints(
        forward: bool, degree_col: str, count: int, index_sql: str
    ) -> DataFrame:
        random_order = [F.xxhash64(F.lit(seed), F.lit(forward), "node")]
        pool = top_rows(
            graph.vertices.frame.where(f"{degree_col} > 0"), random_order, count
        )
        positions = pairs.selectExpr(
            "pair", f"pmod({index_sql}, {count}) + 1 AS position"
        )
        return positions.join(pool, "position").selectExpr(
            "pair",
            f"{forward} AS forward",
            "node",
            "0 AS distance",
            "1D AS paths",
            f"{degree_col} AS onward",
        )

    # Each source iterates over the targets in order, starting from its own random offset.
    target_index = f"pair DIV {n_sources} + hash({seed:d}, pair % {n_sources})"
    sources = sample_endpoints(True, "out_rows", n_sources, "pair")
    return snapshot(
        sources.union(sample_endpoints(False, "in_rows", n_targets, target_index))
    )


def _bidirectional_bfs(graph: IndexedGraph, endpoints: Snapshot) -> DataFrame:
    """Return candidate shortest-path edges ``(parent, node)`` with the parent's ``paths`` count."""
    degrees = graph.vertices.select("node AS dst", "in_rows", "out_rows")
    arcs = join_lookup(
        symmetrize_edges(filter_links(graph.edges)), degrees, "dst"
    ).selectExpr("src", "dst", "forward", "IF(forward, out_rows, in_rows) AS onward")
    with (
        scratch_tables(arcs.sparkSession) as store,
        Adjacency(checkpoint(arcs), also_on=["forward"]) as adjacency,
    ):
        visited, sides = endpoints, store(
            _active_search_sides(endpoints.frame.withColumn("met", F.lit(False)))
        )
        steps, retained = [], []
        while sides.rows:
            # Safe to broadcast: there are at most two sides per sampled pair.
            to_expand = F.broadcast(sides.frame.where("moves").select(_LEVEL_KEY))
            frontier = snapshot(
                visited.frame.join(to_expand, _LEVEL_KEY, "left_semi")[
                    [*_VISIT_KEY, "paths"]
                ]
            )
            steps.append(store(_expand_frontier(adjacency, frontier)).frame)
            active_pairs = F.broadcast(sides.frame.select("pair"))
            level = store(
                _next_frontier(
                    visited.frame.join(active_pairs, "pair", "left_semi"), steps[-1]
                )
            )
            visited = visited.union(level.select(*endpoints.frame.columns))
            retained += [frontier.frame, level.frame.where("met")]
            pending = sides.frame.withColumn("onward", F.expr("IF(moves, 0, onward)"))
            sides = store(_active_search_sides(union_all([pending, level.frame])))

        # The final expansion is the largest, so prune it to where the two frontiers meet.
        retained_keys = union_all(
            df.select("pair", "node") for df in retained
        ).distinct()
        pruned_steps = join_lookup(
            union_all(steps), retained_keys, ["pair", "node"], "left_semi"
        )
        return checkpoint(pruned_steps.select(*_VISIT_KEY, "parent", "paths"))


def _expand_frontier(adjacency: Adjacency, frontier: Snapshot) -> DataFrame:
    neighbours = adjacency.follow(frontier).withColumnsRenamed(
        {"src": "parent", "dst": "node"}
    )
    return neighbours.withColumn("distance", F.expr("distance + 1"))


def _next_frontier(visited: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Return newly discovered vertices and those reached from both directions (``met``)."""
    vertices = aggregate(
        union_all([visited, neighbours]),
        ["pair", "node"],
        met="min(forward) != max(forward)",
        is_new="count(parent) = count(*)",
        forward="max(forward)",
        distance="min(distance)",
        paths="sum(paths)",
        onward="max(onward)",
    )
    return vertices.where("is_new OR met").drop("is_new")


def _active_search_sides(frontiers: DataFrame) -> DataFrame:
    """Return both sides of each unfinished search, with ``moves`` flagging those to expand.

    A search finishes when its frontiers meet or either is exhausted.
    """
    sides = aggregate(
        frontiers,
        ["pair", "forward"],
        distance="max(distance)",
        onward="sum(onward)",
        met="bool_or(met)",
    )
    with_status = sides.selectExpr(
        "*",
        "sum(onward) OVER (PARTITION BY pair) - onward AS opposite",
        "bool_or(met OR onward = 0) OVER (PARTITION BY pair) AS finished",
    )
    is_smaller = "onward < opposite OR (onward = opposite AND forward)"
    should_expand = f"greatest(onward, opposite) <= {_SMALL_EXPANSION_THRESHOLD} OR {is_smaller} AS moves"
    return with_status.where("NOT finished").selectExpr(*sides.columns, should_expand)


def _meeting_vertices(visits: DataFrame) -> DataFrame:
    """For each pair, return the vertices of a BFS level that every shortest path crosses once.

    ``before`` and ``after`` count a vertex's paths to each endpoint; ``total`` counts all paths.
    """
    path_counts = aggregate(visits, _VISIT_KEY, paths="sum(paths)")
    forward_dist = "IF(forward, distance, NULL)"
    backward_dist = "IF(forward, NULL, distance)"
    vertex_stats = aggregate(
        path_counts,
        ["pair", "node"],
        before=f"min_by(paths, {forward_dist})",
        after=f"min_by(paths, {backward_dist})",
        length=f"min({forward_dist}) + min({backward_dist})",
        distance=f"min({forward_dist})",
    )
    intersection = checkpoint(vertex_stats.dropna())
    level_key = ["pair", "length", "distance"]
    totals = aggregate(intersection, level_key, total="sum(before * after)")
    first_level = top_per_group(totals, ["pair"], ["length", "distance"], 1).drop(
        "position"
    )
    return join_lookup(intersection, first_level, level_key)


def _path_shares(endpoints: Snapshot, steps: DataFrame) -> DataFrame:
    """Compute the ``share`` of each pair's shortest paths that pass through each ``node``.

    ``credit`` (the share contributed by a single path to a vertex) is propagated level by level
    from the meeting vertices back to both endpoints.
    """
    meeting_nodes = _meeting_vertices(union_all([endpoints.frame, steps]))
    shares = [
        meeting_nodes.selectExpr("pair", "node", "before * after / total AS share")
    ]
    sides_sql = (
        "stack(2, true, distance, after / total, false, length - distance, before / total)"
        " AS (forward, distance, credit)"
    )
    credits = snapshot(
        meeting_nodes.selectExpr("pair", "node", sides_sql),
        inner="count_if(distance > 1)",
    )
    while credits.measures["inner"]:
        joined = join_lookup(steps, credits.select(*_VISIT_KEY, "credit"), _VISIT_KEY)
        parents = joined.withColumns(
            {"node": F.col("parent"), "distance": F.expr("distance - 1")}
        )
        totals = aggregate(
            parents, _VISIT_KEY, credit="sum(credit)", share="sum(credit * paths)"
        )
        credits = snapshot(totals, inner="count_if(distance > 1)")
        shares.append(credits.frame.select("pair", "node", "share"))
    return union_all(shares)
