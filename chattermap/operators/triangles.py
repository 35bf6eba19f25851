"""Directed triangles and clustering coefficients.

Each triangle is enumerated from its lowest-degree vertex by intersecting adjacency lists of
higher-degree neighbours (Schank and Wagner, 2005). With m links, each list has at most sqrt(2m)
entries. A hub's own list is nearly empty, so its neighbour pairs are never generated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattermap.functions.rows import aggregate
from chattermap.operators.degrees import vertex_degrees
from chattermap.operators.mentions import distinct_links, filter_links, undirected_links
from chattermap.plans.checkpoints import Snapshot, checkpoint, snapshot
from chattermap.plans.joins import join_edge_endpoints, join_lookup

# Neighbours of a link's high endpoint that close a cycle with its low endpoint.
_CLOSING_VERTICES_EXPR = "array_intersect(wanted, IF(outward, targets, sources))"
_FIRST_RATE, _MOST_RATE_GROWTH = 2**-10, 32


def oriented_edges(edges: DataFrame) -> DataFrame:
    """Return the links with an ``ascending`` flag that is true when ``dst > src``."""
    return filter_links(edges).selectExpr("src", "dst", "dst > src AS ascending")


def cycles(edges: DataFrame) -> DataFrame:
    """Return each cycle ``a -> b -> c -> a`` of three distinct vertices once, in any rotation."""
    adjacency = _higher_degree_neighbours(edges)
    candidates = _join_high_end_neighbours(_open_wedges(adjacency), adjacency)
    return candidates.withColumn(
        "third", F.expr(f"explode({_CLOSING_VERTICES_EXPR})")
    ).selectExpr(
        "low AS a", "IF(outward, high, third) AS b", "IF(outward, third, high) AS c"
    )


def directed_triangles(edges: DataFrame) -> DataFrame:
    """Return each cycle ``n1 -> n2 -> n3 -> n1`` once, rotated into ascending or descending order.

    Opposite cycles on the same vertices count as two triangles. Duplicate edges are ignored.
    """
    rotations = cycles(edges).selectExpr(
        "stack(3, a, b, c, b, c, a, c, a, b) AS (n1, n2, n3)"
    )
    return rotations.where("(n1 < n2) = (n2 < n3)")


def triangle_count(edges: DataFrame, stored: bool = False) -> DataFrame:
    """Return the number of directed triangles as a single row.

    Set ``stored`` if the edges are already deduplicated and in a table, to skip checkpointing them.
    """
    adjacency = _higher_degree_neighbours(edges, stored)
    candidates = _join_high_end_neighbours(_open_wedges(adjacency), adjacency)
    return candidates.selectExpr(
        f"coalesce(sum(size({_CLOSING_VERTICES_EXPR})), 0) AS triangle_count"
    )


def approx_triangle_count(edges: DataFrame, relative_error: float = 0.02) -> DataFrame:
    """Estimate the directed triangle count to within roughly the given relative standard error.

    A link that could close w triangles is sampled with probability ``rate * w``, so no link adds
    more than ``1 / rate`` to the estimate and the variance is at most ``triangles / rate``. The
    rate always starts at 1/1024 and increases until the error bound is met, so a graph with few
    triangles ends up fully sampled. Sampling is hash-based and therefore deterministic.
    """
    adjacency = _higher_degree_neighbours(edges)
    min_sample_size = relative_error**-2
    rate = _FIRST_RATE
    uniform_hash = F.expr("xxhash64(low, high, outward) / pow(2, 64) + 0.5")
    while True:
        prob = F.least(F.lit(1.0), F.size("wanted") * rate)
        sample = (
            _open_wedges(adjacency)
            .withColumn("chance", prob)
            .where(uniform_hash <= F.col("chance"))
        )
        total_expr = f"bigint(rint(coalesce(sum(size({_CLOSING_VERTICES_EXPR}) / chance), 0))) AS triangle_estimate"
        estimate = snapshot(
            _join_high_end_neighbours(sample, adjacency).selectExpr(total_expr),
            value="max(triangle_estimate)",
        )
        sample_size = estimate.measures["value"] * rate
        if rate == 1.0 or sample_size >= min_sample_size:
            return estimate.frame
        rate = min(
            1.0,
            rate * min(2 * min_sample_size / max(sample_size, 1.0), _MOST_RATE_GROWTH),
        )


def clustering_coefficients(edges: DataFrame) -> DataFrame:
    """Return each vertex's undirected degree, triangle count and local clustering coefficient."""
    links = checkpoint(undirected_links(edges))
    degrees = _total_degrees(vertex_degrees(links).fillna(0))
    adjacency = snapshot(
        aggregate(
            _orient_by_degree(links, degrees), ["low"], above="collect_list(high)"
        )
    )
    wedges = adjacency.frame.where("size(above) > 1").selectExpr(
        "low", "explode(above) AS high", "above AS wanted"
    )
    triangle_counts = (
        join_lookup(wedges, adjacency.select("low AS high", "above"), "high")
        .selectExpr("low", "high", "explode(array_intersect(wanted, above)) AS third")
        .selectExpr("explode(array(low, high, third)) AS node")
        .groupBy("node")
        .agg(F.count("*").alias("triangles"))
    )
    coefficient = F.expr(
        "coalesce(try_divide(2 * triangles, degree * (degree - 1D)), 0D)"
    )
    vertex_stats = degrees.frame.join(triangle_counts, "node", "left").fillna(
        0, "triangles"
    )
    return vertex_stats.withColumn("coefficient", coefficient)


def _total_degrees(degrees: DataFrame) -> Snapshot:
    return snapshot(degrees.selectExpr("node", "in_degree + out_degree AS degree"))


def _orient_by_degree(links: DataFrame, degrees: Snapshot) -> DataFrame:
    """Order endpoints by degree as ``low`` and ``high``; ``outward`` marks low-to-high links."""
    is_outward = F.expr(
        "src_degree < dst_degree OR (src_degree = dst_degree AND src < dst)"
    )
    oriented = join_edge_endpoints(links, degrees).withColumn("outward", is_outward)
    return oriented.selectExpr(
        "IF(outward, src, dst) AS low", "IF(outward, dst, src) AS high", "outward"
    )


def _higher_degree_neighbours(edges: DataFrame, stored: bool = False) -> Snapshot:
    """Collect the higher-degree ``targets`` and ``sources`` of each vertex ``low``."""
    links = filter_links(edges) if stored else checkpoint(distinct_links(edges))
    # A vertex with no incoming or no outgoing links cannot be on a cycle, so drop it and its links.
    candidate_degrees = _total_degrees(vertex_degrees(links).dropna())
    adjacency = aggregate(
        _orient_by_degree(links, candidate_degrees),
        ["low"],
        targets="collect_list(IF(outward, high, NULL))",
        sources="collect_list(IF(outward, NULL, high))",
    )
    return snapshot(adjacency)


def _open_wedges(adjacency: Snapshot) -> DataFrame:
    """Pair each link with its low endpoint's opposite-direction neighbours, as ``wanted``."""
    stack_expr = "stack(2, true, targets, sources, false, sources, targets) AS (outward, ends, wanted)"
    return (
        adjacency.frame.where("size(targets) > 0 AND size(sources) > 0")
        .selectExpr("low", stack_expr)
        .selectExpr("low", "explode(ends) AS high", "outward", "wanted")
    )


def _join_high_end_neighbours(wedges: DataFrame, adjacency: Snapshot) -> DataFrame:
    return join_lookup(
        wedges, adjacency.select("low AS high", "targets", "sources"), "high"
    )
