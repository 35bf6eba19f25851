"""Vertex degree metrics. Edges are not deduplicated, and null is treated as a regular vertex."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chattermap.functions.rows import aggregate
from chattermap.operators.mentions import distinct_links


def vertices(edges: DataFrame) -> DataFrame:
    """Return the distinct edge endpoints as ``node``."""
    return edges.selectExpr("explode(array(src, dst)) AS node").distinct()


def in_degrees(edges: DataFrame) -> DataFrame:
    """Count the non-null sources of each target vertex."""
    return edges.groupBy(F.col("dst").alias("node")).agg(
        F.count("src").alias("in_degree")
    )


def out_degrees(edges: DataFrame) -> DataFrame:
    """Count the non-null targets of each source vertex."""
    return edges.groupBy(F.col("src").alias("node")).agg(
        F.count("dst").alias("out_degree")
    )


def degree_votes(edges: DataFrame) -> DataFrame:
    """Emit two ``(node, in_degree, out_degree)`` rows per edge, to be summed per vertex."""
    return edges.selectExpr(
        "stack(2, dst, bigint(src IS NOT NULL), NULL, src, NULL, bigint(dst IS NOT NULL))"
        " AS (node, in_degree, out_degree)"
    )


def vertex_degrees(edges: DataFrame) -> DataFrame:
    """Compute in- and out-degrees in one pass; a degree is null if that direction has no edges."""
    contributions = degree_votes(edges)
    return aggregate(
        contributions,
        ["node"],
        in_degree="sum(in_degree)",
        out_degree="sum(out_degree)",
    )


def max_degrees(edges: DataFrame) -> DataFrame:
    """Return the maximum in-degree and out-degree as one row, or no rows if there are no edges."""
    max_exprs = ["max(in_degree) AS max_indegree", "max(out_degree) AS max_outdegree"]
    return vertex_degrees(edges).selectExpr(*max_exprs).dropna()


def max_degree_users(edges: DataFrame) -> DataFrame:
    """Return the users with the highest in-degree and out-degree.

    Ties go to the smallest name. The result is empty if either user is missing.
    """

    def top_user_expr(degree_col: str) -> str:
        return f"(min(struct(-{degree_col}, node)) FILTER (WHERE {degree_col} IS NOT NULL)).node"

    agg_exprs = [
        f"{top_user_expr('in_degree')} AS max_indegree_user",
        f"{top_user_expr('out_degree')} AS max_outdegree_user",
    ]
    return vertex_degrees(edges).dropna(subset="node").selectExpr(*agg_exprs).dropna()


def degree_distribution(edges: DataFrame) -> DataFrame:
    """Return the vertex count per link degree and the fraction with at least that degree (CCDF)."""
    counts = (
        vertex_degrees(distinct_links(edges))
        .fillna(0, ["in_degree", "out_degree"])
        .selectExpr(
            "stack(2, 'in', in_degree, 'out', out_degree) AS (direction, degree)"
        )
        .groupBy("direction", "degree")
        .agg(F.count("*").alias("nodes"))
    )
    # With m links, distinct degrees sum to at most m, so a partition has at most sqrt(2m) + 1 rows.
    window = Window.partitionBy("direction")
    cumulative_nodes = F.sum("nodes").over(window.orderBy(F.desc("degree")))
    return counts.withColumn(
        "share_at_least", cumulative_nodes / F.sum("nodes").over(window)
    )
