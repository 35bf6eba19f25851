"""Approximate queries that accept a documented error to reduce compute or memory usage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chattermap.jobs.audience_tables import merge_audience_sketches
from chattermap.operators import audiences, betweenness, sketches, triangles
from chattermap.queries.inputs import read_mention_edges
from chattermap.queries.shared_sql import LINKS_CTE
from chattermap.queries.stores import open_store_database
from chattermap.sources.datasets import read_dataset, read_posts


def approx_in_degrees(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Estimate each account's in-degree from stored, incrementally updated sketches."""
    table = f"{open_store_database(spark, store)}.audiences"
    return sketches.estimate_in_degrees(
        merge_audience_sketches(read_posts(spark, data_dir), table)
    )


def approx_like_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate like count quantiles per weekday, since viral posts skew the mean."""
    return sketches.approx_like_quantiles(read_posts(spark, data_dir))


def approx_heavy_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters among mention targets without maintaining a count for every account."""
    return sketches.approx_heavy_targets(read_posts(spark, data_dir))


def approx_triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the directed triangle count of a mention graph too large for an exact count."""
    return triangles.approx_triangle_count(read_mention_edges(spark, data_dir))


def approx_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many vertices each vertex in the stored graph can reach within five hops."""
    return sketches.approx_reach(read_dataset(spark, data_dir, "graph_edges"))


def approx_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate betweenness centrality for vertices in the stored graph."""
    return betweenness.approx_betweenness(read_dataset(spark, data_dir, "graph_edges"))


def similar_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account pairs whose sets of mentioning authors have high Jaccard similarity.

    The result is exact: candidate pruning introduces no false negatives.
    """
    return audiences.similar_audiences(read_mention_edges(spark, data_dir))


SIMILAR_AUDIENCES_SQL = f"""
WITH {LINKS_CTE},
members AS (SELECT *, count(*) OVER (PARTITION BY dst) AS size FROM links QUALIFY size >= 3)
SELECT a.dst AS node_a, b.dst AS node_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM members a JOIN members b ON a.src = b.src AND a.dst < b.dst
GROUP BY a.dst, b.dst, a.size, b.size HAVING similarity >= 0.5
"""
