"""Jobs that maintain breadth-first search (BFS) results in ``(node, distance)`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chattermap.jobs.edge_tables import load_edges
from chattermap.jobs.updates import upsert_table
from chattermap.operators import traversal
from chattermap.sources import tables


def append_edges_and_run_bfs(
    edges: DataFrame, edge_table: str, distance_table: str, start: str, n_iter: int
) -> DataFrame:
    """Append the edges, then create or replace the table of BFS distances from ``start``."""
    distances = traversal.bfs_distances(load_edges(edges, edge_table), start, n_iter)
    return tables.replace_table(distances, distance_table)


def replace_edges_and_run_bfs(
    edges: DataFrame, edge_table: str, distance_table: str, start: str, n_iter: int
) -> DataFrame:
    """Create or replace the edge and distance tables using only the given edges."""
    stored_edges = tables.replace_table(edges.select("src", "dst"), edge_table)
    return tables.replace_table(
        traversal.bfs_distances(stored_edges, start, n_iter), distance_table
    )


def append_edges_and_update_distances(
    new_edges: DataFrame, edge_table: str, distance_table: str, n_iter: int
) -> DataFrame:
    """Append edges, upsert the distances, and return the vertices whose distance decreased."""
    edges = load_edges(new_edges, edge_table)
    distances = edges.sparkSession.table(distance_table)
    updates = traversal.shortened_distances(edges, new_edges, distances, n_iter)
    upsert_table(
        distance_table, updates.selectExpr("node", "new_distance AS distance"), ["node"]
    )
    return updates


def initialize_bfs(spark: SparkSession, table: str, start: str) -> None:
    """Create or replace the distance table with a single row for the start vertex."""
    tables.replace_table(traversal.start_row(spark, start), table)


def can_resume_bfs(spark: SparkSession, table: str, start: str, n_iter: int) -> bool:
    """Check whether the table contains a BFS from ``start`` with depth at most ``n_iter``."""
    if not spark.catalog.tableExists(table):
        return False
    start_matches = F.bool_or((F.col("distance") == 0) & (F.col("node") == start))
    return bool(
        spark.table(table).agg(start_matches & (F.max("distance") <= n_iter)).first()[0]
    )


def append_level(edges: DataFrame, table: str, level: int) -> None:
    """Append the unvisited vertices at ``level``. This operation is idempotent."""
    distances = edges.sparkSession.table(table)
    tables.append_query(traversal.bfs_frontier(edges, distances, level - 1), table)


def resume_bfs(edges: DataFrame, table: str, n_iter: int) -> DataFrame:
    """Continue the BFS level by level up to ``n_iter`` hops and return the distance table.

    All state is stored in the table. The deepest level is reprocessed first, in case the
    previous run was interrupted while appending it.
    """
    spark = edges.sparkSession

    def get_max_distance() -> int:
        return spark.table(table).agg(F.max("distance")).first()[0]

    for level in range(max(get_max_distance(), 1), n_iter + 1):
        append_level(edges, table, level)
        if level < n_iter and get_max_distance() < level:
            break
    return spark.table(table)
