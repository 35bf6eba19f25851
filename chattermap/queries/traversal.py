"""Graph traversal queries: hop distances and shortest paths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chattermap.jobs import distance_tables
from chattermap.operators import traversal
from chattermap.operators.popularity import popular_users
from chattermap.queries.inputs import MAX_HOPS, START_NODE, read_checkpointed_edges
from chattermap.queries.shared_sql import (
    COHORTS_CTE,
    EDGES_CTE,
    TIMESTAMPED_MENTIONS_CTE,
    bfs_distances_cte,
)
from chattermap.queries.stores import open_store_database
from chattermap.sources.datasets import read_dataset, read_posts


def bfs_frontier(
    spark: SparkSession, data_dir: str, start: str = START_NODE, level: int = 2
) -> DataFrame:
    """Return the stored graph's next BFS frontier after completing ``level``."""
    edges = read_dataset(spark, data_dir, "graph_edges")
    return traversal.bfs_frontier(
        edges, traversal.bfs_distances(edges, start, level), level
    )


BFS_FRONTIER_SQL = f"""
WITH RECURSIVE {bfs_distances_cte("reached", "graph_edges")} SELECT * FROM reached WHERE distance = 3
"""


def bfs_distances(
    spark: SparkSession,
    data_dir: str,
    start: str = START_NODE,
    n_iter: int = MAX_HOPS,
    store: str | None = None,
) -> DataFrame:
    """Load the edge list into a table and save each vertex's hop distance from ``start``."""
    edges = read_dataset(spark, data_dir, "graph_edges")
    database = open_store_database(spark, store)
    table_names = f"{database}.search_edges", f"{database}.distances"
    return distance_tables.append_edges_and_run_bfs(edges, *table_names, start, n_iter)


BFS_DISTANCES_SQL = (
    f"WITH RECURSIVE {bfs_distances_cte('reached', 'graph_edges')} FROM reached"
)


def bfs_restart(
    spark: SparkSession,
    data_dir: str,
    start: str = START_NODE,
    n_iter: int = MAX_HOPS,
    store: str | None = None,
    fresh: bool = False,
) -> DataFrame:
    """Compute BFS distances in the mention graph, stopping after two levels and then resuming.

    If the store already holds a search from the same start vertex, that search is resumed. Pass
    ``fresh=True`` if the posts have changed since it was saved.
    """
    edges = read_checkpointed_edges(spark, data_dir)
    table = f"{open_store_database(spark, store)}.mention_distances"
    if fresh or not distance_tables.can_resume_bfs(spark, table, start, n_iter):
        distance_tables.initialize_bfs(spark, table, start)
    distance_tables.resume_bfs(edges, table, min(n_iter, 2))
    return distance_tables.resume_bfs(edges, table, n_iter)


BFS_RESTART_SQL = (
    f"WITH RECURSIVE {EDGES_CTE}, {bfs_distances_cte('reached', 'edges')} FROM reached"
)


def bfs_after_append(
    spark: SparkSession,
    data_dir: str,
    start: str = START_NODE,
    n_iter: int = MAX_HOPS,
    store: str | None = None,
) -> DataFrame:
    """Update stored distances with new edges and return the vertices whose distance improved."""
    edges = read_dataset(spark, data_dir, "graph_edges")
    database = open_store_database(spark, store)
    table_names = f"{database}.grown_edges", f"{database}.grown_distances"
    distance_tables.replace_edges_and_run_bfs(edges, *table_names, start, n_iter)
    new_edges = read_dataset(spark, data_dir, "edge_batches")
    return distance_tables.append_edges_and_update_distances(
        new_edges, *table_names, n_iter
    )


BFS_AFTER_APPEND_SQL = f"""
WITH RECURSIVE grown AS (SELECT src, dst FROM graph_edges UNION SELECT src, dst FROM edge_batches),
{bfs_distances_cte("earlier", "graph_edges")}, {bfs_distances_cte("later", "grown")}
SELECT node, earlier.distance AS old_distance, later.distance AS new_distance
FROM later LEFT JOIN earlier USING (node) WHERE old_distance IS DISTINCT FROM new_distance
"""


def bfs_many_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distances for a table of BFS requests, each with its own start and hop limit."""
    requests = read_dataset(spark, data_dir, "bfs_requests")
    return traversal.bfs_many_starts(
        read_dataset(spark, data_dir, "graph_edges"), requests
    )


BFS_MANY_STARTS_SQL = """
WITH RECURSIVE reached(request_id, n_iter, node, distance) USING KEY (request_id, node) AS (
    SELECT request_id, n_iter, start_node, 0::BIGINT FROM bfs_requests
    WHERE start_node IS NOT NULL AND n_iter >= 0
    UNION ALL
    SELECT DISTINCT r.request_id, n_iter, dst, distance + 1
    FROM reached r JOIN graph_edges ON src = r.node
    ANTI JOIN recurring.reached known ON known.request_id = r.request_id AND known.node = dst
    WHERE distance < n_iter AND dst IS NOT NULL)
SELECT request_id, node, distance FROM reached
"""


def shortest_paths(
    spark: SparkSession, data_dir: str, start: str = START_NODE, n_iter: int = MAX_HOPS
) -> DataFrame:
    """Return one shortest path from ``start`` to each vertex, and the number of shortest paths."""
    return traversal.shortest_paths(
        read_dataset(spark, data_dir, "graph_edges"), start, n_iter
    )


SHORTEST_PATHS_SQL = f"""
WITH RECURSIVE {bfs_distances_cte("reached", "graph_edges")},
routes(node, distance, path_count, path) AS (
    SELECT 'A', 0::BIGINT, 1::BIGINT, ['A']
    UNION ALL
    SELECT dst, reached.distance, sum(path_count)::BIGINT, list_append(arg_min(path, src), dst)
    FROM routes JOIN (SELECT DISTINCT * FROM graph_edges) ON src = routes.node
    JOIN reached ON reached.node = dst AND reached.distance = routes.distance + 1
    GROUP BY dst, reached.distance)
SELECT * FROM routes
"""


def hops_to_popular(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's hop distance to the nearest popular author in the mention graph."""
    edges = read_checkpointed_edges(spark, data_dir)
    popular = popular_users(read_posts(spark, data_dir), edges)
    return traversal.hops_to_nearest(edges, popular.toDF("node"))


HOPS_TO_POPULAR_SQL = f"""
WITH RECURSIVE {COHORTS_CTE},
reached(node, distance, nearest) USING KEY (node) AS (
    SELECT twitter_username, 0::BIGINT, twitter_username FROM popular
    UNION ALL
    SELECT src, min(distance) + 1, min(nearest) FROM reached JOIN edges ON dst = node
    WHERE src NOT IN (SELECT node FROM recurring.reached) GROUP BY src)
SELECT * FROM reached
"""


def earliest_reach(
    spark: SparkSession,
    data_dir: str,
    start: str = START_NODE,
    max_posts: int = MAX_HOPS,
) -> DataFrame:
    """Return the earliest arrival time from ``start`` at each account via time-ordered mentions."""
    return traversal.earliest_reach(read_posts(spark, data_dir), start, max_posts)


EARLIEST_REACH_SQL = f"""
WITH RECURSIVE {TIMESTAMPED_MENTIONS_CTE},
chains(node, arrived, length) AS (
    SELECT dst, posted, 1 FROM mentions WHERE src = 'A'
    UNION
    SELECT dst, posted, length + 1 FROM chains JOIN mentions ON src = node
    WHERE posted > arrived AND length < 5)
SELECT node, min(arrived) AS reached_at FROM chains WHERE node <> 'A' GROUP BY node
"""
