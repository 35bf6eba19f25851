"""Queries that rank accounts in the mention graph using PageRank and HITS."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chattermap.jobs.rank_tables import resume_pagerank, store_pagerank
from chattermap.jobs.updates import update_table
from chattermap.operators import link_analysis, pagerank
from chattermap.queries.inputs import read_mention_edges, read_checkpointed_edges
from chattermap.queries.shared_sql import EDGES_CTE, LINKS_CTE, pagerank_cte
from chattermap.queries.stores import open_store_database
from chattermap.sources.datasets import read_dataset
from chattermap.sources.tables import replace_table

_RANKS = f"WITH RECURSIVE {EDGES_CTE}, {pagerank_cte('edges')}"


def rank_init(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize undamped PageRank with uniform scores and each vertex's outgoing edge weight."""
    return pagerank.rank_init(read_mention_edges(spark, data_dir))


RANK_INIT_SQL = f"{_RANKS} SELECT *, 1 / count(*) OVER () AS score FROM weights"


def rank_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each mention edge with the initial score and weight of its source vertex."""
    edges = read_checkpointed_edges(spark, data_dir)
    return pagerank.rank_contributions(edges, pagerank.rank_init(edges))


RANK_CONTRIBUTIONS_SQL = f"""
WITH {EDGES_CTE} SELECT src, dst, score, weight FROM edges JOIN ({RANK_INIT_SQL}) ON node = src
"""


def rank_inflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum incoming contributions per target for the first undamped PageRank iteration."""
    return pagerank.rank_inflow(rank_contributions(spark, data_dir))


RANK_INFLOW_SQL = f"""
SELECT dst AS node, sum(score * weight) AS val FROM ({RANK_CONTRIBUTIONS_SQL}) GROUP BY ALL
"""


def rank_outflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum outgoing contributions per source for the first undamped PageRank iteration."""
    return pagerank.rank_outflow(rank_contributions(spark, data_dir))


RANK_OUTFLOW_SQL = (
    f"SELECT node, score AS val FROM ({RANK_INIT_SQL}) WHERE weight IS NOT NULL"
)


def rank_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex's weight and score after one undamped PageRank iteration."""
    edges = read_checkpointed_edges(spark, data_dir)
    return pagerank.rank_step(edges, pagerank.rank_init(edges))


RANK_STEP_SQL = f"""{_RANKS}
SELECT w.node, weight, score
FROM weights w JOIN ranks r ON r.node IS NOT DISTINCT FROM w.node AND step = 1
"""


def update_rank_table(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Save initial scores to a table, then add each vertex's incoming contributions in place."""
    edges = read_checkpointed_edges(spark, data_dir)
    table = f"{open_store_database(spark, store)}.updated_ranks"
    initial_ranks = replace_table(pagerank.rank_init(edges), table)
    inflow = pagerank.rank_inflow(pagerank.rank_contributions(edges, initial_ranks))
    return update_table(table, inflow, "node", {"score": "score + source.val"})


UPDATE_RANK_TABLE_SQL = f"""
SELECT node, weight, score + coalesce(val, 0) AS score
FROM ({RANK_INIT_SQL}) LEFT JOIN ({RANK_INFLOW_SQL}) USING (node)
"""


def rank_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex's inflow, outflow and new score for one undamped PageRank iteration."""
    edges = read_checkpointed_edges(spark, data_dir)
    return pagerank.rank_balance(edges, pagerank.rank_init(edges))


RANK_BALANCE_SQL = f"""
SELECT s.node, weight, coalesce(i.val, 0) AS inflow, coalesce(o.val, 0) AS outflow, score
FROM ({RANK_STEP_SQL}) s
LEFT JOIN ({RANK_INFLOW_SQL}) i ON i.node IS NOT DISTINCT FROM s.node
LEFT JOIN ({RANK_OUTFLOW_SQL}) o ON o.node = s.node
"""


def pagerank_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each vertex of the mention graph with 20 iterations of undamped PageRank."""
    return pagerank.pagerank(read_mention_edges(spark, data_dir))


PAGERANK_SCORES_SQL = f"{_RANKS} SELECT node, score FROM ranks WHERE step = 20"


def pagerank_top(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Save all undamped PageRank scores to a table and return the top 100 accounts from it."""
    database = open_store_database(spark, store)
    scores = store_pagerank(
        read_mention_edges(spark, data_dir),
        vertex_table=f"{database}.vertices",
        rank_table=f"{database}.ranks",
        n_nodes=pagerank.NOMINAL_ACCOUNTS,
    )
    return pagerank.top_scores(scores)


PAGERANK_TOP_SQL = f"""
WITH RECURSIVE {EDGES_CTE}, {pagerank_cte("edges", accounts="779443")}
SELECT row_number() OVER (ORDER BY round(score, 12) DESC, node NULLS LAST) AS position, node, score
FROM ranks WHERE step = 20 QUALIFY position <= 100
"""


def pagerank_restart(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Run ten iterations of undamped PageRank on the stored graph, then resume to completion."""
    edges = read_dataset(spark, data_dir, "graph_edges")
    table = f"{open_store_database(spark, store)}.graph_ranks"
    resume_pagerank(edges, table, stop_after=10)
    resume_pagerank(edges, table)
    return spark.table(table)


PAGERANK_RESTART_SQL = f"""
WITH RECURSIVE {pagerank_cte("graph_edges")} SELECT node, score FROM ranks WHERE step = 20
"""


def rank_main_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's top contributor across all undamped PageRank iterations."""
    return pagerank.rank_main_sources(read_mention_edges(spark, data_dir))


RANK_MAIN_SOURCES_SQL = f"""{_RANKS},
totals AS (
    SELECT src, dst, sum(score * weight) AS sent
    FROM edges JOIN weights w ON w.node = src JOIN ranks r ON r.node = src AND step < 20
    WHERE dst IS NOT NULL GROUP BY ALL)
SELECT dst AS node, sum(sent) OVER (PARTITION BY dst) AS received, src AS main_source, sent
FROM totals QUALIFY row_number() OVER (PARTITION BY dst ORDER BY round(sent, 12) DESC, src) = 1
"""


def pagerank_damped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run damped PageRank until convergence, redistributing the scores of dangling nodes."""
    return link_analysis.damped_pagerank(read_mention_edges(spark, data_dir))


def pagerank_personalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute personalized PageRank with the verified cohort as the seed set."""
    members = read_dataset(spark, data_dir, "cohort_members")
    seeds = members.where("cohort = 'verified'").selectExpr("twitter_username AS node")
    return link_analysis.personalized_pagerank(
        read_mention_edges(spark, data_dir), seeds
    )


PAGERANK_PERSONALIZED_SQL = f"""
WITH RECURSIVE {LINKS_CTE},
seeds AS (
    SELECT node, 1 / count(*) OVER () AS share
    FROM linked SEMI JOIN cohort_members ON twitter_username = node AND cohort = 'verified'),
moves AS (
    SELECT src, dst, 0.85::DOUBLE / count(*) OVER (PARTITION BY src) AS weight FROM links
    UNION ALL SELECT node, node, 0 FROM linked),
scores(step, node, score) AS (
    SELECT 0, node, coalesce(share, 0) FROM linked LEFT JOIN seeds USING (node)
    UNION ALL
    SELECT step + 1, node, arrived + coalesce(share, 0) * (1 - sum(arrived) OVER ())
    FROM (
        SELECT step, dst AS node, sum(score * weight) AS arrived
        FROM scores JOIN moves ON src = scores.node WHERE step < 20 GROUP BY step, dst
    ) LEFT JOIN seeds USING (node))
SELECT node, score FROM scores WHERE step = 20 AND EXISTS (FROM seeds)
"""


def hubs_and_authorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute HITS hub and authority scores for accounts in the mention graph."""
    return link_analysis.hubs_and_authorities(read_mention_edges(spark, data_dir))
