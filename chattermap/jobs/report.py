"""Standard report job: run seven post and mention graph analyses and summarize the results."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattermap.functions.rows import union_all
from chattermap.jobs.rank_tables import store_pagerank
from chattermap.operators import (
    degrees,
    engagement,
    mentions,
    pagerank,
    popularity,
    search,
    triangles,
)
from chattermap.sources import tables

# Summary aggregate expressions for each analysis, in execution order.
SUMMARY_COLUMNS = {
    "keyword_search": ["count(*) AS keyword_hits"],
    "best_day": ["max(day) AS best_day", "max(avg_likes) AS best_avg_likes"],
    "mention_edges": ["count(*) AS edge_count"],
    "max_degrees": [
        "max(max_indegree) AS max_indegree",
        "max(max_outdegree) AS max_outdegree",
    ],
    "cohort_mention_rate": ["max(popular_unpopular) AS popular_unpopular"],
    "triangle_count": ["max(triangle_count) AS triangle_count"],
    "pagerank_top": [
        "min_by(node, position) AS top_node",
        "min_by(score, position) AS top_score",
    ],
}
ANALYSES = tuple(SUMMARY_COLUMNS)


def run_analyses(
    posts: DataFrame, database: str, names: Collection[str] = ANALYSES
) -> dict[str, DataFrame]:
    """Run the selected analyses in order, save each to ``<database>.<name>`` and return them.

    All graph analyses read the ``mention_edges`` table. It is rebuilt if selected or missing;
    otherwise the table from a previous run is reused.
    """
    if unknown := set(names) - set(ANALYSES):
        raise ValueError(
            f"unknown analyses {sorted(unknown)}; choose from {list(ANALYSES)}"
        )
    spark = posts.sparkSession

    def get_edges() -> DataFrame:
        table = f"{database}.mention_edges"
        return (
            spark.table(table)
            if spark.catalog.tableExists(table)
            else run_and_save("mention_edges")
        )

    def compute_top_scores() -> DataFrame:
        rank_tables = f"{database}.vertices", f"{database}.ranks"
        scores = store_pagerank(
            get_edges(), *rank_tables, n_nodes=pagerank.NOMINAL_ACCOUNTS
        )
        return pagerank.top_scores(scores)

    analyses = {
        "keyword_search": lambda: search.keyword_search(posts),
        "best_day": lambda: engagement.best_day(posts),
        "mention_edges": lambda: mentions.mention_edges(posts),
        "max_degrees": lambda: degrees.max_degrees(get_edges()),
        "cohort_mention_rate": lambda: popularity.upward_mention_rate(
            posts, get_edges()
        ),
        "triangle_count": lambda: triangles.triangle_count(get_edges(), stored=True),
        "pagerank_top": compute_top_scores,
    }

    def run_and_save(name: str) -> DataFrame:
        return tables.replace_table(analyses[name](), f"{database}.{name}")

    return {name: run_and_save(name) for name in ANALYSES if name in names}


def summarize(results: Mapping[str, DataFrame]) -> DataFrame:
    """Aggregate the results into one row of metrics. Empty results yield nulls or zero counts."""
    metrics = union_all(
        result.selectExpr(*SUMMARY_COLUMNS[name]) for name, result in results.items()
    )
    return metrics.agg(*(F.max(name).alias(name) for name in metrics.columns))
