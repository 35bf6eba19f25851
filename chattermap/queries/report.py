"""The standard report as a single query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chattermap.jobs.report import run_analyses, summarize
from chattermap.queries.cohorts import COHORT_MENTION_RATE_SQL
from chattermap.queries.mentions import MAX_DEGREES_SQL, MENTION_EDGES_SQL
from chattermap.queries.posts import BEST_DAY_SQL, KEYWORD_SEARCH_SQL
from chattermap.queries.ranking import PAGERANK_TOP_SQL
from chattermap.queries.structure import TRIANGLE_COUNT_SQL
from chattermap.queries.stores import open_store_database
from chattermap.sources.datasets import read_posts


def answer_all_questions(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Run the seven standard analyses, save each result, and return a one-row summary."""
    return summarize(
        run_analyses(read_posts(spark, data_dir), open_store_database(spark, store))
    )


ANSWER_ALL_QUESTIONS_SQL = f"""
WITH best AS ({BEST_DAY_SQL}), largest AS ({MAX_DEGREES_SQL}),
leader AS (SELECT * FROM ({PAGERANK_TOP_SQL}) WHERE position = 1)
SELECT (SELECT count(*) FROM ({KEYWORD_SEARCH_SQL})) AS keyword_hits,
    (SELECT day FROM best) AS best_day,
    (SELECT avg_likes FROM best) AS best_avg_likes,
    (SELECT count(*) FROM ({MENTION_EDGES_SQL})) AS edge_count,
    (SELECT max_indegree FROM largest) AS max_indegree,
    (SELECT max_outdegree FROM largest) AS max_outdegree,
    ({COHORT_MENTION_RATE_SQL}) AS popular_unpopular,
    ({TRIANGLE_COUNT_SQL}) AS triangle_count,
    (SELECT node FROM leader) AS top_node,
    (SELECT score FROM leader) AS top_score
"""
