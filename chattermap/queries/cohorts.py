"""Cohort queries for popular authors, unpopular authors and analyst-maintained account lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chattermap.operators import account_lists, popularity
from chattermap.queries.inputs import read_mention_edges, read_checkpointed_edges
from chattermap.queries.shared_sql import (
    IS_ANNOUNCEMENT_EXPR,
    COHORTS_CTE,
    EDGES_CTE,
    TARGET_EXPR,
    TIMESTAMPED_POSTS_CTE,
    TRIANGLES_CTE,
)
from chattermap.sources.datasets import read_dataset, read_posts

_MEMBERS = """
members AS (
    SELECT DISTINCT cohort, twitter_username AS member FROM cohort_members
    WHERE cohort IS NOT NULL AND twitter_username IS NOT NULL)"""


def popularity_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean likes and mean in-degree used as popularity thresholds."""
    edges = read_mention_edges(spark, data_dir)
    return popularity.popularity_thresholds(read_posts(spark, data_dir), edges)


POPULARITY_THRESHOLDS_SQL = f"""
WITH {COHORTS_CTE}
SELECT (SELECT avg(avg_likes) FROM likes) AS mean_likes,
    (SELECT avg(in_degree) FROM targets) AS mean_in_degree
"""


def user_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each author as popular, unpopular or neither, based on likes and in-degree."""
    return popularity.user_cohorts(
        read_posts(spark, data_dir), read_mention_edges(spark, data_dir)
    )


USER_COHORTS_SQL = f"WITH {COHORTS_CTE} SELECT * FROM cohorts"


def popular_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return authors at or above the mean for both likes and in-degree."""
    return popularity.popular_users(
        read_posts(spark, data_dir), read_mention_edges(spark, data_dir)
    )


POPULAR_USERS_SQL = f"WITH {COHORTS_CTE} SELECT * FROM popular"


def unpopular_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return authors below the mean for both likes and in-degree."""
    return popularity.unpopular_users(
        read_posts(spark, data_dir), read_mention_edges(spark, data_dir)
    )


UNPOPULAR_USERS_SQL = f"WITH {COHORTS_CTE} SELECT * FROM unpopular"


def unpopular_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outgoing mention edges of unpopular authors."""
    edges = read_checkpointed_edges(spark, data_dir)
    authors = popularity.unpopular_users(read_posts(spark, data_dir), edges)
    return popularity.cohort_edges(edges, authors)


UNPOPULAR_EDGES_SQL = (
    f"WITH {COHORTS_CTE} FROM edges SEMI JOIN unpopular ON twitter_username = src"
)


def cohort_mention_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of unpopular authors' mention edges that target a popular author."""
    edges = read_checkpointed_edges(spark, data_dir)
    return popularity.upward_mention_rate(read_posts(spark, data_dir), edges)


COHORT_MENTION_RATE_SQL = f"""
WITH {COHORTS_CTE}
SELECT avg((p.twitter_username IS NOT NULL)::INT) AS popular_unpopular
FROM edges JOIN unpopular u ON u.twitter_username = src
LEFT JOIN popular p ON p.twitter_username = dst
"""


def weekly_cohort_mention_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly fraction of unpopular authors' edges that target a popular author."""
    return popularity.weekly_upward_mention_rate(read_posts(spark, data_dir))


WEEKLY_COHORT_MENTION_RATE_SQL = f"""
WITH {TIMESTAMPED_POSTS_CTE},
dated AS (SELECT *, date_trunc('week', posted)::DATE AS week_start FROM timed),
edges AS (
    SELECT DISTINCT week_start, twitter_username AS src, {TARGET_EXPR} AS dst
    FROM dated WHERE contains(text, '@')),
liked AS (
    SELECT week_start, twitter_username AS name,
        avg(like_num) >= avg(avg(like_num)) OVER (PARTITION BY week_start) AS above
    FROM dated GROUP BY week_start, name),
known AS (
    SELECT week_start, dst AS name,
        count(src) >= avg(count(src)) OVER (PARTITION BY week_start) AS above
    FROM edges GROUP BY week_start, name),
clear_cases AS (SELECT * FROM liked JOIN known USING (week_start, name, above)),
rates AS (
    SELECT e.week_start, avg(coalesce(d.above, false)::INT) AS popular_unpopular
    FROM edges e JOIN clear_cases s ON s.week_start = e.week_start AND s.name = src AND NOT s.above
    LEFT JOIN clear_cases d ON d.week_start = e.week_start AND d.name = dst GROUP BY ALL)
SELECT * FROM (SELECT DISTINCT week_start FROM dated) LEFT JOIN rates USING (week_start)
"""


def likes_degree_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson and Spearman correlations between authors' mean likes and in-degree."""
    edges = read_mention_edges(spark, data_dir)
    return popularity.likes_degree_correlation(read_posts(spark, data_dir), edges)


LIKES_DEGREE_CORRELATION_SQL = f"""
WITH {COHORTS_CTE},
ranked AS (
    SELECT avg_likes AS x, in_degree AS y,
        rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2 AS x_rank,
        rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2 AS y_rank
    FROM cohorts WHERE avg_likes IS NOT NULL AND in_degree IS NOT NULL)
SELECT count(*) AS authors, nullif(corr(x, y), 'NaN') AS pearson,
    nullif(corr(x_rank, y_rank), 'NaN') AS spearman
FROM ranked
"""


def influence_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each author's activity, likes, stream announcements, degrees and triangles."""
    edges = read_checkpointed_edges(spark, data_dir)
    return popularity.influence_profile(read_posts(spark, data_dir), edges)


INFLUENCE_PROFILE_SQL = f"""
WITH {TRIANGLES_CTE},
corners AS (SELECT unnest([n1, n2, n3]) AS corner FROM triangles),
authors AS (
    SELECT twitter_username, count(*) AS n_posts, avg(like_num) AS avg_likes,
        count(*) FILTER ({IS_ANNOUNCEMENT_EXPR}) AS announcements
    FROM posts WHERE twitter_username IS NOT NULL GROUP BY ALL)
SELECT *,
    (SELECT count(src) FROM edges WHERE dst = twitter_username) AS in_degree,
    (SELECT count(dst) FROM edges WHERE src = twitter_username) AS out_degree,
    (SELECT count(*) FROM corners WHERE corner = twitter_username) AS triangles
FROM authors
"""


def cohort_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outgoing mention edges of each cohort's members."""
    members = read_dataset(spark, data_dir, "cohort_members")
    return account_lists.list_edges(read_checkpointed_edges(spark, data_dir), members)


COHORT_EDGES_SQL = f"""
WITH {EDGES_CTE}, {_MEMBERS} SELECT cohort, src, dst FROM edges JOIN members ON member = src
"""


def cohort_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cohort's one-hop out-neighbors, excluding its own members."""
    members = read_dataset(spark, data_dir, "cohort_members")
    return account_lists.list_frontier(
        read_dataset(spark, data_dir, "graph_edges"), members
    )


COHORT_FRONTIER_SQL = f"""
WITH {_MEMBERS}
SELECT cohort, dst AS node, count(DISTINCT src) AS members
FROM graph_edges JOIN members m ON member = src
WHERE dst IS NOT NULL AND NOT EXISTS (FROM members WHERE cohort = m.cohort AND member = dst)
GROUP BY ALL
"""


def cohort_mention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each cohort's outgoing mention edges per target cohort."""
    members = read_dataset(spark, data_dir, "cohort_members")
    return account_lists.list_mention_matrix(
        read_checkpointed_edges(spark, data_dir), members
    )


COHORT_MENTION_MATRIX_SQL = f"""
WITH {EDGES_CTE}, {_MEMBERS},
leaving AS (SELECT cohort, dst FROM edges JOIN members ON member = src),
cells AS (
    SELECT cohort AS from_cohort, unnest((SELECT list(DISTINCT cohort) FROM members)) AS to_cohort
    FROM (SELECT DISTINCT cohort FROM members)),
counted AS (
    SELECT *, (SELECT count(*) FROM leaving WHERE cohort = from_cohort) AS edges_out,
        (SELECT count(*) FROM leaving l JOIN members m ON member = dst
            WHERE l.cohort = from_cohort AND m.cohort = to_cohort) AS edges_hit
    FROM cells)
SELECT *, edges_hit / nullif(edges_out, 0) AS rate FROM counted
"""
