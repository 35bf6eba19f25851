"""Queries that build the mention graph and compute its degree and time series metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chattermap.jobs.edge_tables import store_mention_edges
from chattermap.operators import cascades, degrees, mentions, timeline
from chattermap.queries.inputs import read_mention_edges
from chattermap.queries.shared_sql import (
    EDGES_CTE,
    LINKS_CTE,
    TARGET_EXPR,
    TIMESTAMPED_MENTIONS_CTE,
)
from chattermap.queries.stores import open_store_database
from chattermap.sources.datasets import read_posts


def mention_edges(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Build the mention graph and save it as a new edge table."""
    table = f"{open_store_database(spark, store)}.mention_edges"
    return store_mention_edges(read_posts(spark, data_dir), table)


MENTION_EDGES_SQL = f"WITH {EDGES_CTE} SELECT * FROM edges"


def all_mention_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build cleaned, weighted edges from all mentions in each post, not just the first."""
    return mentions.all_mention_edges(read_posts(spark, data_dir))


_LOWER = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"
ALL_MENTION_EDGES_SQL = rf"""
SELECT src, dst, count(*) AS weight
FROM (
    SELECT translate(twitter_username, {_LOWER}) AS src,
        unnest(list_distinct(regexp_extract_all(translate(text, {_LOWER}), '\B@(\w+)', 1))) AS dst
    FROM posts)
WHERE src <> dst GROUP BY ALL
"""


def mention_target_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each mention target as a known author, a username variant or unknown."""
    return mentions.mention_target_audit(read_posts(spark, data_dir))


MENTION_TARGET_AUDIT_SQL = f"""
WITH targets AS (SELECT {TARGET_EXPR} AS target, count(*) AS mentions FROM posts GROUP BY ALL),
authors AS (SELECT twitter_username AS author, count(*) AS n FROM posts GROUP BY ALL),
owners AS (
    SELECT rtrim(translate(author, {_LOWER}), '.+-') AS plain,
        first(author ORDER BY n DESC, author) AS owner
    FROM authors WHERE plain <> '' GROUP BY ALL)
SELECT target, mentions,
    CASE WHEN author IS NOT NULL THEN 'author' WHEN owner IS NOT NULL THEN 'variant'
        ELSE 'unknown' END AS status,
    coalesce(author, owner) AS resolved
FROM targets LEFT JOIN authors ON author = target
LEFT JOIN owners ON plain = rtrim(lower(target), '.+-')
WHERE target IS NOT NULL
"""


def vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all vertices of the mention graph, including null."""
    return degrees.vertices(read_mention_edges(spark, data_dir))


VERTICES_SQL = (
    f"WITH {EDGES_CTE} SELECT src AS node FROM edges UNION SELECT dst FROM edges"
)


def in_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct authors who mention each target."""
    return degrees.in_degrees(read_mention_edges(spark, data_dir))


IN_DEGREES_SQL = f"WITH {EDGES_CTE} SELECT dst AS node, count(src) AS in_degree FROM edges GROUP BY ALL"


def out_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct targets that each author mentions."""
    return degrees.out_degrees(read_mention_edges(spark, data_dir))


OUT_DEGREES_SQL = f"""
WITH {EDGES_CTE} SELECT src AS node, count(dst) AS out_degree FROM edges GROUP BY ALL
"""


def vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the in-degree and out-degree of each vertex in the mention graph."""
    return degrees.vertex_degrees(read_mention_edges(spark, data_dir))


VERTEX_DEGREES_SQL = f"""
SELECT v.node, in_degree, out_degree FROM ({VERTICES_SQL}) v
LEFT JOIN ({IN_DEGREES_SQL}) i ON i.node IS NOT DISTINCT FROM v.node
LEFT JOIN ({OUT_DEGREES_SQL}) o ON o.node IS NOT DISTINCT FROM v.node
"""


def max_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum in-degree and out-degree of the mention graph."""
    return degrees.max_degrees(read_mention_edges(spark, data_dir))


MAX_DEGREES_SQL = f"""
SELECT max(in_degree) AS max_indegree, max(out_degree) AS max_outdegree
FROM ({VERTEX_DEGREES_SQL}) HAVING count(*) > 0
"""


def max_degree_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account with the highest in-degree and the one with the highest out-degree."""
    return degrees.max_degree_users(read_mention_edges(spark, data_dir))


MAX_DEGREE_USERS_SQL = f"""
SELECT first(node ORDER BY in_degree DESC NULLS LAST, node) AS max_indegree_user,
    first(node ORDER BY out_degree DESC NULLS LAST, node) AS max_outdegree_user
FROM ({VERTEX_DEGREES_SQL}) WHERE node IS NOT NULL
HAVING count(in_degree) > 0 AND count(out_degree) > 0
"""


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the in-degree and out-degree distributions of the mention graph."""
    return degrees.degree_distribution(read_mention_edges(spark, data_dir))


DEGREE_DISTRIBUTION_SQL = f"""
WITH {LINKS_CTE},
degrees AS (
    SELECT 'in' AS direction, count(dst) AS degree
    FROM linked LEFT JOIN links ON dst = node GROUP BY node
    UNION ALL SELECT 'out', count(src) FROM linked LEFT JOIN links ON src = node GROUP BY node)
SELECT *, (
    SELECT avg((degree >= counts.degree)::INT) FROM degrees WHERE direction = counts.direction
) AS share_at_least
FROM (SELECT direction, degree, count(*) AS nodes FROM degrees GROUP BY ALL) counts
"""


def mutual_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return account pairs that mention each other, with the mention count in each direction."""
    return timeline.mutual_mentions(read_posts(spark, data_dir))


MUTUAL_MENTIONS_SQL = f"""
WITH pairs AS (
    SELECT twitter_username AS src, {TARGET_EXPR} AS dst, count(*) AS n FROM posts GROUP BY ALL)
SELECT a.src AS user_a, b.src AS user_b, a.n AS a_to_b, b.n AS b_to_a
FROM pairs a JOIN pairs b ON a.src = b.dst AND a.dst = b.src WHERE a.src < b.src
"""


def mention_reply_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the mentions each account reciprocates within a day and compute its mean delay."""
    return timeline.mention_reply_delay(read_posts(spark, data_dir))


MENTION_REPLY_DELAY_SQL = f"""
WITH {TIMESTAMPED_MENTIONS_CTE},
waits AS (
    SELECT m.dst, epoch(min(a.posted) - m.posted) AS delay
    FROM mentions m LEFT JOIN mentions a ON a.src = m.dst AND a.dst = m.src
        AND a.posted > m.posted AND a.posted <= m.posted + INTERVAL 1 DAY
    GROUP BY m.src, m.dst, m.posted)
SELECT dst AS target, count(*) AS mentions, count(delay) AS answered,
    avg(delay) AS avg_delay_seconds
FROM waits GROUP BY ALL
"""


def weekly_top_mentioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top ten targets by distinct authors, with the previous week's counts."""
    return timeline.weekly_top_mentioned(read_posts(spark, data_dir))


WEEKLY_TOP_MENTIONED_SQL = f"""
WITH {TIMESTAMPED_MENTIONS_CTE},
weekly AS (
    SELECT date_trunc('week', posted)::DATE AS week_start, dst AS target,
        count(DISTINCT src) AS authors
    FROM mentions GROUP BY ALL)
SELECT w.week_start,
    row_number() OVER (PARTITION BY w.week_start ORDER BY w.authors DESC, w.target) AS position,
    w.target, w.authors, coalesce(p.authors, 0) AS previous_authors
FROM weekly w LEFT JOIN weekly p ON p.target = w.target AND p.week_start = w.week_start - 7
QUALIFY position <= 10
"""


def graph_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and cumulative counts of new edges and vertices in the mention graph."""
    return timeline.graph_growth(read_posts(spark, data_dir))


GRAPH_GROWTH_SQL = f"""
WITH {TIMESTAMPED_MENTIONS_CTE},
link_dates AS (SELECT min(posted)::DATE AS since FROM mentions GROUP BY src, dst),
node_dates AS (
    SELECT min(posted)::DATE AS since
    FROM (SELECT unnest([src, dst]) AS node, posted FROM mentions) GROUP BY node)
SELECT post_date,
    (SELECT count(*) FROM link_dates WHERE since = post_date) AS new_links,
    (SELECT count(*) FROM node_dates WHERE since = post_date) AS new_nodes,
    (SELECT count(*) FROM link_dates WHERE since <= post_date) AS total_links,
    (SELECT count(*) FROM node_dates WHERE since <= post_date) AS total_nodes
FROM (SELECT DISTINCT since AS post_date FROM link_dates)
"""


def mention_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize cascades where mentioned accounts then mention others, with each root author."""
    return cascades.mention_cascades(read_posts(spark, data_dir))


MENTION_CASCADES_SQL = f"""
WITH RECURSIVE {TIMESTAMPED_MENTIONS_CTE},
kept AS (SELECT DISTINCT ON (id) * FROM mentions WHERE id IS NOT NULL ORDER BY posted, src, dst),
parents AS (
    SELECT c.id, first(p.id ORDER BY p.posted DESC, p.id DESC) AS parent
    FROM kept c JOIN kept p ON p.dst = c.src
    WHERE date_diff('second', p.posted, c.posted) BETWEEN 1 AND 86400 GROUP BY c.id),
members(id, root_id, steps) AS (
    SELECT id, id, 0::BIGINT FROM kept ANTI JOIN parents USING (id)
    UNION ALL SELECT p.id, root_id, steps + 1 FROM members m JOIN parents p ON parent = m.id)
SELECT root_id, arg_min(src, steps) AS root_author, count(*) AS n_posts,
    count(DISTINCT src) AS n_authors, max(steps) AS depth,
    date_diff('second', min(posted), max(posted)) AS duration_seconds
FROM members JOIN kept USING (id) GROUP BY root_id HAVING n_posts > 1
"""
