"""Queries that stream a dataset, process all available data, and return the output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chattermap.queries.shared_sql import (
    IS_ANNOUNCEMENT_EXPR,
    EDGES_CTE,
    FEED_CTE,
    TIMESTAMPED_POSTS_CTE,
    TIMESTAMPED_MENTIONS_CTE,
    components_cte,
)
from chattermap.queries.stores import open_store_database, get_job_folder
from chattermap.sources import tables
from chattermap.sources.datasets import read_dataset, read_posts, stream_dataset
from chattermap.streaming.edges import Degrees, TriangleGrowth, WeakComponents
from chattermap.streaming.mentions import (
    AnsweredMentions,
    MentionEdges,
    TrendingTargets,
)
from chattermap.streaming.posts import (
    KeywordAlerts,
    LikeCounts,
    LikesByDay,
    PostingBursts,
)


def stream_keyword_alerts(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Emit one alert per live-stream announcement in the feed, ignoring duplicate deliveries."""
    job = KeywordAlerts(spark, get_job_folder(spark, store, "alerts"))
    return job.catch_up(stream_dataset(spark, data_dir, "post_feed"))


STREAM_KEYWORD_ALERTS_SQL = (
    f"WITH {FEED_CTE} SELECT DISTINCT id, text FROM valid WHERE {IS_ANNOUNCEMENT_EXPR}"
)


def stream_likes_by_day(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Compute average likes per weekday over the deduplicated stream of posts."""
    job = LikesByDay(spark, get_job_folder(spark, store, "likes-by-day"))
    return job.catch_up(stream_dataset(spark, data_dir, "posts"))


STREAM_LIKES_BY_DAY_SQL = """
SELECT left(create_time, 3) AS day, count(*) AS n_posts, avg(like_num) AS avg_likes
FROM (SELECT DISTINCT * FROM posts) GROUP BY ALL
"""


def stream_like_counts(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Track each post's latest like count from streamed updates, and its gain over the archive."""
    job = LikeCounts(spark, get_job_folder(spark, store, "like-counts"))
    job.start_from(read_posts(spark, data_dir))
    return job.catch_up(stream_dataset(spark, data_dir, "like_updates"))


STREAM_LIKE_COUNTS_SQL = """
SELECT *, like_num - (SELECT max(like_num) FROM posts WHERE id = post_id) AS gain
FROM (
    SELECT post_id, first(like_num ORDER BY observed_at DESC, update_id DESC) AS like_num,
        max(observed_at) AS observed_at, count(DISTINCT update_id) AS readings
    FROM like_updates WHERE like_updates.like_num IS NOT NULL GROUP BY post_id)
"""


def stream_posting_bursts(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Find each author's bursts: sessions of at least three posts with gaps of up to 30 minutes."""
    job = PostingBursts(spark, get_job_folder(spark, store, "bursts"))
    return job.catch_up(stream_dataset(spark, data_dir, "posts"))


STREAM_POSTING_BURSTS_SQL = f"""
WITH {TIMESTAMPED_POSTS_CTE},
instants AS (
    SELECT twitter_username, posted, count(DISTINCT id) AS n,
        epoch(posted - lag(posted) OVER (PARTITION BY twitter_username ORDER BY posted)) AS gap
    FROM timed WHERE twitter_username IS NOT NULL AND id IS NOT NULL
    GROUP BY twitter_username, posted),
numbered AS (
    SELECT *,
        count(*) FILTER (gap > 1800) OVER (PARTITION BY twitter_username ORDER BY posted) AS burst
    FROM instants)
SELECT twitter_username, min(posted) AS burst_start, max(posted) AS burst_end,
    sum(n)::BIGINT AS n_posts
FROM numbered GROUP BY twitter_username, burst HAVING n_posts >= 3
"""


def stream_mention_edges(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Build the mention graph incrementally as posts arrive, deduplicating edges."""
    job = MentionEdges(spark, get_job_folder(spark, store, "mention-edges"))
    return job.catch_up(stream_dataset(spark, data_dir, "posts"))


STREAM_MENTION_EDGES_SQL = f"WITH {EDGES_CTE} SELECT * FROM edges"


def stream_trending_targets(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Find accounts mentioned by at least three authors within a one-day sliding window."""
    job = TrendingTargets(spark, get_job_folder(spark, store, "trending"))
    return job.catch_up(stream_dataset(spark, data_dir, "posts"))


STREAM_TRENDING_TARGETS_SQL = f"""
WITH {TIMESTAMPED_MENTIONS_CTE}
SELECT time_bucket(INTERVAL 6 HOUR, posted) - to_hours(back) AS window_start, dst AS target,
    count(DISTINCT src) AS authors
FROM (SELECT *, unnest([0, 6, 12, 18]) AS back FROM mentions) GROUP BY ALL HAVING authors >= 3
"""


def stream_answered_mentions(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Find mentions in the stream of posts that are reciprocated within an hour."""
    job = AnsweredMentions(spark, get_job_folder(spark, store, "answers"))
    return job.catch_up(stream_dataset(spark, data_dir, "posts"))


STREAM_ANSWERED_MENTIONS_SQL = f"""
WITH {TIMESTAMPED_MENTIONS_CTE}
SELECT DISTINCT m.id AS mention_id, a.id AS answer_id,
    date_diff('second', m.posted, a.posted) AS delay_seconds
FROM mentions m JOIN mentions a ON a.src = m.dst AND a.dst = m.src
WHERE delay_seconds BETWEEN 1 AND 3600 AND m.id IS NOT NULL AND a.id IS NOT NULL
"""


def stream_degrees(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Update each vertex's in- and out-degree as new edges stream into the stored graph."""
    job = Degrees(spark, get_job_folder(spark, store, "degrees"))
    job.start_from(read_dataset(spark, data_dir, "graph_edges"))
    return job.catch_up(stream_dataset(spark, data_dir, "edge_batches"))


STREAM_DEGREES_SQL = """
WITH grown AS (
    SELECT * FROM (SELECT src, dst FROM graph_edges UNION SELECT src, dst FROM edge_batches)
    WHERE src IS NOT NULL AND dst IS NOT NULL)
SELECT node, count(*) FILTER (inward) AS in_degree, count(*) FILTER (NOT inward) AS out_degree
FROM (SELECT unnest([src, dst]) AS node, unnest([false, true]) AS inward FROM grown) GROUP BY node
"""


def stream_triangle_growth(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Count directed triangles incrementally as edge batches arrive."""
    job = TriangleGrowth(spark, get_job_folder(spark, store, "triangles"))
    job.start_from(read_dataset(spark, data_dir, "graph_edges"))
    return job.catch_up(stream_dataset(spark, data_dir, "edge_batches"))


STREAM_TRIANGLE_GROWTH_SQL = """
WITH dated AS (
    SELECT src, dst, CASE WHEN count(*) = count(batch_no) THEN min(batch_no) END AS since
    FROM (FROM graph_edges UNION ALL BY NAME FROM edge_batches) WHERE src <> dst GROUP BY ALL),
closed AS (
    SELECT greatest(x.since, y.since, z.since) AS since
    FROM dated x JOIN dated y ON y.src = x.dst JOIN dated z ON z.src = y.dst AND z.dst = x.src
    WHERE x.src < y.src AND x.src < z.src)
SELECT batch_no,
    (SELECT count(*) FROM closed WHERE since = batch_no) AS new_triangles,
    (SELECT count(*) FROM closed WHERE since IS NULL OR since <= batch_no) AS total_triangles
FROM (SELECT DISTINCT batch_no FROM edge_batches)
"""


def stream_weak_components(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Update the weakly connected components as edge batches arrive and save them as a table."""
    job = WeakComponents(spark, get_job_folder(spark, store, "components"))
    job.start_from(read_dataset(spark, data_dir, "graph_edges"))
    components = job.catch_up(stream_dataset(spark, data_dir, "edge_batches"))
    return tables.replace_table(
        components, f"{open_store_database(spark, store)}.components"
    )


STREAM_WEAK_COMPONENTS_SQL = f"""
WITH RECURSIVE arcs AS (
    SELECT unnest([e.src, e.dst]) AS src, unnest([e.dst, e.src]) AS dst
    FROM (FROM graph_edges UNION ALL BY NAME FROM edge_batches) e
    WHERE e.src IS NOT NULL AND e.dst IS NOT NULL),
{components_cte("arcs")}
FROM components
"""
