"""Data quality, search and engagement queries over posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chattermap.jobs.dated_folders import write_daily_summary
from chattermap.operators import engagement, quality, search
from chattermap.queries.shared_sql import (
    IS_ANNOUNCEMENT_EXPR,
    POSTED_AT_EXPR,
    TARGET_EXPR,
    TIMESTAMPED_POSTS_CTE,
)
from chattermap.queries.stores import open_store_database, get_job_folder
from chattermap.sources import tables
from chattermap.sources.datasets import dataset_path, read_dataset, read_posts


def preview_posts(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Save and return three arbitrary posts to verify that the dataset is readable."""
    posts = tables.scan_table(spark, dataset_path(data_dir, "posts"))
    return tables.save_table(
        quality.preview(posts), f"{open_store_database(spark, store)}.preview"
    )


def validate_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stored posts schema and count the rows that fail each data quality check."""
    return quality.validate_posts(
        tables.scan_table(spark, dataset_path(data_dir, "posts"))
    )


VALIDATE_POSTS_SQL = f"""
UNPIVOT (
    SELECT count(*) - count(id) AS null_id,
        count(id) - count(DISTINCT id) AS repeated_id,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM posts)) AS repeated_row,
        count(*) FILTER (regexp_full_match(twitter_username, '[a-zA-Z0-9_.+-]+') IS NOT TRUE)
            AS bad_author,
        count(*) - count({POSTED_AT_EXPR}) AS bad_time,
        count(*) - count(like_num) AS null_likes,
        count(*) FILTER (like_num < 0) AS negative_likes,
        count(*) FILTER (text IS NULL OR text = '') AS no_text,
        count(*) FILTER (contains(text, '@') AND {TARGET_EXPR} IS NULL) AS no_target
    FROM posts
) ON COLUMNS(*) INTO NAME check_name VALUE bad_rows
"""


def keyword_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live stream announcements, defined as posts containing both search phrases."""
    return search.keyword_search(read_posts(spark, data_dir))


KEYWORD_SEARCH_SQL = f"SELECT id, text FROM posts WHERE {IS_ANNOUNCEMENT_EXPR}"


def saved_search_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match posts against all saved search rules in a single query."""
    rules = read_dataset(spark, data_dir, "search_rules")
    return search.saved_search_matches(read_posts(spark, data_dir), rules)


SAVED_SEARCH_MATCHES_SQL = """
WITH rules AS (SELECT rule_id, [term FOR term IN terms IF term <> ''] AS wanted FROM search_rules)
SELECT rule_id, id, twitter_username
FROM rules JOIN posts ON list_bool_and([contains(text, term) FOR term IN wanted])
WHERE len(wanted) > 0 AND text IS NOT NULL
"""


def live_channel_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute announcement count, distinct author count and mean likes per streaming channel."""
    return search.live_channel_stats(read_posts(spark, data_dir))


LIVE_CHANNEL_STATS_SQL = rf"""
SELECT lower(nullif(regexp_extract(text, 'www\.twitch\.[a-z]+/([a-zA-Z0-9_]+)', 1), '')) AS channel,
    count(*) AS announcements, count(DISTINCT twitter_username) AS authors,
    avg(like_num) AS avg_likes
FROM posts WHERE {IS_ANNOUNCEMENT_EXPR} GROUP BY ALL
"""


def likes_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean likes per post by weekday."""
    return engagement.likes_by_day(read_posts(spark, data_dir))


LIKES_BY_DAY_SQL = """
SELECT left(create_time, 3) AS day, avg(like_num) AS avg_likes FROM posts GROUP BY ALL
"""


def best_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekday with the highest mean likes."""
    return engagement.best_day(read_posts(spark, data_dir))


BEST_DAY_SQL = (
    f"{LIKES_BY_DAY_SQL} ORDER BY avg_likes DESC NULLS LAST, day NULLS LAST LIMIT 1"
)


def likes_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean likes per post by author."""
    return engagement.likes_by_user(read_posts(spark, data_dir))


LIKES_BY_USER_SQL = (
    "SELECT twitter_username, avg(like_num) AS avg_likes FROM posts GROUP BY ALL"
)


def best_day_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekday with the highest mean likes for each author."""
    return engagement.best_day_per_user(read_posts(spark, data_dir))


BEST_DAY_PER_USER_SQL = """
SELECT twitter_username, left(create_time, 3) AS day, avg(like_num) AS avg_likes,
    count(*) AS n_posts
FROM posts
WHERE twitter_username IS NOT NULL AND like_num IS NOT NULL
    AND day IN ('Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat', 'Sun')
GROUP BY twitter_username, day
QUALIFY row_number() OVER (PARTITION BY twitter_username ORDER BY avg_likes DESC, day) = 1
"""


def likes_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean and median likes by weekday and hour."""
    return engagement.likes_by_weekday_hour(read_posts(spark, data_dir))


LIKES_BY_WEEKDAY_HOUR_SQL = f"""
WITH {TIMESTAMPED_POSTS_CTE}
SELECT left(create_time, 3) AS day, hour(posted)::INT AS hour, count(*) AS n_posts,
    avg(like_num) AS avg_likes, median(like_num::DOUBLE) AS median_likes
FROM timed GROUP BY ALL
"""


def daily_author_summary(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Write each author's daily post count, likes and rolling 7-day likes, partitioned by date."""
    output_dir = get_job_folder(spark, store, "daily-summary")
    return write_daily_summary(read_posts(spark, data_dir), output_dir)


DAILY_AUTHOR_SUMMARY_SQL = f"""
WITH {TIMESTAMPED_POSTS_CTE},
daily AS (
    SELECT twitter_username, posted::DATE AS post_date, count(*) AS n_posts,
        coalesce(sum(like_num), 0)::BIGINT AS likes
    FROM timed WHERE twitter_username IS NOT NULL GROUP BY ALL)
SELECT *, (
    SELECT sum(likes)::BIGINT FROM daily
    WHERE twitter_username = d.twitter_username
        AND post_date BETWEEN d.post_date - 6 AND d.post_date
) AS likes_7d
FROM daily d
"""
