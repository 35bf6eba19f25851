"""Like metrics aggregated by weekday, hour, author and date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chattermap.functions import times
from chattermap.functions.rows import evaluate_once
from chattermap.plans.checkpoints import checkpoint
from chattermap.plans.joins import join_lookup
from chattermap.plans.ordering import running_total


def timestamped_posts(posts: DataFrame) -> DataFrame:
    """Parse ``create_time`` into an epoch ``second`` column, dropping posts that fail to parse."""
    parsed = posts.withColumn(
        "second", evaluate_once(times.epoch_second("create_time"))
    )
    return parsed.where("second IS NOT NULL")


def likes_by_day(posts: DataFrame) -> DataFrame:
    """Return mean likes per ``day``, the first three characters of the raw ``create_time``."""
    day = times.weekday_prefix("create_time").alias("day")
    return posts.groupBy(day).agg(F.avg("like_num").alias("avg_likes"))


def best_day(posts: DataFrame, k: int = 1) -> DataFrame:
    """Return the top ``k`` days by mean likes, breaking ties alphabetically."""
    sort_cols = [F.desc_nulls_last("avg_likes"), F.asc_nulls_last("day")]
    return likes_by_day(posts).orderBy(*sort_cols).limit(k)


def likes_by_user(posts: DataFrame) -> DataFrame:
    """Return mean likes per author; posts with a null author form one group."""
    return posts.groupBy("twitter_username").agg(F.avg("like_num").alias("avg_likes"))


def best_day_per_user(posts: DataFrame) -> DataFrame:
    """Return each author's weekday with the highest mean likes, along with its post count."""
    weekday_stats = (
        posts.dropna(subset=["twitter_username", "like_num"])
        .withColumn("day", times.weekday_prefix("create_time"))
        .where(F.col("day").isin(*times.WEEKDAYS))
        .groupBy("twitter_username", "day")
        .agg(F.avg("like_num").alias("avg_likes"), F.count("*").alias("n_posts"))
    )
    best_day_expr = F.expr("min(struct(-avg_likes, day, avg_likes, n_posts)) AS best")
    return (
        weekday_stats.groupBy("twitter_username")
        .agg(best_day_expr)
        .select("twitter_username", "best.day", "best.avg_likes", "best.n_posts")
    )


def likes_by_weekday_hour(posts: DataFrame) -> DataFrame:
    """Return the post count, mean likes and exact median likes per weekday and hour.

    The median is computed from a frequency table of like counts, so no task has to hold
    all the values for an hour in memory.
    """
    group_cols = ["day", "hour"]
    frequencies = checkpoint(
        timestamped_posts(posts)
        .withColumns(
            {
                "day": times.weekday_prefix("create_time"),
                "hour": times.utc_hour("second"),
            }
        )
        .groupBy(*group_cols, "like_num")
        .agg(F.count("*").alias("n_posts"), F.count("like_num").alias("n"))
    )
    totals = frequencies.groupBy(*group_cols).agg(F.sum("n").alias("total"))
    cumulative_counts = running_total(
        frequencies, group_cols, ["like_num"], F.col("n"), "up_to"
    )
    lower_median = "min(IF(up_to * 2 >= total, double(like_num), NULL))"
    upper_median = "min(IF(up_to * 2 > total, double(like_num), NULL))"
    return (
        join_lookup(cumulative_counts, totals, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.sum("n_posts").alias("n_posts"),
            F.expr("try_divide(sum(double(like_num) * n), sum(n)) AS avg_likes"),
            F.expr(f"({lower_median} + {upper_median}) / 2 AS median_likes"),
        )
    )


def daily_author_summary(posts: DataFrame) -> DataFrame:
    """Return posts and likes per author and UTC date, with a rolling 7-calendar-day like total."""
    daily = (
        timestamped_posts(posts.dropna(subset="twitter_username"))
        .groupBy("twitter_username", times.utc_date("second").alias("post_date"))
        .agg(
            F.count("*").alias("n_posts"),
            F.zeroifnull(F.sum("like_num")).alias("likes"),
        )
    )
    # There is one row per author and date, so window partition size is bounded by the date range.
    window = Window.partitionBy("twitter_username").orderBy(F.unix_date("post_date"))
    return daily.withColumn("likes_7d", F.sum("likes").over(window.rangeBetween(-6, 0)))
