"""Mention event analysis: reciprocity, reply delay and graph growth over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chattermap.functions import times
from chattermap.operators.mentions import (
    filter_links,
    mention_posts,
    timestamped_mentions,
)
from chattermap.plans.checkpoints import checkpoint, snapshot
from chattermap.plans.joins import null_safe_semi_join
from chattermap.plans.ordering import top_per_group


def mutual_mentions(posts: DataFrame) -> DataFrame:
    """Return pairs ``user_a < user_b`` that mention each other, with post counts per direction."""
    return (
        filter_links(mention_posts(posts))
        .groupBy(
            F.least("src", "dst").alias("user_a"),
            F.greatest("src", "dst").alias("user_b"),
        )
        .agg(
            F.expr("count_if(src < dst) AS a_to_b"),
            F.expr("count_if(src > dst) AS b_to_a"),
        )
        .where("a_to_b > 0 AND b_to_a > 0")
    )


def mention_reply_delay(posts: DataFrame, max_delay: int = times.DAY) -> DataFrame:
    """Count each target's mentions and those answered in ``max_delay`` seconds, with mean delay.

    Each pair's events are bucketed into periods of ``max_delay``, so that even the busiest pair
    has at most one row per second, direction and ``periods_back`` in a task. A reply falls in the
    mention's own period or the next, so each mention is also copied to the previous period as a
    reply candidate only.
    """
    events = (
        timestamped_mentions(posts)
        .select("src", "dst", "second")
        .distinct()
        .withColumn("periods_back", F.expr("explode(array(0, 1))"))
        .withColumn(
            "period", times.period_number("second", max_delay) - F.col("periods_back")
        )
    )
    lookahead_window = (
        Window.partitionBy(F.least("src", "dst"), F.greatest("src", "dst"), "period")
        .orderBy(F.desc("second"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    is_forward = F.col("src") < F.col("dst")
    event_time = F.col("second")
    next_forward = F.min(F.when(is_forward, event_time)).over(lookahead_window)
    next_reverse = F.min(F.when(~is_forward, event_time)).over(lookahead_window)
    reply_delay = F.when(is_forward, next_reverse).otherwise(next_forward) - event_time
    return (
        events.withColumn("wait", reply_delay)
        .where("periods_back = 0")
        .selectExpr("dst AS target", f"IF(wait <= {max_delay:d}, wait, NULL) AS delay")
        .groupBy("target")
        .agg(
            F.count("*").alias("mentions"),
            F.count("delay").alias("answered"),
            F.avg("delay").alias("avg_delay_seconds"),
        )
    )


def weekly_top_mentioned(posts: DataFrame, k: int = 10) -> DataFrame:
    """Return each week's top ``k`` targets by distinct authors, with the previous week's count."""
    join_keys = ["week_start", "target"]
    counts = checkpoint(
        timestamped_mentions(posts)
        .groupBy(
            times.utc_week_start("second").alias("week_start"),
            F.col("dst").alias("target"),
        )
        .agg(F.count_distinct("src").alias("authors"))
    )
    top_k = snapshot(
        top_per_group(counts, ["week_start"], [F.desc("authors"), "target"], k)
    )
    prev_week = counts.selectExpr(
        "date_add(week_start, 7) AS week_start", "target", "authors AS previous_authors"
    )
    return (
        top_k.frame.join(
            null_safe_semi_join(prev_week, top_k.select(*join_keys)), join_keys, "left"
        )
        .fillna(0, "previous_authors")
        .select("week_start", "position", "target", "authors", "previous_authors")
    )


def graph_growth(posts: DataFrame) -> DataFrame:
    """Count the links and nodes first seen on each UTC date, with running totals."""
    first_date = F.min("post_date").alias("post_date")
    dated_mentions = timestamped_mentions(posts).withColumn(
        "post_date", times.utc_date("second")
    )
    new_links = checkpoint(dated_mentions.groupBy("src", "dst").agg(first_date))
    endpoints = new_links.selectExpr("explode(array(src, dst)) AS node", "post_date")
    new_nodes = endpoints.groupBy("node").agg(first_date)
    daily = (
        new_links.selectExpr("post_date", "true AS is_link")
        .union(new_nodes.selectExpr("post_date", "false"))
        .groupBy("post_date")
        .agg(
            F.expr("count_if(is_link) AS new_links"),
            F.expr("count_if(NOT is_link) AS new_nodes"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per date.
    running_window = Window.orderBy("post_date")
    return daily.withColumns(
        {
            f"total_{kind}": F.sum(f"new_{kind}").over(running_window)
            for kind in ("links", "nodes")
        }
    )
