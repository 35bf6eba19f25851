"""Maintenance jobs for the posts table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chattermap.jobs.updates import update_table, upsert_table
from chattermap.operators.merging import (
    best_post_versions,
    latest_feed_posts,
    latest_like_updates,
)
from chattermap.plans.ordering import explode_positions
from chattermap.sources import tables
from chattermap.sources.feed import valid_lines


def deduplicate_posts(
    spark: SparkSession, table: str, quarantine_table: str
) -> DataFrame:
    """Deduplicate the table to the best version of each post and quarantine rows with a null id.

    The quarantine table is written first and receives only the copies it does not already have,
    so the job can be retried after a failure at any point without losing or duplicating rows.
    """
    posts = spark.table(table)
    tables.create_table(spark, quarantine_table, posts.schema)
    rows_to_quarantine = _except_all(
        posts.where("id IS NULL"), spark.table(quarantine_table)
    )
    tables.append_query(rows_to_quarantine, quarantine_table)
    return tables.replace_table(best_post_versions(posts), table)


def apply_like_readings(
    table: str, like_updates: DataFrame, flag: str | None = None
) -> DataFrame:
    """Update matched posts to their latest like count and set column ``flag`` to true, if given."""
    assignments = {"like_num": "source.like_num", **({flag: "true"} if flag else {})}
    latest_likes = latest_like_updates(like_updates).select("post_id", "like_num")
    return update_table(table, latest_likes, {"id": "post_id"}, assignments)


def merge_feed(table: str, feed: DataFrame, action_col: str | None = None) -> DataFrame:
    """Upsert the latest version of each post in the feed, skipping invalid lines.

    If given, ``action_col`` names the column that records the merge action for each row.
    """
    return upsert_table(table, latest_feed_posts(valid_lines(feed)), ["id"], action_col)


def _except_all(left: DataFrame, right: DataFrame) -> DataFrame:
    """Compute ``exceptAll`` without generating all duplicates of a row in a single task."""
    signed = left.selectExpr("*", "1 AS _sign").unionByName(
        right.selectExpr("*", "-1 AS _sign")
    )
    net_counts = signed.groupBy(left.columns).agg(F.sum("_sign").alias("_surplus"))
    return explode_positions(
        net_counts.where("_surplus > 0"), "_surplus", "_copy"
    ).drop("_copy")
