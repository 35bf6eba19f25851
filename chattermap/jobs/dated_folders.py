"""Date-partitioned Parquet datasets for the ingested feed and the daily author summary."""

from __future__ import annotations

import datetime
from collections.abc import Collection

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from chattermap.functions.rows import union_all
from chattermap.functions.times import utc_date
from chattermap.operators.engagement import daily_author_summary, timestamped_posts
from chattermap.plans.checkpoints import snapshot
from chattermap.plans.joins import filter_new_rows
from chattermap.sources import folders
from chattermap.sources.datasets import POST_COLUMNS, POSTS_SCHEMA
from chattermap.sources.feed import parse_feed
from chattermap.sources.tables import empty_dataframe

LOADED_SCHEMA = f"line_id long, {POSTS_SCHEMA}, received_date date"
QUARANTINE_SCHEMA = "line_id long, payload string, status string, received_date date"
SUMMARY_SCHEMA = (
    "twitter_username string, n_posts long, likes long, likes_7d long, post_date date"
)


def load_feed(feed: DataFrame, posts_folder: str, quarantine_folder: str) -> None:
    """Append valid posts and quarantine invalid lines, partitioning both by ``received_date``.

    Previously loaded lines are skipped, so a load can be safely retried or resumed. This check
    only scans partitions within the batch's date range.
    """
    lines = snapshot(
        parse_feed(feed)
        .withColumn("received_date", F.col("received_at").cast("date"))
        .withColumn("payload", F.expr("IF(status = 'ok', NULL, payload)")),
        first="min(unix_date(received_date))",
        last="max(unix_date(received_date))",
    )
    if not lines.rows:
        return
    min_date, max_date = (
        F.date_from_unix_date(F.lit(lines.measures[key])) for key in ("first", "last")
    )
    in_date_range = F.col("received_date").between(min_date, max_date)
    for folder, schema, status_filter in (
        (posts_folder, LOADED_SCHEMA, "status = 'ok'"),
        (quarantine_folder, QUARANTINE_SCHEMA, "status != 'ok'"),
    ):
        existing = _read_parquet(feed.sparkSession, folder, schema).where(in_date_range)
        new_lines = filter_new_rows(
            lines.where(status_filter), existing, ["line_id"]
        ).select(existing.columns)
        _date_partitioned_writer(new_lines, "received_date").mode("append").parquet(
            folder
        )


def read_loaded_lines(
    spark: SparkSession, posts_folder: str, quarantine_folder: str
) -> DataFrame:
    """Read all loaded lines with their ``status``. Post columns are null for quarantined lines."""
    valid = _read_parquet(spark, posts_folder, LOADED_SCHEMA).withColumn(
        "status", F.lit("ok")
    )
    lines = union_all(
        [valid, _read_parquet(spark, quarantine_folder, QUARANTINE_SCHEMA)]
    )
    return lines.select("line_id", "status", *POST_COLUMNS)


def write_daily_summary(
    posts: DataFrame, folder: str, dates: Collection[datetime.date] | None = None
) -> DataFrame:
    """Write daily author activity for ``dates`` (default: all) and return the full dataset.

    Uses dynamic partition overwrite, so only the dates written are replaced. A late-arriving
    post also affects the rolling seven-day totals of the following six dates.
    """
    if dates is None:
        summary = daily_author_summary(posts)
    else:
        lookback_dates = {
            date - datetime.timedelta(offset) for date in dates for offset in range(7)
        }
        lookback_posts = (
            timestamped_posts(posts)
            .where(utc_date("second").isin(sorted(lookback_dates)))
            .drop("second")
        )
        summary = daily_author_summary(lookback_posts).where(
            F.col("post_date").isin(sorted(dates))
        )
    writer = _date_partitioned_writer(summary, "post_date").option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.mode("overwrite").parquet(folder)
    return _read_parquet(posts.sparkSession, folder, SUMMARY_SCHEMA).select(
        summary.columns
    )


def _date_partitioned_writer(df: DataFrame, date: str) -> DataFrameWriter:
    """Return a date-partitioned writer, rebalanced to avoid small files and split skewed dates."""
    return df.hint("rebalance", date).write.partitionBy(date)


def _read_parquet(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    if not folders.matching_paths(spark, folder):
        return empty_dataframe(spark, schema)
    return spark.read.schema(schema).parquet(folder)
