"""Streaming jobs for keyword alerts, like metrics and posting bursts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chattermap.functions import times
from chattermap.functions.rows import aggregate, row_digest, union_all
from chattermap.functions.text import LIVE_PHRASES, contains_all
from chattermap.operators.engagement import timestamped_posts
from chattermap.plans.checkpoints import checkpoint, snapshot
from chattermap.sources.datasets import POST_COLUMNS
from chattermap.sources.feed import valid_lines
from chattermap.streaming.batch_table import INITIAL_BATCH_ID
from chattermap.streaming.job import StreamJob, deduplicate_stream


class KeywordAlerts(StreamJob):
    """Emit one alert per distinct ``(id, text)`` in the raw feed that contains all ``terms``."""

    def __init__(
        self, spark: SparkSession, folder: str, terms: Sequence[str] = LIVE_PHRASES
    ):
        super().__init__(spark, folder)
        self._terms = terms
        self._alerts = self.table("alerts", "id long, text string")

    def select(self, stream: DataFrame) -> DataFrame:
        matches = valid_lines(stream).where(contains_all("text", self._terms))
        return deduplicate_stream(matches.select("id", "text"))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._alerts.write(batch_id, batch)

    def result(self) -> DataFrame:
        return self._alerts.read()


class LikesByDay(StreamJob):
    """Track the count and mean likes of deduplicated posts by raw ``create_time`` day prefix."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "day string, n_posts long, n_liked long, likes double"
        self._totals = self.table("totals", schema, ["day"])

    def select(self, stream: DataFrame) -> DataFrame:
        day = times.weekday_prefix("create_time").alias("day")
        posts = stream.select(day, "like_num", row_digest(POST_COLUMNS).alias("digest"))
        return deduplicate_stream(posts).drop("digest")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        deltas = aggregate(
            batch,
            ["day"],
            n_posts="count(*)",
            n_liked="count(like_num)",
            likes="sum(double(like_num))",
        )
        self._totals.add(batch_id, deltas)

    def result(self) -> DataFrame:
        avg_likes = F.try_divide("likes", "n_liked").alias("avg_likes")
        return self._totals.read().select("day", "n_posts", avg_likes)


class LikeCounts(StreamJob):
    """Track each post's latest like count, number of readings, and gain over its archived count."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        reading_schema = (
            "post_id long, like_num long, observed_at timestamp_ntz, update_id long"
        )
        self._latest = self.table(
            "latest", f"{reading_schema}, readings long, gain long", ["post_id"]
        )
        archived_schema = "post_id long, archived long"
        self._archived = self.table("archived", archived_schema, bucket_by=["post_id"])

    def start_from(self, posts: DataFrame) -> None:
        """Store each post's maximum archived like count, unless already initialized."""
        max_likes = (
            posts.dropna(subset=["id", "like_num"]).groupBy("id").max("like_num")
        )
        self._archived.write(INITIAL_BATCH_ID, max_likes.toDF("post_id", "archived"))

    def select(self, stream: DataFrame) -> DataFrame:
        readings = stream.select("post_id", "like_num", "observed_at", "update_id")
        return deduplicate_stream(readings.dropna(subset="like_num"))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        post_ids = snapshot(batch.select("post_id").distinct())
        existing = self._latest.read(before=batch_id, keys=post_ids)
        merged = aggregate(
            union_all([existing, batch.withColumn("readings", F.lit(1))]),
            ["post_id"],
            latest="max(struct(observed_at, update_id, like_num))",
            readings="sum(readings)",
        )
        joined = merged.join(self._archived.read(keys=post_ids), "post_id", "left")
        gain_expr = "latest.like_num - archived AS gain"
        self._latest.write(
            batch_id, joined.selectExpr("post_id", "latest.*", "readings", gain_expr)
        )

    def result(self) -> DataFrame:
        return self._latest.read().drop("update_id")


class PostingBursts(StreamJob):
    """Sessionize posts by author and report sessions with at least ``min_posts`` posts.

    A gap of more than ``max_gap`` seconds starts a new session. Sessions of any size are stored,
    since late posts can extend or merge them.
    """

    def __init__(
        self, spark: SparkSession, folder: str, max_gap: int = 1800, min_posts: int = 3
    ):
        super().__init__(spark, folder)
        self._max_gap = max_gap
        self._min_posts = min_posts
        schema = "author string, first long, last long, n_posts long"
        self._runs = self.table(
            "bursts", schema, ["author", "first"], bucket_by=["author"]
        )

    def select(self, stream: DataFrame) -> DataFrame:
        posts = timestamped_posts(stream).selectExpr(
            "twitter_username AS author", "id", "second"
        )
        return deduplicate_stream(posts.dropna()).drop("id")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # Posts in the same max_gap-long period always share a session. Pre-aggregating by period
        # limits skew: rows per author are bounded by the time range, not by post volume.
        new_intervals = aggregate(
            batch,
            ["author", times.period_number("second", self._max_gap).alias("period")],
            first="min(second)",
            last="max(second)",
            n_posts="count(*)",
        )
        existing_sessions = self._runs.read(
            before=batch_id, keys=batch.select("author")
        )
        intervals = checkpoint(
            self._with_start(union_all([new_intervals, existing_sessions]))
        )
        sessions = aggregate(
            intervals,
            ["author", F.col("start").alias("first")],
            last="max(last)",
            n_posts="sum(n_posts)",
            has_changed="count(period) > 0",
        )
        superseded = intervals.where("period IS NULL AND first != start")
        self._runs.write(batch_id, sessions.where("has_changed"), deleted=superseded)

    def result(self) -> DataFrame:
        bursts = self._runs.read().where(F.col("n_posts") >= self._min_posts)
        return bursts.select(
            F.col("author").alias("twitter_username"),
            times.utc_timestamp("first").alias("burst_start"),
            times.utc_timestamp("last").alias("burst_end"),
            "n_posts",
        )

    def _with_start(self, intervals: DataFrame) -> DataFrame:
        """Add each interval's session ``start``, grouping intervals at most ``max_gap`` apart."""
        author_window = Window.partitionBy("author").orderBy("first", "period")
        prev_end = F.max("last").over(
            author_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        session_start = F.when(
            prev_end.isNull() | (F.col("first") - prev_end > self._max_gap),
            F.col("first"),
        )
        with_boundaries = intervals.withColumn("start", session_start)
        return with_boundaries.withColumn("start", F.max("start").over(author_window))
