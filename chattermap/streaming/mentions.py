"""Streaming jobs that process mentions in incoming posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chattermap.functions import times
from chattermap.operators.mentions import mention_posts, timestamped_mentions
from chattermap.plans.checkpoints import checkpoint, snapshot
from chattermap.plans.joins import join_many_to_many, filter_new_rows
from chattermap.sources.datasets import EDGES_SCHEMA
from chattermap.streaming.job import (
    StreamJob,
    deduplicate_stream,
    deduplicate_sequential_stream,
)

_EDGE_PERIOD_KEY = ["src", "dst", "period"]


class MentionEdges(StreamJob):
    """Build the mention graph from a post stream, appending each edge when it is first seen."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._edges = self.table("edges", EDGES_SCHEMA)

    def select(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(mention_posts(stream).select("src", "dst"))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._edges.write(batch_id, batch)

    def result(self) -> DataFrame:
        return self._edges.read()


class TrendingTargets(StreamJob):
    """Find targets mentioned in posts by at least ``min_authors`` authors per sliding UTC window.

    A window starts every ``slide`` seconds and is ``slides_per_window`` slides long.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        slide: int = 6 * times.HOUR,
        slides_per_window: int = 4,
        min_authors: int = 3,
    ):
        super().__init__(spark, folder)
        self._slide = slide
        self._slides_per_window = slides_per_window
        self._min_authors = min_authors
        self._key = ["window_start", "target"]
        schema = "window_start timestamp_ntz, target string, authors long"
        self._counts = self.table("counts", schema, self._key)
        self._trending = self.table("trending", schema, self._key)

    def select(self, stream: DataFrame) -> DataFrame:
        last_window = times.period_number("second", self._slide)
        window_id = F.explode(
            F.sequence(last_window - (self._slides_per_window - 1), last_window)
        )
        windowed = timestamped_mentions(stream).select(
            window_id.alias("slide"), "dst", "src"
        )
        return deduplicate_sequential_stream(windowed, "slide").drop("src")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with_window_start = batch.withColumn("second", F.col("slide") * self._slide)
        author_counts = with_window_start.groupBy(
            times.utc_timestamp("second"), "dst"
        ).count()
        self._counts.add(batch_id, author_counts.toDF(*self._key, "authors"))
        updated = self._counts.written_by(batch_id)
        self._trending.write(
            batch_id, updated.where(F.col("authors") >= self._min_authors)
        )

    def result(self) -> DataFrame:
        return self._trending.read()


class AnsweredMentions(StreamJob):
    """Pair each mention with every reciprocal mention posted up to ``max_delay`` seconds later."""

    def __init__(self, spark: SparkSession, folder: str, max_delay: int = times.HOUR):
        super().__init__(spark, folder)
        self._max_delay = max_delay
        mention_schema = f"id long, {EDGES_SCHEMA}, second long, period long"
        self._mentions = self.table(
            "mentions", mention_schema, bucket_by=_EDGE_PERIOD_KEY
        )
        pair_schema = "mention_id long, answer_id long, delay_seconds long"
        self._pairs = self.table(
            "pairs", pair_schema, bucket_by=["mention_id", "answer_id"]
        )

    def select(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(timestamped_mentions(stream).dropna())

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        period = times.period_number("second", 2 * self._max_delay)
        self._mentions.write(batch_id, batch.withColumn("period", period))
        pairs = snapshot(
            self._near_opposites(batch)
            .selectExpr(
                "IF(second < new_second, id, new_id) AS mention_id",
                "IF(second < new_second, new_id, id) AS answer_id",
                "abs(second - new_second) AS delay_seconds",
            )
            .where(F.col("delay_seconds").between(1, self._max_delay))
            .distinct()
        )
        existing = self._pairs.read(before=batch_id, keys=pairs)
        self._pairs.write(batch_id, filter_new_rows(pairs, existing, existing.columns))

    def result(self) -> DataFrame:
        return self._pairs.read()

    def _near_opposites(self, new_mentions: DataFrame) -> DataFrame:
        """Join new mentions to earlier or later reciprocal mentions in nearby time periods."""
        # The match interval of +/- max_delay spans at most two periods.
        first_period = (
            f"floor((second - {self._max_delay:d}) / {2 * self._max_delay:d})"
        )
        lookups = new_mentions.selectExpr(
            "dst AS src",
            "src AS dst",
            f"explode(array({first_period}, {first_period} + 1)) AS period",
            "id AS new_id",
            "second AS new_second",
        )
        candidates = checkpoint(
            self._mentions.read(keys=lookups.select(_EDGE_PERIOD_KEY))
        )
        return join_many_to_many(candidates, lookups, _EDGE_PERIOD_KEY)
