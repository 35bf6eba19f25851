"""Detect mention cascades, in which mentioned accounts go on to mention others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattermap.functions import times
from chattermap.functions.rows import aggregate, union_all
from chattermap.operators.mentions import timestamped_mentions
from chattermap.plans.checkpoints import checkpoint, scratch_tables
from chattermap.plans.joins import join_lookup


def mention_cascades(posts: DataFrame, max_delay: int = times.DAY) -> DataFrame:
    """Return the root, size, ``depth`` and duration of each cascade with at least two posts.

    A post's parent is the latest post that mentions its author 1 to ``max_delay`` seconds earlier,
    with ties broken by highest id. Posts are deduplicated by id, keeping the earliest row. Roots
    are found by pointer jumping, so the number of iterations is logarithmic in the depth.
    """
    mentions = timestamped_mentions(posts).dropna()
    earliest = aggregate(mentions, ["id"], post="min(struct(second, src, dst))")
    deduped = checkpoint(earliest.select("id", "post.*"))
    parents = join_lookup(
        deduped, _latest_mentions(deduped, max_delay), ["src", "second"]
    )
    with scratch_tables(posts.sparkSession) as store:
        pointers = store(
            parents.selectExpr("id", "src", "second", "ancestor", "1L AS depth")
        )
        while pointers.measures.get("moved", pointers.rows):
            ancestors = pointers.select(
                "id AS ancestor", "ancestor AS higher", "depth AS further"
            )
            updated = join_lookup(
                pointers.frame, ancestors, "ancestor", "left"
            ).selectExpr(
                "id",
                "src",
                "second",
                "coalesce(higher, ancestor) AS ancestor",
                "depth + coalesce(further, 0) AS depth",
                "higher IS NOT NULL AS moved",
            )
            pointers = store(updated, moved="count_if(moved)")
        descendants = pointers.frame.withColumnRenamed("ancestor", "root_id")
        candidates = deduped.selectExpr("id AS root_id", "src", "second", "0L AS depth")
        roots = candidates.join(
            descendants.select("root_id").distinct(), "root_id", "left_semi"
        )
        cascades = aggregate(
            union_all([roots, descendants]),
            ["root_id"],
            root_author="min_by(src, depth)",
            n_posts="count(*)",
            n_authors="count(DISTINCT src)",
            depth="max(depth)",
            duration_seconds="max(second) - min(second)",
        )
        return checkpoint(cascades)


def _latest_mentions(posts: DataFrame, max_delay: int) -> DataFrame:
    """As-of join each author and posting time to the last post mentioning them (``ancestor``).

    Each account's timeline is partitioned into periods, with each period's last mention carried
    into the next. A period has at most two rows per second, however often the account posts or is
    mentioned.
    """
    period = times.period_number("second", max_delay)
    mentions = aggregate(posts, [F.col("dst").alias("src"), "second"], id="max(id)")
    mentions = mentions.withColumn("period", period)
    last_per_period = aggregate(
        mentions, ["src", "period"], last="max(struct(second, id))"
    )
    carried_forward = last_per_period.selectExpr(
        "src", "period + 1 AS period", "last.*"
    )
    post_times = posts.select("src", "second").distinct().withColumn("period", period)
    latest_sql = (
        "max(IF(id IS NULL, NULL, struct(second, id))) "
        "OVER (PARTITION BY src, period ORDER BY second, id NULLS FIRST) AS latest"
    )
    timeline = union_all([mentions, carried_forward, post_times]).selectExpr(
        "*", latest_sql
    )
    matched = timeline.where(f"id IS NULL AND second - latest.second <= {max_delay:d}")
    return matched.selectExpr("src", "second", "latest.id AS ancestor")
