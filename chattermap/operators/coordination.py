"""Detect groups of accounts that repeatedly post identical text within a short time window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattermap.functions import times
from chattermap.functions.rows import aggregate, row_digest
from chattermap.operators.components import weak_components
from chattermap.operators.engagement import timestamped_posts
from chattermap.operators.mentions import symmetrize_edges, filter_links
from chattermap.plans.checkpoints import Snapshot, checkpoint, snapshot
from chattermap.plans.joins import join_lookup, join_many_to_many
from chattermap.plans.ordering import top_per_group

_PAIR_KEY = ["src", "dst"]
_BUCKET_KEY = ["text", "period"]


def coordinated_accounts(
    posts: DataFrame, max_gap: int = 300, min_texts: int = 3
) -> DataFrame:
    """Return coordinated authors with their ``partners`` count, ``group_name`` and group ``size``.

    Two authors are partners if they posted at least ``min_texts`` distinct texts within ``max_gap``
    seconds of each other. Groups are the connected components of the partner graph.
    """
    if max_gap < 1 or min_texts < 1:
        raise ValueError("max_gap and min_texts must be positive")
    pairs = checkpoint(
        _find_coordinated_pairs(_co_posting_buckets(posts, max_gap), max_gap, min_texts)
    )
    partner_counts = aggregate(
        symmetrize_edges(pairs), [F.col("src").alias("node")], partners="count(*)"
    )
    groups = weak_components(pairs).join(partner_counts, "node")
    return groups.selectExpr(
        "node twitter_username", "component group_name", "size", "partners"
    )


def _co_posting_buckets(posts: DataFrame, max_gap: int) -> Snapshot:
    """Return the first and last post time per author, text and period.

    Keep only rows where another author posted that text in the same or an adjacent period.
    """
    hashed_posts = timestamped_posts(
        posts.where("twitter_username IS NOT NULL AND text != ''")
    ).select(
        F.col("twitter_username").alias("src"),
        row_digest(["text"]).alias("text"),
        times.period_number("second", max_gap).alias("period"),
        "second",
    )
    buckets = checkpoint(
        aggregate(
            hashed_posts, ["src", *_BUCKET_KEY], first="min(second)", last="max(second)"
        )
    )
    multi_author_buckets = aggregate(
        _explode_adjacent_periods(buckets), _BUCKET_KEY, several="min(src) != max(src)"
    ).where("several")
    return snapshot(
        join_lookup(buckets, multi_author_buckets, _BUCKET_KEY, "left_semi")
    )


def _find_coordinated_pairs(
    buckets: Snapshot, max_gap: int, min_texts: int
) -> DataFrame:
    """Find partner pairs, using prefix filtering to avoid a quadratic self-join on viral texts.

    The rarest of ``min_texts`` shared texts cannot be among either author's ``min_texts - 1`` most
    common ones. Candidates are generated from the other texts, then checked against the common ones.
    """
    author_texts = checkpoint(buckets.frame.select("src", "text").distinct())
    with_frequency = join_lookup(
        author_texts, aggregate(author_texts, ["text"], authors="count(*)"), "text"
    )
    top_texts = top_per_group(
        with_frequency, ["src"], [F.desc("authors"), "text"], min_texts - 1
    )
    ranked_buckets = checkpoint(buckets.frame.join(top_texts, ["src", "text"], "left"))
    rare, common = (
        ranked_buckets.where(f"position IS {null_check}")
        for null_check in ("NULL", "NOT NULL")
    )

    right_cols = (
        "src AS dst",
        *_BUCKET_KEY,
        "first AS other_first",
        "last AS other_last",
    )
    within_gap = f"greatest(first - other_last, other_first - last) <= {max_gap:d}"
    canonical_cols = ("least(src, dst) AS src", "greatest(src, dst) AS dst", "text")
    cooccurrences = join_many_to_many(
        _explode_adjacent_periods(rare), rare.selectExpr(*right_cols), _BUCKET_KEY
    )
    rare_matches = checkpoint(
        cooccurrences.where(within_gap)
        .where("src < dst")
        .selectExpr(*canonical_cols)
        .distinct()
    )

    candidates = symmetrize_edges(checkpoint(rare_matches.select(_PAIR_KEY).distinct()))
    probes = _explode_adjacent_periods(join_many_to_many(common, candidates, ["src"]))
    common_matches = join_lookup(
        probes, buckets.select(*right_cols), ["dst", *_BUCKET_KEY]
    ).where(within_gap)
    shared_texts = filter_links(
        rare_matches.union(common_matches.selectExpr(*canonical_cols))
    )
    text_counts = aggregate(shared_texts, _PAIR_KEY, texts="count(DISTINCT text)")
    return text_counts.where(F.col("texts") >= min_texts).select(_PAIR_KEY)


def _explode_adjacent_periods(buckets: DataFrame) -> DataFrame:
    return buckets.withColumn(
        "period", F.expr("explode(sequence(period - 1, period + 1))")
    )
