"""Extract mentions from posts and build mention graphs.

Terminology used in this package: a post's *target* is the first handle it mentions. *Edges* are
the distinct (author, target) pairs of all posts containing '@', including null endpoints and
self-loops. *Links* are the edges between two different, non-null accounts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattermap.functions.rows import aggregate, evaluate_once
from chattermap.functions.text import (
    ascii_lower,
    first_mention,
    normalize_handle,
    strict_mentions,
)
from chattermap.operators.engagement import timestamped_posts
from chattermap.plans.checkpoints import checkpoint
from chattermap.plans.joins import join_lookup


def mention_posts(posts: DataFrame) -> DataFrame:
    """Return posts containing '@', with the author as ``src`` and the target as ``dst``."""
    filtered_posts = posts.where("contains(text, '@')").withColumn(
        "src", F.col("twitter_username")
    )
    return filtered_posts.withColumn("dst", evaluate_once(first_mention("text")))


def timestamped_mentions(posts: DataFrame) -> DataFrame:
    """Return ``id, src, dst, second`` for validly timestamped posts that target another account."""
    return timestamped_posts(filter_links(mention_posts(posts))).select(
        "id", "src", "dst", "second"
    )


def mention_edges(
    posts: DataFrame, drop_unmatched: bool = False, by: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct ``(src, dst)`` pairs, optionally per group of the ``by`` columns.

    A post with an '@' but no handle yields a null ``dst``, unless ``drop_unmatched`` is set.
    """
    pairs = mention_posts(posts).select(*by, "src", "dst")
    return (pairs.dropna(subset="dst") if drop_unmatched else pairs).distinct()


def filter_links(edges: DataFrame) -> DataFrame:
    """Drop self-loops and edges with a null endpoint."""
    return edges.where("src != dst")


def distinct_links(edges: DataFrame) -> DataFrame:
    """Return deduplicated links as ``(src, dst)``."""
    return filter_links(edges).select("src", "dst").distinct()


def undirected_links(edges: DataFrame) -> DataFrame:
    """Return deduplicated undirected links, normalized so that ``src < dst``."""
    return (
        filter_links(edges)
        .selectExpr("least(src, dst) AS src", "greatest(src, dst) AS dst")
        .distinct()
    )


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Emit each edge in both directions, with ``forward`` true for the original direction."""
    other_cols = [name for name in edges.columns if name not in ("src", "dst")]
    stack_expr = "stack(2, src, dst, true, dst, src, false) AS (src, dst, forward)"
    return edges.selectExpr(stack_expr, *other_cols)


def all_mention_edges(posts: DataFrame) -> DataFrame:
    """Build links from all strict mentions, ignoring ASCII case; ``weight`` is the post count."""
    handles = F.array_distinct(F.transform(strict_mentions("text"), F.lower))
    pairs = posts.where("contains(text, '@')").select(
        ascii_lower("twitter_username").alias("src"), F.explode(handles).alias("dst")
    )
    return filter_links(pairs).groupBy("src", "dst").agg(F.count("*").alias("weight"))


def mention_target_audit(posts: DataFrame) -> DataFrame:
    """Classify each target as an 'author', a 'variant' of an author's handle, or 'unknown'.

    A variant is ``resolved`` to the most active author with the same normalized handle.
    """
    roles = posts.select(
        "twitter_username", first_mention("text").alias("target")
    ).selectExpr(
        "stack(2, twitter_username, 1, 0, target, 0, 1) AS (name, wrote, mentions)"
    )
    counts = aggregate(
        roles.dropna(), ["name"], wrote="sum(wrote)", mentions="sum(mentions)"
    )
    handles = checkpoint(counts.withColumn("plain", normalize_handle("name")))
    authors = handles.where("wrote > 0 AND plain != ''")
    canonical_authors = aggregate(
        authors, ["plain"], owner="min(struct(-wrote, name)).name"
    )
    return join_lookup(
        handles.where("mentions > 0"), canonical_authors, "plain", "left"
    ).selectExpr(
        "name AS target",
        "mentions",
        "IF(wrote > 0, 'author', IF(owner IS NULL, 'unknown', 'variant')) AS status",
        "IF(wrote > 0, name, owner) AS resolved",
    )
