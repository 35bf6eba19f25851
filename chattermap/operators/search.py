"""Literal phrase search over post text."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from chattermap.functions.text import LIVE_PHRASES, channel_name, contains_all
from chattermap.plans.checkpoints import Snapshot, checkpoint, snapshot
from chattermap.plans.joins import join_lookup

# Saved searches within these count and size limits are evaluated inline during the scan.
MAX_INLINE_RULES = 200
MAX_INLINE_BYTES = 2**20
ANCHOR_LENGTH = 6


def keyword_search(posts: DataFrame, terms: Iterable[str] = LIVE_PHRASES) -> DataFrame:
    """Return ``id`` and ``text`` of posts that contain every term literally, in any order."""
    return posts.where(contains_all("text", terms)).select("id", "text")


def live_channel_stats(posts: DataFrame) -> DataFrame:
    """Aggregate announcements, distinct authors and mean likes per advertised channel.

    Announcements without a channel are grouped under null.
    """
    return (
        posts.where(contains_all("text", LIVE_PHRASES))
        .groupBy(channel_name("text").alias("channel"))
        .agg(
            F.count("*").alias("announcements"),
            F.count_distinct("twitter_username").alias("authors"),
            F.avg("like_num").alias("avg_likes"),
        )
    )


def saved_search_matches(
    posts: DataFrame, rules: DataFrame, max_inline_rules: int = MAX_INLINE_RULES
) -> DataFrame:
    """Return ``(rule_id, id, twitter_username)`` for each post containing all of a rule's terms.

    Null and empty terms are dropped, and a rule without terms matches nothing. A small rule set
    is applied in one scan without a shuffle; a large one is joined to the posts.
    """
    terms = "array_distinct(filter(terms, term -> term != '')) AS terms"
    valid_rules = snapshot(
        rules.selectExpr("rule_id", terms).where("array_size(terms) > 0")
    )
    texts = posts.where("text IS NOT NULL").select("id", "twitter_username", "text")
    if valid_rules.rows <= max_inline_rules and valid_rules.size <= MAX_INLINE_BYTES:
        matches = _match_inline(texts, valid_rules.frame.collect())
    else:
        matches = _match_by_anchor(texts, valid_rules)
    return matches.select("rule_id", "id", "twitter_username")


def _match_inline(texts: DataFrame, rules: Sequence[Row]) -> DataFrame:
    hits = F.array(
        *(F.when(contains_all("text", rule.terms), rule.rule_id) for rule in rules)
    )
    return texts.withColumn("rule_id", F.explode(hits.cast("array<long>"))).dropna(
        subset="rule_id"
    )


def _match_by_anchor(texts: DataFrame, rules: Snapshot) -> DataFrame:
    """Join character n-grams to a prefix of each rule's longest term, then check all terms."""
    longest_term = (
        "array_max(transform(terms, term -> struct(length(term), term))).term"
    )
    keyed_rules = snapshot(
        rules.frame.selectExpr("*", f"left({longest_term}, {ANCHOR_LENGTH}) AS anchor"),
        lengths="collect_set(length(anchor))",
    )
    patterns = [
        f"(?s)(?=(.{{{length}}}))" for length in keyed_rules.measures["lengths"]
    ]
    ngrams = F.concat(
        *(F.regexp_extract_all("text", F.lit(pattern), 1) for pattern in patterns)
    )
    anchor = F.explode(F.array_distinct(ngrams)).alias("anchor")
    if keyed_rules.is_small:
        candidates = texts.select("*", anchor).join(keyed_rules.join_side, "anchor")
    else:
        # Shuffling the full text once per n-gram would be quadratic in the text length.
        texts_with_id = checkpoint(
            texts.withColumn("row", F.monotonically_increasing_id())
        )
        anchor_matches = join_lookup(
            texts_with_id.select("row", anchor), keyed_rules, "anchor"
        )
        candidates = anchor_matches.join(texts_with_id, "row")
    return candidates.where("forall(terms, term -> contains(text, term))")
