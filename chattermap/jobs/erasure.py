"""Erase accounts from the posts table and its downstream tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chattermap.functions.rows import aggregate, row_digest
from chattermap.functions.text import HANDLE_PATTERN, first_mention, normalize_handle
from chattermap.operators.mentions import mention_edges
from chattermap.plans.checkpoints import Snapshot, checkpoint, snapshot
from chattermap.plans.joins import join_edge_endpoints, join_lookup
from chattermap.sources import tables

PLACEHOLDER = "[removed]"
_HAS_MULTIPLE_AT_SIGNS = "coalesce(text LIKE '%@%@%', false)"


def erase_accounts(
    accounts: DataFrame, post_table: str, reading_table: str, edge_table: str
) -> DataFrame:
    """Delete the accounts' posts and associated like readings, and redact mentions of the accounts.

    Handles are normalized before matching; those that normalize to null or an empty string are
    never erased. The edge table is rebuilt from the remaining posts, which are returned. Readings
    are deleted first, while the posts still link them to an author, so an interrupted run can be
    safely retried.

    Older table versions remain in storage until its retention policy removes them. Checkpoints
    may also remain, and contain the erased handles and some of the posts that mentioned them.
    """
    spark = accounts.sparkSession
    normalized_handle = normalize_handle("twitter_username").alias("_plain")
    erased_handles = snapshot(
        accounts.select(normalized_handle).where("_plain != ''").distinct()
    )
    posts = spark.table(post_table)
    readings = spark.table(reading_table)

    deleted_ids, multi_mention_posts = _find_deleted_and_multi_mention_posts(
        posts, erased_handles
    )
    retained_readings = join_lookup(
        readings, deleted_ids.distinct(), "post_id", "left_anti"
    )
    tables.replace_table(retained_readings.select(readings.columns), reading_table)

    simple_posts = _erase_from_simple_posts(
        posts.where(f"NOT {_HAS_MULTIPLE_AT_SIGNS}"), erased_handles
    )
    retained_posts = simple_posts.unionByName(
        _redact_mentions(multi_mention_posts, erased_handles)
    )
    cleaned_posts = tables.replace_table(retained_posts, post_table)
    tables.replace_table(mention_edges(cleaned_posts), edge_table)
    return cleaned_posts


def _find_deleted_and_multi_mention_posts(
    posts: DataFrame, erased_handles: Snapshot
) -> tuple[DataFrame, DataFrame]:
    """Return the post ids to delete and the retained posts with multiple '@' signs, in one scan."""
    keyed_posts = posts.select(
        F.col("id").alias("post_id"),
        normalize_handle("twitter_username").alias("_plain"),
        F.when(F.expr(_HAS_MULTIPLE_AT_SIGNS), F.struct("*")).alias("post"),
    )
    erased_authors = erased_handles.select("_plain", "true AS deleted")
    flagged = join_lookup(keyed_posts, erased_authors, "_plain", "left", streamed=True)
    candidates = flagged.where("deleted OR post IS NOT NULL")
    checkpointed = checkpoint(
        candidates.selectExpr("post_id", "IF(deleted, NULL, post) AS post")
    )
    deleted_ids = checkpointed.where("post IS NULL").select("post_id")
    return deleted_ids, checkpointed.where("post IS NOT NULL").select("post.*")


def _erase_from_simple_posts(posts: DataFrame, erased_handles: Snapshot) -> DataFrame:
    """Drop or redact posts with at most one '@', where only the author or one mention can match."""
    edges = posts.select(
        F.struct("*").alias("post"),
        normalize_handle("twitter_username").alias("src"),
        normalize_handle(first_mention("text")).alias("dst"),
    )
    erased_nodes = erased_handles.select("_plain AS node", "true AS erased")
    flagged = join_edge_endpoints(edges, erased_nodes, "left", streamed=True)
    redacted_text = F.regexp_replace("post.text", f"@{HANDLE_PATTERN}", PLACEHOLDER)
    text = F.when(F.col("dst_erased"), redacted_text).otherwise(F.col("post.text"))
    retained = flagged.where("src_erased IS NULL")
    return retained.withColumn("post", F.col("post").withField("text", text)).select(
        "post.*"
    )


def _redact_mentions(posts: DataFrame, erased_handles: Snapshot) -> DataFrame:
    keyed_posts = posts.withColumn("_text", row_digest(["text"]))
    handles = F.explode(F.regexp_extract_all("text", F.lit(f"@({HANDLE_PATTERN})"), 1))
    mentions = keyed_posts.where("contains(text, '@')").select(
        "_text", handles.alias("handle")
    )
    matches = join_lookup(
        mentions.withColumn("_plain", normalize_handle("handle")),
        erased_handles,
        "_plain",
    )
    handles_to_redact = aggregate(matches, ["_text"], _handles="collect_set(handle)")

    def redact_segment(segment: Column) -> Column:
        handle = F.regexp_extract(segment, f"^@({HANDLE_PATTERN})", 1)
        redacted = F.regexp_replace(segment, f"^@{HANDLE_PATTERN}", PLACEHOLDER)
        return F.when(F.array_contains("_handles", handle), redacted).otherwise(segment)

    redacted_text = F.array_join(
        F.transform(F.split("text", "(?=@)"), redact_segment), ""
    )
    text = F.when(F.isnull("_handles"), F.col("text")).otherwise(redacted_text)
    return join_lookup(keyed_posts, handles_to_redact, "_text", "left").withColumn(
        "text", text
    )[posts.columns]
