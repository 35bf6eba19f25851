"""Model training and inference queries."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from chattermap.models import (
    automation,
    bots,
    embeddings,
    likes,
    live_posts,
    next_mentions,
    segments,
)
from chattermap.operators.mentions import mention_edges
from chattermap.operators.merging import exclude_archived
from chattermap.operators.pagerank import pagerank_top
from chattermap.plans.checkpoints import checkpoint
from chattermap.queries.inputs import START_NODE, read_mentions, read_checkpointed_edges
from chattermap.queries.stores import open_store_database, get_job_folder
from chattermap.sources import tables
from chattermap.sources.datasets import read_dataset, read_posts
from chattermap.sources.feed import parse_posts_permissive, valid_lines
from chattermap.sources.folders import new_folder

EMBEDDINGS_TABLE = "account_embeddings"

logger = logging.getLogger(__name__)


def predict_likes(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Train a model on archived posts and predict like counts for new posts in the feed."""
    posts = read_posts(spark, data_dir)
    model_dir = new_folder(get_job_folder(spark, store, "models"), "likes")
    likes.train_like_model(posts, model_dir)
    logger.info("like model stored in %s", model_dir)
    lines = checkpoint(
        valid_lines(read_dataset(spark, data_dir, "post_feed")).drop("like_num")
    )
    predictions = likes.predict_likes(exclude_archived(lines, posts), model_dir)
    return predictions.select("line_id", "id", "predicted_likes")


def classify_live_posts(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Train on labelled posts and predict each post's probability of announcing a live stream."""
    texts = checkpoint(live_posts.post_texts(read_posts(spark, data_dir)))
    labels = read_dataset(spark, data_dir, "post_labels")
    model_dir = new_folder(get_job_folder(spark, store, "models"), "announcements")
    metrics = live_posts.train_live_classifier(texts, labels, model_dir)
    logger.info("classifier stored in %s: %s", model_dir, metrics.first().asDict())
    return live_posts.classify_texts(texts, model_dir).drop("text")


def predict_mentions(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Predict each author's top ten next mention targets and evaluate them against the feed."""
    database = open_store_database(spark, store)
    history = next_mentions.mention_history(read_posts(spark, data_dir))
    mixture = next_mentions.fit_mixture(history)
    forecast = next_mentions.forecast_mentions(history, mixture)
    predictions = tables.replace_table(forecast.model, f"{database}.predictions")
    actual = mention_edges(
        parse_posts_permissive(read_dataset(spark, data_dir, "post_feed"))
    )
    hits = next_mentions.count_hits(
        actual, model_hits=predictions, baseline_hits=forecast.baseline
    )
    metrics = tables.replace_table(hits, f"{database}.hits")
    logger.info("%s, stored in %s: %s", mixture, database, metrics.first().asDict())
    return predictions


def author_segments(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Group authors into five segments by activity, likes and degrees; save segment profiles."""
    authors = segments.segment_authors(read_posts(spark, data_dir))
    profiles = segments.describe_segments(authors)
    tables.replace_table(profiles, f"{open_store_database(spark, store)}.segments")
    return authors.select("twitter_username", "segment")


def account_embeddings(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Train and save mention graph embeddings for account similarity search and model features."""
    vectors = embeddings.account_embeddings(read_mentions(spark, data_dir))
    return tables.replace_table(
        vectors, f"{open_store_database(spark, store)}.{EMBEDDINGS_TABLE}"
    )


def similar_accounts(
    spark: SparkSession,
    data_dir: str,
    account: str = START_NODE,
    store: str | None = None,
) -> DataFrame:
    """Return the ten nearest neighbors of ``account`` by mention graph embedding.

    Embeddings are read from the store and trained only if their table does not exist.
    """
    table = f"{open_store_database(spark, store)}.{EMBEDDINGS_TABLE}"
    table_exists = spark.catalog.tableExists(table)
    vectors = (
        spark.table(table)
        if table_exists
        else account_embeddings(spark, data_dir, store)
    )
    return embeddings.similar_accounts(vectors, account)


def automated_account_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each author's bot likelihood from timing, text and mentions, with explanations."""
    return automation.automation_scores(read_posts(spark, data_dir))


def classify_bots(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Train on labelled accounts and predict bot probability for archived and reported authors."""
    posts = read_posts(spark, data_dir).unionByName(
        read_dataset(spark, data_dir, "reported_posts")
    )
    features = bots.account_features(posts)
    labels = read_dataset(spark, data_dir, "account_labels")
    model_dir = new_folder(get_job_folder(spark, store, "models"), "bots")
    metrics = bots.train_bot_classifier(features, labels, model_dir)
    logger.info("bot classifier stored in %s: %s", model_dir, metrics.first().asDict())
    predictions = bots.classify_accounts(features, model_dir)
    return predictions.select("twitter_username", "probability", "is_bot")


def pagerank_without_bots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove likely bots from the graph and return the top 100 accounts by undamped PageRank."""
    scores = automated_account_scores(spark, data_dir)
    return pagerank_top(
        automation.remove_bot_edges(read_checkpointed_edges(spark, data_dir), scores)
    )
