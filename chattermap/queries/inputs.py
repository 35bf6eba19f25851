"""Shared input readers and defaults for queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chattermap.operators.mentions import mention_edges, mention_posts
from chattermap.plans.checkpoints import checkpoint
from chattermap.sources.datasets import read_posts

# Default start account and hop limit for graph searches.
START_NODE = "A"
MAX_HOPS = 5


def read_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one mention edge per post, for operators that deduplicate in their own shuffle."""
    return mention_posts(read_posts(spark, data_dir)).select("src", "dst")


def read_mention_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read mention edges without checkpointing, for operators that scan them once."""
    return mention_edges(read_posts(spark, data_dir))


def read_checkpointed_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and checkpoint mention edges, for operators that scan them multiple times."""
    return checkpoint(read_mention_edges(spark, data_dir))
