"""Incremental updates to the audience sketch table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from chattermap.operators.sketches import audience_sketches, merge_sketches
from chattermap.sources import tables


def merge_audience_sketches(posts: DataFrame, table: str) -> DataFrame:
    """Merge a batch of posts into the per-target sketches and return the updated table.

    The merge is idempotent and does not rescan previously loaded posts.
    """
    sketches = audience_sketches(posts)
    if posts.sparkSession.catalog.tableExists(table):
        sketches = merge_sketches(sketches.unionByName(posts.sparkSession.table(table)))
    return tables.replace_table(sketches, table)
