"""Jobs that create and incrementally update edge tables."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattermap.functions.rows import aggregate, union_all
from chattermap.jobs.updates import upsert_table
from chattermap.operators.degrees import in_degrees
from chattermap.operators.mentions import mention_edges
from chattermap.plans.checkpoints import Snapshot, snapshot
from chattermap.plans.joins import null_safe_semi_join, filter_new_rows
from chattermap.sources import tables
from chattermap.sources.datasets import EDGES_SCHEMA

_ENDS = ["src", "dst"]


def store_mention_edges(posts: DataFrame, table: str) -> DataFrame:
    """Store the mention graph as a new table for the graph jobs; fail if the table exists."""
    return tables.save_table(mention_edges(posts), table)


def load_edges(edges: DataFrame, table: str) -> DataFrame:
    """Append edges without deduplicating, creating the table if it does not exist."""
    tables.create_table(edges.sparkSession, table, EDGES_SCHEMA)
    tables.append_query(edges.select(_ENDS), table)
    return edges.sparkSession.table(table)


def append_batches(batches: DataFrame, table: str) -> DataFrame:
    """Append all rows of each batch in ascending ``batch_no`` order."""
    for batch in _iter_batches(batches):
        load_edges(batch, table)
    return batches.sparkSession.table(table)


def store_distinct_edges(edges: DataFrame, table: str) -> DataFrame:
    """Initialize a table for ``append_missing_batches`` if absent, with a null ``batch_no``."""
    initial_edges = (
        edges.select(_ENDS).distinct().withColumn("batch_no", F.lit(None).cast("long"))
    )
    return tables.save_table_if_absent(initial_edges, table)


def append_missing_batches(batches: DataFrame, table: str) -> DataFrame:
    """Append each batch's distinct edges not yet in the table, in ascending ``batch_no`` order."""
    for batch in _iter_batches(batches):
        _append_missing_edges(
            snapshot(batch.select(*_ENDS, "batch_no").distinct()), table
        )
    return batches.sparkSession.table(table)


def store_graph(posts: DataFrame, edge_table: str, degree_table: str) -> None:
    """Create the mention edge and in-degree tables for ``refresh_graph`` if they do not exist."""
    edges = tables.save_table_if_absent(mention_edges(posts), edge_table)
    tables.save_table_if_absent(in_degrees(edges), degree_table)


def refresh_graph(
    new_posts: DataFrame, edge_table: str, degree_table: str
) -> DataFrame:
    """Add edges from new posts and return the nodes whose in-degree increased.

    The result includes ``old_in_degree`` and ``new_in_degree``. In-degrees of the mentioned nodes
    are recomputed from the edge table rather than incremented, so a retry recovers from a failure
    between the two writes.
    """
    spark = new_posts.sparkSession
    batch_edges = snapshot(mention_edges(new_posts))
    _append_missing_edges(batch_edges, edge_table)

    targets = snapshot(batch_edges.frame.select("dst").distinct())
    new_degrees = in_degrees(
        null_safe_semi_join(spark.table(edge_table), targets)
    ).toDF("node", "new")
    old_degrees = null_safe_semi_join(
        spark.table(degree_table), targets.select("dst AS node")
    ).toDF("node", "old")
    comparison = aggregate(
        union_all([old_degrees, new_degrees]), ["node"], old="max(old)", new="max(new)"
    )
    changed = snapshot(comparison.where("old IS DISTINCT FROM new"))
    if changed.rows:
        upsert_table(
            degree_table, changed.frame.selectExpr("node", "new AS in_degree"), ["node"]
        )
    increased = changed.frame.fillna(0, "old").where("new > old")
    return increased.toDF("node", "old_in_degree", "new_in_degree")


def _append_missing_edges(edges: Snapshot, table: str) -> None:
    tables.append_query(
        filter_new_rows(edges, edges.frame.sparkSession.table(table), _ENDS), table
    )


def _iter_batches(batches: DataFrame) -> Iterator[DataFrame]:
    """Yield each batch in order for a separate write, fetching only batch numbers to the driver."""
    for (batch_no,) in (
        batches.select("batch_no").distinct().orderBy("batch_no").toLocalIterator()
    ):
        yield batches.where(F.col("batch_no").eqNullSafe(batch_no))
