"""Analyse edges between named account lists, given as ``(twitter_username, cohort)`` rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattermap.operators.mentions import distinct_links
from chattermap.plans.checkpoints import Snapshot, checkpoint, snapshot
from chattermap.plans.joins import join_lookup
from chattermap.plans.ordering import explode_positions, number_rows


def list_edges(edges: DataFrame, members: DataFrame) -> DataFrame:
    """Return each edge once per ``cohort`` that its source belongs to."""
    return _outgoing_edges(edges, _memberships(members)).select("cohort", "src", "dst")


def list_frontier(edges: DataFrame, members: DataFrame) -> DataFrame:
    """Return non-members one hop from each list, with the number of ``members`` linking to them."""
    memberships = _memberships(members)
    return (
        _outgoing_edges(checkpoint(distinct_links(edges)), memberships)
        .groupBy("cohort", F.col("dst").alias("node"))
        .agg(F.count("*").alias("members"))
        .join(memberships.join_side, ["cohort", "node"], "left_anti")
    )


def list_mention_matrix(edges: DataFrame, members: DataFrame) -> DataFrame:
    """For each ordered pair of lists, compute the fraction of the first's edges into the second."""
    memberships = _memberships(members)
    target_counts = checkpoint(
        _outgoing_edges(edges, memberships)
        .groupBy(F.col("cohort").alias("from_cohort"), F.col("dst").alias("node"))
        .count()
    )
    outgoing_counts = target_counts.groupBy("from_cohort").agg(
        F.sum("count").alias("edges_out")
    )
    pair_counts = (
        join_lookup(target_counts, memberships, "node")
        .groupBy("from_cohort", F.col("cohort").alias("to_cohort"))
        .agg(F.sum("count").alias("edges_hit"))
    )
    # The matrix needs every pair of cohorts, so explode each over all row numbers and join on them.
    cohorts = snapshot(
        number_rows(memberships.frame.select("cohort").distinct(), [], ["cohort"])
    )
    rows = cohorts.frame.selectExpr(
        "cohort AS from_cohort", f"{max(cohorts.rows, 1)}L AS n"
    )
    cells = explode_positions(rows.join(outgoing_counts, "from_cohort", "left"), "n")
    return (
        join_lookup(
            cells, cohorts.select("position", "cohort AS to_cohort"), "position"
        )
        .select("from_cohort", "to_cohort", "edges_out")
        .join(pair_counts, ["from_cohort", "to_cohort"], "left")
        .fillna(0, ["edges_out", "edges_hit"])
        .withColumn("rate", F.try_divide("edges_hit", "edges_out"))
    )


def _memberships(members: DataFrame) -> Snapshot:
    return snapshot(
        members.selectExpr("cohort", "twitter_username AS node").dropna().distinct()
    )


def _outgoing_edges(edges: DataFrame, memberships: Snapshot) -> DataFrame:
    return join_lookup(edges, memberships.select("cohort", "node AS src"), "src")
