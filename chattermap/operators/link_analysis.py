"""Damped PageRank, personalized PageRank and HITS, all computed over distinct links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattermap.functions.rows import aggregate, union_all
from chattermap.operators.mentions import distinct_links
from chattermap.operators.numbering import assign_vertex_ids
from chattermap.plans.adjacency import STEPS_PER_CHECKPOINT, Flow
from chattermap.plans.checkpoints import checkpoint, snapshot
from chattermap.plans.joins import join_lookup

DAMPING = 0.85


def damped_pagerank(
    edges: DataFrame, damping: float = DAMPING, tolerance: float = 9e-4
) -> DataFrame:
    """Compute PageRank (Page et al., 1999) with each score's relative error within ``tolerance``.

    Dangling vertices distribute their score uniformly, which only rescales the solution of
    ``total = 1 + step(total)``. The power series is summed until the latest term is within the
    tolerance at every vertex, which bounds the relative truncation error of every total.

    Only the latest term is propagated, so vertices it no longer reaches drop out. A term is
    checkpointed every few steps, and only those steps include links to dangling vertices. The
    intermediate terms are recovered at the end by propagating the sum of the checkpointed ones.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError(
            "damping must lie in [0, 1) and the tolerance must be positive"
        )
    graph = assign_vertex_ids(distinct_links(edges))
    transitions = graph.shares(damping)
    non_dangling = graph.vertices.where("out_rows > 0").select("node AS dst")
    ones = graph.vertices.frame.selectExpr("node", "1D AS value")
    terms = [ones]
    with Flow(
        join_lookup(transitions, non_dangling, "dst", "left_semi")
    ) as pruned_flow, Flow(transitions) as full_flow:
        while True:
            term = terms[-1]
            for _ in range(STEPS_PER_CHECKPOINT - 1):
                term = pruned_flow.step(term)
            latest_term = snapshot(
                full_flow.step(term), error="coalesce(max(value), 0)"
            )
            if latest_term.measures["error"] <= tolerance:
                break
            terms.append(latest_term.frame)
        checkpointed_sum = checkpoint(
            aggregate(union_all(terms), ["node"], value="sum(value)")
        )
        series_sum = pruned_flow.advance(
            checkpointed_sum, STEPS_PER_CHECKPOINT - 1, plus=checkpointed_sum
        )
        totals = snapshot(full_flow.step(series_sum, plus=ones), mass="sum(value)")
    score = F.col("value") / F.lit(totals.measures["mass"])
    return graph.with_names(totals.frame.select("node", score.alias("score")))


def personalized_pagerank(
    edges: DataFrame, trusted: DataFrame, n_iter: int = 20, damping: float = DAMPING
) -> DataFrame:
    """Compute PageRank with all restarts going to the seed accounts named in ``trusted.node``.

    The result is empty if none of the seeds is in the graph.
    """
    graph = assign_vertex_ids(distinct_links(edges))
    seed_names = trusted.selectExpr("node AS name").distinct()
    seeds = snapshot(
        graph.vertices.frame.join(seed_names, "name", "left_semi").select("node")
    )

    def distribute_to_seeds(mass: float) -> DataFrame:
        return seeds.frame.withColumn("score", F.lit(mass / max(seeds.rows, 1)))

    state = distribute_to_seeds(1.0)
    if not seeds.rows:
        return graph.with_names(state).limit(0)
    # A seed can have two rows in the state: its propagated score and its share of the restart mass.
    with Flow(graph.shares(damping)) as flow:
        for _ in range(n_iter):
            propagated = snapshot(flow.step(state), mass="coalesce(sum(score), 0)")
            state = propagated.frame.union(
                distribute_to_seeds(1 - propagated.measures["mass"])
            )
    scores = state.groupBy("node").agg(F.sum("score").alias("score"))
    return graph.with_names(scores).fillna(0.0, "score")


def hubs_and_authorities(edges: DataFrame, n_iter: int = 20) -> DataFrame:
    """Compute HITS ``hub`` and ``authority`` scores (Kleinberg, 1999), each summing to 1."""
    if n_iter < 1:
        raise ValueError("n_iter must be at least 1")
    graph = assign_vertex_ids(distinct_links(edges))
    forward_edges = graph.edges.selectExpr("src", "dst", "1D AS share")
    reversed_edges = forward_edges.selectExpr("dst AS src", "src AS dst", "share")
    hubs = graph.vertices.frame.selectExpr("node", "1D AS value")
    with Flow(forward_edges) as forward, Flow(reversed_edges) as backward:
        for iteration in range(1, n_iter):
            hubs = backward.step(forward.step(hubs))
            if iteration % 2 == 0:
                hubs = _l1_normalize(hubs)
        authorities = _l1_normalize(forward.step(hubs))
        hubs = _l1_normalize(backward.step(authorities))
    scores = hubs.toDF("node", "hub").join(
        authorities.toDF("node", "authority"), "node", "full"
    )
    return graph.with_names(scores).fillna(0.0, ["hub", "authority"])


def _l1_normalize(values: DataFrame) -> DataFrame:
    materialized = snapshot(values, total="sum(value)")
    return materialized.frame.withColumn(
        "value", F.col("value") / F.lit(materialized.measures["total"])
    )
