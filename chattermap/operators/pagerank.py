"""Undamped PageRank.

In each iteration, every non-null vertex with outgoing edges distributes its entire score evenly
across them, and every other vertex retains its score. As a result, accounts that mention nobody
accumulate score, and score sent to a null target is lost. Duplicate edge rows each get their own
share. The damped variants are in ``link_analysis``.

The ``rank_*`` functions expose the stages of a single iteration; ``pagerank`` runs multiple
iterations, each as one join and one sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattermap.functions.rows import aggregate, union_all
from chattermap.operators.numbering import assign_vertex_ids
from chattermap.plans.adjacency import Flow
from chattermap.plans.checkpoints import snapshot
from chattermap.plans.joins import join_lookup
from chattermap.plans.ordering import top_rows

# Leaderboard defaults: iteration count, result size, and the nominal account count. Using its
# inverse as the initial score makes scores comparable across graphs of different sizes.
ITERATIONS = 20
DEFAULT_TOP_K = 100
NOMINAL_ACCOUNTS = 779443
# Round scores to this many decimals when comparing, so that summation order does not break ties.
SCORE_DECIMALS = 12


def rank_init(edges: DataFrame, n_nodes: int | None = None) -> DataFrame:
    """Return the initial state ``(node, weight, score)``, with each score ``1 / n_nodes``.

    ``n_nodes`` defaults to the vertex count. ``weight`` is the inverse of the vertex's outgoing
    row count, or null if the vertex is null or has no outgoing edges.
    """
    endpoints = edges.selectExpr("stack(2, src, 1, dst, NULL) AS (node, outgoing)")
    weight = "1 / sum(IF(node IS NULL, NULL, outgoing))"
    vertices = snapshot(aggregate(endpoints, ["node"], weight=weight))
    return vertices.frame.withColumn(
        "score", F.lit(_initial_score(n_nodes, vertices.rows))
    )


def rank_contributions(edges: DataFrame, state: DataFrame) -> DataFrame:
    """Join each edge to its source's ``score`` and ``weight``, dropping null sources."""
    source_scores = state.selectExpr("node AS src", "score", "weight")
    return join_lookup(edges.select("src", "dst"), source_scores, "src")


def rank_inflow(contributions: DataFrame) -> DataFrame:
    """Sum the incoming score per target as ``val``, including the null target."""
    return _sum_contributions_by(contributions, "dst")


def rank_outflow(contributions: DataFrame) -> DataFrame:
    """Sum the outgoing score per source as ``val``."""
    return _sum_contributions_by(contributions, "src")


def rank_balance(edges: DataFrame, state: DataFrame) -> DataFrame:
    """Return one iteration's ``weight``, ``inflow``, ``outflow`` and new ``score`` per vertex."""
    inflow = rank_inflow(rank_contributions(edges, state))
    vertex_totals = aggregate(
        union_all([state, inflow]),
        ["node"],
        weight="max(weight)",
        held="max(score)",
        inflow="coalesce(sum(val), 0)",
    )
    return vertex_totals.selectExpr(
        "node",
        "weight",
        "inflow",
        "IF(weight IS NULL, 0, held) AS outflow",
        "IF(weight IS NULL, held, 0) + IF(node IS NULL, 0, inflow) AS score",
    )


def rank_step(edges: DataFrame, state: DataFrame) -> DataFrame:
    """Return the state ``(node, weight, score)`` after one iteration."""
    return rank_balance(edges, state).select("node", "weight", "score")


class RankFlow(Flow):
    """Score propagation over a graph; dangling vertices retain their score through a self-loop."""

    def __init__(self, edges: DataFrame):
        self.graph = assign_vertex_ids(edges)
        dangling = self.graph.vertices.frame.where("out_rows = 0 OR name IS NULL")
        transitions = self.graph.shares().union(
            dangling.selectExpr("node", "node", "1D")
        )
        super().__init__(transitions)

    def start(self, n_nodes: int | None = None) -> DataFrame:
        """Return the uniform initial state, keyed by vertex ID."""
        score = _initial_score(n_nodes, self.graph.vertices.rows)
        return self.graph.vertices.frame.select("node", F.lit(score).alias("score"))

    def numbered(self, scores: DataFrame) -> DataFrame:
        """Convert scores keyed by name to a state keyed by vertex ID."""
        scores_by_name = scores.selectExpr("node AS scored", "score")
        matched = self.graph.vertices.frame.join(
            scores_by_name, F.expr("name <=> scored")
        )
        return matched.select("node", "score")

    def named(self, state: DataFrame) -> DataFrame:
        """Return ``(node, score)`` for every vertex, keyed by name."""
        return self.graph.with_names(state).fillna(0.0, "score")


def pagerank(
    edges: DataFrame, n_iter: int = ITERATIONS, n_nodes: int | None = None
) -> DataFrame:
    """Compute each vertex's ``score`` after ``n_iter`` iterations.

    Scores start at ``1 / n_nodes``, where ``n_nodes`` defaults to the vertex count.
    """
    with RankFlow(edges) as flow:
        return flow.named(flow.advance(flow.start(n_nodes), n_iter))


def top_scores(scores: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the top ``k`` scores with their ``position``, breaking ties by name, nulls last."""
    order = [F.round("score", SCORE_DECIMALS).desc(), F.asc_nulls_last("node")]
    return top_rows(scores.select("node", "score"), order, k)


def pagerank_top(
    edges: DataFrame,
    k: int = DEFAULT_TOP_K,
    n_iter: int = ITERATIONS,
    n_nodes: int | None = None,
) -> DataFrame:
    """Return the top ``k`` vertices by PageRank as ``(position, node, score)``."""
    return top_scores(pagerank(edges, n_iter, n_nodes), k)


def rank_main_sources(edges: DataFrame, n_iter: int = ITERATIONS) -> DataFrame:
    """Return each non-null target's total score ``received``, top source, and the amount ``sent``.

    Totals cover all iterations. An edge transfers a fixed fraction of its source's score, so it is
    enough to sum each vertex's scores at the start of every iteration. That sum follows the
    recurrence ``cumulative = start + step(cumulative)``.
    """
    if n_iter < 1:
        raise ValueError("n_iter must be at least 1")
    with RankFlow(edges) as flow:
        cumulative = flow.advance(flow.start(), n_iter - 1, plus=flow.start())
    vertices = flow.graph.vertices.frame
    source_scores = vertices.where("out_rows > 0").join(cumulative, "node")
    row_scores = source_scores.selectExpr(
        "node AS src", "name", "score / out_rows AS per_row"
    )
    scored_edges = join_lookup(flow.graph.edges, row_scores, "src")
    contributions = scored_edges.selectExpr(
        "dst AS node", "name", "per_row * copies AS sent"
    )
    top_source = f"min(struct(-round(sent, {SCORE_DECIMALS}), name, sent))"
    totals = aggregate(contributions, ["node"], received="sum(sent)", main=top_source)
    return totals.join(vertices, "node").selectExpr(
        "name AS node", "received", "main.name AS main_source", "main.sent"
    )


def _sum_contributions_by(contributions: DataFrame, key_col: str) -> DataFrame:
    return aggregate(
        contributions, [F.col(key_col).alias("node")], val="sum(weight * score)"
    )


def _initial_score(n_nodes: int | None, vertex_count: int) -> float:
    if n_nodes is not None and n_nodes < 1:
        raise ValueError("n_nodes must be positive")
    return 1 / (n_nodes or vertex_count or 1)
