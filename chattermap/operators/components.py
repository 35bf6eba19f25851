"""Weakly and strongly connected components of the link graph, with no limit on path length."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame

from chattermap.functions.rows import aggregate, union_all
from chattermap.operators.degrees import vertex_degrees
from chattermap.operators.mentions import (
    symmetrize_edges,
    filter_links,
    undirected_links,
)
from chattermap.operators.numbering import compose_labels, assign_vertex_ids
from chattermap.plans.adjacency import Adjacency
from chattermap.plans.checkpoints import Snapshot, Store, scratch_tables, snapshot
from chattermap.plans.joins import join_edge_endpoints, join_lookup
from chattermap.sources.tables import empty_dataframe

_LABELS = "node long, label long"
_HOPS_PER_PASS = 3
# Labels that have not converged after this many passes are on long paths, so use pointer jumping.
_PASSES_BEFORE_SHORTCUTS = 5


def weak_components(edges: DataFrame) -> DataFrame:
    """Return each linked vertex's ``component`` (smallest member name) and component ``size``."""
    graph = assign_vertex_ids(undirected_links(edges))
    labels = component_labels(graph.edges.select("src", "dst"))
    return graph.named_groups(labels, "component").drop("label")


def component_labels(edges: DataFrame) -> DataFrame:
    """Assign a component ``label`` to each ``node`` of the materialized ``(src, dst)`` edges.

    Each pass contracts the graph by merging every vertex into the minimum vertex within two hops
    under a new random ordering (Lacki et al., 2018). The number of passes is logarithmic in
    component size regardless of diameter, and each pass processes fewer edges.
    """
    label_mappings = []
    with scratch_tables(edges.sparkSession) as store:
        for seed in count():
            label_mappings.append(_min_label_within_two_hops(edges, seed))
            contracted = join_edge_endpoints(edges, label_mappings[-1]).select(
                "src_label", "dst_label"
            )
            remaining = store(undirected_links(contracted.toDF("src", "dst")))
            if not remaining.rows:
                break
            edges = remaining.frame
    return compose_labels(label_mappings)


def strong_components(edges: DataFrame) -> DataFrame:
    """Return each linked vertex's strong ``component``, with its ``size`` and ``closed`` flag.

    A component is closed if it has no outgoing links. Each pass orders the vertices and finds each
    one's minimum ancestor and descendant. If the two are equal, they identify its component. Edges
    whose endpoints have different labels cannot lie within a component, so they are dropped before
    the next pass, which uses a new ordering. The vertex with the highest product of in-degree and
    out-degree sorts first, so that a giant component is resolved immediately.
    """
    spark = edges.sparkSession
    graph = assign_vertex_ids(filter_links(edges))
    active_edges = graph.edges.select("src", "dst")
    resolved_labels = [empty_dataframe(spark, _LABELS)]
    with scratch_tables(spark) as store:
        for seed in count():
            candidate_vertices = snapshot(
                vertex_degrees(active_edges).dropna(),
                busiest="max_by(node, double(in_degree) * out_degree)",
            ).select("node")
            candidate_edges = snapshot(
                join_edge_endpoints(active_edges, candidate_vertices)
            )
            if not candidate_edges.rows:
                break
            min_labels = _propagate_min_labels(
                candidate_edges.frame, candidate_vertices, seed, store
            )
            resolved = min_labels.frame.where("ancestor = descendant")
            resolved_labels.append(resolved.selectExpr("node", "ancestor AS label"))
            same_label_edges = join_edge_endpoints(
                candidate_edges.frame, min_labels.where("ancestor != descendant")
            ).where("src_ancestor = dst_ancestor AND src_descendant = dst_descendant")
            remaining = store(same_label_edges.select("src", "dst"))
            if not remaining.rows:
                break
            active_edges = remaining.frame
        labels = snapshot(union_all(resolved_labels))

    component_edges = join_edge_endpoints(graph.edges, labels, "left").selectExpr(
        "coalesce(src_label, src) AS label", "coalesce(dst_label, dst) AS other"
    )
    non_sink_components = (
        component_edges.where("label != other")
        .selectExpr("label", "true AS has_exit")
        .distinct()
    )
    members = graph.named_groups(labels.frame, "component")
    return join_lookup(members, non_sink_components, "label", "left").selectExpr(
        "node", "component", "size", "has_exit IS NULL AS closed"
    )


def _min_label_within_two_hops(edges: DataFrame, seed: int) -> Snapshot:
    min_label_expr = f"min_by(label, xxhash64({seed}, label))"
    arcs = symmetrize_edges(edges)
    neighbours = arcs.selectExpr("src AS node", "explode(array(src, dst)) AS label")
    one_hop_labels = snapshot(aggregate(neighbours, ["node"], label=min_label_expr))
    messages = join_lookup(
        arcs, one_hop_labels.select("node AS src", "label"), "src"
    ).select("dst", "label")
    return snapshot(
        aggregate(one_hop_labels.frame.union(messages), ["node"], label=min_label_expr)
    )


def _propagate_min_labels(
    edges: DataFrame, vertices: Snapshot, seed: int, store: Store
) -> Snapshot:
    """Propagate the minimum ``ancestor`` forward and ``descendant`` backward until convergence."""

    def min_label_expr(col_name: str) -> str:
        is_pivot = f"{col_name} = {vertices.measures['busiest']}L"
        return f"min_by({col_name}, IF({is_pivot}, {-(2**63)}L, xxhash64({seed}, {col_name})))"

    # Self-loops carry each vertex's own labels, so the state is read only once per hop.
    self_loops = vertices.frame.selectExpr("node AS src", "node AS dst")
    message_exprs = [
        "dst AS node",
        "src = dst AS own",
        "IF(forward OR src = dst, ancestor, dst) AS ancestor",
        "IF(NOT forward OR src = dst, descendant, dst) AS descendant",
    ]
    label_cols = ("ancestor", "descendant")
    changed_expr = " OR ".join(
        f"{min_label_expr(col)} != max(IF(own, {col}, NULL))" for col in label_cols
    )
    min_label_aggs = {col: min_label_expr(col) for col in label_cols}

    state = vertices.frame.selectExpr("node", "node AS ancestor", "node AS descendant")
    with Adjacency(union_all([symmetrize_edges(edges), self_loops])) as adjacency:
        for pass_number in count(1):
            for _ in range(_HOPS_PER_PASS):
                messages = adjacency.follow(state).selectExpr(*message_exprs)
                state = aggregate(
                    messages, ["node"], **min_label_aggs, moved=changed_expr
                )
            state_snapshot = snapshot(state, moved="count_if(moved)").select(
                "node", *label_cols
            )
            if not state_snapshot.measures["moved"]:
                return state_snapshot
            state = state_snapshot.frame
            if pass_number >= _PASSES_BEFORE_SHORTCUTS:
                state = store(_pointer_jump(state_snapshot, label_cols)).frame


def _pointer_jump(labels: Snapshot, label_cols: tuple[str, ...]) -> DataFrame:
    """Replace each label with that vertex's label, relying on reachability being transitive."""
    state = labels.frame
    for col in label_cols:
        joined = join_lookup(
            state, labels.select(f"node AS {col}", f"{col} AS onward"), col
        )
        state = joined.drop(col).withColumnRenamed("onward", col)
    return state
