"""Community detection with a parallel variant of the Louvain method (Blondel et al., 2008).

The *volume* of a vertex or community is its total degree. Community assignments are stored as
*members* rows with the schema ``(node, label, volume)``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame

from chattermap.functions.rows import aggregate
from chattermap.operators.mentions import symmetrize_edges, undirected_links
from chattermap.operators.numbering import compose_labels, assign_vertex_ids
from chattermap.plans.adjacency import Adjacency
from chattermap.plans.checkpoints import Snapshot, Store, scratch_tables, snapshot
from chattermap.plans.joins import join_edge_endpoints, join_lookup

# Below this modularity, concurrent moves degrade the result enough to justify refinement passes.
WEAK_MODULARITY = 0.3
_SWEEPS = 4
_REPAIR_PASSES = 3


@dataclass(frozen=True)
class _WeightedGraph:
    """Symmetric ``arcs (src, dst, weight)``, ``volumes (node, volume)`` and ``total`` volume."""

    arcs: DataFrame
    volumes: Snapshot
    total: float


def mention_communities(edges: DataFrame, min_gain: float = 0.15) -> DataFrame:
    """Return each linked vertex's ``community`` (its smallest member name) and community ``size``.

    Vertices move to the neighbouring community with the highest modularity gain, then each
    community is contracted to a single vertex. Gains diminish quickly, so iteration stops once a
    level's relative gain is at most ``min_gain``. Edge direction is ignored.
    """
    indexed_graph = assign_vertex_ids(undirected_links(edges))
    graph = _WeightedGraph(
        arcs=symmetrize_edges(indexed_graph.edges).selectExpr(
            "src", "dst", "1L AS weight"
        ),
        volumes=indexed_graph.vertices.select(
            "node", "double(in_rows + out_rows) AS volume"
        ),
        total=2.0 * max(indexed_graph.edge_rows, 1),
    )
    with scratch_tables(edges.sparkSession) as store:
        labels, modularity = _run_louvain_levels(graph, min_gain, store)
        if modularity < WEAK_MODULARITY:
            labels = _refine_communities(graph, labels, modularity, store)
    return indexed_graph.named_groups(labels, "community").drop("label")


def _run_louvain_levels(
    graph: _WeightedGraph, min_gain: float, store: Store
) -> tuple[DataFrame, float]:
    """Return the labels and modularity of the last level that improved modularity.

    Neighbours that move concurrently could swap labels indefinitely. To prevent this, communities
    are ordered randomly and sweeps alternate between allowing only downward and only upward moves.
    """
    label_mappings, best_modularity = [], -1.0
    for level in count():
        seeds = [f"{level}, {i}" for i in range(_SWEEPS // 2)]
        move_conditions = [
            f"xxhash64({s}, best) {op} xxhash64({s}, label)"
            for s in seeds
            for op in "<>"
        ]
        members = _run_local_moves(
            graph,
            graph.volumes.select("node", "node AS label", "volume"),
            move_conditions,
        )
        graph, modularity = _contract_graph(graph, members, store)
        if modularity > best_modularity:
            label_mappings.append(members.select("node", "label"))
        if modularity - best_modularity <= min_gain * abs(modularity):
            return compose_labels(label_mappings), max(modularity, best_modularity)
        best_modularity = modularity


def _refine_communities(
    graph: _WeightedGraph, labels: DataFrame, best_modularity: float, store: Store
) -> DataFrame:
    """Rerun local moves on a 40% vertex sample per sweep and return the best labels found."""
    current_members = graph.volumes.frame.join(labels, "node")
    for attempt in range(_REPAIR_PASSES):
        move_conditions = [
            f"pmod(xxhash64({attempt}, {sweep}, dst), 5) < 2"
            for sweep in range(_SWEEPS)
        ]
        members = _run_local_moves(graph, store(current_members), move_conditions)
        _, modularity = _contract_graph(graph, members, store)
        current_members = members.frame
        if modularity > best_modularity:
            labels = current_members.drop("volume")
            best_modularity = modularity
    return labels


def _run_local_moves(
    graph: _WeightedGraph, members: Snapshot, move_conditions: Sequence[str]
) -> Snapshot:
    """Run one sweep per SQL condition, moving each matching vertex to its best community."""
    # Zero-weight self-loops keep a vertex's own community a candidate even with no neighbour in it.
    self_loops = graph.volumes.frame.selectExpr(
        "node AS src", "node AS dst", "0L AS weight", "volume"
    )
    arcs_with_volume = join_lookup(
        graph.arcs, graph.volumes.select("node AS dst", "volume"), "dst"
    )
    with Adjacency(arcs_with_volume.unionByName(self_loops)) as adjacency:
        for condition in move_conditions:
            labels_with_volume = join_lookup(
                members.frame.drop("volume"), _label_volumes(members), "label"
            )
            candidate_moves = _best_labels(
                adjacency.follow(labels_with_volume), graph.total
            )
            label_expr = f"IF({condition}, best, label) AS label"
            members = snapshot(
                candidate_moves.selectExpr("dst AS node", label_expr, "volume")
            )
    return members


def _best_labels(messages: DataFrame, total_volume: float) -> DataFrame:
    """Return the current ``label`` and the ``best`` label by modularity gain for each ``dst``."""
    community_weights = aggregate(
        messages,
        ["dst", "volume", "label", "label_volume"],
        weight="sum(weight)",
        own="bool_or(src = dst)",
    )
    gain_expr = (
        f"weight - volume * (label_volume - IF(own, volume, 0)) / {total_volume!r}D"
    )
    best_label_expr = f"max_by(label, struct({gain_expr}, own, xxhash64(label)))"
    return aggregate(
        community_weights,
        ["dst", "volume"],
        best=best_label_expr,
        label="max(IF(own, label, NULL))",
    )


def _contract_graph(
    graph: _WeightedGraph, members: Snapshot, store: Store
) -> tuple[_WeightedGraph, float]:
    """Contract each community to one vertex and return the new graph and the modularity."""
    labelled_arcs = join_edge_endpoints(graph.arcs, members.select("node", "label"))
    cut_arcs = (
        labelled_arcs.where("src_label != dst_label")
        .groupBy("src_label", "dst_label")
        .sum("weight")
    )
    arcs = store(
        cut_arcs.toDF("src", "dst", "weight"), weight="coalesce(sum(weight), 0)"
    )
    volumes = store(
        _label_volumes(members).toDF("node", "volume"),
        squares="coalesce(sum(volume * volume), 0)",
    )
    internal_fraction = 1 - arcs.measures["weight"] / graph.total
    expected_fraction = volumes.measures["squares"] / graph.total**2
    return (
        _WeightedGraph(arcs.frame, volumes, graph.total),
        internal_fraction - expected_fraction,
    )


def _label_volumes(members: Snapshot) -> DataFrame:
    return aggregate(members.frame, ["label"], label_volume="sum(volume)")
