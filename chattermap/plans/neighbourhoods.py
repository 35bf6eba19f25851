"""Multi-hop neighbour aggregation for vertex state that is too wide to shuffle along each link.

Neighbouring vertices are grouped into clusters (the ``home`` column), and a vertex's values stay in
its cluster's partition between hops. Only messages between clusters are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattermap.functions.rows import aggregate, union_all
from chattermap.plans.checkpoints import (
    Buckets,
    Snapshot,
    checkpoint,
    scratch_buckets,
    snapshot,
)
from chattermap.plans.joins import (
    HotKeys,
    hot_key_threshold,
    join_lookup,
    shuffle_partitions,
)

# A vertex above this degree is a hub, and its adjacency list is split by cluster.
_MAX_NEIGHBOURS_PER_ROW = 256
# A task sorts one copy of the values per link endpoint, and these must fit in memory.
_LINKS_PER_PARTITION = 50_000
_CLUSTERS_PER_PARTITION = 4
_POINTER_JUMPS = 2
# A hop reads the state twice, so the plan doubles with each hop until the state is materialized.
_HOPS_PER_CHECKPOINT = 3


def aggregate_neighbours(
    links: DataFrame,
    initial_exprs: Mapping[str, str],
    rescale: Callable[[DataFrame], DataFrame],
    hops: int,
) -> DataFrame:
    """Sum each ``node``'s values with those of its neighbours, repeating ``hops`` times.

    ``links`` has one ``(src, dst)`` row per pair of neighbours. ``initial_exprs`` maps each column
    to a SQL expression over ``node`` for its initial value. ``rescale`` adjusts each row's values
    after initialization and after every hop, and must preserve the other columns.
    """
    spark = links.sparkSession
    value_cols = list(initial_exprs)

    def init_values(rows: DataFrame) -> DataFrame:
        return rescale(
            rows.selectExpr(
                "*", *(f"{sql} AS {name}" for name, sql in initial_exprs.items())
            )
        )

    if hops < 1:
        return init_values(links.selectExpr("stack(2, src, dst) AS node").distinct())
    stored = snapshot(links)
    min_partitions = min(
        shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    partitions = max(min_partitions, math.ceil(stored.rows / _LINKS_PER_PARTITION))

    with scratch_buckets(spark, partitions) as buckets, ExitStack() as caches:
        vertices, hub_adjacency = _lay_out(stored.frame, buckets)
        state = rescale(
            _aggregate_first_hop(
                vertices, hub_adjacency, init_values, value_cols, partitions
            )
        )
        for hop in range(1, hops):
            if hop % _HOPS_PER_CHECKPOINT == 0:
                state = buckets.store(state, "home")
            # Materialize this cache so its partitioning is known, then unpersist the previous one.
            with caches.pop_all():
                caches.callback(state.persist().unpersist)
                state.write.format("noop").mode("append").save()
            state = rescale(
                _aggregate_hop(state, hub_adjacency, value_cols, partitions)
            )
        return checkpoint(state.select("node", *value_cols))


def _aggregate_first_hop(
    vertices: DataFrame,
    hub_adjacency: DataFrame,
    init_values: Callable[[DataFrame], DataFrame],
    value_cols: Sequence[str],
    partitions: int,
) -> DataFrame:
    """Aggregate the first hop, computing initial values locally from the vertex names."""
    sum_exprs = {name: f"sum({name})" for name in value_cols}
    neighbours = vertices.selectExpr(
        "home", "node AS dst", "circle", "explode(circle.dst) AS node"
    )
    local_messages = init_values(neighbours).selectExpr(
        "home", "dst AS node", *value_cols, "IF(node = dst, circle, NULL) AS circle"
    )
    hub_messages = init_values(
        hub_adjacency.selectExpr("hub_home", "hub", "explode(audience) AS node")
    )
    hub_sums = aggregate(hub_messages, ["hub_home", "hub"], **sum_exprs).toDF(
        "home", "node", *value_cols
    )
    # A union loses its inputs' shared partitioning if the first input is a bucketed table.
    messages = union_all([hub_sums.repartition(partitions, "home"), local_messages])
    return aggregate(
        messages, ["home", "node"], circle="any_value(circle, true)", **sum_exprs
    )


def _aggregate_hop(
    state: DataFrame,
    hub_adjacency: DataFrame,
    value_cols: Sequence[str],
    partitions: int,
) -> DataFrame:
    """Aggregate one hop: clusters send one sum per remote neighbour, hubs one copy per cluster."""
    sum_exprs = {name: f"sum({name})" for name in value_cols}
    outgoing = state.selectExpr("*", "inline(circle) AS (dst_home, dst)")
    local_messages = outgoing.where("home = dst_home").selectExpr(
        "home", "dst AS node", *value_cols, "IF(node = dst, circle, NULL) AS circle"
    )
    partial_sums = aggregate(
        outgoing.where("home != dst_home"), ["home", "dst_home", "dst"], **sum_exprs
    )
    hubs = state.where("size(circle) = 1").selectExpr("node AS hub", *value_cols)
    remote_messages = [
        partial_sums.selectExpr(
            "dst_home AS home", "array(dst) AS audience", *value_cols
        ),
        join_lookup(hub_adjacency, hubs, "hub").select("home", "audience", *value_cols),
    ]
    shuffled = union_all(remote_messages).repartition(partitions, "home")
    messages = union_all(
        [
            local_messages,
            shuffled.selectExpr("home", "explode(audience) AS node", *value_cols),
        ]
    )
    return aggregate(
        messages, ["home", "node"], circle="any_value(circle, true)", **sum_exprs
    )


def _lay_out(links: DataFrame, buckets: Buckets) -> tuple[DataFrame, DataFrame]:
    """Build the vertex table and each hub's per-cluster adjacency lists (``audience``).

    Each vertex has a cluster ID (``home``) and an adjacency list (``circle``). The list holds the
    vertex itself and, unless it is a hub, its neighbours, each with its cluster ID.
    """
    hub_threshold = min(_MAX_NEIGHBOURS_PER_ROW, hot_key_threshold(links.sparkSession))
    arcs = links.selectExpr("stack(2, src, dst, dst, src) AS (node, dst)")
    degrees = aggregate(arcs, ["node"], degree="count(*)")
    hub_nodes = snapshot(degrees.where(f"degree > {hub_threshold}").select("node"))
    neighbour_rows = union_all(
        [join_lookup(arcs, hub_nodes, "node", "left_anti"), hub_nodes.frame]
    )
    grouped = aggregate(
        buckets.deal(neighbour_rows, "node"), ["node"], others="collect_list(dst)"
    )
    neighbours = buckets.store(grouped, "node")
    clusters = _assign_clusters(neighbours, hub_nodes, buckets)
    hubs = snapshot(clusters.join(hub_nodes.join_side, "node").toDF("node", "hub_home"))

    # Links are symmetric, so reversing them gives each neighbour's cluster without another lookup.
    clustered = neighbours.join(
        clusters.hint("shuffle_hash"), "node"
    ).withColumnRenamed("node", "dst")
    arcs_to_hubs = join_lookup(
        arcs, hubs.select("node AS dst", "hub_home AS home"), "dst"
    )
    clustered_arcs = union_all(
        [clustered.selectExpr("explode(others) AS node", "dst", "home"), arcs_to_hubs]
    )
    hub_arcs = join_lookup(clustered_arcs, hubs, "node").withColumnRenamed(
        "node", "hub"
    )
    non_hub_arcs = buckets.deal(
        join_lookup(clustered_arcs, hubs, "node", "left_anti"), "node"
    )
    hub_adjacency = aggregate(
        hub_arcs, ["hub", "hub_home", "home"], audience="collect_list(dst)"
    )
    adjacency = aggregate(
        non_hub_arcs, ["node"], others="collect_list(struct(home, dst))"
    )
    adjacency_expr = (
        "array_append(coalesce(others, array()), struct(home, node AS dst)) AS circle"
    )
    joined = clusters.join(adjacency.hint("shuffle_hash"), "node", "left")
    vertices = buckets.deal(joined.selectExpr("home", "node", adjacency_expr), "home")
    return buckets.store(vertices, "home"), checkpoint(hub_adjacency)


def _assign_clusters(
    neighbours: DataFrame, hubs: Snapshot, buckets: Buckets
) -> DataFrame:
    """Assign vertices that share a leader after pointer jumping to the same cluster.

    A vertex's initial leader has the longest adjacency list among it and its neighbours. Hubs are
    their own leaders, and very large groups are salted across several clusters.
    """
    ranked = neighbours.selectExpr("node AS dst", "size(others) AS rank", "others")
    candidates = ranked.selectExpr("explode(others) AS node", "rank", "dst")
    non_hub_candidates = buckets.deal(
        join_lookup(candidates, hubs, "node", "left_anti"), "node"
    )
    all_candidates = union_all(
        [non_hub_candidates, neighbours.selectExpr("node", "size(others) AS rank")]
    )
    leader_expr = "max(struct(rank, coalesce(dst, node) AS name)).name"
    leaders = snapshot(aggregate(all_candidates, ["node"], leader=leader_expr))
    for _ in range(_POINTER_JUMPS):
        next_leaders = leaders.select("node AS leader", "leader AS next_leader")
        joined = join_lookup(leaders.frame, next_leaders, "leader")
        leaders = snapshot(joined.selectExpr("node", "next_leader AS leader"))
    hot_keys = HotKeys(leaders, ["leader"])
    cluster_id = F.pmod(
        F.xxhash64(*hot_keys.join_keys), buckets.count * _CLUSTERS_PER_PARTITION
    )
    clusters = hot_keys.split(leaders.frame).select("node", cluster_id.alias("home"))
    return buckets.store(buckets.deal(clusters, "node"), "node")
