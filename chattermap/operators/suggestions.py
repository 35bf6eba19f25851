"""Friend-of-friend suggestions. Two accounts are friends if they link to each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattermap.functions.rows import aggregate, union_all
from chattermap.operators.mentions import symmetrize_edges, distinct_links
from chattermap.plans.checkpoints import Snapshot, checkpoint, snapshot
from chattermap.plans.joins import join_lookup, join_many_to_many
from chattermap.plans.ordering import (
    explode_positions,
    number_rows,
    running_total,
    top_per_group,
)

HUB_DEGREE_THRESHOLD = 128
_PAIR_KEY = ["node", "candidate"]
_FRIENDSHIP_KEY = ["friend", "candidate"]


def contact_suggestions(
    edges: DataFrame, k: int = 5, hub_friends: int = HUB_DEGREE_THRESHOLD
) -> DataFrame:
    """Return each account's top ``k`` candidates by shared friends, excluding those it links to.

    The result is exact. Accounts with the same hubs (friends with more than ``hub_friends``
    friends) are not joined pairwise: candidates are ranked once per hub list, and each account
    takes the top of that ranking. Its remaining friends are joined directly. The cost grows with
    the number of distinct hub lists; ``hub_friends`` affects only the execution strategy.
    """
    pairs = checkpoint(_linked_pairs(edges))
    links = (
        symmetrize_edges(pairs).where("IF(forward, onward, back)").select("src", "dst")
    )
    mutual = symmetrize_edges(pairs.where("onward AND back"))
    friends = snapshot(mutual.selectExpr("src AS friend", "dst AS candidate"))
    node_friends = friends.frame.toDF("friend", "node")

    hub_degrees = (
        node_friends.groupBy("friend").count().where(F.col("count") > hub_friends)
    )
    hub_edges = snapshot(join_lookup(node_friends, hub_degrees, "friend"))
    hubs = _shared_hubs(hub_edges.frame)
    other_friends = checkpoint(
        node_friends.join(hubs.join_side, ["node", "friend"], "left_anti")
    )
    paths = join_many_to_many(other_friends, friends.frame, ["friend"]).where(
        "node != candidate"
    )
    counts = aggregate(paths, _PAIR_KEY, shared_friends="count(*)")
    if hubs.rows:
        hub_friendships = hub_edges.select("friend", "node AS candidate")
        counts = _with_shared_hubs(counts, hubs, hub_friendships, links, k)
    unlinked = counts.where("node != candidate").join(
        links.toDF(*_PAIR_KEY), _PAIR_KEY, "left_anti"
    )
    top_k = top_per_group(
        unlinked, ["node"], [F.desc("shared_friends"), "candidate"], k
    )
    return top_k.select("node", "position", "candidate", "shared_friends")


def _linked_pairs(edges: DataFrame) -> DataFrame:
    """Return one row per linked pair, with ``src < dst`` and direction flags ``onward``, ``back``.

    Duplicates cannot change these aggregates, so Spark deduplicates in the same shuffle.
    """
    endpoints = [
        F.least("src", "dst").alias("src"),
        F.greatest("src", "dst").alias("dst"),
    ]
    return aggregate(
        distinct_links(edges), endpoints, onward="any(src < dst)", back="any(src > dst)"
    )


def _shared_hubs(hub_edges: DataFrame) -> Snapshot:
    """Return ``(node, friend, position)`` for the shared prefix of each account's hub list.

    Hubs are ordered by descending degree, the ``count`` column of ``hub_edges``. Ranking a list
    costs as much as expanding its last hub once per hub in the list. A prefix of length n is
    therefore kept only if at least n accounts share it, which also bounds its length by the
    square root of the number of friendships.
    """
    ranked = number_rows(hub_edges, ["node"], [F.desc("count"), "friend"])
    hub_hash = F.xxhash64("friend").cast("decimal(20)")
    prefixes = checkpoint(
        running_total(ranked, ["node"], ["position"], hub_hash, "list")
    )
    frequent_prefixes = (
        prefixes.groupBy("list", "position").count().where("count >= position")
    )
    shared = join_lookup(
        prefixes, frequent_prefixes.drop("count"), ["list", "position"], "left_semi"
    )
    return snapshot(shared.select("node", "friend", "position"))


def _with_shared_hubs(
    counts: DataFrame, hubs: Snapshot, friends: Snapshot, links: DataFrame, k: int
) -> DataFrame:
    """Add shared hubs to ``counts``, plus candidates that can make the top ``k`` on hubs alone.

    Anyone who outranks such a candidate for a hub list also outranks it in the final result. Each
    account therefore needs only the top ``k`` rows, plus one for itself and one per outgoing link.
    ``friends`` only needs to contain the friendships of hubs.
    """
    sorted_hubs = "sort_array(collect_list(struct(position, friend))).friend"
    depths = aggregate(
        links, [F.col("src").alias("node")], depth=f"count(*) + {k + 1:d}"
    )
    if hubs.is_small:
        # Spark pushes this filter below the aggregation, so other accounts' links are not shuffled.
        depths = depths.join(hubs.join_side, "node", "left_semi")
    node_hubs = snapshot(
        aggregate(hubs.frame, ["node"], hubs=sorted_hubs).join(depths, "node")
    )
    hub_lists = checkpoint(aggregate(node_hubs.frame, ["hubs"], depth="max(depth)"))
    candidates = _candidates_per_hub_list(hub_lists, friends).withColumn(
        "shared_friends", F.lit(0)
    )
    hub_counts = _add_shared_hub_counts(candidates, ["hubs", "candidate"], friends)
    ranked = number_rows(hub_counts, ["hubs"], [F.desc("shared_friends"), "candidate"])
    top_ranked = join_lookup(
        explode_positions(node_hubs.frame, "depth"), ranked, ["hubs", "position"]
    )

    base_counts = checkpoint(counts)
    counts_with_hubs = join_lookup(
        base_counts, node_hubs.select("node", "hubs"), "node"
    )
    updated_counts = _add_shared_hub_counts(counts_with_hubs, _PAIR_KEY, friends)
    combined = union_all(
        [base_counts, updated_counts, top_ranked.select(*_PAIR_KEY, "shared_friends")]
    )
    return aggregate(combined, _PAIR_KEY, shared_friends="max(shared_friends)")


def _add_shared_hub_counts(
    candidates: DataFrame, key: list[str], friends: Snapshot
) -> DataFrame:
    """Increment ``shared_friends`` by the number of ``hubs`` that the candidate is a friend of."""
    probes = candidates.selectExpr("*", "explode_outer(hubs) AS friend")
    joined = join_lookup(
        probes, friends.select("*", "true AS shared"), _FRIENDSHIP_KEY, "left"
    )
    return aggregate(joined, key, shared_friends="max(shared_friends) + count(shared)")


def _candidates_per_hub_list(hub_lists: DataFrame, friends: Snapshot) -> DataFrame:
    """Return a superset of the top ``depth`` candidates by shared hubs for each ``hubs`` list.

    A candidate who shares one hub is found among that hub's friends, ranked by name. One who
    shares several is found in the ranking for the prefix ending at the last shared hub. Lists
    with a common prefix reuse those rankings.
    """
    singletons = "transform(hubs, hub -> array(hub))"
    prefixes = "transform(hubs, (hub, i) -> slice(hubs, 1, i + 1))"
    sublist_expr = f"explode(array_union({singletons}, {prefixes})) AS part"
    sublists = hub_lists.selectExpr("hubs", "depth", sublist_expr).toDF(
        "list", "depth", "hubs"
    )
    rank_keys = checkpoint(
        sublists.selectExpr("hubs", "element_at(hubs, -1) AS friend").distinct()
    )

    single_hub = join_lookup(friends.frame, rank_keys.where("size(hubs) = 1"), "friend")
    candidates = union_all(
        [single_hub.drop("friend"), _multi_hub_candidates(rank_keys, friends)]
    )
    ranked = number_rows(candidates, ["hubs"], [F.desc("other_hubs"), "candidate"])
    top_ranked = join_lookup(
        explode_positions(sublists, "depth"), ranked, ["hubs", "position"]
    )
    return checkpoint(top_ranked.selectExpr("list AS hubs", "candidate").distinct())


def _multi_hub_candidates(rank_keys: DataFrame, friends: Snapshot) -> DataFrame:
    """For each ``hubs`` list, count the ``other_hubs`` shared by each friend of its last hub.

    Friends who share no other hub are omitted. The common friends of two hubs are computed once,
    starting from the lower-degree hub, and reused for all lists that contain both.
    """
    hub_pair_key = ["friend", "other"]
    pairs = rank_keys.selectExpr("*", "explode(array_remove(hubs, friend)) AS other")
    probes = join_many_to_many(
        friends.frame, pairs.select(hub_pair_key).distinct(), ["friend"]
    )
    other_hub_friends = friends.select("friend AS other", "candidate")
    common = checkpoint(
        join_lookup(probes, other_hub_friends, ["other", "candidate"], "left_semi")
    )
    common_per_list = join_many_to_many(common, pairs, hub_pair_key)
    return aggregate(common_per_list, ["hubs", "candidate"], other_hubs="count(*)")
