"""Test triangles, components, cores, communities and suggestions against brute-force references."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, pairwise, permutations

import pytest

from chattermap.operators import (
    audiences,
    communities,
    components,
    numbering,
    triangles,
)
from chattermap.operators.suggestions import contact_suggestions
from chattermap.queries.mentions import MENTION_EDGES_SQL
from tests import brute_force
from tests.examples import GRAPH, generate_random_edges
from tests.support import (
    NO_BROADCAST_CONF,
    assert_rows_equal,
    create_edges_df,
    measured_work,
    settings,
    fetch_sql_rows,
)


@pytest.mark.parametrize(
    ("edges", "expected"),
    [
        (GRAPH, ["AEH", "AFH", "AGH"]),
        (["ab", "bc", "ac"], []),
        (["ab", "bc", "ca"] * 2, ["abc"]),
        (list(permutations("abc", 2)), ["abc", "cba"]),
        (["aa", "ab", "ba", ("b", None), (None, "a")], []),
        ([("u2", "u3"), ("u3", "u10"), ("u10", "u2")], [("u10", "u2", "u3")]),
    ],
)
def test_triangles_are_directed_cycles(spark, edges, expected):
    assert_rows_equal(
        triangles.directed_triangles(create_edges_df(spark, edges)), expected
    )


def test_triangles_with_hubs(spark, either_scale):
    edges = generate_random_edges(40, 500, seed=1, hubs=2)
    assert_rows_equal(
        triangles.directed_triangles(create_edges_df(spark, edges)),
        brute_force.find_triangles(edges),
    )


def test_triangles_and_suggestions_avoid_self_join_of_hub_neighbors(spark):
    # A self-join of the hub's neighbors would produce 2.5 billion rows.
    path_df = spark.range(50_000).selectExpr(
        "string(id) AS n", "string(id + 1) AS next"
    )
    edges_df = path_df.selectExpr("stack(3, 'hub', n, n, 'hub', n, next) AS (src, dst)")
    assert_rows_equal(triangles.triangle_count(edges_df), [(49_999,)])
    suggestions_df = contact_suggestions(edges_df)
    assert suggestions_df.count() == 5 * 50_000


def test_vertex_id_assignment_recovers_from_hash_collision(spark, monkeypatch):
    def hash_with_initial_collision(column: str, seed: int) -> str:
        return f"xxhash64({seed}, {column})" if seed else f"bigint(length({column}))"

    monkeypatch.setattr(numbering, "_number", hash_with_initial_collision)
    graph = numbering.assign_vertex_ids(create_edges_df(spark, GRAPH))
    assert graph.vertices.frame.select("node").distinct().count() == 8
    assert graph.edges.distinct().count() == len(GRAPH)


def test_weak_components_of_long_path_and_sparse_graph(spark, either_scale):
    edges = [
        *pairwise(f"chain{i}" for i in range(400)),
        *generate_random_edges(300, 200, seed=2),
    ]
    components_df = components.weak_components(create_edges_df(spark, edges))
    assert_rows_equal(components_df, brute_force.weak_components(edges))


def test_strong_components_of_long_cycle_and_chained_cycles(spark):
    edges = [(f"ring{i}", f"ring{(i + 1) % 150}") for i in range(150)]
    for i in range(12):
        edges += [(f"a{i}", f"b{i}"), (f"b{i}", f"a{i}"), (f"b{i}", f"a{i + 1}")]
    components_df = components.strong_components(create_edges_df(spark, edges))
    assert_rows_equal(components_df, brute_force.strong_components(edges))


def test_strong_components_with_hubs(spark, large_scale):
    edges = generate_random_edges(50, 110, seed=3, hubs=2)
    components_df = components.strong_components(create_edges_df(spark, edges))
    assert_rows_equal(components_df, brute_force.strong_components(edges))


def assert_good_communities(rows, edges, share: float = 0.9) -> None:
    community_by_node = {row.node: row.community for row in rows}
    component_by_node = {
        node: label for node, label, _ in brute_force.weak_components(edges)
    }
    community_sizes = Counter(community_by_node.values())
    assert len(rows) == len(component_by_node)
    for row in rows:
        assert community_by_node[row.community] == row.community <= row.node
        assert row["size"] == community_sizes[row.community]
        assert component_by_node[row.node] == component_by_node[row.community]
    baseline_modularity = brute_force.modularity(edges, brute_force.louvain(edges))
    assert (
        brute_force.modularity(edges, community_by_node) >= share * baseline_modularity
    )


def test_community_detection_on_planted_cliques_with_hub(spark, large_scale):
    cliques = [[f"{letter}{i}" for i in range(6)] for letter in "abcde"]
    edges = [pair for clique in cliques for pair in combinations(clique, 2)]
    edges += [("hub", node) for clique in cliques for node in clique[:2]]
    edges += [("x", ""), ("x", "x"), (None, "a1")]
    assert_good_communities(
        communities.mention_communities(create_edges_df(spark, edges)).collect(), edges
    )


def test_community_detection_with_three_dominant_hubs(spark, tiny_data):
    edges = fetch_sql_rows(tiny_data, MENTION_EDGES_SQL)
    edges += [
        (f"hub{i}", node)
        for node in brute_force.build_undirected_adjacency(edges)
        for i in range(3)
    ]
    rows = communities.mention_communities(create_edges_df(spark, edges)).collect()
    assert_good_communities(rows, edges, share=0.8)


@pytest.mark.parametrize("hub_friends", [100, 6, 0])
def test_suggestions_are_exact_for_any_hub_threshold(spark, hub_friends):
    mutual_pairs = generate_random_edges(60, 200, seed=5, hubs=3)
    edges = (
        mutual_pairs
        + [(dst, src) for src, dst in mutual_pairs]
        + [("u9", f"u{i}") for i in range(55)]
    )
    suggestions_df = contact_suggestions(create_edges_df(spark, edges), 5, hub_friends)
    assert_rows_equal(suggestions_df, brute_force.contact_suggestions(edges))


def test_suggestions_through_hubs_with_salted_joins(spark, large_scale):
    mutual_pairs = generate_random_edges(30, 90, seed=6, hubs=2)
    edges = mutual_pairs + [(dst, src) for src, dst in mutual_pairs]
    suggestions_df = contact_suggestions(
        create_edges_df(spark, edges), 3, hub_friends=5
    )
    assert_rows_equal(suggestions_df, brute_force.contact_suggestions(edges, 3))


@pytest.mark.parametrize("hub_friends", [100, 2])
def test_suggestions_ignore_nulls_and_duplicates_and_respect_edge_direction(
    spark, hub_friends
):
    names = ["", "A", "a", "a ", "é", "\uffff", "😀", "m", None]
    edges = [edge for name in names for edge in [("m", name), (name, "m")]]
    edges += [("A", "a"), ("😀", ""), ("fan", "m"), ("m", "idol")]
    suggestions_df = contact_suggestions(
        create_edges_df(spark, edges * 2), 5, hub_friends
    )
    assert_rows_equal(suggestions_df, brute_force.contact_suggestions(edges))
    assert_rows_equal(contact_suggestions(create_edges_df(spark, [])), [])


def test_mutual_edge_detection_adds_no_extra_shuffle(spark):
    one_way_df = spark.range(20_000).selectExpr(
        "string(id) AS src", "string(id + 1) AS dst"
    )
    edges_df = one_way_df.union(
        create_edges_df(spark, ["ab", "ba", "bc", "cb"])
    ).distinct()
    with settings(spark, NO_BROADCAST_CONF), measured_work(spark) as metrics:
        assert_rows_equal(
            contact_suggestions(edges_df), [("a", 1, "c", 1), ("c", 1, "a", 1)]
        )
    # Edges are shuffled once for deduplication and once to filter out candidates.
    assert metrics.rows_shuffled < 2.5 * 20_000


def test_hub_adds_no_shuffle_of_unrelated_accounts(spark):
    mutual_pairs_df = spark.range(20_000).selectExpr(
        "string(id) AS src", "string(id ^ 1) AS dst"
    )
    star_df = spark.range(200).selectExpr(
        "stack(2, 'hub', 'fan' || id, 'fan' || id, 'hub')"
    )
    # The hub's mutual edges fit under the broadcast threshold; those of the full graph do not.
    broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "32k"}
    with settings(spark, broadcast_conf), measured_work(spark) as metrics:
        assert contact_suggestions(mutual_pairs_df.union(star_df)).count() == 5 * 200
    assert metrics.rows_shuffled < 8 * 20_000


def test_suggestions_avoid_join_explosion_with_twelve_shared_hubs(spark):
    # A self-join of just one hub's neighbors would produce 400 million rows.
    mutual_pairs_df = spark.range(12 * 20_000).selectExpr(
        "'hub' || id % 12 a", "string(id DIV 12) b"
    )
    with measured_work(spark) as metrics:
        suggestions_df = contact_suggestions(
            mutual_pairs_df.selectExpr("stack(2, a, b, b, a) AS (src, dst)")
        )
        counts = suggestions_df.groupBy("shared_friends").count().collect()
    assert_rows_equal(counts, [(12, 5 * 20_000), (20_000, 5 * 12)])
    assert metrics.rows_shuffled < 100 * 12 * 20_000


@pytest.mark.parametrize(("threshold", "min_size"), [(0.5, 3), (0.05, 1), (0.8, 2)])
def test_similar_audiences_match_brute_force(spark, threshold, min_size):
    rng = random.Random(8)
    edges = generate_random_edges(30, 150, seed=8)
    for target in range(60):
        author_pool = [f"fan{target % 3}_{i}" for i in range([6, 15, 50][target % 3])]
        authors = rng.sample(author_pool, rng.randint(2, len(author_pool)))
        edges += [(author, f"star{target}") for author in [*authors, "bot"]]
    result_df = audiences.similar_audiences(
        create_edges_df(spark, edges), threshold, min_size
    )
    assert_rows_equal(
        result_df, brute_force.similar_audiences(edges, threshold, min_size)
    )


def test_similar_audiences_avoid_join_explosion_with_one_hub_author(spark):
    # Comparing all of the bot's targets would generate over a billion pairs.
    targets_df = spark.range(50_000).selectExpr(
        "string(id) AS dst", "id DIV 2 AS couple"
    )
    src_expr = "explode(array('bot', 'own' || dst, 'shared' || couple)) AS src"
    assert (
        audiences.similar_audiences(targets_df.selectExpr(src_expr, "dst")).count()
        == 25_000
    )


def test_similar_audiences_avoid_join_explosion_with_six_hub_authors(spark):
    # A self-join would pair all 50,000 targets per hub; each target also has four unique authors.
    edges_df = spark.range(10 * 50_000).selectExpr(
        "IF(id % 10 < 6, 'shared' || id % 10, 'own' || id) AS src",
        "string(id DIV 10) AS dst",
    )
    with measured_work(spark) as metrics:
        assert audiences.similar_audiences(edges_df).isEmpty()
    assert metrics.rows_shuffled < 10 * 10 * 50_000
