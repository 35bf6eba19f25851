"""Test estimates against exact values, within their error bounds. Generated posts are synthetic."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right

import pytest

from chattermap.jobs.audience_tables import merge_audience_sketches
from chattermap.operators import sketches, triangles
from chattermap.operators.betweenness import approx_betweenness
from chattermap.queries import estimates
from chattermap.queries.shared_sql import TARGET_EXPR
from tests import brute_force
from tests.examples import generate_random_edges
from tests.support import (
    assert_rows_equal,
    create_edges_df,
    create_posts_df,
    fetch_sql_rows,
    write_datasets,
)


def fraction_within_tolerance(
    estimated: dict, exact: dict, rel_tol: float, abs_tol: float
) -> float:
    assert estimated.keys() == exact.keys()
    within_tolerance = [
        abs(estimated[key] - n) <= max(rel_tol * n, abs_tol) for key, n in exact.items()
    ]
    return sum(within_tolerance) / len(within_tolerance)


def test_approx_in_degrees_within_tolerance_on_realistic_posts(realistic, small_data):
    sql = f"SELECT {TARGET_EXPR} AS t, count(DISTINCT twitter_username) AS n FROM posts GROUP BY t"
    exact = {target: n for target, n in fetch_sql_rows(small_data, sql) if target and n}
    estimated = dict(realistic(estimates.approx_in_degrees).collect())
    assert fraction_within_tolerance(estimated, exact, 0.05, 1) == 1


def test_merges_audience_sketches_across_overlapping_batches(spark, database):
    def create_mentions_df(start_id: int, end_id: int):
        return spark.range(start_id, end_id).selectExpr(
            "string(id) AS twitter_username", "'@star' AS text"
        )

    edge_case_df = create_posts_df(
        spark, [(1, author, None, 0, "@x") for author in ("", "", "x", None)]
    )
    for batch_df in (
        create_mentions_df(0, 60_000),
        create_mentions_df(30_000, 90_000),
        edge_case_df,
    ):
        merged_df = merge_audience_sketches(batch_df, f"{database}.audiences")
    estimated = dict(sketches.estimate_in_degrees(merged_df).collect())
    assert estimated == {"star": pytest.approx(90_000, rel=0.05), "x": 2}
    assert max(len(row.sketch) for row in merged_df.collect()) < 10_000


def test_approx_quantiles_are_observed_values_within_rank_error(realistic, small_data):
    sql = "SELECT left(create_time, 3), list(like_num) FROM posts WHERE like_num NOTNULL GROUP BY 1"
    likes_by_day = {
        day: sorted(values) for day, values in fetch_sql_rows(small_data, sql)
    }
    rows = realistic(estimates.approx_like_quantiles).collect()
    assert_rows_equal(
        [row[:2] for row in rows],
        [(day, len(values)) for day, values in likes_by_day.items()],
    )
    for day, n, *quantiles in rows:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in likes_by_day[day]
            assert (
                bisect_right(likes_by_day[day], value) >= (probability - 0.002) * n - 1
            )
            assert (
                bisect_left(likes_by_day[day], value) <= (probability + 0.002) * n + 1
            )


def assert_heavy_targets(estimated: dict, exact: dict, total: int) -> None:
    assert {
        target for target, n in exact.items() if n >= 0.005 * total
    } <= estimated.keys()
    for target, mention_count in estimated.items():
        assert exact[target] >= 0.004 * total
        assert abs(mention_count - exact[target]) <= 0.001 * total


def test_finds_heavy_hitters_in_realistic_posts(realistic, small_data):
    sql = (
        f"SELECT {TARGET_EXPR} AS t, count(*) FROM posts WHERE t IS NOT NULL GROUP BY t"
    )
    exact = dict(fetch_sql_rows(small_data, sql))
    estimated = dict(realistic(estimates.approx_heavy_targets).collect())
    assert_heavy_targets(estimated, exact, sum(exact.values()))


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    when_clauses = "WHEN id % 1000 < 300 THEN 'star' WHEN id % 1000 < 305 THEN 'just'"
    target_expr = (
        f"CASE {when_clauses} WHEN id % 1000 < 308 THEN 'light' ELSE string(id) END"
    )
    posts_df = spark.range(400_000).selectExpr(
        "string(NULL) AS twitter_username", f"'@' || {target_expr} AS text"
    )
    estimated = dict(sketches.approx_heavy_targets(posts_df).collect())
    assert_heavy_targets(
        estimated, {"star": 120_000, "just": 2000, "light": 1200}, 400_000
    )


def test_large_triangle_count_is_estimated_from_deterministic_sample(spark, tmp_path):
    edges = [
        (src, dst)
        for src, dst in generate_random_edges(200, 16_000, seed=1)
        if str(dst)[1:].isdigit()
    ]
    data_dir = write_datasets(
        tmp_path, posts=[(1, src, None, 0, f"@{dst}") for src, dst in edges]
    )
    [(estimate,)] = estimates.approx_triangle_count(spark, data_dir).collect()
    exact = len(brute_force.find_triangles(edges))
    assert 0 < abs(estimate - exact) <= 0.1 * exact
    rerun_df = triangles.approx_triangle_count(
        create_edges_df(spark, edges * 2).repartition(3)
    )
    assert_rows_equal(rerun_df, [(estimate,)])


def count_reachable_nodes(edges, max_hops: int) -> dict:
    graph = brute_force.build_directed_adjacency(edges)
    return {
        n: sum(d <= max_hops for d in brute_force.search(graph, n)[0].values())
        for n in graph
    }


def test_approx_reach_within_tolerance_on_realistic_graph(realistic, small_data):
    exact = count_reachable_nodes(
        fetch_sql_rows(small_data, "SELECT * FROM graph_edges"), 5
    )
    estimated = dict(realistic(estimates.approx_reach).collect())
    assert fraction_within_tolerance(estimated, exact, 0.2, 2) == 1
    assert all(estimated[node] == 1 for node, reach in exact.items() if reach == 1)


def test_approx_reach_is_exact_at_low_cardinality(spark, large_scale):
    edges = generate_random_edges(15, 35, seed=2)
    assert_rows_equal(
        sketches.approx_reach(create_edges_df(spark, edges), 2),
        count_reachable_nodes(edges, 2).items(),
    )


def test_approx_betweenness_is_exact_when_sample_covers_all_pairs(spark, either_scale):
    edges = generate_random_edges(22, 90, seed=3)
    assert_rows_equal(
        approx_betweenness(create_edges_df(spark, edges)),
        brute_force.betweenness(edges).items(),
    )


def test_approx_betweenness_within_tolerance_on_realistic_graph(realistic, small_data):
    exact = brute_force.betweenness(
        fetch_sql_rows(small_data, "SELECT * FROM graph_edges")
    )
    estimated = dict(realistic(estimates.approx_betweenness).collect())
    assert estimated.keys() == exact.keys()
    for node, value in exact.items():
        assert math.isclose(
            estimated[node], value, abs_tol=0.01 + 0.25 * value if value else 0
        )
