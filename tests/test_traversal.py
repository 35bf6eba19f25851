"""Tests for graph traversal and persisted distance tables. All posts are synthetic."""

from __future__ import annotations

from itertools import pairwise

import pytest

from chattermap.jobs import distance_tables
from chattermap.operators import traversal
from chattermap.queries.traversal import bfs_restart
from chattermap.sources import tables
from tests import brute_force
from tests.examples import GRAPH, format_post_time, datetime_at, generate_random_edges
from tests.support import (
    assert_rows_equal,
    create_edges_df,
    frame,
    create_posts_df,
    settings,
    write_datasets,
)


def compute_distances(edges, start: str, max_hops: int) -> dict:
    distances, _ = brute_force.search(
        brute_force.build_directed_adjacency(edges), start
    )
    return {node: hops for node, hops in distances.items() if hops <= max_hops}


@pytest.mark.parametrize(
    ("start", "limit", "levels"),
    [
        ("A", 5, ["A", "BEFG", "CDH"]),
        ("G", 5, ["G", "H", "ACD", "BEF"]),
        ("G", 2, ["G", "H", "ACD"]),
        ("A", 0, ["A"]),
        ("D", 5, ["D"]),
        ("o'brien", 5, [["o'brien"]]),
    ],
)
def test_bfs_distances_on_example_graph(spark, start, limit, levels):
    distances_df = traversal.bfs_distances(
        create_edges_df(spark, [*GRAPH, ("A", None)]), start, limit
    )
    assert_rows_equal(
        distances_df,
        [(node, hops) for hops, level in enumerate(levels) for node in level],
    )


def test_bfs_requires_start_vertex(spark):
    with pytest.raises(ValueError, match="start"):
        traversal.bfs_distances(create_edges_df(spark, GRAPH), None, 1)


def test_shortest_path_counts_ignore_duplicate_edges(spark):
    edges_df = create_edges_df(
        spark, ["Ab", "Ab", "Ac", "bz", "cy", "yt", "zt", "tt", "tA"]
    )
    paths_df = traversal.shortest_paths(edges_df, "A", 5).where("node IN ('A', 't')")
    assert_rows_equal(paths_df, [("A", 0, 1, ["A"]), ("t", 3, 2, ["A", "c", "y", "t"])])


def test_finds_nearest_target_without_hop_limit(spark):
    path = [f"n{i}" for i in range(11)]
    edges_df = create_edges_df(
        spark, [*pairwise(path), ("n10", "y"), ("n10", "x"), ("x", "beyond")]
    )
    targets_df = frame(spark, [("x",), ("y",), ("alone",)], "node string")
    # Each frontier fits under this broadcast threshold, but the visited set exceeds it after a few hops.
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "200b"}):
        rows = traversal.hops_to_nearest(edges_df, targets_df).collect()
    zero_hop_rows = [(target, 0, target) for target in ("x", "y", "alone")]
    assert_rows_equal(
        rows, zero_hop_rows + [(node, 11 - i, "x") for i, node in enumerate(path)]
    )


def test_earliest_reach_respects_time_order_and_hop_limit(spark):
    events = [("A", "b", 10), ("b", "same_time", 10), ("b", "c", 20), ("A", "c", 50)]
    events += [("c", "too_far", 30), ("c", "d", 60), ("b", "A", 11)]
    posts_df = create_posts_df(
        spark,
        [
            (1, src, format_post_time(second), 0, f"@{dst}")
            for src, dst, second in events
        ],
    )
    expected = [("b", datetime_at(10)), ("c", datetime_at(20)), ("d", datetime_at(60))]
    assert_rows_equal(traversal.earliest_reach(posts_df, "A", 2), expected)


def test_loading_twice_duplicates_edges_but_not_distances(spark, database):
    table_names = f"{database}.edges", f"{database}.distances"
    for load_count in (1, 2):
        distances_df = distance_tables.append_edges_and_run_bfs(
            create_edges_df(spark, GRAPH), *table_names, "A", 5
        )
        assert_rows_equal(distances_df, compute_distances(GRAPH, "A", 5).items())
        assert_rows_equal(spark.table(table_names[0]), GRAPH * load_count)


def test_incremental_distance_update_matches_full_recompute(spark, database):
    table_names = f"{database}.edges", f"{database}.distances"
    initial_edges = generate_random_edges(40, 70, seed=3)
    added_edges = generate_random_edges(45, 25, seed=4)
    distance_tables.append_edges_and_run_bfs(
        create_edges_df(spark, initial_edges), *table_names, "u0", 3
    )
    changes_df = distance_tables.append_edges_and_update_distances(
        create_edges_df(spark, added_edges), *table_names, 3
    )
    old = compute_distances(initial_edges, "u0", 3)
    new = compute_distances(initial_edges + added_edges, "u0", 3)
    assert_rows_equal(spark.table(table_names[1]), new.items())
    assert_rows_equal(
        changes_df,
        [
            (node, old.get(node), hops)
            for node, hops in new.items()
            if hops != old.get(node)
        ],
    )


def test_bfs_resumes_after_partially_written_level(spark, database):
    edges_df = create_edges_df(spark, GRAPH)
    table = f"{database}.distances"
    distance_tables.initialize_bfs(spark, table, "G")
    assert_rows_equal(
        distance_tables.resume_bfs(edges_df, table, 1), [("G", 0), ("H", 1)]
    )
    tables.append_rows(spark, table, [("C", 2)])
    assert_rows_equal(
        distance_tables.resume_bfs(edges_df, table, 5),
        compute_distances(GRAPH, "G", 5).items(),
    )

    distance_tables.append_level(edges_df, table, 2)
    assert spark.table(table).count() == 8
    distance_tables.initialize_bfs(spark, table, "A")
    assert_rows_equal(spark.table(table), [("A", 0)])


def test_bfs_restart_skips_completed_levels(spark, tmp_path, monkeypatch):
    posts = [(1, src, None, 0, f"@{dst}") for src, dst in pairwise("ABCDEFG")]
    data_dir = write_datasets(tmp_path / "data", posts=posts)
    appended_levels = []
    original_append_level = distance_tables.append_level

    def append_level_spy(edges_df, table, level):
        appended_levels.append(level)
        original_append_level(edges_df, table, level)

    def run_and_get_levels(expected_path: str, **kwargs) -> set[int]:
        appended_levels.clear()
        distances_df = bfs_restart(
            spark,
            data_dir,
            expected_path[0],
            len(expected_path) - 1,
            str(tmp_path),
            **kwargs,
        )
        assert_rows_equal(
            distances_df, [(node, hops) for hops, node in enumerate(expected_path)]
        )
        return set(appended_levels)

    monkeypatch.setattr(distance_tables, "append_level", append_level_spy)
    assert run_and_get_levels("ABCD") == {1, 2, 3}
    assert run_and_get_levels("ABCDE") == {3, 4}
    assert run_and_get_levels("ABC") == run_and_get_levels("BCD") == {1, 2}
    assert run_and_get_levels("BCD", fresh=True) == {1, 2}
