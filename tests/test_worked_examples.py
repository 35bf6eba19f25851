"""Test queries on small synthetic datasets against hand-calculated expected results."""

from __future__ import annotations

from datetime import date

import pytest

from chattermap.queries.catalog import QUERIES
from tests.examples import format_post_time
from tests.support import assert_rows_equal, write_datasets

SECONDS_PER_DAY = 86_400
# Offset 0 is the start of a Sunday, so the next week begins one day later.
WEEKS = date(2024, 3, 4), date(2024, 3, 11), date(2024, 3, 18), date(2024, 3, 25)


@pytest.fixture
def run(spark, tmp_path):
    return lambda query_name, **datasets: QUERIES[query_name].run(
        spark, write_datasets(tmp_path, **datasets)
    )


def create_post(author, text, offset_seconds=0, likes=0) -> tuple:
    return (
        1,
        author,
        None if offset_seconds is None else format_post_time(offset_seconds),
        likes,
        text,
    )


def create_mention_posts(*edges) -> list[tuple]:
    return [create_post(src, f"@{dst or ''}") for src, dst in edges]


def test_live_channel_stats(run):
    posts = [create_post("a", "going live www.twitch.tv/Chan", likes=4)] * 2
    posts += [
        create_post(None, "www.twitch.com/chan www.twitch.tv/x going live", likes=1)
    ]
    posts += [create_post("A", "going live www.twitch.tv/chan", likes=None)]
    posts += [create_post(None, "going live www.twitch", likes=None)]
    posts += [create_post("b", "Going live www.twitch.tv/y")]
    assert_rows_equal(
        run("live_channel_stats", posts=posts),
        [("chan", 4, 2, 3.0), (None, 1, 0, None)],
    )


def test_degree_distribution(run):
    posts = create_mention_posts("ab", "ab", "ac", "db", "zz", ("a", None), (None, "y"))
    expected_in = [("in", 0, 2, 1.0), ("in", 1, 1, 0.5), ("in", 2, 1, 0.25)]
    expected_out = [("out", 0, 2, 1.0), ("out", 1, 1, 0.5), ("out", 2, 1, 0.25)]
    assert_rows_equal(
        run("degree_distribution", posts=posts), expected_in + expected_out
    )


def test_mutual_mentions(run):
    posts = create_mention_posts(
        "aB", "aB", "Ba", "ab", "aa", "aa", (None, "a"), ("a", None)
    )
    assert_rows_equal(run("mutual_mentions", posts=posts), [("B", "a", 1, 2)])


def test_weekly_top_mentioned(run):
    posts = [
        create_post("x", f"@{username}", SECONDS_PER_DAY - 1)
        for username in "abcdefghijkk"
    ]
    posts += [
        create_post("x", "@k", SECONDS_PER_DAY),
        create_post("y", "@k", SECONDS_PER_DAY),
        create_post("x", "@Z", 8 * SECONDS_PER_DAY - 1),
    ]
    posts += [
        create_post("k", "@k", SECONDS_PER_DAY),
        create_post(None, "@k", SECONDS_PER_DAY),
        create_post("z", "@k", None),
    ]
    posts += [create_post("x", "@k", 15 * SECONDS_PER_DAY)]
    expected = [
        (WEEKS[0], rank, username, 1, 0)
        for rank, username in enumerate("abcdefghij", 1)
    ]
    expected += [
        (WEEKS[1], 1, "k", 2, 1),
        (WEEKS[1], 2, "Z", 1, 0),
        (WEEKS[3], 1, "k", 1, 0),
    ]
    assert_rows_equal(run("weekly_top_mentioned", posts=posts), expected)


def test_graph_growth(run):
    posts = [
        create_post("a", "@b", 2 * SECONDS_PER_DAY),
        create_post("a", "@b", SECONDS_PER_DAY - 1),
        create_post("b", "@a", SECONDS_PER_DAY),
    ]
    posts += [
        create_post("c", "@a", 3 * SECONDS_PER_DAY),
        create_post("c", "@d", 3 * SECONDS_PER_DAY),
    ]
    posts += [create_post("c", "@c"), create_post("e", "@f", None)]
    daily_counts = [(10, 1, 2, 1, 2), (11, 1, 0, 2, 2), (13, 2, 2, 4, 4)]
    assert_rows_equal(
        run("graph_growth", posts=posts),
        [(date(2024, 3, day), *counts) for day, *counts in daily_counts],
    )


def test_weekly_cohort_mention_rate(run):
    # Mean likes are 5 and in-degrees are p: 2, u: 1 and null: 1, so p is popular and u is not.
    posts = [
        create_post("p", "@p", likes=10),
        create_post("u", "@p"),
        create_post("u", "@u"),
        create_post("u", "@"),
    ]
    # As the only user in the next week, u equals the mean and is classified as popular.
    posts += [create_post("u", "@u", SECONDS_PER_DAY), create_post("u", "@x", None)]
    rates = run("weekly_cohort_mention_rate", posts=posts)
    assert_rows_equal(rates, [(WEEKS[0], 1 / 3), (WEEKS[1], None)])


def test_influence_profile(run):
    posts = create_mention_posts(
        "ab", "bc", "ca", "ba", "cb", "ac", "aa", ("b", None), (None, "c")
    )
    posts += [create_post("a", "www.twitch going live", likes=5)] * 2 + [
        create_post("quiet", None, likes=None)
    ]
    expected = [
        ("a", 5, 2.0, 2, 3, 3, 2),
        ("b", 3, 0.0, 0, 2, 2, 2),
        ("c", 2, 0.0, 0, 2, 2, 2),
    ]
    assert_rows_equal(
        run("influence_profile", posts=posts),
        [*expected, ("quiet", 1, None, 0, 0, 0, 0)],
    )


def test_cohort_edges(run):
    posts = create_mention_posts("aa", "aa", ("a", None), "Ab", "bc", (None, "a"))
    members = [
        ("a", "x"),
        ("a", "x"),
        ("a", "X"),
        ("b", None),
        (None, "x"),
        ("idle", "y"),
    ]
    expected = [(cohort, "a", dst) for cohort in "xX" for dst in ("a", None)]
    assert_rows_equal(
        run("cohort_edges", posts=posts, cohort_members=members), expected
    )


def test_cohort_frontier(run):
    edges = ["ab", "ac", "ac", "bc", "aa", "bA", "cd", ("a", None), (None, "e")]
    members = [("a", "x"), ("a", "x"), ("b", "x"), ("a", "y"), (None, "x"), ("c", None)]
    expected = [("x", "c", 2), ("x", "A", 1), ("y", "b", 1), ("y", "c", 1)]
    assert_rows_equal(
        run("cohort_frontier", graph_edges=edges, cohort_members=members), expected
    )


def test_rank_main_sources(run):
    # Five vertices start with rank 0.2. Both a and b contribute once; s contributes to itself in all 20 iterations.
    posts = create_mention_posts("bc", "ac", "ss", (None, "a"))
    assert_rows_equal(
        run("rank_main_sources", posts=posts),
        [("c", 0.4, "a", 0.2), ("s", 4.0, "s", 4.0)],
    )


def test_bfs_many_starts(run):
    edges = [("o'b", "a"), "ab", "ab", "aa", "bc", "ac", "cd", ("a", None), (None, "e")]
    bfs_params = [("o'b", 2), ("c", 9), ("c", 9), ("a", 0), ("nobody", 3)]
    bfs_params += [(None, 1), ("a", None), ("a", -1)]
    expected = [
        (0, "o'b", 0),
        (0, "a", 1),
        (0, "b", 2),
        (0, "c", 2),
        (3, "a", 0),
        (4, "nobody", 0),
    ]
    expected += [
        (request_id, *row) for request_id in (1, 2) for row in (("c", 0), ("d", 1))
    ]
    requests = [(request_id, *params) for request_id, params in enumerate(bfs_params)]
    assert_rows_equal(
        run("bfs_many_starts", graph_edges=edges, bfs_requests=requests), expected
    )


def test_rank_outflow(run):
    # Four vertices start with rank 0.25. The sink b and the null vertex have no outflow.
    posts = create_mention_posts("ab", "aa", "ab", ("c", None), (None, "a"))
    assert_rows_equal(run("rank_outflow", posts=posts), [("a", 0.25), ("c", 0.25)])
