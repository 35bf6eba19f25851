"""Tests for mention forecasts: Python reference parity and shuffle size. Posts are synthetic."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

from chattermap.models.next_mentions import (
    MixtureWeights,
    fit_mixture,
    forecast_mentions,
    mention_history,
)
from tests.examples import format_post_time
from tests.support import (
    NO_BROADCAST_CONF,
    assert_rows_equal,
    measured_work,
    create_posts_df,
    settings,
)


def compute_candidate_features(
    history,
) -> dict[str, dict[str, tuple[float, float, float]]]:
    """Return popularity, direct-contact and two-hop scores per author and eligible candidate."""
    links = {(row.src, row.dst) for row in history if row.is_link}
    in_degrees = Counter(dst for _, dst in links)
    edge_weights = defaultdict(Counter)
    for row in history:
        edge_weights[row.src][row.dst] += row.posts
        edge_weights[row.dst][row.src] += row.posts

    def transition_prob(src: str, dst: str) -> float:
        return edge_weights[src][dst] / edge_weights[src].total()

    def compute_pair_features(src: str, dst: str) -> tuple[float, float, float]:
        two_hop_score = max(
            transition_prob(src, via) * transition_prob(via, dst)
            for via in edge_weights[src]
        )
        return in_degrees[dst] / len(links), transition_prob(src, dst), two_hop_score

    nodes = {node for link in links for node in link}
    return {
        src: {
            dst: compute_pair_features(src, dst)
            for dst in nodes
            if dst != src and (src, dst) not in links
        }
        for src in {src for src, _ in links}
    }


def test_mixture_and_forecast_match_brute_force_reference(spark, either_scale):
    rng = random.Random(4)
    names = [f"u{i}" for i in range(120)]
    author_texts = [("host", f"@{name}") for name in names[:110]]
    author_texts += [("u0", f"@{name}") for name in names[:45]]
    for _ in range(300):
        author, target, cc_target = rng.sample(names[: rng.choice([15, 120])], 3)
        author_texts.append(
            (author, f"@{target} cc @{rng.choice([cc_target, 'unlinked'])}")
        )
    rng.shuffle(author_texts)
    posts = [
        (i, author, format_post_time(i), 0, text)
        for i, (author, text) in enumerate(author_texts)
    ]
    history = mention_history(create_posts_df(spark, posts))
    rows = history.collect()

    cutoff = history.selectExpr("percentile_approx(since, 0.8)").first()[0]
    held_out = [row for row in rows if row.is_link and row.since > cutoff]
    train_features = compute_candidate_features(
        [row for row in rows if row not in held_out]
    )
    examples = [
        train_features.get(row.src, {}).get(row.dst, (0, 0, 0)) for row in held_out
    ]

    def log_likelihood(weights: tuple[int, int, int]) -> float:
        likelihoods = [
            sum(a * b for a, b in zip(weights, features)) for features in examples
        ]
        return sum(map(math.log, filter(None, likelihoods)))

    grid = [(a, b, 10 - a - b) for a in range(1, 10) for b in range(1, 10 - a)]
    mixture = fit_mixture(history)
    assert mixture == tuple(weight / 10 for weight in max(grid, key=log_likelihood))

    expected_model, expected_baseline = [], []
    a, b, c = mixture
    for src, candidates in compute_candidate_features(rows).items():
        scored = [
            (-max(pop * a + direct * b, two_hop * c), -pop, dst)
            for dst, (pop, direct, two_hop) in candidates.items()
        ]
        by_popularity = sorted(row[1:] for row in scored)
        expected_model += [
            (src, rank, row[-1]) for rank, row in enumerate(sorted(scored)[:10], 1)
        ]
        expected_baseline += [
            (src, rank, row[-1]) for rank, row in enumerate(by_popularity[:10], 1)
        ]
    forecast = forecast_mentions(history, mixture)
    assert_rows_equal(forecast.model, expected_model)
    assert_rows_equal(forecast.baseline, expected_baseline)


def test_two_hop_paths_are_shuffled_only_once(spark):
    posts = spark.range(20_000).selectExpr(
        "'u' || id % 2000 AS twitter_username",
        f"'{format_post_time(0)}' AS create_time",
        "'@u' || pmod(hash(id), 2000) AS text",
    )
    history = mention_history(posts)
    num_two_hop_paths = 2000 * 20 * 20
    with settings(spark, NO_BROADCAST_CONF), measured_work(spark) as metrics:
        assert (
            len(forecast_mentions(history, MixtureWeights()).model.collect()) == 20_000
        )
    assert metrics.rows_shuffled < 2 * num_two_hop_paths
