"""Tests that evaluate the models on held-out data. Posts created here are synthetic."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from chattermap.models import (
    automation,
    bots,
    embeddings,
    likes,
    live_posts,
    next_mentions,
    segments,
)
from chattermap.queries import learning
from chattermap.queries.mentions import MENTION_EDGES_SQL
from chattermap.queries.shared_sql import (
    IS_ANNOUNCEMENT_EXPR,
    FEED_CTE,
    LINKS_CTE,
    TARGET_EXPR,
)
from chattermap.sources.datasets import SCHEMAS, read_dataset, read_posts
from tests import brute_force
from tests.examples import POSTS, format_post_time
from tests.support import (
    assert_rows_equal,
    create_edges_df,
    frame,
    create_posts_df,
    fetch_sql_rows,
    stop,
)


def test_like_model_outperforms_mean_baseline_on_feed(realistic, small_data):
    sql = f"WITH {FEED_CTE} SELECT line_id, like_num FROM valid ANTI JOIN posts USING (id)"
    actual = dict(fetch_sql_rows(small_data, sql))
    [(mean,)] = fetch_sql_rows(
        small_data, "SELECT avg(ln(1 + like_num)) FROM posts WHERE like_num >= 0"
    )
    rows = realistic(learning.predict_likes).collect()
    assert sorted(row.line_id for row in rows) == sorted(actual)
    assert all(0 <= row.predicted_likes < math.inf for row in rows)

    pairs = [(actual[row.line_id], row.predicted_likes) for row in rows]
    y_true, y_pred = np.log1p(
        [pair for pair in pairs if pair[0] is not None and pair[0] >= 0]
    ).T
    assert np.linalg.norm(y_true - y_pred) <= 0.75 * np.linalg.norm(y_true - mean)


def test_like_model_handles_unseen_authors_and_null_fields(spark, tmp_path):
    train_rows = [
        (i, name, format_post_time(i), n, "hi")
        for i in range(20)
        for name, n in (("big", 999), ("low", 0))
    ]
    train_rows += [
        (0, "low", None, -1, None),
        (0, None, None, 30, None),
        (0, "big", "", None, ""),
    ]
    likes.train_like_model(create_posts_df(spark, train_rows), str(tmp_path / "model"))
    new_posts = create_posts_df(
        spark,
        [(1, name, format_post_time(5), 7, "hi") for name in ("big", "new", "low")]
        + [(None,) * 5],
    )
    scored = likes.predict_likes(new_posts, str(tmp_path / "model"))
    predictions = dict(scored.select("twitter_username", "predicted_likes").collect())
    assert predictions["big"] > 500 > predictions["new"] > 1 > predictions["low"] >= 0
    assert 0 <= predictions[None] < math.inf


def f1(pairs: list[tuple[bool, bool]]) -> float:
    return 2 * sum(a and b for a, b in pairs) / sum(a + b for a, b in pairs)


def test_live_classifier_outperforms_phrase_search_on_held_out_labels(
    realistic, small_data
):
    texts_sql = "SELECT id, max(text) AS text FROM posts WHERE id NOTNULL AND text NOTNULL GROUP BY id"
    held_out = fetch_sql_rows(
        small_data,
        f"""SELECT id, max(is_live), max({IS_ANNOUNCEMENT_EXPR})
        FROM ({texts_sql}) JOIN post_labels ON post_id = id
        WHERE id % 5 = 0 GROUP BY id HAVING count(DISTINCT is_live) = 1""",
    )
    rows = realistic(learning.classify_live_posts).collect()
    assert sorted(row.id for row in rows) == sorted(
        dict(fetch_sql_rows(small_data, texts_sql))
    )
    assert all(
        0 <= row.probability <= 1 and row.is_live == (row.probability >= 0.5)
        for row in rows
    )

    is_live = {row.id: row.is_live for row in rows}
    model_f1 = f1([(label, is_live[post_id]) for post_id, label, _ in held_out])
    assert model_f1 >= 0.85
    assert model_f1 > f1([(label, has_phrase) for _, label, has_phrase in held_out])


def test_live_classifier_training_excludes_held_out_and_conflicting_labels(
    spark, tmp_path
):
    text_by_id = {
        i: "secret" if i % 5 == 0 else ["ON AIR now", "nice day"][i % 2]
        for i in range(100)
    }
    text_by_id |= {101: "", **{i: "disputed" for i in range(201, 300, 5)}}
    labels = [(i, text != "nice day") for i, text in text_by_id.items() if text]
    labels += [(i, False) for i in range(201, 300, 5)] + [(2, None), (999, True)]
    texts = frame(spark, text_by_id.items(), "id bigint, text string")
    model_dir = str(tmp_path / "model")
    report = live_posts.train_live_classifier(
        texts, frame(spark, labels, SCHEMAS["post_labels"]), model_dir
    )
    probabilities = dict(
        live_posts.classify_texts(texts, model_dir)
        .select("text", "probability")
        .collect()
    )
    assert probabilities["ON AIR now"] > 0.9 and probabilities["nice day"] < 0.1
    assert probabilities["secret"] == probabilities["disputed"] == probabilities[""]
    assert report.first().held_out == 20


def test_live_classifier_learns_all_6000_predictive_terms(spark, tmp_path):
    topics = [
        " ".join(f"t{topic}w{word}" for word in range(60)) for topic in range(100)
    ]
    texts = frame(
        spark, [(i, topics[i // 10]) for i in range(1000)], "id bigint, text string"
    )
    labels = frame(spark, [(i, i < 500) for i in range(1000)], SCHEMAS["post_labels"])
    report = live_posts.train_live_classifier(texts, labels, str(tmp_path))
    assert report.first().model_f1 == 1
    assert (
        live_posts.classify_texts(texts, str(tmp_path))
        .where("is_live != (id < 500)")
        .isEmpty()
    )


def test_forecast_includes_equally_weighted_two_hop_neighbours(spark):
    neighbours = [f"tie{i:02d}" for i in range(30)]
    edges = [("ann", "host"), *(("host", name) for name in neighbours)]
    edges += [(f"fan{i}", f"star{i % 100}") for i in range(200)]
    history = next_mentions.mention_history(
        create_posts_df(spark, [(1, src, None, 0, f"@{dst}") for src, dst in edges])
    )
    forecast = next_mentions.forecast_mentions(history, next_mentions.MixtureWeights())
    assert_rows_equal(
        forecast.model.where("src = 'ann'").drop("src"), enumerate(neighbours[:10], 1)
    )
    assert forecast.baseline.where("src = 'ann' AND dst LIKE 'tie%'").isEmpty()


def test_predicted_mentions_outperform_popularity_baseline_on_feed(
    realistic, small_data
):
    graph = brute_force.build_directed_adjacency(
        brute_force.clean_edges(fetch_sql_rows(small_data, MENTION_EDGES_SQL))
    )
    future_edges = set(
        fetch_sql_rows(
            small_data,
            f"WITH {FEED_CTE} SELECT twitter_username, {TARGET_EXPR} FROM lines",
        )
    )
    popularity_sql = f"WITH {LINKS_CTE} SELECT dst FROM links GROUP BY dst ORDER BY count(*) DESC, dst"
    ranked_accounts = [name for (name,) in fetch_sql_rows(small_data, popularity_sql)]
    authors = [src for src in graph if graph[src]]
    candidates = {
        src: [n for n in ranked_accounts if n != src and n not in graph[src]]
        for src in authors
    }
    baseline = {(src, dst) for src in authors for dst in candidates[src][:10]}

    rows = realistic(learning.predict_mentions).collect()
    predictions = {(row.src, row.dst) for row in rows}
    assert_rows_equal(
        [row[:2] for row in rows], [(src, n) for src in authors for n in range(1, 11)]
    )
    assert len(predictions) == len(rows)
    assert all(
        dst in graph and dst != src and dst not in graph[src]
        for src, dst in predictions
    )
    assert len(predictions & future_edges) > 1.5 * len(baseline & future_edges)


def test_forecast_returns_all_candidates_when_few_are_eligible(spark):
    author_texts = [
        ("a", "@b"),
        ("a", "@c cc @unlinked"),
        ("b", "@c @a"),
        ("", "@"),
        (None, "@z"),
        ("y", "@y"),
    ]
    history = next_mentions.mention_history(
        create_posts_df(spark, [(1, a, None, 0, t) for a, t in author_texts])
    )
    forecast = next_mentions.forecast_mentions(
        history, next_mentions.fit_mixture(history)
    )
    assert_rows_equal(forecast.model, [("b", 1, "a")])
    future_edges = create_edges_df(spark, ["ba", "ba"])
    assert_rows_equal(
        next_mentions.count_hits(future_edges, **forecast._asdict()), [(1, 1)]
    )


def test_segments_are_compact_and_non_empty(realistic, small_data):
    features = fetch_sql_rows(
        small_data,
        f"""WITH {LINKS_CTE}
        SELECT twitter_username, count(*), greatest(avg(like_num), 0),
            (SELECT count(*) FROM links WHERE dst = twitter_username),
            (SELECT count(*) FROM links WHERE src = twitter_username)
        FROM posts WHERE twitter_username IS NOT NULL GROUP BY twitter_username""",
    )
    segment_by_author = dict(realistic(learning.author_segments).collect())
    assert len(segment_by_author) == len(features) and set(
        segment_by_author.values()
    ) == set(range(5))

    points = np.log1p([row[1:] for row in features])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = np.array([segment_by_author[row[0]] for row in features])
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    nearest = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == labels).mean() >= 0.97
    assert ((points - centroids[labels]) ** 2).sum() <= 0.55 * (points**2).sum()


@pytest.mark.parametrize("likes_of_c", [-1, 40])
def test_authors_with_equal_features_share_a_segment(spark, likes_of_c):
    likes_by_author = {"a": None, "b": 0, "c": likes_of_c, None: 9}
    posts = create_posts_df(
        spark, [(1, name, None, n, None) for name, n in likes_by_author.items()]
    )
    segment_by_author = dict(
        segments.segment_authors(posts).select("twitter_username", "segment").collect()
    )
    assert (
        segment_by_author.keys() == {"a", "b", "c"}
        and segment_by_author["a"] == segment_by_author["b"]
    )
    assert (segment_by_author["c"] == segment_by_author["a"]) == (likes_of_c < 0)


def test_embedding_link_prediction_auc_is_close_to_uncompressed_vectors(
    spark, small_data
):
    graph = brute_force.build_undirected_adjacency(
        fetch_sql_rows(small_data, MENTION_EDGES_SQL)
    )
    pairs = sorted((a, b) for a in graph for b in graph[a] if a < b)
    random.Random(1).shuffle(pairs)
    names, matrix = brute_force.build_adjacency_matrix(pairs[500:])
    index = {name: i for i, name in enumerate(names)}
    held_out = [
        (index[a], index[b]) for a, b in pairs[:500] if a in index and b in index
    ]

    def compute_auc(vectors: np.ndarray) -> float:
        similarity = vectors @ vectors.T
        return (
            np.mean([np.sign(similarity[a, b] - similarity[a]) for a, b in held_out])
            / 2
            + 0.5
        )

    embedding_by_node = dict(
        embeddings.account_embeddings(create_edges_df(spark, pairs[500:])).collect()
    )
    embedding_matrix = np.array([embedding_by_node[name] for name in names])
    assert np.linalg.norm(embedding_matrix, axis=1) == pytest.approx(1, abs=1e-5)

    adjacency = matrix + matrix.T
    uncompressed = np.eye(len(names))
    for _ in range(6):
        uncompressed += adjacency @ uncompressed
        uncompressed /= np.linalg.norm(uncompressed, axis=1, keepdims=True)
    assert compute_auc(embedding_matrix) > max(0.65, compute_auc(adjacency) + 0.05)
    assert compute_auc(embedding_matrix) > 0.9 * compute_auc(uncompressed)


def test_similar_accounts_belong_to_same_community(spark, large_scale):
    edges = [
        (f"{community}{i}", f"{community}{j}")
        for community in "ab"
        for i in range(5)
        for j in range(i)
    ]
    edges += [("a0", "b0"), ("a1", "a1"), ("a1", None), ("", "b2")]
    vectors = embeddings.account_embeddings(create_edges_df(spark, edges))
    assert vectors.count() == 11
    nearest = embeddings.similar_accounts(vectors, "a1", k=4)
    assert_rows_equal(nearest.select("node"), [("a0",), ("a2",), ("a3",), ("a4",)])
    assert_rows_equal(embeddings.similar_accounts(vectors, "unknown"), [])


def test_stored_embeddings_are_reused_without_retraining(
    spark, tiny_data, tmp_path, monkeypatch
):
    learning.account_embeddings(spark, tiny_data, store=str(tmp_path))
    monkeypatch.setattr(embeddings, "account_embeddings", stop)
    assert (
        learning.similar_accounts(spark, tiny_data, store=str(tmp_path)).count() == 10
    )


def test_automation_scores_separate_synthetic_bots_from_active_human(spark):
    rng = random.Random(2)
    rows = (
        list(POSTS)
        + [(7, "copied", format_post_time(0), 0, "one post @ann")] * 200
        + [(None,) * 5]
    )
    for i in range(200):
        words = " ".join(
            rng.choices(["sun", "rain", "tea", "cake", "cats", "maps"], k=8)
        )
        daytime_offset = 86400 * rng.randrange(20) + rng.randrange(8 * 3600, 23 * 3600)
        rows += [
            (
                i,
                "timer",
                format_post_time(900 * i),
                0,
                f"reading {i} at weather.example/{i}",
            ),
            (
                i,
                "sprayer",
                format_post_time(rng.randrange(4 * 86400)),
                0,
                f"@stranger{i} {words}",
            ),
            (
                i,
                "ann",
                format_post_time(daytime_offset),
                3,
                f"@{rng.choice(['bob', 'cat'])} {words}",
            ),
        ]
    scores = automation.automation_scores(create_posts_df(spark, rows))
    assert_rows_equal(
        scores.where("bot_score > 0.2").select("twitter_username"),
        [("timer",), ("sprayer",)],
    )
    edges = create_edges_df(
        spark, [("sprayer", "ann"), ("ann", "timer"), ("ann", "bob"), ("ann", None)]
    )
    assert_rows_equal(
        automation.remove_bot_edges(edges, scores, 0.9), [("ann", "bob"), ("ann", None)]
    )


def test_reply_bot_has_highest_score_on_realistic_posts(realistic, small_data):
    [(bot, num_authors)] = fetch_sql_rows(
        small_data,
        "SELECT mode(twitter_username), count(DISTINCT twitter_username) FROM posts",
    )
    rows = (
        realistic(learning.automated_account_scores)
        .orderBy(F.desc("bot_score"))
        .collect()
    )
    assert len(rows) == num_authors and rows[0].twitter_username == bot
    assert (
        1 >= rows[0].bot_score > 0.9
        and 0.5 > rows[1].bot_score
        and rows[-1].bot_score >= 0
    )


def test_bot_classifier_detects_bots_in_held_out_accounts(spark, small_data, tmp_path):
    labels_sql = "SELECT twitter_username, max(is_bot) FROM account_labels GROUP BY ALL"
    labels = fetch_sql_rows(
        small_data, f"{labels_sql} HAVING count(DISTINCT is_bot) = 1 ORDER BY 1"
    )
    posts = read_posts(spark, small_data).union(
        read_dataset(spark, small_data, "reported_posts")
    )
    features = bots.account_features(posts)
    model_dir = str(tmp_path)
    train_labels = frame(spark, labels[1::3] + labels[2::3], SCHEMAS["account_labels"])
    report = bots.train_bot_classifier(features, train_labels, model_dir).first()
    assert report.model_f1 > report.hand_weighted_f1

    predictions = bots.classify_accounts(features, model_dir).select(
        "twitter_username", "is_bot"
    )
    is_bot = dict(predictions.collect())
    assert (
        f1([(label, is_bot[name]) for name, label in labels[::3] if name in is_bot])
        >= 0.8
    )


def test_pagerank_without_bots_matches_reference_with_reply_bot_removed(
    realistic, small_data
):
    [(bot,)] = fetch_sql_rows(small_data, "SELECT mode(twitter_username) FROM posts")
    edges = [
        edge
        for edge in fetch_sql_rows(small_data, MENTION_EDGES_SQL)
        if bot not in edge
    ]
    scores = brute_force.undamped_pagerank(edges, 20)
    ranked_nodes = sorted(
        scores, key=lambda node: (-round(scores[node], 12), node is None, node)
    )
    expected = [
        (rank, node, scores[node]) for rank, node in enumerate(ranked_nodes[:100], 1)
    ]
    assert_rows_equal(realistic(learning.pagerank_without_bots), expected)
