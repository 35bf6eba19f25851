"""Tests for shuffle behaviour when training the likes model. All posts are synthetic."""

from __future__ import annotations

import pytest

from chattermap.models.likes import predict_likes, train_like_model
from tests.examples import format_post_time
from tests.support import (
    LARGE_SCALE_CONF,
    NO_BROADCAST_CONF,
    measured_work,
    create_posts_df,
    settings,
)


def test_training_shuffles_each_post_once_without_text_column(spark, tmp_path):
    spark.range(20_000).selectExpr(
        "'u' || id % 500 AS twitter_username",
        f"'{format_post_time(0)}' AS create_time",
        "id % 7 AS like_num",
        "sha2(string(id), 512) AS text",
    ).write.parquet(str(tmp_path / "posts"))
    with settings(spark, NO_BROADCAST_CONF), measured_work(spark) as metrics:
        train_like_model(
            spark.read.parquet(str(tmp_path / "posts")), str(tmp_path / "model")
        )
    assert metrics.rows_shuffled < 1.5 * 20_000 and metrics.bytes_shuffled < 64 * 20_000


def test_author_skew_handling_does_not_change_predictions(spark, tmp_path):
    authors = ["busy"] * 20 + [None] * 5 + [f"u{i // 2}" for i in range(30)]
    rows = [
        (i, name, format_post_time(9000 * i), i * i % 50, "hi" * i)
        for i, name in enumerate(authors)
    ]
    posts = create_posts_df(spark, rows)
    predictions = []
    for name, conf in (("together", {}), ("apart", LARGE_SCALE_CONF)):
        with settings(spark, conf):
            train_like_model(posts, str(tmp_path / name))
        scored = predict_likes(posts, str(tmp_path / name))
        predictions.append(dict(scored.select("id", "predicted_likes").collect()))
    assert predictions[0] == pytest.approx(predictions[1])
