"""Supervised bot classification, including for accounts with only a few posts."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattermap.functions import times
from chattermap.functions.rows import aggregate
from chattermap.functions.text import first_mention
from chattermap.models.automation import SIGNAL_WEIGHTS, automation_scores
from chattermap.models.labels import unanimous_labels, f1_score
from chattermap.operators.engagement import timestamped_posts
from chattermap.plans.checkpoints import checkpoint, snapshot
from chattermap.plans.joins import join_lookup
from chattermap.sources import folders

# Hold out one in N labelled accounts for evaluation, selected by username hash.
HOLD_OUT_DIVISOR = 5
BURST_SECONDS = 60
ECHO_SECONDS = 600
_USERNAME_COLUMN = "twitter_username"
_TIMING_FEATURES = {
    "bursts": f"count_if(gap <= {BURST_SECONDS}) / count(*)",
    "even_gaps": "count_if(abs(gap - next_gap) <= gap / 50) / count(*)",
}
_CONTENT_FEATURES = {
    "links": "count_if(has_link) / count(*)",
    "mentions": "count(dst) / count(*)",
    "echoes": "count(echoed) / count(*)",
}
FEATURES = ["n_posts", *SIGNAL_WEIGHTS, *_TIMING_FEATURES, *_CONTENT_FEATURES]


def account_features(posts: DataFrame) -> DataFrame:
    """Compute the ``automation_scores`` columns and five additional features for each author.

    Each additional feature is a fraction of the author's timestamped posts:

    - ``bursts``: posts within a minute of the previous post.
    - ``even_gaps``: posts evenly spaced between the previous and next post.
    - ``links``: posts containing a link.
    - ``mentions``: posts containing a mention.
    - ``echoes``: posts whose text another author also posted in the same ten-minute window.
    """
    parsed_posts = timestamped_posts(posts.dropna(subset=_USERNAME_COLUMN)).select(
        _USERNAME_COLUMN,
        "second",
        times.period_number("second", ECHO_SECONDS).alias("period"),
        F.when(F.col("text") != "", F.xxhash64("text")).alias("wording"),
        F.col("text").contains("://").alias("has_link"),
        first_mention("text").alias("dst"),
    )
    deduped = checkpoint(parsed_posts.distinct())
    echo_flags = aggregate(
        deduped,
        ["wording", "period"],
        echoed=f"min({_USERNAME_COLUMN}) != max({_USERNAME_COLUMN})",
    )
    flagged = join_lookup(
        deduped, echo_flags.where("echoed"), ["wording", "period"], "left"
    )
    # Partitioning distinct seconds by author and day bounds the window size, even for heavy posters.
    window = f"OVER (PARTITION BY {_USERNAME_COLUMN}, second DIV {times.DAY} ORDER BY second)"
    gap_exprs = [
        f"second - lag(second) {window} AS gap",
        f"lead(second) {window} - second AS next_gap",
    ]
    gaps = (
        deduped.select(_USERNAME_COLUMN, "second")
        .distinct()
        .selectExpr(_USERNAME_COLUMN, *gap_exprs)
    )
    return checkpoint(
        automation_scores(posts)
        .join(
            aggregate(gaps, [_USERNAME_COLUMN], **_TIMING_FEATURES),
            _USERNAME_COLUMN,
            "left",
        )
        .join(
            aggregate(flagged, [_USERNAME_COLUMN], **_CONTENT_FEATURES),
            _USERNAME_COLUMN,
            "left",
        )
        .fillna(0)
    )


def train_bot_classifier(
    accounts: DataFrame, labels: DataFrame, folder: str
) -> DataFrame:
    """Train a random forest on the output of ``account_features`` and save it under ``folder``.

    Accounts with conflicting labels are excluded. Training is skipped unless the training set
    contains both classes.

    Returns one row with the number of ``held_out`` accounts and the holdout F1 scores of the model
    and the heuristic ``bot_score``. This row is also saved alongside the model.
    """
    is_holdout = F.xxhash64(_USERNAME_COLUMN) % HOLD_OUT_DIVISOR == 0
    labelled = snapshot(
        accounts.join(
            unanimous_labels(labels, _USERNAME_COLUMN, "is_bot"), _USERNAME_COLUMN
        ).withColumn("held", is_holdout),
        has_both="min(IF(held, NULL, label)) != max(IF(held, NULL, label))",
    )
    if labelled.measures["has_both"]:
        stages = [
            VectorAssembler(inputCols=FEATURES, outputCol="features"),
            RandomForestClassifier(numTrees=30, maxDepth=8, seed=0),
        ]
        train_set = labelled.frame.where("NOT held").withColumn(
            "label", F.expr("double(label)")
        )
        Pipeline(stages=stages).fit(train_set).save(f"{folder}/model")
    metrics = classify_accounts(labelled.frame.where("held"), folder).agg(
        F.count("*").alias("held_out"),
        f1_score(F.col("is_bot")).alias("model_f1"),
        f1_score(F.col("bot_score") >= 0.5).alias("hand_weighted_f1"),
    )
    metrics.write.parquet(f"{folder}/evaluation")
    return accounts.sparkSession.read.schema(metrics.schema).parquet(
        f"{folder}/evaluation"
    )


def classify_accounts(accounts: DataFrame, folder: str) -> DataFrame:
    """Add ``probability`` and ``is_bot`` using the saved model, or ``bot_score`` if none exists."""
    if folders.matching_paths(accounts.sparkSession, f"{folder}/model"):
        predictions = PipelineModel.load(f"{folder}/model").transform(accounts)
        bot_probability = vector_to_array("probability")[1]
        scored = predictions.select(
            *accounts.columns, bot_probability.alias("probability")
        )
    else:
        scored = accounts.withColumn("probability", F.col("bot_score"))
    return scored.withColumn("is_bot", F.col("probability") >= 0.5)
