"""Predict a post's like count from its author, posting time and text features."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chattermap.functions import times
from chattermap.functions.rows import aggregate
from chattermap.functions.text import LIVE_PHRASES, contains_all
from chattermap.plans.checkpoints import Snapshot, scratch_tables, snapshot
from chattermap.plans.joins import hot_key_threshold, join_lookup
from chattermap.sources import folders

# Smoothing weight, in posts, that shrinks each author's target encoding towards the global mean.
PRIOR_POSTS = 1.0
_MAX_LOG_LIKES = 43.0
# Any author outside the top 1,000 accounts for less than 0.1% of the posts.
_MAX_HOT_AUTHORS = 1000
_N_TEXT_FLAGS = 6
_RAW_FEATURE_COLUMNS = ["_day", "_second", "_marks", "_length"]


def train_like_model(posts: DataFrame, folder: str) -> None:
    """Fit ln(1 + likes) on posts with a non-negative like count and save to a new folder.

    The model consists of a per-author target encoding (``level``) and a linear regression on that
    encoding, weekday, time of day and text features. Training uses leave-one-out encoding to avoid
    target leakage, so the regression learns how predictive the encoding is for unseen posts.
    """
    labelled = posts.where("like_num >= 0").withColumn("label", F.log1p("like_num"))
    author_stats = snapshot(
        aggregate(labelled, ["twitter_username"], total="sum(label)", n="count(*)"),
        mean="coalesce(sum(total) / sum(n), 0)",
    )
    mean = author_stats.measures["mean"]
    total = F.col("total")
    n = F.col("n")
    encoding = (total - n * mean) / (n + PRIOR_POSTS)
    encodings = author_stats.frame.select("twitter_username", encoding.alias("level"))
    encodings.write.parquet(f"{folder}/authors")
    if not author_stats.rows:
        return
    leave_one_out = (total - F.col("label") - (n - 1) * mean) / (n - 1 + PRIOR_POSTS)
    inputs = _with_raw_features(labelled).select(
        "twitter_username", "label", *_RAW_FEATURE_COLUMNS
    )
    examples = _with_author_totals(inputs, author_stats).withColumn(
        "level", leave_one_out
    )
    regression = LinearRegression(solver="normal", regParam=1e-3)
    # Materialise the training data: fitting makes several passes, each of which would reshuffle.
    with scratch_tables(posts.sparkSession) as store:
        training = store(examples.select("label", "level", *_RAW_FEATURE_COLUMNS))
        model = regression.fit(_with_feature_vector(training.frame))
    model.save(f"{folder}/regression")


def predict_likes(posts: DataFrame, folder: str) -> DataFrame:
    """Add ``predicted_likes`` using the saved model, or 0 if there was no training data."""
    spark = posts.sparkSession
    encodings = spark.read.parquet(f"{folder}/authors")
    if not folders.matching_paths(spark, f"{folder}/regression"):
        return posts.withColumn("predicted_likes", F.lit(0.0))
    model = LinearRegressionModel.load(f"{folder}/regression")
    inputs = _with_raw_features(
        join_lookup(posts, encodings, "twitter_username", "left")
    )
    scored = model.transform(_with_feature_vector(inputs))
    likes = F.expr(
        f"expm1(least(greatest(prediction, 0D), {_MAX_LOG_LIKES}D)) AS predicted_likes"
    )
    return scored.select(*posts.columns, likes)


def _with_author_totals(posts: DataFrame, author_stats: Snapshot) -> DataFrame:
    """Add the author's ``total`` and ``n`` to each post; both are null if the author is null.

    To avoid skew, hot authors use a broadcast join and the rest use a window aggregation.
    """
    hot_authors = author_stats.frame.where(
        F.col("n") > hot_key_threshold(posts.sparkSession)
    )
    top_authors = hot_authors.orderBy(F.desc("n"), "twitter_username").limit(
        _MAX_HOT_AUTHORS
    )
    joined = posts.join(F.broadcast(top_authors), "twitter_username", "left")
    missing = F.isnull("n") & F.isnotnull("twitter_username")
    window = Window.partitionBy("twitter_username")
    totals = {"total": F.sum("label").over(window), "n": F.count("*").over(window)}
    return joined.where(~missing).unionByName(joined.where(missing).withColumns(totals))


def _with_raw_features(posts: DataFrame) -> DataFrame:
    """Add the compact time and text columns needed to build the feature vector."""
    text = F.col("text")
    flags = [
        *(text.contains(symbol) for symbol in ("@", "#", "/")),
        text.startswith("@"),
        text.startswith("RT "),
        contains_all(text, LIVE_PHRASES),
    ]
    return posts.withColumns(
        {
            "_day": times.weekday_prefix("create_time"),
            "_second": F.pmod(times.epoch_second("create_time"), times.DAY),
            "_marks": sum(
                F.when(flag, 2**bit).otherwise(0) for bit, flag in enumerate(flags)
            ),
            "_length": F.length(text),
        }
    )


def _with_feature_vector(df: DataFrame) -> DataFrame:
    angle = F.radians(F.col("_second") * (360 / times.DAY))
    features = [
        F.col("level"),
        *(F.col("_day") == name for name in times.WEEKDAYS),
        *(
            trig_fn(angle * harmonic)
            for harmonic in (1, 2)
            for trig_fn in (F.sin, F.cos)
        ),
        *(F.getbit("_marks", F.lit(bit)) for bit in range(_N_TEXT_FLAGS)),
        F.log1p("_length"),
    ]
    feature_array = F.array(
        *(F.zeroifnull(feature.cast("double")) for feature in features)
    )
    return df.withColumn("features", array_to_vector(feature_array))
