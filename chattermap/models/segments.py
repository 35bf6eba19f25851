"""Cluster authors into segments by activity, likes and degrees."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattermap.functions.rows import union_all
from chattermap.operators.degrees import degree_votes
from chattermap.operators.mentions import filter_links, mention_edges
from chattermap.plans.checkpoints import snapshot

FEATURES = ("n_posts", "avg_likes", "in_degree", "out_degree")


def author_features(posts: DataFrame) -> DataFrame:
    """Compute each author's post count, mean likes (0 if negative or null) and in/out-degree."""
    activity = posts.selectExpr("twitter_username AS node", "like_num", "1 AS wrote")
    return (
        union_all([activity, degree_votes(filter_links(mention_edges(posts)))])
        .groupBy(F.col("node").alias("twitter_username"))
        .agg(
            F.count("wrote").alias("n_posts"),
            F.greatest(F.avg("like_num"), F.lit(0.0)).alias("avg_likes"),
            F.count("in_degree").alias("in_degree"),
            F.count("out_degree").alias("out_degree"),
        )
        .where("twitter_username IS NOT NULL AND n_posts > 0")
    )


def segment_authors(posts: DataFrame, k: int = 5, seed: int = 1) -> DataFrame:
    """Return author features with a ``segment`` from k-means on the standardised log features."""
    stddev_template = "IF(min({0}) < max({0}), stddev_pop(log1p({0})), 0)"
    authors = snapshot(
        author_features(posts),
        **{f"{name}_mean": f"avg(log1p({name}))" for name in FEATURES},
        **{f"{name}_spread": stddev_template.format(name) for name in FEATURES},
    )
    stats = authors.measures
    varying = [name for name in FEATURES if stats[f"{name}_spread"]]
    if not varying:
        return authors.frame.withColumn("segment", F.lit(0))
    scaled = [
        (F.log1p(name) - stats[f"{name}_mean"]) / stats[f"{name}_spread"]
        for name in varying
    ]
    points = authors.frame.withColumn("features", array_to_vector(F.array(*scaled)))
    kmeans = KMeans(k=k, seed=seed, maxIter=100, tol=0.01, predictionCol="segment")
    return kmeans.fit(points).transform(points).drop("features")


def describe_segments(segmented: DataFrame) -> DataFrame:
    """Return the ``size`` and mean feature values of each segment."""
    means = [F.avg(name).alias(f"mean_{name}") for name in FEATURES]
    return segmented.groupBy("segment").agg(F.count("*").alias("size"), *means)
