"""Classify live stream announcements, including those that the phrase search misses."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chattermap.functions.text import LIVE_PHRASES, contains_all
from chattermap.models.labels import unanimous_labels, f1_score
from chattermap.plans.checkpoints import snapshot
from chattermap.sources import folders

# Posts whose id is divisible by this are held out for evaluation and excluded from training.
HOLD_OUT_DIVISOR = 5
# Number of hash buckets for unigrams and bigrams, which bounds the model size.
N_FEATURES = 2**16


def post_texts(posts: DataFrame) -> DataFrame:
    """Deduplicate posts by ``id``, keeping the lexicographically greatest ``text``."""
    return (
        posts.dropna(subset=["id", "text"])
        .groupBy("id")
        .agg(F.max("text").alias("text"))
    )


def labelled_texts(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """Return unanimously labelled texts with their ``label`` and a ``held_out`` flag."""
    unanimous = unanimous_labels(labels, F.col("post_id").alias("id"), "is_live")
    return texts.join(unanimous, "id").withColumn(
        "held_out", F.col("id") % HOLD_OUT_DIVISOR == 0
    )


def train_live_classifier(
    texts: DataFrame, labels: DataFrame, folder: str
) -> DataFrame:
    """Fit a logistic regression on unigrams and bigrams, and save it to a new folder.

    Returns one row with the number of ``held_out`` posts and the holdout F1 scores of the model
    and the phrase search. This row is also saved alongside the model.
    """
    labelled = snapshot(
        labelled_texts(texts, labels),
        examples="count_if(NOT held_out)",
        positives="count_if(label AND NOT held_out)",
    )
    training = labelled.frame.where("NOT held_out")
    examples = _with_terms(training).selectExpr("terms", "double(label) AS label")
    if 0 < labelled.measures["positives"] < labelled.measures["examples"]:
        vectorizer = HashingTF(
            numFeatures=N_FEATURES, binary=True, inputCol="terms", outputCol="features"
        )
        regression = LogisticRegression(regParam=0.01, elasticNetParam=0.5, maxIter=20)
        model = regression.fit(vectorizer.transform(examples))
        PipelineModel([vectorizer, model]).save(f"{folder}/model")
    predictions = classify_texts(labelled.frame.where("held_out"), folder)
    evaluation = predictions.agg(
        F.count("*").alias("held_out"),
        f1_score(F.col("is_live")).alias("model_f1"),
        f1_score(contains_all("text", LIVE_PHRASES)).alias("search_f1"),
    )
    evaluation.write.parquet(f"{folder}/evaluation")
    return texts.sparkSession.read.schema(evaluation.schema).parquet(
        f"{folder}/evaluation"
    )


def classify_texts(texts: DataFrame, folder: str) -> DataFrame:
    """Add ``probability`` and ``is_live`` using the saved model; probability is 0 without one."""
    if folders.matching_paths(texts.sparkSession, f"{folder}/model"):
        scored = PipelineModel.load(f"{folder}/model").transform(_with_terms(texts))
        live_probability = vector_to_array("probability")[1]
        predictions = scored.select(
            *texts.columns, live_probability.alias("probability")
        )
    else:
        predictions = texts.withColumn("probability", F.lit(0.0))
    return predictions.withColumn("is_live", F.col("probability") >= 0.5)


def _with_terms(texts: DataFrame) -> DataFrame:
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), 0)
    ngram = NGram(n=2, inputCol="words", outputCol="pairs")
    with_bigrams = ngram.transform(texts.withColumn("words", words))
    return with_bigrams.withColumn("terms", F.array_union("words", "pairs"))
