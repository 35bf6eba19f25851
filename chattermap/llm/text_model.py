"""Text quality model based on language-agnostic style features and toxic marker words."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chattermap.functions.rows import aggregate
from chattermap.llm import arrays
from chattermap.llm.columns import has_words, null_to_empty
from chattermap.llm.markers import count_markers, learn_markers
from chattermap.llm.workers import prepare_workers
from chattermap.plans.checkpoints import scratch_tables

MAX_LABELLED = 20_000
# A single marker word may be a quotation or have another meaning.
MIN_MARKERS = 2
# Low enough to override the prior of the highest-quality site.
_TOXIC_LOG_ODDS = -12.0
# ASCII character classes whose ratios are used as features; all other bytes form one extra class.
_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n",
    ".",
    ",;:",
    "!?",
    "'\"()-",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
_SHORT_WORD_BYTES = 3
_RIDGE_PENALTY = 1.0
_NEWTON_STEPS = 30


@dataclass(frozen=True)
class TextModel:
    """Weights for ``text_features`` and the base log odds of a good text in the labelled data.

    A text with at least ``min_markers`` occurrences of ``markers`` is bad regardless of its style.
    """

    weights: tuple[float, ...]
    intercept: float
    base_log_odds: float
    markers: tuple[str, ...] = ()
    min_markers: int = MIN_MARKERS

    def evidence(self, text: Column | str) -> Column:
        """Return the good-to-bad log likelihood ratio, which can be added to any prior log odds."""

        @F.arrow_udf("double")
        def log_odds(texts: pa.Array) -> pa.Array:
            return arrays.map_slices(self._log_odds, texts)

        return log_odds(null_to_empty(text)) - self.base_log_odds

    def _log_odds(self, texts: pa.Array) -> pa.Array:
        words = arrays.split_words(texts)
        style_scores = np.full(len(texts), self.intercept)
        if self.weights:
            style_scores += (text_features(texts, words) * self.weights).sum(axis=1)
        is_toxic = count_markers(words, self.markers) >= self.min_markers
        return pa.array(
            np.where(is_toxic, np.minimum(style_scores, _TOXIC_LOG_ODDS), style_scores)
        )


def fit_text_model(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = MAX_LABELLED,
    min_markers: int = MIN_MARKERS,
) -> TextModel:
    """Fit a model on the documents marked good (1) or bad (0) in ``labels (doc_id, quality)``.

    If the labels also have a ``toxic`` column (0 or 1), the model also learns marker words that
    indicate toxic text. Omit that column to score on style alone.

    At most ``max_labelled`` labels, sampled by a hash of their ids, are broadcast, and at most that
    many feature rows are collected. Conflicting labels are averaged. Null ids, null qualities and
    texts without words are ignored, and a null ``toxic`` is treated as 0. A label column without
    examples of both classes contributes no evidence.
    """
    prepare_workers(docs.sparkSession)
    toxic = (
        "coalesce(avg(double(toxic)) > 0.5, false)"
        if "toxic" in labels.columns
        else "false"
    )
    valid_labels = labels.dropna(subset=["doc_id", "quality"])
    doc_labels = aggregate(
        valid_labels, ["doc_id"], good="avg(double(quality))", toxic=toxic
    )
    sampled_labels = doc_labels.orderBy(F.xxhash64("doc_id")).limit(max_labelled)

    @F.arrow_udf("array<double>")
    def featurize(texts: pa.Array) -> pa.Array:
        return arrays.map_slices(_feature_lists, texts)

    texts = docs.select("doc_id", "text").where(has_words("text"))
    with scratch_tables(docs.sparkSession) as materialize:
        examples = materialize(
            texts.join(F.broadcast(sampled_labels), "doc_id"),
            toxic_share="coalesce(avg(double(toxic)), 0)",
            usable="coalesce(sum(IF(toxic, 0, good)), 0)",
        )
        markers = learn_markers(examples.frame, examples.measures["toxic_share"])
        featurized = examples.frame.select(
            F.xxhash64("doc_id", "text").alias("draw"),
            featurize("text").alias("features"),
            "good",
        )
        sample = featurized.orderBy("draw").take(max_labelled)

    n_usable = examples.measures["usable"]
    base_log_odds = float(np.log((n_usable + 1) / (examples.rows - n_usable + 1)))
    y = np.array([row.good for row in sample])
    weights = ()
    intercept = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
    if len(set(y)) > 1:
        weights, intercept = _fit_logistic_regression(
            np.array([row.features for row in sample]), y
        )
    return TextModel(weights, intercept, base_log_odds, markers, min_markers)


def text_features(texts: pa.Array, words: arrays.Segments) -> np.ndarray:
    """Build a feature matrix with one row per text.

    Features are the square roots of the character class, short word and repetition ratios, followed
    by the log-scaled word count and mean word length.
    """
    n_words = np.maximum(np.diff(words.offsets), 1)
    text_ids = arrays.offsets_to_run_ids(words.offsets)

    def mean_per_word(
        rows: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(rows, weights, len(texts)) / n_words

    def duplicate_ratio(rows: np.ndarray, values: np.ndarray) -> np.ndarray:
        sorted_keys = np.sort(rows << 32 | values)
        return mean_per_word(sorted_keys[~arrays.run_start_mask(sorted_keys)] >> 32)

    lengths = pc.binary_length(words.distinct).to_numpy()[words.codes]
    hashes = words.codes.astype(np.uint64) * arrays.MULTIPLIER
    trigrams = (
        hashes[:-2] * arrays.MULTIPLIER + hashes[1:-1]
    ) * arrays.MULTIPLIER + hashes[2:]
    same_text = text_ids[:-2] == text_ids[2:]
    ratios = [
        *_character_class_ratios(texts).T,
        mean_per_word(text_ids[lengths == 1]),
        mean_per_word(text_ids[lengths <= _SHORT_WORD_BYTES]),
        mean_per_word(text_ids[~arrays.run_start_mask(text_ids, words.codes)]),
        duplicate_ratio(text_ids, words.codes),
        duplicate_ratio(
            text_ids[2:][same_text], (trigrams[same_text] >> 32).astype(np.int64)
        ),
    ]
    length_features = [np.log(n_words), np.log1p(mean_per_word(text_ids, lengths))]
    return np.column_stack([*np.sqrt(ratios), *length_features])


def _feature_lists(texts: pa.Array) -> pa.Array:
    return pa.array(
        list(text_features(texts, arrays.split_words(texts))), pa.list_(pa.float64())
    )


def _character_class_ratios(texts: pa.Array) -> np.ndarray:
    byte_to_class = np.full(256, len(_CHARACTER_CLASSES), np.uint8)
    for class_id, characters in enumerate(_CHARACTER_CLASSES):
        byte_to_class[list(characters.encode())] = class_id
    n_classes = len(_CHARACTER_CLASSES) + 1
    offsets, content = arrays.from_binary(texts, np.uint8)
    bins = np.repeat(np.arange(len(texts)) * n_classes, np.diff(offsets))
    bins += byte_to_class[content]
    counts = np.bincount(bins, minlength=len(texts) * n_classes).reshape(-1, n_classes)
    return counts / np.maximum(np.diff(offsets), 1)[:, None]


def _fit_logistic_regression(
    features: np.ndarray, y: np.ndarray
) -> tuple[tuple[float, ...], float]:
    """Fit a ridge logistic regression on standardised features using Newton's method."""
    mean = features.mean(axis=0)
    scale = features.std(axis=0) + 0.01
    design = np.column_stack([(features - mean) / scale, np.ones(len(y))])
    weights = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        predicted = (1 + np.tanh(design @ weights / 2)) / 2
        gradient = design.T @ (predicted - y) + _RIDGE_PENALTY * weights
        hessian = (design.T * (predicted * (1 - predicted))) @ design
        weights -= np.linalg.solve(
            hessian + _RIDGE_PENALTY * np.eye(len(weights)), gradient
        )
    coefficients = weights[:-1] / scale
    return tuple(coefficients.tolist()), float(weights[-1] - coefficients @ mean)
