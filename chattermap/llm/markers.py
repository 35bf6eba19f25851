"""Learn marker words, which occur mostly in toxic texts, from labelled examples."""

from __future__ import annotations

import math
import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattermap.functions.rows import aggregate
from chattermap.llm import arrays
from chattermap.plans.checkpoints import snapshot
from chattermap.plans.joins import join_lookup

_MIN_PRECISION = 0.9
# Maximum probability that a non-toxic word reaches the support threshold by chance.
_SIGNIFICANCE_LEVEL = 1e-6


def learn_markers(examples: DataFrame, toxic_fraction: float) -> tuple[str, ...]:
    """Learn marker words from materialized ``examples (text, toxic)``, given their toxic fraction.

    A word's support is the number of distinct toxic texts containing it, capped at the number of
    distinct words preceding it in those texts, so near-duplicates count roughly once.
    """
    if not 0 < toxic_fraction < 1:
        return ()

    @F.arrow_udf("array<string>")
    def tokenize_udf(texts: pa.Array) -> pa.Array:
        words = arrays.split_words(texts)
        return arrays.list_array(
            words.offsets, _normalize_words(words.distinct).take(words.codes)
        )

    def tokenize_examples(df: DataFrame) -> DataFrame:
        # Spark would duplicate a deterministic UDF into a filter, adding a second worker per task.
        words = tokenize_udf.asNondeterministic()("text")
        return df.select(F.xxhash64("text").alias("example"), words.alias("words"))

    toxic_words = tokenize_examples(examples.where("toxic")).selectExpr(
        "*", "posexplode(words) AS (place, word)"
    )
    context_count_sql = "count(DISTINCT hash(get(words, place - 1)))"
    word_support = aggregate(
        toxic_words,
        ["word"],
        support=f"least(count(DISTINCT example), {context_count_sql})",
    )
    candidates = snapshot(
        word_support.where(
            F.col("support") >= math.log(_SIGNIFICANCE_LEVEL, toxic_fraction)
        )
    )

    non_toxic_words = tokenize_examples(examples.where("NOT toxic")).selectExpr(
        "explode(array_distinct(words)) word"
    )
    non_toxic_counts = aggregate(
        join_lookup(non_toxic_words, candidates, "word", "left_semi"),
        ["word"],
        n="count(*)",
    )
    precision = F.expr("support / (support + coalesce(n, 0))")
    markers = candidates.frame.join(non_toxic_counts, "word", "left").where(
        precision >= _MIN_PRECISION
    )
    return tuple(
        sorted(row.word for row in markers.where(precision > toxic_fraction).collect())
    )


def count_markers(words: arrays.Segments, markers: Sequence[str]) -> np.ndarray:
    """Count marker word occurrences in each text."""
    is_marker = pc.is_in(
        _normalize_words(words.distinct), pa.array(markers, pa.string())
    )
    return np.diff(
        arrays.lengths_to_offsets(np.asarray(is_marker)[words.codes])[words.offsets]
    )


def _normalize_words(words: pa.Array) -> pa.Array:
    return pc.ascii_trim(pc.utf8_lower(words), string.punctuation).cast(pa.string())
