"""Label preparation and evaluation metrics for binary classification."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chattermap.functions.rows import aggregate


def unanimous_labels(
    labels: DataFrame, key_col: Column | str, label_col: str
) -> DataFrame:
    """Return one ``label`` for each key whose non-null labels all agree."""
    bounds = aggregate(
        labels, [key_col], label=f"min({label_col})", highest=f"max({label_col})"
    )
    return bounds.where("label = highest").drop("highest")


def f1_score(predicted: Column) -> Column:
    """Return an aggregate expression for the F1 score of ``predicted`` against ``label``.

    The result is null if there are no predicted or actual positives.
    """
    actual = F.col("label")
    true_positives = F.count_if(predicted & actual)
    return F.try_divide(2 * true_positives, F.count_if(predicted) + F.count_if(actual))
