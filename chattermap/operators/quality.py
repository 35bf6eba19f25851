"""Previews, schema validation and data quality checks for a posts table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattermap.functions.rows import aggregate, row_digest
from chattermap.functions.text import HANDLE_PATTERN
from chattermap.functions.times import epoch_second
from chattermap.sources.datasets import POST_COLUMNS


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def preview(df: DataFrame, n: int = 3) -> DataFrame:
    """Return up to ``n`` arbitrary rows with all columns."""
    return df.limit(n)


def require_post_columns(posts: DataFrame) -> None:
    """Raise ``SchemaError`` naming the first post column that is missing or has the wrong type."""
    actual_types = dict(posts.dtypes)
    for name, dtype in POST_COLUMNS.items():
        if name not in actual_types:
            raise SchemaError(f"column {name} is missing")
        if actual_types[name] != dtype:
            raise SchemaError(
                f"column {name} has type {actual_types[name]}, expected {dtype}"
            )


def validate_posts(posts: DataFrame) -> DataFrame:
    """Count the ``bad_rows`` for each ``check_name`` in a single scan of the posts."""
    require_post_columns(posts)
    text = F.coalesce("text", F.lit(""))
    checks = {
        "null_id": F.isnull("id"),
        "bad_author": ~F.coalesce("twitter_username", F.lit("")).rlike(
            rf"\A{HANDLE_PATTERN}\z"
        ),
        "bad_time": epoch_second("create_time").isNull(),
        "null_likes": F.isnull("like_num"),
        "negative_likes": F.col("like_num") < 0,
        "no_text": text == "",
        "no_target": text.contains("@") & ~text.rlike(f"@{HANDLE_PATTERN}"),
    }
    failure_counts = [
        F.count_if(condition).alias(name) for name, condition in checks.items()
    ]
    # Group duplicate rows by digest to avoid shuffling the text column.
    grouped = posts.groupBy("id", row_digest(POST_COLUMNS))
    distinct_rows = grouped.agg(F.count("*").alias("copies"), *failure_counts)
    totals = {
        **{name: f"sum({name})" for name in checks},
        "repeated_id": "sum(copies - null_id) - count(DISTINCT id)",
        "repeated_row": "sum(copies - 1)",
    }
    summary = aggregate(distinct_rows, [], **totals).fillna(0)
    stack_args = ", ".join(f"'{name}', {name}" for name in totals)
    return summary.selectExpr(
        f"stack({len(totals)}, {stack_args}) AS (check_name, bad_rows)"
    )
