"""Schema-agnostic column expressions and DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aggregate(
    rows: DataFrame, by: Sequence[Column | str], /, **columns: str
) -> DataFrame:
    """Group ``rows`` and compute each SQL aggregate, using its keyword as the column alias."""
    return rows.groupBy(*by).agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in columns.items())
    )


def evaluate_once(expression: Column) -> Column:
    """Force an expensive top-level expression to be evaluated only once per row.

    Predicate pushdown inlines a projected expression wherever the filter references it, so a
    regex or JSON parse can run many times. Wrapping the expression in a generator blocks the
    pushdown.
    """
    return F.explode(F.array(expression))


def row_digest(columns: Iterable[str]) -> Column:
    """Return a 32-byte SHA-256 hash of the columns, treating null as distinct from any value."""
    values = [F.col(name).cast("string") for name in columns]
    encoded = [
        F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-"))
        for v in values
    ]
    return F.unhex(F.sha2(F.concat(*encoded), 256))


def quoted(name: str) -> str:
    """Quote a column or table identifier for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
