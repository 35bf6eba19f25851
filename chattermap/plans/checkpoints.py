"""Materialize intermediate results to shared storage, collecting metrics during the write.

A materialized result survives executor loss, truncates lineage and has a measured size. This
library bases broadcast decisions only on measured sizes.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from itertools import count
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from chattermap.functions.rows import quoted
from chattermap.sources import folders, tables

_WORD_BYTES = 8
_UNIT_BYTES = {"": 1, "k": 2**10, "m": 2**20, "g": 2**30, "t": 2**40}


@dataclass(frozen=True)
class Snapshot:
    """A materialized DataFrame with its row count, size in bytes and any additional metrics."""

    frame: DataFrame
    rows: int
    size: int
    measures: Mapping[str, Any] = field(default_factory=dict)

    @property
    def is_small(self) -> bool:
        """Whether the snapshot is within the broadcast threshold."""
        return fits_broadcast(self.frame.sparkSession, self.size)

    @property
    def join_side(self) -> DataFrame:
        """The DataFrame, with a broadcast hint if it is small enough."""
        return F.broadcast(self.frame) if self.is_small else self.frame

    def select(self, *expressions: str) -> Snapshot:
        """Project columns. The measured size is reused, so derived columns should be narrow."""
        return replace(self, frame=self.frame.selectExpr(*expressions))

    def where(self, condition: Column | str) -> Snapshot:
        """Filter the snapshot; ``rows`` and ``size`` become upper bounds."""
        return replace(self, frame=self.frame.where(condition))

    def union(self, other: Snapshot) -> Snapshot:
        """Union two snapshots by column name, summing their row counts and sizes."""
        combined = self.frame.unionByName(other.frame)
        return Snapshot(combined, self.rows + other.rows, self.size + other.size)


@dataclass(frozen=True)
class Buckets:
    """Tables with ``count`` buckets, for shuffle-free joins and aggregations on the bucket key."""

    database: str
    count: int

    def deal(self, rows: DataFrame, key: str) -> DataFrame:
        """Repartition by ``key`` into one partition per bucket."""
        return rows.repartition(self.count, key)

    def store(self, rows: DataFrame, key: str) -> DataFrame:
        """Write a new bucketed table. Repartition with ``deal`` first to avoid many small files."""
        table_name = f"{self.database}.by_{key}_{uuid4().hex}"
        rows.write.bucketBy(self.count, key).saveAsTable(table_name, format="parquet")
        return rows.sparkSession.table(table_name)


Store = Callable[..., Snapshot]


def fits_broadcast(spark: SparkSession, size: int) -> bool:
    """Return whether ``size`` bytes are within the session's broadcast threshold."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    amount, unit = re.fullmatch(
        r"(-?\d+)([kmgt]?)b?", threshold.strip().lower()
    ).groups()
    return size <= int(amount) * _UNIT_BYTES[unit]


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame as a reliable checkpoint."""
    folders.shared_folder(rows.sparkSession)
    # toDF assigns new expression IDs, without which a join back to ``rows`` can fail.
    return rows.toDF(*rows.columns).checkpoint()


def snapshot(rows: DataFrame, **measures: str) -> Snapshot:
    """Checkpoint the rows and evaluate the SQL aggregates in ``measures`` in the same pass."""
    return _materialize_with_metrics(rows, checkpoint, measures)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a variant of ``snapshot`` that writes temporary Parquet tables, deleted on exit.

    A checkpoint inherits the size estimate of its plan, and a join multiplies estimates. In a
    loop that self-joins its state, the estimate soon has millions of digits and planning
    stalls. Writing a table resets the estimate to the actual size.
    """
    folder = folders.scratch_folder(spark, "scratch")
    table_ids = count()

    def write_table(rows: DataFrame) -> DataFrame:
        path = f"{folder}/{next(table_ids)}"
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    try:
        yield lambda rows, **measures: _materialize_with_metrics(
            rows, write_table, measures
        )
    finally:
        folders.delete_owned_folder(spark, folder)


@contextmanager
def scratch_buckets(spark: SparkSession, n_buckets: int) -> Iterator[Buckets]:
    """Provide bucketed tables, dropped on exit. Unlike checkpoints, they preserve partitioning."""
    database = tables.scratch_database(spark)
    try:
        yield Buckets(database, n_buckets)
    finally:
        spark.sql("DROP DATABASE IDENTIFIER(:name) CASCADE", {"name": database})


def _materialize_with_metrics(
    rows: DataFrame,
    materialize: Callable[[DataFrame], DataFrame],
    measures: Mapping[str, str],
) -> Snapshot:
    row_size_expr = " + ".join([f"{_WORD_BYTES}L", *map(_byte_size_expr, rows.schema)])
    metric_exprs = {
        "_rows": "count(*)",
        "_size": f"coalesce(sum({row_size_expr}), 0)",
        **measures,
    }
    observation = Observation()
    aggregates = [F.expr(f"{expr} AS {name}") for name, expr in metric_exprs.items()]
    stored = materialize(rows.observe(observation, *aggregates))
    metrics = observation.get
    return Snapshot(stored, metrics.pop("_rows"), metrics.pop("_size"), metrics)


def _byte_size_expr(column: StructField) -> str:
    """Build a SQL expression that estimates a value's size in bytes within a Spark row."""
    name, dtype = quoted(column.name), column.dataType
    if isinstance(dtype, (StringType, BinaryType)):
        size_expr = f"octet_length({name})"
    elif isinstance(dtype, ArrayType) and isinstance(dtype.elementType, NumericType):
        size_expr = f"array_size({name}) * {_WORD_BYTES}L"
    elif isinstance(dtype, (ArrayType, MapType, StructType, VariantType)):
        size_expr = f"octet_length(CAST({name} AS STRING)) * 2L"
    else:
        return str(_WORD_BYTES)
    return f"{_WORD_BYTES} + coalesce({size_expr}, 0)"
