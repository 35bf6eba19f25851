"""Shared test helpers."""

from __future__ import annotations

import io
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from dataclasses import dataclass
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chattermap.plans.joins import HOT_KEY_ROWS_SETTING
from chattermap.sources.datasets import EDGES_SCHEMA, POSTS_SCHEMA, SCHEMAS

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
LARGE_SCALE_CONF = {**NO_BROADCAST_CONF, HOT_KEY_ROWS_SETTING: "2"}
_SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed at a specific point."""


def stop(*arguments: object, **keywords: object) -> None:
    raise SimulatedCrash("stopped on purpose")


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)


@contextmanager
def losing_executors(spark: SparkSession) -> Iterator[None]:
    """Simulate executor loss: drop all shuffle output and cached blocks after each checkpoint."""
    dataframe_class = type(spark.range(1))
    original_checkpoint = dataframe_class.checkpoint
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()

    def checkpoint_and_drop_executor_state(rows: DataFrame) -> DataFrame:
        checkpointed_df = original_checkpoint(rows)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in java_context.getPersistentRDDs():
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        return checkpointed_df

    with patch.object(
        dataframe_class, "checkpoint", checkpoint_and_drop_executor_state
    ):
        yield


@dataclass
class JobMetrics:
    """Spark job count, rows read from files, and shuffle write totals."""

    jobs: int = 0
    rows_read: int = 0
    rows_shuffled: int = 0
    bytes_shuffled: int = 0


@contextmanager
def measured_work(spark: SparkSession) -> Iterator[JobMetrics]:
    """Yield a ``JobMetrics`` that is populated when the block exits."""
    scala_context = spark.sparkContext._jsc.sc()
    scheduler = scala_context.dagScheduler()
    metrics = JobMetrics()
    initial_job_count = scheduler.numTotalJobs()
    first_stage_id = scheduler.nextStageId()
    yield metrics
    scala_context.listenerBus().waitUntilEmpty()
    metrics.jobs = scheduler.numTotalJobs() - initial_job_count
    # Some stages may be missing: Spark evicts skipped stages from the status store first.
    get_stage_info = spark.sparkContext.statusTracker().getStageInfo
    for stage_id in filter(
        get_stage_info, range(first_stage_id, scheduler.nextStageId())
    ):
        stage = scala_context.statusStore().lastStageAttempt(stage_id)
        metrics.rows_read += stage.inputRecords()
        metrics.rows_shuffled += stage.shuffleWriteRecords()
        metrics.bytes_shuffled += stage.shuffleWriteBytes()


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def write_datasets(folder: Path, **rows: Iterable[Sequence]) -> str:
    """Write all datasets as Parquet and return the directory. Omitted datasets are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(rows.get(name, ()), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def create_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def frame(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame via Arrow, so reading it does not require Python workers."""
    return spark.createDataFrame(
        create_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def create_edges_df(spark: SparkSession, edges: Iterable[Sequence]) -> DataFrame:
    return frame(spark, edges, EDGES_SCHEMA)


def create_posts_df(spark: SparkSession, posts: Iterable[Sequence]) -> DataFrame:
    return frame(spark, posts, POSTS_SCHEMA)


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert rows match in any order. Floats use a relative tolerance, so zero must be exact."""
    actual_rows = _sort_rows(
        actual.collect() if isinstance(actual, DataFrame) else actual
    )
    expected_rows = _sort_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).to_view(name)
    return connection


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def assert_matches_sql(actual_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match DuckDB's result for the query."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert actual_df.dtypes == list(zip(expected.columns, expected_types)), (
            actual_df.dtypes,
            expected_types,
        )
        assert_rows_equal(actual_df, expected.fetchall())


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        float_values = [value for value in row if isinstance(value, float)]
        return [
            repr(value) for value in row if not isinstance(value, float)
        ], float_values

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9)
    return left == right
