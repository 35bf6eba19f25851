"""Base class and deduplication helpers for checkpointed, idempotent streaming jobs."""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chattermap.functions.rows import aggregate
from chattermap.plans.checkpoints import scratch_tables
from chattermap.streaming.batch_table import BatchTable

_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Tracking the state row count costs an extra lookup for every row written.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_NUMBERS_PER_STATE_ROW = 8
_QUERY_START_LOCK = threading.Lock()


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas partial
    aggregation combines them before the shuffle. A row is new if its min and max batch times match.
    """
    return (
        stream.withColumn("_batch_time", F.current_timestamp())
        .groupBy(stream.columns)
        .agg(F.expr("min(_batch_time) = max(_batch_time) AS _is_new"))
        .where("_is_new")
        .drop("_is_new")
    )


def deduplicate_sequential_stream(stream: DataFrame, seq_col: str) -> DataFrame:
    """Like ``deduplicate_stream``, but optimized for rows with consecutive ``seq_col`` values.

    Adjacent values share one state row, which reduces state store reads and writes.
    """
    block_size = _NUMBERS_PER_STATE_ROW
    group_cols = [name for name in stream.columns if name != seq_col]
    first_seen_exprs = [
        f"min(IF(pmod({seq_col}, {block_size}) = {i}, _batch_time, NULL))"
        for i in range(block_size)
    ]
    blocks = aggregate(
        stream.withColumn("_batch_time", F.current_timestamp()),
        [*group_cols, F.expr(f"{seq_col} - pmod({seq_col}, {block_size}) AS _start")],
        _firsts=f"array({', '.join(first_seen_exprs)})",
        _last="max(_batch_time)",
    )
    exploded = blocks.selectExpr("*", "posexplode(_firsts) AS (_offset, _first)")
    new_rows = exploded.where("_first = _last").withColumn(
        seq_col, F.expr("_start + _offset")
    )
    return new_rows.select(stream.columns)


class StreamJob(ABC):
    """Base class for streaming jobs that incrementally maintain the tables in ``folder``.

    Late data is always accepted, so there is no watermark and state never expires. State is kept
    in RocksDB unless the session configures another provider. A new job on the same folder resumes
    from the checkpoint. Results are independent of micro-batch boundaries.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def select(self, stream: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to ``apply``."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Write a non-empty micro-batch to the tables, reading only their pre-batch state."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last completed batch."""

    def start(self, stream: DataFrame, **trigger: object) -> StreamingQuery:
        """Start the query with optional trigger arguments, e.g. ``processingTime='1 minute'``."""
        writer = (
            self.select(stream)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._process)
        )
        with _temporary_conf_defaults(self.spark, _STATE_STORE_DEFAULTS):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all pending input, stop the query, and return the result."""
        self.start(stream, availableNow=True).awaitTermination()
        return self.result()

    def table(
        self,
        name: str,
        schema: str,
        key: Sequence[str] = (),
        bucket_by: Sequence[str] = (),
    ) -> BatchTable:
        """Return the named ``BatchTable`` under the job's folder."""
        return BatchTable(self.spark, f"{self.folder}/{name}", schema, key, bucket_by)

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        # Materialize the batch so repeated reads don't re-execute the stateful plan.
        with scratch_tables(self.spark) as materialize:
            staged = materialize(batch)
            if staged.rows:
                self.apply(staged.frame, batch_id)


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs so a starting query inherits them."""
    with _QUERY_START_LOCK:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
