"""Edges prepared for repeated joins with vertex state in iterative algorithms."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack
from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattermap.functions.rows import aggregate, union_all
from chattermap.plans.checkpoints import Snapshot, checkpoint, scratch_tables
from chattermap.plans.joins import SALT, HotKeys, shuffle_partitions

STEPS_PER_CHECKPOINT = 5
_MIN_EDGES_PER_EXTRA_PARTITION = 100_000


class _Layout(NamedTuple):
    edges: DataFrame
    hubs: HotKeys
    partitions: int


class Adjacency:
    """Edges ``(src, dst, ...)`` that are shuffled at most once across repeated joins.

    A state snapshot within the broadcast threshold is broadcast to the edges as they are. For any
    other state, the edges are materialized, partitioned by source with hubs salted, and cached, so
    later joins shuffle only the state. Lost cache blocks are rebuilt from the materialized edges.
    ``also_on`` lists additional join keys.

    Use as a context manager, and checkpoint any results that are needed after it exits.
    """

    def __init__(self, edges: DataFrame, also_on: Sequence[str] = ()):
        self._edges = edges
        self._on = ["src", *also_on]
        self._layout: _Layout | None = None
        self._resources = ExitStack()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *error: object) -> None:
        self._layout = None
        self._resources.close()

    def follow(self, state: DataFrame | Snapshot) -> DataFrame:
        """Inner join the edges to the vertex state, matching ``src`` to ``node``."""
        is_snapshot = isinstance(state, Snapshot)
        src_state = (state.frame if is_snapshot else state).withColumnRenamed(
            "node", "src"
        )
        if is_snapshot and state.is_small:
            edges = self._layout.edges.drop(SALT) if self._layout else self._edges
            return edges.join(F.broadcast(src_state), self._on)

        edges, hubs, partitions = self._layout = self._layout or self._lay_out()
        src_state = hubs.replicate(src_state)
        if partitions != shuffle_partitions(src_state.sparkSession):
            # Otherwise Spark would shuffle the edges to match the state's finer partitioning.
            src_state = src_state.repartition(partitions, *hubs.join_keys)
        joined = edges.join(src_state.hint("merge"), hubs.join_keys)
        return joined.drop(SALT) if hubs else joined

    def _lay_out(self) -> _Layout:
        spark = self._edges.sparkSession
        # With a checkpoint as the source, only one reference per plan would hit the cache.
        stored = self._resources.enter_context(scratch_tables(spark))(self._edges)
        partitions_by_size = stored.rows // _MIN_EDGES_PER_EXTRA_PARTITION
        cores = spark.sparkContext.defaultParallelism
        partitions = min(shuffle_partitions(spark), max(partitions_by_size, cores))

        hubs = HotKeys(stored, self._on)
        partitioned = hubs.split(stored.frame).repartition(partitions, *hubs.join_keys)
        edges = partitioned.sortWithinPartitions(*hubs.join_keys).persist()
        self._resources.callback(edges.unpersist)
        # Spark only knows a cache's partitioning and sort order once it is materialized.
        edges.write.format("noop").mode("append").save()
        return _Layout(edges, hubs, partitions)


class Flow(Adjacency):
    """A sparse matrix ``(src, dst, share)`` that is applied to numeric vertex state repeatedly."""

    def step(self, state: DataFrame, plus: DataFrame | None = None) -> DataFrame:
        """Sum each vertex's incoming values weighted by ``share``, adding ``plus`` if given.

        The result is sparse: a vertex with no contributions is omitted and is implicitly zero.
        """
        sum_exprs = {
            name: f"sum({name} * share)" for name in state.columns if name != "node"
        }
        messages = self.follow(state)
        if plus is not None:
            messages = union_all(
                [messages, plus.selectExpr("node AS dst", "1D AS share", *sum_exprs)]
            )
        return aggregate(messages, [F.expr("dst AS node")], **sum_exprs)

    def advance(
        self, state: DataFrame, steps: int, plus: DataFrame | None = None
    ) -> DataFrame:
        """Run ``steps`` iterations, checkpointing the state periodically and at the end."""
        if steps < 0:
            raise ValueError("the number of steps must not be negative")
        for iteration in range(1, steps + 1):
            state = self.step(state, plus)
            if iteration % STEPS_PER_CHECKPOINT == 0 or iteration == steps:
                state = checkpoint(state)
        return state
