"""Jobs that compute undamped PageRank and write the results to tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattermap.operators.pagerank import ITERATIONS, RankFlow
from chattermap.sources import tables


def store_pagerank(
    edges: DataFrame,
    vertex_table: str,
    rank_table: str,
    n_iter: int = ITERATIONS,
    n_nodes: int | None = None,
) -> DataFrame:
    """Drop and rebuild the vertex and rank tables, and return the PageRank scores."""
    for table in (vertex_table, rank_table):
        tables.drop_table(edges.sparkSession, table)
    with RankFlow(edges) as flow:
        tables.save_table(
            flow.graph.vertices.frame.selectExpr("name AS node"), vertex_table
        )
        return tables.save_table(
            flow.named(flow.advance(flow.start(n_nodes), n_iter)), rank_table
        )


def resume_pagerank(
    edges: DataFrame,
    rank_table: str,
    n_iter: int = ITERATIONS,
    stop_after: int | None = None,
    save_every: int = 5,
) -> int:
    """Resume PageRank from the latest checkpoint and return the total iterations completed.

    Every ``save_every`` iterations, the scores and their ``iteration`` are written to a checkpoint
    table ``<rank_table>_after_<iteration>`` and the previous checkpoint is dropped. A checkpoint
    becomes visible only once fully written, so an interruption never leaves partial state. After
    the final iteration, the rank table is replaced and all checkpoint tables are dropped.
    ``stop_after`` ends the run early. The edges must not change between runs.
    """
    if save_every < 1:
        raise ValueError("save_every must be at least 1")
    spark = edges.sparkSession
    checkpoint_tables = {
        step: f"{rank_table}_after_{step}" for step in range(1, n_iter + 1)
    }
    saved_steps = [
        step
        for step, table in checkpoint_tables.items()
        if spark.catalog.tableExists(table)
    ]
    iteration = max(saved_steps, default=0)
    target_iteration = n_iter if stop_after is None else min(stop_after, n_iter)

    def drop_checkpoints() -> None:
        while saved_steps:
            tables.drop_table(spark, checkpoint_tables[saved_steps.pop(0)])

    with RankFlow(edges) as flow:
        state = (
            flow.numbered(spark.table(checkpoint_tables[iteration]))
            if iteration
            else flow.start()
        )
        while iteration < target_iteration:
            steps = min(save_every, target_iteration - iteration)
            state, iteration = flow.advance(state, steps), iteration + steps
            if iteration < n_iter:
                scores = flow.named(state).withColumn("iteration", F.lit(iteration))
                tables.save_table(scores, checkpoint_tables[iteration])
                drop_checkpoints()
                saved_steps.append(iteration)
        if iteration == n_iter:
            tables.replace_table(flow.named(state), rank_table)
            drop_checkpoints()
    return iteration
