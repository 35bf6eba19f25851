"""Test embeddings of synthetic accounts against dense matrix products and check shuffle volume."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from chattermap.models.embeddings import account_embeddings
from tests import brute_force
from tests.examples import generate_random_edges
from tests.support import create_edges_df, losing_executors, measured_work, settings


def test_embeddings_match_dense_products_with_hubs_and_executor_loss(
    spark, either_scale
):
    edges = [
        *generate_random_edges(60, 90, seed=5),
        *(("host", f"u{i}") for i in range(40, 340)),
    ]
    edges_df = create_edges_df(spark, edges)
    nodes, adjacency = brute_force.build_adjacency_matrix(edges)
    initial_vectors = dict(account_embeddings(edges_df, dimensions=4, hops=0).collect())
    expected = np.array([initial_vectors[node] for node in nodes])
    for _ in range(4):
        expected += (adjacency + adjacency.T > 0) @ expected
        expected /= np.linalg.norm(expected, axis=1, keepdims=True)

    with losing_executors(spark):
        embedding_rows = account_embeddings(edges_df, dimensions=4, hops=4).collect()
    vectors = dict(embedding_rows)
    assert len(embedding_rows) == len(nodes)
    assert np.array([vectors[node] for node in nodes]) == pytest.approx(
        expected, abs=1e-5
    )


def test_intra_community_vectors_are_not_shuffled_at_every_hop(spark):
    edges_df = spark.range(10_000).selectExpr(
        "'u' || id AS src", "'u' || (id - id % 10) AS dst"
    )
    with measured_work(spark) as metrics:
        assert account_embeddings(edges_df).count() == 10_000
    assert metrics.bytes_shuffled < 3 * 10_000 * 32 * 8


def test_partition_count_scales_with_edges_regardless_of_session_config(spark):
    edges_df = spark.range(120_000).selectExpr(
        "'u' || id AS src", "'u' || (id - id % 10) AS dst"
    )
    with settings(
        spark, {"spark.sql.adaptive.coalescePartitions.initialPartitionNum": "1"}
    ):
        embeddings_df = account_embeddings(edges_df, dimensions=1, hops=1)
    partition_sizes = dict(
        embeddings_df.groupBy(F.spark_partition_id()).count().collect()
    ).values()
    assert sum(partition_sizes) == 120_000
    assert max(partition_sizes) < 90_000


def test_isolated_community_vectors_are_not_reshuffled_when_materialized(spark):
    edges_df = spark.range(5000).selectExpr(
        "'u' || id AS src", "'u' || (id - id % 10) AS dst"
    )
    with measured_work(spark) as one_hop_metrics:
        account_embeddings(edges_df, dimensions=4, hops=1)
    with measured_work(spark) as four_hop_metrics:
        account_embeddings(edges_df, dimensions=4, hops=4)
    assert four_hop_metrics.rows_shuffled - one_hop_metrics.rows_shuffled < 500
