"""Graph embeddings that map accounts with similar neighbourhoods to nearby vectors."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattermap.operators.mentions import undirected_links
from chattermap.plans.neighbourhoods import aggregate_neighbours
from chattermap.plans.ordering import top_rows


def account_embeddings(
    edges: DataFrame, dimensions: int = 32, hops: int = 6, seed: int = 0
) -> DataFrame:
    """Compute a unit-length ``embedding`` for each linked ``node``, treating edges as undirected.

    Each account is initialized with a random vector. Every hop replaces it with the L2-normalized
    mean of its own and its neighbours' vectors (Rychalska et al., 2021). Dense communities converge
    quickly, while too many hops over-smooth the whole graph. Each hop costs one shuffle, and no
    model has to fit on a single machine. For a given seed, initialization depends only on the
    account name, so embeddings stay comparable as the graph grows.
    """
    if dimensions < 1:
        raise ValueError("an embedding needs at least one dimension")
    axes = [f"x{i}" for i in range(dimensions)]
    init_exprs = {x: f"xxhash64(node, {seed:d}, '{x}') / pow(2, 63)" for x in axes}
    normalize = partial(_l2_normalize, axes=axes)
    vectors = aggregate_neighbours(undirected_links(edges), init_exprs, normalize, hops)
    embedding_expr = f"CAST(array({', '.join(axes)}) AS ARRAY<FLOAT>) AS embedding"
    return vectors.selectExpr("node", embedding_expr)


def similar_accounts(embeddings: DataFrame, account: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` accounts by cosine similarity to ``account``.

    The output columns are ``(position, node, similarity)``.
    """
    query_vector = (
        embeddings.where(F.col("node") == account).select("embedding").scalar()
    )
    cosine = "aggregate(zip_with(embedding, wanted, (a, b) -> a * b), 0D, (total, x) -> total + x)"
    candidates = embeddings.where(F.col("node") != account).withColumn(
        "wanted", query_vector
    )
    scored = candidates.selectExpr("node", f"{cosine} AS similarity").dropna()
    return top_rows(scored, [F.desc("similarity"), "node"], k)


def _l2_normalize(vectors: DataFrame, axes: list[str]) -> DataFrame:
    squares = ", ".join(f"{x} * {x}" for x in axes)
    norm_expr = (
        f"sqrt(aggregate(array({squares}), 0D, (total, x) -> total + x)) AS length"
    )
    normalized_exprs = [f"{x} / greatest(length, 1e-300) AS {x}" for x in axes]
    other_cols = [name for name in vectors.columns if name not in axes]
    return vectors.selectExpr("*", norm_expr).selectExpr(*other_cols, *normalized_exprs)
