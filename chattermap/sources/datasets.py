"""Schemas and batch and streaming readers for the input datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

POST_COLUMNS = {
    "id": "bigint",
    "twitter_username": "string",
    "create_time": "string",
    "like_num": "bigint",
    "text": "string",
}
POSTS_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in POST_COLUMNS.items())
EDGES_SCHEMA = "src string, dst string"

SCHEMAS = {
    "posts": POSTS_SCHEMA,
    "post_feed": "line_id bigint, received_at timestamp_ntz, payload string",
    "like_updates": "update_id bigint, post_id bigint, like_num bigint, observed_at timestamp_ntz",
    "post_labels": "post_id bigint, is_live boolean",
    "graph_edges": EDGES_SCHEMA,
    "edge_batches": f"batch_no bigint, {EDGES_SCHEMA}",
    "cohort_members": "twitter_username string, cohort string",
    "search_rules": "rule_id bigint, terms array<string>",
    "bfs_requests": "request_id bigint, start_node string, n_iter bigint",
    "reported_posts": POSTS_SCHEMA,
    "account_labels": "twitter_username string, is_bot boolean",
}
_BATCH_BYTES_PER_CORE = 2**29


def dataset_path(data_dir: str, name: str) -> str:
    """Return the path of ``<name>.parquet``, which may be a single Parquet file or a folder."""
    return f"{data_dir}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset with its declared schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(dataset_path(data_dir, name))


def read_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of posts."""
    return read_dataset(spark, data_dir, "posts")


def stream_dataset(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a dataset's existing and newly arriving files as a stream.

    A large backlog is split into micro-batches so that an interruption does not lose all progress.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        cores = spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", cores * _BATCH_BYTES_PER_CORE)
    # The file source accepts a single file only through a glob; this one also matches a folder.
    return reader.parquet(dataset_path(data_dir, "{" + name + "}"))
