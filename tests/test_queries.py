"""Test each catalog query against its reference SQL on realistic, edge-case and empty data."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from chattermap.queries.catalog import QUERIES
from chattermap.queries.stores import open_store_database
from tests.examples import generate_edge_case_datasets
from tests.support import (
    LARGE_SCALE_CONF,
    assert_matches_sql,
    get_query_plan,
    settings,
    write_datasets,
)

DOCUMENTATION = (
    (Path(__file__).parents[1] / "docs/queries.md").read_text("utf-8").splitlines()
)
UNWANTED_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)
IDEMPOTENT_QUERIES = (
    "append_missing_edges",
    "bfs_after_append",
    "bfs_distances",
    "bfs_restart",
    "daily_author_summary",
    "deduplicate_posts",
    "erase_accounts",
    "load_post_feed",
    "pagerank_top",
    "save_query_result",
    "stream_degrees",
    "stream_like_counts",
    "update_like_counts",
)


def check_query_result(name: str, result_df: DataFrame, data_dir: str) -> None:
    [doc_entry] = [line for line in DOCUMENTATION if line.startswith(f"| `{name}`")]
    assert doc_entry.endswith(f"| {', '.join(result_df.columns)} |")
    plan = get_query_plan(result_df)
    assert not [operator for operator in UNWANTED_OPERATORS if operator in plan]
    if QUERIES[name].sql:
        assert_matches_sql(result_df, data_dir, QUERIES[name].sql)
    else:
        result_df.collect()


@pytest.fixture(scope="module", params=["realistic", "awkward", "empty"])
def outcomes(request, spark, realistic, small_data, tmp_path_factory):
    """Run the selected query checks and return their futures, keyed by query name.

    Checks run concurrently because, on small data, each mostly waits for Spark.
    The edge-case ("awkward") data uses the query plans intended for large inputs.
    """
    scenario, data_dir = request.param, small_data
    if scenario != "realistic":
        datasets = generate_edge_case_datasets() if scenario == "awkward" else {}
        data_dir = write_datasets(tmp_path_factory.mktemp(scenario), **datasets)

    def run_and_check(name: str) -> None:
        query = QUERIES[name].run
        check_query_result(
            name,
            realistic(query) if scenario == "realistic" else query(spark, data_dir),
            data_dir,
        )

    selected_tests = [
        item for item in request.session.items if "outcomes" in item.fixturenames
    ]
    cases = [item.callspec.params for item in selected_tests]
    query_names = [case["name"] for case in cases if case["outcomes"] == scenario]
    with settings(
        spark, LARGE_SCALE_CONF if scenario == "awkward" else {}
    ), ThreadPoolExecutor(8) as pool:
        return {name: pool.submit(run_and_check, name) for name in query_names}


@pytest.mark.parametrize("name", QUERIES)
def test_query(outcomes, name):
    outcomes[name].result()


def test_rerun_on_same_store_is_idempotent(spark, tiny_data, tmp_path):
    open_store_database(spark, str(tmp_path))

    def run_twice(name: str) -> None:
        for _ in range(2):
            check_query_result(
                name,
                QUERIES[name].run(spark, tiny_data, store=str(tmp_path)),
                tiny_data,
            )

    with ThreadPoolExecutor(8) as pool:
        list(pool.map(run_twice, IDEMPOTENT_QUERIES))
