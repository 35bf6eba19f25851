"""Tests for catalog tables, updates and their storage directories."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from chattermap.jobs.updates import update_table, upsert_table
from chattermap.operators.merging import DuplicateKeyError, update_from
from chattermap.plans.checkpoints import checkpoint
from chattermap.sources import folders, tables
from chattermap.sources.datasets import EDGES_SCHEMA
from tests.examples import GRAPH
from tests.support import (
    NO_BROADCAST_CONF,
    assert_rows_equal,
    create_edges_df,
    frame,
    measured_work,
    get_query_plan,
    settings,
)

SCORES_SCHEMA = "node string, score bigint"


@pytest.fixture
def table(database) -> str:
    return f"{database}.things"


def test_create_is_idempotent_and_append_preserves_duplicates(spark, table):
    for _ in range(2):
        tables.create_table(spark, table, EDGES_SCHEMA)
        tables.append_rows(spark, table, [("o'b", None), ("a", "b")])
    assert_rows_equal(tables.scan_table(spark, table), [("o'b", None), ("a", "b")] * 2)


def test_append_resolves_columns_by_name_and_can_read_target_table(spark, table):
    saved_df = tables.save_table(create_edges_df(spark, ["ab"]), table)
    tables.append_query(saved_df.selectExpr("src AS dst", "dst AS src"), table)
    assert_rows_equal(spark.table(table), ["ab", "ba"])
    with pytest.raises(ValueError, match="columns"):
        tables.append_query(saved_df.select("src"), table)


def test_save_rejects_existing_table_until_dropped(spark, table):
    tables.drop_table(spark, table)
    tables.save_statement(
        spark,
        "SELECT max(src) AS last FROM {g}",
        table,
        g=create_edges_df(spark, GRAPH),
    )
    with pytest.raises(tables.TableExistsError):
        tables.save_table(create_edges_df(spark, GRAPH), table)
    assert_rows_equal(spark.table(table), ["H"])
    tables.drop_table(spark, table)
    assert_rows_equal(tables.save_table(create_edges_df(spark, GRAPH), table), GRAPH)


def test_replace_table_from_itself_with_same_or_different_schema(spark, table):
    tables.replace_table(create_edges_df(spark, GRAPH), table)
    tables.replace_table(spark.table(table).where("src = 'E'"), table)
    tables.append_query(create_edges_df(spark, ["xy"]), table)
    assert_rows_equal(spark.table(table), ["EF", "EH", "xy"])
    counts_df = tables.replace_table(spark.table(table).groupBy("src").count(), table)
    assert_rows_equal(counts_df, [("E", 2), ("x", 1)])


def test_replace_table_preserves_partitioning(spark, table):
    tables.save_table(create_edges_df(spark, GRAPH), table, partition_by=["dst"])
    replaced_df = tables.replace_table(create_edges_df(spark, [("a", "01")]), table)
    assert_rows_equal(replaced_df, [("a", "01")])
    assert "dst=01" in replaced_df.inputFiles()[0]


def test_failed_write_does_not_create_or_modify_table(spark, table):
    failing_df = spark.range(2).selectExpr(
        "'a' AS src", "IF(id = 1, raise_error('boom'), 'b') AS dst"
    )
    with pytest.raises(Exception, match="boom"):
        tables.save_table(failing_df, table)
    tables.save_table(create_edges_df(spark, GRAPH), table)
    with pytest.raises(Exception, match="boom"):
        tables.replace_table(failing_df, table)
    assert_rows_equal(spark.table(table), GRAPH)


def test_open_database_registers_existing_tables_from_storage(spark, tmp_path):
    database_dir = str(tmp_path / "our tables")
    tables.open_database(spark, "first_visit", database_dir)
    tables.save_table(create_edges_df(spark, ["ab"]), "first_visit.replaced")
    tables.replace_table(create_edges_df(spark, ["cd"]), "first_visit.replaced")
    tables.append_query(create_edges_df(spark, ["ef"]), "first_visit.replaced")
    tables.create_table(spark, "first_visit.dropped", EDGES_SCHEMA)
    folders._owned_folders.clear()
    tables.drop_table(spark, "first_visit.dropped")

    tables.open_database(spark, "second_visit", database_dir)
    assert_rows_equal(spark.table("second_visit.replaced"), ["cd", "ef"])
    assert not spark.catalog.tableExists("second_visit.dropped")


def test_deletes_only_files_written_by_current_run(spark, table, tmp_path):
    external_dir = tmp_path / "theirs"
    create_edges_df(spark, GRAPH).write.option("path", str(external_dir)).saveAsTable(
        table
    )
    owned_files = tables.replace_table(
        create_edges_df(spark, ["ab"]), table
    ).inputFiles()
    tables.drop_table(spark, table)
    folders.delete_owned_folder(spark, str(external_dir))
    assert_rows_equal(tables.scan_table(spark, str(external_dir)), GRAPH)
    assert not any(Path(file.removeprefix("file:")).exists() for file in owned_files)


def test_checkpoint_uses_directory_from_session_config(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(folders.CHECKPOINT_SETTING, str(tmp_path))
    checkpointed_df = checkpoint(session.range(3))
    assert list(tmp_path.rglob("part-*")) and checkpointed_df.count() == 3


def test_cluster_requires_shared_checkpoint_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_update_changes_only_matched_rows(spark, either_scale):
    target_df = frame(
        spark, [("a", 1)] * 4 + [("b", 2), ("c", 3), (None, 4)], SCORES_SCHEMA
    )
    source_df = frame(
        spark,
        [("a", 10), ("b", None), ("z", 1), (None, 5), (None, 6)],
        "dst string, val int",
    )
    updated_df = update_from(
        target_df, source_df, {"node": "dst"}, {"score": "score + source.val"}
    )
    assert_rows_equal(updated_df, [("a", 11)] * 4 + [("b", None), ("c", 3), (None, 4)])


def test_large_update_shuffles_target_once_without_sorting(spark):
    target_df = spark.range(50_000).selectExpr("id", "0 AS score")
    source_df = spark.range(0, 50_000, 50).selectExpr("id", "1 AS val")
    with settings(spark, NO_BROADCAST_CONF), measured_work(spark) as metrics:
        updated_df = update_from(target_df, source_df, "id", {"score": "source.val"})
        plan = get_query_plan(updated_df)
        assert_rows_equal(updated_df.groupBy("score").count(), [(0, 49_000), (1, 1000)])
    assert metrics.rows_shuffled < 1.2 * 50_000
    assert "Sort" not in plan


def test_update_preserves_null_keys_and_handles_empty_inputs(spark, either_scale):
    rows = [(None, 1)] * 9 + [("a", None), ("a", 2)]
    cases = [
        (rows, [("a", 7), (None, 8)], [(None, 1)] * 9 + [("a", 7)] * 2),
        (rows, [], rows),
        ([], [("a", 7)], []),
    ]
    for target_rows, source_rows, expected in cases:
        input_dfs = frame(spark, target_rows, SCORES_SCHEMA), frame(
            spark, source_rows, SCORES_SCHEMA
        )
        assert_rows_equal(
            update_from(*input_dfs, "node", {"score": "source.score"}), expected
        )


def test_update_rejects_duplicate_source_keys_and_unknown_columns(spark, table):
    tables.save_table(frame(spark, [("a", 1)], SCORES_SCHEMA), table)
    with pytest.raises(DuplicateKeyError, match="'node': 'a'"):
        update_table(
            table,
            frame(spark, [("a", 2), ("a", 2)], SCORES_SCHEMA),
            "node",
            {"score": F.lit(0)},
        )
    with pytest.raises(ValueError, match="no column rank"):
        update_table(
            table, frame(spark, [("a", 2)], SCORES_SCHEMA), "node", {"rank": "1"}
        )
    assert_rows_equal(spark.table(table), [("a", 1)])


def test_upsert_replaces_all_matched_rows_and_inserts_new_keys(
    spark, table, either_scale
):
    tables.save_table(
        frame(spark, [("a", 1)] * 3 + [("b", 2), ("b", 2), (None, 3)], SCORES_SCHEMA),
        table,
    )
    source_df = frame(spark, [("a", None), (None, 8), ("c", 9)], SCORES_SCHEMA)
    changed_rows = [("a", None, "updated"), (None, 8, "updated"), ("c", 9, "inserted")]
    assert_rows_equal(
        upsert_table(table, source_df, ["node"], "action"),
        changed_rows + [("b", 2, "kept")] * 2,
    )


def test_collect_returns_all_rows_or_raises_over_limit(spark):
    edges_df = create_edges_df(spark, GRAPH)
    assert_rows_equal(tables.to_rows(edges_df), GRAPH)
    with pytest.raises(ValueError, match="more than 5 rows"):
        tables.to_rows(edges_df, max_rows=5)
    assert tables.to_pandas(edges_df).shape == (10, 2)
