"""Streaming tests for late data, duplicates, failures and restarts. All input is synthetic."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from chattermap.plans.checkpoints import snapshot
from chattermap.queries import streams
from chattermap.sources.datasets import SCHEMAS, read_dataset, stream_dataset
from chattermap.streaming.batch_table import BUCKET_ROWS_SETTING, BatchTable
from chattermap.streaming.edges import Degrees, TriangleGrowth, WeakComponents
from chattermap.streaming.mentions import (
    AnsweredMentions,
    MentionEdges,
    TrendingTargets,
)
from chattermap.streaming.posts import (
    KeywordAlerts,
    LikeCounts,
    LikesByDay,
    PostingBursts,
)
from tests.examples import format_post_time, generate_edge_case_datasets, datetime_at
from tests.support import (
    create_arrow_table,
    assert_matches_sql,
    assert_rows_equal,
    frame,
    measured_work,
    settings,
    stop,
)

# Job class -> (streamed dataset, initial dataset, reference SQL for the result).
JOBS = {
    KeywordAlerts: ("post_feed", None, streams.STREAM_KEYWORD_ALERTS_SQL),
    LikesByDay: ("posts", None, streams.STREAM_LIKES_BY_DAY_SQL),
    LikeCounts: ("like_updates", "posts", streams.STREAM_LIKE_COUNTS_SQL),
    PostingBursts: ("posts", None, streams.STREAM_POSTING_BURSTS_SQL),
    MentionEdges: ("posts", None, streams.STREAM_MENTION_EDGES_SQL),
    TrendingTargets: ("posts", None, streams.STREAM_TRENDING_TARGETS_SQL),
    AnsweredMentions: ("posts", None, streams.STREAM_ANSWERED_MENTIONS_SQL),
    Degrees: ("edge_batches", "graph_edges", streams.STREAM_DEGREES_SQL),
    TriangleGrowth: ("edge_batches", "graph_edges", streams.STREAM_TRIANGLE_GROWTH_SQL),
    WeakComponents: ("edge_batches", "graph_edges", streams.STREAM_WEAK_COMPONENTS_SQL),
}


def write_input_batch(data_dir: Path, dataset: str, rows) -> None:
    dataset_dir = data_dir / f"{dataset}.parquet"
    dataset_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(dataset_dir.iterdir()))
    # Write, then rename atomically, so a running stream never reads a partial file.
    pq.write_table(create_arrow_table(rows, SCHEMAS[dataset]), data_dir / "incoming")
    (data_dir / "incoming").rename(dataset_dir / f"{file_index}.parquet")


@pytest.mark.parametrize("job_class", JOBS)
def test_result_is_unaffected_by_batching_failures_and_restarts(
    spark, tmp_path, monkeypatch, job_class
):
    source_dataset, initial_dataset, sql = JOBS[job_class]
    datasets = generate_edge_case_datasets()
    rows = random.Random(1).sample(
        datasets[source_dataset], len(datasets[source_dataset])
    )
    if initial_dataset:
        write_input_batch(tmp_path, initial_dataset, datasets[initial_dataset])

    def run_job():
        job = job_class(spark, str(tmp_path / "job"))
        if initial_dataset:
            job.start_from(read_dataset(spark, str(tmp_path), initial_dataset))
        return job.catch_up(
            stream_dataset(spark, str(tmp_path), source_dataset, files_per_batch=1)
        )

    write_input_batch(tmp_path, source_dataset, rows[0::3])
    write_input_batch(tmp_path, source_dataset, rows[1::3] + rows[0::6])
    original_write = BatchTable.write

    def write_then_fail_on_second_batch(table, batch_id, *args, **kwargs):
        original_write(table, batch_id, *args, **kwargs)
        if batch_id == 1:
            stop()

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="on purpose"
    ):
        patch.setattr(BatchTable, "write", write_then_fail_on_second_batch)
        run_job()
    write_input_batch(tmp_path, source_dataset, rows[2::3] + rows[1::6])
    assert_matches_sql(run_job(), str(tmp_path), sql)


def test_running_job_processes_new_files_and_uses_rocksdb_state_store(spark, tmp_path):
    write_input_batch(tmp_path, "posts", [(1, "ann", None, 0, "@bob")] * 2)
    job = MentionEdges(spark, str(tmp_path / "job"))
    query = job.start(stream_dataset(spark, str(tmp_path), "posts"))
    try:
        query.processAllAvailable()
        write_input_batch(
            tmp_path, "posts", [(2, "ann", None, 0, "@bob"), (3, None, None, 0, "@")]
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(job.result(), [("ann", "bob"), (None, None)])
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "job/checkpoint/offsets/0").read_text()
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_late_post_updates_only_affected_windows(spark, tmp_path):
    job = TrendingTargets(spark, str(tmp_path / "job"))

    def ingest_posts(*posts: tuple[str, int]):
        write_input_batch(
            tmp_path,
            "posts",
            [
                (1, author, format_post_time(second), 0, "@star")
                for author, second in posts
            ],
        )
        return job.catch_up(stream_dataset(spark, str(tmp_path), "posts")).drop(
            "target"
        )

    def build_window_rows(authors_by_hour: dict[int, int]) -> list[tuple]:
        return [
            (datetime_at(3600 * hour), author_count)
            for hour, author_count in authors_by_hour.items()
        ]

    assert_rows_equal(
        ingest_posts(("a", 0), ("b", 0), ("c", 21600)),
        build_window_rows({-12: 3, -6: 3, 0: 3}),
    )
    assert_rows_equal(
        ingest_posts(("d", -1), ("a", -1)),
        build_window_rows({-18: 3, -12: 4, -6: 4, 0: 3}),
    )


def test_late_post_merges_two_persisted_bursts(spark, tmp_path):
    job = PostingBursts(spark, str(tmp_path / "job"))

    def ingest_posts(*seconds: int):
        write_input_batch(
            tmp_path,
            "posts",
            [(second, "ann", format_post_time(second), 0, "") for second in seconds],
        )
        return job.catch_up(stream_dataset(spark, str(tmp_path), "posts")).drop(
            "twitter_username"
        )

    separate_bursts = [
        (datetime_at(0), datetime_at(2), 3),
        (datetime_at(3602), datetime_at(3604), 3),
    ]
    assert_rows_equal(ingest_posts(0, 1, 2, 3602, 3603, 3604, 5405), separate_bursts)
    assert_rows_equal(
        ingest_posts(1802, -1800, 1), [(datetime_at(-1800), datetime_at(3604), 8)]
    )


def test_late_edge_reassigns_triangle_to_earlier_batch(spark, tmp_path):
    job = TriangleGrowth(spark, str(tmp_path / "job"))

    def ingest_edges(*rows: tuple):
        write_input_batch(tmp_path, "edge_batches", rows)
        return job.catch_up(stream_dataset(spark, str(tmp_path), "edge_batches"))

    assert_rows_equal(
        ingest_edges((1, "a", "b"), (1, "b", "c"), (3, "c", "a")),
        [(1, 0, 0), (3, 1, 1)],
    )
    assert_rows_equal(
        ingest_edges((2, "c", "a"), (4, None, "a")),
        [(1, 0, 0), (2, 1, 1), (3, 0, 1), (4, 0, 1)],
    )


def test_batch_table_preserves_history_across_compaction_and_ignores_uncommitted_writes(
    spark, tmp_path
):
    schema = "key string, value bigint"
    table = BatchTable(spark, str(tmp_path), schema, ["key"], merge_every=2)
    batches = [{"a": 1, None: 1}, {"b": 2}, {None: None}, {"a": 4}, {"b": 5}]
    state = {}
    for batch_id, upserts in enumerate(batches):
        previous_state, deletes = dict(state), [("b", 0)] if batch_id == 3 else []
        table.write(
            batch_id,
            frame(spark, upserts.items(), schema),
            frame(spark, deletes, schema),
        )
        state = {
            key: value
            for key, value in (state | upserts).items()
            if (key, 0) not in deletes
        }
        assert_rows_equal(table.read(), state.items())
        assert_rows_equal(table.read(before=batch_id), previous_state.items())
        assert_rows_equal(table.written_by(batch_id), upserts.items())

    table.write(4, frame(spark, [("repeated", 0)], schema))
    table.write(5, frame(spark, [("unfinished", 0)], schema))
    max(tmp_path.glob("batches_*/_SUCCESS")).unlink()
    assert_rows_equal(table.read(), state.items())
    assert_rows_equal(
        table.read(keys=snapshot(frame(spark, [(None,)], "key string"))), [(None, None)]
    )


def test_append_only_table_compaction_bounds_directory_count(spark, tmp_path):
    table = BatchTable(
        spark, str(tmp_path), "id bigint", bucket_by=["id"], merge_every=3
    )
    with settings(spark, {BUCKET_ROWS_SETTING: "20"}):
        for batch_id in range(24):
            table.write(batch_id, spark.range(10 * batch_id, 10 * batch_id + 10))
            assert len(list(tmp_path.iterdir())) <= 9
    assert_rows_equal(table.read(), [(i,) for i in range(240)])
    assert_rows_equal(
        table.read(keys=frame(spark, [(7,), (239,), (240,)], "id int")), [(7,), (239,)]
    )
    assert_rows_equal(table.read(keys=frame(spark, [], "id bigint")), [])


@pytest.mark.parametrize(
    ("job_class", "columns"),
    [
        (Degrees, "string(id) src; string(id + 1) dst"),
        (
            LikeCounts,
            "id post_id; id like_num; localtimestamp() observed_at; id update_id",
        ),
        (PostingBursts, "string(id) author; id AS second"),
        (TrendingTargets, "1L slide; string(id) dst"),
        (AnsweredMentions, "id; string(id) src; string(id ^ 1) dst; id AS second"),
    ],
)
def test_single_row_batch_avoids_full_table_scan(spark, tmp_path, job_class, columns):
    job = job_class(spark, str(tmp_path))
    row_count = 30_001
    with settings(spark, {BUCKET_ROWS_SETTING: "1000"}):
        job.apply(spark.range(row_count).selectExpr(*columns.split(";")), 0)
        with measured_work(spark) as metrics:
            job.apply(
                spark.range(row_count, row_count + 1).selectExpr(*columns.split(";")), 1
            )
    assert 0 < metrics.rows_read < row_count / 8


def test_new_edge_to_hub_avoids_scanning_hub_neighbors(spark, tmp_path):
    job = TriangleGrowth(spark, str(tmp_path))
    hub_degree = 100_000
    star_df = spark.range(hub_degree).selectExpr("'hub' AS src", "string(id) AS dst")
    with settings(spark, {BUCKET_ROWS_SETTING: "2000"}):
        job.start_from(
            star_df.union(frame(spark, [("7", "fan")], "src string, dst string"))
        )
        with measured_work(spark) as metrics:
            job.apply(frame(spark, [(1, "fan", "hub")], SCHEMAS["edge_batches"]), 0)
    assert_rows_equal(job.result(), [(1, 1, 1)])
    assert metrics.rows_read < hub_degree / 4
