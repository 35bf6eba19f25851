"""Per-stage and end-to-end pipeline tests on a synthetic corpus that exercises every filter."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from chattermap.llm import byte_bpe
from chattermap.llm.corpus import BYTE_RANKS_FILE, DOCUMENT_COLUMNS, vocabulary_file
from tests.llm import examples
from tests.llm.examples import (
    DOCUMENTS_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    prose,
)
from tests.support import create_arrow_table, assert_rows_equal, frame, losing_executors

CLEAN_TEXTS = {i: prose(1000 + i, 150) for i in range(40)}
BENCHMARK_ITEM = prose(77, 25)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    texts = {i: f"Accept all cookies.\n{text}" for i, text in CLEAN_TEXTS.items()}
    texts |= {i: examples.junk(i) for i in range(100, 120)}
    texts |= {
        200: "Accept all cookies.",
        201: CLEAN_TEXTS[3],
        202: CLEAN_TEXTS[4] + " Added.",
    }
    texts |= {203: f"{prose(78, 90)} {BENCHMARK_ITEM}"}
    tables = {
        "documents": (
            DOCUMENTS_SCHEMA,
            [(i, t, "en", f"site{i % 15}", len(t)) for i, t in texts.items()],
        ),
        "labels": (
            "doc_id bigint, quality int",
            [(i, int(i < 100)) for i in range(0, 120, 2)],
        ),
        "benchmark": (
            "item_id bigint, text string",
            [(1, BENCHMARK_ITEM), (2, LONG_TEXT[5000:5200])],
        ),
    }
    data_dir = tmp_path_factory.mktemp("corpus")
    for name, (schema, rows) in tables.items():
        pq.write_table(create_arrow_table(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def test_pipeline_keeps_only_clean_texts_under_executor_loss(spark, corpus):
    with losing_executors(spark):
        tokens_df = corpus_pipeline.run(spark, corpus)
    decoded_df = byte_bpe.decode(tokens_df, vocabulary_file(BYTE_RANKS_FILE))
    expected = [(i, text.encode(), True) for i, text in CLEAN_TEXTS.items()]
    assert_rows_equal(decoded_df.select("doc_id", "decoded", "round_trips"), expected)


@pytest.mark.parametrize(
    ("stage", "expected"),
    [
        (
            corpus_pipeline.keep_quality,
            [r for r in EDGE_CASE_DOCUMENTS if r[1] and r[1].strip()],
        ),
        (corpus_pipeline.remove_boilerplate, EDGE_CASE_DOCUMENTS),
        (corpus_pipeline.drop_near_duplicates, set(EDGE_CASE_DOCUMENTS)),
        (corpus_pipeline.drop_benchmark_leaks, EDGE_CASE_DOCUMENTS[:-1]),
    ],
)
def test_filter_stages_handle_edge_case_rows(spark, corpus, stage, expected):
    filtered_df = stage(spark, examples.create_edge_case_documents_df(spark), corpus)
    assert tuple(filtered_df.columns) == DOCUMENT_COLUMNS
    assert_rows_equal(filtered_df, expected)


def test_tokenizes_all_edge_case_rows(spark, corpus):
    tokens_df = corpus_pipeline.tokenize(
        spark, examples.create_edge_case_documents_df(spark), corpus
    )
    expected = [(doc_id, bool(text), True) for doc_id, text, *_ in EDGE_CASE_DOCUMENTS]
    assert_rows_equal(
        tokens_df.selectExpr("doc_id", "n_tokens > 0", "round_trips"), expected
    )


def test_boilerplate_removal_updates_n_chars(spark, corpus):
    docs_df = spark.read.parquet(f"{corpus}/documents.parquet")
    cleaned_df = corpus_pipeline.remove_boilerplate(spark, docs_df, corpus)
    assert cleaned_df.count() == docs_df.count() - 1
    assert cleaned_df.where(
        "n_chars != length(text) OR contains(text, 'cookies')"
    ).isEmpty()


def test_deduplication_stages_keep_one_copy_of_cross_site_duplicates(spark, corpus):
    text = f"{CLEAN_TEXTS[0]}\n{CLEAN_TEXTS[1]}"
    duplicates = [(i, text, "en", f"site{i}", len(text)) for i in range(15)]
    cleaned_df = corpus_pipeline.remove_boilerplate(
        spark, frame(spark, duplicates, DOCUMENTS_SCHEMA), corpus
    )
    assert_rows_equal(
        corpus_pipeline.drop_near_duplicates(spark, cleaned_df, corpus), duplicates[:1]
    )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stages_handle_empty_input(spark, corpus, stage):
    assert_rows_equal(stage(spark, create_documents_df(spark, []), corpus), [])
