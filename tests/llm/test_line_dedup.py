"""Test boilerplate removal against exact counts. All sites and lines are synthetic."""

from __future__ import annotations

import pytest

from chattermap.llm import queries
from chattermap.llm.line_dedup import remove_boilerplate
from tests.llm import examples
from tests.llm.examples import create_documents_df, create_edge_case_documents_df
from tests.support import assert_rows_equal, frame

TEXTS_SCHEMA = "text string, source string"


def test_removal_depends_only_on_distinct_site_count(spark, either_scale):
    cases = [
        ("menu\nown a\n\nmenu\ntwo sites", "a", "own a\n\ntwo sites", 2),
        ("  menu\r\nMenu\n \ntwo sites\n", "b", "Menu\n \ntwo sites\n", 1),
        ("menu", None, "", 1),
        ("local\n\nlocal", None, "local\n\nlocal", 0),
        *[("local\n\nlocal", "a", "local\n\nlocal", 0)] * 30,
    ]
    cleaned_df = remove_boilerplate(
        frame(spark, [case[:2] for case in cases], TEXTS_SCHEMA), min_sites=3
    )
    assert_rows_equal(
        cleaned_df, [(text, site, n_removed) for _, site, text, n_removed in cases]
    )


@pytest.mark.parametrize("sketch_bits", [4, 8, 12])
def test_threshold_is_exact_regardless_of_sketch_precision(spark, sketch_bits):
    site_counts = [1, 50, *range(390, 411), 1500]
    rows = [
        ("\n".join(f"on {n}" for n in site_counts if site < n), f"s{site}")
        for site in range(1500)
    ]
    cleaned_df = remove_boilerplate(
        frame(spark, rows, TEXTS_SCHEMA), min_sites=400, sketch_bits=sketch_bits
    )
    cleaned_text = cleaned_df.where("source = 's0'").first().text
    assert cleaned_text == "\n".join(f"on {n}" for n in site_counts if n < 400)


def test_mirror_chars_preserves_mirrored_documents_but_removes_boilerplate(
    spark, either_scale
):
    article = "first paragraph\nsecond paragraph"
    cases = [
        *[(article, site, article, 0) for site in "abc"],
        *[("menu", site, "", 1) for site in "abc"],
        ("menu\nown words\nsecond paragraph", "d", "own words", 2),
        (None, "d", None, 0),
    ]
    docs_df = frame(spark, [case[:2] for case in cases], TEXTS_SCHEMA)
    cleaned_df = remove_boilerplate(docs_df, min_sites=3, mirror_chars=len(article))
    assert_rows_equal(
        cleaned_df, [(text, site, n_removed) for _, site, text, n_removed in cases]
    )


def test_leaves_edge_case_rows_unchanged(spark, either_scale):
    docs_df = create_edge_case_documents_df(spark)
    assert_rows_equal(
        remove_boilerplate(docs_df, min_sites=2),
        [(*row, 0) for row in docs_df.collect()],
    )


def test_removes_all_boilerplate_occurrences_from_long_text(spark):
    unique_lines = [f"line {i}" for i in range(30_000)]
    rows = [("\nfooter\n".join(unique_lines), "a"), ("footer", "b")]
    cleaned_df = remove_boilerplate(frame(spark, rows, TEXTS_SCHEMA), min_sites=2)
    assert_rows_equal(
        cleaned_df,
        [("\n".join(unique_lines), "a", len(unique_lines) - 1), ("", "b", 1)],
    )


def test_handles_empty_input(spark):
    assert_rows_equal(remove_boilerplate(create_documents_df(spark, [])), [])


def test_boilerplate_query_matches_reference_sql(spark, small_data):
    result_df = queries.texts_without_boilerplate(spark, small_data)
    examples.assert_matches_corpus_sql(
        result_df, small_data, queries.TEXTS_WITHOUT_BOILERPLATE_SQL
    )
    assert result_df.where("n_lines_removed > 0").count() > 100
