"""Test the q-gram filter against brute-force alignment. All test data is synthetic."""

from __future__ import annotations

import random
import re

import pytest

from chattermap.llm import decontamination, qgrams, queries
from chattermap.llm.qgrams import MatchRule, PassageIndex
from tests.llm import examples
from tests.llm.examples import (
    LONG_TEXT,
    create_documents_df,
    create_edge_case_documents_df,
    prose,
    read_table_rows,
)
from tests.support import assert_rows_equal, frame, get_query_plan

ITEMS_SCHEMA = "item_id bigint, text string"


def folded(text: str) -> str:
    return " ".join(re.findall(r"[^\W_]+", text.lower()))


def min_edit_distance(passage: str, text: str) -> int:
    row = [0] * (len(text) + 1)
    for i, passage_char in enumerate(passage, 1):
        prev_row, row = row, [i]
        for j, char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (char != passage_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


def brute_force_alignments(items: list[str], texts: list[str], rule: MatchRule):
    for i, item in enumerate(map(folded, items)):
        width = min(len(item), rule.passage_chars)
        starts = [*range(0, len(item) - width, rule.stride), len(item) - width]
        for t, text in enumerate(texts if len(item) >= rule.min_chars else []):
            edits = min(
                min_edit_distance(item[s : s + width], f" {folded(text)} ")
                for s in starts
            )
            if edits <= width * rule.error_rate:
                yield t, i, edits


@pytest.mark.parametrize("alphabet", ["ab ", "abcdefgh "])
@pytest.mark.parametrize(
    "rule", [MatchRule(), MatchRule(30, 7, 12, 0.15), MatchRule(20, 20, 5, 0)]
)
def test_qgram_filter_matches_brute_force(monkeypatch, rule, alphabet):
    monkeypatch.setattr(qgrams, "_HITS_AT_ONCE", 50)
    rng = random.Random(3)

    def random_chars(max_length: int) -> list[str]:
        return rng.choices(alphabet, k=rng.randint(0, max_length))

    items = ["".join(random_chars(2 * rule.passage_chars)) for _ in range(7)] + [
        "a" * 90
    ]
    texts = []
    for _ in range(30):
        mutated = list(rng.choice(items))[rng.choice([0, 0, 9]) :]
        for _ in range(rng.randint(0, 8)):
            pos = rng.randint(0, len(mutated))
            mutated[pos : pos + rng.randint(0, 1)] = random_chars(1)
        texts.append("".join(random_chars(20) + mutated + random_chars(3)))
    matches = PassageIndex(items, rule).search(texts).select(["text", "item", "edits"])
    expected = list(brute_force_alignments(items, texts, rule))
    assert expected
    assert_rows_equal(zip(*matches.to_pydict().values()), expected)


@pytest.mark.parametrize("typos", [(), (10, 25, 40, 55, 70)])
def test_finds_passage_length_excerpt_at_every_offset(typos):
    item = "".join(random.Random(6).choices("abcdefghijklmnop", k=160))
    excerpts = [item[start : start + 80] for start in range(81)]
    texts = [
        "".join("z" if i in typos else c for i, c in enumerate(text))
        for text in excerpts
    ]
    matches = PassageIndex([item], MatchRule()).search(texts).select(["text", "edits"])
    assert matches.to_pydict() == {"text": list(range(81)), "edits": [len(typos)] * 81}


def test_matches_modified_and_partial_copies_but_not_short_overlaps(spark):
    item = " ".join(examples.generate_words(random.Random(1), 40))
    texts = [
        f"😀 {item}. The end",
        item.upper().replace(" ", "!!\n"),
        "".join(char for i, char in enumerate(item) if i % 40 != 20),
        f"{prose(2)} {item[50:160]} {prose(3)}",
        f"{prose(4)} {item[50:110]} {prose(5)}",
        item[:45],
        item[45:90],
    ]
    benchmark_df = frame(spark, [(8, item)], ITEMS_SCHEMA)
    matches_df = decontamination.benchmark_matches(
        create_documents_df(spark, texts), benchmark_df
    )
    rows_by_id = {row.doc_id: row for row in matches_df.collect()}
    assert rows_by_id.keys() == {0, 1, 2, 3}
    assert (
        tuple(rows_by_id[0]) == (0, 8, 2, 2 + len(item), 0) and rows_by_id[2].edits > 0
    )
    assert "Exchange" not in get_query_plan(matches_df)


@pytest.mark.parametrize("block_chars", [300, 10**6])
def test_handles_edge_case_rows_with_single_and_multiple_blocks(spark, block_chars):
    items = [(1, prose(5)), (1, prose(5)), (None, prose(4)), (3, LONG_TEXT[-90:])]
    benchmark_df = frame(
        spark,
        [*items, (4, None), (5, ""), (6, "İstanbul"), (7, "!" * 50)],
        ITEMS_SCHEMA,
    )
    docs_df = create_edge_case_documents_df(spark)
    benchmark_df = examples.add_conflicting_columns(benchmark_df)
    matches_df = decontamination.benchmark_matches(
        docs_df, benchmark_df, block_chars=block_chars
    )
    assert_rows_equal(
        matches_df.select("doc_id", "item_id"),
        [(5, 1), (5, 1), (None, None), (2**62, 3)],
    )
    clean_rows = [
        row
        for row in docs_df.collect()
        if row.text not in (prose(4), prose(5), LONG_TEXT)
    ]
    assert_rows_equal(
        decontamination.decontaminate(docs_df, benchmark_df, block_chars=block_chars),
        clean_rows,
    )


def test_matches_short_items_on_word_boundaries_and_logs_skipped_count(spark, caplog):
    items = [
        "Who wrote Hamlet?",
        "red" + "." * 50 + "fox",
        "yes",
        "?!",
        "who wrote hamlet",
    ]
    texts = [
        "😀 WHO wrote\nHamlet",
        "who wrote hamlets",
        "a red fox, a red fox!",
        "bred fox",
    ]
    docs_df = create_documents_df(spark, [*texts, "yes", "red", "fox", None])
    benchmark_df = frame(spark, list(enumerate(items)), ITEMS_SCHEMA)
    expected = [(0, 0, 2, 18, 0), (0, 4, 2, 18, 0), (2, 1, 2, 20, 0)]
    assert_rows_equal(
        decontamination.benchmark_matches(docs_df, benchmark_df), expected
    )
    assert "2 of 5 benchmark items" in caplog.text
    matches_df = decontamination.benchmark_matches(
        docs_df, benchmark_df, MatchRule(min_words=1)
    )
    assert_rows_equal(matches_df, [*expected, (4, 2, 0, 3, 0)])


def test_handles_empty_inputs(spark):
    docs_df = create_documents_df(spark, [prose(1)])
    benchmark_df = frame(spark, [(1, prose(1))], ITEMS_SCHEMA)
    assert_rows_equal(
        decontamination.benchmark_matches(docs_df.limit(0), benchmark_df), []
    )
    assert_rows_equal(
        decontamination.decontaminate(docs_df, frame(spark, [], ITEMS_SCHEMA)),
        docs_df.collect(),
    )


def test_benchmark_leaks_query_matches_substring_search(spark, small_data):
    items = [
        (i, folded(t))
        for i, t in read_table_rows(small_data, "benchmark", "item_id", "text")
    ]
    texts = [
        (d, folded(t))
        for d, t in read_table_rows(small_data, "documents", "doc_id", "text")
    ]
    expected = [(d, i) for d, text in texts for i, item in items if item in text]
    assert expected
    assert_rows_equal(
        queries.benchmark_leaks(spark, small_data).select("doc_id", "item_id"), expected
    )
