"""Test counts against brute force and the label model against ground truth, on synthetic text."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from chattermap.llm import quality_rules, queries
from chattermap.llm.quality_rules import (
    BAD,
    fit_label_model,
    score_by_rules,
    text_statistics,
)
from tests.llm import examples
from tests.llm.examples import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    create_edge_case_documents_df,
    prose,
    fraction_true,
    read_table_rows,
)
from tests.support import assert_rows_equal, get_query_plan

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def compute_base_counts(doc_id: int | None, text: str | None) -> tuple:
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(8)
    }
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_counts_match_brute_force_on_repetitive_texts(spark):
    rng = random.Random(4)
    fragments = ["a "] * 12 + ["b "] * 4 + [*"\n\n\t\r#<😀  \x1c", " \n"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 90))) for _ in range(400)]
    unique_words = [f"w{i}" for i in range(42)]
    repeated_words = list("abcdefghi")
    texts += [
        " ".join(repeated_words + unique_words[:n] + repeated_words) for n in (41, 42)
    ] + [" ".join(unique_words[:19])]
    texts += [" ".join(unique_words[:20]), "x " * 8, "x " * 9]
    scored_df = score_by_rules(create_documents_df(spark, texts))
    assert_rows_equal(
        scored_df.select(BASE_COLUMNS),
        [compute_base_counts(*row) for row in enumerate(texts)],
    )


def test_capitals_and_non_letters_rules_apply_to_plain_words(spark):
    good = quality_rules.GOOD
    abstain = quality_rules.ABSTAIN
    cases = {
        "A B C É F": (BAD, good),
        "a, b; c! d?": (good, BAD),
        "Ab Cd Ef": (abstain, good),
        "abc, def, ghi.": (good, abstain),
        "These are ordinary words.": (good, good),
    }
    vote_exprs = {rule.name: rule.vote for rule in quality_rules.RULES}
    stats_df = text_statistics(create_documents_df(spark, cases))
    votes_df = stats_df.select(
        "doc_id", vote_exprs["capitals"], vote_exprs["non_letters"]
    )
    assert_rows_equal(
        votes_df, [(i, *expected) for i, expected in enumerate(cases.values())]
    )


def test_label_model_recovers_rule_accuracies_without_labels():
    rng = random.Random(5)
    accuracies_on_good = (0.95, 0.9, 0.6, 0.99, 0.8)
    accuracies_on_bad = (0.9, 0.7, 0.6, 0.5, 0.95)
    pattern_counts = Counter()
    for _ in range(30_000):
        true_label, accuracies = (
            (1, accuracies_on_good) if rng.random() < 0.7 else (-1, accuracies_on_bad)
        )
        votes = (
            true_label if rng.random() < accuracy else -true_label
            for accuracy in accuracies
        )
        pattern_counts[tuple(vote * (rng.random() < 0.8) for vote in votes)] += 1
    model = fit_label_model(pattern_counts, 5)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.on_good + model.on_bad == pytest.approx(
        accuracies_on_good + accuracies_on_bad, abs=0.03
    )


def test_rejection_requires_multiple_failed_rules(spark):
    texts = [prose(i) for i in range(200)] + [examples.junk(i) for i in range(30)]
    texts += [prose(i).replace(".", "") for i in range(10)]
    rows = sorted(score_by_rules(create_documents_df(spark, texts)).collect())
    assert [row.kept for row in rows] == [True] * 200 + [False] * 30 + [True] * 10
    assert all(BAD in row.votes and not row.base_failed for row in rows[200:])


def test_keeps_all_documents_in_clean_corpus(spark):
    scored_df = score_by_rules(
        create_documents_df(spark, [prose(i, 20 + i) for i in range(300)])
    )
    assert scored_df.where("NOT kept").isEmpty()


def test_handles_edge_case_rows_and_empty_input(spark):
    scored_df = score_by_rules(create_edge_case_documents_df(spark))
    expected = [
        compute_base_counts(doc_id, text) for doc_id, text, *_ in EDGE_CASE_DOCUMENTS
    ]
    assert_rows_equal(
        scored_df.select(*BASE_COLUMNS, "kept"),
        [(*row, not row[-1]) for row in expected],
    )
    assert_rows_equal(score_by_rules(create_documents_df(spark, [])), [])


def test_text_statistics_plan_has_no_python_udf_or_shuffle(spark):
    docs_df = spark.range(1).selectExpr("id AS doc_id", "string(id) AS text")
    assert not re.search(
        "Python|Arrow|Exchange", get_query_plan(text_statistics(docs_df))
    )


def test_predictions_match_unseen_labels_on_realistic_documents(spark, small_data):
    scored_df = queries.rule_verdicts(spark, small_data)
    doc_rows = read_table_rows(small_data, "documents", "doc_id", "text")
    assert_rows_equal(
        scored_df.select(BASE_COLUMNS), [compute_base_counts(*row) for row in doc_rows]
    )

    kept_by_id = dict(
        scored_df.where("NOT base_failed").select("doc_id", "kept").collect()
    )
    labels = [
        r
        for r in read_table_rows(small_data, "labels", "doc_id", "quality")
        if r[0] in kept_by_id
    ]
    assert (
        fraction_true([kept_by_id[doc_id] for doc_id, is_good in labels if is_good])
        >= 0.99
    )
    assert (
        fraction_true(
            [not kept_by_id[doc_id] for doc_id, is_good in labels if not is_good]
        )
        >= 0.9
    )
