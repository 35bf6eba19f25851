"""Test the Jaccard similarity join against all-pairs comparison. Texts built here are synthetic."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from chattermap.llm import jaccard, queries
from tests.llm import examples
from tests.llm.examples import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    create_edge_case_documents_df,
)
from tests.support import assert_rows_equal


def get_shingles(text: str | None, width: int = 5) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def all_links(texts: list[str], width: int, threshold: str) -> list[tuple]:
    shingle_sets = [get_shingles(text, width) for text in texts]
    scored_pairs = (
        (i, j, Fraction(len(x & y), len(x | y)))
        for (i, x), (j, y) in combinations(enumerate(shingle_sets), 2)
        if x and y
    )
    return [
        (i, j, float(score))
        for i, j, score in scored_pairs
        if score >= Fraction(threshold)
    ]


def brute_force_duplicate_groups(
    texts: list[str], width: int = 5, threshold: str = "0.8"
) -> list[tuple]:
    group_ids = list(range(len(texts)))
    for i, j, _ in all_links(texts, width, threshold):
        min_id, max_id = sorted((group_ids[i], group_ids[j]))
        group_ids = [
            min_id if group_id == max_id else group_id for group_id in group_ids
        ]
    return [
        (i, len(get_shingles(texts[i], width)), g, group_ids.count(g))
        for i, g in enumerate(group_ids)
    ]


def generate_near_duplicates(seed: int) -> list[str]:
    """Generate texts by randomly editing earlier ones to cover the full range of similarities."""
    rng = random.Random(seed)
    word_lists = [
        examples.generate_words(rng, n) for n in (1, 3, 4, 5, 6, 12, 30, 60, 60, 150)
    ]
    for _ in range(170):
        mutated = list(rng.choice(word_lists))
        for _ in range(rng.randint(0, 2)):
            pos = rng.randint(0, len(mutated))
            mutated[pos : pos + rng.randint(0, 2)] = rng.choices(
                "xyZ", k=rng.randint(0, 2)
            )
        word_lists.append(mutated)
    return [rng.choice(" \n\t").join(words) for words in word_lists]


@pytest.mark.parametrize(("width", "threshold"), [(5, "0.8"), (2, "0.5")])
def test_groups_match_brute_force(spark, width, threshold):
    texts = generate_near_duplicates(width)
    groups_df = jaccard.near_duplicate_groups(
        create_documents_df(spark, texts), width, float(threshold)
    )
    assert_rows_equal(groups_df, brute_force_duplicate_groups(texts, width, threshold))


def test_groups_match_brute_force_with_salted_joins(spark, large_scale):
    texts = generate_near_duplicates(3)[:70]
    assert_rows_equal(
        jaccard.near_duplicate_groups(create_documents_df(spark, texts)),
        brute_force_duplicate_groups(texts),
    )


@pytest.mark.parametrize(("width", "threshold"), [(5, "0.8"), (1, "0.3"), (3, "1")])
def test_finds_all_similar_pairs_of_distinct_texts(spark, width, threshold):
    texts = list(dict.fromkeys(generate_near_duplicates(7)))
    pairs_df = jaccard.similar_pairs(
        create_documents_df(spark, texts), width, float(threshold)
    )
    assert_rows_equal(pairs_df, all_links(texts, width, threshold))


def test_threshold_is_inclusive_and_normalization_is_ascii_only(spark):
    words = [f"w{i}" for i in range(104)]
    texts = [" ".join(words[:n]) for n in (104, 84, 67)] + [
        "Ab É",
        "aB\tÉ",
        "ab é",
        "ab É",
    ]
    groups_df = jaccard.near_duplicate_groups(create_documents_df(spark, texts)).drop(
        "component_size"
    )
    expected = [
        (0, 100, 0),
        (1, 80, 0),
        (2, 63, 2),
        (3, 1, 3),
        (4, 1, 3),
        (5, 1, 5),
        (6, 1, 6),
    ]
    assert_rows_equal(groups_df, expected)


def test_large_group_scales_linearly_and_verifies_each_pair_at_most_once(
    spark, monkeypatch
):
    words = examples.prose(1, 200).split()
    texts = [
        " ".join([*words[: i % 200], f"own{i}", *words[i % 200 + 1 :]])
        for i in range(4000)
    ]
    original_verify = jaccard._SetSimilarityJoin._verify
    verified_pairs = []

    def verify_spy(join, candidates):
        result = original_verify(join, candidates)
        verified_pairs.extend(result.frame.select("src", "dst").collect())
        return result

    monkeypatch.setattr(jaccard._SetSimilarityJoin, "_verify", verify_spy)
    groups_df = jaccard.near_duplicate_groups(
        create_documents_df(spark, texts + texts[:1] * 5000)
    )
    assert_rows_equal(
        groups_df.select("component_id", "component_size").distinct(), [(0, 9000)]
    )
    assert len(set(verified_pairs)) == len(verified_pairs) < 10 * len(texts)


@given(st.sets(st.integers(0, 40)), st.sets(st.integers(0, 40)))
def test_suffix_filter_gives_upper_bound_that_tightens_with_depth(x, y):
    bounds = [
        jaccard.overlap_bound(np.array(sorted(x)), np.array(sorted(y)), d)
        for d in range(8)
    ]
    assert bounds == sorted(bounds, reverse=True) and bounds[-1] == len(x & y)


def test_handles_edge_case_rows(spark):
    expected = [
        (doc_id, len(get_shingles(text)), doc_id, 2 if text == examples.prose(5) else 1)
        for doc_id, text, *_ in EDGE_CASE_DOCUMENTS
    ]
    assert_rows_equal(
        jaccard.near_duplicate_groups(create_edge_case_documents_df(spark)), expected
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    docs_df = create_edge_case_documents_df(spark)
    near_duplicate_df = docs_df.where("doc_id IS NULL AND text IS NOT NULL").selectExpr(
        "9L", "text || ' more'", *docs_df.columns[2:]
    )
    deduplicated_df = jaccard.drop_near_duplicates(docs_df.union(near_duplicate_df))
    assert deduplicated_df.columns == docs_df.columns
    expected = {
        row
        for row in docs_df.union(near_duplicate_df).collect()
        if row.text != examples.prose(4)
    }
    assert_rows_equal(deduplicated_df, expected)


def test_handles_empty_input(spark):
    assert_rows_equal(jaccard.near_duplicate_groups(create_documents_df(spark, [])), [])


def test_jaccard_groups_query_matches_reference_sql(spark, small_data):
    result_df = queries.jaccard_groups(spark, small_data)
    examples.assert_matches_corpus_sql(
        result_df, small_data, queries.JACCARD_GROUPS_SQL
    )
