"""Tests for classifier accuracy on held-out labels and for site priors, using synthetic data."""

from __future__ import annotations

import pytest

from chattermap.llm import queries
from chattermap.llm.corpus import read_table
from chattermap.llm.quality_classifier import filter_by_quality, score_quality
from chattermap.llm.text_model import fit_text_model
from tests.llm import examples
from tests.llm.examples import (
    DOCUMENTS_SCHEMA,
    create_documents_df,
    junk,
    create_edge_case_documents_df,
    prose,
    fraction_true,
    read_table_rows,
)
from tests.support import assert_rows_equal, frame

LABELS_SCHEMA = "doc_id bigint, quality int"


@pytest.fixture(scope="module")
def model(spark):
    texts = [prose(i, 20 + 7 * i) if i % 2 else junk(i) for i in range(120)] + [None]
    labels = [(i, i % 2) for i in range(121)] + [
        (1, 1),
        (2, 1),
        (3, None),
        (None, 0),
        (999, 0),
    ]
    docs_df = examples.add_conflicting_columns(create_documents_df(spark, texts))
    return fit_text_model(
        docs_df, examples.add_conflicting_columns(frame(spark, labels, LABELS_SCHEMA))
    )


def create_site_documents(spark, counts: dict[tuple[str, str], tuple[int, int]]):
    """Return documents for the (good, bad) counts per (host, path), and each path's first ID."""
    rows, first_doc_ids = [], {}
    for (host, path), (n_good, n_bad) in counts.items():
        first_doc_ids[host, path] = len(rows)
        for generate_text in [prose] * n_good + [junk] * n_bad:
            rows.append((len(rows), generate_text(len(rows)), path, host, None))
    return frame(spark, rows, DOCUMENTS_SCHEMA), first_doc_ids


@pytest.mark.parametrize("max_labelled", [100, 20_000])
def test_held_out_accuracy_on_realistic_documents(spark, small_data, max_labelled):
    docs_df, labels_df = (
        read_table(spark, small_data, name) for name in ("documents", "labels")
    )
    fitted_model = fit_text_model(
        docs_df, labels_df.where("doc_id % 2 = 0").drop("toxic"), max_labelled
    )
    kept_by_id = dict(
        score_quality(docs_df, fitted_model).select("doc_id", "kept").collect()
    )
    held_out = [
        row
        for row in read_table_rows(small_data, "labels", "doc_id", "quality")
        if row[0] % 2
    ]
    assert (
        fraction_true([kept_by_id[doc_id] for doc_id, is_good in held_out if is_good])
        >= 0.98
    )
    assert (
        fraction_true(
            [not kept_by_id[doc_id] for doc_id, is_good in held_out if not is_good]
        )
        >= 0.8
    )


def test_rejects_toxic_and_keeps_clean_held_out_documents(spark, test_data):
    data_dir = str(test_data / "sf0.1")
    docs_df, labels_df = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    fitted_model = fit_text_model(docs_df, labels_df.where("doc_id % 5 != 0"))
    scored_df = score_quality(docs_df, fitted_model).select("doc_id", "kept")
    held_out = scored_df.join(labels_df.where("doc_id % 5 = 0"), "doc_id").collect()
    assert (
        fraction_true([row.kept for row in held_out if row.quality and not row.toxic])
        >= 0.98
    )
    assert (
        fraction_true([not row.kept for row in held_out if row.quality and row.toxic])
        >= 0.8
    )
    assert fraction_true([not row.kept for row in held_out if not row.quality]) >= 0.8


def test_toxicity_marker_training_ignores_near_duplicates(spark, either_scale):
    # "Zorp" and "blag" are placeholders for toxic terms.
    toxic_texts = [
        f"{prose(i)} Zorp, {prose(-i)} blag! {prose(i + 500)}" for i in range(1, 31)
    ]
    near_duplicates = [
        f"{prose(0)} Zorp, a quokka, zorp. {prose(i + 700, 10)}" for i in range(30)
    ]
    clean_texts = [f"A {prose(i)}" for i in range(1000, 1150)]
    texts = [*toxic_texts, *near_duplicates, *clean_texts, None, ""]
    labels = [(i, 1, int(i < 60) if i != 100 else None) for i in range(len(texts))]
    fitted_model = fit_text_model(
        create_documents_df(spark, texts),
        frame(spark, labels, f"{LABELS_SCHEMA}, toxic int"),
    )
    assert fitted_model.markers == ("blag", "zorp")

    unseen_texts = [
        prose(1),
        f"{prose(2)} Zorp.",
        f"zorp {examples.LONG_TEXT} (BLAG)",
        "zorps blagged",
    ]
    assert_rows_equal(
        filter_by_quality(
            create_documents_df(spark, unseen_texts), fitted_model
        ).select("doc_id"),
        [(0,), (1,), (3,)],
    )


def test_priors_follow_observed_quality_for_large_sites_and_shrink_for_sparse_sites(
    spark, model, either_scale
):
    counts = {(f"fine{i}", path): (20, 1) for i in range(3) for path in "ab"}
    counts |= {(f"spam{i}", path): (2, 19) for i in range(2) for path in "ab"}
    counts |= {("fine0", "forum"): (8, 12), ("spam0", "new"): (1, 0)}
    counts |= {("sparse", "a"): (0, 2), ("alone", "a"): (1, 0)}
    docs_df, first_doc_ids = create_site_documents(spark, counts)
    rows_by_id = {row.doc_id: row for row in score_quality(docs_df, model).collect()}
    by_site = {site: rows_by_id[doc_id] for site, doc_id in first_doc_ids.items()}
    global_mean = sum(row.text_quality for row in rows_by_id.values()) / len(rows_by_id)

    assert by_site["alone", "a"].path_prior == pytest.approx(global_mean, abs=1e-5)
    assert (
        by_site["spam0", "a"].path_prior
        < 0.2
        < by_site["sparse", "a"].path_prior
        < global_mean
    )
    assert (
        by_site["spam0", "new"].path_prior == by_site["spam0", "new"].host_prior < 0.2
    )
    assert (
        by_site["fine0", "forum"].path_prior
        < 0.7
        < by_site["fine0", "forum"].host_prior
    )
    assert by_site["spam0", "a"].quality < by_site["spam0", "a"].text_quality
    assert by_site["fine1", "a"].quality > by_site["fine1", "a"].text_quality


def test_sites_differing_only_by_sampling_noise_share_global_prior(spark, model):
    docs_df, _ = create_site_documents(
        spark, {(f"host{i}", p): (9, 2 + i % 2) for i in range(4) for p in "ab"}
    )
    priors = [row.path_prior for row in score_quality(docs_df, model).collect()]
    assert max(priors) - min(priors) < 0.001


def test_handles_edge_case_rows(spark, model, either_scale):
    docs_df = create_edge_case_documents_df(spark).where("doc_id IS DISTINCT FROM -7")
    non_blank_rows = [row for row in docs_df.collect() if row.text and row.text.strip()]
    assert_rows_equal(filter_by_quality(docs_df, model), non_blank_rows)
    rejected_df = (
        score_quality(docs_df, model).where("NOT kept").select("doc_id", "quality")
    )
    assert_rows_equal(rejected_df, [(1, 0.0), (2, 0.0), (3, 0.0), (None, 0.0)])


def test_handles_empty_documents_and_empty_labels(spark, model):
    assert_rows_equal(score_quality(create_documents_df(spark, []), model), [])
    docs_df = create_documents_df(spark, [prose(1), junk(2), None])
    untrained_model = fit_text_model(docs_df, frame(spark, [], LABELS_SCHEMA))
    assert_rows_equal(
        filter_by_quality(docs_df, untrained_model).select("doc_id"), [(0,), (1,)]
    )


def test_query_scores_every_document(spark, tiny_data):
    scored_df = queries.quality_scores(spark, tiny_data).where(
        "quality BETWEEN 0 AND 1"
    )
    assert_rows_equal(
        scored_df.select("doc_id"), read_table_rows(tiny_data, "documents", "doc_id")
    )
