"""Exact Jaccard self-join on word shingles using prefix filtering (Xiao et al., WWW 2008).

Each text becomes the set of its ``shingle_words``-word shingles, after lowercasing A-Z. A shorter
text is a single shingle. Null or blank text has no shingles and never matches. Two texts are linked
if their Jaccard similarity is at least ``threshold``.

Each row is a separate document, even if its ``doc_id`` is null or duplicated. Text is never
truncated, other columns are ignored, and empty input produces an empty result.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattermap.functions.rows import aggregate
from chattermap.llm.columns import has_words, null_to_empty, pack, text_key, unpack
from chattermap.llm.shingles import SHARD_BYTES, build_ranked_shingle_sets
from chattermap.operators.components import component_labels
from chattermap.plans.checkpoints import Snapshot, Store, checkpoint, scratch_tables
from chattermap.plans.joins import join_edge_endpoints, join_lookup, join_many_to_many
from chattermap.plans.ordering import top_per_group

SHINGLE_WORDS = 5
THRESHOLD = 0.8
_SUFFIX_FILTER_DEPTH = 2
_POSTING_COLUMNS = ("node", "size", "reach")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` per document.

    ``component_id`` is the smallest ``doc_id`` in the document's connected component, including
    its own. It is null only if every id in the component is null.
    """
    with scratch_tables(docs.sparkSession) as store:
        members = store(
            _SetSimilarityJoin(docs, shingle_words, threshold, store).members()
        ).frame
        groups = aggregate(
            members.where("size > 0"), ["label"], first="min(doc_id)", n="count(*)"
        )
        doc_components = join_lookup(
            members, groups.where("n > 1"), "label", "left"
        ).selectExpr(
            "doc_id",
            "size AS n_shingles",
            "coalesce(first, doc_id) AS component_id",
            "coalesce(n, 1) AS component_size",
        )
        return checkpoint(doc_components)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` (nulls last) per group, preserving all columns.

    Exactly one of any tied or duplicate rows is kept. Rows with null or blank text are all kept.
    """
    with scratch_tables(docs.sparkSession) as store:
        members = _SetSimilarityJoin(docs, shingle_words, threshold, store).members()
        first_key = "min(struct(doc_id IS NULL, doc_id, text_key)).text_key"
        canonical_keys = checkpoint(
            aggregate(members, ["label"], text_key=first_key).select("text_key")
        )

    keyed = pack(
        docs.where(has_words("text")), doc_id=F.col("doc_id"), text_key=text_key("text")
    )
    order = [F.asc_nulls_last("doc_id"), F.col("row").dropFields("text").cast("string")]
    distinct_docs = top_per_group(keyed, ["text_key"], order, 1)
    deduplicated = unpack(distinct_docs.join(canonical_keys, "text_key", "left_semi"))
    return deduplicated.union(docs.where(~has_words("text")))


def similar_pairs(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``other_doc_id`` and ``jaccard`` for each similar pair of distinct texts.

    Exact duplicates are represented by their smallest ``doc_id``. The output is quadratic in the
    size of a near-duplicate group, which ``near_duplicate_groups`` avoids.
    """
    with scratch_tables(docs.sparkSession) as store:
        return checkpoint(
            _SetSimilarityJoin(docs, shingle_words, threshold, store).all_links()
        )


class _SetSimilarityJoin:
    """A similarity self-join over the materialized shingle sets of a corpus."""

    def __init__(
        self, docs: DataFrame, shingle_words: int, threshold: float, store: Store
    ):
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must be in (0, 1]"
            )
        self._part, self._whole = (
            Fraction(threshold).limit_denominator().as_integer_ratio()
        )
        self._store = store

        keyed = docs.select("doc_id", text_key("text").alias("text_key"), "text")
        self._documents = store(
            keyed.selectExpr("doc_id", "text_key", "octet_length(text) AS bytes"),
            text_bytes="coalesce(sum(bytes), 0)",
        )
        texts = self._without_mass_copies(keyed).select(
            "text_key", null_to_empty("text").alias("text")
        )
        sets = build_ranked_shingle_sets(
            texts, self._documents.measures["text_bytes"], shingle_words
        )
        # Linked sets must share one of their first size - ceil(threshold * size) + 1 shingles.
        min_overlap = f"(size * {self._part} + {self._whole - 1}) DIV {self._whole}"
        with_prefix = sets.selectExpr(
            "*", f"int(size(tokens) - {min_overlap} + 1) AS prefix"
        )
        self._sets = store(
            with_prefix.withColumn("tokens", F.expr("IF(prefix > 0, tokens, NULL)"))
        )
        self._linkable = self._sets.where("prefix > 0")

    def members(self) -> DataFrame:
        """Return ``doc_id``, ``text_key``, set ``size`` and component ``label`` per document.

        To avoid enumerating all pairs in a near-duplicate group, each set is first compared only
        with the most central set for each of its prefix tokens, connecting such a group in linear
        time. The full join then skips already connected pairs without missing any other link.
        """
        first_pass = self._verify(self._central_candidates())
        edges = first_pass.frame.where("linked").select("src", "dst")
        labels = component_labels(edges)
        unverified = self._remaining_candidates(labels).join(
            first_pass.frame, ["src", "dst"], "left_anti"
        )
        second_pass = self._verify(unverified)
        if second_pass.measures["links"]:
            labels = component_labels(
                edges.union(second_pass.frame.where("linked")[edges.columns])
            )
        text_labels = _join_labels(self._sets.frame, labels).select(
            "text_key", "size", "label"
        )
        return join_lookup(self._documents.frame.drop("bytes"), text_labels, "text_key")

    def all_links(self) -> DataFrame:
        """Return all linked pairs of sets, identifying each set by its smallest document id."""
        postings = self._postings(self._linkable.frame)
        matches = join_many_to_many(
            postings, _add_other_prefix(_filter_index_prefix(postings)), ["token"]
        )
        edges = self._verify(
            self._candidates(_filter_other_smaller(matches))
        ).frame.where("linked")
        min_ids = aggregate(self._documents.frame, ["text_key"], id="min(doc_id)")
        doc_ids = self._store(
            self._linkable.frame.join(min_ids, "text_key").select("node", "id")
        )
        return join_edge_endpoints(edges, doc_ids).selectExpr(
            "least(src_id, dst_id) AS doc_id",
            "array_sort(array(src_id, dst_id))[1] AS other_doc_id",
            "overlap / (sizes - overlap) AS jaccard",
        )

    def _without_mass_copies(self, keyed: DataFrame) -> DataFrame:
        """Keep only a text's smallest ``doc_id`` if its duplicates would overfill their shard."""
        duplicate_bytes = "sum(bytes) - max(bytes)"
        stats = aggregate(
            self._documents.frame,
            ["text_key"],
            first="min(doc_id)",
            spare=duplicate_bytes,
        )
        joined = join_lookup(
            keyed, stats.where(F.col("spare") > SHARD_BYTES), "text_key", "left"
        )
        return joined.where("spare IS NULL OR doc_id <=> first")

    def _postings(self, sets: DataFrame, *extra_columns: str) -> DataFrame:
        """Return one row per prefix ``token``, with its positional filter bound ``reach``.

        ``reach`` is the size of the largest set that can still match if this is the first common
        token, in which case only this token and those after it can overlap.
        """
        scaled_remaining = f"(shared - position) * {self._part + self._whole}L"
        prefixes = sets.selectExpr(
            "node",
            "size",
            *extra_columns,
            "size(tokens) AS shared",
            "slice(tokens, 1, prefix) AS head",
        )
        return prefixes.selectExpr(
            "*", "posexplode(head) AS (position, token)"
        ).selectExpr(
            "token",
            "node",
            "size",
            f"{scaled_remaining} DIV {self._part} - size AS reach",
            *extra_columns,
        )

    def _central_candidates(self) -> DataFrame:
        postings = self._postings(self._linkable.frame)
        best_posting = f"max(struct(reach / size, {', '.join(_POSTING_COLUMNS)}))"
        centers = aggregate(
            _filter_index_prefix(postings), ["token"], best=best_posting
        )
        index = _add_other_prefix(
            centers.select("token", *(f"best.{name}" for name in _POSTING_COLUMNS))
        )
        return self._candidates(join_lookup(postings, self._store(index), "token"))

    def _remaining_candidates(self, labels: DataFrame) -> DataFrame:
        """Return cross-component candidates, without self-joining a token's largest component."""
        postings = self._postings(_join_labels(self._linkable.frame, labels), "label")
        postings = self._store(postings).frame
        label_counts = postings.groupBy("token", "label").count()
        tokens = aggregate(
            label_counts, ["token"], n="count(*)", largest="max_by(label, count)"
        )
        cross_component = join_lookup(
            postings, tokens.where("n > 1").drop("n"), "token"
        )
        flagged = cross_component.withColumn(
            "outside", F.expr("label != largest")
        ).drop("largest")
        flagged = self._store(flagged).frame

        probe_sides = F.expr("explode(IF(outside, array(true, false), array(true)))")
        probes = flagged.withColumn("other_outside", probe_sides)
        index = _add_other_prefix(_filter_index_prefix(flagged))
        matches = join_many_to_many(probes, index, ["token", "other_outside"])
        return self._candidates(
            _filter_other_smaller(matches).where("label != other_label")
        )

    def _candidates(self, matches: DataFrame) -> DataFrame:
        """Return distinct pairs passing the length and positional filters, with the first token."""
        min_size = "least(size, other_size)"
        max_size = "greatest(size, other_size)"
        filtered = (
            matches.where("node != other_node")
            .where(f"{min_size} * {self._whole} >= {max_size} * {self._part}")
            .where("size <= other_reach AND other_size <= reach")
            .selectExpr(
                "least(node, other_node) src", "greatest(node, other_node) dst", "token"
            )
        )
        return aggregate(filtered, ["src", "dst"], token="min(token)")

    def _verify(self, candidates: DataFrame) -> Snapshot:
        """Join each candidate pair to its sets and mark it ``linked`` if it meets the threshold."""
        sets = self._linkable.select("node", "size", "tokens")
        pairs = join_edge_endpoints(self._store(candidates).frame, sets)
        size_sum = "(src_size + dst_size)"
        denominator = self._part + self._whole
        min_overlap = F.expr(
            f"({size_sum} * {self._part} + {denominator - 1}) DIV {denominator}"
        )
        overlap = F.arrow_udf(_intersection_sizes, "long")(
            "src_tokens", "dst_tokens", "token", min_overlap
        )
        overlaps = pairs.select(
            "src", "dst", F.expr(f"{size_sum} AS sizes"), overlap.alias("overlap")
        )
        verified = overlaps.selectExpr(
            "*", f"overlap * {denominator} >= sizes * {self._part} AS linked"
        )
        return self._store(verified, links="count_if(linked)")


def _join_labels(sets: DataFrame, labels: DataFrame) -> DataFrame:
    return sets.join(labels, "node", "left").withColumn(
        "label", F.coalesce("label", "node")
    )


def _filter_index_prefix(postings: DataFrame) -> DataFrame:
    """Keep the shorter indexing prefix, which suffices to find matches of equal or larger size."""
    return postings.where("reach >= size")


def _add_other_prefix(postings: DataFrame) -> DataFrame:
    return postings.toDF(
        *(n if n == "token" else f"other_{n}" for n in postings.columns)
    )


def _filter_other_smaller(matches: DataFrame) -> DataFrame:
    return matches.where("other_size < size OR other_size = size AND other_node < node")


def _intersection_sizes(
    lefts: pa.Array, rights: pa.Array, tokens: pa.Array, needs: pa.Array
) -> pa.Array:
    """Return each pair's intersection size, or 0 if the suffix filter proves it is too small."""
    sizes = []
    for left, right, token, min_overlap in zip(
        lefts, rights, tokens.to_numpy(), needs.to_numpy()
    ):
        x = left.values.to_numpy()
        y = right.values.to_numpy()
        i = x.searchsorted(token, "right")
        j = y.searchsorted(token, "right")
        can_match = (
            min(i, j) + overlap_bound(x[i:], y[j:], _SUFFIX_FILTER_DEPTH) >= min_overlap
        )
        sizes.append(len(np.intersect1d(x, y, assume_unique=True)) if can_match else 0)
    return pa.array(sizes, pa.int64())


def overlap_bound(x: np.ndarray, y: np.ndarray, depth: int) -> int:
    """Upper-bound the overlap of two sorted arrays by splitting at a pivot (the suffix filter)."""
    if depth == 0 or not len(x) or not len(y):
        return min(len(x), len(y))
    mid = len(y) // 2
    lo = x.searchsorted(y[mid])
    hi = x.searchsorted(y[mid], "right")
    left_bound = overlap_bound(x[:lo], y[:mid], depth - 1)
    right_bound = overlap_bound(x[hi:], y[mid + 1 :], depth - 1)
    return left_bound + (hi - lo) + right_bound
