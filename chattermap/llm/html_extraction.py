"""Extract the main text of web pages using wrappers inferred per host.

A wrapper is inferred from all of a host's pages and retains every term, however rare. Pages without
a host are grouped as one host. Null HTML is treated as empty and produces empty text; long or
malformed HTML is parsed in full. Each input row produces one output row, including duplicates and
rows with null ids. Other columns are ignored, and empty input produces an empty result.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from chattermap.llm import workers, wrappers
from chattermap.llm.columns import null_to_empty, text_key, url_host
from chattermap.llm.html_tokens import tokenize
from chattermap.llm.main_content import article_blocks
from chattermap.llm.wrappers import Usage
from chattermap.plans.checkpoints import checkpoint, snapshot
from chattermap.plans.joins import join_lookup

# Wrappers with up to this many terms are joined to each page in full. For larger ones, each page
# looks up only the terms it uses, which costs a shuffle but produces the same text.
_MAX_TERMS_FOR_HOST_JOIN = 2000
_TERMS_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "path": pa.int64(),
        "repeated": pa.bool_(),
        "pages": pa.int64(),
        "chars": pa.int64(),
        "link_chars": pa.int64(),
        "text": pa.int64(),
        "article": pa.int64(),
    }
)


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer wrappers from pages ``(url, html)``, as one term ``Usage`` per ``host`` and ``path``.

    No row or task holds an entire wrapper, so its size is unlimited. The result does not depend on
    the input partitioning.
    """

    def value_if_constant(name: str) -> Column:
        is_constant = (F.count(name) == F.count("*")) & (F.min(name) == F.max(name))
        return F.when(is_constant, F.min(name)).alias(name)

    workers.prepare_workers(pages.sparkSession)
    host_pages = pages.select(
        url_host("url").alias("host"), null_to_empty("html").alias("html")
    )
    partial_usages = host_pages.mapInArrow(
        _aggregate_terms_by_path, from_arrow_schema(_TERMS_SCHEMA)
    )
    return partial_usages.groupBy("host", "path").agg(
        F.bool_or("repeated").alias("repeated"),
        *(F.sum(name).alias(name) for name in ("pages", "chars", "link_chars")),
        *map(value_if_constant, ("text", "article")),
    )


def extract_main_text(
    pages: DataFrame, host_wrappers: DataFrame | None = None
) -> DataFrame:
    """Return each page's ``page_id``, ``url`` and article ``text``, with one line per block.

    Character references are decoded, and whitespace within a block is collapsed. Wrappers are
    inferred from ``pages`` unless ``host_wrappers`` is given. If a host has no wrapper, extraction
    falls back to each page's own structure.
    """
    workers.prepare_workers(pages.sparkSession)
    terms = (
        checkpoint(infer_wrappers(pages)) if host_wrappers is None else host_wrappers
    )
    host_pages = pages.select("page_id", "url", "html", url_host("url").alias("host"))
    term_counts = terms.groupBy("host").count()
    large_hosts = snapshot(
        term_counts.where(F.col("count") > _MAX_TERMS_FOR_HOST_JOIN).select("host")
    )
    if large_hosts.rows:
        small_dfs = (
            join_lookup(df, large_hosts, "host", "left_anti")
            for df in (host_pages, terms)
        )
        large_dfs = (
            join_lookup(df, large_hosts, "host", "left_semi")
            for df in (host_pages, terms)
        )
        joined = _join_host_terms(*small_dfs).unionByName(_join_page_terms(*large_dfs))
    else:
        joined = _join_host_terms(host_pages, terms)

    @F.arrow_udf("string")
    def extract_texts(htmls: pa.Array, stored: pa.Array) -> pa.Array:
        return pa.array(
            map(
                _extract_article_text,
                htmls.to_pylist(),
                map(_parse_usages, stored.to_pylist()),
            ),
            pa.string(),
        )

    return joined.select(
        "page_id", "url", extract_texts(null_to_empty("html"), "terms").alias("text")
    )


def main_text(html: str, host_wrapper: wrappers.Term | None = None) -> str:
    """Match a page against its host's wrapper and join the article's text blocks with newlines."""
    return _extract_article_text(
        html, dict(wrappers.iter_usages(host_wrapper)) if host_wrapper else {}
    )


def _extract_article_text(html: str, known: Mapping[int, Usage]) -> str:
    wrapper, texts = wrappers.page_wrapper(tokenize(html))
    return "\n".join(
        texts[block] for block in article_blocks(wrappers.with_usages(wrapper, known))
    )


def _page_usages(html: str) -> Iterator[tuple[int, Usage]]:
    return wrappers.iter_usages(wrappers.page_wrapper(tokenize(html))[0])


def _aggregate_terms_by_path(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        merged: dict[tuple[str, int], Usage] = {}
        for host, html in workers.iter_rows([batch]):
            for path, usage in _page_usages(html):
                key = (host, path)
                merged[key] = merged[key].plus(usage) if key in merged else usage
        yield workers.rows_to_batch(
            ((*key, *usage) for key, usage in merged.items()), _TERMS_SCHEMA
        )


def _join_host_terms(pages: DataFrame, terms: DataFrame) -> DataFrame:
    """Join each page to all of its host's ``terms``."""
    return join_lookup(pages, _collect_terms_as_json(terms, "host"), "host", "left")


def _join_page_terms(pages: DataFrame, terms: DataFrame) -> DataFrame:
    """Join each page to only the host ``terms`` whose paths occur in that page."""

    @F.arrow_udf("array<long>")
    def extract_paths(htmls: pa.Array) -> pa.Array:
        path_lists = (
            [path for path, _ in _page_usages(html)] for html in htmls.to_pylist()
        )
        return pa.array(path_lists, pa.list_(pa.int64()))

    keyed = pages.withColumn("key", text_key("html"))
    paths = keyed.select(
        "host", "key", F.explode(extract_paths(null_to_empty("html"))).alias("path")
    )
    page_terms = join_lookup(checkpoint(paths.distinct()), terms, ["host", "path"])
    return join_lookup(
        keyed,
        _collect_terms_as_json(page_terms, "host", "key"),
        ["host", "key"],
        "left",
    ).drop("key")


def _collect_terms_as_json(terms: DataFrame, *keys: str) -> DataFrame:
    term_list = F.collect_list(F.struct("path", *Usage._fields))
    return terms.groupBy(*keys).agg(F.to_json(term_list).alias("terms"))


@lru_cache(maxsize=128)
def _parse_usages(stored: str | None) -> dict[int, Usage]:
    terms = json.loads(stored or "[]")
    return {term["path"]: Usage(*map(term.get, Usage._fields)) for term in terms}
