"""Predefined queries that run each operator over a full table with its production settings.

Every function takes a Spark session and a data directory. Where the full output is large (ids,
payloads), the query returns counts and digests instead.
"""

from __future__ import annotations

import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chattermap.llm import (
    byte_bpe,
    decontamination,
    html_extraction,
    jaccard,
    line_dedup,
    personal_data,
    quality_classifier,
    quality_rules,
    token_store,
    warc,
)
from chattermap.llm.corpus import (
    BYTE_RANKS_FILE,
    WORD_TOKENIZER_FILE,
    read_table,
    vocabulary_file,
)
from chattermap.llm.text_model import fit_text_model
from chattermap.sources.folders import scratch_folder

END_OF_DOCUMENT_ID = 2


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and near-duplicate group."""
    return jaccard.near_duplicate_groups(read_table(spark, data_dir, "documents"))


JACCARD_GROUPS_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(w) - 4, 1) + 1), lambda i: array_to_string(w[i:i + 4], ' '))) AS s
    FROM words WHERE len(w) > 0
), sizes AS (
    SELECT doc_id, count(s) AS n FROM words LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
    FROM shingles x JOIN shingles y ON x.s = y.s AND x.doc_id <> y.doc_id GROUP BY ALL
), links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared.n >= 80 * (x.n + y.n - shared.n)
), reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, b FROM reach JOIN links ON a = other
), components AS (
    SELECT doc_id, min(other) AS component_id FROM reach GROUP BY doc_id
)
SELECT doc_id, n AS n_shingles, component_id,
       count(*) OVER (PARTITION BY component_id) AS component_size
FROM sizes JOIN components USING (doc_id)
"""


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents containing a benchmark item, with the item and its position in the text."""
    return decontamination.benchmark_matches(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return each record's metadata."""
    pages = read_table(spark, data_dir, "pages")
    records = warc.read_from_manifest(
        warc.write_archives(pages, scratch_folder(spark, "warc"))
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each text; return the token count and digests of the ids and output."""
    ranks_file = vocabulary_file(BYTE_RANKS_FILE)
    docs = read_table(spark, data_dir, "documents")
    return byte_bpe.decode(byte_bpe.encode(docs, ranks_file), ranks_file).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality from its text, source and (source, language) group."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_text_model(docs, read_table(spark, data_dir, "labels"))
    return quality_classifier.score_quality(docs, model)


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in many sources from each document's text."""
    cleaned = line_dedup.remove_boilerplate(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "text", "n_lines_removed")


TEXTS_WITHOUT_BOILERPLATE_SQL = f"""
WITH lines AS (
    SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents)
), trimmed AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare FROM lines
), judged AS (
    SELECT *, bare <> '' AND count(DISTINCT [source]) OVER (PARTITION BY bare)
        >= {line_dedup.MIN_SITES} AS removed
    FROM trimmed
), cleaned AS (
    SELECT doc_id, count(*) FILTER (removed) AS n,
           coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT removed), '') AS rest
    FROM judged GROUP BY doc_id
)
SELECT doc_id, rest AS text, coalesce(n, 0) AS n_lines_removed
FROM documents LEFT JOIN cleaned USING (doc_id)
"""


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    extracted = html_extraction.extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest for the four core kinds."""
    detections = personal_data.find_personal_data(
        read_table(spark, data_dir, "documents")
    )
    core_kinds = [recognizer.kind for recognizer in personal_data.CORE_RECOGNIZERS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return detections.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in core_kinds
        ),
        F.sha2(format_spans(filter_spans(*core_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts and whether it passes the weighted quality rules."""
    scored = quality_rules.score_by_rules(read_table(spark, data_dir, "documents"))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return scored.select("doc_id", *count_cols, "base_failed", "kept", "quality")


def token_store_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all texts as compressed token ids, read them back and checksum each document."""
    folder = scratch_folder(spark, "tokens")
    docs = read_table(spark, data_dir, "documents")
    token_store.write_tokens(
        docs, folder, vocabulary_file(WORD_TOKENIZER_FILE), END_OF_DOCUMENT_ID
    )

    @F.arrow_udf("long")
    def crc32(id_lists: pa.Array) -> pa.Array:
        packed = (ids.values.to_numpy().astype("<u4") for ids in id_lists)
        return pa.array(map(zlib.crc32, packed), pa.int64())

    return token_store.read_tokens(spark, folder).select(
        "doc_id",
        "start",
        F.size("ids").cast("long").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )
