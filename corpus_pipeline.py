"""Prepare a training corpus: filter, deduplicate, decontaminate and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's full output and
``sf_dir`` contains the labels and benchmark tables. All but the last stage return the five
``documents`` columns; extra input columns are ignored. Every stage processes long texts without
truncation, accepts nulls in any column and returns empty output for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chattermap.llm import (
    byte_bpe,
    decontamination,
    jaccard,
    line_dedup,
    quality_classifier,
)
from chattermap.llm.columns import has_words
from chattermap.llm.corpus import (
    BYTE_RANKS_FILE,
    DOCUMENT_COLUMNS,
    read_table,
    vocabulary_file,
)
from chattermap.llm.text_model import fit_text_model
from chattermap.sources import folders


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out junk, toxic, null and blank texts using the quality classifier.

    Duplicate rows are classified individually and are either all kept or all dropped.
    """
    model = fit_text_model(docs, read_table(spark, sf_dir, "labels"))
    return quality_classifier.filter_by_quality(docs.select(*DOCUMENT_COLUMNS), model)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources and drop short, boilerplate-only documents.

    Longer boilerplate-only documents are treated as mirrors and left intact for the next stage to
    deduplicate. ``n_chars`` is recomputed for modified texts. Null texts, blank texts and duplicate
    rows are preserved.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    cleaned = line_dedup.remove_boilerplate(docs, mirror_chars=line_dedup.MIRROR_CHARS)
    is_unchanged = F.col("n_lines_removed") == 0
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    filtered = cleaned.where(is_unchanged | has_words("text"))
    return filtered.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each cluster of exact and near duplicates.

    Identical rows count as duplicates. Null and blank texts never match and are preserved.
    """
    return jaccard.drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and blank texts are preserved."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return decontamination.decontaminate(docs.select(*DOCUMENT_COLUMNS), benchmark)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids``, token count and encode/decode round-trip flag.

    Null or empty text produces no tokens.
    """
    ranks_file = vocabulary_file(BYTE_RANKS_FILE)
    return byte_bpe.decode(byte_bpe.encode(docs, ranks_file), ranks_file).selectExpr(
        "doc_id",
        "lang",
        "source",
        "bigint(size(ids)) AS n_tokens",
        "ids",
        "decoded = binary(coalesce(text, '')) AS round_trips",
    )


STAGES = [
    ("quality_classifier", keep_quality),
    ("line_dedup", remove_boilerplate),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    previous_dir = None
    for name, stage in STAGES:
        output_dir = folders.scratch_folder(spark, name)
        stage(spark, docs, sf_dir).write.parquet(output_dir)
        if previous_dir:
            folders.delete_owned_folder(spark, previous_dir)
        docs = spark.read.parquet(output_dir)
        previous_dir = output_dir
    return docs
