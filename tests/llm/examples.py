"""Small test corpora. All texts, pages and sites are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, frame

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
PAGES_SCHEMA = "page_id bigint, url string, html string"
SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zu é ñ".split()
# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "row text_key node size label tokens count position host path site lines cut n good first "
    "evidence quality kept votes words spans ids decoded sha1 payload wrapper start tie _salt"
).split()


def generate_words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)]


def prose(seed: int, n_words: int = 60) -> str:
    """Generate text with ten words per sentence and three sentences per line."""
    words = generate_words(random.Random(seed), n_words)
    sentences = [
        " ".join(words[i : i + 10]).capitalize() + "." for i in range(0, n_words, 10)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


def junk(seed: int) -> str:
    """Generate low-quality text by corrupting prose in one of three ways."""
    words = prose(seed).split()
    corrupted_texts = [" | ".join(words), "### ".join(words), "!! ".join(words).upper()]
    return corrupted_texts[seed % 3]


LONG_TEXT = prose(-1, 30_000)
# Covers nulls in every column, blank and very long texts, a duplicate row and a duplicate ID.
EDGE_CASE_DOCUMENTS = [
    (1, None, "en", "a", None),
    (2, "", None, "a", 0),
    (3, " \t\n\x0b\x0c\r", "en", None, 6),
    (None, prose(4), "en", "b", 1),
    (None, None, None, None, None),
    (5, prose(5), "fr", "b", 1),
    (5, prose(5), "fr", "b", 1),
    (5, prose(6), "fr", "b", 1),
    (-7, "😀 İstanbul é   \x00 <|endoftext|>", "tr", "c", 1),
    (2**62, LONG_TEXT, "en", "c", 1),
]


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = [
        name for name in CONFLICTING_COLUMN_NAMES if name not in df.columns
    ]
    return df.withColumns({name: F.lit(name) for name in extra_columns})


def create_edge_case_documents_df(spark: SparkSession) -> DataFrame:
    return add_conflicting_columns(frame(spark, EDGE_CASE_DOCUMENTS, DOCUMENTS_SCHEMA))


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with a single source and sequential IDs starting at 0."""
    return frame(
        spark,
        [(i, text, "en", "a", None) for i, text in enumerate(texts)],
        DOCUMENTS_SCHEMA,
    )


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(
        Path(data_dir, f"{table_name}.parquet"), columns=list(columns)
    )
    return list(zip(*table.to_pydict().values()))


def assert_matches_corpus_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    with duckdb.connect() as connection:
        connection.read_parquet(str(Path(data_dir, "documents.parquet"))).to_view(
            "documents"
        )
        expected = connection.sql(sql)
        assert result_df.columns == expected.columns
        assert_rows_equal(result_df, expected.fetchall())


def fraction_true(flags: Sequence[bool]) -> float:
    return sum(flags) / len(flags)
