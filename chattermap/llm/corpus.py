"""Read text corpus tables and locate tokenizer vocabulary files."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from chattermap.sources.datasets import dataset_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``pages``, ``benchmark`` or ``labels`` from a data directory."""
    return spark.read.parquet(dataset_path(data_dir, name))


def vocabulary_file(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(folder, name)
