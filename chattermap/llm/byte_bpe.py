"""Encode text as byte-level BPE token ids and decode them, without a shuffle.

The rank file is read on the driver and broadcast. Special tokens are not supported and are encoded
as ordinary text. Rows are processed independently, so duplicates, null ids and empty DataFrames
pass through, and all other columns are preserved.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattermap.llm.bpe_tree import ByteBpe
from chattermap.llm.columns import null_to_empty
from chattermap.llm.workers import broadcast_vocabulary


def encode(docs: DataFrame, rank_file: Path | str) -> DataFrame:
    """Add or replace ``ids`` with the token ids of the full ``text`` (empty if null or empty)."""
    ranks_broadcast = broadcast_vocabulary(docs.sparkSession, rank_file)

    @F.arrow_udf("array<int>")
    def bpe_encode(texts: pa.Array) -> pa.Array:
        return _get_codec(ranks_broadcast.value).encode(texts)

    return docs.withColumn("ids", bpe_encode(null_to_empty("text")))


def decode(df: DataFrame, rank_file: Path | str) -> DataFrame:
    """Add or replace ``decoded`` with the bytes decoded from ``ids`` (empty if null or empty).

    An out-of-vocabulary id raises an error.
    """
    ranks_broadcast = broadcast_vocabulary(df.sparkSession, rank_file)

    @F.arrow_udf("binary")
    def bpe_decode(id_lists: pa.Array) -> pa.Array:
        return _get_codec(ranks_broadcast.value).decode(id_lists)

    return df.withColumn("decoded", bpe_decode("ids"))


@lru_cache(maxsize=1)
def _get_codec(rank_file: bytes) -> ByteBpe:
    """Return the codec, built once per worker so that its caches are reused across tasks."""
    return ByteBpe(rank_file)
