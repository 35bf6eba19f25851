"""Random-access storage for a tokenized corpus in grammar-compressed binary files.

A store is a folder of ``.tokens`` files and a Parquet ``index``. A file is a series of shards, each
with whole documents and its own Re-Pair grammar. A shard is seven arrays in NumPy's ``.npy``
format: the document ids, their null mask, the documents' token offsets, and the grammar's alphabet,
rules, expansion lengths and sequence. Symbols are stored in 16 bits. For each additional bit that a
shard needs, two packed bit planes follow, for its rules and its sequence. The index records each
shard's position, both in its file and in the corpus-wide token stream.
"""

from __future__ import annotations

import codecs
import io
import json
import re
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from chattermap.llm import arrays, workers
from chattermap.llm.columns import null_to_empty
from chattermap.llm.grammar import Grammar, compress
from chattermap.plans.joins import shuffle_partitions
from chattermap.plans.ordering import running_total
from chattermap.sources import folders

SHARD_TOKENS = 2**20
_WORDS_PER_CALL = 128
_SHARDS_SCHEMA = pa.schema(
    {
        "part": pa.int64(),
        "offset": pa.int64(),
        "n_bytes": pa.int64(),
        "n_docs": pa.int64(),
        "n_rules": pa.int64(),
        "n_tokens": pa.int64(),
    }
)
_DOCUMENTS_SCHEMA = "doc_id long, start long, ids array<int>"
_WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
_REGEX_PRE_TOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
# Tokenizer settings under which each word is tokenized independently of its context.
_WORDWISE_NORMALIZERS = [
    *({"type": kind} for kind in ("NFC", "NFD", "NFKC", "NFKD", "Lowercase")),
    _WHITESPACE_NORMALIZER,
]
_WORDWISE_PRE_TOKENIZERS = [
    *({"type": kind} for kind in ("Whitespace", "WhitespaceSplit", "BertPreTokenizer")),
    _REGEX_PRE_TOKENIZER,
]
# A plain word is a run of these letters (unchanged by NFC) plus optional trailing punctuation.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_MARKS = ".,;:!?"
# Pipeline steps that only lowercase a plain word, split off its punctuation and byte-encode it.
_PLAIN_WORD_STEPS = [
    {"type": "NFC"},
    _WHITESPACE_NORMALIZER,
    {"type": "Lowercase"},
    _REGEX_PRE_TOKENIZER,
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Printable bytes map to their Latin-1 character; the rest map to code points starting at U+0100.
_NON_PRINTABLE_BYTES = [*range(33), *range(127, 161), 173]
_BYTE_TO_UNICODE = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
)


class _Shard(NamedTuple):
    doc_ids: np.ndarray
    is_null: np.ndarray
    offsets: np.ndarray
    grammar: Grammar

    @classmethod
    def of(cls, documents: list[tuple[int | None, np.ndarray]]) -> _Shard:
        doc_ids, id_lists = zip(*documents)
        return cls(
            np.array([doc_id or 0 for doc_id in doc_ids], np.int64),
            np.array([doc_id is None for doc_id in doc_ids]),
            arrays.lengths_to_offsets(np.array([len(ids) for ids in id_lists])),
            compress(np.concatenate(id_lists)),
        )

    @classmethod
    def from_bytes(cls, content: bytes) -> _Shard:
        stream = io.BytesIO(content)
        load = partial(np.load, stream)
        *doc_arrays, alphabet, rules, lengths, sequence = (load() for _ in range(7))

        def add_bit_plane(symbols: np.ndarray, bit: int) -> np.ndarray:
            plane = np.unpackbits(load(), count=symbols.size).reshape(symbols.shape)
            return plane.astype(np.uint32) << bit | symbols

        bit = 16
        while stream.tell() < len(content):
            rules, sequence, bit = (
                add_bit_plane(rules, bit),
                add_bit_plane(sequence, bit),
                bit + 1,
            )
        return cls(*doc_arrays, Grammar(alphabet, rules, lengths, sequence))

    def to_bytes(self) -> bytes:
        alphabet, rules, lengths, sequence = self.grammar
        grammar_arrays = (
            alphabet,
            rules.astype(np.uint16),
            lengths,
            sequence.astype(np.uint16),
        )
        bits = range(16, (len(alphabet) + len(rules) - 1).bit_length())
        planes = [
            np.packbits(symbols >> bit & 1)
            for bit in bits
            for symbols in (rules, sequence)
        ]
        buffer = io.BytesIO()
        for array in (
            self.doc_ids,
            self.is_null,
            self.offsets,
            *grammar_arrays,
            *planes,
        ):
            np.save(buffer, array)
        return buffer.getvalue()


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_file: Path | str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, write the store to a new folder and return its index.

    The tokenizer neither truncates nor adds special tokens. Documents are sorted by ascending
    ``doc_id``, nulls last; every row is stored, and ties are broken by a hash of the text. A null
    or empty text is stored as just ``end_id``. A shard ends with the document that brings it to
    ``shard_tokens``, regardless of that document's length. Other columns are ignored, and empty
    input produces an empty store.
    """
    spark = docs.sparkSession
    folder = workers.output_folder(spark, folder)
    tokenizer = workers.broadcast_vocabulary(spark, tokenizer_file)

    texts = docs.select(
        F.expr("bigint(doc_id) AS doc_id"), null_to_empty("text").alias("text")
    )
    # These tie-breakers let rows with the same id, even exact duplicates, span range partitions.
    keyed = texts.selectExpr(
        "*", "xxhash64(text) AS tie", "spark_partition_id() AS copy"
    )
    order = [F.asc_nulls_last("doc_id"), "tie", "copy"]
    ordered = (
        keyed.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select(texts.columns)
    )
    write_partition = partial(
        _write_part,
        folder=folder,
        tokenizer=tokenizer,
        end_id=end_id,
        shard_tokens=shard_tokens,
    )
    shards = ordered.mapInArrow(write_partition, from_arrow_schema(_SHARDS_SCHEMA))
    shard_index = running_total(
        shards, [], ["part", "offset"], F.col("n_tokens"), "stop"
    )
    shard_index.withColumn("start", F.expr("stop - n_tokens")).write.parquet(
        f"{folder}/index"
    )
    return spark.read.parquet(f"{folder}/index")


def read_tokens(
    spark: SparkSession, folder: str, start: int = 0, stop: int | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, token ``ids`` and ``start`` offset in the token stream.

    Only shards that overlap the token range ``[start, stop)`` are read, and only the grammar rules
    that cover it are expanded. The first and last documents are clipped to the range.
    """
    workers.prepare_workers(spark)
    folder = folders.qualify_path(spark, folder)
    shard_ranges = spark.read.parquet(f"{folder}/index").select(
        "part",
        "offset",
        "n_bytes",
        "start",
        (F.greatest("start", F.lit(start)) - F.col("start")).alias("low"),
        (F.least("stop", F.lit(stop)) - F.col("start")).alias("high"),
    )
    repartitioned = shard_ranges.where("low < high").repartition(
        shuffle_partitions(spark)
    )
    return repartitioned.mapInArrow(
        partial(_read_shards, folder=folder), _DOCUMENTS_SCHEMA
    )


def _write_part(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    tokenizer: Broadcast[bytes],
    end_id: int,
    shard_tokens: int,
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    encoder = _get_encoder(tokenizer.value)
    documents = (
        (doc_id, np.append(ids.values.to_numpy(), np.int32(end_id)))
        for batch in chain([first_batch], batches)
        for doc_id, ids in zip(
            batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
        )
    )
    part = TaskContext.get().partitionId()
    offset = 0
    rows = []
    with workers.new_file(_part_file(folder, part)) as stream:
        for chunk in workers.chunk_by_weight(
            documents, lambda doc: len(doc[1]), shard_tokens
        ):
            shard = _Shard.of(list(chunk))
            n_bytes = stream.write(shard.to_bytes())
            counts = (len(shard.doc_ids), len(shard.grammar.rules), shard.offsets[-1])
            rows.append((part, offset, n_bytes, *counts))
            offset += n_bytes
    yield workers.rows_to_batch(rows, _SHARDS_SCHEMA)


def _read_shards(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    for part, offset, n_bytes, start, low, high in workers.iter_rows(batches):
        shard = _Shard.from_bytes(
            workers.read_range(_part_file(folder, part), offset, n_bytes)
        )
        first = shard.offsets.searchsorted(low, "right") - 1
        last = shard.offsets.searchsorted(high)
        bounds = shard.offsets[first : last + 1].clip(low, high)
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    shard.doc_ids[first:last], mask=shard.is_null[first:last]
                ),
                "start": start + bounds[:-1],
                "ids": arrays.list_array(bounds - low, shard.grammar.expand(low, high)),
            }
        )


def _part_file(folder: str, part: int) -> str:
    return f"{folder}/part-{part:06d}.tokens"


class _Encoder:
    """Tokenizer wrapper that encodes each distinct word once when that gives identical output."""

    def __init__(self, definition: bytes):
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        encode_fn = (
            self._encode_by_kind
            if _preserves_plain_words(config)
            else self._encode_words
        )
        self._words = arrays.SegmentEncoder(encode_fn) if _is_wordwise(config) else None
        # Avoid the library's batch API, which uses every core of a machine shared with other tasks.
        self._encode = partial(self._tokenizer.encode, add_special_tokens=False)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._words:
            return self._words.encode(arrays.split_words(texts))
        return pa.array(
            [self._encode(text).ids for text in texts.to_pylist()], arrays.ID_LIST_TYPE
        )

    def _encode_by_kind(self, words: list[str]) -> pa.ListArray:
        texts = pa.array(words, pa.string())
        is_plain = pc.match_substring_regex(texts, f"^[{_LETTERS}]+[{_MARKS}]*$")
        plain_idx = np.flatnonzero(is_plain)
        other_idx = np.flatnonzero(pc.invert(is_plain))
        encoded = [
            self._encode_plain_words(texts.take(plain_idx)),
            self._encode_words([words[i] for i in other_idx.tolist()]),
        ]
        return pa.concat_arrays(encoded).take(
            np.argsort(np.concatenate([plain_idx, other_idx]))
        )

    def _encode_plain_words(self, words: pa.Array) -> pa.ListArray:
        """Call the BPE model directly, since the preprocessing steps are slower than the merges."""
        letters = pc.utf8_lower(pc.ascii_rtrim(words, _MARKS))
        punctuation = pc.extract_regex(words, f"^[^{_MARKS}]*(?P<marks>.*)").field(
            "marks"
        )
        interleaved_idx = np.arange(2 * len(words)).reshape(2, len(words)).T.ravel()
        pieces = (
            pa.concat_arrays([letters, punctuation])
            .take(interleaved_idx)
            .dictionary_encode()
        )
        tokenize = self._tokenizer.model.tokenize
        ids = []
        offsets = [0]
        for piece in pieces.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False):
            byte_level_text, _ = codecs.charmap_decode(
                piece, "strict", _BYTE_TO_UNICODE
            )
            ids += [token.id for token in tokenize(byte_level_text)]
            offsets.append(len(ids))
        lists = arrays.list_array(np.array(offsets), np.array(ids, np.int32)).take(
            pieces.indices
        )
        return arrays.list_array(lists.offsets.to_numpy()[::2], lists.values)

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        ids, lengths = [], np.zeros(len(words), np.int64)
        for start in range(0, len(words), _WORDS_PER_CALL):
            encoding = self._encode(
                words[start : start + _WORDS_PER_CALL], is_pretokenized=True
            )
            ids += encoding.ids
            np.add.at(lengths[start:], encoding.word_ids, 1)
        return arrays.list_array(
            arrays.lengths_to_offsets(lengths), np.array(ids, np.int32)
        )


@lru_cache(maxsize=1)
def _get_encoder(definition: bytes) -> _Encoder:
    return _Encoder(definition)


def _is_wordwise(definition: dict) -> bool:
    """Return whether the tokenizer drops whitespace and tokenizes each word independently."""
    normalizers, pre_tokenizers = _get_pipeline_steps(definition)
    return (
        all(step in _WORDWISE_NORMALIZERS for step in normalizers)
        and any(step in _WORDWISE_PRE_TOKENIZERS for step in pre_tokenizers[:1])
        and all(step["type"] == "ByteLevel" for step in pre_tokenizers[1:])
        and not any(
            c.isspace()
            for token in definition["added_tokens"]
            for c in token["content"]
        )
        and not definition["model"].get("dropout")
    )


def _preserves_plain_words(definition: dict) -> bool:
    """Return whether plain words pre-tokenize predictably and cannot contain an added token."""
    added_tokens = [token["content"] for token in definition["added_tokens"]]
    return (
        list(chain(*_get_pipeline_steps(definition))) == _PLAIN_WORD_STEPS
        and definition["model"].get("type") == "BPE"
        and all(re.search(r"[<\[|]", content) for content in added_tokens)
    )


def _get_pipeline_steps(definition: dict) -> tuple[list[dict], list[dict]]:
    """Return a tokenizer's normalizers and pre-tokenizers."""

    def get_steps(component: str, sequence_key: str) -> list[dict]:
        step = definition.get(component)
        return step.get(sequence_key, [step]) if step else []

    return get_steps("normalizer", "normalizers"), get_steps(
        "pre_tokenizer", "pretokenizers"
    )
