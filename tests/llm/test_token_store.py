"""Test grammar compression and token files with round trips and against the tokenizers library."""

from __future__ import annotations

import random
import zlib
from collections import Counter
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from chattermap.llm import queries
from chattermap.llm.corpus import WORD_TOKENIZER_FILE, vocabulary_file
from chattermap.llm.grammar import compress
from chattermap.llm.token_store import _Encoder, _Shard, read_tokens, write_tokens
from tests import support
from tests.llm.examples import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    create_edge_case_documents_df,
    prose,
    read_table_rows,
)
from tests.support import assert_rows_equal

EOS_TOKEN_ID = 2
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def encode_with_reference_tokenizer(
    texts: list[str | None], tokenizer_file: str = WORD_TOKENIZER_FILE
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(vocabulary_file(tokenizer_file)))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, EOS_TOKEN_ID]
        for text in texts
    ]


def get_start_offsets(id_lists: list[list[int]]) -> list[int]:
    return list(accumulate(map(len, id_lists[:-1]), initial=0))


def max_pair_frequency(sequence: np.ndarray) -> int:
    """Return the highest count of non-overlapping occurrences of any adjacent pair."""
    pair_counts, last_position = Counter(), {}
    for position, pair in enumerate(pairwise(sequence.tolist())):
        if last_position.get(pair) != position - 1:
            pair_counts[pair], last_position[pair] = pair_counts[pair] + 1, position
    return max(pair_counts.values(), default=0)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.sampled_from([[0], [7], [7] * 9, [7, 0, 90_000] * 3]), min_size=1),
    st.data(),
)
def test_grammar_round_trips_any_range(fragments, data):
    ids = np.array(list(chain(*fragments)), np.int32)
    grammar = compress(ids)
    start = data.draw(st.integers(0, len(ids) - 1))
    stop = data.draw(st.integers(start, len(ids)))
    assert grammar.expand(0, len(ids)).tolist() == ids.tolist()
    assert grammar.expand(start, stop).tolist() == ids[start:stop].tolist()
    assert max_pair_frequency(grammar.sequence) < 5


def test_repetition_is_compressed_by_nested_rules():
    ids = np.tile(np.arange(50, dtype=np.int32), 2000)
    grammar = compress(ids)
    assert (
        len(grammar.sequence) + 2 * len(grammar.rules) < 300
        and grammar.lengths.max() > 1000
    )
    assert np.array_equal(grammar.expand(0, len(ids)), ids)


@pytest.mark.parametrize("n_ids", [57_000, 70_000])
def test_round_trips_vocabularies_near_or_above_16_bit_limit(n_ids):
    ids = np.tile(np.random.default_rng(1).permutation(n_ids).astype(np.int32), 6)
    assert np.array_equal(compress(ids).expand(0, len(ids)), ids)


@pytest.mark.parametrize("n_ids", [30_000, 57_000, 70_000])
def test_replaces_all_frequent_pairs_with_uniform_counts_and_large_vocabularies(n_ids):
    ids = np.tile(np.random.default_rng(1).permutation(n_ids).astype(np.int32), 6)
    grammar = _Shard.from_bytes(_Shard.of([(1, ids)]).to_bytes()).grammar
    assert max_pair_frequency(grammar.sequence) < 5
    assert np.array_equal(grammar.expand(0, len(ids)), ids)


@pytest.mark.parametrize("name", [WORD_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_edge_case_texts_match_reference_tokenizer(spark, tmp_path, name):
    rng = random.Random(2)
    fragments = [*"  \n\t\x0b\x1c\x85 ́eΣİ1'.😀", "'s", "ab", "<|endoftext|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 20))) for _ in range(500)]
    write_tokens(
        create_documents_df(spark, texts),
        str(tmp_path),
        vocabulary_file(name),
        EOS_TOKEN_ID,
    )
    tokens_df = read_tokens(spark, str(tmp_path))
    assert_rows_equal(
        tokens_df.drop("start"), enumerate(encode_with_reference_tokenizer(texts, name))
    )


def test_plain_word_fast_path_matches_reference_tokenizer(monkeypatch):
    letters = [c for c in map(chr, [*range(128), *range(192, 256)]) if c.isalpha()]
    texts = [f"{a}{b} {b}x{a}, {a}{b}?!" for a in letters for b in letters] + [
        "a... Z;:",
        "",
    ]
    encoder = _Encoder(vocabulary_file(WORD_TOKENIZER_FILE).read_bytes())
    monkeypatch.setattr(encoder, "_encode", support.stop)
    for _ in range(2):
        encoded = encoder.encode(pa.array(texts)).to_pylist()
        assert [
            [*ids, EOS_TOKEN_ID] for ids in encoded
        ] == encode_with_reference_tokenizer(texts)


def test_multiple_shards_preserve_order_and_support_random_access(
    spark, tmp_path, either_scale
):
    texts = [prose(i, 5 + i) for i in range(150)]
    docs_df = create_documents_df(spark, texts).repartition(5)
    output_dir = str(tmp_path)
    with support.settings(spark, NO_COALESCE_CONF):
        index_df = write_tokens(
            docs_df,
            output_dir,
            vocabulary_file(WORD_TOKENIZER_FILE),
            EOS_TOKEN_ID,
            shard_tokens=900,
        )
    assert index_df.count() > len(list(tmp_path.glob("*.tokens"))) > 1

    id_lists = encode_with_reference_tokenizer(texts)
    assert_rows_equal(
        read_tokens(spark, output_dir),
        zip(range(150), get_start_offsets(id_lists), id_lists),
    )
    for start, stop in [
        (0, 1),
        (len(id_lists[0]), 5000),
        (777, 778),
        (9000, 10**9),
        (10**8, 10**9),
    ]:
        rows = read_tokens(spark, output_dir, start, stop).orderBy("start").collect()
        assert (
            list(chain(*(row.ids for row in rows)))
            == list(chain(*id_lists))[start:stop]
        )


def test_round_trips_edge_case_rows(spark, tmp_path):
    write_tokens(
        create_edge_case_documents_df(spark),
        str(tmp_path),
        vocabulary_file(WORD_TOKENIZER_FILE),
        EOS_TOKEN_ID,
    )
    rows = read_tokens(spark, str(tmp_path)).orderBy("start").collect()
    doc_ids, texts, *_ = zip(*EDGE_CASE_DOCUMENTS)
    assert [row.doc_id for row in rows] == [-7, 1, 2, 3, 5, 5, 5, 2**62, None, None]
    assert [row.start for row in rows] == get_start_offsets([row.ids for row in rows])
    assert_rows_equal(
        [(row.doc_id, row.ids) for row in rows],
        zip(doc_ids, encode_with_reference_tokenizer(texts)),
    )


def test_handles_empty_input_and_rejects_existing_output(spark, tmp_path):
    write_args = (
        create_documents_df(spark, []),
        str(tmp_path),
        vocabulary_file(WORD_TOKENIZER_FILE),
        EOS_TOKEN_ID,
    )
    write_tokens(*write_args)
    assert_rows_equal(read_tokens(spark, str(tmp_path)), [])
    with pytest.raises(FileExistsError):
        write_tokens(*write_args)


def test_round_trips_realistic_documents(spark, small_data):
    doc_ids, texts = zip(
        *sorted(read_table_rows(small_data, "documents", "doc_id", "text"))
    )
    id_lists = encode_with_reference_tokenizer(texts)
    checksums = [
        zlib.crc32(np.array(token_ids, "<u4").tobytes()) for token_ids in id_lists
    ]
    expected = zip(doc_ids, get_start_offsets(id_lists), map(len, id_lists), checksums)
    assert_rows_equal(queries.token_store_round_trip(spark, small_data), expected)
