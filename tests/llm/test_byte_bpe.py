"""Test the tree-based BPE encoder against tiktoken."""

from __future__ import annotations

import base64
import hashlib
import sys

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from chattermap.llm import byte_bpe, queries
from chattermap.llm.bpe_tree import SPLIT_PATTERN, ByteBpe
from chattermap.llm.corpus import BYTE_RANKS_FILE, vocabulary_file
from tests.llm.examples import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    create_edge_case_documents_df,
    read_table_rows,
)
from tests.support import assert_rows_equal

FRAGMENTS = [*" \n\r\t\x1c\x85  　aé1'.=😀中", "  ", "'s", "the", "ing", "aaaa", "—"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)


def build_tiktoken_encoding(name: str = BYTE_RANKS_FILE) -> tiktoken.Encoding:
    lines = map(bytes.split, vocabulary_file(name).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module", params=[BYTE_RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def codecs(request) -> tuple[ByteBpe, tiktoken.Encoding]:
    return ByteBpe(
        vocabulary_file(request.param).read_bytes()
    ), build_tiktoken_encoding(request.param)


def assert_matches_reference_tokenizer(codecs, texts: list[str]) -> None:
    bpe, reference = codecs
    ids = bpe.encode(pa.array(texts, pa.string()))
    mismatches = [
        t
        for t, actual in zip(texts, ids.to_pylist())
        if actual != reference.encode_ordinary(t)
    ]
    assert not mismatches
    assert bpe.decode(ids).to_pylist() == [text.encode() for text in texts]


@settings(deadline=None, max_examples=200)
@given(st.lists(TEXTS, max_size=5))
def test_edge_case_texts_match_tiktoken(codecs, texts):
    assert_matches_reference_tokenizer(codecs, texts)


def test_long_pretokens_with_cascading_boundary_merges_match_tiktoken(codecs):
    repetitive_texts = [
        "a" * 4001,
        "=" * 3333,
        " " * 999 + "x",
        "ab" * 1500,
        "0123456789" * 99,
        "中文" * 500,
    ]
    assert_matches_reference_tokenizer(codecs, repetitive_texts)


def test_unicode_character_classes_match_tiktoken():
    characters = [chr(c) for c in range(sys.maxunicode + 1) if not 0xD800 <= c < 0xE000]
    sample = characters[:0x34000] + characters[0x34000::997]
    # A contraction stays intact after a letter, digit or space, but splits after anything else.
    texts = [
        "".join(f"{c}'s" for c in sample[i : i + 8]) for i in range(0, len(sample), 8)
    ]
    bpe = ByteBpe(vocabulary_file(BYTE_RANKS_FILE).read_bytes())
    assert_matches_reference_tokenizer((bpe, build_tiktoken_encoding()), texts)


@settings(deadline=None)
@given(TEXTS, TEXTS, TEXTS)
def test_join_satisfies_monoid_laws_and_matches_encoding_concatenated_text(
    codecs, a, b, c
):
    bpe, _ = codecs
    x, y, z = (bpe.encode_tree(text.encode()) for text in (a, b, c))
    expected = bpe.encode_tree((a + b + c).encode())
    assert bpe.join(bpe.join(x, y), z) == bpe.join(x, bpe.join(y, z)) == expected
    assert bpe.join(x, ()) == bpe.join((), x) == x


@pytest.mark.parametrize("unknown", [-1, 50_256, None])
def test_decode_rejects_unknown_token_id(codecs, unknown):
    with pytest.raises(ValueError, match="no token"):
        codecs[0].decode(pa.array([None, [5, unknown]], pa.list_(pa.int32())))


def test_handles_edge_case_rows_and_empty_input(spark):
    ranks_file = vocabulary_file(BYTE_RANKS_FILE)
    reference = build_tiktoken_encoding()
    docs_df = create_edge_case_documents_df(spark)
    round_trip_df = byte_bpe.decode(byte_bpe.encode(docs_df, ranks_file), ranks_file)
    assert round_trip_df.columns == docs_df.columns
    texts = [(doc_id, text or "") for doc_id, text, *_ in EDGE_CASE_DOCUMENTS]
    expected = [
        (doc_id, reference.encode_ordinary(text), text.encode())
        for doc_id, text in texts
    ]
    assert_rows_equal(round_trip_df.select("doc_id", "ids", "decoded"), expected)
    assert_rows_equal(byte_bpe.encode(create_documents_df(spark, []), ranks_file), [])


def test_round_trip_query_matches_tiktoken(spark, small_data):
    reference = build_tiktoken_encoding()
    expected = []
    for doc_id, text in read_table_rows(small_data, "documents", "doc_id", "text"):
        ids = reference.encode_ordinary(text)
        digests = [
            hashlib.sha256(s.encode()).hexdigest()
            for s in (" ".join(map(str, ids)), text)
        ]
        expected.append((doc_id, len(ids), *digests))
    assert_rows_equal(queries.bpe_round_trip(spark, small_data), expected)
