"""WARC round-trip tests using synthetic pages and some deliberately corrupted archives."""

from __future__ import annotations

import base64
import hashlib
import io
import struct

import pytest
import zstandard
from pyspark.errors import PythonException

from chattermap.llm import queries, warc, warc_format
from chattermap.llm.warc_format import FrameReader, WarcError
from tests.llm.examples import (
    LONG_TEXT,
    PAGES_SCHEMA,
    prose,
    read_table_rows,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, frame

HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:x>",
    "WARC-Date": "2024-01-01T00:00:00Z",
}
RECORDS = [warc_format.format_record(HEADERS, prose(i).encode()) for i in range(200)]


def digest(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def build_archive(records: list[bytes]) -> bytes:
    stream = io.BytesIO()
    assert warc_format.write_archive(stream, records) == len(records)
    return stream.getvalue()


def test_each_record_is_a_zstd_frame_requiring_the_leading_dictionary():
    archive = build_archive(RECORDS)
    magic, dict_size = struct.unpack_from("<II", archive)
    assert magic == 0x184D2A5D
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(archive[8 : 8 + dict_size])
    )
    reader = FrameReader(io.BytesIO(archive))
    for record, content in zip(RECORDS, reader, strict=True):
        decompressor = zstandard.ZstdDecompressor(dictionary).decompressobj()
        assert content == record == decompressor.decompress(archive[reader.offset :])
    with pytest.raises(WarcError, match="cannot be decoded"):
        list(FrameReader(io.BytesIO(archive[8 + dict_size :])))


def test_accepts_uncompressed_dictionary_and_other_skippable_frames():
    dictionary = zstandard.train_dictionary(2000, RECORDS)
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, write_content_size=False
    )
    skippable_frame = struct.pack("<II", 0x184D2A50, 3) + b"abc"
    archive = struct.pack("<II", 0x184D2A5D, len(dictionary)) + dictionary.as_bytes()
    archive += skippable_frame.join(map(compressor.compress, RECORDS[:3]))
    assert list(FrameReader(io.BytesIO(archive))) == RECORDS[:3]


@pytest.mark.parametrize(
    ("damaged", "complaint"),
    [
        (RECORDS[0].replace(b"WARC/1.1", b"WARC/9"), "version"),
        (RECORDS[0].replace(b"WARC-Date", b"Day"), "warc-date is missing"),
        (RECORDS[0].replace(b"WARC-Type:", b"WARC-Type"), "malformed"),
        (RECORDS[0].replace(b"Length: ", b"Length: 1"), "Content-Length"),
        (RECORDS[0] + RECORDS[1], "Content-Length"),
        (RECORDS[0][:-1], "blank line"),
        (b"", "do not end"),
        (
            warc_format.format_record(
                HEADERS | {"WARC-Block-Digest": "sha1:AAAA"}, b"x"
            ),
            "digest",
        ),
    ],
)
def test_rejects_invalid_headers_and_lengths(damaged, complaint):
    with pytest.raises(WarcError, match=complaint):
        warc_format.parse_record(damaged)


def test_rejects_record_exceeding_size_limit():
    with pytest.raises(WarcError, match="exceeds"):
        list(FrameReader(io.BytesIO(build_archive(RECORDS)), max_record_bytes=100))


def test_corrupt_records_raise_in_strict_mode_and_are_reported_in_permissive_mode(
    spark, tmp_path
):
    (tmp_path / "a.warc.zst").write_bytes(
        build_archive([RECORDS[0], b"junk", *RECORDS[1:3]])[:-5]
    )
    with pytest.raises(PythonException, match="a.warc.zst, offset"):
        warc.read_archives(spark, str(tmp_path)).collect()
    rows = (
        warc.read_archives(spark, str(tmp_path), strict=False)
        .orderBy("offset")
        .collect()
    )
    assert [row.payload for row in rows] == [
        prose(0).encode(),
        None,
        prose(1).encode(),
        None,
    ]
    assert "headers" in rows[1].error and "ends inside a frame" in rows[3].error


def test_validates_base32_and_hex_payload_digests(spark, tmp_path):
    declared_digests = [
        digest("x").lower(),
        hashlib.sha1(b"x").hexdigest(),
        digest("y"),
    ]
    headers = [
        HEADERS | {"WARC-Payload-Digest": f"sha1:{value}"} for value in declared_digests
    ]
    records = [warc_format.format_record(fields, b"x") for fields in headers]
    (tmp_path / "a.warc.zst").write_bytes(build_archive(records))
    result_df = warc.read_archives(spark, str(tmp_path), strict=False).select(
        "payload_digest", "error"
    )
    assert_rows_equal(
        result_df,
        [*[(digest("x"), None)] * 2, (None, "the payload does not match its digest")],
    )


def test_round_trips_edge_case_pages_with_revisit_records(
    spark, tmp_path, either_scale
):
    warc_like_html = "é\r\n\r\nWARC/1.1\r\n\x00"
    refers_to = {
        (5, "http://a.example/", warc_like_html): -1,
        (-1, "http://a.example/ü", warc_like_html): None,
        (None, "http://a.example/", warc_like_html): -1,
        (None, None, "alone"): None,
        (2, "http://a.example/x y\r\nPage-ID: 9", None): None,
        (3, "", ""): 2,
        (3, "http://b.example/", LONG_TEXT): None,
    }
    rows = [*refers_to, *list(refers_to)[:2]]
    pages_df = add_conflicting_columns(frame(spark, rows, PAGES_SCHEMA))
    output_dir = str(tmp_path / "new archives")
    manifest_df = warc.write_archives(pages_df, output_dir, archive_bytes=900)
    records_df = warc.read_archives(spark, output_dir)
    assert manifest_df.count() > 1
    assert_rows_equal(warc.read_from_manifest(manifest_df), records_df.collect())

    expected = []
    for row in rows:
        payload = (row[2] or "").encode()
        original_id = refers_to[row]
        record_fields = (
            ("response", payload) if original_id is None else ("revisit", None)
        )
        expected.append(
            (row[0], len(payload), digest(row[2]), original_id, *record_fields)
        )
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "refers_to",
        "record_type",
        "payload",
    )
    assert_rows_equal(records_df.select(*columns), expected)
    urls = {row.url for row in records_df.collect()}
    assert {
        "about:blank",
        "http://a.example/ü",
        "http://a.example/x%20y%0D%0APage-ID:%209",
    } < urls


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages_df = frame(
        spark,
        [(i, "u", html) for i, html in enumerate(["a", "a", "é", "é"])],
        PAGES_SCHEMA,
    )
    records_df = warc.read_from_manifest(
        warc.write_archives(pages_df, str(tmp_path), min_revisit_bytes=2)
    )
    assert_rows_equal(
        records_df.select("page_id", "refers_to"),
        [(0, None), (1, None), (2, None), (3, 2)],
    )


def test_handles_empty_input_and_rejects_existing_output(spark, tmp_path):
    manifest_df = warc.write_archives(frame(spark, [], PAGES_SCHEMA), str(tmp_path))
    assert_rows_equal(warc.read_from_manifest(manifest_df), [])
    assert_rows_equal(warc.read_archives(spark, str(tmp_path)), [])
    with pytest.raises(FileExistsError):
        warc.write_archives(frame(spark, [(1, "u", "h")], PAGES_SCHEMA), str(tmp_path))


def test_round_trips_realistic_pages(spark, small_data):
    first_id_by_html, expected = {}, []
    for page_id, html in sorted(
        read_table_rows(small_data, "pages", "page_id", "html")
    ):
        original_id = first_id_by_html.setdefault(html, page_id)
        record_fields = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append((page_id, len(html.encode()), digest(html), *record_fields))
    assert_rows_equal(queries.warc_round_trip(spark, small_data), expected)
