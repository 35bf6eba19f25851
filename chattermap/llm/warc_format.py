"""Serialization and parsing of WARC records and Zstandard-compressed archives.

An archive may begin with a skippable frame containing a compression dictionary. Each non-skippable
frame holds exactly one record, which allows random access to records by offset.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain
from typing import BinaryIO, NamedTuple

import zstandard

from chattermap.llm.workers import chunk_by_weight

MAX_RECORD_BYTES = 2**30
# Constants defined by the WARC and Zstandard specifications.
_VERSIONS = (b"WARC/1.0", b"WARC/1.1")
_MANDATORY = ("warc-record-id", "content-length", "warc-date", "warc-type")
_BLANK_LINE = b"\r\n\r\n"
_SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
_DICTIONARY_FRAME_MAGIC = 0x184D2A5D
_SKIPPABLE_HEADER = struct.Struct("<II")

_DICTIONARY_BYTES, _TRAINING_BYTES = 2**15, 2**20
_READ_BYTES = 2**13


class WarcError(ValueError):
    """Raised when an archive or record is malformed."""


class Record(NamedTuple):
    """A parsed WARC record: headers keyed by lowercase name, and the content block."""

    headers: dict[str, str]
    block: bytes


def base32_digest(sha1: bytes) -> str:
    """Encode a SHA-1 digest as base32 for WARC headers, without the ``sha1:`` prefix."""
    return base64.b32encode(sha1).decode()


def digest_of(content: bytes) -> str:
    """Return the SHA-1 digest of ``content`` as uppercase base32."""
    return base32_digest(hashlib.sha1(content).digest())


def parse_digest_header(headers: Mapping[str, str], name: str) -> str | None:
    """Return a header's base32 or hex digest as base32, or None if it is missing or not SHA-1."""
    algorithm, _, value = headers.get(name, "").upper().partition(":")
    if algorithm != "SHA1":
        return None
    return (
        base32_digest(bytes.fromhex(value))
        if re.fullmatch("[0-9A-F]{40}", value)
        else value
    )


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC 1.1 record, adding ``Content-Length`` and omitting headers set to None."""
    fields = {**headers, "Content-Length": len(block)}
    lines = [
        f"{name}: {value}".encode()
        for name, value in fields.items()
        if value is not None
    ]
    return b"\r\n".join([_VERSIONS[-1], *lines]) + _BLANK_LINE + block + _BLANK_LINE


def parse_record(content: bytes) -> Record:
    """Parse a record, validating its version line, mandatory headers, length and block digest."""
    version, headers, body = split_message(content)
    if version not in _VERSIONS:
        raise WarcError(f"unknown version line {version[:20]!r}")
    for name in _MANDATORY:
        if not headers.get(name):
            raise WarcError(f"the header {name} is missing")
    length = headers["content-length"]
    if not body.endswith(_BLANK_LINE):
        raise WarcError("the record does not end with a blank line")
    block = body[: -len(_BLANK_LINE)]
    if length.lstrip("0") != str(len(block)).lstrip("0"):
        raise WarcError(
            f"Content-Length is {length[:20]}, but the block has {len(block)} bytes"
        )
    if (
        digest := parse_digest_header(headers, "warc-block-digest")
    ) and digest != digest_of(block):
        raise WarcError("the block does not match its digest")
    return Record(headers, block)


def split_message(content: bytes) -> tuple[bytes, dict[str, str], bytes]:
    """Split a WARC record or HTTP message into its start line, headers and body."""
    head, separator, body = content.partition(_BLANK_LINE)
    if not separator:
        raise WarcError("the headers do not end")
    start_line, *header_lines = (
        head.replace(b"\r\n ", b" ").replace(b"\r\n\t", b" ").split(b"\r\n")
    )
    headers = {}
    for line in header_lines:
        name, colon, value = line.decode(errors="replace").partition(":")
        if not colon:
            raise WarcError(f"malformed header {line[:40]!r}")
        headers[name.strip().lower()] = value.strip(" \t")
    return start_line, headers, body


def write_archive(stream: BinaryIO, records: Iterable[bytes]) -> int:
    """Write one compressed frame per record and return the record count.

    The archive starts with a dictionary trained on the first records, if training succeeds.
    """
    record_iter = iter(records)
    training_records = list(
        next(chunk_by_weight(record_iter, len, _TRAINING_BYTES), ())
    )
    dictionary = _train_dictionary(training_records)
    if dictionary is not None:
        compressed = zstandard.compress(dictionary.as_bytes())
        stream.write(
            _SKIPPABLE_HEADER.pack(_DICTIONARY_FRAME_MAGIC, len(compressed))
            + compressed
        )
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    n_records = 0
    for n_records, record in enumerate(chain(training_records, record_iter), 1):
        stream.write(compressor.compress(record))
    return n_records


class FrameReader:
    """Iterable over the decompressed frames of an archive.

    ``offset`` is the starting byte offset of the current frame, even if it failed to decode.
    """

    def __init__(self, stream: BinaryIO, max_record_bytes: int = MAX_RECORD_BYTES):
        self._stream = stream
        self._limit = max_record_bytes
        self._pending, self._fetched = b"", 0
        self.offset = 0

    def __iter__(self) -> Iterator[bytes]:
        decompressor = zstandard.ZstdDecompressor()
        try:
            while self._refill():
                self.offset = self._fetched - len(self._pending)
                header = self._take(_SKIPPABLE_HEADER.size)
                magic, size = _SKIPPABLE_HEADER.unpack(header)
                if magic not in _SKIPPABLE_MAGICS:
                    yield self._decode(decompressor, header)
                    continue
                content = self._take(size)
                if magic == _DICTIONARY_FRAME_MAGIC:
                    decompressor = zstandard.ZstdDecompressor(
                        dict_data=_load_dictionary(content)
                    )
        except zstandard.ZstdError as error:
            raise WarcError(f"the frame cannot be decoded: {error}") from error

    def _decode(self, decompressor: zstandard.ZstdDecompressor, header: bytes) -> bytes:
        decoder = decompressor.decompressobj()
        content = bytearray(decoder.decompress(header))
        while not decoder.eof:
            content += decoder.decompress(self._take_some(_READ_BYTES))
            if len(content) > self._limit:
                raise WarcError(f"the record exceeds {self._limit} bytes")
        self._pending = decoder.unused_data + self._pending
        return bytes(content)

    def _take(self, size: int) -> bytes:
        buffer = bytearray()
        while len(buffer) < size:
            buffer += self._take_some(size - len(buffer))
        return bytes(buffer)

    def _take_some(self, max_bytes: int) -> bytes:
        if not self._refill():
            raise WarcError("the archive ends inside a frame")
        chunk, self._pending = self._pending[:max_bytes], self._pending[max_bytes:]
        return chunk

    def _refill(self) -> bool:
        if not self._pending:
            self._pending = self._stream.read(_READ_BYTES)
            self._fetched += len(self._pending)
        return bool(self._pending)


def _load_dictionary(content: bytes) -> zstandard.ZstdCompressionDict:
    if content.startswith(zstandard.FRAME_HEADER):
        content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
    return zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_FULLDICT)


def _train_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """Train a compression dictionary, or return None if there are too few records."""
    try:
        return zstandard.train_dictionary(_DICTIONARY_BYTES, records, k=512, d=8)
    except zstandard.ZstdError:
        return None
