"""Encode and decode ``.warc.zst`` files: WARC 1.1 records with IIPC Zstandard compression.

A file may begin with a skippable frame containing an optionally compressed dictionary. All other
frames contain exactly one record.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from itertools import chain
from typing import BinaryIO

import zstandard

FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
DICTIONARY_MAGIC = b"\x5d\x2a\x4d\x18"
_SKIPPABLE_FRAME_PATTERN = re.compile(rb"[\x50-\x5f]\x2a\x4d\x18(....)", re.DOTALL)
_VERSIONS = ("WARC/1.0", "WARC/1.1")
_MANDATORY_HEADERS = ("warc-record-id", "warc-type", "warc-date", "content-length")
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 16 << 10
_DICTIONARY_BYTES = 32 << 10
_TRAINING_BYTES = 1 << 20
MAX_RECORD_BYTES = 1 << 30


class WarcError(ValueError):
    """Raised when a frame or record is malformed."""


@dataclass
class Record:
    """A decoded frame. Header names are lowercase, and ``error`` is set if the frame is corrupt."""

    offset: int
    stored_bytes: int = 0
    headers: dict[str, str] = field(default_factory=dict)
    block: bytes = b""
    error: str | None = None


def format_head(first_line: str, headers: Mapping[str, object]) -> bytes:
    """Serialize a WARC or HTTP header section, omitting headers whose value is None."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def parse_head(message: bytes) -> tuple[str, dict[str, str], bytes]:
    """Split a message into its first line, headers and body. Repeated headers are comma-joined."""
    head, blank_line, body = message.partition(_BLANK_LINE)
    if not blank_line:
        raise WarcError("the headers do not end")
    first_line, *lines = re.sub(
        r"\r\n[ \t]+", " ", head.decode(errors="replace")
    ).split("\r\n")
    headers: dict[str, str] = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if not colon:
            raise WarcError("a header line has no colon")
        name, value = name.lower(), value.strip(" \t")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return first_line, headers, body


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    digest = sha1_label(hashlib.sha1(block).hexdigest())
    all_headers = {**headers, "WARC-Block-Digest": digest, "Content-Length": len(block)}
    return format_head(_VERSIONS[-1], all_headers) + block + _BLANK_LINE


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Validate version, mandatory headers, length and digest, then return the headers and block."""
    version, headers, body = parse_head(record)
    if version not in _VERSIONS:
        raise WarcError("the version is unknown")
    if missing := [name for name in _MANDATORY_HEADERS if not headers.get(name)]:
        raise WarcError(f"headers are missing: {', '.join(missing)}")
    if not body.endswith(_BLANK_LINE):
        raise WarcError("the record does not end with a blank line")
    block = body.removesuffix(_BLANK_LINE)
    if headers["content-length"].lstrip("0") != str(len(block)).lstrip("0"):
        raise WarcError(
            f"content-length is {headers['content-length']}, not {len(block)}"
        )
    expected_digest = sha1_hex(headers.get("warc-block-digest"))
    if expected_digest and expected_digest != hashlib.sha1(block).hexdigest():
        raise WarcError("the block does not match its digest")
    return headers, block


def sha1_label(hex_digest: str) -> str:
    return "sha1:" + base64.b32encode(bytes.fromhex(hex_digest)).decode()


def sha1_hex(label: str | None) -> str | None:
    """Return a digest header's base32 or base16 SHA-1 as hex, or None if it has no valid SHA-1."""
    match = re.fullmatch(
        "sha1:(?:([a-z2-7]{32})|([0-9a-f]{40}))", (label or "").lower()
    )
    return match and (match[2] or base64.b32decode(match[1].upper()).hex())


def write_records(stream: BinaryIO, records: Iterable[bytes]) -> int:
    """Write a dictionary trained on the first records, then all records. Return their count."""
    records = iter(records)
    samples = []
    sample_bytes = 0
    while sample_bytes < _TRAINING_BYTES and (record := next(records, None)):
        samples.append(record)
        sample_bytes += len(record)
    try:
        dictionary = zstandard.train_dictionary(_DICTIONARY_BYTES, samples, k=256, d=8)
    except zstandard.ZstdError:
        # Training fails with too few samples. The dictionary is optional, so continue without it.
        dictionary = None
    else:
        compressed = zstandard.ZstdCompressor(write_checksum=True).compress(
            dictionary.as_bytes()
        )
        stream.write(DICTIONARY_MAGIC + struct.pack("<I", len(compressed)) + compressed)

    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    count = 0
    for count, record in enumerate(chain(samples, records), 1):
        stream.write(compressor.compress(record))
    return count


def read_records(
    stream: BinaryIO, max_record_bytes: int = MAX_RECORD_BYTES
) -> Iterator[Record]:
    """Decode a seekable file frame by frame, resuming at the next frame after a corrupt one."""
    decompressor = zstandard.ZstdDecompressor()
    while frame_header := stream.read(8):
        record = Record(stream.tell() - len(frame_header))
        try:
            if skippable := _SKIPPABLE_FRAME_PATTERN.fullmatch(frame_header):
                content = _read_exactly(
                    stream, *struct.unpack("<I", skippable[1]), max_record_bytes
                )
                if record.offset == 0 and frame_header.startswith(DICTIONARY_MAGIC):
                    decompressor = zstandard.ZstdDecompressor(_load_dictionary(content))
                continue
            stream.seek(record.offset)
            content = _read_frame(stream, decompressor, max_record_bytes)
        except (WarcError, zstandard.ZstdError) as error:
            record.error = str(error)
            _seek_frame(stream, record.offset + 1)
        else:
            try:
                record.headers, record.block = parse_record(content)
            except WarcError as error:
                record.error = str(error)
        record.stored_bytes = stream.tell() - record.offset
        yield record


def _read_exactly(stream: BinaryIO, size: int, max_bytes: int) -> bytes:
    if size > max_bytes or len(content := stream.read(size)) < size:
        raise WarcError("a skippable frame is cut off or too large")
    return content


def _load_dictionary(content: bytes) -> zstandard.ZstdCompressionDict:
    if content.startswith(FRAME_MAGIC):
        content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
    return zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_FULLDICT)


def _read_frame(
    stream: BinaryIO, decompressor: zstandard.ZstdDecompressor, max_bytes: int
) -> bytes:
    decoder = decompressor.decompressobj()
    chunks = []
    size = 0
    while not decoder.eof:
        if not (compressed := stream.read(_READ_BYTES)):
            raise WarcError("the frame is cut off")
        chunks.append(decoder.decompress(compressed))
        if (size := size + len(chunks[-1])) > max_bytes:
            raise WarcError(f"the record is larger than {max_bytes} bytes")
    stream.seek(stream.tell() - len(decoder.unused_data))
    return b"".join(chunks)


def _seek_frame(stream: BinaryIO, position: int) -> None:
    """Seek to the first frame at or after ``position``, or to EOF if there is none."""
    while True:
        stream.seek(position)
        chunk = stream.read(_READ_BYTES)
        if FRAME_MAGIC in chunk:
            stream.seek(position + chunk.index(FRAME_MAGIC))
            return
        if len(chunk) < _READ_BYTES:
            return
        position += len(chunk) - len(FRAME_MAGIC) + 1
