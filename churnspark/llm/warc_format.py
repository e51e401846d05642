"""The ``.warc.zst`` binary format: a dictionary in a skippable frame, then one Zstandard frame per record."""

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping, Sequence
from datetime import datetime
from typing import BinaryIO, NamedTuple

import zstandard

# Zstandard magic numbers: data frame, start of the skippable range, and the skippable frame for the dictionary.
_DATA_FRAME = 0xFD2FB528
_FIRST_SKIPPABLE = 0x184D2A50
_DICTIONARY_FRAME = 0x184D2A5D
_SKIPPABLE_HEADER_FORMAT = "<II"
_SKIPPABLE_HEADER_BYTES = 8
EMPTY_SKIPPABLE_FRAME = struct.pack(_SKIPPABLE_HEADER_FORMAT, _FIRST_SKIPPABLE, 0)

MAX_RECORD_BYTES = 1 << 30
_MAX_DICTIONARY_BYTES = 32 << 20
_DICTIONARY_BYTES = 32 << 10
_SAMPLE_BYTES_PER_RECORD = 2 << 10
# Small enough that one chunk cannot decompress to much more than 100 MB.
_CHUNK_BYTES = 4 << 10

_BLANK_LINE = b"\r\n\r\n"
_SUPPORTED_VERSIONS = (b"WARC/1.0", b"WARC/1.1")
_MANDATORY_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")


class ArchiveError(ValueError):
    """Raised when an archive or one of its records is malformed."""


class WarcRecord(NamedTuple):
    """A validated WARC record. Field names are lowercase, and ``http`` is empty unless the block is HTTP."""

    fields: dict[str, str]
    date: datetime
    http: dict[str, str]
    payload: bytes


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting fields that are None and adding the block's ``Content-Length``."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return header.encode() + _BLANK_LINE + block + _BLANK_LINE


def build_dictionary_compressor(
    sample_records: Sequence[bytes], level: int
) -> tuple[bytes, zstandard.ZstdCompressor]:
    """Train a dictionary on the sample records, and return its frame and a compressor that uses it."""
    samples = [record[:_SAMPLE_BYTES_PER_RECORD] for record in sample_records]
    try:
        dictionary = zstandard.train_dictionary(
            _DICTIONARY_BYTES, samples, k=256, d=8, level=level
        )
    except zstandard.ZstdError:
        # Too few samples to train on, so fall back to a raw-content dictionary.
        dictionary = zstandard.ZstdCompressionDict(
            b"".join(samples)[:_DICTIONARY_BYTES]
        )
    frame = (
        struct.pack(_SKIPPABLE_HEADER_FORMAT, _DICTIONARY_FRAME, len(dictionary))
        + dictionary.as_bytes()
    )
    return frame, zstandard.ZstdCompressor(level, dictionary, write_checksum=True)


def read_frames(stream: BinaryIO) -> Iterator[tuple[int, bytes | ArchiveError]]:
    """Yield the offset and decompressed content of each data frame, streaming one frame at a time.

    A corrupt region yields a single error, and reading resumes at the next valid frame. A corrupt dictionary
    yields an error and stops reading.
    """
    source = _PeekableStream(stream)
    try:
        decompressor = zstandard.ZstdDecompressor(_read_dictionary(source))
    except (ArchiveError, zstandard.ZstdError) as error:
        yield 0, ArchiveError(f"unusable dictionary: {error}")
        return

    recovering = False
    while header := source.peek(_SKIPPABLE_HEADER_BYTES):
        offset = source.offset
        magic = int.from_bytes(header[:4], "little")
        try:
            if magic & ~0xF == _FIRST_SKIPPABLE:
                source.skip(
                    _SKIPPABLE_HEADER_BYTES + int.from_bytes(header[4:], "little")
                )
                continue
            content = _decompress_frame(source, decompressor, MAX_RECORD_BYTES)
        except (ArchiveError, zstandard.ZstdError) as error:
            if not recovering:
                yield offset, ArchiveError(f"damaged frame: {error}")
            recovering = True
            source.move_to(_DATA_FRAME.to_bytes(4, "little"), after=offset)
        else:
            recovering = False
            yield offset, content


def parse_record(content: bytes) -> WarcRecord:
    """Parse a decompressed frame as exactly one record, validating its mandatory fields, length and digests."""
    header, _, body = content.partition(_BLANK_LINE)
    version, _, field_lines = header.partition(b"\r\n")
    if version not in _SUPPORTED_VERSIONS:
        raise ArchiveError(f"unknown version line {version[:20]!r}")
    fields = _parse_fields(field_lines, strict=True)
    if missing := [name for name in _MANDATORY_FIELDS if not fields.get(name)]:
        raise ArchiveError(f"missing field {missing[0]}")
    try:
        date = datetime.fromisoformat(fields["warc-date"])
    except ValueError:
        raise ArchiveError(f"malformed date {fields['warc-date']!r}") from None
    block = body.removesuffix(_BLANK_LINE)
    if not body.endswith(_BLANK_LINE) or parse_int64(fields["content-length"]) != len(
        block
    ):
        raise ArchiveError(
            f"content length {fields['content-length']} does not fit the {len(body)} bytes that follow"
        )
    _check_digest(fields.get("warc-block-digest"), block)

    http_fields, payload = {}, block
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = block.partition(_BLANK_LINE)
        http_fields = _parse_fields(http_header.partition(b"\r\n")[2], strict=False)
    if fields["warc-type"] != "revisit" and "warc-truncated" not in fields:
        _check_digest(fields.get("warc-payload-digest"), payload)
    return WarcRecord(fields, date, http_fields, payload)


def parse_int64(value: str | None) -> int | None:
    """Parse a field value as a signed 64-bit integer, returning None if it is invalid or out of range."""
    return (
        int(value)
        if re.fullmatch(r"-?[0-9]{1,19}", value or "")
        and -(2**63) <= int(value) < 2**63
        else None
    )


def format_digest(sha1: bytes) -> str:
    """Format a SHA-1 digest in the conventional WARC form, ``sha1:<Base32>``."""
    return f"sha1:{base64.b32encode(sha1).decode()}"


def parse_digest(labelled_digest: str) -> tuple[str, bytes]:
    """Parse a hex or Base32 ``algorithm:value`` digest into its algorithm name and raw bytes."""
    algorithm, _, value = labelled_digest.lower().replace("-", "").partition(":")
    try:
        if len(value) == 2 * hashlib.new(algorithm).digest_size and "=" not in value:
            return algorithm, bytes.fromhex(value)
        return algorithm, base64.b32decode(
            value + "=" * (-len(value) % 8), casefold=True
        )
    except ValueError:
        raise ArchiveError(f"malformed digest {labelled_digest!r}") from None


def _check_digest(labelled_digest: str | None, content: bytes) -> None:
    if labelled_digest:
        algorithm, expected = parse_digest(labelled_digest)
        if hashlib.new(algorithm, content).digest() != expected:
            raise ArchiveError(f"content does not have the digest {labelled_digest}")


def _parse_fields(lines: bytes, *, strict: bool) -> dict[str, str]:
    fields = {}
    for line in re.sub(r"\r\n[ \t]+", " ", lines.decode(errors="replace")).split(
        "\r\n"
    ):
        name, colon, value = line.partition(":")
        if colon and name and " " not in name:
            fields[name.lower()] = value.strip(" \t")
        elif strict:
            raise ArchiveError(f"malformed field {line[:60]!r}")
    return fields


class _PeekableStream:
    """A wrapper that adds peeking and rewinding to a seekable stream."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream

    @property
    def offset(self) -> int:
        return self._stream.tell()

    def read(self, n_bytes: int) -> bytes:
        return self._stream.read(n_bytes)

    def back_up(self, n_bytes: int) -> None:
        self._stream.seek(-n_bytes, 1)

    def peek(self, n_bytes: int) -> bytes:
        data = self.read(n_bytes)
        self.back_up(len(data))
        return data

    def skip(self, n_bytes: int) -> None:
        while n_bytes:
            if not (chunk := self.read(min(n_bytes, _CHUNK_BYTES))):
                raise ArchiveError("the archive ends inside a skippable frame")
            n_bytes -= len(chunk)

    def move_to(self, marker: bytes, after: int) -> None:
        """Seek to the first ``marker`` past the offset ``after``, or to the end of the stream if there is none."""
        self._stream.seek(after + 1)
        while len(chunk := self.read(_CHUNK_BYTES)) >= len(marker):
            if marker in chunk:
                self.back_up(len(chunk) - chunk.index(marker))
                return
            self.back_up(len(marker) - 1)


def _decompress_frame(
    source: _PeekableStream, decompressor: zstandard.ZstdDecompressor, max_bytes: int
) -> bytes:
    """Decompress the frame at the current offset, leaving the stream positioned immediately after it."""
    decoder = decompressor.decompressobj()
    content = bytearray()
    while not decoder.eof:
        if not (chunk := source.read(_CHUNK_BYTES)):
            raise ArchiveError("the archive ends inside it")
        content += decoder.decompress(chunk)
        if len(content) > max_bytes:
            raise ArchiveError(f"it holds more than {max_bytes} bytes")
    source.back_up(len(decoder.unused_data))
    return bytes(content)


def _read_dictionary(source: _PeekableStream) -> zstandard.ZstdCompressionDict | None:
    """Read the optionally compressed dictionary from the first frame, or return None if the archive has none."""
    if int.from_bytes(source.peek(4), "little") != _DICTIONARY_FRAME:
        return None
    length = int.from_bytes(source.read(_SKIPPABLE_HEADER_BYTES)[4:], "little")
    if int.from_bytes(source.peek(4), "little") == _DATA_FRAME:
        content = _decompress_frame(
            source, zstandard.ZstdDecompressor(), _MAX_DICTIONARY_BYTES
        )
    else:
        content = source.read(min(length, _MAX_DICTIONARY_BYTES))
    if source.offset != _SKIPPABLE_HEADER_BYTES + length:
        raise ArchiveError(f"it does not fill its frame of {length} bytes")
    return zstandard.ZstdCompressionDict(content)
