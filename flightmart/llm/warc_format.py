"""Encode and decode ``.warc.zst`` files: WARC 1.1 records in Zstandard frames (RFC 8878).

A file may start with a skippable frame containing an optionally compressed dictionary. Each record
is a separate frame compressed with that dictionary, so records can be decoded independently.
"""

import io
import re
from base64 import b32encode
from collections.abc import Iterator, Mapping
from contextlib import suppress
from dataclasses import dataclass
from hashlib import new as new_hash
from typing import BinaryIO

import zstandard

# Magic numbers for Zstandard frames, the dictionary frame and all skippable frames.
FRAME_MAGIC = (0xFD2FB528).to_bytes(4, "little")
DICTIONARY_MAGIC = (0x184D2A5D).to_bytes(4, "little")
SKIPPABLE_MAGICS = {
    (0x184D2A50 + variant).to_bytes(4, "little") for variant in range(16)
}
MAX_FRAME_HEADER_BYTES = 18
RLE_BLOCK_TYPE = 1
MAX_DICTIONARY_BYTES = 8 * 2**20
SEARCH_BYTES = 2**16

VERSIONS = ("WARC/1.0", "WARC/1.1")
REQUIRED_HEADERS = ("warc-record-id", "warc-type", "warc-date", "content-length")
TYPES_WITH_TARGET = ("request", "resource", "response", "revisit")
DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
BLANK_LINE = b"\r\n\r\n"
HEADER_LINE = re.compile(r"([!#-'*+.0-9A-Z^-z|~-]+):(.*)")
DATE = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?")
LENGTH = re.compile(r"[0-9]{1,18}")
HTTP_LENGTH = re.compile(rb"\r\ncontent-length:[ \t]*(\d{1,18})\b", re.IGNORECASE)


class CorruptArchiveError(ValueError):
    """Raised when archive data does not conform to the format."""


@dataclass(frozen=True)
class Record:
    """A validated record with lowercase header names, split into HTTP headers and payload."""

    headers: dict[str, str]
    http_head: bytes
    payload: bytes

    @property
    def full_payload_bytes(self) -> int | None:
        """The payload size. Revisits omit the payload, so use their HTTP Content-Length, if any."""
        if self.headers["warc-type"] != "revisit":
            return len(self.payload)
        length_match = HTTP_LENGTH.search(self.http_head)
        return int(length_match[1]) if length_match else None


@dataclass(frozen=True)
class Entry:
    """An archive byte range with either a parsed ``record`` or an error message in ``problem``."""

    offset: int
    length: int
    record: Record | None
    problem: str | None


def digest(content: bytes) -> str:
    """Return the base32 SHA-1 digest with its algorithm prefix, as used in WARC headers."""
    return f"sha1:{b32encode(new_hash('sha1', content).digest()).decode()}"


def encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, adding the block digest and length and omitting headers set to None."""
    headers = {
        **headers,
        "WARC-Block-Digest": digest(block),
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return b"".join(
        ["\r\n".join([VERSIONS[-1], *lines]).encode(), BLANK_LINE, block, BLANK_LINE]
    )


def encode_dictionary_frame(dictionary: bytes) -> bytes:
    """Return the archive's leading skippable frame, or empty bytes if there is no dictionary."""
    if not dictionary:
        return b""
    content = zstandard.ZstdCompressor(write_checksum=True).compress(dictionary)
    return DICTIONARY_MAGIC + len(content).to_bytes(4, "little") + content


def parse_record(data: bytes) -> Record:
    """Parse ``data`` as exactly one record, validating its headers, length and digests."""
    header_bytes, separator, body = data.partition(BLANK_LINE)
    _require(bool(separator), "the headers do not end")
    headers = _parse_headers(header_bytes)
    length = int(headers["content-length"])
    _require(
        body[length:] == BLANK_LINE,
        f"the block does not end after its stated {length} bytes",
    )
    block, http_head = body[:length], b""
    _check_digest(headers, "warc-block-digest", block)
    if headers.get("content-type", "").lower().startswith("application/http"):
        http_head, _, block = block.partition(BLANK_LINE)
    # The payload digest covers the original content, before truncation or transfer encoding.
    is_complete = headers.keys().isdisjoint({"warc-truncated", "warc-segment-number"})
    if (
        is_complete
        and headers["warc-type"] != "revisit"
        and b"chunked" not in http_head.lower()
    ):
        _check_digest(headers, "warc-payload-digest", block)
    return Record(headers, http_head, block)


def read_entries(
    file: BinaryIO, max_record_bytes: int, start: int = 0, stop: int | None = None
) -> Iterator[Entry]:
    """Yield a seekable archive's records and corrupt ranges, holding one record in memory at once.

    Reads from byte offset ``start`` and includes entries that begin before ``stop``. After a
    corrupt frame, reading resumes at the next frame's magic number.
    """
    file_size = file.seek(0, io.SEEK_END)
    offset = start
    decompressor = _load_decompressor(file) if start else zstandard.ZstdDecompressor()
    while offset < file_size and (stop is None or offset < stop):
        file.seek(offset)
        record = error_message = end = None
        try:
            magic = _read(file, 4)
            if magic in SKIPPABLE_MAGICS:
                length = int.from_bytes(_read(file, 4), "little")
                _require(
                    file.tell() + length <= file_size, "the file ends inside a frame"
                )
                if magic == DICTIONARY_MAGIC and offset == 0:
                    decompressor = _decompressor_with_dictionary(file, length)
                offset += 8 + length
                continue
            _require(magic == FRAME_MAGIC, "no frame starts here")
            frame = _read_frame(file, offset, max_record_bytes)
            data = _decompress(decompressor, frame, max_record_bytes)
            end = offset + len(frame)
            record = parse_record(data)
        except (CorruptArchiveError, zstandard.ZstdError) as error:
            error_message, end = str(error), end or _find_next_frame(
                file, offset + 1, file_size
            )
        yield Entry(offset, end - offset, record, error_message)
        offset = end


def _parse_headers(data: bytes) -> dict[str, str]:
    version, *lines = re.sub(r"\r\n[ \t]+", " ", data.decode(errors="replace")).split(
        "\r\n"
    )
    _require(version in VERSIONS, f"unknown version {version[:20]!r}")
    headers = {}
    for line in lines:
        match = HEADER_LINE.fullmatch(line)
        _require(bool(match), f"malformed header {line[:40]!r}")
        name = match[1].lower()
        value = match[2].strip(" \t")
        _require(
            name not in headers or name not in REQUIRED_HEADERS,
            f"repeated header {name}",
        )
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    record_type = headers.get("warc-type")
    required = [*REQUIRED_HEADERS]
    required += ["warc-target-uri"] * (record_type in TYPES_WITH_TARGET)
    required += ["warc-profile"] * (record_type == "revisit")
    for name in required:
        _require(bool(headers.get(name)), f"missing header {name}")
    _require(
        bool(LENGTH.fullmatch(headers["content-length"])), "malformed content-length"
    )
    _require(bool(DATE.fullmatch(headers["warc-date"])), "malformed warc-date")
    return headers


def _check_digest(headers: dict[str, str], header_name: str, content: bytes) -> None:
    algorithm, _, expected = headers.get(header_name, "").lower().partition(":")
    if algorithm in DIGEST_ALGORITHMS:
        actual = new_hash(algorithm, content).digest()
        encoded_digests = actual.hex(), b32encode(actual).decode().lower().rstrip("=")
        _require(
            expected.rstrip("=") in encoded_digests, f"{header_name} does not match"
        )


def _load_decompressor(file: BinaryIO) -> zstandard.ZstdDecompressor:
    """Load the decompressor for a later file split. Only the first split reports any errors."""
    file.seek(0)
    with suppress(CorruptArchiveError, zstandard.ZstdError):
        if _read(file, 4) == DICTIONARY_MAGIC:
            return _decompressor_with_dictionary(
                file, int.from_bytes(_read(file, 4), "little")
            )
    return zstandard.ZstdDecompressor()


def _decompressor_with_dictionary(
    file: BinaryIO, length: int
) -> zstandard.ZstdDecompressor:
    _require(length <= MAX_DICTIONARY_BYTES, "the dictionary is too large")
    dictionary = _read(file, length)
    if dictionary.startswith(FRAME_MAGIC):
        dictionary = _decompress(
            zstandard.ZstdDecompressor(), dictionary, MAX_DICTIONARY_BYTES
        )
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))


def _read_frame(file: BinaryIO, offset: int, max_bytes: int) -> bytes:
    """Read the frame at ``offset``, scanning its block headers to find where it ends."""
    file.seek(offset)
    header = file.read(MAX_FRAME_HEADER_BYTES)
    end = offset + zstandard.frame_header_size(header)
    is_last_block = False
    while not is_last_block:
        file.seek(end)
        block_header = int.from_bytes(_read(file, 3), "little")
        is_last_block = block_header & 1
        end += 3 + (1 if block_header >> 1 & 3 == RLE_BLOCK_TYPE else block_header >> 3)
        _require(
            end - offset <= max_bytes + SEARCH_BYTES,
            f"the frame exceeds {max_bytes} bytes",
        )
    file.seek(offset)
    return _read(
        file, end - offset + 4 * zstandard.get_frame_parameters(header).has_checksum
    )


def _decompress(
    decompressor: zstandard.ZstdDecompressor, frame: bytes, max_bytes: int
) -> bytes:
    declared_size = zstandard.frame_content_size(frame)
    _require(
        declared_size <= max_bytes, f"the frame's content exceeds {max_bytes} bytes"
    )
    return decompressor.decompress(frame, max_output_size=max_bytes)


def _find_next_frame(file: BinaryIO, start: int, file_size: int) -> int:
    for offset in range(start, file_size, SEARCH_BYTES):
        file.seek(offset)
        magic_index = file.read(SEARCH_BYTES + len(FRAME_MAGIC) - 1).find(FRAME_MAGIC)
        if magic_index >= 0:
            return offset + magic_index
    return file_size


def _read(file: BinaryIO, length: int) -> bytes:
    data = file.read(length)
    _require(len(data) == length, "the file ends inside a frame")
    return data


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise CorruptArchiveError(message)
