"""Locate ZIP members from the central directory using range reads, without extracting the archive."""

import io
import struct
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8
READ_BUFFER_BYTES = 1 << 20

# Each ZIP structure's signature, and the struct format for the subsequent fields that this module reads.
END = b"PK\x05\x06", "<6xHIIH"
ZIP64_LOCATOR = b"PK\x06\x07", "<4xQ4x"
ZIP64_END = b"PK\x06\x06", "<28xQQQ"
CENTRAL_HEADER = b"PK\x01\x02", "<4xHH8xIIHHH8xI"
LOCAL_HEADER = b"PK\x03\x04", "<22xHH"
ZIP64_EXTRA, IN_ZIP64 = 1, 0xFFFFFFFF
ENCRYPTED, UTF8_NAME = 1, 1 << 11
MAX_COMMENT_BYTES = 0xFFFF


class ZipMember(NamedTuple):
    """A file in the archive; its ``stored_size`` bytes start at ``offset``."""

    name: str
    method: int
    offset: int
    stored_size: int
    size: int


def _struct_size(structure: tuple[bytes, str]) -> int:
    return len(structure[0]) + struct.calcsize(structure[1])


def _unpack_struct(structure: tuple[bytes, str], data: bytes) -> tuple:
    signature, layout = structure
    if not data.startswith(signature) or len(data) < _struct_size(structure):
        raise ValueError(
            f"Damaged ZIP file: expected a structure that starts with {signature!r}"
        )
    return struct.unpack_from(layout, data, len(signature))


def _locate_central_directory(file: pa.NativeFile) -> tuple[int, int]:
    """Return the central directory's offset and size, using the ZIP64 end record if present."""
    tail_size = min(
        file.size(), _struct_size(ZIP64_LOCATOR) + _struct_size(END) + MAX_COMMENT_BYTES
    )
    tail = file.read_at(tail_size, file.size() - tail_size)
    pos = max(0, len(tail) - _struct_size(END) + len(END[0]))
    # The archive comment may itself contain the signature, so only accept a record whose comment ends at EOF.
    while (pos := tail.rfind(END[0], 0, pos)) >= 0:
        _, size, offset, comment_length = _unpack_struct(END, tail[pos:])
        if pos + _struct_size(END) + comment_length == len(tail):
            locator = tail[:pos][-_struct_size(ZIP64_LOCATOR) :]
            if locator.startswith(ZIP64_LOCATOR[0]):
                _, size, offset = _unpack_struct(
                    ZIP64_END,
                    file.read_at(
                        _struct_size(ZIP64_END), *_unpack_struct(ZIP64_LOCATOR, locator)
                    ),
                )
            return offset, size
    raise ValueError("Not a ZIP file, or a cut-off one: it has no end record")


def _resolve_zip64_fields(extra: bytes, *fields: int) -> list[int]:
    """Replace fields that overflow 32 bits with their values from the ZIP64 extra field, which lists them in order."""
    if IN_ZIP64 not in fields:
        return list(fields)
    while len(extra) >= 4:
        header_id, size = struct.unpack_from("<HH", extra)
        if header_id == ZIP64_EXTRA:
            zip64_values = iter(
                struct.unpack_from(f"<{fields.count(IN_ZIP64)}Q", extra, 4)
            )
            return [
                next(zip64_values) if field == IN_ZIP64 else field for field in fields
            ]
        extra = extra[4 + size :]
    raise ValueError("Damaged ZIP file: a member lacks its ZIP64 sizes")


def read_members(file: pa.NativeFile) -> Iterator[ZipMember]:
    """Yield the archive's members in central directory order."""
    directory = open_range(file, *_locate_central_directory(file))
    while header := directory.read(_struct_size(CENTRAL_HEADER)):
        flags, method, stored_size, size, *lengths, header_offset = _unpack_struct(
            CENTRAL_HEADER, header
        )
        raw_name, extra, _ = map(directory.read, lengths)
        name = raw_name.decode("utf-8" if flags & UTF8_NAME else "cp437")
        if flags & ENCRYPTED:
            raise ValueError(f"{name} is encrypted")
        size, stored_size, header_offset = _resolve_zip64_fields(
            extra, size, stored_size, header_offset
        )
        # The local header has its own name and extra field, whose lengths may differ from the central directory's.
        local_lengths = _unpack_struct(
            LOCAL_HEADER, file.read_at(_struct_size(LOCAL_HEADER), header_offset)
        )
        yield ZipMember(
            name,
            method,
            header_offset + _struct_size(LOCAL_HEADER) + sum(local_lengths),
            stored_size,
            size,
        )


def open_range(file: pa.NativeFile, offset: int, length: int) -> io.BufferedReader:
    """Open a buffered stream over a byte range of the file."""
    return io.BufferedReader(
        file.get_stream(offset, length), max(1, min(length, READ_BUFFER_BYTES))
    )


class _DeflateReader(io.RawIOBase):
    def __init__(self, deflated: BinaryIO):
        self._deflated = deflated
        self._inflater = zlib.decompressobj(-zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not data and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._deflated.read(
                len(buffer)
            )
            data = self._inflater.decompress(compressed, len(buffer))
            if not (compressed or data or self._inflater.eof):
                raise ValueError("Damaged ZIP file: a deflated member is cut off")
        buffer[: len(data)] = data
        return len(data)


def open_member(file: pa.NativeFile, member: ZipMember) -> io.BufferedReader:
    """Open a stream over the uncompressed content of a stored or deflated member."""
    if member.method not in (STORED, DEFLATED):
        raise ValueError(
            f"{member.name} uses the unsupported compression method {member.method}"
        )
    stream = open_range(file, member.offset, member.stored_size)
    return (
        stream if member.method == STORED else io.BufferedReader(_DeflateReader(stream))
    )
