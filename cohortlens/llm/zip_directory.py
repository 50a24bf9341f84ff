"""List the members of a ZIP file from its central directory, using a few range reads."""

import struct
from collections.abc import Callable, Iterator
from dataclasses import dataclass

ReadRange = Callable[[int, int], bytes]

STORED, DEFLATED = 0, 8

# Signature and struct format of each ZIP record type. Unused fields are skipped.
_END_RECORD = b"PK\x05\x06", "<4s6xHIIH"
_ZIP64_LOCATOR = b"PK\x06\x07", "<4s4xQ4x"
_ZIP64_END_RECORD = b"PK\x06\x06", "<4s28xQQQ"
_CENTRAL_HEADER = b"PK\x01\x02", "<4s4xHH8xIIHHH8xI"
_LOCAL_HEADER = b"PK\x03\x04", "<4s22xHH"
_ZIP64_EXTRA_FIELD = 0x0001
_ZIP64_SENTINEL = 0xFFFFFFFF
_MAX_COMMENT_BYTES = 0xFFFF
_ENCRYPTED_FLAG = 0x0001


class ArchiveError(ValueError):
    """Raised when an archive is corrupt or its format doesn't support range reads."""


@dataclass(frozen=True)
class Member:
    """A file within a ZIP archive."""

    name: str
    method: int
    stored_bytes: int
    header_offset: int

    def data_offset(self, read_range: ReadRange) -> int:
        """Return the offset of the member's data. Its local header and directory entry may differ in length."""
        header_size = _record_size(_LOCAL_HEADER)
        name_length, extra_length = _unpack_record(
            _LOCAL_HEADER, read_range(self.header_offset, header_size)
        )
        return self.header_offset + header_size + name_length + extra_length


def members(read_range: ReadRange, file_size: int) -> Iterator[Member]:
    """Yield the members of a ZIP or ZIP64 file of `file_size` bytes, read through `read_range(offset, length)`."""
    n_members, directory_size, directory_offset = _locate_directory(
        read_range, file_size
    )
    data = read_range(directory_offset, directory_size)
    pos = 0
    for _ in range(n_members):
        flags, method, stored_size, size, n_name, n_extra, n_comment, offset = (
            _unpack_record(_CENTRAL_HEADER, data, pos)
        )
        pos += _record_size(_CENTRAL_HEADER)
        name = data[pos : pos + n_name].decode(errors="replace")
        extra = data[pos + n_name : pos + n_name + n_extra]
        if flags & _ENCRYPTED_FLAG:
            raise ArchiveError(f"member {name} is encrypted")
        _, stored_size, offset = _apply_zip64_extra([size, stored_size, offset], extra)
        yield Member(name, method, stored_size, offset)
        pos += n_name + n_extra + n_comment


def _locate_directory(read_range: ReadRange, file_size: int) -> tuple[int, ...]:
    """Return the central directory's entry count, size and offset.

    An end of central directory record is accepted only if its comment ends exactly at the end of the file.
    """
    end_size = _record_size(_END_RECORD)
    locator_size = _record_size(_ZIP64_LOCATOR)
    tail_size = min(file_size, locator_size + end_size + _MAX_COMMENT_BYTES)
    tail = read_range(file_size - tail_size, tail_size)
    pos = tail.rfind(
        _END_RECORD[0], 0, max(len(tail) - end_size + len(_END_RECORD[0]), 0)
    )
    while pos >= 0 and pos + end_size + _unpack_record(_END_RECORD, tail, pos)[
        -1
    ] != len(tail):
        pos = tail.rfind(_END_RECORD[0], 0, pos)
    if pos < 0:
        raise ArchiveError(
            "no end of central directory record; the file is cut short or not a ZIP file"
        )
    if pos >= locator_size and tail.startswith(_ZIP64_LOCATOR[0], pos - locator_size):
        (offset,) = _unpack_record(_ZIP64_LOCATOR, tail, pos - locator_size)
        return _unpack_record(
            _ZIP64_END_RECORD, read_range(offset, _record_size(_ZIP64_END_RECORD))
        )
    return _unpack_record(_END_RECORD, tail, pos)[:-1]


def _apply_zip64_extra(values: list[int], extra: bytes) -> list[int]:
    """Replace 32-bit overflow sentinels with values from the ZIP64 extra field, which stores only those values."""
    while _ZIP64_SENTINEL in values and len(extra) >= 4:
        header_id, length = struct.unpack_from("<HH", extra)
        if header_id == _ZIP64_EXTRA_FIELD:
            zip64_values = iter(
                struct.unpack_from(f"<{values.count(_ZIP64_SENTINEL)}Q", extra, 4)
            )
            return [
                next(zip64_values) if value == _ZIP64_SENTINEL else value
                for value in values
            ]
        extra = extra[4 + length :]
    return values


def _record_size(record_spec: tuple[bytes, str]) -> int:
    return struct.calcsize(record_spec[1])


def _unpack_record(
    record_spec: tuple[bytes, str], data: bytes, offset: int = 0
) -> tuple[int, ...]:
    signature, struct_format = record_spec
    if not data.startswith(signature, offset) or len(data) < offset + _record_size(
        record_spec
    ):
        raise ArchiveError(f"expected a ZIP record that begins with {signature!r}")
    return struct.unpack_from(struct_format, data, offset)[1:]
