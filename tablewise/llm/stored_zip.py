"""Where the members of a ZIP package lie, so parts of them can be read.

Only the directory at the end of the package is read, in its plain or ZIP64
form, and the short header before each member that is asked for.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

import pyarrow as pa

_END, _END64_LOCATOR, _END64, _ENTRY, _LOCAL = b"PK\5\6", b"PK\6\7", b"PK\6\6", b"PK\1\2", b"PK\3\4"
_LONGEST_END = 22 + 65535
_IN_ZIP64 = 0xFFFFFFFF


@dataclass(frozen=True)
class Member:
    name: str
    stored: bool
    size: int
    header: int


def read_range(file: pa.NativeFile, start: int, length: int) -> bytes:
    file.seek(start)
    found = file.read(length)
    if len(found) != length:
        raise ValueError(f"package ends within bytes {start} to {start + length}")
    return found


def _directory(file: pa.NativeFile) -> bytes:
    size = file.size()
    tail_start = max(0, size - _LONGEST_END)
    tail = read_range(file, tail_start, size - tail_start)
    end = tail.rfind(_END)
    if end < 0:
        raise ValueError("not a ZIP package: no end of directory")
    length, start = struct.unpack_from("<II", tail, end + 12)
    locator = tail_start + end - 20
    if locator >= 0:
        mark, _, end64, _ = struct.unpack("<4sIQI", read_range(file, locator, 20))
        if mark == _END64_LOCATOR:
            record = read_range(file, end64, 56)
            if record[:4] != _END64:
                raise ValueError("damaged ZIP64 end of directory")
            length, start = struct.unpack_from("<QQ", record, 40)
    return read_range(file, start, length)


def members(file: pa.NativeFile) -> dict[str, Member]:
    """All members by name."""
    directory, at, found = _directory(file), 0, {}
    while at < len(directory):
        if directory[at:at + 4] != _ENTRY:
            raise ValueError("damaged ZIP directory")
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, size, name_length, extra_length, comment_length = struct.unpack_from("<IIHHH", directory, at + 20)
        header, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + name_length].decode("utf-8")
        extra = directory[at + 46 + name_length:at + 46 + name_length + extra_length]
        if _IN_ZIP64 in (packed, size, header):
            size, packed, header = _large(extra, size, packed, header)
        found[name] = Member(name, method == 0, size, header)
        at += 46 + name_length + extra_length + comment_length
    return found


def _large(extra: bytes, *values: int) -> list[int]:
    """Replace values that did not fit by those of the ZIP64 field, which
    holds only these, in this order."""
    at = 0
    while at + 4 <= len(extra):
        kind, length = struct.unpack_from("<HH", extra, at)
        if kind == 1:
            wide = iter(struct.unpack_from(f"<{length // 8}Q", extra, at + 4))
            return [next(wide) if value == _IN_ZIP64 else value for value in values]
        at += 4 + length
    raise ValueError("a ZIP64 size is missing")


def data_start(file: pa.NativeFile, member: Member) -> int:
    """First byte of a stored member's content."""
    if not member.stored:
        raise ValueError(f"{member.name} is compressed by the package; only stored members can be read in parts")
    header = read_range(file, member.header, 30)
    if header[:4] != _LOCAL:
        raise ValueError(f"damaged header of {member.name}")
    name_length, extra_length = struct.unpack_from("<HH", header, 26)
    return member.header + 30 + name_length + extra_length
