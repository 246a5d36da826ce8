"""Range reads from ZIP packages: directory, ZIP64 directory and stored members."""

from __future__ import annotations

import struct
from dataclasses import dataclass
from typing import BinaryIO

FULL, FULL_SHORT = 0xFFFFFFFF, 0xFFFF


@dataclass(frozen=True)
class Member:
    name: str
    method: int
    size: int
    header: int


def _read(file: BinaryIO, start: int, size: int) -> bytes:
    file.seek(start)
    return file.read(size)


def _directory(file: BinaryIO, length: int) -> tuple[int, int]:
    """Start and size of the central directory."""
    tail_start = max(0, length - 22 - FULL_SHORT)
    tail = _read(file, tail_start, length - tail_start)
    at = tail.rfind(b"PK\x05\x06")
    if at < 0:
        raise ValueError("not a ZIP package: it has no end of central directory")
    count, size, start = struct.unpack_from("<10xHII", tail, at)
    if FULL in (size, start) or count == FULL_SHORT:
        locator = _read(file, tail_start + at - 20, 20)
        if locator[:4] != b"PK\x06\x07":
            raise ValueError("the ZIP64 locator is missing")
        record = _read(file, struct.unpack_from("<8xQ", locator)[0], 56)
        size, start = struct.unpack_from("<40xQQ", record)
    return start, size


def members(file: BinaryIO, length: int) -> dict[str, Member]:
    """The package's members by name, from its central directory alone."""
    start, size = _directory(file, length)
    data, at, found = _read(file, start, size), 0, {}
    while at < len(data):
        method, packed, plain, n_name, n_extra, n_comment, header = struct.unpack_from("<10xH8xIIHHH8xI", data, at)
        name = data[at + 46 : at + 46 + n_name].decode()
        extra = data[at + 46 + n_name : at + 46 + n_name + n_extra]
        while extra:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                plain, packed, header = (next(wide) if x == FULL else x for x in (plain, packed, header))
            extra = extra[4 + n :]
        found[name] = Member(name, method, packed, header)
        at += 46 + n_name + n_extra + n_comment
    return found


def data_start(file: BinaryIO, member: Member) -> int:
    """Where a stored member's bytes begin in the package."""
    if member.method:
        raise ValueError(f"{member.name} is compressed; only stored members can be read in ranges")
    n_name, n_extra = struct.unpack_from("<26xHH", _read(file, member.header, 30))
    return member.header + 30 + n_name + n_extra
