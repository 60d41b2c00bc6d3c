"""Files on shared storage, chosen by their address.

Tasks that write formats Spark has no writer for open their files here. An
address without a scheme, or with ``file:``, is a mounted folder; other
schemes need a filesystem that PyArrow knows (``hdfs``, ``s3``, ``gs``, ``abfss``).
An unknown scheme raises instead of writing to the machine's own disk.
"""

from __future__ import annotations

import re
from typing import IO

from pyarrow import fs


def locate(address: str) -> tuple[fs.FileSystem, str]:
    """The filesystem of an address, and the path in it."""
    local = re.fullmatch(r"(?:file:(?://(?:localhost)?(?=/))?)?(/.*)", address)
    if local:
        return fs.LocalFileSystem(), re.sub("^/+", "/", local[1])
    if not re.match(r"[a-z][a-z0-9+.-]*://", address):
        raise ValueError(f"not an absolute path or address: {address}")
    return fs.FileSystem.from_uri(address)


def create(address: str) -> IO[bytes]:
    """Open a new file for writing, with the folders above it."""
    system, path = locate(address)
    system.create_dir(path.rsplit("/", 1)[0], recursive=True)
    return system.open_output_stream(path, compression=None)


def read_range(address: str, offset: int, size: int) -> bytes:
    """``size`` bytes of a file from ``offset`` on."""
    system, path = locate(address)
    with system.open_input_file(path) as file:
        return file.read_at(size, offset)
