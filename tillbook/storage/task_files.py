"""File access from inside tasks, through Arrow's file systems."""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress

import pyarrow as pa
from pyarrow import fs

CHUNK_BYTES = 4 * 1024 * 1024

# Hadoop's names for schemes that Arrow knows under another.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_QUALIFIED_PATH = re.compile(r"([^:/]+):(?://([^/]*))?(/.*)")


class TaskFileSystem:
    """Reads and writes files by their qualified paths, with one connection per file system."""

    def __init__(self) -> None:
        self._roots: dict[tuple[str, str], tuple[fs.FileSystem, str]] = {}
        self._folders: set[str] = set()

    def create(self, path: str) -> pa.NativeFile:
        """Open a new file for writing, in a folder that need not exist yet."""
        file_system, location = self._locate(path)
        if (folder := posixpath.dirname(path)) not in self._folders:
            file_system.create_dir(posixpath.dirname(location))
            self._folders.add(folder)
        return file_system.open_output_stream(location, compression=None)

    @contextmanager
    def publish(self, path: str) -> Iterator[pa.NativeFile]:
        """Write a hidden draft that takes the place of ``path`` only once it is complete."""
        draft = f"{posixpath.dirname(path)}/.draft-{uuid.uuid4().hex}"
        file_system, draft_location = self._locate(draft)
        try:
            with self.create(draft) as stream:
                yield stream
            file_system.move(draft_location, self._locate(path)[1])
        except BaseException:
            with suppress(OSError):
                file_system.delete_file(draft_location)
            raise

    def open(self, path: str) -> pa.NativeFile:
        """Open a file for reading at any offset."""
        file_system, location = self._locate(path)
        return file_system.open_input_file(location)

    def _locate(self, path: str) -> tuple[fs.FileSystem, str]:
        scheme, authority, location = _QUALIFIED_PATH.fullmatch(path).groups("")
        if (scheme, authority) not in self._roots:
            root = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
            self._roots[scheme, authority] = fs.FileSystem.from_uri(root)
        file_system, prefix = self._roots[scheme, authority]
        return file_system, prefix.rstrip("/") + location


def read_chunks(file: pa.NativeFile, offset: int, n_bytes: int) -> Iterator[bytes]:
    """A byte range of an open file, a few megabytes at a time."""
    end = offset + n_bytes
    while offset < end:
        chunk = file.read_at(min(CHUNK_BYTES, end - offset), offset)
        if not chunk:
            raise OSError(f"the file ends {end - offset} bytes early")
        offset += len(chunk)
        yield chunk
