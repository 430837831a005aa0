"""File writes and byte-range reads from Spark tasks, on any shared file system that Arrow supports."""

import uuid
import zlib
from contextlib import AbstractContextManager

from pyarrow import fs

_GZIP_WBITS = 31


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style URI to an Arrow file system and path."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + path.lstrip("/")
    return fs.FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else uri)


class GzipMemberWriter(AbstractContextManager):
    """Appends gzip members to new files in a folder, rolling over once a file reaches ``file_bytes``.

    File names are random, so task attempts never collide. A failed attempt leaves orphaned files.
    """

    def __init__(
        self, folder: str, suffix: str, file_bytes: int, compression_level: int
    ):
        self._files, self._folder = _resolve_filesystem(folder)
        self._suffix = suffix
        self._file_bytes = file_bytes
        self._level = compression_level
        self._name = self._stream = None

    def write(self, content: bytes) -> tuple[str, int, int]:
        """Write ``content`` as a standalone gzip member and return its file name, offset and compressed length."""
        if self._stream is None or self._stream.tell() >= self._file_bytes:
            self.__exit__()
            self._files.create_dir(self._folder)
            self._name = uuid.uuid4().hex + self._suffix
            self._stream = self._files.open_output_stream(
                f"{self._folder}/{self._name}", None, 2**20
            )
        offset = self._stream.tell()
        return (
            self._name,
            offset,
            self._stream.write(zlib.compress(content, self._level, _GZIP_WBITS)),
        )

    def __exit__(self, *_) -> None:
        if self._stream is not None:
            self._stream.close()


class GzipMemberReader(AbstractContextManager):
    """Reads individual gzip members from the files in a folder, keeping the most recently used file open."""

    def __init__(self, folder: str):
        self._files, self._folder = _resolve_filesystem(folder)
        self._name = self._file = None

    def read(self, file_name: str, offset: int, length: int) -> bytes:
        """Read and decompress the member at this byte range. A corrupt member fails checksum validation."""
        if file_name != self._name:
            self.__exit__()
            self._name, self._file = file_name, self._files.open_input_file(
                f"{self._folder}/{file_name}"
            )
        return zlib.decompress(self._file.read_at(length, offset), _GZIP_WBITS)

    def __exit__(self, *_) -> None:
        if self._file is not None:
            self._file.close()
