"""Direct file system access from tasks, for files too large to pass through Spark as a single value."""

from __future__ import annotations

from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem


def path_to_uri(path: str) -> str:
    """Convert a fully qualified, unescaped path, as listed by Spark, to a percent-encoded URI."""
    return quote(path, safe="/:@")


def resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a URI to a file system and path. Arrow uses Hadoop's schemes, but only ``s3://`` for S3."""
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def open_stream(uri: str) -> pa.NativeFile:
    """Open a file as a raw byte stream, without decompression."""
    file_system, path = resolve_file_system(uri)
    return file_system.open_input_stream(path, compression=None)


def can_open(uri: str) -> bool:
    """Return whether Arrow has a connector for the file and permission to read it."""
    try:
        open_stream(uri).close()
    except (pa.ArrowException, OSError):
        return False
    return True
