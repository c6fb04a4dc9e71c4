"""Direct file I/O from tasks, on any filesystem that Arrow supports (HDFS, S3, GCS, mounted directories).

Each task attempt writes to a unique file name and returns that name as a row. Only the rows of the attempt
that Spark commits are stored, so files left by failed or discarded speculative attempts are never read.
"""

import posixpath
import uuid
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs


def generate_unique_name(prefix: str, suffix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex}{suffix}"


def as_uri(path: str) -> str:
    """Convert a fully qualified Hadoop path to a URI by percent-encoding spaces and other special characters."""
    return quote(path, safe=":/@")


def create(directory: str, name: str) -> pa.NativeFile:
    """Open a new file for writing. `directory` must include a URI scheme."""
    filesystem, path = _resolve_filesystem(directory)
    filesystem.create_dir(path)
    return filesystem.open_output_stream(posixpath.join(path, name), compression=None)


def open_seekable(directory: str, name: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(directory)
    return filesystem.open_input_file(posixpath.join(path, name))


def _resolve_filesystem(directory: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(as_uri(directory.replace("s3a://", "s3://", 1)))
