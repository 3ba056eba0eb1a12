"""Write and memory-map binary files from tasks, in a shared directory on any filesystem PyArrow supports."""

import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to a filesystem and path. Hadoop omits percent-encoding and uses ``s3a`` for S3."""
    scheme, _, rest = location.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


@contextmanager
def created(location: str) -> Iterator[pa.NativeFile]:
    """Open a stream that writes a file atomically, so failed or duplicate task attempts are safe."""
    filesystem, path = _resolve_filesystem(location)
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    filesystem.move(temp_path, path)


def memory_map_file(location: str) -> pa.Buffer:
    """Memory-map a file. A remote file is mapped from an unlinked local copy that is freed with the mapping."""
    filesystem, path = _resolve_filesystem(location)
    if isinstance(filesystem, fs.LocalFileSystem):
        return pa.memory_map(path).read_buffer()
    with filesystem.open_input_stream(
        path, compression=None
    ) as source, tempfile.NamedTemporaryFile() as local_copy:
        shutil.copyfileobj(source, local_copy)
        local_copy.flush()
        return pa.memory_map(local_copy.name).read_buffer()
