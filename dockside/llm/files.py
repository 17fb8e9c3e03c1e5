"""Files that tasks write and read themselves, on a shared mount, HDFS or an object store.

Paths are as :attr:`dockside.sources.folder.Folder.address` gives them.
"""

import uuid

import pyarrow as pa
from pyarrow import fs


def is_local_file(path: str) -> bool:
    """Whether the operating system sees the file, so that it can be memory-mapped."""
    return path.startswith(("/", "file:"))


def publish(path: str, content: bytes | pa.Buffer) -> None:
    """Make a file appear whole or not at all. A retried task may publish the same content again."""
    files, place = _resolve_filesystem(path)
    folder = place.rpartition("/")[0]
    draft = f"{folder}/.{uuid.uuid4().hex}"
    files.create_dir(folder)
    with files.open_output_stream(draft, compression=None) as stream:
        stream.write(content)
    files.move(draft, place)


def open_stream(path: str) -> pa.NativeFile:
    """The raw bytes of a file, to be read from start to end."""
    files, place = _resolve_filesystem(path)
    return files.open_input_stream(place, compression=None)


def read_buffer(path: str) -> pa.Buffer:
    """The content of a file: memory-mapped if it is mounted, and fetched otherwise."""
    with (
        pa.memory_map(_resolve_filesystem(path)[1])
        if is_local_file(path)
        else open_stream(path)
    ) as source:
        return (
            source.read_buffer() if is_local_file(path) else pa.py_buffer(source.read())
        )


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if is_local_file(path):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)
