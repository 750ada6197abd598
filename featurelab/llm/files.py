"""Files that tasks write to and read from a folder all executors share.

Paths are plain or URIs of any file system pyarrow knows (local, HDFS, S3, GCS). A file
is written under a temporary name and renamed when complete, so a repeated or
speculative task leaves one whole file.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
from pyarrow import fs as pafs


def opened(uri: str) -> tuple[pafs.FileSystem, str]:
    """File system and path of a plain path or URI."""
    if "://" in uri or uri.startswith("file:"):
        return pafs.FileSystem.from_uri("file://" + uri[5:] if uri.startswith("file:/") and not uri.startswith("file://") else uri)
    return pafs.LocalFileSystem(), uri


@contextmanager
def new_file(uri: str) -> Iterator:
    """Writable stream that becomes ``uri`` when the block ends without an error."""
    fs, path = opened(uri)
    fs.create_dir(path.rpartition("/")[0], recursive=True)
    part = f"{path}.{uuid.uuid4().hex}.part"
    with fs.open_output_stream(part) as out:
        yield out
    fs.move(part, path)


def mapped(uri: str, dtype: str) -> np.ndarray:
    """The numbers of a flat file: memory-mapped where the folder is mounted, else read."""
    fs, path = opened(uri)
    if fs.get_file_info(path).size == 0:
        return np.empty(0, dtype)
    if isinstance(fs, pafs.LocalFileSystem):
        return np.memmap(path, dtype, mode="r")
    with fs.open_input_file(path) as f:
        return np.frombuffer(f.read(), dtype)
