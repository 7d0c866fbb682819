"""Files that tasks write to and read from the cluster's shared folder."""

from __future__ import annotations

import posixpath

from pyarrow import fs
from pyspark.sql import DataFrame


def open_new(uri: str) -> fs.NativeFile:
    """Open a new file for writing, on whatever store the address names."""
    store, path = fs.FileSystem.from_uri(uri)
    store.create_dir(posixpath.dirname(path), recursive=True)
    return store.open_output_stream(path, compression=None)


def open_existing(uri: str) -> fs.NativeFile:
    """Open a file for reading at any position."""
    store, path = fs.FileSystem.from_uri(uri)
    return store.open_input_file(path)


def one_task_each(files: DataFrame) -> int:
    """How many tasks read a list of files: one per file, up to ten thousand.

    A list is a small table, which adaptive execution would hand to one task.
    """
    return min(max(files.count(), 1), 10_000)
