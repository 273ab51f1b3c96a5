"""Read and write binary files on shared storage from Spark tasks.

Each task attempt writes to a unique file name and returns that name as a row. Only files listed in the
resulting manifest, which Spark commits, are considered valid, so task failures and retries are safe.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext


@contextmanager
def new_file(folder_uri: str, suffix: str) -> Iterator[tuple[str, pa.NativeFile]]:
    """Create a file and yield its URI and output stream. The file is deleted if the `with` block raises."""
    uri = (
        f"{folder_uri}/{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}{suffix}"
    )
    fs, path = FileSystem.from_uri(uri)
    stream = fs.open_output_stream(path, compression=None, buffer_size=2**20)
    try:
        with stream:
            yield uri, stream
    except BaseException:
        fs.delete_file(path)
        raise


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, path = FileSystem.from_uri(uri)
    return fs.open_input_file(path)
