"""Binary files that tasks write and read themselves, on a file system that all of them share."""

import os
import re
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

from tallymill.storage import make_unique_name

# Reading over a gap of this size is cheaper than another request.
_MAX_GAP_BYTES = 4_096


def _locate(uri: str) -> tuple[FileSystem, str]:
    """Arrow's file system and path for a local path, or for a URI as Hadoop spells it."""
    if not re.match(r"\w+:/", uri):
        return FileSystem.from_uri(os.path.abspath(uri))
    return FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", uri), safe="/:@"))


@contextmanager
def created(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file that appears under its name only when it is whole.

    A task that is lost leaves at most a hidden draft, and its next attempt writes the file anew.
    """
    file_system, path = _locate(uri)
    folder = path.rpartition("/")[0]
    draft = f"{folder}/{make_unique_name('.draft')}"
    file_system.create_dir(folder)
    with file_system.open_output_stream(draft) as stream:
        yield stream
    file_system.move(draft, path)


def read_file_bytes(uri: str) -> bytes:
    """The content of a small file."""
    file_system, path = _locate(uri)
    with file_system.open_input_file(path) as stream:
        return stream.read()


def read_ranges(
    uri: str, dtype: np.dtype, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """The values in ascending ranges of a file of fixed-size values, end to end."""
    file_system, path = _locate(uri)
    starts, ends = starts * dtype.itemsize, (starts + lengths) * dtype.itemsize
    breaks = 1 + np.flatnonzero(starts[1:] - ends[:-1] > _MAX_GAP_BYTES)
    parts = []
    with file_system.open_input_file(path) as stream:
        for near in filter(len, np.split(np.column_stack([starts, ends]), breaks)):
            first = int(near.min())
            content = stream.read_at(int(near.max()) - first, first)
            parts += [content[start:end] for start, end in (near - first).tolist()]
    return np.frombuffer(b"".join(parts), dtype)
