"""Files that tasks write to and read from the shared work folder.

Paths are URIs as Spark takes them (``file:``, ``hdfs:``, ``s3:`` and so on) or
plain paths.  A file gets its name only once it is complete, and a repeated task
writes the same name again, so a lost executor leaves nothing half written.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyarrow import fs


def resolve(uri: str):
    """The file system of a URI, and the path inside it."""
    return fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("/") else uri.replace("file:", "", 1))


@contextmanager
def written(uri: str):
    """An output stream whose content appears under ``uri`` when the block ends well."""
    system, path = resolve(uri)
    system.create_dir(os.path.dirname(path), recursive=True)
    draft = f"{os.path.dirname(path)}/.{os.path.basename(path)}.{uuid.uuid4().hex}"
    with system.open_output_stream(draft, compression=None) as out:
        yield out
    system.move(draft, path)


def save_array(uri: str, values: np.ndarray) -> None:
    with written(uri) as out:
        out.write(np.ascontiguousarray(values).data.cast("B") if values.size else b"")


def map_array(uri: str, kind) -> np.ndarray:
    """A saved array, memory-mapped; an empty one where no file was written.

    On a file system that is mounted, all workers of a machine share the file's pages.
    From any other store the worker maps a private copy that vanishes with it.
    A mapped array keeps no file open, so a worker can hold any number of them.
    """
    system, path = resolve(uri)
    size = system.get_file_info(path).size
    if not size:
        return np.zeros(0, kind)
    if isinstance(system, fs.LocalFileSystem):
        return _mapped(path, kind)
    with tempfile.NamedTemporaryFile() as copy, system.open_input_stream(path, compression=None) as source:
        while block := source.read(1 << 24):
            copy.write(block)
        copy.flush()
        return _mapped(copy.name, kind)


def _mapped(path: str, kind) -> np.ndarray:
    with pa.memory_map(path) as file:
        return np.frombuffer(file.read_buffer(), kind)


def save_counts(uri: str, rows: np.ndarray, widths: tuple) -> None:
    """Save rows of counts, most of them small, with ``widths`` bits for each column.

    A row that does not fit has all bits set and stands in full in a list of its own.
    """
    limits = (1 << np.array(widths)) - 1
    full = (1 << sum(widths)) - 1
    codes = (np.minimum(rows, limits) << np.cumsum([0, *widths[:-1]])).sum(1)
    codes[(rows > limits).any(1)] = full
    large = np.flatnonzero(codes == full)
    parts = np.array([len(large)]), large, rows[large].ravel()
    save_array(uri, np.concatenate([np.ascontiguousarray(a, np.int64).view(np.uint8) for a in parts]
                                   + [codes.astype(np.min_scalar_type(full)).view(np.uint8)]))


class Counts:
    """Saved rows of counts, memory-mapped."""

    def __init__(self, uri: str, widths: tuple):
        data = map_array(uri, np.uint8)
        n = int(data[:8].view(np.int64)[0]) if len(data) else 0
        self.widths, self.full = np.array(widths), (1 << sum(widths)) - 1
        ends = 8 + 8 * n, 8 + 8 * n * (1 + len(widths))
        self.large = data[8:ends[0]].view(np.int64)
        self.rows = data[ends[0]:ends[1]].view(np.int64).reshape(-1, len(widths))
        self.codes = data[ends[1]:].view(np.min_scalar_type(self.full))

    def __getitem__(self, places: np.ndarray) -> np.ndarray:
        codes = self.codes[places].astype(np.int64)
        rows = (codes[:, None] >> (np.cumsum(self.widths) - self.widths)) & ((1 << self.widths) - 1)
        large = np.flatnonzero(codes == self.full)
        if len(large):
            rows[large] = self.rows[np.searchsorted(self.large, places[large])]
        return rows
