"""Tables of sorted 64-bit hashes in files, cut into shards by the leading bits and memory-mapped by tasks."""

from __future__ import annotations

import re
import shutil
import tempfile
import uuid

import numpy as np
from pyarrow import fs as arrow_fs


def _file(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """``uri`` as Spark writes it, for any file system that Arrow knows."""
    uri = re.sub("^file:/*", "/", uri)
    return (arrow_fs.LocalFileSystem(), uri) if uri.startswith("/") else arrow_fs.FileSystem.from_uri(uri)


def save_array(uri: str, values: np.ndarray) -> None:
    """Write a file that appears whole or not at all; a retried task replaces it with the same content."""
    fs, path = _file(uri)
    fs.create_dir(path.rpartition("/")[0], recursive=True)
    part = f"{path}.{uuid.uuid4().hex}"
    with fs.open_output_stream(part) as out:
        out.write(np.ascontiguousarray(values).data.cast("B") if values.size else b"")
    fs.move(part, path)


def map_array(uri: str, dtype) -> np.ndarray:
    """The values of a file, mapped; none if it is missing, as the file of a shard without hashes is.

    A remote file is copied to a nameless local one, which ends with the mapping.
    """
    fs, path = _file(uri)
    if not fs.get_file_info(path).size:
        return np.empty(0, dtype)
    if isinstance(fs, arrow_fs.LocalFileSystem):
        return np.memmap(path, dtype, mode="r")
    with fs.open_input_stream(path) as source, tempfile.TemporaryFile() as copy:
        shutil.copyfileobj(source, copy)
        copy.flush()
        return np.memmap(copy, dtype, mode="r")


def summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, with the sums of their rows in ``values``."""
    if not len(keys):
        return keys, values
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[starts], np.add.reduceat(values[order], starts, axis=0, dtype=values.dtype)


def cuts(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Where each of ``2 ** bits`` shards begins in sorted ``hashes``, and the end."""
    return np.searchsorted(hashes >> np.uint64(64 - bits), np.arange(2**bits + 1, dtype=np.uint64))


class HashTable:
    """Shards ``folder/name-i`` of sorted hashes with their values in ``folder/value-i``."""

    def __init__(self, folder: str, name: str, bits: int, **values):
        self.bits = bits
        self.hashes = [map_array(f"{folder}/{name}-{i}", np.uint64) for i in range(2**bits)]
        self.values = [[map_array(f"{folder}/{value}-{i}", dtype) for i in range(2**bits)] for value, dtype in values.items()]
        self.dtypes = list(values.values())
        self.starts = np.cumsum([0, *map(len, self.hashes)])

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, ...]:
        """For each of the sorted ``hashes`` its position in the whole table, -1 if absent, and its values, else 0."""
        at, out = np.full(len(hashes), -1, dtype=np.int64), [np.zeros(len(hashes), dtype) for dtype in self.dtypes]
        edges = cuts(hashes, self.bits)
        for i, (low, high) in enumerate(zip(edges, edges[1:])):
            own, asked = self.hashes[i], hashes[low:high]
            if len(own) and len(asked):
                place = np.minimum(np.searchsorted(own, asked), len(own) - 1)
                hit = np.flatnonzero(own[place] == asked)
                at[low + hit] = self.starts[i] + place[hit]
                for values, column in zip(self.values, out):
                    column[low + hit] = values[i][place[hit]]
        return at, *out
