"""Cuts Arrow batches into blocks of bounded text size, so that a task's memory does not follow its input."""

from __future__ import annotations

import contextlib
import ctypes
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def text_blocks(column: pa.Array, size: int) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts hold about `size` bytes; a longer text stands alone or ends its range."""
    lengths = np.asarray(pc.binary_length(column).fill_null(0)).astype(np.int64)
    block = np.cumsum(lengths) // size
    cuts = (np.flatnonzero(block[1:] != block[:-1]) + 1).tolist()
    if len(column):
        yield from zip([0, *cuts], [*cuts, len(column)], strict=True)


def sorted_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each value of `key`, from batches that are sorted by it."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]) if rest is not None else table
        keys = table.column(key).to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist()]
        for start, end in zip(cuts, cuts[1:], strict=False):
            yield table.slice(start, end - start)
        rest = table.slice(cuts[-1]) if len(keys) else None
    if rest is not None and len(rest):
        yield rest


def release_memory() -> None:
    """Gives freed memory back to the system.

    Spark keeps Python workers for later tasks. What they have freed but still hold would add to the
    memory of every stage after them.
    """
    pa.default_memory_pool().release_unused()
    with contextlib.suppress(AttributeError, OSError):  # the C library may not have this function
        ctypes.CDLL(None).malloc_trim(0)
