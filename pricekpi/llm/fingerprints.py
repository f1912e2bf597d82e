"""Fingerprints of texts by locally consistent parsing.

A text is cut into phrases by deterministic coin tossing: where a phrase starts depends on a few
neighbouring characters alone. Each phrase gets a name from its content, and the names are parsed
again, level by level. Equal passages therefore have equal phrases inside, wherever they stand in
their texts. The fingerprint holds the smallest hashes among the names of all levels but the first,
and the likeness of two fingerprints estimates how many names the texts share.

Equal texts have equal fingerprints. Null texts count as empty; an empty text has an empty fingerprint,
which is like another empty one (1) and unlike all others (0).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from pricekpi.llm.blocks import text_blocks
from pricekpi.llm.words import mixed

ColumnOrName = Column | str

#: Levels of parsing, each with phrases two to four times as long as the last, and hashes kept.
LEVELS, KEPT = 4, 64
_BLOCK_BYTES = 300_000
_ONE = np.uint64(1)


def _tossed(names: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A label below 6 for each name; neighbours in one text have different labels."""
    labels = names
    for _ in range(4):
        left = np.concatenate([labels[:1], labels[:-1]])
        left[first] = ~labels[first]
        bit = np.bitwise_count(((labels ^ left) & (~(labels ^ left) + labels.dtype.type(1))) - labels.dtype.type(1))
        own = (labels >> bit.astype(labels.dtype)) & labels.dtype.type(1)
        labels = (2 * bit + own.astype(np.uint8)).astype(np.uint8)
    return labels


def _parsed(names: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The names of the phrases that a sequence of names falls into, and their texts."""
    # A run of one name becomes one name with the run's length, so that neighbours differ.
    new = np.append(True, (names[1:] != names[:-1]) | (text[1:] != text[:-1]))
    at = np.flatnonzero(new)
    length = np.diff(at, append=len(names)).astype(np.uint64)
    names, text = np.where(length > 1, mixed(names[at] + length * np.uint64(0x9E3779B97F4A7C15)), names[at]), text[at]
    begins = np.append(True, text[1:] != text[:-1])
    labels = _tossed(names, np.flatnonzero(begins)).astype(np.int8)
    before = np.concatenate([[-1], labels[:-1]])
    after = np.concatenate([labels[1:], [-1]])
    # A phrase starts at a label larger than its neighbours; never at the text's last name or its second.
    peak = (labels > before) & (labels > after)
    peak[1:] &= ~begins[:-1]
    peak &= ~np.append(begins[1:], True)
    start = np.flatnonzero(peak | begins)
    place = np.arange(len(names)) - np.repeat(start, np.diff(start, append=len(names)))
    return mixed(np.add.reduceat(mixed(names + place.astype(np.uint64)), start)), text[start]


def fingerprints(texts: list[str]) -> list[bytes]:
    """Each text's smallest name hashes in ascending order, as packed 32-bit integers."""
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    if not len(codes):
        return [b""] * len(texts)
    text = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    names, found = mixed(codes + _ONE), []
    for level in range(LEVELS):
        names, text = _parsed(names, text)
        if level:
            found.append((text, mixed(names + np.uint64(level)) >> np.uint64(32)))
    keys = np.unique(np.concatenate([t.astype(np.uint64) << np.uint64(32) | h for t, h in found]))
    bounds = np.searchsorted(keys, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(32)).tolist()
    hashes = keys.astype("<u4")
    return [hashes[a : min(b, a + KEPT)].tobytes() for a, b in zip(bounds, bounds[1:], strict=False)]


def likeness_of(a: bytes, b: bytes) -> float:
    """The share of the smallest hashes of both texts together that both have."""
    x, y = np.frombuffer(a, "<u4"), np.frombuffer(b, "<u4")
    if not len(x) or not len(y):
        return float(len(x) == len(y))
    smallest = np.union1d(x, y)[: max(len(x), len(y))]
    return float(np.isin(smallest, np.intersect1d(x, y)).mean())


def _fingerprints(texts: pa.Array) -> pa.Array:
    found: list[bytes] = []
    for start, end in text_blocks(texts, _BLOCK_BYTES):
        found += fingerprints([t or "" for t in texts.slice(start, end - start).to_pylist()])
    return pa.array(found, pa.binary())


def _likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    pairs = zip(a.to_pylist(), b.to_pylist(), strict=True)
    return pa.array([likeness_of(x or b"", y or b"") for x, y in pairs], pa.float64())


def _compared(texts: pa.Array, known: pa.Array) -> pa.Array:
    found = _fingerprints(texts)
    return pa.StructArray.from_arrays([found, _likeness(found, known)], ["fingerprint", "likeness"])


def fingerprint(text: ColumnOrName) -> Column:
    """The fingerprint of a text column."""
    return F.arrow_udf(_fingerprints, "binary")(text)


def likeness(a: ColumnOrName, b: ColumnOrName) -> Column:
    """The likeness of two fingerprint columns, from 0 to 1; null counts as the fingerprint of an empty text."""
    return F.arrow_udf(_likeness, "double")(a, b)


def compared(text: ColumnOrName, known: ColumnOrName) -> Column:
    """A text's fingerprint and its likeness to a known fingerprint, as a struct."""
    return F.arrow_udf(_compared, "fingerprint binary, likeness double")(text, known)
