"""Short codes for integer vectors: each of its parts is named by the nearest entry of a codebook.

Codebooks are learned by rounds of assignment and averaging over all vectors, in exact integers. Most
parts keep their entry from round to round, and bounds show which ones do. Stored with each vector are,
for each part, the nearest entries with a lower bound on the distance to each, in ascending order, and
one outer bound on the distance to all others. When entries have moved, bounds shrink by as much. A part
keeps its entry if it is nearer than the first bound; otherwise only the entries whose bounds are within
reach are measured, and all of them only if the outer bound is. Whatever the bounds leave open is decided
by integer distances, and ties by the lower index. How many entries are stored follows what the last
round needed.

Vectors are cut into equal parts; shorter ones end in zeros. Rows with a null id, a null vector or a null
in their vector are left out. Repeated rows count each time. With fewer vectors than entries there are as
many entries as vectors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricekpi.llm.tables import stored

#: Entries stored with each part after the first round; at least LEAST_NEAR later.
FIRST_NEAR, LEAST_NEAR = 8, 3
#: Share of the parts for which the stored entries are to suffice in the next round.
SUFFICIENT = 0.9
#: Vectors compared at a time.
_ROWS = 4096


def _distances(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of the rows of `x` to all entries, or each to its own if `entries` has three axes."""
    delta = x[:, None, :] - entries
    return np.einsum("nkd,nkd->nk", delta, delta)


def _rounded_down(bounds: np.ndarray) -> np.ndarray:
    return np.nextafter(bounds.astype(np.float32), np.float32(-np.inf))


class Nearest:
    """Of the same part of many vectors: the `near` entries, the assigned one first, and their bounds.

    `low[:, j]` is at most the distance to `near[:, j + 1]` and to all entries after it; the last column
    bounds the distance to all entries that are not in `near`.
    """

    def __init__(self, near: np.ndarray, low: np.ndarray):
        self.near, self.low = near, low

    @classmethod
    def measured(cls, x: np.ndarray, book: np.ndarray, b: int) -> Nearest:
        squares = _distances(x, book)
        order = np.argsort(squares, axis=1, kind="stable")
        ordered = np.sqrt(np.take_along_axis(squares, order, 1))
        beyond = np.full((len(x), 1), np.inf)  # there is nothing beyond all entries
        b = min(b, len(book))
        return cls(order[:, :b].astype(np.uint8), _rounded_down(np.hstack([ordered, beyond])[:, 1 : b + 1]))

    def resized(self, b: int) -> Nearest:
        """The same with `b` entries; added ones repeat the assigned entry."""
        more = b - self.near.shape[1]
        if more <= 0:
            return Nearest(self.near[:, :b], self.low[:, :b])
        return Nearest(
            np.hstack([self.near, np.repeat(self.near[:, :1], more, 1)]),
            np.hstack([self.low, np.repeat(self.low[:, -1:], more, 1)]),
        )

    def after_move(self, x: np.ndarray, book: np.ndarray, moved: np.ndarray) -> np.ndarray:
        """Assigns anew to entries that have moved; returns how many stored entries each vector would have needed."""
        near, b = self.near, self.near.shape[1]
        low = self.low.astype(np.float64) - np.hstack([moved[near[:, 1:]], np.full((len(x), 1), moved.max())])
        low = np.minimum.accumulate(low[:, ::-1], axis=1)[:, ::-1]
        own = _distances(x, book[near[:, :1]])[:, 0]
        reach = np.sqrt(own) * (1 + 1e-6) + 1e-6
        needed = 1 + (low <= reach[:, None]).sum(axis=1)
        self.low = _rounded_down(low)

        some = np.flatnonzero((needed > 1) & (needed <= b))
        if len(some):
            squares = _distances(x[some], book[near[some]]).astype(np.float64)
            unmeasured = np.arange(b) >= needed[some, None]
            values = np.where(unmeasured, np.hstack([squares[:, :1], low[some, :-1] ** 2]), squares)
            order = np.lexsort((near[some], values), axis=1)
            self.near[some] = np.take_along_axis(near[some], order, 1)
            bounds = np.hstack([np.sqrt(np.take_along_axis(values, order, 1))[:, 1:], low[some, -1:]])
            self.low[some] = _rounded_down(np.minimum.accumulate(bounds[:, ::-1], axis=1)[:, ::-1])
        every = np.flatnonzero(needed > b)
        if len(every):
            fresh = Nearest.measured(x[every], book, b).resized(b)
            self.near[every], self.low[every] = fresh.near, fresh.low
        return needed


def _rows_of(vectors: pa.Array, width: int) -> np.ndarray:
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    return out


def _kept_state(batch: pa.RecordBatch, parts: int) -> list[Nearest]:
    """The stored entries of all parts; vectors from different tasks may have different numbers of them."""
    near, low = batch.column("near").to_pylist(), batch.column("low").to_pylist()
    sizes = np.array([len(n) // parts for n in near])
    b = int(sizes.max())
    out = [Nearest(np.empty((len(batch), b), np.uint8), np.empty((len(batch), b), np.float32)) for _ in range(parts)]
    for size in np.unique(sizes).tolist():
        at = np.flatnonzero(sizes == size)
        n = np.frombuffer(b"".join(near[i] for i in at), np.uint8).reshape(len(at), parts, size)
        w = np.frombuffer(b"".join(low[i] for i in at), np.float32).reshape(len(at), parts, size)
        for p in range(parts):
            part = Nearest(n[:, p], w[:, p]).resized(b)
            out[p].near[at], out[p].low[at] = part.near, part.low
    return out


def _assigned(rows: DataFrame, book: np.ndarray, moved: np.ndarray | None) -> DataFrame:
    """The rows with their nearest entries `near`, bounds `low` and the squared distance `error` over all parts."""
    parts, entries, width = book.shape
    given = [f for f in rows.schema.fields if f.name not in ("near", "low", "error")]

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), _ROWS):
                batch = whole.slice(at, _ROWS)
                x = _rows_of(batch.column("vector"), parts * width).reshape(len(batch), parts, width)
                if moved is None:
                    state = [Nearest.measured(x[:, p], book[p], FIRST_NEAR) for p in range(parts)]
                else:
                    state = _kept_state(batch, parts)
                    needed = [s.after_move(x[:, p], book[p], moved[p]) for p, s in enumerate(state)]
                    b = min(entries, max(LEAST_NEAR, int(np.quantile(needed, SUFFICIENT)) + 1))
                    state = [s.resized(b) for s in state]
                error = sum(_distances(x[:, p], book[p][s.near[:, :1]])[:, 0] for p, s in enumerate(state))
                near, low = (np.stack([getattr(s, c) for s in state], axis=1) for c in ("near", "low"))
                columns = [batch.column(f.name) for f in given]
                columns += [pa.array([r.tobytes() for r in c], pa.binary()) for c in (near, low)] + [pa.array(error)]
                yield pa.RecordBatch.from_arrays(columns, [f.name for f in given] + ["near", "low", "error"])

    kinds = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in given] + ["near binary, low binary, error long"])
    return rows.mapInArrow(assign, kinds)


def _averages(assigned: DataFrame, book: np.ndarray) -> np.ndarray:
    """The codebooks with each entry replaced by the average of its parts, rounded down; unused entries stay."""
    parts, entries, width = book.shape

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros((parts * entries, width), np.int64), np.zeros(parts * entries, np.int64)
        for batch in batches:
            x = _rows_of(batch.column("vector"), parts * width).reshape(-1, width)
            entry = np.frombuffer(b"".join(batch.column("entries").to_pylist()), np.uint8).astype(np.int64)
            cell = entry + np.tile(np.arange(parts) * entries, len(batch))
            np.add.at(total, cell, x)
            count += np.bincount(cell, minlength=len(count))
        used = np.flatnonzero(count)
        columns = [np.repeat(used, width), np.tile(np.arange(width), len(used)), np.repeat(count[used], width), total[used].ravel()]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["cell", "at", "n", "total"])

    # The assigned entry is the first that is stored for each part.
    size = F.octet_length("near") / parts
    chosen = F.transform(F.sequence(F.lit(0), F.lit(parts - 1)), lambda p: F.substring("near", (p * size + 1).cast("int"), F.lit(1)))
    sums = assigned.select("vector", F.aggregate(chosen, F.lit(b""), lambda a, x: F.concat(a, x)).alias("entries"))
    sums = sums.mapInArrow(add, "cell long, at long, n long, total long")
    out = book.reshape(-1, width).copy()
    for r in sums.groupBy("cell", "at").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect():
        out[r.cell, r.at] = r.total // r.n
    return out.reshape(book.shape)


def compressed(
    rows: DataFrame, id_col: str, vector_col: str, keep: tuple[str, ...] = (), parts: int = 16, entries: int = 64, rounds: int = 2
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks as an array of parts, entries and components.

    Columns: id, the columns in `keep` as a struct `row`, `code` with one byte for each part, and `error`, the
    squared distance between the vector and what its code stands for. A part's codebook starts as that part of
    the vectors with the smallest ids. There are at most 256 entries.
    """
    whole = F.col(id_col).isNotNull() & F.forall(vector_col, lambda x: x.isNotNull())
    given = rows.where(whole).select(
        F.col(id_col).cast("long").alias("id"),
        F.struct(*keep, F.lit(None).cast("int").alias("_")).alias("row"),
        F.col(vector_col).cast("array<bigint>").alias("vector"),
    )
    longest = given.agg(F.max(F.size("vector"))).first()[0] or 0
    width = max(1, -(-longest // parts))
    first = [r.vector for r in given.select("id", "vector").orderBy("id", "vector").limit(entries).collect()]
    start = np.zeros((max(1, len(first)), parts * width), np.int64)
    for k, vector in enumerate(first):
        start[k, : len(vector)] = vector
    book, moved = start.reshape(-1, parts, width).transpose(1, 0, 2), None
    for _ in range(rounds):
        given = stored(_assigned(given, book, moved), "vector-entries")
        new = _averages(given, book)
        moved = np.sqrt(((new - book) ** 2).sum(axis=2)) * (1 + 1e-9)
        book = new
    final = stored(_assigned(given, book, moved), "vector-entries")
    size = F.octet_length("near") / parts
    code = F.transform(F.sequence(F.lit(0), F.lit(parts - 1)), lambda p: F.hex(F.substring("near", (p * size + 1).cast("int"), F.lit(1))))
    return final.select("id", "row", F.unhex(F.concat_ws("", code)).alias("code"), "error"), book
