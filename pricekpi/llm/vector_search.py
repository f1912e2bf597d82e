"""The exact k best matches of many queries among integer vectors, by inner product.

A vector is read as a document whose terms are its positions. Documents lie in the order of their
strongest terms and are cut into blocks of neighbours. A block keeps its vectors (the forward index)
and, for each term, its largest and smallest weight. Summed over a query's terms, these give a bound on
every score in the block. A query scores the block with the highest bound first, then some more, then all
whose bound still reaches its k-th best score so far; the other blocks cannot hold a match. On vectors
without any common direction few blocks fall away, and the result is the same.

Vectors of different lengths end in zeros. Rows whose id or vector is null, or whose vector holds a null,
take no part. A document never matches a query with its own id. Every other row counts for itself, so
repeated documents are repeated matches. Of queries with one id, the one with the smallest vector is
answered. Equal scores stand in the order of ids. Scores have to fit 64-bit integers. Other columns are
not read, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricekpi.llm.tables import small_batches, stored

#: Documents of a block, for tables of up to a hundred million of them.
BLOCK_DOCS = 1024
#: Weights that all blocks' bounds may hold together, as every task has a copy: larger tables get larger blocks.
BOUND_WEIGHTS = 8_000_000
#: How many blocks, in the order of their bounds, each query has scored after each pass; the last pass has no limit.
PASSES = (1, 9, None)
#: Bytes that Spark hands to Python at once: a row holds a block and the queries that ask for it.
BATCH_BYTES = 32_000_000

_BLOCK = "ids binary, weights binary, width int, high binary, low binary"
_ASKED = "block long, query_ids binary, query_weights binary, query_width int, least binary"


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Arrays of any length as the rows of one matrix, filled with zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), int(lengths.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return out


def _packed(matrix: np.ndarray) -> bytes:
    small = np.abs(matrix).max(initial=0) < 1 << 31
    return matrix.astype(np.int32 if small else np.int64).tobytes()


def _unpacked(data: bytes, rows: int, width: int) -> np.ndarray:
    kind = np.int64 if rows and len(data) == 8 * rows * width else np.int32
    return np.frombuffer(data, kind).reshape(rows, width)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of `a` and `b`."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * width
    if largest < 2**53:  # doubles hold all sums exactly, and multiply fastest
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def _given(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vector = F.col(vector_col).cast("array<bigint>")
    whole = F.col(id_col).isNotNull() & F.forall(vector_col, lambda x: x.isNotNull())
    return rows.where(whole).select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"))


def block_index(documents: DataFrame) -> DataFrame:
    """Blocks of similar vectors, with the largest and smallest weight of each term."""
    n_weights = documents.agg(F.sum(F.size("vector").cast("long"))).first()[0] or 0
    size = max(BLOCK_DOCS, -(-n_weights // BOUND_WEIGHTS))
    weights = F.transform("vector", lambda x: F.abs(x))
    strongest = F.array_position(weights, F.array_max(weights))
    # The id at the end lets a vector that many rows share be dealt to several tasks.
    ordered = documents.orderBy(F.size("vector"), strongest, F.array_position("vector", F.array_max("vector")), "id")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block(table: pa.Table) -> pa.RecordBatch:
            m = _matrix(table.column("vector").combine_chunks())
            row = {
                "ids": table.column("id").to_numpy().astype(np.int64).tobytes(),
                "weights": _packed(m),
                "width": m.shape[1],
                "high": m.max(axis=0).tobytes(),
                "low": m.min(axis=0).tobytes(),
            }
            return pa.RecordBatch.from_pylist([row], schema)

        schema = pa.schema([(c, pa.int32() if c == "width" else pa.binary()) for c in ("ids", "weights", "width", "high", "low")])
        waiting = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            waiting = table if waiting is None else pa.concat_tables([waiting, table])
            while len(waiting) >= size:
                yield block(waiting.slice(0, size))
                waiting = waiting.slice(size)
        if waiting is not None and len(waiting):
            yield block(waiting)

    return ordered.mapInArrow(cut, _BLOCK).withColumn("block", F.monotonically_increasing_id())


class Bounds:
    """Of each block, the largest and smallest weight of each term."""

    def __init__(self, index: DataFrame):
        rows = index.select("block", "width", "high", "low").orderBy("block").collect()
        self.block = np.array([r.block for r in rows], np.int64)
        width = max((r.width for r in rows), default=0)
        self.high, self.low = np.zeros((2, len(rows), width))
        for k, r in enumerate(rows):
            self.high[k, : r.width], self.low[k, : r.width] = (np.frombuffer(x, np.int64) for x in (r.high, r.low))

    def of(self, queries: np.ndarray) -> np.ndarray:
        """The highest score that each query could find in each block."""
        width = min(queries.shape[1], self.high.shape[1])
        q = queries[:, :width].astype(np.float64)
        bound = np.maximum(q, 0) @ self.high[:, :width].T + np.minimum(q, 0) @ self.low[:, :width].T
        return bound + np.abs(bound) * 1e-9  # no rounding may hide a match


def _requests(queries: DataFrame, bounds, start: int, stop: int | None) -> DataFrame:
    """For each block, the queries that have it next in the order of their bounds and may find a match there."""

    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = bounds.value
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                ids, least = (part.column(c).to_numpy(zero_copy_only=False) for c in ("id", "least"))
                q = _matrix(part.column("vector"))
                bound = blocks.of(q)
                order = np.argsort(-bound, axis=1, kind="stable")[:, start:stop]
                wanted = np.zeros(bound.shape, bool)
                np.put_along_axis(wanted, order, np.take_along_axis(bound, order, 1) >= least[:, None], 1)
                for k in np.flatnonzero(wanted.any(axis=0)).tolist():
                    who = np.flatnonzero(wanted[:, k])
                    columns = [[blocks.block[k]], [ids[who].tobytes()], [_packed(q[who])], [q.shape[1]], [least[who].tobytes()]]
                    kinds = (pa.int64(), pa.binary(), pa.binary(), pa.int32(), pa.binary())
                    arrays = [pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)]
                    yield pa.RecordBatch.from_arrays(arrays, ["block", "query_ids", "query_weights", "query_width", "least"])

    return queries.mapInArrow(ask, _ASKED)


def _scored(requests: DataFrame, index: DataFrame, k: int) -> DataFrame:
    """The k best matches of each query in each block that it asks for."""

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                row = {c: batch.column(c)[at].as_py() for c in batch.schema.names}
                query, least = np.frombuffer(row["query_ids"], np.int64), np.frombuffer(row["least"], np.int64)
                ids = np.frombuffer(row["ids"], np.int64)
                q = _unpacked(row["query_weights"], len(query), row["query_width"])
                scores = _products(q, _unpacked(row["weights"], len(ids), row["width"]))
                fits = (scores >= least[:, None]) & (ids != query[:, None])
                if k < len(ids):
                    kth = np.partition(np.where(fits, scores, np.iinfo(np.int64).min), len(ids) - k, axis=1)
                    fits &= scores >= kth[:, len(ids) - k, None]
                who, what = np.nonzero(fits)
                order = np.lexsort((ids[what], -scores[who, what], who))
                who, what = who[order], what[order]
                best = np.arange(len(who)) - np.searchsorted(who, who) < k
                who, what = who[best], what[best]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query[who]), pa.array(ids[what]), pa.array(scores[who, what])], ["query_id", "id", "score"]
                )

    columns = ["query_ids", "query_weights", "query_width", "least", "ids", "weights", "width"]
    return requests.join(index, "block").select(*columns).mapInArrow(score, "query_id long, id long, score long")


def _bounded_batches(spark: SparkSession) -> None:
    small_batches(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def top_k(documents: DataFrame, queries: DataFrame, k: int, id_col: str, vector_col: str) -> DataFrame:
    """(query_id, rank, id, score): each query's k documents with the highest inner product, rank 1 first.

    Both tables hold an id and an array of integers. A query finds fewer if there are fewer documents.
    """
    spark = documents.sparkSession
    _bounded_batches(spark)
    index = stored(block_index(_given(documents, id_col, vector_col)), "vector-blocks")
    bounds = spark.sparkContext.broadcast(Bounds(index))
    asking = stored(_given(queries, id_col, vector_col).groupBy("id").agg(F.min("vector").alias("vector")), "vector-queries")
    in_order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id")
    best, start = spark.createDataFrame([], "query_id long, id long, score long, rank int"), 0
    for stop in PASSES:
        # The k-th best score so far is what another match has to reach.
        reached = best.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("least"))
        known = asking.join(reached, "id", "left").fillna(-(2**63), ["least"])
        found = _scored(_requests(known, bounds, start, stop), index, k).unionByName(best.drop("rank"))
        ranked = found.withColumn("rank", F.row_number().over(in_order)).where(F.col("rank") <= k)
        best, start = stored(ranked, "vector-matches"), stop
    return best.select("query_id", "rank", "id", "score")
