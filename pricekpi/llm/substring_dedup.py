"""Removal of long passages that an earlier document already has.

A window is a run of `WINDOW` words of one document. Every word is removed that lies in a window
which also occurs in a document with a smaller id; what the windows are is judged on the input, not
on what is left of it.

Windows are not sent around one by one. Each window has a minimiser, the smallest hash among its
word pairs, and neighbouring windows mostly share it. Such a run of windows (a super-k-mer) travels
as one packed string to the bucket of its minimiser, where equal windows meet and sorting finds the
smallest id of each. Where a minimiser is so common that its bucket would stand out, a second one, of longer
phrases, parts its windows. A task first compares the runs of its own documents: an equal run in a later
document is known to be repeated, so that only one copy leaves the task, however often a passage
occurs.

Rows with a null id are left whole and remove nothing. Null and empty texts have no words. Rows with
equal ids do not remove from one another. Other columns stay in the returned row, whatever their names.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricekpi.llm.blocks import release_memory
from pricekpi.llm.tables import counted_broadcast, small_batches, stored
from pricekpi.llm.words import Words, mixed

WINDOW = 13
#: Bytes of text whose runs a task compares before sending them, and that it hashes at a time.
GATHERED_BYTES, HASHED_BYTES = 4_000_000, 1_000_000
#: Buckets for each shuffle partition: a bucket is held in memory whole.
BUCKETS_PER_PARTITION = 16
#: A minimiser is common if its windows would fill so many average buckets; it is looked for in so many documents
#: for each shuffle partition.
COMMON, SAMPLED_PER_PARTITION = 4, 20
#: Words of the phrases that part the windows of a common minimiser.
PHRASE = 6

_PACKED = "bucket int, size long, words binary, heads binary, n_covered long, covered binary"
_SENT = ["size", "words", "heads", "n_covered", "covered"]
_SPAN = np.dtype([("doc", "<i8"), ("crc", "<i8"), ("at", "<i4"), ("windows", "<i4")])


def _spans(doc: np.ndarray, crc: np.ndarray, at: np.ndarray, windows: np.ndarray) -> np.ndarray:
    out = np.empty(len(doc), _SPAN)
    out["doc"], out["crc"], out["at"], out["windows"] = doc, crc, at, windows
    return out


def _touching(spans: np.ndarray) -> np.ndarray:
    """Spans in their documents' order, with those that continue one another joined."""
    if not len(spans):
        return spans
    spans = spans[np.lexsort((spans["at"], spans["crc"], spans["doc"]))]
    same = (spans["doc"][1:] == spans["doc"][:-1]) & (spans["crc"][1:] == spans["crc"][:-1])
    new = np.append(True, ~(same & (spans["at"][:-1] + spans["windows"][:-1] == spans["at"][1:])))
    out = spans[new]
    out["windows"] = np.add.reduceat(spans["windows"], np.flatnonzero(new))
    return out


def _columns(spans: np.ndarray) -> bytes:
    """Column after column, each as differences: sorted ids and positions then compress well."""
    return b"".join(np.diff(spans[c], prepend=spans[c].dtype.type(0)).tobytes() for c in _SPAN.names)


def _from_columns(packed: bytes, n: int) -> np.ndarray:
    out, at = np.empty(n, _SPAN), 0
    for c in _SPAN.names:
        kind = _SPAN[c]
        out[c] = np.cumsum(np.frombuffer(packed, kind, n, at), dtype=kind)
        at += n * kind.itemsize
    return out


def _smallest(hashes: np.ndarray, reach: int) -> np.ndarray:
    """The smallest of the `reach` hashes from each one on."""
    width = 1
    while width < reach:
        step = min(width, reach - width)
        hashes = np.minimum(hashes[: len(hashes) - step], hashes[step:])
        width += step
    return hashes


def _runs(words: Words, window: int, common: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one minimiser: first word, number of windows, minimiser.

    Windows whose minimiser is among the `common` ones (sorted) also take the smallest hash of their longer
    phrases, so that a frequent pair of words does not bring all its windows to one bucket.
    """
    valid = words.inside(window)
    if not valid.any():
        return (np.empty(0, np.int64),) * 2 + (np.empty(0, np.uint64),)
    low = _smallest(words.window_hashes(2), window - 1)
    if common is not None and len(common):
        hot = common[np.minimum(np.searchsorted(common, low), len(common) - 1)] == low
        if hot.any():
            phrase = min(PHRASE, window)
            low = np.where(hot, mixed(low ^ _smallest(words.window_hashes(phrase, seed=1), window - phrase + 1)), low)
    new = valid.copy()
    new[1:] &= ~(valid[:-1] & (low[1:] == low[:-1]))
    first = np.flatnonzero(new)
    run = np.cumsum(new)[valid] - 1
    return first, np.bincount(run, minlength=len(first)), low[first]


def _text_parts(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    """Ranges of texts that are hashed together."""
    at = 0
    while at < len(texts):
        stop, size = at, 0
        while stop < len(texts) and (stop == at or size < HASHED_BYTES):
            size += len(texts[stop])
            stop += 1
        yield at, stop
        at = stop


def _packed_runs(rows: list[tuple[int, int, bytes]], window: int, buckets: int, common: np.ndarray) -> Iterator[dict]:
    """What a task sends: by bucket, one copy of each run, and the spans known to be repeated."""
    rows.sort(key=lambda r: r[0])
    owner: dict[bytes, int] = {}
    texts: list[list[bytes]] = [[] for _ in range(buckets)]
    heads: list[list[tuple]] = [[] for _ in range(buckets)]
    repeated = []
    for at, stop in _text_parts([r[2] for r in rows]):
        part = rows[at:stop]
        words = Words([r[2] for r in part])
        first, n, low = _runs(words, window, common)
        text = words.text[first]
        begin, end = words.start[first].tolist(), words.end[first + n + window - 2].tolist()
        offset = (first - words.first[text]).tolist()
        bucket = (mixed(low) % np.uint64(buckets)).tolist()
        for b, s, e, t, o, k in zip(bucket, begin, end, text.tolist(), offset, n.tolist(), strict=True):
            run = words.buffer[s:e]
            doc, crc, _ = part[t]
            if owner.setdefault(run, doc) < doc:
                repeated.append((doc, crc, o, k))
            else:
                texts[b].append(run)
                heads[b].append((doc, crc, o, k))
    covered = _touching(np.array(repeated, _SPAN))
    home = mixed(covered["doc"].astype(np.uint64)) % np.uint64(buckets)
    order = np.argsort(home, kind="stable")
    bounds = np.searchsorted(home[order], np.arange(buckets + 1))
    for b in range(buckets):
        known = covered[order[bounds[b] : bounds[b + 1]]]
        if texts[b] or len(known):
            joined = b"\n".join(texts[b])
            yield {
                "bucket": b,
                "size": len(joined),
                "words": pa.compress(joined, codec="zstd", asbytes=True),
                "heads": _columns(np.array(heads[b], _SPAN)),
                "n_covered": len(known),
                "covered": _columns(known),
            }


def _windows(runs: list[bytes], first_run: int, window: int) -> tuple[np.ndarray, ...]:
    """Of each window in the runs: two hashes, the number of its run, and its place in that."""
    words = Words(runs)
    at = np.flatnonzero(words.inside(window))
    run = words.text[at]
    place = (at - words.first[run]).astype(np.int32)
    return words.window_hashes(window)[at], words.window_hashes(window, seed=1)[at], (run + first_run).astype(np.int32), place


def _repeated_windows(parts: list[tuple[np.ndarray, ...]], heads: np.ndarray) -> np.ndarray:
    """Spans of the windows that also occur in a document with a smaller id."""
    one, two, run, place = (np.concatenate(column) for column in zip(*parts, strict=True))
    parts.clear()
    order = np.argsort(one)
    a, b = one[order], two[order]
    new = np.append(True, a[1:] != a[:-1])
    if (~new[1:] & (b[1:] != b[:-1])).any():  # two windows with one 64-bit hash
        order = np.lexsort((two, one))
        a, b = one[order], two[order]
        new = np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1]))
    del one, two, a, b
    doc = heads["doc"][run[order]]
    groups = np.flatnonzero(new)
    smallest = np.minimum.reduceat(doc, groups)
    hit = order[doc > np.repeat(smallest, np.diff(groups, append=len(doc)))]
    head = heads[run[hit]]
    return _spans(head["doc"], head["crc"], head["at"] + place[hit], np.ones(len(hit), np.int32))


def _joined(spans: Column, following: Column) -> Column:
    """Adds a span to those before it; it extends the last one if it continues or overlaps that."""
    last, stop = F.try_element_at(spans, F.lit(-1)), following["at"] + following["windows"]
    end = last["at"] + last["windows"]
    longer = F.struct(last["at"].alias("at"), (F.greatest(end, stop) - last["at"]).alias("windows"))
    extended = F.concat(F.slice(spans, F.lit(1), F.size(spans) - 1), F.array(longer))
    return F.when(end >= following["at"], extended).otherwise(F.concat(spans, F.array(following)))


def _common_minimisers(texts: DataFrame, n_docs: int, window: int, buckets: int) -> np.ndarray:
    """Minimisers that alone would fill a few average buckets, sorted; there can be fewer than `buckets` of them.

    Like the bounds of a sort by ranges, they are estimated from a sample, which grows with the number of
    partitions. They only decide where windows meet, not what is found.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            split = [b" ".join(t.as_py().split()) for t in batch.column("text")]
            for at, stop in _text_parts(split):
                _, n, low = _runs(Words(split[at:stop]), window)
                found, run = np.unique(low, return_inverse=True)
                windows = np.bincount(run, n, len(found)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(windows)], ["low", "windows"])

    share = buckets / BUCKETS_PER_PARTITION * SAMPLED_PER_PARTITION / max(1, n_docs)
    sample = texts.sample(share, seed=0) if share < 1 else texts
    counts = sample.mapInArrow(count, "low long, windows long").groupBy("low").agg(F.sum("windows").alias("n"))
    counts = stored(counts, "minimisers")
    total = counts.agg(F.sum("n")).first()[0] or 0
    common = counts.where(F.col("n") * buckets > COMMON * total).select("low").toPandas()["low"]
    return np.sort(common.to_numpy(np.int64).view(np.uint64))


def repeated_spans(docs: DataFrame, id_col: str, text_col: str, window: int = WINDOW) -> DataFrame:
    """Where documents repeat earlier ones: (doc, crc, spans), a span being a first word and its windows."""
    small_batches(docs.sparkSession)
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = partitions * BUCKETS_PER_PARTITION
    given = docs.where(F.col(id_col).isNotNull() & (F.length(text_col) > 0)).select(
        F.col(id_col).cast("long").alias("doc"),
        F.encode(text_col, "UTF-8").alias("text"),
        F.crc32(F.encode(text_col, "UTF-8")).alias("crc"),
    )
    common = _common_minimisers(given.select("text"), docs.count(), window, buckets)

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush() -> Iterator[pa.RecordBatch]:
            for packed in _packed_runs(rows, window, buckets, common):
                yield pa.RecordBatch.from_pylist([packed], schema)

        schema = pa.schema(
            [("bucket", pa.int32()), ("size", pa.int64()), ("words", pa.binary()), ("heads", pa.binary())]
            + [("n_covered", pa.int64()), ("covered", pa.binary())]
        )
        rows, size = [], 0
        for batch in batches:
            for at in range(len(batch)):
                doc, text, crc = (c[at].as_py() for c in batch.columns)
                rows.append((doc, crc, b" ".join(text.split())))
                size += len(text)
                if size >= GATHERED_BYTES:
                    yield from flush()
                    rows, size = [], 0
        if rows:
            yield from flush()
        rows = []
        release_memory()

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, heads, covered = [], [], []
        runs, size, n_runs, n_hashed = [], 0, 0, 0
        for batch in batches:
            for n_bytes, words, head, n_covered, known in zip(*(batch.column(c).to_pylist() for c in _SENT), strict=True):
                covered.append(_from_columns(known, n_covered))
                if n_bytes:
                    runs.append(pa.decompress(words, n_bytes, codec="zstd", asbytes=True))
                    heads.append(_from_columns(head, len(head) // _SPAN.itemsize))
                    size, n_runs = size + n_bytes, n_runs + len(heads[-1])
                if size >= HASHED_BYTES:
                    parts.append(_windows(runs, n_hashed, window))
                    runs, size, n_hashed = [], 0, n_runs
        if runs:
            parts.append(_windows(runs, n_hashed, window))
        if parts:
            covered.append(_repeated_windows(parts, np.concatenate(heads)))
        found = _touching(np.concatenate(covered))
        parts, heads, covered, runs = [], [], [], []
        release_memory()
        yield pa.RecordBatch.from_pydict({c: found[c] for c in _SPAN.names})

    spans = (
        given.mapInArrow(send, _PACKED)
        .groupBy("bucket")
        .applyInArrow(meet, "doc long, crc long, at int, windows int")
    )
    by_doc = spans.groupBy("doc", "crc").agg(F.array_sort(F.collect_list(F.struct("at", "windows"))).alias("spans"))
    none = F.array().cast("array<struct<at:int,windows:int>>")
    return by_doc.withColumn("spans", F.aggregate("spans", none, _joined))


def without_spans(text: str, spans: list[dict] | None, window: int = WINDOW, layout: bool = False) -> tuple[int, int, str]:
    """Number of words, number removed, and the words left, joined by single spaces or with their own white space."""
    words = text.encode().split()
    if not spans:
        return len(words), 0, text if layout else b" ".join(words).decode()
    change = np.zeros(len(words) + 1, np.int64)
    for s in spans:
        change[s["at"]] += 1
        change[s["at"] + s["windows"] + window - 1] -= 1
    gone = np.cumsum(change)[:-1] > 0
    if layout:
        return len(words), int(gone.sum()), _cut_out(text.encode(), gone)
    kept = [w for w, g in zip(words, gone.tolist(), strict=True) if not g]
    return len(words), len(words) - len(kept), b" ".join(kept).decode()


def _cut_out(text: bytes, gone: np.ndarray) -> str:
    """The text without some of its words. White space stays as it is, but where words are gone only the
    side with more line breaks is left of it, or the text's own beginning or end."""
    at = np.array([m.span() for m in re.finditer(rb"[^\x20\x09-\x0d]+", text)], np.int64).reshape(-1, 2)
    edge = np.diff(gone, prepend=False, append=False)
    first, after = np.flatnonzero(edge)[::2], np.flatnonzero(edge)[1::2]
    out, done = [], 0
    for a, b in zip(first.tolist(), after.tolist(), strict=True):
        before = text[at[a - 1, 1] if a else 0 : at[a, 0]]
        behind = text[at[b - 1, 1] : at[b, 0] if b < len(at) else len(text)]
        at_end = b == len(at)
        gap = behind if at_end else before if a == 0 else max(before, behind, key=lambda s: s.count(b"\n"))
        out += [text[done : at[a, 0] - len(before)], gap]
        done = at[b - 1, 1] + len(behind)
    return b"".join([*out, text[done:]]).decode()


def remove_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW, layout: bool = False
) -> DataFrame:
    """Per input row: the row itself as a struct, and `left` with n_words, n_removed and kept_text.

    kept_text holds the words that are left, joined by single spaces. With `layout` it is the text itself
    without the words removed: line breaks and indentation of all that is left stay.
    """
    spans = stored(repeated_spans(docs, id_col, text_col, window), "repeated-spans")

    @F.arrow_udf("n_words long, n_removed long, kept_text string")
    def strip(texts: pa.Array, found: pa.Array) -> pa.Array:
        rows = [without_spans(t.as_py() or "", s.as_py(), window, layout) for t, s in zip(texts, found, strict=True)]
        columns = [pa.array([r[k] for r in rows], kind) for k, kind in enumerate((pa.int64(), pa.int64(), pa.string()))]
        release_memory()
        return pa.StructArray.from_arrays(columns, ["n_words", "n_removed", "kept_text"])

    rows = docs.select(F.struct("*").alias("row"))
    text = F.col("row")[text_col]
    same = (F.col("row")[id_col].cast("long") == F.col("doc")) & (F.crc32(F.encode(text, "UTF-8")) == F.col("crc"))
    return rows.join(counted_broadcast(spans, array="spans"), same, "left").select("row", strip(text, "spans").alias("left"))
