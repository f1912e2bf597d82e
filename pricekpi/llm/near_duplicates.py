"""Near-duplicate documents by a chosen-path join of their word shingles.

A document's set holds its distinct runs of five words, with A-Z in lower case; a text with fewer
words counts as one run. Two documents are linked if their sets share at least three quarters of
their union, and a group is everything that links reach.

Documents with equal sets form a class, and one of each class goes on. It descends several
independent trees: at every node it follows selected minwise tokens of its set, so that similar
documents keep meeting. Small nodes are compared exhaustively by their signatures. In larger ones, the
first document connects all that are like it; the others meet every member in blocks, or branch again
first if they are many. What may be similar is gathered into candidate groups, and links are confirmed there on full
sets. Candidate groups beyond a bounded size are compared block by block.

Texts without words have an empty set and no links. Rows with a null id are kept and not linked. Rows
with equal ids are one document to the links. Only id and text are read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricekpi.llm.blocks import release_memory, sorted_groups, text_blocks
from pricekpi.llm.components import components
from pricekpi.llm.tables import counted_broadcast, small_batches, stored
from pricekpi.llm.words import Words, mixed

SHINGLE = 5
#: Links need 100 * intersection >= PERCENT * union.
PERCENT = 75
#: Minwise tokens in a signature. An estimate from them is off by 0.18 (four deviations) at most.
SIGNATURE, SLACK = 96, 0.18
#: Equal tokens from which on two documents may be similar.
LEAST_EQUAL = (PERCENT / 100 - SLACK) * SIGNATURE
#: With 24 trees of depth 3, a pair at the threshold misses every node once in 500,000 cases.
TREES, DEPTH = 24, 3
#: Documents compared exhaustively in a node; levels that larger nodes branch further, and into how many nodes
#: each time. With three, a pair at the threshold gets through a level in 98 of 100 cases.
NODE, LEVELS, BRANCHES = 1000, 3, 3
#: Documents of a candidate group that one task compares on full sets.
BLOCK = 2000

_HASHED_BYTES = 1_000_000
_random = np.random.default_rng(20240501)
_FACTORS = _random.integers(0, 1 << 63, SIGNATURE, np.uint64) << np.uint64(1) | np.uint64(1)
_SALTS = _random.integers(0, 1 << 63, SIGNATURE, np.uint64)
_ROOTS = _random.permutation(SIGNATURE)[: TREES * DEPTH].reshape(TREES, DEPTH)


def shingle_sets(texts: list[bytes]) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit hashes."""
    words = Words([b" ".join(t.lower().split()) for t in texts])
    counts = np.diff(words.first)
    full = words.window_hashes(SHINGLE)
    short = {k: words.window_hashes(k, seed=k) for k in set(counts[counts < SHINGLE].tolist()) - {0}}
    out = []
    for first, n in zip(words.first[:-1].tolist(), counts.tolist(), strict=True):
        if n >= SHINGLE:
            out.append(np.unique(full[first : first + n - SHINGLE + 1]))
        else:
            out.append(short[n][first : first + 1] if n else np.empty(0, np.uint64))
    return out


def signature(shingles: np.ndarray) -> np.ndarray:
    """The minwise token of a set under each of the hash functions, in 32 bits."""
    low = np.full(SIGNATURE, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), 2000):
        part = (shingles[i : i + 2000] ^ _SALTS[:, None]) * _FACTORS[:, None]
        low = np.minimum(low, part.min(axis=1))
    return (mixed(low) >> np.uint64(32)).astype("<u4")


def sketches(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(doc, n_shingles, key_a, key_b, signature): equal sets have equal keys."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in text_blocks(batch.column(1), _HASHED_BYTES):
                part = batch.slice(start, end - start)
                sets = shingle_sets([t or b"" for t in part.column(1).to_pylist()])
                keys = [[int(mixed(s ^ np.uint64(k)).sum(dtype=np.uint64).view(np.int64)) for s in sets] for k in (1, 2)]
                tokens = [signature(s).tobytes() if len(s) else None for s in sets]
                counts = pa.array([len(s) for s in sets], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), counts, *(pa.array(k, pa.int64()) for k in keys), pa.array(tokens, pa.binary())],
                    ["doc", "n_shingles", "key_a", "key_b", "signature"],
                )
        release_memory()

    small_batches(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long"), F.encode(text_col, "UTF-8"))
    return rows.mapInArrow(run, "doc long, n_shingles long, key_a long, key_b long, signature binary")


def _signatures(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<u4").reshape(-1, SIGNATURE)


def _roots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The node that each document reaches in each tree."""
    for batch in batches:
        tokens = _signatures(batch.column(1)).astype(np.uint64)
        for tree, chosen in enumerate(_ROOTS):
            node = np.full(len(batch), tree, np.uint64)
            for k in chosen:
                node = mixed(node * np.uint64(SIGNATURE + 1) + tokens[:, k])
            yield pa.RecordBatch.from_arrays([pa.array(node.view(np.int64)), batch.column(0)], ["node", "doc"])


def _branches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The next nodes of documents in large nodes: a node selects `BRANCHES` tokens."""
    for batch in batches:
        node = np.asarray(batch.column(0)).view(np.uint64)
        tokens = _signatures(batch.column(2))
        for turn in range(1, BRANCHES + 1):
            drawn = mixed(node + np.uint64(turn))
            k = (drawn % np.uint64(SIGNATURE)).astype(np.int64)
            below = mixed(drawn ^ tokens[np.arange(len(node)), k].astype(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(below.view(np.int64)), batch.column(1)], ["node", "doc"])


def _like_leader(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whether each member of a node may be similar to the node's first document."""
    for batch in batches:
        same = (_signatures(batch.column(4)) == _signatures(batch.column(5))).sum(axis=1)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:4], pa.array(same >= LEAST_EQUAL)], ["node", "doc", "size", "leader", "alike"]
        )


def _spanning(n: int, similar: Callable[[int], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect all that `similar` connects; similar(i) gives the members that are like member i.

    Members of the largest group so far are not asked: their links to other groups show from there.
    """
    group, asked, links = np.arange(n), np.zeros(n, bool), []
    while True:
        rest = np.flatnonzero(~asked & (group != np.bincount(group).argmax()))
        if not len(rest):
            return links
        i = int(rest[0])
        asked[i] = True
        like = similar(i)
        others, at = np.unique(group[like], return_index=True)
        for label, j in zip(others.tolist(), like[at].tolist(), strict=True):
            if label != group[i]:
                links.append((i, j))
                group[group == label] = group[i]


def _node_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Connects the members of each node that may be similar, going by their signatures."""
    found: list[tuple[int, int]] = []
    for table in sorted_groups(batches, "node"):
        docs, tokens = table.column("doc").to_pylist(), _signatures(table.column("signature"))
        if len(docs) == 2:
            links = [(0, 1)] if (tokens[0] == tokens[1]).sum() >= LEAST_EQUAL else []
        else:
            links = _spanning(len(docs), lambda i, t=tokens: np.flatnonzero((t == t[i]).sum(axis=1) >= LEAST_EQUAL))
        found += [(docs[i], docs[j]) for i, j in links]
        if len(found) > 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found, strict=True)], ["a", "b"])
            found = []
    if found:
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found, strict=True)], ["a", "b"])


def _blocks(members: DataFrame) -> DataFrame:
    """Blocks (node, doc) in which every member of a large node meets all members that are not like its leader.

    Members that are like the leader are connected by it and need not meet each other.
    """
    rest_parts, parts = F.ceil(F.col("n_rest") / NODE), F.ceil(F.col("size") / NODE)
    part, rest_part = F.pmod(F.xxhash64("doc", "node"), parts), F.pmod(F.xxhash64("node", "doc"), rest_parts)

    def spread(rows: DataFrame, own: Column, others: Column, rest: bool) -> DataFrame:
        each = rows.select("node", "doc", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), others - 1)).alias("other"))
        pair = ("other", "own") if rest else ("own", "other")
        return each.select(F.xxhash64("node", *pair).alias("node"), "doc")

    return spread(members, part, rest_parts, False).union(spread(members.where("not alike"), rest_part, parts, True)).distinct()


def candidate_links(classes: DataFrame) -> DataFrame:
    """Links (a, b) that connect all documents of classes (doc, signature) that may be similar."""
    signatures = classes.select("doc", "signature")
    nodes, links = signatures.mapInArrow(_roots, "node long, doc long"), []

    def compared(members: DataFrame) -> DataFrame:
        with_tokens = members.join(signatures, "doc").select("node", "doc", "signature")
        return with_tokens.repartition("node").sortWithinPartitions("node").mapInArrow(_node_links, "a long, b long")

    for level in range(LEVELS + 1):
        sizes = nodes.groupBy("node").agg(F.count("*").alias("size"), F.min("doc").alias("leader")).where("size > 1")
        members = stored(nodes.join(sizes, "node"), "nodes")
        links.append(compared(members.where(F.col("size") <= NODE).select("node", "doc")))
        large = members.where(F.col("size") > NODE)
        if large.isEmpty():
            break
        leaders = large.where("doc = leader").select("node", "doc").distinct().join(signatures, "doc")
        leaders = counted_broadcast(stored(leaders.select("node", F.col("signature").alias("of_leader")), "leaders"))
        both = large.join(signatures, "doc").join(leaders, "node")
        judged = both.select("node", "doc", "size", "leader", "signature", "of_leader").mapInArrow(
            _like_leader, "node long, doc long, size long, leader long, alike boolean"
        )
        judged = stored(judged, "large-nodes")
        links.append(judged.where("alike and doc <> leader").select(F.col("leader").alias("a"), F.col("doc").alias("b")))
        rest = judged.where("not alike").groupBy("node").agg(F.count("*").alias("n_rest"))
        unlike = judged.join(counted_broadcast(stored(rest, "unlike-leaders")), "node")
        # The last level compares what is left, however much it is.
        ready = (F.col("n_rest") <= NODE) | F.lit(level == LEVELS)
        links.append(compared(_blocks(unlike.where(ready))))
        nodes = unlike.where(~ready).join(signatures, "doc").select("node", "doc", "signature").mapInArrow(_branches, "node long, doc long")
    return reduce(DataFrame.union, links)


def _exact_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Connects the members of each block whose full sets are similar enough."""
    for table in sorted_groups(batches, "block"):
        docs = table.column("doc").to_pylist()
        sets = []
        for start, end in text_blocks(table.column("text"), _HASHED_BYTES):
            sets += shingle_sets(table.column("text").slice(start, end - start).to_pylist())
        sizes = np.array([len(s) for s in sets])
        numbers, shingles = np.unique(np.concatenate(sets), return_inverse=True)
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        has = np.zeros(len(numbers), bool)

        def similar(i: int, s=shingles, b=bounds, n=sizes, has=has) -> np.ndarray:
            own = s[b[i] : b[i + 1]]
            has[own] = True
            both = np.add.reduceat(has[s], b[:-1], dtype=np.int64)
            has[own] = False
            return np.flatnonzero(100 * both >= PERCENT * (n + n[i] - both))

        links = [(docs[i], docs[j]) for i, j in _spanning(len(docs), similar)]
        if links:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*links, strict=True)], ["a", "b"])


def confirmed_links(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Links between documents (doc, text) of one candidate group (node, component), checked on full sets."""
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") * 2 / BLOCK).alias("parts"))
    placed = groups.join(sizes, "component").select(F.col("node").alias("doc"), "component", "parts")
    texts = docs.join(counted_broadcast(stored(placed, "candidate-groups")), "doc")
    # A group of up to half a block is one block; of a larger one, every two parts meet in a block.
    own, other = F.pmod(F.xxhash64("doc"), F.col("parts")), F.col("other")
    blocks = texts.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    blocks = blocks.where((other != own) | (F.col("parts") == 1))
    keyed = blocks.select(F.xxhash64("component", F.least(own, other), F.greatest(own, other)).alias("block"), "doc", "text")
    return keyed.repartition("block").sortWithinPartitions("block").mapInArrow(_exact_links, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id, n_shingles, component_id (the group's smallest id) and kept (whether that is the row's own)."""
    sketch = stored(sketches(docs, id_col, text_col), "sketches")
    linked = sketch.where("doc is not null and n_shingles > 0")
    keys = ["key_a", "key_b", "n_shingles"]
    classes = linked.groupBy(*keys).agg(F.min("doc").alias("doc"), F.first("signature").alias("signature"))
    classes = stored(classes, "classes")
    groups = components(candidate_links(classes))
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.encode(text_col, "UTF-8").alias("text"))
    found = stored(components(confirmed_links(texts, groups)), "groups")
    labelled = classes.select(*keys, "doc").join(
        counted_broadcast(found.withColumnRenamed("node", "doc")), "doc", "left"
    )
    of_class = labelled.select(*keys, F.coalesce("component", "doc").alias("least"))
    own = F.col("doc").isNotNull() & (F.col("n_shingles") > 0)
    return (
        sketch.select("doc", *keys)
        .join(of_class, keys, "left")
        .select(
            F.col("doc").alias(id_col),
            "n_shingles",
            F.when(own, F.col("least")).otherwise(F.col("doc")).alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))
    )
