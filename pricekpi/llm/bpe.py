"""Byte-level BPE encoding and decoding of whole texts with an existing vocabulary.

A partition's texts are cut into pieces by the tokenizer's split rule, and every distinct piece
is encoded once. The encoder keeps an index from each pair of neighbouring tokens to all the
places in the partition where it stands. It takes the pairs in ascending rank, merges all places
of a pair at once, and enters the new neighbours in the index.

Null texts count as empty and encode to no tokens. A special token's string inside a text encodes
to that token's id. Columns other than the id and the text are not carried along, so their names
cannot clash with the results.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricekpi.llm.blocks import release_memory, text_blocks
from pricekpi.llm.tables import small_batches

# The split rule of byte-level BPE vocabularies.
PIECE = regex.compile(r"'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Pieces never cross from a word into the white space after it, so texts can be cut there first.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
CHUNK = re.compile(rf"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
_BEYOND_LATIN = re.compile("[\u0530-\U0010ffff]")

#: Characters encoded together, and chunks remembered by a worker: these bound its memory.
BLOCK_CHARS = 1_000_000
CACHED_CHUNKS = 200_000

_NO_RANK = np.iinfo(np.int64).max


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary file: printable bytes stand for themselves."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class PairIndexCodec:
    """Encodes and decodes with the merges and tokens of a `tokenizers` JSON file."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        if spec["model"]["type"] != "BPE" or (spec["pre_tokenizer"] or {}).get("type") != "ByteLevel":
            raise ValueError("the tokenizer file does not describe a byte-level BPE")
        if spec["normalizer"] or spec["pre_tokenizer"]["add_prefix_space"] or spec["model"]["ignore_merges"]:
            raise ValueError("normalizers, prefix spaces and ignored merges are not supported")
        letters, vocab = _byte_letters(), spec["model"]["vocab"]
        self.token_bytes = {i: bytes(letters[c] for c in token) for token, i in vocab.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.token_bytes |= {i: token.encode() for token, i in self.special.items()}
        by_length = sorted(self.special, key=len, reverse=True)
        self.special_cut = re.compile("(" + "|".join(map(re.escape, by_length)) + ")") if by_length else None
        self.first_id = np.array([vocab[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])], np.int64)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.left = np.array([vocab[a] for a, _ in pairs], np.int64)
        self.right = np.array([vocab[b] for _, b in pairs], np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.width = max(self.token_bytes) + 1
        keys = self.left * self.width + self.right
        order = np.argsort(keys, kind="stable")
        self.pair_keys, self.pair_ranks = keys[order], order
        self.cache: dict[str, bytes] = {}

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair; `_NO_RANK` where the vocabulary does not merge it."""
        keys = left * self.width + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], _NO_RANK)

    def encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """Each piece's token ids, packed."""
        if not pieces:
            return []
        ends = np.cumsum([len(p) for p in pieces])
        ids = self.first_id[np.frombuffer(b"".join(pieces), np.uint8)]
        n = len(ids)
        # Two more slots stand for "no neighbour"; their id belongs to no merge.
        ids = np.append(ids, [-self.width, -self.width])
        after, before = np.arange(1, n + 3), np.arange(-1, n + 1)
        after[ends - 1] = n
        before[np.concatenate([[0], ends[:-1]])] = n
        merged = np.zeros(n + 2, bool)
        merged[n] = True
        places: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def enter(at: np.ndarray) -> None:
            ranks = self._ranks(ids[at], ids[after[at]])
            known = ranks != _NO_RANK
            at, ranks = at[known], ranks[known]
            if not len(at):
                return
            order = np.argsort(ranks, kind="stable")
            at, ranks = at[order], ranks[order]
            cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
            bounds = [0, *cuts.tolist(), len(at)]
            for k, rank in enumerate(ranks[bounds[:-1]].tolist()):
                if rank not in places:
                    places[rank] = []
                    heapq.heappush(active, rank)
                places[rank].append(at[bounds[k] : bounds[k + 1]])

        enter(np.arange(n))
        while active:
            rank = heapq.heappop(active)
            found = places.pop(rank)
            at = np.concatenate(found) if len(found) > 1 else found[0]
            left, right = self.left[rank], self.right[rank]
            if left == right:
                at = np.sort(at)
            at = at[(ids[at] == left) & (ids[after[at]] == right)]
            if left == right and len(at) > 1:
                # In a run such as "aaaa" only every other place can merge, from the left.
                k = np.arange(len(at))
                starts = np.append(True, after[at[:-1]] != at[1:])
                at = at[(k - np.maximum.accumulate(np.where(starts, k, 0))) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            ids[at], ids[gone] = self.merged[rank], -1
            after[at] = after[gone]
            before[after[at]] = at
            # The pairs that start at a merged place and those that end there are new.
            merged[at] = True
            earlier = before[at]
            enter(np.concatenate([at, earlier[~merged[earlier]]]))
            merged[at] = False
        left_over = ids[:n] >= 0
        packed = ids[:n][left_over].astype("<u4").tobytes()
        bounds = [0, *(4 * np.cumsum(left_over)[ends - 1]).tolist()]
        return [packed[a:b] for a, b in zip(bounds, bounds[1:], strict=False)]

    def _learn(self, chunks: set[str]) -> None:
        """Encodes chunks that the cache lacks."""
        if len(self.cache) + len(chunks) > CACHED_CHUNKS:
            self.cache = {}
        by_chunk = {c: _pieces(c) for c in chunks if c not in self.cache}
        distinct = list(set().union(*by_chunk.values()))
        packed = dict(zip(distinct, self.encode_pieces([p.encode() for p in distinct]), strict=True))
        for chunk, pieces in by_chunk.items():
            self.cache[chunk] = packed[chunk] if len(pieces) == 1 else b"".join([packed[p] for p in pieces])

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's token ids as little-endian unsigned 32-bit integers."""
        cut = [self.special_cut.split(t) if self.special_cut else [t] for t in texts]
        chunks = [[CHUNK.findall(part) if k % 2 == 0 else part for k, part in enumerate(parts)] for parts in cut]
        self._learn(set().union(*(part for parts in chunks for part in parts[::2])))
        special = {t: int(i).to_bytes(4, "little") for t, i in self.special.items()}
        known = self.cache.__getitem__
        return [
            b"".join([b"".join(map(known, part)) if k % 2 == 0 else special[part] for k, part in enumerate(parts)])
            for parts in chunks
        ]

    def decode(self, packed: bytes) -> str:
        """The text of packed token ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.token_bytes.__getitem__, np.frombuffer(packed, "<u4").tolist())).decode(
            errors="replace"
        )


def _pieces(chunk: str) -> list[str]:
    if chunk.isascii() or not _BEYOND_LATIN.search(chunk):
        if chunk.isalpha() or (chunk[0] == " " and chunk[1:].isalpha()):
            return [chunk]
    elif any(unicodedata.category(c) == "Cn" for c in chunk):
        # Letters newer than the tokenizer's own tables: only its own splitter knows them as it does.
        from tokenizers.pre_tokenizers import ByteLevel

        spans = ByteLevel(add_prefix_space=False).pre_tokenize_str(chunk)
        return [chunk[start:end] for _, (start, end) in spans]
    return PIECE.findall(chunk)


@lru_cache(maxsize=2)
def _codec(tokenizer_json: str) -> PairIndexCodec:
    return PairIndexCodec(tokenizer_json)


def encode_texts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encodes every text: (id, n_tokens, ids), ids packed as little-endian unsigned 32-bit integers."""
    small_batches(docs.sparkSession)
    with open(tokenizer_path, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(spec.value)
        for batch in batches:
            for start, end in text_blocks(batch.column(1), BLOCK_CHARS):
                part = batch.slice(start, end - start)
                ids = codec.encode([t or "" for t in part.column(1).to_pylist()])
                counts = pa.array([len(x) // 4 for x in ids], pa.int64())
                yield pa.RecordBatch.from_arrays([part.column(0), counts, pa.array(ids, pa.binary())], names)
        codec.cache = {}  # workers outlive their tasks, and later ones need the memory
        release_memory()

    names = [id_col, "n_tokens", "ids"]
    kept = docs.select(F.col(id_col), F.col(text_col))
    return kept.mapInArrow(run, f"`{id_col}` {kept.schema[0].dataType.simpleString()}, n_tokens long, ids binary")


def decode_ids(encoded: DataFrame, tokenizer_path: str, id_col: str = "doc_id") -> DataFrame:
    """Decodes packed token ids: the columns of `encode_texts` and decoded_text."""
    with open(tokenizer_path, encoding="utf-8") as file:
        spec = encoded.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(spec.value)
        for batch in batches:
            for start, end in text_blocks(batch.column(2), BLOCK_CHARS):
                part = batch.slice(start, end - start)
                texts = [codec.decode(x or b"") for x in part.column(2).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names)

    names = [id_col, "n_tokens", "ids", "decoded_text"]
    kept = encoded.select(*names[:3])
    kind = kept.schema[0].dataType.simpleString()
    return kept.mapInArrow(run, f"`{id_col}` {kind}, n_tokens long, ids binary, decoded_text string")
