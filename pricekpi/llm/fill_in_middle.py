"""Rearranges texts so that a model learns to fill in their middle.

A text is cut into three at token borders drawn from its id, and written with the middle last. A token is a
run of letters A to Z or any other single character. Where a token border lies in a text is found through
chunks: a rolling hash over the last bytes decides where a chunk ends, so passages that texts share fall into
the same chunks. Each chunk is counted once in a task and remembered with its bytes; its summary says how many
tokens and characters it has and whether letters stand at its ends. Summaries combine to the counts of a
text, and only the chunks that hold a border are looked at again.

Null texts count as empty. A null id draws like an empty one, and rows with equal ids draw alike. Texts that
are empty or hold a marker stay as they are. Other columns stay in the returned row, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricekpi.llm.blocks import text_blocks
from pricekpi.llm.tables import small_batches

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: A chunk ends where the lowest bits of the hash over the last 32 bytes are zero, on average after 4 KB.
_MASK = np.uint32((1 << 12) - 1)
LEAST_CHUNK, MOST_CHUNK = 512, 32_768
#: Bytes that a task remembers of chunks, and bytes of text that it hashes at a time.
REMEMBERED_BYTES, HASHED_BYTES = 32_000_000, 1_000_000

_GEAR = np.random.default_rng(32).integers(0, 1 << 32, 256, np.uint32)
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_BYTES = np.arange(256)
#: Whether a byte begins a character in UTF-8.
_BEGINS = (_BYTES & 0xC0) != 0x80


@dataclass(frozen=True, slots=True)
class Summary:
    """Tokens that begin in a chunk if no letter stands before it, its characters, and letters at its ends."""

    tokens: int
    characters: int
    letter_first: bool
    letter_last: bool


def _token_starts(b: np.ndarray) -> np.ndarray:
    letter = _LETTER[b]
    starts = _BEGINS[b]
    starts[1:] &= ~(letter[1:] & letter[:-1])
    return starts


def summary(chunk: bytes) -> Summary:
    b = np.frombuffer(chunk, np.uint8)
    return Summary(
        int(np.count_nonzero(_token_starts(b))), int(np.count_nonzero(_BEGINS[b])), bool(_LETTER[b[0]]), bool(_LETTER[b[-1]])
    )


def chunk_ends(b: np.ndarray) -> np.ndarray:
    """Positions after which a chunk may end: they depend on the 32 bytes before them only."""
    h = _GEAR[b]
    for step in (1, 2, 4, 8, 16):
        h[step:] = h[step:] + (h[:-step] << np.uint32(step))
    return np.flatnonzero((h & _MASK) == 0) + 1


class Chunks:
    """Chunks that a task has met, with their summaries. They are found by their bytes, never by a hash alone."""

    def __init__(self):
        self.known: dict[bytes, Summary] = {}
        self.size = 0

    def summary(self, chunk: bytes) -> Summary:
        found = self.known.get(chunk)
        if found is None:
            if self.size > REMEMBERED_BYTES:
                self.known.clear()
                self.size = 0
            found = self.known[chunk] = summary(chunk)
            self.size += len(chunk)
        return found


def _cut(text: memoryview, ends: np.ndarray) -> Iterator[bytes]:
    """The chunks of one text, given where they may end."""
    at, next_end = 0, 0
    while at < len(text):
        next_end += int(np.searchsorted(ends[next_end:], at + LEAST_CHUNK))
        end = int(ends[next_end]) if next_end < len(ends) else len(text)
        end = min(end, at + MOST_CHUNK, len(text))
        yield bytes(text[at:end])
        at = end


class Counted:
    """The chunks of a text, with the tokens and characters before each."""

    def __init__(self, text: memoryview, ends: np.ndarray, chunks: Chunks):
        self.chunks = list(_cut(text, ends))
        self.tokens, self.characters, self.joined = [0], [0], []
        letter_before = False
        for chunk in self.chunks:
            s = chunks.summary(chunk)
            # Letters on both sides of the border are one token, which began before.
            self.joined.append(letter_before and s.letter_first)
            self.tokens.append(self.tokens[-1] + s.tokens - self.joined[-1])
            self.characters.append(self.characters[-1] + s.characters)
            letter_before = s.letter_last

    def characters_before(self, token: int) -> int:
        """How many characters the first `token` tokens have."""
        if token >= self.tokens[-1]:
            return self.characters[-1]
        k = int(np.searchsorted(self.tokens, token, side="right")) - 1
        b = np.frombuffer(self.chunks[k], np.uint8)
        starts = np.flatnonzero(_token_starts(b))[int(self.joined[k]) :]
        return self.characters[k] + int(np.count_nonzero(_BEGINS[b[: starts[token - self.tokens[k]]]]))


def _middles(texts: pa.Array, draws: tuple[np.ndarray, np.ndarray], chunks: Chunks) -> Iterator[tuple[int, int, int]]:
    """Tokens of each text, and the characters before and in its middle."""
    for start, stop in text_blocks(texts, HASHED_BYTES):
        block = [(t.as_buffer() if t.is_valid else b"") for t in texts[start:stop]]
        joined = memoryview(b"".join(block))
        ends = chunk_ends(np.frombuffer(joined, np.uint8)) if len(joined) else np.empty(0, np.int64)
        at = 0
        for k, text in enumerate(block, start):
            size = len(text)
            low, high = np.searchsorted(ends, [at + 1, at + size])
            counted = Counted(joined[at : at + size], ends[low:high] - at, chunks)
            n, at = counted.tokens[-1], at + size
            first, second = sorted(int(d[k]) % (n + 1) for d in draws)
            before = counted.characters_before(first)
            yield n, before, counted.characters_before(second) - before


def middle_of(text: Column, first: Column, second: Column) -> Column:
    """A struct of n tokens, prefix_chars and middle_chars; the middle lies between the borders drawn."""

    @F.arrow_udf("n long, prefix_chars long, middle_chars long")
    def found(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        chunks = Chunks()
        for texts, one, two in batches:
            draws = one.to_numpy(zero_copy_only=False), two.to_numpy(zero_copy_only=False)
            rows = np.array(list(_middles(texts, draws, chunks)), np.int64).reshape(-1, 3)
            yield pa.StructArray.from_arrays([pa.array(c) for c in rows.T.copy()], ["n", "prefix_chars", "middle_chars"])

    return found(text, first, second)


def fill_in_middle(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1, plain_percent: int = 10, spm_percent: int = 20
) -> DataFrame:
    """Per input row: the row itself as a struct, n tokens, form, prefix_chars, middle_chars and output.

    `plain_percent` of the texts stay as they are; of the others `spm_percent` have the suffix first (spm) and
    the rest the prefix (psm). Borders and forms follow from the id and the seed.
    """
    small_batches(docs.sparkSession)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draw = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]
    text = F.coalesce(F.col(text_col), F.lit(""))
    plain = (text == "") | (draw[2] % 100 >= 100 - plain_percent)
    for marker in (PREFIX, SUFFIX, MIDDLE):
        plain |= F.contains(text, F.lit(marker))
    form = F.when(plain, "plain").when(draw[3] % 100 < spm_percent, "spm").otherwise("psm")
    found = docs.select(
        F.struct("*").alias("row"), text.alias("text"), form.alias("form"), middle_of(text, draw[0], draw[1]).alias("at")
    )
    end = F.col("at.prefix_chars") + F.col("at.middle_chars")
    prefix, suffix = F.expr("left(text, int(at.prefix_chars))"), F.substring("text", (end + 1).cast("int"), F.length("text"))
    middle = F.substring("text", (F.col("at.prefix_chars") + 1).cast("int"), F.col("at.middle_chars").cast("int"))
    shaped = F.col("form") != "plain"
    return found.select(
        "row",
        "at.n",
        "form",
        F.when(shaped, F.col("at.prefix_chars")).alias("prefix_chars"),
        F.when(shaped, F.col("at.middle_chars")).alias("middle_chars"),
        F.when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
        .otherwise(F.col("text"))
        .alias("output"),
    )


def restored(output: Column, form: Column) -> Column:
    """The text that `fill_in_middle` has rearranged."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )
