"""Language identification that infers how much of each text is in which language.

Labelled texts give one distribution of letter n-grams per language. Each text is then explained as
a mixture of these distributions: expectation-maximisation finds the languages' shares, and the set
of languages is the one with the best likelihood after a penalty for each language in it.

A text that is null or has no letters is undetermined (`und`, score 0), as is every text when there
are no labelled texts. Ties go to the language first in alphabetical order. Only the id and the text
are read, so other columns cannot clash with the results.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricekpi.llm.blocks import release_memory
from pricekpi.llm.tables import small_batches

UNDETERMINED = "und"
#: Bytes in an n-gram, and the number of buckets that n-grams are hashed to.
ORDER, BUCKETS = 4, 1 << 16
#: Added to every n-gram count, so that n-grams unseen in a language keep a small likelihood.
SMOOTHING = 0.5
MAX_STEPS, TOLERANCE = 40, 1e-3
#: Bytes of a text whose n-grams are counted at a time.
_PART = 1 << 18

_LETTER = regex.compile(r"\p{L}")
# ASCII characters other than letters become spaces; bytes of longer characters stay.
_LETTERS_ONLY = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of the n-grams of the lower-cased text, and how many it has of each.

    Words are set off by one space; a text without letters has no n-grams. Memory beyond the text's own
    follows the buckets, not the text.
    """
    spaced = b" " + text.lower().encode(errors="replace").translate(_LETTERS_ONLY) + b" "
    letters = np.frombuffer(spaced, np.uint8)
    letters = letters[np.append(True, (letters[1:] != 32) | (letters[:-1] != 32))].tobytes() + b"  "
    total = np.zeros(BUCKETS, np.int64) if len(letters) > _PART else None
    for start in range(0, max(1, len(letters) - 3), _PART):
        b = np.frombuffer(letters[start : start + _PART + 3], np.uint8).astype(np.uint32)
        grams = b[:-3] | b[1:-2] << np.uint32(8) | b[2:-1] << np.uint32(16) | b[3:] << np.uint32(24)
        buckets = (grams * np.uint32(2654435761)) >> np.uint32(16)
        if total is None:
            return np.unique(buckets, return_counts=True)
        total += np.bincount(buckets, minlength=BUCKETS)
    seen = np.flatnonzero(total)
    return seen, total[seen]


def language_profiles(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """N-gram counts (lang, bucket, n) over all rows that have a text and a label."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if lang not in counts:
                    counts[lang] = np.zeros(BUCKETS, np.int64)
                buckets, n = ngram_counts(text)
                counts[lang][buckets] += n
        for lang, n in counts.items():
            seen = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(seen), pa.string()), pa.array(seen, pa.int64()), pa.array(n[seen])],
                ["lang", "bucket", "n"],
            )
        release_memory()

    small_batches(labelled.sparkSession)
    both = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(text_col, lang_col)
    parts = both.mapInArrow(run, "lang string, bucket long, n long")
    return parts.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))


class MixtureModel:
    """Likelihoods of n-gram buckets by language. Its size depends on the languages alone."""

    def __init__(self, profiles: DataFrame):
        table = profiles.toPandas()
        self.languages = sorted(table["lang"].unique())
        counts = np.full((BUCKETS, len(self.languages)), SMOOTHING)
        column = {lang: i for i, lang in enumerate(self.languages)}
        counts[table["bucket"].to_numpy(int), table["lang"].map(column).to_numpy(int)] += table["n"].to_numpy()
        self.likelihood = (counts / counts.sum(axis=0)).astype(np.float64)

    def shares(self, text: str) -> dict[str, float]:
        """The selected languages with their shares of the text, the largest first; empty if undetermined."""
        if not self.languages or not _LETTER.search(text):
            return {}
        buckets, n = ngram_counts(text)
        p = self.likelihood[buckets]
        # Neighbouring n-grams overlap, so they count as a fraction of that many observations.
        weight, penalty = 1 / ORDER, 0.5 * math.log(max(2, n.sum() / ORDER)) + 1
        single = n @ np.log(p) * weight
        best = int(np.argmax(single))
        chosen, value, share = [best], single[best], np.array([1.0])
        if len(self.languages) > 1:
            theta, fit = _mixture(p, n)
            order = np.argsort(-theta, kind="stable")
            for k in range(2, len(self.languages) + 1):
                # No set does better than all languages together, so larger sets are tried only while they can win.
                if fit * weight - penalty * (k - 1) <= value:
                    break
                some = order[:k]
                theta_k, fit_k = _mixture(p[:, some], n)
                if fit_k * weight - penalty * (k - 1) > value:
                    chosen, value, share = some.tolist(), fit_k * weight - penalty * (k - 1), theta_k
        ranked = sorted(zip(chosen, share.tolist(), strict=True), key=lambda x: (-x[1], x[0]))
        return {self.languages[i]: min(1.0, s) for i, s in ranked}


def _mixture(p: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, float]:
    """Shares that maximise the likelihood of the rows of `p`, each seen `n` times, and the log-likelihood."""
    theta = np.full(p.shape[1], 1 / p.shape[1])
    for _ in range(MAX_STEPS):
        new = theta * ((n / (p @ theta)) @ p) / n.sum()
        moved = np.abs(new - theta).max()
        theta = new
        if moved < TOLERANCE:
            break
    return theta, float(n @ np.log(p @ theta))


def language_of(model: MixtureModel) -> Callable[[Column], Column]:
    """A function of a text column: struct of lang_pred, score (its share) and all selected languages."""
    shared = SparkSession.active().sparkContext.broadcast(model)
    mixture = pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))

    @F.arrow_udf("lang_pred string, score double, languages array<struct<lang:string,share:double>>")
    def identify(texts: pa.Array) -> pa.Array:
        found = [shared.value.shares(t.as_py() or "") for t in texts]
        top = [next(iter(x.items()), (UNDETERMINED, 0.0)) for x in found]
        mixed = [[{"lang": lang, "share": share} for lang, share in x.items()] for x in found]
        columns = [pa.array([t[0] for t in top], pa.string()), pa.array([t[1] for t in top], pa.float64())]
        release_memory()
        return pa.StructArray.from_arrays([*columns, pa.array(mixed, mixture)], ["lang_pred", "score", "languages"])

    return identify
