"""Quality and toxicity of documents from their texts and the sites that they come from.

Labelled documents tell which words, word beginnings and word shapes differ between the classes, and a
logistic regression weighs them. What it finds in a document is the document's evidence. Sites correct
this: the average estimate over a site is its prior, and a path's average within a site refines it.
Averages of sites with few documents are drawn towards those of the level above, the more so the less
sites differ from one another (hierarchical empirical Bayes). Evidence and prior together give each
document's probability.

Null and empty texts have no evidence and get their site's prior. Without labelled documents of both
kinds a class has no evidence, and without any labels its probability is one half. Null site columns
form a site of their own. Labels that are neither 0 nor 1, and labels of unknown documents, are ignored;
of several labels for one document the larger counts. Other columns are not read.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricekpi.llm.tables import counted_broadcast, small_batches, stored

#: Deviations by which a feature's share must differ between classes, and documents that must have it.
CLEAR, SEEN = 4.0, 5
#: The regression weighs this many features, the clearest ones, and is fitted on about this many labelled documents.
FEATURES, FITTED_DOCS = 1000, 5000
PENALTY, STEPS = 1e-4, 1000
MOST_EVIDENCE = 12.0
#: A word beginning counts if at least one in so many words has it.
OFTEN = 150

_WORD = re.compile(r"[^\W\d_]+")
# Letters become "a" or "A" and digits "0"; other characters stay. Bytes beyond ASCII count as small letters.
_SHAPE = bytes(
    ord("a") if b >= 128 or chr(b).islower() else ord("A") if chr(b).isupper() else ord("0") if chr(b).isdigit() else b
    for b in range(256)
)
_RUN = re.compile(rb"(.)\1+", re.DOTALL)


def features(text: str) -> set[str]:
    """A text's words in lower case, the shapes of its words, and how often it repeats its words."""
    raw = text.split()
    if not raw:
        return set()
    words = _WORD.findall(text.lower())
    found = set(words)
    for size in (5, 7):
        starts = Counter([w[:size] for w in words if len(w) > size])
        found |= {f"{start}-" for start, n in starts.items() if n * OFTEN >= len(words)}
        found |= {f"{start}- again" for start, n in starts.items() if n > 1 and n * OFTEN >= len(words)}
    shapes = {_RUN.sub(rb"\1", s) for s in set(text.encode(errors="replace").translate(_SHAPE).split())}
    found |= {"shape " + s.decode() for s in shapes}
    if len(raw) >= 20:
        found.add(f"distinct words {10 * len(set(raw)) // len(raw)}")
    return found


class EvidenceModel:
    """Weights of features for each class."""

    def __init__(self, names: list[str], has: np.ndarray, labels: np.ndarray):
        self.index = {name: k for k, name in enumerate(names)}
        self.weights = np.zeros((len(names) + 1, labels.shape[1]))
        x = np.hstack([has, np.ones((len(has), 1), has.dtype)])
        for k, y in enumerate(labels.T):
            known = ~np.isnan(y)
            if len(set(y[known])) == 2:
                self.weights[:, k] = _regression(x[known], y[known])

    def evidence(self, text: str) -> np.ndarray:
        """Log-odds for each class, beyond those of the class itself."""
        at = [self.index[f] for f in features(text) & self.index.keys()]
        return self.weights[at].sum(axis=0) + self.weights[-1] if text.strip() else np.zeros(self.weights.shape[1])


def _regression(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression by accelerated gradient descent; the last weight leaves out the class's own odds."""
    longest = np.ones(x.shape[1], x.dtype)
    for _ in range(30):  # the largest singular value bounds the step
        longest = (x @ (longest / np.linalg.norm(longest))) @ x
    rate = float(3.5 / (np.linalg.norm(longest) / len(x) + PENALTY))
    penalty = np.append(np.full(x.shape[1] - 1, PENALTY), 0).astype(x.dtype)
    y = y.astype(x.dtype)
    w = ahead = np.zeros(x.shape[1], x.dtype)
    for step in range(STEPS):
        error = 1 / (1 + np.exp(-(x @ ahead))) - y
        new = ahead - rate * (error @ x / len(x) + penalty * ahead)
        ahead, w = new + step / (step + 3) * (new - w), new
    w[-1] -= np.log(y.mean() / (1 - y.mean()))
    return w


def evidence_model(docs: DataFrame, labels: DataFrame, classes: Sequence[str]) -> EvidenceModel:
    """Learns from (doc, text) and (doc, *classes); features are counted over all labelled documents."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 200):
                part = batch.slice(start, 200)
                found = [sorted(features(t)) for t in part.column(1).to_pylist()]
                columns = [part.column(0), pa.array(found, pa.list_(pa.string())), *part.columns[2:]]
                yield pa.RecordBatch.from_arrays(columns, ["doc", "features", *classes])

    small_batches(docs.sparkSession)
    usable = [F.when(F.col(c).isin(0, 1), F.col(c)).cast("int") for c in classes]
    labels = labels.groupBy("doc").agg(*(F.max(u).alias(c) for u, c in zip(usable, classes, strict=True)))
    labelled = docs.where("text is not null").join(counted_broadcast(labels), "doc").select("doc", "text", *classes)
    kinds = ", ".join(f"{c} int" for c in classes)
    found = stored(labelled.mapInArrow(run, f"doc long, features array<string>, {kinds}"), "labelled-features")

    sums = [F.count(c).alias(f"n_{c}") for c in classes] + [F.sum(c).alias(f"yes_{c}") for c in classes]
    total = found.agg(F.count("*").alias("n"), *sums).first()
    both = [c for c in classes if 0 < (total[f"yes_{c}"] or 0) < total[f"n_{c}"]]
    if not both:
        return EvidenceModel([], np.empty((0, 0)), np.empty((0, len(classes))))
    clear = []
    for c in both:
        yes, no = total[f"yes_{c}"], total[f"n_{c}"] - total[f"yes_{c}"]
        with_yes = F.coalesce(F.col(f"yes_{c}"), F.lit(0))
        with_no = F.col(f"n_{c}") - with_yes
        share = (with_yes + with_no + 1) / (yes + no + 2)
        apart = F.abs(with_yes / yes - with_no / no) / F.sqrt(share * (1 - share) * (1 / yes + 1 / no))
        clear.append(F.when(with_yes + with_no >= SEEN, apart).otherwise(0.0))
    counts = found.select(F.explode("features").alias("feature"), *classes).groupBy("feature").agg(*sums)
    chosen = counts.select("feature", F.greatest(*clear, F.lit(0.0)).alias("clear")).where(F.col("clear") >= CLEAR)
    names = [r[0] for r in chosen.orderBy(F.desc("clear"), "feature").limit(FEATURES).collect()]

    kept = F.array_intersect("features", F.array(*map(F.lit, names)).cast("array<string>")).alias("features")
    drawn = F.pmod(F.xxhash64("doc"), F.lit(total["n"])) < FITTED_DOCS
    sample = found.where(drawn).select(kept, *classes).collect()
    index = {name: k for k, name in enumerate(names)}
    has = np.zeros((len(sample), len(names)), np.float32)
    for k, row in enumerate(sample):
        has[k, [index[f] for f in row["features"]]] = 1
    known = [[np.nan if row[c] is None else row[c] for c in classes] for row in sample]
    return EvidenceModel(names, has, np.array(known, float).reshape(len(sample), len(classes)))


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def _shrunk(rows: DataFrame, sites: list[str], value: str, above: str) -> DataFrame:
    """Each site's mean of `value`, drawn towards `above`, the mean of the level above.

    How strongly depends on the variance between the means of sites, which is estimated from all of them.
    """
    means = rows.groupBy(*sites).agg(F.count("*").alias("n"), F.avg(value).alias("mean"), F.avg(above).alias("above"))
    means = stored(means, "site-means")
    by_chance = F.col("above") * (1 - F.col("above"))
    apart = F.greatest((F.col("mean") - F.col("above")) ** 2 - by_chance / F.col("n"), F.lit(0.0))
    spread = means.agg(F.sum(apart * F.col("n")) / F.sum("n"), F.avg(by_chance)).first()
    # A site's own documents outweigh the level above once they are more than this many.
    weight = min(1e6, max(1.0, (spread[1] or 0.0) / spread[0])) if spread[0] else 1e6
    shrunk = (F.col("n") * F.col("mean") + weight * F.col("above")) / (F.col("n") + weight)
    return means.select(*sites, shrunk.alias("prior"))


def score_documents(
    docs: DataFrame,
    labels: DataFrame,
    classes: Sequence[str] = ("quality", "toxic"),
    sites: Sequence[str] = ("source", "lang"),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Per row: id and the probability of each class. `sites` names the host column and then the path column."""
    named = docs.select(
        F.col(id_col).alias("doc"),
        F.col(text_col).alias("text"),
        *(F.coalesce(F.col(s).cast("string"), F.lit("")).alias(f"site{k}") for k, s in enumerate(sites)),
    )
    model = evidence_model(named, labels.select(F.col(id_col).alias("doc"), *classes), classes)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def weigh(texts: pa.Array) -> pa.Array:
        found = [shared.value.evidence(t.as_py() or "").clip(-MOST_EVIDENCE, MOST_EVIDENCE).tolist() for t in texts]
        return pa.array(found, pa.list_(pa.float64()))

    evidence = F.arrow_udf(weigh, "array<double>")("text").alias("evidence")
    rows = stored(named.select("doc", *(f"site{k}" for k in range(len(sites))), evidence), "evidence")
    base = labels.agg(*(F.avg(F.when(F.col(c).isin(0, 1), F.col(c))).alias(c) for c in classes)).first()
    for k, c in enumerate(classes):
        share = min(0.99, max(0.01, base[c])) if base[c] is not None else 0.5
        rows = rows.withColumn("above", F.lit(share))
        levels: list[str] = []
        for s in range(len(sites)):
            levels.append(f"site{s}")
            estimate = 1 / (1 + F.exp(-(F.col("evidence")[k] + _logit(F.col("above")))))
            priors = _shrunk(rows.withColumn("estimate", estimate), levels, "estimate", "above")
            rows = rows.drop("above").join(counted_broadcast(priors), levels).withColumnRenamed("prior", "above")
            rows = rows.withColumn("above", F.least(F.greatest("above", F.lit(0.001)), F.lit(0.999)))
        rows = rows.withColumn(f"p{k}", 1 / (1 + F.exp(-(F.col("evidence")[k] + _logit(F.col("above")))))).drop("above")
    return rows.select(F.col("doc").alias(id_col), *(F.col(f"p{k}").alias(c) for k, c in enumerate(classes)))
