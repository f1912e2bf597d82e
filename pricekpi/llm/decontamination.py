"""Finds benchmark questions in documents, also with other numbers, names or units.

Texts become templates: numbers, names (capitalised words inside a sentence) and units turn into typed
placeholders, other words into lower case, and punctuation is dropped. Windows of `WINDOW` template
words are hashed and joined with those of the benchmark. What stands in the placeholders is then
compared: a re-parameterised question uses one new value wherever it had one value, and keeps
different values apart. A document may hold a question several times, or several questions of one
template, so values are compared within each occurrence: matches on one alignment with the item, on
alignments near one another (words were added or left out), and at last all of the document.

A document leaks an item if at least `SHARE` of the item's windows match in an occurrence whose values
correspond; the one with the largest share is reported. Windows with more placeholders than words are
not searched. Items without other windows, such as short questions and sums, are found where a text has
all their words and numbers in order, whatever the case and punctuation; an item of one common word is
thus found in many texts. In scripts without spaces each character counts as a word.

Null and empty texts match nothing. Rows with equal ids are treated as one document. Only ids and texts
are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricekpi.llm.tables import counted_broadcast, stored

WINDOW = 8
SHARE = 0.3

# Private-use characters stand for the placeholders.
_NAME, _UNIT, _NUMBER = "\ue000", "\ue001", "\ue002"
_PLACEHOLDERS = _NAME + _UNIT + _NUMBER
# Units of measure that may follow a number.
_UNITS = "kg|g|mg|t|km|m|cm|mm|mi|ft|l|ml|h|min|s|kmh|mph|hours?|minutes?|seconds?|days?|weeks?|months?|years?|"
_UNITS += "miles?|feet|inches|meters?|metres?|kilometers?|kilometres?|grams?|kilograms?|pounds?|liters?|litres?|"
_UNITS += "dollars?|euros?|cents?|percent"
_SIGNS = "%$€£°"
# Thai, Lao, Burmese, Khmer, kana and Chinese characters: scripts written without spaces between words.
_UNSPACED = r"\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\x{20000}-\x{3ffff}"
# Plain words come first: they are most of a text, and their pattern is the quickest.
_WORD = rf"[A-Za-z]++(?![\p{{L}}\p{{M}}])|[\p{{L}}\p{{M}}&&[^{_UNSPACED}]]+|[\p{{L}}\p{{M}}]"


def _plain(text: Column) -> Column:
    return F.translate(text, _PLACEHOLDERS, "")


def values(text: Column) -> Column:
    """The text's words, numbers and unit signs, in order."""
    return F.regexp_extract_all(_plain(text), F.lit(rf"{_WORD}|[0-9]+(?:[.,][0-9]+)*|[{_SIGNS}]"), F.lit(0))


def template(text: Column) -> Column:
    """The same with placeholders for names, numbers and units, and other words in lower case."""
    named = F.regexp_replace(_plain(text), r"(?<=[\p{L}\p{N},;][ ])\p{Lu}[\p{Ll}\p{M}]+(?!\p{L})", _NAME)
    units = F.regexp_replace(named, rf"(?<=[0-9])([ ]?)(?:{_UNITS})(?![\p{{L}}\p{{M}}])|[{_SIGNS}]", f"$1{_UNIT}")
    numbers = F.regexp_replace(units, r"[0-9]+(?:[.,][0-9]+)*", _NUMBER)
    return F.regexp_extract_all(F.lower(numbers), F.lit(rf"{_WORD}|[{_PLACEHOLDERS}]"), F.lit(0))


def _window_hashes(words: str, window: int) -> Column:
    last = F.size(words) - window
    hashes = F.transform(F.sequence(F.lit(1), last + 1), lambda i: F.xxhash64(F.slice(words, i, F.lit(window))))
    return F.when(last >= 0, hashes)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW
) -> DataFrame:
    """(id, item_id, share of the item's windows, changed values) for every item that a document leaks."""
    text = F.col("text")
    items = benchmark.select("item_id", template(text).alias("item_words"), values(text).alias("item_values"))
    items = items.where("item_id is not null").dropDuplicates(["item_id"])
    item_hashes = F.posexplode(_window_hashes("item_words", window)).alias("item_at", "hash")
    item_windows = items.select("item_id", "item_words", item_hashes)
    literal = F.filter(F.slice("item_words", F.col("item_at") + 1, window), lambda w: ~w.isin(*_PLACEHOLDERS))
    item_windows = item_windows.where(F.size(literal) * 2 >= window).select("item_id", "item_at", "hash")
    searched = item_windows.groupBy("item_id").agg(F.count("*").alias("n_windows"))

    words = docs.select(F.col(id_col).alias("doc"), template(F.col(text_col)).alias("words")).where("doc is not null")
    windows = words.select("doc", F.posexplode(_window_hashes("words", window)).alias("at", "hash"))
    found = windows.join(counted_broadcast(item_windows), "hash").select("doc", "at", "item_id", "item_at")
    found = stored(found, "template-matches")

    enough = (
        found.groupBy("doc", "item_id")
        .agg(F.count_distinct("item_at").alias("matched"))
        .join(counted_broadcast(searched), "item_id")
        .where(F.col("matched") >= SHARE * F.col("n_windows"))
        .select("doc", "item_id", "n_windows")
    )
    enough = stored(enough, "template-leaks")
    suspects = counted_broadcast(enough.select("doc").distinct())
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).join(suspects, "doc")
    # Never null: Spark would look for nulls first, and so parse all texts before it joins the few suspects.
    none = F.array().cast("array<string>")
    texts = texts.select(
        "doc",
        F.coalesce(template(F.col("text")), none).alias("words"),
        F.coalesce(values(F.col("text")), none).alias("values"),
    )

    def part(column: str, start: str) -> Column:
        return F.slice(column, F.col(start) + 1, window)

    words_of_both = F.arrays_zip(
        part("item_words", "item_at").alias("kind"),
        part("item_values", "item_at").alias("old"),
        part("values", "at").alias("new"),
    )
    slots = F.filter(words_of_both, lambda w: w["kind"].isin(*_PLACEHOLDERS))
    aligned = (
        found.join(enough, ["doc", "item_id"])
        .join(texts, "doc")
        .join(counted_broadcast(items, array="item_words"), "item_id")
        .where(part("words", "at") == part("item_words", "item_at"))
        .select(
            "doc",
            "item_id",
            "n_windows",
            "item_at",
            (F.col("at") - F.col("item_at")).alias("shift"),
            (F.size("item_words") / 2).alias("near"),
            # Values hold no spaces.
            F.transform(slots, lambda w: F.concat(w["kind"], F.lower(w["old"]), F.lit(" "), F.lower(w["new"]))).alias("pairs"),
        )
        .groupBy("doc", "item_id", "n_windows", "near", "shift")
        .agg(F.collect_set("item_at").alias("places"), _union(F.collect_set("pairs")).alias("pairs"))
    )
    leaks = _leaking(aligned)
    others = benchmark.select("item_id", values(F.lower("text")).alias("sequence")).dropDuplicates(["item_id"])
    others = others.where("item_id is not null and size(sequence) > 0").join(searched, "item_id", "left_anti")
    lengths = [n for (n,) in others.select(F.least(F.size("sequence"), F.lit(window))).distinct().collect()]
    if lengths:
        leaks = leaks.union(_exact_copies(docs.select(F.col(id_col).alias("doc"), text_col), text_col, others, lengths))
    return leaks.select(F.col("doc").alias(id_col), "item_id", "share", "n_changed")


def _exact_copies(docs: DataFrame, text_col: str, items: DataFrame, lengths: list[int]) -> DataFrame:
    """(doc, item_id, share, n_changed) where a document has an item's whole sequence of words.

    `lengths` are those of the items' beginnings, which are looked up before whole sequences are compared.
    """
    sequences = docs.where("doc is not null").select("doc", values(F.lower(text_col)).alias("sequence"))
    none = F.array().cast("array<bigint>")
    starts = F.flatten(F.array(*(F.coalesce(_window_hashes("sequence", n), none) for n in sorted(lengths))))
    beginning = F.slice("sequence", 1, max(lengths))
    keys = items.select("item_id", F.xxhash64(beginning).alias("hash"))
    found = sequences.select("doc", F.explode(F.array_distinct(starts)).alias("hash"))
    found = stored(found.join(counted_broadcast(keys), "hash").select("doc", "item_id").distinct(), "exact-matches")

    def spaced(name: str) -> Column:
        return F.concat(F.lit(" "), F.array_join("sequence", " "), F.lit(" ")).alias(name)

    whole = items.select("item_id", spaced("item"))
    both = sequences.select("doc", spaced("text")).join(counted_broadcast(found), "doc").join(whole, "item_id")
    copies = both.where(F.contains("text", "item")).select("doc", "item_id").distinct()
    return copies.select("doc", "item_id", F.lit(1.0).alias("share"), F.lit(0).cast("long").alias("n_changed"))


def _union(arrays: Column) -> Column:
    return F.array_distinct(F.flatten(arrays))


def _leaking(aligned: DataFrame) -> DataFrame:
    """(doc, item_id, share, n_changed) of the best occurrence, from the matches of each alignment."""
    # Ranges of alignments overlap by half, so those within a quarter of the item's length share one.
    shift, step = F.col("shift"), F.col("shift") / F.col("near")
    ranges = [shift.cast("long"), F.floor(step), F.floor(step + 0.5), F.lit(0).cast("long")]
    occurrence = F.explode(F.array(*(F.struct(F.lit(k).alias("kind"), r.alias("at")) for k, r in enumerate(ranges))))
    occurrences = (
        aligned.withColumn("occurrence", occurrence)
        .groupBy("doc", "item_id", "n_windows", "occurrence")
        .agg(
            F.size(_union(F.collect_list("places"))).alias("matched"),
            _union(F.collect_list("pairs")).alias("pairs"),
        )
        .where(F.col("matched") >= SHARE * F.col("n_windows"))
    )

    def old(pair: Column) -> Column:
        return F.substring_index(pair, " ", 1)

    def new(pair: Column) -> Column:
        return F.concat(F.substring(pair, 1, 1), F.substring_index(pair, " ", -1))

    n_old, n_new = (F.size(F.array_distinct(F.transform("pairs", side))) for side in (old, new))
    n_changed = F.size(F.filter("pairs", lambda p: old(p) != new(p))).cast("long")
    best = F.min(F.struct((-F.col("matched") / F.col("n_windows")).alias("missing"), n_changed.alias("n_changed")))
    return (
        occurrences.where((F.size("pairs") == n_old) & (F.size("pairs") == n_new))
        .groupBy("doc", "item_id")
        .agg(best.alias("best"))
        .select("doc", "item_id", (-F.col("best.missing")).alias("share"), "best.n_changed")
    )
