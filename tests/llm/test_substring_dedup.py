import random

import numpy as np

from pricekpi.llm.substring_dedup import WINDOW, _runs, remove_repeats
from pricekpi.llm.words import Words


def expected(rows: list[tuple]) -> dict:
    words = {(i, t): (t or "").encode().split() for i, t in rows}
    first = {}
    for (i, _), w in words.items():
        for k in range(len(w) - WINDOW + 1):
            key = tuple(w[k : k + WINDOW])
            first[key] = min(first.get(key, i), i)
    out = {}
    for (i, t), w in words.items():
        gone = set()
        for k in range(len(w) - WINDOW + 1):
            if first[tuple(w[k : k + WINDOW])] < i:
                gone |= set(range(k, k + WINDOW))
        out[i, t] = (len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode())
    return out


def found(docs) -> list:
    return [((r.row.doc_id, r.row.text), tuple(r.left)) for r in remove_repeats(docs).collect()]


def test_against_comparing_all_windows(spark):
    draw = random.Random(3)
    passages = [" ".join(draw.choices("abcdefg", k=draw.randint(5, 40))) for _ in range(12)]
    rows = [(i, draw.choice([" ", "\n", "\t "]).join(draw.choices(passages, k=draw.randint(1, 5)))) for i in range(80)]
    rows += [(100, "same " * 60), (101, "same " * 40), (102, ""), (103, None), (104, "é\x1c" * 3 + " wörter"), (90, "x" * 3_000_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    result = found(docs)
    assert len(result) == len(rows) and dict(result) == expected(rows)
    assert sum(r[1][1] for r in result) > 100


def test_layout_outside_removed_passages_stays(spark):
    passage = " ".join(map(str, range(30)))
    text = f"# Heading\n\n  indented é line\n\n{passage}\n\tnext\tline\n" + passage.replace(" ", "\n") + "\n\nend \n"
    docs = spark.createDataFrame([(1, passage), (2, text), (3, " kept \n as it is ")], "doc_id long, text string")
    left = {r.row.doc_id: r.left for r in remove_repeats(docs, layout=True).collect()}
    assert left[2].kept_text == "# Heading\n\n  indented é line\n\n\tnext\tline\n\nend \n".replace("\n\n\tnext", "\n\nnext")
    assert (left[2].n_removed, left[1].kept_text, left[3].kept_text) == (60, passage, " kept \n as it is ")


def test_null_and_repeated_ids_and_clashing_columns(spark):
    text = " ".join(map(str, range(20)))
    rows = [(None, text, "a"), (5, text, "b"), (5, text, "c"), (5, text + " more", "d"), (7, text, "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    left = {r.row.spans: r.left.n_removed for r in remove_repeats(docs).collect()}
    assert left == {"a": 0, "b": 0, "c": 0, "d": 0, "e": 20}
    assert found(docs.limit(0)) == []


def _often_smallest() -> str:
    """A pair of words with so small a hash that it is the minimiser of most windows that have it."""
    return min((f"of {i}" for i in range(2000)), key=lambda pair: Words([pair.encode()]).window_hashes(2)[0])


def test_windows_of_a_common_minimiser_are_spread():
    draw, pair = random.Random(5), _often_smallest()
    words = Words([" ".join(f"{pair} {draw.randint(0, 10**6)}" for _ in range(60)).encode() for _ in range(200)])

    def largest_share(common: np.ndarray | None = None) -> float:
        _, n, low = _runs(words, WINDOW, common)
        assert n.sum() == 200 * (180 - WINDOW + 1)
        return np.bincount(np.unique(low, return_inverse=True)[1], n).max() / n.sum()

    assert largest_share() > 0.9
    assert largest_share(Words([pair.encode()]).window_hashes(2)) < 0.01


def test_passage_around_a_common_pair(spark):
    draw, pair = random.Random(6), _often_smallest()
    rows = [(i, " ".join(f"{pair} {draw.randint(0, 300)}" for _ in range(60))) for i in range(300)]
    rows += [(i + 300, f"new {rows[i][1]} words") for i in range(0, 300, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    assert dict(found(docs)) == expected(rows)
