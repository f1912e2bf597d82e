import random

import numpy as np

from pricekpi.llm import near_duplicates as near
from pricekpi.llm.components import components


def shingles(text: str | None) -> frozenset:
    w = (text or "").encode().lower().split()
    return frozenset(tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))) if w else frozenset()


def expected(rows: list[tuple]) -> dict:
    """Groups by comparing all pairs."""
    sets = {i: shingles(t) for i, t in rows}
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 75 * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def corpus() -> list[tuple]:
    draw = random.Random(11)
    rows = [(1000, None), (1001, ""), (1002, " \n"), (1003, "two words"), (1004, "Two  WORDS"), (1005, "É a"), (1006, "é a")]
    for base in range(12):
        words = [str(draw.randrange(10**6)) for _ in range(draw.choice([6, 30, 150]))]
        for _ in range(draw.choice([1, 2, 15])):
            changed = list(words)
            for _ in range(draw.choice([0, 0, 1, 2, 4])):
                changed[draw.randrange(len(changed))] = "new" + str(draw.random())
            rows.append((len(rows) * 7 % 997 + base * 1000 + 2000, " ".join(changed)))
    return rows


def groups(docs) -> dict:
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near.near_duplicates(docs).collect()}


def test_groups_equal_those_of_comparing_all_pairs(spark):
    rows = corpus()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert groups(docs) == expected(rows)


def test_large_nodes_and_groups_are_split(spark, monkeypatch):
    monkeypatch.setattr(near, "NODE", 6)
    monkeypatch.setattr(near, "BLOCK", 8)
    rows = corpus()
    assert groups(spark.createDataFrame(rows, "doc_id long, text string")) == expected(rows)


def test_similar_documents_of_a_large_node_meet(spark, monkeypatch):
    monkeypatch.setattr(near, "NODE", 8)
    monkeypatch.setattr(near, "LEVELS", 0)
    # Made-up signatures: the two of a pair agree in most tokens, but only the first tree brings them together.
    draw = np.random.default_rng(5)
    rows = []
    for doc in range(0, 60, 2):
        one = draw.integers(0, 1 << 32, near.SIGNATURE, np.uint32)
        one[near._ROOTS[0]] = 7
        other = one.copy()
        other[near._ROOTS[1:, 0]] += np.uint32(1)
        rows += [(doc, one.tobytes()), (doc + 1, other.tobytes())]
    links = near.candidate_links(spark.createDataFrame(rows, "doc long, signature binary"))
    assert {tuple(sorted(r)) for r in links.collect()} == {(doc, doc + 1) for doc in range(0, 60, 2)}


def test_null_and_repeated_ids_and_empty_tables(spark):
    rows = [(None, "a b c", 1), (4, "a b c", 2), (4, "a b c", 3), (9, "a b c", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    found = sorted((tuple(r) for r in near.near_duplicates(docs).collect()), key=str)
    assert found == [(4, 1, 4, True), (4, 1, 4, True), (9, 1, 4, False), (None, 1, None, True)]
    assert near.near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 90), (7, 7), (5, 4)]
    found = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {i: 0 for i in range(41)} | {90: 90, 100: 90}
