import random

from pyspark.sql import functions as F

from pricekpi.llm import vector_search
from pricekpi.llm.vector_search import top_k

SCHEMA = "id long, vector array<long>, score string"


def expected(documents: list[tuple], queries: list[tuple], k: int) -> set:
    out = set()
    for q, v, _ in queries:
        scores = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w, _ in documents if i != q)
        out |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:k])}
    return out


def found(spark, documents: list[tuple], queries: list[tuple], k: int) -> list:
    tables = [spark.createDataFrame(rows, SCHEMA).repartition(3) for rows in (documents, queries)]
    return [tuple(r) for r in top_k(*tables, k, "id", "vector").collect()]


def test_against_scoring_every_pair(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_DOCS", 16)
    draw = random.Random(5)
    centres = [[draw.randint(-100, 100) for _ in range(8)] for _ in range(12)]
    rows = [(i, [x + draw.randint(-3, 3) for x in centres[i % 12]], "made up") for i in range(300)]
    rows += [(i, centres[0], None) for i in range(300, 380)]  # ties
    rows += [(400, [5], None), (401, [0] * 8, None), (402, [], None), (403, [3] * 12, None), (404, [2**33, -(2**33)], None)]
    queries = [r for r in rows if r[0] % 10 == 0 or r[0] > 400]
    result = found(spark, rows, queries, 5)
    assert len(result) == 5 * len(queries) and set(result) == expected(rows, queries, 5)


def test_blocks_that_cannot_match_are_not_asked_for(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_DOCS", 50)
    rows = [(i, [100 * (i // 50 == k) for k in range(8)]) for i in range(400)]
    index = vector_search.block_index(spark.createDataFrame(rows, "id long, vector array<long>")).cache()
    bounds = spark.sparkContext.broadcast(vector_search.Bounds(index))
    query = spark.createDataFrame([(0, [100] + [0] * 7, 5000)], "id long, vector array<long>, least long")
    assert index.count() >= 8 and vector_search._requests(query, bounds, 0, None).count() == 1


def test_missing_values_and_small_tables(spark):
    rows = [(1, [1, 2], "a"), (2, None, "b"), (None, [9, 9], "c"), (3, [1, None], "d"), (4, [1, 1], "e")]
    documents = spark.createDataFrame(rows, SCHEMA)
    assert {tuple(r) for r in top_k(documents, documents, 5, "id", "vector").collect()} == {(1, 1, 4, 3), (4, 1, 1, 3)}
    assert top_k(documents, documents.where(F.lit(False)), 5, "id", "vector").count() == 0
    assert top_k(documents.where(F.lit(False)), documents, 5, "id", "vector").count() == 0
