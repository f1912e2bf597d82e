import pytest
from pyspark.sql import functions as F

from pricekpi.llm.sharding import Shard, even_tree, shard_of, with_slots


def placed(spark, tree, rows: int = 20_000) -> dict:
    return {r[0]: r[1] for r in spark.range(rows).select("id", shard_of(F.col("id"), tree)).collect()}


def test_shares_follow_weights(spark):
    tree = [Shard("a", "r1", 0, 1), Shard("a", "r1", 1, 2), Shard("b", "r2", 2, 5), Shard("b", "r2", 3, 0)]
    counts = list(placed(spark, tree).values())
    assert [round(8 * counts.count(k) / len(counts), 1) for k in range(3)] == pytest.approx([1, 2, 5], abs=0.2)
    assert 3 not in counts


def test_movement_stays_in_subtrees_whose_weights_change(spark):
    tree = even_tree(16)
    before = placed(spark, tree)
    own_region = placed(spark, [*tree, Shard("new", "new", 16)])
    assert {own_region[k] for k in before if own_region[k] != before[k]} == {16}
    same_region = placed(spark, [*tree, Shard("region1", "rack2", 16)])
    assert all(same_region[k] == before[k] or same_region[k] >= 8 for k in before)


def test_slots_have_no_gaps(spark):
    rows = [(i % 50 if i % 7 else None, i) for i in range(500)]
    docs = spark.createDataFrame(rows, "doc_id long, s int").withColumn("shard", shard_of(F.col("doc_id"), even_tree(3)))
    found: dict = {}
    for r in with_slots(docs, "doc_id").collect():
        found.setdefault(r.shard, []).append(r.slot)
    assert sum(map(len, found.values())) == 500 and all(sorted(s) == list(range(len(s))) for s in found.values())
    assert with_slots(docs.limit(0), "doc_id").count() == 0


def test_a_tree_needs_a_weight():
    with pytest.raises(ValueError, match="positive weight"):
        shard_of(None, [Shard("a", "b", 0, 0)])
