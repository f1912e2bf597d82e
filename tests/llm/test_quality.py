import random

from pricekpi.llm.quality import score_documents


def made_up_documents() -> tuple[list, list]:
    """Texts invented for the test: bad ones shout, toxic ones hold one of three invented insults."""
    draw, rows, labels = random.Random(4), [], []
    for i in range(600):
        words = ["".join(draw.choices("abcdefgh", k=4)) for _ in range(40)]
        bad, toxic = draw.random() < 0.3, draw.random() < 0.2
        if toxic:
            for _ in range(3):
                words[draw.randrange(40)] = draw.choice(["zorgle", "quibbor", "vexlat"])
        text = " ".join(w.upper() + "!!" if bad else w for w in words)
        rows.append((i, text, "clean.example" if i % 3 else "mixed.example", draw.choice(["en", "de", None])))
        labels.append((i, int(not bad), int(toxic)))
    return rows, labels


def test_held_out_documents(spark):
    rows, labels = made_up_documents()
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    known = spark.createDataFrame(labels[:400], "doc_id long, quality int, toxic int")
    found = {r.doc_id: r for r in score_documents(docs, known).collect()}
    right = [(found[i].quality >= 0.5) == q and (found[i].toxic >= 0.5) == t for i, q, t in labels[400:]]
    assert len(found) == 600 and sum(right) / len(right) > 0.95


def test_texts_without_evidence_follow_their_site(spark):
    rows, labels = made_up_documents()
    rows = [(i, t, "good" if q else "bad", None) for (i, t, *_), (_, q, _) in zip(rows, labels, strict=True)]
    rows += [(1000, None, "good", None), (1001, "", "bad", None), (1002, None, "unknown", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    found = {r.doc_id: r.quality for r in score_documents(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()}
    assert found[1000] > found[1002] > found[1001]


def test_odd_labels_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a", "s", "x"), (1, "a", "s", "x"), (None, "b", None, "x")], "doc_id long, text string, source string, evidence string")
    labels = spark.createDataFrame([(1, None, 3), (1, 1, None), (77, 0, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    found = score_documents(docs, labels, sites=["source"]).collect()
    assert len(found) == 3 and all(0 < r.quality < 1 and 0 < r.toxic < 1 for r in found)
    assert {r.quality for r in score_documents(docs, labels.limit(0), sites=["source"]).collect()} == {0.5}
    assert score_documents(docs.limit(0), labels, sites=["source"]).count() == 0
