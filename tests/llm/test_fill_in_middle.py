import hashlib
import random
import re

from pyspark.sql import functions as F

from pricekpi.llm.fill_in_middle import fill_in_middle, restored


def expected(i, text: str | None) -> tuple:
    text = text or ""
    tokens = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if i is None else i}".encode()).hexdigest()
    one, two, three, four = (int(digest[k : k + 8], 16) for k in range(0, 32, 8))
    first, second = sorted(x % (len(tokens) + 1) for x in (one, two))
    if not text or re.search("<[PSM]>", text) or three % 100 >= 90:
        return len(tokens), "plain", None, None, text
    a, b, c = ("".join(x) for x in (tokens[:first], tokens[first:second], tokens[second:]))
    if four % 100 < 20:
        return len(tokens), "spm", len(a), len(b), f"<S>{c}<P>{a}<M>{b}"
    return len(tokens), "psm", len(a), len(b), f"<P>{a}<S>{c}<M>{b}"


def test_against_cutting_the_list_of_tokens(spark):
    draw = random.Random(2)
    passages = ["".join(draw.choices("abcXYZ \n.é字😀<P", k=draw.randint(1, 9000))) for _ in range(15)]
    rows = [(i, "".join(draw.choices(passages, k=draw.randint(1, 5)))) for i in range(150)]
    rows += [(200, "letters" * 40_000), (201, "é" * 100_000), (202, ""), (203, None), (None, "no id"), (5, "same id")]
    rows += [(204, "has a <M> marker"), (205, "x"), (206, "<"), (207, "<P <S <M"), (208, "ends in <")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("form", F.lit("clash")).repartition(3)
    found = fill_in_middle(docs).withColumn("back", restored(F.col("output"), F.col("form"))).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == expected(r.row.doc_id, r.row.text)
        assert r.back == (r.row.text or "")
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.limit(0)).collect() == []
