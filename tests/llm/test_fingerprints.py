import random

from pricekpi.llm.fingerprints import fingerprint, fingerprints, likeness, likeness_of


def test_equal_passages_share_names_wherever_they_stand():
    draw = random.Random(2)
    a, b, c = ("".join(draw.choices("abcdefgh ", k=4000)) for _ in range(3))
    one, two, moved, other = fingerprints([a + b, a + b, "xyz" + c[:997] + a + b, c])
    assert one == two and likeness_of(one, two) == 1
    assert likeness_of(one, moved) > 0.6 and likeness_of(one, other) < 0.1
    half, third = fingerprints([a + c, b])
    assert 0.15 < likeness_of(one, half) < 0.55 and 0.3 < likeness_of(one, third) < 0.7


def test_a_text_does_not_depend_on_its_neighbours():
    texts = ["", "a", "aa", "ab", "aaaaaaaaaaaa", "abababab", "é" * 50 + "x", "🙂 text", "\x00\x00", "some longer text, as it is"]
    together = fingerprints(texts + texts[::-1])
    assert together == [fingerprints([t])[0] for t in texts + texts[::-1]]
    assert len(set(together)) == len(texts) and together[0] == b""


def test_columns(spark):
    rows = [(None, "a"), ("", None), ("same", "same"), ("word " * 200_000, "b")]
    docs = spark.createDataFrame(rows, "text string, fingerprint string")
    found = docs.select(likeness(fingerprint("text"), fingerprint("fingerprint"))).collect()
    assert [r[0] for r in found] == [0.0, 1.0, 1.0, 0.0]
    assert docs.limit(0).select(fingerprint("text")).count() == 0
