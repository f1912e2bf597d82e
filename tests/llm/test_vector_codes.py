import random

import numpy as np

from pricekpi.llm.vector_codes import Nearest, compressed


def expected(rows: list[tuple], parts: int, entries: int, rounds: int) -> tuple[dict, np.ndarray]:
    """Every part compared with every entry, in each round."""
    x = np.array([v for _, v in sorted(rows)]).reshape(len(rows), parts, -1)
    book = x[:entries].transpose(1, 0, 2).copy()
    for k in range(rounds + 1):
        distance = ((x[:, :, None] - book[None]) ** 2).sum(3)
        entry = distance.argmin(2)
        for p in range(parts):
            for e in range(book.shape[1]) if k < rounds else ():
                if len(own := x[entry[:, p] == e, p]):
                    book[p, e] = own.sum(0) // len(own)
    return {i: (bytes(e.tolist()), int(d.min(1).sum())) for (i, _), e, d in zip(sorted(rows), entry, distance)}, book


def test_against_comparing_with_every_entry(spark):
    draw = random.Random(9)
    centres = [[draw.randint(-300, 300) for _ in range(12)] for _ in range(40)]
    rows = [(i, [x + draw.randint(-30, 30) for x in draw.choice(centres)]) for i in range(600)]
    rows += [(i, [draw.randint(0, 2) for _ in range(12)]) for i in range(600, 700)]  # many ties
    rows += [(i, centres[0]) for i in range(700, 800)]
    for rounds in (1, 4):
        codes, book = compressed(spark.createDataFrame(rows, "id long, v array<int>").repartition(3), "id", "v", (), 4, 32, rounds)
        known, entries = expected(rows, 4, 32, rounds)
        assert (book == entries).all()
        assert {r.id: (bytes(r.code), r.error) for r in codes.collect()} == known


def test_bounds_spare_most_distances():
    draw = np.random.default_rng(1)
    x, book = draw.integers(-500, 500, (2000, 4)), draw.integers(-500, 500, (64, 4))
    state = Nearest.measured(x, book, 8)
    moved = book + draw.integers(-3, 4, book.shape)
    needed = state.after_move(x, moved, np.sqrt(((moved - book) ** 2).sum(1)))
    assert (needed == 1).mean() > 0.8
    assert (state.near[:, 0] == ((x[:, None] - moved) ** 2).sum(2).argmin(1)).all()


def test_missing_values_few_rows_and_kept_columns(spark):
    rows = [(1, [1, 2], "a"), (2, None, "b"), (None, [9, 9], "c"), (3, [1, None], "d"), (4, [7], "e"), (5, [], "f")]
    codes, book = compressed(spark.createDataFrame(rows, "id long, vector array<int>, error string"), "id", "vector", ("error",), 2)
    assert {(r.id, r.row.error, r.error) for r in codes.collect()} == {(1, "a", 0), (4, "e", 0), (5, "f", 0)}
    assert book.shape == (2, 3, 1)
    assert compressed(spark.createDataFrame([], "id long, vector array<int>"), "id", "vector")[0].count() == 0
