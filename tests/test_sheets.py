"""Sheet-level operators on small grids built by the tests (all values made up)."""

from pricekpi.operators import sheets
from pricekpi.sources.tables import SHEET_ROWS

HEADER = ["Data", "À vista R$"]


def grid(spark, workbooks):
    rows = [("corn", path, n, cells) for path, body in workbooks.items() for n, cells in body]
    return spark.createDataFrame(rows, SHEET_ROWS)


def test_duplicate_content_ignores_order_and_headers(spark):
    a = [(4, HEADER), (5, ["01/2020", "10"]), (6, ["02/2020", "11"]), (7, ["02/2020", "11"])]
    b = [(1, ["title"]), (4, ["À vista R$", "Data"]), (5, ["11", "02/2020"]), (9, ["10", "1/2020"]), (12, ["11", "02/2020"])]
    c = [(4, HEADER), (5, ["01/2020", "10"]), (6, ["02/2020", "11"])]  # one repeat fewer
    d = [(4, HEADER), (5, ["01/2020", "10.0"]), (6, ["02/2020", "11"]), (7, ["02/2020", "11"])]  # other text
    e = [(4, HEADER), (5, ["Total", "99"])]  # no dated rows: never a duplicate
    f = [(4, HEADER), (5, ["Total", "99"])]
    clean = sheets.sheet_clean(grid(spark, {"a": a, "b": b, "c": c, "d": d, "e": e, "f": f}))
    got = sorted(tuple(r) for r in sheets.duplicate_workbook_content(clean).collect())
    assert got == [("a", "a", 2), ("b", "a", 2)]


def test_header_must_be_first_two_cells(spark):
    ok = [(4, ["À vista R$", "Data", "x"]), (5, [" 12.5 ", "3/2021"])]
    late = [(4, ["x", "Data", "À vista R$"]), (5, ["a", "03/2021", "1"])]
    missing = [(5, ["03/2021", "1"])]
    rows = grid(spark, {"ok": ok, "late": late, "missing": missing})
    clean = [(r.path, r.row_no, r.month.isoformat(), r.price_text, r.price, r.ok) for r in sheets.sheet_clean(rows).collect()]
    assert clean == [("ok", 5, "2021-03-01", " 12.5 ", 12.5, True)]
    valid = {r.path: r.valid for r in sheets.sheet_headers(rows).collect()}
    assert valid == {"ok": True, "late": False, "missing": False}


def test_short_rows_and_bad_prices(spark):
    body = [(4, HEADER), (5, ["01/2020"]), (6, ["02/2020", ""]), (7, ["03/2020", "1.234,56"]), (8, []), (9, ["13/2020", "5"])]
    rows = grid(spark, {"w": body})
    clean = sorted((r.row_no, r.price_text, r.price, r.ok) for r in sheets.sheet_clean(rows).collect())
    assert clean == [(5, None, None, True), (6, "", None, True), (7, "1.234,56", None, False)]
    dropped = sorted((r.row_no, r.date_text, r.price_text) for r in sheets.sheet_dropped_rows(rows).collect())
    assert dropped == [(8, None, None), (9, "13/2020", "5")]


def test_windows_get_a_bounded_number_of_rows(spark, monkeypatch):
    books = {f"book {i}": [(4, HEADER), (5, ["01/2020", str(i)]), (6, ["02/2020", "1"])] for i in range(20)}
    rows = grid(spark, books)
    expected = sorted(tuple(r) for r in sheets.sheet_clean(rows).collect())
    monkeypatch.setattr(sheets, "WINDOW_ROWS", 3)
    clean = sheets.sheet_clean(rows)
    assert clean.rdd.getNumPartitions() == 20 and sorted(tuple(r) for r in clean.collect()) == expected
