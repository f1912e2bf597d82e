"""Repaired series come out as from sound inputs; all others stay as they are."""

import datetime as dt
import os

from pyspark.sql import functions as F
from pricekpi.plans import queries
from pricekpi.plans.refresh import build_refresh
from pricekpi.plans.repairs import build_repaired, repaired_price
from pricekpi.sources.tables import INDEX_RESPONSES, InputTables
from tests.fixtures import GOLDEN_FEED, GOLDEN_SHEET, HEADER, feed_body, write_tables
from tests.test_jobs import rows

RUN_DATE = "2024-11-06"


def _tables(spark, folder, sheets: dict, feeds: dict) -> InputTables:
    catalog = [
        (i, path, "soybean", None, "BRL", "late" if path == "late" else "cpi", "Soy", "Spot", "60 kg", dt.datetime(2020, 1, 1))
        for i, path in enumerate(sheets)
    ]
    responses = [(k, code, code, dt.datetime(2024, 1, k), 200, feed_body(f), None) for k, (code, f) in enumerate(feeds.items(), 1)]
    root = write_tables(spark, str(folder), sheets, catalog, responses)
    old = [(9, "late", "late", dt.datetime(2023, 1, 9), 200, feed_body(GOLDEN_FEED[:4]), None)]
    spark.createDataFrame(old, INDEX_RESPONSES).write.parquet(f"{root}/index_archive.parquet")
    return InputTables(spark, root)


def test_repaired_series_equal_those_of_sound_inputs(spark, scratch):
    def sheet(*prices):
        return [(5 + k, [f"{9 + k:02}/2022", p]) for k, p in enumerate(prices)]

    head = [(4, HEADER)]
    sound = {
        "sound": GOLDEN_SHEET,
        "moved": head + sheet("10", "11", "12"),
        "text": head + sheet("1234.56", "", "12.5", "7"),
        "late": head + sheet("10", "20"),
    }
    faulty = sound | {
        "moved": [(2, ["Data"]), (7, ["À vista US$", "À vista R$", None, "Data"]), (8, ["1", "10", None, "09/2022"]), (9, ["1", "R$ 11", None, "10/2022"]), (10, ["1", "12", None, "11/2022"])],
        "text": head + sheet("R$ 1.234,56", "n/d", "12,5", "7"),
        "hopeless": [(4, ["Month", "Price"]), (5, ["09/2022", "1"])],
    }
    feeds = {"cpi": GOLDEN_FEED, "late": GOLDEN_FEED}
    without_anchor = {"cpi": GOLDEN_FEED, "late": [r for r in GOLDEN_FEED if r[0] != "01/12/2022"]}
    expected = build_refresh(_tables(spark, scratch / "sound", sound, feeds), RUN_DATE).table
    tables = _tables(spark, scratch / "faulty", faulty, without_anchor)
    got = build_repaired(tables, RUN_DATE)
    assert rows(got.table.drop("repaired")) == rows(expected)
    assert {r.series_id for r in got.table.where("repaired").collect()} == {1, 2, 3}
    assert rows(got.quarantine.select("path", "reason")) == [("hopeless", "bad_header")]
    repairs = {tuple(r) for r in got.repairs.collect()}
    assert {(2, "bad_price", "R$ 1.234,56", "1234.56"), (2, "bad_price", "n/d", ""), (3, "no_anchor", None, "1.5")} <= repairs
    assert {(s, f) for s, f, *_ in repairs} == {(1, "bad_header"), (1, "bad_price"), (2, "bad_price"), (3, "no_anchor")}


def test_price_texts(spark):
    cases = {
        "310.5": "310.5", " 7 ": " 7 ", None: None, "": "", "R$ 12": "12", "1 234,5": "1234.5", "1.234.567,8": "1234567.8",
        "12.34,5": "", "1,2,3": "", "-": "", "n/d": "", "1.234": "1.234", ",5": "", "12,": "",
    }
    found = spark.createDataFrame([(c,) for c in cases], "t string").select("t", repaired_price(F.col("t")).alias("r"))
    assert {r.t: r.r for r in found.collect()} == cases


def test_sheets_are_mended_once(spark, scratch):
    tables = _tables(spark, scratch / "in", {"wb.xlsx": GOLDEN_SHEET}, {"cpi": GOLDEN_FEED})
    result = build_repaired(tables, "2024-11-06")
    for table in (result.table, result.repairs, result.quarantine):
        assert not any("/sheet_rows.parquet" in file for file in table.inputFiles())
