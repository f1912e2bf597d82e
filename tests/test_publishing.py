"""Published tables under a name, and refreshes that write only what changed."""

import datetime as dt
import os

from pyspark.sql import functions as F

from pricekpi.operators.sheets import latest_archived
from pricekpi.plans import queries
from pricekpi.plans.incremental import refresh_changed
from pricekpi.plans.refresh import build_refresh
from pricekpi.sources.tables import FrameTables, InputTables
from tests.fixtures import GOLDEN_FEED, GOLDEN_HISTORY, HEADER, feed_body, write_tables

RUN_DATE = "2024-11-06"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def as_history(table):
    return table.withColumn("line_id", F.lit(0).cast("long")).withColumn("dt_cmdty", F.col("dt_cmdty").cast("string"))


def _tables(spark, folder, prices: dict[str, str], feed=GOLDEN_FEED):
    sheets = {
        f"wb/{p}.xlsx": [(4, HEADER), (5, ["09/2022", "10"]), (6, ["10/2022", price]), (7, ["11/2022", "12"])]
        for p, price in prices.items()
    }
    catalog = [
        (i, f"wb/{p}.xlsx", "soybean", None, "BRL", "cpi", "Soy", "Spot", "60 kg", dt.datetime(2020, 1, 1))
        for i, p in enumerate("abcdefgh")
    ]
    history = [(i, 3, *row[:6], row[6], None) for i, row in enumerate(GOLDEN_HISTORY)]
    responses = [(len(feed), "cpi", "u", dt.datetime(2024, 1, 10, 8), 200, feed_body(feed), None)]
    return InputTables(spark, write_tables(spark, str(folder), sheets, catalog, responses, history))


def test_a_changed_workbook_rewrites_one_bucket_and_equals_a_full_refresh(spark, scratch):
    prices = dict.fromkeys("abcdefgh", "11")
    tables, out = _tables(spark, scratch / "one", prices), str(scratch / "kpi")
    first = refresh_changed(spark, tables, out, RUN_DATE, "changing_kpi", 16)
    before, folders = rows(first.table.read()), first.table.folders()
    assert first.series == 8 and before == rows(build_refresh(tables, RUN_DATE).table)
    again = refresh_changed(spark, tables, out, RUN_DATE)
    assert (again.series, again.buckets) == (0, []) and again.table.folders() == folders

    # One workbook has a new price, one can no longer be read, one is gone.
    for change in ({"c": "13"}, {"d": "n/d"}, {"e": None}):
        prices |= change
        now = _tables(spark, scratch / "-".join(change), {p: v for p, v in prices.items() if v})
        full = build_refresh(now, RUN_DATE, published=as_history(first.table.read()))
        expected, quarantined = rows(full.table), rows(full.quarantine)
        done = refresh_changed(spark, now, out, RUN_DATE, "changing_kpi")
        assert (done.series, len(done.buckets)) == (1, 1)
        assert rows(done.table.read()) == rows(spark.table("changing_kpi")) == expected
        assert rows(done.quarantine.read()) == quarantined
    # A new fetch changes every series of its index.
    assert refresh_changed(spark, _tables(spark, scratch / "feed", prices | {"e": "11"}, GOLDEN_FEED[:-1]), out, RUN_DATE).series == 8


def test_new_landings_give_the_table_of_a_full_refresh(spark, data_root):
    for folder in ("sf0.001", "odd"):
        root = os.path.join(data_root, folder)
        tables = InputTables(spark, root)
        got = queries.kpi_refresh_new_landings(spark, root, RUN_DATE).cache()
        archive, sheet = tables.sheet_archive(), tables.sheet_rows()
        earlier = latest_archived(archive).unionByName(sheet.join(archive, "path", "left_anti"))
        old = build_refresh(
            FrameTables(tables.series_catalog(), earlier, None, tables.index_responses(), tables.kpi_history()), RUN_DATE
        ).table
        assert rows(got.drop("changed")) == rows(build_refresh(tables, RUN_DATE, published=as_history(old)).table)
        values = {(r.series_id, r.dt_cmdty): (r.cmdty_vl_rs_um, r.cmdty_var_mes_perc) for r in old.collect()}
        for r in got.collect():
            same = values.get((r.series_id, r.dt_cmdty)) == (r.cmdty_vl_rs_um, r.cmdty_var_mes_perc)
            assert r.changed != same
        assert 0 < got.where("changed").count() < got.count()
