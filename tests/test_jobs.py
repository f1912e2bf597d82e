"""Jobs that write, restart, replay or fail: checked against brute force and round trips."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from pricekpi.operators.history import history_load
from pricekpi.plans import queries
from pricekpi.plans.refresh import build_refresh, run_refresh
from pricekpi.plans.replay import build_replay
from pricekpi.plans.single import SeriesNotComputable
from pricekpi.sources.tables import InputTables
from tests.fixtures import GOLDEN_FEED, GOLDEN_SHEET, feed_body, write_tables

RUN_DATE = "2024-11-06"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_refresh_refuses_output_inside_inputs(spark, scratch):
    root = write_tables(spark, str(scratch / "in"))
    with pytest.raises(ValueError, match="overlaps"):
        run_refresh(spark, root, os.path.join(root, "sheet_rows.parquet", "out"), RUN_DATE)
    with pytest.raises(ValueError, match="overlaps"):
        run_refresh(spark, root, root, RUN_DATE)


def test_refresh_writes_table_side_table_and_shape(spark, scratch):
    root = write_tables(spark, str(scratch / "in"))
    out = str(scratch / "out" / "kpi")
    result = run_refresh(spark, root, out, RUN_DATE)
    expected = build_refresh(InputTables(spark, root), RUN_DATE).table
    assert rows(spark.read.parquet(result.table_path)) == rows(expected)
    assert (result.rows, result.columns) == (6, 9)
    assert spark.read.parquet(result.quarantine_path).count() == 0


def _replay_inputs(spark, root):
    second_sheet = [(4, ["À vista R$", "Data"]), (5, ["100", "10/2022"]), (6, ["0", "11/2022"]), (7, ["50", "12/2022"])]
    revised = [(d, str(float(v) + 0.1)) for d, v in GOLDEN_FEED]
    no_anchor = [(d, v) for d, v in GOLDEN_FEED if d != "01/12/2022"]
    responses = [
        (1, "cpi", "u", dt.datetime(2024, 1, 10, 8), 200, feed_body(GOLDEN_FEED[:4]), None),
        (2, "cpi", "u", dt.datetime(2024, 1, 12, 8), 500, "<html>error</html>", None),
        (3, "cpi", "u", dt.datetime(2024, 1, 15, 8), 200, feed_body(GOLDEN_FEED), None),
        (4, "cpi", "u", dt.datetime(2024, 1, 15, 9), 200, feed_body(revised), None),
        (5, "cpi", "u", dt.datetime(2024, 2, 1, 9), 200, feed_body(no_anchor), None),
        (6, "late", "u", dt.datetime(2024, 1, 20, 9), 200, feed_body(GOLDEN_FEED[2:]), None),
    ]
    catalog = [
        (1, "wb/a.xlsx", "fed_cattle", "m", "BRL", "cpi", "Cattle", "Spot", "15 kg", dt.datetime(2020, 1, 1)),
        (2, "wb/b.xlsx", "soybean", None, "BRL", "late", None, "Spot", "60 kg", dt.datetime(2020, 1, 1)),
        (3, "wb/b.xlsx", "soybean", None, "BRL", "cpi", "Soy", None, "60 kg", dt.datetime(2020, 1, 1)),
    ]
    return write_tables(
        spark, root, sheets={"wb/a.xlsx": GOLDEN_SHEET, "wb/b.xlsx": second_sheet}, catalog=catalog, responses=responses
    )


def test_single_series_matches_refresh_and_names_failures(spark, scratch):
    root = write_tables(spark, str(scratch / "in"))
    got = rows(queries.single_series_kpi(spark, root, 1, RUN_DATE))
    full = build_refresh(InputTables(spark, root), RUN_DATE).table.filter("series_id = 1").drop("series_id")
    assert got == rows(full)

    no_anchor = [(10, "cpi", "u", dt.datetime(2024, 1, 1), 200, feed_body(GOLDEN_FEED[:3]), None)]
    broken = write_tables(spark, str(scratch / "broken"), responses=no_anchor)
    with pytest.raises(SeriesNotComputable, match="2022-12-01"):
        queries.single_series_kpi(spark, broken, 1, RUN_DATE)


def test_history_load_fails_naming_the_line(spark, scratch):
    history = [(41, 1, "2024-01-01", None, None, None, 1.0, None, None, None),
               (42, 1, "2024/02/01", None, None, None, 1.0, None, None, None)]
    root = write_tables(spark, str(scratch / "in"), history=history)
    with pytest.raises(Exception, match="line_id 42"):
        history_load(InputTables(spark, root).kpi_history()).collect()


def test_approximate_distinct_workbooks_within_five_percent(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    got = {r.commodity: r.workbooks for r in queries.approx_workbooks_per_commodity(spark, path).collect()}
    exact = {
        r.commodity: r.n
        for r in spark.read.parquet(os.path.join(path, "sheet_rows.parquet"))
        .groupBy("commodity").agg(F.countDistinct("path").alias("n")).collect()
    }
    assert got.keys() == exact.keys()
    for commodity, n in exact.items():
        assert abs(got[commodity] - n) <= 0.05 * n


def test_approximate_quartiles_within_rank_bound(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    table = queries.refreshed_table(spark, path)
    catalog = InputTables(spark, path).series_catalog()
    values = {}
    for r in table.join(catalog.select("series_id", "commodity"), "series_id").collect():
        c = r.cmdty_var_mes_perc
        if c is not None and c == c and abs(c) != float("inf"):
            values.setdefault(r.commodity, []).append(c)
    for r in queries.approx_change_quartiles(spark, path).collect():
        xs = sorted(values[r.commodity])
        n = len(xs)
        assert r.n == n
        for p, q in ((0.25, r.q1), (0.5, r.q2), (0.75, r.q3)):
            target = max(1, -(-int(p * n * 1000000) // 1000000))
            ranks = [i + 1 for i, x in enumerate(xs) if x == q]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9
