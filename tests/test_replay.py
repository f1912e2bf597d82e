"""The replay's table, run log and lineage against running every refresh in turn; revisions against a plain loop."""

import datetime as dt
import json
import os
import re

from pyspark.sql import functions as F

from pricekpi.operators import revisions
from pricekpi.plans import queries, replay
from pricekpi.sources.tables import InputTables
from tests.fixtures import HEADER
from tests.test_jobs import _replay_inputs, rows

DAYS = ["2024-01-10", "2024-01-15", "2024-01-20", "2024-02-01"]


def test_fetches_that_list_the_same_months_change_no_row(spark, data_root, monkeypatch):
    tables = InputTables(spark, os.path.join(data_root, "sf0.001"))
    feed = replay.replay_feed(tables.index_responses())
    fewer, every = (f.select("version").distinct().count() for f in (replay.newest_of_each_list(feed), feed))
    assert fewer < 0.7 * every
    got = rows(replay.build_replay(tables))
    monkeypatch.setattr(replay, "newest_of_each_list", lambda f: f)
    assert got == rows(replay.build_replay(tables))


def test_only_the_newest_fetch_decides_months_that_all_fetches_begin_with(spark):
    # Made-up fetches of one index, each with one month more than the last.
    months = [f"01/{m:02}/2022" for m in range(1, 13)] + [f"01/{m:02}/2023" for m in range(1, 7)]
    said = [json.dumps([{"data": d, "valor": "0.5"} for d in months[: 12 + n]]) for n in range(1, 7)]
    fetches = [(n, "a", dt.datetime(2023, n, 20), 200, body) for n, body in enumerate(said, 1)]
    responses = spark.createDataFrame(fetches, "response_id long, index_code string, fetched_at timestamp_ntz, status int, body string")
    feed = replay.replay_feed(responses, "2022-06-01")
    decided = replay.deciding_records(replay.newest_of_each_list(feed)).collect()
    assert sorted((r.version, r.position) for r in decided) == [(6, n) for n in range(1, 19)]


def test_lineage_is_the_same_with_superseded_records(spark, scratch, monkeypatch):
    tables = InputTables(spark, _replay_inputs(spark, str(scratch / "in")))
    found = rows(replay.value_lineage(tables))
    monkeypatch.setattr(replay, "deciding_records", lambda f: f.withColumn("decides", F.lit(True)))
    assert found == rows(replay.value_lineage(tables))


def test_run_log_computes_changes_once(spark, scratch, capsys):
    replay.run_entries(InputTables(spark, _replay_inputs(spark, str(scratch / "in")))).explain()
    assert capsys.readouterr().out.count("Window [last(adjusted") == 1


def _plain_revisions(tables: InputTables) -> set:
    sheets: dict = {}
    for r in tables.sheet_archive().collect():
        sheets.setdefault(r.path, {}).setdefault((0, r.landed_at), {})[r.row_no] = r.cells
    for r in tables.sheet_rows().collect():
        if r.path in sheets:
            sheets[r.path].setdefault((1, None), {})[r.row_no] = r.cells
    out = set()
    for path, landings in sheets.items():
        before = None
        for time, cells in sorted(landings.items(), key=lambda x: (x[0][0], x[0][1] or 0)):
            header = (cells.get(4) or [])[:2]
            if sorted(map(str, header)) != sorted(HEADER[:2]):
                continue
            months: dict = {}
            for row_no in sorted(n for n in cells if n > 4):
                date, price = (dict(zip(header, [*cells[row_no], None, None])).get(h) for h in HEADER[:2])
                if m := re.fullmatch(r"(0?[1-9]|1[0-2])/([0-9]{4})", date or ""):
                    text = (price or "").strip(" ")
                    value = float(text) if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", text) else None
                    month = f"{m[2]}-{int(m[1]):02}-01"
                    months[month] = months.get(month) if value is None else value
            if not months:
                continue
            if before:
                for m in before[1].keys() | months.keys():
                    old, new = before[1].get(m), months.get(m)
                    kind = "added" if m not in before[1] else "removed" if m not in months else "changed" if old != new else None
                    if kind:
                        out.add((path, before[0][1], time[1], m, kind, old, new))
            before = (time, months)
    return out


def test_workbook_revisions_against_a_plain_loop(spark, data_root):
    for folder in ("sf0.001", "odd"):
        tables = InputTables(spark, os.path.join(data_root, folder))
        found = [(r[0], r[1], r[2], str(r[3]), *r[4:]) for r in queries.workbook_revisions(spark, tables.root).collect()]
        assert set(found) == _plain_revisions(tables) and len(found) == len(set(found)) > 0
    assert revisions.workbook_revisions(tables.sheet_archive().where(F.lit(False)), tables.sheet_rows()).count() == 0
