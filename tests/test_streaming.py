"""Streaming jobs: inputs split over several landed files, with restarts in between."""

import os

from pyspark.sql import functions as F

from pricekpi.operators import feeds, sheets
from pricekpi.plans.refresh import build_refresh
from pricekpi.sources.tables import FrameTables, InputTables
from pricekpi.streaming.feed_monitor import follow_fetch_health, follow_latest_feeds
from pricekpi.streaming.kpi_refresh import ContinuousRefresh
from pricekpi.streaming.sheet_ingest import ingest_sheets
from tests.fixtures import write_tables


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def land(df, folder, name):
    """Write one landed file (a single Parquet part) into ``folder``."""
    tmp = os.path.join(folder + "_parts", name)
    df.coalesce(1).write.parquet(tmp)
    part = next(p for p in os.listdir(tmp) if p.endswith(".parquet"))
    os.makedirs(folder, exist_ok=True)
    os.rename(os.path.join(tmp, part), os.path.join(folder, f"{name}.parquet"))


def test_sheet_ingest_holds_rows_until_their_header_lands(spark, data_root, scratch):
    table = spark.read.parquet(os.path.join(data_root, "sf0.001", "sheet_rows.parquet"))
    late = F.xxhash64("path") % 2 == 0
    is_header = F.col("row_no") == 4
    landing = str(scratch / "landing")
    land(table.filter(~is_header | ~late).filter(F.col("row_no") % 2 == 0), landing, "part-1")
    land(table.filter(~is_header | ~late).filter(F.col("row_no") % 2 == 1), landing, "part-2")
    out, ck = str(scratch / "out"), str(scratch / "ck")
    partial = ingest_sheets(spark, landing, out, ck, max_files_per_trigger=1)
    expected = rows(sheets.sheet_clean(table))
    held = {r.path for r in table.filter(is_header & late).collect()}
    assert not {r.path for r in partial.collect()} & held
    # Restart after the missing headers land: held rows come out, nothing repeats.
    land(table.filter(is_header & late), landing, "part-3")
    assert rows(ingest_sheets(spark, landing, out, ck, max_files_per_trigger=1)) == expected
    assert rows(ingest_sheets(spark, landing, out, ck, max_files_per_trigger=1)) == expected


def test_feed_streams_match_batch_answers_across_restarts(spark, data_root, scratch):
    path = os.path.join(data_root, "sf0.001")
    responses = spark.read.parquet(os.path.join(path, "index_responses.parquet"))
    sources = spark.read.parquet(os.path.join(path, "index_sources.parquet"))
    landing = str(scratch / "landing")
    # Newest fetches land first; older ones arrive late.
    cut = responses.agg(F.expr("percentile_approx(fetched_at, 0.5)")).first()[0]
    land(responses.filter(F.col("fetched_at") > cut), landing, "part-1")
    follow_latest_feeds(spark, landing, str(scratch / "snap"), str(scratch / "ck"))
    follow_fetch_health(spark, landing, sources, str(scratch / "snap2"), str(scratch / "ck2"))
    land(responses.filter(F.col("fetched_at") <= cut), landing, "part-2")
    latest = follow_latest_feeds(spark, landing, str(scratch / "snap"), str(scratch / "ck"))
    health = follow_fetch_health(spark, landing, sources, str(scratch / "snap2"), str(scratch / "ck2"))
    assert rows(latest) == rows(feeds.latest_index_feed(responses))
    assert rows(health) == rows(feeds.fetch_health_by_index(sources, responses))


def test_continuous_refresh_equals_full_refresh(spark, scratch):
    root = write_tables(spark, str(scratch / "in"))
    sheet = spark.read.parquet(os.path.join(root, "sheet_rows.parquet"))
    responses = spark.read.parquet(os.path.join(root, "index_responses.parquet"))
    sheets_landing, responses_landing = str(scratch / "sheets"), str(scratch / "responses")
    land(sheet.filter("row_no >= 6"), sheets_landing, "part-1")
    land(responses, responses_landing, "part-1")
    job = ContinuousRefresh(spark, root, str(scratch / "published"), "2024-11-06")
    job.run(sheets_landing, responses_landing)
    land(sheet.filter("row_no < 6"), sheets_landing, "part-2")
    got = job.run(sheets_landing, responses_landing)
    expected = build_refresh(InputTables(spark, root), "2024-11-06").table
    assert rows(got) == rows(expected)
    keys = [(r.series_id, r.dt_cmdty) for r in got.collect()]
    assert len(keys) == len(set(keys))


def test_late_rows_fetches_and_a_new_day_leave_no_stale_rows(spark, scratch):
    root = write_tables(spark, str(scratch / "in"), history=[])
    sheet = spark.read.parquet(os.path.join(root, "sheet_rows.parquet"))
    responses = spark.read.parquet(os.path.join(root, "index_responses.parquet"))
    landed = {"sheet_rows": sheet.limit(0), "index_responses": responses.limit(0)}
    # A bad price lands last: the series then has neither rows nor history.
    bad = sheet.filter("row_no = 9").withColumn("cells", F.array(F.lit("02/2023"), F.lit("n/d"))).withColumn("row_no", F.lit(10))
    steps = [
        ("2024-11-06", "sheet_rows", sheet.filter("row_no <> 4")),
        ("2024-11-06", "sheet_rows", sheet.filter("row_no = 4")),
        ("2024-11-06", "index_responses", responses),
        ("2024-11-07", "sheet_rows", sheet.limit(0)),
        ("2024-11-07", "sheet_rows", bad),
    ]
    for name in landed:
        land(landed[name], str(scratch / name), "part-0")
    sizes = []
    for k, (day, name, part) in enumerate(steps):
        land(part, str(scratch / name), f"part-{k + 1}")
        landed[name] = landed[name].unionByName(part)
        job = ContinuousRefresh(spark, root, str(scratch / "state"), day)
        got = job.run(str(scratch / "sheet_rows"), str(scratch / "index_responses"))
        static = InputTables(spark, root)
        plan = build_refresh(FrameTables(static.series_catalog(), landed["sheet_rows"], static.index_sources(), landed["index_responses"], static.kpi_history()), day)
        assert rows(got) == rows(plan.table)
        assert rows(job.quarantine.read()) == rows(plan.quarantine)
        sizes.append((got.count(), job.quarantine.read().count()))
    assert sizes == [(0, 1), (0, 1), (4, 0), (4, 0), (0, 1)]


def test_a_first_run_computes_prices_once(spark, scratch, monkeypatch):
    root = write_tables(spark, str(scratch / "in"))
    job = ContinuousRefresh(spark, root, str(scratch / "published"), "2024-11-06")
    with_sheets, recompute = [], job._recompute

    def noted(affected):
        with_sheets.append(job.fs.exists(job.landed_sheets))
        recompute(affected)

    monkeypatch.setattr(job, "_recompute", noted)
    job.run(os.path.join(root, "sheet_rows.parquet"), os.path.join(root, "index_responses.parquet"))
    assert with_sheets.count(True) == 1
