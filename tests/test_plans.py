"""Physical-plan properties the refresh relies on at scale."""

import os

import pytest

from pricekpi.operators import reports, sheets
from pricekpi.plans.refresh import build_refresh
from pricekpi.sources.tables import InputTables

PYTHON_NODES = ["ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF"]


def plan_text(df) -> str:
    return str(df._jdf.queryExecution().executedPlan().toString())


@pytest.fixture(scope="module")
def plan(spark, data_root):
    return build_refresh(InputTables(spark, os.path.join(data_root, "sf0.001")), "2026-12-31")


def test_refresh_runs_without_python(plan):
    text = plan_text(plan.table)
    assert not [node for node in PYTHON_NODES if node in text]


def test_feed_records_are_broadcast_to_series(plan):
    text = plan_text(plan.adjusted)
    assert "BroadcastHashJoin [index_code" in text


def test_header_scan_pushes_filter_and_prunes_columns(spark, data_root):
    rows = InputTables(spark, os.path.join(data_root, "sf0.001")).sheet_rows()
    text = plan_text(sheets.header_rows(rows))
    assert "PushedFilters: [IsNotNull(row_no), EqualTo(row_no,4)" in text
    assert "ReadSchema: struct<path:string,row_no:int,cells:array<string>>" in text


def test_top_movers_limit_each_month_before_the_shuffle(plan):
    text = plan_text(reports.top_monthly_movers(plan.table))
    assert "WindowGroupLimit" in text and "Partial" in text
