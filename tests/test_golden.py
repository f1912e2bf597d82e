"""The worked example: every stage checked against values derived by hand."""

import datetime as dt

import pytest

from pricekpi.plans.refresh import build_refresh
from pricekpi.sources.tables import InputTables
from tests.fixtures import write_tables

RUN_DATE = "2024-11-06"


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    root = write_tables(spark, str(tmp_path_factory.mktemp("golden")))
    return build_refresh(InputTables(spark, root), RUN_DATE)


def d(text):
    return dt.date.fromisoformat(text)


def test_clean_rows(golden):
    rows = sorted((r.row_no, r.month, r.price, r.ok) for r in golden.clean.collect())
    assert rows == [
        (5, d("2022-09-01"), 300.0, True),
        (6, d("2022-10-01"), 290.125, True),
        (7, d("2022-12-01"), None, True),
        (8, d("2023-01-01"), 320.0, True),
    ]


def test_forward_fill_shifts_one_month(golden):
    rows = sorted((r.kpi_month, r.price) for r in golden.carried.collect())
    assert rows == [
        (d("2022-10-01"), 300.0),
        (d("2022-11-01"), 290.12),
        (d("2022-12-01"), 290.12),
        (d("2023-01-01"), 290.12),
        (d("2023-02-01"), 320.0),
    ]


def test_inflation_adjust(golden):
    rows = sorted((r.month, r.price, r.rate, r.running, r.adjusted) for r in golden.adjusted.collect())
    assert rows == [
        (d("2022-09-01"), None, -0.25, -0.25, None),
        (d("2022-10-01"), 300.0, 0.5, 0.25, 303.0),
        (d("2022-11-01"), 290.12, 0.25, 0.5, 293.02),
        (d("2022-12-01"), 290.12, 1.5, 2.0, 293.02),
        (d("2023-01-01"), 290.12, 0.75, 2.75, 293.02),
        (d("2023-02-01"), 320.0, 1.0, 3.75, 323.2),
        (d("2023-03-01"), None, 0.5, 4.25, None),
    ]


def test_factor(golden):
    (row,) = golden.factors.collect()
    assert row.has_anchor and row.anchor_rate == 1.5 and row.latest_rate == 0.5
    assert row.factor == 1.01


def test_result_table(golden):
    got = sorted(tuple(r) for r in golden.table.collect())
    assert got == [
        (1, d("2022-09-01"), "Old", "Legacy", "head", 281.0, 0.12, RUN_DATE, None),
        (1, d("2022-10-01"), "Cattle", "Legacy", "head", 295.555, None, RUN_DATE, None),
        (1, d("2022-11-01"), "Cattle", "Spot", "15 kg", 293.02, -0.03, RUN_DATE, None),
        (1, d("2022-12-01"), "Cattle", "Spot", "15 kg", 293.02, 0.0, RUN_DATE, None),
        (1, d("2023-01-01"), "Cattle", "Spot", "15 kg", 293.02, 0.0, RUN_DATE, None),
        (1, d("2023-02-01"), "Cattle", "Spot", "15 kg", 323.2, 0.1, RUN_DATE, None),
    ]


def test_actions(golden):
    got = {r.dt_cmdty.isoformat(): (r.action, r.old_value) for r in golden.changes.collect()}
    assert got == {
        "2022-09-01": ("kept", None),
        "2022-10-01": ("kept", None),
        "2022-11-01": ("replaced", 1.0),
        "2022-12-01": ("inserted", None),
        "2023-01-01": ("inserted", None),
        "2023-02-01": ("inserted", None),
    }
