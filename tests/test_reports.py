"""Reports over small made-up tables, with results worked out by hand."""

import datetime as dt

import pytest

from pricekpi.operators import reports
from pricekpi.plans import queries
from tests.fixtures import feed_body, write_tables

LISTED = dt.datetime(2020, 1, 1)


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def fetch(response_id, index_code, day, records, status=200):
    return (response_id, index_code, "u", dt.datetime(2024, 1, day), status, feed_body(records), None)


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    head = (4, ["Data", "À vista R$"])
    sheets = {
        # Unpriced: 01; then 03, 04 and 05, and 07, between and after priced months.
        "a": [head, (5, ["01/2023", None]), (6, ["02/2023", "10"]), (7, ["04/2023", ""]), (8, ["06/2023", "20"]), (9, ["07/2023", " "])],
        "b": [head, (5, ["02/2023", "n/d"]), (6, ["06/2026", "1"])],
        "c": [head, (5, ["Total", "1"])],
        "d": [(4, ["Other", "header"]), (5, ["02/2023", "1"])],
    }
    catalog = [
        (1, "a", "corn", "north", "BRL", "cpi", "Corn", "Spot", "kg", LISTED),
        (2, "a", "corn", "south", "BRL", "ppi", "Corn", None, "kg", LISTED),
        (3, "b", "corn", None, "BRL", "cpi", "Corn", "Spot", "kg", LISTED),
        (4, "c", "beef", "north", "BRL", None, "Beef", "Spot", "kg", LISTED),
        (5, "d", "beef", "north", "BRL", "odd", "Beef", "Spot", "kg", LISTED),
        (6, "none", "milk", "north", "BRL", "cpi", "Milk", "Spot", "l", LISTED),
    ]
    months = ["01/12/2022", "01/03/2023", "01/04/2023", "01/07/2023"]
    first = list(zip(months, ["1.0", "0.5", None, "0.2"], strict=True))
    responses = [
        fetch(1, "cpi", 1, first),
        fetch(2, "cpi", 2, [], 500),
        fetch(3, "cpi", 3, [(months[0], "1.0"), (months[1], "0.6"), (months[1], "9"), (months[2], "0.1"), ("01/08/2023", "0")]),
        fetch(4, "cpi", 4, []),
        fetch(5, "cpi", 5, [(months[0], "1.0"), (months[1], "0.5"), (months[3], "1.0")]),
        fetch(6, "ppi", 5, [(months[1], "0.5")], 503),
    ]
    history = [
        (1, 1, "2023-03-01", "corn", "Spot", "kg", 9.0, 0.0, None, None),
        (2, 1, "2023-03-01", "corn", None, "KG", 9.0, 0.0, None, None),
        (3, 1, "2023-07-01", "Corn", None, None, 18.0, 0.0, None, None),
        (4, 2, "2023-01-01", "Corn", "Spot", None, 7.0, None, None, None),
        (5, 99, "2023-01-01", "Gone", None, None, 7.0, None, None, None),
    ]
    sources = [("cpi", "u", "t", "u"), ("ppi", "u", "t", "u")]
    return write_tables(spark, str(tmp_path_factory.mktemp("reports")), sheets, catalog, responses, history, sources)


def test_price_gap_report(spark, root):
    # Workbook a: 2023-01 leads; 03 to 05 and 07 are filled. Workbook c has no month, b a bad price.
    assert rows(queries.price_gap_report(spark, root)) == [("a", 1, 4, 2, 3)]


def test_stale_series(spark, root):
    assert rows(queries.stale_series(spark, root)) == [(1, "a", "corn", d("2023-07-01")), (2, "a", "corn", d("2023-07-01")), (4, "c", "beef", None)]


def test_feed_revisions(spark, root):
    # Fetch 3 is compared with 1 and the empty fetch 4 with 3, so 5 has nothing to differ from.
    assert rows(queries.feed_revisions(spark, root)) == [("cpi", d("2023-03-01"), 1, 3, 0.5, 0.6), ("cpi", d("2023-04-01"), 1, 3, None, 0.1)]


def test_factor_history(spark, root):
    found = {r.response_id: (r.has_anchor, r.anchor_rate, r.latest_month, r.latest_rate, r.factor) for r in queries.factor_history(spark, root).collect()}
    assert found == {
        1: (True, 1.0, d("2023-07-01"), 0.2, 1 + (1.0 - 0.2) / 100),
        3: (True, 1.0, d("2023-08-01"), 0.0, 1.01),
        4: (False, None, None, None, None),
        5: (True, 1.0, d("2023-07-01"), 1.0, 1.0),
    }


def test_catalog_checks(spark, root):
    assert rows(queries.catalog_checks(spark, root)) == [
        (1, "shared_path"),
        (2, "missing_label"),
        (2, "no_usable_feed"),
        (2, "shared_path"),
        (4, "no_index_code"),
        (5, "unknown_index"),
        (6, "no_workbook"),
    ]


def test_history_label_conflicts(spark, root):
    assert rows(queries.history_label_conflicts(spark, root)) == [
        (1, "cmdty_um", "KG", "kg", 1),
        (1, "nome_cmdty", "corn", "Corn", 2),
        (2, "tipo_cmdty", "Spot", None, 1),
    ]


def test_market_coverage(spark, root):
    # The chosen fetch has 2022-12, 2023-03 and 2023-07. Series 1 has a price in the latter two and so a
    # change in the last only. Quarantined: 2 and 4 for want of an index, 3 for its price, 5 for its header.
    assert rows(queries.market_coverage(spark, root)) == [
        ("beef", 2, 1, 2, 2, 0, None, None),
        ("corn", 3, 2, 3, 2, 1, d("2023-07-01"), d("2023-07-01")),
        ("milk", 1, 1, 0, 0, 0, None, None),
    ]


def test_refresh_impact_and_value_drift(spark, root):
    # 2023-07 was published as 18 and is now 20 (June's price, factor 1); the other keys keep their rows.
    impact = rows(queries.refresh_impact_by_commodity(spark, root))
    drift = rows(queries.kpi_value_drift(spark, root))
    assert impact == [("corn", 0, 1, 2, 1), (None, 0, 0, 1, 0)]
    assert drift == [(1, 1, 1, d("2023-07-01"), 18.0, 20.0, 2.0)]


def test_series_gaps(spark, root):
    # Series 1 is published for 2023-03 and 2023-07 only.
    assert rows(queries.kpi_series_gaps(spark, root)) == [(1, d(f"2023-0{m}-01")) for m in (4, 5, 6)]
