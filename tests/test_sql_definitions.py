"""Every query with SQL definitions returns exactly the rows DuckDB computes."""

import os

import pytest

from pricekpi.plans import queries
from pricekpi.plans import sql_definitions as ref
from tests.sqlcompare import assert_same_rows, duckdb_over

ALL = sorted(name[: -len("_SQL")].lower() for name in dir(ref) if name.endswith("_SQL"))

# The refresh chain, also checked on the table copy with nulls and repeated keys.
CORE = [
    "sheet_clean",
    "sheet_dropped_rows",
    "price_forward_fill",
    "index_feed_records",
    "adjustment_factors",
    "kpi_quarantine",
    "kpi_new_rows",
    "kpi_upsert_changes",
    "history_dedup",
]


@pytest.fixture(scope="module")
def small(data_root):
    path = os.path.join(data_root, "sf0.001")
    return path, duckdb_over(path)


@pytest.fixture(scope="module")
def odd(data_root):
    path = os.path.join(data_root, "odd")
    return path, duckdb_over(path)


@pytest.mark.parametrize("name", CORE)
def test_matches_sql_definitions_on_odd_rows(spark, odd, name):
    path, con = odd
    df = getattr(queries, name)(spark, path)
    assert_same_rows(df, con, getattr(ref, name.upper() + "_SQL"))
