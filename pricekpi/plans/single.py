"""The original one-series job: one sheet, one index feed, one history.

The inputs are cut down to the series first (the catalog row, the rows of
its workbook, the fetches of its index and its history lines), which the
Parquet reader turns into pushed-down filters, and the same operators as
the full refresh then run on that slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricekpi import ANCHOR_MONTH
from pricekpi.operators import feeds, history, kpi, series, sheets
from pricekpi.sources.tables import KPI_TABLE_COLUMNS, InputTables

_REASONS = {
    "bad_header": "its workbook's header row does not hold 'Data' and 'À vista R$' as the first two cells",
    "bad_price": "its workbook holds price text that is not a number",
    "no_index": "it has no index code or its index has no usable fetch",
    "no_anchor": "its index feed has no record for the anchor month {anchor}",
}


class SeriesNotComputable(ValueError):
    """Raised when one series' KPIs cannot be computed, naming the reason."""


def default_series(tables: InputTables, anchor_month: str = ANCHOR_MONTH) -> int | None:
    """The smallest series_id the full refresh computes; used when none is given."""
    sheet = tables.sheet_rows()
    headers = sheets.sheet_headers(sheet)
    status = kpi.series_status(
        tables.series_catalog(),
        headers,
        sheets.sheet_bad_prices(sheet, headers=headers),
        feeds.factors_of(feeds.chosen_feed(tables.index_responses(), anchor_month)),
    )
    row = kpi.eligible_series(status).agg(F.min("series_id").alias("s")).first()
    return None if row is None else row["s"]


def single_series_kpi(
    spark: SparkSession,
    tables: InputTables,
    series_id: int | None,
    run_date: str,
    anchor_month: str = ANCHOR_MONTH,
) -> DataFrame:
    """That series' rows of the refreshed KPI table, without ``series_id``.

    Fails with :class:`SeriesNotComputable` where the full refresh would
    quarantine the series.  A series without a workbook, or without a valid
    month, yields its history rows only.
    """
    if series_id is None:
        series_id = default_series(tables, anchor_month)
    catalog = tables.series_catalog().filter(F.col("series_id") == F.lit(series_id))
    entry = catalog.select("workbook_path", "index_code").first()
    path = entry["workbook_path"] if entry else None
    index_code = entry["index_code"] if entry else None

    sheet = tables.sheet_rows().filter(F.col("path") == F.lit(path)) if path else tables.sheet_rows().limit(0)
    responses = tables.index_responses()
    responses = (
        responses.filter(F.col("index_code") == F.lit(index_code)) if index_code else responses.limit(0)
    )
    loaded = history.history_load(tables.kpi_history().filter(F.col("series_id") == F.lit(series_id)))

    headers = sheets.sheet_headers(sheet)
    clean = sheets.sheet_clean(sheet, headers=headers)
    carried = series.price_forward_fill(clean)
    feed = feeds.chosen_feed(responses, anchor_month)
    status = kpi.series_status(catalog, headers, sheets.sheet_bad_prices(sheet, headers=headers), feeds.factors_of(feed))

    outcome = status.select("with_workbook", "reason").first()
    if outcome is not None and outcome["with_workbook"] and outcome["reason"] is not None:
        reason = outcome["reason"]
        detail = _REASONS[reason].format(anchor=anchor_month)
        raise SeriesNotComputable(f"series {series_id} cannot be computed ({reason}): {detail}")

    records = feed.filter(F.col("position").isNotNull()).select(
        "index_code", "version", "position", "month", "rate", "running", "factor"
    )
    adjusted = kpi.inflation_adjust(kpi.eligible_series(status), records, carried)
    new_rows = kpi.kpi_new_rows(adjusted).select(
        "series_id",
        "dt_cmdty",
        "cmdty_vl_rs_um",
        "cmdty_var_mes_perc",
        F.lit(0).alias("_o0"),
        F.col("position").alias("_o1"),
        F.col("row_no").alias("_o2"),
    )
    changes = kpi.upsert_changes(loaded, new_rows, history.catalog_labels(catalog), run_date)
    return changes.select(*[c for c in KPI_TABLE_COLUMNS if c != "series_id"])
