"""Monthly price series per workbook: bounds, calendar, carry-forward, changes.

All per-workbook ordering uses one window specification partitioned by
``path`` and ordered by ``(month, row_no)``, so the calendar, the forward
fill and the change share a single shuffle.  The calendar is built without
a join: each row generates the missing months between its predecessor's
month and its own, and ``explode`` keeps the window's partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricekpi.functions import next_month, ratio_change, round_half_even



def _by_month():
    """Rows of one workbook in ``(month, row_no)`` order."""
    return Window.partitionBy("path").orderBy("month", "row_no")


def _running():
    """All rows of the workbook up to and including the current one."""
    return _by_month().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _whole():
    """Every row of the workbook."""
    return Window.partitionBy("path")


def series_date_bounds(clean: DataFrame) -> DataFrame:
    """First and last valid month of each workbook and how complete it is."""
    return (
        clean.groupBy("path")
        .agg(
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("month").alias("months"),
        )
        .withColumn(
            "span_months",
            (F.months_between("last_month", "first_month").cast("bigint") + F.lit(1)),
        )
        .withColumn("missing_months", F.col("span_months") - F.col("months"))
        .select("path", "first_month", "last_month", "rows", "months", "span_months", "missing_months")
    )


def _calendar_rows(clean: DataFrame) -> DataFrame:
    """Calendar rows plus ``has_bad``: whether the workbook has a bad price.

    Each sheet row also emits the months missing between the previous
    distinct month and its own (``_k`` months back), so no calendar has to
    be generated separately and joined back.
    """
    base = clean.select(
        "path",
        "month",
        "row_no",
        "price",
        F.lag("month").over(_by_month()).alias("_prev"),
        F.max((~F.col("ok")).cast("int")).over(_whole()).alias("has_bad"),
    )
    missing = F.when(F.col("_prev").isNull(), F.lit(0)).otherwise(
        F.greatest(F.months_between("month", "_prev").cast("int") - F.lit(1), F.lit(0))
    )
    own = F.col("_k") == 0
    return base.select(
        "path", "month", "row_no", "price", "has_bad", F.explode(F.sequence(F.lit(0), missing)).alias("_k")
    ).select(
        "path",
        "has_bad",
        F.add_months("month", -F.col("_k")).alias("month"),
        F.when(own, F.col("row_no")).alias("row_no"),
        F.when(own, F.col("price")).alias("price"),
    )


def series_month_calendar(clean: DataFrame) -> DataFrame:
    """Each workbook's rows on a gap-free monthly calendar.

    Every month from the first to the last valid month appears; a month
    with sheet rows gives one row per sheet row, a missing month one row
    with NULL ``row_no`` and ``price``.
    """
    return _calendar_rows(clean).select("path", "month", "row_no", "price")


def carried_prices(clean: DataFrame, shift_months: int = 1) -> DataFrame:
    """Gap-free, carried-forward, rounded monthly prices, dated one month later.

    Only workbooks without an unreadable price take part.  The carried price
    is the last non-NULL price at or before the row, without limit; months
    before the first price stay NULL.  ``kpi_month`` is the month the price
    is published under (``month`` plus ``shift_months``), ``own_price`` the
    row's own price and ``source_row_no`` the sheet row that the carried
    price was read from.
    """
    cal = _calendar_rows(clean).filter(F.col("has_bad") == 0)
    priced_row = F.when(F.col("price").isNotNull(), F.col("row_no"))
    return cal.select(
        "path",
        "month",
        "row_no",
        next_month("month", shift_months).alias("kpi_month"),
        F.col("price").alias("own_price"),
        F.last(priced_row, ignorenulls=True).over(_running()).alias("source_row_no"),
        round_half_even(F.last("price", ignorenulls=True).over(_running())).alias("price"),
    )


def price_forward_fill(clean: DataFrame, shift_months: int = 1) -> DataFrame:
    """:func:`carried_prices` without the rows' own prices and sources."""
    return carried_prices(clean, shift_months).drop("own_price", "source_row_no")


def price_gap_report(clean: DataFrame) -> DataFrame:
    """Per workbook, how much of the carried series is filled, and in what runs.

    A calendar row is unpriced when its own sheet price is NULL.  Unpriced
    rows before the first priced one are ``leading``; after it they are
    ``filled``, grouped into maximal ``runs`` of consecutive filled rows.
    """
    rows = carried_prices(clean)
    priced = F.col("own_price").isNotNull()
    with_runs = rows.select(
        "path",
        (~priced).cast("long").alias("_unpriced"),
        F.sum(priced.cast("long")).over(_running()).alias("_run"),
    )
    per_run = with_runs.groupBy("path", "_run").agg(F.sum("_unpriced").alias("_len"))
    after_first = F.col("_run") > 0
    return per_run.groupBy("path").agg(
        F.coalesce(F.sum(F.when(~after_first, F.col("_len"))), F.lit(0)).cast("bigint").alias("leading"),
        F.coalesce(F.sum(F.when(after_first, F.col("_len"))), F.lit(0)).cast("bigint").alias("filled"),
        F.count(F.when(after_first & (F.col("_len") > 0), True)).cast("bigint").alias("runs"),
        F.coalesce(F.max(F.when(after_first, F.col("_len"))), F.lit(0)).cast("bigint").alias("longest_run"),
    )


def nominal_monthly_change(carried: DataFrame) -> DataFrame:
    """Month-on-month change of the carried price, before inflation adjustment.

    ``carried`` is :func:`price_forward_fill` output; the previous row is the
    one just before in ``(month, row_no)`` order within the workbook.
    """
    prev = F.lag("price").over(_by_month())
    return carried.select(
        "path",
        "kpi_month",
        "row_no",
        "price",
        round_half_even(ratio_change(F.col("price"), prev)).alias("change"),
    )


def stale_series(
    catalog: DataFrame, headers: DataFrame, bounds: DataFrame, cutoff: str = "2026-06-01"
) -> DataFrame:
    """Catalog series whose readable workbook stopped before ``cutoff``.

    ``headers`` is :func:`pricekpi.operators.sheets.sheet_headers` output and
    ``bounds`` :func:`series_date_bounds`; a readable workbook without any
    valid month is listed with a NULL ``last_month``.
    """
    readable = headers.filter("valid").select(F.col("path").alias("workbook_path"))
    last = bounds.select(F.col("path").alias("workbook_path"), "last_month")
    return (
        catalog.select("series_id", "workbook_path", "commodity")
        .join(readable, "workbook_path", "inner")
        .join(last, "workbook_path", "left")
        .filter(F.col("last_month").isNull() | (F.col("last_month") < F.lit(cutoff).cast("date")))
        .select("series_id", F.col("workbook_path").alias("path"), "commodity", "last_month")
    )
