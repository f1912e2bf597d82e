"""A refresh that repairs quarantined series where their inputs allow it.

* A header that is not where it belongs is looked for in the whole sheet.
* Price texts lose currency signs and white space, and a decimal comma counts;
  what is still no number counts as an empty cell.
* An index whose chosen fetch lacks the anchor month takes that month's rate
  from all fetches on record.

Repaired workbooks are laid out like sound ones, so that the refresh itself
stays the same for every series; sound workbooks and feeds pass unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricekpi import ANCHOR_MONTH
from pricekpi.functions import DATE_HEADER, PRICE_HEADER, is_decimal_text, month_start_from_text, trim_spaces
from pricekpi.operators import feeds, sheets
from pricekpi.operators.joins import join_bounded
from pricekpi.plans.refresh import RefreshPlan, build_refresh
from pricekpi.plans.workspace import stored
from pricekpi.sources.tables import FrameTables, InputTables

_COMMA_NUMBER = r"^([0-9]+|[0-9]{1,3}(\.[0-9]{3})+),[0-9]+\z"


def repaired_price(text: F.Column) -> F.Column:
    """The text of a price cell as a plain decimal number, or empty if it holds none."""
    trimmed = trim_spaces(text)
    bare = F.regexp_replace(text, r"R\$|[\s\p{Z}\x{85}]", "")
    return (
        F.when(text.isNull() | (trimmed == "") | is_decimal_text(trimmed), text)
        .when(is_decimal_text(bare), bare)
        .when(bare.rlike(_COMMA_NUMBER), F.translate(bare, ",.", "."))
        .otherwise("")
    )


def found_headers(sheet_rows: DataFrame) -> DataFrame:
    """``(path, at, date_col, price_col, moved)``: where each readable or repairable workbook has its header.

    A sound workbook keeps its own.  Of others it is the first row that holds
    both column names, in any column.
    """
    own = sheets.sheet_headers(sheet_rows)
    both = F.array_contains("cells", DATE_HEADER) & F.array_contains("cells", PRICE_HEADER)
    position = {c: F.array_position("cells", h).cast("int").alias(c) for c, h in (("date_col", DATE_HEADER), ("price_col", PRICE_HEADER))}
    first = (
        sheet_rows.filter(both)
        .groupBy("path")
        .agg(F.min_by(F.struct(F.col("row_no").alias("at"), *position.values()), "row_no").alias("_found"))
    )
    joined = own.join(first, "path", "left").filter(F.col("valid") | F.col("_found").isNotNull())
    return joined.select(
        "path",
        F.when(F.col("valid"), F.lit(sheets.HEADER_ROW)).otherwise(F.col("_found.at")).alias("at"),
        *[F.when(F.col("valid"), F.col(c)).otherwise(F.col(f"_found.{c}")).alias(c) for c in position],
        (~F.col("valid")).alias("moved"),
    )


def laid_out(sheet_rows: DataFrame, headers: DataFrame) -> DataFrame:
    """Data rows below their header with date and price in the first two cells, and the price text as it was."""
    # One workbook has few rows, so no salt is needed to spread them.
    data = join_bounded(sheet_rows, headers, ["path"], "left", salt_buckets=1).filter(F.col("at").isNull() | (F.col("row_no") > F.col("at")))
    price = F.get("cells", F.col("price_col") - 1)
    return data.select(
        "commodity",
        "path",
        F.when(F.col("at").isNull(), F.col("row_no")).otherwise(F.col("row_no") - F.col("at") + sheets.HEADER_ROW).alias("row_no"),
        F.when(F.col("at").isNull(), F.col("cells"))
        .otherwise(F.array(F.get("cells", F.col("date_col") - 1), repaired_price(price)))
        .alias("cells"),
        price.alias("old_price"),
    )


def with_known_anchors(feed: DataFrame, rates: DataFrame, anchor_month: str = ANCHOR_MONTH) -> DataFrame:
    """The feed with ``anchor_rate`` and factor from ``rates`` where its fetch has no record of the anchor month."""
    known = rates.filter(F.col("month") == F.lit(anchor_month).cast("date")).select(
        "index_code", F.col("rate").alias("_rate"), F.lit(True).alias("_known")
    )
    joined = join_bounded(feed, known, ["index_code"], "left")
    mend = ~F.col("has_anchor") & F.coalesce("_known", F.lit(False))
    factor = F.lit(1.0) + (F.col("_rate") - F.col("latest_rate")) / F.lit(100.0)
    return joined.withColumns(
        {
            "factor": F.when(mend, factor).otherwise(F.col("factor")),
            "anchor_rate": F.when(mend, F.col("_rate")).otherwise(F.col("anchor_rate")),
            "has_anchor": F.col("has_anchor") | mend,
        }
    ).drop("_rate", "_known")


@dataclass
class RepairedRefresh:
    """The table with ``repaired`` for each row's series, the repairs made, and the series still left out."""

    table: DataFrame
    repairs: DataFrame
    quarantine: DataFrame


def build_repaired(tables: InputTables, run_date: str, anchor_month: str = ANCHOR_MONTH) -> RepairedRefresh:
    """The refresh of :func:`pricekpi.plans.refresh.build_refresh` with repairs.

    Headers, mended sheet rows and lists of series are read by many steps, so
    they are computed once and stored.
    """
    sheet, catalog = tables.sheet_rows(), tables.series_catalog()
    headers = stored(found_headers(sheet), "repairs", "headers")
    rows = stored(laid_out(sheet, headers), "repairs", "sheet_rows")
    columns = ["commodity", "path", "row_no", "cells"]
    names = F.array(F.lit(DATE_HEADER), F.lit(PRICE_HEADER))
    header_rows = headers.select(
        F.lit(None).cast("string").alias("commodity"), "path", F.lit(sheets.HEADER_ROW).alias("row_no"), names.alias("cells")
    )
    every = tables.index_archive().unionByName(tables.index_responses())
    rates = feeds.index_rate_history(every, feeds.latest_index_feed(tables.index_responses()))
    before = build_refresh(tables, run_date, anchor_month)
    feed = with_known_anchors(before.feed, rates, anchor_month)
    mended = FrameTables(
        catalog, rows.select(*columns).unionByName(header_rows), None, tables.index_responses(), tables.kpi_history()
    )
    plan = RefreshPlan(mended, run_date, feed, None)

    left_out = stored(plan.quarantine, "repairs", "quarantine")
    repaired = stored(before.quarantine.join(left_out, "series_id", "left_anti").select("series_id"), "repairs", "series")
    flagged = plan.table.join(repaired.withColumn("repaired", F.lit(True)), "series_id", "left")
    table = flagged.withColumn("repaired", F.coalesce("repaired", F.lit(False)))

    def text(*parts) -> F.Column:
        return F.concat_ws(" ", *parts)

    place = text(F.lit("row"), "at", F.lit("columns"), "date_col", "price_col").alias("new_value")
    moved = headers.filter("moved").select("path", F.lit("bad_header").alias("fault"), F.lit(None).cast("string").alias("old_value"), place)
    new_price = F.col("cells")[1]
    prices = rows.filter(
        month_start_from_text(F.get("cells", 0)).isNotNull() & ~F.col("old_price").eqNullSafe(new_price)
    ).select("path", F.lit("bad_price").alias("fault"), F.col("old_price").alias("old_value"), new_price.alias("new_value"))
    by_path = catalog.select("series_id", F.col("workbook_path").alias("path")).join(moved.unionByName(prices), "path")
    lacking = before.factors.filter(~F.col("has_anchor")).select("index_code")
    anchors = feeds.factors_of(feed).filter("has_anchor").join(lacking, "index_code").select(
        "index_code", F.lit("no_anchor").alias("fault"), F.lit(None).cast("string").alias("old_value"), F.col("anchor_rate").cast("string").alias("new_value")
    )
    by_index = join_bounded(catalog.select("series_id", "index_code"), anchors, ["index_code"])
    repairs = by_path.drop("path").unionByName(by_index.drop("index_code"))
    return RepairedRefresh(table, repairs.join(repaired, "series_id", "left_semi"), left_out)
