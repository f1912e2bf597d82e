"""From decoded workbook cells to dated price rows.

Input is the long cell grid ``(commodity, path, row_no, cells)``: one row per
sheet row, blank rows included.  Row 4 of each workbook is its header; rows
below are data.  Work is partitioned by workbook ``path``: headers are joined
back to data rows on ``path`` (a key with one small header row per workbook,
which adaptive execution broadcasts when the measured header side is small),
and only the first two cells of a data row travel through the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricekpi.functions import (
    DATE_HEADER,
    PRICE_HEADER,
    is_decimal_text,
    month_start_from_text,
    trim_spaces,
)
from pricekpi.operators.joins import DEFAULT_BROADCAST_ROWS, join_listed

HEADER_ROW = 4

# Sheet rows that one task sorts at a time in the windows over workbooks, about
# 1 KB of memory each.  Spark sizes its tasks by compressed bytes, and these
# rows compress so well that a task would get millions of them.
WINDOW_ROWS = 250_000


def _first_position(cells: F.Column, text: str) -> F.Column:
    pos = F.array_position(cells, F.lit(text)).cast("int")
    return F.when(pos > 0, pos)


def header_layout(header: F.Column) -> tuple[F.Column, F.Column, F.Column]:
    """Date column, price column and validity of a header cell array.

    Positions are 1-based and exact-text matches; a header is valid when the
    date and price columns are the first two cells, in either order.
    """
    date_col = _first_position(header, DATE_HEADER)
    price_col = _first_position(header, PRICE_HEADER)
    valid = F.coalesce(date_col.isin(1, 2) & price_col.isin(1, 2), F.lit(False))
    return date_col, price_col, valid


def header_rows(sheet_rows: DataFrame, header_row: int = HEADER_ROW) -> DataFrame:
    """``(path, header)``: the header cells of each workbook that has one."""
    return (
        sheet_rows.filter(F.col("row_no") == header_row)
        .select("path", F.col("cells").alias("header"))
        .dropDuplicates(["path"])
    )


def sheet_headers(sheet_rows: DataFrame, header_row: int = HEADER_ROW) -> DataFrame:
    """One row per workbook: its header cells and where date and price sit."""
    paths = sheet_rows.select("path").distinct()
    headers = header_rows(sheet_rows, header_row)
    date_col, price_col, valid = header_layout(F.col("header"))
    return paths.join(headers, "path", "left").select(
        "path",
        "header",
        date_col.alias("date_col"),
        price_col.alias("price_col"),
        valid.alias("valid"),
    )


def by_workbook(rows: DataFrame, count: int) -> DataFrame:
    """The rows dealt to tasks by ``path``, at most about ``WINDOW_ROWS`` of ``count`` to each.

    Few rows are left to the windows' own shuffle, which spreads them over all
    cores.
    """
    spark = rows.sparkSession
    if count <= WINDOW_ROWS * spark.sparkContext.defaultParallelism:
        return rows
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(max(configured, -(-count // WINDOW_ROWS)), "path")


def sheet_data_rows(
    sheet_rows: DataFrame, header_row: int = HEADER_ROW, headers: DataFrame | None = None
) -> DataFrame:
    """Every data row of a readable workbook, parsed but not yet filtered.

    Columns: commodity, path, row_no, date_text, price_text, month, price, ok.
    ``month`` is NULL where the date cell is not a valid month label; ``ok`` is
    false where a non-empty price cell is not a plain decimal number.

    Without ``headers``, each row gets its workbook's header through a
    window over ``path``: one shuffle of the narrow projection (first two
    cells, plus the header cells on the header row), whose partitioning the
    calendar and forward-fill windows then reuse.  With ``headers``
    (:func:`sheet_headers` output) whose readable rows fit the broadcast
    bound, the data rows are joined to a broadcast of them instead and are
    not shuffled at all; that suits consumers with no per-workbook window,
    such as the bad-price counts behind the quarantine.
    """
    narrow = sheet_rows.filter(F.col("row_no") >= header_row).select(
        "commodity",
        "path",
        "row_no",
        F.get(F.col("cells"), 0).alias("_c1"),
        F.get(F.col("cells"), 1).alias("_c2"),
        F.when(F.col("row_no") == header_row, F.col("cells")).alias("_hdr"),
    )
    if headers is not None:
        readable = headers.filter("valid").select("path", (F.col("date_col") == 1).alias("date_first"))
        # The header rows bound the readable workbooks and are cheap to count.
        if sheet_rows.filter(F.col("row_no") == header_row).count() <= DEFAULT_BROADCAST_ROWS:
            data = narrow.filter(F.col("row_no") > header_row).drop("_hdr")
            return parse_data_cells(data.join(F.broadcast(readable), "path", "inner"))
    header = F.first("_hdr", ignorenulls=True).over(Window.partitionBy("path"))
    with_header = by_workbook(narrow, sheet_rows.count()).withColumn("_header", header).filter(F.col("row_no") > header_row)
    date_col, _, valid = header_layout(F.col("_header"))
    readable = with_header.filter(valid).withColumn("date_first", date_col == 1)
    return parse_data_cells(readable.drop("_hdr", "_header"))


def parse_data_cells(joined: DataFrame) -> DataFrame:
    """Parse data rows given their first two cells and where the date sits.

    Input columns: commodity, path, row_no, ``_c1``, ``_c2`` and
    ``date_first``.  Output as :func:`sheet_data_rows`.
    """
    date_text = F.when(F.col("date_first"), F.col("_c1")).otherwise(F.col("_c2"))
    price_text = F.when(F.col("date_first"), F.col("_c2")).otherwise(F.col("_c1"))
    parsed = joined.select(
        "commodity",
        "path",
        "row_no",
        date_text.alias("date_text"),
        price_text.alias("price_text"),
    ).withColumn("_trimmed", trim_spaces("price_text"))
    blank = F.col("_trimmed").isNull() | (F.col("_trimmed") == "")
    numeric = is_decimal_text(F.col("_trimmed"))
    return parsed.select(
        "commodity",
        "path",
        "row_no",
        "date_text",
        "price_text",
        month_start_from_text("date_text").alias("month"),
        F.when(~blank & numeric, F.col("_trimmed").cast("double")).alias("price"),
        (blank | numeric).alias("ok"),
    )


def sheet_clean(
    sheet_rows: DataFrame, header_row: int = HEADER_ROW, headers: DataFrame | None = None
) -> DataFrame:
    """Dated price rows: one per data row whose date cell is a valid month.

    Repeated months all stay; a price that is not a number is NULL with
    ``ok`` false.  Columns: path, row_no, month, price_text, price, ok.
    Passing ``headers`` lets the rows be parsed without a shuffle (see
    :func:`sheet_data_rows`).
    """
    return (
        sheet_data_rows(sheet_rows, header_row, headers)
        .filter(F.col("month").isNotNull())
        .select("path", "row_no", "month", "price_text", "price", "ok")
    )


def sheet_bad_prices(
    sheet_rows: DataFrame, header_row: int = HEADER_ROW, headers: DataFrame | None = None
) -> DataFrame:
    """Quarantine list: valid-month rows whose price text is not a number."""
    return (
        sheet_data_rows(sheet_rows, header_row, headers)
        .filter(F.col("month").isNotNull() & ~F.col("ok"))
        .select("path", "row_no", "commodity", "month", "price_text")
    )


def sheet_dropped_rows(
    sheet_rows: DataFrame, header_row: int = HEADER_ROW, headers: DataFrame | None = None
) -> DataFrame:
    """Data rows of readable workbooks dropped because the date is not a month.

    Blank rows, totals and notes all count.  The texts are the cells at the
    header's date and price positions, NULL where the row is shorter.
    """
    return (
        sheet_data_rows(sheet_rows, header_row, headers)
        .filter(F.col("month").isNull())
        .select("path", "row_no", "date_text", "price_text")
    )


def sheet_repeated_months(clean: DataFrame) -> DataFrame:
    """Months a workbook lists more than once, e.g. late revisions at the end.

    ``clean`` is the output of :func:`sheet_clean`.
    """
    return (
        clean.groupBy("path", "month")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("row_no").alias("first_row_no"),
            F.max("row_no").alias("last_row_no"),
            F.min_by("price", "row_no").alias("first_price"),
            F.max_by("price", "row_no").alias("last_price"),
        )
        .filter(F.col("rows") > 1)
    )


def sheet_layout_variants(headers: DataFrame) -> DataFrame:
    """Workbooks grouped by exact header layout, with one example path each.

    ``headers`` is the output of :func:`sheet_headers`; workbooks without a
    header row form one group whose header is NULL.
    """
    _, _, valid = header_layout(F.col("header"))
    return headers.groupBy("header").agg(
        F.countDistinct("path").alias("workbooks"),
        F.first(valid).alias("valid"),
        F.min("path").alias("example_path"),
    )


def latest_archived(archive: DataFrame) -> DataFrame:
    """The sheet rows of each archived workbook's latest landing."""
    latest = archive.groupBy("path").agg(F.max("landed_at").alias("landed_at"))
    return join_listed(archive, latest, ["path", "landed_at"]).drop("landed_at")


def workbook_digests(sheet_rows: DataFrame) -> DataFrame:
    """``(path, digest)``: equal digests mean that no row of a workbook has changed.

    Sums of row hashes combine map-side, so no workbook's rows are gathered.
    """
    row = F.xxhash64("row_no", F.size("cells"), F.to_json("cells"))
    sums = sheet_rows.groupBy("path").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(row.cast("decimal(38,0)")).alias("_sum")
    )
    return sums.select("path", F.xxhash64("_n", "_sum").alias("digest"))


def duplicate_workbook_content(clean: DataFrame) -> DataFrame:
    """Workbooks whose dated price rows are the same multiset as another's.

    The content of a workbook is the multiset of ``(month, price_text)`` of its
    :func:`sheet_clean` rows.  It is fingerprinted by the row count plus two
    independent 64-bit hash sums, which are order-free and combine map-side,
    so no workbook's rows are ever gathered into one place; equal multisets
    always agree, and distinct ones collide with probability about 2^-128.
    Groups of copies are counted with a partial aggregation, so a group
    holding a large share of the rows does not land on one task.
    """
    h1 = F.xxhash64(F.lit("m"), F.col("month"), F.col("price_text"))
    h2 = F.xxhash64(F.col("price_text"), F.lit("p"), F.col("month"), F.col("price_text"))
    prints = clean.groupBy("path").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(h1.cast("decimal(38,0)")).alias("_h1"),
        F.sum(h2.cast("decimal(38,0)")).alias("_h2"),
    )
    key = ["_n", "_h1", "_h2"]
    groups = (
        prints.groupBy(*key)
        .agg(F.count(F.lit(1)).alias("group_size"), F.min("path").alias("group_path"))
        .filter(F.col("group_size") > 1)
    )
    return prints.join(groups, key, "inner").select("path", "group_path", "group_size")
