"""The KPI core: which series refresh, adjusted prices, new rows, upsert.

Shuffle plan of a refresh, for N series over I indexes:

* series status: one row per series, from the catalog, the workbook headers
  and the (tiny) per-index factors;
* prices: one window over sheet rows partitioned by workbook path, which the
  join with the catalog and the change window reuse;
* feed: priced months look up their index's record in a broadcast of the
  records (row-checked, salted beyond the bound), so the hot ``index_code``
  key never shuffles;
* upsert: one shuffle by ``series_id`` for the merge and the labels.

Only :func:`inflation_adjust`, which also reports months without a price,
pairs every series with every month of its index.

``version`` identifies which fetch of an index a row was computed from, so
the same code computes one refresh (one fetch per index) or every replayed
refresh at once (several fetches per index).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricekpi.functions import ratio_change, round_half_even
from pricekpi.operators.history import fill_labels
from pricekpi.operators.joins import join_bounded

NEW_ROW_COLUMNS = [
    "series_id",
    "dt_cmdty",
    "position",
    "row_no",
    "cmdty_vl_rs_um",
    "cmdty_var_mes_perc",
]

UPSERT_COLUMNS = [
    "series_id",
    "dt_cmdty",
    "nome_cmdty",
    "tipo_cmdty",
    "cmdty_um",
    "cmdty_vl_rs_um",
    "cmdty_var_mes_perc",
    "dt_etl",
    "obs",
]


def series_status(
    catalog: DataFrame,
    headers: DataFrame,
    bad_prices: DataFrame,
    factors: DataFrame,
) -> DataFrame:
    """Per catalog series: workbook presence and the first failing check.

    ``headers`` is ``sheet_headers`` output (one row per workbook that has
    rows), ``bad_prices`` is ``sheet_bad_prices`` output and ``factors`` has
    ``(index_code, has_anchor)`` for each index with a chosen fetch.
    ``reason`` is NULL for a series that refreshes; ``with_workbook`` tells
    whether its workbook has any sheet rows.
    """
    bad = bad_prices.groupBy("path").agg(F.count(F.lit(1)).alias("bad_rows"))
    per_path = headers.select("path", "valid").join(bad, "path", "left")
    idx = factors.select("index_code", F.col("has_anchor").alias("_has_anchor"), F.lit(True).alias("_has_feed"))
    joined = (
        catalog.select("series_id", "workbook_path", "commodity", "index_code")
        .join(per_path, catalog["workbook_path"] == per_path["path"], "left")
        .join(idx, "index_code", "left")
    )
    reason = (
        F.when(~F.col("valid"), "bad_header")
        .when(F.col("bad_rows") > 0, "bad_price")
        .when(F.col("index_code").isNull() | F.col("_has_feed").isNull(), "no_index")
        .when(~F.col("_has_anchor"), "no_anchor")
    )
    return joined.select(
        "series_id",
        F.col("workbook_path").alias("path"),
        "commodity",
        "index_code",
        F.col("path").isNotNull().alias("with_workbook"),
        F.when(F.col("path").isNotNull(), reason).alias("reason"),
        F.coalesce(F.col("bad_rows"), F.lit(0)).cast("bigint").alias("bad_rows"),
    )


def kpi_quarantine(status: DataFrame) -> DataFrame:
    """Series with a workbook that the refresh leaves out, and why."""
    return status.filter(F.col("with_workbook") & F.col("reason").isNotNull()).select(
        "series_id", "path", "reason", "bad_rows"
    )


def eligible_series(status: DataFrame) -> DataFrame:
    """``(series_id, path, index_code)`` of series the refresh computes."""
    return status.filter(F.col("with_workbook") & F.col("reason").isNull()).select(
        "series_id", "path", "index_code"
    )


def inflation_adjust(series: DataFrame, feed: DataFrame, carried: DataFrame) -> DataFrame:
    """Each eligible series' index months with its price and adjusted price.

    ``series`` is ``(series_id, path, index_code)``; ``feed`` holds
    ``(index_code, version, position, month, rate, running, factor)`` per
    index record; ``carried`` is ``price_forward_fill`` output.
    Every record of the series' index gives a row per carried price row of
    the same ``kpi_month`` (or one row with NULL price when there is none);
    price rows outside the feed's months are dropped.
    """
    # The series list is small but every row expands into hundreds of feed
    # months; spread it over the configured parallelism before the expansion,
    # or adaptive execution would coalesce it, and the whole grid, into one
    # task.  Hashing on series_id (not on path, by which the list may already
    # be partitioned, making the repartition look redundant) keeps the
    # exchange, and also satisfies the per-series change window downstream.
    spark = series.sparkSession
    parallelism = int(spark.conf.get("spark.sql.shuffle.partitions"))
    grid = join_bounded(series.repartition(parallelism, "series_id"), feed, ["index_code"], "inner")
    prices = carried.select(
        "path", F.col("kpi_month").alias("month"), "row_no", "price"
    )
    joined = grid.join(prices, ["path", "month"], "left")
    adjusted = round_half_even(F.col("price") * F.col("factor"))
    return joined.select(
        "series_id",
        "path",
        "version",
        "position",
        "row_no",
        "month",
        "price",
        "rate",
        "running",
        adjusted.alias("adjusted"),
    )


def priced_months(series: DataFrame, feed: DataFrame, carried: DataFrame) -> DataFrame:
    """The rows of :func:`inflation_adjust` that have a price, computed from the prices.

    ``series`` may list series that do not refresh: workbooks that cannot be
    read have no carried price, and an index without a record in ``feed``
    matches nothing.
    """
    source = [c for c in ("source_row_no",) if c in carried.columns]
    prices = carried.filter(F.col("price").isNotNull() & F.col("kpi_month").isNotNull()).select(
        "path", F.col("kpi_month").alias("month"), "row_no", "price", *source
    )
    listed = prices.join(series.select("series_id", "path", "index_code"), "path")
    return join_bounded(listed, feed, ["index_code", "month"]).withColumn(
        "adjusted", round_half_even(F.col("price") * F.col("factor"))
    )


def kpi_new_rows(adjusted: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Month-on-month change of adjusted prices, keeping rows fit to publish.

    Within a series (and fetch version) rows run in ``(month, position,
    row_no)`` order; the change compares with the last non-NULL adjusted
    price on an earlier row.  Rows lacking a month, a price or a change are
    dropped, so a series' first priced month is never published.  ``carry``
    names columns that the rows keep.
    """
    w = (
        Window.partitionBy("path", "series_id", "version")
        .orderBy(F.col("month").asc_nulls_first(), "position", F.col("row_no").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prev = F.last("adjusted", ignorenulls=True).over(w)
    change = round_half_even(ratio_change(F.col("adjusted"), prev))
    return (
        adjusted.select(
            "series_id",
            "version",
            *carry,
            F.col("month").alias("dt_cmdty"),
            "position",
            "row_no",
            F.col("adjusted").alias("cmdty_vl_rs_um"),
            change.alias("cmdty_var_mes_perc"),
        )
        .filter(
            F.col("dt_cmdty").isNotNull()
            & F.col("cmdty_vl_rs_um").isNotNull()
            & F.col("cmdty_var_mes_perc").isNotNull()
        )
    )


def upsert_changes(
    history: DataFrame, new_rows: DataFrame, labels: DataFrame, run_date: str
) -> DataFrame:
    """Merge new KPI rows into the history by (series_id, dt_cmdty).

    ``history`` is ``history_load`` output; ``new_rows`` carries
    ``(series_id, dt_cmdty, cmdty_vl_rs_um, cmdty_var_mes_perc)`` and an
    ordering ``(_o0, _o1, _o2)`` in which the last row of a key wins (a
    replay orders by fetch first).  A key with new rows takes the last one,
    with NULL labels and ``obs``; otherwise the history line with the largest
    ``line_id``.  NULL labels then take the catalog defaults, changes are
    rounded, and ``dt_etl`` is ``run_date`` on every row.

    Rows are dealt out by series once, which serves both the merge and the
    labels.
    """
    value_cols = ["nome_cmdty", "tipo_cmdty", "cmdty_um", "cmdty_vl_rs_um", "cmdty_var_mes_perc", "obs"]
    hist = history.select(
        "series_id",
        "dt_cmdty",
        *value_cols,
        F.lit(0).alias("_src"),
        F.lit(0).cast("bigint").alias("_o0"),
        F.col("line_id").alias("_o1"),
        F.lit(0).cast("bigint").alias("_o2"),
    )
    new = new_rows.select(
        "series_id",
        "dt_cmdty",
        F.lit(None).cast("string").alias("nome_cmdty"),
        F.lit(None).cast("string").alias("tipo_cmdty"),
        F.lit(None).cast("string").alias("cmdty_um"),
        "cmdty_vl_rs_um",
        "cmdty_var_mes_perc",
        F.lit(None).cast("string").alias("obs"),
        F.lit(1).alias("_src"),
        F.col("_o0").cast("bigint"),
        F.col("_o1").cast("bigint"),
        F.col("_o2").cast("bigint"),
    )
    from_history = F.col("_src") == 0
    merged = (
        hist.unionByName(new)
        .repartition("series_id")
        .groupBy("series_id", "dt_cmdty")
        .agg(
            F.max_by(F.struct(*value_cols), F.struct("_src", "_o0", "_o1", "_o2")).alias("_w"),
            F.max(from_history).alias("_has_history"),
            F.max(~from_history).alias("_has_new"),
            F.max_by(F.when(from_history, F.col("cmdty_vl_rs_um")), F.when(from_history, F.col("_o1"))).alias(
                "_old_value"
            ),
        )
    )
    action = (
        F.when(F.col("_has_new") & F.col("_has_history"), "replaced")
        .when(F.col("_has_new"), "inserted")
        .otherwise("kept")
    )
    flat = merged.select(
        "series_id",
        "dt_cmdty",
        *[F.col("_w")[c].alias(c) for c in value_cols],
        action.alias("action"),
        F.when(F.col("_has_new") & F.col("_has_history"), F.col("_old_value")).alias("old_value"),
    )
    filled = fill_labels(flat, labels)
    return filled.select(
        "series_id",
        "dt_cmdty",
        "nome_cmdty",
        "tipo_cmdty",
        "cmdty_um",
        "cmdty_vl_rs_um",
        round_half_even("cmdty_var_mes_perc").alias("cmdty_var_mes_perc"),
        F.lit(run_date).alias("dt_etl"),
        "obs",
        "action",
        "old_value",
    )

