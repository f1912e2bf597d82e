"""Reports over the refreshed KPI table, the upsert and the inputs.

Most are aggregations keyed by commodity or month.  A commodity can hold a
large share of all rows, so every one of them aggregates partially before
the shuffle (plain ``groupBy`` aggregates, ``approx_count_distinct`` and
``percentile_approx``, which all merge map-side); the per-month top-k uses a
ranking window that Spark limits per partition before it shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _finite(c: F.Column) -> F.Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def _infinite(c: F.Column) -> F.Column:
    return c.isNotNull() & (F.abs(c) == F.lit(float("inf")))


def with_commodity(table: DataFrame, catalog: DataFrame, how: str = "left") -> DataFrame:
    """Attach each row's catalog commodity by ``series_id``."""
    return table.join(catalog.select("series_id", "commodity"), "series_id", how)


def commodity_monthly_change(table: DataFrame, catalog: DataFrame) -> DataFrame:
    """Mean month-on-month change and rise/fall counts per commodity and month.

    Published changes are rounded to cents, so the mean is taken over
    integer cents and divided once: the same value under any partitioning
    and summation order, unlike a floating-point running sum.
    """
    change = F.col("cmdty_var_mes_perc")
    cents = F.when(_finite(change), F.rint(change * F.lit(100.0)).cast("bigint"))
    return (
        with_commodity(table.filter(F.col("dt_cmdty").isNotNull()), catalog, "inner")
        .groupBy("commodity", "dt_cmdty")
        .agg(
            F.count(F.lit(1)).alias("series"),  # a series has one row a month
            F.count(F.lit(1)).alias("rows"),
            (F.sum(cents) / F.count(cents) / F.lit(100.0)).alias("mean_change"),
            F.count(F.when(change > 0, True)).alias("rising"),
            F.count(F.when(change < 0, True)).alias("falling"),
        )
    )


def top_monthly_movers(table: DataFrame, k: int = 10) -> DataFrame:
    """Per month, the ``k`` series with the largest absolute change."""
    change = F.col("cmdty_var_mes_perc")
    w = Window.partitionBy("dt_cmdty").orderBy(F.abs(change).desc(), F.col("series_id").asc())
    return (
        table.filter(F.col("dt_cmdty").isNotNull() & _finite(change))
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("dt_cmdty", "rank", "series_id", "cmdty_vl_rs_um", "cmdty_var_mes_perc")
    )


def series_latest_kpi(table: DataFrame) -> DataFrame:
    """Latest published month, price and change of every series."""
    dated = table.filter(F.col("dt_cmdty").isNotNull())
    latest = F.struct("cmdty_vl_rs_um", "cmdty_var_mes_perc", "dt_etl")
    return (
        dated.groupBy("series_id")
        .agg(
            F.max("dt_cmdty").alias("dt_cmdty"),
            F.max_by(latest, "dt_cmdty").alias("_v"),
            F.count(F.lit(1)).alias("months"),
        )
        .select("series_id", "dt_cmdty", "_v.*", "months")
    )


def infinite_changes(table: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rows whose change is infinite because the previous price was zero."""
    return with_commodity(table.filter(_infinite(F.col("cmdty_var_mes_perc"))), catalog).select(
        "series_id", "dt_cmdty", "commodity", "cmdty_vl_rs_um", "cmdty_var_mes_perc"
    )


def large_moves(table: DataFrame, catalog: DataFrame, threshold: float = 0.25) -> DataFrame:
    """Finite changes whose size is at least ``threshold``, flagged up or down."""
    change = F.col("cmdty_var_mes_perc")
    flagged = table.filter(_finite(change) & (F.abs(change) >= F.lit(threshold)))
    return with_commodity(flagged, catalog).select(
        "series_id",
        "dt_cmdty",
        "commodity",
        "cmdty_var_mes_perc",
        F.when(change > 0, "up").otherwise("down").alias("direction"),
    )


def market_coverage(catalog: DataFrame, status: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Per commodity: series, markets, workbooks, quarantines, publishers, months."""
    published = new_rows.groupBy("series_id").agg(
        F.min("dt_cmdty").alias("_first"), F.max("dt_cmdty").alias("_last")
    )
    per_series = (
        catalog.select("series_id", "commodity", "market")
        .join(status.select("series_id", "with_workbook", "reason"), "series_id", "left")
        .join(published, "series_id", "left")
    )
    return per_series.groupBy("commodity").agg(
        F.count(F.lit(1)).alias("series"),
        F.countDistinct("market").alias("markets"),
        F.count(F.when(F.col("with_workbook"), True)).alias("with_workbook"),
        F.count(F.when(F.col("with_workbook") & F.col("reason").isNotNull(), True)).alias("quarantined"),
        F.count(F.when(F.col("_first").isNotNull(), True)).alias("publishing"),
        F.min("_first").alias("first_month"),
        F.max("_last").alias("last_month"),
    )


def refresh_impact_by_commodity(changes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per commodity, rows the refresh inserts, replaces and keeps."""
    action = F.col("action")
    return (
        with_commodity(changes, catalog)
        .groupBy("commodity")
        .agg(
            F.count(F.when(action == "inserted", True)).alias("inserted"),
            F.count(F.when(action == "replaced", True)).alias("replaced"),
            F.count(F.when(action == "kept", True)).alias("kept"),
            F.count(
                F.when(
                    (action == "replaced") & ~F.col("cmdty_vl_rs_um").eqNullSafe(F.col("old_value")),
                    True,
                )
            ).alias("changed_value"),
        )
    )


def kpi_result_checks(table: DataFrame, run_date: str) -> DataFrame:
    """Violation counts of the six publication checks, zero where none fail."""
    key_rows = table.groupBy("series_id", "dt_cmdty").agg(F.count(F.lit(1)).alias("_n"))
    duplicates = key_rows.agg(
        F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).cast("bigint").alias("rows")
    ).select(F.lit("duplicate_key").alias("check"), "rows")
    label_missing = F.col("nome_cmdty").isNull() | F.col("tipo_cmdty").isNull() | F.col("cmdty_um").isNull()
    row_checks = {
        "null_date": F.col("dt_cmdty").isNull(),
        "null_label": label_missing,
        "etl_not_run_date": ~F.col("dt_etl").eqNullSafe(F.lit(run_date)),
        "null_value": F.col("cmdty_vl_rs_um").isNull(),
        "infinite_change": _infinite(F.col("cmdty_var_mes_perc")),
    }
    counts = table.agg(*[F.count(F.when(cond, True)).alias(name) for name, cond in row_checks.items()])
    per_row = counts.select(
        F.inline(F.array(*[F.struct(F.lit(n).alias("check"), F.col(n).alias("rows")) for n in row_checks]))
    )
    return duplicates.unionByName(per_row)


def catalog_checks(
    catalog: DataFrame, sources: DataFrame, chosen: DataFrame, workbook_paths: DataFrame
) -> DataFrame:
    """One row per catalog series and failed check.

    ``chosen`` lists index codes with a chosen fetch; ``workbook_paths`` the
    distinct ``path`` values of the sheet rows.
    """
    known = sources.select("index_code", F.lit(True).alias("_listed")).dropDuplicates(["index_code"])
    fed = chosen.select("index_code", F.lit(True).alias("_fed")).dropDuplicates(["index_code"])
    paths = workbook_paths.select(F.col("path").alias("workbook_path"), F.lit(True).alias("_has_rows"))
    sharing = catalog.groupBy("workbook_path").agg(F.count(F.lit(1)).alias("_sharing"))
    joined = (
        catalog.join(known, "index_code", "left")
        .join(fed, "index_code", "left")
        .join(paths, "workbook_path", "left")
        .join(sharing, "workbook_path", "left")
    )
    missing_label = (
        F.col("label_name").isNull() | F.col("label_type").isNull() | F.col("label_unit").isNull()
    )
    flags = [
        ("no_index_code", F.col("index_code").isNull()),
        ("unknown_index", F.col("index_code").isNotNull() & F.col("_listed").isNull()),
        ("no_usable_feed", F.col("_listed").isNotNull() & F.col("_fed").isNull()),
        ("no_workbook", F.col("_has_rows").isNull()),
        ("missing_label", missing_label),
        ("shared_path", F.col("_sharing") > 1),
    ]
    checks = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in flags]), lambda x: x.isNotNull()
    )
    return joined.select("series_id", F.explode(checks).alias("check"))


def workbook_catalog_mismatch(catalog: DataFrame, sheet_paths: DataFrame) -> DataFrame:
    """Catalog series without a workbook, and workbooks no series registers.

    ``sheet_paths`` holds the distinct ``(path, commodity)`` of sheet rows.
    """
    paths = sheet_paths.select("path").distinct()
    no_workbook = catalog.join(paths, catalog["workbook_path"] == paths["path"], "left_anti").select(
        F.lit("no_workbook").alias("kind"),
        "series_id",
        F.col("workbook_path").alias("path"),
        "commodity",
    )
    registered = catalog.select(F.col("workbook_path").alias("path")).distinct()
    # The least text of a group is found by sorting.  Dealt out by path first, only distinct paths are
    # sorted; else Spark would drop the distinct as redundant and sort every sheet row.
    unregistered = (
        sheet_paths.repartition("path")
        .join(registered, "path", "left_anti")
        .groupBy("path")
        .agg(F.min("commodity").alias("commodity"))
        .select(F.lit("unregistered").alias("kind"), F.lit(None).cast("bigint").alias("series_id"), "path", "commodity")
    )
    return no_workbook.unionByName(unregistered)


def approx_workbooks_per_commodity(sheet_rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct workbooks per commodity folder (HyperLogLog++)."""
    return sheet_rows.groupBy("commodity").agg(
        F.approx_count_distinct("path", rsd).cast("double").alias("workbooks")
    )


def approx_change_quartiles(table: DataFrame, catalog: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of finite changes per commodity, with exact counts."""
    change = F.col("cmdty_var_mes_perc")
    q = F.percentile_approx(change, [0.25, 0.5, 0.75], accuracy)
    return (
        with_commodity(table.filter(_finite(change)), catalog, "inner")
        .groupBy("commodity")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("commodity", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q2"), F.col("_q")[2].alias("q3"))
    )



def kpi_series_gaps(table: DataFrame) -> DataFrame:
    """Months with no published row inside each series' published range.

    A hole means the refresh had no price for that month and the history had
    no row either; readers of the table would otherwise see a silent jump.
    Each series' calendar is bounded by its own months, and the anti join is
    keyed by ``(series_id, month)``.
    """
    months = (
        table.filter(F.col("dt_cmdty").isNotNull())
        .select("series_id", F.trunc("dt_cmdty", "month").alias("month"))
        .distinct()
    )
    spans = months.groupBy("series_id").agg(F.min("month").alias("_lo"), F.max("month").alias("_hi"))
    calendar = spans.select(
        "series_id", F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    return calendar.join(months, ["series_id", "month"], "left_anti")


def kpi_value_drift(changes: DataFrame) -> DataFrame:
    """Per series, the replaced price that changed most, ties going to the earliest month.

    ``changes`` is :func:`pricekpi.operators.kpi.upsert_changes` output.
    Rows whose old price is NULL or not finite are not compared.
    """
    finite = F.col("old_value").isNotNull() & ~F.isnan("old_value") & (F.abs("old_value") != float("inf"))
    compared = changes.filter((F.col("action") == "replaced") & finite).select(
        "series_id",
        "dt_cmdty",
        "old_value",
        F.col("cmdty_vl_rs_um").alias("new_value"),
        (F.col("cmdty_vl_rs_um") - F.col("old_value")).alias("change"),
    )
    largest = F.struct(F.abs("change"), -F.unix_date("dt_cmdty"))
    return (
        compared.groupBy("series_id")
        .agg(
            F.count(F.lit(1)).alias("compared"),
            F.count(F.when(F.col("change") != 0, True)).alias("changed"),
            F.max_by(F.struct("dt_cmdty", "old_value", "new_value", "change"), largest).alias("_most"),
        )
        .select("series_id", "compared", "changed", "_most.*")
    )
