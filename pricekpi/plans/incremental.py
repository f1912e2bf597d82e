"""A refresh that computes and writes only what has changed since the last one.

With the published table the job keeps, for each series, a digest of what its
rows are made from: the workbook, the chosen index fetch and the catalog entry.
A run compares these digests with the inputs as they are now.  Series that
differ are refreshed and merged into their published rows; only the buckets
that hold such a series are written again, and without one nothing is.

The digests are published after the table.  A run that stops in between leaves
a complete table, and the next run repeats the same series with the same result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from pricekpi.operators import feeds, sheets
from pricekpi.operators.joins import join_bounded, join_listed
from pricekpi.plans.publishing import BucketedTable
from pricekpi.plans.refresh import QUARANTINE, build_refresh
from pricekpi.plans.workspace import fresh_folder
from pricekpi.sources.tables import KPI_HISTORY, KPI_TABLE, FrameTables, InputTables

_DIGESTS = StructType([StructField("series_id", LongType()), StructField("digest", LongType())])


def series_digests(tables: InputTables | FrameTables) -> DataFrame:
    """``(series_id, digest)`` over all inputs that a series' new rows depend on."""
    catalog = tables.series_catalog()
    entry = F.xxhash64(*[c for c in catalog.columns if c != "series_id"])
    workbooks = sheets.workbook_digests(tables.sheet_rows()).select("path", F.col("digest").alias("_workbook"))
    fetches = feeds.chosen_responses(tables.index_responses()).select("index_code", "response_id")
    listed = catalog.select("series_id", F.col("workbook_path").alias("path"), "index_code", entry.alias("_entry"))
    made_from = join_bounded(listed.join(workbooks, "path", "left"), fetches, ["index_code"], "left")
    return made_from.select("series_id", F.xxhash64("_entry", "_workbook", "response_id").alias("digest"))


def replace_series(table: BucketedTable, rows: DataFrame, series: DataFrame | None) -> None:
    """Publish ``rows`` in place of all earlier rows of the given series (of all series if None)."""
    if series is None:
        table.replace(rows)
        return
    buckets = table.buckets_of(series)
    others = join_listed(table.read(buckets), series, ["series_id"], "left_anti")
    table.replace(rows.select(*table.schema.names).unionByName(others.select(*table.schema.names)), buckets)


def with_changes(now: DataFrame, before: DataFrame, series: DataFrame) -> DataFrame:
    """The table with ``changed``: whether price or change differ from ``before``, or the row is new.

    Only rows of the given series, those refreshed in between, are compared.
    """
    same = join_listed(now, series, ["series_id"], "left_anti").withColumn("changed", F.lit(False))
    now, before = (join_listed(table, series, ["series_id"]) for table in (now, before))
    values = F.struct("cmdty_vl_rs_um", "cmdty_var_mes_perc")
    old = before.select(F.col("series_id").alias("_id"), F.col("dt_cmdty").alias("_month"), values.alias("_values"))
    same_key = (F.col("series_id") == F.col("_id")) & F.col("dt_cmdty").eqNullSafe(F.col("_month"))
    changed = F.col("_id").isNull() | ~values.eqNullSafe(F.col("_values"))
    return now.join(old, same_key, "left").select(*now.columns, changed.alias("changed")).unionByName(same)


@dataclass
class IncrementalResult:
    """The published tables, and what the run did: which series it refreshed and how many, which buckets it wrote."""

    table: BucketedTable
    quarantine: BucketedTable
    series: int
    buckets: list[int]
    refreshed: DataFrame


def refresh_changed(
    spark: SparkSession,
    tables: InputTables | FrameTables,
    output_root: str,
    run_date: str,
    name: str | None = None,
    buckets: int = 64,
) -> IncrementalResult:
    """Bring the table under ``output_root`` up to date with the inputs.

    The first run merges all series into the landed history; later ones merge
    the series whose inputs changed into the published table.  The table then
    equals a full refresh merged into it, except that ``dt_etl`` stays the date
    of each series' last refresh.  Published months that a changed workbook no
    longer has stay, and so do the rows of a series that is quarantined now.
    """
    root = output_root.rstrip("/")
    published = BucketedTable(spark, f"{root}/kpi", KPI_TABLE, buckets, name)
    quarantine = BucketedTable(spark, f"{root}/quarantine", QUARANTINE, buckets)
    digests = BucketedTable(spark, f"{root}/digests", _DIGESTS, buckets)

    known = digests.read().withColumnRenamed("digest", "_known")
    differ = series_digests(tables).join(known, "series_id", "left").where(~F.col("digest").eqNullSafe(F.col("_known")))
    folder = fresh_folder(spark, "incremental_refresh")
    differ.select("series_id", "digest").write.parquet(folder)  # read several times below
    changed = spark.read.schema(_DIGESTS).parquet(folder)
    n_changed = changed.count()
    if published.exists() and not n_changed:
        return IncrementalResult(published, quarantine, 0, [], changed)

    if not published.exists():
        plan = build_refresh(tables, run_date)
        replace_series(quarantine, plan.quarantine, None)
        replace_series(published, plan.table, None)
        replace_series(digests, changed, None)
        return IncrementalResult(published, quarantine, n_changed, sorted(published.folders()), changed)

    touched = published.buckets_of(changed)
    catalog = tables.series_catalog().join(changed, "series_id", "left_semi")
    paths = catalog.select(F.col("workbook_path").alias("path"))
    before = join_listed(published.read(touched), changed, ["series_id"]).withColumn("line_id", F.lit(0))
    history = before.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in KPI_HISTORY.fields])
    part = FrameTables(
        catalog,
        join_listed(tables.sheet_rows(), paths, ["path"]),
        tables.index_sources(),
        tables.index_responses(),
        history,
    )
    plan = build_refresh(part, run_date)
    replace_series(quarantine, plan.quarantine, changed)
    replace_series(published, plan.table, changed)
    replace_series(digests, changed, changed)
    return IncrementalResult(published, quarantine, n_changed, touched, changed)
