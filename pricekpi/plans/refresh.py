"""The KPI refresh as one lazy plan, and the jobs that write it.

:func:`build_refresh` wires the operators into DataFrames without running
anything.  :func:`run_refresh` is the scheduled job: it refuses an output
that overlaps an input, writes the quarantine side table and the KPI table
as new versions that readers see once they are complete, and reports the
written table's size.
"""

from __future__ import annotations

import datetime as _dt
import logging
from dataclasses import dataclass
from functools import cached_property
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from pricekpi import ANCHOR_MONTH
from pricekpi.operators import feeds, history, kpi, series, sheets
from pricekpi.plans.publishing import publish_parquet
from pricekpi.plans.workspace import refuse_overlap
from pricekpi.sources.tables import KPI_TABLE_COLUMNS, InputTables

log = logging.getLogger(__name__)

QUARANTINE = StructType(
    [
        StructField("series_id", LongType()),
        StructField("path", StringType()),
        StructField("reason", StringType()),
        StructField("bad_rows", LongType()),
    ]
)


def today(spark: SparkSession) -> str:
    """Today's date in the session time zone, as ``yyyy-MM-dd``."""
    zone = spark.conf.get("spark.sql.session.timeZone", "UTC")
    return _dt.datetime.now(ZoneInfo(zone)).date().isoformat()


class RefreshPlan:
    """The steps of one refresh as lazy DataFrames; see :func:`build_refresh`.

    A step is planned when it is first asked for, with the steps that it needs.
    Planning runs nothing except the row counts that bound the broadcasts of
    the workbook headers and the feed.  Small per-index and per-workbook
    tables that several steps read appear more than once in a plan; Spark
    reuses their exchanges within a query.
    """

    def __init__(self, tables: InputTables, run_date: str, feed: DataFrame, published: DataFrame | None):
        self.tables, self.run_date, self.feed, self.published = tables, run_date, feed, published

    @cached_property
    def headers(self) -> DataFrame:
        return sheets.sheet_headers(self.tables.sheet_rows())

    @cached_property
    def clean(self) -> DataFrame:
        return sheets.sheet_clean(self.tables.sheet_rows())

    @cached_property
    def carried(self) -> DataFrame:
        return series.price_forward_fill(self.clean)

    @cached_property
    def factors(self) -> DataFrame:
        return feeds.factors_of(self.feed)

    @cached_property
    def status(self) -> DataFrame:
        bad = sheets.sheet_bad_prices(self.tables.sheet_rows(), headers=self.headers)
        return kpi.series_status(self.tables.series_catalog(), self.headers, bad, self.factors)

    @cached_property
    def quarantine(self) -> DataFrame:
        return kpi.kpi_quarantine(self.status)

    @cached_property
    def adjusted(self) -> DataFrame:
        return _adjusted_rows(self.status, self.feed, self.carried).drop("path", "version")

    @cached_property
    def new_rows(self) -> DataFrame:
        return published_rows(self.tables.series_catalog(), self.feed, self.carried).drop("version")

    @cached_property
    def changes(self) -> DataFrame:
        loaded = history.history_load(self.tables.kpi_history() if self.published is None else self.published)
        ordered = self.new_rows.select(
            "series_id",
            "dt_cmdty",
            "cmdty_vl_rs_um",
            "cmdty_var_mes_perc",
            F.lit(0).alias("_o0"),
            F.col("position").alias("_o1"),
            F.col("row_no").alias("_o2"),
        )
        labels = history.catalog_labels(self.tables.series_catalog())
        return kpi.upsert_changes(loaded, ordered, labels, self.run_date)

    @cached_property
    def table(self) -> DataFrame:
        return self.changes.select(*KPI_TABLE_COLUMNS)


def _adjusted_rows(status: DataFrame, feed: DataFrame, carried: DataFrame) -> DataFrame:
    """Inflation-adjusted rows of every computable series for every feed version.

    A series is computable when its workbook is readable and has no bad
    price; it is then paired with each version of its index that has an
    anchor record (one version per index in a plain refresh).
    """
    records = feed.filter(F.col("position").isNotNull() & F.col("has_anchor")).select(
        "index_code", "version", "position", "month", "rate", "running", "factor"
    )
    computable = status.filter(
        F.col("with_workbook")
        & (F.col("reason").isNull() | ~F.col("reason").isin("bad_header", "bad_price"))
        & F.col("index_code").isNotNull()
    ).select("series_id", "path", "index_code")
    return kpi.inflation_adjust(computable, records, carried)


def published_rows(catalog: DataFrame, feed: DataFrame, carried: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Rows to publish for every catalog series and every version of its index that has an anchor record.

    ``carry`` names columns of ``feed`` or ``carried`` that the rows keep.
    """
    series_list = catalog.select("series_id", F.col("workbook_path").alias("path"), "index_code")
    records = feed.filter(F.col("month").isNotNull() & F.col("has_anchor")).select(
        "index_code", "version", "position", "month", "factor", *[c for c in carry if c in feed.columns and c != "factor"]
    )
    return kpi.kpi_new_rows(kpi.priced_months(series_list, records, carried), carry)


def build_refresh(
    tables: InputTables,
    run_date: str,
    anchor_month: str = ANCHOR_MONTH,
    as_of=None,
    accumulated: bool = False,
    published: DataFrame | None = None,
) -> RefreshPlan:
    """The whole refresh for every catalog series.

    ``accumulated`` adjusts prices by running totals of the monthly rates
    instead of single rates.  ``published`` replaces the landed history, for
    a run on top of an earlier run's table
    (:func:`pricekpi.plans.exports.read_published`).
    """
    feed = feeds.chosen_feed(tables.index_responses(), anchor_month, as_of, accumulated)
    return RefreshPlan(tables, run_date, feed, published)


@dataclass
class RefreshResult:
    """Where a refresh wrote its tables, and the size of the KPI table."""

    table_path: str
    quarantine_path: str
    rows: int
    columns: int


def run_refresh(
    spark: SparkSession,
    tables_dir: str,
    output_path: str,
    run_date: str | None = None,
    quarantine_path: str | None = None,
    anchor_month: str = ANCHOR_MONTH,
    published: DataFrame | None = None,
    name: str | None = None,
) -> RefreshResult:
    """The scheduled refresh: compute, write side table and KPI table, report.

    ``output_path`` must not overlap any input table.  The quarantine side
    table goes to ``quarantine_path`` (default: ``<output_path>_quarantine``).
    ``published`` is the table of the previous run if it is to be merged into
    instead of the landed history (:func:`pricekpi.plans.exports.read_published`).
    ``name`` is a catalog name that shows the new table once it is complete.
    """
    tables = InputTables(spark, tables_dir)
    quarantine_path = quarantine_path or output_path.rstrip("/") + "_quarantine"
    refuse_overlap(spark, output_path, tables.paths())
    refuse_overlap(spark, quarantine_path, tables.paths())
    run_date = run_date or today(spark)

    plan = build_refresh(tables, run_date, anchor_month, published=published)
    quarantined = publish_parquet(plan.quarantine, quarantine_path)
    shape = Observation("kpi_table_shape")
    written = publish_parquet(plan.table, output_path, shape, name)
    rows = int(shape.get["rows"])
    columns = len(plan.table.columns)
    log.info("refreshed KPI table at %s: %d rows, %d columns", written, rows, columns)
    return RefreshResult(written, quarantined, rows, columns)
