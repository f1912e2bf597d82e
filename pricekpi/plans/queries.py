"""One function per published query, each taking ``(spark, tables_dir)``.

``tables_dir`` is a folder with the landed inputs as ``<table>.parquet``.
Functions that refresh use today's date as the run date unless one is
given; functions that write use new folders under the session's checkpoint
folder unless a path is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricekpi.operators import feeds, history, kpi, reports, revisions, series, sheets
from pricekpi.operators.joins import join_listed
from pricekpi.plans.incremental import refresh_changed, with_changes
from pricekpi.plans.refresh import build_refresh, run_refresh, today
from pricekpi.plans.repairs import build_repaired
from pricekpi.plans.replay import RUN_LOG, build_replay, log_runs, value_lineage
from pricekpi.plans.workspace import fresh_folder, job_folder
from pricekpi.sources.tables import FrameTables, InputTables, table_path

# ---------------------------------------------------------------- sheets


def sheet_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each workbook's header row and where its date and price columns sit."""
    return sheets.sheet_headers(InputTables(spark, tables_dir).sheet_rows())


def sheet_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dated price rows of readable workbooks (repeated months kept)."""
    sheet = InputTables(spark, tables_dir).sheet_rows()
    return sheets.sheet_clean(sheet, headers=sheets.sheet_headers(sheet))


def sheet_dropped_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data rows dropped because the date cell is not a month label."""
    sheet = InputTables(spark, tables_dir).sheet_rows()
    return sheets.sheet_dropped_rows(sheet, headers=sheets.sheet_headers(sheet))


def sheet_bad_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose price text is not a number (they quarantine the workbook)."""
    sheet = InputTables(spark, tables_dir).sheet_rows()
    return sheets.sheet_bad_prices(sheet, headers=sheets.sheet_headers(sheet))


def sheet_repeated_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months a workbook lists twice, e.g. late revisions at the bottom."""
    return sheets.sheet_repeated_months(sheet_clean(spark, tables_dir))


def workbook_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months that changed between one landing of a workbook and the next."""
    tables = InputTables(spark, tables_dir)
    return revisions.workbook_revisions(tables.sheet_archive(), tables.sheet_rows())


def sheet_layout_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workbooks grouped by exact header layout."""
    return sheets.sheet_layout_variants(sheet_headers(spark, tables_dir))


def duplicate_workbook_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workbooks carrying the same dated prices under different paths."""
    return sheets.duplicate_workbook_content(sheet_clean(spark, tables_dir))


def workbook_catalog_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog series without a workbook; workbooks no series registers."""
    tables = InputTables(spark, tables_dir)
    paths = tables.sheet_rows().select("path", "commodity").distinct()
    return reports.workbook_catalog_mismatch(tables.series_catalog(), paths)


def approx_workbooks_per_commodity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of workbooks per commodity folder."""
    return reports.approx_workbooks_per_commodity(InputTables(spark, tables_dir).sheet_rows())


# ---------------------------------------------------------------- series


def series_date_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last month per workbook and how complete it is."""
    return series.series_date_bounds(sheet_clean(spark, tables_dir))


def _clean_for_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows for per-workbook windows: headers attached in the same shuffle."""
    return sheets.sheet_clean(InputTables(spark, tables_dir).sheet_rows())


def series_month_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prices laid on a gap-free monthly calendar."""
    return series.series_month_calendar(_clean_for_windows(spark, tables_dir))


def price_forward_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carried-forward, rounded prices dated one month later."""
    return series.price_forward_fill(_clean_for_windows(spark, tables_dir))


def price_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many months the carried price fills, and the longest stretch."""
    return series.price_gap_report(_clean_for_windows(spark, tables_dir))


def nominal_monthly_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-on-month change before inflation adjustment."""
    return series.nominal_monthly_change(price_forward_fill(spark, tables_dir))


def stale_series(spark: SparkSession, tables_dir: str, cutoff: str = "2026-06-01") -> DataFrame:
    """Catalog series whose workbook stopped before a cutoff month."""
    tables = InputTables(spark, tables_dir)
    sheet = tables.sheet_rows()
    headers = sheets.sheet_headers(sheet)
    clean = sheets.sheet_clean(sheet, headers=headers)
    return series.stale_series(tables.series_catalog(), headers, series.series_date_bounds(clean), cutoff)


# ---------------------------------------------------------------- feeds


def index_response_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed fetch classified (ok, empty, bad body, HTTP or request error)."""
    return feeds.index_response_status(InputTables(spark, tables_dir).index_responses())


def index_feed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per monthly record of every usable fetch."""
    return feeds.index_feed_records(InputTables(spark, tables_dir).index_responses())


def latest_index_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records of each index's latest usable fetch."""
    return feeds.latest_index_feed(InputTables(spark, tables_dir).index_responses())


def index_as_of(spark: SparkSession, tables_dir: str, as_of: str = "2026-07-01 00:00:00") -> DataFrame:
    """The same as known at a given time, to reproduce an earlier refresh."""
    return feeds.latest_index_feed(InputTables(spark, tables_dir).index_responses(), as_of)


def index_running_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running total of monthly rates per index."""
    feed = latest_index_feed(spark, tables_dir)
    return feeds.index_running_sum(feed).select("index_code", "position", "month", "rate", "running")


def adjustment_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Anchor rate, latest rate and price factor per index."""
    return feeds.adjustment_factors(InputTables(spark, tables_dir).index_responses())


def factor_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The factor each usable fetch would have given."""
    return feeds.factor_history(InputTables(spark, tables_dir).index_responses())


def feed_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly values changed between consecutive usable fetches."""
    return feeds.feed_revisions(InputTables(spark, tables_dir).index_responses())


def index_month_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months missing from, or repeated in, each index feed."""
    return feeds.index_month_gaps(latest_index_feed(spark, tables_dir))


def index_repeated_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months missing from, or repeated in, each index feed."""
    return feeds.index_repeated_months(latest_index_feed(spark, tables_dir))


def _all_fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived and current fetches together."""
    tables = InputTables(spark, tables_dir)
    return tables.index_archive().unionByName(tables.index_responses())


def index_anchor_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per index, the fetches that carried the anchor month and when it stopped appearing."""
    return feeds.index_anchor_coverage(_all_fetches(spark, tables_dir))


def index_rate_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One rate per index and month over all fetches, also for months no longer served."""
    current = feeds.latest_index_feed(InputTables(spark, tables_dir).index_responses())
    return feeds.index_rate_history(_all_fetches(spark, tables_dir), current)


def fetch_health_by_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch counts, failures and freshness per index."""
    tables = InputTables(spark, tables_dir)
    return feeds.fetch_health_by_index(tables.index_sources(), tables.index_responses())


# ---------------------------------------------------------------- history


def history_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published history with typed dates (fails naming a bad line)."""
    return history.history_load(InputTables(spark, tables_dir).kpi_history())


def history_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per key (last line wins)."""
    return history.history_dedup(history_load(spark, tables_dir))


def history_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys written more than once."""
    return history.history_duplicate_keys(history_load(spark, tables_dir))


def history_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rows of series no longer in the catalog."""
    tables = InputTables(spark, tables_dir)
    return history.history_orphans(tables.kpi_history(), tables.series_catalog())


def history_label_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels filled from catalog defaults."""
    tables = InputTables(spark, tables_dir)
    return history.history_label_fill(history.history_load(tables.kpi_history()), tables.series_catalog())


def history_label_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels disagreeing with them."""
    tables = InputTables(spark, tables_dir)
    return history.history_label_conflicts(history.history_load(tables.kpi_history()), tables.series_catalog())


# ---------------------------------------------------------------- KPI core


def _plan(spark: SparkSession, tables_dir: str, run_date: str | None = None):
    """The lazy refresh plan for a tables folder (today's run date by default)."""
    return build_refresh(InputTables(spark, tables_dir), run_date or today(spark))


def kpi_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series the refresh leaves out, and why."""
    return _plan(spark, tables_dir).quarantine


def inflation_adjust(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each series' index months with price, running rate and adjusted price."""
    return _plan(spark, tables_dir).adjusted.select(
        "series_id", "position", "row_no", "month", "price", "rate", "running", "adjusted"
    )


def kpi_new_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adjusted prices with their month-on-month change, fit to publish."""
    return _plan(spark, tables_dir).new_rows.select(*kpi.NEW_ROW_COLUMNS)


def kpi_upsert_changes(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """The merged table with the action (inserted, replaced, kept) per row."""
    return _plan(spark, tables_dir, run_date).changes


def refreshed_table(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """The refreshed KPI table as a lazy DataFrame (nothing written)."""
    return _plan(spark, tables_dir, run_date).table


def price_kpi_refresh(
    spark: SparkSession,
    tables_dir: str,
    output_path: str | None = None,
    run_date: str | None = None,
) -> DataFrame:
    """Run the refresh job (writes side table and KPI table) and read it back."""
    output_path = output_path or fresh_folder(spark, "price_kpi_refresh") + "/kpi"
    result = run_refresh(spark, tables_dir, output_path, run_date)
    return spark.read.parquet(result.table_path)


def kpi_table_shape(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """Rows and columns of the written KPI table, as the scheduled job reports."""
    table = price_kpi_refresh(spark, tables_dir, run_date=run_date)
    return table.agg(F.count(F.lit(1)).alias("rows")).select(
        "rows", F.lit(len(table.columns)).cast("int").alias("columns")
    )


def kpi_refresh_rerun(
    spark: SparkSession,
    tables_dir: str,
    output_root: str | None = None,
    run_date: str | None = None,
) -> DataFrame:
    """The refresh written to a fixed place per run date, safe to restart.

    A rerun after a stop, or after success, publishes a complete table under
    the same catalog name, ``kpi_of_<date>``; partial output of a stopped
    attempt is never published.
    """
    run_date = run_date or today(spark)
    output_root = output_root or job_folder(spark, "kpi_refresh_rerun")
    target, name = f"{output_root.rstrip('/')}/run_date={run_date}/kpi", f"kpi_of_{run_date.replace('-', '_')}"
    run_refresh(spark, tables_dir, target, run_date, name=name)
    return spark.table(name)


def kpi_refresh_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill: every refresh the fetch dates allow, each merged into the last."""
    return build_replay(InputTables(spark, tables_dir))


def kpi_value_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run, fetch and sheet row, or the history line, that every published value came from."""
    return value_lineage(InputTables(spark, tables_dir)).select(
        "series_id", "dt_cmdty", "cmdty_vl_rs_um", "run_date", "response_id", "factor", "path", "source_row_no", "price", "line_id"
    )


def kpi_refresh_new_landings(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """The published table after new versions of some workbooks have landed, and which rows that changed.

    Before, each archived workbook stands as in its latest archived landing.
    The second run refreshes only the series whose workbook differs.
    """
    run_date, tables = run_date or today(spark), InputTables(spark, tables_dir)
    archive, sheet = tables.sheet_archive(), tables.sheet_rows()
    others = join_listed(sheet, archive, ["path"], "left_anti")
    earlier = sheets.latest_archived(archive).unionByName(others)
    inputs = [tables.index_sources(), tables.index_responses(), tables.kpi_history()]
    folder = fresh_folder(spark, "kpi_refresh_new_landings")
    first = refresh_changed(spark, FrameTables(tables.series_catalog(), earlier, *inputs), folder, run_date)
    before = first.table.read()
    second = refresh_changed(spark, tables, folder, run_date)
    return with_changes(second.table.read(), before, second.refreshed)


def kpi_refresh_accumulated(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """The refresh with prices adjusted by inflation accumulated since the anchor month."""
    return build_refresh(InputTables(spark, tables_dir), run_date or today(spark), accumulated=True).table


def kpi_value_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series, the largest revision of a price that was published before."""
    return reports.kpi_value_drift(_plan(spark, tables_dir).changes)


def single_series_kpi(
    spark: SparkSession,
    tables_dir: str,
    series_id: int | None = None,
    run_date: str | None = None,
) -> DataFrame:
    """The original one-series job; by default for the smallest refreshable series."""
    from pricekpi.plans.single import single_series_kpi as run_single

    return run_single(spark, InputTables(spark, tables_dir), series_id, run_date or today(spark))


# ---------------------------------------------------------------- reports


def commodity_monthly_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean change and rise/fall counts per commodity and month."""
    tables = InputTables(spark, tables_dir)
    return reports.commodity_monthly_change(refreshed_table(spark, tables_dir), tables.series_catalog())


def top_monthly_movers(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Per month, the series with the largest absolute change."""
    return reports.top_monthly_movers(refreshed_table(spark, tables_dir), k)


def series_latest_kpi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest month, price and change per series."""
    return reports.series_latest_kpi(refreshed_table(spark, tables_dir))


def infinite_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes after a zero price."""
    tables = InputTables(spark, tables_dir)
    return reports.infinite_changes(refreshed_table(spark, tables_dir), tables.series_catalog())


def large_moves(spark: SparkSession, tables_dir: str, threshold: float = 0.25) -> DataFrame:
    """Changes beyond a threshold."""
    tables = InputTables(spark, tables_dir)
    return reports.large_moves(refreshed_table(spark, tables_dir), tables.series_catalog(), threshold)


def market_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per commodity: series, markets, workbooks, quarantines, publishers."""
    plan = _plan(spark, tables_dir)
    catalog = InputTables(spark, tables_dir).series_catalog()
    return reports.market_coverage(catalog, plan.status, plan.new_rows)


def refresh_impact_by_commodity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows inserted, replaced and kept per commodity."""
    tables = InputTables(spark, tables_dir)
    return reports.refresh_impact_by_commodity(_plan(spark, tables_dir).changes, tables.series_catalog())


def kpi_result_checks(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """Counts of publication-check violations."""
    run_date = run_date or today(spark)
    return reports.kpi_result_checks(refreshed_table(spark, tables_dir, run_date), run_date)


def approx_change_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles of changes per commodity."""
    tables = InputTables(spark, tables_dir)
    return reports.approx_change_quartiles(refreshed_table(spark, tables_dir), tables.series_catalog())


def kpi_series_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months missing inside each series' published range after the refresh."""
    return reports.kpi_series_gaps(refreshed_table(spark, tables_dir))


def catalog_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog rows failing index, workbook, label or path checks."""
    tables = InputTables(spark, tables_dir)
    responses = tables.index_responses()
    return reports.catalog_checks(
        tables.series_catalog(),
        tables.index_sources(),
        feeds.chosen_responses(responses),
        tables.sheet_rows().select("path").distinct(),
    )


# ---------------------------------------------------------------- exports



# ---------------------------------------------------------------- sources


# ---------------------------------------------------------------- streaming


def _stream_root(spark: SparkSession, name: str, tables_dir: str) -> str:
    """A stable state folder per job and input folder, so a rerun resumes."""
    import hashlib

    digest = hashlib.sha1(tables_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return job_folder(spark, name, digest)


def streaming_sheet_ingest(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Clean sheet rows as a stream; a rerun resumes from its checkpoint."""
    from pricekpi.streaming.sheet_ingest import ingest_sheets

    root = root or _stream_root(spark, "streaming_sheet_ingest", tables_dir)
    return ingest_sheets(spark, table_path(tables_dir, "sheet_rows"), f"{root}/clean", f"{root}/_checkpoint")


def streaming_feed_latest(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Each index's current records, maintained from a stream of fetch results."""
    from pricekpi.streaming.feed_monitor import follow_latest_feeds

    root = root or _stream_root(spark, "streaming_feed_latest", tables_dir)
    return follow_latest_feeds(
        spark, table_path(tables_dir, "index_responses"), f"{root}/snapshots", f"{root}/_checkpoint"
    )


def streaming_fetch_health(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Running fetch reliability per index, maintained from a stream of fetch results."""
    from pricekpi.streaming.feed_monitor import follow_fetch_health

    root = root or _stream_root(spark, "streaming_fetch_health", tables_dir)
    sources = InputTables(spark, tables_dir).index_sources()
    return follow_fetch_health(
        spark, table_path(tables_dir, "index_responses"), sources, f"{root}/snapshots", f"{root}/_checkpoint"
    )


def streaming_kpi_refresh(
    spark: SparkSession, tables_dir: str, root: str | None = None, run_date: str | None = None
) -> DataFrame:
    """The KPI table kept current from streams of sheet rows and fetch results."""
    from pricekpi.streaming.kpi_refresh import ContinuousRefresh

    run_date = run_date or today(spark)
    root = root or _stream_root(spark, "streaming_kpi_refresh", tables_dir)
    job = ContinuousRefresh(spark, tables_dir, root, run_date)
    return job.run(table_path(tables_dir, "sheet_rows"), table_path(tables_dir, "index_responses"))
