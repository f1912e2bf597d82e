"""Every refresh that the fetches on record allow, in one pass: the final table, its run log and its lineage.

Run dates are the calendar dates of usable fetches.  On a run date an index
uses its latest usable fetch up to the end of that day, and each run merges
into the table of the run before.

Replaying run by run would repeat the whole job once per fetch day.  Here the
fetches that the runs used are computed side by side, and per key the row of
the latest run that produced it wins, which is what merging run by run leaves.
An older fetch matters only for keys that no newer one publishes, so of the
fetches of an index that list the same months only the newest takes part
(:func:`pricekpi.operators.feeds.with_month_lists`), and of these only the months
that no newer one decides (:func:`deciding_records`): the work grows with the
months on record, not with the number of fetches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from pricekpi import ANCHOR_MONTH
from pricekpi.operators import feeds, history, kpi, series, sheets
from pricekpi.plans.publishing import AppendedTable
from pricekpi.plans.refresh import published_rows
from pricekpi.sources.tables import KPI_TABLE_COLUMNS, InputTables

RUN_LOG = StructType(
    [
        StructField("run_date", DateType()),
        StructField("series_id", LongType()),
        StructField("path", StringType()),
        StructField("response_id", LongType()),
        StructField("inserted", LongType()),
        StructField("replaced", LongType()),
        StructField("kept", LongType()),
    ]
)


def replay_feed(responses: DataFrame, anchor_month: str = ANCHOR_MONTH) -> DataFrame:
    """The fetches that the runs used, as a versioned feed with ``run_day``, ``month_list`` and ``beginning``.

    The fetches ever used are, per index and fetch day, the day's last usable one.
    """
    ranked = feeds.ranked_usable(responses, ["index_code", F.to_date("fetched_at")])
    days = ranked.filter(F.col("_rank") == 1).withColumn("run_day", F.to_date("fetched_at"))
    feed = feeds.versioned_feed(days, anchor_month, carry=("run_day",))
    return feeds.with_beginnings(feeds.with_month_lists(feed))


def newest_of_each_list(feed: DataFrame) -> DataFrame:
    """Only the newest fetch of those that publish the same keys."""
    newest = F.max("run_day").over(Window.partitionBy("index_code", "month_list"))
    return feed.withColumn("_newest", newest).filter(F.col("run_day") == F.col("_newest")).drop("_newest")


def deciding_records(feed: DataFrame) -> DataFrame:
    """The records that no newer fetch supersedes, with ``decides``, and before each the one that its change is taken from.

    Where a newer fetch of the index lists the same months up to a month, it publishes that month for the same series.
    """
    dated = feed.filter(F.col("month").isNotNull() & F.col("has_anchor"))
    newest = F.max("run_day").over(Window.partitionBy("beginning"))
    following = F.lead("decides").over(Window.partitionBy("version").orderBy("month", "position"))
    flagged = dated.withColumn("decides", F.col("run_day") == newest).withColumn("_following", following)
    return flagged.filter(F.col("decides") | F.col("_following")).drop("_following")


def _days(date: str) -> F.Column:
    return F.datediff(date, F.lit("1970-01-01").cast("date"))


def build_replay(tables: InputTables, anchor_month: str = ANCHOR_MONTH) -> DataFrame:
    """The KPI table after all runs; ``dt_etl`` is the last run date.

    An index without a usable fetch yet, or whose fetch lacks the anchor
    month, contributes nothing to a run.
    """
    catalog = tables.series_catalog()
    carried = series.price_forward_fill(sheets.sheet_clean(tables.sheet_rows()))
    feed = replay_feed(tables.index_responses(), anchor_month)
    records = deciding_records(newest_of_each_list(feed))
    ordered = published_rows(catalog, records, carried, ("run_day", "decides")).filter("decides").select(
        "series_id",
        "dt_cmdty",
        "cmdty_vl_rs_um",
        "cmdty_var_mes_perc",
        _days("run_day").alias("_o0"),
        F.col("position").alias("_o1"),
        F.col("row_no").alias("_o2"),
    )
    last_day = feed.agg(F.max("run_day").alias("d")).first()["d"]
    last_run = last_day.isoformat() if last_day is not None else None
    loaded = history.history_load(tables.kpi_history())
    changes = kpi.upsert_changes(loaded, ordered, history.catalog_labels(catalog), last_run)
    return changes.select(*KPI_TABLE_COLUMNS)


def fetches_in_effect(feed: DataFrame) -> DataFrame:
    """``(run_date, index_code, response_id, has_anchor, month_list)``: the fetch that each run used for each index."""
    versions = feed.select("index_code", "run_day", "response_id", "has_anchor", "month_list").distinct()
    next_day = F.lead("run_day").over(Window.partitionBy("index_code").orderBy("run_day"))
    runs = feed.select(F.col("run_day").alias("run_date")).distinct()
    in_effect = (F.col("run_date") >= F.col("run_day")) & (
        F.col("_until").isNull() | (F.col("run_date") < F.col("_until"))
    )
    # Both sides have at most a row per fetch day of an index.
    return runs.join(F.broadcast(versions.withColumn("_until", next_day)), in_effect).drop("_until", "run_day")


def value_lineage(tables: InputTables, anchor_month: str = ANCHOR_MONTH) -> DataFrame:
    """For every row of :func:`build_replay`, the run, fetch and sheet row, or the history line, that it came from.

    ``run_date`` is the last run that wrote the row, even with the same value.
    """
    feed = replay_feed(tables.index_responses(), anchor_month)
    carried = series.carried_prices(sheets.sheet_clean(tables.sheet_rows()))
    last_runs = fetches_in_effect(feed).groupBy("response_id").agg(F.max("run_date").alias("run_date"))
    dated = deciding_records(newest_of_each_list(feed)).join(last_runs, "response_id")
    carry = ("run_date", "run_day", "response_id", "factor", "path", "price", "source_row_no", "decides")
    new = published_rows(tables.series_catalog(), dated, carried, carry).filter("decides")
    origin = ["cmdty_vl_rs_um", "run_date", "response_id", "factor", "path", "source_row_no", "price", "line_id"]
    order = F.struct(F.lit(1).alias("s"), _days("run_day").cast("long").alias("a"), F.col("position").cast("long").alias("b"), "row_no")
    written = new.withColumn("line_id", F.lit(None).cast("long")).select(
        "series_id", "dt_cmdty", F.struct(*origin).alias("_origin"), order.alias("_order")
    )
    kinds = {f.name: f.dataType for f in written.schema["_origin"].dataType.fields}
    known = {"cmdty_vl_rs_um", "line_id"}
    kept = history.history_load(tables.kpi_history()).select(
        "series_id",
        "dt_cmdty",
        F.struct(*[(F.col(c) if c in known else F.lit(None)).cast(kinds[c]).alias(c) for c in origin]).alias("_origin"),
        F.struct(
            F.lit(0).alias("s"), F.col("line_id").alias("a"), F.lit(0).cast("long").alias("b"), F.lit(0).alias("row_no")
        ).alias("_order"),
    )
    best = written.unionByName(kept).groupBy("series_id", "dt_cmdty").agg(F.max_by("_origin", "_order").alias("_origin"))
    return best.select("series_id", "dt_cmdty", "_origin.*")


def _counts_by_series(written: DataFrame, before: DataFrame, feed: DataFrame) -> DataFrame:
    """Per series: rows that a fetch writes by ``month_list``, new rows by run date, and rows before the first run.

    A month that was written for one fetch is written for every fetch with the same ``beginning``.  All steps share one
    shuffle by series, so the prices are computed once.
    """
    dated = feed.filter(F.col("month").isNotNull() & F.col("has_anchor"))
    shared = dated.groupBy("beginning").agg(F.min("run_day").alias("_first"), F.collect_set("month_list").alias("_lists"))
    key = Window.partitionBy("series_id", "dt_cmdty")
    keys = (
        written.unionByName(before)
        .repartition("series_id")
        .dropDuplicates(["series_id", "dt_cmdty", "beginning"])
        .join(F.broadcast(shared), "beginning", "left")
        .withColumn("_known", F.max(F.col("beginning").isNull()).over(key))
        .withColumn("_first_of_key", F.row_number().over(key.orderBy(F.col("_first").asc_nulls_last())) == 1)
    )
    new_on = F.when(~F.col("_known"), F.col("_first"))
    own = F.when(F.col("_first_of_key"), F.array(F.struct(F.lit(None).cast("long").alias("month_list"), new_on.alias("run_date"))))
    by_list = F.transform("_lists", lambda x: F.struct(x.alias("month_list"), F.lit(None).cast("date").alias("run_date")))
    nothing = F.array().cast("array<struct<month_list:bigint,run_date:date>>")
    counted = keys.select("series_id", F.inline(F.concat(F.coalesce(own, nothing), F.coalesce(by_list, nothing))))
    n = counted.groupBy("series_id", "month_list", "run_date").agg(F.count(F.lit(1)).alias("n"))

    def counts(column: str) -> F.Column:
        return F.map_from_entries(F.collect_list(F.when(F.col(column).isNotNull(), F.struct(column, "n"))))

    at_start = F.col("month_list").isNull() & F.col("run_date").isNull()
    return n.groupBy("series_id").agg(
        counts("month_list").alias("_by_list"),
        counts("run_date").alias("_inserted"),
        F.coalesce(F.sum(F.when(at_start, F.col("n"))), F.lit(0)).alias("_before"),
    )


def run_entries(tables: InputTables, anchor_month: str = ANCHOR_MONTH) -> DataFrame:
    """One row per run and series of its table: workbook and fetch used, rows inserted, replaced and kept.

    ``path`` and ``response_id`` are NULL when the run quarantined the series
    or when it has no workbook or no catalog entry.
    """
    catalog, sheet = tables.series_catalog(), tables.sheet_rows()
    feed = replay_feed(tables.index_responses(), anchor_month)
    in_effect = fetches_in_effect(feed)
    carried = series.price_forward_fill(sheets.sheet_clean(sheet))
    written = published_rows(catalog, deciding_records(feed), carried, ("beginning", "decides")).filter("decides")
    before = history.history_load(tables.kpi_history()).filter(F.col("series_id").isNotNull())
    counts = _counts_by_series(
        written.select("series_id", "dt_cmdty", "beginning"),
        before.select("series_id", "dt_cmdty", F.lit(None).cast("long").alias("beginning")),
        feed,
    )

    headers = sheets.sheet_headers(sheet)
    readable = headers.filter("valid").select("path")
    bad = sheets.sheet_bad_prices(sheet, headers=headers).select("path").distinct()
    used = catalog.select("series_id", F.col("workbook_path").alias("path"), "index_code").join(
        readable.join(bad, "path", "left_anti"), "path"
    )
    runs = F.broadcast(in_effect.select("run_date").distinct())
    fetches = F.broadcast(in_effect.filter("has_anchor").drop("has_anchor"))
    entries = (
        counts.join(used, "series_id", "left")
        .join(runs)
        .join(fetches, ["run_date", "index_code"], "left")
        .withColumn("inserted", F.coalesce(F.try_element_at("_inserted", "run_date"), F.lit(0)))
        .withColumn("_written", F.coalesce(F.try_element_at("_by_list", "month_list"), F.lit(0)))
    )
    so_far = F.sum("inserted").over(Window.partitionBy("series_id").orderBy("run_date"))
    return (
        entries.withColumn("_size", F.col("_before") + so_far)
        .filter(F.col("_size") > 0)
        .select(
            "run_date",
            "series_id",
            F.when(F.col("response_id").isNotNull(), F.col("path")).alias("path"),
            "response_id",
            "inserted",
            (F.col("_written") - F.col("inserted")).alias("replaced"),
            (F.col("_size") - F.col("_written")).alias("kept"),
        )
    )


def log_runs(tables: InputTables, log: AppendedTable, anchor_month: str = ANCHOR_MONTH) -> None:
    """Append the entries of all runs after the last one in the log; earlier entries stay as they are."""
    last = log.read().agg(F.max("run_date").alias("d")).first()["d"]
    entries = run_entries(tables, anchor_month)
    log.append(entries if last is None else entries.filter(F.col("run_date") > F.lit(last)))
