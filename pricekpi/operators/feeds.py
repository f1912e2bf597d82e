"""Landed inflation-index fetches: classification, records, chosen feed, factors.

A fetch lands as ``(response_id, index_code, fetched_at, status, body, error)``.
A body is usable when it is a JSON array of objects whose ``valor`` values
are all null, absent, numbers or decimal text.  Each index then uses its
latest usable fetch.  The adjustment factor of an index compares two single
monthly rates, the anchor month's and the latest month's.

Feeds are small (an index has hundreds of months) but are joined to every
series of their index, so results here are meant to be broadcast behind a
row check (see :mod:`pricekpi.operators.joins`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricekpi import ANCHOR_MONTH
from pricekpi.functions import (
    is_decimal_text,
    parse_day_month_year,
    round_half_even,
    trim_spaces,
)

RECORD_SCHEMA = "array<struct<data:string,valor:string>>"


def parsed_responses(responses: DataFrame) -> DataFrame:
    """Responses with ``outcome``, ``records`` and the parsed array ``_items``.

    The parser stops after one JSON value and would accept anything behind it.
    So the body is parsed as the only element of an enclosing array: text after
    the records then shows as a parse error or as a further element.
    """
    enclosed = F.from_json(
        F.concat(F.lit("["), F.col("body"), F.lit("]")), f"array<{RECORD_SCHEMA}>", {"allowSingleQuotes": "false"}
    )
    objects_only = F.forall(F.col("_items"), lambda x: x.isNotNull())
    numeric_valor = F.forall(
        F.col("_items"),
        lambda x: x["valor"].isNull() | is_decimal_text(trim_spaces(x["valor"])),
    )
    usable = (
        F.col("_items").isNotNull()
        & F.coalesce(objects_only, F.lit(False))
        & F.coalesce(numeric_valor, F.lit(False))
    )
    staged = responses.select(
        "response_id",
        "index_code",
        "fetched_at",
        "status",
        F.when(F.col("status") == 200, enclosed).alias("_enclosed"),
    ).withColumn("_items", F.when(F.size("_enclosed") == 1, F.col("_enclosed")[0])).drop("_enclosed")
    outcome = (
        F.when(F.col("status").isNull(), "request_error")
        .when(F.col("status") != 200, "http_error")
        .when(~F.coalesce(usable, F.lit(False)), "bad_body")
        .when(F.size("_items") == 0, "empty")
        .otherwise("ok")
    )
    return staged.withColumn("outcome", outcome).withColumn(
        "records",
        F.when(F.col("outcome").isin("ok", "empty"), F.size("_items").cast("int")),
    )


def index_response_status(responses: DataFrame) -> DataFrame:
    """Every landed fetch classified: ok, empty, bad_body, http_error, request_error."""
    return parsed_responses(responses).select(
        "response_id", "index_code", "fetched_at", "status", "outcome", "records"
    )


def usable_responses(responses: DataFrame) -> DataFrame:
    """``(response_id, index_code, fetched_at)`` of fetches whose body is usable."""
    return (
        parsed_responses(responses)
        .filter(F.col("outcome").isin("ok", "empty"))
        .select("response_id", "index_code", "fetched_at")
    )


def index_feed_records(responses: DataFrame) -> DataFrame:
    """One row per monthly record of every usable fetch, repeats included."""
    return records_of(parsed_responses(responses).filter(F.col("outcome") == "ok"))


def chosen_responses(responses: DataFrame, as_of=None) -> DataFrame:
    """Per index, the usable fetch the refresh uses: latest ``fetched_at``.

    Ties go to the larger ``response_id``.  With ``as_of`` (a timestamp or
    its text) only fetches at or before that time are considered.
    """
    usable = usable_responses(responses)
    if as_of is not None:
        usable = usable.filter(F.col("fetched_at") <= F.lit(as_of).cast("timestamp_ntz"))
    order = F.struct("fetched_at", "response_id")
    return usable.groupBy("index_code").agg(
        F.max_by("response_id", order).alias("response_id"),
        F.max("fetched_at").alias("fetched_at"),
    )


def latest_index_feed(responses: DataFrame, as_of=None) -> DataFrame:
    """Records of each index's chosen fetch (see :func:`chosen_responses`)."""
    chosen = ranked_usable(responses, ["index_code"], as_of).filter(F.col("_rank") == 1)
    return records_of(chosen)


def records_of(parsed: DataFrame) -> DataFrame:
    """One row per record of parsed fetches (``response_id``, ``index_code``,
    ``fetched_at``, ``_items``), in the layout of :func:`index_feed_records`."""
    return parsed.select(
        "response_id", "index_code", "fetched_at", F.posexplode("_items").alias("_pos", "_item")
    ).select(
        "response_id",
        "index_code",
        "fetched_at",
        (F.col("_pos") + 1).cast("int").alias("position"),
        parse_day_month_year(F.col("_item.data")).alias("month"),
        trim_spaces(F.col("_item.valor")).cast("double").alias("rate"),
    )


def latest_usable_per_index(parsed: DataFrame) -> DataFrame:
    """Per index, the usable parsed fetch with the latest (fetched_at, response_id).

    An aggregation, so it also runs on a stream, where its state is one
    fetch per index and a fetch landing late with an older time changes
    nothing.
    """
    usable = parsed.filter(F.col("outcome").isin("ok", "empty"))
    best = F.max_by(
        F.struct("response_id", "fetched_at", "_items"), F.struct("fetched_at", "response_id")
    )
    return usable.groupBy("index_code").agg(best.alias("_best")).select(
        "index_code", "_best.response_id", "_best.fetched_at", "_best._items"
    )


def ranked_usable(responses: DataFrame, partition: list, as_of=None) -> DataFrame:
    """Usable fetches with their parsed items, ranked latest first per partition."""
    parsed = parsed_responses(responses).filter(F.col("outcome").isin("ok", "empty"))
    if as_of is not None:
        parsed = parsed.filter(F.col("fetched_at") <= F.lit(as_of).cast("timestamp_ntz"))
    w = Window.partitionBy(*partition).orderBy(F.col("fetched_at").desc(), F.col("response_id").desc())
    return parsed.withColumn("_rank", F.row_number().over(w))


def versioned_feed(
    selected: DataFrame, anchor_month: str = ANCHOR_MONTH, accumulated: bool = False, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Records of selected fetches with running sums and their fetch's factor.

    ``selected`` holds parsed usable fetches (``_items``).  Each fetch is a
    ``version``; one row per record, plus one row with NULL ``position`` for
    a fetch with no records.  Per version: ``has_anchor``, ``anchor_rate``,
    ``latest_month``, ``latest_rate`` and ``factor`` (see
    :func:`adjustment_factors`); per record: ``running``.  All of it comes
    from one parse and windows over the version, without joins.  With
    ``accumulated`` the factor compares the running totals of the anchor and
    latest records instead of their single rates.  ``carry`` names columns of
    ``selected`` that every record keeps.
    """
    records = selected.select(
        F.col("response_id").alias("version"),
        "response_id",
        "index_code",
        "fetched_at",
        *carry,
        F.posexplode_outer("_items").alias("_pos", "_item"),
    ).select(
        "version",
        "response_id",
        "index_code",
        "fetched_at",
        *carry,
        (F.col("_pos") + 1).cast("int").alias("position"),
        parse_day_month_year(F.col("_item.data")).alias("month"),
        trim_spaces(F.col("_item.valor")).cast("double").alias("rate"),
    )
    whole = Window.partitionBy("version")
    ordered = (
        Window.partitionBy("version")
        .orderBy(F.col("month").asc_nulls_first(), F.col("position"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    anchor = F.col("month") == F.lit(anchor_month).cast("date")
    latest_order = F.when(F.col("month").isNotNull(), F.struct(F.col("month"), -F.col("position")))
    stats = records.select(
        "*",
        F.coalesce(F.max(anchor).over(whole), F.lit(False)).alias("has_anchor"),
        F.min_by(F.col("rate"), F.when(anchor, F.col("position"))).over(whole).alias("anchor_rate"),
        F.max("month").over(whole).alias("latest_month"),
        F.max_by(F.col("rate"), latest_order).over(whole).alias("latest_rate"),
        F.when(
            F.col("rate").isNotNull(), round_half_even(F.sum("rate").over(ordered))
        ).alias("running"),
    )
    at_anchor, at_latest = F.col("anchor_rate"), F.col("latest_rate")
    if accumulated:
        at_anchor = F.min_by(F.col("running"), F.when(anchor, F.col("position"))).over(whole)
        at_latest = F.max_by(F.col("running"), latest_order).over(whole)
    return stats.withColumn("factor", F.lit(1.0) + (at_anchor - at_latest) / F.lit(100.0))


def with_month_lists(feed: DataFrame) -> DataFrame:
    """The feed with ``month_list``, equal for versions that publish the same keys.

    Which months of a series get a change depends on the months that a fetch
    lists and on which adjusted prices are zero.  Prices have two decimals, so
    a factor above one half never rounds one to zero: versions of an index with
    the same months in the same order then differ in values only.
    """
    listed = feed.groupBy("version").agg(
        F.array_sort(F.collect_list(F.struct("position", "month"))).alias("_months"), F.first("factor").alias("_factor")
    )
    own = F.when(F.col("_factor") <= 0.51, F.col("version"))
    lists = listed.select("version", F.xxhash64("_months", own, F.col("_factor").isNull()).alias("month_list"))
    return feed.join(lists, "version")


def with_beginnings(feed: DataFrame) -> DataFrame:
    """The feed with ``beginning``, equal for records of a month before which the fetches of an index list the same months.

    A change compares with the last priced month before, and prices have no gaps.  What a fetch lists after a month
    therefore never decides whether that month gets a change; for the factor see :func:`with_month_lists`.
    """
    so_far = Window.partitionBy("version").orderBy("month").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    months = F.sum(F.when(F.col("month").isNotNull(), F.xxhash64("month").cast("decimal(38,0)"))).over(so_far)
    own = F.when(F.col("factor") <= 0.51, F.col("version"))
    known = ["index_code", "month", months, F.count("month").over(so_far), own, F.col("factor").isNull()]
    return feed.withColumn("beginning", F.xxhash64(*known))


def chosen_feed(
    responses: DataFrame, anchor_month: str = ANCHOR_MONTH, as_of=None, accumulated: bool = False
) -> DataFrame:
    """:func:`versioned_feed` of each index's chosen fetch (one version per index)."""
    chosen = ranked_usable(responses, ["index_code"], as_of).filter(F.col("_rank") == 1)
    return versioned_feed(chosen, anchor_month, accumulated)


def index_running_sum(feed: DataFrame, by: tuple[str, ...] = ("index_code",)) -> DataFrame:
    """Running total of monthly rates per feed, simple addition, rounded.

    Rows run in ``(month, position)`` order with NULL months first.  A row
    whose own rate is NULL gets NULL; later rows continue from the total.
    """
    w = (
        Window.partitionBy(*by)
        .orderBy(F.col("month").asc_nulls_first(), "position")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return feed.withColumn(
        "running",
        F.when(F.col("rate").isNotNull(), round_half_even(F.sum("rate").over(w))),
    )


def adjustment_factors(responses: DataFrame, anchor_month: str = ANCHOR_MONTH, as_of=None) -> DataFrame:
    """Per index: anchor and latest monthly rate and the factor they give.

    ``factor = 1 + (anchor_rate - latest_rate) / 100``; both are single
    monthly rates, so one factor scales every price of the index alike.
    """
    return factors_of(chosen_feed(responses, anchor_month, as_of))


def factors_of(feed: DataFrame) -> DataFrame:
    """One row per version of a :func:`versioned_feed`: its factor columns."""
    return feed.filter(F.col("position").isNull() | (F.col("position") == 1)).select(
        "index_code",
        "response_id",
        "has_anchor",
        "anchor_rate",
        "latest_month",
        "latest_rate",
        "factor",
    )


def factor_history(responses: DataFrame, anchor_month: str = ANCHOR_MONTH) -> DataFrame:
    """The factor each usable fetch would give, to follow rate revisions."""
    every = ranked_usable(responses, ["index_code"])
    feed = versioned_feed(every, anchor_month)
    return feed.filter(F.col("position").isNull() | (F.col("position") == 1)).select(
        "response_id",
        "index_code",
        "fetched_at",
        "has_anchor",
        "anchor_rate",
        "latest_month",
        "latest_rate",
        "factor",
    )


def feed_revisions(responses: DataFrame) -> DataFrame:
    """Monthly values that changed between consecutive usable fetches of an index.

    A fetch's rate for a month is that of its first record for the month.
    NULL against a value is a change; months in only one fetch are not.
    """
    usable = usable_responses(responses)
    w = Window.partitionBy("index_code").orderBy("fetched_at", "response_id")
    pairs = usable.select(
        "index_code", "response_id", F.lag("response_id").over(w).alias("prev_response_id")
    ).filter(F.col("prev_response_id").isNotNull())
    monthly = (
        index_feed_records(responses)
        .filter(F.col("month").isNotNull())
        .groupBy("response_id", "month")
        .agg(F.min_by("rate", "position").alias("rate"))
    )
    new = monthly.withColumnRenamed("rate", "new_rate")
    old = monthly.select(
        F.col("response_id").alias("prev_response_id"), "month", F.col("rate").alias("old_rate")
    )
    return (
        pairs.join(new, "response_id")
        .join(old, ["prev_response_id", "month"])
        .filter(~F.col("old_rate").eqNullSafe(F.col("new_rate")))
        .select("index_code", "month", "prev_response_id", "response_id", "old_rate", "new_rate")
    )


def index_month_gaps(feed: DataFrame) -> DataFrame:
    """Months missing between each feed's first and last month."""
    months = feed.filter(F.col("month").isNotNull()).select("index_code", "month")
    spans = months.groupBy("index_code").agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    calendar = spans.select(
        "index_code",
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month"),
    )
    return calendar.join(months, ["index_code", "month"], "left_anti")


def index_repeated_months(feed: DataFrame) -> DataFrame:
    """Months a feed reports more than once, with the first and last rate."""
    return (
        feed.filter(F.col("month").isNotNull())
        .groupBy("index_code", "month")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min_by("rate", "position").alias("first_rate"),
            F.max_by("rate", "position").alias("last_rate"),
        )
        .filter(F.col("records") > 1)
    )


def fetch_counts(status: DataFrame) -> DataFrame:
    """Per index code: fetches, usable fetches and the latest fetch times.

    ``status`` is :func:`index_response_status` output; an aggregation that
    also runs on a stream.
    """
    ok = F.col("outcome").isin("ok", "empty")
    return status.groupBy("index_code").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count(F.when(ok, True)).alias("usable"),
        F.max(F.when(ok, F.col("fetched_at"))).alias("last_usable_at"),
        F.max("fetched_at").alias("last_fetch_at"),
    )


def with_listed_sources(counts: DataFrame, sources: DataFrame) -> DataFrame:
    """Fetch counts for every code in the counts or the source list."""
    listed = sources.select("index_code", F.lit(True).alias("listed")).dropDuplicates(["index_code"])
    return counts.join(listed, "index_code", "full").select(
        "index_code",
        F.coalesce("fetches", F.lit(0)).cast("bigint").alias("fetches"),
        F.coalesce("usable", F.lit(0)).cast("bigint").alias("usable"),
        (F.coalesce("fetches", F.lit(0)) - F.coalesce("usable", F.lit(0))).cast("bigint").alias("failed"),
        "last_usable_at",
        "last_fetch_at",
        F.coalesce("listed", F.lit(False)).alias("listed"),
    )


def fetch_health_by_index(sources: DataFrame, responses: DataFrame) -> DataFrame:
    """Per index code: fetch counts, failures and the latest fetch times."""
    return with_listed_sources(fetch_counts(index_response_status(responses)), sources)


def index_anchor_coverage(responses: DataFrame, anchor_month: str = ANCHOR_MONTH) -> DataFrame:
    """Per index, which usable fetches carried the anchor month and when it stopped appearing.

    ``stopped_at`` is the time of the first usable fetch after the last
    carrying one; a gap between two carrying fetches is no stop.
    """
    months = F.transform("_items", lambda x: parse_day_month_year(x["data"]))
    usable = F.col("outcome").isin("ok", "empty")
    carries = usable & F.exists(months, lambda m: F.coalesce(m == F.lit(anchor_month).cast("date"), F.lit(False)))
    fetches = parsed_responses(responses).select(
        "index_code",
        F.struct("fetched_at", "response_id").alias("fetch"),
        usable.alias("usable"),
        F.coalesce(carries, F.lit(False)).alias("carries"),
    )
    per_index = fetches.groupBy("index_code").agg(
        F.count(F.when(F.col("usable"), True)).alias("usable"),
        F.array_sort(F.collect_list(F.when(F.col("carries"), F.col("fetch")))).alias("_carrying"),
        F.array_sort(F.collect_list(F.when(F.col("usable"), F.col("fetch")))).alias("_usable"),
    )
    last = F.try_element_at("_carrying", F.lit(-1))
    later = F.filter("_usable", lambda f: f > last)
    return per_index.select(
        "index_code",
        "usable",
        F.transform("_carrying", lambda f: f["response_id"]).alias("carrying"),
        F.try_element_at("_carrying", F.lit(1))["fetched_at"].alias("first_carried_at"),
        last["fetched_at"].alias("last_carried_at"),
        F.try_element_at(later, F.lit(1))["fetched_at"].alias("stopped_at"),
    )


def index_rate_history(responses: DataFrame, current: DataFrame) -> DataFrame:
    """One row per index and month that any usable fetch held, with its last and first known rate.

    ``current`` is :func:`latest_index_feed` output; ``served`` tells whether
    it still has the month.  Within a fetch the first record of a month counts.
    """
    order = F.struct("fetched_at", "response_id")
    spoken = (
        index_feed_records(responses)
        .filter(F.col("month").isNotNull())
        .groupBy("index_code", "month", "response_id", "fetched_at")
        .agg(F.min_by(F.struct("rate"), "position").alias("_said"))
    )
    merged = spoken.groupBy("index_code", "month").agg(
        F.max_by(F.struct("_said.rate", "response_id", "fetched_at"), order).alias("_last"),
        F.min_by(F.struct("_said.rate"), order).alias("_first"),
        F.count(F.lit(1)).alias("fetches"),
    )
    months = current.filter(F.col("month").isNotNull()).select("index_code", "month").distinct()
    served = months.withColumn("_served", F.lit(True))
    return merged.join(served, ["index_code", "month"], "left").select(
        "index_code",
        "month",
        "_last.rate",
        "_last.response_id",
        "_last.fetched_at",
        F.col("_first.rate").alias("first_rate"),
        "fetches",
        F.coalesce("_served", F.lit(False)).alias("served"),
    )
