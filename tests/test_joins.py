"""Joins give the same rows whether they broadcast or shuffle, and large sides are shuffled no more than needed."""

from pyspark.sql import functions as F

from pricekpi.operators import kpi, sheets
from pricekpi.operators.joins import join_bounded, join_listed


def brute_force(big_rows, small_rows, how):
    out = []
    for key, ident in big_rows:
        matches = [v for k, v in small_rows if k == key]
        if matches:
            out += [(key, ident, v) for v in matches]
        elif how == "left":
            out.append((key, ident, None))
    return sorted(out, key=repr)


def test_salted_fallback_equals_broadcast_and_brute_force(spark):
    # One hot key holding most rows, as a heavily shared index would.
    big = spark.range(3000).select(
        F.when(F.col("id") % 10 < 7, F.lit("hot"))
        .otherwise(F.concat(F.lit("k"), (F.col("id") % 13).cast("string")))
        .alias("key"),
        F.col("id"),
    )
    small_rows = [("hot", 1), ("hot", 2), ("k1", 3), ("k5", 4), ("absent", 5)]
    small = spark.createDataFrame(small_rows, "key string, v int")
    big_rows = [tuple(r) for r in big.collect()]
    for how in ("inner", "left"):
        broadcast = join_bounded(big, small, ["key"], how)
        salted = join_bounded(big, small, ["key"], how, max_broadcast_rows=0, salt_buckets=7)
        expected = brute_force(big_rows, small_rows, how)
        assert sorted((tuple(r) for r in broadcast.select("key", "id", "v").collect()), key=repr) == expected
        assert sorted((tuple(r) for r in salted.select("key", "id", "v").collect()), key=repr) == expected


def shuffles(df):
    """The final plan's joins by shuffle and its exchanges by key, without Spark's own small broadcasts."""
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    df.sparkSession.conf.set(threshold, "-1")
    try:
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        df.sparkSession.conf.unset(threshold)
    return plan.count("SortMergeJoin"), plan.count("Exchange hashpartitioning")


def test_listed_rows_equal_a_plain_join(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4)], "key string, v int")
    keys = spark.createDataFrame([("a",), ("a",), ("c",), (None,)], "key string")
    for how, expected in (("left_semi", [1, 2]), ("left_anti", [3, 4])):
        for most in (10, 0):
            assert sorted(r.v for r in join_listed(rows, keys, ["key"], how, most).collect()) == expected


def test_archived_rows_are_not_shuffled_to_find_the_latest_landing(spark):
    archive = spark.createDataFrame(
        [("a", 1, "old"), ("a", 2, "new"), ("b", 1, "only")], "path string, landed_at int, cells string"
    )
    latest = sheets.latest_archived(archive)
    assert shuffles(latest)[0] == 0
    assert sorted(r.cells for r in latest.collect()) == ["new", "only"]


def test_the_merge_deals_out_rows_once(spark):
    labels = "nome_cmdty string, tipo_cmdty string, cmdty_um string"
    values = "cmdty_vl_rs_um double, cmdty_var_mes_perc double"
    history = spark.createDataFrame([], f"line_id long, series_id long, dt_cmdty date, {labels}, {values}, dt_etl string, obs string")
    new = spark.createDataFrame([], f"series_id long, dt_cmdty date, {values}, _o0 int, _o1 int, _o2 int")
    defaults = spark.createDataFrame([], "series_id long, label_name string, label_type string, label_unit string")
    # One exchange for all rows and one for the labels.
    assert shuffles(kpi.upsert_changes(history, new, defaults, "2024-11-06"))[1] == 2
