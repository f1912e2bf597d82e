"""What changed in a workbook from one landing to the next.

A workbook lands again and again under the same path.  Landings are cleaned
side by side, each as a workbook of its own, and compared month by month in
one partitioning by path: every month is sent to its own landing and to the
one after it, where the two prices meet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricekpi.operators.sheets import sheet_clean


def monthly_prices(archive: DataFrame, current: DataFrame) -> DataFrame:
    """``(path, landed_at, month, price)`` of every landing; ``landed_at`` is NULL for the current one.

    A month's price is the last one that its rows give, NULL without any.
    """
    every = archive.unionByName(current.withColumn("landed_at", F.lit(None).cast("timestamp_ntz")))
    # Cleaning works by path, so each landing gets one of its own; the time holds no line break.
    landing = F.concat(F.coalesce(F.col("landed_at").cast("string"), F.lit("")), F.lit("\n"), F.col("path"))
    clean = sheet_clean(every.withColumn("path", landing))
    time = F.substring_index("path", "\n", 1)
    return (
        clean.groupBy("path", "month")
        .agg(F.max_by("price", F.when(F.col("price").isNotNull(), F.col("row_no"))).alias("price"))
        .select(
            F.expr(r"substring(path, instr(path, '\n') + 1)").alias("path"),
            F.when(time != "", time.cast("timestamp_ntz")).alias("landed_at"),
            "month",
            "price",
        )
    )


def workbook_revisions(archive: DataFrame, current: DataFrame) -> DataFrame:
    """Months added, removed or changed between consecutive landings of each workbook.

    A landing without any dated row, such as one with an unreadable header, is
    skipped.  Prices compare as numbers, so moved rows, swapped columns and
    other spellings of a number are no change; NULL against a price is one.
    """
    months = monthly_prices(archive, current)
    # Landings in order: the current one has no time and comes last.
    own = F.struct(F.col("landed_at").isNull().alias("is_current"), "landed_at")
    landings = F.array_sort(F.collect_set(own).over(Window.partitionBy("path")))
    placed = months.select("*", landings.alias("_landings")).withColumn("_at", F.array_position("_landings", own).cast("int"))

    def side(step: int, old: bool) -> F.Column:
        price = F.struct("price")
        return F.struct(
            (F.col("_at") + step).alias("at"),
            F.when(F.lit(old), price).alias("old"),
            F.when(F.lit(not old), price).alias("new"),
        )

    pairs = (
        placed.select("path", "month", "_landings", F.explode(F.array(side(0, False), side(1, True))).alias("_s"))
        .filter((F.col("_s.at") > 1) & (F.col("_s.at") <= F.size("_landings")))
        .groupBy("path", "month", F.col("_s.at").alias("at"))
        .agg(
            F.first("_landings").alias("_landings"),
            F.first("_s.old", ignorenulls=True).alias("old"),
            F.first("_s.new", ignorenulls=True).alias("new"),
        )
    )
    change = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(~F.col("old.price").eqNullSafe(F.col("new.price")), "changed")
    )
    return pairs.withColumn("change", change).filter("change is not null").select(
        "path",
        F.element_at("_landings", F.col("at") - 1)["landed_at"].alias("prev_landed_at"),
        F.element_at("_landings", F.col("at"))["landed_at"].alias("landed_at"),
        "month",
        "change",
        F.col("old.price").alias("old_price"),
        F.col("new.price").alias("new_price"),
    )
