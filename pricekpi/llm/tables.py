"""Intermediate tables in the cluster's shared folder, joins whose small side has been counted, batch sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricekpi.plans.workspace import fresh_folder

#: Rows of at most a few hundred bytes that are sent to every executor.
BROADCAST_ROWS = 200_000
#: Documents that Spark hands to Python at once, and about how many bytes of them.
BATCH_ROWS, BATCH_BYTES = 1000, 8_000_000
_BATCH_SETTING, _BYTES_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch", "spark.sql.execution.arrow.maxBytesPerBatch"


def small_batches(spark: SparkSession) -> None:
    """Lowers the session's Arrow batch size for rows with whole texts.

    With Spark's own 10,000 rows, a batch of long texts takes a large part of a Python worker's memory.
    """
    if not 0 < int(spark.conf.get(_BATCH_SETTING)) <= BATCH_ROWS:
        spark.conf.set(_BATCH_SETTING, str(BATCH_ROWS))
        spark.conf.set(_BYTES_SETTING, str(BATCH_BYTES))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes the table and reads it back, so that lost executors do not repeat the work before it."""
    spark = df.sparkSession
    path = fresh_folder(spark, "corpus", name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def counted_broadcast(small: DataFrame, most_rows: int = BROADCAST_ROWS, array: str | None = None) -> DataFrame:
    """The table with a broadcast hint if it is small; else as it is, for a join by shuffle.

    If rows hold an array of any length, name it: it may have ten elements a row on average at the limit.
    """
    elements = F.sum(F.size(array)) if array else F.lit(0)
    rows, in_arrays = small.agg(F.count("*"), elements).first()
    return F.broadcast(small) if rows <= most_rows and (in_arrays or 0) <= 10 * most_rows else small
