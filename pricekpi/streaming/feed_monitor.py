"""Index fetch results as a stream: the current feed of each index, and fetch health.

Both are streaming aggregations keyed by ``index_code``, so their state is
one row per index and lives in the checkpoint.  Each micro-batch publishes
the complete result as a snapshot (see :func:`snapshot_writer`); the
latest snapshot is the current answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from pricekpi.operators import feeds
from pricekpi.sources.tables import INDEX_RESPONSES
from pricekpi.streaming.common import latest_snapshot, read_stream, run_available, snapshot_writer

CHOSEN = StructType(
    [
        StructField("index_code", StringType()),
        StructField("response_id", LongType()),
        StructField("fetched_at", TimestampNTZType()),
        StructField(
            "_items",
            ArrayType(StructType([StructField("data", StringType()), StructField("valor", StringType())])),
        ),
    ]
)

COUNTS = StructType(
    [
        StructField("index_code", StringType()),
        StructField("fetches", LongType()),
        StructField("usable", LongType()),
        StructField("last_usable_at", TimestampNTZType()),
        StructField("last_fetch_at", TimestampNTZType()),
    ]
)


def _run_snapshots(result: DataFrame, root: str, checkpoint: str) -> None:
    query = (
        result.writeStream.outputMode("complete")
        .foreachBatch(snapshot_writer(root))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)


def follow_latest_feeds(
    spark: SparkSession,
    source: str,
    snapshots: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Consume landed fetch results; return each index's current records.

    A usable fetch with a later ``fetched_at`` (ties: larger
    ``response_id``) replaces every record of the earlier one.
    """
    stream = read_stream(spark, source, INDEX_RESPONSES, max_files_per_trigger)
    chosen = feeds.latest_usable_per_index(feeds.parsed_responses(stream))
    _run_snapshots(chosen, snapshots, checkpoint)
    return feeds.records_of(latest_snapshot(spark, snapshots, CHOSEN))


def follow_fetch_health(
    spark: SparkSession,
    source: str,
    sources: DataFrame,
    snapshots: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Consume landed fetch results; return running reliability per index."""
    stream = read_stream(spark, source, INDEX_RESPONSES, max_files_per_trigger)
    counts = feeds.fetch_counts(feeds.index_response_status(stream))
    _run_snapshots(counts, snapshots, checkpoint)
    return feeds.with_listed_sources(latest_snapshot(spark, snapshots, COUNTS), sources)
