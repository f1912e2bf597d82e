"""Session settings the jobs are designed for.

* Broadcasts happen only on measured sizes.  The static planner estimates a
  side's size from compressed file sizes, which is no bound on the
  decompressed rows, so static broadcast is turned off.  Adaptive execution
  then converts a join to a broadcast only after the shuffle has measured the
  side (``spark.sql.adaptive.autoBroadcastJoinThreshold``).  The few
  deliberate broadcasts count their rows first
  (:func:`pricekpi.operators.joins.join_bounded`).
* Skewed join partitions are split at run time, and small shuffle partitions
  are coalesced toward ``advisory_partition_bytes``.
* ``shuffle_partitions`` is the initial parallelism of every shuffle. Size it
  so one partition of the largest shuffle fits an executor core's memory
  (about total shuffle bytes / 256 MB); adaptive execution coalesces the rest.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def recommended_conf(
    shuffle_partitions: int = 2000,
    advisory_partition_bytes: str = "256m",
    max_partition_bytes: str = "256m",
) -> dict[str, str]:
    """Settings for a large cluster; pass smaller numbers for local runs."""
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": advisory_partition_bytes,
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": max_partition_bytes,
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
    }


def configure(builder: SparkSession.Builder, **kwargs) -> SparkSession.Builder:
    """Apply :func:`recommended_conf` to a session builder."""
    for key, value in recommended_conf(**kwargs).items():
        builder = builder.config(key, value)
    return builder
